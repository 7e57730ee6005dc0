import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
from pyspark.sql import functions as F

from ledgerlens.operators import purchases
from tests.fixtures import ts

LINES = "customer_id long, stock_code string, invoice string, invoice_date timestamp_ntz, quantity int, revenue decimal(20,2)"


def line(customer, code, invoice, time, quantity):
    return (customer, code, invoice, ts(time), quantity, None)


def test_returns_find_the_latest_earlier_sale(spark):
    # made-up lines: equal times, months without sales, a return before any sale, missing codes
    rows = [
        line(1, "A", "500", "2022-01-05 10:00:00", 3),
        line(1, "A", "502", "2022-03-10 10:00:00", 1),
        line(1, "A", "501", "2022-03-10 10:00:00", 1),
        line(1, "A", "C1", "2022-03-10 10:00:00", -1),  # at the time of two sales
        line(1, "A", "C2", "2022-03-09 09:00:00", -1),  # only January's sale is earlier
        line(1, "A", "C3", "2022-09-01 09:59:00", -1),
        line(1, "A", "C3", "2022-09-01 09:59:00", -1),
        line(1, "A", "C4", "2022-01-01 00:00:00", -1),
        line(2, "A", "C5", "2022-04-01 00:00:00", -1),
        line(1, None, "C6", "2022-04-01 00:00:00", -1),
        line(1, None, "503", "2022-03-01 00:00:00", 1),
        line(1, "A", "504", "2022-12-01 00:00:00", 0),
    ]
    got = [(r.return_invoice, r.sale_invoice, r.days_to_return) for r in purchases.match_returns(spark.createDataFrame(rows, LINES)).collect()]
    assert sorted(got, key=str) == sorted(
        [("C1", "502", 0), ("C2", "500", 62), ("C3", "502", 174), ("C3", "502", 174), ("C4", None, None), ("C5", None, None), ("C6", None, None)], key=str
    )


def test_returns_of_one_large_customer(spark):
    draw = random.Random(3)
    rows = []
    for i in range(3000):
        month, day, minute = draw.randint(1, 12), draw.randint(1, 28), draw.randint(0, 59)
        rows.append(line(1 if i % 10 else 2, draw.choice("AB"), f"{i:05d}", f"2022-{month:02d}-{day:02d} 10:{minute:02d}:00", draw.choice([5, 5, -1])))
    sales = [r for r in rows if r[4] > 0]
    expected = Counter()
    for r in rows:
        if r[4] < 0:
            found = max(((s[3], s[2]) for s in sales if s[:2] == r[:2] and s[3] <= r[3]), default=(None, None))
            expected[(r[2], found[1])] += 1
    got = purchases.match_returns(spark.createDataFrame(rows, LINES).repartition(5)).collect()
    assert Counter((r.return_invoice, r.sale_invoice) for r in got) == expected


def test_pairs_of_a_large_basket_are_all_counted(spark):
    baskets = {"big": [f"p{i:03d}" for i in range(300)], "small": ["p001", "p002", "x"], "one": ["p001"], "two": ["p001", "p002"]}
    df = spark.createDataFrame([(i, p) for i, ps in baskets.items() for p in ps], "invoice string, stock_code string")
    expected = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    for block in (7, 500):
        assert {(r.a, r.b): r.together for r in purchases.pair_counts(df, block).collect()} == expected


def test_tasks_count_pairs_in_portions(monkeypatch):
    monkeypatch.setattr(purchases, "PAIRS_AT_ONCE", 10)
    lists = [list(range(9)), [2, 5], [4], []]
    batch = pa.RecordBatch.from_pydict({"alone": [True] * 4 + [False], "left": [*lists, [1, 8]], "right": [*lists, [3]]})
    got = Counter()
    for part in purchases._count_pairs([batch, batch]):
        assert part.num_rows < 30
        for r in part.to_pylist():
            got[(r["a"], r["b"])] += r["together"]
    once = Counter(pair for x in lists for pair in combinations(x, 2)) + Counter([(1, 3), (3, 8)])
    assert got == once + once


def test_companions_ties_and_shares(spark):
    sold = spark.createDataFrame(
        [("1", "A"), ("1", "A"), ("1", "B"), ("1", "C"), ("2", "A"), ("2", "C"), ("3", "D"), ("4", None), (None, "A")], "invoice string, stock_code string"
    ).withColumn("rank", F.lit(0))
    got = {(r.stock_code, r["rank"]): (r.companion, r.together, r.confidence, round(r.lift, 9)) for r in purchases.bought_together(sold, 1).collect()}
    # three invoices hold a product; A is on two of them, C on two, B on one
    assert got == {("A", 1): ("C", 2, 1.0, 1.5), ("B", 1): ("A", 1, 1.0, 1.5), ("C", 1): ("A", 2, 1.0, 1.5)}
