"""The product table and the drivers of revenue. All lines are made up for the tests."""

from decimal import Decimal

from ledgerlens.operators.history import revenue_change_drivers
from ledgerlens.operators.products import product_master
from tests.fixtures import ts

LINES = "stock_code string, description string, quantity int, price double, invoice_date timestamp_ntz, customer_id long"


def line(code, name, quantity, price, day="2022-01-01", customer=1):
    return (code, name, quantity, price, ts(f"{day} 10:00:00"), customer)


def test_products_are_settled_from_their_lines(spark):
    rows = [
        # two spellings of one name outnumber the most frequent single spelling
        line("A", "Café  mug", 1, 2.0), line("A", "CAFÉ MUG", 2, 3.0, "2022-02-01"), line("A", "CAFÉ MUG", 1, 2.005),
        line("A", "plate", 1, 9.0), line("A", "plate", 1, 9.0), line("A", None, -4, 1.0, "2023-01-01"),
        # equally many lines: the name with the lowest spelling
        line("B", "b", 1, 1.0), line("B", "a", 1, 2.0), line("B", "A", 1, 1.0), line("B", "B", 1, 4.0),
        line("a", None, 1, 1.0),
        line("R", "only returned", -2, 1.5),
        line("POST", "postage", 1, 5.0), line(None, "no code", 1, 5.0), line("N", "negative", 1, -5.0),
    ]
    got = {r.stock_code: r for r in product_master(spark.createDataFrame(rows, LINES)).collect()}
    assert set(got) == {"A", "B", "a", "R"}
    a = got["A"]
    assert (a.name, a.median_price, a.units_sold, a.units_returned) == ("CAFÉ MUG", 3.0, 6, 4)
    assert a.revenue == Decimal("24.01")  # 2 + 6 + 2.01 + 18 - 4
    assert (a.first_sold, a.last_sold) == (ts("2022-01-01 10:00:00"), ts("2022-02-01 10:00:00"))
    assert (got["B"].name, got["B"].median_price) == ("A", 1.5)
    assert got["a"].name is None and got["a"].units_sold == 1
    r = got["R"]
    assert (r.name, r.first_sold, r.median_price, r.units_sold, r.units_returned, r.revenue) == (None, None, None, 0, 2, Decimal("-3.00"))


def test_drivers_explain_each_month(spark):
    rows = [
        line("A", "", 1, 10.0, "2021-11-05", 1), line("A", "", 1, 7.0, "2021-11-06", 2), line("A", "", 1, 1.0, "2021-11-07", None),
        line("A", "", 1, 4.0, "2021-12-01", 1), line("A", "", -1, 3.0, "2021-12-02", 3),
        line("A", "", 1, 5.0, "2022-02-01", 1), line("A", "", 1, 2.0, "2022-02-28", None),
    ]
    lines = spark.createDataFrame(rows, LINES)
    got = revenue_change_drivers(lines).collect()
    assert len(got) == 4 * 5 and all(r.revenue_change == r.revenue - r.previous_revenue for r in got)
    filled = {(r.month, r.driver): (r.customers, int(r.previous_revenue), int(r.revenue)) for r in got if r.customers or r.previous_revenue or r.revenue}
    assert filled == {
        ("2021-11", "new"): (2, 0, 17), ("2021-11", "guest"): (0, 0, 1),
        ("2021-12", "kept"): (1, 10, 4), ("2021-12", "new"): (1, 0, -3), ("2021-12", "paused"): (1, 7, 0), ("2021-12", "guest"): (0, 1, 0),
        ("2022-01", "paused"): (2, 1, 0),
        ("2022-02", "returned"): (1, 0, 5), ("2022-02", "guest"): (0, 0, 2),
    }
    assert revenue_change_drivers(lines.limit(0)).count() == 0 and product_master(lines.limit(0)).count() == 0
