from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, features, history
from tests.fixtures import golden_raw, ts

LINES = "customer_id long, invoice string, invoice_date timestamp_ntz, revenue decimal(20,2)"


@pytest.fixture()
def lines(spark):
    # made-up lines: a gap of two months, an invoice that spans a month's end, a return
    rows = [
        (1, "a", ts("2022-01-10 00:00:00"), Decimal(10)),
        (1, "b", ts("2022-01-31 23:00:00"), Decimal(5)),
        (1, "b", ts("2022-02-01 01:00:00"), Decimal(5)),
        (2, "c", ts("2022-02-20 00:00:00"), Decimal(7)),
        (2, "C1", ts("2022-05-01 12:00:00"), Decimal(-9)),
    ]
    return spark.createDataFrame(rows, LINES)


def test_snapshots_know_only_what_came_before(lines):
    got = {(r.snapshot_month, r.customer_id): (r.recency, r.frequency, r.monetary) for r in history.feature_history(lines).collect()}
    assert got == {
        ("2022-01", 1): (0, 2, Decimal(15)),
        ("2022-02", 1): (18, 2, Decimal(20)),
        ("2022-02", 2): (0, 1, Decimal(7)),
        ("2022-03", 1): (18, 2, Decimal(20)),
        ("2022-03", 2): (0, 1, Decimal(7)),
        ("2022-04", 1): (18, 2, Decimal(20)),
        ("2022-04", 2): (0, 1, Decimal(7)),
        ("2022-05", 1): (89, 2, Decimal(20)),
        ("2022-05", 2): (0, 2, Decimal(-2)),
    }
    assert history.feature_history(lines.limit(0)).count() == 0


def test_last_snapshot_equals_current_features(spark):
    known = cleaning.customer_lines(cleaning.base_ledger(cleaning.analysis_lines(golden_raw(spark))))
    columns = history.HISTORY_COLUMNS[1:]
    last = history.feature_history(known).where("snapshot_month = '2011-12'").select(*columns)
    assert sorted(last.collect()) == sorted(features.rfm_features(known).select(*columns).collect())


def test_retention_fills_months_without_customers(lines):
    got = {(r.cohort_month, r.months_since): (r.cohort_size, r.customers, r.retention_pct, r.revenue) for r in history.cohort_retention(lines).collect()}
    none = (1, 0, 0.0, Decimal(0))
    assert got == {
        ("2022-01", 0): (1, 1, 100.0, Decimal(15)), ("2022-01", 1): (1, 1, 100.0, Decimal(5)), ("2022-01", 2): none, ("2022-01", 3): none, ("2022-01", 4): none,
        ("2022-02", 0): (1, 1, 100.0, Decimal(7)), ("2022-02", 1): none, ("2022-02", 2): none, ("2022-02", 3): (1, 1, 100.0, Decimal(-9)),
    }
    assert history.cohort_retention(lines.limit(0)).count() == 0


def test_ranks_within_groups(spark):
    rows = [(m, c, (c * 7) % 5, c % 3, Decimal((c * 11) % 4)) for m in (1, 2) for c in range(1, 12 * m)]
    df = spark.createDataFrame(rows, "month int, customer_id long, recency int, frequency long, monetary decimal(20,2)")
    for r in features.ranked_metrics(df, within=["month"]).collect():
        own = [x for x in rows if x[0] == r.month]
        assert r.n == len(own)
        for i, metric in enumerate(features.SCORED):
            assert r[f"{metric}_rank"] == 1 + sum((x[2 + i], x[1]) < (r[metric], r.customer_id) for x in own)


def test_weekday_and_growth_matrices(spark):
    from ledgerlens.operators import reports

    a = cleaning.analysis_lines(golden_raw(spark))
    days = {(r.measure, r.year): r for r in reports.weekday_matrix(reports.weekday_line_stats(a)).collect()}
    # 2010 has one line, on a Wednesday: 3 at 5.00
    assert (days["median", 2010].wednesday, days["lines", 2010].wednesday, days["lines", 2010].monday) == (15.0, 1.0, None)
    assert sum(v or 0 for r in days.values() if r.measure == "lines" for v in r[2:]) == a.count()
    growth = {(r.measure, r.year): r for r in reports.revenue_growth_matrix(reports.revenue_by_month(a)).collect()}
    # January 2011 had 10.00 and March -5.00; December 2010 15.00 and December 2011 130.00
    assert growth["mom", 2011].m03 == pytest.approx(-150.0) and growth["mom", 2011].m01 is None
    assert growth["yoy", 2011].m12 == pytest.approx(100 * (130 / 15 - 1)) and set(growth["yoy", 2010][2:]) == {None}
