import datetime as dt
import os

from pyspark.sql import functions as F

from ledgerlens.operators import reports
from ledgerlens.plans import queries


def test_others_row_below_threshold(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    counts = queries.customers_by_country(spark, folder)
    full = sorted(((r.customers, r.country) for r in counts.collect()), key=lambda t: (-t[0], t[1]))
    got = [tuple(r) for r in reports.countries_top_with_others(counts, top_n=3, threshold=5).orderBy("position").collect()]
    assert got[:3] == [(i + 1, c, n) for i, (n, c) in enumerate(full[:3])]
    assert got[3] == (4, f"Others ({len(full) - 3} countries)", sum(n for n, _ in full[3:]))
    assert len(got) == 4


def test_growth_from_zero_is_null(spark):
    rows = [(2022, 1, "2022-01", 0.0), (2022, 2, "2022-02", 50.0), (2022, 4, "2022-04", 25.0), (2023, 2, "2023-02", 100.0)]
    bm = spark.createDataFrame(rows, "year int, month int, year_month string, revenue double")
    mom = {(r.year, r.month): r.mom_pct for r in reports.revenue_mom(bm).collect()}
    assert mom == {(2022, 1): None, (2022, 2): None, (2022, 4): -50.0, (2023, 2): None}
    yoy = {(r.year, r.month): r.yoy_pct for r in reports.revenue_yoy(bm).collect()}
    assert yoy[(2023, 2)] == 100.0 and yoy[(2022, 2)] is None


def test_weekday_numbers_start_on_monday(spark):
    from ledgerlens.functions.calendar import weekday_name, weekday_no

    df = spark.createDataFrame([(dt.datetime(2023, 12, 4 + i, 10, 0),) for i in range(7)], "t timestamp_ntz")
    got = [(r.n, r.d) for r in df.select(weekday_no(F.col("t")).alias("n"), weekday_name(F.col("t")).alias("d")).collect()]
    assert got == [(1, "Monday"), (2, "Tuesday"), (3, "Wednesday"), (4, "Thursday"), (5, "Friday"), (6, "Saturday"), (7, "Sunday")]
