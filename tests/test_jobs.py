import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.operators import cleaning, reports
from ledgerlens.plans.jobs import cleaning_job, feature_job, reports_job
from ledgerlens.streaming.ledger import CustomerRfmSink, MonthlyRevenueSink
from tests.fixtures import golden_raw


def test_reports_job_writes_every_report(spark, scratch):
    paths = reports_job(spark, golden_raw(spark), scratch)
    assert len(paths) == 32
    by_year = {r.year: r.revenue for r in spark.read.parquet(paths["revenue_by_year"]).collect()}
    assert by_year[2010] == 15.0
    assert spark.read.parquet(paths["analysis"]).count() == 11


def test_feature_job_publishes_layers_and_checks(spark, scratch):
    out = feature_job(spark, golden_raw(spark), scratch)
    assert out["features"].count() == 7
    assert spark.table("staging.stg_retail").count() == 9
    assert spark.table("intermediate.int_retail_cleaned").count() == 9
    assert spark.table("dim.dim_customers").count() == 9
    assert {r.failures for r in out["not_null"].collect()} == {0}
    csv = spark.read.option("header", True).csv(out["csv_path"])
    assert csv.count() == 7


def test_cleaning_job_exports_a_gzipped_csv(spark, scratch):
    out = cleaning_job(spark, golden_raw(spark), scratch)
    csv = spark.read.option("header", True).csv(out["csv_path"])
    assert csv.count() == 9 and all(f.endswith(".csv.gz") for f in csv.inputFiles())


def _raw_batches(spark):
    raw = golden_raw(spark)
    cut = F.lit("2011-06-02").cast("timestamp_ntz")
    # the later batch also repeats an early line, as a late duplicate would
    late_repeat = raw.where("invoice = '100002'")
    return raw.where(F.col("invoice_date") < cut), raw.where(F.col("invoice_date") >= cut).unionByName(late_repeat)


def test_customer_sink_replay_does_not_double_count(spark, scratch):
    first, second = _raw_batches(spark)
    sink = CustomerRfmSink(os.path.join(scratch, "rfm"))
    sink(first, 0)
    sink(second, 1)
    once = {r.customer_id: (r.frequency, r.monetary) for r in sink.current(spark).collect()}
    sink(second, 1)  # the batch is replayed after a failure before its commit was recorded
    twice = {r.customer_id: (r.frequency, r.monetary) for r in sink.current(spark).collect()}
    assert once == twice
    assert once[2] == (2, Decimal("18.00")) and once[5] == (2, Decimal("5.00"))
    assert len(once) == 7


def test_monthly_sink_replay_is_idempotent(spark, scratch):
    first, second = _raw_batches(spark)
    sink = MonthlyRevenueSink(os.path.join(scratch, "monthly"))
    sink(second, 0)  # arrival order does not matter
    sink(first, 1)
    sink(first, 1)
    got = sorted((r.year, r.month, r.revenue) for r in sink.current(spark).collect())
    exp = sorted((r.year, r.month, r.revenue) for r in reports.revenue_by_month(cleaning.analysis_lines(golden_raw(spark))).collect())
    assert got == exp
