from pyspark.sql import functions as F

from ledgerlens.operators import cleaning
from tests.fixtures import ts


def test_lines_of_an_invoice_are_compared_in_one_task(spark):
    # made up for the test: 40 invoices of 30 lines, every line twice and far from its copy
    rows = [(f"{i % 40}", f"{i % 1200}", ts("2022-01-01 10:00:00"), None) for i in range(2400)]
    lines = spark.createDataFrame(rows, "invoice string, stock_code string, invoice_date timestamp_ntz, country string")
    kept = cleaning.drop_duplicate_lines(lines).withColumn("task", F.spark_partition_id())
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small partitions stay apart
    try:
        invoices = kept.groupBy("invoice").agg(F.count("*").alias("lines"), F.count_distinct("task").alias("tasks")).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(invoices) == 40 and {(r.lines, r.tasks) for r in invoices} == {(30, 1)}


def test_duplicates_of_any_columns(spark):
    rows = spark.createDataFrame([(1, None), (1, None), (2, "a")], "n int, text string")
    assert sorted(map(tuple, cleaning.drop_duplicate_lines(rows).collect())) == [(1, None), (2, "a")]


def test_large_ledgers_are_compared_by_more_tasks(spark, monkeypatch):
    # made up for the test: 600 lines, every one twice
    rows = [(f"{i % 60}", f"{i % 600}") for i in range(1200)]
    lines = spark.createDataFrame(rows, "invoice string, stock_code string")
    monkeypatch.setattr(cleaning, "LINES_PER_TASK", 60)
    kept = cleaning.drop_duplicate_lines(lines, 1200)
    assert kept.rdd.getNumPartitions() == 20
    assert sorted(map(tuple, kept.collect())) == sorted(set(rows))
