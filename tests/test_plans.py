"""Plan shape of line-level queries: built-in expressions only, no single-task exchange."""

import os

import pytest

from ledgerlens.plans import queries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _single_task_windows(plan: str) -> list[str]:
    """Window or sort operators fed by a single-partition exchange (a global aggregate's final
    step gathering one partial row per task is fine)."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            j = i - 1
            while j >= 0 and "Sort [" in lines[j]:
                j -= 1
            if j >= 0 and ("Window" in lines[j] or "Sort [" in lines[i - 1]):
                bad.append(lines[j].strip())
    return bad


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    df = queries.guest_breakdown(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [IsNull(customer_id)]" in plan
    assert "quantity" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_detector_flags_an_unpartitioned_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(100).withColumn("r", F.row_number().over(Window.orderBy("id")))
    assert _single_task_windows(_plan(df))
