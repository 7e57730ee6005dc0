"""Properties: partitioning never changes results; score tiles are balanced; money adds up."""

import os

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerlens.functions.scoring import ntile_of_rank
from ledgerlens.operators import cleaning, features
from ledgerlens.operators.ranking import exact_quantiles
from tests.fixtures import golden_raw


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_features_do_not_depend_on_partitioning(spark):
    raw = golden_raw(spark)
    results = []
    for parts in (1, 3, 7):
        lines = cleaning.customer_lines(cleaning.base_ledger(cleaning.analysis_lines(raw.repartition(parts))))
        results.append(_rows(features.rfm_features(lines.repartition(parts))))
    assert results[0] == results[1] == results[2]


def test_quantiles_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(21)
    df = spark.createDataFrame(pd.DataFrame({"g": rng.integers(0, 3, 700), "x": rng.integers(0, 40, 700).astype(float)}))
    got = [_rows(exact_quantiles(df.repartition(p), "x", {"a": 0.1, "b": 0.5, "c": 0.9}, ["g"])) for p in (1, 4, 9)]
    assert got[0] == got[1] == got[2]


@settings(max_examples=25, deadline=None)
@given(st.integers(min_value=1, max_value=400))
def test_tiles_balanced_and_larger_first(n):
    ranks = np.arange(1, n + 1)
    q, m = divmod(n, 5)
    tiles = np.where(ranks <= m * (q + 1), (ranks - 1) // (q + 1) + 1, m + (ranks - 1 - m * (q + 1)) // max(q, 1) + 1)
    sizes = [int((tiles == t).sum()) for t in range(1, 6) if (tiles == t).any()]
    assert max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)


def test_tile_expression_balanced_on_spark(spark):
    n = 1003
    df = spark.range(1, n + 1).select(ntile_of_rank(F.col("id"), F.lit(n)).alias("t"))
    sizes = [r["count"] for r in df.groupBy("t").count().orderBy("t").collect()]
    assert sizes == [201, 201, 201, 200, 200]


def test_monetary_sums_to_line_revenue(spark, data_dir):
    raw = spark.read.parquet(os.path.join(data_dir, "sf0.001", "invoice_lines.parquet"))
    lines = cleaning.customer_lines(cleaning.base_ledger(cleaning.analysis_lines(raw)))
    feats = features.rfm_features(lines)
    assert feats.agg(F.sum("monetary")).first()[0] == lines.agg(F.sum("revenue")).first()[0]
    assert feats.where(F.col("segment").isNull()).count() == 0
    assert feats.groupBy("customer_id").count().where("count > 1").count() == 0


def test_results_do_not_depend_on_session_time_zone(spark):
    from ledgerlens.operators import reports

    raw = golden_raw(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    out = []
    for zone in ("UTC", "America/New_York", "Europe/London"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            a = cleaning.analysis_lines(raw)
            lines = cleaning.customer_lines(cleaning.base_ledger(a))
            out.append((_rows(features.rfm_features(lines)), _rows(reports.extreme_lines(a, 3)), _rows(a)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert out[0] == out[1] == out[2]
