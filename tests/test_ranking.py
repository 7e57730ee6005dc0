import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerlens.functions.scoring import ntile_of_rank, qcut_of_rank
from ledgerlens.operators.ranking import add_rank, exact_quantiles, ordered_positions


def test_tile_formulas_small_cases(spark):
    df = spark.range(1, 8).select(F.col("id").alias("r"), F.lit(7).alias("n"))
    got = df.select(ntile_of_rank(F.col("r"), F.col("n")).alias("t"), qcut_of_rank(F.col("r"), F.col("n")).alias("q")).collect()
    assert [r.t for r in got] == [1, 1, 2, 2, 3, 4, 5]
    assert [r.q for r in got] == [1, 1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5, 6, 9, 11, 24, 25, 26, 119])
def test_ntile_formula_matches_sql_ntile(spark, n):
    df = spark.range(1, n + 1).withColumn("n", F.lit(n))
    got = df.select(
        ntile_of_rank(F.col("id"), F.col("n")).alias("mine"), F.ntile(5).over(Window.orderBy("id")).alias("sql")
    ).collect()
    assert all(r.mine == r.sql for r in got)


def test_qcut_formula_matches_pandas(spark):
    for n in [2, 3, 7, 10, 57, 200]:
        ranks = np.arange(1, n + 1)
        expected = pd.qcut(ranks, 5, labels=False, duplicates="drop") + 1 if n >= 5 else None
        rows = spark.range(1, n + 1).select(qcut_of_rank(F.col("id"), F.lit(n)).alias("q")).collect()
        got = np.array([r.q for r in rows])
        if expected is not None:
            assert (got == expected).all(), n


def test_ntile_and_qcut_disagree_on_three_ranks_at_5847(spark):
    n = 5847
    df = spark.range(1, n + 1).select(
        ntile_of_rank(F.col("id"), F.lit(n)).alias("a"), qcut_of_rank(F.col("id"), F.lit(n)).alias("b")
    )
    assert df.where("a != b").count() == 3


def test_distributed_rank_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"k": np.arange(3000), "m": rng.integers(0, 20, 3000)})
    # one metric value holds a third of the rows
    pdf.loc[:999, "m"] = 5
    df = spark.createDataFrame(pdf).repartition(7)
    got = add_rank(df, "m", "k", "r").toPandas().sort_values("k")
    expected = pdf.sort_values(["m", "k"]).assign(r=np.arange(1, 3001)).sort_values("k")
    assert (got["r"].to_numpy() == expected["r"].to_numpy()).all()
    assert (got["_total"] == 3000).all()


def test_weighted_grouped_positions(spark):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 500), "v": rng.normal(size=500), "w": rng.integers(1, 9, 500)})
    pdf = pdf.drop_duplicates(["g", "v"])
    got = ordered_positions(
        spark.createDataFrame(pdf), ["v"], weight="w", group_by=["g"], partitions=5
    ).toPandas()
    got = got.sort_values(["g", "v"])
    exp = pdf.sort_values(["g", "v"]).copy()
    exp["pos"] = exp.groupby("g")["w"].cumsum() - exp["w"]
    exp["tot"] = exp.groupby("g")["w"].transform("sum")
    assert (got["_pos"].to_numpy() == exp["pos"].to_numpy()).all()
    assert (got["_total"].to_numpy() == exp["tot"].to_numpy()).all()


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame({"g": rng.integers(0, 3, 2000), "x": rng.integers(-50, 50, 2000) / 4.0})
    got = exact_quantiles(
        spark.createDataFrame(pdf), "x", {"q1": 0.25, "med": 0.5, "q3": 0.75}, ["g"]
    ).toPandas()
    for _, row in got.iterrows():
        vals = pdf.loc[pdf.g == row.g, "x"].to_numpy()
        q = np.percentile(vals, [25, 50, 75])
        assert np.allclose([row.q1, row.med, row.q3], q)
        assert row._n == len(vals)


def test_quartiles_of_one_to_four(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    r = exact_quantiles(df, "x", {"a": 0.25, "b": 0.5, "c": 0.75}).first()
    assert (r.a, r.b, r.c) == (1.75, 2.5, 3.25)
