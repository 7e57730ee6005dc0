import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.operators import profiling


def test_spearman_matches_pandas_with_pairwise_nulls(spark):
    rng = np.random.default_rng(4)
    n = 400
    pdf = pd.DataFrame({
        "a": rng.integers(0, 10, n).astype(float),
        "b": rng.normal(size=n).round(1),
        "c": rng.integers(0, 3, n).astype(float),
        "k": np.where(rng.random(n) < 0.3, np.nan, rng.integers(0, 50, n)),
        "const": np.ones(n),
    })
    pdf["b"] = pdf["b"] + pdf["a"] * 0.3
    cols = list(pdf.columns)
    got = profiling.spearman_matrix(spark.createDataFrame(pdf), cols).toPandas()
    exp = pdf.corr(method="spearman")
    assert len(got) == len(cols) ** 2
    for r in got.itertuples():
        e = exp.loc[r.col_a, r.col_b]
        if "const" in (r.col_a, r.col_b):
            assert r.rho is None or np.isnan(r.rho)
        else:
            assert abs(r.rho - e) < 1e-9, (r.col_a, r.col_b, r.rho, e)


def test_density_curve_matches_brute_force(spark):
    rng = np.random.default_rng(9)
    x = rng.integers(0, 30, 300).astype(float)
    df = spark.createDataFrame(pd.DataFrame({"v": x, "flat": np.full(300, 2.0)}))
    got = profiling.density_curve(df, ["v", "flat"], 50).toPandas()
    g = got[got.column_name == "v"].sort_values("point_no")
    h = x.std(ddof=1) * len(x) ** (-0.2)
    grid = np.linspace(x.min(), x.max(), 50)
    dens = np.exp(-0.5 * ((grid[:, None] - x[None, :]) / h) ** 2).sum(axis=1) / (len(x) * h * np.sqrt(2 * np.pi))
    assert np.allclose(g.x.to_numpy(), grid) and np.allclose(g.density.to_numpy(), dens)
    assert got[got.column_name == "flat"].density.isna().all()


def test_log_magnitude_histogram_matches_numpy_auto_bins(spark):
    rng = np.random.default_rng(8)
    q = rng.integers(-50, 500, 3000)
    df = spark.createDataFrame(pd.DataFrame({"quantity": q, "price": rng.random(3000) * 10, "revenue": q * 1.5}))
    got = profiling.log_magnitude_histogram(df).toPandas()
    for c, v in [("quantity", q), ("revenue", q * 1.5)]:
        counts, edges = np.histogram(np.log1p(np.abs(v)), bins="auto")
        g = got[got.column_name == c].sort_values("bin")
        assert len(g) == len(counts), c
        assert (g["count"].to_numpy() == counts).all(), c
        assert np.allclose(g.bin_lo.to_numpy(), edges[:-1])


def test_equal_width_histogram(spark):
    df = spark.createDataFrame(pd.DataFrame({"a": [0.0, 1.0, 2.0, 3.0], "b": [5.0] * 4}))
    got = profiling.equal_width_histogram(df, ["a", "b"], 3).toPandas().sort_values(["column_name", "bin"])
    assert list(got[got.column_name == "a"]["count"]) == [1, 1, 2]
    assert list(got[got.column_name == "b"]["count"]) == [0, 4, 0]


def test_box_stats_whiskers(spark):
    df = spark.createDataFrame(pd.DataFrame({"g": [1] * 6, "x": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0]}))
    r = profiling.box_stats(df, ["g"], ["x"]).first()
    assert (r.q1, r.median, r.q3) == (2.25, 3.5, 4.75)
    assert (r.low, r.high, r.outliers) == (1.0, 5.0, 1)


def test_duplicate_count_and_rows(spark):
    rows = [("1", "A", "MUG", 1), ("1", "A", "MUG ", 1), ("1", "A", "MUG", 1), ("2", None, None, 3), ("2", None, None, 3)]
    df = spark.createDataFrame(rows, "invoice string, stock_code string, description string, quantity int")
    got = {r.stage: r.duplicates for r in profiling.duplicate_count(df).collect()}
    assert got == {"raw": 2, "stripped": 3}
    copies = sorted((r.invoice, r.copies) for r in profiling.duplicate_rows(df).collect())
    assert copies == [("1", 2), ("1", 2), ("2", 2), ("2", 2)]


def test_column_profile_counts_nan_as_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = {r.column_name: (r.ordinal, r.data_type, r.rows, r.nulls) for r in profiling.column_profile(df).collect()}
    assert got == {"x": (1, "double", 3, 2), "s": (2, "string", 3, 1)}
