import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from ledgerlens.functions.scoring import ntile_of_rank
from ledgerlens.operators.approx import approx_scores, ntile_starts
from ledgerlens.operators.reports import approx_customers_by_country, approx_line_revenue_quantiles


def test_ntile_starts():
    assert ntile_starts(7) == [3, 5, 6, 7]
    assert ntile_starts(10) == [3, 5, 7, 9]


def test_approx_scores_within_rank_error(spark):
    rng = np.random.default_rng(12)
    n = 20000
    pdf = pd.DataFrame({
        "customer_id": rng.permutation(n) + 1000,
        "recency": rng.integers(0, 60, n),
        "frequency": np.where(rng.random(n) < 0.4, 1, rng.integers(1, 30, n)),
        "monetary": rng.normal(100, 50, n).round(2),
    })
    df = spark.createDataFrame(pdf).withColumn("monetary", F.col("monetary").cast("decimal(20,2)"))
    got = approx_scores(df).toPandas().set_index("customer_id")
    for m in ["recency", "frequency", "monetary"]:
        order = pdf.sort_values([m, "customer_id"]).customer_id.to_numpy()
        rank = pd.Series(np.arange(1, n + 1), index=order)
        q, r = divmod(n, 5)
        tile = np.where(rank <= r * (q + 1), (rank - 1) // (q + 1) + 1, r + (rank - 1 - r * (q + 1)) // q + 1)
        exact = pd.Series(6 - tile if m == "recency" else tile, index=order)
        diff = (got.loc[order, f"{m}_score"].to_numpy() - exact.to_numpy())
        bounds = np.array(ntile_starts(n))
        near = np.min(np.abs(rank.to_numpy()[:, None] - bounds[None, :]), axis=1) <= 0.001 * n
        assert (np.abs(diff) <= 1).all()
        assert (diff[~near] == 0).all(), m
        sizes = got[f"{m}_score"].value_counts()
        assert (np.abs(sizes - n / 5) <= 0.002 * n + 1).all()


def test_approx_line_revenue_quantiles_rank_bound(spark):
    rng = np.random.default_rng(13)
    v = rng.integers(-100, 1000, 50000) / 10.0
    df = spark.createDataFrame(pd.DataFrame({"revenue": v}))
    got = approx_line_revenue_quantiles(df).toPandas()
    s = np.sort(v)
    n = len(v)
    for r in got.itertuples():
        lo = np.searchsorted(s, r.value, "left") + 1
        hi = np.searchsorted(s, r.value, "right")
        assert lo <= hi, "value must occur in the data"
        assert lo - 0.001 * n <= r.p * n <= hi + 0.001 * n


def test_approx_customers_by_country(spark):
    rows = [("UK", i) for i in range(5000)] + [("FR", i % 40) for i in range(400)] + [("NL", None)] * 3
    df = spark.createDataFrame(rows, "country string, customer_id long")
    got = {r.country: r.customers for r in approx_customers_by_country(df).collect()}
    assert got["NL"] == 0 and abs(got["UK"] - 5000) <= 250 and abs(got["FR"] - 40) <= 2
