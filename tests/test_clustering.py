import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import clustering as cl

Z = cl.Z


def _points(spark, xs, labels=None):
    rows = [(i + 1, float(x), 0.0, 0.0) for i, x in enumerate(xs)]
    df = spark.createDataFrame(rows, "customer_id long, z_recency double, z_log_frequency double, z_log_monetary double")
    if labels is not None:
        lab = spark.createDataFrame([(i + 1, int(c)) for i, c in enumerate(labels)], "customer_id long, cluster int")
        df = df.join(lab, "customer_id")
    return df


def test_standardize_uses_population_deviation(spark):
    feats = spark.createDataFrame([(i, r, 0, 0.0) for i, r in enumerate([0, 1, 4, 6])], "customer_id long, recency int, frequency long, monetary double")
    z = cl.standardize(feats).orderBy("customer_id").toPandas()
    x = np.array([0, 1, 4, 6.0])
    assert np.allclose(z.z_recency, (x - x.mean()) / 2.384848, atol=1e-6)
    assert (z.z_log_frequency == 0).all() and (z.z_log_monetary == 0).all()


def test_exact_silhouette_small_case(spark):
    pts = _points(spark, [0, 1, 4, 6], [0, 0, 1, 1])
    per = cl.silhouette(pts, 2)
    assert abs(cl.mean_silhouette(per) - 0.653734) < 1e-6


def test_silhouette_equals_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(120, 3))
    lab = rng.integers(0, 3, 120)
    rows = [(i, *map(float, x[i]), int(lab[i])) for i in range(120)]
    df = spark.createDataFrame(rows, "customer_id long, z_recency double, z_log_frequency double, z_log_monetary double, cluster int")
    got = cl.silhouette(df, 3).toPandas().sort_values("customer_id")
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(120):
        own = lab == lab[i]
        a = d[i, own].sum() / (own.sum() - 1) if own.sum() > 1 else 0.0
        b = min(d[i, lab == c].mean() for c in range(3) if c != lab[i])
        s.append(0.0 if own.sum() == 1 else (b - a) / max(a, b))
    assert np.allclose(got.s.to_numpy(), np.array(s))
    sampled = cl.sampled_silhouette(df, 3, size=1000).first()
    assert sampled.anchors == 120 and abs(sampled.silhouette - np.mean(s)) < 1e-12


def test_kmeans_two_clusters_inertia(spark):
    pts = _points(spark, [0, 1, 4, 6])
    res = cl.fit_kmeans(pts, 2, starts=3)
    assert abs(res.inertia - 2.5) < 1e-9


def test_kmeans_recovers_planted_clusters_and_nearest_mean(spark):
    rng = np.random.default_rng(1)
    centers = np.array([[0, 0, 0], [6, 6, 0], [0, 6, 6]], dtype=float)
    x = np.vstack([c + rng.normal(scale=0.5, size=(60, 3)) for c in centers])
    rows = [(i, *map(float, x[i])) for i in range(len(x))]
    df = spark.createDataFrame(rows, "customer_id long, z_recency double, z_log_frequency double, z_log_monetary double")
    res = cl.fit_kmeans(df, 3, starts=5)
    lab = res.labels.toPandas().sort_values("customer_id")
    groups = lab.cluster.to_numpy().reshape(3, 60)
    assert all(len(set(g)) == 1 for g in groups) and len({g[0] for g in groups}) == 3
    pts = lab[Z].to_numpy()
    means = np.vstack([pts[lab.cluster.to_numpy() == c].mean(axis=0) for c in range(3)])
    nearest = ((pts[:, None, :] - means[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest == lab.cluster.to_numpy()).all()
    inertia = ((pts - means[lab.cluster.to_numpy()]) ** 2).sum()
    assert abs(inertia - res.inertia) < 1e-6


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 3)) @ np.array([[2, 0.5, 0], [0, 1, 0.3], [0, 0, 0.2]])
    x = x - x.mean(axis=0)
    df = spark.createDataFrame([(i, *map(float, x[i])) for i in range(300)], "customer_id long, z_recency double, z_log_frequency double, z_log_monetary double")
    vals, vecs = np.linalg.eigh(np.cov(x.T, bias=True))
    order = np.argsort(vals)[::-1]
    got = cl.pca_projection(df).orderBy("customer_id").toPandas()
    for c in range(2):
        v = vecs[:, order[c]]
        v = v if v[np.argmax(np.abs(v))] > 0 else -v
        assert np.allclose(got[f"pc{c + 1}"].to_numpy(), x @ v, atol=1e-9)
    a, b, e = cl.pca_variance(df)
    assert abs(a - vals[order[0]] / vals.sum()) < 1e-9 and abs(e - a - b) < 1e-12
    assert np.var(got.pc1) >= np.var(got.pc2)


def test_select_k_floor():
    assert cl.select_k([(2, 1.0, 0.5), (3, 1.0, 0.4), (4, 1.0, 0.5)]) == (2, 3)
    assert cl.select_k([(2, 1.0, 0.1), (3, 1.0, 0.4), (4, 1.0, 0.4)]) == (3, 3)
    assert cl.select_k([(2, 1.0, 0.1), (5, 1.0, 0.6)]) == (5, 5)


def test_name_clusters_positional(spark):
    rows = [(1, 10, 5, "100.00", 0), (2, 12, 6, "120.00", 0), (3, 300, 1, "5.00", 1), (4, 50, 2, "40.00", 2)]
    seg = spark.createDataFrame(rows, "customer_id long, recency int, frequency long, monetary string, cluster int").withColumn(
        "monetary", F.col("monetary").cast("decimal(20,2)")
    )
    got = {r.cluster: (r.value_rank, r.segment_name) for r in cl.name_clusters(seg).collect()}
    assert got == {0: (3, "Champions"), 2: (6, "Loyal Customers"), 1: (9, "Potential Loyalists")}


def test_model_input_validates(spark):
    feats = spark.createDataFrame(
        [(1, 5, 2, "10.00"), (2, None, 1, "3.00"), (3, 4, -1, "2.00"), (4, 3, 1, "-1.00"), (5, 2, 0, "-0.50")],
        "customer_id long, recency int, frequency long, monetary string",
    ).withColumn("monetary", F.col("monetary").cast("decimal(20,2)"))
    rows, dropped = cl.model_input(feats)
    assert sorted(r.customer_id for r in rows.collect()) == [1, 5] and dropped == 2
    with pytest.raises(cl.MissingColumnsError, match="frequency"):
        cl.model_input(feats.drop("frequency"))


def test_cluster_reports(spark):
    pdf = pd.DataFrame({"customer_id": range(10), "recency": [1, 2, 3, 4, 100, 5, 6, 7, 8, 9], "frequency": [1] * 10,
                        "monetary": [1.0] * 10, "cluster": [0] * 5 + [1] * 5})
    seg = spark.createDataFrame(pdf).withColumn("monetary", F.col("monetary").cast("decimal(20,2)"))
    sizes = {r.cluster: (r.customers, r.share_pct) for r in cl.cluster_sizes(seg).collect()}
    assert sizes == {0: (5, 50.0), 1: (5, 50.0)}
    prof = {r.cluster: r for r in cl.cluster_profile(seg).collect()}
    assert prof[0].recency_median == 3.0 and prof[1].recency_mean == 7.0
    box = {(r.cluster, r.metric): r for r in cl.rfm_box_stats(seg).collect()}
    b = box[(0, "recency")]
    assert (b.q1, b.median, b.q3, b.low, b.high, b.outliers) == (2.0, 3.0, 4.0, 1.0, 4.0, 1)
