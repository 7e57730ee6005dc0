"""Customer segmentation: model input, scaling, k-means, silhouette, PCA and naming.

The model space is recency, ln(1 + frequency) and ln(1 + monetary), each
z-scored with the population standard deviation. k-means runs from several
starts in shared passes and ends with exact Lloyd steps, so each customer sits
with its nearest cluster mean. Only centroids and k-sized statistics reach the
driver.
"""

from __future__ import annotations

import logging
import math
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.scoring import CLUSTER_NAMES
from ledgerlens.runtime import freeze

log = logging.getLogger("ledgerlens.segmentation")

RFM = ["recency", "frequency", "monetary"]
Z = ["z_recency", "z_log_frequency", "z_log_monetary"]


class MissingColumnsError(ValueError):
    """The feature table lacks a column the model needs."""


def model_input(feats: DataFrame, key: str = "customer_id") -> tuple[DataFrame, int]:
    """Validated model rows and the number of non-null rows dropped as out of range.

    Raises when recency, frequency or monetary is absent. Rows with a null in
    any of them are dropped; then frequency >= 0 and monetary > -1 are kept so
    that ln(1 + x) is defined.
    """
    missing = [c for c in RFM if c not in feats.columns]
    if missing:
        raise MissingColumnsError(f"feature table lacks required columns: {', '.join(missing)}")
    nonnull = feats.select(key, *RFM).dropna(subset=RFM)
    in_range = (F.col("frequency") >= 0) & (F.col("monetary") > -1)
    dropped = int(nonnull.agg(F.count_if(~in_range).alias("dropped")).first()["dropped"])
    log.info("model input: %d rows with frequency < 0 or monetary <= -1 dropped as out of range", dropped)
    return nonnull.where(in_range), dropped


def log_inputs(df: DataFrame) -> DataFrame:
    """Raw model inputs: recency as is, frequency and monetary as ln(1 + x)."""
    return df.select(
        "*",
        F.col("recency").cast("double").alias("_x0"),
        F.log1p(F.col("frequency").cast("double")).alias("_x1"),
        F.log1p(F.col("monetary").cast("double")).alias("_x2"),
    )


def scaling(df: DataFrame) -> tuple[list[float], list[float]]:
    """Mean and population deviation of each model input."""
    x = log_inputs(df)
    stats = x.agg(*[f(c) for f in (F.avg, F.stddev_pop) for c in ("_x0", "_x1", "_x2")]).first()
    return [v or 0.0 for v in stats[:3]], [v or 0.0 for v in stats[3:]]


def scaled(df: DataFrame, means: list[float], deviations: list[float], key: str = "customer_id", keep: list[str] | None = None) -> DataFrame:
    """Model inputs less ``means`` and over ``deviations``; a column whose deviation is 0 becomes 0."""
    cols = [
        ((F.col(f"_x{i}") - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)).alias(z) for i, (z, mean, sd) in enumerate(zip(Z, means, deviations))
    ]
    return log_inputs(df).select(key, *(keep or []), *cols)


def standardize(df: DataFrame, key: str = "customer_id", keep: list[str] | None = None) -> DataFrame:
    """z-score each model input with its mean and population deviation; a constant column becomes 0."""
    return scaled(df, *scaling(df), key, keep)


def nearest(centers: np.ndarray) -> Column:
    """Index of the nearest centre (squared Euclidean) as a column expression; ties go to the lower index."""
    best = None
    for j, c in enumerate(centers):
        d = sum((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(Z))
        cand = F.struct(d.alias("d"), F.lit(j).alias("j"))
        best = cand if best is None else F.least(best, cand)
    return best["j"].cast("int")


def inertia(labelled: DataFrame, means: np.ndarray) -> float:
    """Sum of squared Euclidean distances to the assigned cluster means."""
    expr = None
    for j, c in enumerate(means):
        d = sum((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(Z))
        term = F.when(F.col("cluster") == j, d)
        expr = term if expr is None else F.coalesce(expr, term)
    return float(labelled.agg(F.sum(expr)).first()[0] or 0.0)


class KMeansResult:
    def __init__(self, k: int, labels: DataFrame, means: np.ndarray, inertia: float):
        self.k, self.labels, self.means, self.inertia = k, labels, means, inertia


def _label_col(k: int) -> str:
    return f"cluster_k{k}"


def _means_all(labelled: DataFrame, ks) -> dict[int, np.ndarray]:
    """Cluster means of every labelling in one aggregation (sum of k rows)."""
    long = labelled.select(
        *Z, F.explode(F.array(*[F.struct(F.lit(k).alias("k"), F.col(_label_col(k)).alias("c")) for k in ks])).alias("l")
    )
    rows = long.groupBy("l.k", "l.c").agg(*[F.avg(z).alias(z) for z in Z]).collect()
    means = {k: np.full((k, 3), np.nan) for k in ks}
    for r in rows:
        means[r.k][r.c] = [r[z] for z in Z]
    return means


def _inertia_all(labelled: DataFrame, means: dict[int, np.ndarray]) -> dict[int, float]:
    aggs = []
    for k, m in means.items():
        expr = None
        for j, c in enumerate(m):
            d = sum((F.col(z) - F.lit(float(c[i]))) ** 2 for i, z in enumerate(Z))
            term = F.when(F.col(_label_col(k)) == j, d)
            expr = term if expr is None else F.coalesce(expr, term)
        aggs.append(F.sum(expr).alias(f"i{k}"))
    row = labelled.agg(*aggs).first()
    return {k: float(row[f"i{k}"] or 0.0) for k in means}


def fit_kmeans_sweep(z: DataFrame, ks, starts: int = 10, seed: int = 42, max_iter: int = 300, key: str = "customer_id") -> dict[int, KMeansResult]:
    """For every k, the best of ``starts`` k-means++ starts by inertia, all fitted in shared passes.

    Each k's winner labels the points with its nearest centres; exact Lloyd
    steps (all k in the same passes) then run until no label changes, so every
    point's own cluster mean is its nearest mean. ``z`` should be persisted.
    """
    from ledgerlens.operators.kmeans import fit_many, lloyd

    ks = list(ks)
    models = [(k, s) for k in ks for s in range(starts)]
    fits = fit_many(z, Z, models, seed=seed, max_iter=max_iter, key_col=key)
    centers = {}
    for k in ks:
        cands = [(f["inertia"], s, f) for (kk, s), f in zip(models, fits) if kk == k and f["sizes"] is not None and (f["sizes"] > 0).all()]
        if not cands:
            cands = [(f["inertia"], s, f) for (kk, s), f in zip(models, fits) if kk == k]
        centers[k] = min(cands, key=lambda t: (t[0], t[1]))[2]["centers"]
    # carry each winner on to a fixed point, so the exact check below rarely moves a label
    polished = lloyd(z.select(*Z), Z, [centers[k] for k in ks], tol=1e-24, max_iter=max_iter)
    for k, f in zip(ks, polished):
        if f["sizes"] is not None and (f["sizes"] > 0).all():
            centers[k] = f["centers"]
    labelled = freeze(z.select(key, *Z, *[nearest(centers[k]).alias(_label_col(k)) for k in ks]))
    for _ in range(max_iter):
        means = _means_all(labelled, ks)
        usable = [k for k in ks if not np.isnan(means[k]).any()]
        relabelled = freeze(
            labelled.select(
                key, *Z,
                *[(nearest(means[k]) if k in usable else F.col(_label_col(k))).alias(_label_col(k)) for k in ks],
                *[F.col(_label_col(k)).alias(f"_old{k}") for k in ks],
            )
        )
        changed = F.lit(False)
        for k in ks:
            changed = changed | (F.col(_label_col(k)) != F.col(f"_old{k}"))
        moved = relabelled.where(changed).limit(1).count()
        labelled = relabelled.drop(*[f"_old{k}" for k in ks])
        if not moved:
            break
    else:
        log.warning("k-means labels were still moving after %d refinement steps", max_iter)
    means = _means_all(labelled, ks)
    inertias = _inertia_all(labelled, means)
    out = {}
    for k in ks:
        labels = labelled.select(key, *Z, F.col(_label_col(k)).alias("cluster"))
        out[k] = KMeansResult(k, labels, means[k], inertias[k])
    out["_labelled"] = labelled
    return out


def fit_kmeans(z: DataFrame, k: int, starts: int = 10, seed: int = 42, max_iter: int = 300) -> KMeansResult:
    """Best of ``starts`` k-means++ starts for one k (see :func:`fit_kmeans_sweep`)."""
    return fit_kmeans_sweep(z, [k], starts, seed, max_iter)[k]


#: Points of a block in a silhouette pass; a task compares two blocks.
SILHOUETTE_BLOCK = 16_000
#: Of two blocks, so many points of each have their distances in memory at a time.
SILHOUETTE_TILE = 250


def _distance_sums(ks: list[int], key: str):
    """For two blocks of points: a row per anchor with its summed distances to each cluster of each labelling."""

    def fn(anchors, points):
        import pandas as pd

        a, p = anchors[Z].to_numpy(dtype=float), points[[f"to_{z}" for z in Z]].to_numpy(dtype=float)
        member = np.hstack([np.eye(k)[points[f"to_{_label_col(k)}"].to_numpy(dtype=np.int64)].reshape(-1, k) for k in ks])
        sums = np.zeros((len(a), member.shape[1]))
        for i, j in product(range(0, len(a), SILHOUETTE_TILE), range(0, len(p), SILHOUETTE_TILE)):
            one, other = a[i : i + SILHOUETTE_TILE], p[j : j + SILHOUETTE_TILE]
            d = np.zeros((len(one), len(other)))
            for x in range(len(Z)):
                away = np.subtract.outer(one[:, x], other[:, x])
                d += np.multiply(away, away, out=away)
            sums[i : i + len(one)] += np.sqrt(d, out=d) @ member[j : j + len(other)]
        labels = anchors[[key, *[_label_col(k) for k in ks]]].reset_index(drop=True)
        return pd.concat([labels, pd.DataFrame(sums, columns=_sum_columns(ks))], axis=1)

    return fn


def _sum_columns(ks: list[int]) -> list[str]:
    return [f"d{k}_{c}" for k in ks for c in range(k)]


def silhouettes_all(labelled: DataFrame, ks, key: str = "customer_id", anchors: DataFrame | None = None) -> DataFrame:
    """Euclidean silhouette of every anchor for several labellings (columns ``cluster_k<k>``) in one pass.

    Anchors default to all points. Both sides are dealt by hash to blocks of bounded size,
    each pair of blocks is compared in one task, and only a row of sums per anchor leaves it.
    """
    ks = list(ks)
    labels = [_label_col(k) for k in ks]
    columns = [key, *Z, *labels]
    anchors = (labelled if anchors is None else anchors).select(*columns)
    points = labelled.select(*[F.col(c).alias(f"to_{c}") for c in columns])
    sides = anchors.count(), points.count()
    # small tables are cut further, so that there is work for many tasks
    rows, cols = (max(1, math.ceil(n / SILHOUETTE_BLOCK), min(8, n // 2000)) for n in sides)

    def dealt(side: DataFrame, name: str, own: str, n: int, other: str, m: int) -> DataFrame:
        block = F.pmod(F.xxhash64(name), F.lit(n)).cast("int")
        return side.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1))))

    left = dealt(anchors, key, "_row", rows, "_col", cols).groupBy("_row", "_col")
    right = dealt(points, f"to_{key}", "_col", cols, "_row", rows).groupBy("_row", "_col")
    schema = ", ".join([f"{key} long", *[f"{c} int" for c in labels], *[f"{c} double" for c in _sum_columns(ks)]])
    parts = left.cogroup(right).applyInPandas(_distance_sums(ks, key), schema)
    # dealt by key alone, which serves every grouping below; an anchor has one row for each block of points
    sums = parts.repartition(key).groupBy(key, *labels).agg(*[F.sum(c).alias(c) for c in _sum_columns(ks)], (F.count("*") / cols).alias("copies"))
    sizes = labelled.agg(*[F.count_if(F.col(_label_col(k)) == c).alias(f"d{k}_{c}") for k in ks for c in range(k)]).first()
    each = [
        F.struct(F.lit(k).alias("k"), F.col(_label_col(k)).alias("cluster"), F.lit(c).alias("cluster_to"), F.col(f"d{k}_{c}").alias("dsum"), (F.lit(sizes[f"d{k}_{c}"]) * F.col("copies")).alias("cnt"))
        for k in ks
        for c in range(k)
    ]
    j = sums.select(key, F.explode(F.array(*each)).alias("s")).select(key, "s.*")
    j = j.groupBy("k", key, "cluster", "cluster_to").agg(F.sum("dsum").alias("dsum"), F.sum("cnt").alias("cnt"))
    own = F.col("cluster_to") == F.col("cluster")
    per = j.groupBy("k", key, "cluster").agg(
        F.max(F.when(own, F.col("dsum"))).alias("own_sum"),
        F.max(F.when(own, F.col("cnt"))).alias("own_n"),
        F.min(F.when(~own & (F.col("cnt") > 0), F.col("dsum") / F.col("cnt"))).alias("b"),
    )
    a = F.when(F.col("own_n") > 1, F.col("own_sum") / (F.col("own_n") - 1)).otherwise(F.lit(0.0))
    out = per.select("k", key, "cluster", a.alias("a"), "b", "own_n")
    sil = F.when((F.col("own_n") <= 1) | F.col("b").isNull(), F.lit(0.0)).otherwise(
        F.try_divide(F.col("b") - F.col("a"), F.greatest(F.col("a"), F.col("b")))
    )
    return out.select("k", key, "cluster", "a", "b", F.coalesce(sil, F.lit(0.0)).alias("s"))


def silhouette(labelled: DataFrame, k: int, key: str = "customer_id") -> DataFrame:
    """Exact Euclidean silhouette (a, b, s) of every point: all pairs count."""
    return silhouettes_all(labelled.withColumnRenamed("cluster", _label_col(k)), [k], key).drop("k")


def sample_anchors(labelled: DataFrame, size: int = 20_000, key: str = "customer_id") -> DataFrame:
    """A fixed sample chosen by a hash of the key alone: the ``size`` smallest hashes."""
    return labelled.orderBy(F.xxhash64(F.col(key)), F.col(key)).limit(size)


def sampled_silhouette(labelled: DataFrame, k: int, size: int = 20_000, key: str = "customer_id") -> DataFrame:
    """Mean silhouette over a fixed hash sample of anchors, each scored against all points.

    With at most ``size`` points every point is an anchor and the value is exact.
    """
    one = labelled.withColumnRenamed("cluster", _label_col(k))
    per = silhouettes_all(one, [k], key, anchors=sample_anchors(one, size, key))
    return per.agg(F.count(F.lit(1)).alias("anchors"), F.avg("s").alias("silhouette"))


def mean_silhouette(per_point: DataFrame) -> float:
    return float(per_point.agg(F.avg("s")).first()[0])


def select_k(k_eval: list[tuple[int, float, float]], floor: int = 3) -> tuple[int, int]:
    """(best_k, chosen_k): smallest k with the highest silhouette, raised to ``floor`` if lower."""
    best = max(sil for _, _, sil in k_eval)
    best_k = min(k for k, _, sil in k_eval if sil == best)
    return best_k, max(best_k, floor)


def principal_axes(z: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors of the 3x3 covariance of the z columns.

    Each eigenvector is signed so its largest-magnitude entry is positive.
    """
    pairs = [(i, j) for i in range(3) for j in range(i, 3)]
    row = z.agg(*[F.covar_pop(Z[i], Z[j]).alias(f"c{i}{j}") for i, j in pairs]).first()
    cov = np.zeros((3, 3))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"c{i}{j}"] or 0.0
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for c in range(3):
        if vecs[np.argmax(np.abs(vecs[:, c])), c] < 0:
            vecs[:, c] = -vecs[:, c]
    return vals, vecs


def pca_projection(z: DataFrame, key: str = "customer_id", keep: list[str] | None = None) -> DataFrame:
    _, vecs = principal_axes(z)
    pcs = [sum(F.col(Z[i]) * F.lit(float(vecs[i, c])) for i in range(3)).alias(f"pc{c + 1}") for c in range(2)]
    return z.select(key, *(keep or []), *pcs)


def pca_variance(z: DataFrame) -> tuple[float, float, float]:
    vals, _ = principal_axes(z)
    total = float(vals.sum())
    if total <= 0:
        return (None, None, None)
    a, b = float(vals[0]) / total, float(vals[1]) / total
    return a, b, a + b


def name_clusters(segments: DataFrame) -> DataFrame:
    """value_rank = dense ranks of mean monetary (desc) + mean frequency (desc) + mean recency (asc);
    names go out in value-rank order (ties by cluster). One row per cluster, so the
    windows run over k rows."""
    means = segments.groupBy("cluster").agg(
        F.avg(F.col("recency").cast("double")).alias("r"),
        F.avg(F.col("frequency").cast("double")).alias("f"),
        F.avg(F.col("monetary").cast("double")).alias("m"),
    )
    all_rows = Window.partitionBy(F.lit(0))
    ranked = means.select(
        "cluster",
        (
            F.dense_rank().over(all_rows.orderBy(F.desc("m")))
            + F.dense_rank().over(all_rows.orderBy(F.desc("f")))
            + F.dense_rank().over(all_rows.orderBy(F.asc("r")))
        ).cast("int").alias("value_rank"),
    )
    pos = F.row_number().over(all_rows.orderBy("value_rank", "cluster"))
    names = F.array(*[F.lit(n) for n in CLUSTER_NAMES])
    name = F.coalesce(F.try_element_at(names, pos), F.concat(F.lit("Cluster_"), F.col("cluster").cast("string")))
    return ranked.select("cluster", "value_rank", name.alias("segment_name"))


def cluster_sizes(segments: DataFrame) -> DataFrame:
    g = segments.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"))
    return g.select("cluster", "customers", (100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy(F.lit(0)))).alias("share_pct"))


def cluster_profile(segments: DataFrame) -> DataFrame:
    from ledgerlens.operators.ranking import exact_quantiles

    s = segments.select("cluster", *[F.col(c).cast("double").alias(c) for c in RFM])
    g = s.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *[F.avg(c).alias(f"{c}_mean") for c in RFM])
    long = s.unpivot(["cluster"], RFM, "metric", "value")
    med = exact_quantiles(long, "value", {"median": 0.5}, ["cluster", "metric"])
    wide = med.groupBy("cluster").pivot("metric", RFM).agg(F.first("median"))
    return g.join(wide, "cluster").select(
        "cluster",
        "customers",
        *[x for c in RFM for x in (F.col(f"{c}_mean"), F.col(c).alias(f"{c}_median"))],
    )


def rfm_box_stats(segments: DataFrame) -> DataFrame:
    from ledgerlens.operators.profiling import box_stats

    return box_stats(segments, ["cluster"], RFM).select("cluster", "metric", "q1", "median", "q3", "low", "high", "outliers")


def segment_summary(segments: DataFrame) -> DataFrame:
    return segments.groupBy("cluster", "segment_name").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.bround(F.avg(F.col(c).cast("double")), 2).alias(f"{c}_mean") for c in RFM],
    )
