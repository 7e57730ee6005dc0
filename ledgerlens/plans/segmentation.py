"""The segmentation job: customer features -> k-means clusters with business names.

Steps: validate the model input (raise on missing columns, count out-of-range
rows), build the standardized matrix once and persist it, sweep k = 2..8
(best of several starts by inertia, exact mean silhouette), choose k (first
best silhouette, at least 3), reuse that k's fit, name the clusters and write
the segments as CSV.

All reports of one run (sizes, profiles, box statistics, names, summaries)
share one :class:`SegmentationRun`, so they describe the same labelling.
"""

from __future__ import annotations

import logging
import os
import threading

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import clustering as cl
from ledgerlens.runtime import freeze
from ledgerlens.sources.sinks import export_csv, write_table

K_RANGE = tuple(range(2, 9))

log = logging.getLogger("ledgerlens.segmentation")


class SegmentationRun:
    """One segmentation of a feature table.

    ``anchors`` bounds the cost of choosing k: the silhouette is then estimated from that many
    customers, each compared with all others. By default it is exact, which compares all pairs.
    """

    def __init__(self, feats: DataFrame, ks=K_RANGE, starts: int = 10, seed: int = 42, floor: int = 3, anchors: int | None = None):
        self.spark = feats.sparkSession
        self.ks, self.starts, self.seed, self.floor, self.anchors = tuple(ks), starts, seed, floor, anchors
        model_rows, self.dropped = cl.model_input(feats)
        self.input = freeze(model_rows)
        self.means, self.deviations = cl.scaling(self.input)
        self.z = freeze(cl.scaled(self.input, self.means, self.deviations)).persist(StorageLevel.MEMORY_AND_DISK)
        self._fits: dict[int, cl.KMeansResult] = {}
        self._labelled: list[tuple[list[int], DataFrame]] = []
        self._sil: dict[int, DataFrame] = {}
        self._mean_sil: dict[int, float] = {}
        self._lock = threading.RLock()

    def fit(self, k: int, *more: int) -> cl.KMeansResult:
        """The fit at ``k``; fits for ``more`` values of k share its passes."""
        with self._lock:
            ks = [x for x in dict.fromkeys((k, *more)) if x not in self._fits]
            if ks:
                fits = cl.fit_kmeans_sweep(self.z, ks, self.starts, self.seed)
                self._labelled.append((ks, fits.pop("_labelled")))
                self._fits.update(fits)
            return self._fits[k]

    def silhouette(self, k: int) -> DataFrame:
        """Silhouette at ``k`` of every customer or anchor; all k of a sweep are scored in one pass."""
        with self._lock:
            if k not in self._sil:
                self.fit(k)
                ks, labelled = next((ks, lab) for ks, lab in self._labelled if k in ks)
                todo = [x for x in ks if x not in self._sil]
                anchors = None if self.anchors is None else cl.sample_anchors(labelled, self.anchors)
                allk = freeze(cl.silhouettes_all(labelled, todo, anchors=anchors))
                self._mean_sil |= {r.k: float(r.s) for r in allk.groupBy("k").agg(F.avg("s").alias("s")).collect()}
                for x in todo:
                    self._sil[x] = allk.where(F.col("k") == x).drop("k")
            return self._sil[k]

    def k_eval(self) -> list[tuple[int, float, float]]:
        self.fit(*self.ks)
        for k in self.ks:
            self.silhouette(k)
        return [(k, self.fit(k).inertia, self._mean_sil[k]) for k in self.ks]

    def k_eval_frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.k_eval(), "k int, inertia double, silhouette double")

    def chosen(self) -> tuple[int, int]:
        return cl.select_k(self.k_eval(), self.floor)

    def clustered(self, k: int | None = None) -> DataFrame:
        """Original-scale RFM with the cluster label of the fit at ``k`` (default: chosen k)."""
        k = k or self.chosen()[1]
        labels = self.fit(k).labels.select("customer_id", "cluster")
        return self.input.join(labels, "customer_id")

    def names(self) -> DataFrame:
        return cl.name_clusters(self.clustered())

    def segments(self) -> DataFrame:
        names = self.names().select("cluster", "segment_name")
        return self.clustered().join(F.broadcast(names), "cluster", "left").select(
            "customer_id", "recency", "frequency", "monetary", "cluster", "segment_name"
        )


def run_for(spark: SparkSession, features_path: str) -> SegmentationRun:
    """A new segmentation run over the feature table as it is now."""
    return SegmentationRun(spark.read.parquet(features_path))


def segmentation_job(spark: SparkSession, feats: DataFrame, root: str, **kwargs) -> dict:
    """Run the whole segmentation and write k_eval, segments (Parquet) and segments.csv."""
    run = SegmentationRun(feats, **kwargs)
    k_eval = run.k_eval_frame()
    best_k, chosen_k = run.chosen()
    for k, inertia, sil in run.k_eval():
        log.info("k=%d inertia=%.4f silhouette=%.4f", k, inertia, sil)
    log.info("best k %d, chosen k %d, %d rows dropped as out of range", best_k, chosen_k, run.dropped)
    write_table(k_eval, os.path.join(root, "k_eval"))
    seg_path = write_table(run.segments(), os.path.join(root, "segments"))
    segments = spark.read.parquet(seg_path)
    csv_path = export_csv(segments, os.path.join(root, "segments_csv"))
    return {
        "run": run,
        "dropped_out_of_range": run.dropped,
        "k_eval": spark.read.parquet(os.path.join(root, "k_eval")),
        "best_k": best_k,
        "chosen_k": chosen_k,
        "segments": segments,
        "csv_path": csv_path,
    }


def store_model(run: SegmentationRun, path: str) -> str:
    """Write the chosen clustering as a table: a row per cluster with its name, centre and scaling."""
    fit = run.fit(run.chosen()[1])
    names = {r.cluster: r.segment_name for r in run.names().collect()}  # one row a cluster
    rows = [(j, names[j], centre.tolist(), run.means, run.deviations) for j, centre in enumerate(fit.means) if j in names]
    schema = "cluster int, segment_name string, centre array<double>, means array<double>, deviations array<double>"
    return write_table(run.spark.createDataFrame(rows, schema), path)


def with_segment(feats: DataFrame, model: DataFrame, cluster: str | None = None) -> DataFrame:
    """Model rows of ``feats`` with the segment of the nearest cluster of a stored model.

    Each row is placed by its own values and the model alone. With ``cluster``, the column that
    holds a row's cluster already, only its name and the distance to its centre are added.
    """
    found = model.orderBy("cluster").collect()  # one row a cluster
    keep = [*cl.RFM, *([cluster] if cluster else [])]
    z = cl.scaled(feats, found[0].means, found[0].deviations, keep=keep)
    away = [F.sqrt(sum((F.col(c) - F.lit(x)) ** 2 for c, x in zip(cl.Z, m.centre))) for m in found]
    options = F.array(*[F.struct(d.alias("distance"), F.lit(m.cluster).alias("cluster"), F.lit(m.segment_name).alias("segment_name")) for d, m in zip(away, found)])
    own = F.filter(options, lambda o: o["cluster"] == F.col(cluster)) if cluster else options
    placed = z.withColumn("own", F.array_min(own))
    return placed.select("customer_id", *cl.RFM, "own.cluster", "own.segment_name", "own.distance")


def scoring_job(spark: SparkSession, fitted_on: DataFrame, current: DataFrame, root: str, **kwargs) -> dict:
    """Fit and store a segmentation on one feature table, then place the customers of another in it."""
    run = SegmentationRun(fitted_on, **kwargs)
    path = store_model(run, os.path.join(root, "model"))
    model = spark.read.parquet(path)
    fitted = with_segment(run.clustered(), model, "cluster")
    rows, dropped = cl.model_input(current)
    scored = with_segment(rows, model)
    both = fitted.select(F.lit("fitted").alias("source"), "*").union(scored.select(F.lit("scored"), "*"))
    return {"model_path": path, "customers": both, "dropped_out_of_range": dropped}
