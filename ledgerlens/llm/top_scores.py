"""Exact best inner products for many query vectors by distributed histogram selection.

Every score is computed, but only counted: each pass adds up one histogram per query over
all tasks and narrows the range that holds the query's k-th best score, until that score
is known. A last pass keeps the rows that reach it and breaks ties by the smaller id.
Vectors are dealt by hash to blocks of bounded size, and a task scores one block of
candidates against one block of queries.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.runtime import freeze

BINS = 512
CANDIDATES, QUERIES = 4096, 1024


def _vectors(table: pa.Table, name: str) -> np.ndarray:
    rows = table.column(name).combine_chunks()
    flat = rows.values if isinstance(rows, pa.ListArray) else rows.flatten()
    return np.asarray(flat, np.float64).reshape(len(rows), -1)


def _scores(candidates: pa.Table, queries: pa.Table) -> np.ndarray:
    """Scores as whole numbers (exact below 2^53); a query never meets itself."""
    s = _vectors(queries, "query") @ _vectors(candidates, "vector").T
    own = np.asarray(queries.column("query_id"))[:, None] == np.asarray(candidates.column("vec_id"))[None, :]
    return np.where(own, -np.inf, s)


def _histogram(candidates: pa.Table, queries: pa.Table) -> pa.Table:
    ids = np.asarray(queries.column("query_id"))
    counts = np.zeros(0, np.int64)
    if len(ids) and candidates.num_rows:
        low, width = np.asarray(queries.column("low"))[:, None], np.asarray(queries.column("width"))[:, None]
        above = _scores(candidates, queries) - low
        q, c = np.nonzero((above >= 0) & (above < np.asarray(queries.column("span"))[:, None]))
        bins = above[q, c] // width[q, 0]
        counts = np.bincount(q * BINS + bins.astype(np.int64), minlength=len(ids) * BINS)
    full = np.flatnonzero(counts)
    return pa.table({"query_id": pa.array(ids[full // BINS], pa.int64()), "bin": pa.array(full % BINS, pa.int64()), "n": pa.array(counts[full], pa.int64())})


def _reaching(k: int):
    def run(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        ids, q, c, s = np.asarray(queries.column("query_id")), np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        vec = np.asarray(candidates.column("vec_id"))
        if len(ids) and len(vec):
            scores = _scores(candidates, queries)
            q, c = np.nonzero((scores >= np.asarray(queries.column("low"))[:, None]) & np.isfinite(scores))
            s = scores[q, c]
            order = np.lexsort((vec[c], -s, q))
            q, c, s = q[order], c[order], s[order]
            place = np.arange(len(q)) - np.searchsorted(q, q)
            q, c, s = q[place < k], c[place < k], s[place < k]
        return pa.table({"query_id": pa.array(ids[q], pa.int64()), "vec_id": pa.array(vec[c], pa.int64()), "score": pa.array(s.astype(np.int64), pa.int64())})

    return run


def best_matches(embeddings: DataFrame, every: int = 50, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` highest whole-number inner products for each vector whose id is divisible by ``every``.

    Takes (vec_id, embedding); components become ``floor(scale * x)``. Vectors that are null,
    empty, of another length than most, or hold null or non-finite components take no part.
    Returns query_id, rank from 1, vec_id and score; fewer rows where fewer candidates exist.
    """
    sound = F.expr("embedding is not null and size(embedding) > 0 and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('Infinity'))")
    whole = embeddings.where("vec_id is not null").where(sound).select(F.col("vec_id").cast("long").alias("vec_id"), F.expr(f"transform(embedding, x -> cast(floor({scale}D * x) as double))").alias("vector"))
    usual = whole.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    whole = freeze(whole.where(F.size("vector") == usual["size"]))
    is_query = F.col("vec_id") % every == 0
    norm = F.expr("aggregate(vector, 0D, (t, x) -> t + x * x)")
    n, asked, most, most_asked = whole.agg(F.count("*"), F.count_if(is_query), F.max(norm), F.max(F.when(is_query, norm))).first()
    bound = math.isqrt(int(most * (most_asked or 0))) + 1
    parts, blocks = -(-n // CANDIDATES), max(1, -(-asked // QUERIES))
    deal = lambda salt, size: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(size))
    candidates = whole.withColumn("part", deal(1, parts)).withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    queries = whole.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), deal(2, blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part")
    )

    def each_block(state: DataFrame, run, schema: str) -> DataFrame:
        left = candidates.groupBy("part", "block")
        return left.cogroup(queries.join(state, "query_id").groupBy("part", "block")).applyInArrow(run, schema)

    width = float(-(-(2 * bound + 1) // BINS))
    state = whole.where(is_query).select(F.col("vec_id").alias("query_id"), F.lit(float(-bound)).alias("low"), F.lit(width).alias("width"), F.lit(width * BINS).alias("span"), F.lit(k).cast("long").alias("need"))
    while True:
        counted = each_block(state, _histogram, "query_id long, bin long, n long").groupBy("query_id", "bin").agg(F.sum("n").alias("n"))
        down = Window.partitionBy("query_id").orderBy(F.desc("bin"))
        reached = counted.withColumn("above", F.sum("n").over(down) - F.col("n")).join(state, "query_id")
        finer = float(-(-int(width) // BINS))
        # the bin with the k-th best score, or the lowest one where there are fewer scores
        state = freeze(
            reached.where("above < need").groupBy("query_id").agg(F.min_by(F.struct("bin", "above", "low", "width", "need"), "bin").alias("s"))
            .select("query_id", (F.col("s.low") + F.col("s.bin") * F.col("s.width")).alias("low"), F.lit(finer).alias("width"), F.col("s.width").alias("span"), (F.col("s.need") - F.col("s.above")).alias("need"))
        )
        if width == 1:
            break
        width = finer
    found = each_block(state, _reaching(k), "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
