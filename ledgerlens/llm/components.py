"""Connected components of a large edge table."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.runtime import freeze

#: Edges that one task holds in memory.
EDGES_PER_TASK = 250_000


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours to the smallest node they share a neighbour with (one star per node)."""
    if larger_only:
        near = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
    joined = near.join(least, "a")
    if larger_only:
        out = joined.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        out = joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(joined.select("a", F.col("m").alias("b")))
    return out.where("a <> b").distinct()


def _contract(batches):
    """Stars around the smallest node of each component that this task's edges form."""
    root: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := root.setdefault(x, x)) != x:
            root[x] = x = root[up]
        return x

    for batch in batches:
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = top(a), top(b)
            root[max(a, b)] = min(a, b)
    stars = [(x, top(x)) for x in list(root) if root[x] != x]
    yield pa.RecordBatch.from_arrays([pa.array([s[i] for s in stars], pa.int64()) for i in (0, 1)], ["a", "b"])


def components(edges: DataFrame, edges_per_task: int = EDGES_PER_TASK) -> DataFrame:
    """(node, component) for every node with an edge in (a, b); the component is its smallest node.

    Each pass turns the edges of every task into stars. While there is more than one task, it then
    links larger and smaller neighbours to the smallest one, which ends after a logarithmic number
    of passes with every component one star.
    """
    edges = freeze(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tasks = -(-now[0] // edges_per_task)
        if now == state or not tasks:
            break
        state = now
        edges = edges.coalesce(tasks).mapInArrow(_contract, "a long, b long")
        if tasks == 1:
            edges = freeze(edges)
            break
        edges = freeze(_towards_smallest(_towards_smallest(freeze(edges), True), False))
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
