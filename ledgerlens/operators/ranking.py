"""Exact global ranks and positions without a single-partition window.

An unpartitioned ``Window.orderBy`` moves every row to one task. Instead rows
are range-partitioned on the sort key, sorted within partitions, numbered
locally, and frozen with a checkpoint so the sampled range bounds cannot change
between actions. A table with one row per (partition, group) - bounded by the
partition count plus the group count - then gives every partition its offset.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.runtime import broadcast_if_small, freeze, shuffle_partitions


def _running_before(weight: str):
    """Per-partition running sum of ``weight`` before each row (vectorised, Arrow batches)."""

    def fn(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        carry = 0
        for pdf in batches:
            w = pdf[weight].to_numpy(dtype=np.int64)
            before = np.cumsum(w) - w + carry
            if len(w):
                carry = int(before[-1] + w[-1])
            pdf["_pid"] = np.int32(pid)
            pdf["_cb"] = before
            yield pdf

    return fn


def ordered_positions(
    df: DataFrame,
    order_by: list[str],
    weight: str | None = None,
    group_by: list[str] | tuple = (),
    partitions: int | None = None,
) -> DataFrame:
    """Add ``_pos`` (rows, or summed ``weight``, strictly before the row within its
    group in the order ``order_by``) and ``_total`` (the group's size).

    ``order_by`` must give a total order within each group; ``group_by`` columns
    must be non-null. ``df`` is read twice (to sample range bounds, then to sort), so
    freeze it first if it is costly to compute.
    """
    group_by = list(group_by)
    spark = df.sparkSession
    n_parts = partitions or shuffle_partitions(spark)
    keys = group_by + list(order_by)
    x = df.repartitionByRange(n_parts, *keys).sortWithinPartitions(*keys)
    if weight is None:
        x = x.withColumn("_pid", F.spark_partition_id()).withColumn(
            "_cb", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)
        )
        size = F.count(F.lit(1))
    else:
        schema = T.StructType(x.schema.fields + [T.StructField("_pid", T.IntegerType()), T.StructField("_cb", T.LongType())])
        x = x.mapInPandas(_running_before(weight), schema=schema)
        size = F.sum(weight)
    x = freeze(x)
    parts = x.groupBy("_pid", *group_by).agg(F.min("_cb").alias("_first"), size.alias("_size"))
    in_group = Window.partitionBy(*group_by) if group_by else Window.partitionBy(F.lit(0))
    earlier = in_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        "_pid",
        *group_by,
        (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_offset"),
        F.sum("_size").over(in_group).alias("_total"),
    )
    out = x.join(broadcast_if_small(parts), on=["_pid", *group_by])
    return out.withColumn("_pos", F.col("_cb") + F.col("_offset")).drop("_cb", "_offset", "_pid")


def add_rank(df: DataFrame, metric: str, tie_break: str, name: str) -> DataFrame:
    """1-based rank by (metric, tie_break) ascending as ``name``; ``_total`` is n."""
    out = ordered_positions(df, [metric, tie_break])
    return out.withColumn(name, (F.col("_pos") + 1).cast("long")).drop("_pos")


def exact_quantiles(
    df: DataFrame,
    value: str | Column,
    probs: dict[str, float],
    group_by: list[str] | tuple = (),
) -> DataFrame:
    """Exact quantiles with linear interpolation at position p*(n-1) of the sorted values.

    Values are first reduced to (group, value, count) with partial aggregation,
    so a heavily repeated value costs one row; positions come from
    :func:`ordered_positions`. Returns one row per group with a column per
    probability name, plus ``_n`` (non-null values in the group).
    """
    group_by = list(group_by)
    v = value if isinstance(value, Column) else F.col(value)
    vals = df.select(*group_by, v.cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    counts = freeze(vals.groupBy(*group_by, "_v").agg(F.count(F.lit(1)).alias("_w")))
    pos = ordered_positions(counts, ["_v"], weight="_w", group_by=group_by)
    aggs = [F.max("_total").alias("_n")]
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_total") - 1)
        for side, k in (("lo", F.floor(h)), ("hi", F.ceil(h))):
            holds = (F.col("_pos") <= k) & (k < F.col("_pos") + F.col("_w"))
            aggs.append(F.max(F.when(holds, F.col("_v"))).alias(f"_{name}_{side}"))
    g = pos.groupBy(*group_by).agg(*aggs)
    cols = [*group_by, "_n"]
    for name, p in probs.items():
        h = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
        cols.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return g.select(*cols)
