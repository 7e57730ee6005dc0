"""Customer features: recency, frequency, monetary, return ratio, order value, tenure.

All customer aggregates come from one two-level rollup: lines are first summed
per (customer, invoice), then per customer. Both levels aggregate map-side, so
a customer holding a third of all lines still shuffles only partial sums, and
distinct invoices are counted without a distinct-aggregate expansion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import ntz_literal
from ledgerlens.functions.money import REVENUE_TYPE, returns_part, sales_part
from ledgerlens.functions.scoring import ntile_of_rank, qcut_of_rank, rf_code, rule_segment
from ledgerlens.operators.ranking import ordered_positions
from ledgerlens.runtime import freeze

_DAY_US = 86_400_000_000


def customer_rollup(lines: DataFrame) -> DataFrame:
    """Per customer: first and last line time, distinct invoices, net, sold and returned value."""
    rev = F.col("revenue")
    per_invoice = lines.groupBy("customer_id", "invoice").agg(
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
        F.sum(rev).alias("net"),
        F.sum(sales_part(rev)).alias("sold"),
        F.sum(returns_part(rev)).alias("returned"),
    )
    return per_invoice.groupBy("customer_id").agg(
        F.min("first").alias("first_purchase_date"),
        F.max("last").alias("last_purchase_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("net").cast(REVENUE_TYPE).alias("monetary"),
        F.sum("sold").alias("sold"),
        F.sum("returned").alias("returned"),
    )


def latest_time(rollup: DataFrame) -> dt.datetime | None:
    """The anchor: latest line time of any known customer (one scalar)."""
    return rollup.agg(F.max("last_purchase_date")).first()[0]


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (calendar boundaries do not count)."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(_DAY_US)).cast("int")


def fractional_days(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end) / F.lit(float(_DAY_US))


def with_features(rollup: DataFrame, anchor: dt.datetime | None) -> DataFrame:
    """Adds recency, return_ratio, avg_order_value and customer_tenure_days."""
    a = F.lit(None).cast("timestamp_ntz") if anchor is None else ntz_literal(anchor)
    return rollup.select(
        "*",
        whole_days(F.col("last_purchase_date"), a).alias("recency"),
        F.coalesce(
            F.try_divide(F.col("returned").cast("double"), F.col("sold").cast("double")), F.lit(0.0)
        ).alias("return_ratio"),
        F.try_divide(F.col("monetary").cast("double"), F.col("frequency").cast("double")).alias("avg_order_value"),
        F.bround(fractional_days(F.col("first_purchase_date"), a), 0).cast("bigint").alias("customer_tenure_days"),
    )


def customer_features(lines: DataFrame) -> DataFrame:
    """Frozen per-customer table with every unscored feature (one row per customer)."""
    rollup = freeze(customer_rollup(lines))
    anchor = latest_time(rollup)
    return with_features(rollup, anchor)


def interpurchase_days(headers: DataFrame) -> DataFrame:
    """Mean days between consecutive invoices = (last - first) / (invoices - 1); null for one."""
    g = headers.groupBy("customer_id").agg(
        F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last"), F.count(F.lit(1)).alias("n")
    )
    return g.select(
        "customer_id",
        F.when(F.col("n") > 1, fractional_days(F.col("first"), F.col("last")) / (F.col("n") - 1)).alias(
            "avg_interpurchase_days"
        ),
    )


SCORED = ["recency", "frequency", "monetary"]


def ranked_metrics(features: DataFrame, key: str = "customer_id", within: list[str] | tuple = ()) -> DataFrame:
    """Adds exact ranks ``recency_rank``, ``frequency_rank``, ``monetary_rank`` and ``n``.

    The customer table is frozen once and all metrics are ranked in one pass, by value and then
    by ``key``; with ``within``, in each group of these columns (e.g. a snapshot). ``key`` is
    unique in each group, and neither is null.
    """
    df, within = freeze(features), list(within)
    values = F.array(*[F.col(m).cast(REVENUE_TYPE) for m in SCORED])
    long = df.select(*within, key, F.posexplode(values).alias("metric", "value"))
    placed = ordered_positions(long, ["value", key], group_by=[*within, "metric"])
    ranks = [F.max(F.when(F.col("metric") == i, F.col("_pos") + 1)).alias(f"{m}_rank") for i, m in enumerate(SCORED)]
    return df.join(placed.groupBy(*within, key).agg(*ranks, F.max("_total").alias("n")), [*within, key])


def score_columns(tile) -> list[Column]:
    n = F.col("n")
    return [
        (6 - tile(F.col("recency_rank"), n)).cast("int").alias("recency_score"),
        tile(F.col("frequency_rank"), n).alias("frequency_score"),
        tile(F.col("monetary_rank"), n).alias("monetary_score"),
    ]


def ntile_scores(ranked: DataFrame) -> DataFrame:
    """Canonical quintile scores (SQL NTILE over ranks); recency reversed so recent scores 5."""
    return ranked.select("*", *score_columns(ntile_of_rank))


def qcut_scores(ranked: DataFrame) -> DataFrame:
    """Quintile scores cut at interpolated quantile edges of the ranks."""
    return ranked.select("*", *score_columns(qcut_of_rank))


def with_segments(scored: DataFrame) -> DataFrame:
    code = rf_code(F.col("recency_score"), F.col("frequency_score"))
    return scored.withColumn("r_f_score", code).withColumn("segment", rule_segment(F.col("r_f_score")))


FEATURE_COLUMNS = [
    "customer_id",
    "recency",
    "frequency",
    "monetary",
    "recency_score",
    "frequency_score",
    "monetary_score",
    "r_f_score",
    "segment",
    "return_ratio",
    "avg_order_value",
]


def rfm_features(lines: DataFrame) -> DataFrame:
    """Customer lines -> one scored, segmented RFM row per customer."""
    feats = customer_features(lines)
    return with_segments(ntile_scores(ranked_metrics(feats))).select(*FEATURE_COLUMNS)


def segment_transitions(lines: DataFrame, months_back: int = 6) -> DataFrame:
    """Customers moving between rule-based segments from an earlier cut-off to now.

    Features are computed twice with the same job: on the lines up to
    ``months_back`` months before the latest line, and on all lines. One row per
    (segment_from, segment_to) with its customers and their share of
    segment_from; customers without lines before the cut-off come from 'none'.
    """
    lines = freeze(lines)
    latest = lines.agg(F.max("invoice_date")).first()[0]
    if latest is None:
        return lines.sparkSession.createDataFrame([], "segment_from string, segment_to string, customers bigint, share_pct double")
    cut = ntz_literal(latest) - F.make_ym_interval(F.lit(0), F.lit(months_back))
    before = lines.where(F.col("invoice_date") <= cut)
    now = rfm_features(lines).select("customer_id", F.col("segment").alias("segment_to"))
    then = rfm_features(before).select("customer_id", F.col("segment").alias("segment_from"))
    j = now.join(then, "customer_id", "left").select(
        F.coalesce("segment_from", F.lit("none")).alias("segment_from"), "segment_to"
    )
    g = j.groupBy("segment_from", "segment_to").agg(F.count(F.lit(1)).alias("customers"))
    share = 100.0 * F.col("customers") / F.sum("customers").over(Window.partitionBy("segment_from"))
    return g.select("segment_from", "segment_to", "customers", share.alias("share_pct"))
