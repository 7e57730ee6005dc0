"""Customers over time: monthly feature snapshots, retention by month of first purchase, and what moves revenue.

Months are counted as one number, so that gaps between them are differences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import PRICE_TYPE, REVENUE_TYPE, to_cents
from ledgerlens.operators.features import ntile_scores, ranked_metrics, whole_days, with_segments
from ledgerlens.runtime import freeze

HISTORY_COLUMNS = [
    "snapshot_month", "customer_id", "recency", "frequency", "monetary", "recency_score", "frequency_score", "monetary_score", "r_f_score", "segment",
]


def month_number(time: Column) -> Column:
    return F.year(time) * 12 + F.month(time) - 1


def month_label(number: Column) -> Column:
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def _until_next(states: DataFrame, key: list[str], last: int) -> DataFrame:
    """Repeat each state of (key, month) for every month up to the key's next one, or to ``last``."""
    following = F.lead("month").over(Window.partitionBy(*(key or [F.lit(0)])).orderBy("month"))
    until = states.withColumn("until", F.coalesce(following - 1, F.lit(last)))
    return until.withColumn("month", F.explode(F.sequence("month", "until"))).drop("until")


def feature_history(lines: DataFrame) -> DataFrame:
    """One row per month's end and customer known by then, with features and scores of that time.

    Each customer's sums run on from month to month and are computed once for all snapshots;
    scores rank the customers of every snapshot in one pass. Months without lines have a snapshot
    too. An invoice counts from the month of its first line on.
    """
    parts = lines.groupBy("customer_id", "invoice", month_number(F.col("invoice_date")).alias("month")).agg(
        F.max("invoice_date").alias("last"), F.sum("revenue").alias("net")
    )
    first = F.row_number().over(Window.partitionBy("customer_id", "invoice").orderBy("month")) == 1
    monthly = freeze(
        parts.withColumn("first", first).groupBy("customer_id", "month").agg(
            F.max("last").alias("last"), F.sum("net").alias("net"), F.count_if("first").alias("invoices")
        )
    )
    end = monthly.agg(F.max("month")).first()[0]
    so_far = Window.partitionBy("customer_id").orderBy("month")
    known = monthly.select(
        "customer_id",
        "month",
        F.max("last").over(so_far).alias("last"),
        F.sum("invoices").over(so_far).alias("frequency"),
        F.sum("net").over(so_far).cast(REVENUE_TYPE).alias("monetary"),
    )
    latest = monthly.groupBy("month").agg(F.max("last").alias("latest"))  # one row a month
    latest = latest.withColumn("latest", F.max("latest").over(Window.partitionBy(F.lit(0)).orderBy("month")))
    snapshots = _until_next(known, ["customer_id"], end or 0).join(F.broadcast(_until_next(latest, [], end or 0)), "month")
    snapshots = snapshots.select("month", "customer_id", whole_days(F.col("last"), F.col("latest")).alias("recency"), "frequency", "monetary")
    scored = with_segments(ntile_scores(ranked_metrics(snapshots, within=["month"])))
    return scored.withColumn("snapshot_month", month_label(F.col("month"))).select(*HISTORY_COLUMNS)


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first line: how many are active in each later month, and their revenue.

    Every cohort has a row for each month up to the latest line's, with zeros if nobody was active.
    """
    active = lines.groupBy("customer_id", month_number(F.col("invoice_date")).alias("month")).agg(F.sum("revenue").alias("revenue"))
    active = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    cells = freeze(active.groupBy("cohort", "month").agg(F.count("*").alias("customers"), F.sum("revenue").alias("revenue")))  # months squared
    end = cells.agg(F.max("month")).first()[0]
    sizes = cells.where("cohort = month").select("cohort", F.col("customers").alias("cohort_size"))
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort", F.lit(end or 0))))
    filled = grid.join(cells, ["cohort", "month"], "left")
    customers = F.coalesce("customers", F.lit(0))
    return filled.select(
        month_label(F.col("cohort")).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "cohort_size",
        customers.alias("customers"),
        (100.0 * customers / F.col("cohort_size")).alias("retention_pct"),
        F.coalesce("revenue", F.lit(0)).cast(REVENUE_TYPE).alias("revenue"),
    )


REVENUE_DRIVERS = ["new", "kept", "returned", "paused", "guest"]


def revenue_change_drivers(analysis: DataFrame) -> DataFrame:
    """Each month's revenue next to the month before, split by what its customers did.

    New customers have their first line in the month, kept ones also had lines in the month before,
    returned ones only in earlier months, and paused ones had lines in the month before but none
    now. Lines without a customer are guests. Every month from the first line's to the last one's
    has all five rows, with zeros where nothing belongs, so a month's rows add up to its revenue
    and to that of the month before.
    """
    revenue = F.col("quantity") * to_cents(F.col("price"), PRICE_TYPE)
    lines = analysis.select("customer_id", month_number(F.col("invoice_date")).alias("month"), revenue.alias("revenue"))
    monthly = freeze(lines.groupBy("customer_id", "month").agg(F.sum("revenue").alias("revenue")))
    own = Window.partitionBy("customer_id").orderBy("month")
    near = monthly.withColumn("earlier", F.lag(F.struct("month", "revenue")).over(own)).withColumn("later", F.lead("month").over(own))
    guest, kept = F.isnull("customer_id"), F.col("earlier.month") == F.col("month") - 1
    active = near.select(
        "month",
        F.when(guest, "guest").when(F.isnull("earlier"), "new").when(kept, "kept").otherwise("returned").alias("driver"),
        "customer_id",
        F.when(kept, F.col("earlier.revenue")).alias("previous"),
        "revenue",
    )
    # a customer's last month before a gap shows once more, in the month after it
    silent = near.where("later IS NULL OR later > month + 1").select(
        (F.col("month") + 1).alias("month"), F.when(guest, "guest").otherwise("paused").alias("driver"), "customer_id", F.col("revenue").alias("previous")
    )
    sums = active.unionByName(silent, allowMissingColumns=True).groupBy("month", "driver").agg(
        F.count("customer_id").alias("customers"), F.sum("previous").alias("previous"), F.sum("revenue").alias("revenue")
    )
    months = monthly.agg(F.min("month").alias("a"), F.max("month").alias("b")).select(F.explode(F.sequence("a", "b")).alias("month"))
    grid = months.withColumn("driver", F.explode(F.array(*[F.lit(d) for d in REVENUE_DRIVERS])))
    before, now = (F.coalesce(c, F.lit(0)).cast(REVENUE_TYPE) for c in ("previous", "revenue"))
    return grid.join(sums, ["month", "driver"], "left").select(
        month_label(F.col("month")).alias("month"),
        "driver",
        F.coalesce("customers", F.lit(0).cast("bigint")).alias("customers"),
        before.alias("previous_revenue"),
        now.alias("revenue"),
        (now - before).cast(REVENUE_TYPE).alias("revenue_change"),
    )
