"""Streaming jobs over invoice lines arriving as files.

Lines arrive in file order; a line may arrive long after lines with later
invoice times, and a repeated line may arrive after its original. Results
must equal the batch jobs whatever the arrival order, so no line is ever
discarded as late. Each micro-batch (``foreachBatch``):

1. applies the stateless cleaning rules and removes repeats inside the batch;
2. removes lines already stored by earlier batches - the stored lines are
   partitioned by batch id and invoice month, and a repeat has the same invoice
   time, so only the month partitions the batch touches are read;
3. stores its new lines under its own batch id, then updates the outputs.

Every write is keyed by the batch id and overwrites, so a batch replayed after
a restart rewrites the same files instead of adding twice; Structured
Streaming's checkpoint decides which batches are committed.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import add_calendar_parts, ntz_literal
from ledgerlens.functions.money import REVENUE_TYPE, line_revenue
from ledgerlens.operators import cleaning
from ledgerlens.operators.features import whole_days
from ledgerlens.sources.ledger import RAW_COLUMNS, RAW_SCHEMA


def read_line_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Invoice-line files as a stream, oldest first, with the raw schema."""
    r = spark.readStream.schema(RAW_SCHEMA)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source_dir)


def clean_rows(batch: DataFrame, guests: bool) -> DataFrame:
    """Stateless cleaning rules and in-batch de-duplication (the analysis-ledger rules)."""
    df = batch.select(*RAW_COLUMNS).withColumn("customer_id", F.when(~F.isnan("customer_id"), F.col("customer_id")))
    df = cleaning.drop_invalid_cancellations(cleaning.drop_zero_price(cleaning.strip_descriptions(df)))
    if not guests:
        df = cleaning.drop_guests(df)
    return cleaning.drop_duplicate_lines(df)


def _analysis_columns(df: DataFrame) -> DataFrame:
    df = df.withColumn("customer_id", F.col("customer_id").cast("bigint")).withColumn("revenue", line_revenue())
    return add_calendar_parts(df).select(*cleaning.ANALYSIS_COLUMNS)


class UniqueLines:
    """Cleaned lines stored once each, across batches and restarts, in any arrival order."""

    def __init__(self, root: str, guests: bool):
        self.path = os.path.join(root, "lines")
        self.guests = guests

    def __call__(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store this batch's new lines and return them (analysis-ledger columns)."""
        spark = batch.sparkSession
        month = F.date_format("invoice_date", "yyyy-MM")
        rows = clean_rows(batch, self.guests).withColumn("_month", month).persist()
        try:
            months = [r["_month"] for r in rows.select("_month").distinct().collect()]
            fresh = rows
            try:
                stored = spark.read.parquet(self.path).where(
                    (F.col("batch") < batch_id) & F.col("_month").isin(months)
                )
                same = reduce(lambda a, b: a & b, [rows[c].eqNullSafe(stored[c]) for c in [*RAW_COLUMNS, "_month"]])
                fresh = rows.join(stored, same, "left_anti")
            except AnalysisException:
                pass
            out = os.path.join(self.path, f"batch={batch_id}")
            fresh.repartition("_month", F.pmod(F.xxhash64("invoice"), F.lit(16))).write.mode("overwrite").partitionBy("_month").parquet(out)
        finally:
            rows.unpersist()
        return _analysis_columns(spark.read.schema(rows.schema).parquet(out).drop("_month"))

    def all_lines(self, spark: SparkSession) -> DataFrame:
        """Every stored line (analysis-ledger columns)."""
        try:
            return _analysis_columns(spark.read.parquet(self.path).drop("batch", "_month"))
        except AnalysisException:
            return _analysis_columns(spark.createDataFrame([], RAW_SCHEMA))


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool):
    w = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


class BaseLinesSink:
    """Appends each batch's new base lines (guests removed) to the lines table."""

    def __init__(self, root: str):
        self.unique = UniqueLines(root, guests=False)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.unique(batch, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The typed base ledger of every line stored so far."""
        return cleaning.base_ledger(self.unique.all_lines(spark))


def start_base_lines(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Clean arriving lines into the base ledger, each line stored exactly once."""
    sink = BaseLinesSink(root)
    return _start(stream, sink, checkpoint, available_now), sink


def _latest_version(spark: SparkSession, log_dir: str, before: int) -> int | None:
    """Highest committed batch id below ``before`` (the log has one tiny row per batch)."""
    try:
        row = spark.read.parquet(log_dir).where(F.col("batch") < before).agg(F.max("batch")).first()
    except AnalysisException:
        return None
    return row[0]


def _commit(spark: SparkSession, log_dir: str, batch_id: int) -> None:
    spark.createDataFrame([(batch_id,)], "committed long").write.mode("overwrite").parquet(
        os.path.join(log_dir, f"batch={batch_id}")
    )


class MonthlyRevenueSink:
    """Net revenue per (year, month): each batch adds its new lines to a snapshot named by batch id."""

    def __init__(self, root: str):
        self.root = root
        self.log = os.path.join(root, "_log")
        self.unique = UniqueLines(root, guests=True)

    def snapshot(self, batch: int) -> str:
        return os.path.join(self.root, "monthly", f"v={batch}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = self.unique(batch, batch_id)
        delta = lines.groupBy("year", "month").agg(F.sum("revenue").alias("d"))
        prev = _latest_version(spark, self.log, batch_id)
        if prev is None:
            new = delta.select("year", "month", F.col("d").alias("revenue"))
        else:
            old = spark.read.parquet(self.snapshot(prev))
            j = old.join(delta, ["year", "month"], "full")
            new = j.select("year", "month", (F.coalesce("revenue", F.lit(0.0)) + F.coalesce("d", F.lit(0.0))).alias("revenue"))
        new.write.mode("overwrite").parquet(self.snapshot(batch_id))
        _commit(spark, self.log, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        v = _latest_version(spark, self.log, 1 << 62)
        if v is None:
            return spark.createDataFrame([], "year int, month int, year_month string, revenue double")
        t = spark.read.parquet(self.snapshot(v))
        return t.select("year", "month", F.format_string("%04d-%02d", "year", "month").alias("year_month"), "revenue")


def start_monthly_revenue(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Net revenue per calendar month, guests included; late lines update their own month."""
    sink = MonthlyRevenueSink(root)
    return _start(stream, sink, checkpoint, available_now), sink


class CustomerRfmSink:
    """foreachBatch upsert of per-customer last time, distinct invoices and net revenue.

    A registry of (customer, invoice) pairs, written per batch, tells which
    invoices are new; the customer table is a snapshot per batch: the previous
    snapshot merged with this batch's changes for the customers it touched.
    """

    def __init__(self, root: str):
        self.root = root
        self.log = os.path.join(root, "_log")
        self.registry = os.path.join(root, "invoices")
        self.unique = UniqueLines(root, guests=False)

    def snapshot(self, batch: int) -> str:
        return os.path.join(self.root, "customers", f"v={batch}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = cleaning.customer_lines(cleaning.base_ledger(self.unique(batch, batch_id)))
        per_invoice = lines.groupBy("customer_id", "invoice").agg(
            F.max("invoice_date").alias("last"), F.sum("revenue").alias("net")
        )
        try:
            seen = (
                spark.read.parquet(self.registry)
                .where(F.col("batch") < batch_id)
                .select("customer_id", "invoice", F.lit(True).alias("_seen"))
            )
            flagged = per_invoice.join(seen, ["customer_id", "invoice"], "left")
        except AnalysisException:
            flagged = per_invoice.withColumn("_seen", F.lit(None).cast("boolean"))
        flagged = flagged.withColumn("_new", F.col("_seen").isNull()).persist()
        try:
            flagged.where("_new").select("customer_id", "invoice").write.mode("overwrite").parquet(
                os.path.join(self.registry, f"batch={batch_id}")
            )
            delta = flagged.groupBy("customer_id").agg(
                F.max("last").alias("d_last"), F.sum("net").alias("d_net"), F.count_if("_new").alias("new_invoices")
            )
            prev = _latest_version(spark, self.log, batch_id)
            if prev is None:
                merged = delta.select(
                    "customer_id",
                    F.col("d_last").alias("last_purchase_date"),
                    F.col("new_invoices").cast("bigint").alias("frequency"),
                    F.col("d_net").cast(REVENUE_TYPE).alias("monetary"),
                )
            else:
                old = spark.read.parquet(self.snapshot(prev))
                j = old.join(delta, "customer_id", "full")
                merged = j.select(
                    "customer_id",
                    F.greatest("last_purchase_date", "d_last").alias("last_purchase_date"),
                    (F.coalesce("frequency", F.lit(0)) + F.coalesce("new_invoices", F.lit(0))).cast("bigint").alias("frequency"),
                    (F.coalesce("monetary", F.lit(0)) + F.coalesce("d_net", F.lit(0))).cast(REVENUE_TYPE).alias("monetary"),
                )
            merged.write.mode("overwrite").parquet(self.snapshot(batch_id))
            _commit(spark, self.log, batch_id)
        finally:
            flagged.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """Customer table of the last committed batch, with recency against its latest line."""
        v = _latest_version(spark, self.log, 1 << 62)
        if v is None:
            return spark.createDataFrame(
                [], "customer_id bigint, last_purchase_date timestamp_ntz, frequency bigint, monetary decimal(20,2), recency int"
            )
        t = spark.read.parquet(self.snapshot(v))
        anchor = t.agg(F.max("last_purchase_date")).first()[0]
        latest = F.lit(None).cast("timestamp_ntz") if anchor is None else ntz_literal(anchor)
        return t.select(
            "customer_id",
            "last_purchase_date",
            "frequency",
            "monetary",
            whole_days(F.col("last_purchase_date"), latest).alias("recency"),
        )


def start_customer_rfm(stream: DataFrame, root: str, checkpoint: str, available_now: bool = True):
    """Keep the customer RFM table current as lines arrive (late and repeated lines included)."""
    sink = CustomerRfmSink(root)
    return _start(stream, sink, checkpoint, available_now), sink
