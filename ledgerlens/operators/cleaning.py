"""Cleaning of the raw ledger into the analysis, base and customer-lines tables.

Order matters: descriptions are stripped before duplicates are removed, so lines
that differ only in padding collapse; guests are removed last, after every
revenue report has seen them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.calendar import add_calendar_parts
from ledgerlens.functions.money import PRICE_TYPE, REVENUE_TYPE, line_revenue, to_cents
from ledgerlens.functions.text import strip_text
from ledgerlens.runtime import shuffle_partitions
from ledgerlens.sources.ledger import BASE_COLUMNS, RAW_COLUMNS, normalize_columns

ANALYSIS_COLUMNS = RAW_COLUMNS + ["revenue", "year", "month", "day", "hour", "day_of_week", "date"]

# Stock codes that are not products: postage, dotcom postage, manual entries,
# discounts, a special code, Amazon fees, bank charges and a charity donation.
NON_PRODUCT_CODES = ["POST", "DOT", "M", "D", "C2", "AMAZONFEE", "BANK CHARGES", "CRUK"]
# Lower-case description fragments that mark a non-product line.
NON_PRODUCT_KEYWORDS = [
    "manual",
    "postage",
    "dotcom postage",
    "bank charges",
    "amazon fee",
    "discount",
    "adjust",
    "carriage",
]


def _never_null(cond: Column) -> Column:
    """A rule on a null value does not match."""
    return F.coalesce(cond, F.lit(False))


def is_cancellation(invoice: Column) -> Column:
    return invoice.startswith("C")


def invalid_cancellation(df_invoice: Column, quantity: Column) -> Column:
    return _never_null(is_cancellation(df_invoice) & (quantity > 0))


def anomaly_rows(raw: DataFrame, code: str = "C2") -> DataFrame:
    """One row per raw line and rule it breaks, in one pass over the ledger.

    Rules: guest, negative_quantity, invalid_cancellation, negative_price,
    zero_price, stock_code (equal to ``code``). Nulls never match a rule.
    """
    rules = [
        ("guest", F.col("customer_id").isNull()),
        ("negative_quantity", F.col("quantity") < 0),
        ("invalid_cancellation", is_cancellation(F.col("invoice")) & (F.col("quantity") > 0)),
        ("negative_price", F.col("price") < 0),
        ("zero_price", F.col("price") == 0),
        ("stock_code", F.col("stock_code") == F.lit(code)),
    ]
    hits = F.array(*[F.when(_never_null(c), F.lit(name)) for name, c in rules])
    return (
        raw.select(F.explode(F.filter(hits, lambda r: r.isNotNull())).alias("rule"), *RAW_COLUMNS)
    )


def strip_descriptions(df: DataFrame) -> DataFrame:
    return df.withColumn("description", strip_text("description"))


def drop_zero_price(df: DataFrame) -> DataFrame:
    """Drop price = 0; negative and null prices stay."""
    return df.where(~F.col("price").eqNullSafe(0))


def drop_invalid_cancellations(df: DataFrame) -> DataFrame:
    """Drop ``C`` invoices with a positive quantity (case-sensitive; nulls keep the line)."""
    return df.where(~invalid_cancellation(F.col("invoice"), F.col("quantity")))


#: What all lines of an invoice share. Equal lines are equal in these columns too.
INVOICE_COLUMNS = ["invoice", "invoice_date", "country"]


#: Lines that one task compares, about, in tables of a known size.
LINES_PER_TASK = 1_000_000


def drop_duplicate_lines(df: DataFrame, lines: int = 0) -> DataFrame:
    """Keep one copy of each group of lines equal in every column, nulls equal.

    Lines are dealt by invoice before they are compared. A task then remembers the lines of its
    own invoices only, not those of a whole part of the input, and the lines of an invoice,
    much alike, are compressed together on their way. Where ``lines``, the size of ``df``, is
    too much for the session's number of shuffle partitions, there are more tasks, not larger ones.
    """
    by = [c for c in INVOICE_COLUMNS if c in df.columns] or df.columns
    tasks = -(-lines // LINES_PER_TASK)
    # Spark joins small partitions only where no number is given
    dealt = df.repartition(tasks, *by) if tasks > shuffle_partitions(df.sparkSession) else df.repartition(*by)
    return dealt.dropDuplicates()


def drop_non_products(df: DataFrame, codes=NON_PRODUCT_CODES, keywords=NON_PRODUCT_KEYWORDS) -> DataFrame:
    """Drop non-product stock codes, then lines whose lower-cased description holds a keyword."""
    code_hit = _never_null(F.col("stock_code").isin(*codes))
    desc = F.lower(F.col("description"))
    kw_hit = F.lit(False)
    for kw in keywords:
        kw_hit = kw_hit | _never_null(desc.contains(kw))
    return df.where(~code_hit).where(~kw_hit)


def drop_returns(df: DataFrame) -> DataFrame:
    """Keep sold lines only (quantity above 0)."""
    return df.where(F.col("quantity") > 0)


def drop_guests(df: DataFrame) -> DataFrame:
    return df.where(F.col("customer_id").isNotNull())


def _nan_to_null(c: str) -> Column:
    return F.when(~F.isnan(F.col(c)), F.col(c))


def analysis_lines(raw: DataFrame, lines: int = 0) -> DataFrame:
    """Raw lines -> analysis ledger (guests included) with revenue and calendar parts.

    One shuffle, by invoice, for the duplicate removal. ``lines`` is the size of ``raw``, if known.
    """
    df = normalize_columns(raw).select(*RAW_COLUMNS)
    df = df.withColumn("customer_id", _nan_to_null("customer_id"))
    df = drop_duplicate_lines(drop_invalid_cancellations(drop_zero_price(strip_descriptions(df))), lines)
    df = df.withColumn("customer_id", F.col("customer_id").cast("bigint"))
    df = df.withColumn("revenue", line_revenue())
    return add_calendar_parts(df).select(*ANALYSIS_COLUMNS)


def base_ledger(analysis: DataFrame) -> DataFrame:
    """Analysis ledger -> typed base ledger of known customers (11 columns).

    Price is rounded to cents; revenue is the unrounded line value rounded to
    cents, so a 0.001 price survives as 0.00 while its revenue keeps its own rounding.
    """
    return drop_guests(analysis).select(
        "invoice",
        "stock_code",
        "description",
        "quantity",
        "invoice_date",
        to_cents(F.col("price"), PRICE_TYPE).alias("price"),
        "customer_id",
        "country",
        to_cents(F.col("revenue"), REVENUE_TYPE).alias("revenue"),
        "year",
        "month",
    )


CUSTOMER_LINE_COLUMNS = [
    "customer_id",
    "invoice",
    "invoice_date",
    "quantity",
    "price",
    "revenue",
    "description",
    "stock_code",
    "country",
    "year",
    "month",
]


def staged_lines(base: DataFrame) -> DataFrame:
    """The staging view: the base columns, timestamp typed as zoneless."""
    return base.select(
        *[F.col(c).cast("timestamp_ntz").alias(c) if c == "invoice_date" else F.col(c) for c in BASE_COLUMNS]
    )


def customer_lines(base: DataFrame) -> DataFrame:
    """Known customers' lines, customer first, revenue recomputed exactly from the stored price."""
    return drop_guests(base).select(
        "customer_id",
        "invoice",
        "invoice_date",
        "quantity",
        "price",
        (F.col("quantity") * F.col("price")).cast(REVENUE_TYPE).alias("revenue"),
        "description",
        "stock_code",
        "country",
        "year",
        "month",
    )


def invoice_headers(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice) with the invoice's earliest time."""
    return lines.groupBy("customer_id", "invoice").agg(F.min("invoice_date").alias("invoice_date"))
