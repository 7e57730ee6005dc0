"""Revenue reports over the analysis ledger (guests and returns included).

Every grouping aggregates map-side before its shuffle. Top-k lists use
``row_number() <= k`` per group, which Spark turns into a per-partition group
limit before the exchange, and a global top-k uses ``orderBy().limit()``
(take-ordered, bounded per task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.money import revenue_sum
from ledgerlens.functions.calendar import WEEKDAYS, day_label, weekday_no, year_month
from ledgerlens.operators.cleaning import drop_duplicate_lines
from ledgerlens.operators.ranking import exact_quantiles
from ledgerlens.runtime import broadcast_if_small, freeze
from ledgerlens.sources.ledger import RAW_COLUMNS


def _top(df: DataFrame, partition: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    w = (Window.partitionBy(*partition) if partition else Window.partitionBy(F.lit(0))).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def revenue_by_year(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("year").agg(revenue_sum().alias("revenue"))


def revenue_by_month(analysis: DataFrame) -> DataFrame:
    """Net revenue per (year, month) present; months without lines are not filled."""
    g = analysis.groupBy("year", "month").agg(revenue_sum().alias("revenue"))
    label = F.format_string("%04d-%02d", F.col("year"), F.col("month"))
    return g.select("year", "month", label.alias("year_month"), "revenue")


def pivot_wide(df: DataFrame, index: str, columns: str, value: str, keys: list, label: str = "{}") -> DataFrame:
    """One row per ``index`` value and one column per listed ``keys`` value of ``columns``.

    The input holds at most one row per (index, key) - e.g. monthly revenue or a
    month-over-month change - so each cell is that row's value, null when absent.
    """
    p = df.groupBy(index).pivot(columns, list(keys)).agg(F.first(value))
    return p.select(index, *[F.col(str(k)).alias(label.format(k)) for k in keys])


def revenue_month_pivot(by_month: DataFrame, value: str = "revenue") -> DataFrame:
    """Year x month matrix m01..m12 of ``value`` (revenue, mom_pct or yoy_pct); absent months are null, not 0."""
    p = pivot_wide(by_month, "year", "month", value, list(range(1, 13)), "m{:02d}")
    return p.select("year", *[F.col(f"m{m:02d}").cast("double") for m in range(1, 13)])


def revenue_growth_matrix(by_month: DataFrame) -> DataFrame:
    """Two rows per year: growth over the month before (``mom``) and over the year before (``yoy``), m01 to m12."""
    mom = revenue_month_pivot(revenue_mom(by_month), "mom_pct").select(F.lit("mom").alias("measure"), "*")
    yoy = revenue_month_pivot(revenue_yoy(by_month), "yoy_pct").select(F.lit("yoy").alias("measure"), "*")
    return mom.union(yoy)


def weekday_matrix(stats: DataFrame) -> DataFrame:
    """Two rows per year from :func:`weekday_line_stats`: median line revenue and number of lines, Monday to Sunday.

    A weekday without lines is null in both.
    """
    out = None
    for measure in ("median", "lines"):
        p = stats.groupBy("year").pivot("weekday_no", list(range(1, 8))).agg(F.first(measure))
        days = [F.col(str(i + 1)).cast("double").alias(d.lower()) for i, d in enumerate(WEEKDAYS)]
        one = p.select(F.lit(measure).alias("measure"), "year", *days)
        out = one if out is None else out.union(one)
    return out


def revenue_day_pivot(analysis: DataFrame) -> DataFrame:
    """Per (year, month): revenue of each day of the month in d01..d31."""
    p = analysis.groupBy("year", "month").pivot("day", list(range(1, 32))).agg(revenue_sum())
    return p.select("year", "month", *[F.col(str(d)).cast("double").alias(f"d{d:02d}") for d in range(1, 32)])


def months_per_year(analysis: DataFrame) -> DataFrame:
    return analysis.groupBy("year").agg(F.count_distinct("month").alias("months"))


def weekday_line_stats(analysis: DataFrame) -> DataFrame:
    """Median, sum and count of line revenue per (year, weekday), Monday = 1."""
    a = analysis.withColumn("weekday_no", weekday_no(F.col("invoice_date")))
    sums = a.groupBy("year", "weekday_no", "day_of_week").agg(
        revenue_sum().alias("total"), F.count(F.lit(1)).alias("lines")
    )
    med = exact_quantiles(a, "revenue", {"median": 0.5}, ["year", "weekday_no"]).drop("_n")
    return sums.join(broadcast_if_small(med), ["year", "weekday_no"]).select(
        "year", "weekday_no", "day_of_week", "median", "total", "lines"
    )


def revenue_mom(by_month: DataFrame) -> DataFrame:
    """Percent change from the previous month present in the same year."""
    prev = F.lag("revenue").over(Window.partitionBy("year").orderBy("month"))
    pct = (F.try_divide(F.col("revenue"), prev) - 1) * 100
    return by_month.select("year", "month", "revenue", F.when(prev != 0, pct).alias("mom_pct"))


def revenue_yoy(by_month: DataFrame) -> DataFrame:
    """Percent change from the same month in the latest earlier year that has it."""
    prev = F.lag("revenue").over(Window.partitionBy("month").orderBy("year"))
    pct = (F.try_divide(F.col("revenue"), prev) - 1) * 100
    return by_month.select("year", "month", "revenue", F.when(prev != 0, pct).alias("yoy_pct"))


def customers_by_country(analysis: DataFrame) -> DataFrame:
    """Distinct known customers per non-null country; guest-only countries give 0."""
    pairs = analysis.where(F.col("country").isNotNull()).select("country", "customer_id").distinct()
    return pairs.groupBy("country").agg(F.count("customer_id").alias("customers"))


def approx_customers_by_country(analysis: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct customers per country (relative standard error ``rsd``)."""
    return (
        analysis.where(F.col("country").isNotNull())
        .groupBy("country")
        .agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    )


def countries_top_with_others(by_country: DataFrame, top_n: int = 10, threshold: int = 30) -> DataFrame:
    """All countries when there are at most ``threshold``; else the top ``top_n`` and one Others row.

    The input has one row per country, so ordering it in one task is bounded by
    the number of countries.
    """
    w = Window.orderBy(F.desc("customers"), F.asc("country"))
    ranked = by_country.select(
        F.row_number().over(w).cast("int").alias("position"),
        "country",
        "customers",
        F.count(F.lit(1)).over(Window.partitionBy(F.lit(0))).alias("_n"),
    )
    head = ranked.where((F.col("_n") <= threshold) | (F.col("position") <= top_n)).drop("_n")
    tail = (
        ranked.where((F.col("_n") > threshold) & (F.col("position") > top_n))
        .groupBy()
        .agg(F.count(F.lit(1)).alias("_k"), F.sum("customers").alias("customers"))
        .where(F.col("_k") > 0)
        .select(
            F.lit(top_n + 1).cast("int").alias("position"),
            F.format_string("Others (%d countries)", F.col("_k")).alias("country"),
            F.col("customers").cast("bigint").alias("customers"),
        )
    )
    return head.unionByName(tail)


def guest_breakdown(raw: DataFrame, k: int = 20) -> DataFrame:
    """Top-k countries, descriptions, days and months by guest line count (raw, repeats counted)."""
    guests = raw.where(F.col("customer_id").isNull()).select(
        "country", "description", day_label(F.col("invoice_date")).alias("day"), year_month(F.col("invoice_date")).alias("month")
    )
    long = guests.unpivot([], ["country", "description", "day", "month"], "dimension", "value")
    counts = long.where(F.col("value").isNotNull()).groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("lines"))
    top = _top(counts, ["dimension"], [F.desc("lines"), F.asc("value")], k)
    return top.select("dimension", F.col("rank").cast("int"), "value", "lines")


def price_anomaly_descriptions(raw: DataFrame, k: int = 20) -> DataFrame:
    """Most frequent raw descriptions among negative-price and zero-price lines."""
    kind = F.when(F.col("price") < 0, "negative_price").when(F.col("price") == 0, "zero_price")
    lines = raw.select(kind.alias("kind"), "description").where(F.col("kind").isNotNull() & F.col("description").isNotNull())
    counts = lines.groupBy("kind", "description").agg(F.count(F.lit(1)).alias("lines"))
    top = _top(counts, ["kind"], [F.desc("lines"), F.asc("description")], k)
    return top.select("kind", F.col("rank").cast("int"), "description", "lines")


def _tie_break(exclude: str) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in RAW_COLUMNS if c != exclude]


def priciest_items(analysis: DataFrame, n: int = 5000) -> DataFrame:
    """Distinct descriptions and stock codes among the ``n`` highest-priced lines."""
    top = analysis.orderBy(F.col("price").desc_nulls_last(), *_tie_break("price")).limit(n)
    top = top.select("description", "stock_code")
    desc = top.select(F.lit("description").alias("column_name"), F.col("description").alias("value")).distinct()
    code = top.select(F.lit("stock_code").alias("column_name"), F.col("stock_code").alias("value")).distinct()
    return desc.unionByName(code)


def extreme_lines(analysis: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` highest and lowest lines by quantity and by invoice time, in one pass."""
    # microseconds since the epoch, computed on the zoneless time (no session time zone involved)
    t = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("invoice_date"))
    q = F.col("quantity").cast("long")
    kinds = F.array(
        F.struct(F.lit("highest_quantity").alias("kind"), (-q).alias("key")),
        F.struct(F.lit("lowest_quantity").alias("kind"), q.alias("key")),
        F.struct(F.lit("latest").alias("kind"), (-t).alias("key")),
        F.struct(F.lit("earliest").alias("kind"), t.alias("key")),
    )
    x = analysis.select(*RAW_COLUMNS, F.explode(kinds).alias("_k")).select("_k.kind", "_k.key", *RAW_COLUMNS)
    ties = [F.col(c).asc_nulls_last() for c in RAW_COLUMNS]
    top = _top(x, ["kind"], [F.col("key").asc_nulls_last(), *ties], n)
    return top.select("kind", F.col("rank").cast("int"), *RAW_COLUMNS)


def top_products_per_year(analysis: DataFrame, k: int = 10) -> DataFrame:
    g = (
        analysis.where(F.col("stock_code").isNotNull() & F.col("description").isNotNull())
        .groupBy("year", "stock_code", "description")
        .agg(revenue_sum().alias("revenue"))
    )
    top = _top(g, ["year"], [F.desc("revenue"), F.asc("stock_code"), F.asc("description")], k)
    return top.select("year", F.col("rank").cast("int"), "stock_code", "description", "revenue")


def top_customers(analysis: DataFrame, k: int = 20) -> DataFrame:
    g = (
        analysis.where(F.col("customer_id").isNotNull() & F.col("country").isNotNull())
        .groupBy("customer_id", "country")
        .agg(revenue_sum().alias("revenue"))
    )
    order = [F.desc("revenue"), F.asc("customer_id"), F.asc("country")]
    top = g.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "customer_id", "country", "revenue")


def top_countries_per_year(analysis: DataFrame, k: int = 5) -> DataFrame:
    g = analysis.where(F.col("country").isNotNull()).groupBy("year", "country").agg(revenue_sum().alias("revenue"))
    top = _top(g, ["year"], [F.desc("revenue"), F.asc("country")], k)
    share = 100 * F.col("revenue") / F.sum("revenue").over(Window.partitionBy("year"))
    return top.select("year", F.col("rank").cast("int"), "country", "revenue", share.alias("share_pct"))


def customer_revenue(analysis: DataFrame) -> DataFrame:
    """Net revenue per known customer (guests are never grouped as one customer)."""
    return analysis.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(revenue_sum().alias("revenue"))


def customer_revenue_summary(analysis: DataFrame) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of net revenue per known customer."""
    per = freeze(customer_revenue(analysis))
    stats = per.agg(
        F.count("revenue").alias("customers"),
        F.avg("revenue").alias("mean"),
        F.stddev_samp("revenue").alias("std"),
        F.min("revenue").cast("double").alias("min"),
        F.max("revenue").cast("double").alias("max"),
    )
    q = exact_quantiles(per, "revenue", {"q25": 0.25, "median": 0.5, "q75": 0.75}).drop("_n")
    return stats.join(q, how="left").select("customers", "mean", "std", "min", "q25", "median", "q75", "max")


def negative_revenue_customers(analysis: DataFrame) -> DataFrame:
    return customer_revenue(analysis).where(F.col("revenue") < 0)


LINE_REVENUE_PROBS = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def approx_line_revenue_quantiles(analysis: DataFrame, probs=LINE_REVENUE_PROBS, accuracy: int = 10_000) -> DataFrame:
    """Percentiles of line revenue from a streaming quantile sketch; rank error about n/accuracy."""
    q = analysis.agg(F.percentile_approx("revenue", list(probs), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"), F.col("value").cast("double")
    )


def segment_distribution(features: DataFrame) -> DataFrame:
    """Customers, share, summed monetary and mean recency per rule-based segment."""
    g = features.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast("decimal(20,2)").alias("monetary"),
        F.avg(F.col("recency").cast("double")).alias("avg_recency"),
    )
    share = 100 * F.col("customers") / F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return g.select("segment", "customers", share.alias("share_pct"), "monetary", "avg_recency")


def segment_monthly_revenue(lines: DataFrame, features: DataFrame) -> DataFrame:
    """Lines, distinct customers and revenue per (year, month, segment).

    Lines are first reduced to (year, month, customer) partial sums, so the join
    with one-segment-per-customer runs on customer-months, not on raw lines.
    """
    per_cm = lines.groupBy("year", "month", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")
    )
    seg = features.select("customer_id", "segment")
    j = per_cm.join(seg, "customer_id")
    return j.groupBy("year", "month", "segment").agg(
        F.sum("lines").alias("lines"),
        F.count(F.lit(1)).alias("customers"),
        F.sum("revenue").cast("decimal(20,2)").alias("revenue"),
    )


def country_revenue_share(analysis: DataFrame) -> DataFrame:
    """Net revenue per non-null country and its percent of all such revenue (countries are few)."""
    g = analysis.where(F.col("country").isNotNull()).groupBy("country").agg(revenue_sum().alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy(F.lit(0)))
    return g.select("country", "revenue", (100 * F.col("revenue") / total).alias("share_pct"))


def ledger_summary(raw: DataFrame, analysis: DataFrame, base: DataFrame) -> DataFrame:
    """One-row summary of the ledger before and after cleaning.

    Raw counts (rows, guests, missing descriptions, surplus duplicate copies,
    negative quantities and prices, zero prices), the cleaned base ledger (rows,
    customers, first and last time, months covered, share of returns), the top
    country's share of revenue and the peak month - each from one aggregation.
    """
    spark = raw.sparkSession
    r = raw.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("customer_id").isNull()).alias("missing_customer"),
        F.count_if(F.col("description").isNull()).alias("missing_description"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("price") < 0).alias("negative_price"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
    ).first()
    distinct_raw = drop_duplicate_lines(raw).count()
    b = base.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.min("invoice_date").alias("first"),
        F.max("invoice_date").alias("last"),
        F.count_distinct("year", "month").alias("months"),
        F.count_if(F.col("quantity") < 0).alias("neg"),
    ).first()
    top = country_revenue_share(analysis).orderBy(F.desc("revenue"), F.asc("country")).first()
    peak = revenue_by_month(analysis).orderBy(F.desc("revenue"), F.asc("year"), F.asc("month")).first()
    row = (
        r["raw_rows"],
        r["missing_customer"],
        r["missing_customer"] / r["raw_rows"] * 100 if r["raw_rows"] else None,
        r["missing_description"],
        r["raw_rows"] - distinct_raw,
        r["negative_quantity"],
        r["negative_price"],
        r["zero_price"],
        b["rows"],
        b["customers"],
        b["first"],
        b["last"],
        b["months"],
        b["neg"] / b["rows"] * 100 if b["rows"] else None,
        top["country"] if top else None,
        top["share_pct"] if top else None,
        peak["year_month"] if peak else None,
        peak["revenue"] if peak else None,
    )
    schema = (
        "raw_rows bigint, missing_customer bigint, missing_customer_pct double, missing_description bigint, "
        "duplicate_rows bigint, negative_quantity bigint, negative_price bigint, zero_price bigint, cleaned_rows bigint, "
        "customers bigint, first_invoice timestamp_ntz, last_invoice timestamp_ntz, months bigint, "
        "negative_quantity_pct double, top_country string, top_country_share_pct double, peak_month string, peak_month_revenue double"
    )
    return spark.createDataFrame([row], schema)
