"""Profiling and data-quality reports over the raw and analysis ledgers.

Each report reads its input once: columns are unpivoted into (column, value)
rows and grouped together, instead of looping over columns or groups.
Quantiles are exact (see :func:`ledgerlens.operators.ranking.exact_quantiles`).
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions.calendar import year_month
from ledgerlens.functions.text import strip_text
from ledgerlens.operators.cleaning import invalid_cancellation
from ledgerlens.operators.ranking import exact_quantiles, ordered_positions
from ledgerlens.runtime import broadcast_if_small, freeze
from ledgerlens.sources.ledger import RAW_COLUMNS

TEXT_COLUMNS = ["invoice", "stock_code", "description", "country"]
NUMERIC_COLUMNS = ["quantity", "price", "customer_id", "revenue", "year", "month", "day", "hour"]


def _is_missing(df: DataFrame, c: str) -> Column:
    """Null, or NaN for floating columns."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.col(c).isNull() | F.isnan(F.col(c))
    return F.col(c).isNull()


def _lookup(mapping: dict, key: Column) -> Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.element_at(F.create_map(*pairs), key)


def _long(df: DataFrame, cols: list[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot ``cols`` (cast to double) into (column_name, value) rows."""
    wide = df.select(*[F.col(c).cast("double").alias(c) for c in cols])
    return wide.unpivot([], cols, name, value)


def column_profile(raw: DataFrame) -> DataFrame:
    """Type, rows, nulls (NaN included) and null share per column, in schema order."""
    cols = raw.columns
    one = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(_is_missing(raw, c)).alias(c) for c in cols])
    long = one.unpivot(["_rows"], cols, "column_name", "nulls")
    ordinal = {c: i + 1 for i, c in enumerate(cols)}
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    return long.select(
        _lookup(ordinal, F.col("column_name")).cast("int").alias("ordinal"),
        "column_name",
        _lookup(types, F.col("column_name")).alias("data_type"),
        F.col("_rows").alias("rows"),
        F.col("nulls").cast("bigint").alias("nulls"),
        F.try_divide(F.col("nulls"), F.col("_rows")).cast("double").alias("null_share"),
    )


QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def numeric_summary(analysis: DataFrame, cols: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max per numeric column, one without values included."""
    long = _long(analysis, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    q = exact_quantiles(long, "value", QUARTILES, ["column_name"]).drop("_n")
    every = analysis.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    stats = F.broadcast(every).join(stats, "column_name", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return stats.join(broadcast_if_small(q), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "median", "q75", "max"
    )


def categorical_profile(raw: DataFrame, cols: list[str] = TEXT_COLUMNS, k: int = 5) -> DataFrame:
    """Cardinality and the ``k`` most common values (share of non-null rows) per text column."""
    long = raw.select(*cols).unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    totals = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("cardinality"), F.sum("rows").alias("nonnull"))
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc("value"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(F.broadcast(totals), "column_name").select(
        "column_name",
        F.col("rank").cast("int"),
        "value",
        "cardinality",
        (F.col("rows") / F.col("nonnull")).alias("share"),
    )


def missingness_by_month(raw: DataFrame, ts: str = "invoice_date") -> DataFrame:
    """Null share of every column per ``yyyy-MM`` bucket of invoice time."""
    cols = raw.columns
    g = raw.groupBy(year_month(F.col(ts)).alias("bucket")).agg(
        *[F.avg(_is_missing(raw, c).cast("int")).alias(c) for c in cols]
    )
    return g.unpivot(["bucket"], cols, "column_name", "null_share")


def sign_audit(raw: DataFrame) -> DataFrame:
    return raw.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity"),
        F.count_if(F.col("quantity") == 0).alias("zero_quantity"),
        F.count_if(F.col("price") < 0).alias("negative_price"),
        F.count_if(F.col("price") == 0).alias("zero_price"),
    )


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Every occurrence of a row that appears two or more times, with its group size.

    Group sizes come from a grouping that combines copies map-side; the raw
    lines are then matched to the repeated groups with a null-safe join, where
    adaptive execution can split a partition holding a very large copy group.
    """
    cols = raw.columns
    groups = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    g = groups.select(*[F.col(c).alias(f"_g_{c}") for c in cols], "copies")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return raw.join(g, same, "inner").select(*cols, "copies")


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Surplus copies of whole rows, raw and after description stripping."""
    cols = raw.columns
    exact = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    stripped_key = [strip_text("description").alias("description") if c == "description" else F.col(c) for c in cols]
    per_key = exact.groupBy(*stripped_key).agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("n"))
    t = per_key.agg(F.sum("n").alias("rows"), F.sum("variants").alias("exact"), F.count(F.lit(1)).alias("stripped"))
    return t.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("stage"), (F.col("rows") - F.col("exact")).alias("duplicates")),
                F.struct(F.lit("stripped").alias("stage"), (F.col("rows") - F.col("stripped")).alias("duplicates")),
            )
        ).alias("s")
    ).select("s.stage", F.col("s.duplicates").cast("bigint").alias("duplicates"))


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Rows entering and leaving each cleaning step, from one grouping of the stripped lines."""
    cols = raw.columns
    x = raw.select(*[strip_text(c).alias(c) if c == "description" else F.col(c) for c in cols])
    g = x.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    keep1 = ~F.col("price").eqNullSafe(0)
    keep2 = keep1 & ~invalid_cancellation(F.col("invoice"), F.col("quantity"))
    t = g.agg(
        F.sum("n").alias("raw"),
        F.sum(F.when(keep1, F.col("n")).otherwise(0)).alias("s1"),
        F.sum(F.when(keep2, F.col("n")).otherwise(0)).alias("s2"),
        F.count_if(keep2).alias("s3"),
        F.count_if(keep2 & F.col("customer_id").isNotNull() & ~F.isnan("customer_id")).alias("s4"),
    )
    steps = [
        (1, "drop_zero_price", "raw", "s1"),
        (2, "drop_invalid_cancellations", "s1", "s2"),
        (3, "drop_duplicates", "s2", "s3"),
        (4, "drop_guests", "s3", "s4"),
    ]
    rows = F.array(
        *[
            F.struct(
                F.lit(i).alias("step_no"),
                F.lit(name).alias("step"),
                F.col(a).cast("bigint").alias("rows_before"),
                F.col(b).cast("bigint").alias("rows_after"),
            )
            for i, name, a, b in steps
        ]
    )
    return t.select(F.explode(rows).alias("s")).select("s.*")


IQR_COLUMNS = ["quantity", "price", "revenue"]


def iqr_outliers(analysis: DataFrame, cols: list[str] = IQR_COLUMNS, factor: float = 1.5) -> DataFrame:
    """Lines strictly beyond ``factor`` interquartile ranges, per column; nothing is removed."""
    long = _long(analysis, cols)
    q = exact_quantiles(long, "value", {"q1": 0.25, "q3": 0.75}, ["column_name"]).drop("_n")
    iqr = F.col("q3") - F.col("q1")
    bounds = q.select(
        "column_name", "q1", "q3", (F.col("q1") - factor * iqr).alias("lower"), (F.col("q3") + factor * iqr).alias("upper")
    )
    j = long.join(F.broadcast(bounds), "column_name")
    out = (F.col("value") < F.col("lower")) | (F.col("value") > F.col("upper"))
    g = j.groupBy("column_name", "q1", "q3", "lower", "upper").agg(
        F.count_if(out).alias("outliers"), F.count(F.lit(1)).alias("_n")
    )
    return g.select("column_name", "q1", "q3", "lower", "upper", "outliers", (100 * F.col("outliers") / F.col("_n")).alias("pct"))


def box_stats(df: DataFrame, group: list[str], cols: list[str], factor: float = 1.5) -> DataFrame:
    """Quartiles, whiskers (most extreme values within the fences) and outlier counts.

    Output: the group columns, ``metric``, q1, median, q3, low, high, outliers.
    """
    long = df.select(*group, *[F.col(c).cast("double").alias(c) for c in cols]).unpivot(group, cols, "metric", "value")
    long = long.where(F.col("value").isNotNull())
    keys = [*group, "metric"]
    q = exact_quantiles(long, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}, keys).drop("_n")
    iqr = F.col("q3") - F.col("q1")
    j = long.join(broadcast_if_small(q), keys)
    lo_f, hi_f = F.col("q1") - factor * iqr, F.col("q3") + factor * iqr
    inside = (F.col("value") >= lo_f) & (F.col("value") <= hi_f)
    return j.groupBy(*keys, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("value"))).alias("low"),
        F.max(F.when(inside, F.col("value"))).alias("high"),
        F.count_if(~inside).alias("outliers"),
    )


def quantity_box_stats_by_year(analysis: DataFrame) -> DataFrame:
    return box_stats(analysis, ["year"], ["quantity"]).select("year", "q1", "median", "q3", "low", "high", "outliers")


def equal_width_histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """``bins`` equal-width bins per column between its min and max, last bin closed.

    Empty bins are listed. A constant column spans value - 0.5 to value + 0.5.
    """
    long = _long(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    flat = F.col("mn") == F.col("mx")
    stats = stats.select(
        "column_name",
        F.when(flat, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(flat, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    return _histogram(long, stats, F.lit(bins))


def _histogram(long: DataFrame, stats: DataFrame, nbins: Column) -> DataFrame:
    """Counts of ``long`` values in equal-width bins described by stats (lo, hi, width, nbins)."""
    stats = stats.withColumn("nbins", nbins.cast("int"))
    b = F.least(F.floor((F.col("value") - F.col("lo")) / F.col("width")).cast("int") + 1, F.col("nbins"))
    counts = long.join(F.broadcast(stats), "column_name").groupBy("column_name", b.alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    grid = stats.select("column_name", "lo", "hi", "width", "nbins", F.explode(F.sequence(F.lit(1), F.col("nbins"))).alias("bin"))
    edge_hi = F.when(F.col("bin") == F.col("nbins"), F.col("hi")).otherwise(F.col("lo") + F.col("bin") * F.col("width"))
    return grid.join(counts, ["column_name", "bin"], "left").select(
        "column_name",
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_lo"),
        edge_hi.alias("bin_hi"),
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
    )


def log_magnitude_histogram(analysis: DataFrame, cols: list[str] = IQR_COLUMNS) -> DataFrame:
    """Histogram of ln(1 + |x|) with automatic bin width: the smaller of Sturges and a
    Freedman-Diaconis width floored at half the square-root-rule width."""
    wide = analysis.select(*[F.log1p(F.abs(F.col(c).cast("double"))).alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
    q = exact_quantiles(long, "value", {"q1": 0.25, "q3": 0.75}, ["column_name"])
    mm = long.groupBy("column_name").agg(F.min("value").alias("mn"), F.max("value").alias("mx"))
    s = mm.join(q, "column_name")
    n, ptp = F.col("_n").cast("double"), F.col("mx") - F.col("mn")
    fd = 2.0 * (F.col("q3") - F.col("q1")) * F.pow(n, -1.0 / 3.0)
    sturges = ptp / (F.log2(n) + 1.0)
    sqrt_rule = ptp / F.sqrt(n)
    width = F.least(F.greatest(fd, sqrt_rule / 2), sturges)
    flat = ptp == 0
    stats = s.select(
        "column_name",
        F.when(flat, F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(flat, F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"),
        F.when(flat | (width <= 0), F.lit(1)).otherwise(F.ceil(ptp / width)).alias("_nb"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("_nb"))
    return _histogram(long, stats, F.col("_nb"))


def _kde_partials(points: dict[str, tuple[float, float, float]], n_points: int):
    """Per-partition Gaussian kernel sums on each column's grid (numpy, chunked)."""

    def fn(batches):
        acc = {c: np.zeros(n_points) for c in points}
        grids = {c: np.linspace(lo, hi, n_points) for c, (lo, hi, _) in points.items()}
        for pdf in batches:
            for c, part in pdf.groupby("column_name"):
                lo, hi, h = points[c]
                if not h > 0:
                    continue
                v = part["value"].to_numpy(dtype=float)
                w = part["w"].to_numpy(dtype=float)
                g = grids[c]
                for s in range(0, len(v), 4096):
                    d = (g[:, None] - v[None, s : s + 4096]) / h
                    acc[c] += (np.exp(-0.5 * d * d) * w[None, s : s + 4096]).sum(axis=1)
        import pandas as pd

        rows = [(c, i + 1, float(acc[c][i])) for c in acc for i in range(n_points)]
        yield pd.DataFrame(rows, columns=["column_name", "point_no", "ksum"])

    return fn


def density_curve(df: DataFrame, cols: list[str], n_points: int = 200) -> DataFrame:
    """Gaussian kernel density (bandwidth = sample std * n^(-1/5)) on an even grid from min to max.

    Values are reduced to (column, value, count) first; each task adds its
    kernel sums on the grid, so only ``n_points`` rows per task and column are shuffled.
    """
    long = _long(df, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.stddev_samp("value").alias("sd"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    st = {r.column_name: r for r in stats.collect()}
    points = {}
    for c, r in st.items():
        h = (r.sd or 0.0) * r.n ** (-0.2) if r.n else 0.0
        points[c] = (float(r.lo), float(r.hi), float(h))
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w"))
    part = counts.mapInPandas(_kde_partials(points, n_points), "column_name string, point_no int, ksum double")
    sums = part.groupBy("column_name", "point_no").agg(F.sum("ksum").alias("ksum"))
    meta = stats.select(
        "column_name",
        "n",
        "lo",
        "hi",
        (F.col("sd") * F.pow(F.col("n").cast("double"), -0.2)).alias("h"),
    )
    step = (F.col("hi") - F.col("lo")) / (n_points - 1)
    x = F.when(F.col("point_no") == n_points, F.col("hi")).otherwise(F.col("lo") + (F.col("point_no") - 1) * step)
    dens = F.when(F.col("h") > 0, F.col("ksum") / (F.col("n") * F.col("h") * math.sqrt(2 * math.pi)))
    return sums.join(F.broadcast(meta), "column_name").select("column_name", F.col("point_no").cast("int"), x.alias("x"), dens.alias("density"))


def spearman_matrix(analysis: DataFrame, cols: list[str] = NUMERIC_COLUMNS) -> DataFrame:
    """Spearman rho for every ordered pair of columns, nulls dropped per pair.

    Average ranks are computed per row set: all rows for columns without nulls,
    and rows where the nullable columns of the pair are present otherwise (so
    pairs with customer_id leave guests out). Average ranks of a row set of n
    rows always have mean (n + 1) / 2, so with centred ranks c the correlation is
    sum(c_a c_b) / sqrt(sum(c_a^2) sum(c_b^2)): the squared sums come from the
    small (value, count) rank tables and one pass over the lines adds the cross
    products of every pair.
    """
    base = freeze(analysis.select(*[F.when(~_is_missing(analysis, c), F.col(c).cast("double")).alias(c) for c in cols]))
    null_counts = base.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first().asDict()
    nullable = [c for c in cols if null_counts[c] > 0]

    def row_set(a: str, b: str) -> tuple[str, ...]:
        return tuple(sorted({a, b} & set(nullable)))

    def present(s) -> Column:
        cond = F.lit(True)
        for m in s:
            cond = cond & F.col(m).isNotNull()
        return cond

    needed: dict[tuple[tuple[str, ...], str], int] = {}
    for a, b in combinations(cols, 2):
        for c in (a, b):
            needed.setdefault((row_set(a, b), c), len(needed))
    for c in cols:
        needed.setdefault((row_set(c, c), c), len(needed))

    # one pass: every line contributes its value to each rank table whose row set it belongs to
    entries = F.array(
        *[F.when(present(s) & F.col(c).isNotNull(), F.struct(F.lit(t).alias("_t"), F.col(c).alias("_v"))) for (s, c), t in needed.items()]
    )
    counts = (
        base.select(F.explode(F.filter(entries, lambda e: e.isNotNull())).alias("e"))
        .groupBy("e._t", "e._v")
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    ranks = ordered_positions(freeze(counts), ["_v"], weight="_w", group_by=["_t"])
    centred = F.col("_pos") + (F.col("_w") + 1) / 2.0 - (F.col("_total") + 1) / 2.0
    ranks = freeze(ranks.select("_t", "_v", "_w", "_total", centred.alias("_c")))
    stats = ranks.groupBy("_t").agg(
        F.sum(F.col("_w") * F.col("_c") * F.col("_c")).alias("ss"), F.max("_total").alias("n")
    ).collect()
    spread = {r["_t"]: (r["ss"], r["n"]) for r in stats}

    # one table per column holds the ranks of its values in every row set
    ranked = base
    for column in cols:
        own = [t for (_, c), t in needed.items() if c == column]
        table = ranks.where(F.col("_t").isin(own)).groupBy("_v").agg(*[F.max(F.when(F.col("_t") == t, F.col("_c"))).alias(f"_c{t}") for t in own])
        ranked = ranked.join(table, F.col(column) == F.col("_v"), "left").drop("_v")

    pairs = list(combinations(cols, 2))
    sums = []
    for i, (a, b) in enumerate(pairs):
        s = row_set(a, b)
        ok = present(s) & F.col(a).isNotNull() & F.col(b).isNotNull()
        sums.append(F.sum(F.when(ok, F.col(f"_c{needed[(s, a)]}") * F.col(f"_c{needed[(s, b)]}"))).alias(f"p{i}"))
    row = ranked.agg(*sums).first()

    def rho(a: str, b: str, cross) -> float | None:
        s = row_set(a, b)
        ss_a, n = spread.get(needed[(s, a)], (0.0, 0))
        ss_b, _ = spread.get(needed[(s, b)], (0.0, 0))
        if not n or n < 2 or not ss_a or not ss_b or cross is None:
            return None
        return float(cross) / float(np.sqrt(ss_a * ss_b))

    out = []
    for a in cols:
        s = row_set(a, a)
        ss, n = spread.get(needed[(s, a)], (0.0, 0))
        out.append((a, a, 1.0 if n and n >= 2 and ss else None))
    for i, (a, b) in enumerate(pairs):
        r = rho(a, b, row[f"p{i}"])
        out += [(a, b, r), (b, a, r)]
    return analysis.sparkSession.createDataFrame(out, "col_a string, col_b string, rho double")
