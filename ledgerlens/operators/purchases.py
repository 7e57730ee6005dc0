"""What customers buy: returns traced to their sale, and products bought on the same invoice."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.operators.features import whole_days
from ledgerlens.operators.ranking import ordered_positions
from ledgerlens.runtime import broadcast_if_small, freeze

#: Products of one invoice that are paired with as many others in one group.
BASKET_BLOCK = 500
#: Pairs of products that a task holds before it counts them.
PAIRS_AT_ONCE = 8_000_000


def match_returns(lines: DataFrame) -> DataFrame:
    """Each returned line with the latest earlier sale of the same product to the same customer.

    A sale at the time of the return counts, and of several at one time that with the highest
    invoice number. Returns without such a sale, or without a stock code, keep nulls. The search
    runs within calendar months and carries only the last sale from one month to the next, so a
    customer with a large share of all lines is spread over many groups.
    """
    product = ["customer_id", "stock_code"]
    moved = lines.where("quantity <> 0").withColumn("month", F.trunc("invoice_date", "month"))
    returns = moved.where("quantity < 0")
    sale = F.struct(F.col("invoice_date").alias("sale_date"), F.col("invoice").alias("sale_invoice"))
    # one sale for each time is enough
    sales = freeze(
        moved.where("quantity > 0 AND stock_code IS NOT NULL").groupBy(*product, "month", "invoice_date").agg(F.max(sale).alias("sale"))
    )
    columns = [*product, "month", "invoice_date", "invoice", "quantity", "revenue"]
    events = returns.select(*columns, F.lit(None).cast(sales.schema["sale"].dataType).alias("sale")).unionByName(sales, allowMissingColumns=True)
    so_far = Window.partitionBy(*product, "month").orderBy("invoice_date", F.isnull("sale")).rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("same_month", F.last("sale", ignorenulls=True).over(so_far)).where("quantity < 0")

    months = sales.groupBy(*product, "month").agg(F.max("sale").alias("last_sale"))
    asked = returns.select(*product, "month").distinct().withColumn("last_sale", F.lit(None).cast(sales.schema["sale"].dataType))
    earlier = Window.partitionBy(*product).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = months.unionByName(asked).groupBy(*product, "month").agg(F.max("last_sale").alias("last_sale"))
    months = months.select(*product, "month", F.last("last_sale", ignorenulls=True).over(earlier).alias("before")).where("before IS NOT NULL")
    found = found.join(months, [*product, "month"], "left").withColumn("sale", F.coalesce("same_month", "before"))
    return found.select(
        *product,
        F.col("invoice").alias("return_invoice"),
        F.col("invoice_date").alias("return_date"),
        "quantity",
        "revenue",
        "sale.sale_invoice",
        "sale.sale_date",
        whole_days(F.col("sale.sale_date"), F.col("invoice_date")).alias("days_to_return"),
    )


def _count_pairs(batches):
    """(a, b, together) of the numbers in ``left`` and ``right``, in portions of about :data:`PAIRS_AT_ONCE`.

    Where ``alone``, both lists are the same sorted one, and each pair in it counts once.
    """

    def counted(keys: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(keys))
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        columns = [keys[starts] >> 32, keys[starts] & 0xFFFFFFFF, np.diff(np.append(starts, len(keys)))]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["a", "b", "together"])

    held, size = [], 0
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        n, m = (pc.list_value_length(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in (left, right))
        ones, others = (c.flatten().to_numpy(zero_copy_only=False) for c in (left, right))
        group = np.repeat(np.arange(len(n)), n)
        place = np.arange(len(ones)) - (np.cumsum(n) - n)[group]
        end = np.cumsum(m)[group]
        first = end - m[group] + np.where(batch.column("alone").to_numpy(zero_copy_only=False)[group], place + 1, 0)
        partners = end - first
        portion = np.cumsum(partners) // PAIRS_AT_ONCE
        for rows in np.split(np.arange(len(ones)), np.flatnonzero(np.diff(portion)) + 1):
            k = partners[rows]
            a = np.repeat(ones[rows], k)
            b = others[np.repeat(first[rows] - (np.cumsum(k) - k), k) + np.arange(k.sum())]
            if len(a):
                held.append(np.minimum(a, b) << 32 | np.maximum(a, b))
                size += len(a)
            if size >= PAIRS_AT_ONCE:
                yield counted(held)
                held, size = [], 0
    if held:
        yield counted(held)


def pair_counts(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """(a, b, together): baskets that hold both products, a before b; rows (invoice, stock_code) are distinct.

    Products are numbered in the order of their codes, and tasks count pairs of numbers. Large
    baskets are dealt to blocks, and each pair of blocks is paired by itself.
    """
    codes = ordered_positions(freeze(baskets.select("stock_code").where("stock_code IS NOT NULL").distinct()), ["stock_code"])
    numbers = broadcast_if_small(freeze(codes.select("stock_code", F.col("_pos").alias("number"))))
    sizes = baskets.groupBy("invoice").agg(F.ceil(F.count("*") / block).alias("blocks"))
    dealt = baskets.join(sizes, "invoice").join(numbers, "stock_code").withColumn("own", F.pmod(F.xxhash64("stock_code"), F.col("blocks")))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    x, y = F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y")
    sides = [F.sort_array(F.collect_list(F.when(F.col("own") == F.col(c), F.col("number")))).alias(s) for c, s in (("x", "left"), ("y", "right"))]
    groups = dealt.select("invoice", x, y, "own", "number").groupBy("invoice", "x", "y").agg(*sides)
    pairs = groups.select((F.col("x") == F.col("y")).alias("alone"), "left", "right").mapInArrow(_count_pairs, "a long, b long, together long")
    pairs = pairs.groupBy("a", "b").agg(F.sum("together").alias("together"))
    first, second = numbers.toDF("code_a", "a"), numbers.toDF("code_b", "b")
    return pairs.join(first, "a").join(second, "b").select(F.col("code_a").alias("a"), F.col("code_b").alias("b"), "together")


def bought_together(sold: DataFrame, top: int = 10) -> DataFrame:
    """For each product, the ``top`` others that share most invoices with it, ties by code.

    ``confidence`` is the share of the product's invoices that hold the companion, ``lift`` that
    share over the companion's share of all invoices. Every invoice counts, however large;
    repeated lines and lines without a code or invoice don't.
    """
    baskets = freeze(sold.select("invoice", "stock_code").where("invoice IS NOT NULL AND stock_code IS NOT NULL").distinct())
    invoices = baskets.agg(F.count_distinct("invoice")).first()[0]
    holding = broadcast_if_small(freeze(baskets.groupBy("stock_code").agg(F.count("*").alias("baskets"))))
    pairs = freeze(pair_counts(baskets))
    both = pairs.toDF("stock_code", "companion", "together").union(pairs.select("b", "a", "together"))
    best = Window.partitionBy("stock_code").orderBy(F.desc("together"), "companion")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    ranked = ranked.join(holding, "stock_code").join(holding.toDF("companion", "companion_baskets"), "companion")
    confidence = F.col("together") / F.col("baskets")
    return ranked.select(
        "stock_code", "rank", "companion", "together", confidence.alias("confidence"), (confidence / (F.col("companion_baskets") / F.lit(invoices))).alias("lift")
    )
