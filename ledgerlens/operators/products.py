"""The product table: one row per stock code, settled from the ledger's lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.money import PRICE_TYPE, REVENUE_TYPE, to_cents
from ledgerlens.functions.text import UNICODE_WHITESPACE
from ledgerlens.operators.cleaning import NON_PRODUCT_CODES
from ledgerlens.operators.ranking import exact_quantiles
from ledgerlens.runtime import freeze


def same_name(description: Column) -> Column:
    """Equal for descriptions that differ only in letter case or in the white space between words."""
    return F.lower(F.regexp_replace(description, f"[{UNICODE_WHITESPACE}]+", " "))


def product_names(sold: DataFrame) -> DataFrame:
    """(stock_code, name): the most frequent spelling of the product's most frequent name.

    Of names with equally many lines, that with the lowest spelling by code point wins; so does
    the lowest of equally frequent spellings. Lines without a description don't count.
    """
    spellings = sold.where("description IS NOT NULL").groupBy("stock_code", "description").agg(F.count("*").alias("lines"))
    names = spellings.groupBy("stock_code", same_name(F.col("description")).alias("same")).agg(
        F.sum("lines").alias("lines"),
        F.min("description").alias("lowest"),
        F.min(F.struct(-F.col("lines"), "description")).alias("usual"),
    )
    best = F.min(F.struct(-F.col("lines"), "lowest", F.col("usual.description").alias("name")))
    return names.groupBy("stock_code").agg(best.alias("best")).select("stock_code", "best.name")


def product_master(analysis: DataFrame) -> DataFrame:
    """One row per stock code of a product: name, selling period, usual price, units and revenue.

    Lines need a stock code and a price above 0; codes that stand for postage, fees and the like
    are left out. Name, period and median price come from sold lines and are null for products
    that were only returned. Revenue includes returns, at prices rounded to cents.
    """
    lines = analysis.where("stock_code IS NOT NULL AND price > 0").where(~F.col("stock_code").isin(*NON_PRODUCT_CODES))
    lines = freeze(lines.select("stock_code", "description", "invoice_date", "quantity", "price"))
    sold = lines.where("quantity > 0")
    quantity = F.col("quantity").cast("bigint")
    time = F.when(quantity > 0, F.col("invoice_date"))
    totals = lines.groupBy("stock_code").agg(
        F.min(time).alias("first_sold"),
        F.max(time).alias("last_sold"),
        F.sum(F.greatest(quantity, F.lit(0))).alias("units_sold"),
        F.sum(F.greatest(-quantity, F.lit(0))).alias("units_returned"),
        F.sum(F.col("quantity") * to_cents(F.col("price"), PRICE_TYPE)).cast(REVENUE_TYPE).alias("revenue"),
    )
    prices = exact_quantiles(sold, "price", {"median_price": 0.5}, ["stock_code"]).drop("_n")
    return (
        totals.join(product_names(sold), "stock_code", "left")
        .join(prices, "stock_code", "left")
        .select("stock_code", "name", "first_sold", "last_sold", "median_price", "units_sold", "units_returned", "revenue")
    )
