"""Money arithmetic. Amounts are doubles in the analysis ledger and decimals once typed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(10,2)"
REVENUE_TYPE = "decimal(20,2)"


def line_revenue(quantity: str = "quantity", price: str = "price") -> Column:
    """Signed line value, quantity times price."""
    return F.col(quantity) * F.col(price)


def revenue_sum(col: str = "revenue") -> Column:
    """Exact sum of line values: added as decimals, so ties and zeros come out as such."""
    return F.sum(F.col(col).cast("decimal(28,10)")).cast("double")


def to_cents(col: Column, dtype: str) -> Column:
    """Round half away from zero to two places into a decimal of the given type.

    A double is rounded through its shortest decimal text, so a price read as
    ``2.675`` becomes 2.68.
    """
    return col.cast(dtype)


def sales_part(revenue: Column) -> Column:
    """Positive part of a line value; returns and zero lines give 0."""
    return F.when(revenue > 0, revenue).otherwise(F.lit(0))


def returns_part(revenue: Column) -> Column:
    """Returned value of a line as a non-negative amount; sales give 0."""
    return F.when(revenue < 0, -revenue).otherwise(F.lit(0))
