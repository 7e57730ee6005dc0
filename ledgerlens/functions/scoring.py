"""Quintile tile formulas and the rule-based RFM segment map."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntile_of_rank(rank: Column, n: Column, tiles: int = 5) -> Column:
    """SQL ``NTILE`` tile of 1-based ``rank`` among ``n`` rows: larger tiles first."""
    q = F.floor(n / tiles)
    m = n % tiles
    big = m * (q + 1)
    return (
        F.when(rank <= big, F.floor((rank - 1) / (q + 1)) + 1)
        .otherwise(m + F.floor((rank - 1 - big) / q) + 1)
        .cast("int")
    )


def qcut_of_rank(rank: Column, n: Column, tiles: int = 5) -> Column:
    """Tile from interpolated quantile edges over ranks: ``max(1, ceil(t*(r-1)/(n-1)))``."""
    return F.greatest(F.lit(1), F.ceil(tiles * (rank - 1) / (n - 1))).cast("int")


# Segment of each (recency score, frequency score); the monetary score plays no part.
SEGMENT_RULES = {
    1: {1: "hibernating", 2: "hibernating", 3: "at_risk", 4: "at_risk", 5: "cant_lose"},
    2: {1: "hibernating", 2: "hibernating", 3: "at_risk", 4: "at_risk", 5: "cant_lose"},
    3: {1: "about_to_sleep", 2: "about_to_sleep", 3: "need_attention", 4: "loyal_customers", 5: "loyal_customers"},
    4: {1: "promising", 2: "potential_loyalists", 3: "potential_loyalists", 4: "loyal_customers", 5: "loyal_customers"},
    5: {1: "new_customers", 2: "potential_loyalists", 3: "potential_loyalists", 4: "champions", 5: "champions"},
}


def rf_code(r: Column, f: Column) -> Column:
    return F.concat(r.cast("string"), f.cast("string"))


def rule_segment(code: Column) -> Column:
    """Map a two-digit R/F code to its segment via a literal lookup map (25 entries)."""
    pairs = []
    for r, row in SEGMENT_RULES.items():
        for f, name in row.items():
            pairs += [F.lit(f"{r}{f}"), F.lit(name)]
    return F.element_at(F.create_map(*pairs), code)


# Business names handed to clusters from best to worst value rank.
CLUSTER_NAMES = [
    "Champions",
    "Loyal Customers",
    "Potential Loyalists",
    "At Risk",
    "Hibernating",
    "Needs Attention",
    "Others",
]
