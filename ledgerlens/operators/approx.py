"""Quintile scores from approximate split points, for very many customers.

No sort and no shuffle of the customer table: three aggregation passes find,
for each tile boundary, the (metric, customer_id) key at that rank within a
rank error of n / accuracy:

1. a quantile sketch gives the metric value ``v`` near the boundary rank;
2. exact counts of keys below and equal to ``v`` place the boundary before,
   inside or after ``v``'s tie group;
3. inside a tie group a second sketch over customer ids splits the ties.

Each customer's tile is then one plus the number of split keys at or below its key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.runtime import freeze

_METRICS = ["recency", "frequency", "monetary"]


def ntile_starts(n: int, tiles: int = 5) -> list[int]:
    """1-based first rank of tiles 2..tiles under SQL NTILE (larger tiles first)."""
    q, m = divmod(n, tiles)
    starts = []
    for t in range(2, tiles + 1):
        starts.append((t - 1) * (q + 1) + 1 if t - 1 <= m else m * (q + 1) + (t - 1 - m) * q + 1)
    return starts


def _at_or_above(metric: Column, key: Column, v, kid, kind: str) -> Column:
    if kind == "before":
        return metric >= F.lit(v)
    if kind == "after":
        return metric > F.lit(v)
    return (metric > F.lit(v)) | ((metric == F.lit(v)) & (key >= F.lit(kid)))


def approx_scores(feats: DataFrame, key: str = "customer_id", accuracy: int = 10_000, tiles: int = 5) -> DataFrame:
    """Adds recency_score, frequency_score and monetary_score from approximate split keys."""
    feats = freeze(feats)
    n = feats.count()
    if n == 0:
        return feats.select("*", *[F.lit(None).cast("int").alias(f"{m}_score") for m in _METRICS])
    starts = [s for s in ntile_starts(n, tiles) if s <= n]  # fewer customers than tiles fill the first ones
    if not starts:
        return feats.select("*", *[F.lit(tiles if m == "recency" else 1).alias(f"{m}_score") for m in _METRICS])
    fracs = [(s - 0.5) / n for s in starts]
    sk = feats.agg(*[F.percentile_approx(m, fracs, accuracy).alias(m) for m in _METRICS]).first()
    values = {m: list(sk[m]) for m in _METRICS}
    counts_row = feats.agg(
        *[
            agg
            for m in _METRICS
            for j, v in enumerate(values[m])
            for agg in (
                F.count_if(F.col(m) < F.lit(v)).alias(f"{m}_lt{j}"),
                F.count_if(F.col(m) == F.lit(v)).alias(f"{m}_eq{j}"),
            )
        ]
    ).first()
    plan: dict[str, list] = {m: [] for m in _METRICS}
    inside = []
    for m in _METRICS:
        for j, (s, v) in enumerate(zip(starts, values[m])):
            lt, eq = counts_row[f"{m}_lt{j}"], counts_row[f"{m}_eq{j}"]
            if s <= lt:
                plan[m].append((v, None, "before"))
            elif s > lt + eq:
                plan[m].append((v, None, "after"))
            else:
                frac = (s - lt - 0.5) / eq
                inside.append((m, j, v, frac))
                plan[m].append((v, None, "inside"))
    if inside:
        ids = feats.agg(
            *[
                F.percentile_approx(F.when(F.col(m) == F.lit(v), F.col(key)), frac, accuracy).alias(f"{m}_{j}")
                for m, j, v, frac in inside
            ]
        ).first()
        for m, j, v, _ in inside:
            plan[m][j] = (v, ids[f"{m}_{j}"], "inside")
    out = []
    for m in _METRICS:
        tile = F.lit(1)
        for v, kid, kind in plan[m]:
            tile = tile + _at_or_above(F.col(m), F.col(key), v, kid, kind).cast("int")
        score = (6 - tile) if m == "recency" else tile
        out.append(score.cast("int").alias(f"{m}_score"))
    return feats.select("*", *out)
