"""Many k-means models fitted together: one pass over the points per iteration.

A k sweep with several starts per k is dozens of independent models over the
same points. Fitting them one by one reads the points once per iteration per
model; here every model advances in the same pass:

* k-means++ seeding, one pass per seed rank: each task proposes, per model,
  its point with the smallest exponential race key -ln(u) / D(x)^2 (u from a
  hash of the seed, model, pass and key, so the draw does not depend on the
  partitioning); the smallest proposal wins - sampling proportional to D^2.
* Lloyd iterations: each task assigns its points to the nearest centre of every
  model (numpy over Arrow batches) and returns per-centre counts, coordinate
  sums and squared distances; a groupBy over those few rows gives the new centres.

Only centres (sum of k over models) travel between the driver and the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)


def _mix(x: np.ndarray) -> np.ndarray:
    """splitmix64 finaliser over uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _M1
        x = (x ^ (x >> np.uint64(27))) * _M2
        return x ^ (x >> np.uint64(31))


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1] from integer keys and a salt."""
    with np.errstate(over="ignore"):
        h = _mix(keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(salt % (1 << 63)))
    return ((h >> np.uint64(11)).astype(np.float64) + 1.0) / float(1 << 53)


def _salt(seed: int, k: int, start: int, rank: int) -> int:
    return seed * 1_000_003 + k * 10_007 + start * 1_009 + rank * 7


def _seed_pass(centers: list[np.ndarray], models: list[tuple[int, int]], rank: int, seed: int, cols, key_col):
    """Per task: for each model still needing centre number ``rank``, its best race candidate."""
    active = [m for m, (k, _) in enumerate(models) if k > rank]

    def fn(batches):
        best_key = np.full(len(models), np.inf)
        best_pt = np.zeros((len(models), len(cols)))
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            ids = pdf[key_col].to_numpy(dtype=np.int64)
            for m in active:
                u = uniform(ids, _salt(seed, models[m][0], models[m][1], rank))
                if rank == 0:
                    key = -np.log(u)
                else:
                    c = centers[m][:rank]
                    d2 = ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).min(axis=1)
                    with np.errstate(divide="ignore"):
                        key = np.where(d2 > 0, -np.log(u) / d2, np.inf)
                i = int(np.argmin(key))
                if key[i] < best_key[m]:
                    best_key[m], best_pt[m] = key[i], x[i]
        rows = [(m, float(best_key[m]), *best_pt[m]) for m in active if np.isfinite(best_key[m])]
        yield pd.DataFrame(rows, columns=["model", "race", *[f"c{j}" for j in range(len(cols))]])

    return fn


def _lloyd_pass(centers: list[np.ndarray], cols):
    """Per task: per-centre counts, coordinate sums and squared distances for every model."""
    offsets = np.cumsum([0] + [len(c) for c in centers])
    allc = np.vstack(centers)
    cn = (allc**2).sum(axis=1)

    def fn(batches):
        tot = len(allc)
        n = np.zeros(tot)
        s = np.zeros((tot, len(cols)))
        cost = np.zeros(tot)
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[cols].to_numpy(dtype=float)
            xn = (x**2).sum(axis=1)
            d = xn[:, None] - 2.0 * x @ allc.T + cn[None, :]
            for m in range(len(centers)):
                lo, hi = offsets[m], offsets[m + 1]
                lab = np.argmin(d[:, lo:hi], axis=1)
                idx = lo + lab
                np.add.at(n, idx, 1.0)
                np.add.at(s, idx, x)
                np.add.at(cost, idx, np.maximum(d[np.arange(len(x)), idx], 0.0))
        yield pd.DataFrame({"idx": np.arange(tot), "n": n, "cost": cost, **{f"s{j}": s[:, j] for j in range(len(cols))}})

    return fn


def fit_many(
    points: DataFrame,
    cols: list[str],
    models: list[tuple[int, int]],
    seed: int = 42,
    max_iter: int = 300,
    tol: float = 1e-4,
    key_col: str = "customer_id",
) -> list[dict]:
    """Fit k-means for every (k, start) in ``models`` together.

    A model stops when its centres move (summed squared shift) by at most
    ``tol`` times the mean column variance. Returns per model: ``centers``
    (k x d), ``inertia``, ``sizes`` and ``iterations``.
    """
    data = points.select(key_col, *cols)
    d = len(cols)
    variances = points.agg(*[F.var_pop(c) for c in cols]).first()
    tol = tol * float(np.mean([v or 0.0 for v in variances]))
    centers = [np.zeros((k, d)) for k, _ in models]
    seed_schema = "model long, race double, " + ", ".join(f"c{j} double" for j in range(d))
    for rank in range(max(k for k, _ in models)):
        props = data.mapInPandas(_seed_pass(centers, models, rank, seed, cols, key_col), seed_schema)
        best = props.groupBy("model").agg(F.min_by(F.struct(*[F.col(f"c{j}") for j in range(d)]), F.col("race")).alias("p"))
        for r in best.collect():  # one row a model
            centers[r.model][rank] = [r.p[f"c{j}"] for j in range(d)]
    return lloyd(data, cols, centers, tol, max_iter)


def lloyd(data: DataFrame, cols: list[str], centers: list[np.ndarray], tol: float, max_iter: int = 300) -> list[dict]:
    """Lloyd iterations for several models from the given centres, one shared pass per iteration.

    A model stops once its centres move (summed squared shift) by at most ``tol``.
    """
    d = len(cols)
    centers = [c.copy() for c in centers]
    done = [False] * len(centers)
    result = [dict(centers=centers[m], inertia=float("inf"), sizes=None, iterations=0) for m in range(len(centers))]
    schema = "idx long, n double, cost double, " + ", ".join(f"s{j} double" for j in range(d))
    names = ["n", "cost", *[f"s{j}" for j in range(d)]]
    for it in range(max_iter):
        live = [m for m in range(len(centers)) if not done[m]]
        if not live:
            break
        live_centers = [centers[m] for m in live]
        total = sum(len(c) for c in live_centers)
        part = data.mapInPandas(_lloyd_pass(live_centers, cols), schema)
        sums = part.groupBy("idx").agg(*[F.sum(c).alias(c) for c in names]).toArrow()  # one row a centre
        idx = sums.column("idx").to_numpy()
        acc = {c: np.bincount(idx, weights=sums.column(c).to_numpy(), minlength=total) for c in names}
        live_off = np.cumsum([0] + [len(c) for c in live_centers])
        for li, m in enumerate(live):
            lo, hi = live_off[li], live_off[li + 1]
            n = acc["n"][lo:hi]
            sums = np.column_stack([acc[f"s{j}"][lo:hi] for j in range(d)])
            new = centers[m].copy()
            nz = n > 0
            new[nz] = sums[nz] / n[nz, None]
            shift = float(((new - centers[m]) ** 2).sum())
            result[m].update(inertia=float(acc["cost"][lo:hi].sum()), sizes=n, iterations=it + 1)
            centers[m] = new
            result[m]["centers"] = new
            if shift <= tol:
                done[m] = True
    return result
