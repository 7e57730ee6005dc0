"""Row-set comparison of a Spark DataFrame with DuckDB reference SQL over the same Parquet tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["invoice_lines", "base_extract", "feature_export"]


def duck_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def _norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, places) if abs(f) < 1e6 else float(f"{f:.{places + 6}g}")
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def assert_same_rows(spark_df, data_dir: str, sql: str, places: int = 6):
    cols, expected = duck_rows(data_dir, sql)
    got = spark_df.collect()
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    e = sorted((tuple(_norm(v, places) for v in r) for r in expected), key=_key)
    g = sorted((tuple(_norm(v, places) for v in r) for r in got), key=_key)
    assert len(e) == len(g), f"row count {len(g)} != {len(e)}"
    bad = [(x, y) for x, y in zip(g, e) if not _close(x, y, places)]
    assert not bad, f"{len(bad)} rows differ, e.g. got {bad[0][0]} expected {bad[0][1]}"


def _close(a, b, places):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=10 ** (-places + 1)):
                return False
        elif x != y:
            return False
    return True
