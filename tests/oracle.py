"""Compare a DataFrame with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import math
from collections import Counter

TABLES = ["billing_lines", "env_registry", "sku_categories", "resources", "resource_edges"]


def duck(tables_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, int):
        return round(float(v), digits)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, digits: int = 4):
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def rows_of_sql(tables_dir: str, sql: str, digits: int = 4):
    con = duck(tables_dir)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, Counter(tuple(_norm(v, digits) for v in r) for r in cur.fetchall())


def assert_matches_sql(df, tables_dir: str, sql: str, digits: int = 4):
    names, expected = rows_of_sql(tables_dir, sql, digits)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} expected rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected rows, e.g. {list(extra)[:3]}"
    )
