"""Compare a Spark result with the same question answered by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from tripmart.sources.tables import TRIP_TABLES


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table as a view of its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TRIP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con


def normalize(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return float(f"{f:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, normalize(x)) for k, x in v.items()))
    return v


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(x) for x in row) for row in df.collect())


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return rel.columns, Counter(tuple(normalize(x) for x in row) for row in rel.fetchall())


def differences(df, con, sql: str) -> list[str]:
    """Human-readable differences between a Spark result and the SQL's."""
    problems = []
    cols, expected = duck_rows(con, sql)
    if [c.lower() for c in df.columns] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {df.columns} vs {cols}")
    got = spark_rows(df)
    if got != expected:
        missing = expected - got
        extra = got - expected
        problems.append(
            f"rows differ: {sum(got.values())} vs {sum(expected.values())}; "
            f"missing {list(missing.items())[:3]}; extra {list(extra.items())[:3]}"
        )
    return problems
