"""Helpers for comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

from tripflow.sources.tables import RAW_TABLE_NAMES, table_path


def duckdb_connection(data_dir: str):
    """A DuckDB connection with the raw tables of ``data_dir`` registered as views."""
    import duckdb

    con = duckdb.connect()
    for name in RAW_TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(df: DataFrame, digits: int = 9) -> Counter:
    cols = df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.collect())


def duckdb_rows(con, sql: str, columns: list[str], digits: int = 9) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(row[i], digits) for i in idx) for row in rel.fetchall())


def diff(spark_rows: Counter, duck_rows: Counter, limit: int = 5) -> str:
    only_spark = list((spark_rows - duck_rows).items())[:limit]
    only_duck = list((duck_rows - spark_rows).items())[:limit]
    return f"only in Spark: {only_spark}\nonly in DuckDB: {only_duck}"
