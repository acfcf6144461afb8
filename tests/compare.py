"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

from vocabgraph.schemas import SOURCE_SCHEMAS


def norm(v):
    """A hashable canonical form: structs and maps become sorted (key, value) tuples,
    lists become tuples, dates ISO text."""
    if isinstance(v, Row):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(norm(x) for x in r) for r in df.collect())


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in SOURCE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, Counter(tuple(norm(x) for x in r) for r in rows)


def assert_same(df: DataFrame, sql: str, folder: str) -> None:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, folder)
    assert s_cols == d_cols, (s_cols, d_cols)
    only_spark = s_rows - d_rows
    only_sql = d_rows - s_rows
    assert not only_spark and not only_sql, (
        f"{sum(only_spark.values())} rows only in Spark, e.g. {list(only_spark)[:3]}; "
        f"{sum(only_sql.values())} rows only in SQL, e.g. {list(only_sql)[:3]}"
    )
