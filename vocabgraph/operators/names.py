"""Name dictionaries: every raw id of a column with the graph name it becomes.

A dictionary shows where two raw ids merge into one label or edge type. It groups the
column first, so the window that finds collisions runs over distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.functions.names import domain_label, reltype


def _dictionary(df: DataFrame, column: str, rule) -> DataFrame:
    counts = df.groupBy(F.col(column).alias("raw")).agg(F.count(F.lit(1)).alias("row_count"))
    std = counts.withColumn("standardized", rule(F.col("raw")))
    same = Window.partitionBy("standardized")
    return std.select(
        "raw", "standardized", "row_count",
        (F.count(F.lit(1)).over(same) > 1).alias("collides"),
    )


def label_dictionary(df: DataFrame, column: str = "domain_id") -> DataFrame:
    """(raw, standardized, row_count, collides) under the node label rule."""
    return _dictionary(df, column, domain_label)


def reltype_dictionary(df: DataFrame, column: str = "relationship_id", dialect: str = "bulk") -> DataFrame:
    """(raw, standardized, row_count, collides) under the bulk or online edge-type rule."""
    return _dictionary(df, column, lambda c: reltype(c, dialect))
