"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgraph.session import new_work_dir

#: A word: a run of anything but the space and the control characters from tab to return.
WORD = r"[^\x20\x09-\x0D]+"
#: The characters that separate words.
BLANKS = " \t\n\x0b\x0c\r"


def text_of(column: str) -> Column:
    """A text column in which null reads as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def word_count(column: str) -> Column:
    return F.regexp_count(text_of(column), F.lit(WORD)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to the shared work folder and read it back, so that later steps
    neither repeat its work nor depend on the executors that did it."""
    spark: SparkSession = df.sparkSession
    path = new_work_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
