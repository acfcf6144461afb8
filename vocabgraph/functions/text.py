"""Text renderings used by the CSV writers, and the words that names are compared by."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def iso_date(c: Column | str) -> Column:
    """A DATE as 'yyyy-MM-dd' text; NULL stays NULL."""
    return F.date_format(F.col(c) if isinstance(c, str) else c, "yyyy-MM-dd")


def csv_field(c: Column | str) -> Column:
    """One CSV field with forced quoting: NULL is an empty unquoted field, any other value
    (the empty string included) is wrapped in double quotes with inner quotes doubled."""
    v = (F.col(c) if isinstance(c, str) else c).cast("string")
    return F.when(v.isNull(), F.lit("")).otherwise(F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"')))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode's composed form (NFC), which Spark has no function for."""
    return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))


def words(c: Column | str) -> Column:
    """The words of a text in order: its composed form, lower-cased and split at every run of
    characters other than Unicode letters, marks and numbers. NULL gives NULL."""
    return F.filter(F.split(F.lower(composed(c)), r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")
