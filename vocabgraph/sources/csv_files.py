"""CSV datasets: one folder per logical file, holding a ``_header.csv`` line and headerless
part files written in parallel. Concatenating the header and the parts in name order gives
the single-file form; a graph bulk importer takes the header file and the parts as one
input. A plain single CSV file with its header on the first line is read as well.

Spark's reader skips names starting with '_', so the header file never reads as data.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocabgraph.functions.text import csv_field
from vocabgraph.sources import fs

HEADER_FILE = "_header.csv"
# Stands for NULL on read. It never occurs in written data, so a quoted empty field reads as
# '' while an unquoted empty field still reads as NULL.
_NULL_SENTINEL = "\u0000vocabgraph-null\u0000"


def parse_header(line: str) -> list[str]:
    """Column names of one CSV header line."""
    return next(csv.reader(io.StringIO(line.rstrip("\r\n"))))


def write_forced_quotes(df: DataFrame, path: str, columns: list[str] | None = None, part_records: int = 0) -> int:
    """Write ``df`` as a CSV dataset with every non-null value quoted (inner quotes
    doubled) and NULL as an empty unquoted field, replacing earlier output. Returns the number
    of records, counted as they are written. ``part_records`` limits the records of a part file,
    which one task reads; 0 leaves that to Spark. Each line is built by column expressions and
    written as text, because Spark's quote-all mode would write NULL as '""'."""
    spark = df.sparkSession
    cols = columns or df.columns
    line = F.concat_ws(",", *[csv_field(c) for c in cols]).alias("value")
    written = Observation()
    (df.select(line).observe(written, F.count(F.lit(1)).alias("records"))
       .write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", part_records).text(path))
    fs.write_text_file(spark, f"{path.rstrip('/')}/{HEADER_FILE}", ",".join(cols) + "\n")
    return written.get["records"]


def write_minimal_quotes(df: DataFrame, path: str, header: str, part_records: int = 0) -> int:
    """Write ``df`` (all STRING columns) as a CSV dataset that quotes only values holding a
    comma, quote or line break, with NULL and '' both as empty fields, replacing earlier
    output; ``header`` is the exact header line. Returns the number of records, as
    ``write_forced_quotes`` does."""
    spark = df.sparkSession
    written = Observation()
    (df.observe(written, F.count(F.lit(1)).alias("records")).write.mode("overwrite").option("maxRecordsPerFile", part_records)
       .option("header", "false").option("sep", ",").option("quote", '"').option("escape", '"')
       .option("nullValue", "").option("emptyValue", "").option("lineSep", "\n")
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
    fs.write_text_file(spark, f"{path.rstrip('/')}/{HEADER_FILE}", header + "\n")
    return written.get["records"]


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Column names of a CSV dataset folder or single file."""
    header_path = f"{path.rstrip('/')}/{HEADER_FILE}"
    if fs.exists(spark, header_path):
        return parse_header(fs.read_text_file(spark, header_path))
    files = fs.list_data_files(spark, path)
    first = fs.read_first_line(spark, files[0]) if files else None
    return parse_header(first) if first else []


def read_text_columns(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Read a CSV dataset as STRING columns bound by header name, in the order asked for
    (all columns in header order by default). A quoted field gives its text with doubled
    quotes undone, an unquoted empty field gives NULL and a quoted empty one ''. Embedded
    commas, quotes, line breaks and surrounding spaces are kept. A missing column fails.

    Records may span lines, so each part file is read by one task; the writers split a
    dataset into many parts so the read stays parallel.
    """
    names = read_header(spark, path)
    wanted = columns or names
    missing = [c for c in wanted if c not in names]
    if missing:
        raise ValueError(f"{path}: no column {missing} in header {names}")
    schema = T.StructType([T.StructField(n, T.StringType(), True) for n in names])
    is_folder = fs.exists(spark, f"{path.rstrip('/')}/{HEADER_FILE}")
    df = (
        spark.read.schema(schema)
        .option("header", "false" if is_folder else "true")
        .option("multiLine", "true").option("lineSep", "\n").option("sep", ",").option("quote", '"').option("escape", '"')
        .option("charToEscapeQuoteEscaping", "\u0000").option("nullValue", _NULL_SENTINEL).option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    return df.select(*wanted)
