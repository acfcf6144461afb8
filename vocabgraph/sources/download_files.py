"""Ingest of vocabulary download files: one tab-separated ``<NAME>.csv`` per table, a header
line of column names, no quoting or escaping, NULL as an empty field and dates as
yyyyMMdd.

Each data line is checked against the declared schema of its table and either loaded or
quarantined with its file, physical line number and reason. Lines are split at '\\n' only,
so a value holding a tab or a line break breaks its row and is rejected, never silently
misread. Every valid line loads, the first after the header included.

Line numbers are computed without funnelling a file through one task: each input split
numbers its own lines, and the line counts of the splits before it (a small aggregate
over splits) give its offset.
"""

from __future__ import annotations

import logging
import time
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocabgraph.schemas import NULLABLE_COLUMNS, SOURCE_SCHEMAS
from vocabgraph.session import new_work_dir
from vocabgraph.sources import fs
from vocabgraph.sources.concurrent import run_all

log = logging.getLogger(__name__)

# Download file stem -> the table it loads. DRUG_STRENGTH has no declared schema here and
# loads as text columns named by its header.
DOWNLOAD_TABLES = {
    "CONCEPT": "concept",
    "CONCEPT_SYNONYM": "concept_synonym",
    "CONCEPT_RELATIONSHIP": "concept_relationship",
    "CONCEPT_ANCESTOR": "concept_ancestor",
    "VOCABULARY": "vocabulary",
    "DOMAIN": "concept_domain",
    "CONCEPT_CLASS": "concept_class",
    "RELATIONSHIP": "relationship",
    "DRUG_STRENGTH": "drug_strength",
}

QUARANTINE = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_number", T.LongType()),
    T.StructField("line", T.StringType()), T.StructField("reason", T.StringType()),
])


def numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """(line_number, line) of a text file, or of a folder's part files taken in name order
    as one file; the first line is number 1. Lines end at '\\n' only.

    The lines are written to the work folder with their place in the scan. Counting and
    numbering both read that copy, so a later scan that cuts the file elsewhere cannot
    misplace or lose a line."""
    scanned = spark.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"),
    )
    copy = new_work_dir(spark, "lines")
    scanned.write.parquet(copy)
    raw = spark.read.schema(scanned.schema).parquet(copy)
    splits = raw.groupBy("_file", "_start").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("_file", "_start", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per split. Joined by a shuffle instead, all lines of a split would meet in one task.
    return raw.join(F.broadcast(offsets), ["_file", "_start"]).select(
        (F.col("_offset") + F.col("_row") - F.col("_first") + 1).alias("line_number"), "line")


def _parses(v: Column, dtype: T.DataType, date_format: str) -> Column:
    if isinstance(dtype, T.LongType):
        return F.regexp_like(v, F.lit(r"^[+-]?[0-9]+$")) & v.try_cast("bigint").isNotNull()
    if isinstance(dtype, T.IntegerType):
        return F.regexp_like(v, F.lit(r"^[+-]?[0-9]+$")) & v.try_cast("int").isNotNull()
    if isinstance(dtype, T.DateType):
        return F.try_to_date(v, date_format).isNotNull()
    return F.lit(True)


def _typed(v: Column, dtype: T.DataType, date_format: str) -> Column:
    v = F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)
    if isinstance(dtype, T.DateType):
        return F.try_to_date(v, date_format)
    if isinstance(dtype, T.StringType):
        return v
    return v.try_cast(dtype)


def classify(lines: DataFrame, header: list[str], schema: T.StructType, date_format: str = "yyyyMMdd",
             required: set[str] | None = None) -> DataFrame:
    """Data lines with ``reason`` (NULL when the line loads, else 'field_count',
    'missing_value' or 'bad_value', in that order of precedence) and the typed columns of
    ``schema`` bound by header name. ``required`` names the columns that may not be empty
    (by default every declared column but the nullable ones)."""
    missing = [f.name for f in schema.fields if f.name not in header]
    if missing:
        raise ValueError(f"header lacks declared columns {missing}: {header}")
    fields = F.split(F.col("line"), "\t", -1)
    value = {f.name: F.get(fields, header.index(f.name)) for f in schema.fields}
    if required is None:
        required = {f.name for f in schema.fields if f.name not in NULLABLE_COLUMNS}
    empty_required = [value[f.name] == F.lit("") for f in schema.fields if f.name in required]
    unparsed = [(value[f.name] != F.lit("")) & ~_parses(value[f.name], f.dataType, date_format)
                for f in schema.fields if not isinstance(f.dataType, T.StringType)]

    def any_of(conds: list[Column]) -> Column:
        out = F.lit(False)
        for c in conds:
            out = out | c
        return out

    reason = (
        F.when(F.size(fields) != F.lit(len(header)), F.lit("field_count"))
        .when(any_of(empty_required), F.lit("missing_value"))
        .when(any_of(unparsed), F.lit("bad_value"))
    )
    return lines.where(F.col("line_number") > 1).select(
        "line_number", "line", reason.alias("reason"),
        *[_typed(value[f.name], f.dataType, date_format).alias(f.name) for f in schema.fields],
    )


@dataclass(frozen=True)
class IngestResult:
    """``summary``: (table_name, lines, loaded, rejected) per present file; ``tables``:
    the loaded rows per table; ``quarantine``: the rejected lines."""

    summary: DataFrame
    tables: dict[str, DataFrame]
    quarantine: DataFrame


def _schema_for(table: str, header: list[str]) -> tuple[T.StructType, set[str] | None]:
    """The declared schema of a table, or, for a table without one, text columns named by
    its header, none of them required."""
    if table in SOURCE_SCHEMAS:
        return SOURCE_SCHEMAS[table], None
    return T.StructType([T.StructField(n, T.StringType(), True) for n in header]), set()


def _ingest_file(spark: SparkSession, path: str, stem: str, table: str, load: str,
                 date_format: str) -> tuple[str, int, int, int]:
    """Load one download file into the folder of an unpublished load; returns (table_name, lines,
    loaded, rejected)."""
    header = (fs.read_first_line(spark, fs.list_data_files(spark, path)[0]) or "").split("\t")
    schema, required = _schema_for(table, header)
    checked = classify(numbered_lines(spark, path), header, schema, date_format, required).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        loaded = checked.where(F.col("reason").isNull()).select(*schema.fieldNames())
        loaded.write.parquet(f"{load}/{table}")
        rejects = checked.where(F.col("reason").isNotNull()).select(
            F.lit(f"{stem}.csv").alias("file_name"), "line_number", "line", "reason")
        rejects.write.parquet(f"{load}/quarantine/source={stem}")
        counts = checked.agg(F.count(F.lit(1)).alias("lines"), F.count("reason").alias("rejected")).first()
    finally:
        checked.unpersist()
    return table, counts["lines"], counts["lines"] - counts["rejected"], counts["rejected"]


def published_loads(spark: SparkSession, target: str) -> list[str]:
    """The folders of all loads that ended, in order of publishing."""
    target = target.rstrip("/")
    return [f"{target}/loads/{name}" for name in fs.list_names(spark, f"{target}/published")]


def loaded_tables(spark: SparkSession, target: str) -> dict[str, DataFrame]:
    """Each table with the rows of all published loads, and 'quarantine' with their rejected lines."""
    folders: dict[str, list[str]] = {}
    for load in published_loads(spark, target):
        for name in fs.list_names(spark, load):
            folders.setdefault(name, []).append(f"{load}/{name}")
    tables = {name: spark.read.parquet(*paths) for name, paths in folders.items() if name != "quarantine"}
    rejected = [spark.read.parquet(path).select(*QUARANTINE.fieldNames()) for path in folders.get("quarantine", [])]
    return tables | {"quarantine": reduce(DataFrame.unionByName, rejected, spark.createDataFrame([], QUARANTINE))}


def ingest_vocabulary_files(spark: SparkSession, folder: str, target: str, date_format: str = "yyyyMMdd") -> IngestResult:
    """Load every present download file of ``folder``, all or nothing.

    The files load side by side into ``<target>/loads/<load>/``: the loaded rows of each table and
    the rejected lines (``quarantine``, one ``source=<FILE>`` folder per file). Once all have
    succeeded, a marker ``<target>/published/<load>`` adds the load to what ``loaded_tables``
    reads. If one file fails, nothing of the load is read, so it can be repaired and all files
    loaded again. Missing files are skipped with a warning.
    """
    target = target.rstrip("/")
    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    present = {}
    for stem, table in DOWNLOAD_TABLES.items():
        path = f"{folder.rstrip('/')}/{stem}.csv"
        if fs.list_data_files(spark, path):
            present[stem] = (path, table)
        else:
            log.warning("download file %s.csv not found in %s; skipped", stem, folder)
    done = run_all({stem: (lambda stem=stem, path=path, table=table:
                           _ingest_file(spark, path, stem, table, f"{target}/loads/{name}", date_format))
                    for stem, (path, table) in present.items()})
    fs.write_text_file(spark, f"{target}/published/{name}", "")
    summary = spark.createDataFrame(
        [done[stem] for stem in present], "table_name string, lines bigint, loaded bigint, rejected bigint")
    tables = loaded_tables(spark, target)
    return IngestResult(summary=summary, tables=tables, quarantine=tables.pop("quarantine"))
