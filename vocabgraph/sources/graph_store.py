"""The stored graph: seven Parquet tables published as one version.

Layout under a graph root folder::

    versions/<version>/<table>/     the seven tables of one build
    published/<time>~<version>      an empty marker, created after all seven are written
    changes/<version>/<table>/      for an update, the rows added to and removed from each table

Markers start with the time of publishing, and readers open the version published last, so
they see either the previous graph or the new one, never a mix. A build that stops midway
leaves an unpublished version that no reader opens, and a rerun writes a fresh one.
Earlier versions are left in place for readers that still hold them open.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vocabgraph.operators.graph import Graph
from vocabgraph.operators.validate import duplicate_keys
from vocabgraph.schemas import GRAPH_SCHEMAS
from vocabgraph.session import new_work_dir
from vocabgraph.sources import fs
from vocabgraph.sources.concurrent import run_all


class DuplicateKeyError(ValueError):
    """Node keys carried by more than one node of their kind; nothing of the graph was written.

    ``keys`` has them all (kind, node_key, count), stored as Parquet under ``path``."""

    def __init__(self, keys: DataFrame, path: str):
        self.keys, self.path, self.total = keys, path, keys.count()
        super().__init__(f"{self.total} node keys are not unique; they are listed in {path}")


def published_version(spark: SparkSession, root: str) -> str | None:
    """The version published last under ``root``, or None."""
    names = fs.list_names(spark, f"{root.rstrip('/')}/published")
    return names[-1].rpartition("~")[2] if names else None


def check_unique_keys(concept_nodes: DataFrame, domain_nodes: DataFrame, vocabulary_nodes: DataFrame) -> None:
    """Raise DuplicateKeyError when a concept, domain or vocabulary key is carried by two
    nodes of its kind. All such keys are written to the work folder, outside the graph."""
    spark = concept_nodes.sparkSession
    path = new_work_dir(spark, "duplicate-keys")
    found = duplicate_keys(concept_nodes, domain_nodes, vocabulary_nodes)
    found.write.parquet(path)
    keys = spark.read.schema(found.schema).parquet(path)
    if not keys.isEmpty():
        raise DuplicateKeyError(keys, path)


def new_version() -> str:
    """A fresh version name; names sort by creation time (milliseconds, then a random tag)."""
    return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"


# The column that a table is sorted by. Files and row groups then hold narrow ranges of it, and
# scans for some concepts skip the others by their statistics.
SORT_KEYS = {"concept_nodes": "concept_id", "in_domain_edges": "src", "from_vocabulary_edges": "src",
             "semantic_edges": "src", "ancestor_edges": "src"}
ROW_GROUP_BYTES = 32 << 20


def write_table(df: DataFrame, root: str, version: str, name: str, by_range: bool = False) -> str:
    """Write one graph table of an unpublished version with its declared schema, sorted over all
    its files by ``SORT_KEYS``. ``by_range`` says that its partitions hold ranges of the key already."""
    schema = GRAPH_SCHEMAS[name]
    path = f"{version_path(root, version)}/{name}"
    # Columns are selected after the shuffle, so that an edge type common to all rows is not shuffled.
    dealt = df.repartitionByRange(SORT_KEYS[name]) if name in SORT_KEYS and not by_range else df
    rows = dealt.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    if name in SORT_KEYS:
        rows = rows.sortWithinPartitions(SORT_KEYS[name])
    rows.write.mode("overwrite").option("compression", "zstd").option("parquet.block.size", ROW_GROUP_BYTES).parquet(path)
    return path


def publish(spark: SparkSession, root: str, version: str) -> None:
    """Make ``version`` the graph readers open: one marker file, created last."""
    fs.write_text_file(spark, f"{root.rstrip('/')}/published/{int(time.time() * 1000):015d}~{version}", "")


def store_graph(graph: Graph, root: str, check_keys: bool = True) -> str:
    """Validate node keys, write the seven tables as a new version and publish it; returns
    the version. On a key violation nothing is written."""
    spark = graph.concept_nodes.sparkSession
    if check_keys:
        check_unique_keys(graph.concept_nodes, graph.domain_nodes, graph.vocabulary_nodes)
    version = new_version()
    run_all({name: (lambda df=df, name=name: write_table(df, root, version, name)) for name, df in graph.tables().items()})
    publish(spark, root, version)
    return version


def version_path(root: str, version: str) -> str:
    return f"{root.rstrip('/')}/versions/{version}"


def open_graph(spark: SparkSession, root: str, version: str | None = None) -> Graph:
    """The seven tables of the published graph (or of ``version``), read with their
    declared schemas. Raises FileNotFoundError when nothing is published."""
    version = version or published_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published graph under {root}")
    base = version_path(root, version)
    return Graph(**{name: spark.read.schema(schema).parquet(f"{base}/{name}") for name, schema in GRAPH_SCHEMAS.items()})


def clear_graph(spark: SparkSession, root: str) -> str:
    """Publish an empty graph: the seven tables exist with their schemas and no rows."""
    version = new_version()
    empty = {name: spark.createDataFrame([], schema) for name, schema in GRAPH_SCHEMAS.items()}
    run_all({name: (lambda df=df, name=name: write_table(df, root, version, name)) for name, df in empty.items()})
    publish(spark, root, version)
    return version


def table_counts(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """(table_name, row_count) of each stored table; Parquet footers answer the counts."""
    graph = open_graph(spark, root, version)
    frames = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
              for name, df in graph.tables().items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """The rows that only one of two tables has, each as often as it has it more, with ``change``
    ('added' or 'removed'). Rows compare on all columns of ``new``, NULL equal to NULL."""
    columns = new.columns
    both = old.select(*columns, F.lit(-1).alias("copies")).unionByName(new.select(*columns, F.lit(1).alias("copies")))
    net = both.groupBy(*columns).agg(F.sum("copies").alias("copies")).where("copies <> 0")
    each = F.explode(F.array_repeat(F.when(F.col("copies") > 0, "added").otherwise("removed"), F.abs("copies").cast("int")))
    return net.select(*columns, each.alias("change"))


def write_changes(spark: SparkSession, root: str, before: str | None, version: str) -> DataFrame:
    """Compare ``version`` with the version ``before`` it (None: an empty graph) and keep the rows
    added to and removed from each table; returns (table_name, added, removed, unchanged)."""
    new = open_graph(spark, root, version).tables()
    old = open_graph(spark, root, before).tables() if before else {n: df.limit(0) for n, df in new.items()}
    base = f"{root.rstrip('/')}/changes/{version}"
    run_all({name: (lambda name=name: row_changes(old[name], new[name]).write.parquet(f"{base}/{name}")) for name in new})
    changed = [df.agg(F.count_if(F.col("change") == "added").alias("added"), F.count_if(F.col("change") == "removed").alias("removed"))
               .select(F.lit(name).alias("table_name"), "added", "removed") for name, df in open_changes(spark, root, version).items()]
    return reduce(DataFrame.unionByName, changed).join(table_counts(spark, root, version), "table_name").select(
        "table_name", "added", "removed", (F.col("row_count") - F.col("added")).alias("unchanged"))


def open_changes(spark: SparkSession, root: str, version: str | None = None) -> dict[str, DataFrame]:
    """The changed rows by table, with ``change``, that the update to ``version`` (default: the
    published one) kept."""
    version = version or published_version(spark, root)
    return {name: spark.read.schema(StructType([*schema.fields, StructField("change", StringType())])).parquet(
        f"{root.rstrip('/')}/changes/{version}/{name}") for name, schema in GRAPH_SCHEMAS.items()}
