"""End-to-end jobs: extract files, bulk-import files, the stored graph and its report.

    tables --extract_to_csv--> five extract CSV datasets --bulk_import_from_extract--> seven import files
    tables --build_and_store--> stored graph --validation report / clear
    extract CSV --load_from_extract--> stored graph

Each job writes its output and returns a small manifest DataFrame with the number of records of
each file, counted as they were written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgraph.functions.text import iso_date
from vocabgraph.operators import ancestry, bulk, extract, graph, validate
from vocabgraph.operators.graph import Graph
from vocabgraph.schemas import CONCEPT
from vocabgraph.sources import csv_files, graph_store
from vocabgraph.sources.concurrent import run_all
from vocabgraph.sources.tables import VocabularyTables, read_table

# Extract file name -> columns, in file order.
EXTRACT_COLUMNS = {
    "concepts_optimized.csv": CONCEPT.fieldNames() + ["synonyms"],
    "domain.csv": ["domain_id", "domain_name", "domain_concept_id"],
    "vocabulary.csv": ["vocabulary_id", "vocabulary_name", "vocabulary_reference", "vocabulary_version", "vocabulary_concept_id"],
    "concept_relationship.csv": ["concept_id_1", "concept_id_2", "relationship_id", "valid_start_date", "valid_end_date", "invalid_reason"],
    "concept_ancestor.csv": ["descendant_concept_id", "ancestor_concept_id", "min_levels_of_separation", "max_levels_of_separation"],
}


def _join_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _manifest(spark: SparkSession, headers: dict[str, str], records: dict[str, int]) -> DataFrame:
    """(file_name, header, records), one row per file; a quoted multi-line value is part of one record."""
    return spark.createDataFrame([(name, header, records[name]) for name, header in headers.items()],
                                 "file_name string, header string, records bigint")


# Extract --------------------------------------------------------------------------------

def extract_frames(t: VocabularyTables) -> dict[str, DataFrame]:
    """The five extract datasets as DataFrames: concepts with synonyms joined by '|' (NULL
    when none), the domain and vocabulary tables, relationships and ancestry (descendant
    first); dates as 'yyyy-MM-dd'."""
    concepts = extract.concepts_with_synonyms(t.concept, t.concept_synonym).select(
        *[iso_date(c).alias(c) if c.endswith("_date") else F.col(c) for c in CONCEPT.fieldNames()],
        F.array_join("synonyms", "|").alias("synonyms"),
    )
    return {
        "concepts_optimized.csv": concepts,
        "domain.csv": extract.domain_extract(t.domain).select(*EXTRACT_COLUMNS["domain.csv"]),
        "vocabulary.csv": extract.vocabulary_table_extract(t.vocabulary).select(*EXTRACT_COLUMNS["vocabulary.csv"]),
        "concept_relationship.csv": extract.relationship_extract(t.concept_relationship),
        "concept_ancestor.csv": extract.ancestor_extract(t.concept_ancestor),
    }


def extract_to_csv(t: VocabularyTables, folder: str, part_records: int = 0) -> DataFrame:
    """Write the five extract datasets into ``folder`` with every non-null value quoted,
    replacing earlier output; returns (file_name, header, records). ``part_records`` limits the
    records of a part file (0: no limit), so that reading them back is spread over more tasks."""
    records = run_all({name: (lambda df=df, name=name: csv_files.write_forced_quotes(
        df, _join_path(folder, name), EXTRACT_COLUMNS[name], part_records)) for name, df in extract_frames(t).items()})
    return _manifest(t.concept.sparkSession, {name: ",".join(columns) for name, columns in EXTRACT_COLUMNS.items()}, records)


def read_extract(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The five extract datasets as STRING columns bound by header name."""
    return {name: csv_files.read_text_columns(spark, _join_path(folder, name), cols)
            for name, cols in EXTRACT_COLUMNS.items()}


# Bulk import ----------------------------------------------------------------------------

BULK_FILES = list(bulk.HEADERS)


def bulk_frames_from_extract(extract_files: dict[str, DataFrame], label_delimiter: str = ";") -> dict[str, DataFrame]:
    """The seven import datasets from the extract: values stay text, no joins and no
    endpoint checks, so dangling rows are written too. Both edge datasets of the concepts are made
    from their three ids, which are kept as Parquet."""
    concepts = extract_files["concepts_optimized.csv"]
    ends = validate.materialize(concepts.select("concept_id", "domain_id", "vocabulary_id"))
    return {
        "nodes_domain.csv": bulk.bulk_domain_nodes(extract_files["domain.csv"]),
        "nodes_vocabulary.csv": bulk.bulk_vocabulary_nodes(extract_files["vocabulary.csv"]),
        "nodes_concept.csv": bulk.bulk_concept_node_rows(concepts, label_delimiter),
        "rels_in_domain.csv": bulk.bulk_in_domain_edges(ends),
        "rels_from_vocabulary.csv": bulk.bulk_from_vocabulary_edges(ends),
        "rels_semantic.csv": bulk.bulk_semantic_edges(extract_files["concept_relationship.csv"]),
        "rels_ancestor.csv": bulk.bulk_ancestor_edges(extract_files["concept_ancestor.csv"]),
    }


def write_bulk_import(frames: dict[str, DataFrame], folder: str, id_spaces: bool = False, part_records: int = 0) -> DataFrame:
    """Write the seven import datasets into ``folder`` (comma-delimited, minimal quoting,
    NULL and '' as empty fields, one header file each), replacing earlier files; returns
    (file_name, header, records)."""
    spark = next(iter(frames.values())).sparkSession
    headers = bulk.HEADERS_ID_SPACES if id_spaces else bulk.HEADERS
    records = run_all({name: (lambda name=name: csv_files.write_minimal_quotes(
        frames[name], _join_path(folder, name), headers[name], part_records)) for name in BULK_FILES})
    return _manifest(spark, {n: headers[n] for n in BULK_FILES}, records)


def importer_arguments(folder: str) -> list[str]:
    """Arguments for a graph bulk importer: how to read the files, then the node and
    relationship datasets, each its header file followed by its part files.

    The importer splits synonyms and labels at one delimiter, so write the files with
    ``label_delimiter="|"`` for it. Names may hold line breaks, hence the multi-line setting.
    """
    args = ["--array-delimiter=|", "--multiline-fields=true"]
    for name in BULK_FILES:
        kind = "--nodes" if name.startswith("nodes_") else "--relationships"
        base = _join_path(folder, name)
        args.append(f"{kind}={base}/{csv_files.HEADER_FILE},{base}/part-.*")
    return args


def bulk_import_from_extract(spark: SparkSession, extract_folder: str, folder: str, id_spaces: bool = False,
                             label_delimiter: str = ";") -> DataFrame:
    """Turn the extract datasets into the seven import datasets; returns the manifest."""
    frames = bulk_frames_from_extract(read_extract(spark, extract_folder), label_delimiter)
    return write_bulk_import(frames, folder, id_spaces)


# Ancestry -------------------------------------------------------------------------------

def write_ancestry(t: VocabularyTables, folder: str) -> DataFrame:
    """Compute the ancestry of a release that comes without one and write it into ``folder`` under
    the name and columns that ``read_table`` expects; returns the written table."""
    ancestry.ancestry_from_links(t.concept, t.concept_relationship).write.mode("overwrite").parquet(
        _join_path(folder, "concept_ancestor.parquet"))
    return read_table(t.concept.sparkSession, folder, "concept_ancestor")


# Stored graph ---------------------------------------------------------------------------

def build_and_store(t: VocabularyTables, root: str, dialect: str = "bulk") -> str:
    """Build the graph from the source tables, store it as a new version and publish it; returns
    the version. See ``build_version``."""
    version = build_version(t, root, dialect)
    graph_store.publish(t.concept.sparkSession, root, version)
    return version


def stored_unknown_ends(nodes: DataFrame, relationships: DataFrame, ancestry_table: DataFrame) -> DataFrame:
    """The ids that relationships and ancestry name but no node has, written to the work folder."""
    return validate.materialize(graph.unknown_ends(
        nodes.select("concept_id"), relationships.select("concept_id_1", "concept_id_2"),
        ancestry_table.select("descendant_concept_id", "ancestor_concept_id")))


def build_version(t: VocabularyTables, root: str, dialect: str = "bulk") -> str:
    """Build the graph from the source tables, check node keys and write the seven tables as a
    new version, which no reader opens until it is published; returns the version.

    The key check runs before anything is written and compares only rows whose id occurs again.
    The nodes are written first and the edge tables read them back, so the synonym fold runs
    once. Ids that edges name but no node has are looked up before the edges are written, so
    each large table is shuffled once, for its order.
    """
    spark = t.concept.sparkSession
    again = validate.materialize(t.concept.groupBy("concept_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("concept_id"))
    graph_store.check_unique_keys(extract.concept_rows(t.concept.join(again, "concept_id", "left_semi")), t.domain, t.vocabulary)
    version = graph_store.new_version()
    path = graph_store.write_table(graph.concept_nodes(t.concept, t.concept_synonym, by_range=True), root, version,
                                   "concept_nodes", by_range=True)
    nodes = spark.read.schema(graph_store.GRAPH_SCHEMAS["concept_nodes"]).parquet(path)
    g = graph.build_graph(nodes, t.concept_synonym, t.domain, t.vocabulary, t.concept_relationship,
                          t.concept_ancestor, dialect=dialect, nodes=nodes,
                          unknown=stored_unknown_ends(nodes, t.concept_relationship, t.concept_ancestor))
    run_all({name: (lambda df=df, name=name: graph_store.write_table(df, root, version, name))
             for name, df in g.tables().items() if name != "concept_nodes"})
    return version


def update_stored_graph(t: VocabularyTables, root: str, dialect: str = "bulk") -> DataFrame:
    """Bring the stored graph to another release and keep what changed.

    The new version is built beside the published one, compared with it and only then published,
    so readers see the old or the new graph as a whole and a key violation leaves the old one.
    Returns (table_name, added, removed, unchanged); the added and removed rows themselves are
    kept as tables (see ``graph_store.open_changes``). Without an earlier graph all rows are added.
    """
    spark = t.concept.sparkSession
    before = graph_store.published_version(spark, root)
    version = build_version(t, root, dialect)
    summary = graph_store.write_changes(spark, root, before, version)
    graph_store.publish(spark, root, version)
    return summary


def graph_from_extract(extract_files: dict[str, DataFrame], dialect: str = "bulk") -> Graph:
    """The graph as a loader reading the extract text builds it: ids cast to integers
    (bad text gives NULL), dates parsed strictly, synonyms split at every '|' ([] when
    NULL), labels from the domain and the standard flag. Several tables are made from the
    concepts, so those are parsed once and kept as Parquet."""
    def to_id(c: str):
        return F.col(c).try_cast("bigint")

    def to_day(c: str):
        return F.to_date(F.col(c), "yyyy-MM-dd")

    c = validate.materialize(extract_files["concepts_optimized.csv"])
    nodes = c.select(
        to_id("concept_id").alias("concept_id"), F.col("concept_name").alias("name"),
        "domain_id", "vocabulary_id", "concept_class_id", "standard_concept", "concept_code",
        to_day("valid_start_date").alias("valid_start_date"), to_day("valid_end_date").alias("valid_end_date"),
        "invalid_reason",
        F.coalesce(F.split("synonyms", "[|]", -1), graph.empty_strings()).alias("synonyms"),
        graph.concept_labels().alias("labels"),
    )
    d = extract_files["domain.csv"].select("domain_id", "domain_name", to_id("domain_concept_id").alias("domain_concept_id"))
    v = extract_files["vocabulary.csv"].select(
        "vocabulary_id", "vocabulary_name", "vocabulary_reference", "vocabulary_version",
        to_id("vocabulary_concept_id").alias("vocabulary_concept_id"))
    r = extract_files["concept_relationship.csv"].select(
        to_id("concept_id_1").alias("concept_id_1"), to_id("concept_id_2").alias("concept_id_2"), "relationship_id",
        to_day("valid_start_date").alias("valid_start_date"), to_day("valid_end_date").alias("valid_end_date"),
        "invalid_reason")
    a = extract_files["concept_ancestor.csv"].select(
        to_id("ancestor_concept_id").alias("ancestor_concept_id"),
        to_id("descendant_concept_id").alias("descendant_concept_id"),
        F.col("min_levels_of_separation").try_cast("int").alias("min_levels_of_separation"),
        F.col("max_levels_of_separation").try_cast("int").alias("max_levels_of_separation"))
    return graph.build_graph(nodes, None, d, v, r, a, dialect=dialect, nodes=nodes, unknown=stored_unknown_ends(nodes, r, a))


def load_from_extract(spark: SparkSession, extract_folder: str, root: str, dialect: str = "bulk") -> str:
    """Read the extract datasets, build the graph, check keys, store and publish it."""
    return graph_store.store_graph(graph_from_extract(read_extract(spark, extract_folder), dialect), root)


def stored_validation_report(spark: SparkSession, root: str, concept_id: int) -> DataFrame:
    """The one-row validation report of the published graph, with the profile of
    ``concept_id`` (its filters reach the Parquet scans of the stored tables)."""
    g = graph_store.open_graph(spark, root)
    nodes = graph.graph_nodes(g.domain_nodes, g.vocabulary_nodes, g.concept_nodes)
    node_counts = validate.node_counts_by_label_combination(nodes)
    edge_counts = validate.edge_counts_by_type(g.in_domain_edges, g.from_vocabulary_edges, g.semantic_edges, g.ancestor_edges)
    return validate.validation_report(node_counts, edge_counts, stored_profiles(g, [concept_id]))


def write_validation_report(spark: SparkSession, root: str, concept_id: int) -> DataFrame:
    """Compute the report of the published graph once, keep it as a one-row Parquet table and
    a JSON document under ``<root>/reports/<version>/``, and return the stored row."""
    version = graph_store.published_version(spark, root)
    base = f"{root.rstrip('/')}/reports/{version}"
    stored_validation_report(spark, root, concept_id).write.mode("overwrite").parquet(f"{base}/report")
    saved = spark.read.parquet(f"{base}/report")
    validate.report_json(saved).write.mode("overwrite").text(f"{base}/report_json")
    return saved


def stored_profiles(g: Graph, concept_ids: list[int] | None = None) -> DataFrame:
    """Concept profiles over stored graph tables, optionally for the given ids only.

    With ids, every edge table is filtered in its Parquet scan and target names are looked
    up only for the concepts those few edges reach, so a one-concept profile never
    aggregates the whole concept table.
    """
    def only(df: DataFrame, col: str) -> DataFrame:
        return df if concept_ids is None else df.where(F.col(col).isin(concept_ids))

    concepts = only(g.concept_nodes, "concept_id")
    semantic, ancestor_out = only(g.semantic_edges, "src"), only(g.ancestor_edges, "src")
    ancestor_in = only(g.ancestor_edges, "dst")
    name_rows = g.concept_nodes.select("concept_id", "name")
    if concept_ids is not None:
        reached = (semantic.select(F.col("dst").alias("concept_id"))
                   .unionByName(ancestor_out.select(F.col("dst").alias("concept_id")))
                   .unionByName(ancestor_in.select(F.col("src").alias("concept_id"))))
        name_rows = name_rows.join(reached, "concept_id", "left_semi")
    names = validate.first_names(name_rows, "concept_id", "name")
    edges = validate.outgoing_edges(
        only(g.in_domain_edges, "src"), only(g.from_vocabulary_edges, "src"), semantic, ancestor_out,
        names,
        validate.first_names(g.domain_nodes.select("domain_id", "name"), "domain_id", "name"),
        validate.first_names(g.vocabulary_nodes.select("vocabulary_id", "name"), "vocabulary_id", "name"),
    )
    hierarchy = validate.hierarchy_summary(ancestor_in, names, concepts, "incoming")
    synonym_counts = concepts.select("concept_id", F.size("synonyms").alias("synonym_count")).groupBy("concept_id").agg(
        F.max("synonym_count").alias("synonym_count"))
    return validate.concept_profiles(concepts, synonym_counts, validate.neighbor_summary(edges), hierarchy)


def profiles_for_ids(g: Graph, ids: DataFrame) -> DataFrame:
    """The profile of every distinct id in column ``concept_id`` of ``ids``, however many.

    An id that no concept node has keeps its row, with the other columns NULL; null ids are
    left out. The ids only choose the profiled concepts: neighbors count and are named
    whether listed or not. Edges are cut to the listed concepts after all kinds are combined,
    then stored, so the groupings that follow do not rely on how the kinds were distributed.
    """
    listed = ids.select(F.col("concept_id").cast("bigint")).where("concept_id is not null").distinct()
    names = validate.first_names(g.concept_nodes.select("concept_id", "name"), "concept_id", "name")
    edges = validate.outgoing_edges(
        g.in_domain_edges, g.from_vocabulary_edges, g.semantic_edges, g.ancestor_edges, names,
        validate.first_names(g.domain_nodes.select("domain_id", "name"), "domain_id", "name"),
        validate.first_names(g.vocabulary_nodes.select("vocabulary_id", "name"), "vocabulary_id", "name"),
    ).join(listed.withColumnRenamed("concept_id", "src"), "src", "left_semi")
    incoming = g.ancestor_edges.join(listed.withColumnRenamed("concept_id", "dst"), "dst", "left_semi")
    concepts = g.concept_nodes.select("concept_id", "name", "labels", F.size("synonyms").alias("synonym_count")).join(
        listed, "concept_id", "left_semi")
    profiles = validate.concept_profiles(
        concepts, None, validate.neighbor_summary(edges, shared=True),
        validate.hierarchy_summary(incoming, names, concepts, "incoming", shared=True))
    return listed.join(profiles, "concept_id", "left")


def graph_counts(spark: SparkSession, root: str) -> DataFrame:
    """One row: node_counts (label combination -> nodes) and relationship_counts (edge type
    -> edges) of the published graph; empty maps for an empty graph."""
    g = graph_store.open_graph(spark, root)
    nodes = graph.graph_nodes(g.domain_nodes, g.vocabulary_nodes, g.concept_nodes)
    edge_counts = validate.edge_counts_by_type(g.in_domain_edges, g.from_vocabulary_edges, g.semantic_edges, g.ancestor_edges)
    no_sample = spark.createDataFrame([], stored_profiles(g, []).schema)
    return validate.validation_report(validate.node_counts_by_label_combination(nodes), edge_counts, no_sample).select(
        "node_counts", "relationship_counts")
