"""One function per named query, each taking ``(spark, folder)`` where ``folder`` holds the
source tables as ``<name>.parquet``, and returning a DataFrame.

Each function composes the operators with the least work the result needs: lookups filter
before the distinct, node counts skip the synonym fold, and edge summaries check the
target end by the same join that fetches target names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgraph.operators import bulk, extract, graph, lookup, names, quality, suggest, validate
from vocabgraph.plans import jobs
from vocabgraph.session import new_work_dir
from vocabgraph.sources import csv_files, graph_store
from vocabgraph.sources.tables import read_tables

# Default parameters of the lookup queries.
LOOKUP_NAME = "dexitrazine"
LOOKUP_CODE = "00138875"
DESCENDANTS_NAME = "Pharmaceutical substance"
SAMPLE_CONCEPT_ID = 1177480


# Extraction -----------------------------------------------------------------------------

def concepts_with_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return extract.concepts_with_synonyms(t.concept, t.concept_synonym)


def domain_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.domain_extract(read_tables(spark, folder).domain)


def vocabulary_table_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.vocabulary_table_extract(read_tables(spark, folder).vocabulary)


def relationship_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.relationship_extract(read_tables(spark, folder).concept_relationship)


def ancestor_extract(spark: SparkSession, folder: str) -> DataFrame:
    return extract.ancestor_extract(read_tables(spark, folder).concept_ancestor)


def orphan_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return extract.orphan_synonyms(t.concept, t.concept_synonym)


# Name dictionaries ----------------------------------------------------------------------

def domain_label_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return names.label_dictionary(read_tables(spark, folder).concept, "domain_id")


def reltype_dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return names.reltype_dictionary(read_tables(spark, folder).concept_relationship, "relationship_id", "bulk")


def reltype_dictionary_online(spark: SparkSession, folder: str) -> DataFrame:
    return names.reltype_dictionary(read_tables(spark, folder).concept_relationship, "relationship_id", "online")


# Graph tables and views -----------------------------------------------------------------

def domain_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.domain_nodes(read_tables(spark, folder).domain)


def vocabulary_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return graph.vocabulary_nodes(read_tables(spark, folder).vocabulary)


def concept_nodes(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.concept_nodes(t.concept, t.concept_synonym)


def in_domain_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.in_domain_edges(extract.concept_rows(t.concept), t.domain)


def from_vocabulary_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.from_vocabulary_edges(extract.concept_rows(t.concept), t.vocabulary)


def from_vocabulary_edges_online(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.from_vocabulary_edges(extract.concept_rows(t.concept), t.vocabulary, require_domain=t.domain)


def semantic_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.semantic_edges(t.concept_relationship, t.concept, "bulk")


def semantic_edges_online(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.semantic_edges(t.concept_relationship, t.concept, "online")


def ancestor_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return graph.ancestor_edges(t.concept_ancestor, t.concept)


def _nodes_view(t) -> DataFrame:
    return graph.graph_nodes(graph.domain_nodes(t.domain), graph.vocabulary_nodes(t.vocabulary),
                             graph.labeled_concepts(t.concept))


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return _nodes_view(read_tables(spark, folder))


def _edge_tables(t) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    rows = extract.concept_rows(t.concept)
    return (
        graph.in_domain_edges(rows, t.domain),
        graph.from_vocabulary_edges(rows, t.vocabulary),
        graph.semantic_edges(t.concept_relationship, t.concept),
        graph.ancestor_edges(t.concept_ancestor, t.concept),
    )


def graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.graph_edges(*_edge_tables(read_tables(spark, folder)))


def dangling_edges(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return validate.dangling_edges(extract.concept_rows(t.concept), t.domain, t.vocabulary, t.concept_relationship,
                                   t.concept_ancestor, extract.concept_ids(t.concept))


# Counts and checks ----------------------------------------------------------------------

def count_nodes(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return validate.count_nodes(t.domain, t.vocabulary, extract.concept_rows(t.concept))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return validate.duplicate_keys(extract.concept_rows(t.concept), t.domain, t.vocabulary)


def node_counts_by_label_combination(spark: SparkSession, folder: str) -> DataFrame:
    return validate.node_counts_by_label_combination(_nodes_view(read_tables(spark, folder)))


def node_counts_by_label(spark: SparkSession, folder: str) -> DataFrame:
    return validate.node_counts_by_label(_nodes_view(read_tables(spark, folder)))


def edge_counts_by_type(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    rows = extract.concept_rows(t.concept)
    links = t.concept_relationship.select("concept_id_1", "concept_id_2", "relationship_id")
    unknown = jobs.stored_unknown_ends(t.concept, links, t.concept_ancestor)
    ancestors = graph.without_unknown_ends(t.concept_ancestor, unknown, "descendant_concept_id", "ancestor_concept_id")
    return validate.edge_counts_from_parts(
        validate.edge_counts_by_type(graph.in_domain_edges(rows, t.domain), graph.from_vocabulary_edges(rows, t.vocabulary),
                                     graph.ancestry_rows(ancestors)),
        validate.semantic_type_counts(graph.without_unknown_ends(links, unknown, "concept_id_1", "concept_id_2")),
    )


# Profiles -------------------------------------------------------------------------------

def _concept_names(t) -> DataFrame:
    return validate.first_names(t.concept.select("concept_id", F.col("concept_name").alias("name")), "concept_id", "name")


def _outgoing(t) -> DataFrame:
    rows = extract.concept_rows(t.concept)
    sem = graph.with_existing_source(graph.typed_relationships(t.concept_relationship), t.concept)
    anc = graph.with_existing_source(graph.ancestry_rows(t.concept_ancestor), t.concept)
    return validate.outgoing_edges(
        graph.in_domain_edges(rows, t.domain),
        graph.from_vocabulary_edges(rows, t.vocabulary),
        sem, anc,
        _concept_names(t),
        validate.first_names(t.domain.select("domain_id", F.col("domain_name").alias("name")), "domain_id", "name"),
        validate.first_names(t.vocabulary.select("vocabulary_id", F.col("vocabulary_name").alias("name")), "vocabulary_id", "name"),
    )


def neighbor_summary(spark: SparkSession, folder: str) -> DataFrame:
    return validate.neighbor_summary(_outgoing(read_tables(spark, folder)), shared=True)


def _hierarchy(t, direction: str) -> DataFrame:
    return validate.hierarchy_summary(graph.ancestry_rows(t.concept_ancestor), _concept_names(t),
                                      extract.concept_ids(t.concept), direction, shared=True)


def hierarchy_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _hierarchy(read_tables(spark, folder), "incoming")


def hierarchy_summary_outgoing(spark: SparkSession, folder: str) -> DataFrame:
    return _hierarchy(read_tables(spark, folder), "outgoing")


def _synonym_counts(t) -> DataFrame:
    return t.concept_synonym.groupBy("concept_id").agg(F.count(F.lit(1)).alias("synonym_count"))


def concept_profiles(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return validate.concept_profiles(graph.labeled_concepts(t.concept), _synonym_counts(t),
                                     validate.neighbor_summary(_outgoing(t), shared=True), _hierarchy(t, "incoming"))


# Lookups --------------------------------------------------------------------------------

def find_concepts_by_name(spark: SparkSession, folder: str, name: str = LOOKUP_NAME) -> DataFrame:
    return lookup.find_concepts(read_tables(spark, folder).concept, name=name)


def find_concepts_by_code(spark: SparkSession, folder: str, code: str = LOOKUP_CODE) -> DataFrame:
    return lookup.find_concepts(read_tables(spark, folder).concept, code=code)


def find_standard_concepts(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.find_concepts(read_tables(spark, folder).concept, label="Standard").select(
        "concept_id", "name", "domain_id", "vocabulary_id")


def ancestors_of(spark: SparkSession, folder: str, name: str = LOOKUP_NAME) -> DataFrame:
    t = read_tables(spark, folder)
    return lookup.ancestors_of(t.concept, t.concept_ancestor, name)


def descendants_of(spark: SparkSession, folder: str, name: str = DESCENDANTS_NAME) -> DataFrame:
    t = read_tables(spark, folder)
    return lookup.descendants_of(t.concept, t.concept_ancestor, name)


def code_to_standard_mapping(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return lookup.code_to_standard_mapping(t.concept, t.concept_relationship)


def synonym_split_loss(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return lookup.synonym_split_loss(t.concept, t.concept_synonym)


def standard_mapping_suggestions(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return suggest.standard_mapping_suggestions(t.concept, t.concept_synonym, t.concept_relationship)


# Bulk-import projections ----------------------------------------------------------------

def bulk_domain_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.bulk_domain_nodes(read_tables(spark, folder).domain)


def bulk_vocabulary_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.bulk_vocabulary_nodes(read_tables(spark, folder).vocabulary)


def bulk_concept_nodes(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return bulk.bulk_concept_nodes(t.concept, t.concept_synonym)


def bulk_in_domain_edges(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.bulk_in_domain_edges(extract.concept_rows(read_tables(spark, folder).concept))


def bulk_from_vocabulary_edges(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.bulk_from_vocabulary_edges(extract.concept_rows(read_tables(spark, folder).concept))


def bulk_semantic_edges(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.bulk_semantic_edges(read_tables(spark, folder).concept_relationship)


def bulk_ancestor_edges(spark: SparkSession, folder: str) -> DataFrame:
    return bulk.bulk_ancestor_edges(read_tables(spark, folder).concept_ancestor)


def bulk_id_collisions(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return bulk.bulk_id_collisions(t.concept, t.domain, t.vocabulary)


def bulk_online_edge_diff(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return bulk.bulk_online_edge_diff(extract.concept_rows(t.concept), t.domain, t.vocabulary,
                                      t.concept_relationship, t.concept_ancestor, extract.concept_ids(t.concept))


# Source quality checks ------------------------------------------------------------------

def unknown_relationship_ids(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.unknown_relationship_ids(t.concept_relationship, t.relationship)


def relationship_reverse_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.relationship_reverse_gaps(t.concept_relationship, t.relationship)


def standard_self_mapping_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    return quality.standard_self_mapping_gaps(t.concept, t.concept_relationship)


def ancestry_level_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return quality.ancestry_level_anomalies(read_tables(spark, folder).concept_ancestor)


# Files and the stored graph -------------------------------------------------------------
# These write under a fresh folder inside the session's shared checkpoint folder.

def vocabulary_extract(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.extract_to_csv(read_tables(spark, folder), new_work_dir(spark, "extract"))


def extract_csv_write(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    path = f"{new_work_dir(spark, 'extract')}/concepts_optimized.csv"
    name = "concepts_optimized.csv"
    csv_files.write_forced_quotes(jobs.extract_frames(t)[name], path, jobs.EXTRACT_COLUMNS[name])
    return csv_files.read_text_columns(spark, path)


def extract_csv_read(spark: SparkSession, folder: str) -> DataFrame:
    t = read_tables(spark, folder)
    path = f"{new_work_dir(spark, 'extract')}/concept_ancestor.csv"
    name = "concept_ancestor.csv"
    csv_files.write_forced_quotes(jobs.extract_frames(t)[name], path, jobs.EXTRACT_COLUMNS[name])
    return csv_files.read_text_columns(spark, path, [
        "ancestor_concept_id", "descendant_concept_id", "min_levels_of_separation", "max_levels_of_separation"])


def _bulk_export(spark: SparkSession, folder: str, id_spaces: bool) -> DataFrame:
    work = new_work_dir(spark, "bulk")
    jobs.extract_to_csv(read_tables(spark, folder), f"{work}/extract")
    return jobs.bulk_import_from_extract(spark, f"{work}/extract", f"{work}/import", id_spaces)


def bulk_import_export(spark: SparkSession, folder: str) -> DataFrame:
    return _bulk_export(spark, folder, id_spaces=False)


def bulk_import_export_id_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return _bulk_export(spark, folder, id_spaces=True)


def graph_build_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "graph")
    version = jobs.build_and_store(read_tables(spark, folder), root)
    return graph_store.table_counts(spark, root, version)


def ancestry_from_links(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.write_ancestry(read_tables(spark, folder), new_work_dir(spark, "ancestry"))


def graph_load_from_extract(spark: SparkSession, folder: str) -> DataFrame:
    work = new_work_dir(spark, "load")
    jobs.extract_to_csv(read_tables(spark, folder), f"{work}/extract")
    jobs.load_from_extract(spark, f"{work}/extract", f"{work}/graph")
    nodes = graph_store.open_graph(spark, f"{work}/graph").concept_nodes
    return nodes.select("concept_id", "name", "concept_code", "valid_start_date", "valid_end_date", "synonyms", "labels")


def graph_clear(spark: SparkSession, folder: str) -> DataFrame:
    root = new_work_dir(spark, "graph")
    jobs.build_and_store(read_tables(spark, folder), root)
    graph_store.clear_graph(spark, root)
    return jobs.graph_counts(spark, root)


def graph_validation_report(spark: SparkSession, folder: str, concept_id: int = SAMPLE_CONCEPT_ID) -> DataFrame:
    root = new_work_dir(spark, "graph")
    jobs.build_and_store(read_tables(spark, folder), root)
    return jobs.write_validation_report(spark, root, concept_id)
