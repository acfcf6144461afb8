"""Bulk-import projections: the seven datasets a graph database's offline importer reads.

These keep every row: no joins to check endpoints, and every value is text with NULL as ''.
Column order is part of the file format. ``header`` lists give the typed header line of
each file for the default single id space and for one id space per node kind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocabgraph.functions.names import domain_label, reltype
from vocabgraph.functions.text import iso_date
from vocabgraph.operators.extract import concept_rows, concepts_with_synonyms
from vocabgraph.operators.validate import flag_endpoints, flag_target


def text(c: Column | str) -> Column:
    """A value as text, NULL as ''."""
    return F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(""))


# File name -> header line for a single shared id space, in file order.
HEADERS = {
    "nodes_domain.csv": ":ID,domain_name,domain_concept_id,:LABEL",
    "nodes_vocabulary.csv": ":ID,vocabulary_name,vocabulary_reference,vocabulary_version,vocabulary_concept_id,:LABEL",
    "nodes_concept.csv": ":ID,name:string,concept_code:string,standard_concept:string,invalid_reason:string,"
                         "valid_start_date:date,valid_end_date:date,synonyms:string[],:LABEL",
    "rels_in_domain.csv": ":START_ID,:END_ID,:TYPE",
    "rels_from_vocabulary.csv": ":START_ID,:END_ID,:TYPE",
    "rels_semantic.csv": ":START_ID,:END_ID,valid_start_date:date,valid_end_date:date,invalid_reason:string,:TYPE",
    "rels_ancestor.csv": ":START_ID,:END_ID,min_levels:int,max_levels:int,:TYPE",
}

# File name -> header line with one id space per node kind.
HEADERS_ID_SPACES = {
    "nodes_domain.csv": ":ID(Domain),domain_name,domain_concept_id,:LABEL",
    "nodes_vocabulary.csv": ":ID(Vocabulary),vocabulary_name,vocabulary_reference,vocabulary_version,vocabulary_concept_id,:LABEL",
    "nodes_concept.csv": ":ID(Concept),name:string,concept_code:string,standard_concept:string,invalid_reason:string,"
                         "valid_start_date:date,valid_end_date:date,synonyms:string[],:LABEL",
    "rels_in_domain.csv": ":START_ID(Concept),:END_ID(Domain),:TYPE",
    "rels_from_vocabulary.csv": ":START_ID(Concept),:END_ID(Vocabulary),:TYPE",
    "rels_semantic.csv": ":START_ID(Concept),:END_ID(Concept),valid_start_date:date,valid_end_date:date,invalid_reason:string,:TYPE",
    "rels_ancestor.csv": ":START_ID(Concept),:END_ID(Concept),min_levels:int,max_levels:int,:TYPE",
}


def bulk_domain_nodes(domain: DataFrame) -> DataFrame:
    """id, domain_name, domain_concept_id, label='Domain'; one per domain row."""
    return domain.select(text("domain_id").alias("id"), text("domain_name").alias("domain_name"),
                         text("domain_concept_id").alias("domain_concept_id"), F.lit("Domain").alias("label"))


def bulk_vocabulary_nodes(vocabulary: DataFrame) -> DataFrame:
    """id, vocabulary_name, vocabulary_reference, vocabulary_version, vocabulary_concept_id,
    label='Vocabulary'; one per vocabulary row."""
    return vocabulary.select(
        text("vocabulary_id").alias("id"), text("vocabulary_name").alias("vocabulary_name"),
        text("vocabulary_reference").alias("vocabulary_reference"), text("vocabulary_version").alias("vocabulary_version"),
        text("vocabulary_concept_id").alias("vocabulary_concept_id"), F.lit("Vocabulary").alias("label"))


def bulk_concept_label(label_delimiter: str = ";") -> Column:
    """'Concept', the domain label and 'Standard' when standard_concept is exactly 'S',
    joined with the delimiter and unsorted; an empty domain label leaves an empty slot."""
    standard = F.when(F.col("standard_concept") == F.lit("S"), F.lit(label_delimiter + "Standard")).otherwise(F.lit(""))
    return F.concat(F.lit("Concept" + label_delimiter), domain_label("domain_id"), standard)


def date_text(df: DataFrame, name: str) -> Column:
    """A date column as 'yyyy-MM-dd' text ('' for NULL); text input passes through as is."""
    if isinstance(df.schema[name].dataType, T.StringType):
        return text(name)
    return text(iso_date(name))


def bulk_concept_node_rows(concepts: DataFrame, label_delimiter: str = ";") -> DataFrame:
    """The concept node file rows of ``concepts``: one row per concept node with its ten
    columns and ``synonyms``, either a sorted list or text already joined with '|'."""
    synonyms = F.col("synonyms")
    if not isinstance(concepts.schema["synonyms"].dataType, T.StringType):
        synonyms = F.array_join(synonyms, "|")
    return concepts.select(
        text("concept_id").alias("id"), text("concept_name").alias("name"),
        text("concept_code").alias("concept_code"), text("standard_concept").alias("standard_concept"),
        text("invalid_reason").alias("invalid_reason"),
        date_text(concepts, "valid_start_date").alias("valid_start_date"),
        date_text(concepts, "valid_end_date").alias("valid_end_date"),
        text(synonyms).alias("synonyms"),
        bulk_concept_label(label_delimiter).alias("label"),
    )


def bulk_concept_nodes(concept: DataFrame, concept_synonym: DataFrame, label_delimiter: str = ";") -> DataFrame:
    """id, name, concept_code, standard_concept, invalid_reason, valid_start_date,
    valid_end_date, synonyms (sorted, joined with '|'), label; one per distinct concept row."""
    return bulk_concept_node_rows(concepts_with_synonyms(concept, concept_synonym), label_delimiter)


def bulk_in_domain_edges(concepts: DataFrame) -> DataFrame:
    """start_id, end_id (the raw domain id), edge_type='IN_DOMAIN'; one per row of
    ``concepts`` (one row per concept node), dangling targets included."""
    return concepts.select(text("concept_id").alias("start_id"), text("domain_id").alias("end_id"),
                                        F.lit("IN_DOMAIN").alias("edge_type"))


def bulk_from_vocabulary_edges(concepts: DataFrame) -> DataFrame:
    """start_id, end_id (the raw vocabulary id), edge_type='FROM_VOCABULARY'; one per row
    of ``concepts`` (one row per concept node), dangling targets included."""
    return concepts.select(text("concept_id").alias("start_id"), text("vocabulary_id").alias("end_id"),
                                        F.lit("FROM_VOCABULARY").alias("edge_type"))


def bulk_semantic_edges(concept_relationship: DataFrame) -> DataFrame:
    """start_id, end_id, valid_start_date, valid_end_date, invalid_reason, edge_type (bulk
    rule); one per relationship row, repeats and dangling rows included."""
    return concept_relationship.select(
        text("concept_id_1").alias("start_id"), text("concept_id_2").alias("end_id"),
        date_text(concept_relationship, "valid_start_date").alias("valid_start_date"),
        date_text(concept_relationship, "valid_end_date").alias("valid_end_date"),
        text("invalid_reason").alias("invalid_reason"),
        reltype("relationship_id").alias("edge_type"),
    )


def bulk_ancestor_edges(concept_ancestor: DataFrame) -> DataFrame:
    """start_id (descendant), end_id (ancestor), min_levels, max_levels,
    edge_type='HAS_ANCESTOR'; one per ancestry row."""
    return concept_ancestor.select(
        text("descendant_concept_id").alias("start_id"), text("ancestor_concept_id").alias("end_id"),
        text("min_levels_of_separation").alias("min_levels"), text("max_levels_of_separation").alias("max_levels"),
        F.lit("HAS_ANCESTOR").alias("edge_type"),
    )


def bulk_id_collisions(concept: DataFrame, domain: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(id, files, nodes) for node ids that occur in at least two of the three node files,
    which collide when all kinds share one id space. Concept ids are first narrowed to
    those equal to some domain or vocabulary id, so only a handful of rows shuffle."""
    small = (
        domain.select(F.col("domain_id").alias("id"), F.lit("nodes_domain.csv").alias("file"))
        .unionByName(vocabulary.select(F.col("vocabulary_id").alias("id"), F.lit("nodes_vocabulary.csv").alias("file")))
    )
    concepts = concept_rows(concept).select(F.col("concept_id").cast("string").alias("id"), F.lit("nodes_concept.csv").alias("file"))
    candidates = concepts.join(small.select("id"), "id", "left_semi")
    return (
        small.unionByName(candidates)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.array_sort(F.collect_set("file")).alias("files"), F.count(F.lit(1)).alias("nodes"))
        .where(F.size("files") >= 2)
    )


def bulk_online_edge_diff(concepts: DataFrame, domain: DataFrame, vocabulary: DataFrame,
                          concept_relationship: DataFrame, concept_ancestor: DataFrame, ids: DataFrame) -> DataFrame:
    """(edge_kind, bulk_rows, online_rows, dropped) per edge kind: the bulk files keep every
    edge, the graph only those whose endpoints exist. ``concepts`` holds one row per
    Concept node and ``ids`` the distinct concept ids."""
    def tally(kind: str, flagged: DataFrame, kept: Column) -> DataFrame:
        return flagged.agg(
            F.count(F.lit(1)).alias("bulk_rows"),
            F.count(F.when(kept, F.lit(1))).alias("online_rows"),
        ).select(F.lit(kind).alias("edge_kind"), "bulk_rows", "online_rows",
                 (F.col("bulk_rows") - F.col("online_rows")).alias("dropped"))

    both = F.col("src_ok") & F.col("dst_ok")
    rel = concept_relationship.select("concept_id_1", "concept_id_2")
    anc = concept_ancestor.select("descendant_concept_id", "ancestor_concept_id")
    return (
        tally("IN_DOMAIN", flag_target(concepts, domain, "domain_id"), F.col("dst_ok"))
        .unionByName(tally("FROM_VOCABULARY", flag_target(concepts, vocabulary, "vocabulary_id"), F.col("dst_ok")))
        .unionByName(tally("SEMANTIC", flag_endpoints(rel, ids, "concept_id_1", "concept_id_2"), both))
        .unionByName(tally("HAS_ANCESTOR", flag_endpoints(anc, ids, "descendant_concept_id", "ancestor_concept_id"), both))
    )
