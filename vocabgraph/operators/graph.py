"""Graph construction: typed node tables, endpoint-checked edge tables and whole-graph views.

Node identity is (kind, key). Edges are kept only when their endpoints exist; the check is
a semi join on the typed keys. Small reference tables (domains, vocabularies) are joined
without hints: the planner broadcasts them when their measured size is under the
broadcast threshold and falls back to a shuffled join otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgraph.functions.names import domain_label, reltype
from vocabgraph.operators.extract import concept_rows, concepts_with_synonyms
from vocabgraph.schemas import CONCEPT

def empty_strings() -> Column:
    """An empty ARRAY<STRING> literal."""
    return F.array().cast("array<string>")


def concept_labels(domain_id: Column | str = "domain_id", standard_concept: Column | str = "standard_concept") -> Column:
    """Sorted distinct labels of a concept node: 'Concept', the domain label unless it is
    empty, and 'Standard' when ``standard_concept`` is exactly 'S'."""
    std = F.col(standard_concept) if isinstance(standard_concept, str) else standard_concept
    parts = F.array(
        F.lit("Concept"),
        F.nullif(domain_label(domain_id), F.lit("")),
        F.when(std == F.lit("S"), F.lit("Standard")),
    )
    return F.array_sort(F.array_distinct(F.array_compact(parts)))


def domain_nodes(domain: DataFrame) -> DataFrame:
    """One Domain node per domain row."""
    return domain.select(
        "domain_id",
        F.col("domain_name").alias("name"),
        F.col("domain_concept_id").cast("bigint").alias("concept_id"),
        F.array(F.lit("Domain")).alias("labels"),
    )


def vocabulary_nodes(vocabulary: DataFrame) -> DataFrame:
    """One Vocabulary node per vocabulary row; 'NA' and 'None' are ordinary ids."""
    return vocabulary.select(
        "vocabulary_id",
        F.col("vocabulary_name").alias("name"),
        F.col("vocabulary_concept_id").cast("bigint").alias("concept_id"),
        "vocabulary_reference",
        "vocabulary_version",
        F.array(F.lit("Vocabulary")).alias("labels"),
    )


def label_rows(rows: DataFrame) -> DataFrame:
    """``name`` and ``labels`` for rows that are already one per concept node."""
    return rows.select(
        "concept_id", F.col("concept_name").alias("name"), *CONCEPT.fieldNames()[2:],
        concept_labels().alias("labels"),
    )


def labeled_concepts(concept: DataFrame) -> DataFrame:
    """One row per concept node (distinct concept row) with ``name`` and ``labels`` but no
    synonyms: the cheap node form for counts, lookups and endpoint checks."""
    return label_rows(concept_rows(concept))


def concept_nodes(concept: DataFrame, concept_synonym: DataFrame, by_range: bool = False) -> DataFrame:
    """One Concept node per distinct concept row: its properties, the sorted synonym list
    ([] when none) and its labels. Invalid and expired concepts stay. ``by_range`` deals the
    nodes over the partitions by ranges of ``concept_id``, for a table stored in that order."""
    return concepts_with_synonyms(concept, concept_synonym, by_range).select(
        "concept_id", F.col("concept_name").alias("name"), *CONCEPT.fieldNames()[2:],
        F.coalesce("synonyms", empty_strings()).alias("synonyms"),
        concept_labels().alias("labels"),
    )


def in_domain_edges(concepts: DataFrame, domain: DataFrame) -> DataFrame:
    """IN_DOMAIN from each concept node to the Domain its raw ``domain_id`` names, when one
    exists; one edge however many domain rows match. ``concepts`` holds one row per node."""
    return (
        concepts.select(F.col("concept_id").alias("src"), F.col("domain_id").alias("dst"))
        .join(domain.select(F.col("domain_id").alias("dst")), "dst", "left_semi")
        .select("src", "dst", F.lit("IN_DOMAIN").alias("rel_type"))
    )


def from_vocabulary_edges(concepts: DataFrame, vocabulary: DataFrame, require_domain: DataFrame | None = None) -> DataFrame:
    """FROM_VOCABULARY from each concept node to the Vocabulary it names, when one exists.

    Independent of the domain match by default. Passing the domain table as
    ``require_domain`` keeps only concepts whose domain also matched, as a loader that
    stops at the first failed match does.
    """
    rows = concepts
    if require_domain is not None:
        rows = rows.join(require_domain.select("domain_id"), "domain_id", "left_semi")
    return (
        rows.select(F.col("concept_id").alias("src"), F.col("vocabulary_id").alias("dst"))
        .join(vocabulary.select(F.col("vocabulary_id").alias("dst")), "dst", "left_semi")
        .select("src", "dst", F.lit("FROM_VOCABULARY").alias("rel_type"))
    )


def both_ends_exist(edges: DataFrame, ids: DataFrame, src: str, dst: str) -> DataFrame:
    """Rows of ``edges`` whose ``src`` and ``dst`` ids both occur in ``ids`` (column
    ``concept_id``). Two semi joins; a hub endpoint is a skewed key that adaptive
    execution splits."""
    return edges.join(ids.select(F.col("concept_id").alias(src)), src, "left_semi").join(
        ids.select(F.col("concept_id").alias(dst)), dst, "left_semi"
    )


def unknown_ends(ids: DataFrame, *ends: DataFrame) -> DataFrame:
    """The distinct ids (``concept_id``) in any column of ``ends`` that do not occur in ``ids``; NULL is no id.

    Each task first gathers its ids by blocks of 4,096 and sends two bytes for each, its place in
    the block, instead of a row.
    """
    used = reduce(DataFrame.unionByName, [e.select(F.explode(F.array(*e.columns)).alias("concept_id")) for e in ends])
    both = used.withColumn("used", F.lit(True)).unionByName(ids.select("concept_id", F.lit(False).alias("used")))
    place = F.col("concept_id").bitwiseAND(F.lit(4095)).cast("smallint")
    blocks = both.where(F.col("concept_id").isNotNull()).groupBy(F.shiftright("concept_id", 12).alias("block")).agg(
        F.collect_set(F.when(F.col("used"), place)).alias("used"), F.collect_set(F.when(~F.col("used"), place)).alias("known"))
    return blocks.select("block", F.explode(F.array_except("used", "known")).alias("place")).select(
        (F.shiftleft("block", 12) + F.col("place")).alias("concept_id"))


def without_unknown_ends(edges: DataFrame, unknown: DataFrame, src: str, dst: str) -> DataFrame:
    """The same rows as ``both_ends_exist``, given the stored ``unknown_ends``. These are few as a
    rule and then broadcast, so that the edges are not shuffled."""
    for end in (src, dst):
        edges = edges.where(F.col(end).isNotNull()).join(unknown.select(F.col("concept_id").alias(end)), end, "left_anti")
    return edges


def typed_relationships(concept_relationship: DataFrame, dialect: str = "bulk") -> DataFrame:
    """Relationship rows in edge form (src, dst, rel_type, valid_start, valid_end,
    invalid_reason), with no endpoint check."""
    return concept_relationship.select(
        F.col("concept_id_1").alias("src"),
        F.col("concept_id_2").alias("dst"),
        reltype("relationship_id", dialect).alias("rel_type"),
        F.col("valid_start_date").alias("valid_start"),
        F.col("valid_end_date").alias("valid_end"),
        "invalid_reason",
    )


def ancestry_rows(concept_ancestor: DataFrame) -> DataFrame:
    """Ancestry rows in edge form (src=descendant, dst=ancestor, rel_type, min_levels,
    max_levels), with no endpoint check."""
    return concept_ancestor.select(
        F.col("descendant_concept_id").alias("src"),
        F.col("ancestor_concept_id").alias("dst"),
        F.lit("HAS_ANCESTOR").alias("rel_type"),
        F.col("min_levels_of_separation").alias("min_levels"),
        F.col("max_levels_of_separation").alias("max_levels"),
    )


def with_existing_source(edges: DataFrame, concept: DataFrame) -> DataFrame:
    """Edge-form rows whose ``src`` is a concept id; the target check is left to a later
    join (for example to target names), which saves one shuffle of the edges."""
    return edges.join(concept.select(F.col("concept_id").alias("src")), "src", "left_semi")


def semantic_edges(concept_relationship: DataFrame, concept: DataFrame, dialect: str = "bulk") -> DataFrame:
    """One typed edge per relationship row whose two concepts exist. Repeats, parallel
    edges and self-loops are kept; no reverse edges are added."""
    return typed_relationships(
        both_ends_exist(concept_relationship, concept.select("concept_id"), "concept_id_1", "concept_id_2"), dialect)


def ancestor_edges(concept_ancestor: DataFrame, concept: DataFrame) -> DataFrame:
    """HAS_ANCESTOR from descendant to ancestor for each stored ancestry row whose two
    concepts exist; self rows, repeats and min-above-max rows are kept. The stored closure
    is taken as given."""
    return ancestry_rows(
        both_ends_exist(concept_ancestor, concept.select("concept_id"), "descendant_concept_id", "ancestor_concept_id"))


@dataclass(frozen=True)
class Graph:
    """The seven graph tables."""

    domain_nodes: DataFrame
    vocabulary_nodes: DataFrame
    concept_nodes: DataFrame
    in_domain_edges: DataFrame
    from_vocabulary_edges: DataFrame
    semantic_edges: DataFrame
    ancestor_edges: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "domain_nodes": self.domain_nodes,
            "vocabulary_nodes": self.vocabulary_nodes,
            "concept_nodes": self.concept_nodes,
            "in_domain_edges": self.in_domain_edges,
            "from_vocabulary_edges": self.from_vocabulary_edges,
            "semantic_edges": self.semantic_edges,
            "ancestor_edges": self.ancestor_edges,
        }


def build_graph(concept: DataFrame, concept_synonym: DataFrame, domain: DataFrame, vocabulary: DataFrame,
                concept_relationship: DataFrame, concept_ancestor: DataFrame, *, dialect: str = "bulk",
                require_domain: bool = False, nodes: DataFrame | None = None,
                unknown: DataFrame | None = None) -> Graph:
    """All seven tables as lazy DataFrames.

    ``nodes`` may pass an already materialized ``concept_nodes`` table so the edge tables
    read it instead of recomputing the distinct concept rows, and ``unknown`` the stored
    ``unknown_ends`` of relationships and ancestry, so that the edges need no shuffle.
    """
    cnodes = nodes if nodes is not None else concept_nodes(concept, concept_synonym)
    ids = cnodes.select("concept_id")
    if unknown is None:
        semantic, ancestor = semantic_edges(concept_relationship, ids, dialect), ancestor_edges(concept_ancestor, ids)
    else:
        semantic = typed_relationships(without_unknown_ends(concept_relationship, unknown, "concept_id_1", "concept_id_2"), dialect)
        ancestor = ancestry_rows(without_unknown_ends(concept_ancestor, unknown, "descendant_concept_id", "ancestor_concept_id"))
    return Graph(
        domain_nodes=domain_nodes(domain),
        vocabulary_nodes=vocabulary_nodes(vocabulary),
        concept_nodes=cnodes,
        in_domain_edges=in_domain_edges(cnodes, domain),
        from_vocabulary_edges=from_vocabulary_edges(cnodes, vocabulary, domain if require_domain else None),
        semantic_edges=semantic,
        ancestor_edges=ancestor,
    )


def graph_nodes(domain_nodes_df: DataFrame, vocabulary_nodes_df: DataFrame, concept_nodes_df: DataFrame) -> DataFrame:
    """All nodes as (kind, node_key, name, labels); concept keys are decimal text."""
    return (
        domain_nodes_df.select(F.lit("Domain").alias("kind"), F.col("domain_id").alias("node_key"), "name", "labels")
        .unionByName(vocabulary_nodes_df.select(F.lit("Vocabulary").alias("kind"), F.col("vocabulary_id").alias("node_key"), "name", "labels"))
        .unionByName(concept_nodes_df.select(F.lit("Concept").alias("kind"), F.col("concept_id").cast("string").alias("node_key"), "name", "labels"))
    )


def graph_edges(in_domain: DataFrame, from_vocabulary: DataFrame, semantic: DataFrame, ancestor: DataFrame) -> DataFrame:
    """All edges as (src, dst_kind, dst_key, rel_type, valid_start, valid_end,
    invalid_reason, min_levels, max_levels); properties of other kinds are NULL."""
    d = F.lit(None).cast("date")
    s = F.lit(None).cast("string")
    i = F.lit(None).cast("int")
    return (
        in_domain.select("src", F.lit("Domain").alias("dst_kind"), F.col("dst").alias("dst_key"), "rel_type",
                         d.alias("valid_start"), d.alias("valid_end"), s.alias("invalid_reason"), i.alias("min_levels"), i.alias("max_levels"))
        .unionByName(from_vocabulary.select("src", F.lit("Vocabulary").alias("dst_kind"), F.col("dst").alias("dst_key"), "rel_type",
                                            d.alias("valid_start"), d.alias("valid_end"), s.alias("invalid_reason"), i.alias("min_levels"), i.alias("max_levels")))
        .unionByName(semantic.select("src", F.lit("Concept").alias("dst_kind"), F.col("dst").cast("string").alias("dst_key"), "rel_type",
                                     "valid_start", "valid_end", "invalid_reason", i.alias("min_levels"), i.alias("max_levels")))
        .unionByName(ancestor.select("src", F.lit("Concept").alias("dst_kind"), F.col("dst").cast("string").alias("dst_key"), "rel_type",
                                     d.alias("valid_start"), d.alias("valid_end"), s.alias("invalid_reason"), "min_levels", "max_levels"))
    )

