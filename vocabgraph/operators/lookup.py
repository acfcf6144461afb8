"""Lookups and traversals over the graph tables.

Lookups filter the concept table before the distinct, so the filter reaches the Parquet
scan. Traversals follow the stored HAS_ANCESTOR edges one hop: the stored ancestry is a
closure already, so one hop reaches every ancestor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgraph.functions.names import reltype
from vocabgraph.operators.extract import concept_ids, synonym_lists
from vocabgraph.operators.graph import Graph, empty_strings, labeled_concepts
from vocabgraph.operators.validate import first_names, materialize

LOOKUP_COLUMNS = ["concept_id", "name", "domain_id", "vocabulary_id", "concept_code", "labels"]


def find_concepts(concept: DataFrame, name: str | None = None, code: str | None = None,
                  label: str | None = None, labels: tuple[str, ...] = ()) -> DataFrame:
    """Concept nodes matching every given criterion exactly (case-sensitive, untrimmed):
    ``name``, ``concept_code`` (text, leading zeros kept), and ``label`` or every label in
    ``labels`` (such as 'Standard' or a domain label). The 'Standard' label is tested on
    the flag itself, so that filter reaches the Parquet scan. Columns: concept_id, name,
    domain_id, vocabulary_id, concept_code, labels."""
    wanted = set(labels) | ({label} if label is not None else set())
    rows = concept
    if name is not None:
        rows = rows.where(F.col("concept_name") == F.lit(name))
    if code is not None:
        rows = rows.where(F.col("concept_code") == F.lit(code))
    if "Standard" in wanted:
        rows = rows.where(F.col("standard_concept") == F.lit("S"))
    nodes = labeled_concepts(rows)
    for other in sorted(wanted - {"Standard"}):
        nodes = nodes.where(F.array_contains("labels", other))
    return nodes.select(*LOOKUP_COLUMNS)


def _named_starts(concept: DataFrame, name: str) -> DataFrame:
    return concept_ids(concept.where(F.col("concept_name") == F.lit(name)))


def _names_of(concept: DataFrame, edges: DataFrame, end: str) -> DataFrame:
    """One name for each concept at the ``end`` of the edges; no other concept is aggregated."""
    reached = concept.select(F.col("concept_id").alias(end), "concept_name").join(edges.select(end), end, "left_semi")
    return first_names(reached, end, "concept_name")


def ancestors_of(concept: DataFrame, concept_ancestor: DataFrame, name: str) -> DataFrame:
    """(concept_id, ancestor_concept_id, ancestor_name, min_levels, max_levels): one row per
    HAS_ANCESTOR edge out of a concept named ``name`` whose ancestor exists. Self rows and
    repeats are kept."""
    starts = _named_starts(concept, name).withColumnRenamed("concept_id", "descendant_concept_id")
    edges = concept_ancestor.join(starts, "descendant_concept_id", "left_semi")
    return edges.join(_names_of(concept, edges, "ancestor_concept_id"), "ancestor_concept_id").select(
        F.col("descendant_concept_id").alias("concept_id"), "ancestor_concept_id",
        F.col("concept_name").alias("ancestor_name"),
        F.col("min_levels_of_separation").alias("min_levels"),
        F.col("max_levels_of_separation").alias("max_levels"),
    )


def descendants_of(concept: DataFrame, concept_ancestor: DataFrame, name: str) -> DataFrame:
    """(concept_id, descendant_concept_id, descendant_name, min_levels, max_levels): one row
    per HAS_ANCESTOR edge into a concept named ``name`` whose descendant exists."""
    starts = _named_starts(concept, name).withColumnRenamed("concept_id", "ancestor_concept_id")
    edges = concept_ancestor.join(starts, "ancestor_concept_id", "left_semi")
    return edges.join(_names_of(concept, edges, "descendant_concept_id"), "descendant_concept_id").select(
        F.col("ancestor_concept_id").alias("concept_id"), "descendant_concept_id",
        F.col("concept_name").alias("descendant_name"),
        F.col("min_levels_of_separation").alias("min_levels"),
        F.col("max_levels_of_separation").alias("max_levels"),
    )


def stored_lookup(graph: Graph, terms: DataFrame) -> DataFrame:
    """Look up a list of any length in a stored graph.

    ``terms`` has ``kind`` ('name', 'code' or 'label') and ``term``; repeats count once. One
    row per lookup and concept node whose name, code or one of whose labels equals the term
    exactly: kind, term, concept_id, name, labels, ancestor_ids (the distinct concepts its
    HAS_ANCESTOR edges reach, ascending) and descendant_count (the distinct concepts with
    such an edge into it). A lookup without a match has one row with NULL in the rest.

    The list is compared with the nodes once: what it matches and what it doesn't are stored together.
    """
    nodes = graph.concept_nodes
    wanted = terms.select("kind", "term").distinct()
    by_value = [nodes.select(F.lit(kind).alias("kind"), F.col(column).alias("term"), "concept_id")
                for kind, column in (("name", "name"), ("code", "concept_code"))]
    # A graph has few labels, so those asked for that exist are few too, however long the list.
    labels = nodes.select(F.explode("labels").alias("term"))
    asked = F.broadcast(wanted.where("kind = 'label'").join(labels.distinct(), "term", "left_semi"))
    by_label = nodes.select("concept_id", F.explode("labels").alias("term")).join(asked, "term").select(
        "kind", "term", "concept_id", F.lit(True).alias("matched"))
    valued = by_value[0].unionByName(by_value[1]).withColumn("matched", F.lit(True))
    compared = materialize(wanted.join(valued, ["kind", "term"], "left").distinct()
                           .join(asked, ["kind", "term"], "left_anti").unionByName(by_label.distinct()))
    matches = compared.where("matched").drop("matched")
    ids = matches.select("concept_id").distinct()
    above = graph.ancestor_edges.select(F.col("src").alias("concept_id"), "dst").join(ids, "concept_id", "left_semi")
    below = graph.ancestor_edges.select(F.col("dst").alias("concept_id"), "src").join(ids, "concept_id", "left_semi")
    described = (
        nodes.select("concept_id", "name", F.sort_array("labels").alias("labels")).join(ids, "concept_id", "left_semi")
        .join(above.groupBy("concept_id").agg(F.array_sort(F.collect_set("dst")).alias("above")), "concept_id", "left")
        .join(below.distinct().groupBy("concept_id").agg(F.count(F.lit(1)).alias("below")), "concept_id", "left"))
    found = matches.join(described, "concept_id").select(
        "kind", "term", "concept_id", "name", "labels", F.coalesce("above", F.array().cast("array<bigint>")).alias("ancestor_ids"),
        F.coalesce("below", F.lit(0).cast("bigint")).alias("descendant_count"))
    missing = compared.where("matched IS NULL").select("kind", "term")
    return found.unionByName(missing, allowMissingColumns=True)


def stored_ancestors(graph: Graph, names: DataFrame) -> DataFrame:
    """(name, concept_id, ancestor_concept_id, ancestor_name, min_levels, max_levels): one row per
    stored HAS_ANCESTOR edge out of each concept that carries one of the ``names`` (column
    ``name``) exactly. The list may have any length; its repeats count once."""
    nodes = graph.concept_nodes.select("concept_id", "name")
    starts = nodes.join(names.select("name").distinct(), "name", "left_semi")
    edges = graph.ancestor_edges.select(F.col("src").alias("concept_id"), F.col("dst").alias("ancestor_concept_id"), "min_levels", "max_levels")
    return starts.join(edges, "concept_id").join(nodes.toDF("ancestor_concept_id", "ancestor_name"), "ancestor_concept_id").select(
        "name", "concept_id", "ancestor_concept_id", "ancestor_name", "min_levels", "max_levels")


def _is_standard() -> Column:
    return F.coalesce(F.col("standard_concept") == F.lit("S"), F.lit(False))


def code_to_standard_mapping(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Each non-standard concept, by vocabulary and code, with every Standard concept its
    MAPS_TO edges reach: one row per distinct (source, target) pair however many parallel
    edges. 'Maps to' and 'Maps To' both count, as the bulk edge-type rule merges them."""
    pairs = (
        concept_relationship.where(reltype("relationship_id") == F.lit("MAPS_TO"))
        .select(F.col("concept_id_1").alias("source_concept_id"), F.col("concept_id_2").alias("target_concept_id"))
        .distinct()
    )
    rows = concept.select("concept_id", "concept_name", "vocabulary_id", "concept_code", "standard_concept").distinct()
    sources = rows.where(~_is_standard()).select(
        F.col("concept_id").alias("source_concept_id"), F.col("vocabulary_id").alias("source_vocabulary_id"),
        F.col("concept_code").alias("source_code"))
    targets = rows.where(_is_standard()).select(
        F.col("concept_id").alias("target_concept_id"), F.col("concept_name").alias("target_name"),
        F.col("vocabulary_id").alias("target_vocabulary_id"))
    return pairs.join(sources, "source_concept_id").join(targets, "target_concept_id").select(
        "source_concept_id", "source_vocabulary_id", "source_code",
        "target_concept_id", "target_name", "target_vocabulary_id",
    ).distinct()


def synonym_split_loss(concept: DataFrame, concept_synonym: DataFrame) -> DataFrame:
    """(concept_id, synonyms, csv_synonyms) for every concept node whose synonym list does
    not survive being joined with '|' and split again, which happens exactly when a synonym
    contains '|'. Only concepts with such a synonym are folded."""
    suspects = concept_synonym.where(F.col("concept_synonym_name").contains("|")).select("concept_id").distinct()
    lists = synonym_lists(concept_synonym.join(suspects, "concept_id", "left_semi"))
    nodes = concept.join(suspects, "concept_id", "left_semi").distinct().select("concept_id")
    joined = nodes.join(lists, "concept_id").select(
        "concept_id", F.coalesce("synonyms", empty_strings()).alias("synonyms"))
    csv = F.when(F.size("synonyms") == 0, empty_strings()).otherwise(F.split(F.array_join("synonyms", "|"), "[|]", -1))
    return joined.select("concept_id", "synonyms", csv.alias("csv_synonyms")).where(F.col("synonyms") != F.col("csv_synonyms"))

