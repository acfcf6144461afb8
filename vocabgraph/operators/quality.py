"""Quality checks of the source tables that the graph relies on.

Most links of a release are stored in both directions and the relationship table names each
id's reverse; the ancestry closure has self rows at level 0 and min levels no larger than max
levels. These checks list the rows that break those expectations, so a release can be
judged before it is loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgraph.functions.names import reltype


def unknown_relationship_ids(concept_relationship: DataFrame, relationship: DataFrame) -> DataFrame:
    """(relationship_id, row_count): ids used by relationship rows but not listed in the
    relationship table (exact comparison)."""
    return (
        concept_relationship.join(relationship.select("relationship_id"), "relationship_id", "left_anti")
        .groupBy("relationship_id").agg(F.count(F.lit(1)).alias("row_count"))
    )


def relationship_reverse_gaps(concept_relationship: DataFrame, relationship: DataFrame) -> DataFrame:
    """Relationship rows, repeats kept, whose reverse link is missing: the relationship
    table names the id's reverse, and no row links the two concepts the other way with it.
    Rows with an unlisted id are left to ``unknown_relationship_ids``."""
    reverse = relationship.select("relationship_id", "reverse_relationship_id").distinct()
    rows = concept_relationship.select("concept_id_1", "concept_id_2", "relationship_id").join(reverse, "relationship_id")
    back = concept_relationship.select(
        F.col("concept_id_2").alias("concept_id_1"), F.col("concept_id_1").alias("concept_id_2"),
        F.col("relationship_id").alias("reverse_relationship_id"),
    ).distinct()
    return rows.join(back, ["concept_id_1", "concept_id_2", "reverse_relationship_id"], "left_anti").select(
        "concept_id_1", "concept_id_2", "relationship_id", "reverse_relationship_id")


def ancestry_level_anomalies(concept_ancestor: DataFrame) -> DataFrame:
    """Ancestry rows, repeats kept, whose levels contradict the closure, each with its first
    anomaly: 'min_above_max', 'self_row_with_levels' (a concept paired with itself at a
    level other than 0) or 'zero_level_between_distinct' (two concepts at level 0)."""
    a, d = F.col("ancestor_concept_id"), F.col("descendant_concept_id")
    lo, hi = F.col("min_levels_of_separation"), F.col("max_levels_of_separation")
    anomaly = (
        F.when(lo > hi, F.lit("min_above_max"))
        .when((a == d) & ((lo != 0) | (hi != 0)), F.lit("self_row_with_levels"))
        .when((a != d) & (lo == 0), F.lit("zero_level_between_distinct"))
    )
    return concept_ancestor.select("*", anomaly.alias("anomaly")).where(F.col("anomaly").isNotNull())


def standard_self_mapping_gaps(concept: DataFrame, concept_relationship: DataFrame) -> DataFrame:
    """Valid standard concepts (standard_concept exactly 'S', no invalid_reason), one row per
    concept node, with no relationship row that maps the concept to itself by an id the
    edge-type rule reads as MAPS_TO. Code-to-standard lookups expect every such concept to
    map to itself. Columns: concept_id, name, vocabulary_id, concept_code."""
    self_maps = (
        concept_relationship.where((F.col("concept_id_1") == F.col("concept_id_2"))
                                   & (reltype("relationship_id") == F.lit("MAPS_TO")))
        .select(F.col("concept_id_1").alias("concept_id")).distinct()
    )
    standard = concept.where((F.col("standard_concept") == F.lit("S")) & F.col("invalid_reason").isNull())
    return (
        standard.select("concept_id", F.col("concept_name").alias("name"), "vocabulary_id", "concept_code",
                        "concept_class_id", "domain_id", "standard_concept", "valid_start_date", "valid_end_date",
                        "invalid_reason")
        .distinct()
        .join(self_maps, "concept_id", "left_anti")
        .select("concept_id", "name", "vocabulary_id", "concept_code")
    )
