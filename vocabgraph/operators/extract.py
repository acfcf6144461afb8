"""Extraction: the projections and the synonym fold that feed both the graph and the
extract files. Nothing is filtered: invalid and expired rows stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgraph.functions.text import iso_date
from vocabgraph.schemas import CONCEPT


def concept_rows(concept: DataFrame) -> DataFrame:
    """One row per distinct concept row: exact repeats, as left by a doubled load, count
    once; rows that differ in any column stay apart. The partial aggregate drops repeats
    inside each input split before the shuffle."""
    return concept.select(*CONCEPT.fieldNames()).distinct()


def concept_ids(concept: DataFrame) -> DataFrame:
    """The distinct concept ids, ``concept_id`` only; the key set endpoint checks join to."""
    return concept.select("concept_id").distinct()


def synonym_lists(concept_synonym: DataFrame) -> DataFrame:
    """(concept_id, synonyms): every synonym name of a concept, repeats kept, sorted by code
    point. collect_list combines partially on the map side."""
    return concept_synonym.groupBy("concept_id").agg(
        F.sort_array(F.collect_list("concept_synonym_name")).alias("synonyms")
    )


def concepts_with_synonyms(concept: DataFrame, concept_synonym: DataFrame, by_range: bool = False) -> DataFrame:
    """Each distinct concept row with its ten columns and ``synonyms``, the sorted list of its
    synonym names (NULL when it has none). Synonyms of unknown concepts drop out; two
    distinct rows sharing an id each get the full list once.

    Concept rows and synonyms are shuffled once, together, by hash or by ranges of the id. A
    synonym travels in the column of the concept's name, and the columns that vary in length come
    last, so that the shuffled rows compress well.
    """
    columns = CONCEPT.fieldNames()[1:]
    names = concept_synonym.where(F.col("concept_id").isNotNull()).select(
        "concept_id", F.col("concept_synonym_name").alias("concept_name"), F.lit(True).alias("is_synonym"))
    both = concept.select("concept_id", F.lit(False).alias("is_synonym"), *reversed(columns)).unionByName(names, allowMissingColumns=True)
    dealt = both.repartitionByRange("concept_id") if by_range else both.repartition("concept_id")
    folded = dealt.groupBy("concept_id").agg(
        F.collect_set(F.when(~F.col("is_synonym"), F.struct(*columns))).alias("rows"),
        F.collect_list(F.when(F.col("is_synonym"), F.struct(F.col("concept_name").alias("name")))).alias("names"))
    listed = F.when(F.size("names") > 0, F.sort_array(F.array_compact("names.name"))).alias("synonyms")
    return folded.select("concept_id", F.explode("rows").alias("row"), listed).select("concept_id", "row.*", "synonyms")


def domain_extract(domain: DataFrame) -> DataFrame:
    """The domain table, every row and column unchanged."""
    return domain.select("*")


def vocabulary_table_extract(vocabulary: DataFrame) -> DataFrame:
    """The vocabulary table, every row and column unchanged."""
    return vocabulary.select("*")


def relationship_extract(concept_relationship: DataFrame) -> DataFrame:
    """Every relationship row, with its dates as 'yyyy-MM-dd' text."""
    return concept_relationship.select(
        "concept_id_1", "concept_id_2", "relationship_id",
        iso_date("valid_start_date").alias("valid_start_date"),
        iso_date("valid_end_date").alias("valid_end_date"),
        "invalid_reason",
    )


def ancestor_extract(concept_ancestor: DataFrame) -> DataFrame:
    """Every ancestry row, descendant first."""
    return concept_ancestor.select(
        "descendant_concept_id", "ancestor_concept_id",
        "min_levels_of_separation", "max_levels_of_separation",
    )


def orphan_synonyms(concept: DataFrame, concept_synonym: DataFrame) -> DataFrame:
    """Synonym rows, repeats kept, whose concept id names no concept: the rows the synonym
    fold drops."""
    return concept_synonym.join(concept_ids(concept), "concept_id", "left_anti")
