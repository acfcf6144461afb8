"""Read the vocabulary source tables from a folder of Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from vocabgraph.schemas import SOURCE_SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One source table, ``<folder>/<name>.parquet``, read with its declared schema and
    columns in declared order. Filters and projections applied later push into the scan."""
    schema = SOURCE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


@dataclass(frozen=True)
class VocabularyTables:
    """The source tables of one vocabulary release, as lazy DataFrames."""

    concept: DataFrame
    concept_synonym: DataFrame
    concept_relationship: DataFrame
    concept_ancestor: DataFrame
    vocabulary: DataFrame
    domain: DataFrame
    concept_class: DataFrame
    relationship: DataFrame


def read_tables(spark: SparkSession, folder: str) -> VocabularyTables:
    """All eight source tables of a folder; nothing is read until an action runs."""
    return VocabularyTables(
        concept=read_table(spark, folder, "concept"),
        concept_synonym=read_table(spark, folder, "concept_synonym"),
        concept_relationship=read_table(spark, folder, "concept_relationship"),
        concept_ancestor=read_table(spark, folder, "concept_ancestor"),
        vocabulary=read_table(spark, folder, "vocabulary"),
        domain=read_table(spark, folder, "concept_domain"),
        concept_class=read_table(spark, folder, "concept_class"),
        relationship=read_table(spark, folder, "relationship"),
    )
