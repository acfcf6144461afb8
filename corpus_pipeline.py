"""From raw documents to training shards, in five stages.

Each stage takes the documents that the one before kept, as written to and read again from
Parquet, and the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored
from vocabgraph.llm.decontamination import drop_leaks
from vocabgraph.llm.histogram_shards import shard_by_bytes
from vocabgraph.llm.mixing import mixed_documents
from vocabgraph.llm.queries import TOXIC
from vocabgraph.llm.simhash import drop_near_duplicates
from vocabgraph.llm.toxicity import fit_toxicity, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below the limit."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_toxicity(docs, model, score_col="__toxicity").where(F.col("__toxicity") < TOXIC).drop("__toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle=3, radius=3).select(docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that the sources reach their target weights."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard, of equal bytes, and their place in it."""
    return shard_by_bytes(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark decontamination", drop_benchmarks),
    ("source mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, from the documents of a folder to shards."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
