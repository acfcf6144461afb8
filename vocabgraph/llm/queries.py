"""Each corpus operator applied to the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgraph.llm.chat_format import rotate_perspectives
from vocabgraph.llm.common import text_of
from vocabgraph.llm.content_sort import exact_duplicates
from vocabgraph.llm.decontamination import find_leaks
from vocabgraph.llm.histogram_shards import shard_by_bytes
from vocabgraph.llm.importance import importance_scores
from vocabgraph.llm.minhash import similar_documents
from vocabgraph.llm.mixing import mix_sources
from vocabgraph.llm.pretokens import tokenizer_json
from vocabgraph.llm.simhash import near_duplicate_groups
from vocabgraph.llm.token_counts import token_counts
from vocabgraph.llm.token_records import read_token_records, write_token_records
from vocabgraph.llm.toxicity import fit_toxicity, held_out, score_toxicity
from vocabgraph.llm.warc import read_captures, write_warc, written_files
from vocabgraph.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
#: A document scored this high or higher counts as toxic.
TOXIC = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or paraphrased."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, blanks aside, and which one stays."""
    return exact_duplicates(_table(spark, folder, "documents"))


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered as a training text for each of its participants."""
    return rotate_perspectives(_table(spark, folder, "conversations"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model fitted to labels outside the held-out third."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, fit_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mix_sources(_table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, and its place there, with equal bytes in all shards."""
    docs = _table(spark, folder, "documents").withColumn("text_crc32", F.crc32(text_of("text")))
    return shard_by_bytes(docs).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                       F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest document linked to it."""
    groups = near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def warc_captures(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to WARC files and assembled again from their records."""
    path = new_work_dir(spark, "warc")
    write_warc(_table(spark, folder, "pages"), path)
    fields = F.col("metadata.fields")
    return read_captures(written_files(spark, path)).select(
        F.regexp_extract(fields, r"(?m)^capture: (-?\d+)\r?$", 1).try_cast("long").alias("page_id"), "payload_bytes",
        "payload_digest", F.col("type").alias("record_type"),
        F.nullif(F.regexp_extract(fields, r"(?m)^stored-in: (-?\d+)\r?$", 1), F.lit("")).cast("long").alias("refers_to"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, and whether it exceeds a context of 1024."""
    counts = token_counts(_table(spark, folder, "documents"), tokenizer_json(TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def token_record_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded into record files and read back, with a checksum of their ids."""
    path = new_work_dir(spark, "token-records")
    write_token_records(_table(spark, folder, "documents"), path, tokenizer_json(TOKENIZER))
    return read_token_records(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose word pairs overlap by four fifths, and which one of each group stays."""
    groups = similar_documents(_table(spark, folder, "documents"), shingle=2)
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def importance_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents most like the benchmark, as a seeded weighted draw of 5%."""
    return importance_scores(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
