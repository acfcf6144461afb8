"""Importance resampling: draw the documents that most resemble a target corpus.

Texts are described by hashed runs of one to three words. How much more often the target has a
feature than the corpus gives the feature's gain; a document weighs the sum of its gains, and
seeded noise on top makes the highest scores a weighted draw without replacement.

The corpus is counted by segment: newlines part words, so a text's features are those of its
lines and the runs that cross from one line to the next. Lines that many documents share are
folded into one first, whose features are found once and multiplied by its occurrences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, text_of

BUCKETS = 10_000
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII. Other bytes turn
#: into spaces, but newlines stay.
_KEPT = bytes(b if chr(b).isalnum() and b < 128 or b > 127 or b == 10 else 32 for b in range(256)).lower()
_POLYNOMIAL, _LONGEST = 0xEDB88320, 32


def _shift_tables() -> np.ndarray:
    """What each byte of a CRC-32 becomes after 0 to 32 zero bytes, indexed [zeros, place, byte]."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(_POLYNOMIAL), one >> 1).astype(np.uint32)
    tables = [np.arange(256, dtype=np.uint32) << np.uint32(8 * np.arange(4)[:, None])]
    for _ in range(_LONGEST):
        tables.append(one[tables[-1] & 255] ^ (tables[-1] >> 8))
    return np.array(tables, np.uint32)


_SHIFT = _shift_tables()


def _append(crc: np.ndarray, word: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Checksums of texts followed by a space and a word, from the checksums of both."""
    length = length + 1
    while True:
        step = np.minimum(length, _LONGEST)
        crc = (_SHIFT[step, 0, crc & 255] ^ _SHIFT[step, 1, (crc >> 8) & 255]
               ^ _SHIFT[step, 2, (crc >> 16) & 255] ^ _SHIFT[step, 3, crc >> 24])
        length = length - step
        if not length.any():
            return crc ^ word


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of texts of words parted by white space: the place of each feature's text, the feature's
    bucket, and the number of words of each text."""
    split = [t.split() for t in texts]
    counts = np.array([len(s) for s in split], np.int64)
    words = [w for s in split for w in s]
    owner = np.repeat(np.arange(len(texts)), counts)
    one = np.fromiter(map(crc32, words), np.uint32, len(words))
    # A word as what follows a space: its checksum with the space in front.
    after = np.fromiter((crc32(b" " + w) for w in words), np.uint32, len(words))
    length = np.fromiter(map(len, words), np.int64, len(words))
    two = _append(one[:-1], after[1:], length[1:])
    three = _append(two[:-1], after[2:], length[2:])
    pair, triple = owner[1:] == owner[:-1], owner[2:] == owner[:-2]
    return (np.concatenate((owner, owner[1:][pair], owner[2:][triple])),
            np.concatenate((one, two[pair], three[triple])) % BUCKETS, counts)


def _bytes(texts: pa.Array) -> list[bytes]:
    return [t.translate(_KEPT) for t in texts.cast(pa.binary()).to_pylist()]


def crossing_runs(text: bytes) -> Iterator[bytes]:
    """The runs of two and three words of a text that do not lie within one line."""
    before: list[bytes] = []
    for line in text.split(b"\n"):
        first = line.split(None, 2)[:2]
        if not first:
            continue
        if before:
            yield b" ".join((before[-1], first[0]))
            if len(before) > 1:
                yield b" ".join((*before, first[0]))
            if len(first) > 1:
                yield b" ".join((before[-1], *first))
        before = line.rsplit(None, 2)[-2:] if len(first) > 1 else [*before[-1:], *first]


def _totals(buckets: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(buckets)
    return pa.record_batch([pa.array(used), pa.array(buckets[used])], names=["bucket", "n"])


def feature_totals(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often all texts together have a feature of each bucket."""

    def of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            times = batch.column("times").to_numpy()
            owner, bucket, _ = features(_bytes(batch.column("line")))
            np.add.at(total, bucket, times[owner])
        yield _totals(total)

    def between_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            runs = (crc32(run) for text in _bytes(batch.column("text")) for run in crossing_runs(text))
            total += np.bincount(np.fromiter(runs, np.int64) % BUCKETS, minlength=BUCKETS)
        yield _totals(total)

    texts = docs.select(text_of(text_col).alias("text"))
    lines = texts.select(F.explode(F.split("text", "\n")).alias("line")).where("line <> ''").groupBy("line").agg(
        F.count("*").alias("times"))
    found = lines.mapInArrow(of_lines, "bucket long, n long").unionByName(
        texts.where(F.col("text").contains("\n")).mapInArrow(between_lines, "bucket long, n long"))
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.groupBy("bucket").agg(F.sum("n")).collect():  # a row per bucket at most
        total[bucket] = n
    return total


def feature_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier the target has a feature of each bucket, with one
    occurrence added to every bucket, rounded down."""
    c, t = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((y + 1.0) * c / ((x + 1.0) * t))) for x, y in zip(corpus, target, strict=True)], np.int64)


def _noise(id_col: str, seed: int) -> Column:
    """Seeded Gumbel noise of a row by its id, in thousandths."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / float(1 << 32)
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def importance_scores(docs: DataFrame, target: DataFrame, percent: int = 5, min_words: int = 20, seed: int = 42,
                      id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """The id of every document with ``n_features``, ``weight``, ``score`` and ``rank``.

    The ``percent`` of all documents with ``min_words`` words or more that score highest are drawn
    and ranked from 1, ties by id; the others have no rank. Null texts are empty and weigh nothing,
    null ids share one noise and rank first among equals, repeated rows count as often as they
    occur, and other columns are left out. An empty target or no documents are no error.
    """
    gains = feature_gains(feature_totals(docs, text_col), feature_totals(target, target_col))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                owner, bucket, words = features(_bytes(part.column("text")))
                weight = np.bincount(owner, gains[bucket], len(words)).astype(np.int64)
                n = np.bincount(owner, minlength=len(words))
                yield pa.record_batch([part.column("id"), pa.array(words), pa.array(n), pa.array(weight)],
                                      names=["id", "words", "n_features", "weight"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), text_of(text_col).alias("text"))
    scored = stored(rows.mapInArrow(weigh, "id long, words long, n_features long, weight long").select(
        "id", "n_features", "weight", (F.col("weight") + _noise("id", seed)).alias("score"), (F.col("words") < min_words).alias("short")),
        "importance")
    drawn = percent * scored.where(~F.col("short")).count() // 100
    # Sorted over all tasks; a row's place follows from its place in its task and the rows in earlier ones.
    order = [F.col("short"), F.col("score").desc(), F.col("id").asc_nulls_first()]
    placed = stored(scored.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()),
                    "importance-order").withColumn("part", F.shiftright("at", 33))
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))  # a row per task
    before = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"))
    place = F.col("before") + F.col("at").bitwiseAND((1 << 33) - 1) + 1
    return placed.join(before, "part").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(place <= drawn, place).alias("rank"))


def drawn_documents(docs: DataFrame, scores: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The documents, with all their columns, whose id ``importance_scores`` drew."""
    drawn = scores.where("rank is not null").select(F.col(id_col).alias("__drawn"))
    return docs.join(drawn, F.col(id_col).eqNullSafe(F.col("__drawn")), "left_semi")
