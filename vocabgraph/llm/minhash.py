"""Near duplicates by MinHash: documents whose sets of word shingles overlap by a given share.

One permutation of the hashes fills all bins of a sketch, and empty bins borrow from filled ones.
Equal sets fold into one before anything is compared. Sets that agree on a whole band of bins
meet in a bucket, where each is compared with the bucket's smallest member only, so candidates
grow with the number of documents, not of pairs. Two sets that both differ from that member can
still be alike. Buckets that hold more than one component afterwards are therefore searched in
full, in blocks of bounded size, and only the links found leave the task. All links are confirmed
on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, text_of
from vocabgraph.llm.components import connected_components

SEED = 42
#: Bands of a sketch and bins in a band. At an overlap of 0.8, two sets miss each other in every
#: band once in two million times.
BANDS, ROWS = 48, 6
#: Most sets, and about the most hashes, in one block of a bucket searched in full.
BLOCK_SETS, BLOCK_HASHES = 1024, 4_000_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str, shingle: int) -> np.ndarray:
    """The distinct word shingles of a text as sorted 64-bit hashes."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes, both know ASCII only
    if not words:
        return np.zeros(0, np.uint64)
    each = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mix(total + each[i:len(each) - width + 1 + i])
    return np.unique(total)


class Sketcher:
    """Sketches sets of hashes: each bin keeps the smallest hash that falls into it, and an empty
    bin takes that of the first filled one in a random order of its own."""

    def __init__(self, bands: int, rows: int):
        self.bands, self.bins = bands, bands * rows
        random = np.random.default_rng(SEED)
        self.order = np.array([random.permutation(self.bins) for _ in range(self.bins)])

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """One 64-bit key per band."""
        at = ((hashes >> np.uint64(32)) * np.uint64(self.bins) >> np.uint64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        kept, filled = np.zeros(self.bins, np.uint64), np.zeros(self.bins, bool)
        kept[at[first]], filled[at[first]] = hashes[first], True
        empty = np.flatnonzero(~filled)
        order = self.order[empty]
        kept[empty] = kept[order[np.arange(len(empty)), filled[order].argmax(1)]]
        key = np.arange(self.bands, dtype=np.uint64)
        for row in kept.reshape(self.bands, -1).T:
            key = _mix(key * np.uint64(0x9E3779B97F4A7C15) + row)
        return key


def _sketches(texts: DataFrame, shingle: int) -> DataFrame:
    """One stored row per document (``row``, ``id``, ``text``): ``row``, ``id``, ``n`` (size of its
    set), ``digest`` of the set and ``bands``."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of = Sketcher(BANDS, ROWS)
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                sets = [shingle_set(t, shingle) for t in part.column("text").to_pylist()]
                yield pa.record_batch([
                    part.column("row"), part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([keys_of(s).view(np.int64) if len(s) else [] for s in sets], pa.list_(pa.int64())),
                ], names=["row", "id", "n", "digest", "bands"])

    return stored(texts.mapInArrow(sketch, "row long, id long, n long, digest binary, bands array<long>"), "sketches")


def _full_sets(texts: DataFrame, wanted: DataFrame, shingle: int) -> DataFrame:
    """The whole sets (``node``, ``hashes``) of the documents whose ``row`` is a ``node`` of ``wanted``.
    Most documents meet no other, so their sets are never stored."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
                sets = [shingle_set(t, shingle).view(np.int64) for t in part.column("text").to_pylist()]
                yield pa.record_batch([part.column("row"), pa.array(sets, pa.list_(pa.int64()))], names=["node", "hashes"])

    kept = texts.select("row", "text").join(wanted.withColumnRenamed("node", "row"), "row", "left_semi")
    return stored(kept.mapInArrow(build, "node long, hashes array<long>"), "sets")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) of sets (``node``, ``hashes``) that overlap enough."""
    both = pairs.join(sets.toDF("a", "of_a"), "a").join(sets.toDF("b", "of_b"), "b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return both.where(shared * 100 >= (F.size("of_a") + F.size("of_b") - shared) * percent).select("a", "b")


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, code, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = uses[code] > 1
    owner, code = owner[common], np.unique(code[common], return_inverse=True)[1]
    order = np.argsort(code, kind="stable")
    owner, code, total = owner[order], code[order], np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for start in range(0, int(code[-1]) + 1 if len(code) else 0, width):
        a, b = np.searchsorted(code, (start, start + width))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], code[a:b] - start] = 1
        total += (has @ has.T).astype(np.int64)
    return total


def _block_links(group: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links between the components of a block's sets, one for each two components that have any."""
    parts, sets = np.array([c for c, _ in group]), [s for _, s in group]
    if len(np.unique(parts)) < 2:
        return []
    sizes, shared = np.array([len(s) for s in sets]), _overlaps(sets)
    alike = (shared * 100 >= (sizes[:, None] + sizes - shared) * percent) & (parts[:, None] < parts)
    a, b = np.nonzero(alike)
    return [*map(tuple, np.unique(np.stack((parts[a], parts[b]), 1), axis=0).tolist())]


def _rest(members: DataFrame, components: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components that share a bucket, found without its smallest member, which was
    compared with all others before."""
    part = F.coalesce("component", "node")
    open_ = members.where("node <> hub").join(components, "node", "left").select("bucket", "node", "n", part.alias("part"))
    # Buckets of the same members are searched once.
    mixed = open_.groupBy("bucket").agg(
        F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("sets"), F.sum("n").alias("hashes"),
        F.bit_xor(F.xxhash64("node")).alias("who")).where("low < high").groupBy("who", "sets", "hashes").agg(F.min("bucket").alias("bucket"))
    blocks = F.greatest(F.ceil(F.col("sets") / BLOCK_SETS), F.ceil(F.col("hashes") / BLOCK_HASHES)).cast("int")
    placed = open_.join(mixed.select("bucket", blocks.alias("blocks")), "bucket").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).select(
        "bucket", "node", "part", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "bucket", "node", "part", F.least("own", "other").alias("t"), F.greatest("own", "other").alias("u"))
    order = ["bucket", "t", "u"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group = None, []

        def out() -> pa.RecordBatch:
            ends = np.array(_block_links(group, percent), np.int64).reshape(-1, 2)
            return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in order), strict=True)
            hashes = batch.column("hashes")
            for i, (key, part) in enumerate(zip(keys, batch.column("part").to_pylist(), strict=True)):
                if key != current:
                    if len(group) > 1:
                        yield out()
                    current, group = key, []
                group.append((part, hashes[i].values.to_numpy()))
        if len(group) > 1:
            yield out()

    return placed.join(sets, "node").repartition(*order).sortWithinPartitions(*order).mapInArrow(search, "a long, b long").distinct()


def similar_documents(docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """The id, ``n_shingles`` (distinct word shingles) and ``component_id`` of every row: the smallest
    id that a chain of links reaches, a link joining documents whose shingle sets share at least
    ``percent`` of all their shingles.

    Words are runs of anything but blanks, with A to Z lower-cased. A text of fewer words than a
    shingle has is one shingle. Texts without words, and null ones, are linked with nothing. A row
    with a null id belongs to its component but never names it unless all its ids are null.
    Repeated rows come back as often as they came in; other columns are ignored; no rows give none.
    """
    texts = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"),
                               text_of(text_col).alias("text")), "texts")
    rows = _sketches(texts, shingle)
    distinct = stored(rows.where("n > 0").groupBy("digest").agg(F.min("row").alias("node"), F.min("id").alias("least")), "distinct-sets")
    each = rows.select(F.col("row").alias("node"), "n", F.explode("bands").alias("bucket")).join(distinct.select("node"), "node", "left_semi")
    hubs = each.groupBy("bucket").agg(F.min(F.struct("node", "n")).alias("hub"), F.count("*").alias("sets")).where("sets > 1")
    members = stored(each.join(hubs, "bucket").select("bucket", "node", "n", F.col("hub.node").alias("hub"), F.col("hub.n").alias("hub_n")), "buckets")
    sets = _full_sets(texts, stored(members.select("node").distinct(), "met"), shingle)
    # Sets of too different sizes cannot overlap enough.
    star = members.where(f"node <> hub and 100 * n >= {percent} * hub_n and 100 * hub_n >= {percent} * n").select(
        F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_confirmed(star, sets, percent), "links")
    found = connected_components(links)
    more = stored(_rest(members, found, sets, percent), "more-links")
    if not more.isEmpty():
        found = connected_components(links.unionByName(more))
    groups = distinct.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = groups.join(groups.groupBy("component").agg(F.min("least").alias("component_id")), "component").select("digest", "component_id")
    return rows.select("id", "n", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
