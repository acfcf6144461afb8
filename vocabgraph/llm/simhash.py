"""Near duplicates by SimHash fingerprints, linked through BK-trees.

Fingerprints are computed once per document and stored. Equal fingerprints fold into one, so
copies cost nothing further. Two fingerprints within the radius agree on whole blocks of
bits; each choice of such blocks names a shard, and a BK-tree over the shard answers the
radius search by following only the edges whose distance can still match. Shards are sent to
the tasks that query them by a shuffle, since all trees together grow with the corpus and
cannot be broadcast. A shard too large for one tree is cut into slices, and every pair of
slices is searched.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, text_of
from vocabgraph.llm.components import connected_components

SEED = 42
#: Most fingerprints in one tree. Larger shards are cut into slices of about this size.
TREE_SIZE = 4096


def _votes(text: str, shingle: int) -> int:
    """The fingerprint of a text as an unsigned integer."""
    words = text.encode("utf-8", "surrogatepass").lower().split()  # of bytes, both know ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.append(0, ends[:-1] + 1)
    count = max(1, len(words) - shingle + 1)
    spans = zip(starts[:count].tolist(), ends[-count:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, 65536):
        octets = hashes[i:i + 65536].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > count).tobytes(), "big")


def fingerprint(text_col: str, shingle: int = 3) -> Column:
    """64-bit SimHash of the word shingles, repeats included, as a signed long.

    Words are runs of anything but blanks, with A to Z lower-cased. A text of fewer words than
    a shingle has is one shingle; a text without words, or null, gives 0.
    """

    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series(np.array([_votes(t, shingle) for t in text], np.uint64).view(np.int64))

    return of(text_of(text_col))


def _insert(tree: dict, value: int) -> None:
    """Add a fingerprint to a BK-tree held as {fingerprint: {distance: child}}."""
    if not tree:
        tree["root"] = value
        tree[value] = {}
        return
    node = tree["root"]
    while node != value:
        distance = (node ^ value).bit_count()
        child = tree[node].get(distance)
        if child is None:
            tree[node][distance] = value
            tree[value] = {}
            return
        node = child


def _within(tree: dict, value: int, radius: int) -> list[int]:
    """Fingerprints of the tree at most ``radius`` bits away."""
    found, stack = [], [tree["root"]] if tree else []
    while stack:
        node = stack.pop()
        distance = (node ^ value).bit_count()
        if distance <= radius:
            found.append(node)
        children = tree[node]
        if children:
            stack += [child for edge, child in children.items() if -radius <= edge - distance <= radius]
    return found


def _tree_links(group: list[tuple[int, bool, bool]], radius: int) -> list[tuple[int, int]]:
    """Links that connect, as in the radius search, the fingerprints of one shard or pair of
    slices. Each member says whether it is in the tree and whether it queries it. Links that
    would join what is joined already are left out."""
    tree: dict = {}
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for value, inside, _ in group:
        if inside:
            _insert(tree, value)
    links = []
    for value, _, asks in group:
        if asks:
            for other in _within(tree, value, radius):
                a, b = root(value), root(other)
                if a != b:
                    parent[a] = b
                    links.append((value, other))
    return links


def _blocks(radius: int) -> list[list[tuple[int, int]]]:
    """(shift, mask) of the blocks that name a shard, for every choice of blocks. With radius + 2
    blocks, two fingerprints within the radius agree on two blocks at least."""
    cuts = [round(i * 64 / (radius + 2)) for i in range(radius + 3)]
    parts = [(a, (1 << (b - a)) - 1) for a, b in zip(cuts, cuts[1:], strict=False)]
    return [list(pair) for pair in combinations(parts, 2)]


def fingerprint_links(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Links (``a``, ``b``) between the distinct fingerprints of column ``fp`` such that two
    fingerprints are connected exactly if a chain of steps of at most ``radius`` bits joins them."""
    keys = []
    for i, pair in enumerate(_blocks(radius)):
        key = F.lit(i).cast("long")
        for shift, mask in pair:
            key = F.shiftleft(key, mask.bit_length()).bitwiseOR(
                F.shiftrightunsigned("fp", shift).bitwiseAND(F.lit(mask)))
        keys.append(key)
    sharded = prints.select("fp", F.explode(F.array(*keys)).alias("shard"))
    sizes = sharded.groupBy("shard").agg(F.count("*").alias("n")).where("n > 1")
    sharded = sharded.join(sizes, "shard").withColumn("slices", F.ceil(F.col("n") / TREE_SIZE).cast("int"))
    own = F.pmod(F.xxhash64("fp"), F.col("slices")).cast("int")
    # A pair of slices (t, u) with t <= u: slice t is the tree and slice u asks.
    placed = sharded.withColumn("own", own).select(
        "fp", "shard", "own", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("other")
    ).select(
        "fp", "shard", F.least("own", "other").alias("t"), F.greatest("own", "other").alias("u"),
        (F.col("own") <= F.col("other")).alias("inside"), (F.col("own") >= F.col("other")).alias("asks"),
    )
    order = ["shard", "t", "u"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, group, links = None, [], []

        def out() -> pa.RecordBatch:
            ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
            return pa.record_batch([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])

        for batch in batches:
            keys = zip(*(batch.column(c).to_pylist() for c in order), strict=True)
            prints = batch.column("fp").to_numpy(zero_copy_only=False).view(np.uint64).tolist()
            roles = (batch.column("inside").to_pylist(), batch.column("asks").to_pylist())
            for key, fp, inside, asks in zip(keys, prints, *roles, strict=True):
                if key != current:
                    links += _tree_links(group, radius)
                    current, group = key, []
                group.append((fp, inside, asks))
            if len(links) > 50_000:
                yield out()
                links = []
        links += _tree_links(group, radius)
        yield out()

    return placed.repartition(*order).sortWithinPartitions(*order).mapInArrow(search, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle: int = 3, radius: int = 3) -> DataFrame:
    """The id, ``fingerprint`` (long) and ``component_id`` of every row: the smallest id that a
    chain of links reaches, links joining fingerprints at most ``radius`` bits apart.

    Texts without words share fingerprint 0 and are linked like any others. A row with a null id
    belongs to its component but never names it unless all its ids are null. Repeated rows come
    back as often as they came in; other columns are ignored; no rows give no rows.
    """
    prints = stored(docs.select(F.col(id_col).cast("long").alias("id"), fingerprint(text_col, shingle).alias("fp")),
                    "fingerprints")
    return _name_groups(prints, radius).select(F.col("id").alias(id_col), F.col("fp").alias("fingerprint"), "component_id")


def _name_groups(prints: DataFrame, radius: int) -> DataFrame:
    """The rows (``id``, ``fp``) with ``component_id``, the smallest id of their group."""
    distinct = stored(prints.groupBy("fp").agg(F.min("id").alias("least"), F.count("*").alias("n")), "distinct-prints")
    groups = connected_components(fingerprint_links(distinct, radius))
    linked = distinct.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
    least = linked.where("component is not null").groupBy("component").agg(F.min("least").alias("first"))
    named = stored(
        linked.join(least, "component", "left").where("component is not null or n > 1")
        .select("fp", F.coalesce("first", "least").alias("component_id")), "print-groups")
    found = F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id"))
    return prints.join(named.withColumn("grouped", F.lit(True)), "fp", "left").select(
        "id", "fp", found.alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle: int = 3, radius: int = 3) -> DataFrame:
    """One row of each group, with all its columns: the one with the smallest id.

    Ids may be null or repeated. A row with a null id stays if no row of its group has an id, and
    of several rows with the smallest id one stays.
    """
    # Ids cannot tell all rows apart, so each gets a number, stored so that it stays the same.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered")
    key = F.struct(F.col(f"doc.{id_col}").isNull().alias("unnamed"), F.col(f"doc.{id_col}").alias("id"), "row")
    prints = stored(rows.select(key.alias("id"), fingerprint(f"doc.{text_col}", shingle).alias("fp")), "fingerprints")
    copies = _name_groups(prints, radius).where("id.row <> component_id.row").select("id.row")
    return rows.join(copies, "row", "left_anti").select("doc.*")
