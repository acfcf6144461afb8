"""Shards of equal bytes by histogram sort.

The sort key's range is cut at splitters. To place them, every partition counts the exact
bytes below a set of candidate boundaries, the counts are added up, and each splitter's
bracket shrinks to the candidates around its target, until it is within the tolerance. Only
then do the rows move, once. The number of splitters is that of the shards, whatever the size of
the data. A shard's rows are numbered in parts of bounded size, so that no task gathers a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, text_of

LOWEST = -(2**63)


def _below(sizes: DataFrame, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Exact bytes and rows with a key below each of the sorted probes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mass, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
        for batch in batches:
            at = np.searchsorted(probes, batch.column("key").to_numpy(), side="right")
            np.add.at(mass, at, batch.column("size").to_numpy())
            rows += np.bincount(at, minlength=len(rows))
        used = np.flatnonzero(rows)
        yield pa.record_batch([pa.array(used), pa.array(mass[used]), pa.array(rows[used])], names=["bin", "mass", "n"])

    bins = sizes.select("key", "size").mapInArrow(count, "bin long, mass long, n long")
    mass, rows = np.zeros(len(probes) + 1, np.int64), np.zeros(len(probes) + 1, np.int64)
    for b, m, n in bins.groupBy("bin").agg(F.sum("mass"), F.sum("n")).collect():  # a row per probe at most
        mass[b], rows[b] = m, n
    return np.cumsum(mass)[:-1], np.cumsum(rows)[:-1]


def find_splitters(sizes: DataFrame, parts: int, tolerance: float, probes_each: int = 32) -> np.ndarray:
    """parts - 1 keys that cut the rows of (key, size) into parts of equal size: part i holds the
    keys from splitter i - 1 up to, but without, splitter i. Each cut is within ``tolerance`` of
    a part's size, or as near as whole keys allow."""
    low, high, total = sizes.agg(F.min("key"), F.max("key"), F.sum("size")).first()
    if low is None or parts < 2:
        return np.full(parts - 1, LOWEST, np.int64)
    goal = total * np.arange(1, parts) / parts
    # Python integers: the width of a bracket may exceed 63 bits.
    at = [[low, 0, min(high + 1, 2**63 - 1), total] for _ in goal]
    while True:
        open_ = [i for i, (a, x, b, y) in enumerate(at)
                 if b - a > 1 and min(goal[i] - x, y - goal[i]) > tolerance * total / parts]
        if not open_:
            break
        probes = np.array(sorted({a + (b - a) * j // (probes_each + 1) for a, _, b, _ in (at[i] for i in open_)
                                  for j in range(1, probes_each + 1)}), np.int64)
        mass, _ = _below(sizes, probes)
        for i in open_:
            k = int(np.searchsorted(mass, goal[i], side="right"))
            if k and probes[k - 1] >= at[i][0]:
                at[i][:2] = int(probes[k - 1]), int(mass[k - 1])
            if k < len(probes) and probes[k] <= at[i][2]:
                at[i][2:] = int(probes[k]), int(mass[k])
    return np.array([a if g - x <= y - g else b for g, (a, x, b, y) in zip(goal, at, strict=True)], np.int64)


def shard_by_bytes(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text",
                   overhead: int = 8, tolerance: float = 0.002, part_bytes: int = 64 << 20) -> DataFrame:
    """All rows and columns plus ``size`` (UTF-8 bytes of the text plus ``overhead``), ``shard``
    (0 to ``shards`` - 1) and ``slot`` (the row's place in its shard, gapless from 0).

    Shards are consecutive ranges of the id and near equal in bytes; rows with one id share a
    shard, whatever their number. Slots follow no order. A null id sorts first; a null text has the
    overhead only. Input columns named like a new one are replaced. With fewer ids than shards some
    stay empty.
    """
    text = text_of(text_col)
    key = F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST))
    size = F.octet_length(text).cast("long") + F.lit(overhead)
    spread = F.xxhash64(key, text)  # parts rows that share an id, too
    sizes = stored(docs.select(key.alias("key"), size.alias("size"), spread.alias("spread")), "shard-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    parts = max(1, -(-total // (shards * part_bytes)))
    splitters = find_splitters(sizes.select("key", "size"), shards, tolerance).tolist()

    def shard_of(row_key: Column) -> Column:
        return sum(((row_key >= F.lit(s)).cast("int") for s in splitters), F.lit(0))

    def part_of(row_spread: Column) -> Column:
        return F.pmod(row_spread, F.lit(parts)).cast("int")

    counts = sizes.groupBy(shard_of(F.col("key")).alias("__shard"), part_of(F.col("spread")).alias("__part")).agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("__shard").orderBy("__part")  # a row per part
    before = stored(counts.select("__shard", "__part", (F.sum("n").over(earlier) - F.col("n")).alias("__before")), "shard-parts")
    in_part = Window.partitionBy("__shard", "__part").orderBy("__key", "size")
    return (
        docs.withColumns({"size": size, "__key": key, "__part": part_of(spread)}).withColumn("__shard", shard_of(F.col("__key")))
        .withColumn("slot", F.row_number().over(in_part).cast("long") - 1)
        .join(before, ["__shard", "__part"], "left")
        .withColumns({"shard": F.col("__shard"), "slot": F.col("slot") + F.col("__before")})
        .drop("__shard", "__part", "__key", "__before")
    )
