"""Exact duplicates by sorting the texts themselves.

Splitters sampled from the data cut the texts into ranges, each range is sorted (spilling to
disk where needed), and one pass over the sorted rows compares every text in full with its
neighbour. Runs of equal texts are summed up where they lie; only the first and last run of
each range can continue in another range, and those few are joined up afterwards. A text
that makes up a large share of all rows is cut into many ranges, because the sort key ends
with the row's identifier.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.llm.common import BLANKS, stored, text_of

#: The sort compares this many leading characters before it turns to the digest. It keeps the
#: sampled splitters small whatever the length of the texts.
LEAD_CHARS = 32

_RUNS = (
    "part int, pos long, id long, digest string, edge string, n long, best_chars long, best_id long, "
    "best_pos long, first_text string, last_text string"
)


def _run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with the size and the best row of its run in this range, then one
    row (edge = 'ends') with the range's first and last text."""
    from pyspark import TaskContext

    part = TaskContext.get().partitionId()
    ids, digests, chars, starts = [], [], [], []
    first = last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        text = batch.column("norm")
        new = np.ones(batch.num_rows, bool)
        if batch.num_rows > 1:
            new[1:] = ~pc.equal(text.slice(1), text.slice(0, batch.num_rows - 1)).to_numpy(zero_copy_only=False)
        head = text[0].as_py()
        if last is None:
            first = head
        else:
            new[0] = head != last
        last = text[batch.num_rows - 1].as_py()
        starts.append(new)
        ids.append(batch.column("id"))
        digests.append(batch.column("digest"))
        chars.append(batch.column("chars").to_numpy(zero_copy_only=False))
    if last is None:
        return
    id_column = pa.chunked_array(ids)
    length, new = np.concatenate(chars), np.concatenate(starts)
    at = np.flatnonzero(new)
    run = np.cumsum(new) - 1
    size = np.diff(np.append(at, len(new)))
    longest = np.maximum.reduceat(length, at)
    place = np.arange(len(new))
    # Rows of a run are sorted by id with null last, so the first of the longest has the smallest id.
    best = np.minimum.reduceat(np.where(length == longest[run], place, len(new)), at)
    edge = np.where(run == 0, "first", np.where(run == len(at) - 1, "last", None))
    schema = pa.schema([
        ("part", pa.int32()), ("pos", pa.int64()), ("id", pa.int64()), ("digest", pa.string()), ("edge", pa.string()),
        ("n", pa.int64()), ("best_chars", pa.int64()), ("best_id", pa.int64()), ("best_pos", pa.int64()),
        ("first_text", pa.string()), ("last_text", pa.string()),
    ])
    count = len(new)
    table = pa.table([
        pa.array(np.full(count, part, np.int32)), pa.array(place), id_column, pa.chunked_array(digests),
        pa.array(edge, pa.string()), pa.array(size[run]), pa.array(longest[run]), id_column.take(pa.array(best[run])),
        pa.array(best[run]), pa.nulls(count, pa.string()), pa.nulls(count, pa.string()),
    ], schema=schema)
    yield from table.to_batches(max_chunksize=50_000)
    ends = [[part], [None], [None], [None], ["ends"], [len(at)], [None], [None], [None], [first], [last]]
    yield pa.record_batch([pa.array(v, f.type) for v, f in zip(ends, schema, strict=True)], schema=schema)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal once all blanks are deleted.

    Returns one row per input row: the id, ``keep_id`` (id of the row that stays: the one with
    the most characters before normalising, then the smallest id), ``group_size``, ``kept`` and
    ``text_sha256`` (of the normalised text). Null reads as the empty text, and empty texts
    equal each other. A null id sorts after all others. Of rows that repeat an id and its text
    exactly one is kept. Other columns are ignored; no rows give no rows.
    """
    keyed = docs.select(
        F.col(id_col).cast("long").alias("id"),
        F.translate(text_of(text_col), BLANKS, "").alias("norm"),
        F.char_length(text_of(text_col)).cast("long").alias("chars"),
    ).withColumn("digest", F.sha2("norm", 256))
    order = [F.substring("norm", 1, LEAD_CHARS), F.col("digest"), F.col("id").asc_nulls_last()]
    ranges = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    runs = stored(ranges.mapInArrow(_run_rows, _RUNS), "content-sort")

    # One row per range: does its first run continue the last run of the range before?
    by_part = Window.orderBy("part")
    ranged = runs.where("edge = 'ends'").select(
        "part", F.col("n").alias("runs"),
        (F.lag("last_text").over(by_part) == F.col("first_text")).alias("same"),
    )
    ranged = ranged.select(
        "part", "runs", F.coalesce(F.col("same").cast("long"), F.lit(0)).alias("joined")
    ).withColumn("before", F.sum(F.col("runs") - F.col("joined")).over(by_part) - F.col("runs"))
    # Two runs of a range at most meet others: number them through all ranges, then sum them up.
    edges = (
        runs.where("edge in ('first', 'last')")
        .groupBy("part", "edge")
        .agg(F.first("n").alias("n"), F.min(F.struct(-F.col("best_chars"), F.col("best_id").isNull(), "best_id",
                                                   "part", "best_pos")).alias("best"))
        .join(ranged, "part")
        .withColumn("run", F.when(F.col("edge") == "first", F.col("before")).otherwise(
            F.col("before") + F.col("runs") - 1))
    )
    same_run = Window.partitionBy("run")
    edges = edges.select(
        "part", "edge", F.sum("n").over(same_run).alias("all_n"), F.min("best").over(same_run).alias("all_best")
    )
    rows = runs.where("edge is null or edge <> 'ends'")
    # At most two rows per range, so this side stays small at any input size.
    whole = rows.join(F.broadcast(edges), ["part", "edge"], "left")
    inner = F.col("all_n").isNull()
    return whole.select(
        F.col("id").alias(id_col),
        F.when(inner, F.col("best_id")).otherwise(F.col("all_best.best_id")).alias("keep_id"),
        F.coalesce("all_n", "n").alias("group_size"),
        F.when(inner, F.col("pos") == F.col("best_pos")).otherwise(
            (F.col("part") == F.col("all_best.part")) & (F.col("pos") == F.col("all_best.best_pos"))).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )
