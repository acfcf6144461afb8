"""The trie of conversation prefixes: which conversations begin alike, and what sharing saves.

Totals of subtrees are gathered by time-forward processing: nodes are sorted from the deepest
level up, and each sends its totals ahead to its parent through a priority queue that moves to
files when it grows. The trie is cut into shards that tasks process side by side. A shard holds the
nodes of one subtree whose number of conversations is of the same order, so none is large; once
the shards of one order are done, the totals of their roots go to those of the next.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, heapreplace

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, text_of, word_count
from vocabgraph.session import new_work_dir

#: Nodes in one shard differ in their number of conversations by this factor at most.
SPAN = 1000
#: Messages that a queue holds in memory.
QUEUE = 500_000
#: Conversation ids joined to one piece of text before they are hashed.
PIECE = 10_000
_ENTRY = struct.Struct("<5q")


class SpillingQueue:
    """A priority queue of five integers each. Beyond ``limit`` entries the larger half moves, in
    order, to a file under ``folder``, and is read back bit by bit when its turn comes."""

    def __init__(self, folder: str, name: str, limit: int = QUEUE):
        self.folder, self.name, self.limit = folder, name, limit
        self.heap: list[tuple] = []
        self.runs: list[tuple] = []  # (next entry, number of the run, its other entries)
        self.files: list[str] = []

    def push(self, entry: tuple) -> None:
        heappush(self.heap, entry)
        if len(self.heap) > self.limit:
            self.heap.sort()
            half = len(self.heap) // 2
            run = self._write(self.heap[half:])
            del self.heap[half:]
            heappush(self.runs, (next(run), len(self.files), run))

    def _write(self, entries: list[tuple]) -> Iterator[tuple]:
        store, folder = fs.FileSystem.from_uri(self.folder)
        store.create_dir(folder, recursive=True)
        path = f"{folder}/{self.name}-{len(self.files)}"
        with store.open_output_stream(path) as out:
            out.write(b"".join(_ENTRY.pack(*e) for e in entries))
        self.files.append(path)

        def read() -> Iterator[tuple]:
            with store.open_input_stream(path) as stream:
                while data := stream.read(_ENTRY.size * 10_000):
                    yield from _ENTRY.iter_unpack(data)
            store.delete_file(path)

        return read()

    def take(self, key: tuple) -> tuple | None:
        """Remove and return the smallest entry if it begins with ``key``."""
        from_run = bool(self.runs) and (not self.heap or self.runs[0][0] < self.heap[0])
        if not from_run and not self.heap:
            return None
        entry = self.runs[0][0] if from_run else self.heap[0]
        if entry[:len(key)] != key:
            return None
        if not from_run:
            return heappop(self.heap)
        _, number, run = self.runs[0]
        following = next(run, None)
        if following is None:
            heappop(self.runs)
        else:
            heapreplace(self.runs, (following, number, run))
        return entry


def _steps(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn with its ``depth`` and the keys of the prefix that it ends (``k0``, ``k1``) and of
    the one before (``p0``, ``p1``). A prefix has the combined hashes of its turns as its key, each
    hashed with its depth, role and text."""
    said = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"), text_of(text_col).alias("text"))
    in_order = Window.partitionBy("conv").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = said.withColumn("depth", F.row_number().over(in_order).cast("long")).select(
        "conv", "depth", word_count("text").alias("words"),
        *[F.xxhash64(F.lit(i), "depth", "role", "text").alias(f"h{i}") for i in (0, 1)])
    so_far = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumns({f"k{i}": F.bit_xor(f"h{i}").over(so_far) for i in (0, 1)})
    return stored(keyed.select("conv", "depth", "words", "k0", "k1", *[
        F.col(f"k{i}").bitwiseXOR(F.col(f"h{i}")).alias(f"p{i}") for i in (0, 1)]), "steps")


def _ends(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """(``k0``, ``k1``, ``ends``): for each prefix that is a whole conversation, the SHA-256 of the
    ids of all such conversations, ascending and joined by commas. Ids are joined to pieces where
    they lie, so the task that hashes a prefix reads few rows."""
    last = steps.groupBy("conv").agg(F.max_by(F.struct("k0", "k1"), "depth").alias("k"))
    whole = ids.join(last, "conv", "left").where("conv is not null").select(
        *[F.coalesce(f"k.k{i}", F.lit(0).cast("long")).alias(f"k{i}") for i in (0, 1)], "conv")
    order = ["k0", "k1", "conv"]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: list[tuple[tuple, int, list[str]]] = []
            for k0, k1, conv in zip(*(batch.column(c).to_pylist() for c in order), strict=True):
                if not groups or groups[-1][0] != (k0, k1) or len(groups[-1][2]) >= PIECE:
                    groups.append(((k0, k1), conv, []))
                groups[-1][2].append(str(conv))
            yield pa.record_batch([
                pa.array([k[0] for k, _, _ in groups], pa.int64()), pa.array([k[1] for k, _, _ in groups], pa.int64()),
                pa.array([c for _, c, _ in groups], pa.int64()), pa.array([",".join(x) for _, _, x in groups], pa.string())],
                names=[*order, "piece"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current[0]]), pa.array([current[1]]), pa.array([state.hexdigest()])], names=["k0", "k1", "ends"])

        for batch in batches:
            for k0, k1, piece in zip(*(batch.column(c).to_pylist() for c in ("k0", "k1", "piece")), strict=True):
                if (k0, k1) == current:
                    state.update(b"," + piece.encode())
                else:
                    if current:
                        yield out()
                    current, state = (k0, k1), hashlib.sha256(piece.encode())
        if current:
            yield out()

    pieces = whole.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "k0 long, k1 long, conv long, piece string")
    return pieces.repartition("k0", "k1").sortWithinPartitions(*order).mapInArrow(digest, "k0 long, k1 long, ends string")


def _totals(layer: DataFrame, folder: str, queue: int) -> DataFrame:
    """Add ``n_children``, ``n_leaves`` and ``saved`` of the whole subtree to the nodes of some shards,
    which have what came from other shards as ``children``, ``leaves`` and ``below``."""
    columns = ["s0", "s1", "depth", "k0", "k1", "p0", "p1", "own", "children", "leaves", "below"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        task = TaskContext.get()
        waiting = SpillingQueue(folder, f"{task.partitionId()}-{task.taskAttemptId()}", queue)
        for batch in batches:
            found = []
            for s0, s1, depth, k0, k1, p0, p1, own, children, leaves, below in zip(
                    *(batch.column(c).to_pylist() for c in columns), strict=True):
                saved = own + below
                while sent := waiting.take((-depth, k0, k1)):
                    children, leaves, saved = children + 1, leaves + sent[3], saved + sent[4]
                leaves = leaves or 1
                found.append((children, leaves, saved))
                if (k0, k1) != (s0, s1):
                    waiting.push((1 - depth, p0, p1, leaves, saved))
            new = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            yield pa.record_batch([*(batch.column(c) for c in kept), *new], names=[*kept, "n_children", "n_leaves", "saved"])

    kept = ["s0", "s1", "depth", "k0", "k1", "p0", "p1", "conv_id", "parent_conv_id", "n_convs"]
    up = layer.repartition("s0", "s1").sortWithinPartitions("s0", "s1", F.col("depth").desc(), "k0", "k1")
    return up.mapInArrow(run, ", ".join(f"{c} long" for c in [*kept, "n_children", "n_leaves", "saved"]))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text", span: int = SPAN, queue: int = QUEUE) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one included.

    ``conv_id`` (the smallest conversation that begins so) and ``depth`` (turns) name a node;
    ``parent_conv_id`` is that of the node one turn shorter, null for the root. ``n_convs`` counts the
    conversations that begin so, ``n_children`` the different next turns, ``n_leaves`` the childless
    nodes of the subtree. ``saved_tokens`` are the words not processed again if every beginning is
    processed once: a node's last text for all but one of its conversations, summed over the subtree.
    ``ends_sha256`` is the SHA-256 of the ids of the conversations that end here, in ascending order
    and joined by commas.

    Turns are in order of their number (null first), then role and text; repeated turns stay, and
    null roles and texts are empty. ``conversations`` may name further ids, which have no turns.
    Null ids form one conversation, which no id list names. Other columns are ignored; no
    conversations give no rows.
    """
    ids = turns.select(F.col(conv_col).cast("long").alias("conv"))
    if conversations is not None:
        ids = ids.unionByName(conversations.select(F.col(conv_col).cast("long").alias("conv")))
    ids = stored(ids.distinct(), "conversations")
    total, first = ids.agg(F.count("*"), F.min("conv")).first()
    top = 0
    while span ** (top + 1) < total:
        top += 1
    steps = _steps(turns, conv_col, turn_col, role_col, text_col)
    nodes = steps.groupBy("k0", "k1").agg(F.min("conv").alias("conv_id"), F.count("*").alias("n_convs"))
    by_depth = Window.partitionBy("conv").orderBy("depth")
    order = sum((F.when(F.col("n_convs") > span ** i, 1).otherwise(0) for i in range(1, top + 1)), F.lit(0))
    paths = steps.join(nodes, ["k0", "k1"]).withColumn("order", order).withColumn(
        "parent_conv_id", F.when(F.col("depth") == 1, F.lit(first).cast("long")).otherwise(F.lag("conv_id").over(by_depth))).withColumn(
        "shard", F.first(F.struct("k0", "k1")).over(Window.partitionBy("conv", "order").orderBy("depth")))
    in_top = F.col("order") == top  # these hang together with the root
    own = ((F.col("n_convs") - 1) * F.col("words")).alias("own")
    names = ["k0", "k1", "p0", "p1", "depth", "conv_id", "parent_conv_id", "n_convs"]
    inner = paths.where(F.col("conv").eqNullSafe(F.col("conv_id"))).select(
        *names, own, "order", *[F.when(in_top, 0).otherwise(F.col(f"shard.k{i}")).alias(f"s{i}") for i in (0, 1)])
    root = turns.sparkSession.createDataFrame(
        [(0, 0, 0, 0, 0, first, None, total, 0, top, 0, 0)] if total else [], inner.schema)
    tree = stored(inner.unionByName(root), "trie")
    folder, done = new_work_dir(turns.sparkSession, "queues"), []
    nothing = F.lit(0).cast("long")
    for i in range(top + 1):
        layer = tree.where(F.col("order") == i)
        if done:
            sent = reduce(DataFrame.unionByName, done).where("k0 = s0 and k1 = s1").groupBy(
                F.col("p0").alias("k0"), F.col("p1").alias("k1")).agg(
                F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved").alias("below"))
            layer = layer.join(sent, ["k0", "k1"], "left").fillna(0, ["children", "leaves", "below"])
        else:
            layer = layer.withColumns({"children": nothing, "leaves": nothing, "below": nothing})
        done.append(stored(_totals(layer, folder, queue), "trie-totals"))
    return reduce(DataFrame.unionByName, done).join(_ends(steps, ids), ["k0", "k1"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
