"""The prefix trie against one built in memory, and its queue against a sorted list.

All conversations are invented for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from vocabgraph.llm.prefix_trie import SpillingQueue, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, n_convs string"
PICK = random.Random(5)
# Few different turns, so that many conversations begin alike; one is long.
TURNS = [(c, t, PICK.choice(["user", "user", None]), PICK.choice(["hello there", "hello there", "yes", "", None]))
         for c in range(120) for t in range(PICK.randrange(1, 7))] + [
    (200, t, "user", "hello there") for t in range(300)] + [
    (201, None, "user", "first"), (201, 5, "b", "tie"), (201, 5, "a", "tie"), (201, 5, "a", "tie"), (None, 1, "user", "yes")]


def in_memory(turns, further=()):
    convs = defaultdict(list)
    for conv, turn, role, text in turns:
        convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    convs = {c: [t[2:] for t in sorted(convs[c])] for c in {*convs, *further}}
    members, children = defaultdict(list), defaultdict(list)
    for conv, said in convs.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(conv)
    totals, rows = {}, []
    for prefix in sorted(members, key=len, reverse=True):
        below = [totals[c] for c in children[prefix]]
        own = (len(members[prefix]) - 1) * len(prefix[-1][1].split()) if prefix else 0
        totals[prefix] = (len(below), sum(b[1] for b in below) or 1, own + sum(b[2] for b in below))
        if prefix:
            children[prefix[:-1]].append(prefix)
    def least(prefix):
        return min((m for m in members[prefix] if m is not None), default=None)
    for prefix, who in members.items():
        ends = ",".join(str(c) for c in sorted(c for c in who if c is not None and len(convs[c]) == len(prefix)))
        rows.append((least(prefix), len(prefix), least(prefix[:-1]) if prefix else None, len(who), *totals[prefix],
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("sizes", [{}, {"span": 3, "queue": 2}])
def test_trie_equals_one_built_in_memory(spark, sizes):
    turns = spark.createDataFrame([(*t, "x", "x") for t in TURNS], SCHEMA).repartition(4)
    silent = spark.createDataFrame([(500,), (501,), (3,)], "conv_id long")
    got = sorted((tuple(r) for r in prefix_trie(turns, silent, **sizes).collect()), key=str)
    assert got == in_memory(TURNS, [500, 501, 3])


def test_no_conversations_give_no_rows(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_queue_keeps_order_over_files(tmp_path):
    queue = SpillingQueue(f"file://{tmp_path}/queue", "test", limit=10)
    entries = [(PICK.randrange(50), i, 0, 0, i) for i in range(500)]
    for entry in entries[:300]:
        queue.push(entry)
    first = sorted(entries[:300])[:40]
    assert queue.take((99,)) is None
    assert [queue.take(e[:2]) for e in first] == first
    for entry in entries[300:]:
        queue.push(entry)
    rest = sorted(set(entries) - set(first))
    assert [queue.take(e[:2]) for e in rest] == rest
    assert queue.take(()) is None and not list((tmp_path / "queue").iterdir())
