"""Near duplicates by MinHash against comparing every two documents.

All texts are invented for these tests."""

import random

import numpy as np
import pytest

from vocabgraph.llm import minhash
from vocabgraph.llm.minhash import BANDS, ROWS, Sketcher, shingle_set, similar_documents

SCHEMA = "doc_id long, text string, component_id string, n string, row string"
WORDS = [f"w{i}" for i in range(400)]


def edited(words: list[str], edits: int, seed: int) -> list[str]:
    pick, out = random.Random(seed), list(words)
    for _ in range(edits):
        out[pick.randrange(len(out))] = pick.choice(WORDS)
    return out


def family(first: int, size: int, length: int, edits: int) -> list[tuple]:
    """Copies of one text with some words changed: some pairs overlap enough, others just not."""
    base = random.Random(first).choices(WORDS, k=length)
    return [(first + i, " ".join(edited(base, i % (edits + 1), first + i))) for i in range(size)]


TEXTS = (
    family(1000, 60, 80, 7) + family(2000, 40, 12, 1) + family(3000, 30, 300, 25) + family(4000, 1, 30_000, 0)
    + [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE "), (6, "one two"), (7, "Two one"), (8, "one  two\n"), (9, "É é"), (10, "é é"),
       (11, "a a a a"), (12, "a a"), (13, "twice over"), (13, "twice over"), (None, "one two"), (None, "no id"), (None, "no id")])


def by_all_pairs(texts, shingle, percent):
    sets = []
    for _, text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets.append({tuple(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and len(a & sets[j]) * 100 >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(texts, group, strict=True):
        least[g] = doc if least.get(g) is None else least[g] if doc is None else min(doc, least[g])
    return sorted(((doc, len(s), least[g]) for (doc, _), s, g in zip(texts, sets, group, strict=True)), key=str)


@pytest.mark.parametrize(("shingle", "percent", "block"), [(2, 80, 1024), (2, 80, 7), (5, 80, 1024)])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, shingle, percent, block):
    monkeypatch.setattr(minhash, "BLOCK_SETS", block)  # small blocks, so that buckets are cut
    docs = spark.createDataFrame([(*t, "x", "x", "x") for t in TEXTS], SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in similar_documents(docs, shingle, percent).collect()), key=str)
    assert got == by_all_pairs(TEXTS, shingle, percent)


def test_no_documents_give_no_rows(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_agree_as_often_as_sets_overlap():
    sketch, shared, random_ = Sketcher(BANDS * ROWS, 1), [], np.random.default_rng(1)
    for size in (5, 50, 5000):
        for _ in range(40):
            every = np.unique(random_.integers(0, 2**64, size, np.uint64))
            part = np.sort(random_.permutation(every)[:size * 4 // 5])
            shared.append((sketch(every) == sketch(part)).mean())
    assert abs(np.mean(shared) - 0.8) < 0.01


def test_shingles_of_short_texts():
    assert len(shingle_set("", 2)) == 0
    assert len(shingle_set("one", 2)) == 1
    assert not set(shingle_set("a b", 2)) & set(shingle_set("b a", 2))
