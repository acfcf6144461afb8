"""Importance resampling against direct counts of every run of words.

All texts are invented for these tests."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from vocabgraph.llm.importance import BUCKETS, crossing_runs, drawn_documents, importance_scores

SCHEMA = "doc_id long, text string, score string, rank string, n_features string"
LINE = "permission is granted to copy this line of text into every other document you like"
TEXTS = [(i, f"{LINE}\nsample {i % 7} of amber\n\nand {'cedar ' * (i % 5)}\n{LINE if i % 3 else ''}") for i in range(120)] + [
    (200, None), (201, ""), (202, "\n \n--"), (203, "one"), (204, "a\nb\nc\nd e\nf"), (205, "Größe 漢字-x\x1cy\r\nÄ ä\x85z"),
    (206, "long" * 20_000 + " word " * 50_000), (207, LINE), (207, LINE), (None, LINE + " null"), (208, "".join(f"w{i}\n" for i in range(30)))]
TARGET = [("Amber and cedar grow into every document",), (None,), ("one word",)]


def runs(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def directly(texts, target, percent):
    found = [(doc, *runs(text)) for doc, text in texts]
    s, t = Counter(b for *_, r in found for b in r), Counter(b for text, in target for b in runs(text)[1])
    all_s, all_t = s.total() + BUCKETS, t.total() + BUCKETS
    rows = []
    for doc, words, buckets in found:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t))) for b in buckets)
        h = int(hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append([doc, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words])
    drawn = sorted((r for r in rows if r[5] >= 20), key=lambda r: (-r[3], r[0] is not None, r[0] or 0))
    for rank, row in enumerate(drawn[:percent * len(drawn) // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.mark.parametrize("target", [TARGET, []])
def test_scores_equal_direct_counts(spark, target):
    docs = spark.createDataFrame([(*t, "x", "x", "x") for t in TEXTS], SCHEMA).repartition(5)
    scores = importance_scores(docs, spark.createDataFrame(target, "text string"), percent=30)
    got = sorted((tuple(r) for r in scores.collect()), key=str)
    assert got == directly(TEXTS, target, 30)
    drawn = drawn_documents(docs, scores)
    assert drawn.columns == docs.columns and {r.doc_id for r in drawn.collect()} == {r[0] for r in got if r[4]}


def test_no_documents_give_no_rows(spark):
    assert importance_scores(spark.createDataFrame([], SCHEMA), spark.createDataFrame(TARGET, "text string")).count() == 0


def test_runs_between_lines():
    assert sorted(crossing_runs(b"a b c\n\nd\ne f")) == sorted([b"c d", b"b c d", b"d e", b"c d e", b"d e f"])
