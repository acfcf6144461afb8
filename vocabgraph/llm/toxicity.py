"""Toxicity scores from subword-bag embeddings.

A passage is the bag of the character n-grams of its words. Their vectors are averaged and go
into a linear softmax; vectors and softmax are trained together. A misspelt word that was never
seen shares most n-grams, and so most of its vector, with the word it stands for. A document is
as toxic as its worst passage, so a few words count the same in a short text and a long one.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgraph.llm.common import text_of

NGRAMS = (3, 4, 5)
BUCKETS = 1 << 17
#: Characters whose n-grams are held in memory at a time.
CHUNK_CHARS = 1 << 18
#: Texts turned into Python strings at a time.
SLICE_ROWS = 500
#: Distinct words of the training texts whose n-grams are found at a time.
SLICE_WORDS = 1 << 14
#: Words of the training texts, at least, that an epoch handles at a time.
BLOCK_WORDS = 1 << 17

_BLANK = re.compile("[\x00-\x20\xa0\u2000-\u200b\u3000]+")


def _grams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The n-gram buckets of the texts, the word each one lies in, and the text of each word."""
    codes = np.frombuffer(" ".join(["", *(t.lower() for t in texts), ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    blank = (codes <= 32) | (codes == 0xA0) | ((codes >= 0x2000) & (codes <= 0x200B)) | (codes == 0x3000)
    codes = np.where(blank, 32, codes).astype(np.uint32)
    begins = blank[:-1] & ~blank[1:]
    word = np.cumsum(begins)  # at the blank before a word, and within it, the word's number from 1 on
    # lower() can change a text's length, so texts are found by the lengths after it.
    ends = np.cumsum([len(t.lower()) + 1 for t in texts])
    first_word = np.concatenate(([0], word[np.minimum(ends, len(word)) - 1]))
    owner = np.repeat(np.arange(len(texts)), np.diff(first_word))
    buckets, places = [], []
    for n in NGRAMS:
        if len(codes) < n:
            continue
        count = len(codes) - n + 1
        key = np.full(count, n, np.uint32)
        inner = np.zeros(count, bool)
        for i in range(n):
            key = (key ^ codes[i:i + count]) * np.uint32(0x01000193)
            if 0 < i < n - 1:
                inner |= blank[i:i + count]
        at = np.flatnonzero(~inner)
        key = key[at]
        buckets.append(((key ^ (key >> 15)) & np.uint32(BUCKETS - 1)).astype(np.int32))
        places.append((word[at] - 1).astype(np.int32))
    none = np.zeros(0, np.int32)
    return np.concatenate(buckets or [none]), np.concatenate(places or [none]), owner


def _passages(words: np.ndarray, follows: np.ndarray) -> np.ndarray:
    """The sum over the passage that starts at each word: the word and the next, if that one
    ``follows`` in the same text. Passages this short keep a single insult from fading among
    other words."""
    total = words.astype(float)
    total[:-1] += words[1:] * follows[:-1]
    return total


@dataclass
class ToxicityModel:
    """What scoring needs: the softmax applied to each bucket's vector, and the bias."""

    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """The probability that each text is toxic; texts without words have that of the bias."""
        out, at = np.full(len(texts), self.bias), 0
        while at < len(texts):
            stop, size = at + 1, len(texts[at])
            while stop < len(texts) and size + len(texts[stop]) < CHUNK_CHARS:
                size += len(texts[stop])
                stop += 1
            bucket, place, owner = _grams(texts[at:stop])
            if len(owner):
                sums = np.bincount(place, self.weights[bucket], len(owner))
                follows = np.append(owner[1:] == owner[:-1], False)
                counts = np.bincount(place, minlength=len(owner))
                mean = _passages(sums, follows) / np.maximum(_passages(counts, follows), 1)
                first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
                out[at + owner[first]] = self.bias + np.maximum.reduceat(mean, first)
            at = stop
        return 1 / (1 + np.exp(-np.clip(out, -50, 50)))


def _blocks(texts: list[str], number: dict[str, int]) -> list[tuple[slice, np.ndarray, np.ndarray]]:
    """The texts in blocks: which texts, the number of each of their words, and the text in the
    block that each word lies in. Words that ``number`` lacks are added to it."""
    blocks, words, lengths = [], array("i"), []
    for at, text in enumerate(texts, 1):
        before = len(words)
        words.extend(number.setdefault(w, len(number)) for w in _BLANK.split(text.lower()) if w)
        lengths.append(len(words) - before)
        if len(words) >= BLOCK_WORDS or at == len(texts):
            owner = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
            blocks.append((slice(at - len(lengths), at), np.array(words, np.int32), owner))
            words, lengths = array("i"), []
    return blocks


def _errors(sums: np.ndarray, grams: np.ndarray, owner: np.ndarray, label: np.ndarray, balance: np.ndarray,
            bias: float, whole: bool) -> tuple[np.ndarray, np.ndarray]:
    """The error of each text, and the share of it that falls to each n-gram of a word.

    Words come with the sum over their n-grams, the number of these, and their text. A text
    scores as the average of the ``whole``, or as its highest passage."""
    if whole:
        size = np.maximum(np.bincount(owner, grams, len(label)), 1)
        logit = np.bincount(owner, sums, len(label)) / size
    else:
        follows = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
        size = np.maximum(_passages(grams, follows), 1)
        mean = _passages(sums, follows) / size
        first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1])[:len(owner)])
        logit = np.zeros(len(label))
        logit[owner[first]] = np.maximum.reduceat(mean, first)
    error = (1 / (1 + np.exp(-np.clip(logit + bias, -50, 50))) - label) * balance
    if whole:
        return error, (error / size)[owner]
    best = np.flatnonzero(mean == logit[owner])
    best = best[np.append(True, owner[best][1:] != owner[best][:-1])[:len(best)]]
    share = np.zeros(len(owner))
    share[best] = error[owner[best]] / size[best]
    share[best[follows[best]] + 1] = share[best[follows[best]]]
    return error, share


def train_toxicity(texts: list[str], toxic: list[int], dimensions: int = 8, epochs: int = 60, warm_up: int = 12,
                   rate: float = 0.05, seed: int = 5) -> ToxicityModel:
    """Fit embeddings and softmax by Adam. The first epochs average whole texts; the others take
    the passage of each text that scores highest so far. With one class only, the model says so
    for every text."""
    label = np.array(toxic, float)
    if not len(label) or label.min() == label.max():
        return ToxicityModel(np.zeros(BUCKETS), 8.0 if len(label) and label[0] else -8.0)
    # Scores add up over words, so each distinct word's n-grams are held once.
    number: dict[str, int] = {}
    blocks = _blocks(texts, number)
    words = list(number)
    slices = [slice(at, min(at + SLICE_WORDS, len(words))) for at in range(0, len(words), SLICE_WORDS)]
    parts = [(own, *_grams(words[own])[:2]) for own in slices]
    grams = np.concatenate([np.zeros(0), *(np.bincount(word, minlength=own.stop - own.start) for own, _, word in parts)])
    del words
    balance = np.where(label > 0, 0.5 / label.mean(), 0.5 / (1 - label.mean())) / len(label)
    random = np.random.default_rng(seed)
    vectors = random.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    softmax = random.normal(0, 0.3, (dimensions, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, softmax, bias)]
    for epoch in range(epochs):
        side = softmax[:, 1] - softmax[:, 0]
        of_bucket = vectors @ side
        of_word = np.concatenate([np.zeros(0), *(
            np.bincount(word, of_bucket[bucket], own.stop - own.start) for own, bucket, word in parts)])
        shares, total = np.zeros(len(number)), 0.0  # of the error, for each n-gram of a word
        for rows, word, owner in blocks:
            error, share = _errors(of_word[word], grams[word], owner, label[rows], balance[rows], bias[1] - bias[0],
                                   whole=epoch < warm_up)
            shares += np.bincount(word, share, len(number))
            total += error.sum()
        pull = sum((np.bincount(bucket, shares[own][word], BUCKETS) for own, bucket, word in parts), np.zeros(BUCKETS))
        toward = vectors.T @ pull
        gradients = (np.outer(pull, side).astype(np.float32), np.stack([-toward, toward], 1),
                     np.array([-total, total]))
        for value, gradient, (mean1, mean2) in zip((vectors, softmax, bias), gradients, moments, strict=True):
            mean1 += 0.1 * (gradient - mean1)
            mean2 += 0.01 * (gradient**2 - mean2)
            scale = np.sqrt(mean2 / (1 - 0.99 ** (epoch + 1))) + 1e-8
            value -= rate * mean1 / (1 - 0.9 ** (epoch + 1)) / scale
    return ToxicityModel((vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float64), float(bias[1] - bias[0]))


def held_out(id_col: str) -> Column:
    """A third of the documents, by a checksum of the id, never used for training."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", rows_per_class: int = 1500) -> ToxicityModel:
    """Train on at most ``rows_per_class`` labelled documents of each class, outside the held-out
    third. They are chosen by a hash of the id; their whole texts go to the driver. Null labels
    and ids are left out."""
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col)).select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"))
    order = (F.xxhash64(F.lit("toxicity"), "id"), "id")
    chosen = [known.where(F.col("label") == c).orderBy(*order).limit(rows_per_class) for c in (0, 1)]
    rows = docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")).join(
        F.broadcast(chosen[0].unionByName(chosen[1])), "id")  # two classes of bounded size
    sample = rows.orderBy("id", "text").toPandas()
    return train_toxicity(sample["text"].tolist(), sample["label"].tolist())


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """All rows and columns plus ``score_col``, from 0 to 1. A null text scores like an empty one; an
    input column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(text: pa.Array) -> pa.Array:
        parts = [shared.value.scores(text.slice(at, SLICE_ROWS).to_pylist()) for at in range(0, len(text), SLICE_ROWS)]
        return pa.array(np.concatenate([np.zeros(0), *parts]))

    return docs.withColumn(score_col, score(text_of(text_col)))
