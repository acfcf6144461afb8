"""Removal of benchmark passages from a corpus by latent semantic retrieval.

Corpus passages become TF-IDF rows over the telling words of the benchmark. A randomised SVD,
whose sums are taken in the partitions, finds the directions in which those words occur together.
Passages close to a benchmark item in that space are candidates, and so are those that hold a run
of its words, which finds copies however many items share the space. For each one the longest
common subsequence of words decides, with the item's answer (or closing words) required
where the match is no near-verbatim copy, so that paraphrases are found too. Of an item without
an answer, a long unbroken run of words is enough.

Only what grows with the benchmark reaches the driver: its vocabulary and the factors.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgraph.llm.common import stored, text_of

#: Passages overlap by half: each is two neighbouring steps of so many words.
STEP_WORDS = 24
#: Least rank of the SVD, items for each further direction, and directions sampled beyond the rank. More
#: items in fewer directions come so close to each other that paraphrases are missed.
RANK, ITEMS_PER_RANK, SPARE = 128, 5, 8
#: A word tells passages apart if at most this share of documents has it. Each item keeps its
#: rarest words in any case, so none is lost when all its words are common.
RARE, KEPT = 0.005, 8
#: Shorter items are phrases that must stand in a text word for word.
LEAST_WORDS = 8
#: Texts searched at a time.
SLICE_TEXTS = 500
#: Words whose vectors, and pairs of passages and items whose cosines, are held at a time.
TILE_WORDS, TILE_PAIRS = 1 << 15, 1 << 22
_PUNCTUATION = string.punctuation + "¡¿«»‹›„“”‘’‚…–—·、。〈〉《》「」『』【】〜・！（），．：；？～｡､"
#: Characters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u2e80-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
_SENTENCE = re.compile(r"(?<=[.?!])\s+")


def _forms(text: str) -> list[str]:
    """The written forms between blanks, in lower case. In scripts without spaces each character
    is one."""
    text = text.lower()
    return (text if text.isascii() else _UNSPACED.sub(r" \g<0> ", text)).split()


def _words(text: str) -> list[str]:
    return [w for w in (t.strip(_PUNCTUATION) for t in _forms(text)) if w]


class _Terms(dict):
    """The number of each written form's word in the vocabulary: -1 if it has none, -2 if the
    form is no word."""

    def __init__(self, vocabulary: dict[str, int]):
        super().__init__()
        self.vocabulary = vocabulary

    def __missing__(self, form: str) -> int:
        if len(self) > 1_000_000:
            self.clear()
        word = form.strip(_PUNCTUATION)
        self[form] = number = self.vocabulary.get(word, -1) if word else -2
        return number


@dataclass
class Benchmark:
    """The items as word numbers, and the factors found for them in the corpus."""

    ids: list
    items: list[list[int]]
    answers: list[list[int]]
    answered: list[bool]  # whether the benchmark has the answer, else closing words stand for it
    vocabulary: dict[str, int]
    latent: np.ndarray = field(default_factory=lambda: np.zeros((0, 0), np.float32))

    def runs(self) -> list[tuple[int, list[int]]]:
        """Each item cut into two or more runs of a few words, with the item of each. Any copied
        stretch twice as long as a run holds a whole one. A short item is one run."""
        return [(i, run.tolist()) for i, words in enumerate(self.items)
                for run in np.array_split(words, max(1 + (len(words) >= LEAST_WORDS), -(-len(words) // LEAST_WORDS)))]

    def pieces(self) -> tuple[list[int], list[list[int]]]:
        """Items cut into equal pieces no longer than a passage, with the item of each. Short items
        have none."""
        owner, parts = [], []
        for i, words in enumerate(self.items):
            if len(words) >= LEAST_WORDS:
                for part in np.array_split(words, -(-len(words) // (2 * STEP_WORDS))):
                    owner.append(i)
                    parts.append(part.tolist())
        return owner, parts


def read_benchmark(benchmark: DataFrame, id_col: str, text_col: str, answer_col: str | None) -> Benchmark:
    columns = [F.col(id_col), text_of(text_col), text_of(answer_col) if answer_col else F.lit("")]
    out = Benchmark([], [], [], [], {})
    for key, text, answer in sorted(benchmark.select(*columns).distinct().collect(), key=str):  # the stated benchmark
        words = _words(text)
        if words:
            given = _words(answer)
            closing = given or _words(_SENTENCE.split(text.strip())[-1])[-LEAST_WORDS:]
            out.answered.append(bool(given))
            out.ids.append(key)
            out.items.append([out.vocabulary.setdefault(w, len(out.vocabulary)) for w in words])
            out.answers.append([out.vocabulary.setdefault(w, len(out.vocabulary)) for w in closing])
    return out


def _numbered(texts: list[str], terms: _Terms) -> tuple[np.ndarray, np.ndarray]:
    """The word numbers of all texts, and how many each text has."""
    found = [np.fromiter(map(terms.__getitem__, _forms(t)), np.int32) for t in texts]
    found = [x[x > -2] for x in found]
    return np.concatenate([np.zeros(0, np.int32), *found]), np.array([len(x) for x in found], np.int64)


def _steps(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each text begins, and the step of each word."""
    steps = -(-lengths // STEP_WORDS)
    begin, first = np.cumsum(lengths) - lengths, np.cumsum(steps) - steps
    step = np.repeat(first, lengths) + (np.arange(lengths.sum()) - np.repeat(begin, lengths)) // STEP_WORDS
    return np.append(begin, lengths.sum()), step


def _text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_TEXTS):
            yield batch.slice(at, SLICE_TEXTS)


def number_words(texts: DataFrame, bench: Benchmark) -> DataFrame:
    """The columns ``id`` and ``words``: the number of each word of ``text`` in the benchmark's
    vocabulary, -1 for all others. They are stored, a fraction of the texts in size, so that every
    text is cut into words once."""
    vocabulary = bench.vocabulary

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = _Terms(vocabulary)
        for batch in _text_batches(batches):
            words, lengths = _numbered(batch.column("text").to_pylist(), terms)
            ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            yield pa.record_batch([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(words))], names=["id", "words"])

    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.select("id", "text").mapInArrow(number, f"id {kind}, words array<int>"), "benchmark-words")


def _word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Some texts at a time, with their word numbers and how many each text has."""
    for batch in _text_batches(batches):
        words = batch.column("words")
        yield batch, words.flatten().to_numpy(), words.value_lengths().to_numpy().astype(np.int64)


def _row_sums(values: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums of the rows of each step that has any, and those steps."""
    at = np.flatnonzero(np.append(True, step[1:] != step[:-1]))
    return np.add.reduceat(values, at, axis=0), step[at]


def _telling_words(numbered: DataFrame, bench: Benchmark) -> np.ndarray:
    """The IDF of every word of the benchmark over all documents, 0 for words too common to tell
    passages apart."""
    size = len(bench.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)  # then the number of documents, and a place for other words
        for batch, number, lengths in _word_batches(batches):
            total[size] += batch.num_rows
            for words in np.split(number, np.cumsum(lengths)[:-1]):
                total[words] += 1  # once for each distinct word
        used = np.flatnonzero(total[:-1])
        yield pa.record_batch([pa.array(used), pa.array(total[used])], names=["word", "n"])

    counted = numbered.select("words").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n")).collect()
    frequency = np.zeros(size + 1)
    for word, n in counted:  # a row per word of the benchmark, and one for the number of documents
        frequency[word] = n
    frequency, documents = frequency[:-1], max(1, frequency[-1])
    telling = frequency <= RARE * documents
    for item in bench.items:
        if len(item) < LEAST_WORDS:
            continue
        words = np.unique(item)
        telling[words[np.argsort(frequency[words], kind="stable")[:KEPT]]] = True
    return np.log((2 + documents) / (1 + frequency)) * telling


def _summed(passages: DataFrame, part_sums, size: int, width: int) -> np.ndarray:
    """A (size, width) matrix added up over all partitions. ``part_sums`` gives a partition's."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = part_sums(batches)
        used = np.flatnonzero(total.any(1))
        yield pa.record_batch([pa.array(used), pa.array(list(total[used]), pa.list_(pa.float64()))], names=["row", "sums"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, sums in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[row] = total.get(row, 0) + sums.values.to_numpy()
        yield pa.record_batch([pa.array(list(total), pa.int64()), pa.array(list(total.values()), pa.list_(pa.float64()))],
                              names=["row", "sums"])

    out, kind = np.zeros((size, width)), "row long, sums array<double>"
    for row, sums in passages.mapInArrow(rows, kind).repartition("row").mapInArrow(add_up, kind).toLocalIterator():
        out[row] = sums
    return out


def factorise(numbered: DataFrame, bench: Benchmark, seed: int = 11) -> np.ndarray:
    """From the stored word numbers, for each word of the benchmark its IDF times its row of the leading right singular vectors
    of the corpus' TF-IDF passages."""
    idf = _telling_words(numbered, bench)
    rank = max(RANK, len(bench.items) // ITEMS_PER_RANK)
    words, width = len(idf), rank + SPARE

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, number, lengths in _word_batches(batches):
            _, step = _steps(lengths)
            telling = (number >= 0) & (idf[number] > 0)
            number, step = number[telling], step[telling]
            starts = np.flatnonzero(np.append(True, step[1:] != step[:-1])) if len(step) else np.zeros(0, int)
            ends = pa.array(np.append(starts, len(step)).astype(np.int32))
            yield pa.record_batch([pa.ListArray.from_arrays(ends, pa.array(number))], names=["words"])

    matrix = stored(numbered.select("words").mapInArrow(passages, "words array<int>"), "passages")

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for batch in batches:
            lists = batch.column(0)
            yield lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())

    def sketch(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        from pyspark import TaskContext

        random = np.random.default_rng([seed, TaskContext.get().partitionId()])
        sums = np.zeros((width, words))
        for word, passage in entries(batches):
            signs = random.choice(np.array([-1.0, 1.0]), (width, len(passage) and int(passage[-1]) + 1))
            for i in range(width):
                sums[i] += np.bincount(word, signs[i][passage], words)
        return sums.T

    basis, _ = np.linalg.qr(idf[:, None] * _summed(matrix, sketch, words, width))
    weighted = idf[:, None] * basis

    def gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros((weighted.shape[1],) * 2)
        for word, passage in entries(batches):
            if len(word):
                rows, _ = _row_sums(weighted[word], passage)
                total += rows.T @ rows
        return total

    _, turn = np.linalg.eigh(_summed(matrix, gram, weighted.shape[1], weighted.shape[1]))
    return (weighted @ turn[:, ::-1][:, :rank]).astype(np.float32)


def common_subsequence(item: list[int], places: list[int]) -> int:
    """Length of the longest common subsequence of an item and other words, all rows of the usual
    table at once as the bits of one integer. ``places`` has the places in the item of each of those
    words, also as bits. Words that the item lacks may be left out."""
    full = (1 << len(item)) - 1
    row = full
    for here in places:
        met = row & here
        row = ((row + met) | (row - met)) & full
    return len(item) - row.bit_count()


def longest_run(item: list[int], words: list[int]) -> int:
    """Length of the longest unbroken run of an item's words among other words."""
    places: dict[int, list[int]] = {}
    for i, word in enumerate(item):
        places.setdefault(word, []).append(i)
    longest, ending = 0, {}  # the run that ends at each place of the item
    for word in words:
        ending = {i: ending.get(i - 1, 0) + 1 for i in places.get(word, ())}
        longest = max(longest, *ending.values(), 0)
    return longest


def _masks(item: list[int]) -> dict[int, int]:
    out: dict[int, int] = {}
    for i, word in enumerate(item):
        out[word] = out.get(word, 0) | 1 << i
    return out


class _Runs:
    """Runs of words in a prefix tree, followed from all places of a text at once."""

    def __init__(self, runs: list[tuple[int, list[int]]], words: int):
        tree: dict[int, int] = {}
        ends: dict[int, set[int]] = {}
        self.width = words + 1
        for item, run in runs:
            node = 0
            for word in run:
                node = tree.setdefault(node * self.width + word, len(tree) + 1)
            ends.setdefault(node, set()).add(item)
        self.keys = np.array(sorted(tree), np.int64)
        self.nodes = np.array([tree[k] for k in self.keys.tolist()], np.int64)
        self.items = ends
        self.is_end = np.zeros(len(tree) + 1, bool)
        self.is_end[list(ends)] = True
        self.first = np.zeros(self.width, np.int64)  # the last place is for words outside the benchmark
        heads = self.keys < self.width
        self.first[self.keys[heads]] = self.nodes[heads]

    def places(self, number: np.ndarray, begin: np.ndarray) -> Iterator[tuple[int, int]]:
        """Where a run begins that stands in a text word for word, and the items that have it."""
        node = self.first[number]
        at = np.flatnonzero(node)
        node, stop, length = node[at], begin[np.searchsorted(begin, at, side="right")], 1
        while len(at):
            for i in np.flatnonzero(self.is_end[node]).tolist():
                for item in self.items[int(node[i])]:
                    yield int(at[i]), item
            inside = at + length < stop
            at, node, stop = at[inside], node[inside], stop[inside]
            key = node * self.width + number[at + length]
            place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            met = self.keys[place] == key
            at, node, stop, length = at[met], self.nodes[place[met]], stop[met], length + 1


class _Finder:
    """Finds the items of a factorised benchmark in texts. Passages are looked at that are close to
    an item, or that hold a run of its words."""

    def __init__(self, bench: Benchmark, least_cosine: float, verbatim: float, paraphrase: float):
        self.bench = bench
        self.least_cosine, self.verbatim, self.paraphrase = least_cosine, verbatim, paraphrase
        owner, pieces = bench.pieces()
        self.owner = np.array(owner, int)
        self.targets = np.array([bench.latent[p].sum(0) for p in pieces], np.float32).reshape(-1, bench.latent.shape[1])
        self.targets /= np.maximum(np.linalg.norm(self.targets, axis=1, keepdims=True), 1e-9)
        self.telling = bench.latent.any(1)
        self.runs = _Runs(bench.runs(), len(bench.vocabulary))
        self.first_piece = np.searchsorted(self.owner, np.arange(len(bench.items) + 1))
        self.masks, self.answer_masks = [_masks(i) for i in bench.items], [_masks(a) for a in bench.answers]

    def find(self, number: np.ndarray, lengths: np.ndarray) -> dict[tuple[int, int], tuple[float, float, bool]]:
        """Cosine, overlap and whether the answer is there, for each text and item found in it. Texts
        come as the numbers of their words, and how many each has."""
        bench, latent = self.bench, self.bench.latent
        begin, step = _steps(lengths)
        found: dict[tuple[int, int], tuple[float, float, bool]] = {}
        if not len(number):
            return found
        used = np.flatnonzero((number >= 0) & self.telling[number])
        rows = np.zeros((int(step[-1]) + 2, latent.shape[1]), np.float32)
        for at in range(0, len(used), TILE_WORDS):
            part = used[at:at + TILE_WORDS]
            sums, steps = _row_sums(latent[number[part]], step[part])
            rows[steps] += sums  # a step on the border of two tiles has a part in each
        word_of_step = np.searchsorted(step, np.arange(int(step[-1]) + 1))
        text_of_step = np.searchsorted(begin, word_of_step, side="right") - 1
        joined = np.append(text_of_step[1:] == text_of_step[:-1], False)
        passages = rows[:-1] + rows[1:] * joined[:, None]
        passages /= np.maximum(np.linalg.norm(passages, axis=1, keepdims=True), 1e-9)

        def judge(text: int, item: int, place: int, cosine: float) -> None:
            key, words = (text, item), bench.items[item]
            start = max(begin[text], place - len(words))
            around = number[start:min(begin[text + 1], place + 2 * STEP_WORDS + len(words))].tolist()
            shared = [*filter(None, map(self.masks[item].get, around))]
            # No subsequence is longer than the number of shared words, which rules out most candidates.
            if len(shared) < self.paraphrase * len(words):
                return
            overlap = common_subsequence(words, shared) / len(words)
            if overlap < self.paraphrase:
                return
            answer = bench.answers[item]
            answered = 2 * common_subsequence(answer, [*filter(None, map(self.answer_masks[item].get, around))]) >= len(answer)
            if overlap >= self.verbatim or answered or (
                    not bench.answered[item] and longest_run(words, around) >= self.paraphrase * len(words)):
                best = found.get(key, (0.0, 0.0, False))
                found[key] = (max(best[0], cosine), max(best[1], overlap), best[2] or answered)

        height = max(1, TILE_PAIRS // max(1, len(self.targets)))
        for top in range(0, len(passages), height):
            near = passages[top:top + height] @ self.targets.T
            for at, piece in zip(*np.nonzero(near >= self.least_cosine), strict=True):
                judge(int(text_of_step[top + at]), int(self.owner[piece]), word_of_step[top + at], float(near[at, piece]))
        for place, item in self.runs.places(number, begin):
            text = int(text_of_step[step[place]])
            if found.get((text, item), (0, 0))[1] < 1:
                pieces = self.targets[self.first_piece[item]:self.first_piece[item + 1]]
                judge(text, item, place, float((pieces @ passages[step[place]]).max()) if len(pieces) else 1.0)
        return found


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None,
               least_cosine: float = 0.5, verbatim: float = 0.9, paraphrase: float = 0.6) -> DataFrame:
    """Benchmark items found in documents: the document's id, ``item_id``, ``cosine`` of the best
    passage, ``overlap`` (share of the item's words in the longest common subsequence) and
    ``answered``.

    An item counts as found if the overlap reaches ``verbatim``, or reaches ``paraphrase`` and the
    passage holds half of the answer's words in order. If the benchmark has no answer, the item's
    closing words are it, and an unbroken run of ``paraphrase`` of the item's words will do too. Case and punctuation around words do not matter. Null and empty texts
    match nothing. Items under 8 words must stand in a text word for word, with a cosine of 1, so a
    common word as an item is found in many. In scripts without spaces each character counts as a
    word. Items without words are left out; repeated documents are reported each time; no
    documents or no items give no rows.
    """
    bench = read_benchmark(benchmark, item_col, item_text_col, answer_col)
    kind = docs.select(id_col).schema.fields[0].dataType.simpleString()
    item_kind = benchmark.select(item_col).schema.fields[0].dataType.simpleString()
    schema = f"id {kind}, item_id {item_kind}, cosine double, overlap double, answered boolean"
    if not bench.items:
        return docs.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    numbered = number_words(docs.select(F.col(id_col).alias("id"), text_of(text_col).alias("text")), bench)
    bench.latent = factorise(numbered, bench)
    shared = docs.sparkSession.sparkContext.broadcast(bench)  # grows with the benchmark only

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        finder = _Finder(bench, least_cosine, verbatim, paraphrase)
        for batch, number, lengths in _word_batches(batches):
            found = finder.find(number, lengths)
            hits = sorted(found)
            values = [found[h] for h in hits]
            yield pa.record_batch([
                batch.column("id").take(pa.array([t for t, _ in hits], pa.int64())),
                pa.array([bench.ids[i] for _, i in hits], out_types[1]), pa.array([v[0] for v in values], pa.float64()),
                pa.array([v[1] for v in values], pa.float64()), pa.array([v[2] for v in values], pa.bool_()),
            ], names=["id", "item_id", "cosine", "overlap", "answered"])

    from pyspark.sql.pandas.types import to_arrow_type

    out_types = [to_arrow_type(f.dataType) for f in (docs.select(id_col).schema.fields[0], benchmark.select(item_col).schema.fields[0])]
    return numbered.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", answer_col: str | None = None,
               least_cosine: float = 0.5, verbatim: float = 0.9, paraphrase: float = 0.6) -> DataFrame:
    """The documents in which ``find_leaks`` finds no benchmark item, with all their columns. Each row
    is judged by its own text, so ids may be null or repeated."""
    bench = read_benchmark(benchmark, item_col, item_text_col, answer_col)
    if not bench.items:
        return docs
    bench.latent = factorise(number_words(docs.select(F.lit(0).alias("id"), text_of(text_col).alias("text")), bench), bench)
    shared = docs.sparkSession.sparkContext.broadcast(bench)  # grows with the benchmark only

    @F.arrow_udf("boolean")
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder, terms = _Finder(shared.value, least_cosine, verbatim, paraphrase), _Terms(shared.value.vocabulary)
        for batch in batches:
            found = np.zeros(len(batch), bool)
            for at in range(0, len(batch), SLICE_TEXTS):
                found[[at + text for text, _ in finder.find(*_numbered(batch.slice(at, SLICE_TEXTS).to_pylist(), terms))]] = True
            yield pa.array(found)

    return docs.where(~leaks(text_of(text_col)))
