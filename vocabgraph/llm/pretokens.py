"""Encoding by distinct pieces, for tokenizer files of the tokenizers library.

A byte-level tokenizer never joins a visible character with white space after it, so a text
can be cut there and each piece encoded on its own: the ids are those of the whole text.
Pieces repeat a lot, and encoding each distinct one once is several times faster than
encoding every text.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from functools import lru_cache

from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

#: White space before a visible character leaves its last character to the next piece if that is
#: a space, as the tokenizers' own pattern does. Python, unlike that pattern, takes \x1c to \x1f
#: for white space.
PIECE = re.compile(r" ?[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+(?![\S\x1c-\x1f])|[^\S\x1c-\x1f]+")
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: A word of Latin letters, and the punctuation after it. The tokenizers' own pattern cuts between the
#: two and nowhere else.
WORD_PIECE = re.compile(rf"( ?[{_LETTERS}]+)([!-/:-@\[-`{{-~]*)")
#: A worker remembers the pieces that it met last, this many to twice as many.
MEMORY = 300_000


def tokenizer_json(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file, which is sent along with the tasks that need it. The folder
    defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def _packed(ids: list[int]) -> bytes:
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()


class PieceEncoder:
    """Cuts texts into pieces and encodes each distinct piece once, as the library would by
    default: special tokens written in a text count as such, and none are added."""

    def __init__(self, source: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(source)
        cut = spec.get("pre_tokenizer") or {}
        added = spec.get("added_tokens", [])
        self.cuts = (
            spec.get("normalizer") is None and cut.get("type") == "ByteLevel" and cut.get("use_regex", True)
            and not cut.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added))
        self.special = re.compile("(" + "|".join(re.escape(t["content"]) for t in added) + ")") if added else None
        self.added = {t["content"] for t in added}
        self.model = self.tokenizer.model
        spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.spelling = {ord(c): spell(c)[0][0] for c in map(chr, range(256)) if re.match(f"[ {_LETTERS}]", c)}
        self.punctuation = lru_cache(maxsize=10_000)(self._ids)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def pieces(self, text: str) -> list[str]:
        if not self.cuts:
            return [text]
        if self.special is None or not self.special.search(text):
            return PIECE.findall(text)
        parts = self.special.split(text)
        return [p for i, part in enumerate(parts) for p in ([part] if i % 2 else PIECE.findall(part))]

    def _ids(self, pretoken: str) -> bytes:
        """The ids of one pre-token, spelt in the model's alphabet of bytes."""
        return _packed([t.id for t in self.model.tokenize(pretoken)])

    def encode(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece as little-endian 32-bit integers.

        Most pieces are words. They go to the model directly, which takes a third of the time that
        the library needs to normalise, cut and align them first."""
        out, others = [], []
        for i, piece in enumerate(pieces):
            word = WORD_PIECE.fullmatch(piece) if self.cuts and piece not in self.added else None
            if word is None:
                others.append(i)
                out.append(b"")
            else:
                letters, marks = word.groups()
                letters = letters.replace(" ", self.spelling[32]) if letters.isascii() else letters.translate(self.spelling)
                out.append(self._ids(letters) + self.punctuation(marks) if marks else self._ids(letters))
        for i, done in zip(others, self.tokenizer.encode_batch_fast([pieces[i] for i in others], add_special_tokens=False),
                           strict=True):
            out[i] = _packed(done.ids)
        return out

    def learn(self, pieces: set[str]) -> dict[str, bytes]:
        """Encode what is not known yet; returns what is known of late, these pieces included."""
        if len(self.known) > MEMORY:
            self.known, self.older = {}, self.known
        missing = pieces - self.known.keys()
        again = missing & self.older.keys()
        self.known.update((p, self.older[p]) for p in again)
        new = list(missing - again)
        for i in range(0, len(new), 10_000):
            self.known.update(zip(new[i:i + 10_000], self.encode(new[i:i + 10_000]), strict=True))
        return self.known


@lru_cache(maxsize=2)
def encoder(source: str) -> PieceEncoder:
    """The encoder of a worker, which keeps what it knows from task to task."""
    return PieceEncoder(source)
