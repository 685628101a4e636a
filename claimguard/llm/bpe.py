"""Byte-pair encoding and decoding with a published vocabulary.

Texts are encoded a batch at a time. The batch's new words lie in one long row of
symbols, and an index maps each adjacent pair to all its positions. The pair with the
lowest rank is merged wherever it occurs, the index follows, and the next rank has its
turn, so the work is for distinct words, not for every word of every text.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Pieces of text whose ids a worker remembers, and characters encoded at once.
REMEMBERED = 250_000
CHUNK = 2_000_000

#: In a row of symbols: between two words, and where the right half of a merged pair was.
GAP, GONE = -1, -2

#: White space of the vocabulary's normaliser: that of Python but for the separators.
_SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself, or the next free one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(free)) for b in range(256)]


class Codec:
    """Encodes and decodes with the contents of a tokenizer file with word-end symbols."""

    def __init__(self, definition: str):
        tokenizer = json.loads(definition)
        model = tokenizer["model"]
        vocab = model["vocab"]
        self.end = model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
        self.tokens = {i: t for t, i in [*vocab.items(), *self.special.items()]}
        # Ids are kept as the bytes of 32-bit integers, which take little room and join fast.
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.last = np.array([vocab[c + self.end] for c in letters])
        #: By rank: the pair's left and right symbol, and the one they make.
        self.merges = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]])
        keys = self.merges[:, 0] << 32 | self.merges[:, 1]
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]
        self.split = regex.compile("(" + "|".join(
            regex.escape(s) for s in sorted(self.special, key=len, reverse=True)) + ")")
        self.known: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair, -1 for those that never merge."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0), self.by_key[at], -1)

    def merge(self, words: list[str]) -> list[bytes]:
        """The ids of each word, by one pass over the ranks for all the words."""
        if not words:
            return []
        data = np.frombuffer(("\n".join(words) + "\n").encode(), dtype=np.uint8)
        breaks = np.flatnonzero(data == ord("\n"))
        symbols = np.append(self.inner[data], GAP)
        symbols[breaks - 1] = self.last[data[breaks - 1]]
        symbols[breaks] = GAP
        after, before = np.arange(1, len(symbols) + 1), np.arange(-1, len(symbols) - 1)

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray) -> None:
            ranks = self._ranks(symbols[at], symbols[after[at]])
            at, ranks = at[ranks >= 0], ranks[ranks >= 0]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = [0, *(np.flatnonzero(np.diff(ranks)) + 1).tolist(), len(at)]
            for a, b in zip(cuts, cuts[1:]) if len(at) else ():
                rank = int(ranks[a])
                if rank not in places:
                    places[rank] = []
                    heapq.heappush(active, rank)
                places[rank].append(at[a:b])

        index(np.arange(len(data)))
        while active:
            rank = heapq.heappop(active)
            left, right, made = self.merges[rank].tolist()
            found = places.pop(rank)
            at = np.unique(np.concatenate(found)) if len(found) > 1 else found[0]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if left == right:
                at = self._apart(at, before)
            gone = after[at]
            symbols[at], symbols[gone] = made, GONE
            after[at] = after[gone]
            before[after[at]] = at
            ahead = before[at]
            index(np.concatenate((ahead[ahead >= 0], at)))

        left_over = symbols >= 0
        ends = (4 * np.cumsum(left_over)[breaks]).tolist()
        ids = symbols[left_over].astype(np.int32).tobytes()
        return [ids[a:b] for a, b in zip([0, *ends], ends)]

    @staticmethod
    def _apart(at: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Of places where a pair of equal symbols overlaps itself, those merged from the left."""
        taken: set[int] = set()
        for i, previous in zip(at.tolist(), before[at].tolist()):
            if previous not in taken:
                taken.add(i)
        return np.array(sorted(taken), dtype=np.int64)

    def _pieces(self, text: str) -> list[str]:
        """Special tokens, and the runs between white space of the normalised rest."""
        if "<|" in text and len(parts := self.split.split(text)) > 1:
            return [p for part in parts
                    for p in ([part] if part in self.special else self._pieces(part))]
        # A capital sigma has one small form, wherever it stands.
        plain = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        if _SEPARATORS.search(plain):
            return [p for p in _SPACE.split(plain) if p]
        return plain.split()

    def encode(self, texts: Iterable[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for a null or empty one."""
        split = [self._pieces(t or "") for t in texts]
        known, words = self.known, self.words
        if len(known) > REMEMBERED:
            known.clear()
            words.clear()
        new = set().union(*split).difference(known, self.special)
        parts = {p: [p] if p.isalpha() else _WORD.findall(p) for p in new}
        fresh = sorted({w for found in parts.values() for w in found}.difference(words))
        words.update(zip(fresh, self.merge(fresh)))
        known.update((s, np.int32(i).tobytes()) for s, i in self.special.items())
        known.update((p, b"".join(map(words.__getitem__, found)))
                     for p, found in parts.items())
        return [np.frombuffer(b"".join(map(known.__getitem__, pieces)), dtype=np.int32)
                for pieces in split]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens of `ids`, one space between them."""
        return " ".join(map(self.tokens.__getitem__, ids.tolist()))


def _slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about CHUNK characters each."""
    start = size = 0
    for i, text in enumerate(batch[column]):
        size += len(text.as_py() or "")
        if size >= CHUNK:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _with_columns(df: DataFrame, new: list[T.StructField]) -> T.StructType:
    names = {f.name for f in new}
    return T.StructType([f for f in df.schema if f.name not in names] + new)


def _worker_codec(definition: str, kept: dict = {}) -> Codec:
    """One codec for each worker process, so that words are remembered between tasks."""
    if definition not in kept:
        kept.clear()
        kept[definition] = Codec(definition)
    return kept[definition]


def read_vocabulary(path: str) -> str:
    with open(path, encoding="utf-8") as file:
        return file.read()


def _batch(schema: T.StructType, part: pa.RecordBatch, **new: pa.Array) -> pa.RecordBatch:
    names = schema.names
    return pa.RecordBatch.from_arrays([new[n] if n in new else part[n] for n in names], names)


def encode(docs: DataFrame, vocabulary: str, decoded: bool = False) -> DataFrame:
    """Add `ids`, the token ids of the whole `text`, in place of any column of that name.

    `vocabulary` is the content of the tokenizer file (see `read_vocabulary`). With
    `decoded`, also add what the ids stand for, as `decode` does.
    """
    new = [T.StructField("ids", T.ArrayType(T.IntegerType(), False))]
    schema = _with_columns(docs, new + [T.StructField("decoded", T.StringType())] * decoded)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encoded(batches):
        codec = _worker_codec(shared.value)
        for part in (p for batch in batches for p in _slices(batch, "text")):
            found = codec.encode(part["text"].to_pylist())
            ids = pa.ListArray.from_arrays(
                np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
            back = {"decoded": pa.array(map(codec.decode, found), pa.string())} if decoded else {}
            yield _batch(schema, part, ids=ids, **back)

    return docs.mapInArrow(encoded, schema)


def decode(rows: DataFrame, vocabulary: str) -> DataFrame:
    """Add `decoded`, the text that `ids` stand for ("" for null), in place of any such column."""
    schema = _with_columns(rows, [T.StructField("decoded", T.StringType())])
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)

    def decoded(batches):
        codec = _worker_codec(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                yield _batch(schema, part, decoded=pa.array([codec.decode(
                    np.array(ids.as_py() or (), dtype=np.int64)) for ids in part["ids"]], pa.string()))

    return rows.mapInArrow(decoded, schema)
