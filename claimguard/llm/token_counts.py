"""How many tokens each section of a document takes.

A document is encoded once, as a whole, so the counts add up to what a model reads.
Tokens are matched to sections by their places in the text. A token that runs across a
boundary belongs to the section it begins in.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame

PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: A run of white space that the pattern's look-ahead would need too much stack for.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{5000,}")

#: Documents whose sections are returned at once.
ROWS = 1000


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one a line, in base 64, with its id."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def _worker_encoding(ranks: dict[bytes, int], kept: list = []) -> tuple:
    if not kept or kept[0] != len(ranks):
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        for token, rank in ranks.items():
            sizes[rank] = len(token)
        kept[:] = [len(ranks), (tiktoken.Encoding("sections", pat_str=PATTERN, mergeable_ranks=ranks,
                                                  special_tokens={}), sizes)]
    return kept[1]


def encode(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """The ids of a whole text, however long its runs of white space.

    As the pattern has it, such a run is one piece, less its last character if a word follows.
    """
    ids, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += encoding._encode_single_piece(text[run.start():end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def count_tokens(text: str, encoding: tiktoken.Encoding, sizes: np.ndarray,
                 starts: np.ndarray) -> np.ndarray:
    """Tokens that begin in each section; `starts` has the first byte of each, ascending from 0."""
    took = sizes[np.array(encode(text, encoding), dtype=np.int64)]
    begins = np.cumsum(took) - took
    return np.bincount(np.searchsorted(starts, begins, side="right") - 1, minlength=len(starts))


def by_line(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """(doc_id, section, start, end, n_tokens) for every line of every whole text.

    Sections are numbered from 0; start and end are code points, the line break belongs
    to the line it ends. A null or empty text is one section without tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, sizes = _worker_encoding(shared.value)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part, found = batch.iloc[at:at + ROWS], []
                for text in part["text"]:
                    lines = _lines(text or "")
                    starts = np.cumsum([0, *(len(line.encode()) for line in lines[:-1])])
                    ends = np.cumsum([len(line) for line in lines])
                    found.append(pd.DataFrame({
                        "section": range(len(lines)), "start": ends - [len(x) for x in lines],
                        "end": ends, "n_tokens": count_tokens(text or "", encoding, sizes, starts)}))
                ids = part["doc_id"].repeat([len(f) for f in found]).reset_index(drop=True)
                yield pd.concat([ids, pd.concat(found, ignore_index=True)], axis=1)

    return docs.select("doc_id", "text").mapInPandas(
        counted, "doc_id bigint, section int, start bigint, end bigint, n_tokens bigint")


def _lines(text: str) -> list[str]:
    """The lines of a text, each with the break that ends it."""
    lines = [line + "\n" for line in text.split("\n")]
    lines[-1] = lines[-1][:-1]
    return lines
