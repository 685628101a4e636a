"""A quality classifier: hashed word n-grams, logistic regression, sparse dot products.

A word counts as itself and as its shape (runs of lower-case letters, capitals and
digits, and its punctuation), alone and with the word before it. A word that repeats
the one before it is a feature of its own, so that what is learnt from one stuttering
text holds for words never seen. Each n-gram is hashed into a fixed number of weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 18
#: Bytes of text that are hashed at once.
CHUNK = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_MIX = np.uint64(0xD6E8FEB86659FD93)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_SHAPE = np.arange(256, dtype=np.uint64)
_SHAPE[ord("a"):ord("z") + 1] = _SHAPE[128:] = ord("a")
_SHAPE[ord("A"):ord("Z") + 1] = ord("A")
_SHAPE[ord("0"):ord("9") + 1] = ord("0")


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n + 1, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _running(values: np.ndarray) -> np.ndarray:
    """Sums of all values before each position, modulo 2^64."""
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=out[1:])
    return out


def _bucket(keys: np.ndarray, family: int) -> np.ndarray:
    mixed = (keys + np.uint64(family)) * _MIX
    mixed ^= mixed >> np.uint64(32)
    return ((mixed * _BASE) >> np.uint64(64 - BITS)).astype(np.int64)


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the weights that each word hits, one row a word, texts in order.

    Word hashes are differences of one running polynomial over all the bytes.
    """
    data = np.frombuffer(b" ".join(texts) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edge = np.diff(space.astype(np.int8), prepend=1)
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    closes = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.searchsorted(starts, closes), prepend=0)
    if not len(starts):
        return counts, np.zeros((0, 5), dtype=np.int64)

    ahead, back = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    total = _running((data.astype(np.uint64) + np.uint64(1)) * ahead[:-1])
    word = (total[ends] - total[starts]) * back[starts]

    kinds = _SHAPE[data]
    keep = ~space & np.concatenate(([True], kinds[1:] != kinds[:-1]))
    kept = np.concatenate(([0], np.cumsum(keep)))
    total = _running(np.where(keep, kinds, np.uint64(0)) * ahead[kept[:-1]])
    shape = (total[ends] - total[starts]) * back[kept[starts]]

    first = np.zeros(len(starts), dtype=bool)
    first[(np.cumsum(counts) - counts)[counts > 0]] = True
    word_before = np.where(first, np.uint64(0), np.roll(word, 1))
    shape_before = np.where(first, np.uint64(0), np.roll(shape, 1))
    repeat = (word == word_before).astype(np.uint64)
    return counts, np.stack([
        _bucket(word, 1), _bucket(word * _BASE + word_before, 2), _bucket(shape, 3),
        _bucket(shape * _BASE + shape_before, 4), _bucket(repeat, 5)], axis=1)


def _chunks(texts: pd.Series) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append((text or "").encode())
        size += len(chunk[-1]) + 1
        if size >= CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _examples(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per text, the weights it hits and its share of n-grams on each."""
    for chunk in _chunks(texts):
        counts, hits = _features(chunk)
        for n, end in zip(counts, np.cumsum(counts)):
            at, times = np.unique(hits[end - n:end], return_counts=True)
            yield at, times / max(n, 1)


def _ftrl(examples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int,
          alpha: float, beta: float, l1: float, l2: float) -> np.ndarray:
    """Weights, the bias last, by follow-the-regularised-leader with a rate per weight."""
    z, n = np.zeros((1 << BITS) + 1), np.zeros((1 << BITS) + 1)

    def weights(at=slice(None)):
        return np.where(np.abs(z[at]) <= l1, 0.0,
                        (np.sign(z[at]) * l1 - z[at]) / ((beta + np.sqrt(n[at])) / alpha + l2))

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(labels)):
            at, x = np.append(examples[i][0], 1 << BITS), np.append(examples[i][1], 1.0)
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ x, -35, 35)))
            g = (p - labels[i]) * x
            z[at] += g - (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / alpha * w
            n[at] += g * g
    return weights()


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 8000, epochs: int = 4,
          alpha: float = 0.5, beta: float = 1.0, l1: float = 1e-4, l2: float = 1e-4) -> np.ndarray:
    """Fit the weights on labelled documents.

    `labels` has doc_id and label (1: good, 0: bad; other values are left out). Of
    more than `max_rows` labelled ids, those with the smallest hash are used, so
    training takes the same memory for any corpus and reruns agree. An id that
    several documents share counts once, with one of their texts. One task trains; the driver receives only the weights. Without examples all weights
    are 0 and every score 0.5.
    """
    picked = labels.where("label IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("label").alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").groupBy(
        "doc_id", "label").agg(F.min_by("text", F.when(
            F.col("text").isNotNull(), F.xxhash64("text"))).alias("text"))

    def fit(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("doc_id")
        w = _ftrl(list(_examples(group["text"])), group["label"].to_numpy(float),
                  epochs, alpha, beta, l1, l2)
        return pd.DataFrame({"weights": [w.astype(np.float64).tobytes()]})

    found = rows.groupBy().applyInPandas(fit, "weights binary").first()
    return np.frombuffer(found[0]) if found else np.zeros((1 << BITS) + 1)


def score(text: Column, weights: np.ndarray, spark) -> Column:
    """The probability that `text` is good, read in full; an empty or null text gets that of
    the bias alone."""
    shared = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        w, out = shared.value, []
        for chunk in _chunks(texts):
            counts, hits = _features(chunk)
            total = np.concatenate(([0.0], np.cumsum(w[hits].sum(axis=1))))
            ends = np.cumsum(counts)
            out.append(w[-1] + (total[ends] - total[ends - counts]) / np.maximum(counts, 1))
        return pd.Series(1 / (1 + np.exp(-np.clip(np.concatenate(out), -35, 35))) if out else [],
                         dtype=float)

    return scored(text)


def classify(docs: DataFrame, labels: DataFrame, **training) -> DataFrame:
    """Add `score` and `predicted` (1 if score >= 0.5) to every document.

    Learns from `labels` (see `train`) and the texts alone. Columns of `docs` with
    these names are replaced.
    """
    weights = train(docs, labels, **training)
    return docs.withColumn("score", score(F.col("text"), weights, docs.sparkSession)).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
