"""Phrases of two or three words that stand together more often than chance.

Frequent words get numbers, and a phrase is the numbers of its words packed into one
key. An invertible permutation spreads the keys evenly; its upper half is the key's
quotient, its lower half the remainder, and both are stored whole, so the counters are
exact and the words can be read back out of them. Each task counts its phrases in such
a filter, sorted by quotient and remainder; the filters are cut into ranges of
quotients, and the cuts of one range are merged in one place.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm import words
from claimguard.llm.storage import saved
from claimguard.operators.ranking import row_number_by

_SMALL = bytes(range(ord("a"), ord("z") + 1))
#: Capitals become small, a tab ends a word, marks and line ends also end a phrase.
_TABLE = bytes.maketrans(_SMALL.upper() + b"\t.,;:!?\n\x0b\x0c\r",
                         _SMALL + b" " + words.BREAK * 10)
#: Phrases that one filter counts before it is passed on, and counters of one merged range.
COUNTED, RANGE = 1 << 22, 1 << 22

Counters = tuple[np.ndarray, np.ndarray, np.ndarray]


def _spread(x: np.ndarray, step: int, bits: int) -> np.ndarray:
    """`bits` bits that depend on all bits of x."""
    x = (x + np.uint64(step)) * np.uint64(0x9E3779B97F4A7C15)
    return (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(64 - bits)


def permute(first: np.ndarray, second: np.ndarray, third: np.ndarray,
            bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Quotient and remainder of the keys of three numbers below 2 ** bits; `bits` is even."""
    half = np.uint64(bits // 2)
    high = first << half | second >> half
    low = (second & (np.uint64(1) << half) - np.uint64(1)) << np.uint64(bits) | third
    for step in range(2):
        high = high ^ _spread(low, step, 3 * bits // 2)
        low = low ^ _spread(high, step, 3 * bits // 2)
    return high, low


def restore(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, ...]:
    """The three numbers that `permute` made quotients and remainders of."""
    for step in reversed(range(2)):
        low = low ^ _spread(high, step, 3 * bits // 2)
        high = high ^ _spread(low, step, 3 * bits // 2)
    half, one = np.uint64(bits // 2), np.uint64(1)
    return (high >> half, (high & (one << half) - one) << half | low >> np.uint64(bits),
            low & (one << np.uint64(bits)) - one)


def merged(filters: Iterable[Counters]) -> Counters:
    """One sorted filter with the summed counts of several."""
    high, low, count = map(np.concatenate, zip(*filters))
    order = np.lexsort((low, high))
    high, low, count = high[order], low[order], count[order]
    starts = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
    return high[starts], low[starts], np.add.reduceat(count, starts)


def _packed(values: np.ndarray) -> bytes:
    return values.astype(np.min_scalar_type(values.max())).tobytes()


def _unpacked(data: bytes, n: int) -> np.ndarray:
    return np.frombuffer(data, dtype=f"u{len(data) // n}").astype(np.uint64)


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language as numbers into a list of their words, with the words' counts."""
    for part in (p for batch in batches for p in words.parts(batch)):
        for lang in part["lang"].unique():
            texts = part["text"].filter(pc.equal(part["lang"], lang))
            codes, found, end = words.split(texts, _TABLE)
            counts = np.bincount(codes, minlength=len(found))
            # A break has no text; the empty string never is a word.
            names = pc.if_else(pc.equal(found, words.BREAK), b"", found).cast(pa.string())
            if len(found) > (end >= 0):
                yield pa.RecordBatch.from_pydict({
                    "lang": [lang.as_py()], "n": [len(codes) - (counts[end] if end >= 0 else 0)],
                    "codes": [codes.astype(np.int32).tobytes()],
                    "words": pa.ListArray.from_arrays([0, len(names)], names),
                    "counts": pa.ListArray.from_arrays([0, len(names)], pa.array(counts, pa.int64()))})


def _filters(bits: int, ranges: int):
    """Count the phrases of coded texts; one row for each range of quotients."""
    width = -(-2 ** (3 * bits // 2) // ranges)
    edges = np.array([i * width for i in range(1, ranges)], dtype=np.uint64)

    def phrases(ids: np.ndarray) -> Counters:
        two = (ids[:-1] > 0) & (ids[1:] > 0)
        three = two[:-1] & two[1:]
        keys = permute(np.concatenate((ids[:-1][two], ids[:-2][three])),
                       np.concatenate((ids[1:][two], ids[1:-1][three])),
                       np.concatenate((np.zeros(two.sum(), np.uint64), ids[2:][three])), bits)
        return *keys, np.ones(len(keys[0]), np.uint64)

    def cut(filters: list[Counters]) -> Iterator[pa.RecordBatch]:
        high, low, count = merged(filters)
        places = [0, *np.searchsorted(high, edges), len(high)]
        rows = [(i, b - a, int(high[a]), _packed(np.diff(high[a:b], prepend=high[a])),
                 _packed(low[a:b]), _packed(count[a:b]))
                for i, (a, b) in enumerate(zip(places, places[1:])) if b > a]
        yield pa.RecordBatch.from_arrays(
            [pa.array(column) for column in zip(*rows)],
            ["range", "n", "first", "gaps", "remainders", "counts"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in (batch.slice(i, 1) for batch in batches for i in range(batch.num_rows)):
            codes = np.frombuffer(row["codes"][0].as_py(), dtype=np.int32)
            places = row["places"].flatten().to_numpy()
            numbers = np.zeros(max(codes.max(), places.max()) + 1, dtype=np.uint64)
            numbers[places] = row["ids"].flatten().to_numpy()
            held.append(phrases(numbers[codes]))
            size += len(held[-1][0])
            if size >= COUNTED:
                yield from cut(held)
                held, size = [], 0
        if size:
            yield from cut(held)

    return counted


def _frequent(bits: int, least: int):
    """Merge the filters of one range; phrases found at least `least` times, as numbers."""
    def read(rows: pd.DataFrame) -> pd.DataFrame:
        high, low, count = merged(
            (np.cumsum(_unpacked(gaps, n)) + np.uint64(first), _unpacked(low, n), _unpacked(count, n))
            for n, first, gaps, low, count in rows[
                ["n", "first", "gaps", "remainders", "counts"]].itertuples(index=False))
        kept = count >= least
        one, two, three = restore(high[kept], low[kept], bits)
        return pd.DataFrame({"one": one, "two": two, "three": three, "a": count[kept]}).astype("int64")

    return read


def _score(a: str, left: str, right: str) -> str:
    """floor(1000000 * a * a / (left * right)), exact while the products have 38 digits."""
    wide = "CAST({} AS DECIMAL(38, 0))".format
    return f"{wide(a)} * {a} * 1000000 DIV ({wide(left)} * {right})"


def _counted(docs: DataFrame, least: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Words by language, the frequent words numbered, and the frequent phrases of them."""
    coded = saved(docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        _coded, "lang string, n bigint, codes binary, words array<string>, counts array<bigint>"
    ).withColumn("chunk", F.monotonically_increasing_id()), "coded-texts")
    listed = coded.select("lang", "chunk", F.posexplode(F.arrays_zip("words", "counts")).alias(
        "place", "w")).select("lang", "chunk", "place", "w.words", "w.counts").toDF(
        "lang", "chunk", "place", "word", "n").where("word <> ''")
    frequent = listed.groupBy("lang", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    numbered = saved(row_number_by(frequent, [F.col("lang"), F.col("word")], "id"), "frequent-words")
    most, total = numbered.agg(F.coalesce(F.max("id"), F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bits = 2 * -(-int(most).bit_length() // 2)
    places = listed.join(numbered.select("lang", "word", "id"), ["lang", "word"]).groupBy("chunk").agg(
        F.collect_list(F.struct("place", "id")).alias("p")).select(
        "chunk", F.col("p.place").alias("places"), F.col("p.id").alias("ids"))
    filters = coded.select("chunk", "codes").join(places, "chunk").mapInArrow(
        _filters(bits, 1 + 2 * total // RANGE),
        "range bigint, n bigint, first bigint, gaps binary, remainders binary, counts binary")
    phrases = filters.groupBy("range").applyInPandas(
        _frequent(bits, least), "one bigint, two bigint, three bigint, a bigint")
    return coded.groupBy("lang").agg(F.sum("n").alias("n")), numbered, saved(phrases, "phrases")


def collocations(docs: DataFrame, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) for the `top` phrases of each `lang`.

    `docs` has the columns text and lang; a null text has no words, a null lang is `und`.
    Phrases have two or three words, lie between marks and line ends, and occur `a` times,
    at least `least`. A phrase is cut where its halves, found l and r times, predict it best:
    the score is a * a / (l * r) in millionths there. A phrase gives way to a longer one
    that makes up at least `covered` percent of its occurrences. n counts all words of the
    language. Ties go to the more frequent phrase, then to the first in byte order.
    """
    languages, numbered, phrases = _counted(docs, least)
    pairs = phrases.where("three = 0")
    longer = phrases.where("three > 0").select("a", F.explode(F.array(
        F.struct(F.col("one"), F.col("two")), F.struct(F.col("two").alias("one"), F.col("three").alias("two"))
    )).alias("p")).groupBy("p.one", "p.two").agg(F.max("a").alias("longer")).withColumn("three", F.lit(0))

    def word(place: str, *more: str) -> DataFrame:
        return numbered.select(F.col("id").alias(place), F.col("word").alias(f"{place}_word"),
                               F.col("n").alias(f"n_{place}"), *more)

    cut = "STRUCT({} AS score, {} AS k, {} AS l, {} AS r)".format
    rest = "IF(three = 0, n_two, n_rest)"
    scored = phrases.join(longer, ["one", "two", "three"], "left").where(
        F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True))).join(
        word("one", "lang"), "one").join(
        word("two"), "two").join(word("three"), "three", "left").join(
        pairs.select("one", "two", F.col("a").alias("n_start")), ["one", "two"], "left").join(
        pairs.select(F.col("one").alias("two"), F.col("two").alias("three"), F.col("a").alias("n_rest")),
        ["two", "three"], "left").select(
        "lang", "a", F.concat_ws(" ", "one_word", "two_word", "three_word").alias("phrase"), F.expr(
            f"ARRAY_MIN(ARRAY_COMPACT(ARRAY({cut(_score('a', 'n_one', rest), 1, 'n_one', rest)}, IF(three > 0, "
            f"{cut(_score('a', 'n_start', 'n_three'), 2, 'n_start', 'n_three')}, NULL))))").alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(
        languages, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a",
                                  "cut.l", "cut.r", "n", "cut.score")
