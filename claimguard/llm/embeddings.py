"""Near-duplicate embeddings, found through the reference points they lie closest to.

Each vector is described by its nearest reference points, in order. An inverted list
for every two points holds the vectors that have both among their nearest, so vectors
that share two points meet, and only those are compared. Near copies share most of
their points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.operators.components import smallest_reachable
from claimguard.llm.storage import saved

#: Reference points that describe a vector, and the most there are in all.
NEAREST, MOST_POINTS = 7, 4096
#: Vectors of one list that are compared at once; longer lists are cut into blocks of this size.
BLOCK = 512
#: Rows that one call compares, many short lists or a few blocks.
ROWS = 20_000


def _unit(vector: Column) -> Column:
    """The vector at length 1, in double precision; null if it has no direction."""
    wide = vector.cast("array<double>")
    sound = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    length = F.sqrt(F.aggregate(wide, F.lit(0.0), lambda s, x: s + x * x))
    return F.when(sound & (length > 0), F.transform(wide, lambda x: x / length))


def reference_points(vectors: DataFrame, n: int) -> dict[int, np.ndarray]:
    """Up to `n` points for each length of vector, from a sample of 2 n rows by hash.

    A point close to an earlier one would say nothing new and is left out; fixed
    pseudo-random directions take its place.
    """
    sample: dict[int, list] = {}
    picked = vectors.select("row").orderBy(F.xxhash64("row"), "row").limit(2 * n)
    for row in sorted(vectors.select("row", "x").join(picked, "row", "left_semi").collect()):
        sample.setdefault(len(row["x"]), []).append(row["x"])
    out = {}
    for size, rows in sample.items():
        chosen = np.zeros((0, size))
        for x in np.array(rows):
            if len(chosen) < n and not (chosen @ x > 0.7).any():
                chosen = np.vstack([chosen, x])
        out[size] = np.vstack([chosen, _directions(size, n - len(chosen))])
    return out


def _directions(size: int, n: int) -> np.ndarray:
    points = np.random.default_rng(size).normal(size=(n, size))
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _describe(points: dict[int, np.ndarray], n: int):
    def described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = batch["x"].map(len)
            for size, part in batch.groupby(sizes):
                near = np.stack(part["x"]) @ points.get(size, _directions(size, n)).T
                nearest = np.argsort(-near, axis=1, kind="stable")[:, :NEAREST]
                yield part.assign(nearest=list(nearest.astype(np.int32)))

    return described


def _keys(size: Column, nearest: Column) -> Column:
    """One key for each two of a vector's nearest points, in either order."""
    return F.array(*[(size.cast("long") * MOST_POINTS + F.least(nearest[i], nearest[j]))
                     * MOST_POINTS + F.greatest(nearest[i], nearest[j])
                     for i, j in combinations(range(NEAREST), 2)])


def _links(x: np.ndarray, nearest: np.ndarray, left: np.ndarray, right: np.ndarray,
           key: int, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked positions (i, j) of one list, each pair at the first list that has both."""
    i, j = np.nonzero(x[left] @ x[right].T >= least)
    i, j = left[i], right[j]
    once = i < j if left is right else i != j
    i, j = i[once], j[once]
    shared = np.sort(np.where((nearest[i][:, :, None] == nearest[j][:, None, :]).any(axis=2),
                              nearest[i], MOST_POINTS), axis=1)
    first = shared[:, 0].astype(np.int64) * MOST_POINTS + shared[:, 1] == key % MOST_POINTS ** 2
    return i[first], j[first]


def _compare(least: float):
    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["key", "low", "high"], ignore_index=True)
        lists = rows[["key", "low", "high"]].to_numpy()
        cuts = [0, *(np.flatnonzero((lists[1:] != lists[:-1]).any(axis=1)) + 1), len(rows)]
        ids, block = rows["row"].to_numpy(), rows["block"].to_numpy()
        nearest, copies = np.stack(rows["nearest"]), rows["copies"].to_numpy()
        count, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for a, b in zip(cuts, cuts[1:]):
            if b - a < 2:
                continue
            key, low, high = lists[a]
            x, mine = np.stack(rows["x"].iloc[a:b]), np.arange(b - a)
            left = mine if low == high else mine[block[a:b] == low]
            right = mine if low == high else mine[block[a:b] == high]
            i, j = _links(x, nearest[a:b], left, right, key, least)
            if not len(i):
                continue
            np.add.at(count, a + np.concatenate((i, j)), copies[a + np.concatenate((j, i))])
            # One link from each vector to the first of its group says as much as all of them.
            top, before = mine.copy(), None
            while before is None or (top != before).any():
                before = top.copy()
                np.minimum.at(top, i, top[j])
                np.minimum.at(top, j, top[i])
                top = top[top]
            root[a:b] = a + top
        linked = count > 0
        return pd.DataFrame({"a": ids[linked], "b": ids[root[linked]], "n": count[linked]})

    return compared


def near_duplicates(embeddings: DataFrame, least: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of (vec_id, embedding).

    n_links is the number of other vectors found at a cosine of `least` or more,
    component_id the smallest vec_id reachable by such links, kept whether it is the
    row's own. Vectors link only with those of their length; null, zero and empty
    vectors and those with null or non-finite components link with nothing.
    """
    rows = saved(embeddings.select("vec_id", F.monotonically_increasing_id().alias("row"),
                                   _unit(F.col("embedding")).alias("x")), "vectors")
    # Equal vectors are compared once for all, under the smallest of their row numbers.
    vectors = saved(rows.where("x IS NOT NULL").groupBy("x").agg(
        F.min("row").alias("row"), F.min("vec_id").alias("id"), F.count("row").alias("copies")),
        "different-vectors")
    n_points = int(min(MOST_POINTS, max(64, 4 * vectors.count() ** 0.5)))
    described = saved(vectors.select("row", "copies", "x").mapInPandas(
        _describe(reference_points(vectors, n_points), n_points),
        "row bigint, copies bigint, x array<double>, nearest array<int>"), "described-vectors")

    filed = described.select("row", F.explode(_keys(F.size("x"), F.col("nearest"))).alias("key"))
    lists = filed.groupBy("key").count().where("count > 1").select(
        "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    # Every two blocks of a list meet in one place; a list of one block meets itself.
    placed = filed.join(lists, "key").withColumn(
        "block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "row", "key", "block", F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"))
    placed = saved(placed, "vector-lists")
    parts = max(1, placed.count() // ROWS)
    found = saved(placed.join(described, "row").withColumn(
        "part", F.pmod(F.xxhash64("key", "low", "high"), F.lit(parts))).groupBy("part").applyInPandas(
        _compare(least), "a bigint, b bigint, n bigint"), "vector-links")

    groups = smallest_reachable(vectors.select(F.col("row").alias("node"), "id"), found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    linked = vectors.select("x", "copies", F.col("row").alias("node")).join(groups, "node").join(
        counts, "node", "left").select("x", "component_id", (
            F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(linked, "x", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
