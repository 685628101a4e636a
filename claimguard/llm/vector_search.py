"""Exact search for the vectors with the highest inner products, by bounds on the scores.

Each component of a query is a term, and the values that the vectors of a shard have there
are its postings. What a term can add to a score at most follows from the largest and
smallest of these. Terms that together can't reach the query's tenth best score so far are
non-essential: only the others are read for all vectors, and the rest only for those that
could still get among the best, from the most to the least promising term.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm.storage import saved
from claimguard.session import work_dir

#: Numbers in one block of queries, all of which go to every task.
BLOCK = 1 << 21
#: Queries of a block that set the first bounds, and non-essential terms read at a time.
SAMPLE, STEP = 256, 8


def _matrix(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row for each vector, in whole numbers; shorter vectors end in zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(sizes), max(sizes, default=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.floor(scale * vectors.flatten().to_numpy())
    return out


def _exact(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Equally wide matrices whose products are exact: of doubles, or of integers if those are too short."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * width < 2 ** 53:
        return a, b
    whole = np.vectorize(int, otypes=[object])
    return whole(a), whole(b)


def _long(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, -2 ** 63, 2 ** 63 - 1).astype(np.int64) if scores.dtype == object \
        else scores.astype(np.int64)


def competitive(query: np.ndarray, postings: np.ndarray, most: np.ndarray, least: np.ndarray,
                bound: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of all vectors that score `bound` or more; null: of all.

    `postings` has one row for each term; `most` and `least` are its largest and smallest values.
    """
    if bound is None or not len(query):
        return np.arange(postings.shape[1]), _long(query @ postings)
    limits = np.maximum(query * most, query * least)
    terms = np.argsort(-limits, kind="stable")
    # What all terms from this one on can add; the essential ones end where that is too little.
    rest = np.append(np.cumsum(limits[terms][::-1])[::-1], 0)
    reach = np.flatnonzero(rest >= bound)
    essential = int(np.clip(reach.max(initial=0) + 1, 1, len(terms)))
    scores = query[terms[:essential]] @ postings[terms[:essential]]
    places = np.flatnonzero(scores + rest[essential] >= bound)
    scores = scores[places]
    for start in range(essential, len(terms), STEP):
        some = terms[start:start + STEP]
        scores = scores + query[some] @ postings[np.ix_(some, places)]
        kept = scores + rest[min(start + STEP, len(terms))] >= bound
        places, scores = places[kept], scores[kept]
    return places, _long(scores)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores and their ids, ties to smaller ids."""
    if len(scores) > k:
        high = scores >= np.partition(scores, len(scores) - k)[len(scores) - k]
        scores, ids = scores[high], ids[high]
    order = np.lexsort((ids, ~scores))[:k]
    return scores[order], ids[order]


def _searched(queries: pa.Table, k: int, scale: int):
    """The best vectors of each task's shard for every query of a block."""
    asked = _matrix(queries["x"].combine_chunks(), scale)
    rows = queries["row"].to_numpy()
    # A query's k-th best score among any vectors is one that the final ones must reach.
    first = [None] * len(rows)
    if len(rows) > k + 1:
        left, right = _exact(asked, asked[:SAMPLE])
        for i, scores in enumerate(_long(left @ right.T)):
            others = scores[rows[:SAMPLE] != rows[i]]
            first[i] = int(np.partition(others, len(others) - k)[len(others) - k])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds, found = list(first), [(np.zeros(0, np.int64),) * 2] * len(rows)
        for batch in batches:
            wanted, vectors = _exact(asked, _matrix(batch["x"], scale))
            postings, ids = np.ascontiguousarray(vectors.T), batch["vec_id"].to_numpy()
            own, all_rows = batch["row"].to_numpy(), vectors.shape[1]
            most, least = (postings.max(axis=1), postings.min(axis=1)) if all_rows else (None, None)
            for i, query in enumerate(wanted):
                places, scores = competitive(query, postings, most, least, bounds[i])
                other = own[places] != rows[i]
                found[i] = _best(np.append(found[i][0], scores[other]),
                                 np.append(found[i][1], ids[places[other]]), k)
                if len(found[i][0]) == k:
                    bounds[i] = max(int(found[i][0][-1]), -2 ** 63 if bounds[i] is None else bounds[i])
        sizes = [len(scores) for scores, _ in found]
        if sum(sizes):
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(rows, sizes)), pa.array(np.concatenate([ids for _, ids in found])),
                 pa.array(np.concatenate([scores for scores, _ in found]))], ["row", "vec_id", "score"])

    return searched


def highest_products(embeddings: DataFrame, asked: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): the k other vectors with the highest inner products.

    `embeddings` has the columns vec_id and embedding; its rows with `asked` are the queries,
    and each is compared with all rows but itself. Products are those of floor(scale * x) for
    each component x, exact up to the range of a long and cut off there. Ties go to the smaller
    vec_id. A shorter vector counts as zero beyond its end. Rows take no part if the id, the
    vector or a component is null, or a component isn't finite.

    The queries are sent to all tasks in blocks of bounded size, one job for each block; the
    vectors never move.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: F.coalesce(F.abs(v * scale) < float("inf"), F.lit(False)))
    rows = saved(embeddings.select("vec_id", x.alias("x"), F.coalesce(asked, F.lit(False)).alias("asked")).where(
        sound & F.col("vec_id").isNotNull()).withColumn("row", F.monotonically_increasing_id()), "vectors")
    queries = rows.where("asked")
    n, longest = queries.agg(F.count("row"), F.coalesce(F.max(F.size("x")), F.lit(1))).first()
    blocks = -(-n * max(1, longest) // BLOCK)
    folder, schema = work_dir(rows.sparkSession, "best-vectors"), "row bigint, vec_id bigint, score bigint"
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("row"), F.lit(blocks)) == block).select("row", "x").toArrow()
        if some.num_rows:
            rows.select("vec_id", "row", "x").mapInArrow(_searched(some, k, scale), schema).write.parquet(
                f"{folder}/block={block}")
    if not n:
        return rows.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "row AS score").where("false")
    found = rows.sparkSession.read.schema(schema).parquet(folder)
    order = Window.partitionBy("row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(
        queries.select("row", F.col("vec_id").alias("query_id")), "row").select(
        "query_id", "rank", "vec_id", "score")
