"""How far the sources of a language differ in their use of words.

The terms that a language's documents share are cut, in order, into slices; each slice
becomes a minimal transducer (see `transducers`). A second pass over the texts sends
every task's term counts to the slices they fall in, where they stream through the
transducer: it drops terms that are not shared and gives the others their ordinals. All
later work runs on ordinals, whose order is that of the terms.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimguard.llm import words
from claimguard.llm.storage import saved
from claimguard.llm.transducers import Transducer

_SMALL = bytes(range(ord("a"), ord("z") + 1))
#: Terms are runs of letters and of all signs beyond ASCII; capitals become small.
_TABLE = bytes(b if b > 127 or b in _SMALL else b + 32 if b + 32 in _SMALL else 32 for b in range(256))
#: Terms of one transducer, and counts that are compared at once.
SLICE, BLOCK = 1 << 12, 1 << 21
_GRAPH = ("arcs", "targets", "skipped", "ends")


def _counted(batches: Iterator[pa.RecordBatch], by: str | None) -> Iterator[tuple]:
    """For texts of one language: (language, owners, terms, owner of each count, its term, count).

    An owner is a value of column `by`, or each text by itself.
    """
    for part in (p for batch in batches for p in words.parts(batch)):
        for lang in part["lang"].unique():
            rows = part.filter(pc.equal(part["lang"], lang))
            codes, terms, end = words.split(rows["text"], _TABLE)
            owners = rows[by].dictionary_encode() if by else None
            owner = owners.indices.to_numpy() if by else np.arange(rows.num_rows)
            within = codes != end
            pairs, counts = np.unique(owner[np.cumsum(~within)[within]].astype(np.int64) * len(terms)
                                      + codes[within], return_counts=True)
            yield (lang.as_py(), owners and owners.dictionary, terms,
                   *np.divmod(pairs, max(1, len(terms))), counts)


def _documents_with(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, _, terms, _, term, _ in _counted(batches, None):
        found, docs = np.unique(term, return_counts=True)
        yield pa.RecordBatch.from_arrays([
            pa.array([lang] * len(found), pa.string()), terms.take(pa.array(found)).cast(pa.string()),
            pa.array(docs)], ["lang", "term", "docs"])


def _built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Transducers of up to SLICE terms of one language each, from sorted terms."""
    held: list[tuple] = []

    def graph() -> pa.RecordBatch:
        terms = [term for _, term in held]
        parts = Transducer.build(t.encode() for t in terms).to_bytes()
        return pa.RecordBatch.from_pydict({"lang": [held[0][0]], "first": terms[:1], "size": [len(terms)],
                                           **{name: [part] for name, part in zip(_GRAPH, parts)}})

    for batch in batches:
        for row in zip(batch["lang"].to_pylist(), batch["term"].to_pylist()):
            if held and (len(held) == SLICE or held[0][0] != row[0]):
                yield graph()
                held = []
            held.append(row)
    if held:
        yield graph()


def _lists(starts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.append(starts, len(values)).astype(np.int32), values)


def _sent(edges: dict[str, tuple[list[bytes], list[int]]]):
    """Term counts of each source, one row for all terms that fall into one slice.

    The lists `source`, `term` and `n` have an element for each count, `term` as a place in `terms`.
    """
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, sources, terms, source, term, counts in _counted(batches, "source"):
            firsts, slices = edges.get(lang, ([], []))
            places = np.array([bisect(firsts, t) if t != words.BREAK else 0 for t in terms.to_pylist()], np.int64)
            sliced = np.argsort(places, kind="stable")[np.count_nonzero(places == 0):]
            if not len(sliced):
                continue
            number = np.full(len(places), -1)
            number[sliced] = np.arange(len(sliced))
            order = np.argsort(number[term], kind="stable")[np.count_nonzero(number[term] < 0):]
            found, starts = np.unique(places[sliced], return_index=True)
            falls = places[term[order]]
            begins = np.searchsorted(falls, found)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.array(slices)[found - 1]), _lists(starts, terms.take(pa.array(sliced)).cast(pa.string())),
                _lists(begins, sources.take(pa.array(source[order]))),
                _lists(begins, number[term[order]] - starts[np.searchsorted(found, falls)]),
                _lists(begins, counts[order])], ["slice", "terms", "source", "term", "n"])

    return sent


def _through(graphs: DataFrame, rows: DataFrame, schema: str,
             read: Callable[[Transducer, pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """`read` all rows in their slice's place. Each transducer comes ahead of its rows, which
    stream past it, so a task holds one transducer and one batch."""
    def streamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = None
        for batch in batches:
            starts = np.flatnonzero(batch["arcs"].is_valid().to_numpy(zero_copy_only=False))
            for a, b in zip([0, *starts], [*starts, batch.num_rows]):
                if a < b and batch["arcs"][a].is_valid:
                    graph, a = Transducer.from_bytes([batch[c][a].as_py() for c in _GRAPH]), a + 1
                if b > a:
                    yield read(graph, batch.slice(a, b - a))

    return rows.unionByName(graphs.select("slice", *_GRAPH), allowMissingColumns=True).repartition(
        "slice").sortWithinPartitions("slice", F.col("arcs").isNull()).mapInArrow(streamed, schema)


def _ordinals(graph: Transducer, rows: pa.RecordBatch) -> pa.RecordBatch:
    starts, lengths = rows["terms"].offsets.to_numpy(), rows["term"].value_lengths().to_numpy()
    found = graph.ordinals(rows["terms"].flatten())[
        np.repeat(starts[:-1] - starts[0], lengths) + rows["term"].flatten().to_numpy()]
    counts = pa.table({"source": rows["source"].flatten(), "ordinal": found, "n": rows["n"].flatten()}).filter(
        pa.array(found >= 0)).group_by(["source", "ordinal"]).aggregate([("n", "sum")])
    return pa.RecordBatch.from_arrays([
        pa.array(np.full(len(counts), rows["slice"][0].as_py())),
        *(counts[c].combine_chunks() for c in ("source", "ordinal", "n_sum"))], ["slice", "source", "ordinal", "n"])


def _terms(graph: Transducer, rows: pa.RecordBatch) -> pa.RecordBatch:
    terms = [graph.term(o).decode() for o in rows["ordinal"].to_pylist()]
    return pa.RecordBatch.from_arrays([rows["lang"], rows["source"], pa.array(terms, pa.string()), rows["value"],
                                       rows["rank"]], ["lang", "source", "item", "value", "rank"])


def _differences(rows: pd.DataFrame) -> pd.DataFrame:
    """Between every two sources, the summed differences over one block of terms.

    Each source has one row without an ordinal, with its share for terms it doesn't use.
    """
    unused = rows[rows["ordinal"] < 0].sort_values("source")
    used, sources = rows[rows["ordinal"] >= 0], unused["source"].to_numpy()
    at, terms = pd.factorize(used["ordinal"])
    shares = np.repeat(unused["p"].to_numpy()[:, None], len(terms), axis=1)
    shares[np.searchsorted(sources, used["source"]), at] = used["p"]
    # Terms of the block that no source uses don't occur: a shared term is in some document.
    return pd.concat([pd.DataFrame({
        "lang": rows["lang"].iloc[0], "source": np.delete(sources, i), "item": source,
        "value": np.delete(((shares - q) ** 2 // q).sum(axis=1), i)})
        for i, (source, q) in enumerate(zip(sources, shares))])


def audit(docs: DataFrame, least: int = 3, top: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank): what sets each source of a language apart.

    `docs` has the columns text, lang and source; nulls count as ''. A language's terms are
    those in at least `least` of its documents. A source's share p of a term, in billionths,
    is 1 + floor(10^9 * (count + 1) / (count of all terms + number of terms)), and p differs
    from another share q by floor((p - q)^2 / q).

    Part `pair` has each other source of the language as item and the summed differences from
    it as value. Part `term` has the `top` terms that the source uses more than its whole
    language does, with the difference from that. Equal values are ranked by item, in byte order.
    """
    docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    shared = docs.select("lang", "text").mapInArrow(
        _documents_with, "lang string, term string, docs bigint").groupBy("lang", "term").agg(
        F.sum("docs").alias("docs")).where(F.col("docs") >= least)
    graphs = saved(shared.select("lang", "term").repartitionByRange("lang", "term").sortWithinPartitions(
        "lang", "term").mapInArrow(_built, "lang string, first string, size bigint, " + ", ".join(
            f"{c} binary" for c in _GRAPH)).withColumn("slice", F.monotonically_increasing_id()), "vocabulary")
    # Slices are numbered in the order of their terms. The driver gets one term of each.
    edges: dict[str, tuple[list[bytes], list[int]]] = {}
    for row in graphs.select("lang", "first", "slice").orderBy("slice").toLocalIterator():
        firsts, slices = edges.setdefault(row["lang"], ([], []))
        firsts.append(row["first"].encode())
        slices.append(row["slice"])

    counts = saved(_through(graphs, docs.mapInArrow(
        _sent(edges), "slice bigint, terms array<string>, source array<string>, term array<bigint>, n array<bigint>"),
        "slice bigint, source string, ordinal bigint, n bigint", _ordinals).groupBy(
        "slice", "source", "ordinal").agg(F.sum("n").alias("n")).join(
        graphs.select("slice", "lang"), "slice"), "term-counts")

    def share(n: str) -> str:
        return f"1 + CAST(1000000000 * CAST({n} + 1 AS DECIMAL(28, 0)) DIV NULLIF(total + terms, 0) AS BIGINT)"

    terms = docs.select("lang").distinct().join(
        graphs.groupBy("lang").agg(F.sum("size").alias("terms")), "lang", "left").fillna(0, ["terms"])
    groups = docs.select("lang", "source").distinct().join(
        counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(
        0, ["total"]).join(terms, "lang").selectExpr(
        "lang", "source", "total", "terms", f"COALESCE({share('0')}, 1) AS unused")
    groups = saved(groups, "source-totals")
    shares = counts.join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "slice", "ordinal", f"{share('n')} AS p")

    # Blocks of terms, each with all sources: the more sources, the fewer terms.
    most = groups.groupBy("lang").count().agg(F.coalesce(F.max("count"), F.lit(1))).first()[0]
    blocks = max(1, SLICE * most // BLOCK)
    unused = groups.join(graphs.select("lang", "slice"), "lang", "left").select(
        "lang", "source", "slice", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(-1).cast("long").alias("ordinal"), F.col("unused").alias("p"))
    pairs = shares.withColumn("block", (F.col("ordinal") % blocks).cast("int")).unionByName(unused).groupBy(
        "lang", "slice", "block").applyInPandas(
        _differences, "lang string, source string, item string, value bigint").groupBy(
        "lang", "source", "item").agg(F.sum("value").alias("value"))

    languages = groups.groupBy("lang", "terms").agg(F.sum("total").alias("total"))
    usual = counts.groupBy("lang", "slice", "ordinal").agg(F.sum("n").alias("n")).join(
        languages, "lang").selectExpr("slice", "ordinal", f"{share('n')} AS q")
    marked = shares.join(usual, ["slice", "ordinal"]).where("p > q").selectExpr(
        "lang", "source", "slice", "ordinal", "(p - q) * (p - q) DIV q AS value")

    def ranked(rows: DataFrame, *ties: str) -> DataFrame:
        return rows.withColumn("rank", F.row_number().over(
            Window.partitionBy("lang", "source").orderBy(F.desc("value"), *ties)))

    named = _through(graphs, ranked(marked, "slice", "ordinal").where(F.col("rank") <= top),
                     "lang string, source string, item string, value bigint, rank int", _terms)
    return ranked(pairs, "item").withColumn("part", F.lit("pair")).unionByName(
        named.withColumn("part", F.lit("term"))).select("lang", "source", "part", "item", "value", "rank")
