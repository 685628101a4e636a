"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

The 64 bits are split into groups of correlated bits, and every group gets its own
threshold. By the generalised pigeonhole principle, thresholds that add up to the
maximum distance less the number of groups plus one find every pair: in some group, a
linked pair differs in no more bits than the group's threshold. A threshold of -1
leaves a group out. Dynamic programming picks the thresholds with the fewest
signatures and expected candidates.
"""

from __future__ import annotations

from itertools import combinations
from math import comb, inf

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.operators.components import smallest_reachable
from claimguard.llm.storage import saved

SEED = 42
#: Fingerprints that may meet under one signature; those of fuller ones are told apart by more bits.
DENSE = 200

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def _simhash(text: str | None, shingle: int) -> int:
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(
        starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())], dtype=np.uint64)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1,
                         bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """The 64-bit SimHash of a whole text, as a bigint.

    Words are runs of anything but ASCII white space, with A-Z in lower case. Every
    run of `shingle` words counts, repeats included; fewer words count as one
    shingle. A text without words, or null, has fingerprint 0.
    """
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([_simhash(t, shingle) for t in texts], dtype="int64")

    return hashed(text)


def _bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """The number of fingerprints, and how many have both bits i and j set."""
    def count(batches):
        total = np.zeros((64, 64))
        for batch in batches:
            bits = np.unpackbits(batch["f"].to_numpy(np.int64).view(np.uint8).reshape(-1, 8),
                                 axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
        yield pd.DataFrame({"i": range(64), "both": list(total)})

    sums = prints.mapInPandas(count, "i int, both array<double>").groupBy("i").agg(
        F.array(*[F.sum(F.col("both")[j]) for j in range(64)]).alias("both")).collect()
    both = np.zeros((64, 64))
    for row in sums:
        both[row["i"]] = row["both"]
    return prints.count(), both


def group_bits(n: int, both: np.ndarray, groups: int) -> list[list[int]]:
    """Split the bits into `groups` groups of near-equal size, each of bits that go together."""
    share = both / max(n, 1)
    one = np.diag(share)
    spread = np.sqrt(np.maximum(one * (1 - one), 1e-9))
    related = np.abs(share - np.outer(one, one)) / np.outer(spread, spread)
    left, out = list(range(64)), []
    for k in range(groups):
        group = [left.pop(0)]
        while len(group) < 64 // groups + (k < 64 % groups):
            group.append(left.pop(int(np.argmax(related[np.ix_(left, group)].sum(axis=1)))))
        out.append(sorted(group))
    return out


def allocate_thresholds(n: int, one: np.ndarray, groups: list[list[int]],
                        distance: int) -> tuple[float, list[int]]:
    """The cheapest thresholds, -1 or more, that add up to distance - groups + 1.

    A group with threshold t costs a signature for each way to flip up to t of its
    bits, and the pairs expected to differ in no more than t of them, by how often
    each bit is set.
    """
    best = {0: (0.0, [])}
    for group in groups:
        apart = np.ones(1)
        for b in group:
            differs = 2 * one[b] * (1 - one[b])
            apart = np.convolve(apart, [1 - differs, differs])
        grown: dict[int, tuple[float, list[int]]] = {}
        for total, (cost, chosen) in best.items():
            for t in range(-1, distance + 1):
                own = n * sum(comb(len(group), k) for k in range(t + 1)) + (
                    n * n / 2 * apart[:t + 1].sum())
                if cost + own < grown.get(total + t, (inf,))[0]:
                    grown[total + t] = (cost + own, [*chosen, t])
        best = grown
    return best[distance - len(groups) + 1]


def _signatures(f: Column, groups: list[list[int]], thresholds: list[int],
                probe: bool) -> Column:
    """Structs (part, used, value): the bits of each group, for probes with up to its
    threshold flipped."""
    out = []
    for part, (bits, t) in enumerate(zip(groups, thresholds)):
        mask = _signed(bits)
        for k in range(t + 1 if probe else min(t + 1, 1)):
            out += [F.struct(F.lit(part).alias("part"), F.lit(mask).alias("used"), f.bitwiseAND(
                F.lit(mask)).bitwiseXOR(F.lit(_signed(flips))).alias("value"))
                for flips in combinations(bits, k)]
    return F.explode(F.array(*out))


def _signed(bits) -> int:
    mask = sum(1 << b for b in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def _finer(rows: DataFrame, ways: int, level: int) -> DataFrame:
    """Each row once for each of `ways` sets of the bits that its signature doesn't use yet.

    A pair that differs in fewer than `ways` of these bits agrees in one of the sets.
    """
    sets = [_signed(b for b in range(64) if b // ways ** level % ways == j) for j in range(ways)]
    more = F.explode(F.array(*[F.struct(F.lit(j).alias("j"), F.lit(s).alias("s")) for j, s
                               in enumerate(sets)])).alias("more")
    fresh = F.col("more.s").bitwiseAND(F.bitwise_not("used"))
    return rows.select("*", more).select(
        "f", (F.col("part") * ways + F.col("more.j")).alias("part"),
        F.col("used").bitwiseOR(fresh).alias("used"),
        F.col("value").bitwiseOR(F.col("f").bitwiseAND(fresh)).alias("value"))


def linked_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """All pairs (a, b), a < b, of the distinct bigints `f` that differ in at most `distance` bits.

    Each fingerprint is filed under its signatures and probes for those of the
    others; what meets is verified. Where more than DENSE fingerprints share a
    signature, as in a large group of near copies, they are dealt out again by
    their other bits, so that one group neither fills a task nor meets pair by pair.
    """
    n, both = _bit_statistics(prints)
    one = np.diag(both) / max(n, 1)
    plans = []
    for k in range(1, distance + 2):
        groups = group_bits(n, both, k)
        plans.append((*allocate_thresholds(n, one, groups, distance), groups))
    _, thresholds, groups = min(plans, key=lambda p: p[0])

    key = ["part", "used", "value"]
    filed = prints.select("f", _signatures(F.col("f"), groups, thresholds, False).alias("s")
                          ).select("f", "s.*")
    probes = prints.select("f", _signatures(F.col("f"), groups, thresholds, True).alias("s")
                           ).select("f", "s.*")
    links, ways, level = None, distance + 1, 0
    while True:
        dense = filed.groupBy(*key).count().where(F.col("count") > DENSE).select(*key)
        last = ways ** level >= 64
        if not last:
            dense = saved(dense, "dense-signatures")
            last = dense.isEmpty()
        thin_filed, thin_probes = (filed, probes) if last else (
            filed.join(dense, key, "left_anti"), probes.join(dense, key, "left_anti"))
        met = thin_probes.select(F.col("f").alias("a"), *key).join(
            thin_filed.select(F.col("f").alias("b"), *key), key).where(
            (F.col("a") < F.col("b"))
            & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)).select("a", "b")
        links = met if links is None else links.unionByName(met)
        if last:
            return links.distinct()
        filed = _finer(filed.join(dense, key, "left_semi"), ways, level)
        probes = _finer(probes.join(dense, key, "left_semi"), ways, level)
        level += 1


def group_near_duplicates(prints: DataFrame, distance: int) -> DataFrame:
    """For rows (doc_id, f): each distinct f with component_id, the smallest doc_id reachable.

    Equal fingerprints count as one, so copies cost nothing however many there are.
    Null doc_ids give way to others; a group of nulls alone has a null component_id.
    """
    classes = saved(prints.groupBy("f").agg(F.min("doc_id").alias("id")), "fingerprints")
    links = linked_fingerprints(classes.select("f"), distance)
    return smallest_reachable(classes.withColumnRenamed("f", "node"), links).withColumnRenamed(
        "node", "f")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    Rows whose fingerprints differ in at most `distance` bits are linked, and linked
    rows share a component_id: the smallest doc_id reachable. `fingerprint` is 16
    lower-case hex digits. Columns other than doc_id and text are not read.
    """
    prints = saved(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("f")),
                   "simhash")
    return prints.join(group_near_duplicates(prints, distance), "f").select(
        "doc_id", F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """The rows of `docs`, all columns kept, less all but one of each near-duplicate group.

    The row with the smallest doc_id stays; of repeated ids, one row does.
    """
    rows = saved(docs.select(
        F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row"),
        fingerprint(F.col("text"), shingle).alias("f")), "simhash-rows")
    ids = rows.select(F.col("doc.doc_id").alias("doc_id"), "row", "f")
    kept = ids.join(group_near_duplicates(ids, distance), "f").groupBy(
        F.coalesce("component_id", "f"), F.col("component_id").isNull()).agg(
        F.min_by("row", F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("row"))
    return rows.join(kept.select("row"), "row", "left_semi").select("doc.*")
