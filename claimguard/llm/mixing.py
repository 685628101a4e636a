"""Mixing sources to target weights by dependent rounding.

Every source gets a target number of words, and every document of the source the same
fractional number of copies. Pivotal rounding makes these whole: of two fractional
documents, one hands words to the other until one of them is whole, so the words
taken from a source stay the same at every step. Documents meet in small groups; what is
left of each group, one fractional document, meets those of other groups in the next
round, up a tree of groups. The one left at the top is rounded, and a few others change to
make up for the words that costs or adds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.storage import saved
from claimguard.operators.ranking import exclusive_prefix_sum, row_number_by

#: Documents that one group of the tree rounds.
GROUP = 200


def words(text: Column) -> Column:
    """The number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """For rows (source, source_size): the words to take from each source, as `target`.

    Sources in the order of their code points, null last, weigh `weights`, repeated,
    and share `share` times all words. A target stops at `most` times its source's
    size; the others share what is left by weight, until none is above. Sources are
    ordered by how soon they reach that limit, so running sums tell which do.
    """
    numbered = row_number_by(sizes, [F.col("source").asc_nulls_last()], "_n")
    weighed = numbered.withColumn("weight", F.element_at(
        F.array(*[F.lit(w) for w in weights]),
        ((F.col("_n") - 1) % len(weights) + 1).cast("int")).cast("long")).drop("_n")
    order = [F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last()]
    summed = exclusive_prefix_sum(weighed, order, "source_size", "_full", total="_words")
    summed = saved(exclusive_prefix_sum(summed, order, "weight", "_heavy", total="_weights"),
                   "source-targets")
    unit = (share * F.col("_words") - most * F.col("_full")) / (F.col("_weights") - F.col("_heavy"))
    limit = most * F.col("source_size")
    level = summed.where(unit * F.col("weight") < limit).agg(
        F.min_by(unit, F.struct("_heavy"))).scalar()
    return summed.select("source", "source_size", F.least(
        level * F.col("weight"), limit).alias("target"))


def _chance(*keys) -> Column:
    return F.xxhash64(*keys).bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)


def _meet(held: Column, new: Column) -> Column:
    """Words go from one document to the other until one is whole.

    Both have size and part, the fraction of a copy. The two possible moves have
    chances that keep each document's expected part.
    """
    up = F.least((1 - held["part"]) * held["size"], new["part"] * new["size"])
    down = F.least(held["part"] * held["size"], (1 - new["part"]) * new["size"])
    moved = F.when(_chance(held["unit"], new["unit"]) * (up + down) < down, up).otherwise(-down)
    first, second = held["part"] + moved / held["size"], new["part"] - moved / new["size"]
    # What moved is exactly one document's way to 0 or 1: that one is done.
    done = F.when(moved > 0, (1 - held["part"]) * held["size"] <= new["part"] * new["size"]
                  ).otherwise(held["part"] * held["size"] <= (1 - new["part"]) * new["size"])

    def with_part(doc, part):
        return F.struct(doc["order"].alias("order"), doc["unit"].alias("unit"),
                        doc["size"].alias("size"), part.alias("part"))

    return F.struct(
        with_part(F.when(done, new).otherwise(held), F.when(done, second).otherwise(first)
                  ).alias("held"),
        F.struct(F.when(done, held["unit"]).otherwise(new["unit"]).alias("unit"),
                 F.when(done, held["size"]).otherwise(new["size"]).alias("size"),
                 F.round(F.when(done, first).otherwise(second)).cast("int").alias("extra")
                 ).alias("whole"))


def round_copies(parts: DataFrame) -> DataFrame:
    """For rows (source, unit, size, part), 0 < part < 1: (source, unit, extra), extra 0 or 1.

    A source's units are distinct. In each source, the sum of extra * size is that of part * size but for the last
    document left, which is rounded to the nearest; `_made_up` gives the words that this costs
    or adds to others. Chance comes from hashes of the units, so reruns agree.
    """
    doc = "struct<order: bigint, unit: bigint, size: double, part: double>"
    whole = "struct<unit: bigint, size: double, extra: int>"
    left = parts.select("source", F.struct(
        F.xxhash64("unit").alias("order"), "unit", F.col("size").cast("double").alias("size"),
        "part").alias("doc"))
    decided = None
    while True:
        counts = left.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
        groups = F.ceil(F.col("n") / GROUP)
        # The order of a group's documents is that of their hashes, too.
        dealt = left.join(counts.withColumnRenamed("source", "_s"),
                          F.col("source").eqNullSafe(F.col("_s"))).withColumn(
            "group", F.pmod(F.xxhash64("doc.order"), groups))
        rounded = saved(dealt.groupBy("source", "group").agg(
            F.sort_array(F.collect_list("doc")).alias("docs")).select("source", F.aggregate(
                F.slice("docs", 2, F.size("docs")),
                F.struct(F.col("docs")[0].cast(doc).alias("held"),
                         F.array().cast(f"array<{whole}>").alias("done")),
                lambda so_far, new: F.transform(
                    F.array(_meet(so_far["held"], new)), lambda met: F.struct(
                        met["held"].cast(doc).alias("held"), F.concat(
                            so_far["done"], F.array(met["whole"].cast(whole))).alias("done")))[0]
            ).alias("r")), "rounding")
        done = rounded.select("source", F.explode("r.done").alias("w")).select("source", "w.*")
        decided = done if decided is None else decided.unionByName(done)
        left = rounded.select("source", F.col("r.held").alias("doc"))
        if left.groupBy("source").count().where("count > 1").isEmpty():
            return _made_up(decided, left.select("source", "doc.*"))


def _made_up(decided: DataFrame, last: DataFrame) -> DataFrame:
    """(source, unit, extra) with each source's last document rounded and others changed to make up for it.

    Of the documents of about one size, dealt to 64 groups, one of each group may change. From
    the largest on, each does if that brings the source closer to its words.
    """
    choice = decided.groupBy("source", "extra", F.floor(F.log2("size")), F.pmod(F.xxhash64("unit"), F.lit(64))).agg(
        F.min(F.struct("size", "unit")).alias("doc")).groupBy("source").agg(F.sort_array(F.collect_list(
            F.struct("doc.size", "doc.unit", "extra")), asc=False).alias("docs")).withColumnRenamed("source", "_s")
    missing = (F.col("part") - F.round("part")) * F.col("size")
    gain = lambda doc: F.when(doc["extra"] == 0, doc["size"]).otherwise(-doc["size"])

    def weighed(so_far: Column, doc: Column) -> Column:
        closer = F.abs(so_far["missing"] - gain(doc)) < F.abs(so_far["missing"])
        return F.struct((so_far["missing"] - F.when(closer, gain(doc)).otherwise(0.0)).alias("missing"),
                        F.when(closer, F.concat(so_far["units"], F.array(doc["unit"]))).otherwise(
                            so_far["units"]).alias("units"))

    changed = last.join(choice, F.col("source").eqNullSafe(F.col("_s"))).select("_s", F.explode(F.aggregate(
        "docs", F.struct(missing.alias("missing"), F.array().cast("array<bigint>").alias("units")),
        weighed)["units"]).alias("_unit"))
    return decided.join(changed, F.col("source").eqNullSafe(F.col("_s")) & (F.col("unit") == F.col("_unit")), "left").select(
        "source", "unit", F.when(F.col("_unit").isNull(), F.col("extra")).otherwise(1 - F.col("extra")).alias("extra")
    ).unionByName(last.select("source", "unit", F.round("part").cast("int").alias("extra")))


def plan_mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
             most: float = 2.0) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies, taken) for documents (doc_id, source, size).

    `copies` says how often the mix takes the document, `taken` the words that makes;
    no document is taken more than `most` times, rounded up. Rows that agree in all
    three columns share one decision. Documents without words are never taken. The
    source is null for documents without one, and counts as a source.
    """
    docs = saved(docs.select("doc_id", "source", "size"), "document-sizes")
    targets = saved(source_targets(docs.groupBy("source").agg(
        F.sum("size").alias("source_size")), weights, share, most), "targets")
    unit = F.xxhash64("doc_id", "size").alias("unit")
    units = docs.where("size > 0").groupBy("source", unit).agg(F.sum("size").alias("size"))
    same = F.col("source").eqNullSafe(F.col("_source"))
    rates = targets.where("source_size > 0").select(
        F.col("source").alias("_source"), (F.col("target") / F.col("source_size")).alias("rate"))
    parts = units.join(rates, same).select(
        "source", "unit", "size", (F.col("rate") - F.floor("rate")).alias("part")).where("part > 0")
    extra = round_copies(parts).withColumnsRenamed({"source": "_source", "unit": "_unit"})
    joined = docs.join(targets.withColumnRenamed("source", "_source"), same).drop("_source")
    return joined.withColumn("unit", unit).join(
        extra, same & (F.col("unit") == F.col("_unit")), "left").withColumn("copies", F.when(F.col("size") > 0, F.floor(
            F.col("target") / F.col("source_size")) + F.coalesce("extra", F.lit(0))
        ).otherwise(0).cast("int")).select(
        "doc_id", "source", "size", "source_size", "target", "copies",
        (F.col("copies") * F.col("size")).alias("taken"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5,
        most: float = 2.0) -> DataFrame:
    """`docs` as the mix takes them: rows left out, kept once or repeated, all columns kept."""
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", "source",
                        words(F.col("text")).alias("size"))
    plan = plan_mix(keyed.select("doc_id", "source", "size"), weights, share, most)
    taken = plan.where("copies > 0").select(*[F.col(c).alias(f"_{c}") for c in (
        "doc_id", "source", "size", "copies")]).distinct()
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ("doc_id", "source", "size")]
    return keyed.join(taken, same[0] & same[1] & same[2]).select(
        "doc", F.explode(F.sequence(F.lit(1), "_copies"))).select("doc.*")
