"""Quality rules on documents, and verdicts on the hosts that fail them too often.

A host with few documents says little about itself, so its failure rates are shrunk
towards those of all hosts: a beta prior, fitted to the rates of the hosts, adds
documents of average quality to every host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.arrays import indexes, let
from claimguard.llm.storage import saved

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5

#: Rules on a document's measures: what fails it. The first two settle the document itself.
RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
    "symbols": "10 * n_symbols > 3 * n_words",
    "repeated_lines": "n_dup_lines > 0.3 * n_lines",
}
BASE_RULES = ("too_short", "repetitive")


def _repeated_words(words: Column) -> Column:
    """Words inside a run of WINDOW words that occurs twice or more, the first time included."""
    windows = F.transform(indexes(F.size(words) - (WINDOW - 1)), lambda i: F.xxhash64(
        *[F.get(words, i + k) for k in range(WINDOW)]))

    def covered(hashes):
        ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = let(ordered, lambda o: F.array_sort(F.transform(F.filter(
            o, lambda x, i: F.coalesce(F.get(o, i - 1)["h"] == x["h"], F.lit(False))
            | F.coalesce(F.get(o, i + 1)["h"] == x["h"], F.lit(False))), lambda x: x["i"])))
        return F.aggregate(
            starts, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("n")),
            lambda s, i: F.struct(i.alias("last"), (
                s["n"] + F.least(F.lit(WINDOW), i - s["last"])).alias("n")), lambda s: s["n"])

    return let(windows, lambda h: F.when(
        F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """A struct of counts over the whole text, all 0 for null.

    n_words: runs of anything but ASCII white space. word_chars: code points in them.
    n_symbols: characters out of #*$%&|<>. n_lines: lines with a word. n_dup_lines:
    those equal to an earlier line. n_repeat_words: see `_repeated_words`.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(F.array_remove(F.split(text, SPACE, -1), ""), lambda words: let(
        lines, lambda rows: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            F.size(rows).cast("long").alias("n_lines"),
            (F.size(rows) - F.size(F.array_distinct(rows))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"))))


def host_verdicts(measured: DataFrame, host: str, most: float = 0.5) -> DataFrame:
    """(host, host_kept): false where the shrunk rate of any rule is above `most`.

    `measured` has a boolean column for each of RULES. The prior's mean is the rate over
    all documents, its weight comes from how far the hosts' rates spread beyond chance.
    A null host is a host like any other.
    """
    hosts = saved(measured.groupBy(host).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(r).cast("int")).alias(r) for r in RULES]),
        "hosts")
    rate = {r: F.sum(r) / F.sum("n") for r in RULES}
    overall = hosts.agg(*[rate[r].alias(r) for r in RULES], F.count(F.lit(1)).alias("hosts"),
                        F.sum("n").alias("n")).first()
    spread = hosts.agg(*[F.sum(F.col("n") * F.pow(F.col(r) / F.col("n") - (overall[r] or 0.0), 2)
                               ).alias(r) for r in RULES]).first()
    kept = F.lit(True)
    for r in RULES:
        mean, n = overall[r] or 0.0, overall["n"] or 0
        chance = mean * (1 - mean)
        between = max((spread[r] or 0.0) - (overall["hosts"] - 1) * chance, 0.0) / max(n, 1)
        weight = min(max(chance / between - 1, 1.0), 1e6) if between else 1e6 if chance else 1.0
        kept &= (F.col(r) + weight * mean) / (F.col("n") + weight) <= most
    return hosts.select(host, kept.alias("host_kept"))


def judge(docs: DataFrame, host: str = "source", most: float = 0.5) -> DataFrame:
    """(doc_id, host, the measures, base_failed, host_kept, kept) for every row of `docs`.

    A document is kept if it passes the base rules and its host's verdict is good.
    """
    measured = saved(docs.select("doc_id", F.col(host).alias("host"), measures(
        F.col("text")).alias("m")).select("doc_id", "host", "m.*").select(
        "*", *[F.expr(rule).alias(name) for name, rule in RULES.items()]), "quality-measures")
    verdicts = host_verdicts(measured, "host", most).withColumnRenamed("host", "_host")
    return measured.join(verdicts, F.col("host").eqNullSafe(F.col("_host"))).withColumn(
        "base_failed", F.greatest(*BASE_RULES)).withColumn(
        "kept", ~F.col("base_failed") & F.col("host_kept")).drop("_host")
