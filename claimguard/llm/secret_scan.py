"""Secrets in texts: patterns propose candidates, a random forest drops false ones.

The forest sees what a reviewer would: how long a candidate is, how often its letters,
capitals, digits and signs take turns, how much of it is made of common words, whether
it is part of a path or starts as the keys of a known service do, and which words stand
before it. It learns from findings that were labelled.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.arrays import let, running_total, texts_before

#: Runs of 16 characters or more that keys and passwords are made of. An equals sign only
#: pads the end of one: elsewhere it parts a name from its value.
_RUN = "[A-Za-z0-9+/_.~-]{16,}+"
CANDIDATE = rf"(?<![A-Za-z0-9+/_.~-]){_RUN}(?:={{1,2}}+(?![A-Za-z0-9+/_=.~-]))?+"

_SECRET_NAMES = "key|token|secret|passw|pwd|credential|auth|bearer"
_SIGNS = r"'\"<>&,;:.)\]}"
#: A name of a secret and, as group 1, the value of 6 characters or more that it is given: all
#: between quotes, or else up to a space, a tag, the next NAME= or what closes a sentence.
NAMED = (rf"(?i)(?<!\w)(?=\w*?(?:{_SECRET_NAMES}))\w++['\"]?+\s*+[:=]{{1,2}}+>?+\s*+['\"]?+("
         r"(?<=\")[^\"\n]{6,}+(?=\")|(?<=')[^'\n]{6,}+(?=')|"
         rf"(?=\S{{6}})(?:[^\s{_SIGNS}]++|(?!['\"]/?>|</?[a-z]|[&,;]++['\"]?\w++['\"]?[:=])"
         rf"[{_SIGNS}]++(?=\S))++)")
#: The password, group 1, in an address such as postgres://user:password@host.
IN_ADDRESS = r"://[^\s:/@'\"]*+:([^\s/@'\"]{6,}+)(?=@)"
NEARBY = 40

_FEATURES = ("length", "transitions", "digits", "in_words", "in_path", "known_form", "names_secret",
             "names_other")
_KNOWN_FORMS = r"A[KS]IA[A-Z0-9]{16}$|gh[oprsu]_|github_pat_|glpat-|sk[_-]|xox[abeprs]-|AIza|eyJ"
_OTHER_NAMES = "sha|md5|commit|checksum|digest|hash|integrity|uuid|example|version|etag"
#: Keys that tell records apart and hide nothing.
_RECORD_KEYS = r"(?:partition|primary|foreign|sort|row|cache|group|order|idempotency|public)[_-]?key"
_UNTIL_VALUE = r"['\"]?\s*(?:[:=]{1,2}>?)?\s*['\"]?$"


def _located(pattern: str, group: int) -> Column:
    """(start, end, value, before) of what `group` takes of each match; it ends with the match."""
    def rows(found, gaps):
        lengths = F.transform(found, lambda m, i: F.length(gaps[i]) + F.length(m))
        values = F.regexp_extract_all("text", F.lit(pattern), F.lit(group))
        return let(running_total(lengths), lambda ends: let(texts_before(
            found, gaps, NEARBY), lambda before: let(values, lambda v: F.transform(
                found, lambda m, i: F.struct(
                    (ends[i] - F.length(v[i])).alias("start"), ends[i].alias("end"), v[i].alias("value"),
                    F.right(F.concat(before[i], F.left(m, F.length(m) - F.length(v[i]))),
                            F.lit(NEARBY)).alias("before"))))))

    none = F.array().cast("array<struct<start: bigint, end: bigint, value: string, before: string>>")
    return let(F.regexp_extract_all("text", F.lit(pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split("text", pattern, -1), lambda gaps: rows(found, gaps))
    ).otherwise(none))


def candidates(docs: DataFrame) -> DataFrame:
    """(doc_id, start, end, value, before): one row for each candidate in the whole text.

    start and end are code points; `before` has up to NEARBY characters ahead of it. A long
    run inside a named value is a candidate of its own; one that is all of it counts once.
    """
    named = F.filter(F.concat(_located(NAMED, 1), _located(IN_ADDRESS, 1)), lambda c: (
        F.length(c["value"]) >= 6) & ~c["value"].rlike(rf"^{_RUN}={{0,2}}$"))
    return docs.select("doc_id", F.explode(F.concat(_located(CANDIDATE, 0), named)).alias("c")).select(
        "doc_id", "c.*")


def common_words(docs: DataFrame, n: int = 2000) -> list[str]:
    """The `n` words of four letters or more that most often occur in all texts."""
    words = docs.select(F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
    counts = words.where(F.length("word") >= 4).groupBy("word").count()
    return [r["word"] for r in counts.orderBy(F.desc("count"), "word").limit(n).collect()]


def _class(c: Column) -> Column:
    return F.when(c.between("a", "z"), 1).when(c.between("A", "Z"), 2).when(
        c.between("0", "9"), 3).otherwise(4)


def features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the forest's features to rows (value, before)."""
    value, before = F.col("value"), F.lower("before")
    kinds = F.transform(F.split(value, "(?!^|$)"), _class)
    turns = let(kinds, lambda k: F.size(F.filter(
        k, lambda x, i: (i > 0) & (F.get(k, i - 1) != x))))
    parts = F.split(F.lower(value), "[^a-z]+")
    dictionary = F.array(*[F.lit(w) for w in words]) if words else F.array().cast("array<string>")
    in_words = F.aggregate(F.filter(parts, lambda p: F.array_contains(dictionary, p)), F.lit(0),
                           lambda n, p: n + F.length(p))
    record_key = before.rlike(rf"{_RECORD_KEYS}{_UNTIL_VALUE}")
    return found.withColumns({
        "length": F.length(value).cast("double"),
        "transitions": turns / F.length(value),
        "digits": F.length(F.regexp_replace(value, "[^0-9]+", "")) / F.length(value),
        "in_words": in_words / F.length(value),
        "in_path": (value.contains("/") & value.rlike(r"[A-Za-z]{3,}/|\.[a-z]{2,4}$")
                    | before.rlike(r"[/\\]$")).cast("double"),
        "known_form": value.rlike(rf"^(?:{_KNOWN_FORMS})").cast("double"),
        "names_secret": ((before.rlike(rf"(?:{_SECRET_NAMES})\w*{_UNTIL_VALUE}") & ~record_key)
                         | before.rlike(r"://[^\s:/@]*:$")).cast("double"),
        "names_other": (before.rlike(rf"\b(?:{_OTHER_NAMES})") | record_key).cast("double")})


def train(findings: DataFrame, words: list[str], trees: int = 20, depth: int = 6) -> PipelineModel:
    """A forest from labelled findings (value, before, label), label 1 for secrets, else 0."""
    rows = features(findings.where("value IS NOT NULL AND label IN (0, 1)").withColumn(
        "before", F.coalesce("before", F.lit(""))), words)
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(_FEATURES), outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7)]).fit(
        rows.withColumn("label", F.col("label").cast("double")))


def scan(docs: DataFrame, model: PipelineModel, words: list[str]) -> DataFrame:
    """(doc_id, start, end, value, score, is_secret) for every candidate in `docs`.

    Null and empty texts have none; a document without candidates has no row.
    """
    scored = model.transform(features(candidates(docs), words))
    score = vector_to_array("probability")[1]
    return scored.select("doc_id", "start", "end", "value", score.alias("score"),
                         (score >= 0.5).alias("is_secret"))
