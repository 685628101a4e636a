"""Personal data in texts: patterns propose, checksums confirm, nearby words decide.

Every kind has a pattern, a check that drops false matches, and a score. A word that
names the kind shortly before the match raises the score; what reaches 0.5 counts.
Patterns never start inside a run that they have already failed on, so they take time
in proportion to the text, however long its runs of letters or digits.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.llm.arrays import let, running_total, texts_before

#: Characters before a match in which context words count, and what one adds to the score.
NEARBY, BONUS = 40, 0.4


class Kind(NamedTuple):
    name: str
    pattern: str
    confirmed: Callable[[Column], Column]
    score: float = 0.6
    context: str = ""


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]+", "")


def _mod97(match: Column) -> Column:
    """Whether an account number passes the mod-97 check: first four characters last, A is 10."""
    compact = F.replace(match, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))

    def step(rest, c):
        return F.when(c >= "A", (rest * 100 + F.ascii(c) - 55) % 97).otherwise(
            (rest * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(F.split(moved, "(?!^|$)"), F.lit(0), step) == 1


_BYTE = "0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]|)"

# Characters of an account number by country.
_IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC",
    33: "RU",
}


def _iban() -> str:
    """Account numbers as long as their country's, also in groups of four characters."""
    forms = "|".join(
        f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{(length - 4) // 4}}}"
        + (f"\\x20?[A-Z0-9]{{{length % 4}}}" if length % 4 else "") for length, countries in _IBAN_LENGTHS.items())
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{forms})(?![A-Za-z0-9])"


KINDS = (
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
                  r"(?:\.[A-Za-z0-9-]++)++", lambda m: F.lit(True)),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
    # A whole run of digits with single separators, as long as a card number.
    Kind("card", r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){15,18}(?![\x20-]?[0-9])",
         lambda m: F.call_function("luhn_check", _digits(m))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda m: F.length(_digits(m)).between(8, 15)),
    Kind("iban", _iban(), _mod97),
    # Not a part of a longer number, but another local number may stand just before it.
    Kind("local_phone", r"(?<![0-9+(])(?:(?<![0-9][\x20.-])|(?<=[0-9]{3}[\x20.-][0-9]{4}\x20))"
                        r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9]|[.-][0-9])",
         lambda m: F.lit(True), 0.2, "phone|tel|call|mobile|fax"),
)
BASE_KINDS = tuple(k.name for k in KINDS[:4])


def _accepted(kind: Kind, match: Column, before: Column) -> Column:
    if not kind.context:
        return kind.confirmed(match)
    near = F.lower(F.right(before, F.lit(NEARBY))).rlike(rf"\b(?:{kind.context})")
    return kind.confirmed(match) & (kind.score + F.when(near, BONUS).otherwise(0.0) >= 0.5)


def _matches(text: Column, kind: Kind, use: Callable[[Column, Column, Column], Column],
             none: Column) -> Column:
    """`use(matches, gaps, accepted)`: the text before, between and after the matches, and
    whether each match counts."""
    def judged(found, gaps):
        before = texts_before(found, gaps, NEARBY) if kind.context else gaps
        return let(let(before, lambda b: F.transform(
            found, lambda m, i: _accepted(kind, m, b[i]))), lambda ok: use(found, gaps, ok))

    return let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda found: F.when(
        F.size(found) > 0, let(F.split(text, kind.pattern, -1), lambda gaps: judged(found, gaps))
    ).otherwise(none))


def spans(text: Column, kind: Kind) -> Column:
    """The accepted matches of one kind: an array of (kind, start, end), in code points."""
    none = F.array().cast("array<struct<kind: string, start: bigint, end: bigint>>")

    def located(found, gaps, accepted):
        lengths = F.transform(found, lambda m, i: F.length(gaps[i]) + F.length(m))
        every = let(running_total(lengths), lambda ends: F.transform(found, lambda m, i: F.struct(
            F.lit(kind.name).alias("kind"), (ends[i] - F.length(m)).alias("start"),
            ends[i].alias("end"), accepted[i].alias("ok"))))
        return F.transform(F.filter(every, lambda s: s["ok"]), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    return _matches(text, kind, located, none)


def find(docs: DataFrame) -> DataFrame:
    """Add `found`: all personal data in the whole text, by kind in the order of KINDS, then start.

    Null and empty texts have none. A column of that name is replaced.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.withColumn("found", F.concat(*[spans(text, kind) for kind in KINDS]))


def redact(docs: DataFrame) -> DataFrame:
    """Put [KIND] in place of all personal data in `text`, one kind after the other."""
    for kind in KINDS:
        def replaced(found, gaps, accepted, kind=kind):
            marks = F.transform(found, lambda m, i: F.when(
                accepted[i], F.lit(f"[{kind.name.upper()}]")).otherwise(m))
            return F.array_join(F.transform(gaps, lambda g, i: F.concat(
                g, F.coalesce(F.get(marks, i), F.lit("")))), "")

        docs = docs.withColumn("text", _matches(F.col("text"), kind, replaced, F.col("text")))
    return docs
