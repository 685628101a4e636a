"""New handlers for open claims that no active adjuster works on.

A claim goes to an adjuster who is specialized in its policy's type, or to a generalist. How many
new claims each adjuster gets follows from counts alone: the claims waiting per policy type and
the open claims each adjuster has. The claims are then numbered and dealt out by number, so that
no claim passes through the driver. The roster of adjusters, one row a person, does.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.operators.fraud import is_open
from claimguard.operators.ranking import row_number_by
from claimguard.sources.tables import distinct_claims

GENERALIST = "General"

#: The numbered claims meet their handlers in about this many equal pieces.
_PIECES = 1024


def _room(loads: Sequence[int], level: int) -> int:
    """How many claims bring all adjusters with these loads up to `level`."""
    return sum(max(0, level - load) for load in loads)


def _first(holds, high: int) -> int:
    """The smallest number from 0 to `high` for which `holds`, which stays true from there on."""
    low = 0
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if holds(middle) else (middle + 1, high)
    return low


def even_shares(loads: Mapping[int, int], claims: int) -> dict[int, int]:
    """How many of `claims` new claims each adjuster gets, the least loaded first."""
    values = list(loads.values())
    level = _first(lambda n: _room(values, n + 1) > claims, max(values) + claims)
    left = claims - _room(values, level)
    shares = {}
    for adjuster, load in sorted(loads.items()):
        one_more = load <= level and left > 0
        left -= one_more
        shares[adjuster] = max(0, level - load) + one_more
    return shares


def passed_on(waiting: Mapping[str, int], specialists: Mapping[str, Sequence[int]],
              generalists: Sequence[int], others: int) -> dict[str, int]:
    """How many waiting claims of each type go to generalists, so that loads are as even as possible.

    `others` are claims that only generalists may take. The level is the lowest that the
    generalists need not exceed if specialists fill up to it. One below it, they would have to;
    so specialists keep claims at the level itself only as far as generalists are full up to it.
    """
    if not generalists or not sum(waiting.values()):
        return dict.fromkeys(waiting, 0)

    def excess(level: int) -> dict[str, int]:
        return {t: max(0, n - _room(specialists[t], level)) for t, n in waiting.items()}

    loads = [*generalists, *[load for t in waiting for load in specialists[t]]]
    level = _first(lambda n: others + sum(excess(n).values()) <= _room(generalists, n),
                   max(loads) + others + sum(waiting.values()))
    passed, at_most = excess(level), excess(level - 1)
    missing = _room(generalists, level - 1) - others - sum(passed.values())
    for t in passed:
        more = max(0, min(missing, at_most[t] - passed[t]))
        passed[t] += more
        missing -= more
    return passed


def _turns(waiting: Mapping[str | None, int], roster: Mapping[str, Mapping[int, int]]
           ) -> list[tuple[int, int, int | None]]:
    """(first number, number after the last, adjuster) for the claims numbered by type, null first."""
    generalists = roster.get(GENERALIST, {})
    typed = {t: n for t, n in waiting.items() if t is not None}
    others = waiting.get(None, 0)
    passed = passed_on(typed, {t: list(roster[t].values()) for t in typed},
                       list(generalists.values()), others)
    general = even_shares(generalists, others + sum(passed.values())) if generalists else {}
    spare = [[adjuster, n] for adjuster, n in general.items() if n]
    turns, at = [], 0

    def deal(adjuster: int | None, n: int) -> None:
        nonlocal at
        if n:
            turns.append((at, at + n, adjuster))
            at += n

    for t in sorted(waiting, key=lambda t: (t is not None, t)):
        to_generalists = others if t is None else passed[t]
        if t is not None:
            for adjuster, n in even_shares(roster[t], typed[t] - to_generalists).items():
                deal(adjuster, n)
        while to_generalists and spare:
            n = min(to_generalists, spare[0][1])
            deal(spare[0][0], n)
            to_generalists -= n
            spare[0][1] -= n
            if not spare[0][1]:
                spare.pop(0)
        deal(None, to_generalists)
    return turns


def assign_claims(claims: DataFrame, policies: DataFrame, adjusters: DataFrame) -> DataFrame:
    """(claim_id, claim_date, policy_type, adjuster_id) for open claims without an active adjuster.

    No other allowed assignment gives a smaller sum of squared loads, an adjuster's load being
    the open claims kept and new. A claim that nobody may take has a null adjuster_id.
    """
    spark = claims.sparkSession
    active = adjusters.where("is_active").select("adjuster_id", "specialization")
    opened = distinct_claims(claims, "policy_id", "adjuster_id", "status").where(is_open())
    kept = {r["adjuster_id"]: r["count"] for r in opened.join(
        F.broadcast(active), "adjuster_id", "left_semi").groupBy("adjuster_id").count().collect()}
    roster: dict[str, dict[int, int]] = {}
    for r in active.collect():
        roster.setdefault(r["specialization"], {})[r["adjuster_id"]] = kept.get(r["adjuster_id"], 0)
    types = [t for t in roster if t not in (None, GENERALIST)]
    waiting = opened.join(F.broadcast(active), "adjuster_id", "left_anti").join(
        policies.select("policy_id", "policy_type"), "policy_id", "left").select(
        "claim_id", "claim_date", "policy_type",
        F.when(F.col("policy_type").isin(types), F.col("policy_type")).alias("_type"))
    counts = {r["_type"]: r["count"] for r in waiting.groupBy("_type").count().collect()}
    piece = sum(counts.values()) // _PIECES + 1
    turns = spark.createDataFrame(
        [(p, *turn) for turn in _turns(counts, roster)
         for p in range(turn[0] // piece, (turn[1] - 1) // piece + 1)],
        "_piece bigint, _from bigint, _to bigint, adjuster_id bigint")
    numbered = row_number_by(
        waiting, [F.col("_type").asc_nulls_first(), F.col("claim_date"), F.col("claim_id")], "_n"
    ).withColumn("_n", F.col("_n") - 1).withColumn("_piece", F.floor(F.col("_n") / piece))
    return numbered.join(F.broadcast(turns), "_piece").where("_n >= _from AND _n < _to").select(
        "claim_id", "claim_date", "policy_type", "adjuster_id")


def with_handlers(claims: DataFrame, assigned: DataFrame) -> DataFrame:
    """All claims rows, those in `assigned` with their new adjuster."""
    new = assigned.select("claim_id", "claim_date", F.struct("adjuster_id").alias("_new"))
    return claims.join(new, ["claim_id", "claim_date"], "left").withColumn(
        "adjuster_id", F.when(F.col("_new").isNotNull(), F.col("_new.adjuster_id")).otherwise(
            F.col("adjuster_id"))).select(*claims.columns)
