"""How far the fraud rules can be trusted: a replay of past weekly runs.

Of all that a rule reads, only the number of claims a run knows of a policy changes from run to
run, and it only grows. So each claim has a first run that scores it, and at most one that flags
it, which follow from dates alone. Claims are counted by those runs and the reviewers' verdict,
and only the counts are spread over the runs in between.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.operators.fraud import REPEAT_CLAIMS, score
from claimguard.sources.tables import Tables, distinct_claims

_CONFIRMED, _CLEARED = "Confirmed Fraud", "False Positive"


def _repeat_since(claims: DataFrame) -> DataFrame:
    """(policy_id, repeat_date): when a policy got its claim number REPEAT_CLAIMS.

    Claims are counted by day first, so a policy has no more rows here than there are days.
    """
    days = claims.groupBy("policy_id", "claim_date").agg(F.count(F.lit(1)).alias("_n"))
    so_far = F.sum("_n").over(Window.partitionBy("policy_id").orderBy("claim_date"))
    return days.withColumn("_so_far", so_far).where(F.col("_so_far") >= REPEAT_CLAIMS).groupBy(
        "policy_id").agg(F.min("claim_date").alias("repeat_date"))


def fraud_run_backtest(t: Tables, first_run: dt.datetime, runs: int) -> DataFrame:
    """Per weekly run: claims scored and flagged, and how reviewers judged them.

    A run knows the claims dated before its day, and takes those for open that were not resolved
    before it. A flagged claim isn't scored again. `missed` counts confirmed fraud that a run
    scored but did not flag.
    """
    start = F.lit(first_run.date())

    def run_after(date: str) -> Column:
        """The first run that knows what is dated `date`."""
        return F.greatest(F.floor(F.datediff(date, start) / 7) + 1, F.lit(0))

    claims = distinct_claims(t.claims, "policy_id", "claim_amount", "resolution_date")
    policies = t.policies.select("policy_id", "coverage_amount", "start_date").join(
        _repeat_since(claims), "policy_id", "left")
    verdicts = t.fraud_flags.where(F.col("review_outcome").isin(_CONFIRMED, _CLEARED)).groupBy(
        "claim_id").agg(F.min("review_outcome").alias("verdict"))  # a confirmation comes first
    rows = claims.join(policies, "policy_id").join(verdicts, "claim_id", "left")
    alone = score(rows.withColumn("claim_count", F.lit(0))).withColumnRenamed("flagged", "_alone")
    both = score(alone.withColumn("claim_count", F.lit(REPEAT_CLAIMS)))
    spans = both.select(
        "claim_amount", "verdict", run_after("claim_date").alias("_from"),
        F.least(F.coalesce(F.floor(F.datediff("resolution_date", start) / 7), F.lit(runs - 1)),
                F.lit(runs - 1)).alias("_open_to"),
        F.when(F.col("_alone"), run_after("claim_date")).when(
            F.col("flagged") & F.col("repeat_date").isNotNull(),
            F.greatest(run_after("claim_date"), run_after("repeat_date"))).alias("_flag")
    ).where("_from <= _open_to").withColumn("_hit", F.coalesce(F.expr("_flag <= _open_to"), F.lit(False)))
    counted = spans.groupBy(
        "_from", F.when(F.col("_hit"), F.col("_flag")).otherwise(F.col("_open_to")).alias("_to"),
        "_hit", "verdict").agg(F.count(F.lit(1)).alias("_n"), F.sum("claim_amount").alias("_eur"))
    scored = counted.withColumn("_run", F.explode(F.sequence("_from", "_to"))).withColumn(
        "_hit", F.col("_hit") & (F.col("_run") == F.col("_to")))
    hit, confirmed = F.col("_hit"), F.col("verdict").eqNullSafe(_CONFIRMED)

    def total(condition: Column, value: str = "_n") -> Column:
        return F.sum(F.when(condition, F.col(value)))

    per_run = scored.groupBy("_run").agg(
        F.sum("_n").alias("scored"), total(hit).alias("flagged"), total(hit, "_eur").alias("claimed_eur"),
        total(hit & confirmed).alias("confirmed"),
        total(hit & F.col("verdict").eqNullSafe(_CLEARED)).alias("false_positives"),
        total(~hit & confirmed).alias("missed"))
    every = t.spark.range(runs).withColumnRenamed("id", "_run")
    return every.join(per_run, "_run", "left").select(
        (F.lit(first_run).cast("timestamp_ntz") + F.make_dt_interval(F.col("_run") * 7)).alias("run_at"),
        *[F.coalesce(c, F.lit(0)).cast("decimal(22,2)" if c == "claimed_eur" else "bigint").alias(c)
          for c in ("scored", "flagged", "claimed_eur", "confirmed", "false_positives", "missed")])


FRAUD_RUN_BACKTEST_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
r AS (SELECT TIMESTAMP '2024-01-07 02:00:00' + to_days(CAST(7 * i AS INTEGER)) AS run_at FROM range(52) x(i)),
o AS (SELECT claim_id, bool_or(review_outcome = 'Confirmed Fraud') AS bad,
             bool_or(review_outcome = 'False Positive') AS good FROM fraud_flags GROUP BY 1),
n AS (SELECT r.run_at, c.policy_id, count(*) AS n FROM r JOIN c ON c.claim_date < CAST(r.run_at AS DATE)
      GROUP BY ALL),
s AS (SELECT r.run_at, c.claim_id, c.claim_date, c.claim_amount,
             CASE WHEN c.claim_amount > 0.70 * p.coverage_amount THEN 40 ELSE 0 END
             + CASE WHEN n.n >= 3 THEN 35 ELSE 0 END
             + CASE WHEN date_diff('day', p.start_date, c.claim_date) < 30 THEN 25 ELSE 0 END > 50 AS hit
      FROM r JOIN c ON c.claim_date < CAST(r.run_at AS DATE)
                   AND (c.resolution_date IS NULL OR c.resolution_date >= CAST(r.run_at AS DATE))
      JOIN policies p ON p.policy_id = c.policy_id
      JOIN n ON n.run_at = r.run_at AND n.policy_id = c.policy_id),
f AS (SELECT *, min(run_at) FILTER (WHERE hit) OVER (PARTITION BY claim_id, claim_date) AS first_hit FROM s),
j AS (SELECT f.*, coalesce(o.bad, false) AS bad, coalesce(o.good, false) AS good
      FROM f LEFT JOIN o ON o.claim_id = f.claim_id WHERE first_hit IS NULL OR run_at <= first_hit)
SELECT r.run_at, count(j.claim_id) AS scored, count(*) FILTER (WHERE hit) AS flagged,
       CAST(coalesce(sum(claim_amount) FILTER (WHERE hit), 0) AS DECIMAL(22,2)) AS claimed_eur,
       count(*) FILTER (WHERE hit AND bad) AS confirmed,
       count(*) FILTER (WHERE hit AND good AND NOT bad) AS false_positives,
       count(*) FILTER (WHERE NOT hit AND bad) AS missed
FROM r LEFT JOIN j ON j.run_at = r.run_at GROUP BY r.run_at
"""
