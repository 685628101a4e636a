"""What past quarters' losses will cost once all their claims are paid.

Losses are followed by calendar quarter: how much was paid for the losses of one quarter by
the end of that quarter, of the next, and so on. How earlier quarters' payments grew from one
step to the next tells how much is still to come for the later ones.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.sources.tables import Tables, distinct_claims


def _quarter(date: str | Column) -> Column:
    """Calendar quarters since year 0."""
    return F.year(date) * 4 + F.quarter(date) - 1


def payment_triangle(t: Tables, through: dt.date | str) -> DataFrame:
    """(policy_type, loss_quarter, quarters_after, paid_eur): all paid for the losses of a quarter
    by the end of the quarter that many later, for each quarter up to that of `through`.

    The approved amount counts as paid on the resolution date. Quarters without losses since a
    type's first one have rows too. Claims are added up per policy before they meet it.
    """
    last = _quarter(F.lit(through).cast("date"))
    claims = distinct_claims(t.claims, "policy_id", "incident_date", "approved_amount", "resolution_date")
    paid = claims.withColumns({"_loss": _quarter("incident_date"), "_paid": _quarter("resolution_date")}).where(
        F.col("_loss") <= last).groupBy(
        "policy_id", "_loss", F.when(F.col("_paid") <= last, F.greatest(
            F.col("_paid") - F.col("_loss"), F.lit(0))).alias("_after")).agg(
        F.sum("approved_amount").alias("_amount"))
    cells = paid.join(t.policies.select("policy_id", "policy_type"), "policy_id").groupBy(
        "policy_type", "_loss", "_after").agg(F.sum("_amount").alias("_amount"))
    grid = cells.groupBy("policy_type").agg(F.min("_loss").alias("_first")).select(
        "policy_type", F.explode(F.sequence("_first", last)).alias("_loss")).select(
        "*", F.explode(F.sequence(F.lit(0), last - F.col("_loss"))).alias("_after"))
    so_far = Window.partitionBy("policy_type", "_loss").orderBy("_after")
    return grid.join(cells, ["policy_type", "_loss", "_after"], "left").select(
        "policy_type",
        F.make_date(F.floor(F.col("_loss") / 4).cast("int"), F.col("_loss") % 4 * 3 + 1, F.lit(1))
        .alias("loss_quarter"),
        F.col("_after").alias("quarters_after"),
        F.coalesce(F.sum("_amount").over(so_far), F.lit(0)).cast("decimal(22,2)").alias("paid_eur"))


def ultimate_losses(triangle: DataFrame) -> DataFrame:
    """What was paid for each loss quarter so far, and what it will have cost in the end.

    A step's growth is the payments after it over those before it, added up over all quarters
    that have both; 1 where nothing was paid before.
    """
    steps = triangle.withColumn("_next", F.lead("paid_eur").over(
        Window.partitionBy("policy_type", "loss_quarter").orderBy("quarters_after")))
    before, after = F.sum("paid_eur").cast("double"), F.sum("_next").cast("double")
    growth = steps.where("_next IS NOT NULL").groupBy("policy_type", "quarters_after").agg(
        F.when(before == 0, 1.0).otherwise(F.try_divide(after, before)).alias("_growth"))
    to_come = growth.select("policy_type", "quarters_after", F.product("_growth").over(
        Window.partitionBy("policy_type").orderBy(F.desc("quarters_after"))).alias("_to_come"))
    latest = triangle.groupBy("policy_type", "loss_quarter").agg(
        F.max_by("paid_eur", "quarters_after").alias("paid_eur"),
        F.max("quarters_after").alias("quarters_after"))
    return latest.join(to_come, ["policy_type", "quarters_after"], "left").select(
        "policy_type", "loss_quarter", "paid_eur",
        (F.col("paid_eur").cast("double") * F.coalesce("_to_come", F.lit(1.0))).alias("ultimate_eur"))


ULTIMATE_LOSSES_SQL = """
WITH c AS (
  SELECT p.policy_type AS t, year(incident_date) * 4 + quarter(incident_date) - 1 AS i,
         year(resolution_date) * 4 + quarter(resolution_date) - 1 AS r, approved_amount AS a
  FROM (SELECT DISTINCT * FROM claims) JOIN policies p USING (policy_id)
  WHERE incident_date < DATE '2025-01-01'),
q AS (SELECT t, unnest(range(min(i), 2024 * 4 + 4)) AS i FROM c GROUP BY t),
g AS (SELECT t, i, unnest(range(0, 2024 * 4 + 4 - i)) AS d FROM q),
k AS (SELECT g.t, g.i, g.d, coalesce(sum(c.a) FILTER (WHERE c.r <= g.i + g.d), 0) AS paid
      FROM g LEFT JOIN c ON c.t = g.t AND c.i = g.i GROUP BY ALL),
f AS (SELECT a.t, a.d, CASE WHEN sum(a.paid) = 0 THEN 1
                            ELSE CAST(sum(b.paid) AS DOUBLE) / CAST(sum(a.paid) AS DOUBLE) END AS g
      FROM k a JOIN k b ON b.t = a.t AND b.i = a.i AND b.d = a.d + 1 GROUP BY ALL)
SELECT k.t AS policy_type, make_date(k.i // 4, k.i % 4 * 3 + 1, 1) AS loss_quarter,
       CAST(k.paid AS DECIMAL(22,2)) AS paid_eur,
       CAST(k.paid AS DOUBLE) * coalesce((SELECT product(f.g) FROM f WHERE f.t = k.t AND f.d >= k.d), 1)
         AS ultimate_eur
FROM k WHERE k.i + k.d = 2024 * 4 + 3
"""
