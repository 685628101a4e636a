"""Reports for investigators that look across policies and customers.

* `double_claimed_losses`: losses that one customer claimed under several policies.
* `fraud_cost_by_year`: claims paid and confirmed fraud against the premium earned.
* `open_claim_aging_by_type`: which kinds of claims wait longest.
* `ring_members`, `ring_totals`: customers tied together by shared contact details.

Claims are reduced to one row a loss, or a policy and year, before they meet other
tables, so a policy with very many claims is no burden to one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard import schema as S
from claimguard.functions.text import folded
from claimguard.operators.components import connected_components
from claimguard.sources.tables import Tables, distinct_claims

_LOSS = ("customer_id", "incident_date", "claim_type")


def open_claim_aging_by_type(t: Tables, as_of: dt.date | str) -> DataFrame:
    """Open claims and their amount per claim type and age band since the claim date.

    Claims dated after `as_of` are in the youngest band. Types and bands without
    open claims have no row.
    """
    age = F.datediff(F.lit(as_of).cast("date"), F.col("claim_date"))
    band = F.when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 365, "91-365").otherwise(
        "over 365")
    claims = distinct_claims(t.claims, "claim_type", "claim_amount", "status")
    return claims.where(F.col("status").isin(list(S.OPEN_STATUSES))).groupBy(
        "claim_type", band.alias("age_band")).agg(
        F.count(F.lit(1)).alias("open_claims"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("claimed_eur"))


def double_claimed_losses(t: Tables) -> DataFrame:
    """The claims of every loss that a customer claimed under two policies or more.

    A loss is all claims with one customer, incident date and claim type. Each of its
    claims carries the number of policies and the amounts claimed and approved in all.
    """
    claims = distinct_claims(t.claims, "policy_id", "incident_date", "claim_type", "claim_amount",
                             "approved_amount").join(
        t.policies.select("policy_id", "customer_id"), "policy_id")
    losses = claims.groupBy(*_LOSS, "policy_id").agg(
        F.sum("claim_amount").alias("claimed"), F.sum("approved_amount").alias("approved")).groupBy(
        *[F.col(c).alias(f"_{c}") for c in _LOSS]).agg(
        F.count(F.lit(1)).alias("policies"),
        F.sum("claimed").cast("decimal(22,2)").alias("loss_claimed_eur"),
        F.coalesce(F.sum("approved"), F.lit(0)).cast("decimal(22,2)").alias("loss_approved_eur")
    ).where("policies > 1")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in _LOSS]
    return claims.join(losses, same[0] & same[1] & same[2]).select(
        "claim_id", "claim_date", "customer_id", "policy_id", "incident_date", "claim_type",
        "claim_amount", "approved_amount", "policies", "loss_claimed_eur", "loss_approved_eur")


def fraud_cost_by_year(t: Tables) -> DataFrame:
    """Per policy type and year with claims: premium earned, claims paid and the cost of fraud.

    A policy earns its yearly premium in proportion to the days of its term that fall in
    the year. A claim is fraud if any flag on its id was confirmed.
    """
    confirmed = t.fraud_flags.where(F.col("review_outcome") == "Confirmed Fraud").select(
        "claim_id", F.lit(True).alias("fraud")).distinct()
    claims = distinct_claims(t.claims, "policy_id", "claim_amount", "approved_amount").withColumn(
        "year", F.year("claim_date"))
    years = claims.agg(F.collect_set("year")).scalar()  # calendar years, a handful
    paid = claims.join(confirmed, "claim_id", "left").groupBy("policy_id", "year").agg(
        F.sum("approved_amount").alias("paid"),
        F.sum(F.when(F.col("fraud"), F.col("claim_amount"))).alias("fraud_claimed"),
        F.sum(F.when(F.col("fraud"), F.col("approved_amount"))).alias("fraud_paid")).join(
        t.policies.select("policy_id", "policy_type"), "policy_id").drop("policy_id")

    every = t.policies.select("policy_type").distinct().select(
        "policy_type", F.explode(years).alias("year"))
    first, last = F.make_date("year", F.lit(1), F.lit(1)), F.make_date("year", F.lit(12), F.lit(31))
    days = F.datediff(F.least("end_date", last), F.greatest("start_date", first)) + 1
    earned = t.policies.where("start_date <= end_date").select(
        "policy_type", "premium_amount", "start_date", "end_date",
        F.explode(F.sequence(F.year("start_date"), F.year("end_date"))).alias("year")).where(
        F.array_contains(years, F.col("year"))).select(
        "policy_type", "year", (F.col("premium_amount") * days).alias("premium_days"))

    sums = every.unionByName(paid, allowMissingColumns=True).unionByName(
        earned, allowMissingColumns=True).groupBy("year", "policy_type").agg(*[
            F.coalesce(F.sum(c), F.lit(0)).alias(c)
            for c in ("premium_days", "paid", "fraud_claimed", "fraud_paid")])
    premium = F.col("premium_days").cast("double") / (F.datediff(last, first) + 1)

    def share(amount: str) -> F.Column:
        return F.try_divide(100 * F.col(amount).cast("double"), premium)

    return sums.select(
        "year", "policy_type", premium.alias("earned_premium_eur"),
        F.col("paid").cast("decimal(22,2)").alias("paid_eur"),
        F.col("fraud_claimed").cast("decimal(22,2)").alias("fraud_claimed_eur"),
        F.col("fraud_paid").cast("decimal(22,2)").alias("fraud_paid_eur"),
        share("paid").alias("loss_ratio_pct"), share("fraud_paid").alias("fraud_cost_pct"))


def ring_members(customers: DataFrame) -> DataFrame:
    """(customer_id, ring_id) for customers who share an email or phone, also through others.

    Emails are equal without regard to case, accents and outer white space, phones by
    their digits with +49 read as 0. ring_id is the ring's smallest customer_id. Every
    customer is linked to the smallest one with the same detail, not to all of them.
    """
    emails = customers.withColumn("email", F.regexp_replace("email", r"(?U)^\s+|\s+$", ""))
    phone = F.regexp_replace(F.regexp_replace("phone", r"^\s*\+49", "0"), "[^0-9]", "")
    details = emails.select("customer_id", F.explode(F.array(
        F.struct(F.lit("email").alias("kind"), folded("email").alias("value")),
        F.struct(F.lit("phone").alias("kind"), phone.alias("value")))).alias("d")).select(
        "customer_id", "d.*").where("value <> ''")
    first = details.groupBy("kind", "value").agg(F.min("customer_id").alias("a"))
    links = details.join(first, ["kind", "value"]).select("a", F.col("customer_id").alias("b"))
    return connected_components(links).select(F.col("node").alias("customer_id"),
                                              F.col("root").alias("ring_id"))


def ring_totals(t: Tables, members: DataFrame) -> DataFrame:
    """Customers, policies, claims and confirmed fraud of each ring."""
    confirmed = t.fraud_flags.where(F.col("review_outcome") == "Confirmed Fraud").select(
        "claim_id", F.lit(1).alias("fraud")).distinct()
    claims = distinct_claims(t.claims, "policy_id", "claim_amount").join(
        confirmed, "claim_id", "left").groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("claimed"),
        F.count("fraud").alias("fraud"))
    owned = t.policies.select("policy_id", "customer_id").join(claims, "policy_id", "left").groupBy(
        "customer_id").agg(F.count(F.lit(1)).alias("policies"), F.sum("claims").alias("claims"),
                           F.sum("claimed").alias("claimed"), F.sum("fraud").alias("fraud"))

    def total(column: str) -> F.Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return members.join(owned, "customer_id", "left").groupBy("ring_id").agg(
        F.count(F.lit(1)).alias("customers"), total("policies").alias("policies"),
        total("claims").alias("claims"), total("claimed").cast("decimal(22,2)").alias("claimed_eur"),
        total("fraud").alias("confirmed_fraud_claims"))


# Reference SQL (DuckDB).

FRAUD_RINGS_SQL = r"""
WITH RECURSIVE k AS (
  SELECT customer_id, 'e' || strip_accents(lower(trim(email))) AS v FROM customers
  WHERE trim(email) <> ''
  UNION
  SELECT customer_id, 'p' || regexp_replace(regexp_replace(phone, '^\s*\+49', '0'), '[^0-9]', '', 'g')
  FROM customers WHERE regexp_matches(phone, '[0-9]')),
e AS (SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM k a JOIN k b ON a.v = b.v
      WHERE a.customer_id <> b.customer_id),
r AS (SELECT a, b FROM e UNION SELECT r.a, e.b FROM r JOIN e ON e.a = r.b),
m AS (SELECT a AS customer_id, min(b) AS ring_id FROM r GROUP BY a),
c AS (SELECT p.customer_id, count(*) AS n, sum(c.claim_amount) AS amount,
             count(*) FILTER (WHERE c.claim_id IN (SELECT claim_id FROM fraud_flags
                              WHERE review_outcome = 'Confirmed Fraud')) AS fraud
      FROM (SELECT DISTINCT * FROM claims) c JOIN policies p ON p.policy_id = c.policy_id GROUP BY ALL),
p AS (SELECT customer_id, count(*) AS n FROM policies GROUP BY ALL)
SELECT m.ring_id, count(*) AS customers, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS policies,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS claims,
       CAST(coalesce(sum(c.amount), 0) AS DECIMAL(22,2)) AS claimed_eur,
       CAST(coalesce(sum(c.fraud), 0) AS BIGINT) AS confirmed_fraud_claims
FROM m LEFT JOIN p ON p.customer_id = m.customer_id LEFT JOIN c ON c.customer_id = m.customer_id
GROUP BY m.ring_id
"""

OPEN_CLAIM_AGING_BY_TYPE_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
o AS (SELECT *, DATE '2025-01-01' - claim_date AS age FROM c
      WHERE status IN ('Pending', 'Under Review'))
SELECT claim_type, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90'
                        WHEN age <= 365 THEN '91-365' ELSE 'over 365' END AS age_band,
       count(*) AS open_claims, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS claimed_eur
FROM o GROUP BY ALL
"""

DOUBLE_CLAIMED_LOSSES_SQL = """
WITH c AS (SELECT c.*, p.customer_id FROM (SELECT DISTINCT * FROM claims) c
           JOIN policies p ON p.policy_id = c.policy_id),
l AS (SELECT customer_id, incident_date, claim_type, count(DISTINCT policy_id) AS policies,
             CAST(sum(claim_amount) AS DECIMAL(22,2)) AS loss_claimed_eur,
             CAST(coalesce(sum(approved_amount), 0) AS DECIMAL(22,2)) AS loss_approved_eur
      FROM c GROUP BY ALL)
SELECT c.claim_id, c.claim_date, c.customer_id, c.policy_id, c.incident_date, c.claim_type,
       c.claim_amount, c.approved_amount, l.policies, l.loss_claimed_eur, l.loss_approved_eur
FROM c JOIN l ON c.customer_id IS NOT DISTINCT FROM l.customer_id
  AND c.incident_date IS NOT DISTINCT FROM l.incident_date
  AND c.claim_type IS NOT DISTINCT FROM l.claim_type
WHERE l.policies > 1
"""

FRAUD_COST_BY_YEAR_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
y AS (SELECT DISTINCT year(claim_date) AS year, make_date(year(claim_date), 1, 1) AS first,
             make_date(year(claim_date), 12, 31) AS last FROM c),
e AS (SELECT y.year, p.policy_type,
             sum(CASE WHEN p.start_date <= p.end_date AND p.start_date <= y.last
                       AND p.end_date >= y.first
                      THEN CAST(p.premium_amount AS DOUBLE)
                           * (least(p.end_date, y.last) - greatest(p.start_date, y.first) + 1)
                           / (y.last - y.first + 1) ELSE 0 END) AS earned
      FROM policies p CROSS JOIN y GROUP BY ALL),
f AS (SELECT year(c.claim_date) AS year, p.policy_type, sum(c.approved_amount) AS paid,
             sum(c.claim_amount) FILTER (WHERE k.claim_id IS NOT NULL) AS fraud_claimed,
             sum(c.approved_amount) FILTER (WHERE k.claim_id IS NOT NULL) AS fraud_paid
      FROM c JOIN policies p ON p.policy_id = c.policy_id
      LEFT JOIN (SELECT DISTINCT claim_id FROM fraud_flags
                 WHERE review_outcome = 'Confirmed Fraud') k ON k.claim_id = c.claim_id
      GROUP BY ALL)
SELECT CAST(e.year AS INTEGER) AS year, e.policy_type, e.earned AS earned_premium_eur,
       CAST(coalesce(f.paid, 0) AS DECIMAL(22,2)) AS paid_eur,
       CAST(coalesce(f.fraud_claimed, 0) AS DECIMAL(22,2)) AS fraud_claimed_eur,
       CAST(coalesce(f.fraud_paid, 0) AS DECIMAL(22,2)) AS fraud_paid_eur,
       100 * CAST(coalesce(f.paid, 0) AS DOUBLE) / nullif(e.earned, 0) AS loss_ratio_pct,
       100 * CAST(coalesce(f.fraud_paid, 0) AS DOUBLE) / nullif(e.earned, 0) AS fraud_cost_pct
FROM e LEFT JOIN f ON f.year = e.year AND f.policy_type IS NOT DISTINCT FROM e.policy_type
"""
