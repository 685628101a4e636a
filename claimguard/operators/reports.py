"""Reporting views and the parameterised claims summary.

The executive dashboard, the investigation queue and the customer profile are
the datasets the dashboard imports. As defined, the executive and profile
views add a value once per joined row (a policy's premium once per claim, a
claim's amount once per flag); `corrected=True` counts each item once.

Fan-out is computed, not materialised: claims are reduced to one row per
policy (or per claim, for flags) with a multiplicity before the dimension
join, so a hot policy never becomes a hot join key with many rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.functions.exprs import (
    cents, enum_position, exact_round_ratio, risk_tier, round_ratio_text,
    sql_round_ratio,
)
from claimguard.operators.analytics import flag_stats
from claimguard.schema import FRAUD_SUSPECTED, POLICY_TYPES
from claimguard.sources.tables import Tables, distinct_claims

def _suspected():
    return F.col("status") == FRAUD_SUSPECTED


def _dashboard_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "policy_type",
        F.col("active_policies").cast("bigint"),
        F.col("total_claims").cast("bigint"),
        F.col("_claimed").cast("decimal(22,2)").alias("total_claimed_eur"),
        F.col("_payout").cast("decimal(22,2)").alias("total_payout_eur"),
        exact_round_ratio(cents("_payout"), cents("_claimed"), 2, 12, factor=100)
        .alias("payout_ratio_pct"),
        F.col("fraud_cases").cast("bigint"),
        exact_round_ratio("fraud_cases", "total_claims", 2, 12, factor=100)
        .alias("fraud_rate_pct"),
        F.col("_premiums").cast("decimal(20,2)").alias("total_premiums_eur"),
    )


def executive_dashboard(t: Tables, corrected: bool = False, approx: bool = False,
                        lg_k: int = 16) -> DataFrame:
    """Headline figures by policy type over Active policies.

    Claims are first reduced per policy (rows, sums, suspected count); the
    Active policies are then joined to that one-row-per-policy table and summed
    by type. Distinct claim ids per type come from a separate (type, claim_id)
    reduction. `approx=True` estimates the distinct claim count with a
    HyperLogLog sketch instead, merging fixed-size sketches rather than
    shuffling every (type, claim_id) pair. With 2^lg_k buckets the relative
    standard error is about 1.04 / 2^(lg_k/2), 0.4% at the default, so a 2%
    error lies beyond four standard deviations; small counts stay exact in the
    sketch's sparse mode. Policy ids are unique, so the policy count is exact.
    """
    claims = distinct_claims(t.claims, "policy_id", "claim_amount", "approved_amount", "status")
    active = t.policies.where(F.col("status") == "Active").select(
        "policy_id", "policy_type", "premium_amount")
    per_policy = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("claim_amount").alias("_claimed"),
        F.sum("approved_amount").alias("_payout"),
        F.count_if(_suspected()).alias("_fraud"),
    )
    joined = active.join(per_policy, "policy_id", "left")
    if corrected:
        premium = F.col("premium_amount")
    else:
        premium = F.col("premium_amount") * F.greatest(F.coalesce("_rows", F.lit(0)), F.lit(1))
    by_type = joined.groupBy("policy_type").agg(
        F.count("policy_id").alias("active_policies"),
        F.sum("_claimed").alias("_claimed"),
        F.sum("_payout").alias("_payout"),
        F.coalesce(F.sum("_fraud"), F.lit(0)).alias("fraud_cases"),
        F.sum(premium).alias("_premiums"),
    )
    typed_claims = claims.select("policy_id", "claim_id").join(
        active.select("policy_id", "policy_type"), "policy_id")
    if approx:
        counts = typed_claims.groupBy("policy_type").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("claim_id", lg_k)).alias("total_claims"))
    else:
        counts = typed_claims.groupBy("policy_type").agg(
            F.countDistinct("claim_id").alias("total_claims"))
    out = by_type.join(counts, "policy_type", "left").withColumn(
        "total_claims", F.coalesce("total_claims", F.lit(0)))
    return _dashboard_columns(out)


def investigation_queue(t: Tables, as_of: dt.date | str | None = None) -> DataFrame:
    """Every Fraud Suspected claim with its customer, policy, flags and adjuster.

    One row per flag, or one row with null flag columns for an unflagged
    claim. `days_open` counts from the claim date to `as_of` (today if none).
    Adjusters are a fixed, small roster and are broadcast. Rows are listed by
    risk score, highest first; the claim and flag ids break ties so that the
    range partitioning behind the sort can split a large block of equal (or
    null) scores instead of handing it to one task.
    """
    as_of_col = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    claims = distinct_claims(t.claims, "policy_id", "adjuster_id", "claim_type",
                             "claim_amount", "status").where(_suspected())
    policies = t.policies.select("policy_id", "customer_id", "policy_type", "coverage_amount")
    customers = t.customers.select("customer_id", F.col("full_name").alias("customer_name"),
                                   "city")
    flags = t.fraud_flags.select("claim_id", "flag_id", "risk_score", "flag_reason",
                                 "review_outcome")
    adjusters = F.broadcast(t.adjusters.select(
        "adjuster_id", F.col("full_name").alias("assigned_adjuster")))
    rows = (claims.join(policies, "policy_id").join(customers, "customer_id")
            .join(flags, "claim_id", "left").join(adjusters, "adjuster_id", "left"))
    return rows.select(
        "claim_id", "claim_date", "flag_id", "customer_name", "city", "policy_type",
        "coverage_amount", "claim_type", "claim_amount", "risk_score", "flag_reason",
        "review_outcome", "assigned_adjuster",
        F.datediff(as_of_col, F.col("claim_date")).cast("int").alias("days_open"),
    ).orderBy(F.col("risk_score").desc_nulls_last(), "claim_id", "claim_date",
              F.col("flag_id").asc_nulls_last())


def customer_360(t: Tables, corrected: bool = False) -> DataFrame:
    """Every customer's policy and claim counts, lifetime sums, top score and tier.

    As defined, sums run over the customer -> policy -> claim -> flag join,
    so a claim's amounts count once per flag and a policy's premium once per
    joined claim row. Those multiplicities are carried as weights on
    pre-reduced rows instead of materialising the fan-out.
    """
    claims = distinct_claims(t.claims, "policy_id", "claim_amount", "approved_amount", "status")
    stats = flag_stats(t.fraud_flags).select("claim_id", "n_flags", "flag_score_max")
    weighted = claims.join(stats, "claim_id", "left").withColumn(
        "_w", F.lit(1) if corrected else
        F.greatest(F.coalesce("n_flags", F.lit(0)), F.lit(1)))
    per_policy = weighted.groupBy("policy_id").agg(
        F.sum("_w").alias("_rows"),
        F.sum(F.col("claim_amount") * F.col("_w")).alias("_claimed"),
        F.sum(F.col("approved_amount") * F.col("_w")).alias("_approved"),
        F.sum(F.when(_suspected(), F.col("_w")).otherwise(0)).alias("_fraud"),
        F.max("flag_score_max").alias("_top"),
    )
    policies = t.policies.select("policy_id", "customer_id", "premium_amount")
    if corrected:
        premium = F.col("premium_amount")
    else:
        premium = F.col("premium_amount") * F.greatest(F.coalesce("_rows", F.lit(0)), F.lit(1))
    per_customer = policies.join(per_policy, "policy_id", "left").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_policies"),
        F.sum("_claimed").alias("_claimed"),
        F.sum("_approved").alias("_approved"),
        F.sum(premium).alias("_premiums"),
        F.sum("_fraud").alias("_fraud"),
        F.max("_top").alias("highest_risk_score"),
    )
    claim_counts = (claims.select("policy_id", "claim_id")
                    .join(policies.select("policy_id", "customer_id"), "policy_id")
                    .groupBy("customer_id").agg(F.countDistinct("claim_id").alias("_claims")))
    customers = t.customers.select("customer_id", "full_name", "city", "state")
    out = customers.join(per_customer, "customer_id", "left").join(
        claim_counts, "customer_id", "left")
    return out.select(
        "customer_id", "full_name", "city", "state",
        F.coalesce("total_policies", F.lit(0)).cast("bigint").alias("total_policies"),
        F.coalesce("_claims", F.lit(0)).cast("bigint").alias("total_claims"),
        F.col("_claimed").cast("decimal(22,2)").alias("lifetime_claimed_eur"),
        F.col("_approved").cast("decimal(22,2)").alias("lifetime_approved_eur"),
        F.col("_premiums").cast("decimal(20,2)").alias("lifetime_premiums_eur"),
        F.col("highest_risk_score").cast("decimal(5,2)"),
        F.coalesce("_fraud", F.lit(0)).cast("bigint").alias("fraud_flags_count"),
        risk_tier("highest_risk_score").alias("customer_risk_tier"),
    )


def claims_summary(t: Tables, start: dt.date | str, end: dt.date | str,
                   policy_type: str | None = None) -> DataFrame:
    """Claims by policy type and claim type over an inclusive date range.

    `policy_type` is matched ignoring case; an unknown type is an error before
    any work starts, and None means every type. Rows are listed by policy
    type in declaration order, then by amount claimed, largest first.
    """
    wanted = None
    if policy_type is not None:
        matches = [v for v in POLICY_TYPES if v.lower() == policy_type.strip().lower()]
        if not matches:
            raise ValueError(f"unknown policy type: {policy_type!r}")
        wanted = matches[0]
    claims = distinct_claims(t.claims, "policy_id", "claim_type", "claim_amount",
                             "approved_amount", "status").where(
        F.col("claim_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    policies = t.policies.select("policy_id", "policy_type")
    if wanted is not None:
        policies = policies.where(F.col("policy_type") == wanted)
    grouped = claims.join(policies, "policy_id").groupBy("policy_type", "claim_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.sum("claim_amount").alias("_claimed"),
        F.sum("approved_amount").alias("_approved"),
        F.count_if(_suspected()).alias("fraud_count"),
    )
    return grouped.select(
        "policy_type", "claim_type",
        F.col("total_claims").cast("bigint"),
        F.col("_claimed").cast("decimal(22,2)").alias("total_claimed_eur"),
        F.col("_approved").cast("decimal(22,2)").alias("total_approved_eur"),
        exact_round_ratio(cents("_claimed"), "total_claims * 100", 2, 16).alias("avg_claim_eur"),
        F.col("fraud_count").cast("bigint"),
        exact_round_ratio("fraud_count", "total_claims", 2, 5, factor=100)
        .alias("fraud_rate_pct"),
    ).orderBy(enum_position("policy_type", POLICY_TYPES), F.col("total_claimed_eur").desc())


def claims_by_day(t: Tables) -> DataFrame:
    """Claims and their sums for each claim date, policy type and claim type."""
    claims = distinct_claims(t.claims, "policy_id", "claim_type", "claim_amount", "approved_amount", "status")
    return claims.join(t.policies.select("policy_id", "policy_type"), "policy_id").groupBy(
        "claim_date", "policy_type", "claim_type").agg(
        F.count(F.lit(1)).alias("claims"), F.sum("claim_amount").alias("claimed"),
        F.sum("approved_amount").alias("approved"), F.count_if(_suspected()).alias("suspected"))


# `claims_summary` as a function in SQL, over a view named claims_by_day. The type that was
# asked for is settled first, so that an unknown one is an error also where no claim is found.
CLAIMS_SUMMARY_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION claims_summary(`start` DATE, `end` DATE, policy_type STRING)
RETURNS TABLE (policy_type STRING, claim_type STRING, total_claims BIGINT,
               total_claimed_eur DECIMAL(22,2), total_approved_eur DECIMAL(22,2),
               avg_claim_eur DECIMAL(16,2), fraud_count BIGINT, fraud_rate_pct DECIMAL(5,2))
RETURN
WITH asked AS (
  SELECT CASE WHEN claims_summary.policy_type IS NULL THEN NULL
              WHEN lower(trim(claims_summary.policy_type)) IN ({", ".join(f"'{v.lower()}'" for v in POLICY_TYPES)})
              THEN lower(trim(claims_summary.policy_type))
              ELSE raise_error('unknown policy type: ' || claims_summary.policy_type) END AS kind),
sums AS (
  SELECT d.policy_type, d.claim_type, sum(claims) AS n, sum(claimed) AS claimed, sum(approved) AS approved,
         sum(suspected) AS suspected
  FROM asked JOIN claims_by_day d ON asked.kind IS NULL OR lower(d.policy_type) = asked.kind
  WHERE d.claim_date BETWEEN claims_summary.`start` AND claims_summary.`end`
  GROUP BY d.policy_type, d.claim_type)
SELECT policy_type, claim_type, n, CAST(claimed AS DECIMAL(22,2)), CAST(approved AS DECIMAL(22,2)),
       {round_ratio_text(cents("claimed"), "n * 100", 2, 16)}, suspected,
       {round_ratio_text("suspected", "n", 2, 5, 100)}
FROM sums
"""

# Every calendar year's claims summary, for all policy types and for each by itself.
CLAIMS_SUMMARY_CALLS = f"""
SELECT y.year, coalesce(a.asked, 'all') AS asked_type, s.*
FROM (SELECT DISTINCT year(claim_date) AS year FROM claims) y
CROSS JOIN (VALUES (NULL), {", ".join(f"('{v}')" for v in POLICY_TYPES)}) a(asked),
LATERAL claims_summary(make_date(y.year, 1, 1), make_date(y.year, 12, 31), a.asked) s
"""


# Reference SQL (DuckDB) for each report, over views named after the tables.

_DISTINCT_CLAIMS = "c AS (SELECT DISTINCT * FROM claims)"

_EXECUTIVE_JOIN_SQL = f"""
WITH {_DISTINCT_CLAIMS},
j AS (
  SELECT p.policy_id, p.policy_type, p.premium_amount, cl.claim_id, cl.claim_amount,
         cl.approved_amount, cl.status
  FROM policies p LEFT JOIN c cl ON cl.policy_id = p.policy_id
  WHERE p.status = 'Active'),
g AS (
  SELECT policy_type, count(DISTINCT policy_id) AS active_policies,
         count(DISTINCT claim_id) AS total_claims, sum(claim_amount) AS claimed,
         sum(approved_amount) AS payout,
         count(*) FILTER (WHERE status = 'Fraud Suspected') AS fraud_cases,
         sum(premium_amount) AS premiums
  FROM j GROUP BY policy_type),
once AS (
  SELECT policy_type, sum(premium_amount) AS premiums_once
  FROM policies WHERE status = 'Active' GROUP BY policy_type)
"""

_EXECUTIVE_SELECT_SQL = f"""
SELECT policy_type, active_policies, total_claims,
       CAST(claimed AS DECIMAL(22,2)) AS total_claimed_eur,
       CAST(payout AS DECIMAL(22,2)) AS total_payout_eur,
       {sql_round_ratio('payout * 100', 'claimed * 100', 2, 12, 100)}
         AS payout_ratio_pct,
       fraud_cases,
       {sql_round_ratio('fraud_cases', 'total_claims', 2, 12, 100)} AS fraud_rate_pct,
"""

EXECUTIVE_DASHBOARD_SQL = _EXECUTIVE_JOIN_SQL + _EXECUTIVE_SELECT_SQL + """
       CAST(premiums AS DECIMAL(20,2)) AS total_premiums_eur
FROM g
"""

EXECUTIVE_DASHBOARD_CORRECTED_SQL = _EXECUTIVE_JOIN_SQL + _EXECUTIVE_SELECT_SQL + """
       CAST(premiums_once AS DECIMAL(20,2)) AS total_premiums_eur
FROM g JOIN once USING (policy_type)
"""

INVESTIGATION_QUEUE_SQL = f"""
WITH {_DISTINCT_CLAIMS}
SELECT cl.claim_id, cl.claim_date, ff.flag_id, cu.full_name AS customer_name, cu.city,
       p.policy_type, p.coverage_amount, cl.claim_type, cl.claim_amount, ff.risk_score,
       ff.flag_reason, ff.review_outcome, a.full_name AS assigned_adjuster,
       CAST(DATE '2025-01-01' - cl.claim_date AS INTEGER) AS days_open
FROM c cl JOIN policies p ON p.policy_id = cl.policy_id
JOIN customers cu ON cu.customer_id = p.customer_id
LEFT JOIN fraud_flags ff ON ff.claim_id = cl.claim_id
LEFT JOIN adjusters a ON a.adjuster_id = cl.adjuster_id
WHERE cl.status = 'Fraud Suspected'
ORDER BY ff.risk_score DESC NULLS LAST
"""

_CUSTOMER_360_TAIL_SQL = """
SELECT customer_id, full_name, city, state, total_policies, total_claims,
       CAST(claimed AS DECIMAL(22,2)) AS lifetime_claimed_eur,
       CAST(approved AS DECIMAL(22,2)) AS lifetime_approved_eur,
       CAST(premiums AS DECIMAL(20,2)) AS lifetime_premiums_eur,
       highest_risk_score, fraud_flags_count,
       CASE WHEN highest_risk_score >= 85 THEN 'CRITICAL' WHEN highest_risk_score >= 65 THEN 'HIGH'
            WHEN highest_risk_score >= 40 THEN 'MEDIUM' ELSE 'LOW' END AS customer_risk_tier
FROM g
"""

CUSTOMER_360_SQL = f"""
WITH {_DISTINCT_CLAIMS},
g AS (
  SELECT cu.customer_id, cu.full_name, cu.city, cu.state,
         count(DISTINCT p.policy_id) AS total_policies,
         count(DISTINCT cl.claim_id) AS total_claims,
         sum(cl.claim_amount) AS claimed, sum(cl.approved_amount) AS approved,
         sum(p.premium_amount) AS premiums, max(ff.risk_score) AS highest_risk_score,
         count(*) FILTER (WHERE cl.status = 'Fraud Suspected') AS fraud_flags_count
  FROM customers cu LEFT JOIN policies p ON p.customer_id = cu.customer_id
  LEFT JOIN c cl ON cl.policy_id = p.policy_id
  LEFT JOIN fraud_flags ff ON ff.claim_id = cl.claim_id
  GROUP BY ALL)
""" + _CUSTOMER_360_TAIL_SQL

CUSTOMER_360_CORRECTED_SQL = f"""
WITH {_DISTINCT_CLAIMS},
pc AS (
  SELECT p.customer_id, cl.claim_id, cl.claim_date, cl.claim_amount, cl.approved_amount,
         cl.status
  FROM policies p JOIN c cl ON cl.policy_id = p.policy_id),
top AS (
  SELECT p.customer_id, max(ff.risk_score) AS highest_risk_score
  FROM policies p JOIN c cl ON cl.policy_id = p.policy_id
  JOIN fraud_flags ff ON ff.claim_id = cl.claim_id GROUP BY 1),
g AS (
  SELECT cu.customer_id, cu.full_name, cu.city, cu.state,
         (SELECT count(*) FROM policies p WHERE p.customer_id = cu.customer_id) AS total_policies,
         (SELECT count(DISTINCT claim_id) FROM pc WHERE pc.customer_id = cu.customer_id)
           AS total_claims,
         (SELECT sum(claim_amount) FROM pc WHERE pc.customer_id = cu.customer_id) AS claimed,
         (SELECT sum(approved_amount) FROM pc WHERE pc.customer_id = cu.customer_id) AS approved,
         (SELECT sum(premium_amount) FROM policies p WHERE p.customer_id = cu.customer_id)
           AS premiums,
         top.highest_risk_score,
         (SELECT count(*) FROM pc WHERE pc.customer_id = cu.customer_id
            AND pc.status = 'Fraud Suspected') AS fraud_flags_count
  FROM customers cu LEFT JOIN top ON top.customer_id = cu.customer_id)
""" + _CUSTOMER_360_TAIL_SQL

_CLAIMS_SUMMARY_SQL = f"""
WITH {_DISTINCT_CLAIMS},
g AS (
  SELECT p.policy_type, cl.claim_type, count(*) AS total_claims,
         sum(cl.claim_amount) AS claimed, sum(cl.approved_amount) AS approved,
         count(*) FILTER (WHERE cl.status = 'Fraud Suspected') AS fraud_count
  FROM c cl JOIN policies p ON p.policy_id = cl.policy_id
  WHERE cl.claim_date BETWEEN DATE '{{start}}' AND DATE '{{end}}' {{type_filter}}
  GROUP BY ALL)
SELECT policy_type, claim_type, total_claims,
       CAST(claimed AS DECIMAL(22,2)) AS total_claimed_eur,
       CAST(approved AS DECIMAL(22,2)) AS total_approved_eur,
       {sql_round_ratio('claimed * 100', 'total_claims * 100', 2, 16)} AS avg_claim_eur,
       fraud_count,
       {sql_round_ratio('fraud_count', 'total_claims', 2, 5, 100)} AS fraud_rate_pct
FROM g
ORDER BY list_position(['Auto', 'Home', 'Health', 'Life'], policy_type), claimed DESC
"""

CLAIMS_SUMMARY_SQL = _CLAIMS_SUMMARY_SQL.format(
    start="2022-01-01", end="2024-12-31", type_filter="")

CLAIMS_SUMMARY_AUTO_SQL = _CLAIMS_SUMMARY_SQL.format(
    start="2023-01-01", end="2024-12-31", type_filter="AND p.policy_type = 'Auto'")

CLAIMS_SUMMARY_CALLS_SQL = f"""
WITH {_DISTINCT_CLAIMS},
j AS (SELECT CAST(year(cl.claim_date) AS INTEGER) AS year, a.asked_type, p.policy_type, cl.claim_type,
             cl.claim_amount, cl.approved_amount, cl.status
      FROM c cl JOIN policies p ON p.policy_id = cl.policy_id
      JOIN (VALUES ('all'), ('Auto'), ('Home'), ('Health'), ('Life')) a(asked_type)
        ON a.asked_type IN ('all', p.policy_type)),
g AS (SELECT year, asked_type, policy_type, claim_type, count(*) AS total_claims, sum(claim_amount) AS claimed,
             sum(approved_amount) AS approved, count(*) FILTER (WHERE status = 'Fraud Suspected') AS fraud_count
      FROM j GROUP BY ALL)
SELECT year, asked_type, policy_type, claim_type, total_claims,
       CAST(claimed AS DECIMAL(22,2)) AS total_claimed_eur,
       CAST(approved AS DECIMAL(22,2)) AS total_approved_eur,
       {sql_round_ratio('claimed * 100', 'total_claims * 100', 2, 16)} AS avg_claim_eur,
       fraud_count, {sql_round_ratio('fraud_count', 'total_claims', 2, 5, 100)} AS fraud_rate_pct
FROM g
"""
