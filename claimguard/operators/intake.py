"""Bulk admission of new claim submissions.

A submission may be re-delivered (exact copies) or re-sent later with a
correction; only the latest version of each claim_id counts. Its claim type is
matched to the declared list ignoring case and edge white space; then the
first failing check gives the reason: unknown policy, unknown adjuster, a
closed policy (the admission rule's messages), a missing value, or a claim
type outside the list. Accepted claims take the column defaults (Pending,
approved amount 0.00); rejected ones go to quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard import schema as S

DECISION_COLUMNS = ("claim_id", "policy_id", "claim_type", "claim_amount", "received_at",
                    "decision", "reason", "status", "approved_amount")


def latest_submissions(submissions: DataFrame) -> DataFrame:
    """One row per claim_id: its version with the latest received_at.

    A partial aggregate per claim_id (max_by over a struct), so copies and
    re-sends collapse before the shuffle.
    """
    cols = [c for c in submissions.columns if c != "claim_id"]
    latest = submissions.groupBy("claim_id").agg(
        F.max_by(F.struct(*cols), "received_at").alias("_s"))
    return latest.select("claim_id", *[F.col("_s")[c].alias(c) for c in cols])


def canonical_claim_type(col: str | Column) -> Column:
    """The declared spelling of a claim type matched ignoring case and edge white space."""
    c = F.col(col) if isinstance(col, str) else col
    key = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    out = None
    for v in S.CLAIM_TYPES:
        out = (F.when(key == v.lower(), F.lit(v)) if out is None
               else out.when(key == v.lower(), F.lit(v)))
    return out


def admit_submissions(submissions: DataFrame, policies: DataFrame,
                      adjusters: DataFrame) -> DataFrame:
    """Decide every distinct submitted claim_id; keeps all submission columns.

    Adjusters are a fixed, small roster and are broadcast; policies are joined
    by key (Spark broadcasts them at run time only when they are small).
    """
    subs = latest_submissions(submissions)
    pol = policies.select("policy_id", F.lit(True).alias("_policy_found"),
                          F.lower(F.col("status")).alias("_policy_status"))
    adj = F.broadcast(adjusters.select("adjuster_id", F.lit(True).alias("_adjuster_found")))
    joined = subs.join(pol, "policy_id", "left").join(adj, "adjuster_id", "left")
    matched = canonical_claim_type("claim_type")
    missing = (F.col("claim_amount").isNull() | F.col("incident_date").isNull()
               | F.col("claim_type").isNull())
    reason = (F.when(F.col("_policy_found").isNull(), F.lit("unknown policy"))
              .when(F.col("adjuster_id").isNotNull() & F.col("_adjuster_found").isNull(),
                    F.lit("unknown adjuster"))
              .when(F.col("_policy_status") == "expired", F.lit(S.EXPIRED_POLICY_MESSAGE))
              .when(F.col("_policy_status") == "cancelled", F.lit(S.CANCELLED_POLICY_MESSAGE))
              .when(missing, F.lit("missing value"))
              .when(matched.isNull(), F.lit("bad claim_type")))
    accepted = reason.isNull()
    return joined.select(
        *[c for c in submissions.columns if c != "claim_type"],
        F.coalesce(matched, F.col("claim_type")).alias("claim_type"),
        F.when(accepted, "accepted").otherwise("rejected").alias("decision"),
        reason.alias("reason"),
        F.when(accepted, F.lit(S.DEFAULT_CLAIM_STATUS)).alias("status"),
        F.when(accepted, F.lit(0).cast("decimal(12,2)")).alias("approved_amount"),
    )


def accepted_claims(decisions: DataFrame) -> DataFrame:
    """Accepted submissions as claims rows, with defaults and no resolution date."""
    return decisions.where(F.col("decision") == "accepted").select(
        "claim_id", "policy_id", "adjuster_id", "incident_date", "claim_date", "claim_amount",
        "approved_amount", "claim_type", "description", "status",
        F.lit(None).cast("date").alias("resolution_date"))


def quarantined(decisions: DataFrame) -> DataFrame:
    """Rejected submissions with their reason."""
    return decisions.where(F.col("decision") == "rejected").select(
        *[c for c in decisions.columns if c not in ("decision", "status", "approved_amount")])


CLAIMS_INTAKE_SQL = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id
                                    ORDER BY received_at DESC) AS rn
                          FROM claim_submissions) WHERE rn = 1),
k AS (
  SELECT s.*, p.policy_id AS found_policy, lower(p.status) AS pstatus,
         a.adjuster_id AS found_adjuster,
         CASE lower(regexp_replace(s.claim_type, '^\\s+|\\s+$', '', 'g'))
           WHEN 'theft' THEN 'Theft' WHEN 'accident' THEN 'Accident'
           WHEN 'medical' THEN 'Medical' WHEN 'natural disaster' THEN 'Natural Disaster'
           WHEN 'fire' THEN 'Fire' WHEN 'other' THEN 'Other' END AS matched
  FROM s LEFT JOIN policies p ON p.policy_id = s.policy_id
  LEFT JOIN adjusters a ON a.adjuster_id = s.adjuster_id),
r AS (
  SELECT *, CASE WHEN found_policy IS NULL THEN 'unknown policy'
                 WHEN adjuster_id IS NOT NULL AND found_adjuster IS NULL THEN 'unknown adjuster'
                 WHEN pstatus = 'expired' THEN 'Cannot file claim on an expired policy.'
                 WHEN pstatus = 'cancelled' THEN 'Cannot file claim on a cancelled policy.'
                 WHEN claim_amount IS NULL OR incident_date IS NULL OR claim_type IS NULL
                   THEN 'missing value'
                 WHEN matched IS NULL THEN 'bad claim_type' END AS reason
  FROM k)
SELECT claim_id, policy_id, coalesce(matched, claim_type) AS claim_type, claim_amount,
       received_at, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS decision,
       reason, CASE WHEN reason IS NULL THEN 'Pending' END AS status,
       CASE WHEN reason IS NULL THEN CAST(0 AS DECIMAL(12,2)) END AS approved_amount
FROM r
"""
