"""Fraud scoring, flagging, status changes and their audit trail.

Open claims (Pending or Under Review) are scored by adding the points of the
rules that hold; a claim scoring above the threshold gets a flag, every row of
its claim_id becomes Fraud Suspected, and each row whose status changed gets
an audit record. All of it is set-based: the policy's claim count is one
aggregate joined back (no self-join, no per-row lookups), and the run's
outputs are produced as DataFrames for the caller to publish together.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard import schema as S
from claimguard.operators.ranking import row_number_by, row_number_within
from claimguard.session import work_dir
from claimguard.sources.tables import Tables, distinct_claims


@dataclass(frozen=True)
class Rule:
    """A scoring rule: a condition over a candidate row, its points and its reason text."""

    name: str
    points: int
    reason: str
    condition: Callable[[], Column]


#: From this many claims on, a policy's claims count as repeated.
REPEAT_CLAIMS = 3

# The three scoring rules, in the order their reasons are listed.
DEFAULT_RULES: tuple[Rule, ...] = (
    Rule("large_share_of_coverage", 40, "Claim >70% of coverage",
         lambda: F.col("claim_amount") > F.col("coverage_amount") * F.lit(Decimal("0.70"))),
    Rule("repeat_claims", 35, "Policy has 3+ claims",
         lambda: F.col("claim_count") >= REPEAT_CLAIMS),
    Rule("early_claim", 25, "Claim <30 days after policy start",
         lambda: F.datediff(F.col("claim_date"), F.col("start_date")) < 30),
)

FLAG_THRESHOLD = 50


def _as_ts(now: dt.datetime | str) -> Column:
    return F.lit(now).cast("timestamp_ntz")


def rule_inputs(claims: DataFrame, policies: DataFrame, *columns: str) -> DataFrame:
    """Distinct claims rows, with `columns`, and their policy's type, coverage, start date and
    claim count.

    The claim count covers every distinct claims row of the policy, open or
    not. What the rules need of a policy is written first, one row each, so claims
    meet it in a single join, whose hot policies Spark can split over tasks.
    """
    rows = distinct_claims(claims, "policy_id", "claim_amount", "status", *columns)
    counts = rows.groupBy("policy_id").agg(F.count(F.lit(1)).alias("claim_count"))
    pol = policies.select("policy_id", "policy_type", "coverage_amount", "start_date")
    facts, folder = pol.join(counts, "policy_id"), work_dir(claims.sparkSession, "policy-facts")
    facts.write.parquet(f"{folder}/rows")
    return rows.join(
        claims.sparkSession.read.schema(facts.schema).parquet(f"{folder}/rows"), "policy_id")


def is_open() -> Column:
    return F.col("status").isin(list(S.OPEN_STATUSES))


def scoring_candidates(claims: DataFrame, policies: DataFrame) -> DataFrame:
    """The open claims among `rule_inputs`."""
    return rule_inputs(claims, policies).where(is_open())


def score(candidates: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES,
          threshold: int = FLAG_THRESHOLD) -> DataFrame:
    """Add risk_score (sum of points of the rules that hold), reasons and flagged."""
    points = sum((F.when(r.condition(), F.lit(r.points)).otherwise(F.lit(0)) for r in rules),
                 F.lit(0))
    reasons = F.concat_ws("; ", *[F.when(r.condition(), F.lit(r.reason)) for r in rules])
    return candidates.withColumns({
        "risk_score": points.cast("int"),
        "reasons": reasons,
        "flagged": points > threshold,
    })


def score_claims(t: Tables, rules: Sequence[Rule] = DEFAULT_RULES,
                 threshold: int = FLAG_THRESHOLD) -> DataFrame:
    """Every open claim scored with the rules, flagged or not."""
    scored = score(scoring_candidates(t.claims, t.policies), rules, threshold)
    return scored.select("claim_id", "claim_date", "policy_id", "claim_amount",
                         "coverage_amount", "start_date",
                         F.col("claim_count").cast("bigint"), "risk_score", "reasons", "flagged")


def score_distribution(t: Tables, rules: Sequence[Rule] = DEFAULT_RULES,
                       threshold: int = FLAG_THRESHOLD) -> DataFrame:
    """Open claims per possible score, with amounts, to judge the flagging threshold."""
    return score_claims(t, rules, threshold).groupBy("risk_score").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.sum("claim_amount").cast("decimal(22,2)").alias("claimed_eur"),
        F.first(F.col("risk_score") > threshold).alias("flagged"),
        F.min("reasons").alias("reasons"))


FLAG_COLUMNS = ("flag_id", "claim_id", "claim_date", "flag_reason", "risk_score", "flagged_at",
                "reviewed_by", "review_outcome")


def _largest(ids: DataFrame | int, column: str) -> Column | int:
    """The largest existing id: given directly, or the max over a table (0 if empty)."""
    if isinstance(ids, int):
        return ids
    return ids.agg(F.coalesce(F.max(column), F.lit(0))).scalar()


def new_flags(scored: DataFrame, existing_flags: DataFrame | int,
              now: dt.datetime | str) -> DataFrame:
    """One flag per flagged candidate, with new ids above the largest existing flag_id.

    `existing_flags` is the flag table, or its largest flag_id when known.
    """
    flagged = scored.where(F.col("flagged"))
    base = _largest(existing_flags, "flag_id")
    numbered = row_number_by(flagged, [F.col("claim_id").asc(), F.col("claim_date").asc()],
                             "_n")
    return numbered.select(
        (base + F.col("_n")).cast("bigint").alias("flag_id"),
        "claim_id", "claim_date",
        F.col("reasons").alias("flag_reason"),
        F.col("risk_score").cast("decimal(5,2)").alias("risk_score"),
        _as_ts(now).alias("flagged_at"),
        F.lit(None).cast("bigint").alias("reviewed_by"),
        F.lit(S.DEFAULT_REVIEW_OUTCOME).alias("review_outcome"),
    )


def status_json(status: str, approved: str, resolution: str | None = None) -> Column:
    """The JSON kept in the audit trail; null fields are written as JSON null."""
    fields = [F.col(status).alias("status"), F.col(approved).alias("approved_amount")]
    if resolution is not None:
        fields.append(F.col(resolution).alias("resolution_date"))
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def mark_suspected(claims: DataFrame, flags: DataFrame) -> DataFrame:
    """All claims rows, with every row of a flagged claim_id set to Fraud Suspected.

    Adds `_old_status` so the caller can audit the rows whose status changed.
    """
    flagged_ids = flags.select("claim_id").distinct().withColumn("_hit", F.lit(True))
    joined = claims.join(flagged_ids, "claim_id", "left")
    return joined.withColumn("_old_status", F.col("status")).withColumn(
        "status", F.when(F.col("_hit"), F.lit(S.FRAUD_SUSPECTED)).otherwise(F.col("status"))
    ).drop("_hit")


def audit_rows(changed: DataFrame, existing_log: DataFrame | int, now: dt.datetime | str,
               changed_by: str = S.DEFAULT_CHANGED_BY) -> DataFrame:
    """Audit records for rows whose status changed from one non-null value to another.

    `changed` has the new row plus `_old_status`; approved amount and
    resolution date are unchanged by a status-only update. `existing_log` is
    the audit table, or its largest log_id when known.
    """
    rows = changed.where(F.col("_old_status").isNotNull() & F.col("status").isNotNull()
                         & (F.col("_old_status") != F.col("status")))
    base = _largest(existing_log, "log_id")
    numbered = row_number_by(rows, [F.col("claim_id").asc(), F.col("claim_date").asc()], "_n")
    return numbered.select(
        (base + F.col("_n")).cast("bigint").alias("log_id"),
        F.lit("claims").alias("table_name"),
        F.col("claim_id").alias("record_id"),
        F.lit("UPDATE").alias("action"),
        status_json("_old_status", "approved_amount").alias("old_value"),
        status_json("status", "approved_amount", "resolution_date").alias("new_value"),
        F.lit(changed_by).alias("changed_by"),
        _as_ts(now).alias("changed_at"),
    )


def audit_status_changes(before: DataFrame, after: DataFrame, existing_log: DataFrame,
                         now: dt.datetime | str,
                         changed_by: str = S.DEFAULT_CHANGED_BY) -> DataFrame:
    """Audit rows for the claims rows whose status differs between two snapshots.

    Rows are matched on (claim_id, claim_date); a change to or from a null
    status is not a change, and amount-only changes are not audited. The old
    value records the status and approved amount before, the new value adds
    the resolution date after.
    """
    old = distinct_claims(before, "status", "approved_amount").select(
        *S.CLAIM_KEY, F.col("status").alias("_old_status"),
        F.col("approved_amount").alias("_old_approved"))
    new = distinct_claims(after, "status", "approved_amount", "resolution_date")
    rows = new.join(old, list(S.CLAIM_KEY)).where(
        F.col("_old_status").isNotNull() & F.col("status").isNotNull()
        & (F.col("_old_status") != F.col("status")))
    base = existing_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    numbered = row_number_by(rows, [F.col("claim_id").asc(), F.col("claim_date").asc()], "_n")
    return numbered.select(
        (base + F.col("_n")).cast("bigint").alias("log_id"),
        F.lit("claims").alias("table_name"),
        F.col("claim_id").alias("record_id"),
        F.lit("UPDATE").alias("action"),
        status_json("_old_status", "_old_approved").alias("old_value"),
        status_json("status", "approved_amount", "resolution_date").alias("new_value"),
        F.lit(changed_by).alias("changed_by"),
        _as_ts(now).alias("changed_at"),
    )


@dataclass
class FraudRun:
    """The outputs of one fraud run, to be published together."""

    flags: DataFrame
    claims: DataFrame
    audit: DataFrame
    summary: DataFrame


def fraud_check(t: Tables, now: dt.datetime | str, rules: Sequence[Rule] = DEFAULT_RULES,
                threshold: int = FLAG_THRESHOLD) -> FraudRun:
    """Score open claims, flag those above the threshold, mark them and audit the changes."""
    scored = score(scoring_candidates(t.claims, t.policies), rules, threshold)
    flags = new_flags(scored, t.fraud_flags, now)
    marked = mark_suspected(distinct_claims(t.claims), flags)
    audit = audit_rows(marked, t.audit_log, now)
    snapshot = marked.select(*t.claims.columns)
    summary = flags.agg(F.count(F.lit(1)).alias("flagged")).select(
        _as_ts(now).alias("run_at"), F.col("flagged").cast("bigint"))
    return FraudRun(flags=flags, claims=snapshot, audit=audit, summary=summary)


def audit_history(audit_log: DataFrame, table: str = "claims",
                  record_id: int | None = None) -> DataFrame:
    """A record's recorded changes in time order, with the old and new values read out.

    Changes are numbered per record by (changed_at, log_id) from one global
    numbering, so a record with a very large history is not handled by one task.
    """
    old = F.from_json("old_value", "status string, approved_amount decimal(12,2)")
    new = F.from_json("new_value",
                      "status string, approved_amount decimal(12,2), resolution_date date")
    rows = audit_log.where(F.col("table_name") == table)
    if record_id is not None:
        rows = rows.where(F.col("record_id") == record_id)
    rows = row_number_within(rows, ["record_id"],
                             [F.col("changed_at").asc_nulls_first(), F.col("log_id").asc()],
                             "change_no")
    return rows.select(
        "log_id", "record_id", "change_no",
        "action",
        old["status"].alias("old_status"),
        old["approved_amount"].alias("old_approved_amount"),
        new["status"].alias("new_status"),
        new["approved_amount"].alias("new_approved_amount"),
        new["resolution_date"].alias("new_resolution_date"),
        "changed_by", "changed_at",
    )


# Reference SQL (DuckDB).

SCORE_CLAIMS_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
n AS (SELECT policy_id, count(*) AS claim_count FROM c GROUP BY 1),
k AS (
  SELECT c.claim_id, c.claim_date, c.policy_id, c.claim_amount, p.coverage_amount,
         p.start_date, n.claim_count,
         c.claim_amount > p.coverage_amount * 0.70 AS r1, n.claim_count >= 3 AS r2,
         (c.claim_date - p.start_date) < 30 AS r3
  FROM c JOIN policies p ON p.policy_id = c.policy_id JOIN n ON n.policy_id = c.policy_id
  WHERE c.status IN ('Pending', 'Under Review'))
SELECT claim_id, claim_date, policy_id, claim_amount, coverage_amount, start_date, claim_count,
       CAST(CASE WHEN r1 THEN 40 ELSE 0 END + CASE WHEN r2 THEN 35 ELSE 0 END
            + CASE WHEN r3 THEN 25 ELSE 0 END AS INTEGER) AS risk_score,
       concat_ws('; ', CASE WHEN r1 THEN 'Claim >70% of coverage' END,
                 CASE WHEN r2 THEN 'Policy has 3+ claims' END,
                 CASE WHEN r3 THEN 'Claim <30 days after policy start' END) AS reasons,
       (CASE WHEN r1 THEN 40 ELSE 0 END + CASE WHEN r2 THEN 35 ELSE 0 END
        + CASE WHEN r3 THEN 25 ELSE 0 END) > 50 AS flagged
FROM k
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT risk_score, count(*) AS claims, CAST(sum(claim_amount) AS DECIMAL(22,2)) AS claimed_eur,
       risk_score > 50 AS flagged, min(reasons) AS reasons
FROM ({SCORE_CLAIMS_SQL}) s GROUP BY risk_score
"""

AUDIT_HISTORY_SQL = """
SELECT log_id, record_id,
       CAST(row_number() OVER (PARTITION BY record_id ORDER BY changed_at, log_id) AS INTEGER)
         AS change_no,
       action,
       json_extract_string(old_value, '$.status') AS old_status,
       CAST(json_extract_string(old_value, '$.approved_amount') AS DECIMAL(12,2))
         AS old_approved_amount,
       json_extract_string(new_value, '$.status') AS new_status,
       CAST(json_extract_string(new_value, '$.approved_amount') AS DECIMAL(12,2))
         AS new_approved_amount,
       CAST(json_extract_string(new_value, '$.resolution_date') AS DATE) AS new_resolution_date,
       changed_by, changed_at
FROM audit_log WHERE table_name = 'claims'
"""

FRAUD_CHECK_RUN_SQL = f"""
SELECT CAST((SELECT coalesce(max(flag_id), 0) FROM fraud_flags)
            + row_number() OVER (ORDER BY claim_id, claim_date) AS BIGINT) AS flag_id,
       claim_id, claim_date, reasons AS flag_reason,
       CAST(risk_score AS DECIMAL(5,2)) AS risk_score,
       TIMESTAMP '2025-01-05 02:00:00' AS flagged_at, CAST(NULL AS BIGINT) AS reviewed_by,
       'Under Review' AS review_outcome
FROM ({SCORE_CLAIMS_SQL}) s WHERE flagged
"""
