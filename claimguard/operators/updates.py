"""Applying the claim update feed and auditing its status changes.

Each update carries the new status, approved amount and resolution date of one
claim; a claim's updates apply in `seq` order whatever their arrival or change
times, so the highest seq decides. Parquet files are never updated in place:
applying updates yields a new claims snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard.operators.fraud import status_json
from claimguard.operators.ranking import lag_by, max_before, row_number_by
from claimguard.sources.tables import distinct_claims

UPDATE_KEY = ("claim_id", "seq")
AUDIT_COLUMNS = ("log_id", "table_name", "record_id", "seq", "action", "old_value", "new_value",
                 "changed_by", "changed_at")
_STATE = ("status", "approved_amount", "resolution_date")


def distinct_updates(updates: DataFrame) -> DataFrame:
    """Update rows with exact copies removed (rows equal in claim_id and seq are copies)."""
    return updates.distinct()


def latest_updates(updates: DataFrame) -> DataFrame:
    """Per claim_id, the values of its highest-seq update (one partial aggregate).

    Copies of an update carry equal values, so they need no removal first.
    """
    return updates.groupBy("claim_id").agg(
        F.max_by(F.struct(*_STATE), "seq").alias("_u"))


def apply_claim_updates(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """The claims snapshot after the updates: one row per distinct claims row.

    Status, approved amount and resolution date come from the claim's
    highest-seq update (a null sets null); claims without updates keep their
    values, and updates of unknown claims are ignored. A claim_id on two dates
    gets the same update on both rows.
    """
    rows = distinct_claims(claims)
    joined = rows.join(latest_updates(updates), "claim_id", "left")
    hit = F.col("_u").isNotNull()
    return joined.select(*[
        F.when(hit, F.col("_u")[c]).otherwise(F.col(c)).alias(c) if c in _STATE else F.col(c)
        for c in claims.columns])


def claim_state_history(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """Every state that each distinct claims row was in, with the time it held.

    At any moment the highest seq changed so far decides, so an update that a higher
    seq precedes or accompanies never takes effect. Version 1 is the stored state, with
    no valid_from; the last version, as in `apply_claim_updates`, has no valid_to.
    The row as it stood at a moment is the one with valid_from <= moment < valid_to.
    """
    latest = updates.groupBy("claim_id", "changed_at").agg(
        F.max_by(F.struct("seq", *_STATE), "seq").alias("_u")).select("claim_id", "changed_at", "_u.*")
    # Claims follow one another in order, so the largest (claim_id, seq) before an
    # update is its own claim's highest seq, if it has any before.
    place = F.struct("claim_id", "seq")
    effective = max_before(latest, [F.col("claim_id"), F.col("changed_at")], place, "_top").where(
        F.col("_top").isNull() | (F.col("_top") < place)).drop("_top", "seq")
    # Latest first, so the row before is the state that follows.
    steps = lag_by(effective, ["claim_id"], [F.col("changed_at").desc()], ["changed_at"],
                   prefix="_next_", number="_position")
    oldest = steps.groupBy("claim_id").agg(F.max("_position").alias("_oldest"),
                                           F.min("changed_at").alias("_first_change"))
    rows = distinct_claims(claims, *_STATE).join(oldest, "claim_id", "left")
    stored = rows.select(
        "claim_id", "claim_date", F.lit(1).alias("version"), *_STATE,
        F.lit(None).cast("timestamp_ntz").alias("valid_from"), F.col("_first_change").alias("valid_to"))
    changed = rows.where("_oldest IS NOT NULL").select("claim_id", "claim_date", "_oldest").join(
        steps, "claim_id").select(
        "claim_id", "claim_date", (F.col("_oldest") - F.col("_position") + 2).cast("int").alias("version"),
        *_STATE, F.col("changed_at").alias("valid_from"), F.col("_next_changed_at").alias("valid_to"))
    return stored.unionByName(changed)


def ignored_updates(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """The side report of updates naming claims that do not exist."""
    known = claims.select("claim_id").distinct()
    ignored = distinct_updates(updates).join(known, "claim_id", "left_anti")
    return ignored.agg(F.count(F.lit(1)).cast("bigint").alias("ignored_updates"),
                       F.countDistinct("claim_id").cast("bigint").alias("unknown_claims"))


def update_audit_rows(claims: DataFrame, updates: DataFrame) -> DataFrame:
    """One audit row per update whose previous and own status are non-null and differ.

    The state before a claim's first update is its claims row (the later
    claim_date when the id has two). Only claims that have updates are seeded,
    and each claim's history is ordered by seq.
    Columns are those of AUDIT_COLUMNS without log_id, plus `_position`: the
    update's place in the (claim_id, seq) order of the whole history, distinct
    per row.
    """
    ups = distinct_updates(updates)
    touched = ups.select("claim_id").distinct()
    seeds = (distinct_claims(claims, *_STATE).join(touched, "claim_id", "left_semi")
             .groupBy("claim_id").agg(F.max_by(F.struct(*_STATE), "claim_date").alias("_s"))
             .select("claim_id", F.lit(None).cast("bigint").alias("seq"),
                     *[F.col("_s")[c].alias(c) for c in _STATE],
                     F.lit(None).cast("string").alias("changed_by"),
                     F.lit(None).cast("timestamp_ntz").alias("changed_at"),
                     F.lit(0).alias("_order")))
    steps = ups.join(seeds.select("claim_id"), "claim_id", "left_semi").select(
        "claim_id", "seq", *_STATE, "changed_by", "changed_at", F.lit(1).alias("_order"))
    history = seeds.unionByName(steps)
    # A claim's steps are taken in seq order after its seed; the predecessor
    # lookup runs on global row numbers, so a claim with very many updates is
    # still spread over many tasks.
    history = lag_by(history, ["claim_id"],
                     [F.col("_order").asc(), F.col("seq").asc_nulls_first()],
                     ["status", "approved_amount"], prefix="_prev_", number="_position")
    history = history.withColumnRenamed("_prev_approved_amount", "_prev_approved")
    changes = history.where(
        (F.col("_order") == 1) & F.col("_prev_status").isNotNull() & F.col("status").isNotNull()
        & (F.col("_prev_status") != F.col("status")))
    return changes.select(
        F.lit("claims").alias("table_name"),
        F.col("claim_id").alias("record_id"),
        "seq",
        F.lit("UPDATE").alias("action"),
        status_json("_prev_status", "_prev_approved").alias("old_value"),
        status_json("status", "approved_amount", "resolution_date").alias("new_value"),
        "changed_by", "changed_at", "_position",
    )


def number_audit_rows(rows: DataFrame, first_log_id: int | F.Column) -> DataFrame:
    """Give audit rows new, distinct log ids from `first_log_id` on, in (record_id, seq) order."""
    numbered = row_number_by(rows, [F.col("record_id").asc(), F.col("seq").asc()], "_n")
    return numbered.select((F.lit(first_log_id) + F.col("_n") - 1).cast("bigint").alias("log_id"),
                           *[c for c in AUDIT_COLUMNS if c != "log_id"])


def claim_update_audit(claims: DataFrame, updates: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Audit rows for the update feed, with new log ids above the largest existing one.

    The ids come from the rows' positions in the ordered history, so they are
    distinct and follow (claim_id, seq) without a second numbering pass.
    """
    base = audit_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).scalar()
    rows = update_audit_rows(claims, updates)
    return rows.select((base + F.col("_position")).cast("bigint").alias("log_id"),
                       *[c for c in AUDIT_COLUMNS if c != "log_id"])


# Reference SQL (DuckDB).

CLAIM_UPDATES_APPLY_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
u AS (SELECT DISTINCT * FROM claim_updates),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY seq DESC) AS rn
                     FROM u) WHERE rn = 1)
SELECT c.claim_id, c.policy_id, c.adjuster_id, c.incident_date, c.claim_date, c.claim_amount,
       CASE WHEN l.claim_id IS NULL THEN c.approved_amount ELSE l.approved_amount END
         AS approved_amount,
       c.claim_type, c.description,
       CASE WHEN l.claim_id IS NULL THEN c.status ELSE l.status END AS status,
       CASE WHEN l.claim_id IS NULL THEN c.resolution_date ELSE l.resolution_date END
         AS resolution_date
FROM c LEFT JOIN l ON l.claim_id = c.claim_id
"""

CLAIM_STATE_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
u AS (SELECT DISTINCT * FROM claim_updates),
e AS (SELECT * FROM u WHERE NOT EXISTS (
        SELECT 1 FROM u h
        WHERE h.claim_id = u.claim_id AND h.seq > u.seq AND h.changed_at <= u.changed_at)),
s AS (SELECT claim_id, claim_date, status, approved_amount, resolution_date,
             CAST(NULL AS TIMESTAMP) AS valid_from FROM c
      UNION ALL
      SELECT c.claim_id, c.claim_date, e.status, e.approved_amount, e.resolution_date, e.changed_at
      FROM c JOIN e ON e.claim_id = c.claim_id)
SELECT claim_id, claim_date, CAST(row_number() OVER w AS INTEGER) AS version, status,
       approved_amount, resolution_date, valid_from, lead(valid_from) OVER w AS valid_to
FROM s WINDOW w AS (PARTITION BY claim_id, claim_date ORDER BY valid_from NULLS FIRST)
"""

# Audit rows in (record_id, seq) order; log ids are compared by position, not value.
CLAIM_AUDIT_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
u AS (SELECT DISTINCT * FROM claim_updates),
s AS (SELECT * FROM (SELECT claim_id, status, approved_amount, resolution_date,
                            row_number() OVER (PARTITION BY claim_id ORDER BY claim_date DESC) AS rn
                     FROM c) WHERE rn = 1),
h AS (SELECT claim_id, NULL::BIGINT AS seq, status, approved_amount, resolution_date,
             NULL::VARCHAR AS changed_by, NULL::TIMESTAMP AS changed_at, 0 AS o FROM s
      WHERE claim_id IN (SELECT claim_id FROM u)
      UNION ALL
      SELECT claim_id, seq, status, approved_amount, resolution_date, changed_by, changed_at, 1
      FROM u WHERE claim_id IN (SELECT claim_id FROM s)),
w AS (SELECT *, lag(status) OVER o AS ps, lag(approved_amount) OVER o AS pa
      FROM h WINDOW o AS (PARTITION BY claim_id ORDER BY o, seq))
SELECT 'claims' AS table_name, claim_id AS record_id, seq, 'UPDATE' AS action,
       ps AS old_status, pa AS old_approved_amount, status AS new_status,
       approved_amount AS new_approved_amount, resolution_date AS new_resolution_date,
       changed_by, changed_at
FROM w WHERE o = 1 AND ps IS NOT NULL AND status IS NOT NULL AND ps <> status
"""
