"""Jobs that publish their results as tables under a store folder.

A store is a folder on shared storage. Each job writes its outputs under a new
run folder and registers the run in a manifest as its last step, so a reader
that goes through the manifest sees all of a run's outputs or none of them.
Inputs are never overwritten: updates and fraud runs write new snapshots.

Intermediate results that several outputs share are written once and read
back, which both cuts the lineage (a lost executor recomputes from the
written table, not from the sources) and keeps one evaluation of any
non-deterministic step, such as id assignment.
"""

from __future__ import annotations

import datetime as dt
import functools
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimguard import schema as S
from claimguard.operators import assignment as AS
from claimguard.operators import fraud as FR
from claimguard.operators import integrity as IG
from claimguard.operators import intake as IN
from claimguard.operators import investigation as INV
from claimguard.operators import measures as M
from claimguard.operators import outcome_model as OM
from claimguard.operators import reserving as RS
from claimguard.operators import updates as UP
from claimguard.sources import buckets as B
from claimguard.sources import snapshots as SN
from claimguard.sources.tables import Tables, distinct_claims

MANIFEST_SCHEMA = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("run_at", T.TimestampNTZType()),
    T.StructField("location", T.StringType()),
])


def new_run_id(now: dt.datetime | str | None = None) -> str:
    stamp = (dt.datetime.fromisoformat(str(now)) if now is not None
             else dt.datetime.now()).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, location: str, mode: str = "overwrite",
                fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode).format(fmt)
    if fmt == "csv":
        writer = writer.option("header", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)


def stage(df: DataFrame, location: str) -> DataFrame:
    """Write `df` once and return the written table, cutting its lineage."""
    write_table(df, location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def record_run(spark: SparkSession, store: str, job: str, run_id: str,
               run_at: dt.datetime | str, location: str) -> None:
    """Register a finished run; the manifest row is the run's commit point."""
    row = spark.range(1).select(
        F.lit(job).alias("job"), F.lit(run_id).alias("run_id"),
        F.lit(str(run_at)).cast("timestamp_ntz").alias("run_at"),
        F.lit(location).alias("location"))
    write_table(row, f"{store}/_manifest", mode="append")


def completed_runs(spark: SparkSession, store: str, job: str) -> DataFrame:
    """Finished runs of a job, newest first."""
    return (spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/_manifest")
            .where(F.col("job") == job).orderBy(F.col("run_at").desc(), F.col("run_id").desc()))


def finished_locations(spark: SparkSession, store: str, job: str) -> list[str]:
    """Where a job's finished runs lie, in the order of their run ids; none in a new store."""
    try:
        runs = completed_runs(spark, store, job).select("run_id", "location").collect()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    return [r["location"] for r in sorted(runs)]


def intake_claims(spark: SparkSession, store: str) -> DataFrame:
    """The claims that finished intake runs accepted; each claim id was accepted once."""
    found = finished_locations(spark, store, "claims_intake")
    schema = T.StructType(S.CLAIMS.fields)
    if not found:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{run}/accepted" for run in found])


def claims_history_load(spark: SparkSession, claims: DataFrame, store: str,
                        buckets: B.Buckets = B.YEAR_BUCKETS) -> DataFrame:
    """Load the claim history into claim-year buckets; returns rows per bucket.

    History rows are kept as stored (repeats included) and skip admission.
    The summary is read from the written table.
    """
    location = f"{store}/claims"
    B.write_bucketed_claims(claims, location, mode="overwrite", buckets=buckets)
    return B.bucket_summary(B.read_bucketed_claims(spark, location))


def claims_intake(spark: SparkSession, t: Tables, store: str,
                  now: dt.datetime | str | None = None) -> DataFrame:
    """Admit submissions: accepted claims by year bucket, rejects in quarantine.

    All outputs lie under the run's own folder and count once the run is in the
    manifest, so a run that breaks off leaves nothing behind and a history load leaves
    them alone. Claims that an earlier run accepted are not decided again. Returns the
    decision per distinct claim_id, read from the written run.
    """
    run_id = new_run_id(now)
    run_dir = f"{store}/intake/run={run_id}"
    known = intake_claims(spark, store).select("claim_id")
    new = t.claim_submissions.join(known, "claim_id", "left_anti").select(
        t.claim_submissions.columns)
    decisions = stage(IN.admit_submissions(new, t.policies, t.adjusters), f"{run_dir}/decisions")
    accepted = IN.accepted_claims(decisions)
    write_table(accepted.select(*S.CLAIMS.fieldNames()), f"{run_dir}/accepted")
    B.write_bucketed_claims(accepted, f"{run_dir}/claims", mode="overwrite")
    write_table(IN.quarantined(decisions), f"{run_dir}/quarantine")
    record_run(spark, store, "claims_intake", run_id, now or dt.datetime.now(), run_dir)
    return decisions.select(*IN.DECISION_COLUMNS)


def latest_snapshot(spark: SparkSession, store: str) -> SN.Snapshot | None:
    """The claims that the last fraud, update or assignment run of a store left; none in a new store."""
    try:
        runs = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{store}/_manifest").where(
            F.col("job").isin("fraud_check_run", "claim_updates_apply", "claim_assignment"))
        last = runs.orderBy(F.desc("run_at"), F.desc("run_id")).first()
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return last and SN.find_snapshot(spark, last["location"])


def fraud_check_run(spark: SparkSession, t: Tables, store: str, now: dt.datetime | str,
                    base: SN.Snapshot | None = None) -> DataFrame:
    """The weekly fraud run over all open claims, published as one run (see `publish_fraud_run`).

    With `base`, the claims are those of that snapshot instead of `t.claims`, and its year
    buckets without a newly suspected claim are not written again.
    """
    largest_ids = (t.fraud_flags.agg(F.coalesce(F.max("flag_id"), F.lit(0))).first()[0],
                   t.audit_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0])
    claims = SN.read_snapshot(spark, base) if base else t.claims
    return publish_fraud_run(
        spark, store, now, FR.score(FR.scoring_candidates(claims, t.policies)), largest_ids,
        new_run_id(now), "fraud_check_run", None if base else distinct_claims(claims), base)


def publish_fraud_run(spark: SparkSession, store: str, now: dt.datetime | str, scored: DataFrame,
                      largest_ids: tuple[int, int], run_id: str, job: str,
                      arrived: DataFrame | None = None, base: SN.Snapshot | None = None,
                      earlier: DataFrame | None = None) -> DataFrame:
    """Flag the `scored` claims above the threshold and publish what follows from it.

    Writes the new flags, the claims snapshot with all rows of a flagged claim_id marked Fraud
    Suspected, the audit rows of the status changes and a summary with the largest flag and log
    ids so far; the manifest entry written last makes the run visible. Returns the new flags
    (with claim_date) read from the run.

    The snapshot holds the claims of `base` and those that `arrived` since; `earlier` are the
    flags of the runs before, which also mark arrived claims.
    """
    run_dir = f"{store}/fraud_runs/run={run_id}"
    max_flag, max_log = largest_ids
    flags = stage(FR.new_flags(scored, max_flag, now), f"{run_dir}/new_flags")
    suspects = new = flags.select("claim_id")
    if earlier is not None:
        suspects = suspects.unionByName(earlier.select("claim_id"))
    changed = SN.read_snapshot(spark, base or {}).join(new, "claim_id", "left_semi").where(
        ~F.col("status").eqNullSafe(S.FRAUD_SUSPECTED))
    if arrived is not None:
        changed = changed.unionByName(arrived) if base else arrived
    written = changed
    if base:
        written = SN.read_snapshot(spark, base, SN.bucket_names(changed))
        written = written.unionByName(arrived) if arrived is not None else written
    SN.write_snapshot(FR.mark_suspected(written, suspects), run_dir, base)
    marked = FR.mark_suspected(changed.join(suspects, "claim_id", "left_semi"), suspects)
    write_table(flags.select(*S.FRAUD_FLAGS.fieldNames()), f"{run_dir}/fraud_flags")
    audit = stage(FR.audit_rows(marked, max_log, now), f"{run_dir}/audit_log")
    counts = flags.agg(F.count(F.lit(1)).cast("bigint").alias("flagged"),
                       F.max("flag_id").alias("_f"))
    summary = counts.select(
        F.lit(str(now)).cast("timestamp_ntz").alias("run_at"), "flagged",
        F.coalesce(F.col("_f"), F.lit(max_flag)).cast("bigint").alias("max_flag_id"),
        F.coalesce(audit.agg(F.max("log_id")).scalar(), F.lit(max_log)).cast("bigint")
        .alias("max_log_id"))
    write_table(summary, f"{run_dir}/summary")
    record_run(spark, store, job, run_id, now, run_dir)
    return flags.select(*FR.FLAG_COLUMNS)


def run_tables(spark: SparkSession, t: Tables, run_dir: str) -> Tables:
    """The tables as they stand after a published fraud run: its claims snapshot,
    and flags and audit rows with the run's additions appended."""
    claims = SN.read_snapshot(spark, SN.find_snapshot(spark, run_dir))
    flags = t.fraud_flags.unionByName(
        spark.read.schema(S.FRAUD_FLAGS).parquet(f"{run_dir}/fraud_flags"))
    audit = t.audit_log.unionByName(
        spark.read.schema(S.AUDIT_LOG).parquet(f"{run_dir}/audit_log").select(*S.AUDIT_LOG.fieldNames()))
    return t.with_table("claims", claims).with_table("fraud_flags", flags).with_table(
        "audit_log", audit)


def claim_updates_apply(spark: SparkSession, t: Tables, store: str,
                        now: dt.datetime | str | None = None,
                        base: SN.Snapshot | None = None) -> DataFrame:
    """Apply the update feed: a new claims snapshot, its audit rows and a side report.

    With `base`, the claims are those of that snapshot instead of `t.claims`, and its year
    buckets without an updated claim are not written again. Returns the new snapshot read
    from the written run.
    """
    run_id = new_run_id(now)
    run_dir = f"{store}/claim_updates/run={run_id}"
    claims = written = SN.read_snapshot(spark, base) if base else t.claims
    if base:
        updated = claims.join(t.claim_updates.select("claim_id"), "claim_id", "left_semi")
        written = SN.read_snapshot(spark, base, SN.bucket_names(updated))
    snapshot = SN.write_snapshot(UP.apply_claim_updates(written, t.claim_updates), run_dir, base)
    write_table(UP.claim_update_audit(claims, t.claim_updates, t.audit_log), f"{run_dir}/audit_log")
    write_table(UP.ignored_updates(claims, t.claim_updates), f"{run_dir}/ignored_updates")
    record_run(spark, store, "claim_updates_apply", run_id, now or dt.datetime.now(), run_dir)
    return SN.read_snapshot(spark, snapshot)


def claim_assignment(spark: SparkSession, t: Tables, store: str,
                     now: dt.datetime | str | None = None,
                     base: SN.Snapshot | None = None) -> DataFrame:
    """Give open claims without an active adjuster a new one, and write a claims snapshot with them.

    With `base`, the claims are those of that snapshot instead of `t.claims`, and its year
    buckets without a newly assigned claim are not written again. Returns the assignments.
    """
    run_id = new_run_id(now)
    run_dir = f"{store}/claim_assignment/run={run_id}"
    claims = written = SN.read_snapshot(spark, base) if base else t.claims
    assigned = stage(AS.assign_claims(claims, t.policies, t.adjusters), f"{run_dir}/assigned")
    if base:
        written = SN.read_snapshot(spark, base, SN.bucket_names(assigned))
    SN.write_snapshot(AS.with_handlers(written, assigned), run_dir, base)
    record_run(spark, store, "claim_assignment", run_id, now or dt.datetime.now(), run_dir)
    return assigned


def snapshot_measures(spark: SparkSession, store: str, snapshot: SN.Snapshot,
                      by: Sequence[str] = (), now: dt.datetime | str | None = None) -> DataFrame:
    """The claim measures over a snapshot, from stored totals of its year buckets.

    Only buckets that no earlier call has added up are read: a bucket's folder never changes
    once written, so its totals stay right. `by` may name columns of `measures.TOTALS_BY`.
    """
    schema = T.StructType([T.StructField("location", T.StringType()), *M.claim_totals(
        SN.read_snapshot(spark, {}), M.TOTALS_BY).schema])

    def stored() -> DataFrame:
        found = finished_locations(spark, store, "measure_totals")
        totals = spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)
        return totals.where(F.col("location").isin(list(snapshot.values())))

    known = {r["location"] for r in stored().select("location").distinct().collect()}
    new = [folder for folder in snapshot.values() if folder not in known]
    if new:
        run_id = new_run_id(now)
        run_dir = f"{store}/measure_totals/run={run_id}"
        parts = [M.claim_totals(SN.read_snapshot(spark, {"": folder}), M.TOTALS_BY).select(
            F.lit(folder).alias("location"), "*") for folder in new]
        write_table(functools.reduce(DataFrame.unionByName, parts), run_dir)
        record_run(spark, store, "measure_totals", run_id, now or dt.datetime.now(), run_dir)
    # Two calls at once may both have added up a bucket; their totals are equal.
    return M.measures_of_totals(stored().distinct(), by)


def ultimate_losses(spark: SparkSession, t: Tables, store: str, through: dt.date | str,
                    now: dt.datetime | str | None = None) -> DataFrame:
    """Estimate what past quarters' losses will cost; writes the payments it rests on as well."""
    run_id = new_run_id(now)
    run_dir = f"{store}/ultimate_losses/run={run_id}"
    triangle = stage(RS.payment_triangle(t, through), f"{run_dir}/payments")
    estimate = stage(RS.ultimate_losses(triangle), f"{run_dir}/estimate")
    record_run(spark, store, "ultimate_losses", run_id, now or dt.datetime.now(), run_dir)
    return estimate


def fraud_rings(spark: SparkSession, t: Tables, store: str,
                now: dt.datetime | str | None = None) -> DataFrame:
    """Find rings of customers who share contact details; writes their members and totals."""
    run_id = new_run_id(now)
    run_dir = f"{store}/fraud_rings/run={run_id}"
    members = stage(INV.ring_members(t.customers), f"{run_dir}/members")
    rings = stage(INV.ring_totals(t, members), f"{run_dir}/rings")
    record_run(spark, store, "fraud_rings", run_id, now or dt.datetime.now(), run_dir)
    return rings


def fraud_outcome_model(spark: SparkSession, t: Tables, store: str,
                        now: dt.datetime | str | None = None) -> DataFrame:
    """Learn from reviewed flags; writes the weights and every open claim's fraud probability."""
    run_id = new_run_id(now)
    run_dir = f"{store}/fraud_outcome_model/run={run_id}"
    features = OM.rule_features(t)
    cases = stage(OM.reviewed_cases(features, t.fraud_flags), f"{run_dir}/reviewed_cases")
    model = OM.train(cases)
    write_table(OM.learned_weights(cases, model), f"{run_dir}/weights")
    found = stage(OM.fraud_probabilities(features, model), f"{run_dir}/probabilities")
    record_run(spark, store, "fraud_outcome_model", run_id, now or dt.datetime.now(), run_dir)
    return found


def integrity_check(spark: SparkSession, t: Tables, store: str,
                    now: dt.datetime | str | None = None) -> DataFrame:
    """Validate the six stored tables; writes the violations and per-rule counts."""
    run_id = new_run_id(now)
    run_dir = f"{store}/integrity/run={run_id}"
    report = stage(IG.integrity_report(t), f"{run_dir}/violations")
    write_table(IG.violation_counts(report), f"{run_dir}/violation_counts")
    record_run(spark, store, "integrity_report", run_id, now or dt.datetime.now(), run_dir)
    return report
