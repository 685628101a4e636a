"""Incremental fraud runs over a stream of arriving claims.

A new claim can push an older open claim over the threshold, but only one of the same
policy. So each micro-batch scores the open claims of the policies it brings claims for,
with all of their claims stored so far, and leaves the rest alone. Arrived claims are kept
by a hash of their policy, so a small batch opens few files, and year buckets of the claims
snapshot that no claim changes are taken over from the run before.

Every batch is published as one fraud run keyed by its batch id; a batch whose run is
already in the manifest is skipped, so a replay adds nothing. A claims row that an earlier
run flagged is no candidate any more, so none is flagged twice.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimguard import schema as S
from claimguard.operators import fraud as FR
from claimguard.plans import jobs as J
from claimguard.sources import snapshots as SN
from claimguard.sources.tables import Tables, distinct_claims

JOB = "fraud_check_stream"
ARRIVED = T.StructType(S.CLAIMS.fields + [T.StructField("policy_group", T.IntegerType())])
FLAGS = ("flag_id bigint, claim_id bigint, claim_date date, flag_reason string, "
         "risk_score decimal(5,2), flagged_at timestamp_ntz, reviewed_by bigint, "
         "review_outcome string")


#: Groups of policies that arrived claims are kept in.
GROUPS = 64


def _grouped(claims: DataFrame) -> DataFrame:
    return claims.withColumn("policy_group", F.pmod(F.xxhash64("policy_id"), F.lit(GROUPS)).cast("int"))


def _same_policies(spark: SparkSession, runs: list[str], rows: DataFrame) -> DataFrame:
    """The claims that earlier runs kept, as they arrived, of the policies of `rows`."""
    if not runs:
        return spark.createDataFrame([], S.CLAIMS)
    groups = [r["policy_group"] for r in _grouped(rows).select("policy_group").distinct().collect()]
    kept = [spark.read.schema(ARRIVED).parquet(f"{run}/arrived") for run in runs]
    return reduce(DataFrame.unionByName, kept).where(F.col("policy_group").isin(groups)).join(
        rows.select("policy_id"), "policy_id", "left_semi").select(*S.CLAIMS.fieldNames())


def start_fraud_stream(spark: SparkSession, claims: DataFrame, t: Tables, store: str,
                       now: dt.datetime | str, available_now: bool = True) -> StreamingQuery:
    """Start incremental fraud runs; `t` supplies policies and the starting flags and audit log.

    The manifest lists one row per finished run (never per claim), so reading it on
    the driver stays small; the first run takes its id bases from `t`, later runs from
    the summary of the last batch.
    """
    def run_batch(batch: DataFrame, batch_id: int) -> None:
        run_id = f"batch-{batch_id:012d}"
        runs = J.finished_locations(spark, store, JOB)
        here = f"{store}/fraud_runs/run={run_id}"
        if here in runs:
            return
        rows = distinct_claims(batch).select(*S.CLAIMS.fieldNames())
        stored = _same_policies(spark, runs, rows)
        _grouped(rows.join(stored.select(*S.CLAIM_KEY), list(S.CLAIM_KEY), "left_anti")).hint(
            "rebalance", "policy_group").write.mode("overwrite").partitionBy("policy_group").parquet(
            f"{here}/arrived")
        arrived = spark.read.schema(ARRIVED).parquet(f"{here}/arrived").select(*S.CLAIMS.fieldNames())
        scored = FR.score(FR.scoring_candidates(stored.unionByName(arrived), t.policies))
        if runs:
            summary = spark.read.parquet(f"{runs[-1]}/summary").first()
            largest = (summary["max_flag_id"], summary["max_log_id"])
            base, earlier = SN.find_snapshot(spark, runs[-1]), stream_flags(spark, store)
            scored = scored.join(earlier.select(*S.CLAIM_KEY), list(S.CLAIM_KEY), "left_anti")
        else:
            largest = (t.fraud_flags.agg(F.coalesce(F.max("flag_id"), F.lit(0))).first()[0],
                       t.audit_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0])
            base = earlier = None
        J.publish_fraud_run(spark, store, now, scored, largest, run_id, JOB, arrived, base, earlier)

    writer = (claims.writeStream.foreachBatch(run_batch)
              .option("checkpointLocation", f"{store}/_checkpoints/fraud"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_flags(spark: SparkSession, store: str) -> DataFrame:
    """All flags raised by the finished runs, with the claim date of the flagged row."""
    runs = J.finished_locations(spark, store, JOB)
    if not runs:
        return spark.createDataFrame([], FLAGS)
    return spark.read.schema(FLAGS).parquet(*[f"{run}/new_flags" for run in runs])
