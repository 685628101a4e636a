"""Continuous claim intake with the same decisions as bulk intake.

Each micro-batch is admitted with `admit_submissions` and written to the
accepted and quarantine sinks under a folder named by its batch id, so a
replayed batch replaces its own output and nothing is written twice. Both
sinks are keyed by claim_id at read time: a claim's latest version by
received_at, across all batches and both sinks, decides, so a correction
that arrives later replaces the earlier decision and a re-delivered copy
changes nothing. No watermark is set, because no late row may be dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from claimguard import schema as S
from claimguard.operators import intake as IN

ACCEPTED = "accepted"
QUARANTINE = "quarantine"


def start_intake_stream(spark: SparkSession, submissions: DataFrame, policies: DataFrame,
                        adjusters: DataFrame, store: str,
                        available_now: bool = True) -> StreamingQuery:
    """Start admitting a stream of submissions into the sinks under `store`.

    Progress is kept in `store/_checkpoints/intake`, so a restart resumes after
    the last finished batch.
    """
    def admit_batch(batch: DataFrame, batch_id: int) -> None:
        decisions = IN.admit_submissions(batch, policies, adjusters)
        decisions.write.mode("overwrite").parquet(f"{store}/_decisions/batch_id={batch_id}")
        written = spark.read.schema(decisions.schema).parquet(
            f"{store}/_decisions/batch_id={batch_id}")
        (written.where(F.col("decision") == "accepted").write.mode("overwrite")
         .parquet(f"{store}/{ACCEPTED}/batch_id={batch_id}"))
        (written.where(F.col("decision") == "rejected").write.mode("overwrite")
         .parquet(f"{store}/{QUARANTINE}/batch_id={batch_id}"))

    writer = (submissions.writeStream.foreachBatch(admit_batch)
              .option("checkpointLocation", f"{store}/_checkpoints/intake"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def intake_decisions(spark: SparkSession, store: str, schema) -> DataFrame:
    """The current decision per claim_id: its latest version across both sinks."""
    parts = []
    for sink in (ACCEPTED, QUARANTINE):
        try:
            parts.append(spark.read.schema(schema).parquet(f"{store}/{sink}"))
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
    if not parts:
        return spark.createDataFrame([], schema).select(*IN.DECISION_COLUMNS)
    rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    cols = [c for c in rows.columns if c != "claim_id"]
    latest = rows.groupBy("claim_id").agg(
        F.max_by(F.struct(*cols), F.struct("received_at", "batch_id")).alias("_d"))
    return latest.select("claim_id", *[F.col("_d")[c].alias(c) for c in cols]).select(
        *IN.DECISION_COLUMNS)


def decision_schema(spark: SparkSession):
    """Schema of the sink rows: a decision row plus the batch id folder."""
    empty = spark.createDataFrame([], S.CLAIM_SUBMISSIONS)
    probe = IN.admit_submissions(empty, spark.createDataFrame([], S.POLICIES),
                                 spark.createDataFrame([], S.ADJUSTERS))
    return probe.schema.add("batch_id", "long")
