"""Auditing claim status changes as updates stream in.

Updates may arrive in any order, and an audit row tells the change from the claim's update
before, by seq. So a new update brings its own row and changes that of the update after it,
if that one came earlier; all other rows stay as they are. Each batch finds these two in the
order of all updates of the claims it touches, which no single task has to hold, and writes
only them. At read time the latest batch that wrote about an update decides, so the result
equals one pass in seq order.

Updates are kept by a hash of their claim, so a small batch opens few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from claimguard import schema as S
from claimguard.operators import updates as UP
from claimguard.operators.fraud import status_json
from claimguard.operators.ranking import lag_by
from claimguard.sources.tables import distinct_claims

#: Bits of a log id that number the rows of one batch: a million million rows, 8 million batches.
BATCH_BITS = 40
#: Groups of claims that updates are kept in.
GROUPS = 64
KEPT = T.StructType(S.CLAIM_UPDATES.fields + [
    T.StructField("batch_id", T.IntegerType()), T.StructField("claim_group", T.IntegerType())])


def claim_seeds(claims: DataFrame) -> DataFrame:
    """Each claim's state before its first update: the row with the later claim_date."""
    rows = distinct_claims(claims, "status", "approved_amount")
    return rows.groupBy("claim_id").agg(
        F.max_by(F.struct("status", "approved_amount"), "claim_date").alias("_s")).select(
        "claim_id", F.col("_s.status").alias("seed_status"),
        F.col("_s.approved_amount").alias("seed_approved"))


def _grouped(updates: DataFrame) -> DataFrame:
    return updates.withColumn("claim_group", F.pmod(F.xxhash64("claim_id"), F.lit(GROUPS)).cast("int"))


def _earlier_updates(spark: SparkSession, store: str, batch_id: int, new: DataFrame) -> DataFrame:
    """The updates that batches before this one kept, of the claims in `new`."""
    if batch_id == 0:
        return spark.createDataFrame([], S.CLAIM_UPDATES)
    groups = [r["claim_group"] for r in _grouped(new).select("claim_group").distinct().collect()]
    return spark.read.schema(KEPT).parquet(f"{store}/_updates").where(
        (F.col("batch_id") < batch_id) & F.col("claim_group").isin(groups)).join(
        new.select("claim_id"), "claim_id", "left_semi").select(*S.CLAIM_UPDATES.fieldNames())


def changed_steps(new: DataFrame, earlier: DataFrame, seeds: DataFrame) -> DataFrame:
    """The new updates and those that directly follow one, each with the state before it."""
    first = seeds.join(new.select("claim_id"), "claim_id", "left_semi").select(
        "claim_id", F.col("seed_status").alias("status"), F.col("seed_approved").alias("approved_amount"),
        F.lit(0).alias("_order"), F.lit(False).alias("_new"))
    steps = first.unionByName(earlier.withColumns({"_order": F.lit(1), "_new": F.lit(False)}).unionByName(
        new.withColumns({"_order": F.lit(1), "_new": F.lit(True)})), allowMissingColumns=True)
    ordered = lag_by(steps, ["claim_id"], [F.col("_order").asc(), F.col("seq").asc_nulls_first()],
                     ["status", "approved_amount", "_new"], prefix="_prev_")
    return ordered.where((F.col("_order") == 1) & (F.col("_new") | F.coalesce("_prev__new", F.lit(False))))


def audit_rows(steps: DataFrame) -> DataFrame:
    """Audit rows (without log_id) of the steps that change the status from one value to another."""
    return steps.where(F.col("_prev_status").isNotNull() & F.col("status").isNotNull()
                       & (F.col("_prev_status") != F.col("status"))).select(
        F.lit("claims").alias("table_name"), F.col("claim_id").alias("record_id"), "seq",
        F.lit("UPDATE").alias("action"), status_json("_prev_status", "_prev_approved_amount").alias("old_value"),
        status_json("status", "approved_amount", "resolution_date").alias("new_value"), "changed_by", "changed_at")


def start_audit_stream(spark: SparkSession, updates: DataFrame, claims: DataFrame,
                       audit_log: DataFrame, store: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start auditing a stream of claim updates into `store`; updates of unknown claims are dropped.

    Log ids are new and distinct: above the largest existing log_id, with the
    batch id in the high bits and the row's position in the low BATCH_BITS.
    """
    base = audit_log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
    # The seeds are computed once per start and read by every micro-batch, so a
    # batch does not re-aggregate the whole claims snapshot.
    seeds_dir = f"{store}/_seeds"
    seeds = claim_seeds(claims)
    seeds.write.mode("overwrite").parquet(seeds_dir)
    seeds = spark.read.schema(seeds.schema).parquet(seeds_dir)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = UP.distinct_updates(batch).join(seeds, "claim_id", "left_semi")
        earlier = _earlier_updates(spark, store, batch_id, arrived)
        kept = f"{store}/_updates/batch_id={batch_id}"
        _grouped(arrived.join(earlier.select(*UP.UPDATE_KEY), list(UP.UPDATE_KEY), "left_anti")).hint(
            "rebalance", "claim_group").write.mode("overwrite").partitionBy("claim_group").parquet(kept)
        new = spark.read.schema(KEPT).parquet(kept).select(*S.CLAIM_UPDATES.fieldNames())
        steps = changed_steps(new, earlier, seeds)
        staged = f"{store}/_steps/batch_id={batch_id}"
        steps.write.mode("overwrite").parquet(staged)
        steps = spark.read.schema(steps.schema).parquet(staged)
        steps.select(F.col("claim_id").alias("record_id"), "seq").write.mode("overwrite").parquet(
            f"{store}/audit_touched/batch_id={batch_id}")
        UP.number_audit_rows(audit_rows(steps), base + 1 + (batch_id << BATCH_BITS)).write.mode(
            "overwrite").parquet(f"{store}/audit/batch_id={batch_id}")

    writer = updates.writeStream.foreachBatch(write_batch).option(
        "checkpointLocation", f"{store}/_checkpoints/audit")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def audit_state(spark: SparkSession, store: str) -> DataFrame:
    """The audit rows in force: for each update, that of the latest batch that wrote about it."""
    key = ["record_id", "seq"]
    latest = spark.read.parquet(f"{store}/audit_touched").groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{store}/audit").join(latest, [*key, "batch_id"]).select(*UP.AUDIT_COLUMNS)


def _json_text(value: str) -> str:
    return f"coalesce(to_json({value})::VARCHAR, 'null')"


def _json_number(value: str) -> str:
    return f"coalesce(CAST({value} AS VARCHAR), 'null')"


# Reference SQL (DuckDB) for the audit rows after one pass over the whole feed,
# with JSON text as Spark writes it and log ids numbered in (record_id, seq) order.
CLAIM_AUDIT_STREAM_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM claims),
u AS (SELECT DISTINCT * FROM claim_updates),
s AS (SELECT * FROM (SELECT claim_id, status, approved_amount,
                            row_number() OVER (PARTITION BY claim_id ORDER BY claim_date DESC) AS rn
                     FROM c) WHERE rn = 1),
h AS (SELECT claim_id, NULL::BIGINT AS seq, status, approved_amount,
             NULL::DATE AS resolution_date, NULL::VARCHAR AS changed_by,
             NULL::TIMESTAMP AS changed_at, 0 AS o
      FROM s WHERE claim_id IN (SELECT claim_id FROM u)
      UNION ALL
      SELECT claim_id, seq, status, approved_amount, resolution_date, changed_by, changed_at, 1
      FROM u WHERE claim_id IN (SELECT claim_id FROM s)),
w AS (SELECT *, lag(status) OVER o AS ps, lag(approved_amount) OVER o AS pa
      FROM h WINDOW o AS (PARTITION BY claim_id ORDER BY o, seq)),
a AS (SELECT * FROM w WHERE o = 1 AND ps IS NOT NULL AND status IS NOT NULL AND ps <> status)
SELECT CAST((SELECT coalesce(max(log_id), 0) FROM audit_log)
            + row_number() OVER (ORDER BY claim_id, seq) AS BIGINT) AS log_id,
       'claims' AS table_name, claim_id AS record_id, seq, 'UPDATE' AS action,
       '{{"status":' || {_json_text('ps')} || ',"approved_amount":' || {_json_number('pa')}
         || '}}' AS old_value,
       '{{"status":' || {_json_text('status')} || ',"approved_amount":'
         || {_json_number('approved_amount')} || ',"resolution_date":'
         || coalesce('"' || CAST(resolution_date AS VARCHAR) || '"', 'null') || '}}' AS new_value,
       changed_by, changed_at
FROM a
"""
