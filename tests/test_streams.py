"""Streams equal their batch jobs, whatever the batch split and order, across restarts."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimguard.operators import fraud as FR
from claimguard.operators import intake as IN
from claimguard.operators import updates as UP
from claimguard.plans import jobs as J
from claimguard.sources import snapshots as SN
from claimguard.sources.tables import load_tables, stream_table
from claimguard.streaming import audit as SA
from claimguard.streaming import fraud as SF
from claimguard.streaming import intake as SI
from conftest import data_dir
from fixtures import claim, customer, policy, tables


def _land(df, folder, name, chunk_col, chunks, order):
    """Write `df` as one file per chunk of `chunk_col`, landing chunks in `order`."""
    bounded = df.withColumn("_chunk", F.ntile(chunks).over(Window.orderBy(chunk_col)))
    target = os.path.join(folder, f"{name}.parquet")
    for i, k in enumerate(order):
        part = bounded.where(F.col("_chunk") == k + 1).drop("_chunk").coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(target, f"chunk{i:03d}"))


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_intake_stream_equals_bulk_intake_across_restarts(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    src, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    _land(t.claim_submissions, src, "claim_submissions", "received_at", 4, [3, 1])
    for _ in range(2):  # the second start finds nothing new and must change nothing
        SI.start_intake_stream(spark, stream_table(spark, src, "claim_submissions", 1),
                               t.policies, t.adjusters, store).awaitTermination()
    _land(t.claim_submissions, os.path.join(scratch, "src2"), "claim_submissions",
          "received_at", 4, [0, 2])
    for name in os.listdir(os.path.join(scratch, "src2", "claim_submissions.parquet")):
        os.rename(os.path.join(scratch, "src2", "claim_submissions.parquet", name),
                  os.path.join(src, "claim_submissions.parquet", "late-" + name))
    SI.start_intake_stream(spark, stream_table(spark, src, "claim_submissions", 1),
                           t.policies, t.adjusters, store).awaitTermination()
    got = SI.intake_decisions(spark, store, SI.decision_schema(spark))
    want = IN.admit_submissions(t.claim_submissions, t.policies, t.adjusters).select(
        *IN.DECISION_COLUMNS)
    assert got.count() == t.claim_submissions.select("claim_id").distinct().count()
    assert _same(got, want)


def _parsed(df):
    old = F.from_json("old_value", "status string, approved_amount decimal(12,2)")
    new = F.from_json("new_value",
                      "status string, approved_amount decimal(12,2), resolution_date date")
    return df.select("record_id", "seq", "action", old["status"], old["approved_amount"],
                     new["status"], new["approved_amount"], new["resolution_date"],
                     "changed_by", "changed_at")


def test_audit_stream_with_late_lower_seq_equals_one_pass(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    src, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    # Highest sequence numbers land first, so later batches reshape earlier rows.
    _land(t.claim_updates, src, "claim_updates", "seq", 3, [2, 1, 0])
    SA.start_audit_stream(spark, stream_table(spark, src, "claim_updates", 1), t.claims,
                          t.audit_log, store).awaitTermination()
    got = SA.audit_state(spark, store)
    want = UP.update_audit_rows(t.claims, t.claim_updates)
    assert _same(_parsed(got), _parsed(want))
    ids = got.select("log_id")
    assert ids.distinct().count() == got.count()
    assert got.agg(F.min("log_id")).first()[0] > t.audit_log.agg(F.max("log_id")).first()[0]


def test_an_update_rewrites_its_neighbour_only(spark, scratch):
    # Made-up updates: one claim with a long history gets a late one in its middle.
    t = tables(spark, [customer(1)], [policy(1, 1)], [claim(1, 1)])
    at = dt.datetime(2024, 1, 1)
    row = lambda seq, status: (1, seq, status, None, None, "ann", at, at)
    history = [row(2 * i, ("Approved", "Under Review")[i % 2]) for i in range(1, 1001)]
    src, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    for part in (history, [row(501, "Approved"), row(500, "Approved")]):
        spark.createDataFrame(part, t.claim_updates.schema).coalesce(1).write.mode("append").parquet(
            os.path.join(src, "claim_updates.parquet"))
        SA.start_audit_stream(spark, stream_table(spark, src, "claim_updates"), t.claims, t.audit_log,
                              store).awaitTermination()
    written = spark.read.parquet(f"{store}/audit_touched").where("batch_id = 1").select("seq").collect()
    assert sorted(r["seq"] for r in written) == [501, 502]
    everything = spark.createDataFrame(history + [row(501, "Approved")], t.claim_updates.schema)
    assert _same(_parsed(SA.audit_state(spark, store)), _parsed(UP.update_audit_rows(t.claims, everything)))


def test_fraud_stream_flags_the_same_claims_as_one_run(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    src, store = os.path.join(scratch, "src"), os.path.join(scratch, "store")
    _land(t.claims, src, "claims", "claim_date", 3, [0, 1])
    now = "2025-01-05 02:00:00"
    SF.start_fraud_stream(spark, stream_table(spark, src, "claims", 1), t, store,
                          now).awaitTermination()
    _land(t.claims, os.path.join(scratch, "src2"), "claims", "claim_date", 3, [2])
    for name in os.listdir(os.path.join(scratch, "src2", "claims.parquet")):
        os.rename(os.path.join(scratch, "src2", "claims.parquet", name),
                  os.path.join(src, "claims.parquet", "late-" + name))
    SF.start_fraud_stream(spark, stream_table(spark, src, "claims", 1), t, store,
                          now).awaitTermination()
    got = SF.stream_flags(spark, store)
    once = FR.fraud_check(t, now).flags
    key = ["claim_id", "claim_date"]
    assert got.count() == got.select(*key).distinct().count()
    assert _same(got.select(*key), once.select(*key))
    both = got.alias("g").join(once.alias("o"), key)
    assert both.where(F.col("g.risk_score") > F.col("o.risk_score")).count() == 0
    assert both.where(F.col("g.risk_score") <= 50).count() == 0
    rule_points = {r.reason: r.points for r in FR.DEFAULT_RULES}
    for row in got.select("flag_reason", "risk_score").distinct().collect():
        assert sum(rule_points[x] for x in row["flag_reason"].split("; ")) == row["risk_score"]


def test_audit_stream_in_one_batch_matches_sql(spark, scratch):
    from oracle import assert_same_rows
    folder = data_dir("odd")
    t = load_tables(spark, folder)
    store = os.path.join(scratch, "store")
    SA.start_audit_stream(spark, stream_table(spark, folder, "claim_updates"), t.claims,
                          t.audit_log, store).awaitTermination()
    assert_same_rows(SA.audit_state(spark, store), SA.CLAIM_AUDIT_STREAM_SQL, folder)


def test_fraud_stream_with_a_claim_id_on_two_dates_equals_one_run(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    first = FR.fraud_check(t, "2025-01-05 02:00:00").flags.orderBy("flag_id").first()
    row = t.claims.where((F.col("claim_id") == first["claim_id"])
                         & (F.col("claim_date") == first["claim_date"])).limit(1)
    # Made up for the test: the flagged claim filed again a day and two days later.
    again = row.withColumn("claim_date", F.date_add("claim_date", 1))
    late = row.withColumn("claim_date", F.date_add("claim_date", 2))
    rest = t.claims.unionByName(again)
    t = t.with_table("claims", rest.unionByName(late))
    store = os.path.join(scratch, "store")
    # The last batch brings the late row; run times go backwards.
    for part, now in ((rest, "2025-01-05 02:00:00"), (late, "2025-01-01 02:00:00")):
        folder = os.path.join(scratch, "src", "claims.parquet")
        part.coalesce(1).write.mode("append").parquet(folder)
        SF.start_fraud_stream(spark, stream_table(spark, os.path.join(scratch, "src"), "claims", 9),
                              t, store, now).awaitTermination()
    once = os.path.join(scratch, "once")
    J.fraud_check_run(spark, t, once, "2025-01-05 02:00:00")
    key = ["claim_id", "claim_date"]
    run = J.finished_locations(spark, once, "fraud_check_run")[0]
    runs = J.finished_locations(spark, store, SF.JOB)
    assert len(runs) == 2
    assert _same(SF.stream_flags(spark, store).select(*key),
                 spark.read.parquet(f"{run}/new_flags").select(*key))
    status = [*key, "status"]
    assert _same(SN.read_snapshot(spark, SN.find_snapshot(spark, runs[-1])).select(*status),
                 SN.read_snapshot(spark, SN.find_snapshot(spark, run)).select(*status))
    change = ["record_id", "old_value", "new_value"]
    assert _same(spark.read.parquet(*[f"{r}/audit_log" for r in runs]).select(*change),
                 spark.read.parquet(f"{run}/audit_log").select(*change))


def test_a_small_batch_scores_its_policies_and_writes_their_buckets_only(spark, scratch, monkeypatch):
    # Made-up claims: the third one of policy 1 makes its older claims suspicious, too.
    day = dt.date
    old, new = (day(2022, 3, 1), day(2022, 4, 1)), (day(2024, 3, 1), day(2024, 4, 1))
    t = tables(spark, [customer(1)], [policy(p, 1, start=day(2021, 1, 1)) for p in (1, 2, 3)],
               [claim(1, 1, old[0], amount=9000), claim(2, 1, old[1]), claim(3, 2, day(2023, 5, 5), amount=9000),
                claim(4, 3, new[0]), claim(5, 3, day(2021, 5, 5))])
    third, store, scored = claim(6, 1, new[1], amount=9000), os.path.join(scratch, "store"), []
    late = spark.createDataFrame([third], t.claims.schema)
    monkeypatch.setattr(FR, "score", lambda rows, score=FR.score: scored.append(rows) or score(rows))
    for part in (t.claims, late):
        part.coalesce(1).write.mode("append").parquet(os.path.join(scratch, "src", "claims.parquet"))
        SF.start_fraud_stream(spark, stream_table(spark, os.path.join(scratch, "src"), "claims"), t, store,
                              "2025-01-05 02:00:00").awaitTermination()
    assert {r["claim_id"] for r in SF.stream_flags(spark, store).collect()} == {1, 6}
    assert {r["policy_id"] for r in scored[1].collect()} == {1}
    first, second = (SN.find_snapshot(spark, r) for r in J.finished_locations(spark, store, SF.JOB))
    assert {b for b in second if second[b] != first[b]} == {"p2022", "p2024"}
    assert SN.read_snapshot(spark, second).count() == 6


def test_runs_on_a_snapshot_write_only_changed_buckets(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    J.fraud_check_run(spark, t, scratch, "2025-01-05 02:00:00")
    first = J.latest_snapshot(spark, scratch)
    # Made up for the test: only updates of claims of 2022 have arrived.
    ids = t.claims.groupBy("claim_id").agg(F.min("claim_date").alias("a"), F.max("claim_date").alias("b")).where(
        "year(a) = 2022 AND year(b) = 2022")
    few = t.with_table("claim_updates", t.claim_updates.join(ids, "claim_id", "left_semi").select(
        t.claim_updates.columns))
    got = J.claim_updates_apply(spark, few, scratch, "2025-01-06 02:00:00", first)
    second = J.latest_snapshot(spark, scratch)
    assert {b for b in second if second[b] != first[b]} == {"p2022"}
    assert _same(got, UP.apply_claim_updates(SN.read_snapshot(spark, first), few.claim_updates))
    whole = os.path.join(scratch, "whole")
    again = few.with_table("claims", got)
    now = "2025-01-07 02:00:00"
    assert _same(J.fraud_check_run(spark, again, scratch, now, second), J.fraud_check_run(spark, again, whole, now))
    assert _same(SN.read_snapshot(spark, J.latest_snapshot(spark, scratch)),
                 SN.read_snapshot(spark, J.latest_snapshot(spark, whole)))
