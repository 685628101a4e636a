"""Claim-year buckets, intake, update snapshots and exports: round trips and pruning."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from claimguard.operators import measures as M
from claimguard.plans import jobs as J
from claimguard.sources import buckets as B
from claimguard.sources import export as X
from claimguard.sources import snapshots as SN
from claimguard.sources.tables import load_tables
from conftest import data_dir
from fixtures import claim, customer, policy, tables
from oracle import assert_same_rows


def test_bucket_boundaries(spark):
    dates = [dt.date(2019, 5, 1), dt.date(2021, 12, 31), dt.date(2022, 1, 1),
             dt.date(2023, 7, 7), dt.date(2024, 12, 31), dt.date(2025, 1, 1), dt.date(2031, 2, 2)]
    df = spark.createDataFrame([(d,) for d in dates], "d date")
    got = [r["b"] for r in df.select(B.bucket_of("d").alias("b")).collect()]
    assert got == ["p2021", "p2021", "p2022", "p2023", "p2024", "pFuture", "pFuture"]
    assert B.buckets_for_range("2023-03-01", "2023-05-31") == ["p2023"]
    assert B.buckets_for_range("2021-06-01", "2022-02-01") == ["p2021", "p2022"]
    assert B.buckets_for_range("2024-12-31", "2026-01-01") == ["p2024", "pFuture"]
    assert B.year_buckets([2022, 2023, 2024, 2025]) == B.YEAR_BUCKETS
    older = B.year_buckets([1997, 1998, 1999, 2000])
    got = [r["b"] for r in df.select(B.bucket_of("d", older).alias("b")).collect()]
    assert got[:3] == ["pFuture", "pFuture", "pFuture"]
    assert B.buckets_for_range("1996-01-01", "1997-06-01", older) == ["p1996", "p1997"]


def test_history_load_keeps_every_row_and_range_read_prunes(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    summary = J.claims_history_load(spark, t.claims, scratch)
    assert summary.agg(F.sum("rows")).first()[0] == t.claims.count()
    read = B.read_claims_range(spark, f"{scratch}/claims", "2023-03-01", "2023-05-31")
    want = t.claims.where(F.col("claim_date").between("2023-03-01", "2023-05-31"))
    assert read.exceptAll(want).count() == 0 and want.exceptAll(read).count() == 0
    plan = read._jdf.queryExecution().executedPlan().toString()
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    assert "p2023" in partition_filters and "p2022" not in partition_filters
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "claim_date" in pushed


def test_intake_accepts_plus_rejects_equal_distinct_ids(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    decisions = J.claims_intake(spark, t, scratch)
    distinct_ids = t.claim_submissions.select("claim_id").distinct().count()
    assert decisions.count() == distinct_ids
    run = J.finished_locations(spark, scratch, "claims_intake")[0]
    accepted = B.read_bucketed_claims(spark, f"{run}/claims")
    quarantine = spark.read.parquet(f"{run}/quarantine")
    assert accepted.count() + quarantine.count() == distinct_ids
    assert accepted.where("status <> 'Pending' OR approved_amount <> 0 "
                          "OR resolution_date IS NOT NULL").count() == 0
    assert quarantine.where("reason IS NULL").count() == 0


def test_intake_twice_and_a_history_load_keep_every_claim_once(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    J.claims_intake(spark, t, scratch, "2025-01-02 00:00:00")
    once = J.intake_claims(spark, scratch).count()
    J.claims_intake(spark, t, scratch, "2025-01-01 00:00:00")
    J.claims_history_load(spark, t.claims, scratch)
    after = J.intake_claims(spark, scratch)
    assert after.count() == after.select("claim_id").distinct().count() == once > 0
    assert B.read_bucketed_claims(spark, f"{scratch}/claims").count() == t.claims.count()


def test_intake_reasons_in_order(spark):
    from claimguard.operators.intake import admit_submissions
    ts = dt.datetime(2024, 3, 1, 9, 0)
    sub = lambda cid, pid, adj=None, amount=10, ctype=" theft ", when=ts: (
        cid, pid, adj, dt.date(2024, 2, 1), dt.date(2024, 2, 2),
        None if amount is None else Decimal(amount), ctype, None, "web",
        when)
    t = tables(spark, [customer(1)],
               [policy(1, 1), policy(2, 1, status="expired"), policy(3, 1, status="Cancelled"),
                policy(4, 1, status=None)],
               submissions=[sub(1, 9), sub(2, 1, adj=77), sub(3, 2), sub(4, 3),
                            sub(5, 1, amount=None), sub(6, 1, ctype="Flood"), sub(7, 4),
                            sub(8, 1, ctype="Flood"),
                            sub(8, 1, ctype="FIRE", when=ts + dt.timedelta(days=1))])
    got = {r["claim_id"]: (r["decision"], r["reason"], r["claim_type"])
           for r in admit_submissions(t.claim_submissions, t.policies, t.adjusters).collect()}
    assert got == {
        1: ("rejected", "unknown policy", "Theft"),
        2: ("rejected", "unknown adjuster", "Theft"),
        3: ("rejected", "Cannot file claim on an expired policy.", "Theft"),
        4: ("rejected", "Cannot file claim on a cancelled policy.", "Theft"),
        5: ("rejected", "missing value", "Theft"),
        6: ("rejected", "bad claim_type", "Flood"),
        7: ("accepted", None, "Theft"),
        8: ("accepted", None, "Fire"),
    }


def test_updates_write_new_snapshot_and_side_report(spark, scratch):
    t = load_tables(spark, data_dir("odd"))
    snapshot = J.claim_updates_apply(spark, t, scratch)
    assert snapshot.count() == t.claims.dropDuplicates().count()
    run = J.completed_runs(spark, scratch, "claim_updates_apply").first()
    ignored = spark.read.parquet(f"{run['location']}/ignored_updates").first()
    assert ignored["ignored_updates"] > 0
    audit = spark.read.parquet(f"{run['location']}/audit_log")
    ids = audit.select("log_id")
    assert ids.distinct().count() == audit.count()
    assert audit.agg(F.min("log_id")).first()[0] > t.audit_log.agg(F.max("log_id")).first()[0]


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_export_round_trip(spark, scratch, fmt):
    t = load_tables(spark, data_dir("sf0.001"))
    published = X.export_reports(spark, t, scratch, fmt, "2025-01-01")
    rows = {r["dataset"]: r["rows"] for r in published.collect()}
    assert rows["claims"] == t.claims.count()
    assert set(rows) == {"executive_dashboard", "investigation_queue", "customer_360",
                         "claims", "policies", "customers"}
    for name, build in X.report_datasets(t, "2025-01-01").items():
        source = build()
        back = X.read_dataset(spark, f"{scratch}/{name}", fmt, source.schema)
        assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0


def test_restrict_delete_on_small_tables(spark):
    from claimguard.operators.integrity import restrict_delete
    t = tables(spark, [customer(1), customer(2)], [policy(10, 1), policy(11, 1)],
               [claim(5, 10), claim(5, 10), claim(6, 10, dt.date(2023, 7, 1)), claim(7, 99)])
    got = {(r["table_name"], r["record_id"]): (r["children"], r["deletable"])
           for r in restrict_delete(t).collect()}
    assert got == {("customers", 1): (2, False), ("customers", 2): (0, True),
                   ("policies", 10): (2, False), ("policies", 11): (0, True)}


def test_dashboard_refresh_and_view_catalog_match_sql(spark, scratch):
    from claimguard.plans import dashboard as PD
    from oracle import assert_same_rows
    folder = data_dir("sf0.001")
    t = load_tables(spark, folder)
    assert_same_rows(PD.dashboard_refresh(spark, t, scratch), PD.DASHBOARD_REFRESH_SQL, folder)
    assert_same_rows(PD.view_catalog(spark, t), PD.VIEW_CATALOG_SQL, folder)
    profile = spark.read.parquet(f"{scratch}/base/customer_360")
    assert spark.sql("SELECT count(*) AS n FROM customer_360").first()["n"] == profile.count()


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_claims_summary_called_in_sql_equals_the_report(spark, table_set):
    from pyspark.errors import SparkRuntimeException

    from claimguard.operators import reports as R
    from claimguard.plans import dashboard as PD
    from oracle import assert_same_rows
    folder = data_dir(table_set)
    t = load_tables(spark, folder)
    assert_same_rows(PD.claims_summary_calls(spark, t), R.CLAIMS_SUMMARY_CALLS_SQL, folder)
    called = spark.sql("SELECT * FROM claims_summary(DATE '2023-01-15', DATE '2024-03-01', 'AUTO')")
    report = R.claims_summary(t, "2023-01-15", "2024-03-01", "Auto")
    assert called.schema.simpleString() == report.schema.simpleString()
    assert sorted(called.collect()) == sorted(report.collect()) != []
    for nothing in ("NULL, DATE '2024-03-01', NULL", "DATE '2024-03-01', DATE '2023-03-01', 'Home'"):
        assert spark.sql(f"SELECT * FROM claims_summary({nothing})").count() == 0
    with pytest.raises(SparkRuntimeException, match="unknown policy type: boat"):
        spark.sql("SELECT * FROM claims_summary(DATE '1900-01-01', DATE '1900-01-02', 'boat')").collect()


def test_measures_read_only_buckets_not_yet_added_up(spark, scratch):
    """Stored totals give the same figures as all claims, and a new snapshot adds one bucket's."""
    t = load_tables(spark, data_dir("odd"))
    first = SN.write_snapshot(t.claims, f"{scratch}/a")
    by = ["month", "claim_type"]
    rows = lambda df: sorted(map(repr, df.collect()))
    all_of = lambda claims: M.measures_of_totals(M.claim_totals(claims, by), by)
    assert rows(J.snapshot_measures(spark, scratch, first, by)) == rows(all_of(t.claims))
    assert_same_rows(J.snapshot_measures(spark, scratch, first), M.KPI_MEASURES_SQL, data_dir("odd"))
    assert len(J.finished_locations(spark, scratch, "measure_totals")) == 1

    changed = SN.read_snapshot(spark, first, ["p2023"]).withColumn("status", F.lit("Fraud Suspected"))
    second = SN.write_snapshot(changed, f"{scratch}/b", first)
    assert rows(J.snapshot_measures(spark, scratch, second, by)) == rows(
        all_of(SN.read_snapshot(spark, second)))
    added = J.finished_locations(spark, scratch, "measure_totals")[-1]
    assert [r[0] for r in spark.read.parquet(added).select("location").distinct().collect()] == [second["p2023"]]
