"""Plan properties, planted integrity violations, approximate variants and edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimguard.operators import analytics as A
from claimguard.operators import dashboard as D
from claimguard.operators import fraud as FR
from claimguard.operators import integrity as IG
from claimguard.operators import reports as R
from claimguard.operators.investigation import ring_members
from claimguard.sources.tables import load_tables
from conftest import data_dir
from fixtures import TS, claim, customer, flag, policy, tables
from test_queries_match_sql import CASES

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                "FlatMapGroupsInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(CASES))
def test_no_python_in_plans(spark, name):
    build, _ = CASES[name]
    plan = _plan(build(load_tables(spark, data_dir("sf0.001"))))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_and_columns_reach_the_scan(spark):
    t = load_tables(spark, data_dir("sf0.001"))
    plan = _plan(R.claims_summary(t, "2023-01-01", "2024-12-31", "Auto"))
    claims_scan = [line for line in plan.splitlines() if "claims.parquet" in line][0]
    assert "claim_date" in claims_scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    read_schema = claims_scan.split("ReadSchema: ", 1)[1]
    assert "description" not in read_schema and "resolution_date" not in read_schema
    policy_scan = [line for line in plan.splitlines() if "policies.parquet" in line][0]
    assert "policy_type" in policy_scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]


def test_velocity_window_runs_per_policy_day_not_per_claim(spark):
    plan = _plan(A.claim_velocity(load_tables(spark, data_dir("sf0.001"))))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert windows and all("policy_id" in w for w in windows)


def test_planted_integrity_violations_found_once(spark):
    # Made-up rows with one planted violation of each kind.
    t = tables(
        spark,
        customers=[customer(1, email="Anna@Example.org"), customer(2, email="anna@example.org"),
                   customer(3, email=None), customer(4, email=None),
                   customer(5, name=None, email="x@y.z"), customer(5, email="ä@y.z")],
        policies=[policy(10, 1), policy(11, 99), policy(12, 2, ptype="boat")],
        claims=[claim(100, 10), claim(100, 10), claim(100, 10, dt.date(2023, 9, 9)),
                claim(101, 77), claim(102, 10, adjuster=None), claim(103, 10, adjuster=42),
                claim(104, 10, status="Lost")],
        flags=[flag(1, 100, 50), flag(1, 101, 60)],
    )
    report = {(r["table_name"], r["record_id"], r["rule"], r["column_name"]): r["rows"]
              for r in IG.integrity_report(t).collect()}
    assert report == {
        ("customers", 5, "not_null", "full_name"): 1,
        ("customers", 5, "unique", "customer_id"): 2,
        ("customers", 1, "unique", "email"): 2,
        ("customers", 2, "unique", "email"): 2,
        ("policies", 12, "domain", "policy_type"): 1,
        ("policies", 11, "foreign_key", "customer_id"): 1,
        ("claims", 100, "unique", "claim_id,claim_date"): 2,
        ("claims", 100, "unique", "claim_id"): 3,
        ("claims", 101, "foreign_key", "policy_id"): 1,
        ("claims", 103, "foreign_key", "adjuster_id"): 1,
        ("claims", 104, "domain", "status"): 1,
        ("fraud_flags", 1, "unique", "flag_id"): 2,
    }


def test_emails_collide_by_case_and_accents_only(spark):
    # Made-up addresses; those that only look alike are different addresses.
    emails = ["MÜLLER@a.de", "muller@a.de", "Straße@a.de", "STRASSE@A.DE", "max\u00b2@a.de", "max2@a.de",
              "\uff45va@a.de", "eva@a.de", "jo\u200b@a.de", "jo@a.de", " jo@a.de", None, None]
    t = tables(spark, [customer(i, email=e) for i, e in enumerate(emails)])
    assert {r["record_id"] for r in IG.check_unique(t).collect()} == {0, 1, 2, 3}
    rings = {r["customer_id"]: r["ring_id"] for r in ring_members(t.customers).collect()}
    assert rings == {0: 0, 1: 0, 2: 2, 3: 2, 9: 9, 10: 9}


def test_keys_are_counted_in_all_shuffle_partitions(spark):
    # Made-up rows, all there twice, so that every key shows in the task that counted it.
    t = tables(spark, [customer(i, email=f"{i}@a.de") for i in range(200)] * 2,
               [policy(i, 1) for i in range(200)] * 2, [claim(i, 1) for i in range(200)] * 2)
    found = IG._duplicates(t).withColumn("task", F.spark_partition_id()).collect()
    tasks = {}
    for r in found:
        tasks.setdefault((r["table_name"], r["column_name"]), set()).add(r["task"])
    assert {key: len(ids) for key, ids in tasks.items()} == dict.fromkeys([
        ("customers", "customer_id"), ("customers", "email"), ("policies", "policy_id"),
        ("claims", "claim_id"), ("claims", "claim_id,claim_date")], 8)


def test_executive_dashboard_approx_within_tolerance(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    exact = {r["policy_type"]: r for r in R.executive_dashboard(t).collect()}
    approx = {r["policy_type"]: r for r in R.executive_dashboard(t, approx=True).collect()}
    assert exact.keys() == approx.keys()
    for k, e in exact.items():
        a = approx[k]
        for col in ("active_policies", "total_claims"):
            tol = 1 if e[col] < 50 else 0.02 * e[col]
            assert abs(a[col] - e[col]) <= tol, (k, col, a[col], e[col])
        for col in ("total_claimed_eur", "total_payout_eur", "payout_ratio_pct", "fraud_cases",
                    "total_premiums_eur"):
            assert a[col] == e[col]


def test_policy_quartiles_approx_is_monotone_and_close(spark):
    t = load_tables(spark, data_dir("sf0.01"))
    exact = A.policy_risk_quartiles(t).select("policy_id", F.col("risk_quartile").alias("e"))
    approx = A.policy_risk_quartiles_approx(t)
    both = approx.join(exact, "policy_id")
    assert both.where(F.abs(F.col("risk_quartile") - F.col("e")) > 1).count() == 0
    ratio = F.try_divide(F.col("total_claimed"), F.col("coverage_amount"))
    rows = both.select(ratio.alias("r"), "risk_quartile").collect()
    known = sorted((r["r"], r["risk_quartile"]) for r in rows if r["r"] is not None)
    for (r1, q1), (r2, q2) in zip(known, known[1:]):
        assert q2 <= q1 or r1 == r2
    ties = {}
    for r, q in known:
        ties.setdefault(r, set()).add(q)
    assert all(len(qs) == 1 for qs in ties.values())
    assert all(r["risk_quartile"] == 4 for r in rows if r["r"] is None)


def test_cross_filter_on_claims_narrows_upward(spark):
    t = tables(spark, [customer(1), customer(2)], [policy(10, 1), policy(20, 2), policy(30, 9)],
               [claim(1, 10, amount=5000), claim(2, 20, amount=10), claim(3, 30, amount=9000)])
    kept = D.cross_filter(t, claims=F.col("claim_amount") > 1000)
    assert [r["claim_id"] for r in kept.claims.collect()] == [1]
    assert [r["policy_id"] for r in kept.policies.collect()] == [10]
    assert [r["customer_id"] for r in kept.customers.collect()] == [1]


def test_audit_history_reads_missing_and_null_fields(spark):
    rows = [
        (1, "claims", 7, "UPDATE", '{"status": "Pending", "approved_amount": 0.00}',
         '{"status": "Approved", "approved_amount": 12.50, "resolution_date": "2024-02-01"}',
         "SYSTEM", TS),
        (2, "claims", 7, "DELETE", '{"status": null}', None, "SYSTEM", TS),
        (3, "claims", 7, "INSERT", None, '{"status": "Pending"}', "SYSTEM",
         dt.datetime(2023, 1, 1)),
        (4, "policies", 7, "UPDATE", None, None, "SYSTEM", TS),
    ]
    t = tables(spark, audit=rows)
    got = [(r["log_id"], r["change_no"], r["old_status"], r["new_status"], r["new_approved_amount"],
            r["new_resolution_date"]) for r in FR.audit_history(t.audit_log).orderBy(
                "change_no").collect()]
    from decimal import Decimal
    assert got == [(3, 1, None, "Pending", None, None),
                   (1, 2, "Pending", "Approved", Decimal("12.50"), dt.date(2024, 2, 1)),
                   (2, 3, None, None, None, None)]


def test_fan_out_and_empty_sides(spark):
    t = tables(spark, [customer(1), customer(2), customer(3, name="Test Person")],
               [policy(10, 1, premium=100), policy(11, 1, premium=50), policy(20, 2)],
               [claim(1, 10, amount=1000, status="Fraud Suspected"),
                claim(2, 10, dt.date(2023, 7, 1), 500)],
               flags=[flag(1, 1, 90), flag(2, 1, 70)])
    c360 = {r["customer_id"]: r for r in R.customer_360(t).collect()}
    one = c360[1]
    assert one["total_policies"] == 2 and one["total_claims"] == 2
    assert one["lifetime_claimed_eur"] == 2500  # claim 1 counted once per flag
    assert one["lifetime_premiums_eur"] == 100 * 3 + 50  # once per joined row
    assert one["fraud_flags_count"] == 2 and one["customer_risk_tier"] == "CRITICAL"
    assert c360[3]["total_policies"] == 0 and c360[3]["lifetime_premiums_eur"] is None
    assert c360[3]["customer_risk_tier"] == "LOW"
    fixed = {r["customer_id"]: r for r in R.customer_360(t, corrected=True).collect()}
    assert fixed[1]["lifetime_claimed_eur"] == 1500 and fixed[1]["lifetime_premiums_eur"] == 150
    assert fixed[1]["fraud_flags_count"] == 1


def test_defaults_fill_only_omitted_columns(spark):
    from claimguard.sources.tables import with_defaults
    rows = spark.createDataFrame([(1, 10, None)], "claim_id long, policy_id long, status string")
    row = with_defaults("claims", rows, "2025-01-05 02:00:00").first()
    assert row["status"] is None  # an explicit null stays null
    assert row["approved_amount"] == 0 and row["resolution_date"] is None
    flag_row = with_defaults("fraud_flags", spark.createDataFrame([(5, 1)], "flag_id long, claim_id long"),
                             "2025-01-05 02:00:00").first()
    assert flag_row["review_outcome"] == "Under Review"
    assert flag_row["flagged_at"] == dt.datetime(2025, 1, 5, 2, 0)


def test_assign_ids_above_current_maximum(spark):
    from claimguard.operators.ranking import assign_ids
    existing = spark.createDataFrame([(7,), (3,)], "flag_id long")
    rows = spark.createDataFrame([(30,), (10,), (20,)], "claim_id long")
    got = [(r["claim_id"], r["flag_id"]) for r in
           assign_ids(rows, existing, "flag_id", [F.col("claim_id")]).orderBy("claim_id").collect()]
    assert got == [(10, 8), (20, 9), (30, 10)]


def test_snapshot_audit_and_strict_admission(spark):
    before = tables(spark, [customer(1)], [policy(1, 1), policy(2, 1, status="Expired")],
                    [claim(1, 1, status="Pending"), claim(2, 1, status=None),
                     claim(3, 1, status="Approved", approved=10)])
    after = tables(spark, claims=[claim(1, 1, status="Fraud Suspected"),
                                  claim(2, 1, status="Rejected"),
                                  claim(3, 1, status="Approved", approved=99)])
    audit = FR.audit_status_changes(before.claims, after.claims, before.audit_log,
                                    "2025-01-05 02:00:00").collect()
    assert [(r["record_id"], r["log_id"]) for r in audit] == [(1, 1)]
    assert '"status":"Pending"' in audit[0]["old_value"]
    # A made-up submission on the expired policy.
    subs = spark.createDataFrame(
        [(9, 2, None, dt.date(2024, 1, 1), dt.date(2024, 1, 2), None, "Theft", None, "web", TS)],
        before.claim_submissions.schema)
    with pytest.raises(IG.AdmissionError, match="expired policy"):
        IG.admit_claims(subs, before.policies, strict=True)


def test_queue_and_profiles_narrow_each_other(spark):
    t = tables(spark, [customer(1), customer(2)], [policy(10, 1), policy(20, 2)],
               [claim(1, 10, status="Fraud Suspected"), claim(2, 20, status="Fraud Suspected")],
               flags=[flag(1, 1, 90), flag(2, 2, 50)])
    queue, profiles = R.investigation_queue(t, "2025-01-01"), R.customer_360(t)
    q, p = D.link_queue_and_profiles(queue, profiles, t, queue_filter=F.col("risk_score") >= 80)
    assert [r["claim_id"] for r in q.collect()] == [1]
    assert [r["customer_id"] for r in p.collect()] == [1]
    q, p = D.link_queue_and_profiles(queue, profiles, t,
                                     profile_filter=F.col("customer_id") == 2)
    assert [r["claim_id"] for r in q.collect()] == [2]


def test_measures_under_grouping_and_filters(spark):
    from claimguard.operators.measures import kpi_measures_by_type, measures
    t = load_tables(spark, data_dir("sf0.001"))
    by_type = measures(t, ["total_claims", "fraud_rate_pct"], by=["policy_type"])
    full = kpi_measures_by_type(t).groupBy("policy_type").agg(
        F.sum("total_claims").alias("n"), F.sum("fraud_cases").alias("f"))
    got = {r["policy_type"]: r for r in by_type.collect()}
    for r in full.collect():
        assert got[r["policy_type"]]["total_claims"] == r["n"]
        assert abs(got[r["policy_type"]]["fraud_rate_pct"] - 100.0 * r["f"] / r["n"]) < 1e-9
    auto = measures(t, ["total_claims"], policy_filters=F.col("policy_type") == "Auto").first()
    assert auto["total_claims"] == got["Auto"]["total_claims"]
    empty = measures(t, ["total_claims", "fraud_rate_pct", "payout_ratio_pct"],
                     filters=F.col("claim_amount") < 0).first()
    assert (empty["total_claims"], empty["fraud_rate_pct"], empty["payout_ratio_pct"]) == (0, 0.0, 0.0)
    with pytest.raises(ValueError):
        measures(t, ["no_such_measure"])


def test_range_ends_empty_types_zero_coverage_and_gaps(spark):
    from claimguard.operators import measures as M
    t = tables(spark, [customer(1)],
               [policy(1, 1, ptype="Auto", coverage=0), policy(2, 1, ptype="Life", premium=70),
                policy(3, 1, ptype="Home", coverage=1000)],
               [claim(1, 1, dt.date(2023, 1, 1), 10), claim(2, 1, dt.date(2024, 12, 31), 20),
                claim(3, 1, dt.date(2022, 12, 31), 40), claim(4, 3, dt.date(2023, 5, 5), 500,
                                                             status="Fraud Suspected")])
    summary = {(r["policy_type"], r["claim_type"]): r["total_claims"]
               for r in R.claims_summary(t, "2023-01-01", "2024-12-31").collect()}
    assert summary == {("Auto", "Theft"): 2, ("Home", "Theft"): 1}
    dash = {r["policy_type"]: r for r in R.executive_dashboard(t).collect()}
    life = dash["Life"]
    assert (life["total_claims"], life["total_claimed_eur"], life["payout_ratio_pct"],
            life["fraud_rate_pct"], life["total_premiums_eur"]) == (0, None, None, None, 70)
    quart = {r["policy_id"]: r for r in A.policy_risk_quartiles(t).collect()}
    assert quart[1]["claim_to_coverage_pct"] is None and quart[1]["risk_quartile"] == 3
    assert quart[3]["risk_quartile"] == 1 and quart[3]["claim_to_coverage_pct"] == 50
    trend = [(r["month"], r["rolling_3m_claim_count"]) for r in
             A.monthly_trend(t).orderBy("month").collect()]
    assert [m for m, _ in trend] == ["2022-12", "2023-01", "2023-05", "2024-12"]
    assert [float(c) for _, c in trend] == [1.0, 1.0, 1.0, 1.0]
    empty = tables(spark)
    assert [tuple(r) for r in M.last_month_fraud(empty).collect()] == [(None, 0)]
    kpi = M.kpi_measures(empty).first()
    assert (kpi["total_claims"], kpi["fraud_rate_pct"], kpi["payout_ratio_pct"],
            kpi["avg_claim_eur"], kpi["revenue_at_risk_eur"]) == (0, 0.0, 0.0, None, None)
