"""Fraud rules at their boundaries, candidate selection and fraud-run invariants."""

from __future__ import annotations

import datetime as dt

import pytest

from claimguard.operators import fraud as FR
from claimguard.plans import jobs as J
from claimguard.sources.tables import load_tables
from conftest import data_dir
from fixtures import claim, customer, flag, policy, tables

START = dt.date(2023, 1, 1)

# (amount, claims on the policy, days after policy start, expected score)
RULE_CASES = [
    (7000.00, 2, 30, 0),
    (100.00, 1, 29, 25),
    (100.00, 3, 30, 35),
    (7000.01, 1, 30, 40),
    (100.00, 3, -5, 60),
    (7000.01, 2, 0, 65),
    (7000.01, 3, 30, 75),
    (7000.01, 3, 29, 100),
]


def _rule_tables(spark):
    customers, policies, claims = [customer(1)], [], []
    for i, (amount, count, days, _) in enumerate(RULE_CASES, start=1):
        policies.append(policy(i, 1, start=START, coverage=10000))
        cdate = START + dt.timedelta(days=days)
        claims.append(claim(i * 100, i, cdate, amount, status="Pending"))
        for k in range(1, count):
            claims.append(claim(i * 100 + k, i, dt.date(2024, 6, 1), 50, status="Approved"))
    return tables(spark, customers, policies, claims)


def test_rule_scores_at_their_boundaries(spark):
    scored = {r["claim_id"]: r for r in FR.score_claims(_rule_tables(spark)).collect()}
    for i, (_, _, _, expected) in enumerate(RULE_CASES, start=1):
        row = scored[i * 100]
        assert row["risk_score"] == expected, (i, row)
        assert row["flagged"] == (expected > 50)
        fired = [r.reason for r in FR.DEFAULT_RULES if r.reason in row["reasons"]]
        assert row["reasons"] == "; ".join(fired)
    assert set(scored) == {i * 100 for i in range(1, len(RULE_CASES) + 1)}


def test_candidates_count_closed_siblings_and_skip_null_status(spark):
    t = tables(spark, [customer(1)], [policy(1, 1, start=START)], [
        claim(10, 1, dt.date(2024, 1, 1), status="Pending"),
        claim(11, 1, dt.date(2024, 1, 2), status="Rejected"),
        claim(12, 1, dt.date(2024, 1, 3), status="Approved"),
        claim(13, 1, dt.date(2024, 1, 4), status=None),
        claim(10, 1, dt.date(2024, 1, 1), status="Pending"),  # an exact copy
    ])
    rows = FR.score_claims(t).collect()
    assert [r["claim_id"] for r in rows] == [10]
    assert rows[0]["claim_count"] == 4 and rows[0]["risk_score"] == 35


def test_reopened_claim_is_flagged_again(spark):
    t = tables(spark, [customer(1)], [policy(1, 1, start=START, coverage=100)],
               [claim(10, 1, START, amount=90, status="Pending")], flags=[flag(7, 10, 65)])
    flags = FR.fraud_check(t, "2025-01-05 02:00:00").flags.collect()
    assert [(f["flag_id"], f["claim_id"]) for f in flags] == [(8, 10)]


def test_fraud_run_publishes_and_second_run_changes_nothing(spark, scratch):
    t = load_tables(spark, data_dir("sf0.001"))
    now = "2025-01-05 02:00:00"
    flags = J.fraud_check_run(spark, t, scratch, now)
    n_flags = flags.count()
    assert n_flags > 0
    run = J.completed_runs(spark, scratch, "fraud_check_run").first()
    after = J.run_tables(spark, t, run["location"])
    audit = spark.read.parquet(f"{run['location']}/audit_log")
    marked = after.claims.where("status = 'Fraud Suspected'").join(
        flags.select("claim_id").distinct(), "claim_id", "left_semi")
    assert marked.count() >= n_flags
    assert audit.count() == marked.join(
        t.claims.where("status <> 'Fraud Suspected'").select("claim_id", "claim_date"),
        ["claim_id", "claim_date"], "left_semi").count()
    ids = [r["flag_id"] for r in flags.collect()]
    assert len(set(ids)) == len(ids) and min(ids) > t.fraud_flags.agg({"flag_id": "max"}).first()[0]
    again = J.fraud_check_run(spark, after, f"{scratch}/second", now)
    assert again.count() == 0


def test_threshold_is_strictly_above_fifty(spark):
    t = _rule_tables(spark)
    flagged = FR.score_claims(t, threshold=60).where("flagged").count()
    assert flagged == 3  # 65, 75 and 100


@pytest.mark.parametrize("policy_type", ["Boat", ""])
def test_claims_summary_rejects_unknown_type(spark, policy_type):
    from claimguard.operators.reports import claims_summary
    with pytest.raises(ValueError):
        claims_summary(_rule_tables(spark), "2023-01-01", "2024-12-31", policy_type)
