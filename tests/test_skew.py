"""Results stay exact when one key holds a third of the rows.

The tables here are made up for the test: one policy (and so one customer)
holds a third of all claims, one adjuster handles a third of them, and a third
of the claims rows are exact copies. Each query is compared with its
reference SQL over the same files.
"""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from claimguard.operators import analytics as A
from claimguard.operators import fraud as FR
from claimguard.operators import integrity as IG
from claimguard.operators import operations as O
from claimguard.operators import reports as R
from claimguard.sources.tables import load_tables
from fixtures import adjuster, claim, customer, flag, policy, tables
from oracle import assert_same_rows

STATUSES = ["Pending", "Under Review", "Approved", "Rejected", "Fraud Suspected", None]


def _skewed(spark, folder):
    rng = random.Random(11)
    customers = [customer(i, name=f"Person {i % 7}") for i in range(1, 41)]
    policies = [policy(i, 1 + (i % 40), ptype=["Auto", "Home", "Health", "Life"][i % 4],
                       start=dt.date(2020, 1, 1) + dt.timedelta(days=rng.randint(0, 900)),
                       coverage=rng.choice([0, 5000, 20000, 100000]))
                for i in range(1, 81)]
    claims, flags = [], []
    for cid in range(1, 601):
        hot = cid % 3 == 0
        pid = 1 if hot else rng.randint(1, 90)  # ids above 80 name no policy
        cdate = dt.date(2021, 1, 1) + dt.timedelta(days=rng.randint(0, 60 if hot else 1400))
        row = claim(cid, pid, cdate, rng.randint(1, 9000), rng.choice(STATUSES),
                    adjuster=1 if cid % 3 == 1 else rng.choice([2, 3, None]),
                    approved=rng.choice([0, 50, None]))
        claims.append(row)
        if cid % 3 == 2:
            claims.append(row)  # an exact copy
        if cid % 5 == 0:
            flags.append(flag(cid, cid, rng.choice([None, 20, 65, 90.5])))
    t = tables(spark, customers, policies, claims, flags,
               adjusters=[adjuster(1), adjuster(2), adjuster(3), adjuster(4)])
    for name in ("customers", "policies", "claims", "fraud_flags", "adjusters", "audit_log"):
        getattr(t, name).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return load_tables(spark, folder)


CASES = {
    "risk_leaderboard": (lambda t: A.risk_leaderboard(t), A.RISK_LEADERBOARD_SQL),
    "claim_velocity": (A.claim_velocity, A.CLAIM_VELOCITY_SQL),
    "policy_risk_quartiles": (A.policy_risk_quartiles, A.POLICY_RISK_QUARTILES_SQL),
    "adjuster_performance": (A.adjuster_performance, A.ADJUSTER_PERFORMANCE_SQL),
    "customer_360": (lambda t: R.customer_360(t), R.CUSTOMER_360_SQL),
    "executive_dashboard": (lambda t: R.executive_dashboard(t), R.EXECUTIVE_DASHBOARD_SQL),
    "score_claims": (lambda t: FR.score_claims(t), FR.SCORE_CLAIMS_SQL),
    "check_unique": (IG.check_unique, IG.CHECK_UNIQUE_SQL),
    "repeat_claimants": (lambda t: O.repeat_claimants(t, 30), O.REPEAT_CLAIMANTS_SQL),
}


@pytest.fixture(scope="module")
def skewed(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    return folder, _skewed(spark, folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_hot_keys_keep_results_exact(skewed, name):
    folder, t = skewed
    build, sql = CASES[name]
    assert_same_rows(build(t), sql, folder)


def test_a_hot_policy_is_split_in_the_scoring_join(spark, scratch):
    # Made-up claims: one policy has nearly all of them, in many files.
    rows = [claim(i, 1 if i % 50 else 2 + i // 50, amount=i % 97 + 1) for i in range(6000)]
    t = tables(spark, [customer(1)], [policy(i, 1) for i in range(1, 130)], rows)
    t.claims.repartition(16).write.parquet(f"{scratch}/claims")
    t = t.with_table("claims", spark.read.schema(t.claims.schema).parquet(f"{scratch}/claims"))
    small = {"spark.sql.autoBroadcastJoinThreshold": "-1",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        scored = FR.score_claims(t)
        scored.collect()
        assert "skew=true" in scored._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
