"""The fraud outcome model finds the optimum that a plain solver finds, and needs both outcomes.

All claims, policies and reviews here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np

from claimguard.operators import outcome_model as OM
from claimguard.plans import jobs as J
from fixtures import claim, customer, flag, policy, tables

START = dt.date(2023, 1, 1)
TYPES = ["Theft", "Fire", "Other"]


def _tables(spark, outcomes=("Confirmed Fraud", "False Positive", "Under Review", None)):
    rng = random.Random(3)
    policies = [policy(i, 1, ["Auto", "Home"][i % 2], START, coverage=1000) for i in range(1, 60)]
    claims, flags = [], []
    for i in range(1, 200):
        row = claim(i, rng.randint(1, 65), START + dt.timedelta(days=rng.randint(-5, 90)),
                    rng.randint(400, 1000), rng.choice(["Pending", "Under Review", "Approved", None]),
                    ctype=rng.choice(TYPES))
        claims += [row] * rng.choice([1, 1, 2])
        for k in range(rng.choice([0, 1, 2])):
            flags.append(flag(2 * i + k, i, 60, rng.choice(outcomes)))
    return tables(spark, [customer(1)], policies, claims, flags), policies, claims, flags


def _expected(policies, claims, flags):
    """Probabilities by Newton's method over one row a claim."""
    owners, rows = {p[0]: p for p in policies}, list(dict.fromkeys(claims))
    count = {p: sum(c[1] == p for c in rows) for p in owners}
    rows = [c for c in rows if c[1] in owners]
    x = np.array([[1, c[5] > owners[c[1]][6] * 7 / 10, count[c[1]] >= 3,
                   (c[4] - START).days < 30, *[c[7] == t for t in TYPES],
                   *[owners[c[1]][2] == t for t in ("Auto", "Home")]] for c in rows], dtype=float)
    found = {i: {f[6] for f in flags if f[1] == i} for i in (c[0] for c in rows)}
    y = np.array([1 if "Confirmed Fraud" in found[c[0]] else 0 if "False Positive" in found[c[0]]
                  else -1 for c in rows])
    a, b, w = x[y >= 0], y[y >= 0], np.zeros(x.shape[1])
    ridge = 0.01 * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    for _ in range(50):
        p = 1 / (1 + np.exp(-a @ w))
        w -= np.linalg.solve(a.T @ (a * (p * (1 - p))[:, None]) / len(b) + ridge,
                             a.T @ (p - b) / len(b) + ridge @ w)
    return {(c[0], c[4]): v for c, v in zip(rows, 1 / (1 + np.exp(-x @ w)))
            if c[9] in ("Pending", "Under Review")}


def test_probabilities_are_those_of_the_optimum(spark, scratch):
    t, *rows = _tables(spark)
    found = J.fraud_outcome_model(spark, t, scratch).collect()
    want = _expected(*rows)
    assert len(found) == len(want) > 20
    for r in found:
        assert abs(r["fraud_probability"] - want[r["claim_id"], r["claim_date"]]) < 1e-4
    run = J.completed_runs(spark, scratch, "fraud_outcome_model").first()["location"]
    weights = {r["feature"]: r for r in spark.read.parquet(f"{run}/weights").collect()}
    assert [weights[name]["points"] for name in OM.FEATURES[:3]] == [40, 35, 25]
    assert weights["claim_type: Fire"]["weight"] is not None


def test_no_probability_without_both_outcomes(spark, scratch):
    t, *_ = _tables(spark, outcomes=("Confirmed Fraud", None))
    found = J.fraud_outcome_model(spark, t, scratch).collect()
    assert found and all(r["fraud_probability"] is None for r in found)
