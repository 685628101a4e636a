"""Waiting claims go to allowed adjusters, and no other way gives more even loads."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest

from claimguard.operators import assignment as AS
from claimguard.plans import jobs as J
from claimguard.sources import snapshots as SN
from claimguard.sources.tables import load_tables
from conftest import data_dir
from fixtures import claim, policy, tables


def _squares(loads, shares):
    return sum((load + shares.get(a, 0)) ** 2 for a, load in loads.items())


def test_shares_are_as_even_as_any():
    draw = random.Random(5)
    for _ in range(400):
        general = {i: draw.randrange(7) for i in range(draw.randrange(0, 3))}
        pools = {t: {10 * k + i: draw.randrange(7) for i in range(draw.randrange(1, 3))}
                 for k, t in enumerate(("Auto", "Home"), 1)}
        waiting, others = {t: draw.randrange(9) for t in pools}, draw.randrange(5) if general else 0

        def cost(passed):
            total = sum(_squares(pools[t], AS.even_shares(pools[t], waiting[t] - passed[t])) for t in pools)
            new = others + sum(passed.values())
            return total + (_squares(general, AS.even_shares(general, new)) if general else 0)

        found = AS.passed_on(waiting, {t: list(p.values()) for t, p in pools.items()},
                             list(general.values()), others)
        ways = itertools.product(*[range(n + 1 if general else 1) for n in waiting.values()])
        assert cost(found) == min(cost(dict(zip(waiting, way))) for way in ways)


def test_even_shares_give_each_claim_to_the_least_loaded():
    draw = random.Random(6)
    for _ in range(300):
        loads = {i: draw.randrange(9) for i in range(draw.randrange(1, 6))}
        n, one_by_one = draw.randrange(30), dict(loads)
        for _ in range(n):
            one_by_one[min(one_by_one, key=one_by_one.get)] += 1
        shares = AS.even_shares(loads, n)
        assert sum(shares.values()) == n
        assert sorted(loads[i] + shares[i] for i in loads) == sorted(one_by_one.values())


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_all_waiting_claims_get_an_allowed_adjuster(spark, scratch, table_set):
    t = load_tables(spark, data_dir(table_set))
    found = J.claim_assignment(spark, t, scratch, "2025-01-05 03:00:00").collect()
    staff = {r["adjuster_id"]: r["specialization"] for r in t.adjusters.where("is_active").collect()}
    types = {r["policy_id"]: r["policy_type"] for r in t.policies.collect()}
    waiting = {(r["claim_id"], r["claim_date"]): types.get(r["policy_id"]) for r in t.claims.collect()
               if r["status"] in ("Pending", "Under Review") and r["adjuster_id"] not in staff}
    assert waiting and {(r["claim_id"], r["claim_date"]): r["policy_type"] for r in found} == waiting
    assert len(found) == len(waiting)
    assert all(staff[r["adjuster_id"]] in (r["policy_type"], "General") for r in found)

    after = SN.read_snapshot(spark, J.latest_snapshot(spark, scratch))
    assert after.count() == t.claims.count()
    new = {(r["claim_id"], r["claim_date"]): r["adjuster_id"] for r in found}
    for r in after.collect():
        key = (r["claim_id"], r["claim_date"])
        assert key not in new or r["adjuster_id"] == new[key]
    assert after.drop("adjuster_id").exceptAll(t.claims.drop("adjuster_id")).isEmpty()


def test_without_generalists_some_claims_stay_unassigned(spark):
    t = tables(spark, policies=[policy(1, 1, "Auto"), policy(2, 1, "Life")], claims=[
        claim(1, 1, adjuster=None), claim(2, 2, adjuster=9), claim(3, 7, adjuster=None), claim(4, 1),
        claim(1, 1, dt.date(2024, 1, 1), adjuster=None), claim(5, 1, adjuster=None, status="Approved")])
    found = AS.assign_claims(t.claims, t.policies, t.adjusters)
    assert sorted((r["claim_id"], r["policy_type"] or "", r["adjuster_id"]) for r in found.collect()) == [
        (1, "Auto", 1), (1, "Auto", 1), (2, "Life", None), (3, "", None)]


def test_nothing_waits(spark):
    t = tables(spark, policies=[policy(1, 1)], claims=[claim(4, 1)])
    assert AS.assign_claims(t.claims, t.policies, t.adjusters).isEmpty()
