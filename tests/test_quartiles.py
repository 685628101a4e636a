"""Quartiles follow the exact ratio, however close two ratios are."""

from __future__ import annotations

from claimguard.operators import analytics as A
from fixtures import claim, customer, policy, tables


def test_ratios_that_differ_beyond_fifteen_decimals_are_told_apart(spark):
    # 999999.99 / 1000000.00 is larger than 999999.98 / 999999.99 by 1e-16.
    t = tables(spark, [customer(1)],
               [policy(1, 1, coverage="999999.99"), policy(2, 1, coverage="1000000.00"),
                policy(3, 1), policy(4, 1)],
               [claim(1, 1, amount="999999.98"), claim(2, 2, amount="999999.99")])
    tiles = {r["policy_id"]: r["risk_quartile"] for r in A.policy_risk_quartiles(t).collect()}
    assert tiles == {2: 1, 1: 2, 3: 3, 4: 4}


def test_approximate_tile_of_a_large_block_is_that_of_its_middle(spark):
    t = tables(spark, [customer(1)], [policy(i, 1) for i in range(1, 101)],
               [claim(i, i, amount=i) for i in range(1, 46)])
    tiles = {r["policy_id"]: r["risk_quartile"] for r in A.policy_risk_quartiles_approx(t).collect()}
    assert {tiles[i] for i in range(46, 101)} == {3}
    assert tiles[45] == 1 and tiles[1] == 2
