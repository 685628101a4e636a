"""Parallel ranking equals Spark's single-task windows; exact rounding equals Decimal."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from claimguard.functions.exprs import exact_round_ratio, risk_tier
from claimguard.operators.ranking import ntile_by, rank_by, row_number_by


def _values(spark, n=3000, seed=7):
    rng = random.Random(seed)
    rows = [(i, None if rng.random() < 0.05 else rng.randint(0, 200)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, v long")


def test_rank_and_dense_rank_match_window(spark):
    df = _values(spark)
    order = Window.orderBy(F.col("v").desc_nulls_last())
    want = df.select("id", F.rank().over(order).alias("r"), F.dense_rank().over(order).alias("d"))
    got = rank_by(df, "v", "r").join(rank_by(df, "v", "d", dense=True).select("id", "d"), "id")
    diff = got.select("id", "r", "d").exceptAll(want)
    assert diff.count() == 0


def test_row_number_and_ntile_match_window(spark):
    df = _values(spark)
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    w = Window.orderBy(*order)
    want = df.select("id", F.row_number().over(w).alias("rn"), F.ntile(4).over(w).alias("q"))
    got = row_number_by(df, order, "rn").join(ntile_by(df, order, 4, "q").select("id", "q"),
                                              "id").select("id", "rn", "q")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_ntile_sizes_with_remainder(spark):
    df = spark.range(10).withColumnRenamed("id", "k")
    tiles = [r["q"] for r in ntile_by(df, [F.col("k").asc()], 4, "q").orderBy("k").collect()]
    assert tiles == [1, 1, 1, 2, 2, 2, 3, 3, 4, 4]


def test_exact_round_ratio_matches_decimal_half_up(spark):
    rng = random.Random(3)
    pairs = [(rng.randint(-10**9, 10**9), rng.randint(1, 10**6)) for _ in range(2000)]
    pairs += [(1005, 1000), (-1005, 1000), (5, 2), (15, 2), (0, 7), (1, 3)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", exact_round_ratio("n", "d", 2, 30).alias("r")).collect()
    for row in got:
        want = (Decimal(row["n"]) / Decimal(row["d"])).quantize(
            Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert row["r"] == want, (row, want)
    zero = spark.createDataFrame([(5, 0)], "n long, d long").select(
        exact_round_ratio("n", "d", 2, 10).alias("r")).first()["r"]
    assert zero is None


def test_risk_tier_boundaries(spark):
    scores = [None, 39.99, 40, 64.99, 65, 84.99, 85, 99.5]
    df = spark.createDataFrame([(None if s is None else Decimal(str(s)),) for s in scores],
                               "s decimal(5,2)")
    tiers = [r["t"] for r in df.select(risk_tier("s").alias("t")).collect()]
    assert tiers == ["LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL", "CRITICAL"]


def test_lag_and_numbering_within_groups_match_windows(spark):
    from claimguard.operators.ranking import lag_by, row_number_within
    rng = random.Random(5)
    # One group holds a third of the rows; one group key is null.
    rows = [(0 if i % 3 == 0 else (None if i % 17 == 0 else rng.randint(1, 40)), i,
             rng.choice(["a", "b", None])) for i in range(1500)]
    df = spark.createDataFrame(rows, "g long, seq long, v string")
    w = Window.partitionBy("g").orderBy("seq")
    want = df.select("g", "seq", "v", F.lag("v").over(w).alias("prev_v"),
                     F.row_number().over(w).alias("n"))
    lagged = lag_by(df, ["g"], [F.col("seq").asc()], ["v"])
    numbered = row_number_within(df, ["g"], [F.col("seq").asc()], "n")
    got = lagged.join(numbered.select("seq", "n"), "seq").select("g", "seq", "v", "prev_v", "n")
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    import os
    from claimguard.operators import analytics as A
    from claimguard.operators import fraud as FR
    from claimguard.sources.tables import load_tables
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    builds = {
        "leaderboard": lambda t: A.risk_leaderboard(t),
        "quartiles": lambda t: A.policy_risk_quartiles(t),
        "velocity": lambda t: A.claim_velocity(t),
        "flags": lambda t: FR.fraud_check(t, "2025-01-05 02:00:00").flags,
    }
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for partitions in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            t = load_tables(spark, folder)
            results[partitions] = {name: sorted(map(tuple, build(t).collect()), key=repr)
                                   for name, build in builds.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results["3"] == results["13"]
