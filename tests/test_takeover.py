"""Taking over a book of made-up customers, policies, claims and flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from claimguard.plans.takeover import portfolio_takeover, stored_tables
from fixtures import adjuster, claim, customer, flag, policy, tables

NOW = "2025-02-01 00:00:00"


def _stored(spark):
    return tables(spark, [customer(5)], [policy(50, 5)], [claim(500, 50)], [flag(9, 500, 60)], [adjuster(3)])


def _book(spark):
    day = dt.date(2024, 2, 2)
    return tables(
        spark, [customer(1), customer(5)], [policy(1, 1, status="Expired"), policy(2, 77), policy(3, None)],
        [claim(7, 1, adjuster=None), claim(7, 1, adjuster=None), claim(7, 2, day, adjuster=None),
         claim(8, 1, adjuster=44), claim(9, 3, day, adjuster=3), claim(9, 3, adjuster=3)],
        [flag(1, 7, 55), flag(2, 8, 55), flag(2, 9, 66)], [adjuster(3)])


def test_ids_links_defaults_and_rejections(spark, scratch):
    t, book = _stored(spark), _book(spark)
    book = book.with_table("customers", book.customers.drop("created_at", "email")).with_table(
        "fraud_flags", book.fraud_flags.drop("flagged_at"))
    got = portfolio_takeover(spark, t, book, scratch, "north-2025", NOW)
    first, other = dt.date(2023, 6, 1), dt.date(2024, 2, 2)
    assert {tuple(r) for r in got.collect()} == {
        ("customers", 1, None, True, 6), ("customers", 5, None, True, 7), ("adjusters", 3, None, True, 4),
        ("policies", 1, None, True, 51), ("policies", 2, None, False, None), ("policies", 3, None, True, 52),
        ("claims", 7, first, True, 501), ("claims", 7, other, False, None), ("claims", 8, first, False, None),
        ("claims", 9, first, True, 502), ("claims", 9, other, True, 502),
        ("fraud_flags", 1, None, True, 10), ("fraud_flags", 2, None, False, None), ("fraud_flags", 2, None, True, 11)}
    after = stored_tables(spark, t, scratch)
    assert {(r["policy_id"], r["customer_id"], r["status"]) for r in after.policies.collect()} == {
        (50, 5, "Active"), (51, 6, "Expired"), (52, None, "Active")}
    assert {(r["claim_id"], r["policy_id"], r["adjuster_id"]) for r in after.claims.collect()} == {
        (500, 50, 1), (501, 51, None), (502, 52, 4)}
    added = after.customers.where("customer_id > 5").select("created_at", "email").distinct().collect()
    assert [tuple(r) for r in added] == [(dt.datetime(2025, 2, 1), None)]
    assert {(r["flag_id"], r["claim_id"]) for r in after.fraud_flags.collect()} == {(9, 500), (10, 501), (11, 502)}
    run = f"{scratch}/takeovers/run=north-2025/quarantine"
    assert [r["policy_id"] for r in spark.read.parquet(f"{run}/policies").collect()] == [2]


def test_a_batch_is_added_once_and_the_next_one_above_it(spark, scratch):
    t, book = _stored(spark), _book(spark)
    once = portfolio_takeover(spark, t, book, scratch, "a", NOW).collect()
    rows = stored_tables(spark, t, scratch).claims.count()
    assert portfolio_takeover(spark, t, book, scratch, "a", "2026-01-01 00:00:00").collect() == once
    assert stored_tables(spark, t, scratch).claims.count() == rows == 4
    again = portfolio_takeover(spark, t, book, scratch, "b", NOW)
    assert again.where("table_name = 'claims'").agg(F.min("new_id")).first()[0] == 503
    assert stored_tables(spark, t, scratch).claims.count() == 7
