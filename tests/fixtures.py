"""Small hand-built tables for rule boundaries and edge cases.

All names, amounts and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from claimguard import schema as S
from claimguard.sources.tables import Tables

D = dt.date
TS = dt.datetime(2024, 1, 1, 0, 0, 0)


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


def customer(cid, name="Test Person", state="Norvalen", email=None, dob=D(1980, 1, 1)):
    return (cid, name, dob, "F", "Testcity", state, email, None, TS)


def policy(pid, cid, ptype="Auto", start=D(2023, 1, 1), coverage=10000, premium=100,
           status="Active"):
    return (pid, cid, ptype, start, D(2025, 1, 1), money(premium), money(coverage), status, TS)


def claim(clid, pid, cdate=D(2023, 6, 1), amount=100, status="Pending", adjuster=1,
          ctype="Theft", approved=0, resolution=None):
    return (clid, pid, adjuster, cdate, cdate, money(amount),
            None if approved is None else money(approved), ctype, None, status, resolution)


def flag(fid, clid, score, outcome="Under Review", reason="manual review"):
    return (fid, clid, reason, None if score is None else money(score), TS, None, outcome)


def adjuster(aid, name="Handler"):
    return (aid, name, "North", "Auto", D(2020, 1, 1), True)


def tables(spark, customers=(), policies=(), claims=(), flags=(), adjusters=(adjuster(1),),
           audit=(), submissions=(), updates=()) -> Tables:
    frame = lambda rows, name: spark.createDataFrame(list(rows), S.SCHEMAS[name])
    return Tables.of(
        spark,
        customers=frame(customers, "customers"),
        policies=frame(policies, "policies"),
        claims=frame(claims, "claims"),
        fraud_flags=frame(flags, "fraud_flags"),
        adjusters=frame(adjusters, "adjusters"),
        audit_log=frame(audit, "audit_log"),
        claim_submissions=frame(submissions, "claim_submissions"),
        claim_updates=frame(updates, "claim_updates"),
    )
