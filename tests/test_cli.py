"""The command line runs reports and jobs against a table folder."""

from __future__ import annotations

import os

from claimguard.plans import cli
from claimguard.plans import jobs as J
from conftest import data_dir


def test_report_and_job_commands(spark, scratch):
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "trend")
    assert cli.main(["report", "monthly_trend", "--tables", folder, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
    store = os.path.join(scratch, "store")
    assert cli.main(["integrity", "--tables", folder, "--store", store]) == 0
    assert J.completed_runs(spark, store, "integrity_report").count() == 1


def test_export_and_history_commands(spark, scratch):
    from claimguard.sources import buckets as B
    from claimguard.sources import export as X
    folder = data_dir("sf0.001")
    out = os.path.join(scratch, "export")
    assert cli.main(["export", "--tables", folder, "--out", out, "--format", "csv"]) == 0
    assert {r["format"] for r in X.published_rows(spark, out).collect()} == {"csv"}
    store = os.path.join(scratch, "store")
    assert cli.main(["history-load", "--tables", folder, "--store", store]) == 0
    assert B.read_bucketed_claims(spark, f"{store}/claims").count() == spark.read.parquet(
        os.path.join(folder, "claims.parquet")).count()


def test_stream_commands_pick_up_where_they_stopped(spark, scratch):
    folder = data_dir("odd")
    for command, table in (("intake-stream", "accepted"), ("audit-stream", "audit"),
                           ("fraud-stream", "fraud_runs")):
        store = os.path.join(scratch, command)
        written = []
        for _ in range(2):
            assert cli.main([command, "--tables", folder, "--store", store]) == 0
            written.append(sorted(os.listdir(os.path.join(store, table))))
        assert written[0] and written[0] == written[1]
