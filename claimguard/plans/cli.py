"""Command line for the scheduled jobs and reports.

    spark-submit -m claimguard.plans.cli fraud-run --tables /data/model --store /data/store \
        --now "2025-01-05 02:00:00"
    python -m claimguard report risk_leaderboard --tables /data/model --out /data/reports/lb

Every command reads the model's tables from `--tables` and writes under a
folder it is given; the session comes from the environment (spark-submit or a
local default).
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from claimguard.operators import reports as R
from claimguard.plans import dashboard as PD
from claimguard.plans import entrypoints as E
from claimguard.plans import jobs as J
from claimguard.sources import export as X
from claimguard.sources.tables import load_tables, stream_table
from claimguard.streaming import audit as SA
from claimguard.streaming import fraud as SF
from claimguard.streaming import intake as SI

# Reports runnable by name: every entry point that only reads the tables.
REPORTS = (
    "risk_leaderboard", "risk_leaderboard_corrected", "claim_velocity", "monthly_trend",
    "policy_risk_quartiles", "policy_risk_quartiles_approx", "adjuster_performance",
    "policy_chain", "policy_chain_corrected", "executive_dashboard",
    "executive_dashboard_corrected", "executive_dashboard_approx", "investigation_queue",
    "customer_360", "customer_360_corrected", "claims_summary", "claims_summary_auto",
    "claims_summary_in_sql",
    "headline_figures", "kpi_measures", "kpi_measures_by_type", "risk_measures",
    "rolling_3m_claims", "last_month_fraud", "kpi_cards", "risk_gauge",
    "policy_type_overview", "fraud_rate_by_policy_type", "queue_with_bands", "filter_queue",
    "risk_tier_breakdown", "claims_vs_risk_points", "claims_vs_risk_fit", "top_customers",
    "customer_detail", "monthly_claim_counts", "claimed_vs_approved", "claims_by_type_month",
    "cross_filter", "check_not_null", "check_domains", "check_unique", "check_foreign_keys",
    "restrict_delete", "admit_claims", "score_claims", "score_distribution", "audit_history",
    "audit_field_history",
    "adjuster_backlog", "fraud_rule_hit_rates", "policy_claim_gaps", "repeat_claimants",
    "adjuster_workload_balance", "open_claim_aging_by_type", "double_claimed_losses",
    "fraud_cost_by_year", "fraud_run_backtest",
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimguard", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)

    def command(name: str, help_text: str, out: str = "--store") -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--tables", required=True, help="folder of <table>.parquet")
        p.add_argument(out, required=True, help="folder to write under")
        return p

    command("history-load", "load the claim history into claim-year buckets")
    command("intake", "admit claim submissions; accepted by year bucket, rejects quarantined")
    command("fraud-run", "score, flag, mark and audit open claims").add_argument(
        "--now", default=None, help="run time, ISO format (default: now)")
    command("updates", "apply the claim update feed into a new snapshot, with audit rows")
    command("assign", "give open claims without an active adjuster a new one, in a new snapshot")
    command("reserves", "estimate what past quarters' losses will cost in the end").add_argument(
        "--through", required=True, help="last date whose payments count, the end of a quarter")
    for name in ("fraud-run", "updates", "assign"):
        sub.choices[name].add_argument("--continue", dest="continued", action="store_true",
                                       help="start from the claims that the last run in the store left")
    command("integrity", "check the stored tables and write the violations")
    command("export", "publish the reporting views and base tables", out="--out").add_argument(
        "--format", default="parquet", choices=X.FORMATS)
    command("dashboard", "recompute and publish every dashboard dataset", out="--out")
    for name in ("export", "dashboard"):
        sub.choices[name].add_argument("--as-of", default=dt.date.today().isoformat(),
                                       help="date that days open count to (default: today)")
    command("intake-stream", "admit the submissions that arrived since the last start")
    command("audit-stream", "audit the claim updates that arrived since the last start")
    command("fraud-stream", "run the fraud check for the claims that arrived since the last start"
            ).add_argument("--now", default=None, help="run time, ISO format (default: now)")
    report = command("report", "run one report and write it as Parquet", out="--out")
    report.add_argument("name", choices=REPORTS)
    report.add_argument("--start", help="claims_summary: first claim date")
    report.add_argument("--end", help="claims_summary: last claim date (default: today)")
    report.add_argument("--policy-type", help="claims_summary: one policy type (default: all)")
    return parser


def _run_time(given: str | None) -> str:
    return given or dt.datetime.now().strftime("%Y-%m-%d %H:%M:%S")


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"claimguard-{args.command}").getOrCreate()
    t = load_tables(spark, args.tables)
    base = J.latest_snapshot(spark, args.store) if getattr(args, "continued", False) else None
    if args.command == "history-load":
        result = J.claims_history_load(spark, t.claims, args.store)
    elif args.command == "intake":
        result = J.claims_intake(spark, t, args.store)
    elif args.command == "fraud-run":
        result = J.fraud_check_run(spark, t, args.store, _run_time(args.now), base)
    elif args.command == "intake-stream":
        SI.start_intake_stream(spark, stream_table(spark, args.tables, "claim_submissions"),
                               t.policies, t.adjusters, args.store).awaitTermination()
        result = SI.intake_decisions(spark, args.store, SI.decision_schema(spark))
    elif args.command == "audit-stream":
        SA.start_audit_stream(spark, stream_table(spark, args.tables, "claim_updates"), t.claims,
                              t.audit_log, args.store).awaitTermination()
        result = SA.audit_state(spark, args.store)
    elif args.command == "fraud-stream":
        SF.start_fraud_stream(spark, stream_table(spark, args.tables, "claims"), t, args.store,
                              _run_time(args.now)).awaitTermination()
        result = SF.stream_flags(spark, args.store)
    elif args.command == "updates":
        result = J.claim_updates_apply(spark, t, args.store, base=base)
    elif args.command == "assign":
        result = J.claim_assignment(spark, t, args.store, base=base)
    elif args.command == "reserves":
        result = J.ultimate_losses(spark, t, args.store, args.through)
    elif args.command == "integrity":
        result = J.integrity_check(spark, t, args.store)
    elif args.command == "export":
        result = X.export_reports(spark, t, args.out, args.format, args.as_of)
    elif args.command == "dashboard":
        result = PD.dashboard_refresh(spark, t, args.out, args.as_of)
    else:
        if args.name == "claims_summary" and args.start:
            rows = R.claims_summary(t, args.start, args.end or dt.date.today().isoformat(),
                                    args.policy_type)
        else:
            rows = getattr(E, args.name)(spark, args.tables)
        rows.write.mode("overwrite").parquet(args.out)
        result = spark.read.parquet(args.out)
    print(f"{args.command}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
