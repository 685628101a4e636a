"""One function per published query, each taking (spark, path).

`path` is a folder holding the model's tables as Parquet (one file or folder
per table, named after it). Read-only queries return lazy DataFrames. Jobs
that publish tables write under a new folder in the shared checkpoint area
named by spark.checkpoint.dir and return what they published, read back from
storage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimguard.operators import analytics as A
from claimguard.operators import audit_trail as AT
from claimguard.operators import backtest as BT
from claimguard.operators import dashboard as D
from claimguard.operators import fraud as FR
from claimguard.operators import integrity as IG
from claimguard.operators import investigation as INV
from claimguard.operators import measures as M
from claimguard.operators import operations as O
from claimguard.operators import reports as R
from claimguard.operators import updates as UP
from claimguard.plans import dashboard as PD
from claimguard.plans import jobs as J
from claimguard.session import work_dir
from claimguard.sources import buckets as B
from claimguard.sources import export as X
from claimguard.sources import snapshots as SN
from claimguard.sources.tables import load_tables, stream_table
from claimguard.streaming import audit as SA
from claimguard.streaming import fraud as SF
from claimguard.streaming import intake as SI

AS_OF = "2025-01-01"
FRAUD_RUN_AT = "2025-01-05 02:00:00"


# Analytic queries.

def risk_leaderboard(spark: SparkSession, path: str) -> DataFrame:
    return A.risk_leaderboard(load_tables(spark, path))


def risk_leaderboard_corrected(spark: SparkSession, path: str) -> DataFrame:
    return A.risk_leaderboard(load_tables(spark, path), corrected=True)


def claim_velocity(spark: SparkSession, path: str) -> DataFrame:
    return A.claim_velocity(load_tables(spark, path))


def monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return A.monthly_trend(load_tables(spark, path))


def policy_risk_quartiles(spark: SparkSession, path: str) -> DataFrame:
    return A.policy_risk_quartiles(load_tables(spark, path))


def policy_risk_quartiles_approx(spark: SparkSession, path: str) -> DataFrame:
    return A.policy_risk_quartiles_approx(load_tables(spark, path))


def adjuster_performance(spark: SparkSession, path: str) -> DataFrame:
    return A.adjuster_performance(load_tables(spark, path))


def policy_chain(spark: SparkSession, path: str) -> DataFrame:
    return A.policy_chain(load_tables(spark, path))


def policy_chain_corrected(spark: SparkSession, path: str) -> DataFrame:
    return A.policy_chain(load_tables(spark, path), corrected=True)


# Reporting views and the claims summary.

def executive_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return R.executive_dashboard(load_tables(spark, path))


def executive_dashboard_corrected(spark: SparkSession, path: str) -> DataFrame:
    return R.executive_dashboard(load_tables(spark, path), corrected=True)


def executive_dashboard_approx(spark: SparkSession, path: str) -> DataFrame:
    return R.executive_dashboard(load_tables(spark, path), approx=True)


def investigation_queue(spark: SparkSession, path: str) -> DataFrame:
    return R.investigation_queue(load_tables(spark, path), AS_OF)


def customer_360(spark: SparkSession, path: str) -> DataFrame:
    return R.customer_360(load_tables(spark, path))


def customer_360_corrected(spark: SparkSession, path: str) -> DataFrame:
    return R.customer_360(load_tables(spark, path), corrected=True)


def claims_summary(spark: SparkSession, path: str) -> DataFrame:
    return R.claims_summary(load_tables(spark, path), "2022-01-01", "2024-12-31")


def claims_summary_auto(spark: SparkSession, path: str) -> DataFrame:
    return R.claims_summary(load_tables(spark, path), "2023-01-01", "2024-12-31", "Auto")


# Measures and dashboard datasets.

def headline_figures(spark: SparkSession, path: str) -> DataFrame:
    return M.headline_figures(load_tables(spark, path))


def kpi_measures(spark: SparkSession, path: str) -> DataFrame:
    return M.kpi_measures(load_tables(spark, path))


def kpi_measures_by_type(spark: SparkSession, path: str) -> DataFrame:
    return M.kpi_measures_by_type(load_tables(spark, path))


def risk_measures(spark: SparkSession, path: str) -> DataFrame:
    return M.risk_measures(load_tables(spark, path), AS_OF)


def rolling_3m_claims(spark: SparkSession, path: str) -> DataFrame:
    return M.rolling_3m_claims(load_tables(spark, path))


def last_month_fraud(spark: SparkSession, path: str) -> DataFrame:
    return M.last_month_fraud(load_tables(spark, path))


def kpi_cards(spark: SparkSession, path: str) -> DataFrame:
    return D.kpi_cards(load_tables(spark, path))


def risk_gauge(spark: SparkSession, path: str) -> DataFrame:
    return D.risk_gauge(load_tables(spark, path), AS_OF)


def policy_type_overview(spark: SparkSession, path: str) -> DataFrame:
    return D.policy_type_overview(load_tables(spark, path))


def fraud_rate_by_policy_type(spark: SparkSession, path: str) -> DataFrame:
    return D.fraud_rate_by_policy_type(load_tables(spark, path))


def queue_with_bands(spark: SparkSession, path: str) -> DataFrame:
    return D.queue_with_bands(load_tables(spark, path), AS_OF)


def filter_queue(spark: SparkSession, path: str) -> DataFrame:
    return D.filter_queue(load_tables(spark, path), AS_OF, outcomes=["Under Review"],
                          policy_types=["Auto", "Home"], min_score=80)


def risk_tier_breakdown(spark: SparkSession, path: str) -> DataFrame:
    return D.risk_tier_breakdown(load_tables(spark, path))


def claims_vs_risk_points(spark: SparkSession, path: str) -> DataFrame:
    return D.claims_vs_risk_points(load_tables(spark, path))


def claims_vs_risk_fit(spark: SparkSession, path: str) -> DataFrame:
    return D.claims_vs_risk_fit(load_tables(spark, path))


def top_customers(spark: SparkSession, path: str) -> DataFrame:
    return D.top_customers(load_tables(spark, path), 10)


def customer_detail(spark: SparkSession, path: str) -> DataFrame:
    return D.customer_detail(load_tables(spark, path))


def monthly_claim_counts(spark: SparkSession, path: str) -> DataFrame:
    return D.monthly_claim_counts(load_tables(spark, path))


def claimed_vs_approved(spark: SparkSession, path: str) -> DataFrame:
    return D.claimed_vs_approved(load_tables(spark, path))


def claims_by_type_month(spark: SparkSession, path: str) -> DataFrame:
    return D.claims_by_type_month(load_tables(spark, path))


def cross_filter(spark: SparkSession, path: str) -> DataFrame:
    return D.cross_filter_records(load_tables(spark, path), "Norvalen")


# Integrity.

def check_not_null(spark: SparkSession, path: str) -> DataFrame:
    return IG.check_not_null(load_tables(spark, path))


def check_domains(spark: SparkSession, path: str) -> DataFrame:
    return IG.check_domains(load_tables(spark, path))


def check_unique(spark: SparkSession, path: str) -> DataFrame:
    return IG.check_unique(load_tables(spark, path))


def check_foreign_keys(spark: SparkSession, path: str) -> DataFrame:
    return IG.check_foreign_keys(load_tables(spark, path))


def restrict_delete(spark: SparkSession, path: str) -> DataFrame:
    return IG.restrict_delete(load_tables(spark, path))


def admit_claims(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return IG.admit_claims(t.claim_submissions, t.policies)


def integrity_report(spark: SparkSession, path: str) -> DataFrame:
    return J.integrity_check(spark, load_tables(spark, path), work_dir(spark, "integrity"))


# Scoring and audit.

def score_claims(spark: SparkSession, path: str) -> DataFrame:
    return FR.score_claims(load_tables(spark, path))


def score_distribution(spark: SparkSession, path: str) -> DataFrame:
    return FR.score_distribution(load_tables(spark, path))


def audit_history(spark: SparkSession, path: str) -> DataFrame:
    return FR.audit_history(load_tables(spark, path).audit_log, "claims", None)


def audit_field_history(spark: SparkSession, path: str) -> DataFrame:
    return AT.field_history(load_tables(spark, path).audit_log)


def fraud_check_run(spark: SparkSession, path: str) -> DataFrame:
    return J.fraud_check_run(spark, load_tables(spark, path), work_dir(spark, "fraud"),
                             FRAUD_RUN_AT)


def claim_updates_apply(spark: SparkSession, path: str) -> DataFrame:
    return J.claim_updates_apply(spark, load_tables(spark, path), work_dir(spark, "updates"))


def claim_state_history(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    return UP.claim_state_history(t.claims, t.claim_updates)


def fraud_outcome_model(spark: SparkSession, path: str) -> DataFrame:
    return J.fraud_outcome_model(spark, load_tables(spark, path), work_dir(spark, "outcome-model"))


def fraud_run_backtest(spark: SparkSession, path: str) -> DataFrame:
    return BT.fraud_run_backtest(load_tables(spark, path), dt.datetime(2024, 1, 7, 2), 52)


def ultimate_losses(spark: SparkSession, path: str) -> DataFrame:
    return J.ultimate_losses(spark, load_tables(spark, path), work_dir(spark, "reserves"), "2024-12-31")


def claim_assignment(spark: SparkSession, path: str) -> DataFrame:
    return J.claim_assignment(spark, load_tables(spark, path), work_dir(spark, "assignment"))


def kpi_measures_by_month(spark: SparkSession, path: str) -> DataFrame:
    store = work_dir(spark, "measures")
    snapshot = SN.write_snapshot(load_tables(spark, path).claims, store)
    return J.snapshot_measures(spark, store, snapshot, ["month"])


# Operational reports.

def adjuster_backlog(spark: SparkSession, path: str) -> DataFrame:
    return O.adjuster_backlog(load_tables(spark, path), AS_OF)


def fraud_rule_hit_rates(spark: SparkSession, path: str) -> DataFrame:
    return O.fraud_rule_hit_rates(load_tables(spark, path))


def policy_claim_gaps(spark: SparkSession, path: str) -> DataFrame:
    return O.policy_claim_gaps(load_tables(spark, path))


def adjuster_workload_balance(spark: SparkSession, path: str) -> DataFrame:
    return O.adjuster_workload_balance(load_tables(spark, path), 1.5)


def repeat_claimants(spark: SparkSession, path: str) -> DataFrame:
    return O.repeat_claimants(load_tables(spark, path), 30)


def open_claim_aging_by_type(spark: SparkSession, path: str) -> DataFrame:
    return INV.open_claim_aging_by_type(load_tables(spark, path), AS_OF)


def double_claimed_losses(spark: SparkSession, path: str) -> DataFrame:
    return INV.double_claimed_losses(load_tables(spark, path))


def fraud_cost_by_year(spark: SparkSession, path: str) -> DataFrame:
    return INV.fraud_cost_by_year(load_tables(spark, path))


def fraud_rings(spark: SparkSession, path: str) -> DataFrame:
    return J.fraud_rings(spark, load_tables(spark, path), work_dir(spark, "rings"))


# Storage: year buckets, intake and exports.

def claims_history_load(spark: SparkSession, path: str) -> DataFrame:
    return J.claims_history_load(spark, load_tables(spark, path).claims,
                                 work_dir(spark, "history"))


def claims_date_range_read(spark: SparkSession, path: str) -> DataFrame:
    store = work_dir(spark, "history")
    J.claims_history_load(spark, load_tables(spark, path).claims, store)
    return B.read_claims_range(spark, f"{store}/claims", "2023-03-01", "2023-05-31")


def claims_intake(spark: SparkSession, path: str) -> DataFrame:
    return J.claims_intake(spark, load_tables(spark, path), work_dir(spark, "intake"))


def reports_export(spark: SparkSession, path: str) -> DataFrame:
    return X.export_reports(spark, load_tables(spark, path), work_dir(spark, "export"),
                            "parquet", AS_OF)


def dashboard_refresh(spark: SparkSession, path: str) -> DataFrame:
    return PD.dashboard_refresh(spark, load_tables(spark, path), work_dir(spark, "dashboard"),
                                AS_OF)


def ad_hoc_sql_views(spark: SparkSession, path: str) -> DataFrame:
    return PD.view_catalog(spark, load_tables(spark, path), AS_OF)


def claims_summary_in_sql(spark: SparkSession, path: str) -> DataFrame:
    return PD.claims_summary_calls(spark, load_tables(spark, path))


# Streams, run until the available input is processed.

def claims_intake_stream(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    store = work_dir(spark, "intake-stream")
    query = SI.start_intake_stream(spark, stream_table(spark, path, "claim_submissions"),
                                   t.policies, t.adjusters, store)
    query.awaitTermination()
    return SI.intake_decisions(spark, store, SI.decision_schema(spark))


def claim_audit_stream(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    store = work_dir(spark, "audit-stream")
    query = SA.start_audit_stream(spark, stream_table(spark, path, "claim_updates"),
                                  t.claims, t.audit_log, store)
    query.awaitTermination()
    return SA.audit_state(spark, store)


def fraud_check_stream(spark: SparkSession, path: str) -> DataFrame:
    t = load_tables(spark, path)
    store = work_dir(spark, "fraud-stream")
    query = SF.start_fraud_stream(spark, stream_table(spark, path, "claims"), t, store,
                                  FRAUD_RUN_AT)
    query.awaitTermination()
    return SF.stream_flags(spark, store)

