"""Every report with reference SQL gives the same rows as DuckDB running that SQL.

Runs over the smallest table set and over the `odd` set, whose tables carry
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import datetime as dt

import pytest

from claimguard.operators import analytics as A
from claimguard.operators import backtest as BT
from claimguard.operators import dashboard as D
from claimguard.operators import fraud as FR
from claimguard.operators import intake as IN
from claimguard.operators import integrity as IG
from claimguard.operators import investigation as INV
from claimguard.operators import measures as M
from claimguard.operators import operations as O
from claimguard.operators import reports as R
from claimguard.operators import reserving as RS
from claimguard.operators import updates as UP
from claimguard.sources import buckets as B
from claimguard.sources.tables import load_tables
from conftest import data_dir
from oracle import assert_same_rows

AS_OF = "2025-01-01"

CASES = {
    "risk_leaderboard": (lambda t: A.risk_leaderboard(t), A.RISK_LEADERBOARD_SQL),
    "risk_leaderboard_corrected": (lambda t: A.risk_leaderboard(t, corrected=True),
                                   A.RISK_LEADERBOARD_CORRECTED_SQL),
    "claim_velocity": (A.claim_velocity, A.CLAIM_VELOCITY_SQL),
    "monthly_trend": (A.monthly_trend, A.MONTHLY_TREND_SQL),
    "policy_risk_quartiles": (A.policy_risk_quartiles, A.POLICY_RISK_QUARTILES_SQL),
    "adjuster_performance": (A.adjuster_performance, A.ADJUSTER_PERFORMANCE_SQL),
    "policy_chain": (lambda t: A.policy_chain(t), A.POLICY_CHAIN_SQL),
    "policy_chain_corrected": (lambda t: A.policy_chain(t, corrected=True),
                               A.POLICY_CHAIN_CORRECTED_SQL),
    "executive_dashboard": (lambda t: R.executive_dashboard(t), R.EXECUTIVE_DASHBOARD_SQL),
    "executive_dashboard_corrected": (lambda t: R.executive_dashboard(t, corrected=True),
                                      R.EXECUTIVE_DASHBOARD_CORRECTED_SQL),
    "investigation_queue": (lambda t: R.investigation_queue(t, AS_OF), R.INVESTIGATION_QUEUE_SQL),
    "customer_360": (lambda t: R.customer_360(t), R.CUSTOMER_360_SQL),
    "customer_360_corrected": (lambda t: R.customer_360(t, corrected=True),
                               R.CUSTOMER_360_CORRECTED_SQL),
    "claims_summary": (lambda t: R.claims_summary(t, "2022-01-01", "2024-12-31"),
                       R.CLAIMS_SUMMARY_SQL),
    "claims_summary_auto": (lambda t: R.claims_summary(t, "2023-01-01", "2024-12-31", "AUTO"),
                            R.CLAIMS_SUMMARY_AUTO_SQL),
    "headline_figures": (M.headline_figures, M.HEADLINE_FIGURES_SQL),
    "kpi_measures": (M.kpi_measures, M.KPI_MEASURES_SQL),
    "kpi_measures_by_type": (M.kpi_measures_by_type, M.KPI_MEASURES_BY_TYPE_SQL),
    "risk_measures": (lambda t: M.risk_measures(t, AS_OF), D.RISK_MEASURES_SQL),
    "rolling_3m_claims": (M.rolling_3m_claims, M.ROLLING_3M_CLAIMS_SQL),
    "last_month_fraud": (M.last_month_fraud, M.LAST_MONTH_FRAUD_SQL),
    "kpi_cards": (D.kpi_cards, D.KPI_CARDS_SQL),
    "risk_gauge": (lambda t: D.risk_gauge(t, AS_OF), D.RISK_GAUGE_SQL),
    "policy_type_overview": (D.policy_type_overview, D.POLICY_TYPE_OVERVIEW_SQL),
    "fraud_rate_by_policy_type": (D.fraud_rate_by_policy_type, D.FRAUD_RATE_BY_POLICY_TYPE_SQL),
    "queue_with_bands": (lambda t: D.queue_with_bands(t, AS_OF), D.QUEUE_WITH_BANDS_SQL),
    "filter_queue": (lambda t: D.filter_queue(t, AS_OF, ["Under Review"], ["Auto", "Home"], 80),
                     D.FILTER_QUEUE_SQL),
    "risk_tier_breakdown": (D.risk_tier_breakdown, D.RISK_TIER_BREAKDOWN_SQL),
    "claims_vs_risk_points": (D.claims_vs_risk_points, D.CLAIMS_VS_RISK_POINTS_SQL),
    "claims_vs_risk_fit": (D.claims_vs_risk_fit, D.CLAIMS_VS_RISK_FIT_SQL),
    "top_customers": (lambda t: D.top_customers(t, 10), D.TOP_CUSTOMERS_SQL),
    "customer_detail": (D.customer_detail, D.CUSTOMER_DETAIL_SQL),
    "monthly_claim_counts": (D.monthly_claim_counts, D.MONTHLY_CLAIM_COUNTS_SQL),
    "claimed_vs_approved": (D.claimed_vs_approved, D.CLAIMED_VS_APPROVED_SQL),
    "claims_by_type_month": (D.claims_by_type_month, D.CLAIMS_BY_TYPE_MONTH_SQL),
    "cross_filter": (lambda t: D.cross_filter_records(t, "Norvalen"), D.CROSS_FILTER_SQL),
    "check_not_null": (IG.check_not_null, IG.CHECK_NOT_NULL_SQL),
    "check_domains": (IG.check_domains, IG.CHECK_DOMAINS_SQL),
    "check_unique": (IG.check_unique, IG.CHECK_UNIQUE_SQL),
    "check_foreign_keys": (IG.check_foreign_keys, IG.CHECK_FOREIGN_KEYS_SQL),
    "integrity_report": (IG.integrity_report, IG.INTEGRITY_REPORT_SQL),
    "restrict_delete": (IG.restrict_delete, IG.RESTRICT_DELETE_SQL),
    "admit_claims": (lambda t: IG.admit_claims(t.claim_submissions, t.policies),
                     IG.ADMIT_CLAIMS_SQL),
    "score_claims": (lambda t: FR.score_claims(t), FR.SCORE_CLAIMS_SQL),
    "score_distribution": (lambda t: FR.score_distribution(t), FR.SCORE_DISTRIBUTION_SQL),
    "audit_history": (lambda t: FR.audit_history(t.audit_log), FR.AUDIT_HISTORY_SQL),
    "fraud_check_flags": (lambda t: FR.fraud_check(t, "2025-01-05 02:00:00").flags,
                          FR.FRAUD_CHECK_RUN_SQL),
    "claim_updates_apply": (lambda t: UP.apply_claim_updates(t.claims, t.claim_updates),
                            UP.CLAIM_UPDATES_APPLY_SQL),
    "claim_state_history": (lambda t: UP.claim_state_history(t.claims, t.claim_updates),
                            UP.CLAIM_STATE_HISTORY_SQL),
    "claims_intake": (lambda t: IN.admit_submissions(t.claim_submissions, t.policies,
                                                     t.adjusters).select(*IN.DECISION_COLUMNS),
                      IN.CLAIMS_INTAKE_SQL),
    "adjuster_backlog": (lambda t: O.adjuster_backlog(t, AS_OF), O.ADJUSTER_BACKLOG_SQL),
    "fraud_rule_hit_rates": (O.fraud_rule_hit_rates, O.FRAUD_RULE_HIT_RATES_SQL),
    "policy_claim_gaps": (O.policy_claim_gaps, O.POLICY_CLAIM_GAPS_SQL),
    "repeat_claimants": (lambda t: O.repeat_claimants(t, 30), O.REPEAT_CLAIMANTS_SQL),
    "adjuster_workload_balance": (lambda t: O.adjuster_workload_balance(t, 1.5),
                                  O.ADJUSTER_WORKLOAD_BALANCE_SQL),
    "open_claim_aging_by_type": (lambda t: INV.open_claim_aging_by_type(t, AS_OF),
                                 INV.OPEN_CLAIM_AGING_BY_TYPE_SQL),
    "double_claimed_losses": (INV.double_claimed_losses, INV.DOUBLE_CLAIMED_LOSSES_SQL),
    "fraud_cost_by_year": (INV.fraud_cost_by_year, INV.FRAUD_COST_BY_YEAR_SQL),
    "fraud_rings": (lambda t: INV.ring_totals(t, INV.ring_members(t.customers)),
                    INV.FRAUD_RINGS_SQL),
    "ultimate_losses": (lambda t: RS.ultimate_losses(RS.payment_triangle(t, "2024-12-31")),
                        RS.ULTIMATE_LOSSES_SQL),
    "fraud_run_backtest": (lambda t: BT.fraud_run_backtest(t, dt.datetime(2024, 1, 7, 2), 52),
                           BT.FRAUD_RUN_BACKTEST_SQL),
    "claims_history_buckets": (
        lambda t: B.bucket_summary(t.claims.withColumn("bucket", B.bucket_of("claim_date"))),
        B.CLAIMS_HISTORY_LOAD_SQL),
}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, table_set):
    folder = data_dir(table_set)
    build, sql = CASES[name]
    assert_same_rows(build(load_tables(spark, folder)), sql, folder)
