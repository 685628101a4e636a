"""The scheduled dashboard refresh and the SQL views analysts query.

The refresh recomputes every dataset behind the four pages and publishes
them in one folder. The customer profile and the investigation queue feed
several datasets each, so they are published first and the datasets derived
from them read the published copies instead of recomputing the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.operators import dashboard as D
from claimguard.operators import measures as M
from claimguard.operators.reports import (
    CLAIMS_SUMMARY_CALLS, CLAIMS_SUMMARY_FUNCTION, CUSTOMER_360_SQL, EXECUTIVE_DASHBOARD_SQL,
    INVESTIGATION_QUEUE_SQL, claims_by_day, customer_360, executive_dashboard, investigation_queue,
)
from claimguard.sources.export import publish_datasets
from claimguard.sources.tables import Tables


def dashboard_refresh(spark: SparkSession, t: Tables, folder: str,
                      as_of="2025-01-01", fmt: str = "parquet") -> DataFrame:
    """Recompute and publish every dashboard dataset; returns (dataset, rows, format)."""
    base = publish_datasets(spark, {
        "customer_360": lambda: customer_360(t),
        "investigation_queue": lambda: investigation_queue(t, as_of),
        "executive_dashboard": lambda: executive_dashboard(t),
    }, f"{folder}/base", "parquet")
    profile = spark.read.parquet(f"{folder}/base/customer_360")
    queue = spark.read.parquet(f"{folder}/base/investigation_queue")
    executive = spark.read.parquet(f"{folder}/base/executive_dashboard")
    pages = publish_datasets(spark, {
        # Executive page.
        "kpi_cards": lambda: D.kpi_cards(t),
        "policy_type_overview": lambda: D.policy_type_overview(t, executive),
        "fraud_rate_by_policy_type": lambda: D.fraud_rate_by_policy_type(t),
        "last_month_fraud": lambda: M.last_month_fraud(t),
        # Fraud investigation page.
        "queue_with_bands": lambda: D.queue_with_bands(t, as_of, queue),
        "high_risk_queue": lambda: queue.where(F.col("risk_score") >= 80),
        "risk_gauge": lambda: D.risk_gauge(t, as_of, queue=queue, profile=profile),
        # Customer page.
        "risk_tier_breakdown": lambda: D.risk_tier_breakdown(t, profile),
        "claims_vs_risk_points": lambda: D.claims_vs_risk_points(t, profile),
        "claims_vs_risk_fit": lambda: D.claims_vs_risk_fit(t, profile),
        "top_customers": lambda: D.top_customers(t, profile=profile),
        "customer_detail": lambda: D.customer_detail(t, profile),
        # Trend page.
        "monthly_claim_counts": lambda: D.monthly_claim_counts(t),
        "claimed_vs_approved": lambda: D.claimed_vs_approved(t),
        "claims_by_type_month": lambda: D.claims_by_type_month(t),
        "kpi_measures_by_type": lambda: M.kpi_measures_by_type(t),
    }, f"{folder}/pages", fmt)
    return base.unionByName(pages)


def register_views(spark: SparkSession, t: Tables, as_of="2025-01-01") -> list[str]:
    """Name the stored tables and the three reporting views for ad hoc SQL.

    Also define the function `claims_summary(start, end, policy_type)`, to be read like a table;
    a null type means all types. The names of the tables and views are returned.

    Views are lazy: a query over them is planned as a whole by Spark, so
    filters on a view reach the table scans.
    """
    names = []
    for name in ("customers", "policies", "adjusters", "claims", "fraud_flags", "audit_log"):
        getattr(t, name).createOrReplaceTempView(name)
        names.append(name)
    for name, df in (("executive_dashboard", executive_dashboard(t)),
                     ("investigation_queue", investigation_queue(t, as_of)),
                     ("customer_360", customer_360(t))):
        df.createOrReplaceTempView(name)
        names.append(name)
    claims_by_day(t).createOrReplaceTempView("claims_by_day")
    spark.sql(CLAIMS_SUMMARY_FUNCTION)
    return names


def claims_summary_calls(spark: SparkSession, t: Tables) -> DataFrame:
    """The claims summary of every calendar year, for all policy types and for each, called in SQL."""
    register_views(spark, t)
    return spark.sql(CLAIMS_SUMMARY_CALLS)


def view_catalog(spark: SparkSession, t: Tables, as_of="2025-01-01") -> DataFrame:
    """Register the views and list them with their row counts, counted through SQL."""
    names = register_views(spark, t, as_of)
    sql = " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS rows FROM {n}" for n in names)
    return spark.sql(sql)


def _count_rows_sql(datasets: list[tuple[str, str]], label: str, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS {label}, (SELECT count(*) FROM {source} x) AS rows{extra}"
        for name, source in datasets)


# Reference SQL (DuckDB): rows of every view the analysts' catalog names.
VIEW_CATALOG_SQL = _count_rows_sql(
    [(n, n) for n in ("customers", "policies", "adjusters", "claims", "fraud_flags",
                      "audit_log")]
    + [("executive_dashboard", f"({EXECUTIVE_DASHBOARD_SQL})"),
       ("investigation_queue", f"({INVESTIGATION_QUEUE_SQL})"),
       ("customer_360", f"({CUSTOMER_360_SQL})")],
    "view_name")

# Reference SQL (DuckDB): rows of every dataset the dashboard refresh publishes.
DASHBOARD_REFRESH_SQL = _count_rows_sql(
    [("customer_360", f"({CUSTOMER_360_SQL})"),
     ("investigation_queue", f"({INVESTIGATION_QUEUE_SQL})"),
     ("executive_dashboard", f"({EXECUTIVE_DASHBOARD_SQL})"),
     ("kpi_cards", f"({D.KPI_CARDS_SQL})"),
     ("policy_type_overview", f"({D.POLICY_TYPE_OVERVIEW_SQL})"),
     ("fraud_rate_by_policy_type", f"({D.FRAUD_RATE_BY_POLICY_TYPE_SQL})"),
     ("last_month_fraud", f"({M.LAST_MONTH_FRAUD_SQL})"),
     ("queue_with_bands", f"({D.QUEUE_WITH_BANDS_SQL})"),
     ("high_risk_queue", f"(SELECT * FROM ({INVESTIGATION_QUEUE_SQL}) q WHERE risk_score >= 80)"),
     ("risk_gauge", f"({D.RISK_GAUGE_SQL})"),
     ("risk_tier_breakdown", f"({D.RISK_TIER_BREAKDOWN_SQL})"),
     ("claims_vs_risk_points", f"({D.CLAIMS_VS_RISK_POINTS_SQL})"),
     ("claims_vs_risk_fit", f"({D.CLAIMS_VS_RISK_FIT_SQL})"),
     ("top_customers", f"({D.TOP_CUSTOMERS_SQL})"),
     ("customer_detail", f"({D.CUSTOMER_DETAIL_SQL})"),
     ("monthly_claim_counts", f"({D.MONTHLY_CLAIM_COUNTS_SQL})"),
     ("claimed_vs_approved", f"({D.CLAIMED_VS_APPROVED_SQL})"),
     ("claims_by_type_month", f"({D.CLAIMS_BY_TYPE_MONTH_SQL})"),
     ("kpi_measures_by_type", f"({M.KPI_MEASURES_BY_TYPE_SQL})")],
    "dataset", ", 'parquet' AS format")
