"""The datasets behind the four dashboard pages.

Each visual is restated as the table that feeds it: the executive cards and
charts, the fraud-investigation queue with its bands and slicers, the
customer page's tiers, scatter, top list and detail table, and the trend
page's monthly series. The page-to-page links become `cross_filter`, which
narrows customers, policies and claims by id. Datasets built on the customer
profile, the queue or the executive view take a stored one in its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.functions.exprs import month_label
from claimguard.operators.measures import (
    KPI_MEASURES_SQL, ROLLING_3M_CLAIMS_SQL, kpi_measures, risk_measures, rolling_3m_claims,
)
from claimguard.operators.reports import (
    CUSTOMER_360_SQL, EXECUTIVE_DASHBOARD_SQL, INVESTIGATION_QUEUE_SQL, customer_360,
    executive_dashboard, investigation_queue,
)
from claimguard.schema import CLAIM_TYPES, FRAUD_SUSPECTED
from claimguard.sources.tables import Tables, distinct_claims

DEFAULT_AS_OF = "2025-01-01"


def _profile(t: Tables, profile: DataFrame | None) -> DataFrame:
    """The customer profile: a stored one if given, else computed from the tables."""
    return customer_360(t) if profile is None else profile


def kpi_cards(t: Tables) -> DataFrame:
    """Total claims, claimed amount, fraud rate and revenue at risk, with a rate band."""
    k = kpi_measures(t)
    rate = F.col("fraud_rate_pct")
    band = F.when(rate > 20, "RED").when(rate >= 10, "AMBER").otherwise("GREEN")
    return k.select("total_claims", "total_claimed_eur", "fraud_rate_pct",
                    "revenue_at_risk_eur", band.alias("rate_band"))


def policy_type_overview(t: Tables, executive: DataFrame | None = None) -> DataFrame:
    """Claims, payout and fraud cases by policy type over Active policies."""
    executive = executive_dashboard(t) if executive is None else executive
    return executive.select("policy_type", "total_claims", "total_payout_eur", "fraud_cases")


def fraud_rate_by_policy_type(t: Tables) -> DataFrame:
    """Fraud rate by policy type over claims on policies of every status."""
    claims = distinct_claims(t.claims, "policy_id", "status").join(
        t.policies.select("policy_id", "policy_type"), "policy_id")
    g = claims.groupBy("policy_type").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(F.col("status") == FRAUD_SUSPECTED).alias("fraud_cases"))
    return g.select(
        "policy_type", F.col("total_claims").cast("bigint"), F.col("fraud_cases").cast("bigint"),
        (F.col("fraud_cases") * 100.0 / F.col("total_claims")).cast("double")
        .alias("fraud_rate_pct"))


def _band(score: Column) -> Column:
    return F.when(score >= 85, "RED").when(score >= 70, "AMBER")


def queue_with_bands(t: Tables, as_of=DEFAULT_AS_OF,
                     queue: DataFrame | None = None) -> DataFrame:
    """The queue table as shown: eight columns and a colour band on the risk score."""
    q = investigation_queue(t, as_of) if queue is None else queue
    return q.select("claim_id", "customer_name", "policy_type", "claim_amount", "risk_score",
                    "flag_reason", "days_open", "assigned_adjuster",
                    _band(F.col("risk_score")).alias("band"))


def filter_queue(t: Tables, as_of=DEFAULT_AS_OF, outcomes: Sequence[str] | None = None,
                 policy_types: Sequence[str] | None = None,
                 min_score: float | None = None) -> DataFrame:
    """The queue narrowed by slicers; a parameter left as None does not filter.

    The high-risk preset is `min_score=80`.
    """
    q = investigation_queue(t, as_of)
    if outcomes is not None:
        q = q.where(F.col("review_outcome").isin(list(outcomes)))
    if policy_types is not None:
        q = q.where(F.col("policy_type").isin(list(policy_types)))
    if min_score is not None:
        q = q.where(F.col("risk_score") >= F.lit(min_score))
    return q


def risk_tier_breakdown(t: Tables, profile: DataFrame | None = None) -> DataFrame:
    """Customers and lifetime claimed amount per customer risk tier."""
    return _profile(t, profile).groupBy("customer_risk_tier").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.sum("lifetime_claimed_eur").cast("decimal(22,2)").alias("lifetime_claimed_eur"))


def risk_gauge(t: Tables, as_of=DEFAULT_AS_OF, target: int = 70,
               queue: DataFrame | None = None, profile: DataFrame | None = None) -> DataFrame:
    """Mean queue risk score against its target, beside the count of high-risk customers."""
    m = risk_measures(t, as_of, queue, profile)
    return m.select("avg_risk_score", F.lit(target).cast("int").alias("target"),
                    (F.col("avg_risk_score") > target).alias("above_target"),
                    "high_risk_customers")


def claims_vs_risk_points(t: Tables, profile: DataFrame | None = None) -> DataFrame:
    """One scatter point per customer: claim count, top risk score and amount claimed."""
    return _profile(t, profile).select("customer_id", "full_name", "total_claims",
                                  "highest_risk_score", "lifetime_claimed_eur")


def claims_vs_risk_fit(t: Tables, profile: DataFrame | None = None) -> DataFrame:
    """Least-squares line of top risk score on claim count over customers with a score."""
    pts = claims_vs_risk_points(t, profile).where(F.col("highest_risk_score").isNotNull()).select(
        F.col("total_claims").cast("double").alias("x"),
        F.col("highest_risk_score").cast("double").alias("y"))
    fit = pts.agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.var_pop("x").alias("_vx"))
    degenerate = (F.col("n") < 2) | (F.col("_vx") == 0) | F.col("_vx").isNull()
    return fit.select(
        F.col("n").cast("bigint"),
        F.when(degenerate, None).otherwise(F.col("slope")).cast("double").alias("slope"),
        F.when(degenerate, None).otherwise(F.col("intercept")).cast("double").alias("intercept"))


def top_customers(t: Tables, n: int = 10, profile: DataFrame | None = None) -> DataFrame:
    """The n customers with the highest lifetime claimed amount (a distributed top-n)."""
    top = (_profile(t, profile).where(F.col("lifetime_claimed_eur").isNotNull())
           .orderBy(F.col("lifetime_claimed_eur").desc(), F.col("customer_id").asc())
           .limit(n))
    # At most n rows remain, so numbering them in one ordered window is cheap.
    order = Window.orderBy(F.col("lifetime_claimed_eur").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("position"),
                      "customer_id", "full_name", "lifetime_claimed_eur")


def customer_detail(t: Tables, profile: DataFrame | None = None) -> DataFrame:
    """The customer page's detail table."""
    return _profile(t, profile).select("customer_id", "full_name", "city", "total_policies",
                                  "total_claims", "lifetime_claimed_eur", "fraud_flags_count",
                                  "customer_risk_tier")


def monthly_claim_counts(t: Tables) -> DataFrame:
    """Claims per month beside the trailing three-month mean daily claim count."""
    counts = distinct_claims(t.claims).groupBy(month_label("claim_date").alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("claim_count"))
    return counts.join(rolling_3m_claims(t).select("month", "rolling_3m_claims"), "month",
                       "left")


def claimed_vs_approved(t: Tables) -> DataFrame:
    """Claimed and approved amounts per month."""
    claims = distinct_claims(t.claims, "claim_amount", "approved_amount")
    return claims.groupBy(month_label("claim_date").alias("month")).agg(
        F.sum("claim_amount").cast("decimal(22,2)").alias("total_claimed_eur"),
        F.sum("approved_amount").cast("decimal(22,2)").alias("total_approved_eur"))


def claims_by_type_month(t: Tables) -> DataFrame:
    """Claim counts per month, one column per declared claim type plus the month total.

    A pivot over the declared types, written as conditional counts so the
    values are fixed and no extra pass collects them.
    """
    claims = distinct_claims(t.claims, "claim_type")
    cols = [F.count_if(F.col("claim_type") == v).cast("bigint")
            .alias(v.lower().replace(" ", "_")) for v in CLAIM_TYPES]
    return claims.groupBy(month_label("claim_date").alias("month")).agg(
        *cols, F.count(F.lit(1)).cast("bigint").alias("all_types"))


def cross_filter(t: Tables, customers: Column | None = None, policies: Column | None = None,
                 claims: Column | None = None) -> Tables:
    """Narrow customers, policies and claims by a filter on any of them.

    Links are by id. A filter narrows its own table, then the tables below it
    (customers -> policies -> claims) by semi-joins, and the tables above it
    to those that still have a kept child. Orphans never survive.
    """
    cust = t.customers if customers is None else t.customers.where(customers)
    pol = t.policies if policies is None else t.policies.where(policies)
    clm = distinct_claims(t.claims)
    if claims is not None:
        clm = clm.where(claims)
    pol = pol.join(cust.select("customer_id"), "customer_id", "left_semi")
    clm = clm.join(pol.select("policy_id"), "policy_id", "left_semi")
    if claims is not None:
        pol = pol.join(clm.select("policy_id"), "policy_id", "left_semi")
    if claims is not None or policies is not None:
        cust = cust.join(pol.select("customer_id"), "customer_id", "left_semi")
    return Tables.of(t.spark, customers=cust, policies=pol, claims=clm)


def link_queue_and_profiles(queue: DataFrame, profiles: DataFrame, t: Tables,
                            queue_filter: Column | None = None,
                            profile_filter: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Narrow the investigation queue and the customer profiles by each other.

    The two views are linked by customer id (names are not unique): a queue
    row belongs to the customer of its claim's policy. A filter on either side
    keeps the rows of the other side that share a customer.
    """
    if queue_filter is not None:
        queue = queue.where(queue_filter)
    if profile_filter is not None:
        profiles = profiles.where(profile_filter)
    owners = (distinct_claims(t.claims, "policy_id").select("claim_id", "claim_date", "policy_id")
              .join(t.policies.select("policy_id", "customer_id"), "policy_id")
              .drop("policy_id"))
    keyed = queue.join(owners, ["claim_id", "claim_date"])
    if profile_filter is not None:
        keyed = keyed.join(profiles.select("customer_id"), "customer_id", "left_semi")
    if queue_filter is not None:
        profiles = profiles.join(keyed.select("customer_id"), "customer_id", "left_semi")
    return keyed.drop("customer_id"), profiles


def cross_filter_records(t: Tables, state: str = "Norvalen") -> DataFrame:
    """The kept records when customers are filtered by state (any case, outer white space ignored)."""
    trimmed = F.regexp_replace("state", r"^\s+|\s+$", "")
    kept = cross_filter(t, customers=F.lower(trimmed) == state.strip().lower())
    null_date = F.lit(None).cast("date")
    return (kept.customers.select(F.lit("customers").alias("table_name"),
                                  F.col("customer_id").alias("record_id"),
                                  null_date.alias("claim_date"))
            .unionByName(kept.policies.select(F.lit("policies").alias("table_name"),
                                              F.col("policy_id").alias("record_id"),
                                              null_date.alias("claim_date")))
            .unionByName(kept.claims.select(F.lit("claims").alias("table_name"),
                                            F.col("claim_id").alias("record_id"),
                                            "claim_date")))


# Reference SQL (DuckDB) for the dashboard datasets that stand on their own.

_DISTINCT_CLAIMS = "c AS (SELECT DISTINCT * FROM claims)"

FRAUD_RATE_BY_POLICY_TYPE_SQL = f"""
WITH {_DISTINCT_CLAIMS}
SELECT p.policy_type, count(*) AS total_claims,
       count(*) FILTER (WHERE c.status = 'Fraud Suspected') AS fraud_cases,
       100.0 * count(*) FILTER (WHERE c.status = 'Fraud Suspected') / count(*) AS fraud_rate_pct
FROM c JOIN policies p ON p.policy_id = c.policy_id GROUP BY 1
"""

CLAIMED_VS_APPROVED_SQL = f"""
WITH {_DISTINCT_CLAIMS}
SELECT strftime(claim_date, '%Y-%m') AS month,
       CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claimed_eur,
       CAST(sum(approved_amount) AS DECIMAL(22,2)) AS total_approved_eur
FROM c GROUP BY 1
"""

CLAIMS_BY_TYPE_MONTH_SQL = f"""
WITH {_DISTINCT_CLAIMS}
SELECT strftime(claim_date, '%Y-%m') AS month,
       count(*) FILTER (WHERE claim_type = 'Theft') AS theft,
       count(*) FILTER (WHERE claim_type = 'Accident') AS accident,
       count(*) FILTER (WHERE claim_type = 'Medical') AS medical,
       count(*) FILTER (WHERE claim_type = 'Natural Disaster') AS natural_disaster,
       count(*) FILTER (WHERE claim_type = 'Fire') AS fire,
       count(*) FILTER (WHERE claim_type = 'Other') AS other,
       count(*) AS all_types
FROM c GROUP BY 1
"""

CROSS_FILTER_SQL = f"""
WITH {_DISTINCT_CLAIMS},
kc AS (SELECT customer_id FROM customers WHERE lower(trim(state)) = 'norvalen'),
kp AS (SELECT policy_id FROM policies WHERE customer_id IN (SELECT customer_id FROM kc))
SELECT 'customers' AS table_name, customer_id AS record_id, CAST(NULL AS DATE) AS claim_date
FROM kc
UNION ALL SELECT 'policies', policy_id, CAST(NULL AS DATE) FROM kp
UNION ALL SELECT 'claims', claim_id, claim_date FROM c
WHERE policy_id IN (SELECT policy_id FROM kp)
"""

POLICY_TYPE_OVERVIEW_SQL = f"""
SELECT policy_type, total_claims, total_payout_eur, fraud_cases
FROM ({EXECUTIVE_DASHBOARD_SQL}) e
"""

QUEUE_WITH_BANDS_SQL = f"""
SELECT claim_id, customer_name, policy_type, claim_amount, risk_score, flag_reason, days_open,
       assigned_adjuster,
       CASE WHEN risk_score >= 85 THEN 'RED' WHEN risk_score >= 70 THEN 'AMBER' END AS band
FROM ({INVESTIGATION_QUEUE_SQL}) q
"""

FILTER_QUEUE_SQL = f"""
SELECT * FROM ({INVESTIGATION_QUEUE_SQL}) q
WHERE review_outcome IN ('Under Review') AND policy_type IN ('Auto', 'Home')
  AND risk_score >= 80
"""

RISK_TIER_BREAKDOWN_SQL = f"""
SELECT customer_risk_tier, count(*) AS customers,
       CAST(sum(lifetime_claimed_eur) AS DECIMAL(22,2)) AS lifetime_claimed_eur
FROM ({CUSTOMER_360_SQL}) v GROUP BY 1
"""

CLAIMS_VS_RISK_POINTS_SQL = f"""
SELECT customer_id, full_name, total_claims, highest_risk_score, lifetime_claimed_eur
FROM ({CUSTOMER_360_SQL}) v
"""

CLAIMS_VS_RISK_FIT_SQL = f"""
WITH p AS (SELECT CAST(total_claims AS DOUBLE) AS x, CAST(highest_risk_score AS DOUBLE) AS y
           FROM ({CUSTOMER_360_SQL}) v WHERE highest_risk_score IS NOT NULL)
SELECT count(*) AS n,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_slope(y, x) END AS slope,
       CASE WHEN count(*) < 2 OR var_pop(x) = 0 THEN NULL ELSE regr_intercept(y, x) END
         AS intercept
FROM p
"""

TOP_CUSTOMERS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY lifetime_claimed_eur DESC, customer_id) AS INTEGER)
         AS position, customer_id, full_name, lifetime_claimed_eur
FROM ({CUSTOMER_360_SQL}) v WHERE lifetime_claimed_eur IS NOT NULL
ORDER BY lifetime_claimed_eur DESC, customer_id LIMIT 10
"""

CUSTOMER_DETAIL_SQL = f"""
SELECT customer_id, full_name, city, total_policies, total_claims, lifetime_claimed_eur,
       fraud_flags_count, customer_risk_tier
FROM ({CUSTOMER_360_SQL}) v
"""

MONTHLY_CLAIM_COUNTS_SQL = f"""
WITH {_DISTINCT_CLAIMS},
m AS (SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS claim_count FROM c GROUP BY 1)
SELECT m.month, m.claim_count, r.rolling_3m_claims
FROM m LEFT JOIN ({ROLLING_3M_CLAIMS_SQL}) r USING (month)
"""

KPI_CARDS_SQL = f"""
SELECT total_claims, total_claimed_eur, fraud_rate_pct, revenue_at_risk_eur,
       CASE WHEN fraud_rate_pct > 20 THEN 'RED' WHEN fraud_rate_pct >= 10 THEN 'AMBER'
            ELSE 'GREEN' END AS rate_band
FROM ({KPI_MEASURES_SQL}) k
"""

RISK_MEASURES_SQL = f"""
SELECT (SELECT avg(CAST(risk_score AS DOUBLE)) FROM ({INVESTIGATION_QUEUE_SQL}) q)
         AS avg_risk_score,
       (SELECT count(*) FROM ({CUSTOMER_360_SQL}) v WHERE highest_risk_score >= 80)
         AS high_risk_customers
"""

RISK_GAUGE_SQL = f"""
SELECT avg_risk_score, 70 AS target, avg_risk_score > 70 AS above_target, high_risk_customers
FROM ({RISK_MEASURES_SQL}) r
"""
