"""Dashboard measures: aggregates that can be evaluated under any grouping.

`claim_measures(claims, by)` evaluates the claim measures (counts, sums,
fraud rate, payout ratio, mean claim, revenue at risk) in one aggregate for
any grouping columns, so a visual that slices by policy type and claim type
reuses the same definitions as the headline cards. Ratios divide by zero to 0,
as a dashboard DIVIDE does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.functions.exprs import exact_round_ratio, month_label, safe_ratio, sql_round_ratio
from claimguard.operators.reports import customer_360, investigation_queue
from claimguard.schema import FRAUD_SUSPECTED
from claimguard.sources.tables import Tables, distinct_claims

def _suspected():
    return F.col("status") == FRAUD_SUSPECTED

MEASURE_COLUMNS = ("total_claims", "total_claimed_eur", "total_approved_eur", "fraud_cases",
                   "fraud_rate_pct", "payout_ratio_pct", "avg_claim_eur", "revenue_at_risk_eur")


#: What stored totals can be grouped by.
TOTALS_BY = ("month", "claim_type", "status")


def _totals(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """What the claim measures need, as counts and exact sums that can be added up."""
    return claims.groupBy(*by).agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count("claim_amount").alias("_amounts"),
        F.sum("claim_amount").cast("decimal(32,2)").alias("_claimed"),
        F.sum("approved_amount").cast("decimal(32,2)").alias("_approved"),
        F.count_if(_suspected()).alias("fraud_cases"),
        F.sum(F.when(_suspected(), F.col("claim_amount"))).cast("decimal(32,2)").alias("_at_risk"))


def _finished(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    return totals.select(
        *by,
        F.col("total_claims").cast("bigint"),
        F.col("_claimed").cast("decimal(22,2)").alias("total_claimed_eur"),
        F.col("_approved").cast("decimal(22,2)").alias("total_approved_eur"),
        F.col("fraud_cases").cast("bigint"),
        (safe_ratio(F.col("fraud_cases"), F.col("total_claims")) * 100).alias("fraud_rate_pct"),
        (safe_ratio(F.col("_approved"), F.col("_claimed")) * 100).alias("payout_ratio_pct"),
        F.try_divide(F.col("_claimed").cast("double"), F.col("_amounts")).alias("avg_claim_eur"),
        F.col("_at_risk").cast("decimal(22,2)").alias("revenue_at_risk_eur"),
    )


def claim_measures(claims: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The eight claim measures over `claims`, grouped by `by` (one row if empty)."""
    return _finished(_totals(claims, by), by)


def claim_totals(claims: DataFrame, by: Sequence[str]) -> DataFrame:
    """Totals of claims rows, exact copies counted once, that `measures_of_totals` adds up.

    `by` may name `month`, the claim date's. Copies share their date, so totals of claims
    split by date add up to those of all.
    """
    rows = distinct_claims(claims, "claim_type", "claim_amount", "approved_amount", "status")
    return _totals(rows.withColumn("month", month_label("claim_date")), by)


def measures_of_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The eight claim measures from totals of parts of the claims."""
    names = ("total_claims", "_amounts", "_claimed", "_approved", "fraud_cases", "_at_risk")
    added = totals.groupBy(*by).agg(*[F.sum(n).alias(n) for n in names])
    return _finished(added.withColumns({n: F.coalesce(n, F.lit(0)) for n in ("total_claims", "fraud_cases")}), by)


def measures(t: Tables, names: Sequence[str] = MEASURE_COLUMNS, by: Sequence[str] = (),
             filters: Column | None = None, policy_filters: Column | None = None) -> DataFrame:
    """Named claim measures under any grouping and filter, as a dashboard visual asks.

    `filters` applies to claims columns and `policy_filters` to the claim's
    policy; `by` may name columns of either. Claims are joined to their policy
    (claims of unknown policies drop out) only when a policy column is grouped
    on or filtered. All requested measures share one aggregate.
    """
    unknown = [n for n in names if n not in MEASURE_COLUMNS]
    if unknown:
        raise ValueError(f"unknown measures: {unknown}")
    claims = _measure_claims(t)
    policy_by = [c for c in by if c not in claims.columns]
    if policy_by or policy_filters is not None:
        policies = t.policies if policy_filters is None else t.policies.where(policy_filters)
        extra = [c for c in policies.columns if c not in claims.columns]
        claims = claims.join(policies.select("policy_id", *extra), "policy_id")
    if filters is not None:
        claims = claims.where(filters)
    return claim_measures(claims, by).select(*by, *names)


def _measure_claims(t: Tables) -> DataFrame:
    return distinct_claims(t.claims, "policy_id", "claim_type", "claim_amount",
                           "approved_amount", "status")


def kpi_measures(t: Tables) -> DataFrame:
    """The claim measures over all claims, one row."""
    return claim_measures(_measure_claims(t))


def kpi_measures_by_type(t: Tables) -> DataFrame:
    """The claim measures by policy type and claim type (claims of unknown policies drop out)."""
    claims = _measure_claims(t).join(t.policies.select("policy_id", "policy_type"), "policy_id")
    return claim_measures(claims, ["policy_type", "claim_type"])


def risk_measures(t: Tables, as_of="2025-01-01", queue: DataFrame | None = None,
                  profile: DataFrame | None = None) -> DataFrame:
    """Mean queue risk score and the number of customers whose top score is 80 or more.

    A stored queue or customer profile is read in place of computing it.
    """
    queue = investigation_queue(t, as_of) if queue is None else queue
    profile = customer_360(t) if profile is None else profile
    queue_avg = queue.agg(
        F.avg(F.col("risk_score").cast("double"))).scalar()
    high = profile.agg(F.count_if(F.col("highest_risk_score") >= 80)).scalar()
    return t.spark.range(1).select(
        queue_avg.alias("avg_risk_score"), high.cast("bigint").alias("high_risk_customers"))


def _daily_counts(t: Tables) -> DataFrame:
    return distinct_claims(t.claims).groupBy("claim_date").agg(
        F.count(F.lit(1)).alias("_day_count"))


def rolling_3m_claims(t: Tables) -> DataFrame:
    """Per month: mean daily claim count over the three months ending at its last claim date.

    The window of month m is (L - 3 months, L] with L its last claim date.
    Each day can fall only in the windows of its own month and the three after
    it, so days are expanded to those four candidate months and equi-joined to
    the months, then filtered exactly; no range or nested-loop join is needed.
    """
    days = _daily_counts(t)
    months = days.groupBy(month_label("claim_date").alias("month")).agg(
        F.max("claim_date").alias("last_claim_date"))
    candidates = days.select(
        "claim_date", "_day_count",
        F.explode(F.array(*[month_label(F.add_months(F.col("claim_date"), k))
                            for k in range(4)])).alias("month"))
    joined = candidates.join(months, "month").where(
        (F.col("claim_date") > F.add_months(F.col("last_claim_date"), -3))
        & (F.col("claim_date") <= F.col("last_claim_date")))
    return joined.groupBy("month", "last_claim_date").agg(
        F.avg(F.col("_day_count").cast("double")).alias("rolling_3m_claims"))


def last_month_fraud(t: Tables) -> DataFrame:
    """Fraud Suspected claims in the calendar month before the latest claim's month."""
    claims = distinct_claims(t.claims, "status")
    latest = claims.agg(F.max("claim_date")).scalar()
    start = F.add_months(F.trunc(latest, "month"), -1)
    end = F.trunc(latest, "month")
    count = claims.agg(F.count_if(
        _suspected() & (F.col("claim_date") >= start) & (F.col("claim_date") < end))).scalar()
    return t.spark.range(1).select(month_label(start).alias("month"),
                                   F.coalesce(count, F.lit(0)).cast("bigint").alias("fraud_cases"))


def headline_figures(t: Tables) -> DataFrame:
    """Claim count, suspected claims and share, confirmed fraud and the top risk score."""
    claims = distinct_claims(t.claims, "status").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_if(_suspected()).alias("fraud_suspected"),
        F.min(F.year("claim_date")).alias("first_year"),
        F.max(F.year("claim_date")).alias("last_year"),
    )
    flags = t.fraud_flags.agg(
        F.count_if(F.col("review_outcome") == "Confirmed Fraud").alias("confirmed_fraud"),
        F.max("risk_score").alias("highest_risk_score"),
    )
    confirmed = flags.select("confirmed_fraud").scalar()
    top = flags.select("highest_risk_score").scalar()
    return claims.select(
        F.col("total_claims").cast("bigint"),
        F.col("fraud_suspected").cast("bigint"),
        exact_round_ratio("fraud_suspected", "total_claims", 1, 4, factor=100)
        .alias("suspected_pct"),
        confirmed.cast("bigint").alias("confirmed_fraud"),
        top.cast("decimal(5,2)").alias("highest_risk_score"),
        F.col("first_year").cast("int"),
        F.col("last_year").cast("int"),
    )


# Reference SQL (DuckDB) for each measure query.

_DISTINCT_CLAIMS = "c AS (SELECT DISTINCT * FROM claims)"

_MEASURE_SELECT_SQL = """
       count(*) AS total_claims,
       CAST(sum(claim_amount) AS DECIMAL(22,2)) AS total_claimed_eur,
       CAST(sum(approved_amount) AS DECIMAL(22,2)) AS total_approved_eur,
       count(*) FILTER (WHERE status = 'Fraud Suspected') AS fraud_cases,
       coalesce(100.0 * count(*) FILTER (WHERE status = 'Fraud Suspected')
                / nullif(count(*), 0), 0) AS fraud_rate_pct,
       coalesce(100.0 * CAST(sum(approved_amount) AS DOUBLE)
                / nullif(CAST(sum(claim_amount) AS DOUBLE), 0), 0) AS payout_ratio_pct,
       avg(CAST(claim_amount AS DOUBLE)) AS avg_claim_eur,
       CAST(sum(claim_amount) FILTER (WHERE status = 'Fraud Suspected') AS DECIMAL(22,2))
         AS revenue_at_risk_eur
"""

KPI_MEASURES_SQL = f"WITH {_DISTINCT_CLAIMS} SELECT {_MEASURE_SELECT_SQL} FROM c"

KPI_MEASURES_BY_TYPE_SQL = f"""
WITH {_DISTINCT_CLAIMS},
j AS (SELECT c.*, p.policy_type FROM c JOIN policies p ON p.policy_id = c.policy_id)
SELECT policy_type, claim_type, {_MEASURE_SELECT_SQL}
FROM j GROUP BY ALL
"""

KPI_MEASURES_BY_MONTH_SQL = f"""
WITH {_DISTINCT_CLAIMS}
SELECT strftime(claim_date, '%Y-%m') AS month, {_MEASURE_SELECT_SQL} FROM c GROUP BY 1
"""

ROLLING_3M_CLAIMS_SQL = f"""
WITH {_DISTINCT_CLAIMS},
d AS (SELECT claim_date, count(*) AS n FROM c GROUP BY 1),
m AS (SELECT strftime(claim_date, '%Y-%m') AS month, max(claim_date) AS last_claim_date
      FROM d GROUP BY 1)
SELECT m.month, m.last_claim_date, avg(CAST(d.n AS DOUBLE)) AS rolling_3m_claims
FROM m JOIN d ON d.claim_date > CAST(m.last_claim_date - INTERVAL 3 MONTH AS DATE)
             AND d.claim_date <= m.last_claim_date
GROUP BY ALL
"""

LAST_MONTH_FRAUD_SQL = f"""
WITH {_DISTINCT_CLAIMS},
b AS (SELECT CAST(date_trunc('month', max(claim_date)) - INTERVAL 1 MONTH AS DATE) AS s,
             CAST(date_trunc('month', max(claim_date)) AS DATE) AS e FROM c)
SELECT strftime(b.s, '%Y-%m') AS month,
       (SELECT count(*) FROM c WHERE status = 'Fraud Suspected'
          AND claim_date >= b.s AND claim_date < b.e) AS fraud_cases
FROM b
"""

HEADLINE_FIGURES_SQL = f"""
WITH {_DISTINCT_CLAIMS},
a AS (SELECT count(*) AS total_claims,
             count(*) FILTER (WHERE status = 'Fraud Suspected') AS fraud_suspected,
             CAST(min(year(claim_date)) AS INTEGER) AS first_year,
             CAST(max(year(claim_date)) AS INTEGER) AS last_year FROM c)
SELECT total_claims, fraud_suspected,
       {sql_round_ratio('fraud_suspected', 'total_claims', 1, 4, 100)} AS suspected_pct,
       (SELECT count(*) FROM fraud_flags WHERE review_outcome = 'Confirmed Fraud')
         AS confirmed_fraud,
       (SELECT max(risk_score) FROM fraud_flags) AS highest_risk_score,
       first_year, last_year
FROM a
"""
