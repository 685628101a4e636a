"""Operational reports for claim handling and rule tuning.

* `adjuster_backlog`: open claims per adjuster, aged from the claim date, to
  spot overloaded handlers such as the intake pool.
* `fraud_rule_hit_rates`: how often each scoring rule fires on open claims and
  how the flags naming it were reviewed, to tune points and the threshold.
* `policy_claim_gaps`: claims dated outside their policy's term and other
  impossible date orders, as a data-quality list beside the integrity checks.
* `repeat_claimants`: customers whose claims, across all their policies,
  follow each other closely: a customer-level form of claim velocity.
* `adjuster_workload_balance`: each adjuster's caseload against the median of
  adjusters with the same specialization, to plan reassignment.

Each aggregates with partial aggregation first, so the hot intake adjuster
and the hot policy never meet a join as many rows; per-customer ordering goes
through global row numbers rather than a per-customer task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimguard import schema as S
from claimguard.functions.exprs import exact_round_ratio, sql_round_ratio
from claimguard.operators.fraud import DEFAULT_RULES, score_claims
from claimguard.operators.ranking import lag_by
from claimguard.sources.tables import Tables, distinct_claims

# Age bands of an open claim, in days since its claim date: (label, first day, last day).
AGE_BANDS = (("age_0_30", None, 30), ("age_31_90", 31, 90), ("age_91_365", 91, 365),
             ("age_over_365", 366, None))


def _zero(name: str) -> F.Column:
    """A count that is 0 where a left join found nothing."""
    return F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias(name)


def adjuster_backlog(t: Tables, as_of: dt.date | str) -> DataFrame:
    """Open claims (Pending or Under Review) per adjuster, idle adjusters included."""
    claims = distinct_claims(t.claims, "adjuster_id", "claim_amount", "status").where(
        F.col("status").isin(list(S.OPEN_STATUSES)) & F.col("adjuster_id").isNotNull())
    age = F.datediff(F.lit(as_of).cast("date"), F.col("claim_date"))
    bands = []
    for label, low, high in AGE_BANDS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (age >= low)
        if high is not None:
            cond = cond & (age <= high)
        bands.append(F.count_if(cond).alias(label))
    per_adj = claims.groupBy("adjuster_id").agg(
        F.count(F.lit(1)).alias("open_claims"),
        F.sum("claim_amount").alias("_amount"),
        F.min("claim_date").alias("oldest_claim_date"),
        *bands)
    adj = F.broadcast(t.adjusters.select("adjuster_id",
                                         F.col("full_name").alias("adjuster_name")))
    out = adj.join(per_adj, "adjuster_id", "left")
    return out.select(
        "adjuster_id", "adjuster_name", _zero("open_claims"),
        F.col("_amount").cast("decimal(22,2)").alias("open_amount_eur"),
        "oldest_claim_date", *[_zero(label) for label, _, _ in AGE_BANDS])


def _rule_of(text: str) -> F.Column:
    """The names of the rules whose reason `text` mentions, one array element each."""
    return F.array_compact(F.array(*[
        F.when(F.col(text).contains(r.reason), F.lit(r.name)) for r in DEFAULT_RULES]))


def fraud_rule_hit_rates(t: Tables) -> DataFrame:
    """Per scoring rule: open claims it fires on, and the review outcomes of flags naming it.

    Both sides are exploded to (rule, row) pairs and counted per rule with
    partial aggregation; the rule list itself is a three-row literal table.
    """
    fires = (score_claims(t).select(F.explode(_rule_of("reasons")).alias("rule"))
             .groupBy("rule").agg(F.count(F.lit(1)).alias("open_claims_firing")))
    outcome = F.col("review_outcome")
    reviewed = (t.fraud_flags.select("review_outcome",
                                     F.explode(_rule_of("flag_reason")).alias("rule"))
                .groupBy("rule").agg(
                    F.count(F.lit(1)).alias("flags_naming_rule"),
                    F.count_if(outcome == "Confirmed Fraud").alias("confirmed"),
                    F.count_if(outcome == "False Positive").alias("false_positive"),
                    F.count_if(outcome == "Under Review").alias("under_review")))
    rules = t.spark.range(1).select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_order"), F.lit(r.name).alias("rule"),
                 F.lit(r.points).alias("points"), F.lit(r.reason).alias("reason"))
        for i, r in enumerate(DEFAULT_RULES)])).alias("r")).select("r.*")
    out = rules.join(fires, "rule", "left").join(reviewed, "rule", "left")
    return out.orderBy("_order").select(
        "rule", F.col("points").cast("int"), "reason",
        _zero("open_claims_firing"), _zero("flags_naming_rule"), _zero("confirmed"),
        _zero("false_positive"), _zero("under_review"),
        exact_round_ratio("coalesce(confirmed, 0)",
                          "coalesce(confirmed, 0) + coalesce(false_positive, 0)", 2, 5,
                          factor=100).alias("confirmed_rate_pct"))


def policy_claim_gaps(t: Tables) -> DataFrame:
    """Claims dated outside their policy's term, or with impossible date orders.

    One row per distinct claims row and issue: 'before_policy_start',
    'after_policy_end', 'incident_after_claim' or 'resolved_before_claim',
    with the gap in days.
    """
    claims = distinct_claims(t.claims, "policy_id", "incident_date", "resolution_date")
    pol = t.policies.select("policy_id", "start_date", "end_date")
    rows = claims.join(pol, "policy_id", "left")
    issues = F.array_compact(F.array(
        F.when(F.col("claim_date") < F.col("start_date"), F.struct(
            F.lit("before_policy_start").alias("issue"),
            F.datediff("start_date", "claim_date").alias("days_off"))),
        F.when(F.col("claim_date") > F.col("end_date"), F.struct(
            F.lit("after_policy_end").alias("issue"),
            F.datediff("claim_date", "end_date").alias("days_off"))),
        F.when(F.col("incident_date") > F.col("claim_date"), F.struct(
            F.lit("incident_after_claim").alias("issue"),
            F.datediff("incident_date", "claim_date").alias("days_off"))),
        F.when(F.col("resolution_date") < F.col("claim_date"), F.struct(
            F.lit("resolved_before_claim").alias("issue"),
            F.datediff("claim_date", "resolution_date").alias("days_off"))),
    ))
    exploded = rows.select("claim_id", "claim_date", "policy_id", F.explode(issues).alias("_i"))
    return exploded.select(
        "claim_id", "claim_date", "policy_id", "_i.issue",
        F.col("_i.days_off").cast("int").alias("days_off"))


def repeat_claimants(t: Tables, within_days: int = 30) -> DataFrame:
    """Per customer with claims: claims, how many came within `within_days` of the
    customer's previous claim (any policy), the shortest gap and the last claim date.

    A customer's claims are ordered by (claim_date, claim_id); the previous
    claim comes from `lag_by`, so the fleet customer's many claims are not one
    task.
    """
    claims = distinct_claims(t.claims, "policy_id").join(
        t.policies.select("policy_id", "customer_id"), "policy_id").join(
        t.customers.select("customer_id"), "customer_id")
    ordered = lag_by(claims, ["customer_id"],
                     [F.col("claim_date").asc(), F.col("claim_id").asc()], ["claim_date"])
    gap = F.datediff("claim_date", "prev_claim_date")
    per_customer = ordered.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("claims"),
        F.count_if(gap <= within_days).alias("close_repeats"),
        F.min(gap).alias("shortest_gap_days"),
        F.max("claim_date").alias("last_claim_date"))
    names = t.customers.select("customer_id", "full_name")
    return per_customer.join(names, "customer_id").select(
        "customer_id", "full_name", F.col("claims").cast("bigint"),
        F.col("close_repeats").cast("bigint"), F.col("shortest_gap_days").cast("int"),
        "last_claim_date")


def adjuster_workload_balance(t: Tables, overload_ratio: float = 1.5) -> DataFrame:
    """Each adjuster's cases against the median caseload of their specialization.

    Cases are distinct claims rows with the adjuster's id (partial aggregation
    absorbs the intake pool); idle adjusters count 0 and take part in the
    median. The median runs over the adjuster roster, which is small and fixed,
    per specialization (a null specialization is its own group).
    """
    cases = distinct_claims(t.claims, "adjuster_id").where(
        F.col("adjuster_id").isNotNull()).groupBy("adjuster_id").agg(
        F.count(F.lit(1)).alias("_cases"))
    roster = t.adjusters.select("adjuster_id", F.col("full_name").alias("adjuster_name"),
                                "specialization")
    loads = roster.join(cases, "adjuster_id", "left").withColumn(
        "cases", F.coalesce("_cases", F.lit(0)).cast("bigint"))
    medians = loads.groupBy(F.col("specialization").alias("_spec")).agg(
        F.median(F.col("cases").cast("double")).alias("specialization_median"))
    out = loads.join(medians, F.col("specialization").eqNullSafe(F.col("_spec")))
    ratio = F.try_divide(F.col("cases").cast("double"), F.col("specialization_median"))
    return out.select(
        "adjuster_id", "adjuster_name", "specialization", "cases",
        F.col("specialization_median").cast("double"), ratio.alias("load_ratio"),
        (ratio > overload_ratio).alias("overloaded"))


ADJUSTER_BACKLOG_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
o AS (SELECT *, DATE '2025-01-01' - claim_date AS age FROM c
      WHERE status IN ('Pending', 'Under Review') AND adjuster_id IS NOT NULL)
SELECT a.adjuster_id, a.full_name AS adjuster_name, count(o.claim_id) AS open_claims,
       CAST(sum(o.claim_amount) AS DECIMAL(22,2)) AS open_amount_eur,
       min(o.claim_date) AS oldest_claim_date,
       count(*) FILTER (WHERE o.age <= 30) AS age_0_30,
       count(*) FILTER (WHERE o.age BETWEEN 31 AND 90) AS age_31_90,
       count(*) FILTER (WHERE o.age BETWEEN 91 AND 365) AS age_91_365,
       count(*) FILTER (WHERE o.age >= 366) AS age_over_365
FROM adjusters a LEFT JOIN o ON o.adjuster_id = a.adjuster_id
GROUP BY a.adjuster_id, a.full_name
"""

POLICY_CLAIM_GAPS_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
j AS (SELECT c.claim_id, c.claim_date, c.policy_id, c.incident_date, c.resolution_date,
             p.start_date, p.end_date
      FROM c LEFT JOIN policies p ON p.policy_id = c.policy_id)
SELECT claim_id, claim_date, policy_id, 'before_policy_start' AS issue,
       CAST(start_date - claim_date AS INTEGER) AS days_off FROM j WHERE claim_date < start_date
UNION ALL SELECT claim_id, claim_date, policy_id, 'after_policy_end',
       CAST(claim_date - end_date AS INTEGER) FROM j WHERE claim_date > end_date
UNION ALL SELECT claim_id, claim_date, policy_id, 'incident_after_claim',
       CAST(incident_date - claim_date AS INTEGER) FROM j WHERE incident_date > claim_date
UNION ALL SELECT claim_id, claim_date, policy_id, 'resolved_before_claim',
       CAST(claim_date - resolution_date AS INTEGER) FROM j WHERE resolution_date < claim_date
"""

FRAUD_RULE_HIT_RATES_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
n AS (SELECT policy_id, count(*) AS claim_count FROM c GROUP BY 1),
k AS (SELECT c.claim_amount > p.coverage_amount * 0.70 AS r1, n.claim_count >= 3 AS r2,
             (c.claim_date - p.start_date) < 30 AS r3
      FROM c JOIN policies p ON p.policy_id = c.policy_id JOIN n ON n.policy_id = c.policy_id
      WHERE c.status IN ('Pending', 'Under Review')),
rules AS (SELECT * FROM (VALUES
    (0, 'large_share_of_coverage', 40, 'Claim >70% of coverage'),
    (1, 'repeat_claims', 35, 'Policy has 3+ claims'),
    (2, 'early_claim', 25, 'Claim <30 days after policy start')) v(o, rule, points, reason)),
f AS (SELECT r.rule,
             count(*) FILTER (WHERE position(r.reason IN ff.flag_reason) > 0) AS flags_naming_rule,
             count(*) FILTER (WHERE position(r.reason IN ff.flag_reason) > 0
                              AND ff.review_outcome = 'Confirmed Fraud') AS confirmed,
             count(*) FILTER (WHERE position(r.reason IN ff.flag_reason) > 0
                              AND ff.review_outcome = 'False Positive') AS false_positive,
             count(*) FILTER (WHERE position(r.reason IN ff.flag_reason) > 0
                              AND ff.review_outcome = 'Under Review') AS under_review
      FROM rules r, fraud_flags ff GROUP BY r.rule)
SELECT r.rule, CAST(r.points AS INTEGER) AS points, r.reason,
       CASE r.o WHEN 0 THEN (SELECT count(*) FILTER (WHERE r1) FROM k)
                WHEN 1 THEN (SELECT count(*) FILTER (WHERE r2) FROM k)
                ELSE (SELECT count(*) FILTER (WHERE r3) FROM k) END AS open_claims_firing,
       f.flags_naming_rule, f.confirmed, f.false_positive, f.under_review,
       """ + sql_round_ratio("f.confirmed", "f.confirmed + f.false_positive", 2, 5, 100) + """
         AS confirmed_rate_pct
FROM rules r JOIN f USING (rule)
"""

REPEAT_CLAIMANTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
j AS (SELECT p.customer_id, c.claim_id, c.claim_date,
             lag(c.claim_date) OVER (PARTITION BY p.customer_id
                                     ORDER BY c.claim_date, c.claim_id) AS prev_date
      FROM c JOIN policies p ON p.policy_id = c.policy_id
      JOIN customers cu ON cu.customer_id = p.customer_id)
SELECT j.customer_id, cu.full_name, count(*) AS claims,
       count(*) FILTER (WHERE claim_date - prev_date <= 30) AS close_repeats,
       CAST(min(claim_date - prev_date) AS INTEGER) AS shortest_gap_days,
       max(claim_date) AS last_claim_date
FROM j JOIN customers cu ON cu.customer_id = j.customer_id
GROUP BY j.customer_id, cu.full_name
"""

ADJUSTER_WORKLOAD_BALANCE_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims),
n AS (SELECT adjuster_id, count(*) AS cases FROM c WHERE adjuster_id IS NOT NULL GROUP BY 1),
l AS (SELECT a.adjuster_id, a.full_name AS adjuster_name, a.specialization,
             coalesce(n.cases, 0) AS cases
      FROM adjusters a LEFT JOIN n ON n.adjuster_id = a.adjuster_id),
m AS (SELECT specialization, median(CAST(cases AS DOUBLE)) AS specialization_median
      FROM l GROUP BY specialization)
SELECT l.adjuster_id, l.adjuster_name, l.specialization, l.cases, m.specialization_median,
       CASE WHEN m.specialization_median = 0 THEN NULL
            ELSE l.cases / m.specialization_median END AS load_ratio,
       CASE WHEN m.specialization_median = 0 THEN NULL
            ELSE l.cases / m.specialization_median > 1.5 END AS overloaded
FROM l JOIN m ON l.specialization IS NOT DISTINCT FROM m.specialization
"""
