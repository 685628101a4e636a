"""Analytic queries over customers, policies, claims and flags.

Each function takes the table bundle and returns a lazy DataFrame with the
report's columns. Exact copies of claims rows count once throughout.

Scale notes. Flags are pre-aggregated per claim before they meet claims, so a
claim with k flags contributes one row with multiplicity k instead of k rows.
Per-policy and per-customer sums use partial aggregation, which absorbs the
hot policy and the fleet customer before the shuffle. Global ranks and tiles
go through `ranking`, never a single-task window.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimguard.functions.exprs import cents, exact_round_ratio, month_label, sql_round_ratio
from claimguard.operators.ranking import ntile_by, rank_by
from claimguard.session import ensure_checkpoint_dir
from claimguard.sources.tables import Tables, distinct_claims


def flag_stats(fraud_flags: DataFrame) -> DataFrame:
    """Per claim_id: number of flags, sum and max of their scores."""
    return fraud_flags.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("n_flags"),
        F.sum("risk_score").alias("flag_score_sum"),
        F.max("risk_score").alias("flag_score_max"),
    )


def _customer_claims(t: Tables, *claim_cols: str) -> DataFrame:
    """Distinct claims rows joined (inner) to their policy and its customer."""
    claims = distinct_claims(t.claims, "policy_id", *claim_cols)
    owners = t.policies.select("policy_id", "customer_id").join(
        t.customers.select("customer_id"), "customer_id")
    return claims.join(owners, "policy_id")


def _leaderboard(t: Tables, per_customer: DataFrame) -> DataFrame:
    # The per-customer totals feed the grand total, the distinct scores and the
    # ranked rows; computing the four-table join once and reading it three
    # times is cheaper than re-running it for each.
    ensure_checkpoint_dir(t.spark)
    per_customer = per_customer.checkpoint(eager=True)
    grand = per_customer.agg(F.sum("total_claimed")).scalar()
    with_share = per_customer.withColumn("_grand", grand)
    ranked = rank_by(with_share, "total_risk_score", "risk_rank", descending=True)
    names = t.customers.select("customer_id", "full_name", "city")
    return ranked.join(names, "customer_id").select(
        "customer_id",
        "risk_rank",
        "full_name",
        "city",
        F.col("total_claims").cast("bigint"),
        F.col("total_claimed").cast("decimal(22,2)").alias("total_claimed_eur"),
        F.col("total_risk_score").cast("decimal(15,2)"),
        F.col("max_single_risk").cast("decimal(5,2)"),
        exact_round_ratio(cents("total_claimed"), cents("_grand"), 2, 10, factor=100)
        .alias("pct_of_total"),
    )


def risk_leaderboard(t: Tables, corrected: bool = False) -> DataFrame:
    """Customers with claims ranked by the total risk score of their flags.

    As the report is defined, a claim with k flags has its amount counted k
    times (the left join fans out). `corrected=True` counts each claim's
    amount once and each flag once.
    """
    rows = _customer_claims(t, "claim_amount")
    stats = flag_stats(t.fraud_flags)
    if not corrected:
        joined = rows.join(stats, "claim_id", "left").withColumn(
            "_w", F.greatest(F.coalesce("n_flags", F.lit(0)), F.lit(1)))
        per_customer = joined.groupBy("customer_id").agg(
            F.countDistinct("claim_id").alias("total_claims"),
            F.sum(F.col("claim_amount") * F.col("_w")).alias("total_claimed"),
            F.sum("flag_score_sum").alias("total_risk_score"),
            F.max("flag_score_max").alias("max_single_risk"),
        )
    else:
        amounts = rows.groupBy("customer_id").agg(
            F.countDistinct("claim_id").alias("total_claims"),
            F.sum("claim_amount").alias("total_claimed"))
        risk = (rows.select("customer_id", "claim_id").distinct()
                .join(stats, "claim_id")
                .groupBy("customer_id").agg(
                    F.sum("flag_score_sum").alias("total_risk_score"),
                    F.max("flag_score_max").alias("max_single_risk")))
        per_customer = amounts.join(risk, "customer_id", "left")
    return _leaderboard(t, per_customer)


def claim_velocity(t: Tables) -> DataFrame:
    """Each claim with the previous claim date on its policy and the gap in days.

    Rows of a policy are ordered by (claim_date, claim_id). Rather than a
    window over each policy's claims, which would put a hot policy in one task,
    the work is split by (policy, day): a claim that is not the first of its
    day follows a claim of the same day, and the first claim of a day follows
    the policy's previous claim day. The per-policy window then runs over
    distinct claim days only, which the calendar bounds.
    """
    claims = distinct_claims(t.claims, "policy_id", "claim_amount", "status")
    policies = t.policies.select("policy_id", "policy_type", "customer_id")
    customers = t.customers.select("customer_id", "full_name")
    rows = claims.join(policies, "policy_id").join(customers, "customer_id")
    days = rows.groupBy("policy_id", "claim_date").agg(
        F.min("claim_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    per_policy = Window.partitionBy("policy_id")
    days = days.select(
        "policy_id", "claim_date", "_first_id",
        F.lag("claim_date").over(per_policy.orderBy("claim_date")).alias("_prev_day"),
        F.sum("_n").over(per_policy).alias("total_claims_on_policy"),
    )
    out = rows.join(days, ["policy_id", "claim_date"])
    prev = F.when(F.col("claim_id") == F.col("_first_id"), F.col("_prev_day")).otherwise(
        F.col("claim_date"))
    return out.select(
        "policy_id", "policy_type", "full_name", "claim_id", "claim_date",
        "claim_amount", "status",
        prev.alias("prev_claim_date"),
        F.datediff("claim_date", prev).cast("int").alias("days_since_last_claim"),
        F.col("total_claims_on_policy").cast("bigint"),
    )


def monthly_trend(t: Tables) -> DataFrame:
    """Claims per month with count, total and mean, plus a trailing three-row mean.

    The window spans output rows, so months without claims are skipped rather
    than counted as zero. Months are bounded by the calendar, so the ordered
    window over them is small.
    """
    claims = distinct_claims(t.claims, "claim_amount")
    monthly = claims.groupBy(month_label("claim_date").alias("month")).agg(
        F.count(F.lit(1)).alias("claim_count"),
        F.sum("claim_amount").alias("_total"),
    )
    trail = Window.orderBy("month").rowsBetween(-2, 0)
    monthly = monthly.select(
        "month", "claim_count", "_total",
        F.sum("claim_count").over(trail).alias("_cnt_sum"),
        F.count(F.lit(1)).over(trail).alias("_w"),
        F.sum("_total").over(trail).alias("_tot_sum"),
    )
    return monthly.select(
        "month",
        F.col("claim_count").cast("bigint"),
        F.col("_total").cast("decimal(22,2)").alias("total_amount"),
        exact_round_ratio(cents("_total"), "claim_count * 100", 2, 16).alias("avg_amount"),
        exact_round_ratio("_cnt_sum", "_w", 1, 10).alias("rolling_3m_claim_count"),
        exact_round_ratio(cents("_tot_sum"), "_w * 100", 2, 22).alias("rolling_3m_total_eur"),
    )


def _policy_claim_totals(t: Tables) -> DataFrame:
    claims = distinct_claims(t.claims, "policy_id", "claim_amount", "approved_amount")
    per_policy = claims.groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("claim_amount").alias("_claimed"),
        F.sum("approved_amount").alias("_approved"),
    )
    base = t.policies.select("policy_id", "policy_type", "coverage_amount", "premium_amount")
    zero = F.lit(0).cast("decimal(22,2)")
    return base.join(per_policy, "policy_id", "left").select(
        "policy_id", "policy_type", "coverage_amount", "premium_amount",
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("num_claims"),
        F.coalesce(F.col("_claimed").cast("decimal(22,2)"), zero).alias("total_claimed"),
        F.coalesce(F.col("_approved").cast("decimal(22,2)"), zero).alias("total_approved"),
        exact_round_ratio(cents("coalesce(_claimed, 0)"), cents("coverage_amount"), 2, 12,
                          factor=100).alias("claim_to_coverage_pct"),
        F.try_divide(F.coalesce("_claimed", F.lit(0)), F.col("coverage_amount")).alias("_ratio"),
    )


def _risk_label(tile: str) -> F.Column:
    return (F.when(F.col(tile) == 1, "HIGH RISK").when(F.col(tile) == 2, "MEDIUM RISK")
            .otherwise("LOW RISK"))


_QUARTILE_COLUMNS = ("policy_id", "policy_type", "coverage_amount", "premium_amount",
                     "num_claims", "total_claimed", "total_approved", "claim_to_coverage_pct")


def _ratio_digits(df: DataFrame) -> DataFrame:
    """Add the claimed-to-coverage ratio as _d0, _d1, _d2: its whole part, then 13 digits each.

    Long division of cents. Two ratios that differ do so within these digits, which a
    single decimal of Spark's precision can't hold.
    """
    df = df.withColumns({
        "_rest": F.expr("CAST(total_claimed * 100 AS DECIMAL(38, 0))"),
        "_cover": F.expr("CAST(nullif(coverage_amount, 0) * 100 AS DECIMAL(38, 0))")})
    for k in range(3):
        df = df.withColumn(f"_d{k}", F.expr("_rest DIV _cover")).withColumn(
            "_rest", F.expr("CAST((_rest % _cover) * 10000000000000 AS DECIMAL(38, 0))"))
    return df


def policy_risk_quartiles(t: Tables) -> DataFrame:
    """Every policy's claimed-to-coverage ratio cut into four equal tiles.

    The order is the exact ratio descending, null ratios last, then policy_id;
    tiles are numbered in parallel ranges of that order.
    """
    base = _ratio_digits(_policy_claim_totals(t))
    order = [*[F.col(f"_d{k}").desc_nulls_last() for k in range(3)], F.col("policy_id").asc()]
    tiled = ntile_by(base, order, 4, "risk_quartile")
    return tiled.select(*_QUARTILE_COLUMNS, "risk_quartile",
                        _risk_label("risk_quartile").alias("risk_label"))


def _places(spark: SparkSession, sketch: bytes, cuts: list[float]) -> list[tuple[float, float, float]]:
    """(cut, share of values up to it, share below it) for each cut, as a sketch of the values tells."""
    values = ", ".join(f"double('{v!r}')" for c in cuts for v in (c, math.nextafter(c, -math.inf)))
    shares = spark.createDataFrame([(sketch,)], "s binary").selectExpr(
        f"kll_sketch_get_rank_double(s, array({values})) AS shares").first()["shares"]
    return list(zip(cuts, shares[::2], shares[1::2]))


def policy_risk_quartiles_approx(t: Tables, size: int = 4096) -> DataFrame:
    """Risk quartiles from estimated cut points, with no global sort.

    One aggregate sketches the ratios; `size` sets the sketch's precision, about 0.1 % of all
    places by default. The sketch gives the ratios at the quarter places and how many policies
    lie before and up to each, so tiling the policies is a map-only step. Equal ratios always
    share a tile, that of their middle place where they span a cut point, and null ratios get
    tile 4.
    """
    base = _policy_claim_totals(t)
    key = F.coalesce(-F.col("_ratio").cast("double"), F.lit(float("inf")))
    found = base.select(key.alias("key")).groupBy(F.lit(1)).agg(
        F.expr(f"kll_sketch_agg_double(key, {size})").alias("sketch")).selectExpr(
        "sketch", "kll_sketch_get_quantile_double(sketch, array(0.25D, 0.5D, 0.75D)) AS cuts").first()
    places = _places(base.sparkSession, found["sketch"], found["cuts"]) if found else []
    tile = F.lit(1)
    for cut, _, _ in places:
        tile += (key > cut).cast("int")
    for cut, upto, before in places:
        middle = min(4, max(1, math.ceil(2 * (before + upto))))
        tile = F.when(key == cut, middle).otherwise(tile)
    tile = F.when(F.col("_ratio").isNull(), F.lit(4)).otherwise(tile)
    return base.withColumn("risk_quartile", tile.cast("int")).select(
        *_QUARTILE_COLUMNS, "risk_quartile", _risk_label("risk_quartile").alias("risk_label"))


def adjuster_performance(t: Tables) -> DataFrame:
    """Workload, outcomes, resolution time, payout and payout rank per adjuster.

    Claims are aggregated per adjuster_id first (partial aggregation absorbs
    the intake pool's load), then joined to the fixed-size adjusters table.
    """
    claims = distinct_claims(t.claims, "adjuster_id", "status", "resolution_date",
                             "approved_amount")
    per_adj = claims.where(F.col("adjuster_id").isNotNull()).groupBy("adjuster_id").agg(
        F.count(F.lit(1)).alias("cases_handled"),
        F.count_if(F.col("status") == "Approved").alias("approved"),
        F.count_if(F.col("status") == "Rejected").alias("rejected"),
        F.count_if(F.col("status") == "Fraud Suspected").alias("fraud_flagged"),
        F.sum(F.datediff("resolution_date", "claim_date")).alias("_days"),
        F.count("resolution_date").alias("_resolved"),
        F.sum("approved_amount").alias("_payout"),
    )
    adj = t.adjusters.select("adjuster_id", F.col("full_name").alias("adjuster_name"),
                             "specialization")
    joined = adj.join(per_adj, "adjuster_id", "left")
    # Adjusters are a fixed, small roster, so one ordered window over them is cheap.
    rank = F.dense_rank().over(Window.orderBy(F.col("_payout").desc_nulls_last()))
    return joined.select(
        "adjuster_id", "adjuster_name", "specialization",
        F.coalesce("cases_handled", F.lit(0)).cast("bigint").alias("cases_handled"),
        F.coalesce("approved", F.lit(0)).cast("bigint").alias("approved"),
        F.coalesce("rejected", F.lit(0)).cast("bigint").alias("rejected"),
        F.coalesce("fraud_flagged", F.lit(0)).cast("bigint").alias("fraud_flagged"),
        exact_round_ratio("_days", "_resolved", 1, 10).alias("avg_resolution_days"),
        F.col("_payout").cast("decimal(22,2)").alias("total_approved_eur"),
        exact_round_ratio("approved", "cases_handled", 1, 5, factor=100)
        .alias("approval_rate_pct"),
        rank.cast("int").alias("payout_rank"),
    )


def policy_chain(t: Tables, max_depth: int = 3, corrected: bool = False) -> DataFrame:
    """Paths from each Active policy to its claims and on, to `max_depth`.

    The walk joins a node to the claims whose policy_id equals it, and the next
    node is the claim_id, so from depth 3 on it follows whichever policy shares
    the claim's number. `corrected=True` stops at depth 2, the policy's own
    claims. Each level is one equi-join; a hot policy's many children are
    split by the adaptive skew join.
    """
    depth_limit = 2 if corrected else max_depth
    claims = distinct_claims(t.claims, "policy_id").select(
        F.col("policy_id").alias("_parent"), F.col("claim_id").alias("_child"))
    level = t.policies.where(F.col("status") == "Active").select(
        "customer_id", "policy_type", F.lit(1).alias("depth"),
        F.col("policy_id").cast("string").alias("chain_path"),
        F.col("policy_id").alias("_node"))
    levels = [level]
    for d in range(2, depth_limit + 1):
        level = level.join(claims, level["_node"] == claims["_parent"]).select(
            "customer_id", "policy_type", F.lit(d).alias("depth"),
            F.concat(F.col("chain_path"), F.lit(" -> "), F.col("_child").cast("string"))
            .alias("chain_path"),
            F.col("_child").alias("_node"))
        levels.append(level)
    out = levels[0]
    for nxt in levels[1:]:
        out = out.unionByName(nxt)
    return out.select("customer_id", "policy_type", F.col("depth").cast("int"), "chain_path")


# Reference SQL (DuckDB) for each query, over views named after the tables.

_DISTINCT_CLAIMS = "c AS (SELECT DISTINCT * FROM claims)"

RISK_LEADERBOARD_SQL = f"""
WITH {_DISTINCT_CLAIMS},
j AS (
  SELECT cu.customer_id, cl.claim_id, cl.claim_amount, ff.risk_score
  FROM customers cu JOIN policies p ON p.customer_id = cu.customer_id
  JOIN c cl ON cl.policy_id = p.policy_id
  LEFT JOIN fraud_flags ff ON ff.claim_id = cl.claim_id),
a AS (
  SELECT customer_id, count(DISTINCT claim_id) AS total_claims,
         sum(claim_amount) AS total_claimed, sum(risk_score) AS total_risk_score,
         max(risk_score) AS max_single_risk
  FROM j GROUP BY customer_id)
SELECT a.customer_id,
       CAST(rank() OVER (ORDER BY total_risk_score DESC NULLS LAST) AS INTEGER) AS risk_rank,
       cu.full_name, cu.city, total_claims,
       CAST(total_claimed AS DECIMAL(22,2)) AS total_claimed_eur,
       CAST(total_risk_score AS DECIMAL(15,2)) AS total_risk_score,
       max_single_risk,
       {sql_round_ratio('total_claimed * 100', 'sum(total_claimed) OVER () * 100', 2, 10, 100)}
         AS pct_of_total
FROM a JOIN customers cu USING (customer_id)
"""

RISK_LEADERBOARD_CORRECTED_SQL = f"""
WITH {_DISTINCT_CLAIMS},
j AS (
  SELECT cu.customer_id, cl.claim_id, cl.claim_date, cl.claim_amount
  FROM customers cu JOIN policies p ON p.customer_id = cu.customer_id
  JOIN c cl ON cl.policy_id = p.policy_id),
amounts AS (
  SELECT customer_id, count(DISTINCT claim_id) AS total_claims,
         sum(claim_amount) AS total_claimed FROM j GROUP BY customer_id),
risk AS (
  SELECT k.customer_id, sum(ff.risk_score) AS total_risk_score,
         max(ff.risk_score) AS max_single_risk
  FROM (SELECT DISTINCT customer_id, claim_id FROM j) k
  JOIN fraud_flags ff ON ff.claim_id = k.claim_id GROUP BY k.customer_id),
a AS (SELECT * FROM amounts LEFT JOIN risk USING (customer_id))
SELECT a.customer_id,
       CAST(rank() OVER (ORDER BY total_risk_score DESC NULLS LAST) AS INTEGER) AS risk_rank,
       cu.full_name, cu.city, total_claims,
       CAST(total_claimed AS DECIMAL(22,2)) AS total_claimed_eur,
       CAST(total_risk_score AS DECIMAL(15,2)) AS total_risk_score,
       max_single_risk,
       {sql_round_ratio('total_claimed * 100', 'sum(total_claimed) OVER () * 100', 2, 10, 100)}
         AS pct_of_total
FROM a JOIN customers cu USING (customer_id)
"""

CLAIM_VELOCITY_SQL = f"""
WITH {_DISTINCT_CLAIMS}
SELECT cl.policy_id, p.policy_type, cu.full_name, cl.claim_id, cl.claim_date,
       cl.claim_amount, cl.status,
       lag(cl.claim_date) OVER w AS prev_claim_date,
       CAST(cl.claim_date - lag(cl.claim_date) OVER w AS INTEGER) AS days_since_last_claim,
       count(*) OVER (PARTITION BY cl.policy_id) AS total_claims_on_policy
FROM c cl JOIN policies p ON p.policy_id = cl.policy_id
JOIN customers cu ON cu.customer_id = p.customer_id
WINDOW w AS (PARTITION BY cl.policy_id ORDER BY cl.claim_date, cl.claim_id)
"""

MONTHLY_TREND_SQL = f"""
WITH {_DISTINCT_CLAIMS},
m AS (
  SELECT strftime(claim_date, '%Y-%m') AS month, count(*) AS claim_count,
         sum(claim_amount) AS total FROM c GROUP BY 1),
w AS (
  SELECT *, sum(claim_count) OVER r AS cnt_sum, count(*) OVER r AS n,
         sum(total) OVER r AS tot_sum
  FROM m WINDOW r AS (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT month, claim_count, CAST(total AS DECIMAL(22,2)) AS total_amount,
       {sql_round_ratio('total * 100', 'claim_count * 100', 2, 16)} AS avg_amount,
       {sql_round_ratio('cnt_sum', 'n', 1, 10)} AS rolling_3m_claim_count,
       {sql_round_ratio('tot_sum * 100', 'n * 100', 2, 22)} AS rolling_3m_total_eur
FROM w
"""

_POLICY_TOTALS_SQL = f"""
WITH {_DISTINCT_CLAIMS},
s AS (
  SELECT p.policy_id, p.policy_type, p.coverage_amount, p.premium_amount,
         count(cl.claim_id) AS num_claims,
         CAST(coalesce(sum(cl.claim_amount), 0) AS DECIMAL(22,2)) AS total_claimed,
         CAST(coalesce(sum(cl.approved_amount), 0) AS DECIMAL(22,2)) AS total_approved
  FROM policies p LEFT JOIN c cl ON cl.policy_id = p.policy_id
  GROUP BY ALL)
"""

POLICY_RISK_QUARTILES_SQL = _POLICY_TOTALS_SQL + f"""
SELECT policy_id, policy_type, coverage_amount, premium_amount, num_claims,
       total_claimed, total_approved,
       {sql_round_ratio('total_claimed * 100', 'coverage_amount * 100', 2, 12, 100)}
         AS claim_to_coverage_pct,
       CAST(ntile(4) OVER o AS INTEGER) AS risk_quartile,
       CASE ntile(4) OVER o WHEN 1 THEN 'HIGH RISK' WHEN 2 THEN 'MEDIUM RISK'
            ELSE 'LOW RISK' END AS risk_label
FROM s
WINDOW o AS (ORDER BY CASE WHEN coverage_amount = 0 THEN NULL
                           ELSE CAST(total_claimed * 100 AS DOUBLE) / CAST(coverage_amount * 100 AS DOUBLE) END
             DESC NULLS LAST, policy_id)
"""

ADJUSTER_PERFORMANCE_SQL = f"""
WITH {_DISTINCT_CLAIMS},
s AS (
  SELECT a.adjuster_id, a.full_name AS adjuster_name, a.specialization,
         count(cl.claim_id) AS cases_handled,
         count(*) FILTER (WHERE cl.status = 'Approved') AS approved,
         count(*) FILTER (WHERE cl.status = 'Rejected') AS rejected,
         count(*) FILTER (WHERE cl.status = 'Fraud Suspected') AS fraud_flagged,
         sum(cl.resolution_date - cl.claim_date) AS days,
         count(cl.resolution_date) AS resolved,
         sum(cl.approved_amount) AS payout
  FROM adjusters a LEFT JOIN c cl ON cl.adjuster_id = a.adjuster_id
  GROUP BY ALL)
SELECT adjuster_id, adjuster_name, specialization, cases_handled, approved, rejected,
       fraud_flagged,
       {sql_round_ratio('days', 'resolved', 1, 10)} AS avg_resolution_days,
       CAST(payout AS DECIMAL(22,2)) AS total_approved_eur,
       {sql_round_ratio('approved', 'cases_handled', 1, 5, 100)} AS approval_rate_pct,
       CAST(dense_rank() OVER (ORDER BY payout DESC NULLS LAST) AS INTEGER) AS payout_rank
FROM s
"""

_CHAIN_LEVELS_SQL = f"""
WITH {_DISTINCT_CLAIMS},
d1 AS (SELECT customer_id, policy_type, 1 AS depth, CAST(policy_id AS VARCHAR) AS chain_path,
              policy_id AS node FROM policies WHERE status = 'Active'),
d2 AS (SELECT d1.customer_id, d1.policy_type, 2 AS depth,
              d1.chain_path || ' -> ' || CAST(cl.claim_id AS VARCHAR) AS chain_path,
              cl.claim_id AS node FROM d1 JOIN c cl ON cl.policy_id = d1.node),
d3 AS (SELECT d2.customer_id, d2.policy_type, 3 AS depth,
              d2.chain_path || ' -> ' || CAST(cl.claim_id AS VARCHAR) AS chain_path,
              cl.claim_id AS node FROM d2 JOIN c cl ON cl.policy_id = d2.node)
"""

POLICY_CHAIN_SQL = _CHAIN_LEVELS_SQL + """
SELECT customer_id, policy_type, CAST(depth AS INTEGER) AS depth, chain_path FROM d1
UNION ALL SELECT customer_id, policy_type, CAST(depth AS INTEGER), chain_path FROM d2
UNION ALL SELECT customer_id, policy_type, CAST(depth AS INTEGER), chain_path FROM d3
"""

POLICY_CHAIN_CORRECTED_SQL = _CHAIN_LEVELS_SQL + """
SELECT customer_id, policy_type, CAST(depth AS INTEGER) AS depth, chain_path FROM d1
UNION ALL SELECT customer_id, policy_type, CAST(depth AS INTEGER), chain_path FROM d2
"""
