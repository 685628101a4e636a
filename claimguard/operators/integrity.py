"""Bulk checks of the stored tables against their declared constraints.

Parquet files carry no constraints, so NOT NULL, value lists, lengths, keys
and foreign keys are checked as set operations over whole tables. Every check
returns one row per violation as (table_name, record_id, rule, column_name);
`record_id` is the row's first column. The null and domain checks of a table
test all of its columns in one scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard import schema as S
from claimguard.functions.text import folded
from claimguard.sources.tables import Tables, distinct_claims

VIOLATION_COLUMNS = ("table_name", "record_id", "rule", "column_name")


def _tests(table: str, rules: tuple[str, ...]) -> list[tuple[str, str, Column]]:
    """(rule, column, failing condition) for every column check of one table."""
    tests = []
    if "not_null" in rules:
        tests += [("not_null", c, F.col(c).isNull()) for c in S.REQUIRED.get(table, ())]
    if "domain" in rules:
        for (tbl, col), values in S.ENUMS.items():
            if tbl == table:
                allowed = [v.lower() for v in values]
                tests.append(("domain", col, ~F.lower(F.col(col)).isin(allowed)))
        for (tbl, col), limit in S.MAX_LENGTHS.items():
            if tbl == table:
                tests.append(("domain", col, F.char_length(F.col(col)) > limit))
    return tests


def _column_failures(t: Tables, rules: tuple[str, ...]) -> DataFrame:
    """One row per (row, failing column check), one scan per table for all its checks."""
    frames = []
    for table in S.STORED_TABLES:
        tests = _tests(table, rules)
        if not tests:
            continue
        failed = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in tests]))
        frames.append(getattr(t, table).select(
            F.lit(table).alias("table_name"),
            F.col(S.RECORD_ID[table]).alias("record_id"),
            F.explode(failed).alias("_f"),
        ).select("table_name", "record_id", "_f.rule", "_f.column_name"))
    return _union(frames)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def check_not_null(t: Tables) -> DataFrame:
    """Every null in a column the schema declares required."""
    return _column_failures(t, ("not_null",)).distinct()


def check_domains(t: Tables) -> DataFrame:
    """Values outside their value lists (ignoring case) or longer than declared; null passes."""
    return _column_failures(t, ("domain",)).distinct()


_SINGLE_KEYS = {
    "customers": "customer_id",
    "policies": "policy_id",
    "adjusters": "adjuster_id",
    "fraud_flags": "flag_id",
    "audit_log": "log_id",
}


def check_unique(t: Tables) -> DataFrame:
    """Key values held by two or more rows, and customers whose emails collide.

    Duplicate detection is an aggregate per key value. Emails collide when equal
    after case folding and accent removal.
    """
    return _duplicates(t).distinct()


def _by_key(rows: DataFrame, key: str) -> DataFrame:
    """The rows dealt out by `key`, over as many tasks as the session sets for shuffles.

    When no number is given, Spark merges shuffle partitions up to a size on disk.
    Bare keys compress so well that one task would then count millions of them.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def _duplicates(t: Tables) -> DataFrame:
    frames = []
    for table, key in _SINGLE_KEYS.items():
        keys = getattr(t, table).select(key).where(F.col(key).isNotNull())
        frames.append(
            _by_key(keys, key).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("record_id"),
                    F.lit("unique").alias("rule"), F.lit(key).alias("column_name"), "rows"))
    # Both claim keys come from one aggregate: rows per (claim_id, claim_date),
    # then summed per claim_id, so the large table is read and shuffled once.
    claim_keys = t.claims.select("claim_id", "claim_date").where(F.col("claim_id").isNotNull())
    per_key = _by_key(claim_keys, "claim_id").groupBy("claim_id", "claim_date").agg(
        F.count(F.lit(1)).alias("rows"))
    per_id = per_key.groupBy("claim_id").agg(F.sum("rows").alias("rows"))
    for keys, counted in ((["claim_id", "claim_date"], per_key), (["claim_id"], per_id)):
        frames.append(
            counted.where(F.col("rows") > 1)
            .select(F.lit("claims").alias("table_name"), F.col("claim_id").alias("record_id"),
                    F.lit("unique").alias("rule"), F.lit(",".join(keys)).alias("column_name"),
                    F.col("rows").cast("bigint")))
    emails = _by_key(t.customers.where(F.col("email").isNotNull()).select(
        "customer_id", folded("email").alias("_email")), "_email")
    shared = emails.groupBy("_email").agg(F.count(F.lit(1)).alias("rows")).where(
        F.col("rows") > 1)
    frames.append(
        emails.join(shared, "_email").select(
            F.lit("customers").alias("table_name"), F.col("customer_id").alias("record_id"),
            F.lit("unique").alias("rule"), F.lit("email").alias("column_name"), "rows"))
    return _union(frames)


def check_foreign_keys(t: Tables) -> DataFrame:
    """Rows that point at a parent that does not exist; a null adjuster passes."""
    return _orphans(t).distinct()


def _orphans(t: Tables) -> DataFrame:
    customers = t.customers.select("customer_id").where(F.col("customer_id").isNotNull())
    policies = t.policies.select("policy_id").where(F.col("policy_id").isNotNull())
    adjusters = t.adjusters.select("adjuster_id").where(F.col("adjuster_id").isNotNull())
    orphan_policies = t.policies.select("policy_id", "customer_id").join(
        customers, "customer_id", "left_anti").select(
        F.lit("policies").alias("table_name"), F.col("policy_id").alias("record_id"),
        F.lit("foreign_key").alias("rule"), F.lit("customer_id").alias("column_name"))
    claim_links = t.claims.select("claim_id", "policy_id", "adjuster_id")
    orphan_claims = claim_links.join(policies, "policy_id", "left_anti").select(
        F.lit("claims").alias("table_name"), F.col("claim_id").alias("record_id"),
        F.lit("foreign_key").alias("rule"), F.lit("policy_id").alias("column_name"))
    unknown_adjuster = claim_links.where(F.col("adjuster_id").isNotNull()).join(
        adjusters, "adjuster_id", "left_anti").select(
        F.lit("claims").alias("table_name"), F.col("claim_id").alias("record_id"),
        F.lit("foreign_key").alias("rule"), F.lit("adjuster_id").alias("column_name"))
    return orphan_policies.unionByName(orphan_claims).unionByName(unknown_adjuster)


def _found(parent: DataFrame, key: str, flag: str) -> DataFrame:
    """The non-null keys of a parent table, marked as found.

    Repeated keys may stay: they only repeat violations, which are made distinct at
    the end. Removing them here would keep Spark from splitting a hot key in the join.
    """
    return parent.select(key).where(F.col(key).isNotNull()).withColumn(flag, F.lit(True))


def _row_checks(t: Tables) -> DataFrame:
    """Not-null, domain and foreign-key violations, one pass over each table.

    Each child row is left-joined to the keys of its parents, then
    every column check of the row (including "no parent found") is evaluated
    together and exploded into violation rows.
    """
    frames = []
    for table in S.STORED_TABLES:
        df = getattr(t, table)
        tests = _tests(table, ("not_null", "domain"))
        if table == "policies":
            df = df.join(_found(t.customers, "customer_id", "_customer_found"),
                         "customer_id", "left")
            tests.append(("foreign_key", "customer_id", F.col("_customer_found").isNull()))
        if table == "claims":
            df = (df.join(_found(t.policies, "policy_id", "_policy_found"), "policy_id", "left")
                  .join(F.broadcast(_found(t.adjusters, "adjuster_id", "_adjuster_found")),
                        "adjuster_id", "left"))
            tests.append(("foreign_key", "policy_id", F.col("_policy_found").isNull()))
            tests.append(("foreign_key", "adjuster_id", F.col("adjuster_id").isNotNull()
                          & F.col("_adjuster_found").isNull()))
        failed = F.array_compact(F.array(*[
            F.when(cond, F.struct(F.lit(rule).alias("rule"), F.lit(col).alias("column_name")))
            for rule, col, cond in tests]))
        frames.append(df.select(
            F.lit(table).alias("table_name"),
            F.col(S.RECORD_ID[table]).alias("record_id"),
            F.explode(failed).alias("_f"),
        ).select("table_name", "record_id", "_f.rule", "_f.column_name"))
    return _union(frames)


def integrity_report(t: Tables) -> DataFrame:
    """Every violation of the four checks in one table, with a row count per violation.

    Per-row checks (nulls, value lists, lengths, missing parents) take one pass
    over each table; key duplicates take one aggregate per key. Repeated
    violations are removed once, at the end, in a single shuffle of the
    (small) violation list.
    """
    one = F.lit(1).cast("bigint").alias("rows")
    return (_row_checks(t).select(*VIOLATION_COLUMNS, one)
            .unionByName(_duplicates(t).select(*VIOLATION_COLUMNS,
                                               F.col("rows").cast("bigint")))
            .distinct())


def violation_counts(report: DataFrame) -> DataFrame:
    """Violations per table and rule, for the repair summary."""
    return report.groupBy("table_name", "rule").agg(
        F.count(F.lit(1)).cast("bigint").alias("violations"))


def restrict_delete(t: Tables) -> DataFrame:
    """Which customers and policies could be deleted: a parent with children may not be.

    Children are counted by aggregating the child table on the parent key and
    joining the counts to the parents, so a parent with very many children is
    just one count.
    """
    per_customer = t.policies.groupBy("customer_id").agg(F.count(F.lit(1)).alias("_n"))
    per_policy = distinct_claims(t.claims, "policy_id").groupBy("policy_id").agg(
        F.count(F.lit(1)).alias("_n"))
    customers = t.customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        F.lit("customers").alias("table_name"), F.col("customer_id").alias("record_id"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("children"))
    policies = t.policies.select("policy_id").join(per_policy, "policy_id", "left").select(
        F.lit("policies").alias("table_name"), F.col("policy_id").alias("record_id"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("children"))
    return customers.unionByName(policies).withColumn("deletable", F.col("children") == 0)


class AdmissionError(ValueError):
    """Raised by a strict admission when any incoming claim is rejected."""


def admit_claims(submissions: DataFrame, policies: DataFrame, strict: bool = False) -> DataFrame:
    """The admission rule on each incoming claim row.

    A claim on a policy whose status is Expired or Cancelled (any case) is
    rejected with the model's message; every other row, including rows whose
    policy is unknown or has no status, is accepted. Only the policy status is
    read. One output row per input row, repeats included. `strict=True` raises
    AdmissionError with the first rejection's message instead, as a statement
    that must admit all of its rows or none would.
    """
    status = F.lower(F.col("_policy_status"))
    pol = policies.select("policy_id", F.col("status").alias("_policy_status"))
    joined = submissions.select("claim_id", "received_at", "policy_id").join(
        pol, "policy_id", "left")
    message = (F.when(status == "expired", F.lit(S.EXPIRED_POLICY_MESSAGE))
               .when(status == "cancelled", F.lit(S.CANCELLED_POLICY_MESSAGE)))
    decided = joined.select(
        "claim_id", "received_at", "policy_id",
        F.when(message.isNull(), "accepted").otherwise("rejected").alias("decision"),
        message.alias("message"))
    if strict:
        first = decided.where(F.col("decision") == "rejected").select("message").first()
        if first is not None:
            raise AdmissionError(first["message"])
    return decided


# Reference SQL (DuckDB) for the checks.

_REQUIRED_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {S.RECORD_ID[table]} AS record_id, 'not_null' AS rule, "
    f"'{col}' AS column_name FROM {table} WHERE {col} IS NULL"
    for table, cols in S.REQUIRED.items() for col in cols)

CHECK_NOT_NULL_SQL = f"SELECT DISTINCT * FROM ({_REQUIRED_SQL}) v"

_DOMAIN_SQL = " UNION ALL ".join(
    [f"SELECT '{table}' AS table_name, {S.RECORD_ID[table]} AS record_id, 'domain' AS rule, "
     f"'{col}' AS column_name FROM {table} WHERE lower({col}) NOT IN "
     f"({', '.join(repr(v.lower()) for v in values)})"
     for (table, col), values in S.ENUMS.items()]
    + [f"SELECT '{table}', {S.RECORD_ID[table]}, 'domain', '{col}' FROM {table} "
       f"WHERE length({col}) > {limit}"
       for (table, col), limit in S.MAX_LENGTHS.items()])

CHECK_DOMAINS_SQL = f"SELECT DISTINCT * FROM ({_DOMAIN_SQL}) v"

CHECK_UNIQUE_SQL = " UNION ".join(
    [f"SELECT '{table}' AS table_name, {key} AS record_id, 'unique' AS rule, "
     f"'{key}' AS column_name, count(*) AS rows FROM {table} WHERE {key} IS NOT NULL "
     f"GROUP BY {key} HAVING count(*) > 1"
     for table, key in _SINGLE_KEYS.items()]
    + ["SELECT 'claims', claim_id, 'unique', 'claim_id,claim_date', count(*) FROM claims "
       "WHERE claim_id IS NOT NULL GROUP BY claim_id, claim_date HAVING count(*) > 1",
       "SELECT 'claims', claim_id, 'unique', 'claim_id', count(*) FROM claims "
       "WHERE claim_id IS NOT NULL GROUP BY claim_id HAVING count(*) > 1",
       "SELECT 'customers', customer_id, 'unique', 'email', rows FROM "
       "(SELECT customer_id, count(*) OVER (PARTITION BY "
       "replace(lower(strip_accents(email)), 'ß', 'ss')) AS rows "
       "FROM customers WHERE email IS NOT NULL) e WHERE rows > 1"])

CHECK_FOREIGN_KEYS_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'policies' AS table_name, policy_id AS record_id, 'foreign_key' AS rule,
         'customer_id' AS column_name
  FROM policies p WHERE NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = p.customer_id)
  UNION ALL
  SELECT 'claims', claim_id, 'foreign_key', 'policy_id'
  FROM claims cl WHERE NOT EXISTS (SELECT 1 FROM policies p WHERE p.policy_id = cl.policy_id)
  UNION ALL
  SELECT 'claims', claim_id, 'foreign_key', 'adjuster_id'
  FROM claims cl WHERE cl.adjuster_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM adjusters a WHERE a.adjuster_id = cl.adjuster_id)) v
"""

INTEGRITY_REPORT_SQL = f"""
SELECT DISTINCT * FROM (
  SELECT *, CAST(1 AS BIGINT) AS rows FROM ({CHECK_NOT_NULL_SQL}) a
  UNION ALL SELECT *, CAST(1 AS BIGINT) FROM ({CHECK_DOMAINS_SQL}) b
  UNION ALL SELECT * FROM ({CHECK_UNIQUE_SQL}) c
  UNION ALL SELECT *, CAST(1 AS BIGINT) FROM ({CHECK_FOREIGN_KEYS_SQL}) d) v
"""

RESTRICT_DELETE_SQL = """
WITH c AS (SELECT DISTINCT * FROM claims)
SELECT 'customers' AS table_name, cu.customer_id AS record_id,
       (SELECT count(*) FROM policies p WHERE p.customer_id = cu.customer_id) AS children,
       (SELECT count(*) FROM policies p WHERE p.customer_id = cu.customer_id) = 0 AS deletable
FROM customers cu
UNION ALL
SELECT 'policies', p.policy_id,
       (SELECT count(*) FROM c WHERE c.policy_id = p.policy_id),
       (SELECT count(*) FROM c WHERE c.policy_id = p.policy_id) = 0
FROM policies p
"""

ADMIT_CLAIMS_SQL = """
SELECT s.claim_id, s.received_at, s.policy_id,
       CASE WHEN lower(p.status) IN ('expired', 'cancelled') THEN 'rejected' ELSE 'accepted' END
         AS decision,
       CASE WHEN lower(p.status) = 'expired' THEN 'Cannot file claim on an expired policy.'
            WHEN lower(p.status) = 'cancelled' THEN 'Cannot file claim on a cancelled policy.'
       END AS message
FROM claim_submissions s LEFT JOIN policies p ON p.policy_id = s.policy_id
"""
