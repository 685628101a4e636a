"""Taking over another insurer's book: its records join the stored tables under new ids.

Stored tables are never rewritten. A takeover writes the rows it adds to its own folder, and
they count from the moment the manifest lists it; `stored_tables` reads a table with all that
was added. The batch's name is its key there, so a batch is added once however often it runs.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard import schema as S
from claimguard.operators.ranking import assign_ids
from claimguard.plans import jobs as J
from claimguard.sources.tables import Tables, distinct_claims, with_defaults

JOB = "portfolio_takeover"
#: The tables of a book, parents first, with the columns that name a record of another table.
LINKS = {
    "customers": {},
    "adjusters": {},
    "policies": {"customer_id": "customers"},
    "claims": {"policy_id": "policies", "adjuster_id": "adjusters"},
    "fraud_flags": {"claim_id": "claims", "reviewed_by": "adjusters"},
}


def stored_tables(spark: SparkSession, t: Tables, store: str) -> Tables:
    """The tables with the rows that finished takeovers added."""
    runs = J.finished_locations(spark, store, JOB)
    for name in LINKS if runs else ():
        added = spark.read.schema(S.SCHEMAS[name]).parquet(*[f"{run}/added/{name}" for run in runs])
        t = t.with_table(name, getattr(t, name).unionByName(added))
    return t


def _take_over_table(spark: SparkSession, name: str, rows: DataFrame, stored: DataFrame,
                     ids: dict[str, DataFrame], run_dir: str, now: dt.datetime | str) -> DataFrame:
    """Decide on the rows of one table and write those it adds and rejects; adds its new ids to `ids`."""
    key, links = S.RECORD_ID[name], LINKS[name]
    linked = rows
    for column, parent in links.items():
        linked = linked.join(ids[parent].toDF(column, f"_{column}"), column, "left")
    found = [F.col(c).isNull() | F.col(f"_{c}").isNotNull() for c in links]
    decided = J.stage(linked.withColumn("_accepted", reduce(F.Column.__and__, found, F.lit(True))),
                      f"{run_dir}/decided/{name}")
    accepted = decided.where("_accepted")
    ids[name] = J.stage(assign_ids(
        accepted.select(F.col(key).alias("source_id")).where("source_id IS NOT NULL").distinct(),
        stored.select(F.col(key).alias("new_id")), "new_id", [F.col("source_id")]).select("source_id", "new_id"),
        f"{run_dir}/ids/{name}")
    added = accepted.join(ids[name], accepted[key] == F.col("source_id"), "left").withColumns(
        {key: F.col("new_id")} | {c: F.col(f"_{c}") for c in links}).select(*rows.columns)
    J.write_table(with_defaults(name, added, now), f"{run_dir}/added/{name}")
    J.write_table(decided.where("NOT _accepted").select(*rows.columns), f"{run_dir}/quarantine/{name}")
    date = F.col("claim_date") if name == "claims" else F.lit(None).cast("date")
    return decided.select(F.lit(name).alias("table_name"), F.col(key).alias("source_id"), date.alias("claim_date"),
                          F.col("_accepted").alias("accepted")).join(ids[name], "source_id", "left").select(
        "table_name", "source_id", "claim_date", "accepted", F.when(F.col("accepted"), F.col("new_id")).alias("new_id"))


def portfolio_takeover(spark: SparkSession, t: Tables, book: Tables, store: str, batch: str,
                       now: dt.datetime | str) -> DataFrame:
    """Append the `book`'s customers, adjusters, policies, claims and flags to the stored tables.

    Returns (table_name, source_id, claim_date, accepted, new_id) for every incoming row. A row
    is rejected if it names a record that isn't an accepted row of the book, and so are the rows
    that name it; rejected rows go to quarantine as they came. New ids lie above all stored ones
    and rows with the same id keep sharing one. Columns that the book lacks get their defaults.
    A `batch` that was added before changes nothing and returns the same rows.
    """
    run_dir = f"{store}/takeovers/run={batch}"
    if run_dir not in J.finished_locations(spark, store, JOB):
        stored, ids = stored_tables(spark, t, store), {}
        decisions = [_take_over_table(
            spark, name, distinct_claims(book.claims) if name == "claims" else getattr(book, name),
            getattr(stored, name), ids, run_dir, now) for name in LINKS]
        J.write_table(reduce(DataFrame.unionByName, decisions), f"{run_dir}/decisions")
        J.record_run(spark, store, JOB, batch, now, run_dir)
    return spark.read.schema("table_name string, source_id bigint, claim_date date, accepted boolean, new_id bigint"
                             ).parquet(f"{run_dir}/decisions")
