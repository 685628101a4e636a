"""Claims snapshots that share the year buckets which didn't change.

A run that changes claims writes a new snapshot, never over an old one. Only buckets with
a changed or new claim are written; for the others the snapshot names the folder where an
earlier run left them. The list has one row a bucket.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard import schema as S
from claimguard.sources import buckets as B

#: Where each bucket of a snapshot lies.
Snapshot = dict[str, str]


def bucket_names(claims: DataFrame) -> set[str]:
    """The buckets that the claims fall into, a handful."""
    return {r["bucket"] for r in claims.select(B.bucket_of("claim_date").alias("bucket")).distinct().collect()}


def write_snapshot(claims: DataFrame, run_dir: str, base: Snapshot | None = None) -> Snapshot:
    """Write the buckets that `claims` hold in full, take the others from `base`, and list all."""
    spark, location = claims.sparkSession, f"{run_dir}/claims"
    B.write_bucketed_claims(claims, location, mode="overwrite")
    written = B.read_bucketed_claims(spark, location).select("bucket").distinct().collect()
    snapshot = (base or {}) | {r["bucket"]: f"{location}/bucket={r['bucket']}" for r in written}
    spark.createDataFrame(sorted(snapshot.items()), "bucket string, location string").coalesce(
        1).write.mode("overwrite").parquet(f"{run_dir}/snapshot")
    return snapshot


def find_snapshot(spark: SparkSession, run_dir: str) -> Snapshot:
    """The snapshot that a finished run left."""
    return dict(spark.read.schema("bucket string, location string").parquet(f"{run_dir}/snapshot").collect())


def read_snapshot(spark: SparkSession, snapshot: Snapshot, buckets: Collection[str] | None = None) -> DataFrame:
    """The claims of a snapshot, or of some of its buckets; no other bucket is opened."""
    folders = [folder for name, folder in snapshot.items() if buckets is None or name in buckets]
    if not folders:
        return spark.createDataFrame([], S.CLAIMS)
    return spark.read.schema(S.CLAIMS).parquet(*folders)

