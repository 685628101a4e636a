"""The claims table stored in claim-year buckets.

Claims are written partitioned by a `bucket` column derived from the claim
year: p2021 for every year before 2022, then p2022, p2023, p2024, and pFuture
for 2025 onward. A read for a date range adds the matching bucket filter, so
Spark's partition pruning opens only the buckets the range can touch; inside
a bucket, files are range-partitioned and sorted by claim date, so Parquet
row-group statistics skip the rest.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimguard import schema as S

# Claim-year buckets: (first year, last year, name); None leaves a side open.
Buckets = tuple[tuple[int | None, int | None, str], ...]

YEAR_BUCKETS: Buckets = (
    (None, 2021, "p2021"),
    (2022, 2022, "p2022"),
    (2023, 2023, "p2023"),
    (2024, 2024, "p2024"),
    (2025, None, "pFuture"),
)

BUCKETED_CLAIMS = T.StructType(S.CLAIMS.fields + [T.StructField("bucket", T.StringType())])


def year_buckets(bounds: list[int]) -> Buckets:
    """Buckets for ascending year bounds: before the first, one per year, and the rest.

    `year_buckets([2022, 2023, 2024, 2025])` gives the model's default layout.
    """
    first, last = bounds[0], bounds[-1]
    out = [(None, first - 1, f"p{first - 1}")]
    out += [(y, y, f"p{y}") for y in bounds[:-1]]
    out.append((last, None, "pFuture"))
    return tuple(out)


def bucket_of(date: str | Column, buckets: Buckets = YEAR_BUCKETS) -> Column:
    """The claim-year bucket of a date."""
    year = F.year(date)
    out = None
    for low, high, name in buckets:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (year >= low)
        if high is not None:
            cond = cond & (year <= high)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def buckets_for_range(start: dt.date | str, end: dt.date | str,
                      buckets: Buckets = YEAR_BUCKETS) -> list[str]:
    """Names of the buckets whose years intersect [start, end]."""
    first = dt.date.fromisoformat(str(start)).year
    last = dt.date.fromisoformat(str(end)).year
    names = []
    for low, high, name in buckets:
        if (high is None or first <= high) and (low is None or last >= low):
            names.append(name)
    return names


def write_bucketed_claims(claims: DataFrame, location: str, mode: str = "append",
                          buckets: Buckets = YEAR_BUCKETS) -> None:
    """Write claims rows partitioned by claim-year bucket.

    Rows are range-partitioned on (claim_date, claim_id), so each task writes a
    contiguous date range into one or two buckets and a hot day is still split
    across tasks; each file is sorted by claim date for row-group skipping.
    """
    (claims.select(*S.CLAIMS.fieldNames())
     .withColumn("bucket", bucket_of("claim_date", buckets))
     .repartitionByRange("claim_date", "claim_id")
     .sortWithinPartitions("claim_date", "claim_id")
     .write.mode(mode).partitionBy("bucket").parquet(location))


def read_bucketed_claims(spark: SparkSession, location: str) -> DataFrame:
    """The bucketed claims table, with its declared schema and the bucket column."""
    return spark.read.schema(BUCKETED_CLAIMS).parquet(location)


def read_claims_range(spark: SparkSession, location: str, start: dt.date | str,
                      end: dt.date | str, buckets: Buckets = YEAR_BUCKETS) -> DataFrame:
    """Claims rows with claim_date in [start, end], opening only the matching buckets."""
    rows = read_bucketed_claims(spark, location).where(
        F.col("bucket").isin(buckets_for_range(start, end, buckets))
        & F.col("claim_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    return rows.select(*S.CLAIMS.fieldNames())


def bucket_summary(bucketed: DataFrame) -> DataFrame:
    """Rows and first and last claim date per non-empty bucket."""
    return bucketed.groupBy("bucket").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.min("claim_date").alias("first_claim_date"),
        F.max("claim_date").alias("last_claim_date"))


CLAIMS_HISTORY_LOAD_SQL = """
SELECT CASE WHEN year(claim_date) < 2022 THEN 'p2021' WHEN year(claim_date) = 2022 THEN 'p2022'
            WHEN year(claim_date) = 2023 THEN 'p2023' WHEN year(claim_date) = 2024 THEN 'p2024'
            ELSE 'pFuture' END AS bucket,
       count(*) AS rows, min(claim_date) AS first_claim_date, max(claim_date) AS last_claim_date
FROM claims GROUP BY 1
"""

CLAIMS_DATE_RANGE_READ_SQL = """
SELECT * FROM claims WHERE claim_date BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'
"""
