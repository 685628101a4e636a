"""Publishing report datasets as files for the dashboard and other readers.

Each dataset goes under its own name in one folder, in Parquet, CSV or JSON;
a `_PUBLISHED` marker folder is written last so a reader can tell a finished
export from one in progress.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimguard.operators.reports import (
    CUSTOMER_360_SQL, EXECUTIVE_DASHBOARD_SQL, INVESTIGATION_QUEUE_SQL, customer_360,
    executive_dashboard, investigation_queue,
)
from claimguard.sources.tables import Tables

FORMATS = ("parquet", "csv", "json")

EXPORT_SCHEMA = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("format", T.StringType()),
])


# Text formats keep timestamps to the microsecond; CSV also keeps text exactly:
# edge spaces stay, and values may span lines.
_TEXT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_CSV_OPTIONS = {**_TEXT_OPTIONS, "header": "true", "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "multiLine": "true"}
_OPTIONS = {"csv": _CSV_OPTIONS, "json": _TEXT_OPTIONS, "parquet": {}}


def write_dataset(df: DataFrame, location: str, fmt: str) -> None:
    df.write.mode("overwrite").format(fmt).options(**_OPTIONS[fmt]).save(location)


def read_dataset(spark: SparkSession, location: str, fmt: str, schema: T.StructType) -> DataFrame:
    """Read a published dataset back with the schema it was written with."""
    return spark.read.schema(schema).format(fmt).options(**_OPTIONS[fmt]).load(location)


def report_datasets(t: Tables, as_of) -> dict[str, Callable[[], DataFrame]]:
    """The datasets the dashboard imports: three views and three base tables."""
    return {
        "executive_dashboard": lambda: executive_dashboard(t),
        "investigation_queue": lambda: investigation_queue(t, as_of),
        "customer_360": lambda: customer_360(t),
        "claims": lambda: t.claims,
        "policies": lambda: t.policies,
        "customers": lambda: t.customers,
    }


def publish_datasets(spark: SparkSession, datasets: dict[str, Callable[[], DataFrame]],
                     folder: str, fmt: str = "parquet") -> DataFrame:
    """Write each dataset under `folder/<name>`; returns (dataset, rows, format).

    Row counts are read from the published files, so they describe what a
    reader will see.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
    counts = []
    for name, build in datasets.items():
        df = build()
        location = f"{folder}/{name}"
        write_dataset(df, location, fmt)
        rows = read_dataset(spark, location, fmt, df.schema).count()
        counts.append((name, rows, fmt))
    summary = spark.createDataFrame(counts, EXPORT_SCHEMA)
    summary.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_PUBLISHED")
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{folder}/_PUBLISHED")


def export_reports(spark: SparkSession, t: Tables, folder: str, fmt: str = "parquet",
                   as_of="2025-01-01") -> DataFrame:
    """Publish the three reporting views and the claims, policies and customers tables."""
    return publish_datasets(spark, report_datasets(t, as_of), folder, fmt)


def published_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The dataset list of a finished export."""
    return spark.read.schema(EXPORT_SCHEMA).parquet(f"{folder}/_PUBLISHED").select(
        "dataset", F.col("rows").cast("bigint"), "format")


def _export_rows_sql() -> str:
    parts = [("executive_dashboard", f"({EXECUTIVE_DASHBOARD_SQL})"),
             ("investigation_queue", f"({INVESTIGATION_QUEUE_SQL})"),
             ("customer_360", f"({CUSTOMER_360_SQL})"),
             ("claims", "claims"), ("policies", "policies"), ("customers", "customers")]
    return " UNION ALL ".join(
        f"SELECT '{name}' AS dataset, (SELECT count(*) FROM {src} x) AS rows, "
        f"'parquet' AS format" for name, src in parts)


# Reference SQL (DuckDB): the rows each published dataset must have.
REPORTS_EXPORT_SQL = _export_rows_sql()
