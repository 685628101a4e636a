"""Intermediate tables that several later steps read."""

from __future__ import annotations

from pyspark.sql import DataFrame

from claimguard.session import work_dir


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to shared storage and read it back.

    The rows are computed once however often they are read, survive the loss of
    an executor, and can't change between two reads.
    """
    path = f"{work_dir(df.sparkSession, purpose)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
