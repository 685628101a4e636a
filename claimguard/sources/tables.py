"""Typed scans of the model's tables.

A folder holds one Parquet file (or directory) per table, named after it. Each
is read with its declared schema; nothing is inferred, so a drifting file
raises instead of silently changing a result.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from claimguard import schema as S


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table `name` from folder `path` with its declared schema."""
    location = f"{path.rstrip('/')}/{name}.parquet"
    return spark.read.schema(S.SCHEMAS[name]).parquet(location)


@dataclass
class Tables:
    """The tables of one model instance, each a lazy DataFrame.

    Tables are read on first access, so a job touching two tables never opens
    the other six.
    """

    spark: SparkSession
    path: str | None = None
    _frames: dict[str, DataFrame] = field(default_factory=dict)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in S.SCHEMAS:
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self.path is None:
                raise AttributeError(f"table {name} is not set")
            frames[name] = read_table(self.spark, self.path, name)
        return frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this bundle with one table replaced."""
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.path, frames)

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """A bundle made from DataFrames already in hand."""
        return cls(spark, None, dict(frames))


def load_tables(spark: SparkSession, path: str) -> Tables:
    """Typed, lazy scans of every table in folder `path`."""
    return Tables(spark, path)


def distinct_claims(claims: DataFrame, *columns: str) -> DataFrame:
    """Claims rows with exact copies removed, keeping only `columns` (all if none).

    The identity (claim_id, claim_date) is always kept, and rows equal in it
    are copies of one row, so a distinct over the projected columns equals
    projecting the distinct rows while hashing only the columns a report
    reads. Partial aggregation drops most copies before the shuffle.
    """
    keep = list(dict.fromkeys([*S.CLAIM_KEY, *(columns or claims.columns)]))
    return claims.select(*keep).distinct()


def stream_table(spark: SparkSession, path: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table `name` under `path` as a file stream with its declared schema.

    The glob matches the table whether it is stored as one file or as a folder
    of files; new files landing anywhere under the folder are picked up batch
    by batch.
    """
    reader = spark.readStream.schema(S.SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{path.rstrip('/')}/{name}.parquet*")


# Column defaults of the model, applied when an appended row omits the column.
def _defaults(now) -> dict[tuple[str, str], object]:
    return {
        ("customers", "created_at"): now,
        ("policies", "status"): S.DEFAULT_POLICY_STATUS,
        ("policies", "created_at"): now,
        ("adjusters", "is_active"): True,
        ("claims", "approved_amount"): 0,
        ("claims", "status"): S.DEFAULT_CLAIM_STATUS,
        ("fraud_flags", "flagged_at"): now,
        ("fraud_flags", "review_outcome"): S.DEFAULT_REVIEW_OUTCOME,
        ("audit_log", "changed_by"): S.DEFAULT_CHANGED_BY,
        ("audit_log", "changed_at"): now,
    }


def with_defaults(name: str, rows: DataFrame, now) -> DataFrame:
    """Rows for table `name` in its declared column order, omitted columns defaulted.

    A column the rows do not carry takes the model's default (or null when it
    has none); a column they carry keeps its values, an explicit null included.
    `now` fills the creation and change times.
    """
    from pyspark.sql import functions as F
    defaults = _defaults(now)
    cols = []
    for field in S.SCHEMAS[name].fields:
        if field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get((name, field.name))
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return rows.select(*cols)
