"""Recorded changes of any table, field by field.

Change records are JSON objects whose fields differ between tables, so they are read as
variants: no table's fields need to be known here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimguard.operators.ranking import lag_by

_ROW = ("log_id", "table_name", "record_id", "action", "changed_by", "changed_at")


def _fields(column: str) -> Column:
    """The fields of a JSON object with their values; null for all else."""
    return F.expr(f"TRY_VARIANT_GET(TRY_PARSE_JSON({column}), '$', 'MAP<STRING, VARIANT>')")


def _text(value: str) -> Column:
    """A field's value as text, with numbers as plain decimals; null for a JSON null.

    A number too large or too fine for 38 digits stays in exponent form.
    """
    return F.expr(
        f"CASE WHEN SCHEMA_OF_VARIANT({value}) = 'DOUBLE' THEN COALESCE(REGEXP_REPLACE(CAST(IF("
        f"ABS(CAST({value} AS DOUBLE)) < 1e-6 AND CAST({value} AS DOUBLE) <> 0, NULL, "
        f"TRY_VARIANT_GET({value}, '$', 'DECIMAL(38, 18)')) AS STRING), '[.]?0+$', ''), CAST({value} AS STRING)) "
        f"ELSE CAST({value} AS STRING) END")


def field_history(audit_log: DataFrame) -> DataFrame:
    """One row for each change record and field that it names, with the values before and after.

    `unlogged` marks a record whose old value isn't the new value of the field's record before,
    by (changed_at, log_id): the field changed in between and nothing tells how. Records are
    compared through one global order, so one with a very long history is no burden to one task.
    """
    named = audit_log.select(*_ROW, _fields("old_value").alias("o"), _fields("new_value").alias("n")).select(
        "*", F.explode(F.array_union(F.coalesce(F.map_keys("o"), F.array().cast("array<string>")),
                                     F.coalesce(F.map_keys("n"), F.array().cast("array<string>")))).alias("field"))
    values = named.withColumns({"_old": F.expr("o[field]"), "_new": F.expr("n[field]"),
                                "_named": F.coalesce(F.map_contains_key("o", F.col("field")), F.lit(False))}).select(
        *_ROW, "field", "_named", _text("_old").alias("old_value"), _text("_new").alias("new_value"))
    steps = lag_by(values, ["table_name", "record_id", "field"], [F.col("changed_at").asc(), F.col("log_id").asc()],
                   ["new_value", "log_id"], prefix="_before_")
    return steps.select(
        "log_id", "table_name", "record_id", "field", "action", "old_value", "new_value", "changed_by", "changed_at",
        (F.col("_named") & F.col("_before_log_id").isNotNull()
         & ~F.col("old_value").eqNullSafe(F.col("_before_new_value"))).alias("unlogged"))


# Reference SQL (DuckDB).

_PLAIN = r"""CASE json_type({0}) WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN {0} ->> '$'
  WHEN 'OBJECT' THEN CAST({0} AS VARCHAR) WHEN 'ARRAY' THEN CAST({0} AS VARCHAR) WHEN 'BOOLEAN' THEN {0} ->> '$'
  ELSE regexp_replace(regexp_replace({0} ->> '$', '([.][0-9]*?)0+$', '\1'), '[.]$', '') END"""

AUDIT_FIELD_HISTORY_SQL = f"""
WITH j AS (SELECT *, CAST(old_value AS JSON) AS o, CAST(new_value AS JSON) AS n FROM audit_log),
k AS (SELECT *, unnest(list_distinct(list_concat(coalesce(json_keys(o), []), coalesce(json_keys(n), []))))
             AS field FROM j),
v AS (SELECT log_id, table_name, record_id, field, action, changed_by, changed_at,
             coalesce(list_contains(json_keys(o), field), false) AS named,
             json_extract(o, '$."' || field || '"') AS a, json_extract(n, '$."' || field || '"') AS b FROM k),
t AS (SELECT *, {_PLAIN.format("a")} AS old_text, {_PLAIN.format("b")} AS new_text FROM v),
l AS (SELECT *, lag(new_text) OVER w AS before, row_number() OVER w AS place FROM t
      WINDOW w AS (PARTITION BY table_name, record_id, field ORDER BY changed_at, log_id))
SELECT log_id, table_name, record_id, field, action, old_text AS old_value, new_text AS new_value, changed_by,
       changed_at, named AND place > 1 AND old_text IS DISTINCT FROM before AS unlogged
FROM l
"""
