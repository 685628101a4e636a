"""Global ranking without funnelling every row through one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. These
helpers range-partition on the sort key instead, compute prefix sums inside each
range in parallel, and add per-range offsets. The offsets table has one row per
range partition, so broadcasting it is bounded by the partition count, not by
the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimguard.session import ensure_checkpoint_dir


def _parallelism(df: DataFrame) -> int:
    ensure_checkpoint_dir(df.sparkSession)
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def _add_offsets(local: DataFrame, totals: DataFrame, out: str,
                 total: str | None = None) -> DataFrame:
    """Add `out`: `_local` plus the totals of all ranges before the row's own.

    `totals` has one row (_range, _total) for each range. With `total`, also add the
    sum over all ranges.
    """
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"),
        F.sum("_total").over(Window.partitionBy()).alias("_all"))
    result = (local.join(F.broadcast(offsets), "_range")
              .withColumn(out, F.col("_offset") + F.col("_local")))
    if total:
        result = result.withColumnRenamed("_all", total)
    return result.drop("_range", "_local", "_offset", "_all")


def exclusive_prefix_sum(df: DataFrame, order: Sequence[Column], weight: str,
                         out: str, total: str | None = None) -> DataFrame:
    """Add `out`: the sum of `weight` over every row strictly before it in `order`.

    `order` must be a total order (add a unique tie-break) for the result to be
    deterministic. With `total`, also add the sum of `weight` over all rows,
    taken from the per-range totals rather than another pass over `df`.
    """
    ranged = df.repartitionByRange(_parallelism(df), *order).withColumn(
        "_range", F.spark_partition_id())
    # Range bounds come from a sample whose outcome can vary between two
    # evaluations of the same plan, and both the per-range prefix sums and the
    # per-range totals must see one assignment of rows to ranges. A reliable
    # checkpoint fixes that assignment and survives the loss of an executor.
    ranged = ranged.checkpoint(eager=True)
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.coalesce(F.sum(weight).over(before), F.lit(0)))
    return _add_offsets(local, ranged.groupBy("_range").agg(F.sum(weight).alias("_total")),
                        out, total)


def count_before(df: DataFrame, order: Sequence[Column], out: str,
                 total: str | None = None) -> DataFrame:
    """Add `out`: the number of rows before each one in `order`, a total order.

    The rows are sorted before the checkpoint, where a generated id keeps both their
    range (its upper bits) and their place in it (the lower 33), so they are shuffled
    only once. With `total`, also add the number of all rows.
    """
    placed = df.repartitionByRange(_parallelism(df), *order).sortWithinPartitions(
        *order).withColumn("_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    local = placed.withColumns({
        "_range": F.shiftright("_id", 33),
        "_local": F.col("_id").bitwiseAND(F.lit((1 << 33) - 1))}).drop("_id")
    return _add_offsets(local, local.groupBy("_range").agg(F.count(F.lit(1)).alias("_total")),
                        out, total)


def max_before(df: DataFrame, order: Sequence[Column], value: Column, out: str) -> DataFrame:
    """Add `out`: the largest `value` of all rows before each one in `order`, a total order.

    Null on the first row. Range bounds are fixed as in `exclusive_prefix_sum`.
    """
    ranged = df.withColumn("_value", value).repartitionByRange(_parallelism(df), *order).withColumn(
        "_range", F.spark_partition_id()).checkpoint(eager=True)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("_range").agg(F.max("_value").alias("_total")).select(
        "_range", F.max("_total").over(earlier).alias("_offset"))
    before = Window.partitionBy("_range").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return ranged.withColumn("_local", F.max("_value").over(before)).join(
        F.broadcast(offsets), "_range").withColumn(out, F.greatest("_local", "_offset")).drop(
        "_value", "_range", "_local", "_offset")


def rank_by(df: DataFrame, value: str, out: str, descending: bool = True,
            dense: bool = False) -> DataFrame:
    """SQL RANK (or DENSE_RANK) of `value`, nulls last; equal values share a rank.

    Rows are first reduced to one row per distinct value with its row count
    (partial aggregation, no skew), ranks are computed over the distinct values
    in parallel ranges, and joined back on the value. Rows with a null value,
    often the largest group, take the rank after the last value directly
    instead of meeting the join on one key. Ties are never broken.
    """
    key = F.col(value)
    sort = key.desc_nulls_last() if descending else key.asc_nulls_last()
    values = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rows"))
    if dense:
        values = values.withColumn("_rows", F.lit(1).cast("bigint"))
    ranked = exclusive_prefix_sum(values, [sort], "_rows", "_before")
    ranked = ranked.select(F.col(value).alias("_value"),
                           (F.col("_before") + 1).cast("int").alias(out))
    null_rank = ranked.where(F.col("_value").isNull()).agg(F.max(out)).scalar()
    known = df.where(key.isNotNull()).join(
        ranked.where(F.col("_value").isNotNull()), key == F.col("_value")).drop("_value")
    missing = df.where(key.isNull()).withColumn(out, null_rank.cast("int"))
    return known.unionByName(missing)


def row_number_by(df: DataFrame, order: Sequence[Column], out: str) -> DataFrame:
    """ROW_NUMBER over a total `order`, computed in parallel ranges."""
    return count_before(df, order, "_before").withColumn(out, F.col("_before") + 1).drop("_before")


def ntile_by(df: DataFrame, order: Sequence[Column], tiles: int, out: str) -> DataFrame:
    """NTILE(tiles) over a total `order`: consecutive tiles whose sizes differ by
    at most one, earlier tiles taking the extra rows."""
    numbered = count_before(df, order, "_before", total="_n").withColumn(
        "_rn", F.col("_before") + 1)
    total = F.col("_n")
    q = F.floor(total / tiles)
    r = total - q * tiles
    big = r * (q + 1)
    tile = (F.when(F.col("_rn") <= big, F.floor((F.col("_rn") - 1) / (q + 1)) + 1)
            .otherwise(r + F.floor((F.col("_rn") - big - 1) / q) + 1))
    return numbered.withColumn(out, tile.cast("int")).drop("_rn", "_n", "_before")


def assign_ids(rows: DataFrame, existing: DataFrame, id_col: str,
               order: Sequence[Column]) -> DataFrame:
    """Give `rows` new ids in `id_col`, consecutive above the largest id in `existing`.

    Ids follow the total `order`; numbering runs in parallel ranges, and the
    current maximum is a one-row scalar.
    """
    base = existing.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = row_number_by(rows, order, "_n")
    return numbered.withColumn(id_col, (base + F.col("_n")).cast("bigint")).drop("_n")


def lag_by(df: DataFrame, group: Sequence[str], order: Sequence[Column],
           values: Sequence[str], prefix: str = "prev_",
           number: str | None = None) -> DataFrame:
    """LAG of `values` within each `group`, ordered by `order`, with no per-group task.

    Rows get one global row number over (group, order); a row's predecessor is
    the row numbered one less when it belongs to the same group. The lookup is
    an equi-join on unique row numbers, so however large one group is, its rows
    spread evenly over the cluster. `order` must make the order total. With
    `number`, the global row number is kept in that column.
    """
    numbered = row_number_by(df, [*[F.col(g).asc_nulls_first() for g in group], *order],
                             "_rn")
    previous = numbered.select(
        (F.col("_rn") + 1).alias("_rn"),
        *[F.col(g).alias(f"_prev_group_{g}") for g in group],
        *[F.col(v).alias(f"_prev_value_{v}") for v in values])
    joined = numbered.join(previous, "_rn", "left")
    same = None
    for g in group:
        cond = F.col(g).eqNullSafe(F.col(f"_prev_group_{g}"))
        same = cond if same is None else same & cond
    kept = [F.col("_rn").alias(number)] if number else []
    return joined.select(
        *df.columns, *kept,
        *[F.when(same, F.col(f"_prev_value_{v}")).alias(f"{prefix}{v}") for v in values])


def row_number_within(df: DataFrame, group: Sequence[str], order: Sequence[Column],
                      out: str) -> DataFrame:
    """ROW_NUMBER within each `group`, with no per-group task.

    The global row number over (group, order) minus the first number of the
    group; the per-group first number is a partial aggregate joined back.
    """
    numbered = row_number_by(df, [*[F.col(g).asc_nulls_first() for g in group], *order],
                             "_rn")
    first = numbered.groupBy(*group).agg(F.min("_rn").alias("_first")).select(
        *[F.col(g).alias(f"_first_{g}") for g in group], "_first")
    cond = None
    for g in group:
        c = F.col(g).eqNullSafe(F.col(f"_first_{g}"))
        cond = c if cond is None else cond & c
    joined = numbered.join(first, cond)
    return joined.withColumn(out, (F.col("_rn") - F.col("_first") + 1).cast("int")).drop(
        "_rn", "_first", *[f"_first_{g}" for g in group])
