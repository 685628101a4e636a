"""Column expressions shared by the operators.

Money is decimal with cents and is never summed as double. Rounded ratios are
computed exactly: for non-negative integral n and d, n/d rounded half up to k
places is (2 * n * 10^k + d) div (2 * d), scaled back by 10^k. Decimal division
alone would first round to a fixed scale and could round a value just below a
half up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(col: str) -> str:
    """SQL text of a money column as whole cents in decimal(38,0)."""
    return f"CAST({col} * 100 AS DECIMAL(38,0))"


def exact_round_ratio(num: str, den: str, places: int, precision: int,
                      factor: int = 1) -> Column:
    """The column of `round_ratio_text`."""
    return F.expr(round_ratio_text(num, den, places, precision, factor))


def round_ratio_text(num: str, den: str, places: int, precision: int, factor: int = 1) -> str:
    """SQL text of round(factor * num / den, places), half away from zero and exact.

    `num` and `den` are SQL texts of integral values (counts, days or cents),
    `den` positive; `factor` is a whole multiplier such as 100 for a
    percentage. The result is null when `den` is 0 or null.
    """
    scale = 10 ** places
    n = f"CAST({num} AS DECIMAL(38,0))"
    d = f"CAST({den} AS DECIMAL(38,0))"
    quotient = f"((abs({n}) * {2 * scale * factor} + {d}) DIV (2 * {d}))"
    return (
        f"CASE WHEN {d} = 0 THEN NULL ELSE "
        f"CAST(CAST(CASE WHEN {n} < 0 THEN -{quotient} ELSE {quotient} END AS DECIMAL(38,0))"
        f" / {scale} AS DECIMAL({precision},{places})) END"
    )


def sql_round_ratio(num: str, den: str, places: int, precision: int, factor: int = 1) -> str:
    """The same exact rounding as DuckDB SQL text, for reference queries."""
    scale = 10 ** places
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST({den} AS HUGEINT)"
    q = f"((abs({n}) * {2 * scale * factor} + {d}) // (2 * {d}))"
    unit = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return (f"(CASE WHEN {d} = 0 THEN NULL ELSE CAST(CAST(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END"
            f" AS DECIMAL(38,0)) * {unit} AS DECIMAL({precision},{places})) END)")


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the divisor is 0 or null (a dashboard DIVIDE)."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def month_label(col: str | Column) -> Column:
    """Calendar month of a date as 'yyyy-MM'."""
    return F.date_format(col, "yyyy-MM")


def enum_position(col: str | Column, values: Sequence[str]) -> Column:
    """Position of a value in its declared list, for sorting by declaration order."""
    return F.array_position(F.array(*[F.lit(v) for v in values]), col)


def risk_tier(score: str | Column) -> Column:
    """Customer risk tier from the highest flag score; LOW also when there is none."""
    s = F.col(score) if isinstance(score, str) else score
    return (F.when(s >= 85, "CRITICAL").when(s >= 65, "HIGH")
            .when(s >= 40, "MEDIUM").otherwise("LOW"))
