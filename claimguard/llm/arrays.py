"""Small array expressions that the column operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once however often `use` reads it."""
    return F.transform(F.array(value), use)[0]


def indexes(n: Column) -> Column:
    """0 to n - 1."""
    return F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def running_total(values: Column, block: int = 256) -> Column:
    """For each element, the sum up to and including it.

    Sums run inside blocks, on top of the sums of whole blocks, so long arrays cost
    little more for each element than short ones.
    """
    def total(a):
        return F.aggregate(a, F.lit(0).cast("bigint"), lambda s, x: s + x)

    def within(a, before):
        return F.transform(a, lambda x, i: before[F.floor(i / block).cast("int")] + total(
            F.slice(a, (F.floor(i / block) * block + 1).cast("int"), i % block + 1)))

    def blocks(a):
        return F.transform(indexes(F.ceil(F.size(a) / block).cast("int")),
                           lambda b: total(F.slice(a, b * block + 1, block)))

    return let(values, lambda a: let(blocks(a), lambda sums: let(
        F.transform(sums, lambda _, b: total(F.slice(sums, F.lit(1), b))),
        lambda before: within(a, before))))


def texts_before(found: Column, gaps: Column, n: int) -> Column:
    """For each match in a text, up to `n` characters ahead of it, earlier matches included.

    `gaps` are the texts before, between and after the matches, none of which is empty. So
    the `n` matches before one reach back far enough, and time is in proportion to the text.
    """
    ahead = F.transform(gaps, lambda g: F.right(g, F.lit(n)))
    return let(ahead, lambda a: let(
        F.transform(found, lambda m, i: F.right(F.concat(a[i], m), F.lit(n))),
        lambda parts: F.transform(found, lambda _, i: F.right(F.concat(F.array_join(F.slice(
            parts, F.greatest(i - n, F.lit(0)) + 1, F.least(i, F.lit(n))), ""), a[i]), F.lit(n)))))
