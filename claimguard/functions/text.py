"""Text comparison that Spark's own functions don't offer."""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_ACCENTS = dict.fromkeys(range(0x300, 0x370))


@cache
def _folding() -> tuple[str, str, dict[str, str]]:
    """Letters that fold to one other, accents last; these others; and for texts of several
    letters the signs that fold to them."""
    single, several = {}, defaultdict(str)
    for sign in map(chr, range(0x20000)):
        small = sign.casefold()
        bare = unicodedata.normalize("NFD", small).translate(_ACCENTS)
        if small == sign and bare == unicodedata.normalize("NFD", sign):
            continue
        if len(bare) > 1:
            several[bare] += sign
        else:
            single[sign] = bare
    order = sorted(single, key=lambda sign: not single[sign])
    return "".join(order), "".join(single[sign] for sign in order), dict(several)


def folded(column: str) -> Column:
    """A text without letter case and accents, all else as it is.

    A collation that ignores case and accents also ignores the difference between 2 and a
    raised 2, wide and narrow letters, and invisible signs.
    """
    letters, folds, several = _folding()
    plain = F.translate(column, letters, folds)
    rules = F.array(*[F.struct(F.lit(f"[{signs}]").alias("signs"), F.lit(fold).alias("fold"))
                      for fold, signs in several.items()])
    return F.when(F.col(column).rlike(r"^[\x00-\x7F]*$"), F.lower(column)).when(
        plain.rlike(f"[{''.join(several.values())}]"), F.aggregate(
            rules, plain, lambda text, rule: F.regexp_replace(text, rule["signs"], rule["fold"]))).otherwise(plain)
