"""Folding of letter case and accents against Python's own tables."""

from __future__ import annotations

import unicodedata

from claimguard.functions.text import folded


def test_every_letter_folds_as_unicode_says(spark):
    signs = [chr(i) for i in range(1, 0x20000) if not 0xD800 <= i < 0xE000 and not 0xAC00 <= i < 0xD7A4]
    words = [f"A{sign}z" for sign in signs]
    rows = spark.createDataFrame([(w,) for w in words], "w string")
    got = {r["w"]: r["f"] for r in rows.select("w", folded("w").alias("f")).collect()}

    def plain(text):
        return "".join(c for c in unicodedata.normalize("NFD", text.casefold()) if not "̀" <= c <= "ͯ")

    wrong = [w for w in words if unicodedata.normalize("NFD", got[w]) != plain(w)]
    assert not wrong, [(hex(ord(w[1])), got[w], plain(w)) for w in wrong[:8]]
