"""Phrases, source divergence and vector search against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from claimguard.llm import divergence, phrases, vector_search, words
from claimguard.llm.transducers import Transducer

SMALL = {c: c + 32 for c in range(65, 91)}


def _documents(spark, n=240):
    """Short texts of few words in four languages, with odd ones and a column that clashes."""
    rng = random.Random(5)
    vocabulary = ["New", "york", "CITY", "the", "of", "Éa", "éa", "x1", "état-major", " ", "ß", "日本"]
    rows = [("".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", "\t", ", ", "\n", " \x0b", "  "])
                     for _ in range(rng.randint(0, 60))),
             rng.choice(["en", "en", "de", None]), rng.choice(["a", "b", "é", None]), 1, "word")
            for _ in range(n)]
    rows += rows[:20] + [(None, "en", "a", 1, "w"), ("", "", "", 1, "w"), ("?!", "none", "a", 1, "w"),
                         ("new york " * 30_000, "long", "b", 1, "w"), ("a" * 100_000, "long", "b", 1, "w")]
    return rows, spark.createDataFrame(rows, "text string, lang string, source string, n int, term string")


def _collocations(rows, least, top):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(found)
            counts[lang or "und"].update(tuple(found[i:i + k]) for k in (1, 2, 3)
                                         for i in range(len(found) - k + 1))
    out = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {q for p, a in kept.items() if len(p) == 3 for q in (p[:2], p[1:]) if 100 * a >= 50 * f[q]}
        scored = []
        for p in kept.keys() - covered:
            score, k = min((1000000 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, totals[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return out


def test_collocations_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(words, "SIZE", 3000)  # many chunks, filters and ranges also for few texts
    monkeypatch.setattr(phrases, "COUNTED", 2000)
    monkeypatch.setattr(phrases, "RANGE", 1000)
    rows, docs = _documents(spark)
    got = phrases.collocations(docs, least=4, top=40).collect()
    want = _collocations(rows, 4, 40)
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 100
    assert phrases.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("bits", [2, 20, 32, 42])
def test_phrase_keys_are_lossless(bits):
    numbers = np.random.default_rng(1).integers(0, 2 ** bits, (3, 5000)).astype(np.uint64)
    quotients, remainders = phrases.permute(*numbers, bits)
    assert max(quotients.max(), remainders.max()) < 2 ** (3 * bits // 2)
    assert np.array_equal(phrases.restore(quotients, remainders, bits), numbers)


def test_transducers_number_their_terms_both_ways():
    rng = random.Random(2)
    terms = sorted({"".join(rng.choices("abé", k=rng.randint(1, 7))).encode() for _ in range(900)})
    graph = Transducer.from_bytes(Transducer.build(terms).to_bytes())
    assert graph.ordinals(pa.array(terms)[5:]).tolist() == list(range(5, len(terms)))
    assert [graph.term(i) for i in range(len(terms))] == terms
    assert set(graph.ordinals(pa.array([t + b"~" for t in terms] + [b""]))) == {-1}
    # Equal ends are stored once: all words of ten letters from two need eleven states.
    assert len(Transducer.build(sorted(f"{i:010b}".encode() for i in range(1024))).ends) == 11


def _audit(rows, least, top):
    documents, counts = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source, *_ in rows:
        found = [t.translate(SMALL) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        documents[lang or ""].update(set(found))
        counts[lang or ""][source or ""].update(found)
    out = []
    for lang, groups in counts.items():
        terms = sorted((t for t, n in documents[lang].items() if n >= least), key=str.encode)

        def shares(count):
            total = sum(count[t] for t in terms)
            return [1 + 10 ** 9 * (count[t] + 1) // (total + len(terms)) for t in terms]

        usual, share = shares(sum(groups.values(), Counter())), {s: shares(c) for s, c in groups.items()}
        for s, p in share.items():
            pairs = [(-sum((a - b) ** 2 // b for a, b in zip(p, q)), o.encode()) for o, q in share.items() if o != s]
            marks = [(-((a - b) ** 2 // b), t.encode()) for t, a, b in zip(terms, p, usual)
                     if groups[s][t] and a > b]
            out += [(lang, s, part, item.decode(), -value, i)
                    for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top]))
                    for i, (value, item) in enumerate(found, 1)]
    return out


def test_source_divergence_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(words, "SIZE", 3000)
    monkeypatch.setattr(divergence, "SLICE", 3)
    monkeypatch.setattr(divergence, "BLOCK", 6)
    rows, docs = _documents(spark)
    got = divergence.audit(docs, least=3, top=4).collect()
    want = _audit(rows, 3, 4)
    assert sorted(map(tuple, got)) == sorted(want) and len(want) > 40
    assert divergence.audit(docs.limit(0)).count() == 0


def _closest(rows, k):
    sound = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows
             if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for place, (i, v) in enumerate(sound):
        if i % 5 == 0:
            found = sorted((-min(max(sum(a * b for a, b in zip(v, w)), -2 ** 63), 2 ** 63 - 1), j)
                           for other, (j, w) in enumerate(sound) if other != place)
            out += [(i, rank, j, -score) for rank, (score, j) in enumerate(found[:k], 1)]
    return out


@pytest.mark.parametrize("odd", [[], [(900, [1e30, 1.0]), (905, [1e18, -1e18, 3.0])]])
def test_vector_search_equals_brute_force(spark, monkeypatch, odd):
    monkeypatch.setattr(vector_search, "BLOCK", 300)
    rng = random.Random(3)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 1)]) for _ in range(12)]) for i in range(300)]
    rows += rows[:30] + [(i, rows[7][1]) for i in range(400, 420)] + odd + [
        (500, None), (505, []), (510, [1.0, None]), (515, [float("nan")]), (520, [float("inf")]),
        (525, [-1.0]), (None, [1.0]), (530, [0.0] * 12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr(
        "vec_id", "embedding", "1 AS row", "2 AS score").repartition(5)
    got = vector_search.highest_products(table, table["vec_id"] % 5 == 0, k=4).collect()
    assert sorted(map(tuple, got)) == sorted(_closest(rows, 4))
    assert vector_search.highest_products(table.limit(0), table["vec_id"] % 5 == 0).count() == 0


def test_vectors_that_cannot_win_are_left_early():
    rng = np.random.default_rng(4)
    postings, query = rng.integers(-99, 99, (32, 4000)).astype(float), rng.integers(-99, 99, 32).astype(float)
    scores = (query @ postings).astype(np.int64)
    bound = int(np.sort(scores)[-10])
    places, found = vector_search.competitive(query, postings, postings.max(axis=1), postings.min(axis=1), bound)
    assert np.array_equal(places, np.flatnonzero(scores >= bound)) and np.array_equal(found, scores[places])
