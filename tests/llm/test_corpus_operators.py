"""Corpus operators against brute force, on small made-up rows with nulls, repeats and odd texts."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimguard.llm import (bpe, embeddings, mixing, personal_data, quality_classifier,
                            quality_rules, secret_scan, simhash, token_counts, warc)
from claimguard.operators import components

DOCS = "doc_id bigint, text string, source string, f string, row int"


def _docs(spark, texts, source=None):
    return spark.createDataFrame(
        [(i, t, source or f"s{i % 3}", "kept", 7) for i, t in enumerate(texts)], DOCS)


def _prose(seed, n):
    words = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("ne", "so", "vi", "da", "po")]
    return " ".join(random.Random(seed).choices(words, k=n))


def test_components_take_the_smallest_node_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 130)}}


def test_linked_fingerprints_equal_all_pairs_also_in_dense_groups(spark, monkeypatch):
    monkeypatch.setattr(simhash, "DENSE", 5)
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(150)}
    centre = rng.getrandbits(64)
    while len(prints) < 260:
        prints.add(centre ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    got = {tuple(r) for r in simhash.linked_fingerprints(
        spark.createDataFrame([(p,) for p in signed], "f long"), 2).collect()}
    want = {(min(a, b), max(a, b)) for i, a in enumerate(signed) for b in signed[:i]
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    assert got == want and len(want) > 100


def test_near_duplicates_keep_one_row_of_each_group_and_all_columns(spark):
    text = _prose(1, 60)
    docs = _docs(spark, [text, text.upper(), None, "", _prose(2, 60), text, "  \n"])
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    assert groups == {0: 0, 1: 0, 5: 0, 2: 2, 3: 2, 6: 2, 4: 4}
    kept = simhash.drop_near_duplicates(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_classifier_tells_held_out_junk_from_prose(spark):
    texts = [_prose(i, 40) + "." if i % 2 else _prose(i, 40).replace(" ", "### ") for i in range(120)]
    docs = _docs(spark, texts + [None, ""])
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)] + [(None, 1), (3, None)],
                                   "doc_id long, label int")
    got = {r["doc_id"]: r for r in quality_classifier.classify(docs, labels).collect()}
    assert all(got[i]["predicted"] == i % 2 for i in range(80, 120))
    assert got[120]["score"] == got[121]["score"]
    empty = quality_classifier.classify(docs, labels.limit(0)).select("score").distinct()
    assert [r[0] for r in empty.collect()] == [0.5]


def test_a_repeated_document_trains_the_classifier_once(spark):
    docs = _docs(spark, [_prose(i, 30) for i in range(20)])
    labels = docs.selectExpr("doc_id", "int(doc_id % 2) AS label")
    copies = docs.where("doc_id = 3").crossJoin(spark.range(500).select()).unionByName(docs)
    assert np.array_equal(quality_classifier.train(copies, labels), quality_classifier.train(docs, labels))


def test_mix_reaches_its_targets_and_reruns_agree(spark):
    rng = random.Random(4)
    rows = [(i, "abcd"[i % 4] if i % 9 else None, rng.randint(0, 300)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = mixing.plan_mix(docs).toPandas()
    sizes = {s: sum(r[2] for r in rows if r[1] == s) for s in ("a", "b", "c", "d", None)}
    weights, left = dict(zip(sizes, (5, 2, 1, 5, 2))), 1.5 * sum(sizes.values())
    want, open_ = {}, set(sizes)
    while over := {s for s in open_ if left * weights[s] / sum(weights[o] for o in open_) > 2 * sizes[s]}:
        want |= {s: 2 * sizes[s] for s in over}
        left, open_ = left - sum(2 * sizes[s] for s in over), open_ - over
    want |= {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
    for source, part in got.groupby("source", dropna=False):
        source = source if isinstance(source, str) else None
        assert part["target"].iloc[0] == pytest.approx(want[source])
        assert abs(part["taken"].sum() - want[source]) <= 0.005 * want[source]
    assert (got["taken"] <= 2 * got["size"]).all()
    again = mixing.plan_mix(docs.repartition(5)).toPandas()
    assert dict(zip(got["doc_id"], got["taken"])) == dict(zip(again["doc_id"], again["taken"]))


def test_a_source_with_one_long_document_comes_near_its_target(spark):
    sizes = [1500] + [13 * i % 97 + 20 for i in range(60)]
    docs = spark.createDataFrame([(i, s, n) for s in "abc" for i, n in enumerate(sizes)],
                                 "doc_id long, source string, size long")
    for source, part in mixing.plan_mix(docs, weights=(5, 3, 2)).toPandas().groupby("source"):
        assert abs(part["taken"].sum() / part["target"].iloc[0] - 1) < 0.01


def test_mixing_keeps_all_columns(spark):
    docs = _docs(spark, [_prose(i, 20) for i in range(12)]).withColumnRenamed("f", "_copy")
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).distinct().subtract(docs).isEmpty()


@pytest.mark.parametrize("limits", [(1000, 1 << 28, 1 << 22), (3, 2000, 10)])
def test_archives_read_back_as_written(spark, scratch, monkeypatch, limits):
    for name, limit in zip(("BLOCK", "ARCHIVE", "RETURNED"), limits):
        monkeypatch.setattr(warc, name, limit)
    pages = [(i, f"https://w{i % 3}.example.com/p?{i % 5}", f"<p>é{i % 7}</p>") for i in range(50)]
    pages += [(50, None, None), (51, "no address", ""), (52, "https://a.example.org/\t\n", "x\r\n\r\ny")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    directory = warc.write(df, scratch)
    wanted = df.select(warc.sort_key(F.col("url")).alias("key"), F.col("page_id").alias("id"))
    got = {r["page_id"]: r for r in warc.read(directory, scratch, wanted).collect()}
    assert len(got) == len(pages)
    for number, _, html in pages:
        last = max(p[0] for p in pages if (p[2] or "") == (html or ""))
        row = got[number]
        assert row["payload_bytes"] == len((html or "").encode())
        assert row["refers_to"] == (None if last == number else last)
        assert row["payload"] == ((html or "") if last == number else None)


def test_personal_data_is_found_where_it_stands(spark):
    # Made-up addresses and numbers that pass their checks.
    texts = ["😀 a.b@c.example, 10.0.0.1!", "card 4111 1111 1111 1111 or 4111 1111 1111 1112",
             "GB82 WEST 1234 5698 7654 32 and GB82 WEST 1234 5698 7654 33", "call 555-123-4567",
             "code 555-123-4567", None, "", "1" * 20000 + "a" * 20000]
    got = [[(s["kind"], s["start"], s["end"]) for s in r["found"]] for r in personal_data.find(
        _docs(spark, texts)).orderBy("doc_id").collect()]
    assert got[0] == [("email", 2, 15), ("ip", 17, 25)]
    assert got[1] == [("card", 5, 24)]
    assert got[2] == [("iban", 0, 27)]
    assert [s[0] for s in got[3]] == ["local_phone"]
    assert got[4:] == [[], [], [], []]
    clean = personal_data.redact(_docs(spark, texts)).orderBy("doc_id").collect()
    assert clean[0]["text"] == "😀 [EMAIL], [IP]!"
    assert clean[5]["text"] is None


def test_local_numbers_may_end_a_sentence_and_follow_any_spaces(spark):
    # Made-up numbers.
    texts = ["call 555-123-4567.", "Phone:   555-123-4567 - home", "Tel. (555) 123-4567, fax",
             "phone 555-123-4567 555-765-4321", "call 555-123-4567.8", "call 12 555-123-4567"]
    clean = [r["text"] for r in personal_data.redact(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert clean[:3] == ["call [LOCAL_PHONE].", "Phone:   [LOCAL_PHONE] - home",
                         "Tel. [LOCAL_PHONE], fax"]
    assert clean[3] == "phone [LOCAL_PHONE] [LOCAL_PHONE]"
    assert clean[4:] == texts[4:]


def test_a_word_before_a_list_of_numbers_counts_for_all_that_are_near(spark):
    # Made-up numbers.
    texts = ["Phone 555-123-4567 or 555-765-4321", "Phone 555-123-4567" + " " * 30 + "or 555-765-4321"]
    docs = _docs(spark, texts)
    found = [r["found"] for r in personal_data.find(docs).orderBy("doc_id").collect()]
    assert [[(s["start"], s["end"]) for s in f] for f in found] == [[(6, 18), (22, 34)], [(6, 18)]]
    clean = [r["text"] for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert clean == ["Phone [LOCAL_PHONE] or [LOCAL_PHONE]", texts[1].replace("555-123-4567", "[LOCAL_PHONE]")]


def test_quality_rules_equal_brute_force_and_bad_hosts_lose_their_documents(spark):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    texts = [_prose(1, 50), "a b c d e " * 9, "x\ny z\nx\n \n", None, "", "# $$ é", "to " * 12]
    rows = quality_rules.judge(_docs(spark, texts)).collect()
    for row in rows:
        text = texts[row["doc_id"]] or ""
        words = word.findall(text)
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if word.search(line)]
        assert (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
    bad = _docs(spark, ["short"] * 60 + [_prose(3, 50)], "bad")
    good = _docs(spark, [_prose(i, 50) for i in range(60)], "good").withColumn(
        "doc_id", F.col("doc_id") + 100)
    kept = {r["doc_id"] for r in quality_rules.judge(bad.unionByName(good)).where("kept").collect()}
    assert kept == set(range(100, 160))


def test_bpe_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    rng = random.Random(2)
    texts = ["", "aaaa " * 50, "it's ΣΑΣ <|endoftext|> é\x1c\x85", "ab" * 20000] + [
        "".join(rng.choices("aAbe '’\t\ńİς²٣19_-<|>🙂漢", k=rng.randint(1, 30))) for _ in range(300)]
    rows = bpe.encode(_docs(spark, texts + [None]), bpe.read_vocabulary(path), decoded=True).collect()
    for row in rows:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == library.decode(ids, skip_special_tokens=False)


def test_embedding_links_reach_nine_in_ten_of_brute_force_and_add_none(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(900, 48))
    near = x[:300] + rng.normal(size=(300, 48)) * rng.uniform(0.05, 0.5, size=(300, 1))
    x = np.vstack([x, near, x[:1] + rng.normal(size=(700, 48)) * 0.03])
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [
        (5000, None), (5001, [0.0] * 48), (5002, [float("nan")] * 48), (5003, []), (5004, [1.0, 2.0])]
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    want = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i]["n_links"] for i in range(len(x))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(5000, 5005))


def test_account_numbers_end_where_their_country_says(spark):
    # Published example numbers, none of them a real account.
    numbers = ["ES91 2100 0418 4502 0005 1332", "DE89370400440532013000", "GB29 NWBK 6016 1331 9268 19",
               "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S"]
    texts = [f"pay {n}{end}" for n in numbers for end in (" BANK", " 2024 AB", ".", "")]
    wrong = ["pay ES92 2100 0418 4502 0005 1332 BANK", "pay XX91 2100 0418 4502 0005 1332", "DE893704004405320130001"]
    clean = [r["text"] for r in personal_data.redact(_docs(spark, texts + wrong)).orderBy("doc_id").collect()]
    assert clean == [f"pay [IBAN]{end}" for _ in numbers for end in (" BANK", " 2024 AB", ".", "")] + wrong


def test_secret_scan_learns_to_drop_false_findings(spark):
    # Made-up findings and texts; none of the values is a real credential.
    rng = random.Random(6)
    value = lambda: "".join(rng.choices("0123456789abcdef", k=40))
    findings = [("api token = ", value(), 1) for _ in range(60)] + [
        ("see commit ", value(), 0) for _ in range(60)] + [("word ", "karelo" * 4, 0)] * 60
    model = secret_scan.train(spark.createDataFrame(findings, "before string, value string, label int"),
                              ["karelo"])
    docs = _docs(spark, [f"é token = {value()} x", f"commit {value()}", None, "karelo" * 5])
    got = {r["doc_id"]: (r["start"], r["is_secret"]) for r in secret_scan.scan(
        docs, model, ["karelo"]).collect()}
    assert got == {0: (10, True), 1: (7, False), 3: (0, False)}


def test_secret_candidates_are_values_without_their_names(spark):
    # Made-up values; none is a real credential.
    value = "0a1b2c3d4e5f6a7b8c9d"
    texts = [f"api_key={value}", f"export MY_SERVICE_AWS_SECRET={value}", f"/?token={value}&a=1",
             f"key: {value}=="]
    got = [(r["doc_id"], r["value"], r["before"]) for r in secret_scan.candidates(
        _docs(spark, texts)).orderBy("doc_id", "start").collect()]
    assert got == [(0, value, "api_key="), (1, "MY_SERVICE_AWS_SECRET", "export "),
                   (1, value, "export MY_SERVICE_AWS_SECRET="), (2, value, "/?token="),
                   (3, value + "==", "key: ")]


def test_secret_candidates_after_a_name_may_be_short_and_have_any_signs(spark):
    # Made-up passwords.
    texts = ["é password: hunter2pass.", 'password = "S3cr3t!Pa$$w0rd#99x"', "?token=abc12345&api_key=d!f67890",
             '{"pwd":"a b$c9 d","user":"someone"}', "password: abc", "word: hunter2pass", None,
             "key" * 50000 + "=" * 50000 + "." * 50000]
    rows = secret_scan.candidates(_docs(spark, texts)).where("doc_id < 7").orderBy("doc_id", "start").collect()
    assert [(r["doc_id"], r["value"]) for r in rows] == [
        (0, "hunter2pass"), (1, "S3cr3t!Pa$$w0rd#99x"), (2, "abc12345"), (2, "d!f67890"), (3, "a b$c9 d")]
    assert all(texts[r["doc_id"]][r["start"]:r["end"]] == r["value"] for r in rows)
    assert rows[0]["before"] == "é password: "


def test_line_tokens_add_up_to_those_of_the_whole_text(spark):
    ranks = token_counts.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ["one two\n\nthré\n", None, "", "a" + " " * 200000 + "b", "\n" * 50]
    rows = token_counts.by_line(_docs(spark, texts), ranks).toPandas()
    encoding, _ = token_counts._worker_encoding(ranks)
    for i, text in enumerate(texts):
        part = rows[rows["doc_id"] == i]
        assert part["n_tokens"].sum() == len(token_counts.encode(text or "", encoding))
        assert part["end"].max() == len(text or "")
        assert len(part) == (text or "").count("\n") + 1


def test_empty_tables_give_empty_results(spark):
    docs = _docs(spark, ["x"]).limit(0)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    for result in (simhash.near_duplicates(docs), simhash.drop_near_duplicates(docs), mixing.mix(docs),
                   personal_data.find(docs), quality_rules.judge(docs),
                   embeddings.near_duplicates(vectors)):
        assert result.count() == 0
