"""The corpus operators applied to the tables of a folder, one function each.

Every function takes (spark, path), path being a folder with the tables `documents`,
`labels`, `pages` and `embeddings` as Parquet, and returns one row for each row of the
table it reads unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimguard.llm import (bpe, divergence, embeddings, mixing, personal_data, phrases,
                            quality_classifier, quality_rules, simhash, token_counts,
                            vector_search, warc)
from claimguard.session import work_dir


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """A quality score for each document, learnt from two thirds of the labelled ones.

    The other third, by a hash of the id, is marked `held_out` to measure accuracy on.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = _table(spark, path, "labels").where(~held_out).select(
        "doc_id", F.col("quality").alias("label"))
    docs = _table(spark, path, "documents").select("doc_id", "text")
    return quality_classifier.classify(docs, labels).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Each document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(_table(spark, path, "documents"), shingle=3, distance=2)


def source_mix(spark: SparkSession, path: str) -> DataFrame:
    """How many words a training mix takes from each document."""
    docs = _table(spark, path, "documents")
    return mixing.plan_mix(docs.select(
        "doc_id", "source", mixing.words(F.col("text")).alias("size"))).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def _of_kind(kind: str) -> Column:
    return F.filter("found", lambda s: s["kind"] == kind)


def personal_data_found(spark: SparkSession, path: str) -> DataFrame:
    """Where each document holds personal data, as kind:start:end, with counts by kind."""
    found = personal_data.find(_table(spark, path, "documents").select("doc_id", "text"))
    base = F.filter("found", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    return found.select(
        "doc_id", *[F.size(_of_kind(kind)).cast("long").alias(f"n_{kind}")
                    for kind in personal_data.BASE_KINDS],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))


def bpe_round_trip(spark: SparkSession, path: str, vocabulary: str | None = None) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of what they decode to.

    `vocabulary` is the path of a tokenizer file, word_bpe_49k.json in the folder that
    TOKENIZER_DIR names if not given.
    """
    definition = bpe.read_vocabulary(
        vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(_table(spark, path, "documents").select("doc_id", "text"), definition,
                      decoded=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_rules(spark: SparkSession, path: str) -> DataFrame:
    """Each document's measures and verdict, with its source as the host."""
    return quality_rules.judge(_table(spark, path, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", F.col("host").alias("source"), "host_kept")


def archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """All pages, written to web archives and read back through their index."""
    pages = _table(spark, path, "pages")
    folder = work_dir(spark, "archives")
    directory = warc.write(pages, folder)
    wanted = pages.select(warc.sort_key(F.col("url")).alias("key"),
                          F.coalesce("page_id", F.lit(warc.NO_ID)).alias("id"))
    return warc.read(directory, folder, wanted).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def embedding_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Each vector's links to others at a cosine of 0.9 or more, and its group."""
    return embeddings.near_duplicates(_table(spark, path, "embeddings"), least=0.9)


def line_token_counts(spark: SparkSession, path: str, ranks: str | None = None) -> DataFrame:
    """The tokens of every line of every document, one row a line.

    `ranks` is the path of a rank file, byte_bpe_50k.tiktoken in the folder that
    TOKENIZER_DIR names if not given.
    """
    return token_counts.by_line(_table(spark, path, "documents"), token_counts.read_ranks(
        ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")))


def closest_vectors(spark: SparkSession, path: str) -> DataFrame:
    """For every hundredth vector, by id, the ten others with the highest inner products."""
    vectors = _table(spark, path, "embeddings")
    return vector_search.highest_products(vectors, vectors["vec_id"] % 100 == 0)


def collocations(spark: SparkSession, path: str) -> DataFrame:
    """The 2,000 strongest phrases of each language, one row a phrase."""
    return phrases.collocations(_table(spark, path, "documents"))


def source_divergence(spark: SparkSession, path: str) -> DataFrame:
    """How far each source is from the others of its language, and the terms that mark it."""
    return divergence.audit(_table(spark, path, "documents"))
