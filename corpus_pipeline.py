"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it kept and returns documents with
the same columns; the last adds their tokens. `run` writes the result of every stage
to shared storage, so a stage can be looked at, and a lost executor costs no more than
the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimguard.llm import bpe, mixing, personal_data, quality_classifier, simhash
from claimguard.llm.storage import saved


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the table `labels`, finds good."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").selectExpr(
        "doc_id", "quality AS label")
    weights = quality_classifier.train(docs, labels)
    return docs.where(quality_classifier.score(docs["text"], weights, spark) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose fingerprints differ in few bits."""
    return simhash.drop_near_duplicates(docs, shingle=3, distance=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with marks in place of personal data."""
    return personal_data.redact(docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with `ids`, their tokens, and `decoded`, the text these stand for."""
    vocabulary = bpe.read_vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.encode(docs, vocabulary, decoded=True)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after the other, over the table `documents` of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
