"""From raw documents to token ids: drops poor texts, near-duplicates and texts
that hold benchmark passages, hides secrets, and encodes what is left.

Each stage takes the documents that the one before it kept and is written as
Parquet before the next begins, so a lost executor never costs more than the
stage at hand. Tables may be empty, rows may repeat, any column may be null, and
further columns are carried along; rows without an id pass the filtering stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm import decontamination, quality_rules, secret_scan, simhash, word_lexicon
from dugout.llm.texts import read_documents
from dugout.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Texts within the fixed limits that are no outliers of their language and source."""
    return quality_rules.without_rejects(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    return simhash.first_of_each_group(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of ``benchmark``."""
    return decontamination.without_leaks(docs, decontamination.read_benchmark(spark, folder))


def secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with a mark in the place of every secret value."""
    return secret_scan.without_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, with their count and digests."""
    return word_lexicon.bpe_round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_leaks),
    ("secrets", secrets),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``."""
    path, docs = scratch_path(spark, "corpus"), read_documents(spark, folder)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
