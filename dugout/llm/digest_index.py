"""Exact duplicates, found through a stored index of text digests.

The index is a Parquet table bucketed and sorted by the SHA-256 of the text
with A-Z lower-cased, one row for each different text. New documents are first
reduced to one row for each text; an anti-join on the digest then finds the
texts that the index lacks, and those are appended. The index side of that join
isn't shuffled, since it lies in buckets, and no text is: texts are read once,
to be digested.

Copies of one text may be a large part of all documents. They are counted and
answered in ``SALTS`` parts by a hash of their id, so no task gets them all.
"""

from __future__ import annotations

import string
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.llm.texts import read_documents
from dugout.session import scratch_path

BUCKETS = 64
SALTS = 64


def text_digest(text) -> F.Column:
    """SHA-256 of a text with A-Z lower-cased; a null counts as an empty text."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.unhex(F.sha2(lower.cast("binary"), 256))


def open_index(spark: SparkSession, folder: str, id_type: str = "bigint", buckets: int = BUCKETS) -> str:
    """Name of the table over the index in ``folder``, which may still be empty.

    Every session that uses a folder must name the same number of buckets.
    """
    name = f"digest_index_{zlib.crc32(folder.encode()):08x}"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id {id_type}) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{folder}'")
    return name


def deduplicate(documents: DataFrame, folder: str, buckets: int = BUCKETS) -> DataFrame:
    """Add ``documents`` (doc_id, text) to the index in ``folder`` and tell which stay.

    A text that the index knows keeps the document that brought it; of a new
    text's documents the one with the largest id stays. So documents that are
    loaded again, say after a failure, get the same answer as before.

    Returns one row for each document: doc_id, keep_id (the document that
    stays), group_size (documents of this load with the text), kept, and
    text_sha256. Null and empty texts are equal. Rows that share id and text are
    one document and get the same answer. Other columns are ignored.
    """
    spark, stage = documents.sparkSession, scratch_path(documents.sparkSession, "digests")
    index = open_index(spark, folder, dict(documents.dtypes)["doc_id"], buckets)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")
    documents.select("doc_id", text_digest(F.col("text")).alias("digest"), salt.alias("salt")).write.parquet(
        f"{stage}/documents")
    rows = spark.read.parquet(f"{stage}/documents")
    parts = rows.groupBy("digest", "salt").agg(F.count("*").alias("size"), F.max("doc_id").alias("last"))
    parts.write.parquet(f"{stage}/parts")
    parts = spark.read.parquet(f"{stage}/parts")
    texts = parts.groupBy("digest").agg(F.sum("size").alias("group_size"), F.max("last").alias("keep_id"))

    known = spark.table(index)
    new = texts.join(known.hint("merge"), "digest", "left_anti").select("digest", "keep_id")
    new.repartition(buckets, "digest").write.insertInto(index)

    answers = texts.drop("keep_id").join(spark.table(index), "digest")
    by_part = parts.select("digest", "salt").join(answers, "digest")
    return rows.join(by_part, ["digest", "salt"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which of the ``documents`` stay when each text is kept once, by a new index."""
    return deduplicate(read_documents(spark, sf_dir), scratch_path(spark, "digest-index"))
