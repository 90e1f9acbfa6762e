"""Readers of landed files: season CSVs and Parquet files named by year, the
declared park-factor CSV, and copying routed objects.

A folder of per-season files is read in one scan: ``pathGlobFilter`` keeps
the wanted names and the season comes from each row's file name
(``_metadata.file_name``), so every season is read in parallel and a season
filter prunes files.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The declared park-factor table: year and park code, then twelve factors.
PARK_FACTORS_SCHEMA = (
    "year BIGINT, park_id STRING, basic_pf DOUBLE, pf_1b DOUBLE, pf_2b DOUBLE, pf_3b DOUBLE, "
    "pf_hr DOUBLE, pf_so DOUBLE, pf_bb DOUBLE, pf_gb DOUBLE, pf_fb DOUBLE, pf_ld DOUBLE, "
    "pf_iffb DOUBLE, pf_fip DOUBLE")
GAME_LOG_CSV_SCHEMA = ("game_id BIGINT, date DATE, home_team STRING, away_team STRING, "
                       "home_score INT, away_score INT")


def season_from_file_name(col="_metadata.file_name"):
    """Season from a file name: the text after the first ``_`` up to the next
    ``_`` or ``.``, as INT (NULL when it is not a whole number)."""
    text = F.regexp_extract(F.col(col), "^[^_]*_([^_.]*)", 1)
    return F.when(text.rlike("^[0-9]+$"), text.try_cast("int"))


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """CSV with a header. With ``schema`` the header must match it by name
    (a reordered file fails instead of silently swapping columns); without
    one, types are inferred."""
    reader = spark.read.option("header", "true")
    if schema:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def read_season_csvs(spark: SparkSession, folder: str, name_glob: str = "*retrosheet_*.csv",
                     schema: str | None = GAME_LOG_CSV_SCHEMA) -> DataFrame:
    """All season CSVs of a folder in one scan, with ``season`` from the file name."""
    reader = spark.read.option("header", "true").option("pathGlobFilter", name_glob)
    reader = reader.schema(schema).option("enforceSchema", "false") if schema else \
        reader.option("inferSchema", "true")
    df = reader.csv(folder)
    return df.withColumn("season", season_from_file_name())


# How chunk files are written: quotes doubled within quotes, texts kept to the
# last blank, an empty text quoted and a NULL not, times to the microsecond.
CHUNK_OPTIONS = {
    "header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
# Stands for a quoted empty field while a file is read, which Spark would else
# take for a NULL (two private-use characters).
_EMPTY_TEXT = "\uf8f0\uf8f1"


def read_chunks(spark: SparkSession, folder: str, schema: StructType, threads: int = 16) -> DataFrame:
    """All CSV files below ``folder`` as one table, columns taken by header name.

    Files may order their columns differently, lack some (NULL) or have others
    (left out). A multi-file read binds columns by position, so files are grouped
    by their header line, each group is read in one scan under its own schema, and
    the groups are united by name. Header lines are all that is read beforehand.
    A folder without files gives an empty table.
    """
    files = sorted(spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv")
                   .text(folder).inputFiles())
    header = lambda path: tuple(spark.read.option("header", "true").csv(path).columns)
    layouts = defaultdict(list)
    with ThreadPoolExecutor(threads) as pool:
        for path, columns in zip(files, pool.map(header, files)):
            layouts[columns].append(path)
    types = {f.name: f for f in schema}
    whole = spark.createDataFrame([], schema)
    for columns, paths in layouts.items():
        own = StructType([types.get(c, StructField(c, StringType())) for c in columns])
        part = spark.read.options(**CHUNK_OPTIONS, emptyValue=_EMPTY_TEXT, multiLine="true").schema(own).csv(paths)
        whole = whole.unionByName(part.select(*[
            F.when(F.col(c) != _EMPTY_TEXT, F.col(c)).when(F.col(c).isNotNull(), "").alias(c)
            if isinstance(types[c].dataType, StringType) else F.col(c)
            for c in columns if c in types]), allowMissingColumns=True)
    return whole


def read_season_parquet(spark: SparkSession, folder: str,
                        name_glob: str = "merged_*.parquet") -> DataFrame:
    """All season Parquet files of a folder, with ``season`` from the file name."""
    df = spark.read.option("pathGlobFilter", name_glob).parquet(folder)
    return df.withColumn("season", season_from_file_name())


def read_park_factors_csv(spark: SparkSession, path: str) -> DataFrame:
    """The declared park-factor table from CSV, under its declared schema."""
    return read_csv(spark, path, PARK_FACTORS_SCHEMA)


# Bytes of an object that a copying task holds at a time.
COPY_BYTES = 16 << 20


def copy_routed_objects(routes: DataFrame, source_root: str, dest_root: str) -> DataFrame:
    """Copy each routed object (``name`` -> ``target``) from ``source_root`` to
    ``dest_root``; one row per object with the bytes copied.

    The copies run inside the tasks that hold the rows (Arrow's filesystem
    layer, any URI it supports), so a large listing is copied in parallel.
    Objects sharing a target are copied in name order, the last one winning.
    """
    # Arrow knows the object store that Hadoop calls s3a as s3.
    src_root, dst_root = (re.sub("^s3a:", "s3:", root.rstrip("/")) for root in (source_root, dest_root))

    def copy(batches):
        from pyarrow import fs
        src_fs, src_base = fs.FileSystem.from_uri(src_root)
        dst_fs, dst_base = fs.FileSystem.from_uri(dst_root)
        for pdf in batches:
            sizes = []
            for name, target in zip(pdf["name"], pdf["target"]):
                dst = f"{dst_base}/{target}"
                dst_fs.create_dir(os.path.dirname(dst), recursive=True)
                with src_fs.open_input_stream(f"{src_base}/{name}") as r, \
                        dst_fs.open_output_stream(dst) as w:
                    size = 0
                    while piece := r.read(COPY_BYTES):
                        w.write(piece)
                        size += len(piece)
                sizes.append(size)
            yield pd.DataFrame({"bucket": pdf["bucket"], "name": pdf["name"],
                                "target": pdf["target"], "bytes": pd.Series(sizes, dtype="int64")})

    ordered = routes.select("bucket", "name", "target").repartition("target").sortWithinPartitions(
        "target", "name")
    return ordered.mapInPandas(copy, "bucket STRING, name STRING, target STRING, bytes BIGINT")
