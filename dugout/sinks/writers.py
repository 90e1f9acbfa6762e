"""Table writers.

Tables are Parquet (or CSV) folders partitioned by a date-like column.
Overwrites use dynamic partition overwrite, so a run replaces exactly the
partitions it writes and leaves the others alone; that also makes a rerun or
a restart after a lost job idempotent. Appends add files and never touch
existing ones. Rows are brought together by partition before they are written,
large partitions in several tasks, so the number of files follows the data and
not the number of tasks.
"""

from __future__ import annotations

import json
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on rows per output file, so a large partition becomes several
# files instead of one huge one.
MAX_RECORDS_PER_FILE = 5_000_000
# Partitions for which a task keeps files open; rows of more are sorted first.
OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


@contextmanager
def open_files(spark: SparkSession, n: int = OPEN_FILES):
    """While this lasts, a writing task keeps a file open for each partition it
    meets, up to ``n``. By default it would sort all its rows by partition
    first, which takes memory and spills in proportion to the task's rows."""
    before = spark.conf.get(_OPEN_FILES_SETTING)
    spark.conf.set(_OPEN_FILES_SETTING, n)
    try:
        yield
    finally:
        spark.conf.set(_OPEN_FILES_SETTING, before)


def _write_partitions(df: DataFrame, path: str, mode: str, partition_by: str, fmt: str,
                      clustered: bool, options: dict) -> None:
    rows = df if clustered else df.hint("rebalance", partition_by)
    with open_files(df.sparkSession):
        (rows.write.mode(mode).format(fmt)
         .option("partitionOverwriteMode", "dynamic")
         .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
         .options(**options).partitionBy(partition_by).save(path))


def replace_partitions(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet",
                       clustered: bool = False, **options) -> None:
    """Write ``df``, replacing only the partitions present in it. ``clustered``
    rows are already together by partition and are written as they lie."""
    _write_partitions(df, path, "overwrite", partition_by, fmt, clustered, options)


def append_partitions(df: DataFrame, path: str, partition_by: str, fmt: str = "parquet",
                      clustered: bool = False, **options) -> None:
    """Append ``df`` to the table at ``path`` (columns bound by name)."""
    _write_partitions(df, path, "append", partition_by, fmt, clustered, options)


def write_csv_by_year(df: DataFrame, path: str, year_col: str = "year") -> None:
    """One CSV file with header per year; the year stays a data column.

    Used for small per-year tables (park factors), where one file per year is
    the wanted layout; the rows of each year are brought to one task first.
    """
    part = f"{year_col}_part"
    out = df.withColumn(part, F.col(year_col)).repartition(part)
    replace_partitions(out, path, part, fmt="csv", clustered=True, header="true")


def read_table_or_none(spark: SparkSession, path: str, fmt: str = "parquet"):
    """The table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.format(fmt).load(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def write_json_records(df: DataFrame, path: str) -> None:
    """One JSON object per row, NULL fields written as ``null``."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def json_records(df: DataFrame) -> DataFrame:
    """Each row as a JSON text, NULL fields kept."""
    return df.select(F.to_json(F.struct(*df.columns),
                               {"ignoreNullFields": "false"}).alias("json"))


def write_mapping_json(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write ``{key: value, ...}`` over all rows as one JSON object in one text file.

    The object is assembled by an aggregate, so only the final text (one
    entry per row of ``df``, e.g. per season) is written by one task.
    """
    entries = F.array_sort(F.collect_list(F.struct(F.col(key).cast("string").alias("k"),
                                                   F.col(value).alias("v"))))
    text = df.agg(F.to_json(F.map_from_entries(entries),
                            {"ignoreNullFields": "false"}).alias("value"))
    text.coalesce(1).write.mode("overwrite").text(path)


def load_mapping_json(spark: SparkSession, path: str) -> dict:
    """Read back a mapping written by ``write_mapping_json``."""
    return json.loads(spark.read.text(path).first()["value"])
