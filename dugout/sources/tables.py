"""Readers for the landed raw tables.

Each raw table is a Parquet dataset named ``<name>.parquet`` inside one
folder. Readers return lazy DataFrames, so Catalyst prunes columns and pushes
filters into the Parquet scan of whatever the caller does next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "pitches", "game_logs", "game_info", "schedule_feeds", "park_pages",
    "park_aliases", "park_factors", "bucket_objects",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read raw table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def register_views(spark: SparkSession, base: str, names=RAW_TABLES) -> None:
    """Register the raw tables as temporary views for SQL users."""
    for name in names:
        read_table(spark, base, name).createOrReplaceTempView(name)
