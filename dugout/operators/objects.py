"""Object-listing operators: routing landed CSV objects and picking season files.

Both work on a listing table (one row per object name) with string
expressions only, so a listing of any size is a map-only job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def route_raw_objects(objects: DataFrame, prefix: str = "raw/") -> DataFrame:
    """Landing path of every ``.csv`` object (any case) under ``prefix``.

    rel is the name without the prefix and without leading ``/``. When the
    text before rel's first ``/`` is exactly four ASCII digits and a ``/``
    follows, the object is a season game file: ``retrosheet/<year>/<rest>``.
    Anything else goes flat to ``external/`` with every ``/`` made ``_``.
    """
    name = F.col("name")
    kept = objects.where(name.startswith(F.lit(prefix))
                         & F.lower(name).endswith(F.lit(".csv")))
    rel = F.regexp_replace(F.substring(name, len(prefix) + 1, 1 << 30), "^/+", "")
    kept = kept.withColumn("rel", rel)
    first = F.substring_index(F.col("rel"), "/", 1)
    is_year = ((F.length(first) == 4) & first.rlike("^[0-9]{4}$")
               & (F.instr(F.col("rel"), "/") == 5))
    rest = F.substring(F.col("rel"), 6, 1 << 30)
    return kept.select(
        "bucket", "name",
        F.when(is_year, "retrosheet").otherwise("external").alias("kind"),
        F.when(is_year, first.cast("int")).alias("year"),
        F.when(is_year, F.concat(F.lit("retrosheet/"), first, F.lit("/"), rest))
         .otherwise(F.concat(F.lit("external/"), F.replace(F.col("rel"), F.lit("/"), F.lit("_"))))
         .alias("target"))


def route_raw_objects_sql(prefix: str = "raw/") -> str:
    """Expected-result SQL of ``route_raw_objects``."""
    n = len(prefix)
    return f"""
WITH k AS (
  SELECT bucket, name, regexp_replace(substr(name, {n + 1}), '^/+', '') AS rel
  FROM bucket_objects
  WHERE starts_with(name, '{prefix}') AND ends_with(lower(name), '.csv')),
c AS (
  SELECT *, regexp_full_match(split_part(rel, '/', 1), '[0-9]{{4}}') AND strpos(rel, '/') = 5 AS is_year
  FROM k)
SELECT bucket, name,
       CASE WHEN is_year THEN 'retrosheet' ELSE 'external' END AS kind,
       CASE WHEN is_year THEN CAST(split_part(rel, '/', 1) AS INTEGER) END AS year,
       CASE WHEN is_year THEN 'retrosheet/' || substr(rel, 1, 4) || '/' || substr(rel, 6)
            ELSE 'external/' || replace(rel, '/', '_') END AS target
FROM c
"""


ROUTE_RAW_OBJECTS_SQL = route_raw_objects_sql("raw/")


def scan_year_files(objects: DataFrame) -> DataFrame:
    """Season game-log CSVs and merged Parquet files, with the season from the name.

    season_text is the base name's text after its first ``_`` up to the next
    ``_`` or ``.``; season is that text as INT when it is a whole number.
    """
    base = F.substring_index(F.col("name"), "/", -1)
    listed = objects.withColumn("base", base)
    b = F.col("base")
    kind = (F.when(b.contains("retrosheet_") & b.endswith(".csv"), "game_log")
            .when(b.startswith("merged_") & b.endswith(".parquet"), "merged"))
    text = F.when(b.contains("_"), F.regexp_extract(b, "^[^_]*_([^_.]*)", 1))
    return (listed.withColumn("kind", kind).where(F.col("kind").isNotNull())
            .withColumn("season_text", text)
            .select("bucket", "name", "kind", "season_text",
                    F.when(F.col("season_text").rlike("^[0-9]+$"),
                           F.col("season_text").try_cast("int")).alias("season")))


SCAN_YEAR_FILES_SQL = """
WITH b AS (
  SELECT bucket, name, regexp_extract(name, '[^/]*$') AS base FROM bucket_objects),
k AS (
  SELECT *, CASE WHEN contains(base, 'retrosheet_') AND ends_with(base, '.csv') THEN 'game_log'
                 WHEN starts_with(base, 'merged_') AND ends_with(base, '.parquet') THEN 'merged'
            END AS kind,
         CASE WHEN contains(base, '_') THEN regexp_extract(base, '^[^_]*_([^_.]*)', 1) END AS season_text
  FROM b)
SELECT bucket, name, kind, season_text,
       CASE WHEN regexp_full_match(season_text, '[0-9]+') THEN TRY_CAST(season_text AS INTEGER) END AS season
FROM k WHERE kind IS NOT NULL
"""
