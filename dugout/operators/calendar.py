"""Calendar operators: cutting date ranges into month chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def month_chunks(ranges: DataFrame, start: str = "start", end: str = "end",
                 keys=("season",)) -> DataFrame:
    """Cut each inclusive ``[start, end]`` range at month ends.

    Chunks cover the calendar months from the start's month to the end's;
    each is clipped to the range and numbered from 1 in date order. A range
    whose start is after its end gives no chunks (it is filtered first, since
    ``sequence`` would count down).
    """
    ok = ranges.where(F.col(start) <= F.col(end))
    months = F.sequence(F.trunc(F.col(start), "MM"), F.trunc(F.col(end), "MM"),
                        F.expr("INTERVAL 1 MONTH"))
    exploded = ok.select(*keys, start, end, F.posexplode(months).alias("i", "month"))
    return exploded.select(
        *keys, (F.col("i") + 1).cast("int").alias("chunk_no"),
        F.greatest(F.col(start), F.col("month")).alias("chunk_start"),
        F.least(F.col(end), F.last_day("month")).alias("chunk_end"))


def season_spans(game_info: DataFrame) -> DataFrame:
    """Per season (``date div 10000``), the earliest and latest game day."""
    day = F.try_to_date(F.col("date").cast("string"), "yyyyMMdd")
    return (game_info.groupBy((F.col("date") / 10000).cast("int").alias("season"))
            .agg(F.min(day).alias("start"), F.max(day).alias("end")))


def season_month_chunks(game_info: DataFrame) -> DataFrame:
    """Month chunks of each season's game-date span."""
    return month_chunks(season_spans(game_info))


SEASON_MONTH_CHUNKS_SQL = """
WITH spans AS (
  SELECT CAST(date // 10000 AS INTEGER) AS season,
         min(CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)) AS s,
         max(CAST(strptime(CAST(date AS VARCHAR), '%Y%m%d') AS DATE)) AS e
  FROM game_info GROUP BY 1),
m AS (
  SELECT season, s, e, CAST(unnest(generate_series(date_trunc('month', s), date_trunc('month', e),
                                                    INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spans WHERE s <= e)
SELECT season, CAST(row_number() OVER (PARTITION BY season ORDER BY month) AS INTEGER) AS chunk_no,
       greatest(s, month) AS chunk_start, least(e, last_day(month)) AS chunk_end
FROM m
"""
