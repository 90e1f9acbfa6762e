"""Pitch-level operators.

The pitch table is the large one. Every operator here either filters it
(pushed into the Parquet scan where the predicate allows) or reduces it with a
hash aggregate whose partial (map-side) step runs before the shuffle, so that
a key holding a large share of all rows -- such as a replayed exhibition
game -- is folded inside each task rather than shipped to one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.dates import strict_iso_date, utc_date, season_of
from dugout.functions.numeric import nan_to_null
from dugout.operators.games import canonical_games
from dugout.operators.sql_common import GAMES_CTE, VALID_PITCHES_CTE, nan_null_sql

MEASURES = (("launch_speed", "avg_launch_speed"),
            ("launch_angle", "avg_launch_angle"),
            ("estimated_woba_using_speedangle", "avg_xwoba"))


def valid_pitches(pitches: DataFrame, start: str | None = None,
                  end: str | None = None) -> DataFrame:
    """Pitch rows whose ``game_date`` is a real ``yyyy-MM-dd`` day, as DATE.

    ``start``/``end`` (inclusive ISO dates) restrict the days. Valid text has
    a fixed shape, so the range is also applied to the raw text column, where
    it reaches the Parquet reader as a pushed filter.
    """
    rows = pitches
    if start is not None:
        rows = rows.where(F.col("game_date") >= F.lit(str(start)))
    if end is not None:
        rows = rows.where(F.col("game_date") <= F.lit(str(end)))
    rows = rows.withColumn("game_date", strict_iso_date("game_date"))
    return rows.where(F.col("game_date").isNotNull())


def invalid_pitches(pitches: DataFrame) -> DataFrame:
    """Pitch rows whose ``game_date`` is not a real ``yyyy-MM-dd`` day."""
    return pitches.where(strict_iso_date("game_date").isNull())


def batted_ball_means(valid: DataFrame, keys=("game_date", "home_team", "away_team")) -> DataFrame:
    """Means of the three batted-ball measures per key, NULL and NaN skipped."""
    return valid.groupBy(*keys).agg(
        *[F.avg(nan_to_null(src)).alias(dst) for src, dst in MEASURES])


def batted_ball_averages(pitches: DataFrame, start: str | None = None,
                         end: str | None = None) -> DataFrame:
    """Per game day and matchup, mean launch speed, launch angle and xwOBA."""
    return batted_ball_means(valid_pitches(pitches, start, end))


BATTED_BALL_AVERAGES_SQL = f"""
WITH {VALID_PITCHES_CTE}
SELECT game_date, home_team, away_team,
       avg({nan_null_sql('launch_speed')}) AS avg_launch_speed,
       avg({nan_null_sql('launch_angle')}) AS avg_launch_angle,
       avg({nan_null_sql('estimated_woba_using_speedangle')}) AS avg_xwoba
FROM valid_pitches GROUP BY game_date, home_team, away_team
"""


def _balls_in_play(pitches: DataFrame) -> DataFrame:
    return (valid_pitches(pitches)
            .where((F.col("description") == "hit_into_play") & F.col("batting_team").isNotNull())
            .withColumn("season", season_of("game_date")))


def team_batted_ball_season(pitches: DataFrame) -> DataFrame:
    """Per season and batting team: balls in play and their mean measures."""
    return (_balls_in_play(pitches).groupBy("season", "batting_team").agg(
        F.count(F.lit(1)).alias("balls_in_play"),
        *[F.avg(nan_to_null(src)).alias(dst) for src, dst in MEASURES]))


TEAM_BATTED_BALL_SEASON_SQL = f"""
WITH {VALID_PITCHES_CTE}
SELECT CAST(year(game_date) AS INTEGER) AS season, batting_team, count(*) AS balls_in_play,
       avg({nan_null_sql('launch_speed')}) AS avg_launch_speed,
       avg({nan_null_sql('launch_angle')}) AS avg_launch_angle,
       avg({nan_null_sql('estimated_woba_using_speedangle')}) AS avg_xwoba
FROM valid_pitches
WHERE description = 'hit_into_play' AND batting_team IS NOT NULL
GROUP BY 1, 2
"""


def approx_launch_speed_quantiles(pitches: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of launch speed of balls in play.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is a
    partial aggregate like any other; its rank error is at most
    ``1 / accuracy`` of the group size.
    """
    rows = (_balls_in_play(pitches)
            .withColumn("launch_speed", nan_to_null("launch_speed"))
            .where(F.col("launch_speed").isNotNull()))
    q = F.percentile_approx("launch_speed", [0.5, 0.9], accuracy)
    return (rows.groupBy("season", "batting_team")
            .agg(F.count(F.lit(1)).alias("balls_in_play"), q.alias("q"))
            .select("season", "batting_team", "balls_in_play",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def dedupe_pitches(pitches: DataFrame) -> DataFrame:
    """One row per pitch identity with its first load time and arrival count."""
    return pitches.groupBy("game_pk", "at_bat_number", "pitch_number").agg(
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.lit(1)).alias("copies"))


DEDUPE_PITCHES_SQL = """
SELECT game_pk, at_bat_number, pitch_number,
       min(loaded_at) AS first_loaded_at, count(*) AS copies
FROM pitches GROUP BY game_pk, at_bat_number, pitch_number
"""


def with_lag_days(valid: DataFrame) -> DataFrame:
    """Adds ``lag_days``: UTC load date minus game date."""
    return valid.withColumn("lag_days", F.datediff(utc_date("loaded_at"), F.col("game_date")))


def late_pitch_rows(pitches: DataFrame, max_on_time_lag: int = 1) -> DataFrame:
    """Game days with rows loaded after the morning following the game."""
    late = with_lag_days(valid_pitches(pitches)).where(F.col("lag_days") > max_on_time_lag)
    return late.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.count_distinct("game_pk").alias("late_games"),
        F.max("lag_days").alias("max_lag_days"))


LATE_PITCH_ROWS_SQL = f"""
WITH {VALID_PITCHES_CTE},
lagged AS (
  SELECT *, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - game_date AS INTEGER) AS lag_days
  FROM valid_pitches)
SELECT game_date, count(*) AS late_rows, count(DISTINCT game_pk) AS late_games,
       max(lag_days) AS max_lag_days
FROM lagged WHERE lag_days > 1 GROUP BY game_date
"""


def pitch_load_lag_profile(pitches: DataFrame, week: int = 7) -> DataFrame:
    """Per season, how late valid pitch rows load: by the next morning, within
    a week, later; used to size the window of feature reruns."""
    lag = F.col("lag_days")
    rows = with_lag_days(valid_pitches(pitches)).withColumn("season", season_of("game_date"))
    return (rows.groupBy("season").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag <= 1).alias("next_morning"),
        F.count_if((lag > 1) & (lag <= week)).alias("within_week"),
        F.count_if(lag > week).alias("later"),
        F.max(lag).alias("max_lag_days"))
        .withColumn("share_next_morning", F.col("next_morning") / F.col("rows")))


PITCH_LOAD_LAG_PROFILE_SQL = f"""
WITH {VALID_PITCHES_CTE},
lagged AS (
  SELECT CAST(year(game_date) AS INTEGER) AS season,
         CAST(CAST(timezone('UTC', loaded_at) AS DATE) - game_date AS INTEGER) AS lag_days
  FROM valid_pitches)
SELECT season, count(*) AS rows,
       count(*) FILTER (WHERE lag_days <= 1) AS next_morning,
       count(*) FILTER (WHERE lag_days > 1 AND lag_days <= 7) AS within_week,
       count(*) FILTER (WHERE lag_days > 7) AS later,
       max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days <= 1) / count(*) AS share_next_morning
FROM lagged GROUP BY season
"""


def late_row_feature_gap(pitches: DataFrame, max_on_time_lag: int = 1) -> DataFrame:
    """Per matchup day with late rows: launch-speed means on time versus all rows."""
    rows = with_lag_days(valid_pitches(pitches)).withColumn(
        "ls", nan_to_null("launch_speed"))
    on_time = F.col("lag_days") <= max_on_time_lag
    return (rows.groupBy("game_date", "home_team", "away_team").agg(
        F.count_if(on_time).alias("rows_on_time"),
        F.count(F.lit(1)).alias("rows_all"),
        F.avg(F.when(on_time, F.col("ls"))).alias("speed_on_time"),
        F.avg("ls").alias("speed_all"),
        F.bool_or((~on_time) & F.col("ls").isNotNull()).alias("changed"),
        F.count_if(~on_time).alias("late_rows"))
        .where(F.col("late_rows") > 0).drop("late_rows"))


LATE_ROW_FEATURE_GAP_SQL = f"""
WITH {VALID_PITCHES_CTE},
lagged AS (
  SELECT *, CAST(CAST(timezone('UTC', loaded_at) AS DATE) - game_date AS INTEGER) <= 1 AS on_time,
         {nan_null_sql('launch_speed')} AS ls
  FROM valid_pitches)
SELECT game_date, home_team, away_team,
       count(*) FILTER (WHERE on_time) AS rows_on_time, count(*) AS rows_all,
       avg(ls) FILTER (WHERE on_time) AS speed_on_time, avg(ls) AS speed_all,
       bool_or(NOT on_time AND ls IS NOT NULL) AS changed
FROM lagged GROUP BY game_date, home_team, away_team
HAVING count(*) FILTER (WHERE NOT on_time) > 0
"""


def pitch_coverage(game_logs: DataFrame, pitches: DataFrame) -> DataFrame:
    """Per logged game: pitch rows and distinct pitches that reference it.

    Pitches are reduced to one row per (game, at-bat, pitch) and then to one
    row per game before the join, so the join sees one row per game per side.
    """
    games = canonical_games(game_logs).select("game_id", "date", "home_team", "away_team")
    per_pitch = pitches.groupBy("game_pk", "at_bat_number", "pitch_number").agg(
        F.count(F.lit(1)).alias("n"))
    per_game = per_pitch.groupBy(F.col("game_pk").alias("game_id")).agg(
        F.sum("n").alias("pitch_rows"), F.count(F.lit(1)).alias("distinct_pitches"))
    return (games.join(per_game, "game_id", "left")
            .select("game_id", "date", "home_team", "away_team",
                    F.coalesce("pitch_rows", F.lit(0)).cast("long").alias("pitch_rows"),
                    F.coalesce("distinct_pitches", F.lit(0)).cast("long").alias("distinct_pitches")))


PITCH_COVERAGE_SQL = f"""
WITH {GAMES_CTE},
per_game AS (
  SELECT game_pk, count(*) AS pitch_rows,
         count(DISTINCT (at_bat_number, pitch_number)) AS distinct_pitches
  FROM pitches GROUP BY game_pk)
SELECT g.game_id, g.date, g.home_team, g.away_team,
       coalesce(p.pitch_rows, 0) AS pitch_rows, coalesce(p.distinct_pitches, 0) AS distinct_pitches
FROM games g LEFT JOIN per_game p ON p.game_pk = g.game_id
"""
