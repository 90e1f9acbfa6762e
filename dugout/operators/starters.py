"""Starting pitchers and what they allowed, from pitch rows.

Pitches are folded to one row per game, side and pitcher by one aggregate whose
partial step runs before the shuffle, so a game whose rows were sent many times
is reduced inside each map task. All later steps see one row per start.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.dates import season_of
from dugout.functions.numeric import nan_to_null
from dugout.operators.pitches import valid_pitches
from dugout.operators.sql_common import VALID_PITCHES_CTE, nan_null_sql


def pitch_order():
    """At-bat, pitch number and load time as one number that sorts like them: the
    smallest number of a group is found by hashing, the smallest struct by sorting
    all rows. Load times count for 15,000 years around 1970."""
    pitch = F.col("at_bat_number").cast("long") * 2 ** 32 + F.col("pitch_number")
    return (pitch.cast("decimal(19,0)") * F.lit(Decimal(10 ** 18))
            + F.unix_micros("loaded_at").cast("decimal(19,0)")).cast("decimal(38,0)")


def game_starts(pitches: DataFrame) -> DataFrame:
    """One row per game and pitching side with its starter and the mean expected
    wOBA that pitcher allowed in the game.

    The home side pitches in the top of an inning. A starter threw the side's
    first pitch by at-bat, pitch number, load time and pitcher.
    """
    xwoba = nan_to_null("estimated_woba_using_speedangle")
    return starts_from_sums(valid_pitches(pitches).withColumns(
        {"first": pitch_order(), "sum_xwoba": xwoba, "n_xwoba": xwoba.isNotNull().cast("long")}))


def starts_from_sums(rows: DataFrame) -> DataFrame:
    """``game_starts`` from pitches, or groups of them, with their ``first`` in
    ``pitch_order`` and the sum and number of their expected wOBA values."""
    side = F.when(F.col("inning_topbot") == "Top", "home").when(F.col("inning_topbot") == "Bot", "away")
    by_pitcher = (rows.groupBy(F.col("game_pk").alias("game_id"), side.alias("side"), "pitcher")
                  .agg(F.min("first").alias("first"), F.min("game_date").alias("date"),
                       F.try_divide(F.sum("sum_xwoba"), F.sum("n_xwoba")).alias("xwoba_allowed")))
    by_side = by_pitcher.groupBy("game_id", "side").agg(
        F.min_by(F.struct("pitcher", "xwoba_allowed"), F.struct("first", "pitcher")).alias("starter"), F.min("date").alias("date"))
    game = Window.partitionBy("game_id")
    return (by_side.withColumn("date", F.min("date").over(game)).where(F.col("side").isNotNull())
            .select(season_of("date").alias("season"), "game_id", "date", "side", "starter.*"))


def starter_form(pitches: DataFrame, size: int = 3) -> DataFrame:
    """``with_form`` of all starts."""
    return with_form(game_starts(pitches), size)


def with_form(starts: DataFrame, size: int = 3) -> DataFrame:
    """Each start with the pitcher's mean over the ``size`` previous starts of the
    season, for whichever team; NULL unless all of them exist and have a value."""
    before = (Window.partitionBy("season", "pitcher").orderBy("date", "game_id", F.desc("side"))
              .rowsBetween(-size, -1))
    mean = F.when(F.count("xwoba_allowed").over(before) == size, F.avg("xwoba_allowed").over(before))
    return starts.withColumn(f"xwoba_prev{size}", mean)


STARTER_FORM_SQL = f"""WITH {VALID_PITCHES_CTE},
sided AS (
  SELECT *, CASE inning_topbot WHEN 'Top' THEN 'home' WHEN 'Bot' THEN 'away' END AS side,
         min(game_date) OVER (PARTITION BY game_pk) AS date,
         {nan_null_sql('estimated_woba_using_speedangle')} AS xwoba
  FROM valid_pitches),
starters AS (
  SELECT game_pk, side, pitcher FROM sided WHERE side IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_pk, side ORDER BY at_bat_number, pitch_number, loaded_at, pitcher) = 1),
starts AS (
  SELECT CAST(year(any_value(p.date)) AS INTEGER) AS season, s.game_pk AS game_id, any_value(p.date) AS date,
         s.side, s.pitcher, avg(p.xwoba) AS xwoba_allowed
  FROM starters s JOIN sided p ON p.game_pk = s.game_pk AND p.side = s.side AND p.pitcher = s.pitcher
  GROUP BY s.game_pk, s.side, s.pitcher)
SELECT *, CASE WHEN count(xwoba_allowed) OVER w = 3 THEN avg(xwoba_allowed) OVER w END AS xwoba_prev3
FROM starts
WINDOW w AS (PARTITION BY season, pitcher ORDER BY date, game_id, side DESC ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
"""
