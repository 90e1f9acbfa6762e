"""How both teams have hit this season, as known before each game's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.dates import season_of, utc_date
from dugout.functions.numeric import nan_to_null
from dugout.operators.asof import asof_join
from dugout.operators.games import canonical_games
from dugout.operators.pitches import valid_pitches
from dugout.operators.sql_common import GAMES_CTE, VALID_PITCHES_CTE, nan_null_sql

MEASURES = {"launch_speed": "launch_speed", "launch_angle": "launch_angle",
            "estimated_woba_using_speedangle": "xwoba"}


def batting_so_far(pitches: DataFrame) -> DataFrame:
    """``(season, team, date)`` and the team's mean batted-ball measures over all
    of the season's pitch rows known by the end of that day.

    A row is known on the later of its game day and its day of loading (UTC).
    """
    return so_far_from_sums(with_measures(valid_pitches(pitches)))


def with_measures(valid: DataFrame) -> DataFrame:
    """Adds to pitches the day on which each is ``known``, and for every measure its
    value and whether there is one, as ``sum_`` and ``n_``."""
    found = {f"sum_{name}": nan_to_null(c) for c, name in MEASURES.items()}
    return valid.withColumns({"known": F.greatest("game_date", utc_date("loaded_at")), **found} | {
        f"n_{name}": found[f"sum_{name}"].isNotNull().cast("long") for name in MEASURES.values()})


def so_far_from_sums(rows: DataFrame) -> DataFrame:
    """``batting_so_far`` from the rows of ``with_measures``, or sums of them.

    Rows are summed by team and day before the shuffle; the running sums then see
    one row for each of them.
    """
    team = F.when(F.col("inning_topbot") == "Top", F.col("away_team")).when(
        F.col("inning_topbot") == "Bot", F.col("home_team"))
    days = rows.groupBy(season_of("game_date").alias("season"), team.alias("team"), F.col("known").alias("date")).agg(
        *[F.sum(f"{kind}_{name}").alias(f"{kind}_{name}") for name in MEASURES.values() for kind in ("sum", "n")])
    so_far = Window.partitionBy("season", "team").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return days.where(F.col("team").isNotNull()).select("season", "team", "date", *[
        F.try_divide(F.sum(f"sum_{m}").over(so_far), F.sum(f"n_{m}").over(so_far)).alias(m) for m in MEASURES.values()])


def pregame_batted_balls(game_logs: DataFrame, pitches: DataFrame) -> DataFrame:
    """One row per game with both teams' means before its day; NULL without
    values. Pitch rows loaded on or after that day never change it."""
    return before_games(game_logs, batting_so_far(pitches))


def before_games(game_logs: DataFrame, history: DataFrame) -> DataFrame:
    """Every game with both teams' last means in ``history`` before its day."""
    found = canonical_games(game_logs).select("season", "game_id", "date", "home_team", "away_team")
    for side in ("home", "away"):
        named = history.withColumnsRenamed({"team": f"{side}_team"} | {m: f"{m}_{side}" for m in MEASURES.values()})
        found = asof_join(found, named, ("season", f"{side}_team"), "date", (),
                          [f"{m}_{side}" for m in MEASURES.values()])
    return found


def _side_sql(side: str) -> str:
    means = ", ".join(f"avg({nan_null_sql(c)}) AS {m}_{side}" for c, m in MEASURES.items())
    return f"""{side} AS (
  SELECT g.game_id, {means}
  FROM games g JOIN valid_pitches p
    ON CASE p.inning_topbot WHEN 'Top' THEN p.away_team WHEN 'Bot' THEN p.home_team END = g.{side}_team
   AND year(p.game_date) = g.season AND p.game_date < g.date AND p.loaded_at < CAST(g.date AS TIMESTAMPTZ)
  GROUP BY g.game_id)"""


PREGAME_BATTED_BALLS_SQL = f"""WITH {GAMES_CTE}, {VALID_PITCHES_CTE}, {_side_sql('home')}, {_side_sql('away')}
SELECT g.season, g.game_id, g.date, g.home_team, g.away_team,
       home.* EXCLUDE (game_id), away.* EXCLUDE (game_id)
FROM games g LEFT JOIN home USING (game_id) LEFT JOIN away USING (game_id)
"""
