"""Each team's own view of its season: form, streaks and rest, home and away.

Every game becomes two rows, one for each side. All windows partition by
``(season, team)`` and order by ``(date, game_id)``, so one shuffle and one sort
serve them all, and a partition holds one team's season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.games import canonical_games
from dugout.operators.sql_common import GAMES_CTE


def team_games(games: DataFrame) -> DataFrame:
    """One row per game and side with ``team``, ``opponent``, ``home`` and
    ``run_diff``: the team's runs minus the opponent's, NULL without both scores."""
    margin = (F.col("home_score") - F.col("away_score")).cast("int")
    return games.select("season", "game_id", "date", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.lit(True).alias("home"), margin.alias("run_diff")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.lit(False).alias("home"), (-margin).alias("run_diff")))))


def _season_of_team():
    return Window.partitionBy("season", "team").orderBy("date", "game_id", F.desc("home"))


def team_form_table(game_logs: DataFrame, size: int = 3) -> DataFrame:
    """Each team's mean margin over its last ``size`` games, this one included;
    NULL unless all of them exist and have scores."""
    frame = _season_of_team().rowsBetween(1 - size, 0)
    mean = F.when(F.count("run_diff").over(frame) == size, F.avg("run_diff").over(frame))
    return team_games(canonical_games(game_logs)).select(
        "season", "team", "game_id", "date", "opponent", "home", "run_diff",
        mean.alias(f"run_diff_last{size}"))


TEAM_GAMES_CTE = f"""{GAMES_CTE},
sides AS (
  SELECT season, home_team AS team, game_id, date, away_team AS opponent, TRUE AS home,
         CAST(home_score - away_score AS INTEGER) AS run_diff FROM games
  UNION ALL
  SELECT season, away_team, game_id, date, home_team, FALSE,
         CAST(away_score - home_score AS INTEGER) FROM games)"""

TEAM_FORM_TABLE_SQL = f"""WITH {TEAM_GAMES_CTE}
SELECT season, team, game_id, date, opponent, home, run_diff,
       CASE WHEN count(run_diff) OVER w = 3 THEN avg(run_diff) OVER w END AS run_diff_last3
FROM sides
WINDOW w AS (PARTITION BY season, team ORDER BY date, game_id, home DESC ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def streaks_and_rest(game_logs: DataFrame) -> DataFrame:
    """The streak and days of rest that both teams bring into each game.

    A streak counts the equal results up to the team's last decided game of the
    season: above zero for wins, below for losses, 0 after a level game or at the
    start. Games without scores neither end a streak nor count as rest.
    """
    so_far = _season_of_team().rowsBetween(Window.unboundedPreceding, 0)
    earlier = _season_of_team().rowsBetween(Window.unboundedPreceding, -1)
    sides = team_games(canonical_games(game_logs)).withColumn("result", F.signum("run_diff").cast("int"))
    # A new run begins with each decided game whose result differs from the last one's.
    turned = F.col("result").isNotNull() & ~F.col("result").eqNullSafe(
        F.last("result", ignorenulls=True).over(earlier))
    runs = sides.withColumn("_turned", turned.cast("int")).withColumn("_run", F.sum("_turned").over(so_far))
    in_run = (Window.partitionBy("season", "team", "_run").orderBy("date", "game_id", F.desc("home"))
              .rowsBetween(Window.unboundedPreceding, 0))
    after = F.coalesce(F.last("result", ignorenulls=True).over(in_run) * F.count("result").over(in_run), F.lit(0))
    decided_on = F.last(F.when(F.col("result").isNotNull(), F.col("date")), ignorenulls=True).over(earlier)
    brought = runs.withColumn("_after", after).select(
        "season", "game_id", "date", "team", "home",
        F.lag("_after", 1, 0).over(_season_of_team()).cast("int").alias("streak"),
        F.datediff("date", decided_on).cast("int").alias("rest_days"))
    side = lambda c, home: F.max(F.when(F.col("home") == home, F.col(c)))
    return brought.groupBy("season", "game_id", "date").agg(
        *[side(c, home).alias(f"{name}_{suffix}") for c, name in
          (("team", "team"), ("streak", "streak"), ("rest_days", "rest_days"))
          for home, suffix in ((True, "home"), (False, "away"))]).select(
        "season", "game_id", "date", F.col("team_home").alias("home_team"), F.col("team_away").alias("away_team"),
        "streak_home", "streak_away", "rest_days_home", "rest_days_away")


# Streaks are walked game by game: each step reads the state left by the team's last game.
STREAKS_AND_REST_SQL = f"""WITH RECURSIVE {TEAM_GAMES_CTE},
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY season, team ORDER BY date, game_id, home DESC) AS n FROM sides),
walk AS (
  SELECT season, team, n, game_id, home, date, 0 AS streak, CAST(NULL AS DATE) AS played, run_diff
  FROM numbered WHERE n = 1
  UNION ALL
  SELECT x.season, x.team, x.n, x.game_id, x.home, x.date,
         CASE WHEN w.run_diff IS NULL THEN w.streak
              WHEN w.run_diff > 0 THEN greatest(w.streak, 0) + 1
              WHEN w.run_diff < 0 THEN least(w.streak, 0) - 1 ELSE 0 END,
         CASE WHEN w.run_diff IS NULL THEN w.played ELSE w.date END, x.run_diff
  FROM walk w JOIN numbered x ON x.season = w.season AND x.team = w.team AND x.n = w.n + 1)
SELECT g.season, g.game_id, g.date, g.home_team, g.away_team, h.streak AS streak_home, a.streak AS streak_away,
       CAST(g.date - h.played AS INTEGER) AS rest_days_home, CAST(g.date - a.played AS INTEGER) AS rest_days_away
FROM games g JOIN walk h ON h.game_id = g.game_id AND h.home JOIN walk a ON a.game_id = g.game_id AND NOT a.home
"""
