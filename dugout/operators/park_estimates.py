"""Park factors estimated from runs scored where none is declared."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.numeric import nan_to_null
from dugout.operators.games import canonical_games, decided
from dugout.operators.sql_common import GAMES_CTE, nan_null_sql

SEASONS_BACK = 5


def fill_park_factors(game_logs: DataFrame, park_factors: DataFrame, back: int = SEASONS_BACK) -> DataFrame:
    """Every season and site with games: its declared factor, or else an estimate.

    The estimate compares the mean runs at the site over the ``back`` seasons
    before with those of the games that its home teams of that time played
    elsewhere, at home or away. A season's own results never change its row.

    Games are first summed by season, site and pair of teams, so what is spread
    over the following seasons doesn't grow with the number of games played there.
    """
    games = canonical_games(game_logs)
    sums = decided(games).groupBy("season", "site", "home_team", "away_team").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("home_score") + F.col("away_score")).alias("runs"))
    wanted = games.select("season", "site").distinct()
    later = F.explode(F.sequence(F.col("season") + 1, F.col("season") + back))
    known = sums.select(later.alias("season"), F.col("site").alias("at"), "home_team", "away_team", "n", "runs")

    here = known.withColumnRenamed("at", "site").join(wanted, ["season", "site"])
    own = here.groupBy("season", "site").agg(F.sum("n").alias("games_here"), (F.sum("runs") / F.sum("n")).alias("a"))
    teams = here.select("season", "site", F.col("home_team").alias("team")).distinct()
    # A game counts once for a site even if both of its teams were at home there.
    sides = known.withColumn("pair", F.struct("at", "home_team", "away_team")).select(
        "season", "at", "pair", "n", "runs", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias("team"))
    away = (teams.join(sides, ["season", "team"]).where(~F.col("at").eqNullSafe(F.col("site")))
            .groupBy("season", "site", "pair").agg(F.sum("n").alias("n"), F.sum("runs").alias("runs"),
                                                   F.count_distinct("team").alias("sides"))
            .groupBy("season", "site").agg(
                (F.sum(F.col("runs") / F.col("sides")) / F.sum(F.col("n") / F.col("sides"))).alias("b")))
    declared = park_factors.groupBy(F.col("year").cast("int").alias("season"), F.col("park_id").alias("site")).agg(
        F.avg(nan_to_null("basic_pf")).alias("declared_pf"))
    return (wanted.join(declared, ["season", "site"], "left").join(own, ["season", "site"], "left")
            .join(away, ["season", "site"], "left")
            .withColumn("estimated_pf", F.try_divide(100 * F.col("a"), F.col("b")))
            .select("season", "site", "declared_pf", F.coalesce("games_here", F.lit(0)).alias("games_here"),
                    "estimated_pf", F.coalesce("declared_pf", "estimated_pf").alias("park_factor")))


FILL_PARK_FACTORS_SQL = f"""WITH {GAMES_CTE},
scored AS (SELECT *, home_score + away_score AS runs FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL),
wanted AS (SELECT DISTINCT season, site FROM games),
here AS (
  SELECT w.season, w.site, count(*) AS games_here, avg(s.runs) AS a, list(DISTINCT s.home_team) AS teams
  FROM wanted w JOIN scored s ON s.site = w.site AND s.season BETWEEN w.season - 5 AND w.season - 1 GROUP BY ALL),
away AS (
  SELECT h.season, h.site, avg(s.runs) AS b
  FROM here h JOIN scored s ON s.site <> h.site AND s.season BETWEEN h.season - 5 AND h.season - 1
   AND (list_contains(h.teams, s.home_team) OR list_contains(h.teams, s.away_team)) GROUP BY ALL),
declared AS (
  SELECT year AS season, park_id AS site, avg({nan_null_sql('basic_pf')}) AS declared_pf FROM park_factors GROUP BY ALL)
SELECT w.season, w.site, d.declared_pf, coalesce(h.games_here, 0) AS games_here,
       100 * h.a / nullif(x.b, 0) AS estimated_pf, coalesce(d.declared_pf, 100 * h.a / nullif(x.b, 0)) AS park_factor
FROM wanted w LEFT JOIN declared d USING (season, site) LEFT JOIN here h USING (season, site)
LEFT JOIN away x USING (season, site)
"""
