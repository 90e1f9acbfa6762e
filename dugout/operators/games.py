"""Game-log operators: the canonical game table and the reports built on it.

The game log holds one row per game, but a game may appear more than once as
an exact copy and team codes arrive with stray white space and mixed case.
``canonical_games`` settles both once; every game-grain report starts there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.functions.dates import date_to_yyyymmdd, season_of
from dugout.functions.text import clean_team_code
from dugout.operators.sql_common import GAMES_CTE, clean_code_sql

GAME_COLUMNS = ("game_id", "date", "game_number", "home_team", "away_team",
                "home_score", "away_score", "site", "duration_minutes")


def clean_team_codes(game_logs: DataFrame) -> DataFrame:
    """Game-log rows with both team codes cleaned (rows kept as they are)."""
    return (game_logs
            .withColumn("home_team", clean_team_code("home_team"))
            .withColumn("away_team", clean_team_code("away_team")))


def canonical_games(game_logs: DataFrame) -> DataFrame:
    """One row per ``game_id`` with cleaned team codes and a ``season`` column.

    Copies share every value, so keeping any one of them is exact; the
    de-duplication is a hash aggregate on ``game_id`` with map-side combine.
    """
    present = [c for c in GAME_COLUMNS if c in game_logs.columns]
    return (clean_team_codes(game_logs.select(*present))
            .dropDuplicates(["game_id"])
            .withColumn("season", season_of("date")))


def decided(games: DataFrame) -> DataFrame:
    """Games with both scores present."""
    return games.where(F.col("home_score").isNotNull() & F.col("away_score").isNotNull())


def team_code_cleanup(game_logs: DataFrame) -> DataFrame:
    """Every raw team-code spelling (either side, repeats counted) and its clean code."""
    raw = game_logs.select(F.explode(F.array("home_team", "away_team")).alias("raw"))
    return (raw.groupBy("raw").agg(F.count(F.lit(1)).alias("rows"))
            .select("raw", clean_team_code("raw").alias("clean"), "rows"))


TEAM_CODE_CLEANUP_SQL = f"""
WITH raw AS (
  SELECT home_team AS raw FROM game_logs UNION ALL SELECT away_team FROM game_logs)
SELECT raw, {clean_code_sql('raw')} AS clean, count(*) AS rows
FROM raw GROUP BY raw
"""


def distinct_teams(game_logs: DataFrame) -> DataFrame:
    """Every cleaned team code seen on either side, per season."""
    games = canonical_games(game_logs)
    return (games.select("season", F.explode(F.array("home_team", "away_team")).alias("team"))
            .distinct())


DISTINCT_TEAMS_SQL = f"""
WITH {GAMES_CTE}
SELECT DISTINCT season, home_team AS team FROM games
UNION
SELECT DISTINCT season, away_team FROM games
"""


def _team_sides(games: DataFrame) -> DataFrame:
    """Each decided game as two team rows (home and away) in one pass."""
    sides = F.array(
        F.struct(F.col("home_team").alias("team"), F.col("home_score").alias("runs_for"),
                 F.col("away_score").alias("runs_against"), F.lit(1).alias("is_home")),
        F.struct(F.col("away_team").alias("team"), F.col("away_score").alias("runs_for"),
                 F.col("home_score").alias("runs_against"), F.lit(0).alias("is_home")),
    )
    return decided(games).select("season", "game_id", F.inline(sides))


def team_season_records(game_logs: DataFrame) -> DataFrame:
    """Games, wins, losses, ties, runs for and against per team and season."""
    sides = _team_sides(canonical_games(game_logs))
    rf, ra = F.col("runs_for"), F.col("runs_against")
    return (sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(rf > ra).alias("wins"),
        F.count_if(rf < ra).alias("losses"),
        F.count_if(rf == ra).alias("ties"),
        F.sum(rf).cast("long").alias("runs_for"),
        F.sum(ra).cast("long").alias("runs_against"),
        F.sum("is_home").cast("long").alias("home_games")))


TEAM_SEASON_RECORDS_SQL = f"""
WITH {GAMES_CTE},
sides AS (
  SELECT season, home_team AS team, home_score AS rf, away_score AS ra, 1 AS is_home
  FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
  UNION ALL
  SELECT season, away_team, away_score, home_score, 0
  FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT season, team, count(*) AS games,
       count(*) FILTER (WHERE rf > ra) AS wins,
       count(*) FILTER (WHERE rf < ra) AS losses,
       count(*) FILTER (WHERE rf = ra) AS ties,
       CAST(sum(rf) AS BIGINT) AS runs_for, CAST(sum(ra) AS BIGINT) AS runs_against,
       CAST(sum(is_home) AS BIGINT) AS home_games
FROM sides GROUP BY season, team
"""


def doubleheaders(game_logs: DataFrame) -> DataFrame:
    """Days on which the same two teams (same home side) met more than once."""
    games = canonical_games(game_logs)
    return (games.groupBy("date", "home_team", "away_team")
            .agg(F.count(F.lit(1)).alias("games"),
                 F.array_sort(F.collect_list("game_id")).alias("game_ids"))
            .where(F.col("games") > 1))


DOUBLEHEADERS_SQL = f"""
WITH {GAMES_CTE}
SELECT date, home_team, away_team, count(*) AS games, list_sort(list(game_id)) AS game_ids
FROM games GROUP BY date, home_team, away_team HAVING count(*) > 1
"""


def home_field_by_season(game_logs: DataFrame) -> DataFrame:
    """Per season: decided games, home wins, ties and the home-win rate."""
    games = decided(canonical_games(game_logs))
    hs, as_ = F.col("home_score"), F.col("away_score")
    return (games.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(hs > as_).alias("home_wins"),
        F.count_if(hs == as_).alias("ties"))
        .withColumn("home_win_rate", F.col("home_wins") / F.col("games")))


HOME_FIELD_BY_SEASON_SQL = f"""
WITH {GAMES_CTE}
SELECT season, count(*) AS games,
       count(*) FILTER (WHERE home_score > away_score) AS home_wins,
       count(*) FILTER (WHERE home_score = away_score) AS ties,
       count(*) FILTER (WHERE home_score > away_score) / count(*) AS home_win_rate
FROM games WHERE home_score IS NOT NULL AND away_score IS NOT NULL
GROUP BY season
"""


def game_reconciliation(game_logs: DataFrame, game_info: DataFrame) -> DataFrame:
    """Game-by-game comparison of the game log with the game-information table.

    The log side is one row per game; the info side may restate a game, so
    the comparison is made per info row and folded with ``bool_and`` after a
    full outer join on ``game_id`` (the aggregate reuses the join's
    partitioning, so there is no second shuffle).
    """
    log = canonical_games(game_logs).select(
        "game_id",
        date_to_yyyymmdd("date").alias("log_date"),
        F.col("home_team").alias("log_home"), F.col("away_team").alias("log_away"),
        F.col("home_score").alias("log_hs"), F.col("away_score").alias("log_as"),
        F.when(F.col("home_score") > F.col("away_score"), F.col("home_team"))
         .when(F.col("home_score") < F.col("away_score"), F.col("away_team"))
         .alias("log_winner"),
        F.lit(True).alias("log_row"))
    info = game_info.select("game_id", "date", "hometeam", "visteam", "hruns", "vruns",
                            "wteam", F.lit(True).alias("info_row"))
    both = log.join(info, "game_id", "full_outer")
    in_both = F.col("log_row") & F.col("info_row")
    per_game = both.groupBy("game_id").agg(
        F.bool_or(F.coalesce("log_row", F.lit(False))).alias("in_log"),
        F.count("info_row").alias("info_rows"),
        F.bool_and(F.col("date") == F.col("log_date")).alias("date_match"),
        F.bool_and((F.col("hometeam") == F.col("log_home"))
                   & (F.col("visteam") == F.col("log_away"))).alias("teams_match"),
        F.bool_and(F.col("hruns").eqNullSafe(F.col("log_hs"))
                   & F.col("vruns").eqNullSafe(F.col("log_as"))).alias("score_match"),
        F.bool_and(F.col("wteam").eqNullSafe(F.col("log_winner"))).alias("winner_match"),
        F.bool_or(F.coalesce(in_both, F.lit(False))).alias("matched"))
    checks = ["date_match", "teams_match", "score_match", "winner_match"]
    return per_game.select(
        "game_id", "in_log", (F.col("info_rows") > 0).alias("in_info"), "info_rows",
        *[F.when(F.col("matched"), F.col(c)).alias(c) for c in checks])


GAME_RECONCILIATION_SQL = f"""
WITH {GAMES_CTE},
log AS (
  SELECT game_id, CAST(year(date) * 10000 + month(date) * 100 + day(date) AS INTEGER) AS log_date,
         home_team, away_team, home_score, away_score,
         CASE WHEN home_score > away_score THEN home_team
              WHEN home_score < away_score THEN away_team END AS log_winner
  FROM games),
info AS (
  SELECT game_id, count(*) AS info_rows FROM game_info GROUP BY game_id),
cmp AS (
  SELECT l.game_id,
         bool_and(i.date = l.log_date) AS date_match,
         bool_and(i.hometeam = l.home_team AND i.visteam = l.away_team) AS teams_match,
         bool_and(i.hruns IS NOT DISTINCT FROM l.home_score
                  AND i.vruns IS NOT DISTINCT FROM l.away_score) AS score_match,
         bool_and(i.wteam IS NOT DISTINCT FROM l.log_winner) AS winner_match
  FROM log l JOIN game_info i ON i.game_id = l.game_id
  GROUP BY l.game_id),
ids AS (SELECT game_id FROM log UNION SELECT game_id FROM info)
SELECT ids.game_id,
       log.game_id IS NOT NULL AS in_log,
       info.game_id IS NOT NULL AS in_info,
       coalesce(info.info_rows, 0) AS info_rows,
       cmp.date_match, cmp.teams_match, cmp.score_match, cmp.winner_match
FROM ids
LEFT JOIN log ON log.game_id = ids.game_id
LEFT JOIN info ON info.game_id = ids.game_id
LEFT JOIN cmp ON cmp.game_id = ids.game_id
"""
