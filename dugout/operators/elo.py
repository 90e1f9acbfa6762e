"""Elo ratings of teams, game by game.

Elo is sequential: every game reads and updates two teams' ratings, so it is
neither a window nor an associative aggregate, and it cannot be split by
team. It runs as a grouped map (``applyInPandas``): one group per rating scope
-- a season by default -- sorted by ``(date, game_id)`` inside the group.
Only the seven columns the loop reads are sent to Python, so a group costs
about 60 bytes per game. Seasons run in parallel on different executors.

Rules:
  E = 1 / (1 + 10 ** ((R_away - R_home + hfa) / 400))
  S = 1 if home_score > away_score else 0 (ties and missing scores are losses)
  home gains k * (S - E); away loses the same amount.
A positive ``hfa`` therefore *lowers* the home expectation (equal teams give
about 0.36); ``hfa=-100`` gives the conventional home advantage. Each game
shows the ratings read before its update.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.games import canonical_games, decided
from dugout.operators.sql_common import GAMES_CTE
from dugout.session import shared_dir

START_RATING = 1500.0
DEFAULT_K = 25.0
DEFAULT_HFA = 100.0

ELO_INPUT = ("game_id", "date", "home_team", "away_team", "home_score", "away_score")
ELO_SCHEMA = ("game_id BIGINT, elo_home DOUBLE, elo_away DOUBLE, "
              "post_home DOUBLE, post_away DOUBLE")


def _elo_group(k: float, hfa: float, start: dict | None, scope_cols: list[str]):
    """Build the per-group function run on the executors."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "game_id"], kind="mergesort")
        home = pdf["home_team"].to_numpy(dtype=object)
        away = pdf["away_team"].to_numpy(dtype=object)
        hs = pdf["home_score"].to_numpy(dtype="float64", na_value=np.nan)
        as_ = pdf["away_score"].to_numpy(dtype="float64", na_value=np.nan)
        wins = np.greater(hs, as_, where=~(np.isnan(hs) | np.isnan(as_)),
                          out=np.zeros(len(pdf), dtype=bool))
        ratings = dict(start or {})
        n = len(pdf)
        pre_h = np.empty(n)
        pre_a = np.empty(n)
        post_h = np.empty(n)
        post_a = np.empty(n)
        for i in range(n):
            h, a = home[i], away[i]
            rh = ratings.get(h, START_RATING)
            ra = ratings.get(a, START_RATING)
            e = 1.0 / (1.0 + 10.0 ** ((ra - rh + hfa) / 400.0))
            delta = k * ((1.0 if wins[i] else 0.0) - e)
            pre_h[i], pre_a[i] = rh, ra
            ratings[h] = rh + delta
            ratings[a] = ratings.get(a, START_RATING) - delta
            post_h[i], post_a[i] = ratings[h], ratings[a]
        out = pd.DataFrame({"game_id": pdf["game_id"].to_numpy(),
                            "elo_home": pre_h, "elo_away": pre_a,
                            "post_home": post_h, "post_away": post_a})
        for c in scope_cols:
            out.insert(0, c, pdf[c].iloc[0] if n else None)
        return out

    return run


def elo_with_post(games: DataFrame, scope=("season",), k: float = DEFAULT_K,
                  hfa: float = DEFAULT_HFA, start: dict | None = None) -> DataFrame:
    """Pre- and post-game ratings of every game, one rating history per scope.

    ``games`` needs ``game_id, date, home_team, away_team, home_score,
    away_score`` and the scope columns. ``start`` optionally maps team to an
    initial rating (default 1500).
    """
    scope = list(scope)
    types = dict(games.dtypes)
    out_schema = ", ".join([f"{c} {types[c]}" for c in scope] + [ELO_SCHEMA])
    slim = games.select(*scope, *ELO_INPUT)
    if scope:
        return slim.groupBy(*scope).applyInPandas(_elo_group(k, hfa, start, scope), out_schema)
    fn = _elo_group(k, hfa, start, [])
    return (slim.withColumn("_scope", F.lit(0)).groupBy("_scope")
            .applyInPandas(lambda pdf: fn(pdf.drop(columns=["_scope"])), out_schema))


def season_elo(game_logs: DataFrame, k: float = DEFAULT_K, hfa: float = DEFAULT_HFA) -> DataFrame:
    """Pre-game Elo of every game, restarting at 1500 every season."""
    games = canonical_games(game_logs)
    return elo_with_post(games, ("season",), k, hfa).select(
        "season", "game_id", "elo_home", "elo_away")


def elo_final_ratings(game_logs: DataFrame, k: float = DEFAULT_K,
                      hfa: float = DEFAULT_HFA) -> DataFrame:
    """Each team's rating after its season's last game, with games played."""
    games = canonical_games(game_logs)
    rated = elo_with_post(games, ("season",), k, hfa).join(
        games.select("game_id", "date", "home_team", "away_team"), "game_id")
    sides = rated.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("post_home").alias("rating"),
                 "date", "game_id"),
        F.struct(F.col("away_team").alias("team"), F.col("post_away").alias("rating"),
                 "date", "game_id"))))
    return sides.groupBy("season", "team").agg(
        F.max_by("rating", F.struct("date", "game_id")).alias("final_elo"),
        F.count(F.lit(1)).alias("games"))


def elo_rating_history(game_logs: DataFrame, k: float = DEFAULT_K,
                       hfa: float = DEFAULT_HFA) -> DataFrame:
    """One row per team and game: its rating before and after the game.

    A long table for charts and error analysis, from the same season Elo run.
    """
    games = canonical_games(game_logs)
    rated = elo_with_post(games, ("season",), k, hfa).join(
        games.select("game_id", "date", "home_team", "away_team"), "game_id")
    return rated.select("season", "game_id", "date", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), F.col("away_team").alias("opponent"),
                 F.lit(True).alias("is_home"), F.col("elo_home").alias("rating_before"),
                 F.col("post_home").alias("rating_after")),
        F.struct(F.col("away_team").alias("team"), F.col("home_team").alias("opponent"),
                 F.lit(False).alias("is_home"), F.col("elo_away").alias("rating_before"),
                 F.col("post_away").alias("rating_after")))))


def elo_across_seasons(spark: SparkSession, game_logs: DataFrame, k: float = DEFAULT_K,
                       hfa: float = DEFAULT_HFA) -> DataFrame:
    """Pre-game Elo carried across seasons (every team starts at 1500 once).

    Season ``s`` starts from the final ratings of seasons before it, so the
    seasons are rated one after another: each step is one grouped-map job over
    one season, and only the final ratings (one value per team) travel to the
    next step. Each step's output is checkpointed to the shared folder, which
    also cuts the lineage that would otherwise grow with every season.
    """
    shared_dir(spark)
    games = canonical_games(game_logs).persist()
    seasons = sorted(r["season"] for r in games.select("season").distinct().collect())
    ratings: dict[str, float] = {}
    parts = []
    for season in seasons:
        one = games.where(F.col("season") == season)
        rated = elo_with_post(one, ("season",), k, hfa, start=ratings).checkpoint(eager=True)
        parts.append(rated.select("season", "game_id", "elo_home", "elo_away"))
        finals = (rated.join(one.select("game_id", "date", "home_team", "away_team"), "game_id")
                  .select(F.inline(F.array(
                      F.struct(F.col("home_team").alias("team"), F.col("post_home").alias("r"),
                               "date", "game_id"),
                      F.struct(F.col("away_team").alias("team"), F.col("post_away").alias("r"),
                               "date", "game_id"))))
                  .groupBy("team").agg(F.max_by("r", F.struct("date", "game_id")).alias("r")))
        ratings.update({row["team"]: row["r"] for row in finals.collect()})
    games.unpersist()
    if not parts:
        return spark.createDataFrame([], "season INT, game_id BIGINT, elo_home DOUBLE, elo_away DOUBLE")
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def elo_pick_accuracy(game_logs: DataFrame, k: float = DEFAULT_K,
                      hfa: float = DEFAULT_HFA) -> DataFrame:
    """Per season, how often the pre-game favourite (E > 0.5 picks home) won."""
    games = canonical_games(game_logs)
    rated = elo_with_post(games, ("season",), k, hfa).join(
        decided(games).select("game_id", "home_score", "away_score"), "game_id")
    e = 1.0 / (1.0 + F.pow(F.lit(10.0), (F.col("elo_away") - F.col("elo_home") + F.lit(hfa)) / 400.0))
    correct = (e > 0.5) == (F.col("home_score") > F.col("away_score"))
    return rated.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(correct).alias("correct")).withColumn(
        "accuracy", F.col("correct") / F.col("games"))


def elo_ctes_sql(hfa_sign: str = "+", scope: str = "season") -> str:
    """Expected-result SQL: the CTEs (after ``WITH RECURSIVE``) defining
    ``games``, ``teams``, ``walk`` and ``elo(season, game_id, elo_home,
    elo_away)``. Elo is computed by a recursive walk over the games of each
    rating scope (``scope`` is an expression over ``games``: the season, or a
    constant for one history), carrying the scope's ratings as a list; each
    ``walk`` row holds the ratings after its game."""
    return f"""{GAMES_CTE},
scoped AS (SELECT *, {scope} AS scope FROM games),
teams AS (
  SELECT scope, team, CAST(row_number() OVER (PARTITION BY scope ORDER BY team) AS INTEGER) AS ti
  FROM (SELECT scope, home_team AS team FROM scoped UNION SELECT scope, away_team FROM scoped)),
ordered AS (
  SELECT g.scope, g.season, g.game_id, th.ti AS hi, ta.ti AS ai,
         CASE WHEN g.home_score > g.away_score THEN 1.0 ELSE 0.0 END AS s,
         row_number() OVER (PARTITION BY g.scope ORDER BY g.date, g.game_id) AS rn
  FROM scoped g
  JOIN teams th ON th.scope = g.scope AND th.team = g.home_team
  JOIN teams ta ON ta.scope = g.scope AND ta.team = g.away_team),
sizes AS (SELECT scope, count(*) AS n FROM teams GROUP BY scope),
walk AS (
  SELECT scope, CAST(0 AS BIGINT) AS rn, list_transform(range(n), lambda x: 1500.0::DOUBLE) AS r,
         CAST(NULL AS INTEGER) AS season, CAST(NULL AS BIGINT) AS game_id,
         CAST(NULL AS DOUBLE) AS eh, CAST(NULL AS DOUBLE) AS ea
  FROM sizes
  UNION ALL
  SELECT w.scope, o.rn,
         list_transform(w.r, lambda v, i:
           CASE WHEN i = o.hi THEN v + 25 * (o.s - 1 / (1 + pow(10, (w.r[o.ai] - w.r[o.hi] {hfa_sign} 100) / 400)))
                WHEN i = o.ai THEN v - 25 * (o.s - 1 / (1 + pow(10, (w.r[o.ai] - w.r[o.hi] {hfa_sign} 100) / 400)))
                ELSE v END),
         o.season, o.game_id, w.r[o.hi], w.r[o.ai]
  FROM walk w JOIN ordered o ON o.scope = w.scope AND o.rn = w.rn + 1),
elo AS (
  SELECT season, game_id, eh AS elo_home, ea AS elo_away FROM walk WHERE game_id IS NOT NULL)"""


SEASON_ELO_SQL = f"WITH RECURSIVE {elo_ctes_sql('+')}\nSELECT * FROM elo"
ELO_HOME_EDGE_SQL = f"WITH RECURSIVE {elo_ctes_sql('-')}\nSELECT * FROM elo"
ELO_ACROSS_SEASONS_SQL = f"WITH RECURSIVE {elo_ctes_sql('+', '0')}\nSELECT * FROM elo"
ELO_FINAL_RATINGS_SQL = f"""WITH RECURSIVE {elo_ctes_sql('+')},
last AS (
  SELECT w.scope, w.r FROM walk w
  JOIN (SELECT scope, max(rn) AS rn FROM walk GROUP BY scope) m ON m.scope = w.scope AND m.rn = w.rn),
played AS (
  SELECT season, team, count(*) AS games
  FROM (SELECT season, home_team AS team FROM games UNION ALL SELECT season, away_team FROM games)
  GROUP BY season, team)
SELECT t.scope AS season, t.team, l.r[t.ti] AS final_elo, p.games
FROM teams t JOIN last l ON l.scope = t.scope
JOIN played p ON p.season = t.scope AND p.team = t.team
"""
ELO_RATING_HISTORY_SQL = f"""WITH RECURSIVE {elo_ctes_sql('+')},
d AS (
  SELECT e.season, e.game_id, g.date, g.home_team, g.away_team, e.elo_home, e.elo_away,
         25 * (CASE WHEN g.home_score > g.away_score THEN 1.0 ELSE 0.0 END
               - 1 / (1 + pow(10, (e.elo_away - e.elo_home + 100) / 400))) AS delta
  FROM elo e JOIN games g ON g.game_id = e.game_id)
SELECT season, game_id, date, home_team AS team, away_team AS opponent, TRUE AS is_home,
       elo_home AS rating_before, elo_home + delta AS rating_after FROM d
UNION ALL
SELECT season, game_id, date, away_team, home_team, FALSE,
       elo_away, elo_away - delta FROM d
"""
ELO_PICK_ACCURACY_SQL = f"""WITH RECURSIVE {elo_ctes_sql('+')},
picks AS (
  SELECT e.season, (1 / (1 + pow(10, (e.elo_away - e.elo_home + 100) / 400)) > 0.5)
                   = (g.home_score > g.away_score) AS correct
  FROM elo e JOIN games g ON g.game_id = e.game_id
  WHERE g.home_score IS NOT NULL AND g.away_score IS NOT NULL)
SELECT season, count(*) AS games, count(*) FILTER (WHERE correct) AS correct,
       count(*) FILTER (WHERE correct) / count(*) AS accuracy
FROM picks GROUP BY season
"""
