"""Final standings forecast from the middle of a season.

Ratings stay as they are at the cutoff, so games left between the same teams at
the same park are alike: they are counted per pair of teams first, and a season's
simulation reads one row for each team and pair, however many games there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.elo import DEFAULT_HFA, START_RATING, elo_final_ratings
from dugout.operators.games import canonical_games

CUTOFF = (7, 1)
# Each season is played out RUNS * BLOCKS times, one block a task: with 65,536 runs a
# chance has a standard error of 0.002 at most.
RUNS = 4096
BLOCKS = 16


def _play_out(rows: pd.DataFrame) -> pd.DataFrame:
    """Play one block of a season's games left; ``share`` is each team's mean share of first place.

    Rows without ``away`` are the teams with their ``n`` wins, the others pairs with
    ``n`` games left. Sorting and a seed by season and block make reruns agree."""
    rows = rows.sort_values(["home", "away"], na_position="first")
    season, block = int(rows["season"].iloc[0]), int(rows["block"].iloc[0])
    teams, pairs = rows[rows["away"].isna()], rows[rows["away"].notna()]
    place = {team: k for k, team in enumerate(teams["home"])}
    wins = np.repeat(teams["n"].to_numpy("int64")[:, None], RUNS, axis=1)
    rng = np.random.default_rng([season, block])
    for home, away, n, p in zip(pairs["home"], pairs["away"], pairs["n"], pairs["p"]):
        won = rng.binomial(int(n), p, RUNS)
        wins[place[home]] += won
        wins[place[away]] += int(n) - won
    first = wins == wins.max(axis=0)
    return pd.DataFrame({"season": season, "team": teams["home"].to_numpy(), "share": (first / first.sum(axis=0)).mean(axis=1)})


def project_standings(game_logs: DataFrame, cutoff: tuple[int, int] = CUTOFF) -> DataFrame:
    """One row per season and team: wins before ``cutoff`` (month, day), games left,
    rating, expected final wins and the chance of ending with the most wins.

    Teams level at the top share first place. Scores of games left are not read;
    a game before the cutoff without both scores counts for nobody."""
    played = F.col("date") < F.make_date(F.year("date"), F.lit(cutoff[0]), F.lit(cutoff[1]))
    games = canonical_games(game_logs)
    pairs = games.where(~played).groupBy("season", "home_team", "away_team").agg(F.count(F.lit(1)).alias("n"))
    won = lambda a, b: F.coalesce((played & (F.col(a) > F.col(b))).cast("long"), F.lit(0))
    teams = games.select("season", F.inline(F.array(
        F.struct(F.col("home_team").alias("team"), won("home_score", "away_score").alias("won")),
        F.struct(F.col("away_team").alias("team"), won("away_score", "home_score").alias("won"))))).groupBy(
        "season", "team").agg(F.sum("won").alias("wins"))
    rated = teams.join(elo_final_ratings(game_logs.where(played)), ["season", "team"], "left").select(
        "season", "team", "wins", F.coalesce("final_elo", F.lit(START_RATING)).alias("rating"))

    ratings = lambda side: rated.select("season", F.col("team").alias(f"{side}_team"), F.col("rating").alias(side))
    odds = 1 / (1 + F.pow(F.lit(10.0), (F.col("away") - F.col("home") + DEFAULT_HFA) / 400))
    pairs = pairs.join(ratings("home"), ["season", "home_team"]).join(ratings("away"), ["season", "away_team"]).select(
        "season", F.col("home_team").alias("home"), F.col("away_team").alias("away"), "n", odds.alias("p"))

    # Decimals add up to the same sum in any order.
    exact = (F.col("n") * F.col("p")).cast("decimal(24,14)")
    left = pairs.select("season", F.inline(F.array(
        F.struct(F.col("home").alias("team"), "n", exact.alias("more")),
        F.struct(F.col("away").alias("team"), "n", (F.col("n") - exact).cast("decimal(24,14)").alias("more"))))).groupBy(
        "season", "team").agg(F.sum("n").alias("games_left"), F.sum("more").cast("double").alias("more"))
    rows = rated.select("season", F.col("team").alias("home"), F.lit(None).cast("string").alias("away"),
                        F.col("wins").alias("n"), F.lit(None).cast("double").alias("p")).unionByName(pairs)
    chances = (rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1)))).groupBy("season", "block")
               .applyInPandas(_play_out, "season INT, team STRING, share DOUBLE").groupBy("season", "team")
               .agg((F.sum(F.col("share").cast("decimal(20,16)")).cast("double") / BLOCKS).alias("first_chance")))
    return (rated.join(left, ["season", "team"], "left").join(chances, ["season", "team"]).select(
        "season", "team", "wins", F.coalesce("games_left", F.lit(0)).alias("games_left"), "rating",
        (F.col("wins") + F.coalesce("more", F.lit(0.0))).alias("expected_wins"), "first_chance"))
