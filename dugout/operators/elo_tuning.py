"""Choosing Elo's step size and home-field term by how well it predicts.

All candidates are rated in one walk over a season's games: each team carries a
vector with one rating per candidate. So a season is read and sorted once, not
once for each candidate, and seasons run in parallel. What leaves a season is
one sum of losses per candidate.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.operators.elo import ELO_INPUT, START_RATING
from dugout.operators.games import canonical_games

STEP_SIZES = tuple(range(5, 101, 5))
HOME_TERMS = tuple(range(-100, 101, 25))
# Mean losses that differ by no more than this are equal.
SAME_LOSS = 1e-9


def season_losses(games: DataFrame, step_sizes=STEP_SIZES, home_terms=HOME_TERMS) -> DataFrame:
    """(season, k, hfa, loss, games): the summed log loss of each candidate's
    forecasts over a season's games with scores, and how many those are."""
    k, hfa = (a.ravel() for a in np.meshgrid(step_sizes, home_terms, indexing="ij"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["date", "game_id"], kind="mergesort")
        home_score, away_score = (pdf[c].to_numpy("float64", na_value=np.nan) for c in ("home_score", "away_score"))
        scored, won = ~np.isnan(home_score - away_score), home_score > away_score
        ratings: dict[str, np.ndarray] = {}
        loss = np.zeros(len(k))
        for home, away, counts, home_won in zip(pdf["home_team"], pdf["away_team"], scored, won):
            rated_home = ratings.get(home, START_RATING)
            rated_away = ratings.get(away, START_RATING)
            expected = 1.0 / (1.0 + 10.0 ** ((rated_away - rated_home + hfa) / 400.0))
            if counts:
                loss -= np.log(expected if home_won else 1.0 - expected)
            gain = k * (float(home_won) - expected)
            ratings[home] = rated_home + gain
            ratings[away] = ratings.get(away, START_RATING) - gain
        return pd.DataFrame({"season": pdf["season"].iloc[0], "k": k, "hfa": hfa, "loss": loss,
                             "games": int(scored.sum())})

    return games.select("season", *ELO_INPUT).groupBy("season").applyInPandas(
        run, "season INT, k INT, hfa INT, loss DOUBLE, games BIGINT")


def tune_elo(game_logs: DataFrame, season: int, step_sizes=STEP_SIZES, home_terms=HOME_TERMS) -> DataFrame:
    """Mean log loss of every candidate before ``season`` and in it.

    ``best`` marks the lowest loss on earlier seasons; of equal ones the smallest
    step size, then home term, wins. Without earlier games none is best.
    """
    spark = game_logs.sparkSession
    by_season = season_losses(canonical_games(game_logs).where(F.col("season") <= season), step_sizes, home_terms)
    part = lambda c, of: F.sum(F.when(of, F.col(c)))
    before, during = F.col("season") < season, F.col("season") == season
    means = by_season.groupBy("k", "hfa").agg(
        F.try_divide(part("loss", before), part("games", before)).alias("train_loss"),
        F.try_divide(part("loss", during), part("games", during)).alias("test_loss"))
    every = spark.range(1).select(
        F.explode(F.array(*map(F.lit, step_sizes))).alias("k")).select(
        "k", F.explode(F.array(*map(F.lit, home_terms))).alias("hfa"))
    table = every.join(means, ["k", "hfa"], "left")
    lowest = table.agg(F.min("train_loss").alias("lowest"))
    near = F.col("train_loss") <= F.col("lowest") + SAME_LOSS
    best = means.join(F.broadcast(lowest), near).agg(F.min(F.struct("k", "hfa")).alias("best"))
    return table.join(F.broadcast(best), F.lit(True), "left").select(
        "k", "hfa", "train_loss", "test_loss",
        F.coalesce(F.struct("k", "hfa") == F.col("best"), F.lit(False)).alias("best"))
