"""Forecast jobs with small models: what they train on, store, and leave unchanged."""

import csv
import datetime as dt
import glob
import math
import os

from pyspark.sql import functions as F
from dugout.operators.starters import starter_form
from dugout.plans import models
from dugout.sources.tables import read_table

SMALL = {"n_trees": 2, "max_depth": 2}


def altered_tables(spark, base, folder, cut):
    """The tables with every result from ``cut`` on replaced."""
    for name in ("schedule_feeds", "park_aliases", "park_factors"):
        read_table(spark, base, name).write.parquet(f"{folder}/{name}.parquet")
    logs = read_table(spark, base, "game_logs")
    later = F.col("date") >= F.lit(cut)
    logs.withColumn("home_score", F.when(later, 30).otherwise(F.col("home_score"))).write.parquet(
        f"{folder}/game_logs.parquet")


STORED_MEANS_SQL = """
WITH p AS (
  SELECT TRY_CAST(game_date AS DATE) AS day, home_team, away_team, CASE WHEN isnan(launch_speed) THEN NULL
         ELSE launch_speed END AS speed, loaded_at FROM pitches WHERE length(game_date) = 10)
SELECT i.game_id, avg(p.speed) AS avg_launch_speed
FROM (SELECT DISTINCT game_id, strptime(CAST(date AS VARCHAR), '%Y%m%d')::DATE AS day, hometeam, visteam FROM game_info) i
LEFT JOIN p ON p.day = i.day AND p.home_team = i.hometeam AND p.away_team = i.visteam
           AND CAST(p.loaded_at AT TIME ZONE 'UTC' AS DATE) <= i.day + 1
GROUP BY i.game_id
"""


def test_retraining_replaces_the_saved_model(spark, sf001, workdir):
    ranges = {"max_depth": (2, 3), "learning_rate": (0.1, 0.3), "n_trees": (2, 3), "subsample": (0.9, 1.0),
              "column_share": (0.9, 1.0)}
    saved = lambda: spark.read.text(f"{workdir}/meta").first()["value"]
    report = models.retrain_model(spark, sf001, 2, 1, workdir, ranges=ranges).first()
    first = saved()
    assert 2 <= report["n_trees"] <= 3 and 0 <= report["cv_accuracy"] <= 1
    assert report["n_rows"] == read_table(spark, sf001, "game_info").join(
        read_table(spark, sf001, "park_factors"), F.expr("park_id = site AND year = date div 10000"), "left").count()
    models.retrain_model(spark, sf001, 2, 7, workdir, ranges=ranges)
    assert saved() != first
    assert models.score_history(spark, sf001, workdir).where("win_prob BETWEEN 0 AND 1").count() == report["n_rows"]
