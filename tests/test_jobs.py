"""Jobs that write tables: reruns, replaced partitions, kept tables, saved models."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from dugout.plans import models
from dugout.sinks.writers import load_mapping_json, replace_partitions, write_mapping_json


def _write_tables(spark, folder, **tables):
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))


# Schedule polls below are made up for the test.
def _payload(games):
    return json.dumps({"dates": [{"date": "x", "games": games}]})


def _game(pk, when, home="AAA", away="BBB"):
    teams = {"home": {"team": {"abbreviation": home}} if home else {"team": {}},
             "away": {"team": {"abbreviation": away}}}
    return {"gamePk": pk, "gameDate": when, "status": {"detailedState": "Scheduled"}, "teams": teams}


def test_mapping_json_round_trip(spark, workdir):
    df = spark.createDataFrame([(2016, 0.5), (2017, None)], "season INT, accuracy DOUBLE")
    path = os.path.join(workdir, "bt")
    write_mapping_json(df, "season", "accuracy", path)
    assert load_mapping_json(spark, path) == {"2016": 0.5, "2017": None}


def test_walk_forward_uses_only_earlier_seasons(spark, sf001, workdir):
    metrics, preds = models.walk_forward(spark, sf001, 2024, 2026, "default",
                                         os.path.join(workdir, "bt"), n_trials=1)
    per_season = dict(tuple(r) for r in models.feature_rows(spark, sf001)
                      .groupBy("season").count().collect())
    for r in metrics.collect():
        assert r["n_train"] == sum(n for s, n in per_season.items() if s < r["season"])
        assert r["n_test"] == per_season.get(r["season"], 0)
        assert r["accuracy"] is None or 0.0 <= r["accuracy"] <= 1.0
        assert os.path.exists(os.path.join(workdir, "bt", str(r["season"]), "model"))
    assert preds.count() == sum(per_season.get(s, 0) for s in (2024, 2025, 2026))
    saved = load_mapping_json(spark, os.path.join(workdir, "bt", "backtest_json"))
    assert set(saved) == {"2024", "2025", "2026"}


def test_partitioned_writes_keep_files_open_instead_of_sorting(spark, workdir, monkeypatch):
    setting, seen, save = "spark.sql.maxConcurrentOutputFileWriters", [], DataFrameWriter.save
    monkeypatch.setattr(DataFrameWriter, "save", lambda self, *a, **k: (seen.append(spark.conf.get(setting)), save(self, *a, **k)))
    before, rows = spark.conf.get(setting), spark.range(1000).select("id", (F.col("id") % 50).alias("part"))
    replace_partitions(rows, os.path.join(workdir, "t"), "part")
    assert int(seen[0]) > 0 and spark.conf.get(setting) == before
    assert spark.read.parquet(os.path.join(workdir, "t")).groupBy("part").count().where("count = 20").count() == 50
