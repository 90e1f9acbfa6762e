"""Model jobs: training, tuning, backtesting and scoring the home-win model.

All of them start from the daily feature rows over all dates and drop the
columns that identify a game or carry its own result (``wteam``, ``lteam``,
``hruns``, ``vruns``) before fitting. Independent fits -- one per backtest
season -- run concurrently from driver threads; each fit is itself a
distributed Spark ML job, and only metrics, settings and saved models come
back to the driver.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.ml import prepare, search
from dugout.ml.model import WinModel, accuracy, fit_win_model
from dugout.operators import features as feature_ops
from dugout.operators import schedule as schedule_ops
from dugout.operators.games import canonical_games, decided
from dugout.operators.sql_common import GAMES_CTE
from dugout.session import scratch_path
from dugout.sinks.writers import write_json_records, write_mapping_json
from dugout.sources.tables import read_table

TEXT_FEATURES = ("gid", "visteam", "hometeam", "site", "starttime", "daynight", "gametype",
                 "fieldcond")
BACKTEST_START, BACKTEST_END, DEFAULT_SEASON = 2016, 2026, 2026


def feature_rows(spark: SparkSession, base: str) -> DataFrame:
    """The daily feature rows over all dates, with a ``season`` column."""
    rows = feature_ops.daily_features(read_table(spark, base, "game_info"),
                                      read_table(spark, base, "pitches"),
                                      read_table(spark, base, "park_factors"))
    return rows.withColumn("season", F.year("game_date").cast("int"))


def _trainable(rows: DataFrame) -> DataFrame:
    return rows.drop("season")


def _model_dir(spark: SparkSession, model_dir: str | None, name: str) -> str:
    return model_dir.rstrip("/") if model_dir else scratch_path(spark, name)


# ---------------------------------------------------------------- preparation

def encode_categories(spark: SparkSession, base: str, season: int = DEFAULT_SEASON,
                      model_dir: str | None = None) -> DataFrame:
    """Text-feature dictionaries fitted on game information before ``season``,
    saved under ``model_dir/dictionaries`` and read back from there."""
    info = read_table(spark, base, "game_info").where(
        (F.col("date") / 10000).cast("int") < season)
    path = f"{_model_dir(spark, model_dir, 'model')}/dictionaries"
    prepare.fit_dictionaries(info, TEXT_FEATURES).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _encode_categories_sql(season: int) -> str:
    union = "\n  UNION ALL ".join(
        f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value FROM game_info "
        f"WHERE date // 10000 < {season}" for c in TEXT_FEATURES)
    return f"""
WITH v AS (
  SELECT DISTINCT column_name, value FROM (
  {union}) WHERE value IS NOT NULL)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
FROM v
"""


ENCODE_CATEGORIES_SQL = _encode_categories_sql(DEFAULT_SEASON)


def stratified_folds(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Decided games in three label-stratified, unshuffled folds."""
    games = decided(canonical_games(read_table(spark, base, "game_logs"))).withColumn(
        "label", (F.col("home_score") > F.col("away_score")).cast("int"))
    return prepare.stratified_folds(games, ("date", "game_id"), k=k).select(
        "game_id", "label", "fold")


STRATIFIED_FOLDS_SQL = f"""
WITH {GAMES_CTE},
l AS (
  SELECT game_id, date, CAST(home_score > away_score AS INTEGER) AS label FROM games
  WHERE home_score IS NOT NULL AND away_score IS NOT NULL)
SELECT game_id, label,
       CAST(ntile(3) OVER (PARTITION BY label ORDER BY date, game_id) - 1 AS INTEGER) AS fold
FROM l
"""


def holdout_split(spark: SparkSession, base: str, test_share: float = 0.2,
                  seed: int = 42) -> DataFrame:
    """Games split into a seeded 80/20 train and test holdout."""
    games = canonical_games(read_table(spark, base, "game_logs")).select("game_id")
    return prepare.holdout_split(games, ["game_id"], test_share, seed).select("game_id", "side")


# ---------------------------------------------------------------- fits

def fit_boosted_trees(spark: SparkSession, base: str, season: int = DEFAULT_SEASON,
                      seed: int = 42, params: dict | None = None) -> DataFrame:
    """Default model fitted on seasons before ``season``, scoring that season."""
    rows = feature_rows(spark, base).persist()
    train = _trainable(rows.where(F.col("season") < season))
    test = rows.where(F.col("season") == season)
    if train.isEmpty():
        rows.unpersist()
        return spark.createDataFrame([], "game_id BIGINT, probability DOUBLE, prediction INT")
    model = fit_win_model(train, params, seed)
    return model.score(test)


def train_holdout(spark: SparkSession, base: str, query: str | None = None,
                  test_share: float = 0.2, seed: int = 42, model_dir: str | None = None,
                  params: dict | None = None) -> DataFrame:
    """Fit on a seeded split, report holdout accuracy, save the fitted model.

    ``query`` is optional Spark SQL giving the training rows (default: all
    feature rows); it must return a ``label`` column.
    """
    rows = spark.sql(query) if query else _trainable(feature_rows(spark, base))
    prepare.require_label(rows)
    split = prepare.holdout_split(rows, prepare.settled_columns(rows), test_share, seed).persist()
    train = split.where(F.col("side") == "train").drop("side")
    test = split.where(F.col("side") == "test").drop("side")
    model = fit_win_model(train, params, seed)
    model.save(_model_dir(spark, model_dir, "holdout_model"))
    acc = accuracy(model.score(test, keep=("label",)))
    counts = split.groupBy().agg(F.count_if(F.col("side") == "train").alias("n_train"),
                                 F.count_if(F.col("side") == "test").alias("n_test")).first()
    split.unpersist()
    return spark.createDataFrame([(counts["n_train"], counts["n_test"], acc)],
                                 "n_train BIGINT, n_test BIGINT, accuracy DOUBLE")


def train_model(spark: SparkSession, base: str, model_dir: str | None = None, seed: int = 42) -> str:
    """Fit the default model on all feature rows, save it and return its folder."""
    model_dir = _model_dir(spark, model_dir, "model")
    rows = _trainable(feature_rows(spark, base)).persist()
    fit_win_model(rows, None, seed).save(model_dir)
    rows.unpersist()
    return model_dir


def score_history(spark: SparkSession, base: str, model_dir: str | None = None,
                  seed: int = 42) -> DataFrame:
    """Every feature row scored with the model saved in ``model_dir``; without a
    folder, a model is trained and saved first."""
    model = WinModel.load(spark, model_dir or train_model(spark, base, seed=seed))
    scored = model.score(feature_rows(spark, base))
    return scored.select("game_id", F.col("probability").alias("win_prob"), "prediction")


def retrain_model(spark: SparkSession, base: str, n_trials: int = 50, seed: int = 42,
                  model_dir: str | None = None,
                  parallelism: int = search.DEFAULT_PARALLELISM,
                  ranges: dict = search.RETRAIN_RANGES) -> DataFrame:
    """Tune over all feature rows, refit the best settings and replace the model."""
    rows = _trainable(feature_rows(spark, base))
    _, best, cv_acc, model = search.parameter_search(spark, rows, n_trials, ranges, seed, parallelism)
    model.save(_model_dir(spark, model_dir, "model"))
    return spark.createDataFrame(
        [(rows.count(), best["max_depth"], best["learning_rate"], best["n_trees"],
          best["subsample"], best["column_share"], cv_acc)],
        "n_rows BIGINT, max_depth INT, learning_rate DOUBLE, n_trees INT, subsample DOUBLE, "
        "column_share DOUBLE, cv_accuracy DOUBLE")


def grid_search(spark: SparkSession, base: str, season: int = DEFAULT_SEASON, seed: int = 42,
                parallelism: int = search.DEFAULT_PARALLELISM) -> DataFrame:
    """The eight grid candidates scored on seasons before ``season``."""
    train = _trainable(feature_rows(spark, base).where(F.col("season") < season))
    table, _ = search.grid_search(spark, train, seed, parallelism)
    return table


def parameter_search(spark: SparkSession, base: str, season: int = DEFAULT_SEASON,
                     n_trials: int = 50, seed: int = 42,
                     parallelism: int = search.DEFAULT_PARALLELISM) -> DataFrame:
    """The seeded trials table on seasons before ``season``."""
    train = _trainable(feature_rows(spark, base).where(F.col("season") < season))
    table, _, _, _ = search.parameter_search(spark, train, n_trials, search.BACKTEST_RANGES,
                                             seed, parallelism)
    return table


# ---------------------------------------------------------------- backtests

def _season_fit(train: DataFrame, mode: str, seed: int, n_trials: int, parallelism: int, fits: int):
    if mode == "default":
        return fit_win_model(train, {"fits": fits}, seed)
    if mode == "grid":
        return search.grid_search(train.sparkSession, train, seed, parallelism)[1]
    if mode == "search":
        return search.parameter_search(train.sparkSession, train, n_trials,
                                       search.BACKTEST_RANGES, seed, parallelism)[3]
    raise ValueError(f"unknown backtest mode {mode!r}")


def walk_forward(spark: SparkSession, base: str, start: int = BACKTEST_START,
                 end: int = BACKTEST_END, mode: str = "default", model_dir: str | None = None,
                 seed: int = 42, n_trials: int = 50, season_threads: int = 12,
                 parallelism: int = 1):
    """For each season: train on earlier seasons, test on it, save the model.

    Returns ``(metrics, predictions)``. The feature rows are computed once
    and persisted for all seasons. Each season is scored once, next to the fits
    of the others, and its predictions are stored; seasons are fitted concurrently
    (``season_threads`` seasons at a time, each search with ``parallelism``
    concurrent candidate fits; a fit leaves cores idle between its short
    stages, so all seasons of a usual backtest run side by side).
    """
    model_dir = _model_dir(spark, model_dir, f"backtest_{mode}")
    rows = feature_rows(spark, base).persist()
    per_season = {r["season"]: r["n"] for r in
                  rows.groupBy("season").agg(F.count(F.lit(1)).alias("n")).collect()}
    seasons = list(range(start, end + 1))
    fits = max(1, min(season_threads, len(seasons)))
    stored = scratch_path(spark, "backtest-predictions")

    def run(season):
        n_train = sum(n for s, n in per_season.items() if s is not None and s < season)
        n_test = per_season.get(season, 0)
        if not n_train or not n_test:
            return season, n_train, n_test, None, None
        train = _trainable(rows.where(F.col("season") < season))
        model = _season_fit(train, mode, seed, n_trials, parallelism, fits)
        model.save(f"{model_dir}/{season}")
        scored = model.score(rows.where(F.col("season") == season),
                             keep=("game_id", "label")).withColumn("season", F.lit(season))
        path = f"{stored}/{season}"
        scored.select("season", "game_id", "label", "probability", "prediction").write.parquet(path)
        return season, n_train, n_test, accuracy(spark.read.parquet(path)), path

    with ThreadPoolExecutor(max_workers=fits) as pool:
        results = list(pool.map(run, seasons))
    metrics = spark.createDataFrame(
        [(s, int(a), int(b), acc) for s, a, b, acc, _ in results],
        "season INT, n_train BIGINT, n_test BIGINT, accuracy DOUBLE")
    write_mapping_json(metrics, "season", "accuracy", f"{model_dir}/backtest_json")
    rows.unpersist()
    schema = "season INT, game_id BIGINT, label INT, probability DOUBLE, prediction INT"
    paths = [path for *_, path in results if path]
    predictions = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    return metrics, predictions


def walk_forward_backtest(spark: SparkSession, base: str, **kw) -> DataFrame:
    return walk_forward(spark, base, mode="default", **kw)[0]


def backtest_grid(spark: SparkSession, base: str, **kw) -> DataFrame:
    return walk_forward(spark, base, mode="grid", **kw)[0]


def backtest_search(spark: SparkSession, base: str, **kw) -> DataFrame:
    return walk_forward(spark, base, mode="search", **kw)[0]


def backtest_predictions(spark: SparkSession, base: str, **kw) -> DataFrame:
    return walk_forward(spark, base, mode="default", **kw)[1]


# ---------------------------------------------------------------- next-day scoring

def latest_scorable_run_date(spark: SparkSession, base: str):
    """The latest run date R whose day R + 1 has listed games starting (UTC)
    that day with game-information rows; the last polled day otherwise."""
    entries = schedule_ops.flatten_schedule(read_table(spark, base, "schedule_feeds"))
    info = read_table(spark, base, "game_info").select("game_id")
    day = (entries.where(F.to_date("game_datetime") == F.col("target_date"))
           .join(info, "game_id", "left_semi").agg(F.max("target_date")).first()[0])
    if day is None:
        day = entries.agg(F.max("target_date")).first()[0]
    return day - dt.timedelta(days=1) if day else dt.date.today()


def predict_next_day(spark: SparkSession, base: str, run_date=None, model_dir: str | None = None,
                     out_dir: str | None = None, seed: int = 42) -> DataFrame:
    """Home-win probabilities of the games scheduled for ``run_date + 1``, by the
    model saved in ``model_dir``; without a folder, a model is trained and saved first.

    Only the pitches of the days of those games are read.
    Writes ``predictions/<date>.csv`` (with header) and JSON records with
    NULL fields kept under ``out_dir``; returns the predictions.
    """
    feeds = read_table(spark, base, "schedule_feeds")
    if run_date is None:
        run_date = latest_scorable_run_date(spark, base)
    target = dt.date.fromisoformat(str(run_date)) + dt.timedelta(days=1)
    day = (schedule_ops.schedule_for_day(feeds, target)
           .where(F.to_date("game_datetime") == F.lit(target)).select("game_id"))
    info = read_table(spark, base, "game_info").join(day, "game_id", "left_semi")
    first, last = feature_ops.labelled_games(info).agg(F.min("game_date"), F.max("game_date")).first()
    near = F.col("game_date").between(str(first), str(last)) if first else F.lit(False)
    rows = feature_ops.daily_features(info, read_table(spark, base, "pitches").where(near),
                                      read_table(spark, base, "park_factors"))
    model = WinModel.load(spark, model_dir or train_model(spark, base, seed=seed))
    scored = model.score(rows, keep=("game_id", "home_team", "away_team"))
    out = scored.select("game_id", "home_team", "away_team",
                        F.col("probability").alias("win_prob")).persist()
    out_dir = out_dir.rstrip("/") if out_dir else scratch_path(spark, "predictions")
    out.coalesce(1).write.mode("overwrite").option("header", "true").csv(
        f"{out_dir}/predictions/{target.isoformat()}.csv")
    write_json_records(out, f"{out_dir}/predictions/{target.isoformat()}.json")
    out.unpersist()
    return spark.read.option("header", "true").schema(
        "game_id BIGINT, home_team STRING, away_team STRING, win_prob DOUBLE").csv(
        f"{out_dir}/predictions/{target.isoformat()}.csv")

