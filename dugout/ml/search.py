"""Choosing boosted-tree settings by three-fold accuracy.

Candidates are scored with ``CrossValidator`` over a fold column (label-
stratified, unshuffled folds), which fits candidate x fold models
concurrently (``parallelism``) and refits the best on all training rows. The
text dictionaries and fill values are fitted once on all training rows and
shared by the folds, as the folds only choose settings.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.ml import prepare
from dugout.ml.model import FEATURES_VECTOR, WinModel, fit_encoding, gbt, sized

GRID = {"learning_rate": (0.01, 0.1), "max_depth": (3, 5), "n_trees": (50, 100)}
# Ranges of the seeded random search: the backtest ranges, and the retrain ranges.
BACKTEST_RANGES = {"max_depth": (3, 10), "learning_rate": (0.01, 0.3), "n_trees": (50, 300),
                   "subsample": (0.6, 1.0), "column_share": (0.6, 1.0)}
RETRAIN_RANGES = {"max_depth": (3, 10), "learning_rate": (0.01, 0.3), "n_trees": (100, 500),
                  "subsample": (0.7, 1.0), "column_share": (0.7, 1.0)}
DEFAULT_PARALLELISM = 8


def grid_candidates() -> list[dict]:
    """The eight grid candidates, in tie-break order (rate, depth, trees ascending)."""
    return [{"learning_rate": lr, "max_depth": d, "n_trees": n}
            for lr in GRID["learning_rate"] for d in GRID["max_depth"] for n in GRID["n_trees"]]


def random_candidates(n_trials: int, ranges: dict, seed: int = 42) -> list[dict]:
    """Seeded random settings: integer depth and trees, log-uniform rate,
    uniform subsample and column share."""
    rng = np.random.default_rng(seed)
    out = []
    for _ in range(n_trials):
        lo, hi = ranges["max_depth"]
        depth = int(rng.integers(lo, hi + 1))
        lo, hi = ranges["learning_rate"]
        rate = float(math.exp(rng.uniform(math.log(lo), math.log(hi))))
        lo, hi = ranges["n_trees"]
        trees = int(rng.integers(lo, hi + 1))
        sub = float(rng.uniform(*ranges["subsample"]))
        share = float(rng.uniform(*ranges["column_share"]))
        out.append({"max_depth": depth, "learning_rate": rate, "n_trees": trees,
                    "subsample": sub, "column_share": share})
    return out


def with_folds(rows: DataFrame, k: int = 3) -> DataFrame:
    """Label-stratified unshuffled folds over ``(game_date, game_id)`` order.

    A hash of the settled columns breaks ties between rows of the same game (restated
    game information), so the order and the folds are deterministic.
    """
    tie = F.xxhash64(*prepare.settled_columns(rows))
    keyed = rows.withColumn("_tie", tie)
    numbered = prepare.stratified_folds(keyed, ("game_date", "game_id", "_tie"), k=k)
    return numbered.drop("_tie")


def param_map(estimator, candidate: dict) -> dict:
    """The estimator settings of one candidate."""
    configured = gbt(candidate)
    names = ("maxIter", "maxDepth", "stepSize", "subsamplingRate", "featureSubsetStrategy")
    return {estimator.getParam(n): configured.getOrDefault(n) for n in names}


def cross_validate(train: DataFrame, candidates: list[dict], seed: int = 42, k: int = 3,
                   parallelism: int = DEFAULT_PARALLELISM):
    """Mean k-fold accuracy of every candidate and the best one refitted.

    Returns ``(scores, best_index, model)``; ties go to the earlier candidate.
    """
    prepare.require_label(train)
    encoding = fit_encoding(train)
    folded = with_folds(train, k)
    n_rows = train.count()
    assembler = VectorAssembler(inputCols=encoding.inputs, outputCol=FEATURES_VECTOR)
    data = assembler.transform(encoding.transform(
        folded.withColumn("label", F.col("label").cast("double")))).select(
        "label", "fold", FEATURES_VECTOR)
    data = sized(data, n_rows).persist()
    estimator = gbt(None, seed)
    maps = [param_map(estimator, c) for c in candidates]
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy", labelCol="label",
                                                  predictionCol="prediction")
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=maps, evaluator=evaluator,
                        foldCol="fold", numFolds=k, parallelism=parallelism, seed=seed)
    fitted = cv.fit(data)
    scores = [float(s) for s in fitted.avgMetrics]
    best = int(np.argmax(scores))
    pipeline = PipelineModel(stages=[assembler, fitted.bestModel])
    data.unpersist()
    return scores, best, WinModel(encoding, pipeline, candidates[best])


def grid_search(spark: SparkSession, train: DataFrame, seed: int = 42,
                parallelism: int = DEFAULT_PARALLELISM):
    """Score the eight grid candidates; returns ``(table, model)``."""
    candidates = grid_candidates()
    scores, best, model = cross_validate(train, candidates, seed, parallelism=parallelism)
    table = spark.createDataFrame(
        [(c["max_depth"], c["n_trees"], c["learning_rate"], s, i == best)
         for i, (c, s) in enumerate(zip(candidates, scores))],
        "max_depth INT, n_trees INT, learning_rate DOUBLE, mean_accuracy DOUBLE, best BOOLEAN")
    return table, model


def parameter_search(spark: SparkSession, train: DataFrame, n_trials: int = 50,
                     ranges: dict = BACKTEST_RANGES, seed: int = 42,
                     parallelism: int = DEFAULT_PARALLELISM):
    """Seeded random search; returns ``(trials table, best settings, cv accuracy, model)``."""
    candidates = random_candidates(n_trials, ranges, seed)
    scores, best, model = cross_validate(train, candidates, seed, parallelism=parallelism)
    table = spark.createDataFrame(
        [(i, c["max_depth"], c["learning_rate"], c["n_trees"], c["subsample"],
          c["column_share"], s, i == best) for i, (c, s) in enumerate(zip(candidates, scores))],
        "trial INT, max_depth INT, learning_rate DOUBLE, n_trees INT, subsample DOUBLE, "
        "column_share DOUBLE, mean_accuracy DOUBLE, best BOOLEAN")
    return table, candidates[best], scores[best], model

