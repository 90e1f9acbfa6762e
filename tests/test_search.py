"""Search machinery on small settings ranges (the jobs use the full ranges)."""

import os

from pyspark.sql import functions as F

from dugout.ml import search
from dugout.plans import models

TINY = {"max_depth": (2, 3), "learning_rate": (0.05, 0.3), "n_trees": (2, 4),
        "subsample": (0.6, 1.0), "column_share": (0.6, 1.0)}


def test_random_candidates_are_seeded_and_in_range():
    a = search.random_candidates(50, search.BACKTEST_RANGES, seed=42)
    assert a == search.random_candidates(50, search.BACKTEST_RANGES, seed=42)
    for c in a:
        for k, (lo, hi) in search.BACKTEST_RANGES.items():
            assert lo <= c[k] <= hi
        assert isinstance(c["max_depth"], int) and isinstance(c["n_trees"], int)


def test_grid_order_breaks_ties():
    grid = search.grid_candidates()
    assert len(grid) == 8
    assert grid == sorted(grid, key=lambda c: (c["learning_rate"], c["max_depth"], c["n_trees"]))


def test_parameter_search_table_and_refit(spark, sf001, workdir):
    rows = models.feature_rows(spark, sf001).where(F.col("season") < 2026).drop("season")
    table, best, cv_acc, model = search.parameter_search(spark, rows, 3, TINY, seed=5,
                                                         parallelism=3)
    got = table.orderBy("trial").collect()
    assert [r["trial"] for r in got] == [0, 1, 2]
    assert sum(r["best"] for r in got) == 1
    winner = [r for r in got if r["best"]][0]
    assert winner["mean_accuracy"] == max(r["mean_accuracy"] for r in got)
    assert winner["mean_accuracy"] == cv_acc and 0.0 <= cv_acc <= 1.0
    assert best["n_trees"] == winner["n_trees"]
    model.save(os.path.join(workdir, "m"))
    scored = model.score(rows).collect()
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)
