import math
import os

import pytest
from pyspark.sql import functions as F

from dugout.ml import prepare
from dugout.ml.ranking import row_numbers
from dugout.plans import models
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_encode_categories_matches_expected_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(models.encode_categories(spark, base), duck(base), models.ENCODE_CATEGORIES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_folds_match_expected_sql(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(models.stratified_folds(spark, base), duck(base), models.STRATIFIED_FOLDS_SQL)


def test_row_numbers_are_exact_across_partitions(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"),
                                     ((F.col("id") * 7919) % 5000).alias("v"))
    got = row_numbers(df, ["v"], ["g"], partitions=7).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r["g"], []).append((r["v"], r["rn"]))
    for rows in by_group.values():
        rows.sort()
        assert [rn for _, rn in rows] == list(range(1, len(rows) + 1))


def test_dictionaries_rank_sorted_values_and_map_unseen_to_minus_one(spark):
    train = spark.createDataFrame([("b",), ("a",), (None,)], "c STRING")
    d = prepare.fit_dictionaries(train, ["c"])
    assert sorted((r["value"], r["code"]) for r in d.collect()) == [("a", 0), ("b", 1)]
    applied = prepare.apply_dictionaries(
        spark.createDataFrame([(1, "b"), (2, "c"), (3, None)], "i INT, c STRING"), d, ["c"])
    assert sorted((r["i"], r["c"]) for r in applied.collect()) == [(1, 1.0), (2, -1.0), (3, -1.0)]


def test_flags_that_cannot_split_rows_are_left_out(spark):
    rows = [(1.0, None, None, 2.0, None), (1.0, 3.0, 3.0, None, None), (1.0, 3.0, 4.0, 2.0, None)]
    train = spark.createDataFrame(rows, "always DOUBLE, some DOUBLE, alike DOUBLE, other DOUBLE, never DOUBLE")
    assert prepare.telling_flags(train, train.columns) == ["some", "other"]


def test_coerce_numeric(spark):
    df = spark.createDataFrame([(" 1e3 ",), ("x",), ("NaN",)], "v STRING")
    got = [r["v"] for r in prepare.numeric_features(df, ["v"]).collect()]
    assert got == [1000.0, None, None]


@pytest.mark.parametrize("n", [1, 5, 10, 191])
def test_holdout_split_size_and_order_independence(spark, n):
    df = spark.range(0, n).withColumnRenamed("id", "game_id")
    a = {r["game_id"]: r["side"] for r in prepare.holdout_split(df, ["game_id"]).collect()}
    shuffled = df.orderBy(F.rand(7)).repartition(3)
    b = {r["game_id"]: r["side"] for r in prepare.holdout_split(shuffled, ["game_id"]).collect()}
    assert a == b
    assert sum(1 for s in a.values() if s == "test") == math.ceil(0.2 * n - 1e-9)
    other = {r["game_id"]: r["side"] for r in
             prepare.holdout_split(df, ["game_id"], seed=7).collect()}
    assert sum(1 for s in other.values() if s == "test") == math.ceil(0.2 * n - 1e-9)


def test_folds_are_balanced_per_label(spark):
    rows = [(i, i % 3 == 0 and 1 or 0) for i in range(100)]
    df = spark.createDataFrame(rows, "game_id BIGINT, label INT").withColumn(
        "date", F.lit("2024-01-01").cast("date"))
    folds = prepare.stratified_folds(df).collect()
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r["label"] == label and r["fold"] == f) for f in range(3)]
        total = sum(sizes)
        assert all(abs(s - total / 3) < 1 for s in sizes)
        assert sizes == sorted(sizes, reverse=True)
