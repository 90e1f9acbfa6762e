"""Turning feature rows into model input: dictionaries, numeric coercion, folds, splits.

* Text features become 0-based ranks among the sorted distinct training
  values (Unicode code-point order, exact text); NULL and unseen values map
  to -1. The dictionaries are fitted on training rows only and saved with the
  model, so training and scoring agree on every code.
* Other features become DOUBLE; unparsable text and NaN become missing.
  Missing values are filled with the training mean and flagged in a 0/1
  ``<name>__missing`` column, because Spark's tree learners reject NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dugout.functions.numeric import coerce_double
from dugout.ml.ranking import group_sizes, row_numbers
from dugout.operators.features import NON_FEATURE_COLUMNS

MISSING_SUFFIX = "__missing"


def feature_columns(df: DataFrame, exclude=NON_FEATURE_COLUMNS) -> list[str]:
    """Every column except identifiers, the label and result-carrying columns."""
    return [c for c in df.columns if c not in set(exclude)]


def text_columns(df: DataFrame, features) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in features if isinstance(types[c], StringType)]


def require_label(df: DataFrame, label: str = "label") -> None:
    if label not in df.columns:
        raise ValueError(f"training rows need a {label!r} column")


def fit_dictionaries(train: DataFrame, columns) -> DataFrame:
    """``(column_name, value, code)``: each column's distinct non-NULL values
    ranked from 0 in code-point order."""
    columns = list(columns)
    if not columns:
        return train.sparkSession.createDataFrame([], "column_name STRING, value STRING, code INT")
    values = (train.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                       F.col(c).cast("string").alias("value"))
                                              for c in columns])))
              .where(F.col("value").isNotNull()).distinct())
    ranked = row_numbers(values, ["value"], ["column_name"], name="rank")
    return ranked.select("column_name", "value", (F.col("rank") - 1).cast("int").alias("code"))


def apply_dictionaries(df: DataFrame, dictionaries: DataFrame, columns) -> DataFrame:
    """Replace each text column by its code (-1 for NULL or unseen values)."""
    out = df
    for c in columns:
        d = dictionaries.where(F.col("column_name") == c).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_c_{c}"))
        out = (out.join(d, out[c] == d[f"_v_{c}"], "left")
               .withColumn(c, F.coalesce(F.col(f"_c_{c}"), F.lit(-1)).cast("double"))
               .drop(f"_v_{c}", f"_c_{c}"))
    return out


def numeric_features(df: DataFrame, columns) -> DataFrame:
    """Non-text features as DOUBLE, NaN and unparsable values as NULL."""
    return df.select(*[coerce_double(F.col(c)).alias(c) if c in set(columns) else F.col(c)
                       for c in df.columns])


def fill_values(train: DataFrame, columns) -> dict[str, float]:
    """Training means used to fill missing values (0.0 for an all-missing column)."""
    if not columns:
        return {}
    row = train.agg(*[F.avg(c).alias(c) for c in columns]).first()
    return {c: (0.0 if row[c] is None or math.isnan(row[c]) else float(row[c])) for c in columns}


def fill_missing(df: DataFrame, fills: dict[str, float]) -> DataFrame:
    """Fill missing values and add a 0/1 missing flag per column."""
    flags = [F.col(c).isNull().cast("double").alias(c + MISSING_SUFFIX) for c in fills]
    filled = [F.coalesce(F.col(c), F.lit(v)).alias(c) if c in fills else F.col(c)
              for c, v in [(c, fills.get(c)) for c in df.columns]]
    return df.select(*filled, *flags)


def telling_flags(train: DataFrame, columns) -> list[str]:
    """The ``columns`` whose missing flag can split training rows in a way that no
    flag before it does. The other flags never change a tree, but each costs as
    much as a feature at every level."""
    columns = list(columns)
    if not columns:
        return []
    missing = {c: F.col(c).isNull() for c in columns}
    pairs = [(a, b) for i, b in enumerate(columns) for a in columns[:i]]
    row = train.agg(*[F.bool_or(missing[c]) & ~F.bool_and(missing[c]) for c in columns],
                    *[F.bool_and(missing[a] == missing[b]) for a, b in pairs]).first()
    repeated = {b for (_, b), same in zip(pairs, row[len(columns):]) if same}
    return [c for c, varies in zip(columns, row) if varies and c not in repeated]


def model_inputs(fills: dict[str, float], features) -> list[str]:
    """Names of the assembled model inputs, in a fixed order."""
    return list(features) + [c + MISSING_SUFFIX for c in fills]


def stratified_folds(df: DataFrame, order_cols=("date", "game_id"), label: str = "label",
                     k: int = 3, name: str = "fold") -> DataFrame:
    """Assign ``k`` unshuffled folds per label: consecutive blocks in
    ``order_cols`` order whose sizes differ by at most one, earlier blocks
    taking the extra rows."""
    numbered = row_numbers(df, order_cols, [label], name="_rn")
    sizes = group_sizes(df, [label], "_n")
    q = F.floor(F.col("_n") / k)
    r = F.col("_n") % k
    big = r * (q + 1)
    fold = F.when(F.col("_rn") <= big, F.floor((F.col("_rn") - 1) / (q + 1))).otherwise(
        r + F.floor((F.col("_rn") - 1 - big) / q))
    return (numbered.join(F.broadcast(sizes), label)
            .withColumn(name, fold.cast("int")).drop("_rn", "_n"))


def settled_columns(df: DataFrame) -> list[str]:
    """Columns whose values don't depend on how rows were partitioned: all but
    the batted-ball means, whose last digits follow the order of addition."""
    return [c for c in df.columns if not c.startswith("avg_")]


def holdout_split(df: DataFrame, key_cols, test_share: float = 0.2, seed: int = 42,
                  name: str = "side") -> DataFrame:
    """Seeded ``train``/``test`` sides with exactly ``ceil(test_share * n)`` test rows.

    Rows are ordered by a seeded 64-bit hash of ``key_cols`` (ties broken by
    the keys), and the first rows of that order are the test side, so the
    sides depend on the seed and the data only -- never on row order or
    partitioning.
    """
    key_cols = list(key_cols)
    hashed = df.withColumn("_h", F.xxhash64(F.lit(seed), *key_cols))
    numbered = row_numbers(hashed, ["_h", *key_cols], name="_rn")
    n = df.count()
    n_test = math.ceil(test_share * n - 1e-9)
    return (numbered.withColumn(name, F.when(F.col("_rn") <= n_test, "test").otherwise("train"))
            .drop("_h", "_rn"))
