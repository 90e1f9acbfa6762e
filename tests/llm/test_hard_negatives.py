"""Hard negatives against a plain search over all rows."""

import numpy as np
from pyspark.sql import functions as F

from dugout.llm import hard_negatives
from dugout.llm.hard_negatives import mine_negatives

SCHEMA = "vec_id bigint, embedding array<float>, label int, shard string"


def plain(rows, every, positives=5, negatives=5):
    ids = np.array([r[0] for r in rows])
    labels = np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(int)
    found = []
    for a in np.flatnonzero(ids % every == 0):
        scores = whole @ whole[a]
        order = np.lexsort((ids, -scores))
        near = [p for p in order if labels[p] == labels[a] and p != a][:positives]
        for p in near:
            hard = [q for q in order if labels[q] != labels[a]
                    and 80 * scores[p] <= 100 * scores[q] <= 100 * scores[p]][:negatives]
            found += [(ids[a], ids[p], i + 1, ids[q], scores[p], scores[q]) for i, q in enumerate(hard)]
    return sorted(tuple(map(int, f)) for f in found)


def mined(spark, rows, every=10):
    found = mine_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0)
    return sorted(tuple(r) for r in found.collect())


def vectors(count, width=70, spread=0.6, seed=3):
    rng = np.random.default_rng(seed)
    middle = rng.normal(size=width)
    return [(i, (middle + spread * rng.normal(size=width)).astype(np.float32).tolist(), int(rng.integers(3)), "s")
            for i in range(count)]


def test_equals_plain_search(spark):
    rows = vectors(400)
    # Equal vectors under several ids tie in score.
    rows += [(1_000 + i, rows[i % 7][1], i % 3, "s") for i in range(60)]
    want = plain(rows, 10)
    assert len(want) > 500 and mined(spark, rows) == want


def test_small_blocks_give_the_same(spark, monkeypatch):
    rows = vectors(300, width=8, spread=2.0)
    for name, size in (("SHARD_ROWS", 20), ("BLOCK", 7)):
        monkeypatch.setattr(hard_negatives, name, size)
    assert mined(spark, rows) == plain(rows, 10)


def test_unusable_rows_take_no_part(spark):
    rows = vectors(60, width=5)
    odd = [(70, None, 1, None), (80, [1.0, None, 1.0, 1.0, 1.0], 1, None), (90, [float("nan")] * 5, 1, None),
           (100, [float("inf")] * 5, 0, None), (110, [1.0] * 5, None, None), (None, [1.0] * 5, 1, None)]
    assert mined(spark, rows + odd) == plain(rows, 10)


def test_anchors_without_partners(spark):
    assert mined(spark, []) == []
    assert mined(spark, [(0, [1.0], 1, None), (1, [1.0], 2, None)]) == []
    assert mined(spark, [(1, [1.0], 1, None)]) == []
