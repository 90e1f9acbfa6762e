"""Hard negatives: rows of other labels that score almost as high as a true match.

Scores are inner products. A vector is cut into segments, and each segment is
summed up by its mean and its deviation (the length of what remains when the
mean is taken off). Two segments of n components then have a product between
n * mean * mean minus and plus deviation * deviation. Sums of these bounds tell
which rows can matter; those are bounded again with segments a quarter as long,
and only what is left at the end is scored component by component.

Anchors meet all rows in blocks of bounded size: rows are dealt into shards,
each block of anchors is sent to every shard, and the best of each are merged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import scratch_path

# Rows of a shard, least number of shards, anchors of a block and of a tile that is scored at once.
SHARD_ROWS, LEAST_SHARDS, BLOCK, TILE = 65_536, 12, 8_192, 32
SEGMENTS = (64, 16, 4)
POSITIVES, NEGATIVES = 5, 5
# Negatives score from 80 to 100 hundredths of their positive.
LOW, HIGH = 80, 100
SCALE = 256


def whole_vector(vector: Column, scale: int = SCALE) -> Column:
    """Components times ``scale``, rounded down, so that scores are exact."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("bigint"))


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, odd)


class _Vectors:
    """Vectors of one block with their segment summaries, in order of their id."""

    def __init__(self, table: pa.Table, width: int):
        ids = table.column("vec_id").to_numpy()
        order = np.argsort(ids, kind="stable")
        self.ids, self.labels = ids[order], table.column("label").to_numpy()[order]
        vectors = table.column("vector").combine_chunks()
        sizes = vectors.value_lengths().to_numpy()
        values = np.zeros((len(ids), width))
        values[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
        self.values = values[order]
        self.summaries = [self._summary(size) for size in SEGMENTS]

    def _summary(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Means, scaled so that their product is that of the segments, and deviations."""
        count, width = self.values.shape
        cut = self.values.reshape(count, width // size, size)
        means = cut.mean(axis=2)
        return means * math.sqrt(size), np.sqrt(((cut - means[:, :, None]) ** 2).sum(axis=2))


def _scores(anchors: _Vectors, tile: slice, rows: _Vectors, fits) -> tuple[np.ndarray, np.ndarray]:
    """Places of the rows that ``fits`` can't rule out for every anchor of the
    tile, and their scores. ``fits(places, low, high)`` judges bounds of scores."""
    places = np.arange(len(rows.ids))
    for (means, spread), (row_means, row_spread) in zip(anchors.summaries, rows.summaries):
        middle, off = means[tile] @ row_means[places].T, spread[tile] @ row_spread[places].T
        off += 1e-9 * (np.abs(middle) + off) + 1e-6
        places = places[fits(places, middle - off, middle + off).any(axis=0)]
    return places, anchors.values[tile] @ rows.values[places].T


def _best(scores: np.ndarray, count: int) -> np.ndarray:
    """Places of the highest scores in order, equal ones by place."""
    if len(scores) > count:
        among = np.flatnonzero(scores >= np.partition(scores, len(scores) - count)[len(scores) - count])
    else:
        among = np.arange(len(scores))
    return among[np.argsort(-scores[among], kind="stable")][:count]


def _tiles(count: int) -> Iterator[slice]:
    return (slice(at, min(at + TILE, count)) for at in range(0, count, TILE))


def _positives(width: int, count: int):
    """Finds the best rows of each anchor's own label within one shard."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        rows, anchors = _Vectors(rows, width), _Vectors(anchors, width)
        found = []
        for tile in _tiles(len(anchors.ids)):
            own = (anchors.labels[tile, None] == rows.labels) & (anchors.ids[tile, None] != rows.ids)

            def fits(places, low, high):
                # A row is out if enough others are certain to beat it.
                mine, least = own[:, places], np.full(len(low), -np.inf)
                if len(places) > count:
                    sure = np.where(mine, low, -np.inf)
                    least = np.partition(sure, len(places) - count, axis=1)[:, len(places) - count]
                return mine & (high >= least[:, None])

            places, scores = _scores(anchors, tile, rows, fits)
            for anchor, mine, score in zip(anchors.ids[tile], own[:, places], scores):
                best = _best(score[mine], count)
                found += [(anchor, r, s) for r, s in zip(rows.ids[places[mine]][best], score[mine][best])]
        return _table(found, ("anchor_id", "positive_id", "positive_score"))

    return run


def _negatives(width: int, count: int, low_share: int, high_share: int):
    """Finds, within one shard, the best rows of other labels that score within
    range of each anchor's positives."""

    def run(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        targets = {i: list(zip(p, s)) for i, p, s in zip(*(
            anchors.column(c).to_pylist() for c in ("vec_id", "positive_ids", "positive_scores")))}
        rows, anchors = _Vectors(rows, width), _Vectors(anchors, width)
        found = []
        for tile in _tiles(len(anchors.ids)):
            other = anchors.labels[tile, None] != rows.labels
            ranges = [[s for _, s in targets[i]] for i in anchors.ids[tile].tolist()]
            least = np.array([min(low_share * s for s in r) for r in ranges])[:, None]
            most = np.array([max(high_share * s for s in r) for r in ranges])[:, None]
            places, scores = _scores(
                anchors, tile, rows,
                lambda at, low, high: other[:, at] & (100 * high >= least) & (100 * low <= most))
            for anchor, mine, score in zip(anchors.ids[tile].tolist(), other[:, places], scores):
                score, ids = score[mine], rows.ids[places[mine]]
                for positive, target in targets[anchor]:
                    near = np.flatnonzero((100 * score >= low_share * target) & (100 * score <= high_share * target))
                    best = near[_best(score[near], count)]
                    found += [(anchor, positive, target, r, s) for r, s in zip(ids[best], score[best])]
        return _table(found, ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"))

    return run


def _table(found: list[tuple], names: tuple[str, ...]) -> pa.Table:
    columns = zip(*found) if found else [()] * len(names)
    return pa.table({n: pa.array(np.array(c, np.int64)) for n, c in zip(names, columns)})


def _against_all(rows: DataFrame, anchors: DataFrame, shards: int, blocks: int, find, schema: str) -> DataFrame:
    """``find`` over every pair of a shard of rows and a block of anchors."""
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n, seed: F.pmod(F.xxhash64("vec_id", F.lit(seed)), F.lit(n)).cast("int")
    left = rows.withColumn("shard", dealt(shards, 1)).withColumn("block", numbers(blocks))
    right = anchors.withColumn("block", dealt(blocks, 2)).withColumn("shard", numbers(shards))
    return left.groupBy("shard", "block").cogroup(right.groupBy("shard", "block")).applyInArrow(find, schema)


def _ranked(found: DataFrame, keys: list[str], score: str, name: str, count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low: int = LOW, high: int = HIGH, scale: int = SCALE) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``vectors`` has vec_id, embedding and label; rows for which ``is_anchor``
    holds are the anchors. Rows without an id or label, or with a missing or non-finite
    component, take no part; shorter vectors count as filled up with zeros.
    An anchor's positives are the ``positives`` best other rows of its label.
    Its negatives for one of them are the ``negatives`` best rows of other labels
    that score ``low`` to ``high`` hundredths of the positive's score. Higher
    scores come first, then smaller ids. Scores are exact up to 2**53.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score. Anchors without positives or negatives give no rows.
    """
    spark, folder = vectors.sparkSession, scratch_path(vectors.sparkSession, "vectors")
    whole = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(F.col("embedding")))
    whole.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                 whole_vector(F.col("embedding"), scale).alias("vector"),
                 F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")).write.parquet(folder)
    stored = lambda: spark.read.parquet(folder)
    size = stored().agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("vector"))).first()
    longest = max(SEGMENTS)
    width = -(-max(size[2] or 0, 1) // longest) * longest
    shards, blocks = max(LEAST_SHARDS, -(-size[0] // SHARD_ROWS)), max(1, -(-size[1] // BLOCK))
    anchors = stored().where("is_anchor").drop("is_anchor")

    near = _against_all(stored().drop("is_anchor"), anchors, shards, blocks, _positives(width, positives),
                        "anchor_id bigint, positive_id bigint, positive_score bigint")
    best = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    matched = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("p"))
    targets = anchors.join(matched, "vec_id").select(
        "vec_id", "label", "vector", F.col("p.positive_id").alias("positive_ids"),
        F.col("p.positive_score").alias("positive_scores"))
    close = _against_all(stored().drop("is_anchor"), targets, shards, blocks, _negatives(width, negatives, low, high),
                         "anchor_id bigint, positive_id bigint, positive_score bigint, "
                         "negative_id bigint, negative_score bigint")
    return _ranked(close, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
