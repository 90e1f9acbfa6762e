"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints at ``d`` or fewer differing bits have a bit string between
them that is within ``d / 2`` of both. So every fingerprint emits all its
variants within half the distance, and fingerprints that meet in a variant are
linked: each of them is within ``d`` of all others there, hence a link to the
smallest one says it all, and no pairs are listed however many meet.

Equal texts share a fingerprint and are folded first. Emitting thousands of
variants pays only for fingerprints that have a neighbour at all; the others
are set aside beforehand by the same idea on parts of fingerprints (``neighbours``).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.components import connected
from dugout.llm.texts import lower_ascii, read_documents, slices, text_bytes, word_bounds
from dugout.session import scratch_path

WORDS = 4
DISTANCE = 4
SEED = 42
# Fingerprints that one task turns into variants.
PER_TASK = 50_000


def fingerprints_of(texts: pa.Array, words: int = WORDS) -> np.ndarray:
    """The 64-bit SimHash of each text over its word shingles, repeats included:
    a bit is set if more than half the shingles' XXH64 have it. A text of fewer
    words has one shingle, a text without words the fingerprint 0."""
    data, offsets = text_bytes(texts)
    data = lower_ascii(data)
    starts, ends = word_bounds(data, offsets)
    first = np.searchsorted(starts, offsets)
    count = np.diff(first)
    out = np.zeros(len(count), ">u8")
    if not len(starts):
        return out.astype(np.uint64)
    # The words of all texts, each followed by one space.
    sizes = ends - starts + 1
    close = np.cumsum(sizes)
    joined = np.full(int(close[-1]), 32, np.uint8)
    place = np.arange(len(joined)) - np.repeat(close - sizes, sizes) + np.repeat(starts, sizes)
    keep = np.ones(len(joined), bool)
    keep[close - 1] = False
    joined[keep] = data[place[keep]]
    shingles = np.where(count > 0, np.maximum(1, count - words + 1), 0)
    at = np.cumsum(shingles) - shingles
    begin = np.arange(int(shingles.sum())) - np.repeat(at, shingles) + np.repeat(first[:-1], shingles)
    end = np.minimum(begin + words, np.repeat(first[1:], shingles)) - 1
    digest, text = xxhash.xxh64_intdigest, joined.tobytes()
    hashes = np.fromiter((digest(text[a:b], SEED) for a, b in zip((close - sizes)[begin].tolist(), (close[end] - 1).tolist())),
                         ">u8", len(begin))
    some = np.flatnonzero(shingles)
    out[some] = np.packbits(2 * ones_of(hashes, at[some], shingles[some]) > shingles[some, None], axis=1).view(">u8").ravel()
    return out.astype(np.uint64)


def ones_of(hashes: np.ndarray, at: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in each run of big-endian hashes.

    Eight bits at a time are added up as the bytes of one integer, over no more
    than 255 hashes, so that no byte overflows."""
    parts = -(-sizes // 255)
    run = np.cumsum(parts) - parts
    cuts = np.repeat(at, parts) + 255 * (np.arange(int(parts.sum())) - np.repeat(run, parts))
    bits = np.unpackbits(hashes.view(np.uint8)).view(np.uint64).reshape(-1, 8)
    sums = np.stack([np.add.reduceat(np.ascontiguousarray(bits[:, k]), cuts) for k in range(8)], 1)
    return np.add.reduceat(sums.view(np.uint8).reshape(-1, 64), run, axis=0, dtype=np.int64)


def fingerprint_rows(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     words: int = WORDS) -> DataFrame:
    """(id, bits): each row's id and its fingerprint as a signed 64-bit integer."""
    def hashed(batches):
        for batch in slices(batches):
            bits = fingerprints_of(batch.column("text"), words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(bits)], ["id", "bits"])

    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(hashed, "id BIGINT, bits BIGINT")


def masks(width: int, radius: int) -> list[int]:
    """All ways to flip up to ``radius`` of ``width`` bits, as signed integers."""
    found = [sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r)]
    return [m - (1 << 64) if m >> 63 else m for m in found]


def spread(prints: DataFrame, count: int) -> DataFrame:
    """``prints`` dealt out evenly before each row becomes many: Spark sizes tasks
    by what they read, which is little here."""
    return prints.repartition(max(prints.sparkSession.sparkContext.defaultParallelism, -(-count // PER_TASK)), "bits")


def neighbours(prints: DataFrame, distance: int) -> DataFrame:
    """The distinct fingerprints that may have another one in ``distance``.

    One third of the fingerprint holds at least a third of the differing bits.
    The other two thirds are thus close enough to meet in a variant within half
    of what is left, and so many bits hardly ever meet by chance."""
    radius = -(-(distance - -(-distance // 3)) // 2)
    edges = (0, 22, 43, 64)
    patterns = [(~((1 << b) - (1 << a)), m) for a, b in zip(edges, edges[1:]) for m in masks(64, radius)
                if not m & ((1 << b) - (1 << a))]
    signed = lambda k: F.lit((k + (1 << 63)) % (1 << 64) - (1 << 63)).cast("bigint")
    pattern = F.explode(F.array(*(F.struct(signed(k).alias("keep"), signed(m).alias("flip")) for k, m in patterns)))
    near = prints.select("bits", pattern.alias("p")).select(
        "bits", F.col("bits").bitwiseAND(F.col("p.keep")).bitwiseXOR(F.col("p.flip")).alias("variant"))
    met = Window.partitionBy("variant")
    return (near.withColumns({"least": F.min("bits").over(met), "most": F.max("bits").over(met)})
            .filter("least <> most").select("bits").distinct())


def links(prints: DataFrame, count: int, distance: int = DISTANCE) -> DataFrame:
    """Edges (a, b) that join all distinct fingerprints within ``distance``;
    ``count`` says roughly how many fingerprints there are.

    No more fingerprints can meet in one variant than a ball holds (2,081 for
    a distance of 4), so the window over a variant is bounded."""
    flips = F.array(*map(F.lit, masks(64, distance // 2)))
    close = spread(neighbours(spread(prints, count), distance), count).select("bits", F.explode(flips).alias("flip"))
    met = close.select("bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("variant"))
    return (met.withColumn("hub", F.min("bits").over(Window.partitionBy("variant")))
            .filter("bits <> hub").select(F.col("bits").alias("a"), F.col("hub").alias("b")).distinct())


def simhash_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   words: int = WORDS, distance: int = DISTANCE) -> DataFrame:
    """(id, fingerprint, component_id) of every row; ``distance`` is even.

    Rows whose fingerprints differ in ``distance`` bits or fewer are linked, and
    a component takes the smallest id that links reach. A null text counts as
    empty; texts without words have the fingerprint 0 and are linked like any
    others. Rows may repeat; a row without an id keeps its place in a component
    but never names it. Other columns are ignored."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "simhash")
    fingerprint_rows(docs, id_column, text_column, words).write.parquet(folder)
    rows = spark.read.schema("id BIGINT, bits BIGINT").parquet(folder)
    prints = rows.groupBy("bits").agg(F.min("id").alias("id"))
    linked = connected(links(prints.select("bits"), rows.count(), distance))
    component = F.coalesce("component", "bits")
    prints = prints.join(linked, prints.bits == linked.node, "left").select("bits", "id", component.alias("component"))
    least = prints.groupBy("component").agg(F.min("id").alias("component_id"))
    named = prints.join(least, "component").select("bits", "component_id")
    return rows.join(named, "bits").select(
        F.col("id").alias(id_column), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def first_of_each_group(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without near-duplicates: the row with the smallest id of each
    component stays. Rows that share an id stay or go together, and stay if one
    of them is the first of its group; rows without an id stay."""
    first = F.bool_or(F.col(id_column) == F.col("component_id"))
    extra = simhash_groups(docs, id_column).groupBy(id_column).agg(first.alias("first")).filter("not first").select(id_column)
    return docs.join(extra, id_column, "left_anti").select(docs.columns)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and near-duplicate components of all documents."""
    return simhash_groups(read_documents(spark, folder))
