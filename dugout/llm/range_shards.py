"""Range shards of near-equal size by sampled splitters.

Rows are ordered by a hash of their text, so that equal texts lie together.
A sample drawn in proportion to size gives the quantiles that cut this order
into many ranges, more for larger tables; ranges that turn out overfull are cut
again at quantiles of their own. A text whose copies still overfill a range is
numbered in several parts, and dealt out over several shards only if it exceeds
one. Consecutive ranges are then joined into shards, and the records are moved once.
"""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.texts import read_documents
from dugout.session import scratch_path

SHARDS = 8
# Ranges hold about RANGE_BYTES each, or less where that makes fewer than RANGES.
RANGES = 256
RANGE_BYTES = 1 << 30
# Sampled rows for each range.
SAMPLE = 64
# A range is overfull beyond this many times its share.
OVERFULL = 2


def splitters(keys: DataFrame, ranges: int, total: int) -> list[int]:
    """Up to ``ranges - 1`` boundaries from a size-weighted sample of ``key``.

    A row is drawn if the hash of its tie-breaker falls under its size's share
    of all draws: any run draws the same rows, ``SAMPLE`` for each range at most
    in the mean."""
    draws = SAMPLE * ranges
    share = F.col("size") * (draws / max(1, total))
    drawn = keys.filter(F.pmod(F.xxhash64("tie"), F.lit(1 << 40)) < share * (1 << 40))
    weight = F.greatest(F.col("size"), F.lit(total / draws))
    ahead = F.sum(weight).over(Window.orderBy("key", "tie")) / F.sum(weight).over(Window.partitionBy())
    part = F.least(F.floor(ahead * ranges), F.lit(ranges - 1)).alias("part")
    found = drawn.select("key", part).groupBy("part").agg(F.min("key").alias("key")).filter("part > 0")
    return sorted({r.key for r in found.collect()})


def longs(values: list[int]) -> Column:
    """A constant array; as one text it stays a small expression, however long."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def range_of(bounds: list[int]) -> Column:
    """How many boundaries a row's key has reached.

    The leading bits of the key tell which few boundaries can lie beside it."""
    if not bounds:
        return F.lit(0)
    bits = max(1, len(bounds).bit_length())
    half, width = 1 << (bits - 1), 64 - bits
    starts = [bisect_left(bounds, cell << width) for cell in range(-half, half)] + [len(bounds)]
    cell = (F.shiftright("key", width) + half).cast("int")
    start, end = F.get(longs(starts), cell), F.get(longs(starts), cell + 1)
    near = F.slice(longs(bounds), (start + 1).cast("int"), (end - start).cast("int"))
    return (start + F.size(F.filter(near, lambda b: b <= F.col("key")))).cast("int")


def plan_ranges(keys: DataFrame, shards: int, ranges: int | None = None) -> tuple[list[int], DataFrame]:
    """Boundaries, and for each range and part its shard, the slots ahead of it
    in the shard, and how many parts the range has."""
    total = keys.agg(F.sum("size")).first()[0] or 0
    ranges = ranges or max(RANGES, total // RANGE_BYTES)
    bounds = splitters(keys, ranges, total)
    limit = OVERFULL * total / ranges
    while True:
        loads = keys.groupBy(range_of(bounds).alias("range")).agg(
            F.sum("size").alias("size"), F.min("key").alias("low"), F.max("key").alias("high"))
        full = loads.filter((F.col("size") > limit) & (F.col("low") < F.col("high")))
        inner = keys.withColumn("range", range_of(bounds)).join(F.broadcast(full.select("range", "low")), "range")
        cuts = inner.groupBy("range", "low").agg(
            F.percentile_approx("key", [0.25, 0.5, 0.75]).alias("cut"), F.min(F.when(F.col("key") > F.col("low"), F.col("key"))).alias("next"))
        more = {k for r in cuts.collect() for k in (*r.cut, r.next) if k > r.low} - set(bounds)
        if not more:
            break
        bounds = sorted({*bounds, *more})
    parts = F.when(F.col("size") > limit, F.ceil(F.col("size") / limit)).otherwise(1).cast("int")
    parts = loads.select("range", parts.alias("parts"), (F.col("size") <= total / shards).alias("whole"))
    placed = keys.withColumn("range", range_of(bounds)).join(F.broadcast(parts), "range")
    sizes = placed.groupBy("range", "parts", "whole", part_of().alias("part")).agg(
        F.sum("size").alias("size"), F.count("*").alias("rows"))
    # The middle of a range decides its shard, or that of a part if no shard can hold the range.
    after = F.sum("size").over(Window.orderBy("range", "part"))
    range_size = F.sum("size").over(Window.partitionBy("range"))
    sizes = sizes.withColumn("after", after).withColumn("middle", F.when(
        F.col("whole"), F.max("after").over(Window.partitionBy("range")) - range_size / 2).otherwise(
        F.col("after") - F.col("size") / 2))
    sizes = sizes.withColumn("shard", F.least(F.floor(F.col("middle") * shards / max(1, total)), F.lit(shards - 1)).cast("int"))
    ahead = F.sum("rows").over(Window.partitionBy("shard").orderBy("range", "part")) - F.col("rows")
    return bounds, sizes.select("range", "part", "parts", "shard", ahead.alias("ahead"))


def part_of() -> Column:
    return F.pmod(F.xxhash64("tie", F.lit(1)), F.col("parts")).cast("int")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS, id_column: str = "doc_id",
                 text_column: str = "text") -> None:
    """Write all rows and columns to ``path`` as one folder for each shard, with
    ``size`` (bytes of text and one more), ``shard`` and the gapless ``slot``.

    Equal texts share a shard unless they alone exceed one. A null text has no
    bytes. Rows may repeat and ids may be null. Columns of ``docs`` named like
    the new ones, or like a helper column, are replaced."""
    spark = docs.sparkSession
    docs = docs.drop("size", "shard", "slot")
    size = (F.coalesce(F.octet_length(text_column), F.lit(0)) + 1).cast("bigint")
    marks = {"key": F.xxhash64(text_column), "tie": F.xxhash64(id_column), "size": size}
    folder = scratch_path(spark, "shard-keys")
    docs.select(*(c.alias(n) for n, c in marks.items())).write.parquet(folder)
    bounds, plan = plan_ranges(spark.read.parquet(folder), shards)
    plan.write.parquet(f"{folder}-plan")
    plan = spark.read.parquet(f"{folder}-plan")
    rows = docs.select(F.struct(*docs.columns).alias("row"), *(c.alias(n) for n, c in marks.items()))
    rows = rows.withColumn("range", range_of(bounds)).join(
        F.broadcast(plan.select("range", "parts").distinct()), "range").withColumn("part", part_of()).drop("parts")
    order = Window.partitionBy("range", "part").orderBy("key", "tie")
    rows = rows.withColumn("place", F.row_number().over(order).cast("bigint") - 1)
    moved = rows.join(F.broadcast(plan.drop("parts")), ["range", "part"])
    moved.select("row.*", "size", (F.col("ahead") + F.col("place")).alias("slot"), "shard").write.partitionBy(
        "shard").parquet(path)


def shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into shards and list where each one lies, from the
    files: the shards follow the law of near-equal bytes."""
    path = scratch_path(spark, "shards")
    write_shards(read_documents(spark, folder), path)
    return spark.read.parquet(path).select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
        F.lit(None).cast("int").alias("grown_shard"))
