"""Connected components of a graph held as a DataFrame of edges.

Alternates two rewirings that keep the components: every node's larger
neighbours move to its smallest one, then its smaller ones do. The graph ends
as one star for each component. Each round is written to the shared folder, so
lineage stays short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.session import scratch_path


def _larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _smaller(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
    least = down.groupBy("a").agg(F.min("b").alias("m"))
    moved = down.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least.select("a", F.col("m").alias("b")))


def connected(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of ``edges`` (columns a and b): the
    component is its smallest node. Loops and repeated edges do no harm."""
    spark, folder = edges.sparkSession, scratch_path(edges.sparkSession, "components")
    kind = dict(edges.dtypes)["a"]
    known = None
    for turn in range(100):
        edges.distinct().write.parquet(f"{folder}/{turn}")
        edges = spark.read.schema(f"a {kind}, b {kind}").parquet(f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == known:
            break
        known, edges = state, _smaller(_larger(edges))
    else:
        raise RuntimeError("components did not settle")
    star = edges.filter("a <> b")
    return star.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        star.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
