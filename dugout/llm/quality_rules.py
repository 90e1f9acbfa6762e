"""Quality rules: fixed limits, then robust multivariate outliers.

Every text gets counts of words, symbols, repeated lines and repeated word
windows. Texts beyond the fixed limits fail. For the others a vector of
transformed shares is compared with texts of the same language and source: a
minimum-covariance-determinant estimate finds centre and spread of the three
quarters that lie closest together, and texts at a large Mahalanobis distance
are rejected. Groups too small for an estimate take that of a wider one. All of it
is DataFrame expressions and aggregates; estimates are one row for each group and
are never collected. Joins on a group add a random number to the key, so that a
group of many texts is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.texts import read_documents
from dugout.session import scratch_path

MIN_WORDS = 20
MAX_REPEATED = 30
WINDOW = 8
SYMBOLS = "[#*$%&|<>]"

# The vector's parts and the least standard deviation that each is given. Shares
# that hardly vary among clean texts would else turn any trace into an outlier.
FLOORS = {"word_length": 0.08, "symbols": 0.05, "capitals": 0.10, "marks": 0.12, "repeats": 0.20}
CORE = 0.75
# Consistency factor of the core's variance for a normal distribution in five dimensions.
SPREAD = 1.6
# An estimate is final once a step lowers the logarithm of its determinant by less.
SETTLED = 1e-3
# Fewer usable texts than this get no estimate of their own.
MIN_GROUP = 50
# Over so many keys the texts of each group are spread in joins.
SPLITS = 64
# Squared distance that one in 10 million texts of a normal distribution exceeds.
LIMIT = 42.0


def let(value: Column, body) -> Column:
    """``body`` of ``value``, which is evaluated once however often it is used."""
    return F.transform(F.array(value), body)[0]


def repeated_words(words: Column) -> Column:
    """Words in windows of ``WINDOW`` words that occur twice or more."""
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(placed, lambda s: F.filter(
            s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"]) | F.get(s, k + 1)["h"].eqNullSafe(x["h"])))
        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(
            F.sort_array(F.transform(twice, lambda x: x["i"])), start,
            lambda a, i: F.struct(i.alias("last"), (a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n")),
            lambda a: a["n"])

    def of(hashes: Column) -> Column:
        windows = F.transform(F.sequence(F.lit(1), F.size(hashes) - (WINDOW - 1)),
                              lambda i: F.xxhash64(F.slice(hashes, i, WINDOW)))
        return F.when(F.size(hashes) > WINDOW, let(windows, lambda w: F.when(
            F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))).otherwise(0)

    return let(F.transform(words, lambda w: F.xxhash64(w)), of).cast("bigint")


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with the text replaced by its counts. A null text has no words."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    words = F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    size = lambda c: c.cast("bigint")
    return docs.select(*(c for c in docs.columns if c != text_column), *(c.alias(n) for n, c in {
        "words": let(words, lambda w: F.struct(
            size(F.size(w)).alias("n_words"), size(F.length(F.array_join(w, ""))).alias("word_chars"),
            repeated_words(w).alias("n_repeat_words"))),
        "n_symbols": size(F.length(F.regexp_replace(text, f"[^{SYMBOLS[1:]}+", ""))),
        "n_capitals": size(F.length(F.regexp_replace(text, r"\P{Lu}+", ""))),
        "n_marks": size(F.length(F.regexp_replace(text, r"[^!?.,;:]+", ""))),
        "n_dup_lines": size(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))),
    }.items())).select("*", "words.*").drop("words")


def vector() -> dict[str, Column]:
    """Transformed shares; ten words of nothing special are added to each text,
    so that short texts don't stand out by chance."""
    n = F.col("n_words") + 10
    return {
        "word_length": F.log((F.col("word_chars") + 50) / n),
        "symbols": F.log1p(F.col("n_symbols") / n),
        "capitals": F.sqrt(F.col("n_capitals") / (F.col("word_chars") + 50)),
        "marks": F.log1p(F.col("n_marks") / n),
        "repeats": F.sqrt((F.col("n_repeat_words")) / n),
    }


def distance(rows: DataFrame) -> DataFrame:
    """Add ``d2``, the squared Mahalanobis distance, to rows that carry their
    group's centre ``m_*`` and the lower Cholesky factor ``l_*_*`` of its spread."""
    names = list(FLOORS)
    for i, a in enumerate(names):
        rest = F.col(a) - F.col(f"m_{a}")
        for b in names[:i]:
            rest -= F.col(f"l_{a}_{b}") * F.col(f"z_{b}")
        rows = rows.withColumn(f"z_{a}", rest / F.col(f"l_{a}_{a}"))
    return rows.withColumn("d2", sum(F.col(f"z_{a}") ** 2 for a in names))


def estimates(rows: DataFrame, *keys: str) -> DataFrame:
    """Centre, Cholesky factor and ``size``, the determinant's logarithm, of each group's rows."""
    names = list(FLOORS)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[:i + 1]]
    out = rows.groupBy(*keys).agg(
        *(F.avg(a).alias(f"m_{a}") for a in names), *(F.covar_pop(a, b).alias(f"c_{a}_{b}") for a, b in pairs))
    for a, b in pairs:
        value = F.col(f"c_{a}_{b}") * SPREAD + (FLOORS[a] ** 2 if a == b else 0)
        for k in names[:names.index(b)]:
            value -= F.col(f"l_{a}_{k}") * F.col(f"l_{b}_{k}")
        out = out.withColumn(f"l_{a}_{b}", F.sqrt(value) if a == b else value / F.col(f"l_{b}_{b}"))
    return out.drop(*(f"c_{a}_{b}" for a, b in pairs)).withColumn("size", 2 * sum(F.log(f"l_{a}_{a}") for a in names))


def first_estimates(rows: DataFrame) -> DataFrame:
    """Three starts for each ``kind``: all rows, and the medians with the quartiles'
    distance and with the least deviations as spread."""
    names = list(FLOORS)
    quarters = rows.groupBy("kind").agg(*(F.percentile_approx(a, [0.25, 0.5, 0.75]).alias(a) for a in names))
    found = estimates(rows, "kind").withColumn("start", F.lit(0))
    wide = {a: F.greatest((F.col(a)[2] - F.col(a)[0]) / 1.35, F.lit(FLOORS[a])) for a in names}
    for start, spread in enumerate((wide, {a: F.lit(FLOORS[a]) for a in names}), 1):
        found = found.unionByName(quarters.select(
            "kind", *(F.col(a)[1].alias(f"m_{a}") for a in names),
            *((spread[a] if a == b else F.lit(0.0)).alias(f"l_{a}_{b}") for i, a in enumerate(names) for b in names[:i + 1]),
            F.lit(0.0).alias("size"), F.lit(start).alias("start")))
    return found.withColumn("size", F.lit(float("inf")))


def spread_out(groups: DataFrame) -> DataFrame:
    """Each row once for every value of ``split``."""
    return groups.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(SPLITS - 1))))


def robust_estimates(rows: DataFrame) -> DataFrame:
    """Minimum covariance determinant of each ``kind``: from every start, the
    estimate moves to the closest rows until its determinant stops falling; the
    smallest one counts. ``rows`` carry ``split``."""
    spark, folder = rows.sparkSession, scratch_path(rows.sparkSession, "quality-estimates")
    names, keys = list(FLOORS), ["kind", "start"]
    first_estimates(rows).write.parquet(f"{folder}/first")
    now = spark.read.parquet(f"{folder}/first")
    steps = []
    while not steps or not now.isEmpty():
        edges = distance(rows.join(spread_out(now), ["kind", "split"])).groupBy(*keys).agg(
            F.percentile_approx("d2", CORE).alias("edge"))
        path = f"{folder}/{len(steps)}"
        now.join(edges, keys).write.parquet(f"{path}-edges")
        edged = spark.read.parquet(f"{path}-edges")
        core = distance(rows.join(spread_out(edged), ["kind", "split"])).filter("d2 <= edge").select(*keys, *names)
        before = edged.select(*keys, F.col("size").alias("before"))
        estimates(core, *keys).join(before, keys).write.parquet(path)
        steps.append(path)
        now = spark.read.parquet(path).filter(F.col("before") - F.col("size") > SETTLED).drop("before")
    found = spark.read.parquet(*steps).drop("before")
    best = F.min_by(F.struct(*(c for c in found.columns if c[:2] in ("m_", "l_"))), F.struct("size", "start"))
    return found.groupBy("kind").agg(best.alias("best")).select("kind", "best.*")


def comparison_groups(usable: DataFrame) -> DataFrame:
    """For each ``language`` and ``origin`` the ``kind`` whose estimate judges its
    texts, and ``feeds``, the kinds that its texts are counted in.

    A source with ``MIN_GROUP`` texts of a language stands for itself. Smaller ones
    are taken together; if they are still too few, the whole language counts, and
    after that the whole table."""
    groups = usable.groupBy("language", "origin").agg(F.count("*").alias("n"))
    own, language = F.col("n") >= MIN_GROUP, Window.partitionBy("language")
    level = F.when(own, 3).when(F.sum(F.when(~own, F.col("n"))).over(language) >= MIN_GROUP, 2).when(
        F.sum("n").over(language) >= MIN_GROUP, 1).otherwise(0)
    kind = lambda k: F.xxhash64(F.lit(k), *["language", "origin"][:(0, 1, 1, 2)[k]])
    groups = groups.select("language", "origin", level.alias("level"))
    needed = F.max(F.col("level") == 1).over(language)
    return groups.select("language", "origin", F.coalesce(*(F.when(F.col("level") == k, kind(k)) for k in range(4))).alias("kind"),
                         F.array_compact(F.array(F.when(F.col("level") == 3, kind(3)), F.when(F.col("level") == 2, kind(2)),
                                                 F.when(needed, kind(1)), kind(0))).alias("feeds"))


def quality_verdicts(docs: DataFrame, text_column: str = "text", language: str = "lang",
                     source: str = "source") -> DataFrame:
    """Every column of ``docs`` but the text, with the counts, ``base_failed``,
    ``distance`` (squared, null where there is no estimate) and ``kept``.

    Texts are compared with their ``comparison_groups``; a table with under
    ``MIN_GROUP`` usable texts has no estimate, and they are kept. Null languages and
    sources are groups of their own. Columns of ``docs`` named like a new one are
    replaced."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "quality-statistics")
    shown = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    carried = [c for c in docs.columns if c.lower() not in {text_column.lower(), *shown, "distance", "kept"}]
    row = F.struct(*carried) if carried else F.struct(F.lit(None).alias("none"))
    text_statistics(docs.select(row.alias("row"), F.col(language).alias("language"), F.col(source).alias("origin"),
                                F.col(text_column).alias("text"))).withColumn(
        "split", F.pmod(F.monotonically_increasing_id(), F.lit(SPLITS)).cast("int")).write.parquet(folder)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    rows = spark.read.parquet(folder).withColumn("base_failed", failed).withColumns(vector())
    usable = rows.filter("not base_failed")
    comparison_groups(usable).write.parquet(f"{folder}-groups")
    groups = spark.read.parquet(f"{folder}-groups")
    alone = groups.filter(F.col("kind") == F.xxhash64(F.lit(0))).isEmpty()
    feeds = F.filter("feeds", lambda k: k != F.xxhash64(F.lit(0))) if alone else F.col("feeds")

    def placed(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        right = spread_out(right).withColumnsRenamed({"language": "of_language", "origin": "of_origin", "split": "of_split"})
        same = (F.col("language").eqNullSafe(F.col("of_language")) & F.col("origin").eqNullSafe(F.col("of_origin"))
                & (F.col("split") == F.col("of_split")))
        return left.join(right, same, how)

    placed(usable, groups).select(F.explode(feeds).alias("kind"), "split", *FLOORS).write.parquet(f"{folder}-vectors")
    vectors = spark.read.parquet(f"{folder}-vectors")
    enough = vectors.groupBy("kind").agg(F.count("*").alias("n")).filter(F.col("n") >= MIN_GROUP).select("kind")
    found = groups.drop("feeds").join(robust_estimates(vectors).join(enough, "kind"), "kind")
    judged = distance(placed(rows, found, "left"))
    kept = ~F.col("base_failed") & F.coalesce(F.col("d2") <= LIMIT, F.lit(True))
    return judged.select(*(F.col("row")[c].alias(c) for c in carried), *shown, F.col("d2").alias("distance"), kept.alias("kept"))


def without_rejects(docs: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without the texts that the rules reject. Rows that share an id
    go together; rows without an id stay."""
    rejects = quality_verdicts(docs.select(id_column, "text", "lang", "source")).filter("not kept").select(id_column)
    return docs.join(rejects, id_column, "left_anti").select(docs.columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdicts of all documents."""
    docs = read_documents(spark, folder).select("doc_id", "text", "lang", "source")
    return quality_verdicts(docs).drop("lang", "source")
