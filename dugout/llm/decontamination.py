"""Benchmark passages in documents, also with other numbers, names and units.

Texts become templates: numbers, names and units turn into typed placeholders
while the count of words stays; a name or number of several words counts as one
word. Documents and benchmark items are cut into windows
at every word, so that any run of ``WINDOW`` shared template words has a window in
common; shorter items are one window of their own length. Items of one or two words
occur in any text, so they must fill a line or sentence. A hash join on windows
finds the places; there the whole item is laid over the document, also shifted to
places nearby where it was found too, as after an added word. Where one value of the
item meets several values in the document, those words count as different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.texts import read_documents
from dugout.session import scratch_path

WINDOW = 6
# Items of up to so many words must fill a line or sentence.
SHORT = 2
# Share of an item's words that the document must have at the same places.
MIN_SHARE = 0.6
# So many of an item's words in a row are a leak by themselves.
LONG_RUN = 20
# By how many words added or removed parts of an item may lie apart.
SHIFT = 6
# Units of measure that may follow a number.
UNITS = ("%", "mm", "cm", "m", "km", "g", "kg", "t", "l", "ml", "s", "min", "h", "inch", "inches", "feet", "foot", "miles",
         "mile", "pounds", "pound", "ounces", "ounce", "gallons", "litres", "liters", "metres", "meters", "seconds",
         "minutes", "hours", "days", "weeks", "months", "years", "dollars", "euros", "cents", "degrees")


def plain(text: Column) -> Column:
    """The text with single spaces between its words, and no-break spaces within
    numbers and names of several words."""
    text = F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return F.regexp_replace(text, r" (?:(?=[0-9])(?<=[0-9] )|(?=\p{Lu})(?<=[\p{Ll},;] \p{Lu}\p{L}{0,20} ))", "\u00A0")


def template(text: Column) -> Column:
    """Placeholders in the place of numbers, of units after numbers, and of
    capitalised words within a sentence; the rest in lower case.

    Groups repeat possessively (``*+``): otherwise a run of thousands of numbers or
    names, as in a table, overflows the stack and ends the executor."""
    text = F.regexp_replace(text, r"\p{Lu}(?<=[\p{Ll},;] .)\p{L}*(?:\xA0\p{Lu}\p{L}*)*+", "<name>")
    text = F.regexp_replace(text, r"[0-9]+(?:[.,:/\xA0][0-9]+)*+", "<num>")
    units = "|".join(UNITS)
    text = F.when(text.contains("<num>"), F.regexp_replace(text, rf"(<num>\S? ?)(?:{units})(?![\p{{L}}\p{{N}}])", "$1<unit>")).otherwise(text)
    return F.lower(text)


def item_windows(items: DataFrame) -> DataFrame:
    """(hash, item, place): every window of the items' templates. Windows of
    placeholders alone say nothing and are left out."""
    words = F.split("template", " ")
    begins = F.sequence(F.lit(0), F.greatest(F.size("words") - WINDOW, F.lit(0)))
    return (items.withColumn("words", words).select("item", "words", F.explode(begins).alias("place"))
            .select("item", "place", F.array_join(F.slice("words", F.col("place") + 1, WINDOW), " ").alias("window"))
            .filter(F.regexp_replace("window", "<(name|num|unit)>", "").rlike(r"\p{L}"))
            .select(F.xxhash64("window").alias("hash"), "item", "place"))


def bare(text: Column) -> Column:
    """``plain`` text without punctuation at its end."""
    return plain(F.regexp_replace(text, r"[\x20\x09-\x0D.!?,;:]+$", ""))


def filled_sentences(docs: DataFrame, items: DataFrame) -> DataFrame:
    """(doc, item, share, reworded) where a whole line or sentence of ``body`` is
    the item, up to the values of placeholders."""
    sentences = F.split("body", r"\n|(?<=[.!?])[\x20\x09-\x0D]+")
    said = docs.select("doc", F.explode(F.array_distinct(F.transform(sentences, bare))).alias("said")).filter("said <> ''")
    wanted = items.select("item", bare(F.col("text")).alias("text")).withColumn("template", template(F.col("text")))
    wanted = wanted.filter(F.regexp_replace("template", "<(name|num|unit)>", "").rlike(r"\p{L}"))
    return said.withColumn("template", template(F.col("said"))).join(wanted, "template").select(
        "doc", "item", F.lit(1.0).alias("share"), (F.lower("said") != F.lower("text")).alias("reworded"))


def leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row for each document and benchmark item it holds: both ids, the
    share of the item's words found in place, and ``reworded``, true if a
    placeholder's value differs.

    Items of equal text are searched once, under the smallest id. Null and
    empty texts hold nothing. Rows that share an id count as one."""
    spark, folder = docs.sparkSession, scratch_path(docs.sparkSession, "decontamination")
    items = (items.select(F.col(item_column).alias("item"), plain(F.col(item_text)).alias("text")).filter("text <> ''")
             .groupBy("text").agg(F.min("item").alias("item")).withColumn("template", template(F.col("text"))))
    items.write.parquet(f"{folder}/items")
    items = spark.read.parquet(f"{folder}/items")
    brief = F.size(F.split("text", " ")) <= SHORT
    short, items = items.filter(brief), items.filter(~brief)
    whole = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("body"))
    item_windows(items).write.parquet(f"{folder}/windows")

    docs = docs.select(F.col(id_column).alias("doc"), plain(F.col(text_column)).alias("body"))
    sizes = [r.n for r in items.select(F.least(F.size(F.split("template", " ")), F.lit(WINDOW)).alias("n")).distinct().collect()]
    windows = [F.regexp_extract_all("shape", F.lit(rf"(?<![^ ])(?=((?:[^ ]+ ){{{n - 1}}}[^ ]+))"), F.lit(1))
               for n in sorted({*sizes, WINDOW})]
    found = (docs.select("doc", template(F.col("body")).alias("shape")).select("doc", F.explode(F.array(*windows)).alias("windows"))
             .select("doc", F.posexplode("windows").alias("k", "window"))
             .select("doc", "k", F.xxhash64("window").alias("hash"))
             .join(spark.read.parquet(f"{folder}/windows"), "hash")
             .select("doc", "item", (F.col("k") - F.col("place")).alias("start")).distinct())
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")

    around = Window.partitionBy("doc", "item").orderBy("start").rangeBetween(-SHIFT, SHIFT)
    near = F.array_union(F.array("start"), F.collect_set("start").over(around))
    named = found.withColumn("near", near).join(
        items.select("item", F.split("text", " ").alias("said"), F.split("template", " ").alias("form")), "item")
    here = docs.join(found.select("doc").distinct(), "doc", "left_semi").select(
        "doc", F.split("body", " ").alias("words"), F.split(template(F.col("body")), " ").alias("shape"))
    place = lambda w, i: F.get(F.filter("near", lambda start: F.get("shape", start + i).eqNullSafe(w)), F.lit(0)) + i
    laid = named.join(here, "doc").select("doc", "item", "said", "form", "words", F.transform("form", place).alias("places"))
    laid = laid.select("doc", "item", F.transform("form", lambda w, i: F.struct(
        F.get("places", i).isNotNull().alias("same"), w.contains("<").alias("slot"),
        F.get("said", i).alias("a"), F.get("words", F.get("places", i)).alias("b"))).alias("pairs"))
    slots = F.array_distinct(F.transform(F.filter("pairs", lambda p: p["same"] & p["slot"]), lambda p: F.struct(p["a"], p["b"])))
    laid = laid.select("doc", "item", "pairs", slots.alias("slots"))
    agrees = lambda p: p["same"] & (~p["slot"] | ~F.exists("slots", lambda q: (q["a"] == p["a"]) & (q["b"] != p["b"])))
    laid = laid.select("doc", "item", "slots", F.array_join(F.transform("pairs", lambda p: F.when(agrees(p), "1").otherwise("0")), "").alias("marks"))
    laid = laid.select("doc", "item", "slots", (F.length(F.replace("marks", F.lit("0"), F.lit(""))) / F.length("marks")).alias("share"),
                       F.col("marks").contains("1" * LONG_RUN).alias("long"))
    reworded = F.exists("slots", lambda p: p["a"] != p["b"])
    held = laid.filter(F.col("long") | (F.col("share") >= MIN_SHARE)).select("doc", "item", "share", reworded.alias("reworded"))
    if not short.isEmpty():
        held = held.union(filled_sentences(whole, short))
    return (held.groupBy("doc", "item").agg(F.max(F.struct("share", "reworded")).alias("best"))
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), "best.*"))


def without_leaks(docs: DataFrame, items: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without those that hold a benchmark item. Rows without an id stay."""
    return docs.join(leaks(docs, items, id_column).select(id_column).distinct(), id_column, "left_anti").select(docs.columns)


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of the benchmark, with the item."""
    return leaks(read_documents(spark, folder), read_benchmark(spark, folder))
