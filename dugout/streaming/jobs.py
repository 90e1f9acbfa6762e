"""Structured Streaming jobs over landed table files.

Sources are file streams over a landing folder (one or more Parquet files or
folders per load); a path pattern picks one table's loads out of a shared folder.
Results are kept current without a lateness cut-off, because late pitch rows
and late game results must still reach old groups:

* Aggregating jobs keep their groups in the state store and run in
  ``update`` mode; each micro-batch's changed groups are written to a change
  log, into the partition of that batch id. Rewriting that partition is what
  a replayed batch does after a restart, so the log never holds a batch
  twice. The current table is, per key, the rows of the latest batch that
  touched the key (``current_rows``).
* Stream-stream semantics are not needed anywhere: the game information and
  park tables are static dimensions joined inside each micro-batch.

Every query runs with ``trigger(availableNow=True)`` here, which processes
what has landed and stops; a service would use a processing-time trigger
with the same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions.dates import season_of, strict_iso_date
from dugout.operators import elo as elo_ops
from dugout.operators import features as feature_ops
from dugout.operators import schedule as schedule_ops
from dugout.operators.pitches import MEASURES
from dugout.functions.numeric import nan_to_null
from dugout.session import scratch_path
from dugout.sinks.writers import open_files
from dugout.sources.tables import read_table

BATCH_COL = "batch_id"


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` landing in ``folder``.

    ``<name>.parquet`` and ``<name>-*.parquet`` count as loads of the table,
    each a single file or a folder of part files; the schema is taken from
    the landed files once.
    """
    loads = f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(loads).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(loads)


def _run(query_builder, checkpoint: str, stop_after_batches: int | None = None):
    """Start a query from its checkpoint and wait until the landed data is done.

    ``stop_after_batches`` stops the query early (used to exercise restarts).
    """
    writer = query_builder.option("checkpointLocation", checkpoint)
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    while True:
        progress = query.recentProgress
        done = [p for p in progress if p.get("numInputRows", 0) > 0]
        if len(done) >= stop_after_batches or not query.isActive:
            break
        query.awaitTermination(0.2)
    query.stop()


def write_batch(df: DataFrame, batch_id: int, log_path: str, partition_by=()) -> None:
    """Write one micro-batch's rows into the change log, replacing that batch.

    The batch id is the last partition column; a replayed batch rewrites
    exactly the partitions it wrote before.
    """
    with open_files(df.sparkSession):
        (df.withColumn(BATCH_COL, F.lit(batch_id).cast("long")).write
         .mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by, BATCH_COL).parquet(log_path))


def current_rows(log: DataFrame, key_cols) -> DataFrame:
    """Rows of the latest batch touching each key (merge on read)."""
    key_cols = list(key_cols)
    latest = log.groupBy(*key_cols).agg(F.max(BATCH_COL).alias("_latest"))
    joined = log.join(latest, key_cols)
    return joined.where(F.col(BATCH_COL) == F.col("_latest")).drop(BATCH_COL, "_latest")


def snapshot_change_log(spark: SparkSession, log_path: str, snapshot_path: str,
                        key_cols) -> int:
    """Write the current rows of a change log as a snapshot; returns the
    latest batch id it covers.

    Reading the snapshot plus the batches after it (``current_rows_since``)
    gives the same table as reading the whole log, so the merge on read no
    longer grows with the stream's age. Nothing is deleted here; batches at
    or below the returned id may be dropped by whoever owns the log.
    """
    log = spark.read.parquet(log_path)
    upto = log.agg(F.max(BATCH_COL)).first()[0]
    current = current_rows(log.where(F.col(BATCH_COL) <= upto), key_cols)
    current.withColumn(BATCH_COL, F.lit(upto).cast("long")).write.mode(
        "overwrite").parquet(snapshot_path)
    return int(upto)


def current_rows_since(spark: SparkSession, log_path: str, snapshot_path: str,
                       key_cols) -> DataFrame:
    """Current rows from a snapshot plus the log batches written after it."""
    snapshot = spark.read.parquet(snapshot_path)
    upto = snapshot.agg(F.max(BATCH_COL)).first()[0]
    newer = spark.read.parquet(log_path).where(F.col(BATCH_COL) > F.lit(upto))
    return current_rows(snapshot.unionByName(newer.select(*snapshot.columns)), key_cols)


def _paths(spark: SparkSession, root: str | None, name: str) -> tuple[str, str]:
    root = root.rstrip("/") if root else scratch_path(spark, name)
    return f"{root}/output", f"{root}/checkpoint"


# ---------------------------------------------------------------- pitches

def stream_pitch_ingest(spark: SparkSession, source: str, root: str | None = None,
                        max_files_per_trigger: int | None = None,
                        stop_after_batches: int | None = None) -> DataFrame:
    """Append every valid pitch row once to a season-partitioned table.

    Invalid dates go to ``quarantine/``. Rows are written under
    ``season=<s>/batch_id=<n>``; a batch replayed after a restart rewrites
    its own partitions, so no row is lost or written twice. Returns rows per
    season of the written table.
    """
    out, ck = _paths(spark, root, "stream_pitch_ingest")
    rows = table_stream(spark, source, "pitches", max_files_per_trigger)
    parsed = rows.withColumn("_day", strict_iso_date("game_date"))

    def route(batch: DataFrame, batch_id: int) -> None:
        valid = (batch.where(F.col("_day").isNotNull())
                 .withColumn("game_date", F.col("_day")).drop("_day")
                 .withColumn("year", season_of("game_date"))
                 .withColumn("season", F.col("year")))
        bad = batch.where(F.col("_day").isNull()).drop("_day")
        write_batch(valid, batch_id, f"{out}/pitches_log", ("season",))
        write_batch(bad, batch_id, f"{out}/quarantine")

    _run(parsed.writeStream.foreachBatch(route), ck, stop_after_batches)
    written = read_log(spark, f"{out}/pitches_log")
    if written is None:
        return spark.createDataFrame([], "season INT, rows BIGINT")
    return written.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))


def read_log(spark: SparkSession, path: str):
    try:
        return spark.read.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def _streaming_means(rows: DataFrame) -> DataFrame:
    valid = rows.withColumn("game_date", strict_iso_date("game_date")).where(
        F.col("game_date").isNotNull())
    return valid.groupBy("game_date", "home_team", "away_team").agg(
        *[F.avg(nan_to_null(src)).alias(dst) for src, dst in MEASURES])


MEANS_KEY = ("game_date", "home_team", "away_team")


def stream_batted_ball_averages(spark: SparkSession, source: str, root: str | None = None,
                                max_files_per_trigger: int | None = None,
                                stop_after_batches: int | None = None) -> DataFrame:
    """Per-day matchup batted-ball means kept current while pitches stream in."""
    out, ck = _paths(spark, root, "stream_batted_ball_averages")
    means = _streaming_means(table_stream(spark, source, "pitches", max_files_per_trigger))
    sink = means.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, f"{out}/means_log"))
    _run(sink, ck, stop_after_batches)
    log = read_log(spark, f"{out}/means_log")
    if log is None:
        return spark.createDataFrame([], "game_date DATE, home_team STRING, away_team STRING, "
                                         "avg_launch_speed DOUBLE, avg_launch_angle DOUBLE, "
                                         "avg_xwoba DOUBLE")
    return current_rows(log, MEANS_KEY)


def stream_game_features(spark: SparkSession, source: str, root: str | None = None,
                         max_files_per_trigger: int | None = None,
                         stop_after_batches: int | None = None,
                         tables: str | None = None) -> DataFrame:
    """Per-game feature rows kept current as pitch rows stream in.

    Each micro-batch recomputes the feature rows of the games whose matchup
    means changed (static game information and park tables joined in the
    batch) and upserts them by matchup day. Games without any pitch rows
    keep NULL means. ``tables`` is the folder of the static tables (default:
    ``source``).
    """
    tables = tables or source
    out, ck = _paths(spark, root, "stream_game_features")
    games = feature_ops.labelled_games(read_table(spark, tables, "game_info"))
    park_factors = read_table(spark, tables, "park_factors")
    means = _streaming_means(table_stream(spark, source, "pitches", max_files_per_trigger))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        touched = games.join(batch.select(*MEANS_KEY), list(MEANS_KEY), "left_semi")
        rows = feature_ops.attach_features(touched, batch, park_factors)
        write_batch(rows, batch_id, f"{out}/features_log")
        batch.unpersist()

    _run(means.writeStream.outputMode("update").foreachBatch(upsert), ck, stop_after_batches)
    log = read_log(spark, f"{out}/features_log")
    no_means = spark.createDataFrame([], "game_date DATE, home_team STRING, away_team STRING, "
                                         "avg_launch_speed DOUBLE, avg_launch_angle DOUBLE, "
                                         "avg_xwoba DOUBLE")
    untouched = games if log is None else games.join(
        log.select(*MEANS_KEY).distinct(), list(MEANS_KEY), "left_anti")
    base_rows = feature_ops.attach_features(untouched, no_means, park_factors)
    if log is None:
        return base_rows
    return current_rows(log, MEANS_KEY).select(*feature_ops.FEATURE_COLUMNS).unionByName(
        base_rows)


# ---------------------------------------------------------------- game results

def stream_elo_updates(spark: SparkSession, source: str, root: str | None = None,
                       max_files_per_trigger: int | None = None,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Pre-game Elo kept current as game results stream in, in any order.

    Each micro-batch lands its rows, then recomputes the Elo of the seasons
    it touched from every landed row of those seasons and writes them to the
    ratings log. A late result thereby restates all later games of its
    season; other seasons are not recomputed.
    """
    out, ck = _paths(spark, root, "stream_elo_updates")
    logs = table_stream(spark, source, "game_logs", max_files_per_trigger)

    def restate(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("season", season_of("date")).persist()
        write_batch(landed, batch_id, f"{out}/landed", ["season"])
        seasons = [r["season"] for r in landed.select("season").distinct().collect()]
        history = spark.read.parquet(f"{out}/landed").where(F.col("season").isin(seasons))
        ratings = elo_ops.season_elo(history.drop("season", BATCH_COL))
        write_batch(ratings, batch_id, f"{out}/ratings_log")
        landed.unpersist()

    _run(logs.writeStream.foreachBatch(restate), ck, stop_after_batches)
    log = read_log(spark, f"{out}/ratings_log")
    if log is None:
        return spark.createDataFrame([], "season INT, game_id BIGINT, elo_home DOUBLE, "
                                         "elo_away DOUBLE")
    return _latest_season_rows(log)


def _latest_season_rows(log: DataFrame) -> DataFrame:
    """Ratings of each season from the latest batch that restated it."""
    latest = log.groupBy("season").agg(F.max(BATCH_COL).alias("_latest"))
    return (log.join(latest, "season").where(F.col(BATCH_COL) == F.col("_latest"))
            .select("season", "game_id", "elo_home", "elo_away"))


# ---------------------------------------------------------------- schedule

def stream_schedule_upsert(spark: SparkSession, source: str, root: str | None = None,
                           max_files_per_trigger: int | None = None,
                           stop_after_batches: int | None = None) -> DataFrame:
    """Schedule history kept current while polls stream in, in any order.

    The state per game is the latest listing (greatest fetched_at, feed_id,
    entry) and the listing count, both order-independent aggregates, so a
    late older poll never overwrites a newer listing.
    """
    out, ck = _paths(spark, root, "stream_schedule_upsert")
    polls = table_stream(spark, source, "schedule_feeds", max_files_per_trigger)
    latest = schedule_ops.latest_listing(schedule_ops.flatten_schedule(polls))
    sink = latest.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, batch_id, f"{out}/schedule_log"))
    _run(sink, ck, stop_after_batches)
    log = read_log(spark, f"{out}/schedule_log")
    cols = ["game_id", "game_datetime", "target_date", "home_team", "away_team", "state",
            "feed_id", "listings"]
    if log is None:
        return spark.createDataFrame([], "game_id BIGINT, game_datetime TIMESTAMP_NTZ, "
                                         "target_date DATE, home_team STRING, away_team STRING, "
                                         "state STRING, feed_id BIGINT, listings BIGINT")
    return current_rows(log, ["game_id"]).select(*cols)

