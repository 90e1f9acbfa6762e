"""Streaming jobs: landed loads in shuffled order, a stop and a restart, same
final result as the batch job."""

import os

import pyarrow as pa
import pyarrow.parquet as pq

from dugout.operators import elo, pitches
from dugout.sources.tables import read_table
from dugout.streaming import jobs
from tests.oracle import rows_of


def land(folder, source, name, parts=4, seed=3):
    """Split a table into several load files, rows in shuffled order."""
    table = pq.read_table(os.path.join(source, f"{name}.parquet"))
    df = table.to_pandas().sample(frac=1.0, random_state=seed).reset_index(drop=True)
    os.makedirs(folder, exist_ok=True)
    size = (len(df) + parts - 1) // parts
    for i in range(parts):
        chunk = pa.Table.from_pandas(df.iloc[i * size:(i + 1) * size], schema=table.schema,
                                     preserve_index=False)
        pq.write_table(chunk, os.path.join(folder, f"{name}-{i}.parquet"))
    return folder


def same(a, b):
    cols = a.columns
    assert rows_of([r.asDict() for r in a.collect()], cols) == \
        rows_of([r.asDict() for r in b.select(*cols).collect()], cols)


def run_with_restart(fn, spark, landing, root, **kw):
    fn(spark, landing, root, max_files_per_trigger=1, stop_after_batches=2, **kw)
    return fn(spark, landing, root, max_files_per_trigger=1, **kw)


def test_stream_elo_updates_restart(spark, sf001, workdir):
    landing = land(os.path.join(workdir, "landing"), sf001, "game_logs")
    got = run_with_restart(jobs.stream_elo_updates, spark, landing, os.path.join(workdir, "s"))
    same(got, elo.season_elo(read_table(spark, sf001, "game_logs")))


def test_snapshot_of_change_log_gives_same_current_rows(spark, sf001, workdir):
    landing = land(os.path.join(workdir, "landing"), sf001, "pitches")
    root = os.path.join(workdir, "s")
    jobs.stream_batted_ball_averages(spark, landing, root, max_files_per_trigger=1,
                                     stop_after_batches=2)
    log = os.path.join(root, "output", "means_log")
    snap = os.path.join(workdir, "snapshot")
    jobs.snapshot_change_log(spark, log, snap, jobs.MEANS_KEY)
    full = jobs.stream_batted_ball_averages(spark, landing, root, max_files_per_trigger=1)
    same(jobs.current_rows_since(spark, log, snap, jobs.MEANS_KEY), full)
