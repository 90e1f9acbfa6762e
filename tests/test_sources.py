"""File sources and the object copy, checked by exact round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dugout.operators.objects import route_raw_objects
from dugout.sources import files


def test_season_csvs_read_in_one_scan(spark, workdir):
    rows = [(1, dt.date(2015, 4, 1), "A", "B", 1, 2), (2, dt.date(2016, 4, 1), "B", "A", 3, 0)]
    df = spark.createDataFrame(rows, files.GAME_LOG_CSV_SCHEMA)
    for season in (2015, 2016):
        part = df.where(df.date.between(f"{season}-01-01", f"{season}-12-31")).toPandas()
        part.to_csv(os.path.join(workdir, f"retrosheet_{season}.csv"), index=False)
    open(os.path.join(workdir, "notes.txt"), "w").write("not a season file\n")
    got = sorted(tuple(r) for r in files.read_season_csvs(spark, workdir).collect())
    assert got == [(*rows[0], 2015), (*rows[1], 2016)]


def test_reordered_csv_header_is_rejected(spark, workdir):
    path = os.path.join(workdir, "retrosheet_2015.csv")
    with open(path, "w") as f:
        f.write("date,game_id,home_team,away_team,home_score,away_score\n2015-04-01,1,A,B,1,2\n")
    with pytest.raises(Exception):
        files.read_season_csvs(spark, workdir).collect()


def test_park_factors_csv_declared_schema(spark, workdir):
    path = os.path.join(workdir, "pf.csv")
    header = [c.split()[0] for c in files.PARK_FACTORS_SCHEMA.split(", ")]
    with open(path, "w") as f:
        f.write(",".join(header) + "\n2016,ACE01,101,,,,,,,,,,,\n")
    (row,) = files.read_park_factors_csv(spark, path).collect()
    assert row["year"] == 2016 and row["basic_pf"] == 101.0 and row["pf_fip"] is None


def test_copy_routed_objects(spark, workdir):
    # Object names and contents made up for the test.
    src = os.path.join(workdir, "src")
    names = ["raw/2015/gameinfo.CSV", "raw/misc/a.csv", "raw/2015.csv", "raw/a.txt"]
    for n in names:
        os.makedirs(os.path.dirname(os.path.join(src, n)), exist_ok=True)
        with open(os.path.join(src, n), "w") as f:
            f.write(f"content of {n}\n")
    listing = spark.createDataFrame([("b", n) for n in names], "bucket STRING, name STRING")
    routes = route_raw_objects(listing)
    dst = os.path.join(workdir, "dst")
    copied = {r["target"]: r["bytes"] for r in files.copy_routed_objects(routes, src, dst).collect()}
    assert set(copied) == {"retrosheet/2015/gameinfo.CSV", "external/misc_a.csv", "external/2015.csv"}
    with open(os.path.join(dst, "external/misc_a.csv")) as f:
        assert f.read() == "content of raw/misc/a.csv\n"


CHUNK_SCHEMA = "a STRING, n DOUBLE, b STRING, t TIMESTAMP"


def test_chunks_of_different_layouts_are_united_by_name(spark, workdir):
    texts = ["", None, " a ", '"q"', "x\r\ny", "\\", "\\N", ",", "é", "null", "a,\"b\"\n"]
    moment = dt.datetime(2024, 1, 2, 3, 4, 5, 678901)
    rows = [(a, n, b, moment) for a in texts for b in ("", None, "\\") for n in (1.5, None)]
    whole = spark.createDataFrame(rows, CHUNK_SCHEMA)
    write = lambda df, name: df.write.options(**files.CHUNK_OPTIONS).csv(f"{workdir}/chunks/{name}")
    write(whole, "all")
    write(whole.select("t", "b", "a"), "reordered")
    write(whole.select("b", "a", F.lit("more").alias("extra")).limit(0), "header")
    with open(f"{workdir}/chunks/only-header.csv", "w") as out:
        out.write("n,a,extra\n")
    found = files.read_chunks(spark, f"{workdir}/chunks", whole.schema)
    want = whole.unionByName(whole.withColumn("n", F.lit(None).cast("double")))
    assert found.schema == whole.schema
    assert found.exceptAll(want).isEmpty() and want.exceptAll(found).isEmpty()
