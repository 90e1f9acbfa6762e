"""Small hand-built cases with known answers (ties, NULLs, resets, edges)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from dugout.functions.text import clean_team_code, normalize_header
from dugout.operators import calendar, elo, objects, pitches

D = dt.date

GAMES = [
    (1, D(2024, 4, 1), "A", "B", 5, 3),
    (2, D(2024, 4, 2), "B", "C", 2, 4),
    (3, D(2024, 4, 3), "A", "C", 3, 3),
    (4, D(2024, 4, 4), "A", "B", 1, 7),
    (5, D(2024, 4, 5), "A", "C", 6, 2),
    (6, D(2025, 4, 1), "A", "B", 2, 1),
]
SCHEMA = "game_id BIGINT, date DATE, home_team STRING, away_team STRING, home_score INT, away_score INT"


def test_season_elo_golden(spark):
    logs = spark.createDataFrame(GAMES, SCHEMA)
    got = {r["game_id"]: (round(r["elo_home"], 6), round(r["elo_away"], 6))
           for r in elo.season_elo(logs.repartition(3)).collect()}
    assert got == {1: (1500.0, 1500.0), 2: (1483.998375, 1500.0), 3: (1516.001625, 1508.47497),
                   4: (1506.752223, 1475.523405), 5: (1496.69465, 1517.724373),
                   6: (1500.0, 1500.0)}


def test_elo_ratings_sum_and_order_independence(spark):
    logs = spark.createDataFrame(GAMES, SCHEMA)
    finals = elo.elo_final_ratings(logs).collect()
    for season in (2024, 2025):
        rs = [r["final_elo"] for r in finals if r["season"] == season]
        assert sum(rs) == pytest.approx(1500.0 * len(rs))
    a = sorted(elo.season_elo(logs).collect())
    b = sorted(elo.season_elo(logs.orderBy(F.desc("game_id")).repartition(4)).collect())
    assert a == b


def test_elo_across_seasons_carries_ratings(spark):
    logs = spark.createDataFrame(GAMES, SCHEMA)
    got = {r["game_id"]: r for r in elo.elo_across_seasons(spark, logs).collect()}
    finals = {r["team"]: r["final_elo"] for r in elo.elo_final_ratings(logs).collect()
              if r["season"] == 2024}
    assert got[6]["elo_home"] == pytest.approx(finals["A"])
    assert got[6]["elo_away"] == pytest.approx(finals["B"])


def test_team_codes_and_headers(spark):
    df = spark.createDataFrame([(" \tnya \n",), ("ace　",), (None,), (" Park Factor ",)], "s STRING")
    got = [tuple(r) for r in df.select(clean_team_code("s"), normalize_header("s")).collect()]
    assert got[0][0] == "NYA" and got[1][0] == "ACE" and got[2][0] is None
    assert got[3][1] == "park_factor"


def test_month_chunks_tile_range(spark):
    ranges = spark.createDataFrame([(1, D(2024, 1, 31), D(2024, 3, 5)), (2, D(2024, 5, 2), D(2024, 5, 1))],
                                   "season INT, start DATE, end DATE")
    got = [tuple(r) for r in calendar.month_chunks(ranges).orderBy("season", "chunk_no").collect()]
    assert got == [(1, 1, D(2024, 1, 31), D(2024, 1, 31)), (1, 2, D(2024, 2, 1), D(2024, 2, 29)),
                   (1, 3, D(2024, 3, 1), D(2024, 3, 5))]


def test_route_raw_objects_golden(spark):
    names = ["raw/2015/gameinfo.CSV", "raw/misc/a.csv", "raw/2015.csv", "raw/a.txt",
             "raw//2017/x.csv", "raw/20155/y.csv", "other/2015/z.csv"]
    df = spark.createDataFrame([("b", n) for n in names], "bucket STRING, name STRING")
    got = {r["name"]: (r["kind"], r["year"], r["target"]) for r in objects.route_raw_objects(df).collect()}
    assert got == {
        "raw/2015/gameinfo.CSV": ("retrosheet", 2015, "retrosheet/2015/gameinfo.CSV"),
        "raw/misc/a.csv": ("external", None, "external/misc_a.csv"),
        "raw/2015.csv": ("external", None, "external/2015.csv"),
        "raw//2017/x.csv": ("retrosheet", 2017, "retrosheet/2017/x.csv"),
        "raw/20155/y.csv": ("external", None, "external/20155_y.csv"),
    }


def test_scan_year_files_golden(spark):
    names = ["data/retrosheet_2015.csv", "data/merged/merged_2016.parquet", "x/merged_abc.parquet",
             "x/Merged_2016.parquet", "x/retrosheet_2019_v2.csv", "x/notes.csv"]
    df = spark.createDataFrame([("b", n) for n in names], "bucket STRING, name STRING")
    got = {r["name"]: (r["kind"], r["season_text"], r["season"])
           for r in objects.scan_year_files(df).collect()}
    assert got == {"data/retrosheet_2015.csv": ("game_log", "2015", 2015),
                   "data/merged/merged_2016.parquet": ("merged", "2016", 2016),
                   "x/merged_abc.parquet": ("merged", "abc", None),
                   "x/retrosheet_2019_v2.csv": ("game_log", "2019", 2019)}


def test_batted_ball_means_skip_null_and_nan(spark):
    rows = [("2024-04-01", "A", "B", 90.0), ("2024-04-01", "A", "B", None),
            ("2024-04-01", "A", "B", 100.0), ("2024-04-01", "A", "B", float("nan")),
            ("2024-04-02", "A", "B", None), ("2024-02-30", "A", "B", 50.0)]
    df = spark.createDataFrame(rows, "game_date STRING, home_team STRING, away_team STRING, "
                                     "launch_speed DOUBLE").withColumn(
        "launch_angle", F.lit(None).cast("double")).withColumn(
        "estimated_woba_using_speedangle", F.lit(None).cast("double"))
    got = {str(r["game_date"]): r["avg_launch_speed"]
           for r in pitches.batted_ball_averages(df).collect()}
    assert got == {"2024-04-01": 95.0, "2024-04-02": None}
