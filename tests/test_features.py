"""Daily feature rows from small made-up games, and the seeded split of them."""

import datetime as dt
import math

from pyspark.sql import functions as F

from dugout.functions.dates import strict_iso_date
from dugout.sources.tables import read_table

PITCH = ("game_date STRING, home_team STRING, away_team STRING, launch_speed DOUBLE, launch_angle DOUBLE, "
         "estimated_woba_using_speedangle DOUBLE, loaded_at TIMESTAMP")


def test_only_whole_iso_dates_are_days(spark):
    odd = ["2019-2-3", "2019-02-3 ", "2019-02-3T", " 019-02-03", " 2019-2-03", "2019-02-30", "2019-13-01", "0000-01-01",
           "+019-02-03", "-019-02-03", "2019/02/03", "2019-2-3T1", "2019-2-3 1", "2019-02-031", "20190-2-03", "20190-02-3",
           "2019-02- 3", "2019- 2-03", "2019-1-003", "2019-001-1", "12019-2-03", "201902-003", "\u0662019-02-03", "2019-02-0\u0663",
           "2019-00-10", "2019-02-00", "2019-02-03\n", "", "NaT", None, "1900-02-29", "20190203", "2019 02 03", "0000002019"]
    days = ["2019-02-03", "2020-02-29", "0001-01-01", "1582-10-10", "9999-12-31"]
    table = spark.createDataFrame([(t,) for t in odd + days], "t STRING").select("t", strict_iso_date("t").cast("string").alias("d"))
    assert {r["t"]: r["d"] for r in table.collect()} == {t: None for t in odd} | {t: t for t in days}


def rows(df):
    return sorted((r.game_id, r.label, r.avg_launch_speed, r.avg_launch_angle, r.park_factor) for r in df.collect())
