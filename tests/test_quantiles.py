"""Approximate launch-speed quantiles against exact ranks computed in pandas."""

import bisect
import datetime
import os

import numpy as np
import pytest

from dugout.operators import pitches
from dugout.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_one_percent_of_exact_rank(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    raw = read_table(spark, base, "pitches")
    got = {(r["season"], r["batting_team"]): r
           for r in pitches.approx_launch_speed_quantiles(raw).collect()}
    pdf = raw.select("game_date", "batting_team", "description", "launch_speed").toPandas()
    day = pdf["game_date"].where(pdf["game_date"].str.fullmatch(r"\d{4}-\d{2}-\d{2}", na=False))
    parsed = np.array([np.datetime64(d, "D") if isinstance(d, str) else np.datetime64("NaT")
                       for d in day.fillna("NaT").map(_safe)])
    pdf["season"] = [int(str(d)[:4]) if not np.isnat(d) else None for d in parsed]
    keep = (pdf["season"].notna() & (pdf["description"] == "hit_into_play")
            & pdf["batting_team"].notna() & pdf["launch_speed"].notna())
    groups = pdf[keep].groupby(["season", "batting_team"])["launch_speed"]
    assert len(got) == groups.ngroups
    for (season, team), values in groups:
        v = sorted(values)
        n = len(v)
        row = got[(int(season), team)]
        assert row["balls_in_play"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            lo, hi = bisect.bisect_left(v, row[col]), bisect.bisect_right(v, row[col]) - 1
            assert v[lo] == row[col]
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def _safe(text):
    """The text when it names a real calendar day, else NaT."""
    try:
        datetime.date.fromisoformat(text)
        return text
    except (ValueError, TypeError):
        return "NaT"
