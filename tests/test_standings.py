"""Projected standings against every possible end of a small season."""

import datetime as dt
import itertools
from collections import Counter

from pyspark.sql import functions as F

from dugout.operators.standings import project_standings
from dugout.sources.tables import read_table

GAME_LOGS = "game_id BIGINT, date DATE, home_team STRING, away_team STRING, home_score INT, away_score INT"


def test_chances_match_all_outcomes(spark):
    played = [("A", "B", 5, 1), ("B", "C", 2, 3), ("C", "A", 1, 4), ("A", "C", 2, 2), ("B", "A", None, 3)]
    left = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "B"), ("B", "C"), ("D", "B"), ("C", "B")]
    rows = [(k, dt.date(2024, 6, 24 + k), *g) for k, g in enumerate(played)]
    rows += [(10 + k, dt.date(2024, 7, 1 + k), *g, 9, 0) for k, g in enumerate(left)]
    rows += [rows[0], (99, dt.date(2023, 5, 1), " a", "b ", 1, 0)]
    got = {(r.season, r.team): r for r in project_standings(spark.createDataFrame(rows, GAME_LOGS)).collect()}

    ratings, wins = dict.fromkeys("ABCD", 1500.0), Counter()
    chance = lambda h, a: 1 / (1 + 10 ** ((ratings[a] - ratings[h] + 100) / 400))
    for h, a, x, y in played:
        won = x is not None and x > y
        gain = 25 * (won - chance(h, a))
        ratings[h] += gain
        ratings[a] -= gain
        if x is not None and x != y:
            wins[h if won else a] += 1
    first, expected = Counter(), Counter(wins)
    for h, a in left:
        expected[h] += chance(h, a)
        expected[a] += 1 - chance(h, a)
    for ends in itertools.product((True, False), repeat=len(left)):
        p, total = 1.0, Counter(wins)
        for (h, a), home in zip(left, ends):
            p *= chance(h, a) if home else 1 - chance(h, a)
            total[h if home else a] += 1
        top = [t for t in "ABCD" if total[t] == max(total.values())]
        for t in top:
            first[t] += p / len(top)
    for t in "ABCD":
        r = got[2024, t]
        assert (r.wins, r.games_left) == (wins[t], sum(t in g for g in left))
        assert abs(r.rating - ratings[t]) < 1e-9 and abs(r.expected_wins - expected[t]) < 1e-9
        assert abs(r.first_chance - first[t]) < 0.01
    assert [(got[2023, t].first_chance, got[2023, t].games_left) for t in "AB"] == [(1.0, 0), (0.0, 0)] and len(got) == 6


def test_later_scores_change_nothing(spark, sf001):
    logs = read_table(spark, sf001, "game_logs")
    later = F.month("date") >= 7
    altered = logs.withColumn("home_score", F.when(later, 30).otherwise(F.col("home_score")))
    rows = sorted(map(tuple, project_standings(logs).collect()))
    assert rows == sorted(map(tuple, project_standings(altered.repartition(5)).collect()))
    totals = Counter()
    for r in rows:
        totals[r[0]] += r[-1]
    assert totals and all(abs(t - 1) < 1e-9 for t in totals.values())
