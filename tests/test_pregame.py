"""Values known before a game: as-of joins, scheduled games, streaks, form and starters."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from dugout.operators import ( schedule_changes,
                              starters, teams)
from dugout.operators.elo_tuning import season_losses, tune_elo
from dugout.sources.tables import read_table

GAME_LOGS = ("game_id BIGINT, date DATE, game_number INT, home_team STRING, away_team STRING, "
             "home_score INT, away_score INT, site STRING, duration_minutes INT")


def game(game_id, day, home, away, home_score, away_score):
    return (game_id, dt.date(2024, 4, 1) + dt.timedelta(days=day), 0, home, away, home_score, away_score, "P", 180)


def test_streaks_pass_over_undecided_games(spark):
    # AAA wins, wins, is postponed, loses, wins, ties, then plays twice in a day.
    rows = [game(1, 0, "AAA", "B", 3, 1), game(2, 1, "B", "AAA", 0, 4), game(3, 2, "AAA", "B", None, None),
            game(4, 5, "AAA", "C", 1, 2), game(5, 6, "AAA", "C", 5, 2), game(6, 7, "AAA", "C", 2, 2),
            game(7, 9, "AAA", "C", 2, 1), game(8, 9, "C", "AAA", 2, 1)]
    found = {r["game_id"]: r for r in teams.streaks_and_rest(spark.createDataFrame(rows, GAME_LOGS)).collect()}
    side = lambda r: "home" if r["home_team"] == "AAA" else "away"
    assert [found[i][f"streak_{side(found[i])}"] for i in range(1, 9)] == [0, 1, 2, 2, -1, 1, 0, 1]
    assert [found[i][f"rest_days_{side(found[i])}"] for i in range(1, 9)] == [None, 1, 1, 4, 1, 1, 2, 0]


def test_form_needs_three_scored_games(spark):
    margins = [1, None, 2, 3, 4]
    rows = [game(i, i, "A", "B", m, None if m is None else 0) for i, m in enumerate(margins)]
    table = teams.team_form_table(spark.createDataFrame(rows, GAME_LOGS)).where("home").orderBy("game_id")
    assert [r["run_diff_last3"] for r in table.collect()] == [None, None, None, None, 3.0]


def test_starter_is_the_first_pitch_however_often_it_was_sent(spark):
    row = lambda g, day, side, ab, n, pitcher, x: (
        g, day, side, ab, n, dt.datetime(2024, 4, 9, ab), pitcher, x)
    rows = [row(g, f"2024-04-0{g}", "Top", 1, 1, 7, x) for g, x in ((1, 0.1), (2, 0.2), (3, 0.6), (4, None))]
    rows += [row(1, "2024-04-01", "Top", 1, 2, 8, 0.9)] * 5_000
    rows += [row(4, "2024-04-04", "Bot", 3, 1, 9, float("nan")), row(4, "2024-02-31", "Bot", 1, 1, 6, 0.5)]
    pitches = spark.createDataFrame(
        rows, "game_pk BIGINT, game_date STRING, inning_topbot STRING, at_bat_number INT, pitch_number INT, "
              "loaded_at TIMESTAMP, pitcher BIGINT, estimated_woba_using_speedangle DOUBLE")
    found = {(r["game_id"], r["side"]): r for r in starters.starter_form(pitches).collect()}
    assert len(found) == 5
    assert [found[g, "home"]["pitcher"] for g in (1, 2, 3, 4)] == [7] * 4
    assert (found[1, "home"]["xwoba_allowed"], found[4, "home"]["xwoba_allowed"]) == (0.1, None)
    assert found[3, "home"]["xwoba_prev3"] is None
    assert found[4, "home"]["xwoba_prev3"] == pytest.approx(0.3)
    assert (found[4, "away"]["pitcher"], found[4, "away"]["xwoba_allowed"]) == (9, None)


def test_load_time_settles_two_first_pitches(spark):
    at = dt.datetime(2024, 4, 9, 1)
    rows = [(1, "2024-04-01", "Top", 1, 1, at + dt.timedelta(microseconds=m), p, 0.1 * p) for m, p in ((1, 3), (0, 5), (0, 4))]
    rows += [(1, "2024-04-01", "Top", 1, 2, at - dt.timedelta(days=9000), 2, 0.2), (1, "2024-04-01", "Top", 2, 0, at, 1, 0.1)]
    pitches = spark.createDataFrame(
        rows, "game_pk BIGINT, game_date STRING, inning_topbot STRING, at_bat_number INT, pitch_number INT, "
              "loaded_at TIMESTAMP, pitcher BIGINT, estimated_woba_using_speedangle DOUBLE")
    assert [r["pitcher"] for r in starters.game_starts(pitches).collect()] == [4]


def single_run(games, k, hfa):
    """Summed loss of one candidate over one season's games, one after another."""
    ratings, loss = {}, 0.0
    for _, _, _, home, away, hs, as_, _, _ in games:
        rh, ra = ratings.get(home, 1500.0), ratings.get(away, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh + hfa) / 400))
        won = hs is not None and as_ is not None and hs > as_
        if hs is not None and as_ is not None:
            loss -= math.log(e if won else 1 - e)
        ratings[home], ratings[away] = rh + k * (won - e), ra - k * (won - e)
    return loss


def test_elo_candidates_equal_single_runs(spark):
    rng = random.Random(2)
    names = ["A", "B", "C", "D"]
    rows = [game(i, i // 3, *rng.sample(names, 2), rng.choice([None, *range(9)]), rng.randrange(9)) for i in range(150)]
    logs = spark.createDataFrame(rows, GAME_LOGS)
    losses = season_losses(logs.withColumn("season", F.year("date").cast("int"))).collect()
    assert len(losses) == 180
    for r in losses:
        assert r["loss"] == pytest.approx(single_run(rows, r["k"], r["hfa"]), abs=1e-9)
    table = {(r["k"], r["hfa"]): r for r in tune_elo(logs, 2025).collect()}
    lowest = min(r["train_loss"] for r in table.values())
    tied = min(c for c, r in table.items() if r["train_loss"] <= lowest + 1e-9)
    assert [c for c, r in table.items() if r["best"]] == [tied]
    assert all(r["test_loss"] is None for r in table.values())


def test_elo_without_games(spark):
    rows = tune_elo(spark.createDataFrame([], GAME_LOGS), 2024).collect()
    assert len(rows) == 180 and not any(r["best"] or r["train_loss"] for r in rows)


def test_changes_turn_a_first_poll_into_the_last(spark):
    # Payloads made up for the test: a move, a drop, a new game, an empty poll.
    entry = lambda i, hour, state: (f'{{"gamePk":{i},"gameDate":"2024-05-01T{hour}:00:00Z",'
                                    f'"status":{{"detailedState":"{state}"}}}}')
    poll = lambda *games: '{"dates":[{"games":[' + ",".join(games) + "]}]}"
    payloads = [poll(entry(1, 10, "Scheduled"), entry(2, 12, "Scheduled")),
                poll(entry(1, 11, "Scheduled"), entry(3, 15, "Scheduled"), entry(3, 16, "Scheduled")), None,
                poll(entry(1, 11, "Postponed"))]
    feeds = spark.createDataFrame(
        [(i, dt.datetime(2024, 4, 30, i), dt.date(2024, 5, 1), "ABC", 200, p) for i, p in enumerate(payloads)],
        "feed_id BIGINT, fetched_at TIMESTAMP, target_date DATE, team STRING, http_status INT, payload STRING")
    changes = schedule_changes.log_schedule_changes(feeds).collect()
    assert sorted((r["feed_id"], r["game_id"], r["change"]) for r in changes) == [
        (1, 1, "changed"), (1, 2, "dropped"), (1, 3, "added"), (2, 1, "dropped"), (2, 3, "dropped"), (3, 1, "added")]
    listed = {1: (10, "Scheduled"), 2: (12, "Scheduled")}
    for r in sorted(changes, key=lambda r: r["feed_id"]):
        old = listed.pop(r["game_id"], (None, None))
        assert old == (r["old_datetime"] and r["old_datetime"].hour, r["old_state"])
        if r["new_datetime"]:
            listed[r["game_id"]] = (r["new_datetime"].hour, r["new_state"])
    assert listed == {1: (11, "Postponed")}
