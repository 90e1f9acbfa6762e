"""Read-only reports over the raw tables, one function per report.

Each takes the session and the folder holding the raw tables and returns a
lazy DataFrame; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators import (calendar, elo, features, form, games, objects, park_estimates, parks,
                              pitches, pregame_batting, schedule, schedule_changes, scheduled, season,
                              standings, starters, teams)
from dugout.sources.tables import read_table


def _t(spark, base, name):
    return read_table(spark, base, name)


# game log
def team_code_cleanup(spark: SparkSession, base: str) -> DataFrame:
    return games.team_code_cleanup(_t(spark, base, "game_logs"))


def distinct_teams(spark: SparkSession, base: str) -> DataFrame:
    return games.distinct_teams(_t(spark, base, "game_logs"))


def team_season_records(spark: SparkSession, base: str) -> DataFrame:
    return games.team_season_records(_t(spark, base, "game_logs"))


def doubleheaders(spark: SparkSession, base: str) -> DataFrame:
    return games.doubleheaders(_t(spark, base, "game_logs"))


def home_field_by_season(spark: SparkSession, base: str) -> DataFrame:
    return games.home_field_by_season(_t(spark, base, "game_logs"))


def game_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return games.game_reconciliation(_t(spark, base, "game_logs"), _t(spark, base, "game_info"))


def rolling_run_diff(spark: SparkSession, base: str) -> DataFrame:
    return form.rolling_run_diff(_t(spark, base, "game_logs"))


def pregame_form(spark: SparkSession, base: str) -> DataFrame:
    return form.pregame_form(_t(spark, base, "game_logs"))


def team_form_table(spark: SparkSession, base: str) -> DataFrame:
    return teams.team_form_table(_t(spark, base, "game_logs"))


def streaks_and_rest(spark: SparkSession, base: str) -> DataFrame:
    return teams.streaks_and_rest(_t(spark, base, "game_logs"))


# Elo
def season_elo(spark: SparkSession, base: str) -> DataFrame:
    return elo.season_elo(_t(spark, base, "game_logs"))


def elo_home_edge(spark: SparkSession, base: str) -> DataFrame:
    return elo.season_elo(_t(spark, base, "game_logs"), hfa=-elo.DEFAULT_HFA)


def elo_final_ratings(spark: SparkSession, base: str) -> DataFrame:
    return elo.elo_final_ratings(_t(spark, base, "game_logs"))


def elo_across_seasons(spark: SparkSession, base: str) -> DataFrame:
    return elo.elo_across_seasons(spark, _t(spark, base, "game_logs"))


def elo_rating_history(spark: SparkSession, base: str) -> DataFrame:
    return elo.elo_rating_history(_t(spark, base, "game_logs"))


def elo_pick_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return elo.elo_pick_accuracy(_t(spark, base, "game_logs"))


def season_features(spark: SparkSession, base: str) -> DataFrame:
    return season.season_features(_t(spark, base, "game_logs"))


def pregame_training_table(spark: SparkSession, base: str) -> DataFrame:
    return season.pregame_training_table(_t(spark, base, "game_logs"),
                                         _t(spark, base, "park_factors"))


# pitches
def batted_ball_averages(spark: SparkSession, base: str) -> DataFrame:
    return pitches.batted_ball_averages(_t(spark, base, "pitches"))


def team_batted_ball_season(spark: SparkSession, base: str) -> DataFrame:
    return pitches.team_batted_ball_season(_t(spark, base, "pitches"))


def approx_launch_speed_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return pitches.approx_launch_speed_quantiles(_t(spark, base, "pitches"))


def dedupe_pitches(spark: SparkSession, base: str) -> DataFrame:
    return pitches.dedupe_pitches(_t(spark, base, "pitches"))


def late_pitch_rows(spark: SparkSession, base: str) -> DataFrame:
    return pitches.late_pitch_rows(_t(spark, base, "pitches"))


def pitch_load_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    return pitches.pitch_load_lag_profile(_t(spark, base, "pitches"))


def late_row_feature_gap(spark: SparkSession, base: str) -> DataFrame:
    return pitches.late_row_feature_gap(_t(spark, base, "pitches"))


def pitch_coverage(spark: SparkSession, base: str) -> DataFrame:
    return pitches.pitch_coverage(_t(spark, base, "game_logs"), _t(spark, base, "pitches"))


def starter_form(spark: SparkSession, base: str) -> DataFrame:
    return starters.starter_form(_t(spark, base, "pitches"))


def pregame_batted_balls(spark: SparkSession, base: str) -> DataFrame:
    return pregame_batting.pregame_batted_balls(_t(spark, base, "game_logs"), _t(spark, base, "pitches"))


def month_chunks(spark: SparkSession, base: str) -> DataFrame:
    return calendar.season_month_chunks(_t(spark, base, "game_info"))


def project_standings(spark: SparkSession, base: str) -> DataFrame:
    return standings.project_standings(_t(spark, base, "game_logs"))


# features
def daily_features(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return features.daily_features(_t(spark, base, "game_info"), _t(spark, base, "pitches"),
                                   _t(spark, base, "park_factors"), start, end)


def game_park_factors(spark: SparkSession, base: str) -> DataFrame:
    return features.game_park_factors(_t(spark, base, "game_info"),
                                      _t(spark, base, "park_factors"))


# schedule
def flatten_schedule(spark: SparkSession, base: str) -> DataFrame:
    return schedule.flatten_schedule(_t(spark, base, "schedule_feeds"))


def unplayed_scheduled_games(spark: SparkSession, base: str) -> DataFrame:
    return schedule.unplayed_scheduled_games(_t(spark, base, "schedule_feeds"),
                                             _t(spark, base, "game_logs"))


def schedule_date_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return schedule.schedule_date_mismatch(_t(spark, base, "schedule_feeds"))


def log_schedule_changes(spark: SparkSession, base: str) -> DataFrame:
    return schedule_changes.log_schedule_changes(_t(spark, base, "schedule_feeds"))


def scheduled_game_features(spark: SparkSession, base: str) -> DataFrame:
    return scheduled.scheduled_game_features(
        _t(spark, base, "schedule_feeds"), _t(spark, base, "game_logs"),
        _t(spark, base, "park_aliases"), _t(spark, base, "park_factors"))


# object listing and parks
def route_raw_objects(spark: SparkSession, base: str, prefix: str = "raw/") -> DataFrame:
    return objects.route_raw_objects(_t(spark, base, "bucket_objects"), prefix)


def scan_year_files(spark: SparkSession, base: str) -> DataFrame:
    return objects.scan_year_files(_t(spark, base, "bucket_objects"))


def extract_html_table(spark: SparkSession, base: str) -> DataFrame:
    return parks.extract_html_table(_t(spark, base, "park_pages"))


def fill_park_factors(spark: SparkSession, base: str) -> DataFrame:
    return park_estimates.fill_park_factors(_t(spark, base, "game_logs"), _t(spark, base, "park_factors"))


def park_factor_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return parks.park_factor_conflicts(_t(spark, base, "park_factors"))


def park_factor_crosscheck(spark: SparkSession, base: str) -> DataFrame:
    scraped = parks.ingest_park_factors(_t(spark, base, "park_pages"))
    return parks.park_factor_crosscheck(scraped, _t(spark, base, "park_aliases"),
                                        _t(spark, base, "park_factors"))
