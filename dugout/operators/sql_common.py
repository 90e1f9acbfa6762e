"""Shared pieces of the expected-result SQL (DuckDB dialect) that the tests run.

Each query module carries a ``*_SQL`` constant stating, in plain SQL over the
raw tables, what the query returns; these fragments are the parts the
constants have in common.
"""

from dugout.functions.text import UNICODE_WHITE_SPACE


def clean_code_sql(col: str) -> str:
    """Team code trimmed of Unicode white space and upper-cased."""
    ws = UNICODE_WHITE_SPACE
    return f"upper(regexp_replace({col}, '^[{ws}]+|[{ws}]+$', '', 'g'))"


# One row per game of the game log (rows sharing a game_id are exact copies),
# team codes cleaned, season = year of date.
GAMES_CTE = f"""games AS (
  SELECT DISTINCT game_id, date, game_number,
         {clean_code_sql('home_team')} AS home_team,
         {clean_code_sql('away_team')} AS away_team,
         home_score, away_score, site, duration_minutes,
         CAST(year(date) AS INTEGER) AS season
  FROM game_logs)"""

# Predicate and value of a pitch row whose game_date is a real yyyy-MM-dd day.
VALID_PITCH_DATE_SQL = (
    "CASE WHEN length(game_date) = 10 "
    "AND regexp_full_match(game_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN TRY_CAST(game_date AS DATE) END"
)

# Pitch rows with a valid game date, game_date turned into a DATE.
VALID_PITCHES_CTE = f"""valid_pitches AS (
  SELECT * REPLACE ({VALID_PITCH_DATE_SQL} AS game_date)
  FROM pitches
  WHERE {VALID_PITCH_DATE_SQL} IS NOT NULL)"""


def nan_null_sql(col: str) -> str:
    """NaN as NULL."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
