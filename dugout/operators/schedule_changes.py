"""What changed from one schedule poll to the next.

Polls are compared with the one before them for the same team and target date.
A poll lists few games, so each is kept as one map of its games, and a poll
meets its predecessor by a window over polls, not by a join of listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.operators.schedule import ENTRIES_CTE, schedule_entries

_LISTING = "struct<game_datetime: timestamp_ntz, state: string>"


def log_schedule_changes(feeds: DataFrame) -> DataFrame:
    """One row per poll and game that was added, dropped or changed since the
    team's previous poll for the day, with the start time and state before and after.

    First polls give no rows; a poll that lists nothing drops all games. A game
    named twice in a poll counts as its last entry says.
    """
    last = F.max_by(F.struct("game_datetime", "state"), "entry_no").cast(_LISTING)
    games = (schedule_entries(feeds).where(F.col("game_id").isNotNull()).groupBy("feed_id", "game_id")
             .agg(last.alias("listing")).groupBy("feed_id")
             .agg(F.map_from_entries(F.collect_list(F.struct("game_id", "listing"))).alias("games")))
    none = F.create_map().cast(f"map<bigint, {_LISTING}>")
    polls = (feeds.where("http_status = 200").select("feed_id", "fetched_at", "team", "target_date")
             .join(games, "feed_id", "left").withColumn("games", F.coalesce("games", none)))
    order = Window.partitionBy("team", "target_date").orderBy("fetched_at", "feed_id")
    pairs = polls.withColumn("before", F.lag("games").over(order)).where(F.col("before").isNotNull())
    named = F.array_union(F.map_keys("before"), F.map_keys("games"))
    rows = pairs.select("feed_id", F.explode(named).alias("game_id"), "team", "target_date", "before", "games")
    old, new = F.try_element_at("before", F.col("game_id")), F.try_element_at("games", F.col("game_id"))
    rows = rows.select("feed_id", "game_id", "team", "target_date", old.alias("old"), new.alias("new"))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "dropped")
              .when(~F.col("old").eqNullSafe(F.col("new")), "changed"))
    return rows.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "feed_id", "game_id", "team", "target_date", "change",
        F.col("old.game_datetime").alias("old_datetime"), F.col("new.game_datetime").alias("new_datetime"),
        F.col("old.state").alias("old_state"), F.col("new.state").alias("new_state"))


LOG_SCHEDULE_CHANGES_SQL = f"""WITH {ENTRIES_CTE},
polls AS (
  SELECT feed_id, team, target_date,
         lag(feed_id) OVER (PARTITION BY team, target_date ORDER BY fetched_at, feed_id) AS before
  FROM schedule_feeds WHERE http_status = 200),
listed AS (
  SELECT feed_id, game_id, game_datetime, state FROM entries WHERE game_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_id, game_id ORDER BY entry_no DESC) = 1),
now AS (SELECT p.feed_id, l.* EXCLUDE (feed_id) FROM polls p JOIN listed l ON l.feed_id = p.feed_id WHERE p.before IS NOT NULL),
old AS (SELECT p.feed_id, l.* EXCLUDE (feed_id) FROM polls p JOIN listed l ON l.feed_id = p.before)
SELECT feed_id, game_id, p.team, p.target_date,
       CASE WHEN old.feed_id IS NULL THEN 'added' WHEN now.feed_id IS NULL THEN 'dropped' ELSE 'changed' END AS change,
       old.game_datetime AS old_datetime, now.game_datetime AS new_datetime, old.state AS old_state, now.state AS new_state
FROM now FULL JOIN old USING (feed_id, game_id) JOIN polls p USING (feed_id)
WHERE old.feed_id IS NULL OR now.feed_id IS NULL
   OR old.game_datetime IS DISTINCT FROM now.game_datetime OR old.state IS DISTINCT FROM now.state
"""
