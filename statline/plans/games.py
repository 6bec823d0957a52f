"""Schedule jobs shared by hockey and college volleyball."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators import games
from statline.operators.pitches import day_range
from statline.sources.payloads import landed, latest_landed


def hockey_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed hockey games: ``(game_id, game_key, game_date)``."""
    return games.hockey_completed_games(landed(spark, base_dir, "rink_schedules"))


def college_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed college games: ``(sport, division, game_id, game_date)``."""
    return games.college_completed_games(landed(spark, base_dir, "college_scoreboards"))


def filter_completed_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed games of each schedule date for hockey and both college sports."""
    hockey = hockey_games(spark, base_dir).select(
        F.lit("hockey").alias("league"), F.lit(None).cast("string").alias("division"),
        F.col("game_key").alias("game_id"), "game_date")
    college = college_games(spark, base_dir).select(
        F.col("sport").alias("league"), "division", "game_id", "game_date")
    return hockey.unionByName(college).distinct()


def hockey_boxscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid hockey boxscore per game id: ``(game_id, payload_id, fetched_at, doc)``."""
    return latest_landed(spark, base_dir, "rink_boxscores", "game_id")


def college_boxscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest valid college boxscore per game id."""
    return latest_landed(spark, base_dir, "college_boxscores", "game_id")


def join_schedule_boxscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each completed game with the payload id of its boxscore, NULL when none landed."""
    hockey = hockey_games(spark, base_dir).select(
        F.lit("hockey").alias("league"), "game_key", "game_id", "game_date").distinct()
    hbox = hockey_boxscores(spark, base_dir).select(
        F.col("game_id").cast("bigint").alias("_gid"), F.col("payload_id").alias("boxscore_payload_id"))
    h = hockey.join(hbox, hockey["game_id"] == hbox["_gid"], "left").select(
        "league", F.col("game_key").alias("game_id"), "game_date", "boxscore_payload_id")
    college = college_games(spark, base_dir).select(
        F.col("sport").alias("league"), "game_id", "game_date").distinct()
    cbox = college_boxscores(spark, base_dir).select(
        F.col("game_id").alias("_gid"), F.col("payload_id").alias("boxscore_payload_id"))
    c = college.join(cbox, college["game_id"] == cbox["_gid"], "left").select(
        "league", "game_id", "game_date", "boxscore_payload_id")
    return h.unionByName(c).select("league", "game_id", "game_date",
                                    F.col("boxscore_payload_id").cast("bigint"))


def games_without_boxscore(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed games that have no landed boxscore."""
    return join_schedule_boxscores(spark, base_dir).where(F.col("boxscore_payload_id").isNull())


def backfill_date_range(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Each day of an inclusive range with the number of completed hockey games scheduled on it."""
    g = hockey_games(spark, base_dir)
    if start is None and end is None:
        span = landed(spark, base_dir, "rink_schedules").agg(
            F.min("schedule_date").alias("lo"), F.max("schedule_date").alias("hi")).first()
        start, end = span["lo"], span["hi"]
    elif start is None or end is None:
        raise ValueError("give both start and end, or neither")
    days = day_range(spark, F.lit(start).cast("date"), F.lit(end).cast("date"))
    counts = g.groupBy(F.col("game_date").alias("day")).agg(F.countDistinct("game_key").alias("completed_games"))
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("completed_games", F.lit(0)).cast("bigint").alias("completed_games"))



# ---- reference SQL (DuckDB, over the landed tables as views) ---------------------

# A landed response counts when it is one complete JSON object.
VALID_PAYLOAD_SQL = "(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END)"


def decimal_text_sql(expr: str) -> str:
    """A JSON value's text as DOUBLE when it is a plain signed decimal, else NULL."""
    v = f"trim({expr})"
    return f"(CASE WHEN regexp_full_match({v}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({v} AS DOUBLE) END)"


def whole_text_sql(expr: str) -> str:
    """A JSON value's text as BIGINT when it is a signed decimal without fraction, else NULL."""
    d = decimal_text_sql(expr)
    return f"(CASE WHEN {d} = floor({d}) THEN CAST({d} AS BIGINT) END)"

# Completed hockey games per schedule date, from every valid schedule response.
HOCKEY_COMPLETED_SQL = f"""
SELECT DISTINCT g->>'id' AS game_id, schedule_date AS game_date
FROM (SELECT schedule_date, unnest(CAST(json_extract(payload, '$.games') AS JSON[])) AS g
      FROM rink_schedules WHERE {VALID_PAYLOAD_SQL})
WHERE (g->>'id') IS NOT NULL AND (g->>'gameState') IN ('OFF', 'FINAL', 'OFFICIAL')
"""

# Completed college games per board date.
COLLEGE_COMPLETED_SQL = f"""
SELECT DISTINCT sport, division, g->'game'->>'gameID' AS game_id, board_date AS game_date
FROM (SELECT sport, division, board_date, unnest(CAST(json_extract(payload, '$.games') AS JSON[])) AS g
      FROM college_scoreboards WHERE {VALID_PAYLOAD_SQL})
WHERE (g->'game'->>'gameID') IS NOT NULL AND (g->'game'->>'gameState') = 'final'
"""


def latest_valid_sql(table: str) -> str:
    """The latest valid response per game id of a boxscore table."""
    return f"""
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, payload_id DESC) AS rn
      FROM {table} WHERE {VALID_PAYLOAD_SQL}) WHERE rn = 1
    """


COMPLETED_GAMES_SQL = f"""
SELECT 'hockey' AS league, CAST(NULL AS VARCHAR) AS division, game_id, game_date FROM ({HOCKEY_COMPLETED_SQL})
UNION
SELECT sport, division, game_id, game_date FROM ({COLLEGE_COMPLETED_SQL})
"""

SCHEDULE_BOXSCORE_PAIRS_SQL = f"""
SELECT 'hockey' AS league, h.game_id, h.game_date, b.payload_id AS boxscore_payload_id
FROM ({HOCKEY_COMPLETED_SQL}) h LEFT JOIN ({latest_valid_sql('rink_boxscores')}) b
  ON TRY_CAST(h.game_id AS BIGINT) = b.game_id
UNION ALL
SELECT c.league, c.game_id, c.game_date, b.payload_id
FROM (SELECT DISTINCT sport AS league, game_id, game_date FROM ({COLLEGE_COMPLETED_SQL})) c
LEFT JOIN ({latest_valid_sql('college_boxscores')}) b ON c.game_id = b.game_id
"""

BACKFILL_DAY_COUNTS_SQL = f"""
WITH bounds AS (SELECT min(schedule_date) AS lo, max(schedule_date) AS hi FROM rink_schedules),
days AS (SELECT CAST(lo + CAST(k AS INTEGER) AS DATE) AS day FROM bounds, range(0, (SELECT hi - lo + 1 FROM bounds)) t(k))
SELECT d.day, count(DISTINCT h.game_id) AS completed_games
FROM days d LEFT JOIN ({HOCKEY_COMPLETED_SQL}) h ON h.game_date = d.day
GROUP BY d.day
"""
