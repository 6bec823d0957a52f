"""Landed JSON responses: declared schemas, validity and parsing.

Every feed response is landed as one row holding its request keys and the
raw ``payload`` text.  Each reader here checks that the text is one complete
JSON object, parses it with a narrow declared schema (only the fields the
jobs use), and keeps the rest of the row.  Scalars are declared as text or
VARIANT and converted afterwards with strict rules, because feeds send the
same field as a number in one response and as text in the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.json import is_json_object, latest_per_key, numbers_as_text
from statline.session import read_table

_HOCKEY_PLAYER = (
    "STRUCT<playerId: STRING, name: VARIANT, position: STRING, goals: STRING, assists: STRING, "
    "points: STRING, plusMinus: STRING, pim: STRING, sog: STRING, hits: STRING, blockedShots: STRING, "
    "toi: STRING, shotsAgainst: STRING, saves: STRING, goalsAgainst: STRING, savePctg: STRING, decision: STRING>"
)
_HOCKEY_SIDE = (
    f"STRUCT<forwards: ARRAY<{_HOCKEY_PLAYER}>, defense: ARRAY<{_HOCKEY_PLAYER}>, goalies: ARRAY<{_HOCKEY_PLAYER}>>"
)

SCHEMAS = {
    "rink_schedules": "date STRING, games ARRAY<STRUCT<id: VARIANT, gameState: STRING>>",
    "rink_boxscores": (
        "id STRING, gameDate STRING, awayTeam STRUCT<abbrev: STRING>, homeTeam STRUCT<abbrev: STRING>, "
        f"playerByGameStats STRUCT<awayTeam: {_HOCKEY_SIDE}, homeTeam: {_HOCKEY_SIDE}>"
    ),
    "college_scoreboards": "games ARRAY<STRUCT<game: STRUCT<gameID: VARIANT, gameState: STRING>>>",
    "college_boxscores": (
        "teams ARRAY<STRUCT<teamId: VARIANT, name6Char: STRING, isHome: STRING>>, "
        "teamBoxscore ARRAY<STRUCT<teamId: VARIANT, playerStats: ARRAY<STRUCT<"
        "firstName: STRING, lastName: STRING, position: STRING, starter: STRING, points: STRING, "
        "kills: STRING, attackErrors: STRING, attackAttempts: STRING, hittingPercentage: STRING, "
        "assists: STRING, serviceAces: STRING, serviceErrors: STRING, serveAttempts: STRING, digs: STRING, "
        "receptionAttempts: STRING, receptionErrors: STRING, blockSolos: STRING, blockAssists: STRING, "
        "totalBlocks: STRING>>>>"
    ),
    "event_pages": (
        "data ARRAY<STRUCT<id: STRING, volley_station_match_id: STRING, season_id: STRING, "
        "start_datetime: STRING, location: STRING, status: STRING, first_team_id: STRING, "
        "first_team_name: STRING, first_team_score: STRING, second_team_id: STRING, "
        "second_team_name: STRING, second_team_score: STRING, "
        "volley_station_match: STRUCT<report: STRING, won_set_home: STRING, won_set_guest: STRING>>>, "
        "meta STRUCT<current_page: STRING, last_page: STRING>"
    ),
    "stat_payloads": (
        "stats ARRAY<STRUCT<group: STRING, splits: ARRAY<STRUCT<stat: MAP<STRING, STRING>, "
        "player: STRUCT<id: STRING, fullName: STRING>, team: STRUCT<id: STRING, name: STRING>, "
        "league: STRUCT<name: STRING>, position: STRUCT<abbreviation: STRING>, rank: STRING>>>>"
    ),
}

RESPONSE_TABLES = tuple(SCHEMAS)
#: Tables with open statistics, whose numbers are kept as they are written.
NUMBERS_AS_WRITTEN = {"stat_payloads"}


def parse_payloads(df: DataFrame, schema: str, as_written: bool = False) -> DataFrame:
    """Add ``valid`` and ``doc``: the parsed payload, NULL when it is not a JSON object.

    With ``as_written``, fields declared as text keep the digits of numbers.
    """
    valid = is_json_object(F.col("payload"))
    return df.withColumn("valid", valid).withColumn(
        "doc", F.when(F.col("valid"), F.from_json(numbers_as_text(F.col("payload")) if as_written else F.col("payload"), schema))
    )


def landed(spark: SparkSession, base_dir: str, table: str, valid_only: bool = True) -> DataFrame:
    """A landed response table with its payload parsed; the raw text is dropped."""
    df = parse_payloads(read_table(spark, base_dir, table), SCHEMAS[table], table in NUMBERS_AS_WRITTEN).drop("payload")
    return df.where("valid") if valid_only else df


def latest_landed(spark: SparkSession, base_dir: str, table: str, key: str) -> DataFrame:
    """The latest valid response per key, parsed: greatest ``fetched_at``, then ``payload_id``.

    Responses are compared as raw text rows, so only those that stay are parsed.
    """
    valid = read_table(spark, base_dir, table).where(is_json_object(F.col("payload")))
    latest = latest_per_key(valid, [key], ["fetched_at", "payload_id"], ["payload_id", "fetched_at", "payload"])
    return latest.withColumn("doc", F.from_json("payload", SCHEMAS[table])).drop("payload")


def payload_validity(df: DataFrame, source_table: str) -> DataFrame:
    """``(source_table, payload_id, valid)`` for every landed response row."""
    return df.select(
        F.lit(source_table).alias("source_table"),
        F.col("payload_id").cast("bigint").alias("payload_id"),
        is_json_object(F.col("payload")).alias("valid"),
    )


def quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validity of every landed response across the six response tables."""
    out = None
    for table in RESPONSE_TABLES:
        part = payload_validity(read_table(spark, base_dir, table).select("payload_id", "payload"), table)
        out = part if out is None else out.unionByName(part)
    return out
