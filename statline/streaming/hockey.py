"""Hockey dates that follow their games: loaded once whole, and again whenever a game or boxscore changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.json import latest_per_key
from statline.functions.numbers import to_whole
from statline.operators.games import hockey_completed_games
from statline.session import new_run_dir, stage, unstage
from statline.sources.payloads import SCHEMAS, parse_payloads
from statline.streaming.jobs import file_stream, run_available

_PLAYER = "team STRING, home_away STRING, position_group STRING, player_id BIGINT"
GAMES = "game_id BIGINT, game_key STRING, game_date DATE, batch BIGINT"
BOXSCORES = (f"game_id BIGINT, payload_id BIGINT, fetched_at TIMESTAMP, players ARRAY<STRUCT<{_PLAYER.replace(' ', ': ').replace(',: ', ', ')}>>, "
             "id_range BIGINT, batch BIGINT")
PLAYERS = f"game_id BIGINT, {_PLAYER}, game_date DATE, batch BIGINT"
VERSIONS = "game_date DATE, missing_games ARRAY<STRING>, batch BIGINT"

_SIDE = "STRUCT<forwards: ARRAY<STRUCT<playerId: STRING>>, defense: ARRAY<STRUCT<playerId: STRING>>, goalies: ARRAY<STRUCT<playerId: STRING>>>"
_PLAYER_IDS = f"awayTeam STRUCT<abbrev: STRING>, homeTeam STRUCT<abbrev: STRING>, playerByGameStats STRUCT<awayTeam: {_SIDE}, homeTeam: {_SIDE}>"


def _players() -> Column:
    """All players of a parsed boxscore in one array."""

    def of(side: str, home_away: str, array: str, group: str) -> Column:
        return F.transform(F.coalesce(F.col(f"doc.playerByGameStats.{side}.{array}"), F.array()), lambda p: F.struct(
            F.col(f"doc.{side}.abbrev").alias("team"), F.lit(home_away).alias("home_away"), F.lit(group).alias("position_group"),
            to_whole(p["playerId"]).alias("player_id")))

    return F.concat(*[of(side, home_away, *group) for side, home_away in (("awayTeam", "away"), ("homeTeam", "home"))
                      for group in (("forwards", "forward"), ("defense", "defense"), ("goalies", "goalie"))])


def _id_range(game_id: str) -> Column:
    """Games of one season have neighbouring ids, so a day's games share one or two ranges."""
    return F.coalesce(F.floor(F.col(game_id) / 1000), F.lit(-1)).cast("bigint")


def _write(rows: DataFrame, path: str, partition: str, batch_id: int) -> None:
    """Write a batch's own folders of a table; a batch that is run again after a crash overwrites just these."""
    (rows.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition, "batch").parquet(path))


def hockey_daily(spark: SparkSession, schedules: DataFrame, boxscores: DataFrame, root: str) -> None:
    """Keep the player rows of every date whose completed games all have a boxscore.

    Whatever order responses arrive in, a date ends with the same rows: those
    of the latest boxscore of each of its games.  If another of its games
    turns final, the date is withdrawn until that game's boxscore lands; if a
    boxscore is fetched again, the date is replaced.

    ``<root>/games`` and ``<root>/boxscores`` keep what has arrived, each
    response parsed once.  A batch reads only the dates that it touches there,
    and writes them as a new version to ``<root>/players``.  The list of
    versions, ``<root>/versions``, is written last, so readers see a date
    change at once, and a batch cut short changes nothing.
    """
    sched = schedules.select(F.lit("schedule").alias("kind"), "payload_id", "fetched_at", "payload", "schedule_date", F.lit(None).cast("bigint").alias("game_id"))
    box = boxscores.select(F.lit("boxscore"), "payload_id", "fetched_at", "payload", F.lit(None).cast("date"), F.col("game_id").cast("bigint"))

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = stage(spark, batch, "hockey-batch")
        listed = parse_payloads(batch.where("kind = 'schedule'"), SCHEMAS["rink_schedules"]).where("valid")
        _write(hockey_completed_games(listed).select("game_id", "game_key", "game_date"), f"{root}/games", "game_date", batch_id)
        landed = parse_payloads(batch.where("kind = 'boxscore'"), _PLAYER_IDS).where("valid")
        _write(landed.select("game_id", "payload_id", "fetched_at", _players().alias("players"), _id_range("game_id").alias("id_range")),
               f"{root}/boxscores", "id_range", batch_id)

        games = spark.read.schema(GAMES).parquet(f"{root}/games")
        fetched = batch.where("kind = 'boxscore'").select("game_id").distinct()
        touched = games.where(F.col("batch") == batch_id).select("game_date").union(games.join(fetched, "game_id", "left_semi").select("game_date"))
        dates = [row.game_date for row in touched.distinct().collect()]  # calendar dates
        due = stage(spark, games.where(F.col("game_date").isin(dates)).select("game_id", "game_key", "game_date").distinct(), "hockey-dates")
        ranges = [row[0] for row in due.select(_id_range("game_id")).distinct().collect()]
        kept = spark.read.schema(BOXSCORES).parquet(f"{root}/boxscores").where(F.col("id_range").isin(ranges))
        latest = latest_per_key(kept, ["game_id"], ["fetched_at", "payload_id"], ["players"])

        judged = stage(spark, due.join(latest, "game_id", "left"), "hockey-games")
        missing = F.sort_array(F.collect_list(F.when(F.col("players").isNull(), F.col("game_key")))).alias("missing_games")
        versions = judged.groupBy("game_date").agg(missing)
        whole = judged.join(versions.where(F.size("missing_games") == 0), "game_date", "left_semi")
        _write(whole.select("game_id", "game_date", F.inline("players")), f"{root}/players", "game_date", batch_id)
        versions.write.mode("overwrite").parquet(f"{root}/versions/batch={batch_id}")
        for staged in (batch, due, judged):
            unstage(spark, staged)

    run_available(sched.union(box).writeStream.foreachBatch(process), f"{root}/_checkpoint")


def _current(spark: SparkSession, root: str) -> DataFrame:
    """The newest version of each date."""
    versions = spark.read.schema(VERSIONS).parquet(f"{root}/versions")
    return latest_per_key(versions, ["game_date"], ["batch"], ["batch", "missing_games"])


def loaded_players(spark: SparkSession, root: str) -> DataFrame:
    """Player rows of all dates that are loaded now."""
    rows = spark.read.schema(PLAYERS).parquet(f"{root}/players").join(_current(spark, root), ["game_date", "batch"], "left_semi")
    return rows.select("game_id", "game_date", "team", "home_away", "position_group", "player_id")


def held_back_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates that wait for a boxscore, with the games that lack one."""
    return _current(spark, root).where(F.size("missing_games") > 0).select("game_date", "missing_games")


def stream_hockey_daily(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Player rows of the hockey dates whose boxscores have all landed, from both feeds read as streams."""
    root = root or new_run_dir(spark, "hockey-stream")
    hockey_daily(spark, file_stream(spark, base_dir, "rink_schedules"), file_stream(spark, base_dir, "rink_boxscores"), root)
    return loaded_players(spark, root)
