"""Season statistics kept by season and day, so that a past season can be pulled without touching the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.numbers import to_whole
from statline.operators.snapshots import splits
from statline.plans.snapshots import SNAPSHOT_TABLES
from statline.session import stage, unstage
from statline.sources.payloads import SCHEMAS, parse_payloads

BATCH = ["table_name", "season", "snapshot_date"]
STORED = ("player_id BIGINT, player_name STRING, team_id BIGINT, team_name STRING, league_name STRING, position STRING, rank BIGINT, "
          "stats MAP<STRING, STRING>, season BIGINT, snapshot_date DATE")


def load_seasons(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Replace the stored rows of each table, season and day that ``responses`` (landed, unparsed) hold.

    The four tables lie under ``root``, partitioned by season and day; other
    seasons and days stay.  A batch with an unreadable response, or without
    any split, changes nothing.  Returns these batches: table_name, season,
    snapshot_date and reason.  Loading a batch again changes nothing.
    """
    names = F.coalesce(*[F.when((F.col("stat_group") == group) & (F.col("level") == level), table) for table, (group, level) in SNAPSHOT_TABLES.items()])
    parsed = parse_payloads(responses, SCHEMAS["stat_payloads"], as_written=True).drop("payload").withColumn("table_name", names).where("table_name is not null")
    parsed = stage(spark, parsed, "season-responses")
    n_splits = F.coalesce(F.size(F.get("doc.stats", F.lit(0))["splits"]), F.lit(0))
    reason = F.when(~F.bool_and("valid"), "unreadable response").when(F.max(n_splits) < 1, "no splits")
    batches = stage(spark, parsed.groupBy(*BATCH).agg(reason.alias("reason")), "season-batches")

    s = F.col("s")
    for table, (group, level) in SNAPSHOT_TABLES.items():
        good = parsed.where(F.col("table_name") == table).join(batches.where("reason is null"), BATCH, "left_semi")
        player = s["player"] if level == "player" else F.lit(None).cast("struct<id: string, fullName: string>")
        rows = splits(good).select(
            to_whole(player["id"]).alias("player_id"), player["fullName"].alias("player_name"), to_whole(s["team"]["id"]).alias("team_id"),
            s["team"]["name"].alias("team_name"), s["league"]["name"].alias("league_name"), s["position"]["abbreviation"].alias("position"),
            to_whole(s["rank"]).alias("rank"), s["stat"].alias("stats"), "season", "snapshot_date")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("season", "snapshot_date").parquet(f"{root}/{table}")
        create_latest_view(spark, root, table)
    unstage(spark, parsed)
    return batches.where("reason is not null")


def stored_season_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(STORED).parquet(f"{root}/{table}")


def create_latest_view(spark: SparkSession, root: str, table: str) -> None:
    """The view ``<table>_latest_by_season``: of each season, the rows of its latest day."""
    rows = stored_season_table(spark, root, table)
    latest = rows.groupBy("season").agg(F.max("snapshot_date").alias("snapshot_date"))
    rows.join(latest, ["season", "snapshot_date"], "left_semi").createOrReplaceTempView(f"{table}_latest_by_season")
