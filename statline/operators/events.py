"""Pro volleyball schedule events: paged listings, season scope and match dedup.

The listing is landed page by page per season.  Feed order matters (the
first event of a rescheduled match wins), so every event keeps its
``(season_id, page, pos)`` coordinates from ``posexplode`` and the ordering
steps are windows over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.functions.json import latest_per_key
from statline.functions.numbers import to_whole
from statline.functions.text import strip_seed

EVENT_COLUMNS = [
    "season_id", "page", "pos", "event_id", "volley_station_match_id", "game_date", "location",
    "first_team_id", "first_team_name", "first_team_score", "second_team_id", "second_team_name",
    "second_team_score", "report", "won_set_home", "won_set_guest",
]
FEED_ORDER = ["season_id", "page", "pos"]


def pages_read(pages: DataFrame) -> DataFrame:
    """The pages a paged read visits, per season.

    ``pages`` holds valid, parsed ``event_pages`` rows.  For each season the
    latest response per page is used; reading starts at page 1 and stops
    after a page without ``meta.last_page``, after page ``last_page``, or
    before a page that was never landed.
    """
    latest = latest_per_key(pages, ["season_id", "page"], ["fetched_at", "payload_id"], ["payload_id", "doc"])
    w = Window.partitionBy("season_id").orderBy("page")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    last_page = to_whole(F.col("doc.meta.last_page"))
    stops_here = last_page.isNull() | (F.col("page") >= last_page)
    return (
        latest.withColumn("_n", F.row_number().over(w))
        .withColumn("_stopped", F.coalesce(F.max(stops_here.cast("int")).over(before), F.lit(0)))
        .where((F.col("page") == F.col("_n")) & (F.col("_stopped") == 0))
        .drop("_n", "_stopped")
    )


def completed_events(pages: DataFrame) -> DataFrame:
    """Completed events on the pages read, one row each, with feed coordinates."""
    return page_events(pages_read(pages))


def page_events(pages: DataFrame, *carry: str) -> DataFrame:
    """Completed events of parsed pages, one row each, with feed coordinates and the columns ``carry``."""
    ev = pages.select("season_id", "page", *carry, F.posexplode("doc.data").alias("pos", "e"))
    e = F.col("e")
    vsm = e["volley_station_match"]
    return ev.where(e["status"] == "completed").select(
        F.col("season_id").cast("bigint").alias("season_id"),
        F.col("page").cast("bigint").alias("page"),
        F.col("pos").cast("bigint").alias("pos"),
        to_whole(e["id"]).alias("event_id"),
        to_whole(e["volley_station_match_id"]).alias("volley_station_match_id"),
        e["start_datetime"].try_cast("timestamp").alias("game_date"),
        e["location"].alias("location"),
        to_whole(e["first_team_id"]).alias("first_team_id"),
        e["first_team_name"].alias("first_team_name"),
        to_whole(e["first_team_score"]).alias("first_team_score"),
        to_whole(e["second_team_id"]).alias("second_team_id"),
        e["second_team_name"].alias("second_team_name"),
        to_whole(e["second_team_score"]).alias("second_team_score"),
        vsm["report"].alias("report"),
        to_whole(vsm["won_set_home"]).alias("won_set_home"),
        to_whole(vsm["won_set_guest"]).alias("won_set_guest"), *carry,
    )


def scope_seasons(spark: SparkSession, pages: DataFrame, season: int | None = None) -> DataFrame:
    """Seasons a run covers with ``season_pos``: all landed seasons, or the one asked for."""
    if season is not None:
        return spark.createDataFrame([(int(season), 0)], "season_id BIGINT, season_pos BIGINT")
    seasons = pages.select(F.col("season_id").cast("bigint").alias("season_id")).distinct()
    return seasons.select(
        "season_id", (F.row_number().over(Window.orderBy("season_id")) - 1).cast("bigint").alias("season_pos")
    )


def with_report(events: DataFrame) -> DataFrame:
    """Events whose report link is present and non-empty."""
    return events.where(F.col("report").isNotNull() & (F.col("report") != ""))


def _first_in_feed(events: DataFrame, key: str) -> DataFrame:
    """Per value of ``key``: its first event as ``_first`` and the number of its events as ``_events``.

    An aggregate, not a window: each task keeps one event per value before
    the shuffle, so the many events without an id don't meet in one task.
    """
    return events.groupBy(key).agg(
        F.min_by(F.struct(*events.columns), F.struct(*FEED_ORDER)).alias("_first"), F.count(F.lit(1)).alias("_events"))


def first_per_match(events: DataFrame, count_col: str | None = None) -> DataFrame:
    """The first event per ``volley_station_match_id`` in feed order; NULL ids form one group."""
    first = _first_in_feed(events, "volley_station_match_id")
    return first.select("_first.*", *([F.col("_events").alias(count_col)] if count_col else []))


def unloaded_events(events: DataFrame, loaded_ids: DataFrame) -> DataFrame:
    """Events whose match id is not loaded yet; a NULL id equals a loaded NULL id."""
    ids = loaded_ids.select(F.col("volley_station_match_id").alias("_loaded")).distinct()
    return events.join(ids, events["volley_station_match_id"].eqNullSafe(ids["_loaded"]), "left_anti")


def with_team_names(events: DataFrame) -> DataFrame:
    """Add ``team1``/``team2``: both team names with any playoff seed removed."""
    return events.withColumn("team1", strip_seed(F.col("first_team_name"))).withColumn(
        "team2", strip_seed(F.col("second_team_name"))
    )


def eligible_events(events: DataFrame, loaded_ids: DataFrame | None = None) -> DataFrame:
    """Events that may be loaded, in the order the steps must run.

    Report link present, then not already loaded, then first per match,
    then both team names non-empty once seeds are removed.  An event that
    fails the last step still claims its match id.
    """
    step = with_report(events)
    if loaded_ids is not None:
        step = unloaded_events(step, loaded_ids)
    step = with_team_names(first_per_match(step))
    return step.where(
        F.col("team1").isNotNull() & (F.col("team1") != "") & F.col("team2").isNotNull() & (F.col("team2") != "")
    )


def report_teams(events: DataFrame) -> DataFrame:
    """Per report link, the seed-stripped team names of its first completed event in feed order."""
    first = _first_in_feed(events.where(F.col("report").isNotNull()), "report")
    return with_team_names(first.select("_first.*")).select(F.col("report").alias("report_url"), "team1", "team2")
