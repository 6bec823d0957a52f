"""Pro volleyball rows: matches, player box scores, rejects and checks.

Parsed report rows are keyed by report link; the event that owns the link
supplies the match keys.  Both layouts end in one player table whose
columns are the union of the two, with NULL where a layout does not print
a statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.operators.reports import CURRENT, LEGACY

MATCH_COLUMNS = [
    "schedule_event_id", "volley_station_match_id", "season_id", "game_date", "location", "first_team_id",
    "first_team_name", "first_team_score", "second_team_id", "second_team_name", "second_team_score",
    "won_set_home", "won_set_guest", "checksum_ok", "source_format",
]
_KEY_COLUMNS = [
    "schedule_event_id", "volley_station_match_id", "game_date", "season_id", "team", "jersey", "libero",
    "player_name", "last_name", "first_name", "source_format",
]
CURRENT_BOX_COLUMNS = _KEY_COLUMNS + list(CURRENT.stat_columns)
LEGACY_EXTRA_COLUMNS = [
    "points_break_points", "points_net_serve_attack", "reception_attempts", "reception_positive_pct",
    "reception_excellent_pct", "attack_blocked_by_opponent",
]
BOX_COLUMNS = CURRENT_BOX_COLUMNS + LEGACY_EXTRA_COLUMNS
# Statistics the legacy layout does not print.
LEGACY_UNTRACKED = ("assists", "setting_errors", "good_passes", "digs")


def _event_keys(events: DataFrame) -> DataFrame:
    return events.select(
        F.col("report").alias("report_url"),
        F.col("event_id").alias("schedule_event_id"),
        "volley_station_match_id", "game_date", "season_id",
    )


def project_matches(events: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Match rows: event fields, set scores, ``checksum_ok`` and ``source_format`` (15 columns)."""
    v = verdicts.select(F.col("report_url").alias("report"), "checksum_ok", F.col("layout").alias("source_format"))
    return events.join(v, "report", "inner").select(
        F.col("event_id").alias("schedule_event_id"), *MATCH_COLUMNS[1:]
    )


def project_box_current(events: DataFrame, players: DataFrame) -> DataFrame:
    """Current-layout player rows with their event keys, 25 columns, ``source_format`` ``new``."""
    joined = players.join(_event_keys(events), "report_url", "inner")
    return joined.withColumn("source_format", F.lit(CURRENT.name)).select(*CURRENT_BOX_COLUMNS)


def legacy_hitting_percentage(kills, errors, attempts):
    """(kills - errors) / attempts; NULL errors count as 0; NULL without kills or attempts."""
    return F.when(kills.isNotNull(), F.try_divide(kills - F.coalesce(errors, F.lit(0.0)), F.nullif(attempts, F.lit(0.0))))


def conform_box_legacy(events: DataFrame, players: DataFrame) -> DataFrame:
    """Legacy player rows in the shared 31-column schema.

    Four statistics the layout does not print are NULL, the six it alone
    prints are kept, the hitting percentage is derived and ``serve_total``
    is dropped.
    """
    joined = players.join(_event_keys(events), "report_url", "inner")
    cols = []
    for name in BOX_COLUMNS:
        if name == "source_format":
            cols.append(F.lit(LEGACY.name).alias(name))
        elif name == "hitting_percentage":
            cols.append(
                legacy_hitting_percentage(F.col("kills"), F.col("attack_errors"), F.col("attack_attempts")).alias(name)
            )
        elif name in LEGACY_UNTRACKED:
            cols.append(F.lit(None).cast("double").alias(name))
        else:
            cols.append(F.col(name))
    return joined.select(*cols)


def combine_boxscores(current: DataFrame, legacy: DataFrame) -> DataFrame:
    """Union by name, duplicates kept, absent columns NULL, in the shared column order."""
    return current.unionByName(legacy, allowMissingColumns=True).select(*BOX_COLUMNS)


def route_rejects(eligible: DataFrame, readable: DataFrame, layouts: DataFrame, player_counts: DataFrame,
                  verdicts: DataFrame) -> DataFrame:
    """Why each eligible event is skipped, or that it loads (with its checksum flag).

    Checks run in order: unreadable file, unknown layout, no players.  A
    failed checksum does not reject; it is flagged.
    """
    r = readable.select(F.col("report_url").alias("report"), F.lit(True).alias("_readable"))
    lay = layouts.select(F.col("report_url").alias("report"), "layout")
    cnt = player_counts.select(F.col("report_url").alias("report"), "player_rows")
    ver = verdicts.select(F.col("report_url").alias("report"), "checksum_ok")
    joined = (
        eligible.select("event_id", "volley_station_match_id", "report", "team1", "team2")
        .join(r, "report", "left").join(lay, "report", "left").join(cnt, "report", "left").join(ver, "report", "left")
    )
    readable_ok = F.coalesce(F.col("_readable"), F.lit(False))
    layout = F.when(readable_ok, F.col("layout"))
    rows = F.when(readable_ok, F.coalesce(F.col("player_rows"), F.lit(0)))
    reason = (
        F.when(~readable_ok, F.lit("unreadable_file"))
        .when(F.coalesce(layout, F.lit("unknown")) == "unknown", F.lit("unknown_layout"))
        .when(rows == 0, F.lit("no_players"))
    )
    return joined.select(
        "event_id", "volley_station_match_id", "report", layout.alias("layout"),
        reason.alias("reject_reason"), F.when(reason.isNull(), F.col("checksum_ok")).alias("checksum_ok"),
        rows.cast("bigint").alias("player_rows"),
    )


def trusted_rows(boxscores: DataFrame, matches: DataFrame) -> DataFrame:
    """Player rows of matches whose report passed the checksum (a semi join to ``matches``)."""
    ok = matches.where("checksum_ok").select("schedule_event_id")
    return boxscores.join(ok, "schedule_event_id", "left_semi")


def row_identity_failures(boxscores: DataFrame, pct_tolerance: float = 0.5) -> DataFrame:
    """Player rows whose printed numbers disagree with their own counts.

    ``kill_pct``: printed kill percentage against 100 * kills / attempts,
    checked when both are printed and attempts > 0, tolerance in percentage
    points.  ``points``: printed points against kills + aces + blocks, with
    unprinted addends as 0.
    """
    kills0 = F.coalesce(F.col("kills"), F.lit(0.0))
    derived_pct = F.try_divide(100.0 * kills0, F.col("attack_attempts"))
    pct_bad = F.col("kill_pct").isNotNull() & (F.col("attack_attempts") > 0) & (
        F.abs(F.col("kill_pct") - derived_pct) > pct_tolerance)
    derived_pts = kills0 + F.coalesce(F.col("service_aces"), F.lit(0.0)) + F.coalesce(F.col("total_blocks"), F.lit(0.0))
    pts_bad = F.col("points").isNotNull() & (F.abs(F.col("points") - derived_pts) > 1e-9)
    keys = ["schedule_event_id", "volley_station_match_id", "team", "jersey", "player_name", "source_format"]
    checks = F.array(
        F.when(pct_bad, F.struct(F.lit("kill_pct").alias("check"), F.col("kill_pct").alias("printed"),
                                 derived_pct.alias("derived"))),
        F.when(pts_bad, F.struct(F.lit("points").alias("check"), F.col("points").alias("printed"),
                                 derived_pts.alias("derived"))),
    )
    return boxscores.select(*keys, F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("c")).select(
        *keys, "c.check", "c.printed", "c.derived"
    )
