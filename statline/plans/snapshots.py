"""Season-statistics snapshot jobs: flattening, dated snapshot tables, latest views and trends."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.operators import loads
from statline.operators import snapshots as snap
from statline.plans.games import VALID_PAYLOAD_SQL, decimal_text_sql, whole_text_sql
from statline.session import new_run_dir, read_table, stage
from statline.sources.payloads import landed


def _payloads(spark: SparkSession, base_dir: str, valid_only: bool = True) -> DataFrame:
    return landed(spark, base_dir, "stat_payloads", valid_only)


def flatten_player_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per player split of the valid responses, open statistics kept as a text map."""
    return snap.player_splits(_payloads(spark, base_dir).where(F.col("level") == "player"))


def flatten_team_splits(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per team split of the valid responses, open statistics kept as a text map."""
    return snap.team_splits(_payloads(spark, base_dir).where(F.col("level") == "team"))


def sanitize_stat_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean, unique column names for the statistic keys of each group and level."""
    keys = snap.splits(_payloads(spark, base_dir)).select(
        "stat_group", "level", F.explode(F.map_keys(F.col("s")["stat"])).alias("source_name")).distinct()
    return snap.name_columns(keys, ["stat_group", "level"])


def _batting(spark: SparkSession, base_dir: str, group: str = "hitting") -> DataFrame:
    p = _payloads(spark, base_dir).where((F.col("stat_group") == group) & (F.col("level") == "player"))
    return snap.player_splits(p)


def _newest_batting(spark: SparkSession, base_dir: str, group: str = "hitting") -> DataFrame:
    """The player rows of the greatest ``snapshot_date`` that has any.

    Looks at the days from the newest back, so that the responses of older
    days aren't parsed only to find that a newer one exists.
    """
    rows = _batting(spark, base_dir, group)
    days = read_table(spark, base_dir, "stat_payloads").where((F.col("stat_group") == group) & (F.col("level") == "player"))
    before = F.lit(True)
    while True:
        day = days.where(before).agg(F.max("snapshot_date")).first()[0]
        found = rows.where(F.col("snapshot_date") == F.lit(day))
        if day is None or not found.isEmpty():
            return found
        before = F.col("snapshot_date") < F.lit(day)


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batting rows at the table-wide latest snapshot date (not each player's latest row)."""
    return _newest_batting(spark, base_dir).select(
        "player_id", "player_name", "team_id", "team_name", "snapshot_date")


def season_leaders(spark: SparkSession, base_dir: str, stat: str = "homeRuns", k: int = 10,
                   group: str = "hitting") -> DataFrame:
    """Top ``k`` players by one statistic in the latest snapshot of a stat group."""
    ranked = _newest_batting(spark, base_dir, group).select(
        "player_id", "player_name", snap.stat_value("stats", stat).alias("value")).where(F.col("value").isNotNull())
    top = ranked.orderBy(F.desc("value"), "player_id").limit(k)
    return top.select(F.row_number().over(Window.orderBy(F.desc("value"), "player_id")).cast("bigint").alias(
        "position"), "player_id", "player_name", "value")


def snapshot_trend(spark: SparkSession, base_dir: str, stat: str = "homeRuns", start=None, end=None) -> DataFrame:
    """A player's cumulative statistic across snapshots: change since the previous one and daily rank."""
    rows = _batting(spark, base_dir)
    if start is not None:
        rows = rows.where(F.col("snapshot_date") >= F.lit(start).cast("date"))
    if end is not None:
        rows = rows.where(F.col("snapshot_date") <= F.lit(end).cast("date"))
    per = rows.groupBy("player_id", "snapshot_date").agg(F.max(snap.stat_value("stats", stat)).alias("value"))
    by_player = Window.partitionBy("player_id").orderBy("snapshot_date")
    # ranks are worked out among a day's distinct values, which stay few however many players there are
    above = Window.partitionBy("snapshot_date").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = per.where(F.col("value").isNotNull()).groupBy("snapshot_date", "value").agg(F.count("*").alias("players")).select(
        "snapshot_date", "value", (F.coalesce(F.sum("players").over(above), F.lit(0)) + 1).alias("day_rank"))
    return per.join(ranks, ["snapshot_date", "value"], "left").select(
        "player_id", "snapshot_date", "value",
        (F.col("value") - F.lag("value").over(by_player)).alias("change"),
        "day_rank",
    )


# ---- snapshot tables ----------------------------------------------------------

SNAPSHOT_TABLES = {
    "batting": ("hitting", "player"),
    "pitching": ("pitching", "player"),
    "team_batting": ("hitting", "team"),
    "team_pitching": ("pitching", "team"),
}


def stored_column_names(spark: SparkSession, path: str, keys: list[str], fixed: tuple[str, ...]) -> dict[str, str]:
    """The column of each statistic key in the table at ``path``; new keys are added, known ones keep theirs.

    The names are kept in a small table beside the snapshots, written before
    any row that uses them.
    """
    kept = loads.read_existing(spark, f"{path}_columns")
    known = {} if kept is None else {r["statistic"]: r["column_name"] for r in kept.collect()}
    new = [key for key in keys if key not in known]
    added = dict(zip(new, snap.unique_column_names(new, taken=[*fixed, "snapshot_date", *known.values()])))
    if added:
        rows = spark.createDataFrame(list(added.items()), "statistic STRING, column_name STRING")
        rows.coalesce(1).write.mode("append").parquet(f"{path}_columns")
    return known | added


def wide_snapshot(spark: SparkSession, split_rows: DataFrame, fixed: tuple[str, ...], snapshot_date, path: str) -> DataFrame:
    """Splits as a wide table: fixed columns, one text column per statistic key, ``snapshot_date``.

    The key set is found with one small distinct job; names are cleaned,
    made unique ignoring case, and stay the same from day to day.  Values stay text so that a key whose
    values change kind between days never breaks the stored schema.
    """
    keys = sorted(
        (r["k"] for r in split_rows.select(F.explode(F.map_keys("stats")).alias("k")).distinct().collect()),
        key=lambda x: x.encode("utf-8"),
    )
    names = stored_column_names(spark, path, keys, fixed)
    return split_rows.select(
        *fixed, *[F.col("stats")[k].alias(names[k]) for k in keys],
        F.lit(snapshot_date).cast("date").alias("snapshot_date"),
    )


@dataclass
class SnapshotStatus:
    table_name: str
    snapshot_date: dt.date
    rows_written: int
    ok: bool
    error: str | None = None


class SnapshotRefreshFailed(RuntimeError):
    """At least one snapshot table could not be refreshed."""


def refresh_snapshots(spark: SparkSession, base_dir: str, root: str, snapshot_date=None,
                      strict: bool = False) -> list[SnapshotStatus]:
    """Replace one day's partition of the four snapshot tables under ``root``.

    A table whose responses for the day include an unreadable one is left
    alone and reported as failed; the others still run.  An empty batch
    leaves the stored day as it was.  Each table gets a ``<name>_latest``
    temporary view.  With ``strict`` the run raises at the end if any
    table failed.
    """
    payloads = _payloads(spark, base_dir, valid_only=False)
    if snapshot_date is None:
        snapshot_date = payloads.agg(F.max("snapshot_date")).first()[0]
    day = payloads.where(F.col("snapshot_date") == F.lit(snapshot_date).cast("date"))
    statuses = []
    for table, (group, level) in SNAPSHOT_TABLES.items():
        batch = day.where((F.col("stat_group") == group) & (F.col("level") == level))
        path = f"{root}/{table}"
        try:
            if batch.where(~F.col("valid")).limit(1).count():
                raise ValueError("unreadable payload")
            rows = snap.player_splits(batch) if level == "player" else snap.team_splits(batch)
            fixed = snap.PLAYER_FIXED if level == "player" else snap.TEAM_FIXED
            rows = stage(spark, rows, f"snapshot-{table}")
            n = rows.count()
            if n:
                wide = wide_snapshot(spark, rows, fixed, snapshot_date, path)
                existing = loads.read_existing(spark, path)
                if existing is not None:
                    wide = loads.conform(wide, existing.schema)
                loads.replace_partitions(wide, path, "snapshot_date")
            statuses.append(SnapshotStatus(table, snapshot_date, n, True))
        except Exception as exc:  # one table's failure must not stop the others
            statuses.append(SnapshotStatus(table, snapshot_date, 0, False, str(exc)))
        if loads.read_existing(spark, path) is not None:
            create_latest_view(spark, path, f"{table}_latest")
    if strict and not all(s.ok for s in statuses):
        raise SnapshotRefreshFailed([s for s in statuses if not s.ok])
    return statuses


def create_latest_view(spark: SparkSession, path: str, view: str) -> None:
    """A view of the rows at the table-wide greatest ``snapshot_date``."""
    spark.read.option("mergeSchema", "true").parquet(path).createOrReplaceTempView(f"{view}_all")
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {view} AS SELECT * FROM {view}_all "
        f"WHERE snapshot_date = (SELECT max(snapshot_date) FROM {view}_all)"
    )


def refresh_season_snapshots(spark: SparkSession, base_dir: str, snapshot_date=None,
                             root: str | None = None) -> DataFrame:
    """Status per snapshot table after refreshing one day (default: the latest landed day)."""
    root = root or new_run_dir(spark, "snapshots")
    statuses = refresh_snapshots(spark, base_dir, root, snapshot_date)
    return spark.createDataFrame(
        [(s.table_name, s.snapshot_date, s.rows_written, s.ok) for s in statuses],
        "table_name STRING, snapshot_date DATE, rows_written BIGINT, ok BOOLEAN",
    )


def load_batting_days(spark: SparkSession, base_dir: str, path: str) -> None:
    """Load every landed batting day, each replacing its stored day; unreadable days are skipped.

    Days only ever replace their own partition, so writing all readable
    days in one dynamic-overwrite job equals loading them one by one.
    """
    p = _payloads(spark, base_dir, valid_only=False).where(
        (F.col("stat_group") == "hitting") & (F.col("level") == "player"))
    readable_days = p.groupBy("snapshot_date").agg(F.bool_and("valid").alias("ok")).where("ok").select(
        "snapshot_date")
    rows = snap.player_splits(p.where("valid").join(readable_days, "snapshot_date", "left_semi"))
    loads.replace_partitions(rows.select("player_id", "player_name", "team_id", "snapshot_date"), path,
                             "snapshot_date")


def replace_snapshot(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """The batting snapshot table after loading every landed day into an empty table."""
    path = path or new_run_dir(spark, "batting")
    load_batting_days(spark, base_dir, path)
    schema = "snapshot_date DATE, player_id BIGINT, player_name STRING, team_id BIGINT"
    if loads.read_existing(spark, path) is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select("snapshot_date", "player_id", "player_name", "team_id")


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------------


def _splits_sql(where: str) -> str:
    """Splits of the first ``stats`` element of valid responses matching ``where``."""
    return f"""
    SELECT payload_id, stat_group, level, snapshot_date,
           unnest(TRY_CAST(payload->'stats'->0->'splits' AS JSON[])) AS s
    FROM stat_payloads WHERE {VALID_PAYLOAD_SQL} AND {where}
    """


def _stat_map_sql(fixed: tuple[str, ...]) -> str:
    names = ", ".join(f"'{f}'" for f in fixed)
    return (
        "map_from_entries(list_filter(list_transform(map_entries(TRY_CAST(s->'stat' AS MAP(VARCHAR, JSON))), "
        "lambda e: {'key': e.key, 'value': json_extract_string(e.value, '$')}), "
        f"lambda e: e.key NOT IN ({names})))"
    )


_PLAYER_FIELDS_SQL = f"""
{whole_text_sql("s->'player'->>'id'")} AS player_id, s->'player'->>'fullName' AS player_name,
{whole_text_sql("s->'team'->>'id'")} AS team_id, s->'team'->>'name' AS team_name
"""

PLAYER_SPLIT_ROWS_SQL = f"""
SELECT payload_id, stat_group, snapshot_date, {_PLAYER_FIELDS_SQL}, s->'league'->>'name' AS league_name,
       s->'position'->>'abbreviation' AS position, {whole_text_sql("s->>'rank'")} AS rank,
       {_stat_map_sql(snap.PLAYER_FIXED)} AS stats
FROM ({_splits_sql("level = 'player'")})
"""

TEAM_SPLIT_ROWS_SQL = f"""
SELECT payload_id, stat_group, snapshot_date, {whole_text_sql("s->'team'->>'id'")} AS team_id,
       s->'team'->>'name' AS team_name, {whole_text_sql("s->>'rank'")} AS rank,
       {_stat_map_sql(snap.TEAM_FIXED)} AS stats
FROM ({_splits_sql("level = 'team'")})
"""

_BATTING_SQL = _splits_sql("stat_group = 'hitting' AND level = 'player'")

LATEST_DAY_ROWS_SQL = f"""
WITH b AS ({_BATTING_SQL})
SELECT {_PLAYER_FIELDS_SQL}, snapshot_date FROM b WHERE snapshot_date = (SELECT max(snapshot_date) FROM b)
"""

HOME_RUN_LEADERS_SQL = f"""
WITH b AS ({_BATTING_SQL}),
v AS (SELECT {_PLAYER_FIELDS_SQL}, {decimal_text_sql("s->'stat'->>'homeRuns'")} AS value
      FROM b WHERE snapshot_date = (SELECT max(snapshot_date) FROM b))
SELECT row_number() OVER (ORDER BY value DESC, player_id) AS position, player_id, player_name, value
FROM v WHERE value IS NOT NULL ORDER BY value DESC, player_id LIMIT 10
"""

HOME_RUN_TREND_SQL = f"""
WITH b AS ({_BATTING_SQL}),
per AS (SELECT {whole_text_sql("s->'player'->>'id'")} AS player_id, snapshot_date,
               max({decimal_text_sql("s->'stat'->>'homeRuns'")}) AS value
        FROM b GROUP BY ALL)
SELECT player_id, snapshot_date, value,
       value - lag(value) OVER (PARTITION BY player_id ORDER BY snapshot_date) AS change,
       CASE WHEN value IS NOT NULL THEN 1 + (SELECT count(*) FROM per q
            WHERE q.snapshot_date = per.snapshot_date AND q.value > per.value) END AS day_rank
FROM per
"""

READABLE_DAY_ROWS_SQL = f"""
WITH days AS (SELECT snapshot_date FROM stat_payloads WHERE stat_group = 'hitting' AND level = 'player'
              GROUP BY snapshot_date HAVING bool_and(coalesce({VALID_PAYLOAD_SQL}, false)))
SELECT snapshot_date, {whole_text_sql("s->'player'->>'id'")} AS player_id, s->'player'->>'fullName' AS player_name,
       {whole_text_sql("s->'team'->>'id'")} AS team_id
FROM ({_BATTING_SQL}) WHERE snapshot_date IN (SELECT snapshot_date FROM days)
"""

REFRESH_STATUS_SQL = f"""
WITH d AS (SELECT max(snapshot_date) AS d FROM stat_payloads),
tables AS (SELECT * FROM (VALUES ('batting', 'hitting', 'player'), ('pitching', 'pitching', 'player'),
                                 ('team_batting', 'hitting', 'team'), ('team_pitching', 'pitching', 'team'))
           t(table_name, grp, lvl)),
per AS (
  SELECT stat_group, level, bool_or(NOT coalesce({VALID_PAYLOAD_SQL}, false)) AS bad,
         sum(CASE WHEN coalesce({VALID_PAYLOAD_SQL}, false)
             THEN len(coalesce(TRY_CAST(payload->'stats'->0->'splits' AS JSON[]), [])) ELSE 0 END) AS n
  FROM stat_payloads WHERE snapshot_date = (SELECT d FROM d) GROUP BY stat_group, level)
SELECT t.table_name, (SELECT d FROM d) AS snapshot_date,
       CASE WHEN coalesce(per.bad, false) THEN 0 ELSE coalesce(per.n, 0) END AS rows_written,
       NOT coalesce(per.bad, false) AS ok
FROM tables t LEFT JOIN per ON per.stat_group = t.grp AND per.level = t.lvl
"""

# Column names per stat group and level: keys in ascending binary order, each cleaned, then given the
# smallest suffix _1, _2, ... that keeps it unique ignoring case among the names assigned before it.
STAT_COLUMN_NAMES_SQL = f"""
WITH RECURSIVE
keys AS (
  SELECT DISTINCT stat_group, level, k AS source_name
  FROM (SELECT stat_group, level, unnest(json_keys(s->'stat')) AS k FROM ({_splits_sql("true")})
        WHERE json_type(s->'stat') = 'OBJECT')),
cleaned AS (
  SELECT *, CASE WHEN c = '' THEN '_' WHEN regexp_matches(c, '^[0-9]') THEN '_' || c ELSE c END AS base
  FROM (SELECT *, regexp_replace(source_name, '[^0-9a-zA-Z_]', '_', 'g') AS c FROM keys)),
ordered AS (SELECT *, row_number() OVER (PARTITION BY stat_group, level ORDER BY source_name) AS rn FROM cleaned),
assign AS (
  SELECT stat_group, level, rn, source_name, base AS column_name, [lower(base)] AS used FROM ordered WHERE rn = 1
  UNION ALL
  SELECT stat_group, level, rn, source_name, column_name, list_append(used, lower(column_name)) FROM (
    SELECT o.stat_group, o.level, o.rn, o.source_name, a.used,
           list_filter(list_prepend(o.base, list_transform(range(1, len(a.used) + 2),
                                                           lambda i: o.base || '_' || CAST(i AS VARCHAR))),
                       lambda c: NOT list_contains(a.used, lower(c)))[1] AS column_name
    FROM assign a JOIN ordered o ON o.stat_group = a.stat_group AND o.level = a.level AND o.rn = a.rn + 1))
SELECT stat_group, level, source_name, column_name FROM assign
"""
