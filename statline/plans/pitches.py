"""Pitch-line jobs: range scans, daily and backfill loads, audits and pitch analytics.

``pitch_log`` holds every pitch line as downloaded, with the day it was
published (``landed_date``).  Daily runs load the last few game dates of
published lines, skipping dates already loaded; backfills load an explicit
range.  Analytics count a line downloaded twice once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.operators import loads
from statline.operators.corrections import merge_newest
from statline.operators.pitches import PITCH_KEY, distinct_lines, day_range, first_load_run, lookback, row_fingerprint, \
    run_visibility, visible
from statline.session import new_run_dir, read_table, stage, unstage
from statline.sources.landing import read_csv_downloads

PITCH_COLUMNS = [
    "game_date", "game_pk", "at_bat_number", "pitch_number", "pitcher", "batter", "pitch_type", "release_speed",
    "spin_rate", "exit_velocity", "launch_angle", "arm_angle", "description", "events", "des", "inning", "balls",
    "strikes", "stand", "home_team", "away_team", "landed_date", "release_pos_x", "release_pos_z",
    "release_extension", "pfx_x", "pfx_z", "plate_x", "plate_z", "vx0", "vy0", "vz0", "ax", "ay", "az", "sz_top",
    "sz_bot", "spin_axis", "hit_distance", "estimated_woba",
]


_WHOLE = {"game_pk", "at_bat_number", "pitch_number", "pitcher", "batter", "inning", "balls", "strikes"}
_TEXT = {"pitch_type", "description", "events", "des", "stand", "home_team", "away_team"}
PITCH_TYPES = {c: "date" if c.endswith("_date") else "bigint" if c in _WHOLE else "string" if c in _TEXT else "double" for c in PITCH_COLUMNS}


def _pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pitch lines: the known columns first, then those that the feed has added since."""
    table = read_table(spark, base_dir, "pitch_log")
    return table.select(*PITCH_COLUMNS, *[c for c in table.columns if c not in PITCH_COLUMNS])


def _as_date(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def landed_midpoint(pitches: DataFrame) -> dt.date:
    """Default cutoff and run date: the middle day of the publication span."""
    row = pitches.agg(F.min("landed_date").alias("lo"), F.max("landed_date").alias("hi")).first()
    return row["lo"] + dt.timedelta(days=(row["hi"] - row["lo"]).days // 2)


def game_span(pitches: DataFrame) -> tuple[dt.date, dt.date]:
    """Default backfill range: the first to the last game date."""
    row = pitches.agg(F.min("game_date").alias("lo"), F.max("game_date").alias("hi")).first()
    return row["lo"], row["hi"]


def _range(start, end) -> tuple[dt.date, dt.date]:
    if (start is None) != (end is None):
        raise ValueError("give both start and end, or neither")
    return _as_date(start), _as_date(end)


def _read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """A table written by this job, with the batch's column order and types."""
    existing = loads.read_existing(spark, path)
    if existing is None:
        return spark.createDataFrame([], like.schema)
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)


# ---- scans and windows --------------------------------------------------------

def scan_pitch_date_range(spark: SparkSession, base_dir: str, start=None, end=None) -> DataFrame:
    """Pitch lines with ``start <= game_date <= end``, repeated lines kept, every column unchanged.

    Without a range the whole span of game dates is read.  The date filter
    reaches the Parquet scan as a pushed predicate.
    """
    p = _pitches(spark, base_dir)
    if start is None and end is None:
        start, end = game_span(p)
    start, end = _range(start, end)
    return p.where(F.col("game_date").between(F.lit(start), F.lit(end)))


def filter_lookback_days(spark: SparkSession, base_dir: str, as_of=None, n: int = 3) -> DataFrame:
    """Each day a run on ``as_of`` covers, with the pitch lines visible for it."""
    p = _pitches(spark, base_dir)
    as_of = _as_date(as_of) if as_of is not None else landed_midpoint(p)
    run = F.lit(as_of)
    days = day_range(spark, F.date_sub(run, n), F.date_sub(run, 1))
    counts = lookback(visible(p, run), run, n).groupBy(F.col("game_date").alias("day")).agg(
        F.count(F.lit(1)).alias("visible_rows"))
    return days.join(counts, "day", "left").select(
        "day", F.coalesce("visible_rows", F.lit(0)).cast("bigint").alias("visible_rows"))


def anti_join_loaded_dates(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """Lines published after ``cutoff`` whose game date no line published by then has."""
    p = _pitches(spark, base_dir)
    cut = F.lit(_as_date(cutoff) if cutoff is not None else landed_midpoint(p))
    target = p.where(F.col("landed_date") <= cut)
    batch = p.where(F.col("landed_date") > cut)
    return loads.skip_loaded_dates(batch, target, "game_date").select(*batch.columns)


def loaded_keys(spark: SparkSession, base_dir: str, cutoff=None) -> DataFrame:
    """Game dates of the lines published after ``cutoff`` that lines published by then already hold."""
    p = _pitches(spark, base_dir)
    cut = F.lit(_as_date(cutoff) if cutoff is not None else landed_midpoint(p))
    target = p.where(F.col("landed_date") <= cut).select("game_date")
    batch = p.where(F.col("landed_date") > cut).select("game_date")
    return target.distinct().join(F.broadcast(batch.distinct()), "game_date", "left_semi")


# ---- loads --------------------------------------------------------------------

def load_recent(spark: SparkSession, pitches: DataFrame, target: str, as_of, n: int = 3) -> loads.AppendReport:
    """Daily run on ``as_of``: append visible lines of the last ``n`` days, skipping loaded dates."""
    run = F.lit(_as_date(as_of))
    batch = lookback(visible(pitches, run), run, n)
    return loads.append_new_dates(spark, batch, target, "game_date")


def load_recent_pitches(spark: SparkSession, base_dir: str, as_of=None, n: int = 3,
                        target: str | None = None) -> DataFrame:
    """The lines a daily run appends to an empty (or given) date-partitioned pitch table."""
    p = _pitches(spark, base_dir)
    as_of = _as_date(as_of) if as_of is not None else landed_midpoint(p)
    target = target or new_run_dir(spark, "pitches")
    before = loads.read_existing(spark, target)
    load_recent(spark, p, target, as_of, n)
    after = _read_back(spark, target, p)
    if before is None:
        return after
    return after.exceptAll(after.limit(0).unionByName(before, allowMissingColumns=True))


def backfill(spark: SparkSession, pitches: DataFrame, target: str, start, end) -> loads.AppendReport:
    """Append lines with ``start <= game_date <= end`` whose date is not loaded yet."""
    start, end = _range(start, end)
    batch = pitches.where(F.col("game_date").between(F.lit(start), F.lit(end)))
    return loads.append_new_dates(spark, batch, target, "game_date")


def backfill_pitch_range(spark: SparkSession, base_dir: str, start=None, end=None,
                         target: str | None = None) -> DataFrame:
    """The lines a backfill of ``[start, end]`` appends to an empty (or given) pitch table."""
    p = _pitches(spark, base_dir)
    if start is None and end is None:
        start, end = game_span(p)
    target = target or new_run_dir(spark, "pitches")
    backfill(spark, p, target, start, end)
    return _read_back(spark, target, p)


def load_downloads(spark: SparkSession, folder: str, target: str, start=None, end=None) -> loads.AppendReport:
    """Append the lines of all CSV downloads in ``folder`` whose game date is not loaded yet.

    With ``start`` and ``end``, only game dates of that range.  Columns that
    the files have and the table lacks are added to it.  Each value that
    couldn't be read goes to ``<target>-unreadable`` as (game_date,
    source_file, column, text), and is NULL in the table.
    """
    lines = read_csv_downloads(spark, folder, PITCH_TYPES)
    if start is not None or end is not None:
        start, end = _range(start, end)
        lines = lines.where(F.col("game_date").between(F.lit(start), F.lit(end)))
    lines = stage(spark, lines, "pitch-downloads")  # so that the files are parsed once
    report = loads.append_new_dates(spark, lines.drop("source_file", "unreadable"), target, "game_date")
    if not report.refused:
        loaded = ~F.coalesce(F.col("game_date").isin(report.skipped_dates), F.lit(False))
        lost = lines.where(loaded & (F.size("unreadable") > 0)).select("game_date", "source_file", F.inline("unreadable"))
        loads.append_evolving(spark, lost, f"{target}-unreadable")
    unstage(spark, lines)
    return report


def stored_pitches(spark: SparkSession, target: str) -> DataFrame:
    """The stored pitch table: its known columns, then those that downloads have added."""
    known = spark.createDataFrame([], ", ".join(f"{c} {kind}" for c, kind in PITCH_TYPES.items()))
    existing = loads.read_existing(spark, target)
    return known if existing is None else known.unionByName(existing, allowMissingColumns=True)


def append_landed_files(spark: SparkSession, pitches: DataFrame, path: str,
                        optional: tuple[str, ...] = ("arm_angle",)) -> list[loads.AppendReport]:
    """Append each landing day's lines as one file batch, in publication order.

    A day whose ``optional`` column is empty throughout came from a file
    without that column and is appended without it.  Consecutive days whose
    batches have the table's exact schema are written in one append, which
    gives the same table as appending them one by one.
    """
    flags = pitches.groupBy("landed_date").agg(
        *[(F.count(c) > 0).alias(c) for c in optional]).orderBy("landed_date").collect()
    runs: list[tuple[tuple, list]] = []
    for row in flags:
        key = tuple(row[c] for c in optional)
        if runs and runs[-1][0] == key:
            runs[-1][1].append(row["landed_date"])
        else:
            runs.append((key, [row["landed_date"]]))
    reports = []
    for key, days in runs:
        dropped = [c for c, present in zip(optional, key) if not present]
        existing = loads.read_existing(spark, path)
        batch_cols = [c for c in pitches.columns if c not in dropped]
        same = existing is not None and all(
            existing.schema[c].dataType == pitches.schema[c].dataType for c in batch_cols if c in existing.columns)
        groups = [days] if existing is None or same else [[d] for d in days]
        for group in groups:
            batch = pitches.where(F.col("landed_date").between(F.lit(group[0]), F.lit(group[-1]))).drop(*dropped)
            reports.append(loads.append_evolving(spark, batch, path))
    return reports


def append_evolving(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The pitch table after appending every landing day's file in order; columns may grow."""
    p = _pitches(spark, base_dir)
    target = target or new_run_dir(spark, "pitches")
    append_landed_files(spark, p, target)
    return spark.read.option("mergeSchema", "true").parquet(target).select(*p.columns)


def append_new_dates(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The table after date-skipping appends of every landing day's batch in order.

    One job stands for the whole sequence: each date keeps the lines of its
    earliest landing day, then the usual date-skipping append runs, so a
    second run adds nothing.
    """
    p = _pitches(spark, base_dir)
    target = target or new_run_dir(spark, "pitches")
    loads.append_new_dates(spark, p, target, "game_date", order_col="landed_date")
    return _read_back(spark, target, p)


# ---- daily-run audits -----------------------------------------------------------

def merge_pitch_corrections(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The pitch table with each pitch once, in the version that landed last.

    Lines are merged in two batches, split at the middle landing date, as a
    first load and a later run would.
    """
    pitches = _pitches(spark, base_dir)
    target = target or new_run_dir(spark, "corrected-pitches")
    middle = F.lit(landed_midpoint(pitches))
    early = F.coalesce(F.col("landed_date") <= middle, F.lit(True))
    for batch in (pitches.where(early), pitches.where(~early)):
        merge_newest(spark, batch, target, PITCH_KEY, "landed_date", "game_date")
    return _read_back(spark, target, pitches)


def _day_counts(pitches: DataFrame) -> DataFrame:
    return pitches.groupBy("game_date", "landed_date").agg(F.count(F.lit(1)).alias("rows"))


def load_audit(spark: SparkSession, base_dir: str, window: int = 3) -> DataFrame:
    """Rows fetched, skipped and loaded, and the skipped dates, of every daily run.

    Runs happen on each day from the first to the last publication day,
    into a table that starts empty.  The whole sequence is computed at once
    from per-(game date, landing day) counts: no run loop.
    """
    p = _pitches(spark, base_dir)
    counts = _day_counts(p)
    span = p.agg(F.min("landed_date").alias("lo"), F.max("landed_date").alias("hi"))
    row = span.first()
    runs = day_range(spark, F.lit(row["lo"]), F.lit(row["hi"])).withColumnRenamed("day", "as_of")
    vis = run_visibility(counts, window).where(F.col("as_of") <= F.lit(row["hi"]))
    first = first_load_run(counts, window).select("game_date", "load_run")
    per = vis.join(first, "game_date", "left")
    skipped = F.col("as_of") > F.col("load_run")
    agg = per.groupBy("as_of").agg(
        F.sum("rows").alias("rows_fetched"),
        F.sum(F.when(skipped, F.col("rows")).otherwise(0)).alias("rows_skipped"),
        F.sort_array(F.collect_set(F.when(skipped, F.col("game_date")))).alias("skipped_dates"),
    )
    out = runs.join(agg, "as_of", "left")
    fetched = F.coalesce("rows_fetched", F.lit(0)).cast("bigint")
    skipped_rows = F.coalesce("rows_skipped", F.lit(0)).cast("bigint")
    return out.select(
        "as_of", fetched.alias("rows_fetched"), skipped_rows.alias("rows_skipped"),
        (fetched - skipped_rows).alias("rows_loaded"),
        F.coalesce("skipped_dates", F.array().cast("array<date>")).alias("skipped_dates"),
    )


def missing_game_days(spark: SparkSession, base_dir: str, window: int = 3) -> DataFrame:
    """Game days no daily run loads because none of their lines was published within ``window`` days."""
    p = _pitches(spark, base_dir)
    per = p.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("pitch_rows"),
        F.min("landed_date").alias("first_landed"),
    )
    return per.where(F.col("first_landed") > F.date_add("game_date", window)).select(
        "game_date", F.col("pitch_rows").cast("bigint"), "first_landed")



class MissedGameDays(RuntimeError):
    """Game days with pitches that no daily run loaded; they need a backfill."""

    def __init__(self, days: list):
        super().__init__(f"{len(days)} game days were never loaded and need a backfill: "
                         + ", ".join(str(d) for d in days))
        self.days = days


def alert_missing_game_days(spark: SparkSession, base_dir: str, window: int = 3) -> None:
    """Raise :class:`MissedGameDays` when any game day was published too late for the daily runs.

    Only the missed dates reach the Spark driver: at most one row per calendar day.
    """
    days = [r["game_date"] for r in missing_game_days(spark, base_dir, window).orderBy("game_date").collect()]
    if days:
        raise MissedGameDays(days)


def landing_lateness_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """How late each game day's lines were published."""
    p = _pitches(spark, base_dir)
    return p.groupBy("game_date").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("landed_date") == F.date_add("game_date", 1)).cast("bigint").alias("next_day_rows"),
        F.min("landed_date").alias("first_landed"),
        F.max("landed_date").alias("last_landed"),
        F.count_if(F.col("landed_date") > F.date_add("game_date", 3)).cast("bigint").alias("late_rows"),
    )


# ---- analytics ----------------------------------------------------------------

def duplicate_pitch_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games whose lines were downloaded more than once, with the extra copies."""
    p = _pitches(spark, base_dir)
    h1, h2 = row_fingerprint(p.columns)
    per_line = p.select(*PITCH_KEY, h1.alias("h1"), h2.alias("h2")).groupBy(*PITCH_KEY, "h1", "h2").agg(
        F.count(F.lit(1)).alias("n"))
    per_pitch = per_line.groupBy(*PITCH_KEY).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("lines"))
    per_game = per_pitch.groupBy("game_pk").agg(
        F.count(F.lit(1)).alias("pitches"),
        F.sum("rows").alias("rows"),
        F.sum("lines").alias("lines"),
        F.max("rows").alias("most"),
    )
    return per_game.where(F.col("most") > 1).select(
        "game_pk", F.col("pitches").cast("bigint"),
        (F.col("rows") - F.col("pitches")).cast("bigint").alias("extra_rows"),
        (F.col("rows") - F.col("lines")).cast("bigint").alias("exact_copies"),
    )


def pitcher_daily_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pitcher, day and pitch type: distinct pitches and their mean and top release speed."""
    lines = distinct_lines(_pitches(spark, base_dir), ["pitcher", "game_date", "pitch_type", "release_speed"])
    return lines.groupBy("pitcher", "game_date", "pitch_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("pitches"),
        F.avg("release_speed").alias("mean_speed"),
        F.max("release_speed").alias("max_speed"),
    )


def pitch_speed_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile release speed per pitch type (approximate, rank error 1/accuracy)."""
    lines = distinct_lines(_pitches(spark, base_dir), ["pitch_type", "release_speed"]).where(
        F.col("release_speed").isNotNull())
    q = lines.groupBy("pitch_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("values"),
        F.percentile_approx("release_speed", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select("pitch_type", "values", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p90"),
                    F.get("q", 2).alias("p99"))


def batter_exit_velocity_leaders(spark: SparkSession, base_dir: str, min_balls: int = 25, k: int = 20) -> DataFrame:
    """Top ``k`` batters by mean exit velocity among those with ``min_balls`` balls in play."""
    lines = distinct_lines(_pitches(spark, base_dir).where(F.col("exit_velocity").isNotNull()),
                           ["batter", "exit_velocity"])
    per = lines.groupBy("batter").agg(
        F.count(F.lit(1)).cast("bigint").alias("balls"),
        F.avg("exit_velocity").alias("mean_ev"),
        F.max("exit_velocity").alias("max_ev"),
    ).where(F.col("balls") >= min_balls)
    top = per.orderBy(F.desc("mean_ev"), "batter").limit(k)
    w = Window.orderBy(F.desc("mean_ev"), "batter")
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "batter", "balls", "mean_ev", "max_ev")


def approx_distinct_batters_per_pitcher(spark: SparkSession, base_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct batters per pitcher (HyperLogLog++, relative standard deviation ``rsd``).

    Sketches merge map-side, so the pitcher with a tenth of all rows is
    aggregated in parallel like any other.
    """
    p = _pitches(spark, base_dir)
    return p.groupBy("pitcher").agg(F.approx_count_distinct("batter", rsd).cast("bigint").alias("batters_faced_est"))



def pitch_movement_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pitcher and pitch type: pitches and the mean spin, break and release extension.

    The scouting view of the tracking measures.  A line downloaded twice
    counts once; each mean skips NULL measures and is NULL when none is
    left.  The hot pitcher's rows are combined map-side like any other.
    """
    measures = ["spin_rate", "pfx_x", "pfx_z", "release_extension"]
    lines = distinct_lines(_pitches(spark, base_dir), ["pitcher", "pitch_type", *measures])
    return lines.groupBy("pitcher", "pitch_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("pitches"),
        F.avg("spin_rate").alias("mean_spin_rate"),
        F.avg("pfx_x").alias("mean_horizontal_break"),
        F.avg("pfx_z").alias("mean_vertical_break"),
        F.avg("release_extension").alias("mean_extension"),
    )



# Pitch outcomes that count as strikes in a pitch count; every other described pitch is a ball.
STRIKE_DESCRIPTIONS = ("called_strike", "swinging_strike", "foul", "foul_tip", "hit_into_play")


def pitcher_inning_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per pitcher, game and inning: pitches, strikes, balls, batters faced, strikeouts and walks,
    with the pitcher's running pitch count through that inning of the game.

    A line downloaded twice counts once.  The running count is a window over
    one pitcher's innings of one game, so every window partition is a handful
    of rows however many pitches the busiest pitcher throws.
    """
    lines = distinct_lines(_pitches(spark, base_dir),
                           ["pitcher", "game_date", "inning", "batter", "description", "events"])
    strike = F.col("description").isin(*STRIKE_DESCRIPTIONS)
    per = lines.groupBy("pitcher", "game_pk", "game_date", "inning").agg(
        F.count(F.lit(1)).cast("bigint").alias("pitches"),
        F.count_if(strike).cast("bigint").alias("strikes"),
        F.count_if(F.col("description").isNotNull() & ~strike).cast("bigint").alias("balls"),
        F.count_if(F.col("events").isNotNull()).cast("bigint").alias("batters_faced"),
        F.count_if(F.col("events") == "strikeout").cast("bigint").alias("strikeouts"),
        F.count_if(F.col("events") == "walk").cast("bigint").alias("walks"),
    )
    # A range frame: rows of the same inning (a game listed under two dates) count together; an
    # unknown inning sorts last, so it carries the pitcher's whole game.
    game = Window.partitionBy("pitcher", "game_pk").orderBy(F.asc_nulls_last("inning")).rangeBetween(
        Window.unboundedPreceding, 0)
    return per.withColumn("game_pitches_through_inning", F.sum("pitches").over(game).cast("bigint"))


#: Events that end no plate appearance, and those that end one without an at-bat, as patterns.
NO_APPEARANCE = r"^(truncated_pa$|caught_stealing|pickoff|stolen_base)"
NO_AT_BAT = r"^(walk$|intent_walk$|hit_by_pitch$|catcher_interf$|sac_)"


def batter_game_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batter and game: appearances and hits, with the season's average to date and the current hitting streak.

    An at-bat's last pitch tells how it ended.  A line downloaded twice
    counts once.  The windows hold one at-bat's pitches, or one batter's
    games of a season.
    """
    lines = distinct_lines(_pitches(spark, base_dir), ["game_date", "batter", "events"])
    last_pitch = F.max("pitch_number").over(Window.partitionBy("game_pk", "at_bat_number"))
    ended = (lines.withColumn("last_pitch", last_pitch).where("pitch_number = last_pitch and events <> ''")
             .where(~F.col("events").rlike(NO_APPEARANCE)))
    event = F.col("events")
    games = ended.groupBy("batter", "game_pk").agg(
        F.min("game_date").alias("game_date"),
        F.count("*").alias("plate_appearances"),
        F.count_if(~event.rlike(NO_AT_BAT)).alias("at_bats"),
        F.count_if(event.isin("single", "double", "triple", "home_run")).alias("hits"),
        F.count_if(event == "home_run").alias("home_runs"),
        F.count_if(event.isin("walk", "intent_walk")).alias("walks"),
        F.count_if(event.startswith("strikeout")).alias("strikeouts"),
    ).withColumn("season", F.year("game_date"))
    season = Window.partitionBy("batter", "season").orderBy("game_date", "game_pk").rowsBetween(Window.unboundedPreceding, 0)
    streak = Window.partitionBy("batter", "season", "hitless").orderBy("game_date", "game_pk").rowsBetween(Window.unboundedPreceding, 0)
    return (games.withColumn("season_average", F.try_divide(F.sum("hits").over(season), F.sum("at_bats").over(season)))
            .withColumn("hitless", F.count_if(F.col("hits") == 0).over(season))
            .withColumn("hit_streak", F.count_if(F.col("hits") > 0).over(streak)).drop("season", "hitless"))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------------
# Each statement restates what one job returns with its default parameters, straight
# from the base tables, so tests can compare the Spark plan with an independent query.

# The default run date / cutoff: the middle day of the publication span.
_MIDPOINT_SQL = (
    "(SELECT CAST(min(landed_date) + CAST((max(landed_date) - min(landed_date)) // 2 AS INTEGER) AS DATE) "
    "FROM pitch_log)"
)

DATE_RANGE_SCAN_SQL = """
SELECT * FROM pitch_log
WHERE game_date BETWEEN (SELECT min(game_date) FROM pitch_log) AND (SELECT max(game_date) FROM pitch_log)
"""

LOOKBACK_DAYS_SQL = f"""
WITH run AS (SELECT {_MIDPOINT_SQL} AS as_of),
days AS (SELECT CAST(as_of - CAST(k AS INTEGER) AS DATE) AS day, as_of FROM run, range(1, 4) t(k))
SELECT day,
       (SELECT count(*) FROM pitch_log p WHERE p.game_date = days.day AND p.landed_date <= days.as_of) AS visible_rows
FROM days
"""

UNLOADED_BATCH_ROWS_SQL = f"""
WITH c AS (SELECT {_MIDPOINT_SQL} AS cutoff)
SELECT p.* FROM pitch_log p, c
WHERE p.landed_date > c.cutoff
  AND (p.game_date IS NULL OR p.game_date NOT IN (
       SELECT t.game_date FROM pitch_log t, c c2 WHERE t.landed_date <= c2.cutoff AND t.game_date IS NOT NULL))
"""

ALREADY_LOADED_DATES_SQL = f"""
WITH c AS (SELECT {_MIDPOINT_SQL} AS cutoff)
SELECT DISTINCT t.game_date FROM pitch_log t, c
WHERE t.landed_date <= c.cutoff AND t.game_date IS NOT NULL
  AND t.game_date IN (SELECT b.game_date FROM pitch_log b, c c2 WHERE b.landed_date > c2.cutoff)
"""

RECENT_LOAD_ROWS_SQL = f"""
WITH run AS (SELECT {_MIDPOINT_SQL} AS as_of)
SELECT p.* FROM pitch_log p, run
WHERE p.landed_date <= run.as_of AND p.game_date BETWEEN run.as_of - 3 AND run.as_of - 1
"""

BACKFILL_ROWS_SQL = DATE_RANGE_SCAN_SQL

ALL_PITCH_ROWS_SQL = "SELECT * FROM pitch_log"

FIRST_LANDING_ROWS_SQL = """
SELECT p.* FROM pitch_log p
WHERE p.game_date IS NULL
   OR p.landed_date = (SELECT min(q.landed_date) FROM pitch_log q WHERE q.game_date = p.game_date)
"""

NEWEST_VERSIONS_SQL = f"""
SELECT * FROM pitch_log
QUALIFY row_number() OVER (
    PARTITION BY game_pk, at_bat_number, pitch_number
    ORDER BY landed_date DESC NULLS LAST, {", ".join(f"{c} DESC NULLS LAST" for c in PITCH_COLUMNS)}) = 1
"""

DAILY_RUN_AUDIT_SQL = """
WITH bounds AS (SELECT min(landed_date) AS lo, max(landed_date) AS hi FROM pitch_log),
runs AS (SELECT CAST(lo + CAST(k AS INTEGER) AS DATE) AS as_of FROM bounds, range(0, (SELECT hi - lo + 1 FROM bounds)) t(k)),
fetched AS (
  SELECT r.as_of, p.game_date FROM runs r JOIN pitch_log p
    ON p.landed_date <= r.as_of AND p.game_date BETWEEN r.as_of - 3 AND r.as_of - 1),
fetched_days AS (SELECT DISTINCT as_of, game_date FROM fetched),
flags AS (
  SELECT fd.as_of, fd.game_date,
         EXISTS (SELECT 1 FROM fetched_days e WHERE e.game_date = fd.game_date AND e.as_of < fd.as_of) AS skipped
  FROM fetched_days fd)
SELECT r.as_of,
       count(f.game_date) AS rows_fetched,
       count(f.game_date) FILTER (WHERE fl.skipped) AS rows_skipped,
       count(f.game_date) FILTER (WHERE NOT fl.skipped) AS rows_loaded,
       coalesce(list_sort(list(DISTINCT f.game_date) FILTER (WHERE fl.skipped)), []::DATE[]) AS skipped_dates
FROM runs r
LEFT JOIN fetched f ON f.as_of = r.as_of
LEFT JOIN flags fl ON fl.as_of = f.as_of AND fl.game_date = f.game_date
GROUP BY r.as_of
"""

NEVER_LOADED_DAYS_SQL = """
SELECT game_date, count(*) AS pitch_rows, min(landed_date) AS first_landed
FROM pitch_log GROUP BY game_date
HAVING NOT bool_or(landed_date <= game_date + 3)
"""

LANDING_LATENESS_SQL = """
SELECT game_date, count(*) AS rows,
       count(*) FILTER (WHERE landed_date = game_date + 1) AS next_day_rows,
       min(landed_date) AS first_landed, max(landed_date) AS last_landed,
       count(*) FILTER (WHERE landed_date > game_date + 3) AS late_rows
FROM pitch_log GROUP BY game_date
"""

REPEATED_DOWNLOADS_SQL = """
WITH per_game AS (
  SELECT game_pk, count(*) AS n_rows, count(DISTINCT (at_bat_number, pitch_number)) AS pitches
  FROM pitch_log GROUP BY game_pk),
whole AS (SELECT game_pk, count(*) AS n_lines FROM (SELECT DISTINCT * FROM pitch_log) GROUP BY game_pk),
repeated AS (
  SELECT DISTINCT game_pk FROM pitch_log GROUP BY game_pk, at_bat_number, pitch_number HAVING count(*) > 1)
SELECT g.game_pk, g.pitches, g.n_rows - g.pitches AS extra_rows, g.n_rows - w.n_lines AS exact_copies
FROM per_game g JOIN whole w USING (game_pk) JOIN repeated USING (game_pk)
"""

DAILY_VELOCITY_SQL = """
SELECT pitcher, game_date, pitch_type, count(*) AS pitches,
       avg(release_speed) AS mean_speed, max(release_speed) AS max_speed
FROM (SELECT DISTINCT * FROM pitch_log)
GROUP BY pitcher, game_date, pitch_type
"""

EXIT_VELOCITY_LEADERS_SQL = """
WITH per AS (
  SELECT batter, count(*) AS balls, avg(exit_velocity) AS mean_ev, max(exit_velocity) AS max_ev
  FROM (SELECT DISTINCT * FROM pitch_log) WHERE exit_velocity IS NOT NULL
  GROUP BY batter HAVING count(*) >= 25)
SELECT row_number() OVER (ORDER BY mean_ev DESC, batter) AS position, batter, balls, mean_ev, max_ev
FROM per ORDER BY mean_ev DESC, batter LIMIT 20
"""

LATE_DAY_STREAM_ROWS_SQL = """
WITH bounds AS (SELECT max(landed_date) AS hi FROM pitch_log),
first AS (SELECT game_date, min(landed_date) AS fl FROM pitch_log GROUP BY game_date),
run AS (
  SELECT game_date, greatest(game_date + 1, fl) AS r FROM first, bounds
  WHERE greatest(game_date + 1, fl) <= game_date + 3 AND greatest(game_date + 1, fl) <= hi)
SELECT p.* FROM pitch_log p JOIN run USING (game_date) WHERE p.landed_date <= run.r
"""

MOVEMENT_PROFILE_SQL = """
SELECT pitcher, pitch_type, count(*) AS pitches, avg(spin_rate) AS mean_spin_rate,
       avg(pfx_x) AS mean_horizontal_break, avg(pfx_z) AS mean_vertical_break,
       avg(release_extension) AS mean_extension
FROM (SELECT DISTINCT * FROM pitch_log)
GROUP BY pitcher, pitch_type
"""

INNING_WORKLOAD_SQL = """
WITH per AS (
  SELECT pitcher, game_pk, game_date, inning, count(*) AS pitches,
         count(*) FILTER (WHERE description IN ('called_strike', 'swinging_strike', 'foul', 'foul_tip',
                                                'hit_into_play')) AS strikes,
         count(*) FILTER (WHERE description IS NOT NULL AND description NOT IN
                          ('called_strike', 'swinging_strike', 'foul', 'foul_tip', 'hit_into_play')) AS balls,
         count(events) AS batters_faced, count(*) FILTER (WHERE events = 'strikeout') AS strikeouts,
         count(*) FILTER (WHERE events = 'walk') AS walks
  FROM (SELECT DISTINCT * FROM pitch_log) GROUP BY pitcher, game_pk, game_date, inning)
SELECT *, (SELECT sum(q.pitches) FROM per q WHERE q.pitcher = per.pitcher AND q.game_pk = per.game_pk
           AND (per.inning IS NULL OR q.inning <= per.inning)) AS game_pitches_through_inning
FROM per
"""

BATTER_GAME_LOG_SQL = """
WITH last_pitches AS (
    SELECT * FROM (SELECT DISTINCT * FROM pitch_log)
    QUALIFY pitch_number = max(pitch_number) OVER (PARTITION BY game_pk, at_bat_number)
), games AS (
    SELECT batter, game_pk, min(game_date) AS game_date, count(*) AS plate_appearances,
           count(*) FILTER (WHERE events NOT IN ('walk', 'intent_walk', 'hit_by_pitch', 'catcher_interf')
                            AND NOT starts_with(events, 'sac_')) AS at_bats,
           count(*) FILTER (WHERE events IN ('single', 'double', 'triple', 'home_run')) AS hits,
           count(*) FILTER (WHERE events = 'home_run') AS home_runs,
           count(*) FILTER (WHERE events IN ('walk', 'intent_walk')) AS walks,
           count(*) FILTER (WHERE starts_with(events, 'strikeout')) AS strikeouts
    FROM last_pitches
    WHERE events NOT IN ('', 'truncated_pa') AND NOT starts_with(events, 'caught_stealing')
      AND NOT starts_with(events, 'pickoff') AND NOT starts_with(events, 'stolen_base')
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER season AS nth, sum(hits) OVER season / nullif(sum(at_bats) OVER season, 0) AS season_average
    FROM games
    WINDOW season AS (PARTITION BY batter, year(game_date) ORDER BY game_date, game_pk NULLS FIRST
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT batter, game_pk, game_date, plate_appearances, at_bats, hits, home_runs, walks, strikeouts, season_average,
       nth - coalesce(max(CASE WHEN hits = 0 THEN nth END) OVER (PARTITION BY batter, year(game_date) ORDER BY nth), 0) AS hit_streak
FROM numbered
"""
