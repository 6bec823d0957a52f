"""Pro volleyball jobs: schedule listing, report parsing, checks and loads."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from statline.operators import events as ev
from statline.operators import pro
from statline.operators.loads import append_parent_child, read_existing
from statline.operators.reports import (
    CURRENT, LEGACY, ParsedReports, ReportLayout, classify_pages, parse_reports, report_lines, sectioned_lines,
)
from statline.plans.games import VALID_PAYLOAD_SQL, whole_text_sql
from statline.session import new_run_dir, read_table, stage
from statline.sources.files import accepted_text, check_files
from statline.sources.payloads import landed


def _events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed events of the pages read, written once so later steps start from files."""
    return stage(spark, ev.completed_events(landed(spark, base_dir, "event_pages")), "events")


def _stager(spark: SparkSession, label: str):
    return lambda df: stage(spark, df, label)


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "report_pages").select("report_url", "page_no", "page_text")


def _parsed(spark: SparkSession, base_dir: str) -> ParsedReports:
    return parse_reports(_pages(spark, base_dir), ev.report_teams(_events(spark, base_dir)),
                         _stager(spark, "report-rows"))


# ---- listing ------------------------------------------------------------------

def scan_paged_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Completed events of every season, page by page up to the listing's last page."""
    return _events(spark, base_dir).select(*ev.EVENT_COLUMNS)


def scope_seasons(spark: SparkSession, base_dir: str, season: int | None = None) -> DataFrame:
    """Seasons a run covers: all landed seasons, or only ``season``."""
    return ev.scope_seasons(spark, read_table(spark, base_dir, "event_pages"), season)


def first_event_per_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """First event with a report link per match id, and how many such events share it."""
    first = ev.first_per_match(ev.with_report(_events(spark, base_dir)), count_col="events_for_match")
    return first.select("volley_station_match_id", "event_id", F.col("events_for_match").cast("bigint"))


def filter_eligible_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events that may be loaded: report link, first per match, both team names present."""
    return ev.eligible_events(_events(spark, base_dir)).select(
        "event_id", "volley_station_match_id", "team1", "team2", "report"
    )


def anti_join_loaded_matches(spark: SparkSession, base_dir: str, cutoff: str | None = None) -> DataFrame:
    """Events from ``cutoff`` on whose match id is not among those of earlier events.

    Every event of every valid page counts.  NULL match ids equal each
    other.  Without ``cutoff`` the midpoint of the events' time span is used.
    """
    pages = landed(spark, base_dir, "event_pages")
    events = pages.select(F.explode("doc.data").alias("e")).select(
        F.col("e.id").try_cast("bigint").alias("event_id"),
        F.col("e.volley_station_match_id").try_cast("bigint").alias("volley_station_match_id"),
        F.col("e.start_datetime").try_cast("timestamp").alias("game_date"),
    )
    if cutoff is None:
        span = events.agg(F.min("game_date").alias("lo"), F.max("game_date").alias("hi"))
        cut = span.select(
            F.timestamp_seconds(
                F.floor((F.unix_timestamp("lo") + F.unix_timestamp("hi")) / 2)
            ).alias("c")
        ).first()["c"]
    else:
        cut = cutoff
    cut_col = F.lit(cut).cast("timestamp")
    loaded = events.where(F.col("game_date") < cut_col)
    batch = events.where(F.col("game_date") >= cut_col)
    return ev.unloaded_events(batch, loaded).select("event_id", "volley_station_match_id", "game_date")


# ---- files and text -------------------------------------------------------------

def check_report_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept real report files of the declared length; reject error pages and truncated downloads."""
    return check_files(read_table(spark, base_dir, "report_files"))


def extract_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of each accepted report file that gave pages."""
    texts, _ = accepted_text(read_table(spark, base_dir, "report_files"), _pages(spark, base_dir))
    return texts


def unreadable_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted report files that gave no text."""
    _, unreadable = accepted_text(read_table(spark, base_dir, "report_files"), _pages(spark, base_dir))
    return unreadable


def classify_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout of each report text: ``new``, ``legacy`` or ``unknown``."""
    return classify_pages(_pages(spark, base_dir))


# ---- line plan --------------------------------------------------------------------

def _sectioned(spark: SparkSession, base_dir: str) -> DataFrame:
    return sectioned_lines(report_lines(_pages(spark, base_dir), ev.report_teams(_events(spark, base_dir))))


def assign_report_sections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each line at or after the first team header, with the team of the last header above it."""
    return _sectioned(spark, base_dir).where(F.col("team").isNotNull()).select(
        "report_url", "line_no", "team", F.col("header").isNotNull().alias("is_header")
    )


def cut_report_footer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report, its layout and how many lines come before the footer."""
    return _sectioned(spark, base_dir).groupBy("report_url", "layout").agg(
        F.count_if(~F.col("in_footer")).cast("bigint").alias("kept_lines")
    )


def extract_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Printed team totals, one row per report, team and statistic; the last total row per team wins."""
    parsed = _parsed(spark, base_dir)
    out = None
    for layout, totals in ((CURRENT, parsed.current_totals), (LEGACY, parsed.legacy_totals)):
        long = totals.unpivot(["report_url", "team", "line_no"], list(layout.stat_columns), "stat", "value")
        long = long.withColumn("layout", F.lit(layout.name))
        out = long if out is None else out.unionByName(long)
    return out.select("report_url", "layout", "team", "line_no", "stat", "value")


def parse_current_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player rows of current-layout reports, 14 statistics each."""
    return _parsed(spark, base_dir).current_players


def parse_legacy_reports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player rows of legacy-layout reports, 16 statistics each."""
    return _parsed(spark, base_dir).legacy_players


def team_stat_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report and team: players and the sums of the checked statistics, one row per statistic."""
    parsed = _parsed(spark, base_dir)
    out = None
    for layout, players in ((CURRENT, parsed.current_players), (LEGACY, parsed.legacy_players)):
        sums = players.groupBy("report_url", "team").agg(
            F.count(F.lit(1)).cast("bigint").alias("players"),
            *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in layout.checked_columns],
        )
        long = sums.unpivot(["report_url", "team", "players"], list(layout.checked_columns), "stat", "summed")
        long = long.withColumn("layout", F.lit(layout.name))
        out = long if out is None else out.unionByName(long)
    return out.select("report_url", "layout", "team", "players", "stat", "summed")


def reconcile_report_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report, team and checked statistic: players' sum, printed total and whether they agree."""
    return _parsed(spark, base_dir).checks()


def checksum_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per report: whether every check of every team passes, and the teams found."""
    return _parsed(spark, base_dir).verdicts()


# ---- loads --------------------------------------------------------------------------

@dataclass
class ProBatch:
    """One load batch: eligible events, parsed reports and the rows they give."""

    eligible: DataFrame
    parsed: ParsedReports
    routes: DataFrame
    matches: DataFrame
    boxscores: DataFrame


def pro_batch(events: DataFrame, pages: DataFrame, files: DataFrame | None = None,
              loaded_ids: DataFrame | None = None,
              materialize: Callable[[DataFrame], DataFrame] | None = None) -> ProBatch:
    """Build the matches and player rows that a load would append.

    ``events`` are completed events with feed coordinates; ``loaded_ids``
    the match ids already in the target.  Eligibility runs before any report
    is parsed, so only reports that can load are read.  With ``files`` the
    integrity check decides which reports are readable; without it, a
    report is readable when it has pages.
    """
    eligible = ev.eligible_events(events, loaded_ids)
    if materialize is not None:
        eligible = materialize(eligible)
    teams = ev.report_teams(eligible)
    wanted = pages.join(teams.select("report_url"), "report_url", "left_semi")
    if files is not None:
        texts, _ = accepted_text(files, wanted)
        readable = texts.select("report_url")
        wanted = wanted.join(readable, "report_url", "left_semi")
    else:
        readable = wanted.select("report_url").distinct()
    parsed = parse_reports(wanted, teams, materialize)
    verdicts = parsed.verdicts()
    routes = pro.route_rejects(eligible, readable, parsed.layouts, parsed.player_counts(), verdicts)
    loadable = eligible.join(routes.where(F.col("reject_reason").isNull()).select("event_id"), "event_id", "left_semi")
    matches = pro.project_matches(loadable, verdicts)
    boxscores = pro.combine_boxscores(
        pro.project_box_current(loadable, parsed.current_players),
        pro.conform_box_legacy(loadable, parsed.legacy_players),
    )
    return ProBatch(eligible, parsed, routes, matches, boxscores)


def _batch(spark: SparkSession, base_dir: str, with_files: bool = False) -> ProBatch:
    files = read_table(spark, base_dir, "report_files") if with_files else None
    return pro_batch(_events(spark, base_dir), _pages(spark, base_dir), files,
                     materialize=_stager(spark, "pro-batch"))


def project_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match rows of every loadable event, 15 columns."""
    return _batch(spark, base_dir, with_files=True).matches


def project_box_current(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-layout player rows of loadable events, 25 columns."""
    b = _batch(spark, base_dir)
    loadable = b.eligible.join(b.routes.where("reject_reason IS NULL").select("event_id"), "event_id", "left_semi")
    return pro.project_box_current(loadable, b.parsed.current_players)


def conform_box_legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Legacy-layout player rows of loadable events in the shared schema."""
    b = _batch(spark, base_dir)
    loadable = b.eligible.join(b.routes.where("reject_reason IS NULL").select("event_id"), "event_id", "left_semi")
    return pro.conform_box_legacy(loadable, b.parsed.legacy_players)


def combine_pro_boxscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All loadable pro player rows of both layouts in one table."""
    return _batch(spark, base_dir).boxscores


def route_report_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per eligible event: the reason it is skipped, or NULL with its checksum flag."""
    return _batch(spark, base_dir, with_files=True).routes


def trusted_player_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Player rows of matches whose report passed the checksum."""
    b = _batch(spark, base_dir)
    return pro.trusted_rows(b.boxscores, b.matches)


def checksum_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean and flagged matches per layout; failing statistics with least and greatest difference.

    One row per layout and failing statistic (``stat`` NULL when a layout
    has no failures), with the layout's clean and flagged match counts.
    """
    b = _batch(spark, base_dir)
    counts = b.matches.groupBy(F.col("source_format").alias("layout")).agg(
        F.count_if("checksum_ok").cast("bigint").alias("clean_matches"),
        F.count_if(~F.col("checksum_ok")).cast("bigint").alias("flagged_matches"),
    )
    loaded_reports = b.eligible.join(b.routes.where("reject_reason IS NULL").select("event_id"), "event_id",
                                     "left_semi").select(F.col("report").alias("report_url"))
    fails = b.parsed.checks().join(loaded_reports, "report_url", "left_semi").where(~F.col("match"))
    diff = F.col("summed") - F.col("expected")
    per_stat = fails.groupBy("layout", "stat").agg(
        F.count(F.lit(1)).cast("bigint").alias("failing_checks"),
        F.min(diff).alias("min_difference"),
        F.max(diff).alias("max_difference"),
    )
    return counts.join(per_stat, "layout", "left").select(
        "layout", "clean_matches", "flagged_matches", "stat", "failing_checks", "min_difference", "max_difference"
    )


def kills_leaderboard(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` pro players by name and team by total kills over all loaded box scores."""
    box = _batch(spark, base_dir).boxscores
    totals = box.groupBy("player_name", "team").agg(F.sum("kills").alias("kills"))
    return totals.orderBy(F.desc_nulls_last("kills"), "player_name", "team").limit(k)


def match_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top scorer of each team in each match by points; ties are kept."""
    box = _batch(spark, base_dir).boxscores.where(F.col("points").isNotNull())
    w = Window.partitionBy("schedule_event_id", "team").orderBy(F.desc("points"))
    return box.withColumn("_r", F.rank().over(w)).where("_r = 1").select(
        "schedule_event_id", "volley_station_match_id", "team", "jersey", "player_name", "points", "source_format"
    )


def row_identity_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pro player rows whose kill percentage or points disagree with their own counts."""
    return pro.row_identity_failures(_batch(spark, base_dir).boxscores)



def report_backfill_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: events listed, with a report link, eligible, loaded, skipped per reason, checksum-clean.

    The figures an operator reconciles after a report backfill: every
    listed event is accounted for, and ``loaded`` splits into clean and
    flagged matches.
    """
    events = _events(spark, base_dir)
    b = _batch(spark, base_dir, with_files=True)
    has_report = F.col("report").isNotNull() & (F.col("report") != "")
    listed = events.groupBy("season_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("events_listed"),
        F.count_if(has_report).cast("bigint").alias("with_report"),
    )
    loaded = F.col("reject_reason").isNull()
    routed = b.routes.join(b.eligible.select("event_id", "season_id"), "event_id")
    per = routed.groupBy("season_id").agg(
        F.count(F.lit(1)).alias("eligible"),
        F.count_if(loaded).alias("loaded"),
        F.count_if(F.col("reject_reason") == "unreadable_file").alias("unreadable_file"),
        F.count_if(F.col("reject_reason") == "unknown_layout").alias("unknown_layout"),
        F.count_if(F.col("reject_reason") == "no_players").alias("no_players"),
        F.count_if(loaded & F.col("checksum_ok")).alias("checksum_clean"),
        F.count_if(loaded & ~F.col("checksum_ok")).alias("checksum_flagged"),
        F.sum(F.when(loaded, F.col("player_rows"))).alias("player_rows"),
    )
    counts = ["eligible", "loaded", "unreadable_file", "unknown_layout", "no_players", "checksum_clean",
              "checksum_flagged", "player_rows"]
    return listed.join(per, "season_id", "left").select(
        "season_id", "events_listed", "with_report",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
    )


# ---- table loads ----------------------------------------------------------------

def load_pro(spark: SparkSession, base_dir: str, root: str, season: int | None = None) -> ProBatch:
    """One pro volleyball run: new events and reports into ``<root>/matches`` and ``<root>/boxscores``.

    Already-loaded match ids come from the matches table (the record of
    what is loaded).  Player rows are written before match rows, so a
    crash between the two writes is healed by the next run.
    """
    events = _events(spark, base_dir)
    if season is not None:
        events = events.where(F.col("season_id") == int(season))
    matches_path, box_path = f"{root}/matches", f"{root}/boxscores"
    stored = read_existing(spark, matches_path)
    loaded_ids = stored.select("volley_station_match_id") if stored is not None else None
    batch = pro_batch(events, _pages(spark, base_dir), read_table(spark, base_dir, "report_files"), loaded_ids,
                      materialize=_stager(spark, "pro-batch"))
    append_parent_child(spark, batch.matches, batch.boxscores, matches_path, box_path, "volley_station_match_id")
    return batch


def load_pro_volleyball(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Outcome per eligible event of a load into empty (or given) tables.

    One row per event: its reject reason (NULL when loaded), checksum flag
    and the player rows stored for it.
    """
    root = root or new_run_dir(spark, "pro")
    batch = load_pro(spark, base_dir, root)
    routes = batch.routes.persist(StorageLevel.MEMORY_AND_DISK)
    stored = spark.read.parquet(f"{root}/boxscores").groupBy(
        F.col("schedule_event_id").alias("event_id")).agg(F.count(F.lit(1)).cast("bigint").alias("stored_rows")) \
        if _exists(spark, f"{root}/boxscores") else None
    out = routes if stored is None else routes.join(stored, "event_id", "left")
    if stored is None:
        out = out.withColumn("stored_rows", F.lit(None).cast("bigint"))
    return out.select("event_id", "volley_station_match_id", "report", "layout", "reject_reason", "checksum_ok",
                      F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"))


def _exists(spark: SparkSession, path: str) -> bool:
    return read_existing(spark, path) is not None


def append_matches_and_players(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Matches and their stored player rows after loading twice; the second run appends nothing."""
    root = root or new_run_dir(spark, "pro")
    load_pro(spark, base_dir, root)
    load_pro(spark, base_dir, root)
    matches = spark.read.parquet(f"{root}/matches")
    box = spark.read.parquet(f"{root}/boxscores").groupBy("schedule_event_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("player_rows"))
    return matches.join(box, "schedule_event_id", "left").select(
        "schedule_event_id", "volley_station_match_id", "checksum_ok", "source_format",
        F.coalesce("player_rows", F.lit(0)).cast("bigint").alias("player_rows"))


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------------

_PDF_OK_SQL = ("starts_with(hex(content), '255044462D') "
               "AND (declared_length IS NULL OR declared_length = octet_length(content))")

FILE_CHECKS_SQL = """
SELECT report_url, octet_length(content) AS size, reason IS NULL AS accepted, reason FROM (
  SELECT report_url, content,
         CASE WHEN NOT starts_with(hex(content), '255044462D') THEN 'not_pdf'
              WHEN declared_length IS NOT NULL AND declared_length <> octet_length(content) THEN 'truncated' END
         AS reason
  FROM report_files)
"""

_TEXTS_SQL = """
SELECT report_url, count(*) AS pages, string_agg(page_text, chr(10) ORDER BY page_no) AS text
FROM (SELECT DISTINCT report_url, page_no, page_text FROM report_pages {where}) GROUP BY report_url
"""

ACCEPTED_TEXTS_SQL = _TEXTS_SQL.format(
    where=f"WHERE report_url IN (SELECT report_url FROM report_files WHERE {_PDF_OK_SQL})")

LAYOUTS_SQL = f"""
SELECT report_url, CASE WHEN contains(text, 'Atts K E Eff K%') THEN 'new'
                        WHEN contains(text, 'Tot BP W-L') THEN 'legacy' ELSE 'unknown' END AS layout
FROM ({_TEXTS_SQL.format(where='')})
"""

SEASONS_SQL = """
SELECT season_id, row_number() OVER (ORDER BY season_id) - 1 AS season_pos
FROM (SELECT DISTINCT season_id FROM event_pages)
"""

# Pages read per season: page 1 up, stopping after a page without meta.last_page, after the
# last page, or before a missing page; then the completed events on them in feed order.
_PAGED_EVENTS_SQL = f"""
pages AS (
  SELECT season_id, page, payload, TRY_CAST(payload->'meta'->>'last_page' AS BIGINT) AS last_page FROM (
    SELECT *, row_number() OVER (PARTITION BY season_id, page ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM event_pages WHERE {VALID_PAYLOAD_SQL}) WHERE rn = 1),
ok AS (SELECT season_id, page FROM pages WHERE last_page IS NOT NULL AND page < last_page),
readable AS (
  SELECT p.* FROM pages p WHERE p.page >= 1 AND p.page - 1 =
    (SELECT count(*) FROM ok WHERE ok.season_id = p.season_id AND ok.page >= 1 AND ok.page < p.page)),
elements AS (
  SELECT season_id, page, i AS pos, TRY_CAST(payload->'data' AS JSON[])[i + 1] AS e
  FROM readable, range(len(coalesce(TRY_CAST(payload->'data' AS JSON[]), []))) t(i)),
events AS (
  SELECT season_id, page, pos, {whole_text_sql("e->>'id'")} AS event_id,
         {whole_text_sql("e->>'volley_station_match_id'")} AS volley_station_match_id,
         TRY_CAST(e->>'start_datetime' AS TIMESTAMPTZ) AS game_date, e->>'location' AS location,
         {whole_text_sql("e->>'first_team_id'")} AS first_team_id, e->>'first_team_name' AS first_team_name,
         {whole_text_sql("e->>'first_team_score'")} AS first_team_score,
         {whole_text_sql("e->>'second_team_id'")} AS second_team_id, e->>'second_team_name' AS second_team_name,
         {whole_text_sql("e->>'second_team_score'")} AS second_team_score,
         e->'volley_station_match'->>'report' AS report,
         {whole_text_sql("e->'volley_station_match'->>'won_set_home'")} AS won_set_home,
         {whole_text_sql("e->'volley_station_match'->>'won_set_guest'")} AS won_set_guest
  FROM elements WHERE (e->>'status') = 'completed'),
with_report AS (
  SELECT *, row_number() OVER (PARTITION BY volley_station_match_id ORDER BY season_id, page, pos) AS rn,
         count(*) OVER (PARTITION BY volley_station_match_id) AS n
  FROM events WHERE report IS NOT NULL AND report <> '')
"""

PAGED_EVENTS_SQL = f"WITH {_PAGED_EVENTS_SQL} SELECT * FROM events"

FIRST_EVENT_SQL = f"""
WITH {_PAGED_EVENTS_SQL}
SELECT volley_station_match_id, event_id, n AS events_for_match FROM with_report WHERE rn = 1
"""

ELIGIBLE_EVENTS_SQL = f"""
WITH {_PAGED_EVENTS_SQL},
stripped AS (
  SELECT event_id, volley_station_match_id, regexp_replace(first_team_name, '^No\\.\\s*\\d+\\s+', '') AS team1,
         regexp_replace(second_team_name, '^No\\.\\s*\\d+\\s+', '') AS team2, report
  FROM with_report WHERE rn = 1)
SELECT * FROM stripped WHERE team1 <> '' AND team2 <> ''
"""

UNLOADED_EVENTS_SQL = f"""
WITH ev AS (
  SELECT {whole_text_sql("e->>'id'")} AS event_id, {whole_text_sql("e->>'volley_station_match_id'")} AS mid,
         TRY_CAST(e->>'start_datetime' AS TIMESTAMPTZ) AS game_date
  FROM (SELECT unnest(TRY_CAST(payload->'data' AS JSON[])) AS e FROM event_pages WHERE {VALID_PAYLOAD_SQL})),
c AS (SELECT to_timestamp(floor((epoch(min(game_date)) + epoch(max(game_date))) / 2)) AS cutoff FROM ev)
SELECT event_id, mid AS volley_station_match_id, game_date FROM ev, c
WHERE game_date >= c.cutoff
  AND NOT EXISTS (SELECT 1 FROM ev l, c c2 WHERE l.game_date < c2.cutoff AND l.mid IS NOT DISTINCT FROM ev.mid)
"""

# Report line plan: the text of each report split into trimmed, numbered lines, with the
# layout, the seed-stripped team names of the first completed event linking to it, each
# line's header team and section, total rows and footer flags.

# White space as Python's str.strip sees it, for RE2 patterns.
_WS = r"[\pZ\t\n\x0b\f\r\x1c-\x1f\x{85}]"
_SEED_SQL = r"'^No\.\s*\d+\s+'"

_LINE_PLAN_SQL = f"""
{_PAGED_EVENTS_SQL},
report_teams AS (
  SELECT report AS report_url, regexp_replace(first_team_name, {_SEED_SQL}, '') AS team1,
         regexp_replace(second_team_name, {_SEED_SQL}, '') AS team2
  FROM (SELECT *, row_number() OVER (PARTITION BY report ORDER BY season_id, page, pos) AS k
        FROM events WHERE report IS NOT NULL) WHERE k = 1),
texts AS (
  SELECT report_url, string_agg(page_text, chr(10) ORDER BY page_no) AS text
  FROM (SELECT DISTINCT report_url, page_no, page_text FROM report_pages) GROUP BY report_url),
layouts AS (
  SELECT report_url, text, CASE WHEN contains(text, 'Atts K E Eff K%') THEN 'new'
                                WHEN contains(text, 'Tot BP W-L') THEN 'legacy' END AS layout
  FROM texts),
split AS (SELECT report_url, layout, string_split(text, chr(10)) AS parts FROM layouts WHERE layout IS NOT NULL),
raw_lines AS (
  SELECT report_url, layout, i AS pos, regexp_replace(parts[i], '^{_WS}+|{_WS}+$', '', 'g') AS line
  FROM split, range(1, len(parts) + 1) t(i)),
lines AS (
  SELECT r.report_url, r.layout, row_number() OVER (PARTITION BY r.report_url ORDER BY pos) AS line_no, r.line,
         t.team1, t.team2
  FROM raw_lines r LEFT JOIN report_teams t USING (report_url) WHERE r.line <> ''),
headed AS (
  SELECT *, CASE WHEN layout = 'new' THEN (CASE WHEN line = team1 THEN team1 WHEN line = team2 THEN team2 END)
                 ELSE (CASE WHEN line IN (team1, team1 || 'Set', team1 || ' Set') THEN team1
                            WHEN line IN (team2, team2 || 'Set', team2 || ' Set') THEN team2 END) END AS header
  FROM lines),
sectioned AS (
  SELECT *, last_value(header IGNORE NULLS) OVER (PARTITION BY report_url ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS team
  FROM headed),
flagged AS (
  SELECT *, header IS NULL AND team IS NOT NULL
              AND starts_with(line, CASE WHEN layout = 'new' THEN 'Team Total' ELSE 'Players total' END) AS is_total,
         bool_or(starts_with(line, 'Set Atts K E Eff SO% PS%')) OVER (PARTITION BY report_url ORDER BY line_no
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS past_current_footer
  FROM sectioned),
footed AS (
  SELECT *, CASE WHEN layout = 'new' THEN past_current_footer
                 ELSE coalesce(sum(CAST(is_total AS INTEGER)) OVER (PARTITION BY report_url ORDER BY line_no
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) >= 2 END AS in_footer
  FROM flagged)
"""


def _number_sql(layout: ReportLayout) -> str:
    """A report token as DOUBLE: outer parentheses (legacy) and one trailing % removed, then a decimal."""
    unwrap = "regexp_replace(x, '^[()]+|[()]+$', '', 'g')" if layout.strip_parentheses else "x"
    plain = f"regexp_replace({unwrap}, '%$', '')"
    return f"(CASE WHEN regexp_full_match({plain}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({plain} AS DOUBLE) END)"


def _layout_ctes(layout: ReportLayout) -> str:
    """CTEs ``players_<layout>`` and ``totals_<layout>``: player lines and each team's last total row,
    with their statistics aligned (last n tokens, left-padded with '.') and read as numbers."""
    name, n = layout.name, len(layout.stat_columns)
    dots = ", ".join(["'.'"] * n)
    repair = layout.repair_pattern.replace("'", "''")
    stats = ", ".join(f"list_transform(v, lambda x: {_number_sql(layout)})[{i + 1}] AS {c}"
                      for i, c in enumerate(layout.stat_columns))
    return f"""
    toks_{name} AS (
      SELECT report_url, line_no, team, is_total,
             string_split_regex(regexp_replace(line, '{repair}', '\\1 \\2', 'g'), '{_WS}+') AS t
      FROM footed WHERE layout = '{name}' AND team IS NOT NULL AND header IS NULL AND NOT in_footer),
    shaped_{name} AS (
      SELECT report_url, line_no, team, t, coalesce(t[2] = 'L', false) AS libero,
             CASE WHEN t[2] = 'L' THEN t[3:] ELSE t[2:] END AS rest
      FROM toks_{name} WHERE NOT is_total),
    players_{name} AS (
      SELECT report_url, line_no, team, t[1] AS jersey, libero, rest[1] AS last_name, rest[2] AS first_name,
             rest[2] || ' ' || rest[1] AS player_name, {stats}
      FROM (SELECT *, list_concat([{dots}], rest[3:])[-{n}:] AS v FROM shaped_{name})
      WHERE regexp_full_match(t[1], '[0-9]+') AND len(t) >= 2 AND NOT regexp_full_match(t[2], '[0-9]+')
        AND len(rest) >= 2 AND NOT regexp_matches(rest[1], '[0-9:]') AND NOT regexp_matches(rest[2], '[0-9:]')),
    totals_{name} AS (
      SELECT report_url, team, line_no, {stats}
      FROM (SELECT *, list_concat([{dots}], t[3:])[-{n}:] AS v,
                   row_number() OVER (PARTITION BY report_url, team ORDER BY line_no DESC) AS k
            FROM toks_{name} WHERE is_total) WHERE k = 1)
    """


_PLAYER_OUT = "report_url, line_no, team, jersey, libero, last_name, first_name, player_name"

CURRENT_PLAYER_LINES_SQL = f"""
WITH {_LINE_PLAN_SQL}, {_layout_ctes(CURRENT)}
SELECT {_PLAYER_OUT}, {", ".join(CURRENT.stat_columns)} FROM players_new
"""

LEGACY_PLAYER_LINES_SQL = f"""
WITH {_LINE_PLAN_SQL}, {_layout_ctes(LEGACY)}
SELECT {_PLAYER_OUT}, {", ".join(LEGACY.stat_columns)} FROM players_legacy
"""

_BOTH_LAYOUTS = f"{_LINE_PLAN_SQL}, {_layout_ctes(CURRENT)}, {_layout_ctes(LEGACY)}"


def _long_sql(table: str, keys: str, columns: tuple[str, ...], value: str) -> str:
    return " UNION ALL ".join(f"SELECT {keys}, '{c}' AS stat, {c} AS {value} FROM {table}" for c in columns)


CONTROL_TOTALS_SQL = f"""
WITH {_BOTH_LAYOUTS}
SELECT report_url, layout, team, line_no, stat, value FROM (
  SELECT *, 'new' AS layout FROM ({_long_sql('totals_new', 'report_url, team, line_no', CURRENT.stat_columns, 'value')})
  UNION ALL
  SELECT *, 'legacy' FROM ({_long_sql('totals_legacy', 'report_url, team, line_no', LEGACY.stat_columns, 'value')}))
"""


def _sums_cte(layout: ReportLayout) -> str:
    cols = ", ".join(f"coalesce(sum({c}), 0) AS {c}" for c in layout.checked_columns)
    return (f"sums_{layout.name} AS (SELECT report_url, team, count(*) AS players, {cols} "
            f"FROM players_{layout.name} GROUP BY report_url, team)")


_SUMS_CTES = f"{_sums_cte(CURRENT)}, {_sums_cte(LEGACY)}"

TEAM_SUMS_SQL = f"""
WITH {_BOTH_LAYOUTS}, {_SUMS_CTES}
SELECT report_url, 'new' AS layout, team, players, stat, summed
FROM ({_long_sql('sums_new', 'report_url, team, players', CURRENT.checked_columns, 'summed')})
UNION ALL
SELECT report_url, 'legacy', team, players, stat, summed
FROM ({_long_sql('sums_legacy', 'report_url, team, players', LEGACY.checked_columns, 'summed')})
"""


def _checks_sql(layout: ReportLayout) -> str:
    name = layout.name
    return f"""
    SELECT coalesce(s.report_url, t.report_url) AS report_url, '{name}' AS layout, coalesce(s.team, t.team) AS team,
           coalesce(s.stat, t.stat) AS stat, coalesce(s.summed, 0) AS summed,
           CASE WHEN t.report_url IS NOT NULL THEN coalesce(t.expected, 0) END AS expected,
           t.report_url IS NOT NULL AS total_row,
           coalesce(abs(coalesce(s.summed, 0) - CASE WHEN t.report_url IS NOT NULL THEN coalesce(t.expected, 0) END)
                    < 0.01, false) AS match
    FROM ({_long_sql(f'sums_{name}', 'report_url, team', layout.checked_columns, 'summed')}) s
    FULL OUTER JOIN ({_long_sql(f'totals_{name}', 'report_url, team', layout.checked_columns, 'expected')}) t
      ON s.report_url = t.report_url AND s.team = t.team AND s.stat = t.stat
    """


_CHECKS_CTE = f"checks AS ({_checks_sql(CURRENT)} UNION ALL {_checks_sql(LEGACY)})"

TOTALS_RECONCILIATION_SQL = f"""
WITH {_BOTH_LAYOUTS}, {_SUMS_CTES}, {_CHECKS_CTE}
SELECT * FROM checks
"""

REPORT_VERDICTS_SQL = f"""
WITH {_BOTH_LAYOUTS}, {_SUMS_CTES}, {_CHECKS_CTE},
per AS (SELECT report_url, bool_and(match) AS ok, count(DISTINCT team) AS teams,
               count(*) FILTER (WHERE NOT match) AS failed FROM checks GROUP BY report_url)
SELECT l.report_url, l.layout, coalesce(per.ok, true) AS checksum_ok, coalesce(per.teams, 0) AS teams_found,
       coalesce(per.failed, 0) AS failed_checks
FROM layouts l LEFT JOIN per USING (report_url) WHERE l.layout IS NOT NULL
"""

LINE_SECTIONS_SQL = f"""
WITH {_LINE_PLAN_SQL}
SELECT report_url, line_no, team, header IS NOT NULL AS is_header FROM sectioned WHERE team IS NOT NULL
"""

FOOTER_STARTS_SQL = f"""
WITH {_LINE_PLAN_SQL}
SELECT report_url, layout, count(*) FILTER (WHERE NOT in_footer) AS kept_lines FROM footed GROUP BY ALL
"""

# ---- one load batch in SQL: eligible events, readable reports, routes, matches, player rows ----

def _batch_plan_sql(with_files: bool) -> str:
    """Eligible events and the pages of their reports; with ``with_files`` only reports whose
    downloaded file passes the integrity check count as readable, else any report with pages."""
    files = f"AND report_url IN (SELECT report_url FROM report_files WHERE {_PDF_OK_SQL})" if with_files else ""
    sources = f"""
    eligible AS (
      SELECT * FROM (
        SELECT *, regexp_replace(first_team_name, {_SEED_SQL}, '') AS team1,
               regexp_replace(second_team_name, {_SEED_SQL}, '') AS team2
        FROM with_report WHERE rn = 1) WHERE team1 <> '' AND team2 <> ''),
    batch_pages AS (SELECT * FROM report_pages WHERE report_url IN (SELECT report FROM eligible) {files})
    """
    return (
        _LINE_PLAN_SQL.replace(f"{_PAGED_EVENTS_SQL},", f"{_PAGED_EVENTS_SQL}, {sources},", 1)
        .replace("FROM events WHERE report IS NOT NULL) WHERE k = 1", "FROM eligible) WHERE k = 1")
        .replace("FROM report_pages) GROUP BY report_url", "FROM batch_pages) GROUP BY report_url")
    )


_LEGACY_ONLY = ("points_break_points", "points_net_serve_attack", "reception_attempts", "reception_positive_pct",
                "reception_excellent_pct", "attack_blocked_by_opponent")
_BOX_KEYS_SQL = ("e.event_id AS schedule_event_id, e.volley_station_match_id, e.game_date, e.season_id, p.team, "
                 "p.jersey, p.libero, p.player_name, p.last_name, p.first_name")
_LEGACY_AS_SHARED_SQL = ", ".join(
    "CASE WHEN p.kills IS NOT NULL AND p.attack_attempts <> 0 THEN "
    "(p.kills - coalesce(p.attack_errors, 0)) / p.attack_attempts END AS hitting_percentage"
    if c == "hitting_percentage" else (f"CAST(NULL AS DOUBLE) AS {c}" if c in ("assists", "setting_errors",
                                                                              "good_passes", "digs") else f"p.{c}")
    for c in CURRENT.stat_columns)

def _batch_sql(with_files: bool) -> str:
    return f"""
{_batch_plan_sql(with_files)}, {_layout_ctes(CURRENT)}, {_layout_ctes(LEGACY)}, {_SUMS_CTES}, {_CHECKS_CTE},
per_report AS (SELECT report_url, bool_and(match) AS ok FROM checks GROUP BY report_url),
verdicts AS (SELECT l.report_url, l.layout, coalesce(per_report.ok, true) AS checksum_ok
             FROM layouts l LEFT JOIN per_report USING (report_url) WHERE l.layout IS NOT NULL),
counts AS (SELECT report_url, count(*) AS player_rows FROM (
             SELECT report_url FROM players_new UNION ALL SELECT report_url FROM players_legacy) GROUP BY report_url),
readable_reports AS (SELECT DISTINCT report_url FROM batch_pages),
routed AS (
  SELECT e.event_id, e.volley_station_match_id, e.report, r.report_url IS NOT NULL AS is_readable,
         coalesce(l.layout, 'unknown') AS lay, coalesce(c.player_rows, 0) AS n, v.checksum_ok AS verdict
  FROM eligible e LEFT JOIN readable_reports r ON r.report_url = e.report LEFT JOIN layouts l ON l.report_url = e.report
  LEFT JOIN counts c ON c.report_url = e.report LEFT JOIN verdicts v ON v.report_url = e.report),
routes AS (
  SELECT event_id, volley_station_match_id, report, CASE WHEN is_readable THEN lay END AS layout,
         CASE WHEN NOT is_readable THEN 'unreadable_file' WHEN lay = 'unknown' THEN 'unknown_layout'
              WHEN n = 0 THEN 'no_players' END AS reject_reason,
         CASE WHEN is_readable AND lay <> 'unknown' AND n > 0 THEN verdict END AS checksum_ok,
         CASE WHEN is_readable THEN n END AS player_rows
  FROM routed),
loadable AS (SELECT * FROM eligible WHERE event_id IN (SELECT event_id FROM routes WHERE reject_reason IS NULL)),
matches AS (
  SELECT e.event_id AS schedule_event_id, e.volley_station_match_id, e.season_id, e.game_date, e.location,
         e.first_team_id, e.first_team_name, e.first_team_score, e.second_team_id, e.second_team_name,
         e.second_team_score, e.won_set_home, e.won_set_guest, v.checksum_ok, v.layout AS source_format
  FROM loadable e JOIN verdicts v ON v.report_url = e.report),
box_new AS (
  SELECT {_BOX_KEYS_SQL}, 'new' AS source_format, {", ".join(f"p.{c}" for c in CURRENT.stat_columns)}
  FROM players_new p JOIN loadable e ON e.report = p.report_url),
box_legacy AS (
  SELECT {_BOX_KEYS_SQL}, 'legacy' AS source_format, {_LEGACY_AS_SHARED_SQL},
         {", ".join(f"p.{c}" for c in _LEGACY_ONLY)}
  FROM players_legacy p JOIN loadable e ON e.report = p.report_url),
boxscores AS (
  SELECT *, {", ".join(f"CAST(NULL AS DOUBLE) AS {c}" for c in _LEGACY_ONLY)} FROM box_new
  UNION ALL SELECT * FROM box_legacy)
"""


_CHECKED_BATCH_SQL = _batch_sql(with_files=True)
_PAGES_BATCH_SQL = _batch_sql(with_files=False)

# Jobs that read the report files check each file's integrity; the others take any report with pages.
LOADABLE_MATCHES_SQL = f"WITH {_CHECKED_BATCH_SQL} SELECT * FROM matches"
EVENT_ROUTES_SQL = f"WITH {_CHECKED_BATCH_SQL} SELECT * FROM routes"
LOADED_BOX_ROWS_SQL = f"WITH {_CHECKED_BATCH_SQL} SELECT * FROM boxscores"
CURRENT_BOX_ROWS_SQL = f"WITH {_PAGES_BATCH_SQL} SELECT * FROM box_new"
LEGACY_BOX_ROWS_SQL = f"WITH {_PAGES_BATCH_SQL} SELECT * FROM box_legacy"
ALL_BOX_ROWS_SQL = f"WITH {_PAGES_BATCH_SQL} SELECT * FROM boxscores"

CLEAN_MATCH_ROWS_SQL = f"""
WITH {_PAGES_BATCH_SQL}
SELECT * FROM boxscores WHERE schedule_event_id IN (SELECT schedule_event_id FROM matches WHERE checksum_ok)
"""

PRO_KILLS_LEADERS_SQL = f"""
WITH {_PAGES_BATCH_SQL}
SELECT player_name, team, sum(kills) AS kills FROM boxscores GROUP BY player_name, team
ORDER BY kills DESC NULLS LAST, player_name NULLS FIRST, team NULLS FIRST LIMIT 10
"""

TOP_SCORERS_SQL = f"""
WITH {_PAGES_BATCH_SQL}
SELECT schedule_event_id, volley_station_match_id, team, jersey, player_name, points, source_format FROM (
  SELECT *, rank() OVER (PARTITION BY schedule_event_id, team ORDER BY points DESC) AS r
  FROM boxscores WHERE points IS NOT NULL) WHERE r = 1
"""

STORED_PER_EVENT_SQL = f"""
WITH {_CHECKED_BATCH_SQL},
stored AS (SELECT schedule_event_id, count(*) AS n FROM boxscores GROUP BY schedule_event_id)
SELECT r.event_id, r.volley_station_match_id, r.report, r.layout, r.reject_reason, r.checksum_ok,
       coalesce(s.n, 0) AS stored_rows
FROM routes r LEFT JOIN stored s ON s.schedule_event_id = r.event_id
"""

MATCHES_WITH_PLAYER_COUNTS_SQL = f"""
WITH {_CHECKED_BATCH_SQL},
stored AS (SELECT schedule_event_id, count(*) AS n FROM boxscores GROUP BY schedule_event_id)
SELECT m.schedule_event_id, m.volley_station_match_id, m.checksum_ok, m.source_format,
       coalesce(s.n, 0) AS player_rows
FROM matches m LEFT JOIN stored s USING (schedule_event_id)
"""

CHECK_FAILURE_SUMMARY_SQL = f"""
WITH {_PAGES_BATCH_SQL},
per_layout AS (SELECT source_format AS layout, count(*) FILTER (WHERE checksum_ok) AS clean_matches,
                      count(*) FILTER (WHERE NOT checksum_ok) AS flagged_matches
               FROM matches GROUP BY source_format),
fails AS (SELECT layout, stat, count(*) AS failing_checks, min(summed - expected) AS min_difference,
                 max(summed - expected) AS max_difference
          FROM checks WHERE NOT match AND report_url IN (SELECT report FROM loadable) GROUP BY layout, stat)
SELECT p.layout, p.clean_matches, p.flagged_matches, f.stat, f.failing_checks, f.min_difference, f.max_difference
FROM per_layout p LEFT JOIN fails f USING (layout)
"""

PLAYER_IDENTITY_FAILURES_SQL = f"""
WITH {_PAGES_BATCH_SQL}
SELECT schedule_event_id, volley_station_match_id, team, jersey, player_name, source_format, 'kill_pct' AS "check",
       kill_pct AS printed, 100.0 * coalesce(kills, 0) / attack_attempts AS derived
FROM boxscores
WHERE kill_pct IS NOT NULL AND attack_attempts > 0 AND abs(kill_pct - 100.0 * coalesce(kills, 0) / attack_attempts) > 0.5
UNION ALL
SELECT schedule_event_id, volley_station_match_id, team, jersey, player_name, source_format, 'points',
       points, coalesce(kills, 0) + coalesce(service_aces, 0) + coalesce(total_blocks, 0)
FROM boxscores
WHERE points IS NOT NULL
  AND abs(points - (coalesce(kills, 0) + coalesce(service_aces, 0) + coalesce(total_blocks, 0))) > 1e-9
"""

SEASON_BACKFILL_SQL = f"""
WITH {_CHECKED_BATCH_SQL},
listed AS (SELECT season_id, count(*) AS events_listed,
                  count(*) FILTER (WHERE report IS NOT NULL AND report <> '') AS with_report
           FROM events GROUP BY season_id),
per AS (
  SELECT e.season_id, count(*) AS eligible, count(*) FILTER (WHERE r.reject_reason IS NULL) AS loaded,
         count(*) FILTER (WHERE r.reject_reason = 'unreadable_file') AS unreadable_file,
         count(*) FILTER (WHERE r.reject_reason = 'unknown_layout') AS unknown_layout,
         count(*) FILTER (WHERE r.reject_reason = 'no_players') AS no_players,
         count(*) FILTER (WHERE r.reject_reason IS NULL AND r.checksum_ok) AS checksum_clean,
         count(*) FILTER (WHERE r.reject_reason IS NULL AND NOT r.checksum_ok) AS checksum_flagged,
         sum(r.player_rows) FILTER (WHERE r.reject_reason IS NULL) AS player_rows
  FROM routes r JOIN eligible e USING (event_id) GROUP BY e.season_id)
SELECT l.season_id, l.events_listed, l.with_report, coalesce(p.eligible, 0) AS eligible,
       coalesce(p.loaded, 0) AS loaded, coalesce(p.unreadable_file, 0) AS unreadable_file,
       coalesce(p.unknown_layout, 0) AS unknown_layout, coalesce(p.no_players, 0) AS no_players,
       coalesce(p.checksum_clean, 0) AS checksum_clean, coalesce(p.checksum_flagged, 0) AS checksum_flagged,
       coalesce(p.player_rows, 0) AS player_rows
FROM listed l LEFT JOIN per p USING (season_id)
"""
