"""What the daily runs load: college games as soon as they are complete, and a kept record of every run.

A run of day r sees what landed by the end of r (UTC) and covers the game
dates of the three days before it.  All runs are worked out together, from
the day on which each game was first seen complete and the days on which its
boxscores landed; a job that runs every day gives the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.functions.json import is_json_object, variant_text
from statline.functions.numbers import to_whole
from statline.functions.text import full_name
from statline.operators import games, loads
from statline.operators.pitches import day_range, run_visibility
from statline.plans.college import NAME_SQL, whole_sql
from statline.plans.games import VALID_PAYLOAD_SQL
from statline.plans.runs import utc_day
from statline.session import new_run_dir, read_table, stage
from statline.sources.payloads import SCHEMAS, landed, parse_payloads

WINDOW = 3


def _landed_by(table: DataFrame, as_of: dt.date | None) -> DataFrame:
    return table if as_of is None else table.where(utc_day(F.col("fetched_at")) <= F.lit(as_of))


def completed_since(listings: DataFrame, keys: list[str]) -> DataFrame:
    """Per game (``keys``), the first day on which a landed schedule lists it as completed."""
    return listings.groupBy(*keys).agg(F.min(utc_day(F.col("fetched_at"))).alias("completed_on"))


def college_listings(spark: SparkSession, base_dir: str, division: str, as_of: dt.date | None = None) -> DataFrame:
    """Each time that a scoreboard lists a completed game: (sport, game_date, game_id, fetched_at)."""
    boards = _landed_by(landed(spark, base_dir, "college_scoreboards"), as_of).where(F.col("division") == division)
    listed = boards.select("sport", F.col("board_date").alias("game_date"), "fetched_at", F.explode("doc.games.game").alias("g"))
    return (listed.where(F.col("g.gameState").isin(*games.COLLEGE_FINAL_STATES))
            .select("sport", "game_date", variant_text(F.col("g.gameID")).alias("game_id"), "fetched_at").where("game_id is not null"))


def hockey_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each time that a schedule lists a completed game: (game_date, game_id, fetched_at)."""
    listed = landed(spark, base_dir, "rink_schedules").select(F.col("schedule_date").alias("game_date"), "fetched_at", F.explode("doc.games").alias("g"))
    return (listed.where(F.col("g.gameState").isin(*games.HOCKEY_FINAL_STATES))
            .select("game_date", variant_text(F.col("g.id")).alias("game_id"), "fetched_at").where("game_id is not null"))


def boxscores_seen(completed: DataFrame, boxscores: DataFrame, keys: list[str]) -> DataFrame:
    """The boxscore that each run sees of each completed game it covers.

    ``boxscores`` holds valid responses (game_id as text, payload_id,
    fetched_at).  Returns ``keys``, run_date and payload_id: that of the latest
    response landed by then, NULL if there is none.  A game has a row for each
    of the few runs that cover it.
    """
    first, last = F.greatest(F.date_add("game_date", 1), F.col("completed_on")), F.date_add("game_date", WINDOW)
    runs = completed.select(*keys, F.explode(F.when(first <= last, F.sequence(first, last))).alias("run_date"))
    versions = boxscores.select("game_id", "payload_id", "fetched_at", utc_day(F.col("fetched_at")).alias("seen_on"))
    seen = runs.join(versions, "game_id", "left").withColumn("visible", F.col("seen_on") <= F.col("run_date"))
    latest = F.max_by(F.when(F.col("visible"), F.col("payload_id")), F.when(F.col("visible"), F.struct("fetched_at", "payload_id")))
    return seen.groupBy(*keys, "run_date").agg(latest.alias("payload_id"))


def _valid_boxscores(table: DataFrame) -> DataFrame:
    return table.where(is_json_object(F.col("payload"))).select(F.col("game_id").cast("string").alias("game_id"), "payload_id", "fetched_at")


# ---- college games, skipped by game ------------------------------------------------

CAUGHT_UP_TYPES = ("sport STRING, game_date DATE, game_id STRING, loaded_on DATE, box_team_id STRING, player_name STRING, kills BIGINT")
GAME = ["sport", "game_date", "game_id"]


def catch_up_college(spark: SparkSession, base_dir: str, target: str, division: str = "d1", as_of: dt.date | None = None) -> loads.AppendReport:
    """Run all daily loads up to ``as_of`` (default: all that landed) that ``target`` doesn't hold yet.

    A game loads in the first run that covers its date, sees it completed and
    sees a boxscore, whatever else of that date is loaded, and never again.
    Completed games that no run loaded go to ``<target>-missed``, anew each
    time: (sport, game_date, game_id, completed_on).
    """
    completed = stage(spark, completed_since(college_listings(spark, base_dir, division, as_of), GAME), "completed-games")
    responses = _landed_by(read_table(spark, base_dir, "college_boxscores"), as_of)
    seen = boxscores_seen(completed, _valid_boxscores(responses), GAME).where("payload_id is not null")
    if as_of is not None:
        seen = seen.where(F.col("run_date") <= F.lit(as_of))
    chosen = stage(spark, seen.groupBy(*GAME).agg(F.min("run_date").alias("loaded_on"), F.min_by("payload_id", "run_date").alias("payload_id")), "games-to-load")

    bodies = parse_payloads(responses.select("payload_id", "payload").join(chosen, "payload_id"), SCHEMAS["college_boxscores"])
    boxes = bodies.select(*GAME, "loaded_on", F.explode("doc.teamBoxscore").alias("box"))
    players = boxes.select(*GAME, "loaded_on", variant_text(F.col("box.teamId")).alias("box_team_id"), F.explode("box.playerStats").alias("p"))
    rows = players.select(*GAME, "loaded_on", "box_team_id", full_name(F.col("p.firstName"), F.col("p.lastName")).alias("player_name"),
                          to_whole(F.col("p.kills")).alias("kills"))
    report = loads.append_new_keys(spark, rows, target, GAME, "game_date")
    completed.join(chosen, GAME, "left_anti").write.mode("overwrite").parquet(f"{target}-missed")
    return report


def catch_up_college_games(spark: SparkSession, base_dir: str, division: str = "d1", target: str | None = None) -> DataFrame:
    """Player rows of all college games that the daily runs have loaded, each game once."""
    target = target or new_run_dir(spark, "college-games")
    catch_up_college(spark, base_dir, target, division)
    return spark.read.schema(CAUGHT_UP_TYPES).parquet(target).select(*[c.split()[0] for c in CAUGHT_UP_TYPES.split(", ")])


# ---- the record of all daily runs ---------------------------------------------------

RECORD_TYPES = ("job STRING, run_date DATE, status STRING, rows_fetched BIGINT, rows_skipped BIGINT, rows_loaded BIGINT, missing_games BIGINT, "
                "games_without_boxscore ARRAY<STRING>")
_PLAYERS = "ARRAY<VARIANT>"
_RINK_SIDE = f"STRUCT<forwards: {_PLAYERS}, defense: {_PLAYERS}, goalies: {_PLAYERS}>"


def _players_in(arrays: list[Column]) -> Column:
    """How many players some arrays hold."""
    return sum((F.coalesce(F.size(F.filter(a, lambda p: p.isNotNull())), F.lit(0)) for a in arrays), F.lit(0)).cast("bigint")


def _hockey_players(table: DataFrame) -> DataFrame:
    docs = parse_payloads(table, f"playerByGameStats STRUCT<awayTeam: {_RINK_SIDE}, homeTeam: {_RINK_SIDE}>").where("valid")
    groups = [F.col(f"doc.playerByGameStats.{side}.{group}") for side in ("awayTeam", "homeTeam") for group in ("forwards", "defense", "goalies")]
    return docs.select("payload_id", _players_in(groups).alias("players"))


def _college_players(table: DataFrame) -> DataFrame:
    docs = parse_payloads(table, f"teamBoxscore ARRAY<STRUCT<playerStats: {_PLAYERS}>>").where("valid")
    return docs.select("payload_id", _players_in([F.flatten(F.array_compact("doc.teamBoxscore.playerStats"))]).alias("players"))


def _boxscore_runs(completed: DataFrame, table: DataFrame, players: DataFrame, job: Column) -> DataFrame:
    """(job, run_date, game_date, rows, missing): what each run finds for each date it covers."""
    keys = ["job", "game_date", "game_id"]
    seen = boxscores_seen(completed.withColumn("job", job), _valid_boxscores(table), keys).join(players, "payload_id", "left")
    return seen.groupBy("job", "run_date", "game_date").agg(
        F.coalesce(F.sum("players"), F.lit(0)).alias("rows"), F.collect_list(F.when(F.col("payload_id").isNull(), F.col("game_id"))).alias("missing"))


def daily_run_record(spark: SparkSession, base_dir: str, division: str = "d1") -> DataFrame:
    """One row for each daily run of four jobs: pitches, hockey, college-men and college-women.

    A run is ``failed`` if it needs boxscores that haven't landed (hockey),
    else ``loaded`` or ``empty``.  Rows of a date that an earlier run loaded
    are skipped.  ``games_without_boxscore`` names what was missing.
    """
    pitches = read_table(spark, base_dir, "pitch_log")
    lines = run_visibility(pitches.groupBy("game_date", "landed_date").agg(F.count("*").alias("rows")), WINDOW)
    found = lines.select(F.lit("pitches").alias("job"), F.col("as_of").alias("run_date"), "game_date", "rows", F.array().cast("array<string>").alias("missing"))
    rinks = read_table(spark, base_dir, "rink_boxscores")
    hockey = completed_since(hockey_listings(spark, base_dir), ["game_date", "game_id"])
    found = found.union(_boxscore_runs(hockey, rinks, _hockey_players(rinks), F.lit("hockey")))
    courts = read_table(spark, base_dir, "college_boxscores")
    college = completed_since(college_listings(spark, base_dir, division), GAME)
    found = found.union(_boxscore_runs(college, courts, _college_players(courts), F.replace("sport", F.lit("volleyball"), F.lit("college"))))

    # From here on there is a row for each job, run and date at most.
    per_run = found.groupBy("job", "run_date").agg(F.sort_array(F.flatten(F.collect_list("missing"))).alias("games_without_boxscore"))
    failed = (F.col("job") == "hockey") & (F.size("games_without_boxscore") > 0)
    per_run = stage(spark, per_run.withColumn("failed", failed), "runs")
    loading = found.select("job", "run_date", "game_date", "rows").join(per_run.where("not failed"), ["job", "run_date"]).where("rows > 0")
    loading = stage(spark, loading.select("job", "run_date", "game_date", "rows"), "run-dates")
    first = loading.groupBy("job", "game_date").agg(F.min("run_date").alias("first"))
    counts = loading.join(first, ["job", "game_date"]).groupBy("job", "run_date").agg(
        F.sum("rows").alias("fetched"), F.coalesce(F.sum(F.when(F.col("run_date") > F.col("first"), F.col("rows"))), F.lit(0)).alias("skipped"))

    calendar = None
    for jobs, table, day in ((["pitches"], pitches, "game_date"), (["hockey"], read_table(spark, base_dir, "rink_schedules"), "schedule_date"),
                             (["college-men", "college-women"], read_table(spark, base_dir, "college_scoreboards"), "board_date")):
        first_day, last_day = table.agg(F.min(day), F.max(day)).first()
        days = day_range(spark, F.date_add(F.lit(first_day).cast("date"), 1), F.date_add(F.lit(last_day).cast("date"), WINDOW), "run_date")
        days = days.select(F.explode(F.array(*map(F.lit, jobs))).alias("job"), "run_date")
        calendar = days if calendar is None else calendar.union(days)
    runs = calendar.join(per_run, ["job", "run_date"], "left").join(counts, ["job", "run_date"], "left")
    fetched, skipped = (F.coalesce(c, F.lit(0)).cast("bigint") for c in ("fetched", "skipped"))
    status = F.when(F.col("failed"), "failed").when(fetched > skipped, "loaded").otherwise("empty")
    missing = F.coalesce("games_without_boxscore", F.array().cast("array<string>"))
    return runs.select("job", "run_date", status.alias("status"), fetched.alias("rows_fetched"), skipped.alias("rows_skipped"),
                       (fetched - skipped).alias("rows_loaded"), F.size(missing).cast("bigint").alias("missing_games"), missing.alias("games_without_boxscore"))


def record_daily_loads(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The kept record of the daily loads, after adding the runs that it lacks."""
    target = target or new_run_dir(spark, "load-record")
    loads.append_new_keys(spark, daily_run_record(spark, base_dir), target, ["job", "run_date"], "job")
    names = [c.split()[0] for c in RECORD_TYPES.split(", ")]
    return spark.read.schema(RECORD_TYPES).parquet(target).select(*names[:-1])


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------------


def _day(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


_COLLEGE_DONE_SQL = f"""
SELECT sport, game_date, g->'game'->>'gameID' AS game_id, min(day) AS completed_on
FROM (SELECT sport, board_date AS game_date, {_day('fetched_at')} AS day, unnest(CAST(json_extract(payload, '$.games') AS JSON[])) AS g
      FROM college_scoreboards WHERE division = 'd1' AND {VALID_PAYLOAD_SQL})
WHERE (g->'game'->>'gameID') IS NOT NULL AND (g->'game'->>'gameState') = 'final' GROUP BY ALL
"""

CAUGHT_UP_GAMES_SQL = f"""
WITH done AS ({_COLLEGE_DONE_SQL}),
seen AS (
  SELECT d.*, d.game_date + CAST(k AS INTEGER) AS run, b.payload, row_number() OVER (
           PARTITION BY d.sport, d.game_date, d.game_id ORDER BY k, b.fetched_at DESC, b.payload_id DESC) AS rn
  FROM done d, range(1, 4) t(k), (SELECT * FROM college_boxscores WHERE {VALID_PAYLOAD_SQL}) b
  WHERE b.game_id = d.game_id AND d.completed_on <= d.game_date + CAST(k AS INTEGER) AND {_day('b.fetched_at')} <= d.game_date + CAST(k AS INTEGER)),
boxes AS (SELECT *, unnest(TRY_CAST(payload->'teamBoxscore' AS JSON[])) AS box FROM seen WHERE rn = 1),
players AS (SELECT *, unnest(TRY_CAST(box->'playerStats' AS JSON[])) AS p FROM boxes)
SELECT sport, game_date, game_id, CAST(run AS DATE) AS loaded_on, box->>'teamId' AS box_team_id, {NAME_SQL} AS player_name, {whole_sql('kills')} AS kills
FROM players
"""

_RINK_PLAYERS_SQL = " + ".join(f"coalesce(json_array_length(payload, '$.playerByGameStats.{side}.{group}'), 0)"
                               for side in ("awayTeam", "homeTeam") for group in ("forwards", "defense", "goalies"))

LOAD_RECORD_SQL = f"""
WITH done AS (
  SELECT 'hockey' AS job, game_date, g->>'id' AS game_id, min(day) AS completed_on
  FROM (SELECT schedule_date AS game_date, {_day('fetched_at')} AS day, unnest(CAST(json_extract(payload, '$.games') AS JSON[])) AS g
        FROM rink_schedules WHERE {VALID_PAYLOAD_SQL})
  WHERE (g->>'id') IS NOT NULL AND (g->>'gameState') IN ('OFF', 'FINAL', 'OFFICIAL') GROUP BY ALL
  UNION ALL SELECT replace(sport, 'volleyball', 'college'), game_date, game_id, completed_on FROM ({_COLLEGE_DONE_SQL})),
boxes AS (
  SELECT true AS rink, CAST(game_id AS VARCHAR) AS game_id, payload_id, fetched_at, {_RINK_PLAYERS_SQL} AS players
  FROM rink_boxscores WHERE {VALID_PAYLOAD_SQL}
  UNION ALL
  SELECT false, game_id, payload_id, fetched_at,
         coalesce(list_sum(list_transform(TRY_CAST(payload->'teamBoxscore' AS JSON[]), lambda b: coalesce(json_array_length(b, '$.playerStats'), 0))), 0)
  FROM college_boxscores WHERE {VALID_PAYLOAD_SQL}),
seen AS (
  SELECT d.job, d.game_date, d.game_id, d.game_date + CAST(k AS INTEGER) AS run_date, max_by(b.players, (b.fetched_at, b.payload_id)) AS players
  FROM (SELECT * FROM done, range(1, 4) t(k)) d LEFT JOIN boxes b
    ON b.game_id = d.game_id AND b.rink = (d.job = 'hockey') AND {_day('b.fetched_at')} <= d.game_date + CAST(k AS INTEGER)
  WHERE d.completed_on <= d.game_date + CAST(k AS INTEGER) GROUP BY ALL),
found AS (
  SELECT job, run_date, game_date, coalesce(sum(players), 0) AS rows, count(*) - count(players) AS missing FROM seen GROUP BY ALL
  UNION ALL
  SELECT 'pitches', game_date + CAST(k AS INTEGER), game_date, count(*), 0 FROM pitch_log, range(1, 4) t(k)
  WHERE landed_date <= game_date + CAST(k AS INTEGER) GROUP BY ALL),
runs AS (SELECT job, run_date, sum(missing) AS missing, job = 'hockey' AND sum(missing) > 0 AS failed FROM found GROUP BY job, run_date),
good AS (SELECT f.*, min(f.run_date) OVER (PARTITION BY f.job, f.game_date) AS first
         FROM found f JOIN runs r USING (job, run_date) WHERE NOT r.failed AND f.rows > 0),
counts AS (SELECT job, run_date, sum(rows) AS fetched, coalesce(sum(rows) FILTER (WHERE run_date > first), 0) AS skipped FROM good GROUP BY ALL),
spans AS (SELECT ['pitches'] AS jobs, min(game_date) AS lo, max(game_date) AS hi FROM pitch_log
          UNION ALL SELECT ['hockey'], min(schedule_date), max(schedule_date) FROM rink_schedules
          UNION ALL SELECT ['college-men', 'college-women'], min(board_date), max(board_date) FROM college_scoreboards),
calendar AS (SELECT unnest(jobs) AS job, run_date FROM (SELECT jobs, unnest(range(CAST(lo + 1 AS TIMESTAMP), CAST(hi + 4 AS TIMESTAMP), INTERVAL 1 DAY)) AS run_date FROM spans))
SELECT c.job, CAST(c.run_date AS DATE) AS run_date,
       CASE WHEN r.failed THEN 'failed' WHEN coalesce(n.fetched - n.skipped, 0) > 0 THEN 'loaded' ELSE 'empty' END AS status,
       CAST(coalesce(n.fetched, 0) AS BIGINT) AS rows_fetched, CAST(coalesce(n.skipped, 0) AS BIGINT) AS rows_skipped,
       CAST(coalesce(n.fetched - n.skipped, 0) AS BIGINT) AS rows_loaded, CAST(coalesce(r.missing, 0) AS BIGINT) AS missing_games
FROM calendar c LEFT JOIN runs r ON r.job = c.job AND r.run_date = c.run_date LEFT JOIN counts n ON n.job = c.job AND n.run_date = c.run_date
"""
