"""Hockey jobs: player rows from boxscores, the daily load and player analytics."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.operators import games, loads
from statline.plans.games import HOCKEY_COMPLETED_SQL, hockey_boxscores, hockey_games, latest_valid_sql
from statline.session import new_run_dir


def flatten_skaters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Skater rows of every game's latest valid boxscore, 17 columns."""
    return games.flatten_skaters(hockey_boxscores(spark, base_dir))


def flatten_goalies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Goalie rows of every game's latest valid boxscore, 14 columns."""
    return games.flatten_goalies(hockey_boxscores(spark, base_dir))


def _completed_boxscores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest boxscores of completed games, each game once however many schedules list it."""
    done = hockey_games(spark, base_dir).select("game_id").distinct()
    return hockey_boxscores(spark, base_dir).join(done, "game_id", "left_semi")


def hockey_player_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per skater over all completed games: games played, goals, assists, points and shots."""
    rows = games.flatten_skaters(_completed_boxscores(spark, base_dir))
    return rows.groupBy("player_id").agg(
        F.countDistinct("game_id").cast("bigint").alias("games"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("goals", "assists", "points", "shots_on_goal")],
    )


def goalie_save_leaders(spark: SparkSession, base_dir: str, min_shots: int = 100, k: int = 10) -> DataFrame:
    """Top ``k`` goalies by save percentage with at least ``min_shots`` shots faced."""
    rows = games.flatten_goalies(_completed_boxscores(spark, base_dir))
    per = rows.groupBy("player_id").agg(
        F.countDistinct("game_id").cast("bigint").alias("games"),
        F.coalesce(F.sum("shots_against"), F.lit(0)).cast("bigint").alias("shots_against"),
        F.coalesce(F.sum("saves"), F.lit(0)).cast("bigint").alias("saves"),
    ).where(F.col("shots_against") >= min_shots).withColumn(
        "save_pct", F.try_divide("saves", "shots_against"))
    top = per.orderBy(F.desc("save_pct"), "player_id").limit(k)
    w = Window.orderBy(F.desc("save_pct"), "player_id")
    return top.select(F.row_number().over(w).cast("bigint").alias("position"), "player_id", "games",
                      "shots_against", "saves", "save_pct")



def hockey_team_game_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per completed game and side: goals and shots from the skaters, against the other side's goalies.

    Shots on goal should equal the opposing goalies' saves plus goals
    against; ``shots_agree`` flags the sides where the boxscore is not
    consistent with itself.  The opponent's figures come from a window over
    the game's two sides, so no self-join is needed.
    """
    rows = games.flatten_hockey_players(_completed_boxscores(spark, base_dir))
    skater = F.col("position_group") != "goalie"
    sides = rows.groupBy("game_id", "game_date", "team", "home_away").agg(
        F.count_if(skater).cast("bigint").alias("skaters"),
        F.coalesce(F.sum(F.when(skater, F.col("goals"))), F.lit(0)).cast("bigint").alias("goals"),
        F.coalesce(F.sum(F.when(skater, F.col("shots_on_goal"))), F.lit(0)).cast("bigint").alias("shots_on_goal"),
        F.coalesce(F.sum(F.when(~skater, F.col("saves"))), F.lit(0)).cast("bigint").alias("_saves"),
        F.coalesce(F.sum(F.when(~skater, F.col("goals_against"))), F.lit(0)).cast("bigint").alias("_against"),
    )
    game = Window.partitionBy("game_id")
    opp_saves = F.sum("_saves").over(game) - F.col("_saves")
    opp_against = F.sum("_against").over(game) - F.col("_against")
    return sides.select(
        "game_id", "game_date", "team", "home_away", "skaters", "goals", "shots_on_goal",
        opp_saves.cast("bigint").alias("opponent_saves"), opp_against.cast("bigint").alias("opponent_goals_against"),
        (F.col("shots_on_goal") == opp_saves + opp_against).alias("shots_agree"),
    )


# Feed fields watched for silent renames, per position group.
SKATER_FEED_FIELDS = ("goals", "assists", "points", "plusMinus", "pim", "sog", "hits", "blockedShots", "toi")
GOALIE_FEED_FIELDS = ("shotsAgainst", "saves", "goalsAgainst", "savePctg", "toi", "decision")


def null_column_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistic fields that are absent or NULL in every row of a day's skaters or goalies."""
    box = hockey_boxscores(spark, base_dir)
    out = None
    for group, arrays, fields in (
        ("skater", ("forwards", "defense"), SKATER_FEED_FIELDS),
        ("goalie", ("goalies",), GOALIE_FEED_FIELDS),
    ):
        players = [F.col(f"doc.playerByGameStats.{side}.{a}") for side in ("awayTeam", "homeTeam") for a in arrays]
        rows = box.select(games.payload_game_date().alias("game_date"),
                          F.explode(F.flatten(F.array(*[F.coalesce(p, F.array()) for p in players]))).alias("p"))
        counts = rows.groupBy("game_date").agg(*[F.count(F.col("p")[f]).alias(f) for f in fields])
        long = counts.unpivot(["game_date"], list(fields), "field", "present").where("present = 0")
        long = long.select("game_date", F.lit(group).alias("position_group"), "field")
        out = long if out is None else out.unionByName(long)
    return out


@dataclass
class HockeyLoad:
    """Outcome of one hockey load."""

    ok: bool
    missing_games: list
    report: loads.AppendReport | None


class MissingBoxscores(RuntimeError):
    """Completed games in the load range have no landed boxscore."""


def load_hockey(spark: SparkSession, base_dir: str, target: str, start=None, end=None, as_of=None,
                lookback: int = 3) -> HockeyLoad:
    """Load completed games of a date range (or of the lookback before ``as_of``) into ``target``.

    If any completed game lacks a boxscore, nothing is appended and the
    result names those games.  Otherwise one row per player is appended,
    partitioned by game date, skipping dates already loaded.
    """
    if as_of is not None:
        as_of = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
        start, end = as_of - dt.timedelta(days=lookback), as_of - dt.timedelta(days=1)
    elif (start is None) != (end is None):
        raise ValueError("give both start and end, or as_of")
    sched = hockey_games(spark, base_dir)
    if start is not None:
        sched = sched.where(F.col("game_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    box = hockey_boxscores(spark, base_dir)
    missing = sched.join(box.select("game_id"), "game_id", "left_anti").select("game_key").distinct()
    missing_ids = sorted(r["game_key"] for r in missing.collect())
    if missing_ids:
        return HockeyLoad(False, missing_ids, None)
    paired = sched.join(box, "game_id", "inner")
    rows = games.flatten_hockey_players(paired, F.col("game_date"))
    return HockeyLoad(True, [], loads.append_new_dates(spark, rows, target, "game_date"))


def load_hockey_boxscores(spark: SparkSession, base_dir: str, start=None, end=None, as_of=None,
                          target: str | None = None, strict: bool = False) -> DataFrame:
    """Rows a hockey load appends to an empty (or given) table; none when the run fails.

    With ``strict`` a failed run raises :class:`MissingBoxscores` naming the games.
    """
    target = target or new_run_dir(spark, "hockey")
    result = load_hockey(spark, base_dir, target, start, end, as_of)
    if not result.ok and strict:
        raise MissingBoxscores(f"completed games without a boxscore: {result.missing_games}")
    existing = loads.read_existing(spark, target)
    schema = ", ".join(f"{c} {t}" for c, t in HOCKEY_TYPES)
    if existing is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(target).select(*[c for c, _ in HOCKEY_TYPES])


HOCKEY_TYPES = [
    ("game_id", "BIGINT"), ("game_date", "DATE"), ("team", "STRING"), ("home_away", "STRING"),
    ("position_group", "STRING"), ("player_id", "BIGINT"), ("player_name", "STRING"), ("position", "STRING"),
    ("goals", "BIGINT"), ("assists", "BIGINT"), ("points", "BIGINT"), ("plus_minus", "BIGINT"),
    ("penalty_minutes", "BIGINT"), ("shots_on_goal", "BIGINT"), ("hits", "BIGINT"), ("blocked_shots", "BIGINT"),
    ("toi", "STRING"), ("shots_against", "BIGINT"), ("saves", "BIGINT"), ("goals_against", "BIGINT"),
    ("save_pctg", "DOUBLE"), ("decision", "STRING"),
]


# ---- reference SQL (DuckDB, over the landed tables as views) ---------------------



def _player_rows_sql(groups: list[tuple[str, str]]) -> str:
    """One row per player object of the named arrays (feed key, group name) of both sides."""
    parts = []
    for side, key in (("away", "awayTeam"), ("home", "homeTeam")):
        for array, group in groups:
            parts.append(
                f"SELECT game_id, CAST(payload->>'gameDate' AS DATE) AS game_date, payload->'{key}'->>'abbrev' AS team, "
                f"'{side}' AS home_away, '{group}' AS position_group, "
                f"unnest(CAST(payload->'playerByGameStats'->'{key}'->'{array}' AS JSON[])) AS p FROM latest")
    return " UNION ALL ".join(parts)


def _whole(field: str) -> str:
    return f"CASE WHEN json_type(p->'{field}') IN ('BIGINT', 'UBIGINT') THEN CAST(p->>'{field}' AS BIGINT) END"


_NAME = ("CASE json_type(p->'name') WHEN 'VARCHAR' THEN p->>'name' "
         "WHEN 'OBJECT' THEN p->'name'->>'default' END")

_SKATERS_SELECT = f"""
SELECT game_id, game_date, team, home_away, position_group, {_whole('playerId')} AS player_id, {_NAME} AS player_name,
       p->>'position' AS position, {_whole('goals')} AS goals, {_whole('assists')} AS assists,
       {_whole('points')} AS points, {_whole('plusMinus')} AS plus_minus, {_whole('pim')} AS penalty_minutes,
       {_whole('sog')} AS shots_on_goal, {_whole('hits')} AS hits, {_whole('blockedShots')} AS blocked_shots,
       p->>'toi' AS toi
"""

_GOALIES_SELECT = f"""
SELECT game_id, game_date, team, home_away, 'goalie' AS position_group, {_whole('playerId')} AS player_id,
       {_NAME} AS player_name, 'G' AS position, p->>'toi' AS toi, {_whole('shotsAgainst')} AS shots_against,
       {_whole('saves')} AS saves, {_whole('goalsAgainst')} AS goals_against,
       TRY_CAST(p->>'savePctg' AS DOUBLE) AS save_pctg, p->>'decision' AS decision
"""

SKATER_ROWS_SQL = f"""
WITH latest AS ({latest_valid_sql('rink_boxscores')})
{_SKATERS_SELECT} FROM ({_player_rows_sql([('forwards', 'forward'), ('defense', 'defense')])})
"""

GOALIE_ROWS_SQL = f"""
WITH latest AS ({latest_valid_sql('rink_boxscores')})
{_GOALIES_SELECT} FROM ({_player_rows_sql([('goalies', 'goalie')])})
"""

_COMPLETED_LATEST_SQL = f"""
latest AS (SELECT * FROM ({latest_valid_sql('rink_boxscores')})
           WHERE game_id IN (SELECT TRY_CAST(game_id AS BIGINT) FROM ({HOCKEY_COMPLETED_SQL})))
"""

SKATER_SEASON_TOTALS_SQL = f"""
WITH {_COMPLETED_LATEST_SQL},
rows AS ({_SKATERS_SELECT} FROM ({_player_rows_sql([('forwards', 'forward'), ('defense', 'defense')])}))
SELECT player_id, count(DISTINCT game_id) AS games, coalesce(sum(goals), 0) AS goals,
       coalesce(sum(assists), 0) AS assists, coalesce(sum(points), 0) AS points,
       coalesce(sum(shots_on_goal), 0) AS shots_on_goal
FROM rows GROUP BY player_id
"""

GOALIE_SAVE_LEADERS_SQL = f"""
WITH {_COMPLETED_LATEST_SQL},
rows AS ({_GOALIES_SELECT} FROM ({_player_rows_sql([('goalies', 'goalie')])})),
per AS (SELECT player_id, count(DISTINCT game_id) AS games, coalesce(sum(shots_against), 0) AS shots_against,
               coalesce(sum(saves), 0) AS saves
        FROM rows GROUP BY player_id HAVING coalesce(sum(shots_against), 0) >= 100)
SELECT row_number() OVER (ORDER BY saves / shots_against DESC, player_id) AS position, player_id, games,
       shots_against, saves, saves / shots_against AS save_pct
FROM per ORDER BY saves / shots_against DESC, player_id LIMIT 10
"""


def _all_null_sql(group: str, arrays: list[tuple[str, str]], fields: tuple[str, ...]) -> str:
    checks = " UNION ALL ".join(
        f"SELECT game_date, '{group}' AS position_group, '{f}' AS field FROM rows_{group} "
        f"GROUP BY game_date HAVING count(p->>'{f}') = 0" for f in fields)
    return f"rows_{group} AS ({_player_rows_sql(arrays)})", checks


_SK_CTE, _SK_CHECKS = _all_null_sql("skater", [("forwards", "forward"), ("defense", "defense")], SKATER_FEED_FIELDS)
_GO_CTE, _GO_CHECKS = _all_null_sql("goalie", [("goalies", "goalie")], GOALIE_FEED_FIELDS)

ALL_NULL_FIELDS_SQL = f"""
WITH latest AS ({latest_valid_sql('rink_boxscores')}), {_SK_CTE}, {_GO_CTE}
{_SK_CHECKS} UNION ALL {_GO_CHECKS}
"""

_HOCKEY_LOAD_CTES = f"""
done AS (SELECT DISTINCT TRY_CAST(game_id AS BIGINT) AS gid, game_date AS sched_date FROM ({HOCKEY_COMPLETED_SQL})),
valid AS ({latest_valid_sql('rink_boxscores')}),
latest AS (SELECT v.* EXCLUDE (payload), v.payload, d.sched_date FROM done d JOIN valid v ON v.game_id = d.gid),
players AS ({_player_rows_sql([('forwards', 'forward'), ('defense', 'defense'), ('goalies', 'goalie')]).replace(
    "CAST(payload->>'gameDate' AS DATE)", "sched_date")}),
blocked AS (SELECT 1 FROM done WHERE gid NOT IN (SELECT game_id FROM valid))
"""

HOCKEY_LOAD_ROWS_SQL = f"""
WITH {_HOCKEY_LOAD_CTES}
SELECT game_id, game_date, team, home_away, position_group, {_whole('playerId')} AS player_id,
       {_NAME} AS player_name,
       CASE WHEN position_group = 'goalie' THEN 'G' ELSE p->>'position' END AS position,
       {_whole('goals')} AS goals, {_whole('assists')} AS assists, {_whole('points')} AS points,
       {_whole('plusMinus')} AS plus_minus, {_whole('pim')} AS penalty_minutes, {_whole('sog')} AS shots_on_goal,
       {_whole('hits')} AS hits, {_whole('blockedShots')} AS blocked_shots, p->>'toi' AS toi,
       {_whole('shotsAgainst')} AS shots_against, {_whole('saves')} AS saves,
       {_whole('goalsAgainst')} AS goals_against, TRY_CAST(p->>'savePctg' AS DOUBLE) AS save_pctg,
       p->>'decision' AS decision
FROM players WHERE NOT EXISTS (SELECT 1 FROM blocked)
"""

DAILY_STREAM_ROWS_SQL = f"""
WITH done AS (SELECT DISTINCT TRY_CAST(game_id AS BIGINT) AS gid, game_date AS sched_date FROM ({HOCKEY_COMPLETED_SQL})),
valid AS ({latest_valid_sql('rink_boxscores')}),
held AS (SELECT DISTINCT sched_date FROM done WHERE gid NOT IN (SELECT game_id FROM valid)),
latest AS (SELECT v.*, d.sched_date FROM done d JOIN valid v ON v.game_id = d.gid
           WHERE d.sched_date NOT IN (SELECT sched_date FROM held)),
players AS ({_player_rows_sql([('forwards', 'forward'), ('defense', 'defense'), ('goalies', 'goalie')]).replace(
    "CAST(payload->>'gameDate' AS DATE)", "sched_date")})
SELECT game_id, game_date, team, home_away, position_group, {_whole('playerId')} AS player_id FROM players
"""

TEAM_GAME_TOTALS_SQL = f"""
WITH {_COMPLETED_LATEST_SQL},
rows AS (SELECT game_id, game_date, team, home_away, position_group, {_whole('goals')} AS goals,
                {_whole('sog')} AS sog, {_whole('saves')} AS saves, {_whole('goalsAgainst')} AS goals_against
         FROM ({_player_rows_sql([('forwards', 'forward'), ('defense', 'defense'), ('goalies', 'goalie')])})),
sides AS (
  SELECT game_id, game_date, team, home_away,
         count(*) FILTER (WHERE position_group <> 'goalie') AS skaters,
         coalesce(sum(goals) FILTER (WHERE position_group <> 'goalie'), 0) AS goals,
         coalesce(sum(sog) FILTER (WHERE position_group <> 'goalie'), 0) AS shots_on_goal,
         coalesce(sum(saves) FILTER (WHERE position_group = 'goalie'), 0) AS saves,
         coalesce(sum(goals_against) FILTER (WHERE position_group = 'goalie'), 0) AS goals_against
  FROM rows GROUP BY ALL)
SELECT s.game_id, s.game_date, s.team, s.home_away, s.skaters, s.goals, s.shots_on_goal,
       coalesce((SELECT sum(o.saves) FROM sides o WHERE o.game_id = s.game_id), 0) - s.saves AS opponent_saves,
       coalesce((SELECT sum(o.goals_against) FROM sides o WHERE o.game_id = s.game_id), 0) - s.goals_against
         AS opponent_goals_against,
       s.shots_on_goal = coalesce((SELECT sum(o.saves + o.goals_against) FROM sides o WHERE o.game_id = s.game_id), 0)
                         - s.saves - s.goals_against AS shots_agree
FROM sides s
"""
