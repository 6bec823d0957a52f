"""Schedules, boxscores and the player rows flattened out of them.

Hockey and college schedules list games with a state; only completed games
are loaded.  Each completed game is paired with its latest valid boxscore
response, and the nested player arrays are flattened into one row per
player with ``inline``/``explode``: no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statline.functions.json import localized_name, variant_text
from statline.functions.numbers import to_double, to_whole
from statline.functions.text import full_name

# Game states that mean a finished game; matching is case-sensitive.
HOCKEY_FINAL_STATES = ("OFF", "FINAL", "OFFICIAL")
COLLEGE_FINAL_STATES = ("final",)


def hockey_completed_games(schedules: DataFrame) -> DataFrame:
    """Completed hockey games per schedule date: ``(game_id BIGINT, game_date DATE)``, distinct.

    ``schedules`` holds parsed, valid ``rink_schedules`` rows.
    """
    games = schedules.select(
        F.col("schedule_date").alias("game_date"), F.explode("doc.games").alias("g")
    )
    return (
        games.where(F.col("g.gameState").isin(*HOCKEY_FINAL_STATES))
        .select(variant_text(F.col("g.id")).alias("game_key"), "game_date")
        .where(F.col("game_key").isNotNull())
        .select(to_whole(F.col("game_key")).alias("game_id"), F.col("game_key"), "game_date")
        .dropDuplicates(["game_key", "game_date"])
    )


def college_completed_games(scoreboards: DataFrame) -> DataFrame:
    """Completed college games: ``(sport, division, game_id STRING, game_date DATE)``, distinct."""
    games = scoreboards.select(
        "sport", "division", F.col("board_date").alias("game_date"), F.explode("doc.games").alias("g")
    )
    return (
        games.where(F.col("g.game.gameState").isin(*COLLEGE_FINAL_STATES))
        .select("sport", "division", variant_text(F.col("g.game.gameID")).alias("game_id"), "game_date")
        .where(F.col("game_id").isNotNull())
        .dropDuplicates(["sport", "division", "game_id", "game_date"])
    )


# ---- hockey -----------------------------------------------------------------

_SKATER_FIELDS = [
    ("goals", "goals"), ("assists", "assists"), ("points", "points"), ("plusMinus", "plus_minus"),
    ("pim", "penalty_minutes"), ("sog", "shots_on_goal"), ("hits", "hits"), ("blockedShots", "blocked_shots"),
]
_GOALIE_FIELDS = [("shotsAgainst", "shots_against"), ("saves", "saves"), ("goalsAgainst", "goals_against")]

HOCKEY_COLUMNS = [
    "game_id", "game_date", "team", "home_away", "position_group", "player_id", "player_name", "position",
    "goals", "assists", "points", "plus_minus", "penalty_minutes", "shots_on_goal", "hits", "blocked_shots",
    "toi", "shots_against", "saves", "goals_against", "save_pctg", "decision",
]
SKATER_COLUMNS = HOCKEY_COLUMNS[:17]
GOALIE_COLUMNS = HOCKEY_COLUMNS[:8] + ["toi", "shots_against", "saves", "goals_against", "save_pctg", "decision"]


def _hockey_groups(box: DataFrame, groups: Sequence[tuple[str, str]], game_date: Column) -> DataFrame:
    """One row per player object of the named arrays of both sides."""
    entries = []
    for side, side_key in (("away", "awayTeam"), ("home", "homeTeam")):
        for array_name, group in groups:
            entries.append(
                F.struct(
                    F.lit(side).alias("home_away"),
                    F.col(f"doc.{side_key}.abbrev").alias("team"),
                    F.lit(group).alias("position_group"),
                    F.col(f"doc.playerByGameStats.{side_key}.{array_name}").alias("players"),
                )
            )
    sides = box.select("game_id", game_date.alias("game_date"), F.inline(F.array(*entries)))
    return sides.select(
        "game_id", "game_date", "team", "home_away", "position_group", F.explode("players").alias("p")
    )


def _player_columns(goalie: bool) -> list[Column]:
    p = F.col("p")
    cols = [
        F.col("game_id").cast("bigint").alias("game_id"),
        F.col("game_date"),
        F.col("team"),
        F.col("home_away"),
        F.col("position_group"),
        to_whole(p["playerId"]).alias("player_id"),
        localized_name(p["name"]).alias("player_name"),
        (F.lit("G") if goalie else p["position"]).alias("position"),
    ]
    for src, dst in _SKATER_FIELDS:
        cols.append((F.lit(None).cast("bigint") if goalie else to_whole(p[src])).alias(dst))
    cols.append(p["toi"].alias("toi"))
    for src, dst in _GOALIE_FIELDS:
        cols.append((to_whole(p[src]) if goalie else F.lit(None).cast("bigint")).alias(dst))
    cols.append((to_double(p["savePctg"]) if goalie else F.lit(None).cast("double")).alias("save_pctg"))
    cols.append((p["decision"] if goalie else F.lit(None).cast("string")).alias("decision"))
    return cols


def payload_game_date() -> Column:
    """The boxscore's own ``gameDate``."""
    return F.col("doc.gameDate").try_cast("date")


def flatten_skaters(box: DataFrame, game_date: Column | None = None) -> DataFrame:
    """Forwards and defense of both sides, 17 columns."""
    rows = _hockey_groups(box, [("forwards", "forward"), ("defense", "defense")],
                          payload_game_date() if game_date is None else game_date)
    return rows.select(*_player_columns(goalie=False)).select(*SKATER_COLUMNS)


def flatten_goalies(box: DataFrame, game_date: Column | None = None) -> DataFrame:
    """Goalies of both sides, 14 columns; position is always ``G``."""
    rows = _hockey_groups(box, [("goalies", "goalie")], payload_game_date() if game_date is None else game_date)
    return rows.select(*_player_columns(goalie=True)).select(*GOALIE_COLUMNS)


def flatten_hockey_players(box: DataFrame, game_date: Column | None = None) -> DataFrame:
    """Skaters and goalies in one 22-column table, absent columns NULL."""
    rows = _hockey_groups(
        box, [("forwards", "forward"), ("defense", "defense"), ("goalies", "goalie")],
        payload_game_date() if game_date is None else game_date,
    )
    goalie = F.col("position_group") == "goalie"
    skater_cols = _player_columns(goalie=False)
    goalie_cols = _player_columns(goalie=True)
    merged = [
        F.when(goalie, g).otherwise(s).alias(name)
        for s, g, name in zip(skater_cols, goalie_cols, _player_names())
    ]
    return rows.select(*merged).select(*HOCKEY_COLUMNS)


def _player_names() -> list[str]:
    return HOCKEY_COLUMNS[:8] + [d for _, d in _SKATER_FIELDS] + ["toi"] + [d for _, d in _GOALIE_FIELDS] + [
        "save_pctg", "decision"]


# ---- college ----------------------------------------------------------------

COLLEGE_STATS = [
    ("points", "points", "double"), ("kills", "kills", "bigint"), ("attackErrors", "attack_errors", "bigint"),
    ("attackAttempts", "attack_attempts", "bigint"), ("hittingPercentage", "hitting_percentage", "double"),
    ("assists", "assists", "bigint"), ("serviceAces", "service_aces", "bigint"),
    ("serviceErrors", "service_errors", "bigint"), ("serveAttempts", "serve_attempts", "bigint"),
    ("digs", "digs", "bigint"), ("receptionAttempts", "reception_attempts", "bigint"),
    ("receptionErrors", "reception_errors", "bigint"), ("blockSolos", "block_solos", "bigint"),
    ("blockAssists", "block_assists", "bigint"), ("totalBlocks", "total_blocks", "double"),
]


def team_boxes(box: DataFrame) -> DataFrame:
    """One row per ``teamBoxscore`` entry with its team found by id compared as text.

    The lookup stays inside the row (``filter`` over the game's own team
    list, last match wins), so it needs no join and no shuffle.  An id that
    matches no team gives a NULL team and ``away``.
    """
    entries = box.select(
        "game_id", F.col("doc.teams").alias("teams"), F.posexplode("doc.teamBoxscore").alias("box_pos", "tb")
    )
    box_id = variant_text(F.col("tb.teamId"))
    entries = entries.withColumn("box_team_id", box_id)
    match = F.try_element_at(
        F.filter(F.col("teams"), lambda t: variant_text(t["teamId"]) == F.col("box_team_id")), F.lit(-1)
    )
    return entries.select(
        "game_id", "box_pos", "box_team_id",
        match["name6Char"].alias("team"),
        F.when(match["isHome"] == "true", "home").otherwise("away").alias("home_away"),
        F.col("tb.playerStats").alias("players"),
    )


def college_player_elements(box: DataFrame) -> DataFrame:
    """One row per ``playerStats`` element with its team box, in feed order (``player_pos``)."""
    boxes = team_boxes(box)
    rows = boxes.select(
        "game_id", "box_pos", "box_team_id", "team", "home_away", F.posexplode("players").alias("in_box_pos", "p")
    )
    return rows


def college_player_columns() -> list[Column]:
    p = F.col("p")
    cols = [
        F.col("team"), F.col("home_away"),
        full_name(p["firstName"], p["lastName"]).alias("player_name"),
        p["position"].alias("position"),
        p["starter"].try_cast("boolean").alias("starter"),
    ]
    for src, dst, kind in COLLEGE_STATS:
        cols.append((to_double(p[src]) if kind == "double" else to_whole(p[src])).alias(dst))
    return cols


def flatten_college_players(box: DataFrame) -> DataFrame:
    """Typed player rows of college boxscores (21 columns, no date)."""
    return college_player_elements(box).select(F.col("game_id").cast("string").alias("game_id"),
                                               *college_player_columns())
