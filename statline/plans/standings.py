"""Season standings of pro teams, with ratings that allow for the strength of their opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators.events import completed_events
from statline.sources.payloads import landed

STANDINGS = "season_id BIGINT, team_id BIGINT, matches BIGINT, wins BIGINT, losses BIGINT, sets_won BIGINT, sets_lost BIGINT, rating DOUBLE"


def counted_matches(events: DataFrame) -> DataFrame:
    """Events with two different teams and a winner; of events sharing a match id, the first in feed order."""
    played = events.where("first_team_id <> second_team_id and first_team_score <> second_team_score")
    # Events without a match id are matches of their own.
    own = F.when(F.col("volley_station_match_id").isNull(), F.struct("season_id", "page", "pos"))
    first = played.groupBy("volley_station_match_id", own.alias("own")).agg(F.min_by(F.struct(*played.columns), F.struct("season_id", "page", "pos")).alias("event"))
    return first.select("event.*")


def solve_ratings(pairs: pd.DataFrame) -> pd.DataFrame:
    """Standings of one season from its pairs of teams (season_id, team_id, opponent_id, matches, wins, sets_won, sets_lost).

    The ratings solve, for every team, (2 + matches) * rating - (sum of its
    opponents' ratings, one for each match) = 1 + (wins - losses) / 2.  The
    system is symmetric and positive definite, so conjugate gradients reach
    the solution in few steps, each one pass over the pairs.
    """
    teams, team = np.unique(pairs["team_id"], return_inverse=True)
    opponent = np.searchsorted(teams, pairs["opponent_id"])

    def total(column: str) -> np.ndarray:
        return np.bincount(team, pairs[column], len(teams))

    matches, wins = total("matches"), total("wins")

    def applied(ratings: np.ndarray) -> np.ndarray:
        return (2 + matches) * ratings - np.bincount(team, pairs["matches"] * ratings[opponent], len(teams))

    ratings = np.full(len(teams), 0.5)
    left = 1 + (2 * wins - matches) / 2 - applied(ratings)
    step, size = left.copy(), left @ left
    while np.sqrt(size) > 1e-13 * len(teams):
        moved = applied(step)
        ratings += size / (step @ moved) * step
        left -= size / (step @ moved) * moved
        size, before = left @ left, size
        if size >= before and np.sqrt(size) < 1e-10:  # no nearer to it in double precision
            break
        step = left + size / before * step
    columns = {"season_id": pairs["season_id"].iloc[0], "team_id": teams, "matches": matches, "wins": wins, "losses": matches - wins,
               "sets_won": total("sets_won"), "sets_lost": total("sets_lost")}
    return pd.DataFrame(columns).astype("int64").assign(rating=ratings)


def pro_team_standings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches and sets won and lost, and the rating, of each team in each season.

    Matches shrink to one row for each two teams of a season before a season's
    ratings are solved, so a task holds as much as a league has pairings.
    """
    events = counted_matches(completed_events(landed(spark, base_dir, "event_pages")))
    sides = [events.select("season_id", *[F.col(f"{a}_team_{c}").alias(name) for a, c, name in (
        (us, "id", "team_id"), (them, "id", "opponent_id"), (us, "score", "won"), (them, "score", "lost"))]) for us, them in (("first", "second"), ("second", "first"))]
    pairs = sides[0].union(sides[1]).groupBy("season_id", "team_id", "opponent_id").agg(
        F.count("*").alias("matches"), F.count_if(F.col("won") > F.col("lost")).alias("wins"), F.sum("won").alias("sets_won"), F.sum("lost").alias("sets_lost"))
    return pairs.groupBy("season_id").applyInPandas(solve_ratings, STANDINGS)
