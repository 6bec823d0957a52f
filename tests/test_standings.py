"""Standings against their equations, and a league made up for the test."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from statline.plans import standings


def equations(matches, rows):
    """How far each rating is from solving its team's equation."""
    ratings = {(r.season_id, r.team_id): r for r in rows}
    off = {key: (2 + r.matches) * r.rating - 1 - (r.wins - r.losses) / 2 for key, r in ratings.items()}
    for season, a, b in matches:
        off[season, a] -= ratings[season, b].rating
        off[season, b] -= ratings[season, a].rating
    return off


def test_ratings_solve_their_equations(spark, sf_small):
    rows = standings.pro_team_standings(spark, sf_small).collect()
    events = standings.counted_matches(standings.completed_events(standings.landed(spark, sf_small, "event_pages")))
    matches = [tuple(r) for r in events.select("season_id", "first_team_id", "second_team_id").collect()]
    assert sum(r.matches for r in rows) == 2 * len(matches) > 0
    assert sum(r.wins for r in rows) == sum(r.losses for r in rows) == len(matches)
    assert sum(r.sets_won for r in rows) == sum(r.sets_lost for r in rows)
    assert max(map(abs, equations(matches, rows).values())) < 1e-9
    for season in {r.season_id for r in rows}:
        assert abs(np.mean([r.rating for r in rows if r.season_id == season]) - 0.5) < 1e-9


def test_which_events_count(spark):
    rows = [(1, 1, 0, 7, 10, 3, 20, 1), (1, 1, 1, 7, 10, 0, 20, 3), (1, 1, 2, None, 10, 3, 20, 2), (1, 1, 3, None, 20, 3, 30, 0),
            (1, 1, 4, 8, 10, 3, 10, 0), (1, 1, 5, 9, 10, 2, 20, 2), (1, 1, 6, 10, None, 3, 20, 0), (1, 1, 7, 11, 10, None, 20, 0)]
    events = spark.createDataFrame(rows, "season_id long, page long, pos long, volley_station_match_id long, first_team_id long, first_team_score long, "
                                         "second_team_id long, second_team_score long").withColumn("own", F.lit("clash"))
    assert sorted(r.pos for r in standings.counted_matches(events).collect()) == [0, 2, 3]


def test_a_large_league():
    rng = np.random.default_rng(2)
    teams = rng.permutation(3000)[:400] * 7
    games = pd.DataFrame([(1, a, b, 1, w, 3, 1) for a, b, w in zip(rng.choice(teams, 5000), rng.choice(teams, 5000), rng.integers(0, 2, 5000)) if a != b],
                         columns=["season_id", "team_id", "opponent_id", "matches", "wins", "sets_won", "sets_lost"])
    back = games.assign(team_id=games["opponent_id"], opponent_id=games["team_id"], wins=1 - games["wins"])
    found = standings.solve_ratings(pd.concat([games, back]).groupby(["season_id", "team_id", "opponent_id"], as_index=False).sum())
    assert max(map(abs, equations(list(zip(games["season_id"], games["team_id"], games["opponent_id"])), list(found.itertuples())).values())) < 1e-9
