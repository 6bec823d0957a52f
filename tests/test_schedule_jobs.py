"""Schedule, boxscore and hockey jobs against reference SQL."""

from __future__ import annotations

import pytest

from compare import diff_results
from statline.plans import games as G
from statline.plans import hockey as H

CASES = [
    (G.filter_completed_games, G.COMPLETED_GAMES_SQL),
    (G.join_schedule_boxscores, G.SCHEDULE_BOXSCORE_PAIRS_SQL),
    (G.backfill_date_range, G.BACKFILL_DAY_COUNTS_SQL),
    (H.flatten_skaters, H.SKATER_ROWS_SQL),
    (H.flatten_goalies, H.GOALIE_ROWS_SQL),
    (H.hockey_player_totals, H.SKATER_SEASON_TOTALS_SQL),
    (H.goalie_save_leaders, H.GOALIE_SAVE_LEADERS_SQL),
    (H.null_column_drift, H.ALL_NULL_FIELDS_SQL),
    (H.load_hockey_boxscores, H.HOCKEY_LOAD_ROWS_SQL),
    (H.hockey_team_game_totals, H.TEAM_GAME_TOTALS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, job, sql):
    assert diff_results(job(spark, sf_small), duck_small, sql) is None


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert diff_results(job(spark, odd), duck_odd, sql) is None


def test_reversed_backfill_range_is_empty(spark, sf_small):
    assert G.backfill_date_range(spark, sf_small, "2026-02-10", "2026-02-01").isEmpty()
    with pytest.raises(ValueError):
        G.backfill_date_range(spark, sf_small, "2026-02-10", None)


def test_failed_hockey_run_names_missing_games(spark, sf_small, tmp_path):
    result = H.load_hockey(spark, sf_small, str(tmp_path / "t"))
    missing = G.games_without_boxscore(spark, sf_small).where("league = 'hockey'").count()
    assert result.ok == (missing == 0)
    assert len(result.missing_games) == missing
