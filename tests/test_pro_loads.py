"""Pro volleyball batch jobs (matches, player rows, routes, leaders, loads) against reference SQL."""

from __future__ import annotations

import pytest

from compare import diff_results
from statline.plans import pro as PR

CASES = [
    (PR.project_matches, PR.LOADABLE_MATCHES_SQL),
    (PR.project_box_current, PR.CURRENT_BOX_ROWS_SQL),
    (PR.conform_box_legacy, PR.LEGACY_BOX_ROWS_SQL),
    (PR.combine_pro_boxscores, PR.ALL_BOX_ROWS_SQL),
    (PR.route_report_rejects, PR.EVENT_ROUTES_SQL),
    (PR.trusted_player_rows, PR.CLEAN_MATCH_ROWS_SQL),
    (PR.kills_leaderboard, PR.PRO_KILLS_LEADERS_SQL),
    (PR.match_leaders, PR.TOP_SCORERS_SQL),
    (PR.row_identity_checks, PR.PLAYER_IDENTITY_FAILURES_SQL),
    (PR.checksum_summary, PR.CHECK_FAILURE_SUMMARY_SQL),
    (PR.load_pro_volleyball, PR.STORED_PER_EVENT_SQL),
    (PR.append_matches_and_players, PR.MATCHES_WITH_PLAYER_COUNTS_SQL),
    (PR.report_backfill_summary, PR.SEASON_BACKFILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, job, sql):
    assert diff_results(job(spark, sf_small), duck_small, sql) is None


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert diff_results(job(spark, odd), duck_odd, sql) is None


def test_match_stream_loads_each_match_once(spark, sf_small, duck_small, tmp_path):
    from statline.streaming import matches

    root = str(tmp_path / "matches")
    first = matches.stream_new_matches(spark, sf_small, root)
    assert diff_results(first, duck_small, PR.LOADED_BOX_ROWS_SQL) is None
    again = matches.stream_new_matches(spark, sf_small, root)
    assert again.count() == first.count()
