"""Daily runs worked out together against reference SQL and against running them one by one."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import diff_results
from statline.plans import daily


@pytest.mark.parametrize("job, sql", [(daily.catch_up_college_games, daily.CAUGHT_UP_GAMES_SQL), (daily.record_daily_loads, daily.LOAD_RECORD_SQL)])
@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_reference_sql(spark, request, job, sql, tables):
    folder = request.getfixturevalue("sf_small" if tables == "small" else "odd")
    assert diff_results(job(spark, folder), request.getfixturevalue(f"duck_{tables}"), sql) is None


def test_late_games_load_once_and_runs_can_be_repeated(spark, tmp_path):
    """Three made-up games of one date: one final at once, one later, one without a boxscore."""

    def at(day):
        return dt.datetime(2026, 1, day, 12, tzinfo=dt.timezone.utc)

    def board(*games):
        return '{"games":[' + ",".join(f'{{"game":{{"gameID":"{i}","gameState":"{state}"}}}}' for i, state in games) + "]}"

    box = '{"teamBoxscore":[{"teamId":7,"playerStats":[{"firstName":"Ann","lastName":null,"kills":"%d"}]}]}'
    day = dt.date(2026, 1, 5)
    boards = [(1, "volleyball-men", "d1", day, at(6), board((1, "final"), (2, "live"), (3, "final"))), (2, "volleyball-men", "d1", day, at(8), board((2, "final")))]
    spark.createDataFrame(boards, "payload_id long, sport string, division string, board_date date, fetched_at timestamp, payload string").write.parquet(
        str(tmp_path / "college_scoreboards.parquet"))
    boxes = [(1, "1", at(6), box % 3), (2, "1", at(7), box % 9), (3, "2", at(7), box % 4), (4, "3", at(6), "{"), (5, "3", at(9), box % 5)]
    spark.createDataFrame(boxes, "payload_id long, game_id string, fetched_at timestamp, payload string").write.parquet(str(tmp_path / "college_boxscores.parquet"))

    target, loaded = str(tmp_path / "games"), []
    for as_of in (6, 7, 8, 8, 20):
        loaded.append(daily.catch_up_college(spark, str(tmp_path), target, as_of=dt.date(2026, 1, as_of)).rows_loaded)
    assert loaded == [1, 0, 1, 0, 0]
    rows = spark.read.parquet(target).select("game_id", F.dayofmonth("loaded_on"), "box_team_id", "player_name", "kills").collect()
    assert sorted(map(tuple, rows)) == [("1", 6, "7", "Ann", 3), ("2", 8, "7", "Ann", 4)]
    assert [r.game_id for r in spark.read.parquet(f"{target}-missed").collect()] == ["3"]


def test_the_record_keeps_each_run_once(spark, sf_tiny, tmp_path):
    target = str(tmp_path / "record")
    first = daily.record_daily_loads(spark, sf_tiny, target).count()
    assert daily.record_daily_loads(spark, sf_tiny, target).count() == first > 0
    failed = spark.read.parquet(target).where("status = 'failed'")
    assert failed.where("rows_fetched > 0 or size(games_without_boxscore) <> missing_games").count() == 0
