"""Streams whose two feeds arrive in any order; the hockey responses are made up for the test."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest

from compare import diff_results, duckdb_over
from statline.plans import pro
from statline.streaming import hockey, matches

DAY = dt.date(2026, 1, 5)


def _schedule(number, hour, **states):
    games = ",".join(f'{{"id":{name[1:]},"gameState":"{state}"}}' for name, state in states.items())
    return "rink_schedules", (number, DAY, dt.datetime(2026, 1, 6, hour, tzinfo=dt.timezone.utc), f'{{"games":[{games}]}}')


def _boxscore(number, hour, game, player):
    side = f'{{"forwards":[{{"playerId":{player}}}],"goalies":[]}}'
    return "rink_boxscores", (number, game, dt.datetime(2026, 1, 6, hour, tzinfo=dt.timezone.utc),
                              f'{{"homeTeam":{{"abbrev":"AAA"}},"playerByGameStats":{{"homeTeam":{side}}}}}')


TYPES = {"rink_schedules": "payload_id long, schedule_date date, fetched_at timestamp, payload string",
         "rink_boxscores": "payload_id long, game_id long, fetched_at timestamp, payload string"}
ARRIVALS = [_schedule(1, 1, g1="FINAL", g2="LIVE"), _boxscore(1, 2, 1, 11), _schedule(2, 3, g2="OFF"), _boxscore(2, 4, 2, 22), _boxscore(3, 5, 1, 12)]


@pytest.mark.parametrize("order, players", [
    ([0, 1, 2, 3, 4], [[], [11], [], [11, 22], [12, 22]]), ([4, 3, 2, 1, 0], [[], [], [22], [22], [12, 22]]), ([2, 1, 4, 0, 3], [[], [], [], [], [12, 22]])])
def test_hockey_dates_follow_their_games(spark, tmp_path, order, players):
    for table, types in TYPES.items():
        spark.createDataFrame([], types).write.parquet(str(tmp_path / f"{table}.parquet"))
    root, found = str(tmp_path / "state"), []
    for i in order:
        table, row = ARRIVALS[i]
        spark.createDataFrame([row], TYPES[table]).coalesce(1).write.parquet(str(tmp_path / f"{table}-{i}.parquet"))
        found.append(sorted(r.player_id for r in hockey.stream_hockey_daily(spark, str(tmp_path), root).collect()))
    assert found == players
    assert hockey.held_back_dates(spark, root).count() == 0


def test_a_match_loads_once_when_its_report_lands_later(spark, sf_small, tmp_path):
    links = sorted(pq.read_table(os.path.join(sf_small, "report_files.parquet"), columns=["report_url"])["report_url"].to_pylist())
    early = {"report_files": [("report_url", "in", links[::2])], "report_pages": [("report_url", "in", links[::2])], "event_pages": None}
    late = {"report_files": [("report_url", "in", links[1::2])], "report_pages": [("report_url", "in", links[1::2])]}
    root, counts, rejected = str(tmp_path / "state"), [], []
    for name, tables in (("", early), ("-later", late)):
        for table, chosen in tables.items():
            pq.write_table(pq.read_table(os.path.join(sf_small, f"{table}.parquet"), filters=chosen), tmp_path / f"{table}{name}.parquet")
        rows = matches.stream_new_matches(spark, str(tmp_path), root)
        counts.append(rows.count())
        rejected.append(matches.pending_events(spark, root).where("reject_reason is not null").count())
    assert 0 < counts[0] < counts[1] and rejected[0] > rejected[1]
    assert diff_results(rows, duckdb_over(sf_small), pro.LOADED_BOX_ROWS_SQL) is None
    stored = spark.read.parquet(f"{root}/matches")
    assert stored.count() == stored.select("volley_station_match_id").distinct().count()
