"""Seasons kept apart, and numbers kept as written; all responses are made up for the test."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from statline.functions.json import numbers_as_text
from statline.plans import season_snapshots, snapshots

DAY = dt.date(2026, 4, 1)


@pytest.mark.parametrize("payload, want", [
    ('{"a":1.10,"b":[1e3,-0.50 ,12345678901234567890.5],"c":"x 12 \\" 3","d":null}', '{"a":"1.10","b":["1e3","-0.50" ,"12345678901234567890.5"],"c":"x 12 \\" 3","d":null}'),
    ('{"7":"8-9"}', '{"7":"8-9"}'), ("{}", "{}"), (None, None), ('{"a":"' + "\\\\ 1" * 50_000 + '"}',) * 2])
def test_numbers_in_quotes(spark, payload, want):
    assert spark.createDataFrame([(payload,)], "p string").select(numbers_as_text(F.col("p"))).first()[0] == want


def response(number, season, day, payload, group="hitting", level="player"):
    return number, season, group, level, day, 0, payload


def test_a_past_season_leaves_the_current_one_alone(spark, tmp_path):
    split = '{"stats":[{"splits":[{"stat":{"avg":1.10},"player":{"id":%d},"team":{"id":5}}]}]}'
    types = "payload_id long, season long, stat_group string, level string, snapshot_date date, chunk long, payload string"
    root = str(tmp_path)

    def load(*rows):
        return [(r.table_name, r.season, r.reason) for r in season_snapshots.load_seasons(spark, spark.createDataFrame(rows, types), root).collect()]

    def stored(table="batting"):
        return sorted((r.season, r.snapshot_date.day, r.player_id, r.stats["avg"]) for r in season_snapshots.stored_season_table(spark, root, table).collect())

    later = dt.date(2026, 4, 2)
    assert load(response(1, 2026, DAY, split % 1), response(2, 2026, later, split % 2), response(3, 2026, DAY, split % 9, level="team")) == []
    assert load(response(4, 2025, later, split % 3)) == load(response(4, 2025, later, split % 3)) == []
    assert stored() == [(2025, 2, 3, "1.10"), (2026, 1, 1, "1.10"), (2026, 2, 2, "1.10")]
    assert stored("team_batting") == [(2026, 1, None, "1.10")]
    unwritten = load(response(5, 2026, later, split % 7), response(6, 2026, later, "{"), response(7, 2025, DAY, '{"stats":[]}'))
    assert sorted(unwritten) == [("batting", 2025, "no splits"), ("batting", 2026, "unreadable response")]
    assert len(stored()) == 3
    assert load(response(8, 2026, DAY, split % 8)) == []
    assert stored() == [(2025, 2, 3, "1.10"), (2026, 1, 8, "1.10"), (2026, 2, 2, "1.10")]
    assert sorted(r.player_id for r in spark.table("batting_latest_by_season").collect()) == [2, 3]


def test_splits_keep_numbers_as_written(spark, tmp_path):
    payload = '{"stats":[{"splits":[{"stat":{"a":1.10,"b":1e3,"c":".300"},"player":{"id":7},"rank":2}]}]}'
    row = (1, 2026, "hitting", "player", DAY, 0, dt.datetime(2026, 4, 1), payload)
    spark.createDataFrame([row], "payload_id long, season long, stat_group string, level string, snapshot_date date, chunk long, fetched_at timestamp, payload string"
                          ).write.parquet(str(tmp_path / "stat_payloads.parquet"))
    (found,) = snapshots.flatten_player_splits(spark, str(tmp_path)).collect()
    assert (found.player_id, found.rank, found.stats) == (7, 2, {"a": "1.10", "b": "1e3", "c": ".300"})
