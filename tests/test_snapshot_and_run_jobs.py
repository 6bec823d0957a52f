"""Season snapshots, run-log jobs and pro schedule events against reference SQL."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from statline.operators import events
from statline.operators import snapshots as snap
from statline.plans import pro as PR
from statline.plans import snapshots as S


def _brute_force_names(keys):
    used, out = set(), {}
    for k in sorted(keys, key=lambda x: x.encode("utf-8")):
        base = re.sub(r"[^0-9a-zA-Z_]", "_", k) or "_"
        base = "_" + base if base[0].isdigit() else base
        name, i = base, 0
        while name.lower() in used:
            i += 1
            name = f"{base}_{i}"
        used.add(name.lower())
        out[k] = name
    return out


def test_column_names_follow_the_rules(spark, sf_small):
    got = S.sanitize_stat_columns(spark, sf_small).collect()
    groups = {}
    for r in got:
        groups.setdefault((r["stat_group"], r["level"]), {})[r["source_name"]] = r["column_name"]
    assert groups
    for names in groups.values():
        assert names == _brute_force_names(names)
        assert len({n.lower() for n in names.values()}) == len(names)


def test_column_name_examples():
    assert snap.unique_column_names(["2B", "K-9", "K/9"]) == ["_2B", "K_9", "K_9_1"]
    assert snap.unique_column_names(["", "a", "A"]) == ["_", "a", "A_1"]
    assert snap.unique_column_names(["a", "a", "a_1"]) == ["a", "a_1", "a_1_1"]


def test_requested_season_alone(spark, sf_small):
    rows = PR.scope_seasons(spark, sf_small, season=999999).collect()
    assert [(r["season_id"], r["season_pos"]) for r in rows] == [(999999, 0)]


def test_snapshot_day_reload_changes_nothing(spark, sf_small, tmp_path):
    path = str(tmp_path / "batting")
    S.load_batting_days(spark, sf_small, path)
    first = spark.read.parquet(path).collect()
    S.load_batting_days(spark, sf_small, path)
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=repr) == sorted(map(tuple, first), key=repr)


def _landed_days(spark, folder, days):
    """Made-up responses: one per day, group and level, each with one split that holds the day's statistics."""
    rows = []
    for day, stats in days:
        for group in ("hitting", "pitching"):
            for level in ("player", "team"):
                who = {"player": {"id": 7, "fullName": "Test Player"}} if level == "player" else {}
                split = {"stat": stats, "team": {"id": 1, "name": "Test Team"}, **who}
                payload = json.dumps({"stats": [{"group": group, "splits": [split]}]}) if stats else "{}"
                rows.append((len(rows), 2024, group, level, dt.date(2024, 5, day), payload))
    spark.createDataFrame(rows, "payload_id long, season int, stat_group string, level string, snapshot_date date, payload string").write.parquet(
        f"{folder}/stat_payloads.parquet")
    return str(folder)


def test_a_statistic_keeps_its_column_when_a_similar_one_appears(spark, tmp_path):
    days = [(1, {"K/9": "8.1"}), (2, {"K-9": "5", "K/9": "8.2"}), (3, {"K-9": "6"})]
    base, root = _landed_days(spark, tmp_path, days), str(tmp_path / "stored")
    for day, _ in days:
        assert all(s.ok for s in S.refresh_snapshots(spark, base, root, dt.date(2024, 5, day)))
    for table in S.SNAPSHOT_TABLES:
        stored = spark.read.option("mergeSchema", "true").parquet(f"{root}/{table}").orderBy("snapshot_date")
        assert [(r.K_9, r.K_9_1) for r in stored.collect()] == [("8.1", None), ("8.2", "5"), (None, "6")]
        assert [(r.snapshot_date.day, r.K_9_1) for r in spark.table(f"{table}_latest").collect()] == [(3, "6")]


def test_latest_snapshot_steps_back_over_days_without_players(spark, tmp_path):
    base = _landed_days(spark, tmp_path, [(1, {"homeRuns": "3"}), (2, {"homeRuns": "4"}), (3, None)])
    assert [(r.player_id, r.snapshot_date.day) for r in S.latest_snapshot(spark, base).collect()] == [(7, 2)]
    assert [(r.position, r.value) for r in S.season_leaders(spark, base).collect()] == [(1, 4.0)]


def test_first_event_is_picked_before_the_shuffle(spark):
    """Many events without a match id count as one match, and each task hands on one of them."""
    rows = spark.range(0, 5000, 1, 4).selectExpr(
        "1L as season_id", "id div 100 + 1 as page", "id % 100 as pos", "if(id % 10 = 0, id % 30, null) as volley_station_match_id", "id")
    first = events.first_per_match(rows, "n")
    assert sorted((r.id, r.n) for r in first.collect()) == [(0, 167), (1, 4500), (10, 167), (20, 166)]
    plan = first._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "partial_min_by" in plan
