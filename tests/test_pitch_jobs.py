"""Pitch-line jobs against reference SQL, on the sf0.01 tables and on the odd tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from compare import diff_results
from statline.operators import corrections
from statline.operators.corrections import MergeReport, merge_newest
from statline.plans import pitches as P

CASES = [
    (P.scan_pitch_date_range, P.DATE_RANGE_SCAN_SQL),
    (P.filter_lookback_days, P.LOOKBACK_DAYS_SQL),
    (P.anti_join_loaded_dates, P.UNLOADED_BATCH_ROWS_SQL),
    (P.loaded_keys, P.ALREADY_LOADED_DATES_SQL),
    (P.load_recent_pitches, P.RECENT_LOAD_ROWS_SQL),
    (P.backfill_pitch_range, P.BACKFILL_ROWS_SQL),
    (P.append_evolving, P.ALL_PITCH_ROWS_SQL),
    (P.append_new_dates, P.FIRST_LANDING_ROWS_SQL),
    (P.load_audit, P.DAILY_RUN_AUDIT_SQL),
    (P.missing_game_days, P.NEVER_LOADED_DAYS_SQL),
    (P.landing_lateness_by_day, P.LANDING_LATENESS_SQL),
    (P.duplicate_pitch_lines, P.REPEATED_DOWNLOADS_SQL),
    (P.pitcher_daily_velocity, P.DAILY_VELOCITY_SQL),
    (P.batter_exit_velocity_leaders, P.EXIT_VELOCITY_LEADERS_SQL),
    (P.pitch_movement_profile, P.MOVEMENT_PROFILE_SQL),
    (P.pitcher_inning_workload, P.INNING_WORKLOAD_SQL),
    (P.batter_game_log, P.BATTER_GAME_LOG_SQL),
    (P.merge_pitch_corrections, P.NEWEST_VERSIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_small, duck_small, job, sql):
    assert diff_results(job(spark, sf_small), duck_small, sql) is None


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert diff_results(job(spark, odd), duck_odd, sql) is None


def test_range_scan_laws(spark, sf_small):
    lo, hi = P.game_span(P._pitches(spark, sf_small))
    mid = lo + (hi - lo) / 2
    whole = P.scan_pitch_date_range(spark, sf_small, lo, hi)
    left = P.scan_pitch_date_range(spark, sf_small, lo, mid)
    right = P.scan_pitch_date_range(spark, sf_small, mid + dt.timedelta(days=1), hi)
    assert whole.exceptAll(left.unionByName(right)).isEmpty()
    assert left.unionByName(right).exceptAll(whole).isEmpty()
    assert P.scan_pitch_date_range(spark, sf_small, hi, lo).isEmpty()
    with pytest.raises(ValueError):
        P.scan_pitch_date_range(spark, sf_small, lo, None)


def test_daily_run_twice_appends_nothing(spark, sf_small, tmp_path):
    target = str(tmp_path / "pitches")
    p = P._pitches(spark, sf_small).select(*P.PITCH_COLUMNS)
    as_of = P.landed_midpoint(p)
    first = P.load_recent(spark, p, target, as_of)
    second = P.load_recent(spark, p, target, as_of)
    assert first.rows_loaded > 0
    assert second.rows_loaded == 0 and second.rows_skipped == first.rows_loaded
    assert first.rows_fetched == first.rows_loaded + first.rows_skipped


def test_backfill_in_pieces_equals_one_run(spark, sf_small, tmp_path):
    p = P._pitches(spark, sf_small).select(*P.PITCH_COLUMNS)
    lo, hi = P.game_span(p)
    mid = lo + (hi - lo) / 2
    one = str(tmp_path / "one")
    pieces = str(tmp_path / "pieces")
    P.backfill(spark, p, one, lo, hi)
    P.backfill(spark, p, pieces, mid + dt.timedelta(days=1), hi)
    P.backfill(spark, p, pieces, lo, mid)
    P.backfill(spark, p, pieces, lo, hi)
    a = spark.read.parquet(one).select(*P.PITCH_COLUMNS)
    b = spark.read.parquet(pieces).select(*P.PITCH_COLUMNS)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_speed_quantiles_within_rank_error(spark, sf_small):
    got = {r["pitch_type"]: r for r in P.pitch_speed_quantiles(spark, sf_small).collect()}
    lines = P.distinct_lines(P._pitches(spark, sf_small), ["pitch_type", "release_speed"])
    values = lines.where(F.col("release_speed").isNotNull()).groupBy("pitch_type").agg(
        F.sort_array(F.collect_list("release_speed")).alias("v")).collect()
    assert values and len(values) == len(got)
    for row in values:
        v, out = row["v"], got[row["pitch_type"]]
        assert out["values"] == len(v)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = math.ceil(q * len(v))
            slack = max(1, math.ceil(0.01 * len(v)))
            window = v[max(0, exact - 1 - slack): exact + slack]
            assert min(window) <= out[col] <= max(window)


def test_distinct_batter_estimates(spark, odd):
    est = P.approx_distinct_batters_per_pitcher(spark, odd)
    exact = P._pitches(spark, odd).groupBy("pitcher").agg(F.count_distinct("batter").alias("exact"))
    rows = est.join(exact, "pitcher", "full").collect()
    assert rows
    errors = [abs(r["batters_faced_est"] - r["exact"]) / max(r["exact"], 1) for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_missed_days_raise_an_alert(spark, sf_small):
    missed = [r["game_date"] for r in P.missing_game_days(spark, sf_small).orderBy("game_date").collect()]
    if missed:
        with pytest.raises(P.MissedGameDays) as info:
            P.alert_missing_game_days(spark, sf_small)
        assert info.value.days == missed
    else:
        P.alert_missing_game_days(spark, sf_small)
    P.alert_missing_game_days(spark, sf_small, window=400)



def test_corrections_replace_whole_lines_in_any_order(spark, tmp_path):
    schema = "id int, day string, landed int, speed double"
    first = spark.createDataFrame([(1, "a", 1, 90.0), (2, "b", 1, 91.0), (None, "a", 1, 1.0)], schema)
    second = spark.createDataFrame([(2, "a", 2, None), (3, None, 2, 93.0), (1, "a", 1, 90.0)], schema)
    reports = {}
    for name, batches in {"forth": [first, second, second], "back": [second, first]}.items():
        path = str(tmp_path / name)
        reports[name] = [merge_newest(spark, b, path, ["id"], "landed", "day") for b in batches]
        rows = spark.read.schema(schema).parquet(path).select("id", "day", "landed", "speed").collect()
        assert sorted(map(tuple, rows), key=str) == [(1, "a", 1, 90.0), (2, "a", 2, None), (3, None, 2, 93.0), (None, "a", 1, 1.0)]
    assert reports == {"forth": [MergeReport(3, 0), MergeReport(1, 1), MergeReport(0, 0)], "back": [MergeReport(3, 0), MergeReport(1, 0)]}


def test_a_merge_stages_each_line_of_touched_days_once(spark, tmp_path, monkeypatch):
    staged = []

    def counted(session, df, label):
        kept = stage(session, df, label)
        staged.append(kept.count())
        return kept

    stage = corrections.stage
    monkeypatch.setattr(corrections, "stage", counted)
    schema = "id int, day string, landed int"
    path = str(tmp_path / "merged")
    assert merge_newest(spark, spark.createDataFrame([], schema), str(tmp_path / "empty"), ["id"], "landed", "day") == MergeReport(0, 0)
    merge_newest(spark, spark.createDataFrame([(i, "abc"[i % 3], 1) for i in range(30)], schema), path, ["id"], "landed", "day")
    assert merge_newest(spark, spark.createDataFrame([(0, "b", 2), (99, "b", 2)], schema), path, ["id"], "landed", "day") == MergeReport(1, 1)
    assert staged == [21]  # ten lines of a, ten of b and the new one; none of c
    assert spark.read.parquet(path).groupBy("day").count().orderBy("day").collect() == [("a", 9), ("b", 12), ("c", 10)]


def test_days_are_skipped_without_a_shuffle_of_the_lines(spark, sf_tiny):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables far above it
    try:
        plan = P.anti_join_loaded_dates(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
