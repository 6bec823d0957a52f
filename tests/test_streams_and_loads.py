"""Restart and crash laws: streams resumed from their checkpoint, parent/child loads after a crash."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pyarrow.compute as pc
import pytest

from compare import diff_results, duckdb_over
from statline.operators import loads
from statline.plans import pitches as P
from statline.streaming import jobs


def _split_by(src: str, dest: str, table: str, column: str):
    """Write ``table`` as two landed files, split at the middle value of ``column``; return their paths."""
    data = pq.read_table(os.path.join(src, f"{table}.parquet"))
    values = sorted(v for v in data.column(column).to_pylist() if v is not None)
    mid = values[len(values) // 2]
    first = data.filter(pc.less(data.column(column), mid))
    second = data.filter(pc.greater_equal(data.column(column), mid))
    paths = [os.path.join(dest, f"{table}.parquet"), os.path.join(dest, f"{table}-later.parquet")]
    return (first, paths[0]), (second, paths[1])


def test_a_late_failure_counts_and_changes_only_its_period(spark, tmp_path):
    """Run-log lines made up for the test: the second landing repeats one and brings one two months late."""
    landing, root = tmp_path / "landing", str(tmp_path / "state")
    landing.mkdir()

    def land(name, lines):
        rows = [{"job_name": job, "ts": dt.datetime.fromisoformat(f"{ts}+00:00"), "execution_id": run, "result": "failed"} for job, ts, run in lines]
        pq.write_table(pa.Table.from_pylist(rows), landing / name)

    land("job_runs.parquet", [("a", "2026-01-05 00:00:00", "1"), ("a", "2026-01-05 00:04:59", "2"), (None, "2026-03-05 00:05:00", "3")])
    jobs.stream_failure_counts(spark, str(landing), root)
    land("job_runs-2.parquet", [("a", "2026-01-05 00:01:00", "4"), ("a", "2026-01-05 00:01:00", "4"), (None, "2026-03-05 00:06:00", "3"), ("a", "2026-01-05 00:02:00", None)])
    counts = jobs.stream_failure_counts(spark, str(landing), root)
    assert {(r.job_name, r.failures) for r in counts.collect()} == {("a", 3), (None, 1)}
    changed = spark.read.parquet(f"{root}/counts/batch=1").collect()
    assert [(r.job_name, r.failures) for r in changed] == [("a", 1)]


def test_late_day_stream_survives_a_restart(spark, sf_small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    (first, p1), (second, p2) = _split_by(sf_small, str(landing), "pitch_log", "landed_date")
    pq.write_table(first, p1)
    root = str(tmp_path / "state")
    jobs.stream_late_pitch_days(spark, str(landing), root)
    pq.write_table(second, p2)
    resumed = jobs.stream_late_pitch_days(spark, str(landing), root)
    assert diff_results(resumed, duckdb_over(sf_small), P.LATE_DAY_STREAM_ROWS_SQL) is None
    again = jobs.stream_late_pitch_days(spark, str(landing), root)
    assert again.count() == resumed.count()


def test_late_day_stream_takes_a_landing_day_in_two_files(spark, sf_small, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    data = pq.read_table(os.path.join(sf_small, "pitch_log.parquet"))
    days = sorted(set(data.column("landed_date").to_pylist()) - {None})
    middle = pc.equal(data.column("landed_date"), days[len(days) // 2])
    odd_pitch = pc.equal(pc.bit_wise_and(data.column("pitch_number"), 1), 1)
    early = pc.fill_null(pc.or_(pc.less(data.column("landed_date"), days[len(days) // 2]), pc.and_(middle, odd_pitch)), False)
    root = str(tmp_path / "state")
    pq.write_table(data.filter(early), landing / "pitch_log.parquet")
    jobs.stream_late_pitch_days(spark, str(landing), root)
    pq.write_table(data.filter(pc.invert(early)), landing / "pitch_log-later.parquet")
    resumed = jobs.stream_late_pitch_days(spark, str(landing), root)
    assert diff_results(resumed, duckdb_over(sf_small), P.LATE_DAY_STREAM_ROWS_SQL) is None


def test_evolving_append_refuses_integers_that_a_double_would_round(spark, tmp_path):
    path = str(tmp_path / "t")
    loads.append_evolving(spark, spark.createDataFrame([(0.5,)], "speed DOUBLE"), path)
    for value, refused in ((2**53 + 1, True), (2**63 - 1, True), (2**60, False), (None, False), (7, False)):
        report = loads.append_evolving(spark, spark.createDataFrame([(value,)], "speed BIGINT"), path)
        assert bool(report.refused) == refused, value
    assert spark.read.parquet(path).count() == 4


def test_parent_child_load_heals_after_a_crash(spark, tmp_path, monkeypatch):
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k BIGINT, v STRING")
    child = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (None, 30)], "k BIGINT, x BIGINT")
    parent_path, child_path = str(tmp_path / "parent"), str(tmp_path / "child")
    real = loads.append_evolving

    def crash_on_parent(session, df, path, *args, **kwargs):
        if path == parent_path:
            raise RuntimeError("lost the executor while writing the parent table")
        return real(session, df, path, *args, **kwargs)

    monkeypatch.setattr(loads, "append_evolving", crash_on_parent)
    with pytest.raises(RuntimeError):
        loads.append_parent_child(spark, parent, child, parent_path, child_path, "k")
    monkeypatch.setattr(loads, "append_evolving", real)
    loads.append_parent_child(spark, parent, child, parent_path, child_path, "k")
    loads.append_parent_child(spark, parent, child, parent_path, child_path, "k")
    got_parent = sorted(map(tuple, spark.read.parquet(parent_path).collect()), key=repr)
    got_child = sorted(map(tuple, spark.read.parquet(child_path).collect()), key=repr)
    assert got_parent == sorted(map(tuple, parent.collect()), key=repr)
    assert got_child == sorted(map(tuple, child.collect()), key=repr)


def test_evolving_append_refuses_lossy_batch(spark, tmp_path):
    path = str(tmp_path / "t")
    first = spark.createDataFrame([(1, 10)], "k BIGINT, arm_angle BIGINT")
    loads.append_evolving(spark, first, path)
    grown = spark.createDataFrame([(2, 20, "x")], "k BIGINT, arm_angle BIGINT, extra STRING")
    loads.append_evolving(spark, grown, path)
    lossy = spark.createDataFrame([(3, 45.7)], "k BIGINT, arm_angle DOUBLE")
    report = loads.append_evolving(spark, lossy, path)
    assert report.refused
    exact = spark.createDataFrame([(4, 46.0)], "k BIGINT, arm_angle DOUBLE")
    assert loads.append_evolving(spark, exact, path).refused is None
    rows = {r["k"]: r for r in spark.read.option("mergeSchema", "true").parquet(path).collect()}
    assert sorted(rows) == [1, 2, 4]
    assert rows[1]["extra"] is None and rows[2]["extra"] == "x" and rows[4]["arm_angle"] == 46
    empty = spark.createDataFrame([], "k BIGINT, arm_angle BIGINT")
    loads.append_evolving(spark, empty, path)
    assert spark.read.parquet(path).count() == 3


class _OneBatch:
    """Stands in for a streaming DataFrame: hands one fixed batch to the micro-batch function."""

    def __init__(self, df, batch_id: int):
        self.df, self.batch_id, self.fn = df, batch_id, None

    @property
    def writeStream(self):
        return self

    def foreachBatch(self, fn):
        self.fn = fn
        return self


def test_late_day_batch_replayed_after_a_crash_adds_nothing(spark, sf_small, tmp_path, monkeypatch):
    from pyspark.sql import functions as F

    monkeypatch.setattr(jobs, "run_available", lambda writer, checkpoint: writer.fn(writer.df, writer.batch_id))
    root = str(tmp_path / "state")
    batch = spark.read.parquet(os.path.join(sf_small, "pitch_log.parquet")).where(F.col("landed_date") < "2026-02-15")
    jobs.late_pitch_days(spark, _OneBatch(batch, 0), root)
    before = spark.read.parquet(f"{root}/pitches").count()
    assert before > 0
    # Lose the progress row, as a crash just before it was written would, and replay the batch.
    spark.createDataFrame([], "batch_id BIGINT, last_run STRING, pending STRING").write.mode("overwrite").parquet(
        f"{root}/progress")
    jobs.late_pitch_days(spark, _OneBatch(batch, 0), root)
    assert spark.read.parquet(f"{root}/pitches").count() == before


def test_a_batch_is_not_shuffled_to_find_its_dates(spark):
    batch = spark.range(0, 4000, 1, 4).selectExpr(
        "id", "if(id % 7 = 0, null, date_add(date'2024-05-01', cast(id % 5 as int))) as game_date", "id % 3 as landed")
    kept = loads.first_batch_per_date(batch, "game_date", "landed")
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
    assert kept.count() == batch.where("game_date is null or landed = 0").count()
