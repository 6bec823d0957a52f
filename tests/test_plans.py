"""Physical plans: filters reach the Parquet scan, and the jobs stay on the JVM."""

from __future__ import annotations

import contextlib
import io

import pytest

from statline.plans import games, pitches


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_date_range_reaches_the_scan(spark, sf_tiny):
    plan = _plan(pitches.scan_pitch_date_range(spark, sf_tiny, "2026-02-01", "2026-02-07"))
    scan = plan[plan.index("Scan parquet"):]
    assert "PushedFilters" in scan and "game_date" in scan.split("PushedFilters")[1].split("\n")[0]


def test_lookback_reaches_the_scan(spark, sf_tiny):
    plan = _plan(pitches.filter_lookback_days(spark, sf_tiny, as_of="2026-02-10"))
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("game_date" in line and "landed_date" in line for line in pushed)


def test_narrow_jobs_read_few_columns(spark, sf_tiny):
    plan = _plan(pitches.landing_lateness_by_day(spark, sf_tiny))
    schema = next(line for line in plan.splitlines() if "ReadSchema" in line)
    assert schema.strip().endswith("ReadSchema: struct<game_date:date,landed_date:date>")


def test_loaded_dates_prune_partitions(spark, sf_tiny, tmp_path):
    from pyspark.sql import functions as F

    target = str(tmp_path / "pitches")
    p = pitches._pitches(spark, sf_tiny).select(*pitches.PITCH_COLUMNS)
    pitches.backfill(spark, p, target, "2026-01-05", "2026-03-31")
    plan = _plan(spark.read.parquet(target).where(F.col("game_date") == "2026-02-01").select("game_pk"))
    assert "PartitionFilters: [isnotnull(game_date" in plan and "2026-02-01" in plan


def test_command_line_runs_a_job(sf_tiny, tmp_path):
    import subprocess
    import sys

    listed = subprocess.run([sys.executable, "-m", "statline", "--list"], capture_output=True, text=True, check=True)
    names = {line.split()[0] for line in listed.stdout.splitlines() if line.strip()}
    assert {"kills_leaderboard", "pitcher_daily_velocity", "stream_failure_counts"} <= names
    out = tmp_path / "lateness"
    subprocess.run([sys.executable, "-m", "statline", "landing_lateness_by_day", sf_tiny, "--out", str(out)],
                   capture_output=True, text=True, check=True, timeout=600)
    assert any(p.suffix == ".parquet" for p in out.iterdir())


def test_only_the_latest_responses_are_parsed(spark, sf_small):
    """Responses are picked as raw text; no sort or aggregate below the pick carries parsed documents."""
    for boxscores in (games.hockey_boxscores, games.college_boxscores):
        plan = boxscores(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
        picking = plan[plan.index("max_by"):]
        assert "from_json" not in picking.split("\n", 1)[1] and "payload" in picking
