"""The load of CSV downloads; all pitch lines are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from statline.plans import pitches
from statline.sources.landing import read_csv_downloads

DAY = dt.date(2026, 4, 1)
TYPES = {"game_date": "date", "game_pk": "bigint", "release_speed": "double", "des": "string", "arm_angle": "double"}


def write(folder, **files):
    for name, text in files.items():
        (folder / f"{name}.csv").write_bytes(text.encode())


def test_columns_go_by_name_and_nothing_is_lost_unreported(spark, tmp_path):
    write(tmp_path,
          old='game_date,game_pk,release_speed,des\n2026-04-01,1,95.25,"a, ""b""\r\nc "\n2026-04-01,2,, \n',
          new='﻿des,Bat_Speed,game_pk,arm_angle,game_date,release_speed\nx,70.5 mph,3,-1.5E-3,2026-04-02,NaN\ny,,4.5,1d,04/02/2026,90,more,\n',
          twice='game_pk,game_pk,,des\n7,8,9,z\n', header="game_date,game_pk\n", empty="")
    rows = {r.des: r for r in read_csv_downloads(spark, str(tmp_path), TYPES).collect()}
    assert len(rows) == 5
    first = rows['a, "b"\r\nc ']
    assert (first.game_date, first.game_pk, first.release_speed, first.arm_angle, first.bat_speed, first.unreadable) == (DAY, 1, 95.25, None, None, [])
    assert rows[" "].release_speed is None and rows[" "].game_pk == 2
    assert (rows["x"].bat_speed, rows["x"].arm_angle, str(rows["x"].release_speed)) == ("70.5 mph", -0.0015, "nan")
    assert (rows["y"].game_pk, rows["y"].game_date, rows["y"].arm_angle) == (None, None, None)
    assert sorted((r.column or "", r.text) for r in rows["y"].unreadable) == [("", "more"), ("arm_angle", "1d"), ("game_date", "04/02/2026"), ("game_pk", "4.5")]
    assert (rows["z"].game_pk, rows["z"].game_pk_2, rows["z"].column_3) == (7, "8", "9")


def test_loads_once_adds_columns_and_reports(spark, tmp_path):
    folder, target = tmp_path / "files", str(tmp_path / "pitches")
    folder.mkdir()
    write(folder, a="game_date,game_pk,release_speed\n2026-04-01,1,fast\n2026-04-01,1,95\n")
    report = pitches.load_downloads(spark, str(folder), target)
    assert (report.rows_fetched, report.rows_skipped, report.rows_loaded) == (2, 0, 2)
    write(folder, b="game_pk,bat_speed,game_date\n2,71,2026-04-02\n3,72,2026-04-01\n", c="game_date,game_pk\n2026-04-09,x\n")
    report = pitches.load_downloads(spark, str(folder), target, "2026-04-01", "2026-04-08")
    assert (report.rows_fetched, report.rows_skipped, report.rows_loaded, report.skipped_dates) == (4, 3, 1, [DAY])
    report = pitches.load_downloads(spark, str(folder), target, "2026-04-01", "2026-04-08")
    assert report.rows_loaded == 0
    stored = pitches.stored_pitches(spark, target)
    assert stored.columns[: len(pitches.PITCH_COLUMNS)] == pitches.PITCH_COLUMNS
    assert sorted((r.game_pk, r.release_speed or 0, r.bat_speed or "") for r in stored.collect()) == [(1, 0, ""), (1, 95.0, ""), (2, 0, "71")]
    (lost,) = spark.read.parquet(f"{target}-unreadable").select("column", "text", F.element_at(F.split("source_file", "/"), -1).alias("file")).collect()
    assert tuple(lost) == ("release_speed", "fast", "a.csv")


def test_texts_are_read_without_a_shuffle(spark, tmp_path):
    write(tmp_path, one="game_pk,des\n1,a\n", two="des,game_pk\nb,2\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables far above it
    try:
        rows = read_csv_downloads(spark, str(tmp_path), {"game_pk": "bigint", "des": "string"})
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert sorted(map(tuple, rows.select("game_pk", "des").collect())) == [(1, "a"), (2, "b")]
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
