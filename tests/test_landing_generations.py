"""Landed data that changes over time: new columns, doubled objects, games on two dates."""

import os

import pytest
from pyspark.sql import functions as F

from statline.functions.json import is_json_object
from statline.plans import pitches
from statline.session import read_table


def test_columns_that_the_feed_adds_reach_the_stored_table(spark, sf_tiny, tmp_path):
    table = read_table(spark, sf_tiny, "pitch_log")
    folder = str(tmp_path / "pitch_log.parquet")
    middle = table.agg(F.percentile_approx(F.unix_date("game_date"), 0.5)).first()[0]
    table.where(F.unix_date("game_date") < middle).drop("arm_angle").coalesce(1).write.parquet(folder)
    table.where(F.unix_date("game_date") >= middle).withColumn("bat_speed", F.lit(70.5)).coalesce(1).write.mode("append").parquet(folder)
    base = os.path.dirname(folder)
    assert pitches.scan_pitch_date_range(spark, base).count() == table.count()
    stored = pitches.backfill_pitch_range(spark, base)
    assert {"arm_angle", "bat_speed"} <= set(stored.columns)
    assert stored.where("bat_speed = 70.5").count() == table.where(F.unix_date("game_date") >= middle).count()


@pytest.mark.parametrize("payload, valid", [
    ('{"a":1}', True), (' {"a":1,"a":2} \n', True), ("{}", True), ('{"a":1}{"b":2}', False), ('{"a":1} x}', False), ('{"a":1}]}', False),
    ('{"a":1},1],{}', False), ('{"a":1', False), ("[1]", False), ("1", False), ("", False), (None, False)])
def test_a_payload_is_one_complete_object(spark, payload, valid):
    row = spark.createDataFrame([(payload,)], "payload string").select(is_json_object(F.col("payload")).alias("valid")).first()
    assert row.valid is valid
