"""Streaming jobs: late pitch days and failure counts, and what all streams share."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators import loads
from statline.session import GROWING_TABLES, new_run_dir, partition_values, stage


def landing_pattern(base_dir: str, table: str) -> str:
    """Files of one landed table: ``<base_dir>/<table>*.parquet``."""
    return os.path.join(base_dir, f"{table}*.parquet")


def file_stream(spark: SparkSession, base_dir: str, table: str, max_files: int | None = None) -> DataFrame:
    merged = "true" if table in GROWING_TABLES else "false"
    schema = spark.read.option("mergeSchema", merged).parquet(landing_pattern(base_dir, table)).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_pattern(base_dir, table))


def run_available(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# ---- late pitch days -------------------------------------------------------------

def late_pitch_days(spark: SparkSession, source: DataFrame, root: str, window: int = 3) -> None:
    """Daily date-skipping loads with a ``window``-day lookback, fed by a stream of pitch lines.

    Every publication day is a run.  Each micro-batch advances the runs up
    to its latest publication day.  A game date is loaded by the first run
    that sees one of its lines, with all lines published by then, in
    whichever file or micro-batch they arrive; lines published later are
    never added.  A date first published after ``window`` days is never
    loaded (listed in ``<root>/never_loaded``).  Lines whose date may still
    be loaded wait in a pending table.

    ``<root>/runs`` keeps the run of each game date, one small row per date.
    Every output has a folder per batch, overwritten, so a batch replayed
    after a crash rewrites its own rows.  ``<root>/progress`` records the
    last run per batch, so a finished batch is recognised and skipped.
    """
    runs_path = f"{root}/runs"

    def process(batch: DataFrame, batch_id: int) -> None:
        progress = read_progress(spark, root)
        if progress and progress["batch_id"] >= batch_id:
            return
        rows = batch
        if progress:
            rows = rows.unionByName(spark.read.schema(batch.schema).parquet(progress["pending"]))
        rows = stage(spark, rows, "late-days-batch")
        newest = rows.agg(F.max("landed_date")).first()[0]
        if newest is None:
            return
        upto = max(newest, dt.date.fromisoformat(progress["last_run"])) if progress else newest
        in_window = F.col("run") <= F.date_add("game_date", window)

        first = rows.groupBy("game_date").agg(F.min("landed_date").alias("first_landed"))
        run = F.greatest(F.date_add("game_date", 1), F.col("first_landed"))
        if progress:
            known = spark.read.parquet(runs_path).where((F.col("batch") < batch_id) & in_window)
            first = first.join(known.groupBy("game_date").agg(F.min("run").alias("known_run")), "game_date", "left")
            run = F.coalesce("known_run", run)
        dates_path = f"{runs_path}/batch={batch_id}"
        first.select("game_date", run.alias("run")).coalesce(1).write.mode("overwrite").parquet(dates_path)

        placed = rows.join(spark.read.parquet(dates_path), "game_date")
        decided = F.col("run") <= F.lit(upto)
        load_now = placed.where(in_window & decided & (F.col("landed_date") <= F.col("run")))
        (load_now.select(*batch.columns, F.lit(batch_id).alias("batch")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("game_date", "batch").parquet(f"{root}/pitches"))
        missed = placed.where(~in_window).groupBy("game_date").agg(
            F.count(F.lit(1)).alias("pitch_rows"), F.min("landed_date").alias("first_landed"))
        missed.write.mode("overwrite").parquet(f"{root}/never_loaded/batch={batch_id}")
        pending = f"{root}/pending-{batch_id}"
        placed.where(in_window & ~decided).select(*batch.columns).write.mode("overwrite").parquet(pending)
        write_progress(spark, root, {"batch_id": batch_id, "last_run": upto.isoformat(), "pending": pending})

    run_available(source.writeStream.foreachBatch(process), f"{root}/_checkpoint")


def read_progress(spark: SparkSession, root: str) -> dict | None:
    existing = loads.read_existing(spark, f"{root}/progress")
    if existing is None:
        return None
    row = existing.orderBy(F.desc("batch_id")).first()
    return row.asDict() if row else None


def write_progress(spark: SparkSession, root: str, state: dict,
                    schema: str = "batch_id BIGINT, last_run STRING, pending STRING") -> None:
    spark.createDataFrame([state], schema).write.mode("append").parquet(f"{root}/progress")


def stream_late_pitch_days(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """The pitch table that the streamed daily runs build from every landed pitch file."""
    root = root or new_run_dir(spark, "late-days")
    source = file_stream(spark, base_dir, "pitch_log")
    late_pitch_days(spark, source, root)
    return spark.read.schema(source.schema).parquet(f"{root}/pitches").select(*source.columns)


# ---- failure counts ----------------------------------------------------------------

FAILURES = "job_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, execution_id STRING, day INT, batch BIGINT"
PERIOD_COUNTS = "job_name STRING, window_start TIMESTAMP, window_end TIMESTAMP, failures BIGINT"


def failure_counts(spark: SparkSession, source: DataFrame, root: str, period: str = "5 minutes") -> None:
    """Distinct failed executions per job in tumbling periods, however late their lines arrive.

    What is known of each period lies in tables beside the stream's
    checkpoint, not in streaming state, so nothing has to expire and the
    memory needed doesn't grow with the stream.  ``<root>/failed`` keeps each
    failed execution once, by the day of its period (counted from 1970, UTC);
    a micro-batch reads only the days that its own failures fall on.
    ``<root>/counts`` gets the failures that each micro-batch adds, for the
    periods that it changes.  Both have a folder per batch, overwritten, so
    a batch replayed after a crash counts nothing twice.  Failures without an
    execution id or a time aren't counted.
    """
    def process(batch: DataFrame, batch_id: int) -> None:
        failed = (
            batch.where((F.col("result") == "failed") & F.col("execution_id").isNotNull())
            .select("job_name", F.window(F.col("ts").cast("timestamp"), period).alias("w"), F.col("execution_id").cast("string"))
            .select("job_name", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "execution_id")
            .withColumn("day", F.floor(F.unix_seconds("window_start") / 86400).cast("int"))
            .distinct().persist()
        )
        days = [row["day"] for row in failed.select("day").distinct().collect()]  # one number per day
        if not days:
            return
        new = failed
        if set(map(str, days)) & set(partition_values(spark, f"{root}/failed", "day")):
            known = spark.read.schema(FAILURES).parquet(f"{root}/failed").where(F.col("day").isin(days) & (F.col("batch") < batch_id))
            same = [F.col(f"new.{c}").eqNullSafe(F.col(f"known.{c}")) for c in ("day", "job_name", "window_start", "execution_id")]
            new = failed.alias("new").join(known.alias("known"), same, "left_anti")
        (new.withColumn("batch", F.lit(batch_id)).hint("rebalance", "day").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(f"{root}/failed"))
        failed.unpersist()
        added = spark.read.schema(FAILURES).parquet(f"{root}/failed").where(F.col("day").isin(days) & (F.col("batch") == batch_id))
        (added.groupBy("job_name", "window_start", "window_end").agg(F.count("*").alias("failures"))
         .write.mode("overwrite").parquet(f"{root}/counts/batch={batch_id}"))

    run_available(source.writeStream.foreachBatch(process), f"{root}/_checkpoint")


def stream_failure_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Failed attempts per job and five-minute period from the run log read as a stream."""
    root = root or new_run_dir(spark, "failures")
    failure_counts(spark, file_stream(spark, base_dir, "job_runs"), root)
    if not partition_values(spark, f"{root}/counts", "batch"):
        return spark.createDataFrame([], PERIOD_COUNTS)
    added = spark.read.schema(PERIOD_COUNTS).parquet(f"{root}/counts")
    return added.groupBy("job_name", "window_start", "window_end").agg(F.sum("failures").alias("failures"))
