"""Re-runnable loads into Parquet tables.

* :func:`append_evolving` creates the table if absent, lets later batches add
  columns, refuses a batch whose values would not survive the stored types,
  and does nothing for an empty batch.
* :func:`append_new_dates` appends only rows whose date is not in the table
  yet (NULL dates always pass), partitioned by that date, so a second run
  adds nothing.
* :func:`append_new_keys` does so by finer keys, such as date and game.
* :func:`replace_partitions` overwrites exactly the partitions present in the
  batch (dynamic partition overwrite); an empty batch changes nothing.
* :func:`append_parent_child` writes a child table before its parent, each
  behind an anti join on the key, so a crash between the writes heals on
  the next run.

Plain Parquet has no multi-table transactions; these rules assume one
writer per table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statline.session import partition_values, stage


class SchemaConflict(ValueError):
    """A batch would change stored values if written with the table's types."""


def read_existing(spark: SparkSession, path: str) -> DataFrame | None:
    """The stored table with every file's columns merged, or None if it does not exist.

    Only a missing path counts as "no table"; any other error is raised.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def conform(batch: DataFrame, stored: T.StructType) -> DataFrame:
    """Cast batch columns to the stored types where no value changes; raise otherwise.

    New columns are kept as they are (the table grows).  Numbers of another
    type are cast only after a check finds that each survives the cast
    there and back: no fraction is cut, no large integer rounded.
    """
    stored_types = {f.name: f.dataType for f in stored.fields}
    casts, changed = {}, {}
    for f in batch.schema.fields:
        target = stored_types.get(f.name)
        if target is None or target == f.dataType:
            continue
        if isinstance(target, T.NumericType) and isinstance(f.dataType, T.NumericType):
            back = F.col(f.name).try_cast(target).try_cast(f.dataType)
            differs = ~F.col(f.name).eqNullSafe(back)
            if {type(target), type(f.dataType)} & {T.FloatType, T.DoubleType}:
                # 2 ** 63 as a fraction casts to the largest BIGINT, and that back to 2 ** 63
                differs |= F.coalesce(F.col(f.name).cast("double") == 2.0**63, F.lit(False))
            changed[f.name] = F.count_if(differs)
        elif not isinstance(target, T.StringType):
            raise SchemaConflict(f"column {f.name}: stored {target.simpleString()}, batch {f.dataType.simpleString()}")
        casts[f.name] = target
    if changed:
        counts = batch.agg(*[c.alias(n) for n, c in changed.items()]).first().asDict()
        bad = {n: v for n, v in counts.items() if v}
        if bad:
            raise SchemaConflict(f"numbers that the stored types would change: {bad}")
    return batch.select(*[
        F.col(c).cast(casts[c]).alias(c) if c in casts else F.col(c) for c in batch.columns
    ])


@dataclass
class AppendReport:
    """What one append did."""

    path: str
    rows_fetched: int = 0
    rows_skipped: int = 0
    rows_loaded: int = 0
    skipped_dates: list = field(default_factory=list)
    created: bool = False
    refused: str | None = None


def append_evolving(spark: SparkSession, batch: DataFrame, path: str, partition_by: list[str] | None = None,
                    report: AppendReport | None = None) -> AppendReport:
    """Append ``batch`` to the Parquet table at ``path``, allowing added columns."""
    report = report or AppendReport(path)
    if batch.isEmpty():
        return report
    existing = read_existing(spark, path)
    if existing is None:
        report.created = True
    else:
        try:
            batch = conform(batch, existing.schema)
        except SchemaConflict as exc:
            report.refused = str(exc)
            return report
    writer = batch.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return report


def _per_date(dates: DataFrame) -> DataFrame:
    """Worked-out rows of a table with one short row per calendar date.

    Spark then knows their true size, and joins them to a large batch
    without shuffling it as long as they are below its broadcast limit.
    """
    return dates.sparkSession.createDataFrame(dates.toArrow(), dates.schema)


def skip_loaded_dates(batch: DataFrame, loaded: DataFrame, date_col: str) -> DataFrame:
    """Batch rows whose date is not loaded; rows with a NULL date always pass.

    Every task gets the loaded dates, one short row per calendar date, so the batch is not shuffled.
    """
    return batch.join(F.broadcast(loaded.select(date_col).distinct()), date_col, "left_anti")


def first_batch_per_date(batch: DataFrame, date_col: str, order_col: str) -> DataFrame:
    """Of rows from several arrival batches, keep each date's rows of its earliest batch.

    Equivalent to appending the batches one by one in ``order_col`` order
    with date skipping; NULL dates are kept from every batch.  The earliest
    batch per date is a small aggregate (one row per date), joined back.
    """
    firsts = batch.where(F.col(date_col).isNotNull()).groupBy(date_col).agg(F.min(order_col).alias("_first"))
    joined = batch.join(_per_date(firsts), date_col, "left")
    return joined.where(F.col(date_col).isNull() | (F.col(order_col) == F.col("_first"))).drop("_first")


def _append_unseen(batch: DataFrame, seen: Column, path: str, report: AppendReport, partition_by: str) -> AppendReport:
    """Write the rows that aren't ``seen`` and count all of them while doing so: the batch is worked out once."""
    counted = Observation()
    flagged = batch.withColumn("_seen", F.coalesce(seen, F.lit(False))).observe(
        counted, F.count(F.lit(1)).alias("fetched"), F.count_if("_seen").alias("skipped"),
        F.sort_array(F.collect_set(F.when(F.col("_seen"), F.col(partition_by)))).alias("dates"))
    flagged.where(~F.col("_seen")).select(*[c for c in batch.columns if c != "_stored"]).write.mode("append").partitionBy(partition_by).parquet(path)
    report.rows_fetched, report.rows_skipped = counted.get["fetched"], counted.get["skipped"]
    report.rows_loaded = report.rows_fetched - report.rows_skipped
    report.skipped_dates = list(counted.get["dates"])
    return report


def _conformed(batch: DataFrame, existing: DataFrame | None, report: AppendReport) -> DataFrame | None:
    """The batch with the stored types, or None if values would change: the report then says why and nothing is loaded."""
    report.created = existing is None
    try:
        return batch if existing is None else conform(batch, existing.schema)
    except SchemaConflict as exc:
        report.refused, report.rows_fetched = str(exc), batch.count()
        return None


def append_new_dates(spark: SparkSession, batch: DataFrame, path: str, date_col: str = "game_date",
                     order_col: str | None = None) -> AppendReport:
    """Append the rows whose ``date_col`` is not yet in the table, partitioned by it.

    Returns counts of rows fetched, skipped and loaded, and the skipped dates.
    A re-run finds every date loaded and appends nothing (rows with a NULL
    date are appended each time, as they match no loaded date).  Loaded dates
    are known from the table's folders, so no stored row is read.
    """
    report = AppendReport(path)
    if date_col not in batch.columns:
        return append_evolving(spark, batch, path, report=report)
    if order_col is not None:
        batch = first_batch_per_date(batch, date_col, order_col)
    batch = _conformed(batch, read_existing(spark, path), report)
    if batch is None:
        return report
    return _append_unseen(batch, F.col(date_col).cast("string").isin(partition_values(spark, path, date_col)), path, report, date_col)


def append_new_keys(spark: SparkSession, batch: DataFrame, path: str, keys: list[str], date_col: str = "game_date") -> AppendReport:
    """Append the rows whose ``keys`` are not yet in the table, partitioned by ``date_col``.

    With a key finer than the date, what arrives late for a date that is
    partly loaded still gets in, once.  Rows of one batch that share their
    keys are loaded together; rows with a NULL key pass each time.
    """
    report = AppendReport(path)
    existing = read_existing(spark, path)
    batch = _conformed(batch, existing, report)
    if batch is None:
        return report
    if existing is None:
        return _append_unseen(batch, F.lit(False), path, report, date_col)
    stored = existing.select(*keys).distinct().withColumn("_stored", F.lit(True))
    return _append_unseen(batch.join(stored, keys, "left").select(*batch.columns, "_stored"), F.col("_stored"), path, report, date_col)


def replace_partitions(batch: DataFrame, path: str, partition_col: str) -> None:
    """Overwrite the ``partition_col`` partitions present in ``batch``; others stay."""
    (batch.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def append_parent_child(spark: SparkSession, parent: DataFrame, child: DataFrame, parent_path: str,
                        child_path: str, key: str) -> tuple[int, int]:
    """Append new parent rows and their children, child table first.

    Both batches are written once under the checkpoint folder first, so
    that writing a table cannot change a plan that reads it.  Each write skips keys the table already
    holds (NULL keys equal each other), so re-running after a crash
    between the two writes completes the parent without doubling children.
    Returns the numbers of child and parent rows appended.
    """
    parent = stage(spark, parent, "parent-batch")
    child = stage(spark, child, "child-batch")
    written = []
    # the staged batches no longer depend on the tables written below
    for df, path in ((child, child_path), (parent, parent_path)):
        existing = read_existing(spark, path)
        if existing is not None:
            have = existing.select(F.col(key).alias("_k")).distinct()
            df = stage(spark, df.join(have, df[key].eqNullSafe(have["_k"]), "left_anti"), "new-rows")
        n = df.count()
        if n:
            append_evolving(spark, df, path)
        written.append(n)
    return written[0], written[1]
