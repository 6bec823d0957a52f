"""Keep a stored table at the newest version of each row, whatever order versions arrive in."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.operators.loads import conform, read_existing, replace_partitions
from statline.session import stage, unstage


@dataclass
class MergeReport:
    """How many rows one merge added and replaced."""

    added: int
    replaced: int


def newest_versions(lines: DataFrame, key: Sequence[str], version_col: str) -> DataFrame:
    """One line per key: the greatest ``version_col``, then the greatest line, column by column.

    Nulls are below all values.  The choice depends on the lines alone, so
    merging in pieces, in any order or twice ends with the same line.
    """
    rest = [c for c in lines.columns if c != version_col]
    newest = lines.groupBy(*key).agg(F.max(F.struct(version_col, *rest)).alias("_newest"))
    return newest.select("_newest.*").select(*lines.columns)


def _matching(rows: DataFrame, others: DataFrame, cols: Sequence[str], how: str) -> DataFrame:
    """Semi or anti join in which nulls equal each other."""
    wanted = others.select(*[F.col(c).alias(f"_other_{c}") for c in cols]).distinct()
    same = F.lit(True)
    for c in cols:
        same &= rows[c].eqNullSafe(wanted[f"_other_{c}"])
    return rows.join(wanted, same, how)


def merge_newest(spark: SparkSession, batch: DataFrame, path: str, key: Sequence[str], version_col: str,
                 partition_col: str) -> MergeReport:
    """Merge a batch into the table at ``path``, which holds one line per key.

    Only partitions that hold a line of the batch, before or after, are
    written.  A newer line replaces the whole older one, also when it
    belongs to another partition.  Running a batch again, for instance after
    a crash, completes it.  Whole lines are shuffled once: those of the batch
    and of the partitions it touches.
    """
    stored = read_existing(spark, path)
    if stored is None:
        newest_versions(batch, key, version_col).write.partitionBy(partition_col).parquet(path)
        written = read_existing(spark, path)
        return MergeReport(0 if written is None else written.count(), 0)
    batch = conform(batch, stored.schema)
    older = _matching(stored.select(*dict.fromkeys([*key, partition_col])), batch, key, "left_semi")
    parts = {value for (value,) in batch.select(partition_col).union(older.select(partition_col)).distinct().collect()}
    touched = F.col(partition_col).isin([value for value in parts if value is not None])
    if None in parts:
        touched |= F.col(partition_col).isNull()

    both = batch.withColumn("_stored", F.lit(False)).unionByName(
        stored.where(touched).withColumn("_stored", F.lit(True)), allowMissingColumns=True)
    # of equal lines the stored one stays, as _stored is the last column
    rest = [c for c in both.columns if c not in (version_col, "_stored")]
    newest = both.groupBy(*key).agg(F.max(F.struct(version_col, *rest, "_stored")).alias("_newest"), F.bool_or("_stored").alias("_known"))
    # the written copy doesn't depend on the partitions that it replaces
    content = stage(spark, newest.select("_newest.*", "_known"), "partitions")
    lines = content.select(*[c for c in both.columns if c != "_stored"])
    replace_partitions(lines, path, partition_col)
    for value in parts - {value for (value,) in lines.select(partition_col).distinct().collect()}:  # all lines moved elsewhere
        folder = "__HIVE_DEFAULT_PARTITION__" if value is None else value
        lines.limit(0).drop(partition_col).write.mode("overwrite").parquet(f"{path}/{partition_col}={folder}")
    report = content.agg(F.count_if(~F.col("_known")), F.count_if(F.col("_known") & ~F.col("_stored"))).first()
    unstage(spark, content)
    return MergeReport(*report)
