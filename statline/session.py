"""Session helpers: table paths and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


#: Tables whose feed adds columns over time, so that older files lack some.
GROWING_TABLES = {"pitch_log"}


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, stored as ``<base_dir>/<name>.parquet``, with the columns of all its files."""
    merged = "true" if name in GROWING_TABLES else "false"
    return spark.read.option("mergeSchema", merged).parquet(os.path.join(base_dir, f"{name}.parquet"))


#: Private folders of local sessions that name no shared one, by Spark application id.
_PRIVATE_ROOTS: dict[str, str] = {}
#: Names of the folders that stage() wrote in this process.
_STAGED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder that holds written tables and stream checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without that setting gets a private folder of its own, which
    ``DataFrame.checkpoint`` then uses too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    if sc.applicationId not in _PRIVATE_ROOTS:
        root = tempfile.mkdtemp(prefix="statline-")
        sc.setCheckpointDir(os.path.join(root, "rdd"))
        _PRIVATE_ROOTS[sc.applicationId] = root
    return _PRIVATE_ROOTS[sc.applicationId]


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def _hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, local or remote, as Hadoop's Java objects."""
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path, jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of a partition column as text, read from a table's folder names; none if the table is absent."""
    pattern, files = _hadoop_path(spark, f"{path}/{column}=*")
    found = files.globStatus(pattern) or []
    return [unquote(status.getPath().getName()[len(column) + 1 :]) for status in found]


def stage(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result once as Parquet under the checkpoint root and read it back.

    Later steps then start from files instead of re-running (and
    re-planning) the lineage, and a lost executor only costs the re-read.
    The folder goes when the application ends, or earlier by ``unstage``.
    """
    path = new_run_dir(spark, f"stage-{label}")
    df.write.parquet(path)
    _STAGED.add(os.path.basename(path))
    jvm_path, files = _hadoop_path(spark, path)
    files.deleteOnExit(jvm_path)
    return spark.read.schema(df.schema).parquet(path)


def unstage(spark: SparkSession, staged: DataFrame) -> None:
    """Delete what ``stage`` wrote for these rows, once nothing will read them again."""
    for folder in {os.path.dirname(name) for name in staged.inputFiles()}:
        if os.path.basename(folder) in _STAGED:
            jvm_path, files = _hadoop_path(spark, folder)
            files.delete(jvm_path, True)
            _STAGED.discard(os.path.basename(folder))
