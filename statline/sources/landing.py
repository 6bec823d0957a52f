"""Readers for raw landings: JSON responses and CSV downloads saved as files, and report files.

The daily fetchers save each response as one file under ``key=value``
folders (for example ``sport=volleyball-men/division=d1/board_date=2026-01-05``),
and each downloaded report as a file named in a download manifest.  These
readers turn such folders into the landed tables the jobs take.
"""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from statline.session import stage

#: Fields past the longest header that are still told apart.
SURPLUS_FIELDS = 8


def read_landed_json(spark: SparkSession, folder: str) -> DataFrame:
    """One row per response file: the folder keys as columns, ``payload`` (the file's text) and ``path``.

    Each file is read whole, so a response is one value however many lines
    it spans.  Partition discovery turns the ``key=value`` folders into
    typed columns; Spark splits the files over tasks.
    """
    return (
        spark.read.text(folder, wholetext=True)
        .withColumnRenamed("value", "payload")
        .withColumn("path", F.input_file_name())
    )


def read_downloaded_files(spark: SparkSession, folder: str, manifest: DataFrame) -> DataFrame:
    """Downloaded files joined to their manifest: ``(report_url, content, declared_length)``.

    ``manifest`` holds ``report_url``, ``file_name`` (the name the file was
    saved under) and ``declared_length`` (NULL when the server sent none).
    A manifest entry whose file is missing gives ``content`` NULL, which the
    integrity check rejects as not a report file.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        F.element_at(F.split("path", "/"), -1).alias("file_name"), "content")
    return manifest.join(files, "file_name", "left").select(
        "report_url", F.coalesce("content", F.lit(b"").cast("binary")).alias("content"), "declared_length")


def _column_names(header: str) -> list[str]:
    """The names in a header line, in lower case; a blank one gets its place, a repeated one a number."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header.removeprefix("\ufeff")]), []), 1):
        name = name.strip().lower() or f"column_{i}"
        names.append(name if name not in names else f"{name}_{i}")
    return names


#: Texts that can be read as a type without a change of meaning; others are tried as they are.
READABLE = {
    "bigint": r"^[+-]?[0-9]+$",
    "double": r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)$",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$",
}


def _typed(text: Column, kind: str) -> Column:
    if kind == "string":
        return text
    value = F.trim(text)
    return F.when(value.rlike(READABLE[kind]), value.try_cast(kind)) if kind in READABLE else value.try_cast(kind)


def read_csv_downloads(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """Rows of all CSV files under ``path``, whose header lines may name different columns in any order.

    ``types`` gives the known columns and their types.  Columns that files
    have beyond these follow as text.  Two more columns account for what was
    not kept: ``source_file``, and ``unreadable``, an array of (column, text)
    for texts that their column's type can't hold, which become NULL, and for
    fields beyond the header (column NULL).

    Empty text is NULL.  Quoted fields may hold commas, quotes (doubled) and
    line breaks, so a file is read by one task.  Only the distinct header
    lines reach the Spark driver, a handful however many files there are.
    """
    reader = spark.read.option("recursiveFileLookup", True)
    # A file's first line is the first one of its first block.
    lines = reader.text(path).where("_metadata.file_block_start = 0").select(
        "value", F.col("_metadata.file_path").alias("source_file"), F.monotonically_increasing_id().alias("at"))
    headers = stage(spark, lines.groupBy("source_file").agg(F.min_by("value", "at").alias("header")), "csv-headers")
    generations = [row.header for row in headers.select("header").distinct().orderBy("header").collect()]
    columns = [_column_names(header) for header in generations]
    added = sorted({name for names in columns for name in names} - {name.lower() for name in types})

    width = max(map(len, columns), default=0) + SURPLUS_FIELDS
    cells = StructType([StructField(f"_c{i}", StringType()) for i in range(width)])
    rows = reader.schema(cells).csv(path, header=True, multiLine=True, escape='"').select("*", F.col("_metadata.file_path").alias("source_file"))
    numbers = spark.createDataFrame(list(enumerate(generations)), "generation INT, header STRING")
    # One short row per file goes to every task, so the texts are not shuffled.
    rows = rows.join(F.broadcast(headers.join(F.broadcast(numbers), "header").select("source_file", "generation")), "source_file")

    def text_of(name: str) -> Column:
        places: dict[int, list[int]] = {}
        for generation, names in enumerate(columns):
            if name.lower() in names:
                places.setdefault(names.index(name.lower()), []).append(generation)
        return F.coalesce(F.lit(None).cast("string"), *[F.when(F.col("generation").isin(of), F.nullif(f"_c{i}", F.lit(""))) for i, of in places.items()])

    def beyond(generation: int) -> Column:
        return F.when(F.col("generation") == generation, F.array(*[F.nullif(f"_c{i}", F.lit("")) for i in range(len(columns[generation]), width)]))

    wanted = types | dict.fromkeys(added, "string")
    texts = rows.select("source_file", *[text_of(name).alias(name) for name in wanted],
                        F.coalesce(*map(beyond, range(len(columns))), F.array().cast("array<string>")).alias("_beyond"))
    lost = [F.when(F.col(name).isNotNull() & _typed(F.col(name), kind).isNull(), F.struct(F.lit(name).alias("column"), F.col(name).alias("text")))
            for name, kind in wanted.items() if kind != "string"]
    surplus = F.transform("_beyond", lambda text: F.when(text.isNotNull(), F.struct(F.lit(None).cast("string").alias("column"), text.alias("text"))))
    return texts.select(*[_typed(F.col(name), kind).alias(name) for name, kind in wanted.items()], "source_file",
                        F.array_compact(F.concat(F.array(*lost), surplus)).alias("unreadable"))
