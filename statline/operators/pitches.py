"""Pitch-line operators: repeated-line handling, lookback windows and daily-run arithmetic.

Pitch lines arrive as daily files; a line downloaded twice is an exact
copy.  Distinct lines are found on the natural key plus a fingerprint of
the whole row, so the shuffle carries a few columns rather than every
measure and the long free-text description.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")


def row_fingerprint(cols: Sequence[str]) -> tuple[Column, Column]:
    """Two independent hashes of a whole row (96 bits); NULLs are told apart from values."""
    mask = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in cols])
    return F.xxhash64(mask, *cols), F.hash(mask, *cols)


def distinct_lines(df: DataFrame, keep: Sequence[str], key: Sequence[str] = PITCH_KEY) -> DataFrame:
    """One row per distinct whole line, carrying only ``keep`` (plus the key).

    Rows equal in every column collapse to one.  The deduplication groups
    on the natural key and the row fingerprint, with map-side combining, so
    a hot key or a hot pitcher costs no more than any other.
    """
    h1, h2 = row_fingerprint(df.columns)
    cols = list(dict.fromkeys([*key, *keep]))
    return df.select(*cols, h1.alias("_h1"), h2.alias("_h2")).distinct().select(*cols)


def lookback(df: DataFrame, as_of: Column, n: int = 3, date_col: str = "game_date") -> DataFrame:
    """Rows whose date lies from ``as_of - n`` to ``as_of - 1`` inclusive (``n = 1`` is yesterday)."""
    return df.where(F.col(date_col).between(F.date_sub(as_of, n), F.date_sub(as_of, 1)))


def visible(df: DataFrame, as_of: Column, landed_col: str = "landed_date") -> DataFrame:
    """Rows published on or before the run date."""
    return df.where(F.col(landed_col) <= as_of)


def day_range(spark, start: Column, end: Column, name: str = "day") -> DataFrame:
    """One row per calendar day from ``start`` to ``end`` inclusive; none when start is after end."""
    return spark.range(1).select(
        F.explode(F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))).alias(name)
    )


def first_load_run(counts: DataFrame, window: int = 3) -> DataFrame:
    """Per game date, the daily run that loads it, under date skipping with a ``window``-day lookback.

    ``counts`` holds ``(game_date, landed_date, rows)``.  Runs happen every
    day; the run of day ``r`` sees lines published by ``r`` and covers dates
    ``r - window`` to ``r - 1``.  Date ``D`` is loaded by the first run from
    ``D + 1`` on that sees one of its lines, provided that is no later than
    ``D + window``.  Output: ``(game_date, load_run)``, ``load_run`` NULL when
    the date is never loaded.
    """
    first = counts.groupBy("game_date").agg(F.min("landed_date").alias("first_landed"))
    run = F.greatest(F.date_add("game_date", 1), F.col("first_landed"))
    return first.select(
        "game_date", "first_landed",
        F.when(run <= F.date_add("game_date", window), run).alias("load_run"),
    )


def run_visibility(counts: DataFrame, window: int = 3) -> DataFrame:
    """``(as_of, game_date, rows)``: lines of each date visible to each daily run that covers it.

    A group of lines published on day ``L`` for date ``D`` is visible to runs
    ``max(L, D + 1)`` to ``D + window``; the fan-out is at most ``window``
    runs per group, and groups are one per (date, landing day).
    """
    start = F.greatest(F.col("landed_date"), F.date_add("game_date", 1))
    end = F.date_add("game_date", window)
    runs = counts.select(
        "game_date", "rows",
        F.explode(F.when(start <= end, F.sequence(start, end)).otherwise(F.array().cast("array<date>"))).alias("as_of"),
    )
    return runs.groupBy("as_of", "game_date").agg(F.sum("rows").alias("rows"))
