"""Season-statistics splits: flattening the open stat map and naming its columns."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.functions.numbers import to_double, to_whole

PLAYER_FIXED = ("player_id", "player_name", "team_id", "team_name", "league_name", "position", "rank")
TEAM_FIXED = ("team_id", "team_name", "rank")


def splits(payloads: DataFrame) -> DataFrame:
    """One row per split of the first ``stats`` element of each parsed payload (``s``)."""
    return payloads.select(
        "payload_id", "season", "stat_group", "level", "snapshot_date",
        F.explode(F.get(F.col("doc.stats"), 0)["splits"]).alias("s"),
    )


def player_splits(payloads: DataFrame) -> DataFrame:
    """Player splits with the seven fixed columns and the other stat keys as a text map."""
    s = F.col("s")
    return splits(payloads).select(
        "payload_id", "stat_group", "snapshot_date",
        to_whole(s["player"]["id"]).alias("player_id"), s["player"]["fullName"].alias("player_name"),
        to_whole(s["team"]["id"]).alias("team_id"), s["team"]["name"].alias("team_name"),
        s["league"]["name"].alias("league_name"), s["position"]["abbreviation"].alias("position"),
        to_whole(s["rank"]).alias("rank"),
        F.map_filter(s["stat"], lambda k, v: ~k.isin(*PLAYER_FIXED)).alias("stats"),
    )


def team_splits(payloads: DataFrame) -> DataFrame:
    """Team splits with ``team_id``, ``team_name``, ``rank`` and the other stat keys as a text map."""
    s = F.col("s")
    return splits(payloads).select(
        "payload_id", "stat_group", "snapshot_date",
        to_whole(s["team"]["id"]).alias("team_id"), s["team"]["name"].alias("team_name"),
        to_whole(s["rank"]).alias("rank"),
        F.map_filter(s["stat"], lambda k, v: ~k.isin(*TEAM_FIXED)).alias("stats"),
    )


def stat_value(stats_col: str, key: str):
    """A statistic read as a decimal: numbers, or text that is a signed decimal such as ``.300``."""
    return to_double(F.col(stats_col)[key])


def clean_column_name(name: str) -> str:
    """Characters outside ``[0-9A-Za-z_]`` become ``_``; a leading digit gets ``_``; empty becomes ``_``."""
    cleaned = re.sub(r"[^0-9a-zA-Z_]", "_", name)
    if not cleaned:
        return "_"
    return "_" + cleaned if cleaned[0].isdigit() else cleaned


def unique_column_names(names: Iterable[str], taken: Iterable[str] = ()) -> list[str]:
    """Clean names in the given order, suffixing ``_1``, ``_2`` ... until unique ignoring case."""
    used = {t.lower() for t in taken}
    out = []
    for name in names:
        base = clean_column_name(name)
        candidate, i = base, 0
        while candidate.lower() in used:
            i += 1
            candidate = f"{base}_{i}"
        used.add(candidate.lower())
        out.append(candidate)
    return out


def name_columns(keys: DataFrame, group_cols: list[str]) -> DataFrame:
    """Column names for distinct stat keys, assigned per group in ascending binary key order.

    ``keys`` holds ``group_cols`` and ``source_name``.  Each group is a
    table's key set (tens of names), handled in one pandas call.
    """

    def assign(pdf: pd.DataFrame) -> pd.DataFrame:
        names = sorted(pdf["source_name"].tolist(), key=lambda x: x.encode("utf-8"))
        first = pdf.iloc[0]
        return pd.DataFrame({
            **{c: [first[c]] * len(names) for c in group_cols},
            "source_name": names,
            "column_name": unique_column_names(names),
        })

    schema = ", ".join([f"{c} STRING" for c in group_cols] + ["source_name STRING", "column_name STRING"])
    return keys.groupBy(*group_cols).applyInPandas(assign, schema)

