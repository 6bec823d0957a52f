"""Text expressions: trimming, tokenising and name handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.strip/str.split see it: Unicode White_Space
# (no-break space included) plus the four ASCII separator controls.
_WS = r"[\s\x1c-\x1f]"
TRIM_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"
SPLIT_PATTERN = rf"(?U){_WS}+"

# A playoff seed in front of a team name, e.g. "No. 3 ".
SEED_PATTERN = r"(?U)^No\.\s*\d+\s+"


def trim_ws(col: Column) -> Column:
    """Remove leading and trailing white space, no-break spaces included."""
    return F.regexp_replace(col, TRIM_PATTERN, "")


def tokens(trimmed: Column) -> Column:
    """Split an already trimmed string on runs of white space."""
    return F.split(trimmed, SPLIT_PATTERN)


def strip_seed(col: Column) -> Column:
    """Drop a leading playoff seed such as ``No. 1`` from a team name."""
    return F.regexp_replace(col, SEED_PATTERN, "")


def full_name(first: Column, last: Column) -> Column:
    """First name, a space and last name, trimmed; missing parts are empty."""
    return trim_ws(F.concat_ws(" ", F.coalesce(first, F.lit("")), F.coalesce(last, F.lit(""))))


def align_tokens(arr: Column, n: int) -> Column:
    """Keep the last ``n`` tokens, left-padding short arrays with ``.``."""
    return F.slice(F.concat(F.array_repeat(F.lit("."), n), arr), -n, n)
