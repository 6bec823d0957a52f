"""Strict number parsing: only plain signed decimals become numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal: digits with an optional fraction, or a bare fraction.
# Exponents, "nan", "inf", digit separators and type suffixes are refused.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def to_double(text: Column) -> Column:
    """Text to DOUBLE when it is a signed decimal (white space around allowed), else NULL."""
    t = F.regexp_replace(text, r"(?U)^\s+|\s+$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def to_whole(text: Column) -> Column:
    """Text to BIGINT when it is a signed decimal with no fractional part, else NULL."""
    d = to_double(text)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def report_number(token: Column, strip_parentheses: bool = False) -> Column:
    """A report statistic: optional outer parentheses, one trailing ``%``, then a decimal.

    ``.`` and anything else that is not a signed decimal give NULL; ``50%`` is 50.
    """
    t = token
    if strip_parentheses:
        t = F.regexp_replace(t, r"^[()]+|[()]+$", "")
    t = F.regexp_replace(t, "%$", "")
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))
