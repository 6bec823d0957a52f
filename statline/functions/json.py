"""JSON helpers: payload validity, either-or values and latest-response picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_json_object(payload: Column) -> Column:
    """True when the text is one complete JSON object (white space around it allowed).

    ``json_object_keys`` is NULL for broken text, arrays and scalars, but
    reads no further than the first object, and accepts repeated keys.  Text
    that continues after the object shows when the payload is read as the
    only member of an array, and as one of two.
    """
    alone = F.json_array_length(F.concat(F.lit("["), payload, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), payload, F.lit(",0]"))) == 2
    return F.coalesce(F.json_object_keys(payload).isNotNull() & alone & followed, F.lit(False))


#: What lies between two numbers of a JSON text, whole strings included, and the next number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(payload: Column) -> Column:
    """A JSON text with all its numbers in quotes, so that reading them as text gives them as written (``1.10``, ``1e3``)."""
    return F.regexp_replace(payload, _NEXT_NUMBER, '$1"$2"')


def variant_text(v: Column) -> Column:
    """A VARIANT scalar as text; numbers become plain digits (``12.0`` gives ``12``)."""
    kind = F.schema_of_variant(v)
    as_long = F.try_variant_get(v, "$", "bigint")
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.startswith("OBJECT") | kind.startswith("ARRAY"), F.lit(None).cast("string"))
        .when(as_long.isNotNull() & (F.try_variant_get(v, "$", "double") == as_long), as_long.cast("string"))
        .otherwise(F.try_variant_get(v, "$", "string"))
    )


def localized_name(v: Column) -> Column:
    """A name given as text, or as an object whose ``default`` member holds it."""
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", F.try_variant_get(v, "$", "string"))
        .when(kind.startswith("OBJECT"), F.try_variant_get(v, "$.default", "string"))
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, carrying ``cols``.

    Built on ``max_by`` so that Spark combines map-side before the shuffle;
    a key that holds a large share of the rows therefore costs no more than
    any other key.
    """
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_pick")
    )
    return picked.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols if c not in keys])
