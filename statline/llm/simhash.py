"""Near-duplicate texts by SimHash fingerprints and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.arrow import text_slices, utf8
from statline.llm.components import connected_components
from statline.session import read_table, stage

BITS = 64
#: Seed of the shingles' XXH64.
SEED = 42
#: Fingerprints of one table that share a masked value: up to so many are compared pair by pair.
PAIRWISE_UP_TO = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """A bit is set if more than half of the text's shingles have it set in their XXH64.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle is one shingle; one without words
    has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    span = min(shingle_words, len(words))
    starts = np.append(0, ends[: len(words) - span] + 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[start:end], SEED) for start, end in zip(starts, ends[span - 1 :].tolist())), np.uint64, len(starts))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = 2 * bits.sum(axis=0, dtype=np.int64) > len(starts)
    return int(np.packbits(over_half, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text) -> (doc_id, bits), the fingerprint as a signed 64-bit integer; a null text has no words."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = np.array([fingerprint(text, shingle_words) for text in utf8(batch.column("text"))], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(of, "doc_id long, bits long")


def covering_masks(radius: int) -> list[int]:
    """Masks such that two fingerprints within the radius agree under at least one of them.

    Every bit position gets a non-zero vector of radius + 1 binary digits,
    and every non-zero vector v makes a mask of the positions whose vector
    has an odd product with v.  At most ``radius`` differing positions can't
    span all radius + 1 dimensions, so some v is orthogonal to all of them:
    its mask leaves out every differing bit.
    """
    vectors = range(1, 2 ** (radius + 1))
    of_position = [vectors[i % len(vectors)] for i in range(BITS)]
    return [sum(1 << i for i, a in enumerate(of_position) if (a & v).bit_count() % 2) for v in vectors]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(spark: SparkSession, distinct: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (bits) within the radius of each other.

    One row for each covering mask puts fingerprints that agree under it in
    one bucket.  Small buckets are compared pair by pair.  In a large one,
    each fingerprint instead names all values at half the radius from it
    (outside the mask, where alone its bucket can differ), and is linked to
    the smallest fingerprint that names the same value: two fingerprints
    within the radius always name a common value, so the same components
    come out, with rows in proportion to the bucket and not to its square.
    """
    masks = covering_masks(radius)
    keyed = stage(spark, distinct.select("bits", F.posexplode(F.array(*[F.lit(_signed(m)) for m in masks])).alias("mask", "kept"))
                  .select("bits", "mask", (F.col("bits").bitwiseAND(F.col("kept"))).alias("key")), "masked")
    sizes = keyed.groupBy("mask", "key").count().where("count > 1")
    small = keyed.join(sizes.where(F.col("count") <= PAIRWISE_UP_TO).select("mask", "key"), ["mask", "key"])
    pairs = (small.withColumnRenamed("bits", "a").join(small.withColumnRenamed("bits", "b"), ["mask", "key"])
             .where("a < b").where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= radius).select("a", "b"))

    def flips(mask: int) -> list[int]:
        """Exclusive-or values that change up to half the radius (rounded up) of the bits outside the mask."""
        found = {0}
        for _ in range((radius + 1) // 2):
            found |= {x ^ (1 << i) for x in found for i in range(BITS) if not mask >> i & 1}
        return sorted(_signed(x) for x in found)

    large = keyed.join(sizes.where(F.col("count") > PAIRWISE_UP_TO).select("mask", "key"), ["mask", "key"])
    near = F.element_at(F.array(*[F.array(*[F.lit(x) for x in flips(m)]) for m in masks]), F.col("mask") + 1)
    named = large.select("mask", "bits", F.explode(near).alias("flip")).select(
        "mask", "bits", F.col("bits").bitwiseXOR(F.col("flip")).alias("center"))
    lowest = named.groupBy("mask", "center").agg(F.min("bits").alias("b"), F.count("*").alias("n")).where("n > 1")
    stars = named.join(lowest, ["mask", "center"]).where("bits <> b").select(F.col("bits").alias("a"), "b")
    return pairs.union(stars)


def near_duplicates(spark: SparkSession, docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group texts whose fingerprints are linked, directly or through others, at up to ``radius`` differing bits.

    Takes (doc_id, text) and returns one row for each of its rows: doc_id,
    fingerprint (16 hexadecimal digits), component_id (the smallest doc_id
    of the group).  ``radius`` must be even, so that two fingerprints within
    it always meet halfway.  Texts with equal fingerprints are one node, so a
    group of copies costs no links.  A null text has no words, like an empty
    one; both have fingerprint 0.  A null doc_id stays, and never names a
    group unless all of the group's ids are null.
    """
    if radius % 2:
        raise ValueError("radius must be even")
    prints = stage(spark, fingerprints(docs, shingle_words), "fingerprints")
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    members = connected_components(spark, near_links(spark, nodes.select("bits"), radius))
    grouped = nodes.join(members.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("component"))
    lowest = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(lowest, "component").select("bits", "component_id")
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, up to 2 differing bits."""
    return near_duplicates(spark, read_table(spark, base_dir, "documents"), shingle_words=3, radius=2)
