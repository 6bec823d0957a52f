"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.components import connected_components
from statline.session import read_table, stage

#: A code is cut into TABLES parts of PART_BITS bits, each with a table of its own.
TABLES, PART_BITS = 4, 16
BITS = TABLES * PART_BITS


def learn_rotation(sample: np.ndarray, rounds: int = 30) -> np.ndarray:
    """The projection to BITS signs: principal directions, rotated until the signs lose the least.

    Each round takes the signs of the rotated vectors, then the rotation that
    brings the vectors nearest to these signs.  The vectors aren't centred:
    every sign then changes across a plane through the origin, and a small
    angle between two vectors can change few of them, wherever most lie.
    """
    _, _, directions = np.linalg.svd(sample, full_matrices=False)
    directions = directions[:BITS].T
    if directions.shape[1] < BITS:  # fewer dimensions than bits: further bits look along random directions
        extra = np.random.default_rng(0).normal(size=(sample.shape[1], BITS - directions.shape[1]))
        directions = np.hstack([directions, extra / np.linalg.norm(extra, axis=0)])
    projected = sample @ directions
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ rotation >= 0, 1.0, -1.0).T @ projected)
        rotation = (left @ right).T
    return directions @ rotation


def _unit(vectors: DataFrame, carry: list[str]) -> DataFrame:
    """Rows whose vector can be compared, with its direction in double precision."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("values", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.sqrt(F.aggregate("values", F.lit(0.0), lambda total, x: total + x * x))
    return (vectors.where("label is not null and embedding is not null").withColumn("values", values).where(finite)
            .withColumn("length", length).where("length > 0").select(*carry, F.transform("values", lambda x: x / F.col("length")).alias("unit")))


def _codes(projection: np.ndarray):
    """Add each vector's code, its signs as bits."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, len(projection)))
            for row, unit in zip(rows, batch.column("unit")):
                values = unit.values.to_numpy(zero_copy_only=False)[: len(projection)]
                row[: len(values)] = values
            signs = np.packbits(rows @ projection >= 0, axis=1)
            yield pa.record_batch([*batch.columns, pa.array(signs.view(np.int64).ravel(), pa.int64())], [*batch.schema.names, "code"])

    return of


def _part(code: Column, table: Column | int) -> Column:
    return F.call_function("shiftrightunsigned", code, F.lit(PART_BITS) * table).bitwiseAND(F.lit((1 << PART_BITS) - 1))


def near_links(spark: SparkSession, nodes: DataFrame, least_cosine: float) -> DataFrame:
    """Links (a, b), a < b, among nodes (node, label, unit, code).

    Each vector looks in every table for codes whose part differs in one bit
    at most, so all pairs within 2 * TABLES - 1 bits meet.  A pair is taken
    from the first table where it meets, and kept if its vectors are near.
    """
    narrow = nodes.select("node", "label", "code", F.posexplode(F.array(*[_part(F.col("code"), i) for i in range(TABLES)])).alias("table", "part"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << i).cast("long") for i in range(PART_BITS)])
    asked = narrow.select(F.col("node").alias("a"), "label", F.col("code").alias("code_a"), "table", F.explode(F.transform(flips, lambda f: F.col("part").bitwiseXOR(f))).alias("part"))
    different = F.col("code_a").bitwiseXOR(F.col("code"))
    first = F.coalesce(*[F.when(F.bit_count(_part(different, i)) <= 1, i) for i in range(TABLES)])
    met = asked.join(narrow, ["label", "table", "part"]).where(F.col("a") < F.col("node")).where(first == F.col("table")).select("a", F.col("node").alias("b"))
    units = nodes.select("node", "unit")
    both = (met.join(units.select(F.col("node").alias("a"), F.col("unit").alias("unit_a")), "a")
            .join(units.select(F.col("node").alias("b"), F.col("unit").alias("unit_b")), "b"))
    cosine = F.aggregate(F.zip_with("unit_a", "unit_b", lambda x, y: x * y), F.lit(0.0), lambda total, x: total + x)
    return both.where((F.size("unit_a") == F.size("unit_b")) & (cosine >= least_cosine)).select("a", "b")


def near_duplicates(spark: SparkSession, vectors: DataFrame, least_cosine: float = 0.98, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of one label whose cosine is ``least_cosine`` or more.

    Returns for every row: vec_id, n_links (vectors linked with it directly),
    component_id (the smallest vec_id it is linked with through others,
    itself included) and kept (whether that is its own).  Rows with a null
    label, or whose vector is null, zero or has a null or non-finite value,
    link with nothing.  The rotation is learned from at most ``sample_rows``
    vectors, picked by a hash; all vectors are indexed.  Equal vectors are
    one node, so a group of copies costs no links.  vec_ids should be distinct.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    usable = stage(spark, _unit(rows, ["vec_id", "label"]), "vectors")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("unit").toArrow()["unit"].to_pylist()
    if not sample:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    size = max(map(len, sample))
    projection = learn_rotation(np.array([unit + [0.0] * (size - len(unit)) for unit in sample]))
    groups = usable.groupBy("label", "unit").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    nodes = stage(spark, groups.mapInArrow(_codes(projection), groups.select("*").schema.add("code", "long")), "codes")
    links = stage(spark, near_links(spark, nodes, least_cosine), "links")
    members = connected_components(spark, links)

    both = links.union(links.select("b", "a"))
    copies = nodes.select(F.col("node").alias("b"), "copies")
    linked = both.join(copies, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("others"))
    found = (nodes.join(linked, "node", "left").join(members, "node", "left")
             .select("label", "unit", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id")))
    judged = usable.join(found, ["label", "unit"]).select("vec_id", "n_links", "component_id")
    return rows.select("vec_id").join(judged, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def embedding_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings, by a cosine of 0.98."""
    return near_duplicates(spark, read_table(spark, base_dir, "embeddings"), least_cosine=0.98)
