"""Exact search for the highest inner products, with cover trees over queries and data together."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from statline.llm.arrow import lists
from statline.session import read_table, stage

#: Balls of the next level are smaller by this factor; a node that more than MOST_CHILDREN of them don't cover stays whole.
SHRINK, MOST_CHILDREN = 1.5, 32
#: Nodes of so few vectors are compared one with another.
LEAF_ROWS = 64
#: Vectors of one group that are compared at once, to bound the table of their scores.
SCORED_AT_ONCE = 8192


@dataclass
class Node:
    """Vectors (by row) within a radius of one of them."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray, center: np.ndarray, radius: float) -> Node:
    """Each level covers its node with smaller balls whose centres lie further apart than their radius."""
    node = Node(center, radius, rows)
    if len(rows) <= LEAF_ROWS or not radius:
        return node
    balls, left = [], rows
    while len(left):
        if len(balls) == MOST_CHILDREN:
            return node
        away = np.linalg.norm(points[left] - center, axis=1)
        inside = away <= radius / SHRINK
        balls.append((left[inside], center, float(away[inside].max(initial=0))))
        if not inside.all():
            center = points[left[away.argmax()]]
        left = left[~inside]
    node.children = [cover_tree(points, *ball) for ball in balls if len(ball[0])]
    return node


def _tree(points: np.ndarray) -> Node:
    return cover_tree(points, np.arange(len(points)), points[0], float(np.linalg.norm(points - points[0], axis=1).max()))


class Best:
    """The k highest scores of each query so far; of equal ones, those of the smallest ids."""

    def __init__(self, least: np.ndarray, k: int):
        self.k, self.least = k, least.astype(float)  # no score below it can be among a query's k highest
        self.found: list[tuple[np.ndarray, np.ndarray]] = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(least)

    def add(self, query: int, scores: np.ndarray, rows: np.ndarray, order: np.ndarray) -> None:
        near = scores >= self.least[query]
        scores, rows = np.append(self.found[query][0], scores[near]), np.append(self.found[query][1], rows[near])
        if len(scores) > self.k:
            high = scores >= np.partition(scores, -self.k)[-self.k]
            scores, rows = scores[high], rows[high]
        best = np.lexsort((order[rows], -scores))[: self.k]
        self.found[query] = scores[best], rows[best]
        if len(best) == self.k:
            self.least[query] = max(self.least[query], scores[best[-1]])


def search_block(queries: np.ndarray, least: np.ndarray, own: np.ndarray, data: np.ndarray, ids: np.ndarray, order: np.ndarray, k: int) -> Best:
    """The k highest inner products of each query with data whose id isn't its ``own``.

    Pairs of nodes are taken by the highest score that their centres and radii
    allow.  A pair that can't reach the worst k-th score among its queries is
    passed over.  Vectors hold whole numbers; ``order`` ranks equal scores.
    """
    best = Best(least, k)
    points, others = data.astype(float), queries.astype(float)
    lengths = np.linalg.norm(points, axis=1).max(), np.linalg.norm(others, axis=1).max()
    if lengths[0] * lengths[1] < 2**52:  # then products and their sums are exact as doubles
        data, queries = points, others
    slack = 1 + 1e-9 * lengths[0] * lengths[1]

    def bound(a: Node, b: Node) -> float:
        return float(a.center @ b.center + a.radius * np.linalg.norm(b.center) + b.radius * np.linalg.norm(a.center) + a.radius * b.radius + slack)

    first = _tree(others), _tree(points)
    heap = [(-bound(*first), 0, *first)]
    made = 1
    while heap:
        highest, _, a, b = heapq.heappop(heap)
        if -highest < best.least[a.rows].min():
            continue
        if a.children or b.children:
            split_queries = a.children and (a.radius >= b.radius or not b.children)
            for pair in [(c, b) for c in a.children] if split_queries else [(a, c) for c in b.children]:
                heapq.heappush(heap, (-bound(*pair), made, *pair))
                made += 1
            continue
        for begin in range(0, len(b.rows), SCORED_AT_ONCE):
            rows = b.rows[begin : begin + SCORED_AT_ONCE]
            for some in np.array_split(a.rows, -(-len(a.rows) // 512)):
                for query, scores in zip(some, (queries[some] @ data[rows].T).astype(np.int64)):
                    other = ids[rows] != own[query]
                    best.add(query, scores[other], rows[other], order)
    return best


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Lists of whole numbers as rows of one width; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.asarray(vectors.value_lengths())
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _spread_centers(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to n vectors of the sample, each the one furthest from those before it."""
    chosen, away = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < n and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def top_inner_products(spark: SparkSession, vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                       block_rows: int = 32_768, sample_rows: int = 4_096) -> DataFrame:
    """For each query, the k other rows (vec_id, embedding) with the highest inner product.

    Components x count as floor(scale * x), so that scores are exact.
    ``is_query`` tells from vec_id which rows are queries.  Returns query_id,
    rank (from 1), vec_id and score; of equal scores, smaller vec_ids come first.

    The top level of the index has at most 256 cells, around vectors of a
    sample of at most ``sample_rows``; all rows go to their nearest one.  A
    query visits the cells that can hold a score as high as its k-th best in
    the sample.  Large cells, groups of copies too, are dealt over blocks, and
    each block is searched with a cover tree of its rows and one of its queries.

    Rows without a vec_id take no part, nor do null vectors, those with a null
    or non-finite component, or longer than 2 ** 31 when scaled, whose scores
    might not fit a long.  Of vectors of different length, the shorter one
    continues with zeros.  Rows that share a vec_id are searched apart.
    """
    parts = F.transform("embedding", lambda x: x.cast("double"))
    finite = F.forall("parts", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    length = F.aggregate("parts", F.lit(0.0), lambda total, x: total + x * x * float(scale) ** 2)
    usable = (vectors.select(F.col("vec_id").cast("long").alias("vec_id"), parts.alias("parts")).where("vec_id is not null and parts is not null")
              .where(finite).where(length < 2.0**61))
    rows = stage(spark, usable.select(F.monotonically_increasing_id().alias("row"), "vec_id", is_query.alias("asks"),
                                      F.transform("parts", lambda x: F.floor(x * scale)).alias("vector")), "vectors")
    n, n_queries, width = rows.agg(F.count("*"), F.count_if("asks"), F.max(F.size("vector"))).first()
    result = "query_row long, query_id long, vec_id long, score long, row long"
    if not n_queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    drawn = rows.where(F.pmod(F.xxhash64("row"), F.lit(1 << 30)) < int(min(1, 0.8 * sample_rows / n) * (1 << 30)) + 1) if n > sample_rows else rows
    sample = _matrix(drawn.select("vector").limit(sample_rows).toArrow()["vector"], width).astype(float)
    centers = _spread_centers(sample, min(256, -(-n // block_rows))) if len(sample) else np.zeros((1, width))

    def to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), width).astype(float)
            away = np.stack([np.linalg.norm(points - center, axis=1) for center in centers], axis=1)
            cell = away.argmin(axis=1)
            yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away.min(axis=1))], [*batch.schema.names, "cell", "away"])

    data = stage(spark, rows.mapInArrow(to_cells, rows.select("*").schema.add("cell", IntegerType()).add("away", "double")), "cells")
    cells = {r.cell: (r.n, r.radius) for r in data.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    radius = np.array([cells.get(i, (0, -np.inf))[1] for i in range(len(centers))])

    def to_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _matrix(batch.column("vector"), width).astype(float)
            least = np.full(len(points), -np.inf)
            for some in np.array_split(np.arange(len(points)), -(-len(points) // 1024)):
                if len(sample) > k:  # the query itself may be in the sample
                    least[some] = np.partition(points[some] @ sample.T, -k - 1, axis=1)[:, -k - 1]
            size = np.linalg.norm(points, axis=1)[:, None]
            least -= 1 + 1e-9 * size[:, 0] * np.linalg.norm(sample, axis=1).max(initial=0)
            reach = points @ centers.T + np.where(radius < 0, -np.inf, size * np.maximum(radius, 0) + 1 + 1e-9 * size * np.linalg.norm(centers, axis=1))
            query, cell = np.nonzero(reach >= least[:, None])
            yield pa.record_batch([*batch.columns, pa.array(least), lists(cell.astype(np.int32), np.bincount(query, minlength=len(points)))],
                                  [*batch.schema.names, "least", "visits"])

    blocks = F.element_at(F.create_map(*[F.lit(x) for i, (size, _) in cells.items() for x in (i, -(-size // block_rows))]), F.col("cell"))
    chunks = -(-n_queries // 8192)  # many queries are dealt over copies of each block
    queries = data.where("asks").select("row", "vec_id", "vector")
    queries = queries.mapInArrow(to_visits, queries.select("*").schema.add("least", "double").add("visits", ArrayType(IntegerType())))
    queries = queries.withColumn("chunk", F.pmod(F.xxhash64("row"), F.lit(chunks))).withColumn("cell", F.explode("visits")).drop("visits")
    queries = queries.withColumn("block", F.explode(F.sequence(F.lit(0), blocks - 1)))
    stored = data.select("row", "vec_id", "vector", "cell", F.pmod(F.hash("row"), blocks).alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))).alias("chunk"))

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        names = ["query_row", "query_id", "vec_id", "score", "row"]
        if not asked.num_rows or not held.num_rows:
            return pa.table([pa.array([], pa.int64())] * 5, names)
        row, vec_id = held["row"].to_numpy(), held["vec_id"].to_numpy()
        order = np.empty(len(row), np.int64)
        order[np.lexsort((row, vec_id))] = np.arange(len(row))
        own = asked["row"].to_numpy()
        best = search_block(_matrix(asked["vector"], width), asked["least"].to_numpy(), own, _matrix(held["vector"], width), row, order, k)
        query = np.repeat(np.arange(len(own)), [len(scores) for scores, _ in best.found])
        found = np.concatenate([rows for _, rows in best.found])
        return pa.table([own[query], asked["vec_id"].to_numpy()[query], vec_id[found], np.concatenate([scores for scores, _ in best.found]), row[found]], names)

    keys = ["cell", "block", "chunk"]
    found = queries.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInArrow(search, result)
    best = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding with all others."""
    return top_inner_products(spark, read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)
