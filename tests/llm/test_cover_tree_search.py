"""Highest inner products against a comparison of all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from statline.llm.cover_tree_search import top_inner_products
from statline.session import read_table


def brute(rows, step, k):
    usable = [(i, vec_id, [math.floor(1024 * float(x)) for x in v]) for i, (vec_id, v) in enumerate(rows)
              if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for i, query_id, query in usable:
        if query_id % step == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), vec_id, j) for j, vec_id, v in usable if j != i)
            found += [(query_id, rank, vec_id, -score) for rank, (score, vec_id, _) in enumerate(scores[:k], 1)]
    return sorted(found)


def search(spark, rows, step, **options):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("row", F.lit("clash")).withColumn("cell", F.lit(1))
    return sorted(tuple(r) for r in top_inner_products(spark, table.repartition(3), F.col("vec_id") % step == 0, **options).collect())


def test_matches_all_pairs_with_many_blocks(spark):
    """Tight groups, a large group of copies and vectors all over the place, in cells of few rows."""
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(6, 12))
    vectors = [centers[i % 6] + rng.normal(size=12) * 0.05 for i in range(500)] + [centers[0]] * 400 + list(rng.normal(size=(300, 12)) * rng.uniform(0, 3, (300, 1)))
    rows = [(int(i), v.astype(np.float32).tolist()) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    want = brute(rows, 20, 10)
    assert len(want) == 600
    assert search(spark, rows, 20, block_rows=100, sample_rows=300) == want
    assert search(spark, rows, 20) == want


def test_odd_vectors_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (10, [0.5, -1.0]), (10, [0.5, -1.0]), (3, [1.0]), (4, []), (5, None), (6, [None, 1.0]), (7, [nan, 1.0]), (20, [inf, 1.0]), (None, [1.0, 1.0]),
            (-10, [1000.0, 1000.0])]
    assert search(spark, rows, 10) == brute(rows, 10, 10)
    assert search(spark, rows[:1], 10) == []
    assert search(spark, rows[:0], 10) == search(spark, rows[3:5], 10) == []


def test_all_embeddings(spark, sf_small):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, sf_small, "embeddings").collect()]
    assert search(spark, rows, 100) == brute(rows, 100, 10)
