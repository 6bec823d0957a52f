"""Links and groups of embeddings against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from statline.llm import embedding_dedup
from statline.session import read_table


def brute(rows):
    """{vec_id: neighbours} by cosine within each label."""
    near = {vec_id: set() for vec_id, _, _ in rows}
    usable = [(i, np.array(v, float), label) for i, v, label in rows if label is not None and v and None not in v and np.all(np.isfinite(np.array(v, float))) and np.any(v)]
    for label in {label for _, _, label in usable}:
        ids = [i for i, _, l in usable if l == label]
        unit = np.array([v / np.linalg.norm(v) for _, v, l in usable if l == label])
        for a, b in np.argwhere(unit @ unit.T >= 0.98):
            if a != b:
                near[ids[a]].add(ids[b])
    return near


def test_finds_nearly_all_links_and_no_others(spark, sf_large):
    """Each tenth embedding also gets three neighbours with cosines around the threshold."""
    rng = np.random.default_rng(7)
    rows = [(r.vec_id, r.embedding, r.label) for r in read_table(spark, sf_large, "embeddings").collect()]
    for vec_id, vector, label in rows[::10]:
        for i in range(3):
            noise = rng.normal(size=len(vector)) * np.linalg.norm(vector) / np.sqrt(len(vector)) * rng.uniform(0.05, 0.22)
            rows.append((100_000 + 10 * vec_id + i, (np.array(vector) + noise).astype(np.float32).tolist(), label))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    want = brute(rows)
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark, table).collect()}
    assert set(got) == set(want)
    assert all(got[i].n_links <= len(want[i]) for i in want)
    assert sum(r.n_links for r in got.values()) >= 0.98 * sum(map(len, want.values())) > 0


def test_odd_vectors_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(5, [1.0, 0.0, 0.0], 1), (3, [1.0, 0.0, 0.0], 1), (9, [2.0, 0.01, 0.0], 1), (2, [1.0, 0.0, 0.0], 2), (1, [1.0, 0.0, 0.0], None),
            (4, None, 1), (6, [0.0, 0.0, 0.0], 1), (7, [nan, 1.0, 0.0], 1), (8, [inf, 1.0, 0.0], 1), (10, [None, 1.0, 0.0], 1), (11, [], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("code", F.lit("clash"))
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(spark, vectors).collect()}
    assert got == {i: (0, i, True) for i, _, _ in rows} | {3: (2, 3, True), 5: (2, 3, False), 9: (2, 3, False)}
    assert embedding_dedup.near_duplicates(spark, vectors.limit(0)).count() == 0
