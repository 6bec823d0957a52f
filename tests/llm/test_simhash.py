"""SimHash groups against a brute-force comparison of every pair."""

import random

import xxhash
from pyspark.sql import functions as F

from statline.llm import simhash


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = min(3, len(words))
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + n]), seed=42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_components(prints, radius):
    ids = sorted(prints)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if label[j] < label[i] and (prints[i] ^ prints[j]).bit_count() <= radius:
                    label[i], changed = label[j], True
    return label


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    words = ["Übung", "alpha", "BETA", "gamma", "x", "y z", "tail,", "q"]
    texts = [None, "", " \t\n", "one", "One", "one two", "a b c", "A  B\tC"]
    for _ in range(40):
        base = [rng.choice(words) + str(rng.randrange(50)) for _ in range(rng.randrange(3, 300))]
        texts.append(" ".join(base))
        for _ in range(rng.randrange(3)):
            edited = list(base)
            edited[rng.randrange(len(edited))] = "edit"
            texts.append("\n".join(edited))
    rows = list(enumerate(texts))
    want = {i: brute_fingerprint(t) for i, t in rows}
    groups = brute_components(want, 2)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("bits", F.lit("clash"))
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(spark, docs).collect()}
    assert got == {i: (f"{want[i]:016x}", groups[i]) for i in want}


def test_masks_cover_every_pair_of_positions():
    masks = simhash.covering_masks(2)
    assert len(masks) == 7
    for i in range(64):
        for j in range(64):
            assert any(not m >> i & 1 and not m >> j & 1 for m in masks)


def test_large_buckets_give_the_same_components(spark, monkeypatch):
    rng = random.Random(2)
    values = {rng.getrandbits(64) for _ in range(20)}
    for value in list(values):
        values |= {value ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    rows = [(v - 2**64 if v >> 63 else v,) for v in values]
    prints = spark.createDataFrame(rows, "bits long")

    def components():
        links = simhash.near_links(spark, prints, 2)
        return {(r.node, r.component) for r in simhash.connected_components(spark, links).collect()}

    whole = components()
    monkeypatch.setattr(simhash, "PAIRWISE_UP_TO", 1)
    assert components() == whole


def test_an_empty_table_gives_no_rows(spark):
    assert simhash.near_duplicates(spark, spark.createDataFrame([], "doc_id long, text string")).count() == 0
