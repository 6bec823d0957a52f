"""Removal of repeated passages against a brute-force search of every window."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from statline.llm import substring_dedup


def brute(rows, window):
    seen, result = set(), {}
    for doc_id, text in sorted(rows, key=lambda row: (row[0], hashlib.md5((row[1] or "").encode()).hexdigest())):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                gone |= set(range(i, i + window))
            seen.add(key)
        result.setdefault(doc_id, []).append((len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return {doc_id: sorted(found) for doc_id, found in result.items()}


def odd_texts(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "the", "ü", "Ωx", "long-word,", " "] + [f"w{i}" for i in range(40)]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randrange(5, 60))] for _ in range(12)]
    passages += [["ha"] * 45, ["x", "y"] * 30, ["p", "q", "r"] * 15]
    texts = [None, "", "one", "ha " * 19, "ha " * 20, "ha " * 21, "ha " * 400]
    for _ in range(70):
        words = []
        for _ in range(rng.randrange(1, 7)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randrange(30))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return texts + texts[-5:]


@pytest.mark.parametrize("seed", [1, 2])
def test_removes_what_brute_force_removes(spark, seed):
    texts = odd_texts(seed)
    ids = random.Random(seed).sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("start", F.lit(0)).repartition(5)
    assert removed(docs) == brute(rows, 20)


def removed(docs):
    got = {}
    for r in substring_dedup.remove_repeated_passages(docs).collect():
        got.setdefault(r.doc_id, []).append((r.n_words, r.n_removed, r.kept))
    return {doc_id: sorted(found) for doc_id, found in got.items()}


def test_repeated_rows_and_ids(spark):
    text = " ".join(f"w{i}" for i in range(30))
    assert removed(spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")) == {1: [(30, 0, text), (30, 30, "")]}
    texts = odd_texts(3)
    rows = [(random.Random(i).randrange(12), text) for i, text in enumerate(texts + texts[::4])]
    assert removed(spark.createDataFrame(rows, "doc_id long, text string").repartition(4)) == brute(rows, 20)


def test_equal_windows_get_equal_symbols():
    rng = np.random.default_rng(3)
    passage = rng.integers(1, 9, 60).astype(np.uint64)
    words = np.concatenate([rng.integers(1, 9, 30).astype(np.uint64), passage, [0], passage, rng.integers(1, 9, 30).astype(np.uint64), [0]]).astype(np.uint64)
    starts, place, name = substring_dedup.window_symbols(words, words == 0, 20)
    found = {s: (p - s, n) for s, p, n in zip(starts.tolist(), place.tolist(), name.tolist())}
    assert all(found[30 + i] == found[91 + i] for i in range(41))


def test_the_opening_of_a_batch_gets_the_symbols_of_its_repeats():
    rng = random.Random(4)
    for _ in range(100):
        opening = " ".join(f"w{rng.randrange(500)}" for _ in range(20))
        words, walls, offsets = substring_dedup._joined([f"{opening} one end".encode(), f"{opening} another end".encode()])
        starts, place, name = substring_dedup.window_symbols(words, walls, 20)
        first, second = np.searchsorted(starts, offsets[:2])
        assert (place[first] - starts[first], name[first]) == (place[second] - starts[second], name[second])


def test_an_empty_table_and_null_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert substring_dedup.remove_repeated_passages(empty).count() == 0
    text = " ".join(f"w{i}" for i in range(25))
    rows = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    got = {r.doc_id: r.n_removed for r in substring_dedup.remove_repeated_passages(rows).collect()}
    assert got == {None: 0, 1: 0, 2: 25}
