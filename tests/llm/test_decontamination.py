"""Benchmark passages against a brute-force search for every window."""

import random
import re

from pyspark.sql import functions as F

from statline.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, size):
    windows = {}
    for item, text in items:
        found = words(text)
        for i in range(max(1, len(found) - size + 1)) if found else []:
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    result = {}
    for doc, text in docs:
        have, hit, names = words(text), set(), set()
        for window, owners in windows.items():
            for i in range(len(have) - len(window) + 1):
                if tuple(have[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    names |= owners
        result[doc] = (len(have), len(hit), sorted(str(n) for n in names if n is not None))
    return result


def rows(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "Éa", "x9", "don't", "über", " ", "w", "\x7f"] + [f"v{i}" for i in range(12)]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(rng.randrange(8, 40))) for i in range(12)] + [(99, "v1 v2"), (98, "Éa"), (97, ""), (96, None), (None, text(11)), (3, text(12))]
    docs = [(0, None), (1, ""), (2, "..."), (3, "V1, v2"), (4, text(3000))]
    for i in range(5, 60):
        parts = [text(rng.randrange(30))]
        for _ in range(rng.randrange(3)):
            part = (rng.choice(items)[1] or "").split()
            start = rng.randrange(len(part) + 1)
            parts += [" - ".join(part[start : start + rng.randrange(25)]).upper(), text(rng.randrange(10))]
        docs.append((i, "\n".join(parts)))
    return docs, items


def check(spark, docs, items):
    documents = spark.createDataFrame(docs, "doc_id long, text string").withColumn("items", F.lit(1))
    found = decontamination.find_benchmark_passages(documents, spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == brute(docs, items, 10)


def test_marks_what_brute_force_marks(spark):
    check(spark, *rows(1))


def test_a_benchmark_in_several_blocks_gives_the_same(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 100)
    check(spark, *rows(2))


def test_empty_tables(spark):
    docs, items = rows(3)
    check(spark, docs, [])
    check(spark, [], items)


def test_a_large_benchmark_in_another_script_is_split(spark, monkeypatch):
    sizes, matcher = [], decontamination.Matcher
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", 100)
    monkeypatch.setattr(decontamination, "Matcher", lambda items, window: sizes.append(len(items)) or matcher(items, window))
    items = [(i, " ".join(f"слово{i}ю{j}" for j in range(25))) for i in range(10)]
    table = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(table.withColumnRenamed("item_id", "doc_id"), table).collect()
    assert len(sizes) == 3 and sum(sizes) == 10
    assert all((r.n_words, r.n_hit, r["items"]) == (25, 25, [str(r.doc_id)]) for r in found)
