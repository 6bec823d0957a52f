"""Collocations against a count of every phrase in plain Python."""

import os
import random
import re
from collections import Counter
from urllib.parse import unquote, urlparse

import numpy as np
from pyspark.sql import functions as F

from statline.llm import collocations as module
from statline.llm.collocations import collocations


def brute(rows, most_words, least, per_lang):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, most_words + 1):
                for i in range(len(words) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i : i + size])] += 1
    found = []
    for lang, f in counts.items():
        candidates = [p for p, a in f.items() if len(p) > 1 and a >= least]
        ranked = []
        for p in candidates:
            if any(len(q) > len(p) and f[q] >= f[p] and any(q[i : i + len(p)] == p for i in range(len(q))) for q in candidates):
                continue
            score, k = min((1000 * f[p] * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:per_lang], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def found(spark, rows, **options):
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("n", F.lit("clash")).withColumn("phrase", F.lit(1))
    return sorted(tuple(r) for r in collocations(spark, docs.repartition(3), **options).collect())


def test_matches_a_plain_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "the", "über", "x", "of", "\x00", "a\xa0b", "Ünited"]
    rows = [(None, None), ("en", ""), ("en", " \t. ,;"), (None, "one two one two"), ("und", "one two")]
    for _ in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randrange(1, 80)))
        rows.append((rng.choice(["en", "de", None]), text + rng.choice(["", " New York City Hall", " new york city hall."])))
    rows += rows[:20] + [("en", "very long " * 30_000)]
    want = brute(rows, 5, 4, 30)
    assert len({row[0] for row in want}) == 3
    assert found(spark, rows, least=4, per_lang=30) == want


def test_no_documents_and_no_phrases(spark):
    assert found(spark, []) == []
    assert found(spark, [("en", "one two"), (None, None)]) == []


def test_longer_phrases_are_sought_only_among_frequent_words(spark, monkeypatch):
    sizes = []

    def staged(session, df, label):
        kept = stage(session, df, label)
        if label == "occurrences":
            sizes.append(sum(os.path.getsize(unquote(urlparse(name).path)) for name in kept.inputFiles()))
        return kept

    stage = module.stage
    monkeypatch.setattr(module, "stage", staged)
    rows = [("en", " ".join(f"w{text}x{i}" for i in range(5000)) + " new york city") for text in range(20)]
    assert found(spark, rows, least=20) == brute(rows, 5, 20, 2000)
    assert len(sizes) == 5 and max(sizes[1:]) < sizes[0] / 20


def test_phrases_that_share_a_hash_are_counted_apart(monkeypatch):
    monkeypatch.setattr(module, "_hashes", lambda lang, words: np.zeros(len(words[0]), np.uint64))
    _, phrases, n = module._tally("en", [np.array([1, 2, 1, 2, 1]), np.array([5, 5, 5, 6, 5])])
    assert dict(zip(map(tuple, phrases.tolist()), n.tolist())) == {(1, 5): 3, (2, 5): 1, (2, 6): 1}
    _, phrases, n = module._tally("en", [np.array([2, 1, 2])], np.array([10, 20, 30]))
    assert dict(zip(phrases[:, 0].tolist(), n.tolist())) == {1: 20, 2: 40}


def test_rows_reach_python_in_small_batches(spark, monkeypatch):
    setting, stage, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", module.stage, []
    monkeypatch.setattr(module, "stage", lambda *args: seen.append(int(spark.conf.get(setting))) or stage(*args))
    before = spark.conf.get(setting)
    docs = spark.createDataFrame([("en", "red fox")] * 3, "lang string, text string")
    assert collocations(spark, docs, most_words=2, least=2).count() == 1
    assert seen and max(seen) <= 1000
    assert spark.conf.get(setting) == before
