"""Base scores against a plain count, and the mixed model on held-out documents."""

import math
import os
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from statline.llm import language_model


def test_base_scores_match_plain_counts(spark):
    texts = [None, "", "One two  THREE", "one\ttwo", "unseen Ünder", "two two two", "x" * 5000, " \t", " lead and trail "]
    rows = [(i, t) for i, t in enumerate(texts * 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("word", F.lit("clash"))
    got = {r.doc_id: r for r in language_model.score_texts(spark, docs, "doc_id % 9 <> 4").collect()}
    tokens = {i: [*(t or "").encode().lower().split(), None] for i, t in rows}
    counts = Counter(w for i, ws in tokens.items() if i % 9 != 4 for w in ws)
    n, v = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for i, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(counts[w] > 0 for w in words), n)
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0


def test_next_bytes_have_probabilities_that_sum_to_one():
    rng = np.random.default_rng(1)
    tables = rng.integers(0, 20, (2, language_model.CONTEXTS << language_model.SLOT_BITS)).astype(np.float32)
    weights = rng.normal(0.2, 0.1, (language_model.GATES, language_model.CONTEXTS + 1))
    code = language_model.byte_code(rng.integers(0, 1000, 256) ** 3)
    speller = language_model.Speller(tables, weights, code)
    coded = language_model.Coded([bytes([b]) for b in range(256) if b != 32], code)
    first = np.zeros(len(coded.codes))
    for places, bit, slots in coded.bits():
        mixed = language_model._mix(speller.predictions[slots], speller.weights[:, speller.gates[slots].max(axis=0)])
        first[places] -= np.logaddexp(0, np.where(bit, -1, 1) * mixed.astype(float))
    whole = np.exp(first[coded.first]).sum() + 10 ** speller.costs([b""])[0]
    assert math.isclose(whole, 1, rel_tol=1e-9)


def test_each_byte_has_a_code_that_starts_no_other():
    for counts in (np.zeros(256, np.int64), np.arange(256), np.array([10**15] + [0] * 255)):
        codes, lengths = language_model.byte_code(counts)
        written = sorted(format(code, f"0{length}b") for code, length in zip(codes, lengths))
        assert len(written) == 256 and max(lengths) <= 40
        assert not any(after.startswith(before) for before, after in zip(written, written[1:]))


def test_a_code_of_digits_starts_no_other():
    counts = np.random.default_rng(4).integers(0, 1000, 1 << 12) ** 3
    codes, lengths = language_model.byte_code(counts, language_model.DIGIT_BITS)
    written = sorted(format(code, f"0{length}b") for code, length in zip(codes, lengths))
    assert not (lengths % language_model.DIGIT_BITS).any()
    assert not any(after.startswith(before) for before, after in zip(written, written[1:]))


def test_words_in_their_places_read_memory_once_in_a_digit():
    """All groups have probabilities that sum to one, after no more look-ups than the code has digits."""
    rng = np.random.default_rng(5)
    code = language_model.byte_code(rng.integers(0, 1000, 1 << language_model.GROUP_BITS) ** 3, language_model.DIGIT_BITS)
    groups = np.arange(1 << language_model.GROUP_BITS, dtype=np.uint64)
    names = groups << np.uint64(64 - language_model.GROUP_BITS)
    for fewest in (0, 50):  # with a gate for each place, and with one for all
        counts = rng.integers(fewest, 90, (1, language_model.ORDER_CONTEXTS << language_model.ORDER_SLOT_BITS)).astype(np.float32)
        mixer = language_model.OrderMixer(counts, rng.normal(0.2, 0.1, language_model.first_weights(language_model.ORDER_CONTEXTS).shape))
        coded = language_model.Ordered(names, np.array([len(names)]), code)
        coded.contexts = [np.full_like(context, context[5]) for context in coded.contexts]  # all groups after the same words
        assert len(list(coded.digits())) == code[1].max() // language_model.DIGIT_BITS
        assert math.isclose(np.exp(mixer.logs(coded))[:-1].sum(), 1, rel_tol=1e-4)


def test_beats_word_frequencies_on_held_out_documents(spark, sf_small):
    got = [r for r in language_model.document_scores(spark, sf_small).collect() if r.held_out]
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 1 for r in got)
    spelled_out = [r for r in got if r.n_known == r.n_tokens]
    assert len(spelled_out) > 3
    assert sum(r.score for r in spelled_out) > sum(r.base_score for r in spelled_out)


def test_known_words_are_priced_by_the_words_before(spark):
    """No word pair occurs twice in the scored texts; only their order differs."""
    learned = ["the red fox saw a small dog near old trees"] * 40 + ["trees old near dog small a saw fox red the"] * 2
    rows = list(enumerate([*learned, "the red fox saw a small dog near old trees", "fox the near red trees saw dog a old small"]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(spark, docs, "doc_id < 42").collect()}
    assert got[42] > got[43] + 3


def test_an_empty_table(spark):
    assert language_model.score_texts(spark, spark.createDataFrame([], "doc_id long, text string"), "true").count() == 0


def test_texts_reach_python_in_small_batches(spark, monkeypatch):
    setting, stage, seen = "spark.sql.execution.arrow.maxRecordsPerBatch", language_model.stage, {}
    monkeypatch.setattr(language_model, "stage", lambda s, df, label: seen.update({label: int(spark.conf.get(setting))}) or stage(s, df, label))
    before = spark.conf.get(setting)
    docs = spark.createDataFrame([(1, "red fox"), (2, "red dog")], "doc_id long, text string")
    assert language_model.score_texts(spark, docs, "true").count() == 2
    assert seen["vocabulary"] <= 1000 and seen["scores"] <= 1000
    assert spark.conf.get(setting) == before
