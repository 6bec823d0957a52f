"""A toxicity classifier that treats mentions of different groups of people alike.

A logistic model over the words of a text and their beginnings, so that it
also knows the forms of an inflected word.  While it is trained, identity
terms in the labelled texts are swapped for others, and a change of score is
penalised: a mention of one group then scores like that of another.  If all
groups are mostly mentioned in toxic texts, any mention can still raise it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.arrow import text_slices, utf8
from statline.session import read_table, stage, unstage

#: Terms for groups of people; those of one line can stand for each other.
IDENTITY_TERMS = (
    ("women", "men"), ("woman", "man"), ("girls", "boys"), ("muslims", "christians", "jews", "hindus", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("black", "white", "asian", "latino"), ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "natives", "refugees"), ("disabled", "deaf", "blind", "elderly", "young"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
)
#: Words are letters; ASCII punctuation, digits and white space part them.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
PREFIXES = (4, 5, 6)
#: For each identity term, its line and its place there.
_PLACES = {term.encode(): (tuple(t.encode() for t in line), i) for line in IDENTITY_TERMS for i, term in enumerate(line)}


def features_of(text: bytes) -> set[str]:
    """The distinct words of a text, and as ``abcd*`` the beginnings of its longer words."""
    words = {word.decode(errors="replace") for word in set(text.translate(_WORDS).split())}
    return words | {word[:n] + "*" for word in words for n in PREFIXES if len(word) > n}


class Model:
    """Weights of features, and the score of a text without any of them."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self._words: dict[bytes, tuple[str, ...]] = {}

    def score(self, text: bytes) -> float:
        """The probability that a text is toxic."""
        found: set[str] = set()
        for word in set(text.translate(_WORDS).split()):
            if word not in self._words:
                if len(self._words) > 500_000:
                    self._words.clear()
                self._words[word] = tuple(f for f in features_of(word) if f in self.weights)
            found.update(self._words[word])
        return 1 / (1 + np.exp(-np.clip(self.bias + sum(self.weights[f] for f in sorted(found)), -30, 30)))


def _document_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (feature, toxic, clean): in how many of a task's texts a feature occurs."""
    for batch in text_slices(batches):
        counts: dict[str, list[int]] = {}
        for toxic, text in zip(batch.column("toxic").to_pylist(), utf8(batch.column("text"))):
            for feature in features_of(text):
                counts.setdefault(feature, [0, 0])[1 - toxic] += 1
        yield pa.record_batch([pa.array(list(counts)), *(pa.array([n[i] for n in counts.values()], pa.int64()) for i in (0, 1))], ["feature", "toxic", "clean"])


def swapped(text: bytes, step: int) -> bytes | None:
    """The words of a text with each identity term replaced by the one ``step`` places on in its line; None without such terms."""
    words = text.translate(_WORDS).split()
    if _PLACES.keys().isdisjoint(words):
        return None
    return b" ".join(_PLACES[w][0][(_PLACES[w][1] + step) % len(_PLACES[w][0])] if w in _PLACES else w for w in words)


def train(labelled: DataFrame, max_texts: int = 20_000, max_features: int = 3_000, swap_penalty: float = 1.0) -> Model:
    """Fit the model on rows (text, toxic 0 or 1).

    The model knows the ``max_features`` most telling features among those of
    3 texts or more, counted over all rows.  Their weights are fitted on at
    most ``max_texts`` rows, picked by a hash of the text.  Without rows of
    both labels, every text gets the share of toxic rows as its score.
    """
    rows = labelled.select(F.col("text").cast("string").alias("text"), F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    totals = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return Model({}, float(np.log((toxic + 0.5) / (clean + 0.5))))
    counts = rows.mapInArrow(_document_features, "feature string, toxic long, clean long").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    identity = sorted({t if n is None else t[:n] + "*" for group in IDENTITY_TERMS for t in group for n in (None, *PREFIXES)})
    odds = F.log(((F.col("toxic") + 0.5) / (toxic + 1)) / ((F.col("clean") + 0.5) / (clean + 1)))
    telling = counts.where("toxic + clean >= 3").withColumn("gain", F.abs(odds) * F.sqrt(F.col("toxic") / toxic + F.col("clean") / clean))
    vocabulary = [r.feature for r in telling.orderBy(F.desc("gain"), "feature").limit(max_features).collect()]
    vocabulary = sorted({*vocabulary, *identity})
    place = {feature: i for i, feature in enumerate(vocabulary)}

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = utf8(batch.column("text"))
            found, changes = [], []
            for text in texts:
                own = {place[f] for f in features_of(text) if f in place}
                others = [{place[f] for f in features_of(other) if f in place} for step in range(1, most) if (other := swapped(text, step)) is not None]
                found.append(sorted(own))
                changes.append([sorted(other - own) + [~f for f in sorted(own - other)] for other in others])
            yield pa.record_batch([batch.column("toxic"), pa.array(found, pa.list_(pa.int32())), pa.array(changes, pa.list_(pa.list_(pa.int32())))],
                                  ["toxic", "found", "changes"])

    most = max(map(len, IDENTITY_TERMS))
    sample = rows.orderBy(F.xxhash64("text"), "toxic").limit(max_texts) if toxic + clean > max_texts else rows
    table = sample.mapInArrow(present, "toxic int, found array<int>, changes array<array<int>>").orderBy("toxic", "found", "changes").toArrow()
    return Model(*_fit(table["toxic"].to_numpy(), table["found"].to_pylist(), table["changes"].to_pylist(), vocabulary, swap_penalty))


def _fit(toxic: np.ndarray, found: list[list[int]], changes: list[list[list[int]]], vocabulary: list[str], swap_penalty: float) -> tuple[dict[str, float], float]:
    """Gradient steps (Adam) on the log loss, the size of the weights, and score changes under swaps."""
    row = np.repeat(np.arange(len(found)), [len(f) for f in found])
    column = np.concatenate([np.array(f, np.int64) for f in found])
    swaps = [change for of_text in changes for change in of_text]  # each feature f that a swap adds, and ~f for those it takes away
    swap = np.repeat(np.arange(len(swaps)), [len(change) for change in swaps])
    changed = np.array([f for change in swaps for f in change], np.int64)
    sign, changed = np.where(changed < 0, -1.0, 1.0), np.where(changed < 0, ~changed, changed)
    n, size = len(found), len(vocabulary)
    weights, bias = np.zeros(size), float(np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5)))
    momentum, scale, bias_momentum, bias_scale = np.zeros(size), np.zeros(size), 0.0, 0.0
    for step in range(1, 401):
        error = 1 / (1 + np.exp(-np.clip(np.bincount(row, weights[column], n) + bias, -30, 30))) - toxic
        slope = np.bincount(column, error[row], size) / n + 2e-5 * weights
        if len(changed):
            change = np.bincount(swap, sign * weights[changed], len(swaps))
            slope += 10 * swap_penalty * np.bincount(changed, sign * change[swap], size) / len(swaps)
        momentum, scale = 0.9 * momentum + 0.1 * slope, 0.99 * scale + 0.01 * slope**2
        bias_momentum, bias_scale = 0.9 * bias_momentum + 0.1 * error.mean(), 0.99 * bias_scale + 0.01 * error.mean() ** 2
        correct = (1 - 0.9**step, 1 - 0.99**step)
        weights -= 0.05 * (momentum / correct[0]) / (np.sqrt(scale / correct[1]) + 1e-7)
        bias -= 0.05 * (bias_momentum / correct[0]) / (np.sqrt(bias_scale / correct[1]) + 1e-7)
    return {feature: float(w) for feature, w in zip(vocabulary, weights) if abs(w) > 1e-4}, bias


def score(docs: DataFrame, model: Model, carry: str = "doc_id", keep_text: bool = False) -> DataFrame:
    """(carry, text) -> (carry, score) for every row, and its text if ``keep_text``; a null text scores as an empty one."""
    kept = ["carried", "text"] if keep_text else ["carried"]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            scores = [model.score(text) for text in utf8(batch.column("text"))]
            yield pa.record_batch([*map(batch.column, kept), pa.array(scores, pa.float64())], [*kept, "score"])

    texts = docs.select(F.col(carry).alias("carried"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(of, texts.select(kept).schema.add("score", "double")).withColumnRenamed("carried", carry)


def train_on_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame, max_texts: int = 20_000) -> Model:
    """A model of labelled documents, but for the fifth that is held out for testing.

    If more than ``max_texts`` documents have a label, a hash of doc_id picks
    about that many.  They are picked among the labels alone, so that the
    documents are read where they lie and only picked texts move.  A doc_id
    labelled more than once counts as toxic if one of its labels says so.
    """
    known = labels.where("toxic in (0, 1) and crc32(cast(doc_id as string)) % 5 <> 0").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = max_texts / max(known.count(), 1)
    picked = known if share >= 1 else known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    picked = F.broadcast(picked.limit(2 * max_texts))  # twice what is expected at most
    texts = stage(spark, docs.select("doc_id", "text").join(picked, "doc_id").select("text", "toxic"), "labelled-texts")
    model = train(texts, max_texts=2 * max_texts)
    unstage(spark, texts)
    return model


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """The toxicity of all documents, as learned from their labels."""
    docs = read_table(spark, base_dir, "documents")
    scores = score(docs, train_on_documents(spark, docs, read_table(spark, base_dir, "labels")))
    return scores.select("doc_id", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
