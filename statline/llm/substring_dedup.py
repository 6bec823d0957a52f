"""Remove long passages that occur earlier in the corpus, found by recompression.

Every text is parsed into symbols, bottom-up: first each run of one repeated
word gets a name, then, in several rounds, each pair of neighbouring symbols
that a hash of their names puts on opposite sides gets a name.  A name is a
hash of what it stands for, so every task gives equal content the same name
without asking the others.  Whether a symbol is formed depends only on a few
words around it, its context, which is tracked exactly.  So whenever two
passages are equal, all symbols whose context lies inside them are equal too.

Each window of ``window`` words is represented by the longest symbol of the
highest level whose context lies within it.  Neighbouring windows mostly
share it.  Spark then

1. finds symbols that occur more than once, which few other windows share,
2. verifies the windows that these represent by a 128-bit hash of their words,
3. removes all words of windows that also start earlier.

Texts that are exact copies are recognised first and need no windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.arrow import text_slices, utf8
from statline.session import read_table

#: Odd multipliers of the hashes.
_MIX = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)
#: Rounds in which pairs get names; more rounds make longer symbols, of which fewer fit in a window.
ROUNDS = 4
_MAX_CACHED_WORDS = 400_000
#: Rows that share a doc_id count their words from multiples of 2 ** ROW_SHIFT, which no text reaches.
ROW_SHIFT = 31


class _WordNames(dict):
    """The 64-bit name of each word met so far by this worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        name = self[word] = xxhash.xxh3_64_intdigest(word)
        return name


_names = _WordNames()


def word_names(text: bytes) -> np.ndarray:
    """The names of a text's words, which are runs of anything but ASCII white space."""
    words = text.split()
    return np.fromiter(map(_names.__getitem__, words), np.uint64, len(words))


def _mixed(values: np.ndarray, seed: int) -> np.ndarray:
    """Scrambled 64-bit values."""
    x = (values ^ np.uint64(seed * _MIX[2] % 2**64)) * np.uint64(_MIX[0])
    x ^= x >> np.uint64(32)
    x *= np.uint64(_MIX[1])
    return x ^ (x >> np.uint64(29))


class _Symbols:
    """One level of the parse: names, first word, and context [left, right) of each symbol."""

    def __init__(self, name, start, left, right, wall):
        self.name, self.start, self.left, self.right, self.wall = name, start, left, right, wall

    def runs(self) -> _Symbols:
        """Name every run of equal symbols; to know where it ends, its neighbours are read."""
        new = np.ones(len(self.name), bool)
        new[1:] = (self.name[1:] != self.name[:-1]) | self.wall[1:] | self.wall[:-1]
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(self.name)) - 1
        count = last - first + 1
        name = np.where(count > 1, _mixed(self.name[first] + count.astype(np.uint64), 1), self.name[first])
        return _Symbols(name, self.start[first], self.left[np.maximum(first - 1, 0)],
                        self.right[np.minimum(last + 1, len(self.name) - 1)], self.wall[first])

    def pairs(self, level: int) -> _Symbols:
        """Name every pair whose first symbol is on the left side and whose second is on the right side."""
        side = (_mixed(self.name, level) >> np.uint64(63)).astype(bool)
        opens, closes = ~side & ~self.wall, side & ~self.wall
        joined = opens[:-1] & closes[1:]
        first, second = np.append(joined, False), np.append(False, joined)
        left, right = self.left.copy(), self.right.copy()
        alone = np.flatnonzero(opens & ~first)  # its right neighbour was read
        right[alone] = self.right[np.minimum(alone + 1, len(right) - 1)]
        alone = np.flatnonzero(closes & ~second)  # its left neighbour was read
        left[alone] = self.left[np.maximum(alone - 1, 0)]
        pair = np.flatnonzero(first)
        right[pair] = self.right[pair + 1]
        name = self.name.copy()
        name[pair] = _mixed(_mixed(self.name[pair], 2) + self.name[pair + 1] * np.uint64(_MIX[2]), 3)
        keep = ~second
        return _Symbols(name[keep], self.start[keep], left[keep], right[keep], self.wall[keep])


def window_symbols(words: np.ndarray, wall: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, symbol positions, symbol names) of all windows without a wall.

    ``wall`` marks separators between texts.  Windows with equal words get
    equal names, at equal distances from their starts.
    """
    at = np.arange(len(words))
    walls = np.append(0, np.cumsum(wall))
    starts = np.flatnonzero(walls[window:] == walls[:-window]) if len(words) >= window else at[:0]
    levels = [_Symbols(words, at, at, at + 1, wall)]
    levels.append(levels[0].runs())
    for _ in range(ROUNDS):
        levels.append(levels[-1].pairs(len(levels) + 3))
    place, name = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.uint64)
    open_ = np.arange(len(starts))
    for level in reversed(levels):
        if not len(open_):
            break
        first = np.searchsorted(level.left, starts[open_], "left")
        n = np.searchsorted(level.right, starts[open_] + window, "right") - first
        inside = n > 0
        found, first, n = open_[inside], first[inside], n[inside]
        length = np.diff(np.append(level.start, len(words))).astype(np.uint64)
        rank = (length << np.uint64(56)) | (_mixed(level.name, 2) >> np.uint64(8))
        best, symbol = rank[first], first.copy()
        for k in range(1, int(n.max(initial=0))):
            other = np.minimum(first + k, len(rank) - 1)
            better = (k < n) & (rank[other] > best)
            best[better], symbol[better] = rank[other[better]], other[better]
        place[found], name[found] = level.start[symbol], level.name[symbol]
        open_ = open_[~inside]
    return starts, place, name


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(words, walls, offsets): the names of all texts' words, with a wall before and after each text."""
    wall = np.zeros(1, np.uint64)
    parts = [wall]  # without it, the first text's opening would have less context than its repeats
    for text in texts:
        parts += [word_names(text), wall]
    lengths = [len(part) for part in parts[1::2]]
    offsets = np.append(0, np.cumsum(np.array(lengths, np.int64) + 1)) + 1
    walls = np.zeros(offsets[-1], bool)
    walls[offsets - 1] = True
    return np.concatenate(parts), walls, offsets


def _once_each(keys: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, repeated): which rows come first (by order) among those of an equal key, and which have others."""
    ranked = np.lexsort((order, *keys.T)) if keys.ndim > 1 else np.lexsort((order, keys))
    same = (keys[ranked[1:]] == keys[ranked[:-1]])
    same = same.all(axis=1) if keys.ndim > 1 else same
    first, repeated = np.ones(len(keys), bool), np.zeros(len(keys), bool)
    first[ranked[1:]] = ~same
    repeated[ranked[1:]] |= same
    repeated[ranked[:-1]] |= same
    return first, repeated


def _of_row(places: pa.ListScalar, nth: int, bits: int) -> np.ndarray:
    """Those places of a doc_id, which are followed by ``bits`` further bits, that lie in its nth row, counted from that row's start."""
    places = places.values.to_numpy(zero_copy_only=False)
    return places[places >> (ROW_SHIFT + bits) == nth] & ((1 << (ROW_SHIFT + bits)) - 1)


def _symbol_rows(window: int):
    """Rows (symbol, doc_id, span): the windows (first << 6 | number << 1 | known) that one symbol represents.

    Rows of one symbol are combined before the shuffle: those after the
    first of a batch are known to be repeated and need no company, so they
    get a key of their own.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            batch = batch.filter(batch.column("doc_id").is_valid())
            words, walls, offsets = _joined(utf8(batch.column("text")))
            starts, place, name = window_symbols(words, walls, window)
            if not len(starts):
                continue
            new = np.append(True, (place[1:] != place[:-1]) | (name[1:] != name[:-1]) | (starts[1:] != starts[:-1] + 1))  # n < 32, as a symbol's windows all hold it
            at = np.flatnonzero(new)
            n = np.diff(np.append(at, len(starts)))
            doc = np.searchsorted(offsets, starts[at], "right") - 1
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)[doc]
            start = starts[at] - offsets[doc] + (batch.column("nth").to_numpy().astype(np.int64) << ROW_SHIFT)[doc]
            first, repeated = _once_each(name[at], np.arange(len(at)))
            key = np.where(first, name[at], _mixed(ids.view(np.uint64) + start.astype(np.uint64) * np.uint64(_MIX[1]), 7))
            span = start << 6 | n << 1 | repeated
            yield pa.record_batch([pa.array(key.view(np.int64)), pa.array(ids), pa.array(span)], ["symbol", "doc_id", "span"])

    return of


def _window_rows(window: int):
    """Rows (high, low, doc_id, place): the hash of every window in the given ranges, and start << 1 | known.

    Of equal windows in one batch, all but the earliest are known to be
    later ones, and get a key of their own.
    """
    powers = [np.array([pow(m, k + 1, 2**64) for k in range(window)], np.uint64) for m in _MIX[:2]]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            columns = [batch.column(c) for c in ("doc_id", "nth", "text", "ranges")]
            keys, ids, at = [], [], []
            for doc_id, nth, text, ranges in zip(columns[0].to_pylist(), columns[1].to_pylist(), utf8(columns[2]), columns[3]):
                if not ranges.is_valid or doc_id is None:
                    continue
                spans = _of_row(ranges, nth, 6)
                if not len(spans):
                    continue
                first, n = spans >> 6, spans >> 1 & 31
                starts = np.repeat(first - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
                names = word_names(text)
                hashes = np.zeros((len(starts), 2), np.uint64)
                for k in range(window):
                    word = names[starts + k]
                    hashes[:, 0] += word * powers[0][k]
                    hashes[:, 1] += (word ^ (word >> np.uint64(31))) * powers[1][k]
                keys.append(hashes)
                ids.append(np.full(len(starts), doc_id, np.int64))
                at.append(starts + (nth << ROW_SHIFT))
            if not keys:
                continue
            key, doc, start = np.concatenate(keys), np.concatenate(ids), np.concatenate(at)
            order = np.empty(len(doc), np.int64)
            order[np.lexsort((start, doc))] = np.arange(len(doc))
            first, _ = _once_each(key, order)
            own = _mixed(doc.view(np.uint64) + start.astype(np.uint64) * np.uint64(_MIX[1]), 7)
            high, low = np.where(first, key[:, 0], own), np.where(first, key[:, 1], start.astype(np.uint64))
            yield pa.record_batch([pa.array(high.view(np.int64)), pa.array(low.view(np.int64)), pa.array(doc),
                                   pa.array(start << 1 | ~first)], ["high", "low", "doc_id", "place"])

    return of


def _kept_rows(window: int):
    """Rows (doc_id, n_words, n_removed, kept): what is left of each text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            total, removed, kept = [], [], []
            columns = [batch.column(c) for c in ("nth", "starts", "copies")]
            for text, nth, starts, copies in zip(utf8(batch.column("text")), columns[0].to_pylist(), columns[1], columns[2].to_pylist()):
                words = text.split()
                total.append(len(words))
                if copies and nth in copies and len(words) >= window:
                    words = []
                elif starts.is_valid:
                    at = _of_row(starts, nth, 0)
                    change = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + window, minlength=len(words) + 1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0).tolist()]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.record_batch([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                                   pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return of


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Drop each word that lies in a window of ``window`` words which also starts earlier.

    Takes (doc_id, text); earlier means in a smaller doc_id, or before in the
    same text.  Windows are judged on the texts as given, not on what is left
    of them.  Returns doc_id, n_words, n_removed and kept (the remaining
    words joined by single spaces) for every row.  Words are runs of anything
    but ASCII white space.  A null text has no words.  Rows that share a
    doc_id follow each other in the order of their texts' MD5, so of repeated
    rows one keeps its words.  A row with a null doc_id keeps all its words,
    and no other row loses any because of it.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    digest = F.md5(F.coalesce("text", F.lit("")).cast("binary"))
    in_id = Window.partitionBy("doc_id").orderBy("digest")
    nth = (F.row_number().over(in_id) - 1).alias("nth")
    # All three joins read the texts in the same form, so Spark shuffles these once.
    texts = rows.repartition("doc_id").withColumn("digest", digest).select("doc_id", "text", nth)
    digests = rows.where("doc_id is not null").select("doc_id", digest.alias("digest")).select(
        "doc_id", "digest", nth, F.coalesce(F.lag("digest").over(in_id) == F.col("digest"), F.lit(False)).alias("again"))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = digests.join(first, "digest").where("doc_id > first_id or again").groupBy("doc_id").agg(F.collect_list("nth").alias("copies"))

    originals = texts.join(copies, "doc_id", "left").where("copies is null or not array_contains(copies, nth)").select("doc_id", "nth", "text")
    symbols = originals.mapInArrow(_symbol_rows(window), "symbol long, doc_id long, span long")
    by_symbol = Window.partitionBy("symbol").orderBy("doc_id", "span")
    ranges = (symbols.withColumn("others", F.lag("span").over(by_symbol).isNotNull() | F.lead("span").over(by_symbol).isNotNull())
              .where("span % 2 = 1 or others").groupBy("doc_id").agg(F.collect_list("span").alias("ranges")))

    windows = texts.join(ranges, "doc_id", "left").mapInArrow(_window_rows(window), "high long, low long, doc_id long, place long")
    by_hash = Window.partitionBy("high", "low").orderBy("doc_id", "place")
    later = (windows.withColumn("nth", F.row_number().over(by_hash)).where("place % 2 = 1 or nth > 1")
             .groupBy("doc_id").agg(F.collect_list(F.shiftright("place", 1)).alias("starts")))
    return texts.join(later, "doc_id", "left").join(copies, "doc_id", "left").mapInArrow(
        _kept_rows(window), "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words or more that occur earlier are removed."""
    kept = remove_repeated_passages(read_table(spark, base_dir, "documents"), window=20)
    return kept.withColumn("kept_sha256", F.sha2(F.col("kept").cast("binary"), 256))
