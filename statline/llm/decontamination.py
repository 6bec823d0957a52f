"""Find benchmark passages in documents with Wu-Manber multi-pattern search over words."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.arrow import text_slices, utf8
from statline.session import read_table

#: Bytes to words: A-Z become a-z; every other ASCII byte but digits and a-z becomes a blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Words of one matcher's test strings; a larger benchmark is searched in several blocks.
BLOCK_WORDS = 2_000_000
_TABLE_BITS = 20
#: Words that one lane of the search covers.
_LANE = 256


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def windows_of(words: list[bytes], window: int) -> list[tuple[bytes, ...]]:
    """Every run of ``window`` words, or all words if there are fewer; none if there are none."""
    return [tuple(words[i : i + window]) for i in range(max(1, len(words) - window + 1))] if words else []


class PatternSet:
    """Wu-Manber tables for test strings (rows of word numbers from 1) of one length.

    ``shift`` holds, for each hashed block of one or two words, how far the
    search may move on from a place where that block ends.  Strings that
    end in the same block form a bucket.
    """

    def __init__(self, strings: np.ndarray):
        self.length = strings.shape[1]
        self.block = min(2, self.length)
        widest = self.length - self.block + 1
        self.shift = np.full(1 << _TABLE_BITS, widest, np.uint8 if widest < 256 else np.int64)
        for end in range(self.block - 1, self.length):
            np.minimum.at(self.shift, self._blocks(strings, np.full(len(strings), end)), self.length - 1 - end)
        suffix = self._blocks(strings, np.full(len(strings), self.length - 1))
        self.order = np.argsort(suffix, kind="stable")
        self.strings, self.suffix = strings[self.order], suffix[self.order]

    def _blocks(self, strings: np.ndarray, ends: np.ndarray) -> np.ndarray:
        rows = np.arange(len(strings))
        return self._hashed(strings[rows, ends - 1] if self.block == 2 else 0, strings[rows, ends])

    @staticmethod
    def _hashed(before, last: np.ndarray) -> np.ndarray:
        mixed = (np.multiply(before, 40503, dtype=np.int64) + last) * 0x9E3779B1
        return (mixed ^ (mixed >> 21)) & ((1 << _TABLE_BITS) - 1)

    def search(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(starts, strings) of all occurrences in an array of word numbers, where 0 is any other word.

        The array is cut into lanes that move on side by side, each by its own shifts.
        """
        end = np.arange(self.length - 1, len(words), _LANE)
        stop = np.minimum(end + _LANE, len(words))
        starts, found = [], []
        while len(end):
            block = self._hashed(words[end - 1] if self.block == 2 else 0, words[end])
            shift = self.shift[block].astype(np.int64)
            here = np.flatnonzero((shift == 0) & (words[end - self.length + 1] > 0))
            if len(here):
                low, high = (np.searchsorted(self.suffix, block[here], side) for side in ("left", "right"))
                n = high - low
                at = np.repeat(end[here] - self.length + 1, n)
                string = np.repeat(low - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
                for k in range(self.length):  # direct comparison, word by word
                    same = self.strings[string, k] == words[at + k]
                    at, string = at[same], string[same]
                starts.append(at)
                found.append(self.order[string])
            end = end + np.maximum(shift, 1)
            going = end < stop
            end, stop = end[going], stop[going]
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *starts]), np.concatenate([none, *found])


class Matcher:
    """All test strings of some benchmark items, in one set for each length."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        owners: dict[tuple[bytes, ...], set[str]] = {}
        for item, text in items:
            for string in windows_of(words_of(text), window):
                owners.setdefault(string, set()).update([] if item is None else [item])
        self.numbers = {word: i + 1 for i, word in enumerate(sorted({w for string in owners for w in string}))}
        self.sets = []
        for length in sorted({len(string) for string in owners}):
            strings = [string for string in owners if len(string) == length]
            numbers = np.array([[self.numbers[w] for w in string] for string in strings], np.int32)
            self.sets.append((PatternSet(numbers), [sorted(owners[string]) for string in strings]))

    def match(self, texts: list[bytes]) -> Iterator[tuple[np.ndarray, set[str]]]:
        """For each text, which of its words lie in an occurrence, and the items found."""
        split = [words_of(text) for text in texts]
        offsets = np.append(0, np.cumsum([len(words) + 1 for words in split]))
        numbers = np.zeros(offsets[-1], np.int32)
        for words, offset in zip(split, offsets.tolist()):
            numbers[offset : offset + len(words)] = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        change = np.zeros(len(numbers) + 1, np.int64)
        items: dict[int, set[str]] = {}
        for strings, owners in self.sets:
            starts, found = strings.search(numbers)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + strings.length, -1)
            pairs = np.unique(np.stack([np.searchsorted(offsets, starts, "right") - 1, found]), axis=1)
            for text, string in pairs.T.tolist():
                items.setdefault(text, set()).update(owners[string])
        hit = np.cumsum(change) > 0
        for i, words in enumerate(split):
            yield hit[offsets[i] : offsets[i] + len(words)], items.get(i, set())


def _mark(matcher: Matcher, keep: list[str]):
    """Add one block's findings to those in the columns hit (a bit for each word) and items."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            totals, counts, hits, items = [], [], [], []
            before = zip(batch.column("hit").to_pylist(), batch.column("items").to_pylist())
            for (hit, found), (old_hit, old_items) in zip(matcher.match(utf8(batch.column("text"))), before):
                bits = np.packbits(hit)
                if old_hit:
                    bits |= np.frombuffer(old_hit, np.uint8)
                totals.append(len(hit))
                counts.append(int(np.unpackbits(bits).sum()))
                hits.append(bits.tobytes() if counts[-1] else None)
                items.append(sorted(found | set(old_items or [])))
            new = {"n_words": pa.array(totals, pa.int64()), "n_hit": pa.array(counts, pa.int64()),
                   "hit": pa.array(hits, pa.binary()), "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict({name: new[name] if name in new else batch.column(name) for name in keep})

    return of


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = 10, carry: str = "doc_id", keep_text: bool = False) -> DataFrame:
    """Which words of each document lie in a passage of ``window`` words that a benchmark item has, too.

    Takes docs (text, and the column ``carry``, which is handed through) and
    benchmark (item_id, text); an item of fewer words is searched as a whole.
    Case of A-Z and all ASCII characters but letters and digits are ignored.
    Returns ``carry``, n_words, n_hit and items (ids as text, sorted) for
    every row, and its text if ``keep_text``.  Texts that are null or have no words match nothing.  An item
    without an id marks words, but isn't listed.  A benchmark of more than
    ``BLOCK_WORDS`` words is searched in blocks, each with tables of bounded
    size, that add to one another's findings.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).where("text is not null").distinct()
    words = items.agg(F.sum(F.size(F.split("text", r"[\x00-/:-@\[-`{-\x7F]+")).cast("long"))).first()[0] or 0
    blocks = words // BLOCK_WORDS + 1
    found = docs.select(F.col(carry).alias("carried"), F.col("text").cast("string").alias("text"), F.lit(0).cast("long").alias("n_words"),
                        F.lit(0).cast("long").alias("n_hit"), F.lit(None).cast("binary").alias("hit"), F.lit(None).cast("array<string>").alias("items"))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        matcher = Matcher([(row.item_id, row.text.encode()) for row in part], window)
        result = found.select("carried", *["text"] * keep_text, "n_words", "n_hit", "items") if block == blocks - 1 else found
        found = found.mapInArrow(_mark(matcher, result.columns), result.schema)
    return found.withColumnRenamed("carried", carry)


def documents_with_benchmark_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages of 10 words in all documents."""
    found = find_benchmark_passages(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"), window=10)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
