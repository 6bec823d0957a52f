"""Phrases whose words stand together more often than chance, mined level by level (SETM).

The occurrences of words are kept as a stored relation, sorted by document,
piece and position.  Each level merges it with itself at neighbouring
positions, counts the groups that this gives, and passes on only occurrences
of frequent groups to the next longer phrases.  Words and counts travel
packed, many to a row, so that Spark moves few rows however many phrases
there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statline.llm.arrow import lists, release_memory, small_batches, text_slices
from statline.session import read_table, stage, unstage

_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Of each byte: 0 belongs to a word, 1 parts words, 2 also ends a piece of text.
_KIND = np.array([2 if chr(b) in ".,;:!?\n\v\f\r" else 1 if chr(b) in " \t" else 0 for b in range(256)], np.uint8)
#: Ends a piece in the relation's lists of words.
GAP = 0
#: Positions that are merged and counted at once, to bound a task's memory.
SLICE_POSITIONS = 1 << 19
#: Positions in a row of the relation, about: Spark hands rows to a task by the thousand.
ROW_POSITIONS = 256
#: Word counts that a task merges before it passes them on.
MOST_COUNTS = 1 << 18
_NAMES = ["lang", "words", "id", "word", "n"]


def words_of(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of some texts in order, with the number of each word's text and piece."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    bounds = offsets - offsets[0]
    kind = _KIND[data]
    first = np.zeros(len(data) + 1, bool)
    first[bounds] = True
    inside = np.concatenate([[False], kind == 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    at = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(at), pa.py_buffer(_LOWER[data[kind == 0]])])
    text = np.searchsorted(bounds, starts, "right") - 1
    piece = np.searchsorted(np.flatnonzero(first[:-1] | (kind == 2)), starts, "right")
    return words.dictionary_encode(), text, piece


def _mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _ids(words: pa.Array, seed: int) -> np.ndarray:
    """A number for each word, never GAP: the sum of numbers for each of its bytes at their places."""
    if not len(words):
        return np.empty(0, np.int64)
    offsets = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    data = np.frombuffer(words.buffers()[2], np.uint8)[offsets[0] : offsets[-1]].astype(np.uint64)
    starts = offsets[:-1] - offsets[0]
    place = np.arange(len(data)) - np.repeat(starts, np.diff(offsets))
    sums = np.add.reduceat(_mix((place.astype(np.uint64) << np.uint64(8)) + data + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)), starts)
    return np.maximum(_mix(sums), np.uint64(1)).view(np.int64)


def _merged(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Word counts with one row for each word of a language."""
    table = pa.Table.from_batches(counts).group_by(["lang", "id", "word"], use_threads=False).aggregate([("n", "sum")])
    return table.rename_columns(["lang", "id", "word", "n"]).combine_chunks().to_batches()[0]


def _occurrences(seed: int):
    """(lang, text) -> (lang, words): all words of some texts as numbers; and (lang, id, word, n): how often each word was seen.

    Both kinds of rows have the columns of both, so that texts are split into words once.
    """

    def rows(counts: list[pa.RecordBatch]) -> pa.RecordBatch:
        merged = _merged(counts)
        return pa.record_batch([merged["lang"], pa.nulls(merged.num_rows, pa.binary()), merged["id"], merged["word"].cast(pa.string()), merged["n"]], _NAMES)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, waiting = [], 0
        for batch in text_slices(batches):
            words, text, piece = words_of(batch.column("text"))
            if not len(text):
                continue
            ids, index, langs = _ids(words.dictionary, seed), words.indices.to_numpy(), batch.column("lang").dictionary_encode()
            lang = langs.indices.to_numpy()[text]
            found, n = np.unique(lang.astype(np.int64) * len(ids) + index, return_counts=True)
            word = pa.array(found % len(ids))
            counts.append(pa.record_batch([langs.dictionary.take(pa.array(found // len(ids))), pa.array(ids).take(word), words.dictionary.take(word), pa.array(n)],
                                          ["lang", "id", "word", "n"]))
            waiting += len(found)
            if waiting > MOST_COUNTS:
                counts = [_merged(counts)]
                waiting = counts[0].num_rows
                if waiting > MOST_COUNTS // 2:
                    yield rows(counts)
                    counts, waiting = [], 0

            order = np.argsort(lang, kind="stable")
            lang, text, piece = lang[order], text[order], piece[order]
            place = np.arange(len(order)) + np.cumsum(np.append(True, piece[1:] != piece[:-1]))
            flat = np.full(place[-1] + 1, GAP, np.int64)
            flat[place] = ids[index[order]]
            first = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
            none = pa.nulls(len(first), pa.int64())
            yield pa.record_batch([langs.dictionary.take(pa.array(lang[first])), _packed(flat, np.append(place[first] - 1, len(flat))),
                                   none, pa.nulls(len(first), pa.string()), none], _NAMES)
        if counts:
            yield rows(counts)

    return of


def _packed(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """64-bit numbers cut at ``bounds``, each part as bytes."""
    offsets = (8 * bounds).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))])


def _unpacked(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.frombuffer(part.as_buffer(), np.int64) for part in column])


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """Rows of the relation, those of one language joined while they are short."""
    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        for lang, words in zip(batch.column("lang").to_pylist(), batch.column("words")):
            waiting.setdefault(lang, []).append(np.frombuffer(words.as_buffer(), np.int64).copy())
            sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
            full = [lang] if sizes[lang] >= SLICE_POSITIONS else list(sizes) if sum(sizes.values()) >= 2 * SLICE_POSITIONS else []
            for name in full:
                del sizes[name]
                yield name, np.concatenate(waiting.pop(name))
                release_memory()
    while waiting:
        lang, parts = waiting.popitem()
        yield lang, np.concatenate(parts)
        del parts
        release_memory()


def _starts(words: np.ndarray, size: int) -> np.ndarray:
    """The places where ``size`` words follow each other without a gap."""
    inside = words != GAP
    whole = inside[: max(len(words) - size + 1, 0)].copy()
    for i in range(1, size):
        whole &= inside[i : i + len(whole)]
    return np.flatnonzero(whole)


def _hashes(lang: str, words: list[np.ndarray]) -> np.ndarray:
    """A number for each phrase, whose first words, second words and so on are given."""
    mixed = np.full(len(words[0]), xxhash.xxh64_intdigest(lang), np.uint64)
    for word in words:
        mixed ^= word.view(np.uint64)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _frequent_slots(spark: SparkSession, groups: DataFrame, size: int, most_slots: int) -> np.ndarray:
    """One bit for each slot that a frequent phrase of ``size`` words falls into; at most ``most_slots`` bits reach the driver."""
    n_slots = min(most_slots, 1 << max(16, (32 * groups.count()).bit_length()))

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, words = batch.column("lang").dictionary_encode(), batch.column("phrase").flatten().to_numpy().reshape(-1, size)
            for i, lang in enumerate(langs.dictionary.to_pylist()):
                of_lang = words[langs.indices.to_numpy() == i]
                slots = (_hashes(lang, [of_lang[:, j].copy() for j in range(size)]) % np.uint64(n_slots)).astype(np.int64)
                yield pa.record_batch([pa.array(slots >> 5), pa.array(np.int64(1) << (slots & 31))], ["part", "bits"])

    parts = groups.select("lang", "phrase").mapInArrow(of, "part long, bits long").groupBy("part").agg(F.bit_or("bits").alias("bits")).toArrow()
    found = np.zeros(n_slots // 32, np.uint32)
    found[parts["part"].to_numpy()] = parts["bits"].to_numpy()
    return found


def _merge_neighbours(frequent, size: int):
    """Of phrases of ``size`` words, keep occurrences of frequent ones, and merge those that start at neighbouring places.

    What stays are the stretches of words in which every ``size + 1`` words are such a merged phrase.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = frequent.value
        for lang, words in _slices(batches):
            place = _starts(words, size)
            slots = _hashes(lang, [words[place + i] for i in range(size)]) % np.uint64(32 * len(bits))
            place = place[(bits[slots >> np.uint64(5)] >> (slots & np.uint64(31)).astype(np.uint32)) & 1 == 1]
            place = place[:-1][place[1:] == place[:-1] + 1]
            if not len(place):
                continue
            first = np.flatnonzero(np.append(True, place[1:] != place[:-1] + 1))
            length = np.diff(np.append(first, len(place))) + size + 1  # a gap, then the words
            begin = np.cumsum(length) - length
            stretches = words[np.arange(length.sum()) + np.repeat(place[first] - 1 - begin, length)]
            stretches[begin] = GAP
            row = begin[np.append(True, np.diff(begin // ROW_POSITIONS) > 0)]
            yield pa.record_batch([pa.array([lang] * len(row)), _packed(stretches, np.append(row, len(stretches)))], ["lang", "words"])

    return of


def _tally(lang: str, words: list[np.ndarray], n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct phrases in the order of their hashes: the hashes, the phrases and how often each occurs."""
    hashes = _hashes(lang, words)
    order = np.argsort(hashes)
    for exact in (False, True):
        at, of_word = hashes[order], [word[order] for word in words]
        new, other = at[1:] != at[:-1], np.zeros(max(len(at) - 1, 0), bool)
        for word in of_word:
            other |= word[1:] != word[:-1]
        if exact or not (other & ~new).any():
            break
        order = np.lexsort([*words, hashes])  # different phrases share a hash
    first = np.flatnonzero(np.append(True, other)[: len(at)])
    counts = np.diff(np.append(first, len(at))) if n is None else np.add.reduceat(n[order], first)
    return at[first], np.stack([word[first] for word in of_word], 1), counts


def _phrase_counts(size: int, bits: int):
    """Rows (lang, bucket, phrases, n): the phrases of ``size`` words in a slice of a task, dealt into ``2 ** bits`` buckets, and how often each starts there."""
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _slices(batches):
            place = _starts(words, size)
            if not len(place):
                continue
            hashes, phrases, n = _tally(lang, [words[place + i] for i in range(size)])
            bounds = np.concatenate([[0], np.searchsorted(hashes, edges), [len(hashes)]])
            batch = pa.record_batch([pa.array([lang] * (1 << bits)), pa.array(np.arange(1 << bits)), _packed(phrases, size * bounds), _packed(n, bounds)],
                                    ["lang", "bucket", "phrases", "n"])
            yield batch.filter(pa.array(np.diff(bounds) > 0))

    return of


def _frequent(size: int, least: int):
    """Add up the counts of one bucket, and return the phrases found ``least`` times or more."""

    def of(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        release_memory()  # of the bucket before
        phrases = _unpacked(rows["phrases"]).reshape(-1, size)
        _, phrases, n = _tally(key[0].as_py(), [phrases[:, i].copy() for i in range(size)], _unpacked(rows["n"]))
        phrases, n = phrases[n >= least], n[n >= least]
        return pa.table([pa.array([key[0].as_py()] * len(n), pa.string()), lists(phrases.ravel(), np.full(len(n), size)), pa.array(n)], ["lang", "phrase", "a"])

    return of


def frequent_phrases(spark: SparkSession, docs: DataFrame, most_words: int = 5, least: int = 100, most_slots: int = 1 << 27) -> tuple[DataFrame, DataFrame]:
    """Count all words and phrases of documents (lang, text) that occur ``least`` times or more.

    Returns words (lang, id, word, n), rare ones included, and groups (lang,
    phrase, a) of 1 to ``most_words`` word ids with their exact count.  Words
    are numbered by a hash; should two share a number where it matters, all
    are numbered anew.

    Between two levels, frequent phrases are looked up in a table of at most
    ``most_slots`` bits, which every task gets.  A rare phrase can share a
    slot with a frequent one: it is then counted, and dropped for its count.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    for seed in count():
        found = stage(spark, texts.mapInArrow(_occurrences(seed), "lang string, words binary, id long, word string, n long"), "occurrences")
        words = stage(spark, found.where("id is not null").groupBy("lang", "id", "word").agg(F.sum("n").alias("n")), "words")
        shared = words.groupBy("lang", "id").agg(F.count("*").alias("words"), F.sum("n").alias("n"))
        if shared.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            break
        unstage(spark, words)
        unstage(spark, found)
    relation = found.where("id is null").select("lang", "words")
    # A bucket's share of the words bounds what one task has to hold.
    bits = min(12, max(1, ((words.agg(F.sum("n")).first()[0] or 0) // SLICE_POSITIONS).bit_length()))
    level = words.where(F.col("n") >= least).select("lang", F.array("id").alias("phrase"), F.col("n").alias("a"))
    groups = level
    for size in range(1, most_words):
        frequent = spark.sparkContext.broadcast(_frequent_slots(spark, level, size, most_slots))
        longer = stage(spark, relation.mapInArrow(_merge_neighbours(frequent, size), relation.schema), "occurrences")
        unstage(spark, found)
        found = relation = longer
        counts = relation.mapInArrow(_phrase_counts(size + 1, bits), "lang string, bucket long, phrases binary, n binary")
        level = stage(spark, counts.groupBy("lang", "bucket").applyInArrow(_frequent(size + 1, least), "lang string, phrase array<long>, a long"), "phrases")
        groups = groups.union(level)
        frequent.unpersist()
    unstage(spark, found)
    return words, groups


def collocations(spark: SparkSession, docs: DataFrame, most_words: int = 5, least: int = 100, per_lang: int = 2000) -> DataFrame:
    """The phrases of each language that stand out the most among documents (lang, text).

    A phrase is 2 to ``most_words`` words in a row within a piece of text,
    found ``least`` times or more.  Its score is 1000 times how much more
    often it occurs than its two parts would meet by chance, cut where that
    is least.  A phrase that only occurs inside one longer phrase gives way to it.

    Returns lang, rank, phrase, a (its count), l and r (those of its parts), n
    (all words of the language) and score.  A null text is empty and a null
    language is ``und``; repeated rows count each time.
    """
    with small_batches(spark):
        words, groups = frequent_phrases(spark, docs, most_words, least)
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = groups.where(F.size("phrase") > 1)
    part = F.explode(F.array(F.expr("slice(phrase, 1, size(phrase) - 1)"), F.expr("slice(phrase, 2, size(phrase) - 1)")))
    # Of all longer phrases around one, those of one more word are the most frequent.
    around = phrases.where(F.size("phrase") > 2).select("lang", part.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = phrases.join(around, ["lang", "phrase"], "left").where("longer is null or longer < a").select("lang", "phrase", "a")

    cuts = alone.select("*", F.explode(F.expr("sequence(1, size(phrase) - 1)")).alias("k"))
    cuts = cuts.select("*", F.expr("slice(phrase, 1, k)").alias("left"), F.expr("slice(phrase, k + 1, size(phrase) - k)").alias("right"))
    cuts = cuts.join(groups.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(groups.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("(cast(1000 * a as decimal(19, 0)) * cast(n as decimal(19, 0))) div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(lowest)

    named = alone.select("lang", "phrase", F.posexplode("phrase").alias("at", "id")).join(words.select("lang", "id", "word"), ["lang", "id"])
    named = named.groupBy("lang", "phrase").agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "word")))["word"], " ").alias("text"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return (scored.join(named, ["lang", "phrase"]).select("lang", "text", "a", "n", "cut.*").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= per_lang)
            .select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language over all documents."""
    return collocations(spark, read_table(spark, base_dir, "documents"))
