"""SentencePiece encoding and decoding by a streaming Viterbi search.

The search keeps, for each boundary within the longest piece's length, the
best piece that ends there.  As soon as all paths that are still open go
through one boundary, the ids up to it are final and leave the window.

A unigram model takes the path with the highest sum of scores.  A model of
merges (BPE) allows a piece after another only if merging their joint text
gives just these two pieces; then exactly one path is open to each boundary,
and it is the one that merging the whole text would give.
"""

from __future__ import annotations

import os
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from statline.llm.arrow import lists, text_slices
from statline.session import read_table

SPACE = "▁"
#: Words, and pairs of pieces, that a worker remembers.
_MAX_CACHED = 1_000_000


class Codec:
    """Encoder and decoder for the content of a SentencePiece model file."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as messages

        proto = messages.ModelProto.FromString(model)
        kinds = messages.ModelProto.SentencePiece
        self.merges = proto.trainer_spec.model_type == messages.TrainerSpec.BPE
        if not self.merges and proto.trainer_spec.model_type != messages.TrainerSpec.UNIGRAM:
            raise ValueError("only unigram and BPE models are supported")
        if proto.normalizer_spec.precompiled_charsmap or proto.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("only models that keep texts as they are can be decoded exactly")
        self.prefix = " " if proto.normalizer_spec.add_dummy_prefix else ""
        self.pieces = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        self.scores = [p.score for p in proto.pieces]
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == kinds.UNKNOWN)
        self.bytes = [i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE]
        self.longest = max(map(len, self.pieces))
        self.lowest = min((self.scores[i] for i in self.pieces.values()), default=0) - 10
        self.surfaces = [p.piece.replace(SPACE, " ").encode() if p.type == kinds.NORMAL else b"" for p in proto.pieces]
        for value, i in enumerate(self.bytes):
            self.surfaces[i] = bytes([value])
        self.surfaces[self.unknown] = " ⁇ ".encode()
        #: No piece holds a blank after another character, so every word with the blanks before it stands alone.
        self.words_stand_alone = not any(SPACE in piece.lstrip(SPACE) for piece in self.pieces)
        #: For each piece, which pieces may follow it.
        self.allowed: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.known_pairs = 0
        self.cache = _Cache(self)

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: the best-scored neighbours first, the leftmost of equals."""
        parts = list(text)
        while True:
            ranked = [(-self.scores[self.pieces[a + b]], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.pieces]
            if not ranked:
                return parts
            i = min(ranked)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, before: str, piece: str) -> bool:
        """Whether merging the joint text of two pieces gives just these."""
        known = self.allowed[before]
        if piece not in known:
            if self.known_pairs >= _MAX_CACHED:
                for follow in self.allowed.values():
                    follow.clear()
                self.known_pairs = 0
            known[piece] = self.merged(before + piece) == [before, piece]
            self.known_pairs += 1
        return known[piece]

    def segment(self, text: str) -> Iterator[str]:
        """The pieces of a text, each as soon as it is final.

        ``best`` holds (score, start, piece) for each boundary of the window.
        """
        best: dict[int, tuple[float, int, str]] = {0: (0.0, 0, "")}
        done, pieces, merges = 0, self.pieces, self.merges
        for end in range(1, len(text) + 1):
            found, low = None, max(done, end - self.longest)
            if merges:  # one piece alone can end here, mostly a short one
                for start in range(end - 1, low - 1, -1):
                    piece = text[start:end]
                    if piece in pieces or start == end - 1:
                        before = best[start][2]
                        if not before or self.may_follow(before, piece):
                            found = (0.0, start, piece)
                            break
            else:
                for start in range(low, end):
                    piece = text[start:end]
                    known = piece in pieces
                    if start in best and (known or start == end - 1):
                        score = best[start][0] + (self.scores[pieces[piece]] if known else self.lowest)
                        if found is None or score > found[0]:
                            found = (score, start, piece)
            best[end] = found
            if end == len(text) or end % self.longest == 0:
                # Walk back from all boundaries that a later piece can start at, until the paths meet.
                open_ = {b for b in best if b > end - self.longest} if end < len(text) else {end}
                while len(open_) > 1:
                    last = max(open_)
                    open_.remove(last)
                    open_.add(max(best[last][1], done))
                meeting = open_.pop() if open_ else done
                path, at = [], meeting
                while at > done:
                    path.append(best[at][2])
                    at = best[at][1]
                yield from reversed(path)
                if meeting > done:
                    done = meeting
                    best = {b: entry for b, entry in best.items() if b >= done}

    def segment_word(self, text: str) -> list[str]:
        """The pieces of a text that fits in the window, for a model of merges: its one path is final at the end."""
        pieces, allowed = self.pieces, self.allowed
        ends, starts, follow = [""], [0], [None]
        for end in range(1, len(text) + 1):
            for start in range(end - 1, -1, -1):
                piece = text[start:end]
                if piece in pieces or start == end - 1:
                    known = follow[start]
                    if known is None or (known[piece] if piece in known else self.may_follow(ends[start], piece)):
                        break
            ends.append(piece)
            starts.append(start)
            follow.append(allowed[piece])
        path = []
        while end:
            path.append(ends[end])
            end = starts[end]
        path.reverse()
        return path

    def ids(self, text: str) -> list[int]:
        """The ids of a text without a literal U+2581, in which blanks are written as U+2581."""
        ids: list[int] = []
        pieces = self.pieces
        for piece in self.segment_word(text) if self.merges and 0 < len(text) <= self.longest else self.segment(text):
            if piece in pieces:
                ids.append(pieces[piece])
            else:
                ids += [self.bytes[b] for b in piece.encode()] if self.bytes else [self.unknown]
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a whole text.

        A literal U+2581 is written as its bytes, if the model has bytes, so
        that decoding doesn't take it for a blank.
        """
        if not text:
            return np.zeros(0, np.int32)
        words = (self.prefix + text).split(" ")
        if not self.words_stand_alone:
            words = [" ".join(words)]
        elif "" in words[1:]:  # several blanks in a row belong to the word after them
            joined, blanks = [words[0]], ""
            for word in words[1:-1]:
                blanks += " "
                if word:
                    joined.append(blanks[1:] + word)
                    blanks = ""
            words = [*joined, blanks + words[-1]]
        first = self.cache["", words[0]] if words[0] else b""
        rest = self.cache.after_blank
        return np.frombuffer(first + b"".join(map(rest.__getitem__, words[1:])), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of some ids."""
        text = b"".join(map(self.surfaces.__getitem__, ids))
        return (text[len(self.prefix) :] if text.startswith(b" ") else text).decode(errors="replace")


class _AfterBlank(dict):
    """The packed ids of each word met so far, with the blank before it."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) >= _MAX_CACHED:
            self.clear()
        found = self.encode(" " + word)
        if len(word) < 64:
            self[word] = found
        return found


class _Cache:
    def __init__(self, codec: Codec):
        self.codec = codec
        self.after_blank = _AfterBlank(self.packed)

    def __getitem__(self, key: tuple[str, str]) -> bytes:
        return self.packed("".join(key))

    def packed(self, text: str) -> bytes:
        codec, ids = self.codec, array("i")
        if SPACE not in text:
            return array("i", codec.ids(text.replace(" ", SPACE))).tobytes()
        for i, part in enumerate(text.split(SPACE)):
            if i:
                ids.extend([codec.bytes[b] for b in SPACE.encode()] if codec.bytes else [codec.pieces.get(SPACE, codec.unknown)])
            ids.extend(codec.ids(part.replace(" ", SPACE)))
        return ids.tobytes()


_codecs: dict[bytes, Codec] = {}


def _codec(model: bytes) -> Codec:
    """This worker's codec for a model."""
    if model not in _codecs:
        _codecs.clear()
        _codecs[model] = Codec(model)
    return _codecs[model]


def encode(docs: DataFrame, model: bytes, carry: str = "doc_id") -> DataFrame:
    """The ids of every text: (carry, text) -> (carry, ids).  A null text gives null, an empty one no ids."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in text_slices(batches):
            ids = [codec.encode(text or "") for text in batch.column("text").to_pylist()]
            found = lists(np.concatenate(ids), [len(x) for x in ids])
            missing = batch.column("text").is_null()
            yield pa.record_batch([batch.column("carried"), pa.ListArray.from_arrays(found.offsets, found.values, mask=missing)], ["carried", "ids"])

    texts = docs.select(F.col(carry).alias("carried"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(of, texts.select("carried").schema.add("ids", ArrayType(IntegerType()))).withColumnRenamed("carried", carry)


def decode(encoded: DataFrame, model: bytes, carry: str = "doc_id") -> DataFrame:
    """The text of every list of ids: (carry, ids) -> (carry, ids, text)."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                batch = whole.slice(start, 200)
                texts = [None if ids is None else codec.decode(ids) for ids in batch.column("ids").to_pylist()]
                yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], ["carried", "ids", "text"])

    ids = encoded.select(F.col(carry).alias("carried"), "ids")
    return ids.mapInArrow(of, ids.select("*").schema.add("text", "string")).withColumnRenamed("carried", carry)


def read_model(path: str | None = None) -> bytes:
    """A model file's content; by default that of the tokenizer folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def document_tokens(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The ids of all documents, and the text that decoding them gives back."""
    model = read_model(model_path)
    decoded = decode(encode(read_table(spark, base_dir, "documents"), model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")
