"""Score texts by online logistic mixing of hashed-context bit predictors.

Everything is coded by the bits of prefix codes.  Several contexts each look
up in a hashed table how often the next bit was 1 in training.  A gate,
chosen by the longest context that has been seen and how often, picks the
weights that combine these predictions in the logistic domain.  The weights
are learned online, block by block, from predictions that leave the coded
occurrence itself out.  There are two such models.

One predicts each word in its place.  Words are dealt to groups by a hash, and
the group's code gives frequent groups few bits.  Its contexts are none, which
makes the frequency of words one of the predictions, the word before, and the
two words before.  The code is read in digits of four bits.  A context's hash
leads to the counts of all 16 digits, from which those of each bit follow, so
that memory is read once in four bits.  Within its group, a word gets a share
by its frequency.

The other spells words that training has not seen, byte by byte with an end
mark; its contexts are the word's last bytes and all of it so far.  The bits of
a spelling depend on the word alone, so each distinct word is spelled once.

Words that a text repeats after the same two words get a share by how often
such a guess has been right in that text.

Texts are dealt to buckets of bounded size; a bucket's distinct words travel
to their counts and spelling costs and back, which is far less than its words.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.llm.arrow import release_memory, small_batches, text_slices
from statline.session import read_table, stage, unstage

#: Each context of a spelling has a table of 2 ** SLOT_BITS pairs of counts, whatever the corpus.
SLOT_BITS = 18
#: Contexts of a spelling: the last 0 to 5 bytes of the word, and the whole word so far.
SUFFIXES = (0, 1, 2, 3, 5)
CONTEXTS = len(SUFFIXES) + 1
#: Counts from which a context's gate changes.
STEPS = (1, 4, 32)
GATES = 1 + CONTEXTS * len(STEPS)
#: Distinct words coded at once.
BLOCK = 2048
#: The same for words in their places: contexts of 0, 1 and 2 words before, and groups that words are dealt to.
ORDER_SLOT_BITS, ORDER_CONTEXTS, GROUP_BITS = 20, 3, 16
#: Bits of a digit of the groups' code.
DIGIT_BITS = 4
#: Words in their places coded at once, unless a single text has more.
ORDER_BLOCK = 1 << 15
#: Bytes of text after which freed memory returns to the system.
RELEASE_AFTER = 16 << 20
#: Slots of a table that a task sends at once.
SLOTS_SENT = 1 << 17
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _ODD[0]
    return (x ^ (x >> np.uint64(29))) * _ODD[1]


def byte_code(counts: np.ndarray, digit_bits: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """(codes, lengths in bits) of all bytes, or groups of words, by Huffman's method from how often each occurs.

    Lengths are multiples of ``digit_bits``, for which one less than the number of counts must be a multiple of one less than that of digits.
    """
    shares = counts / max(counts.sum(), 1) + 1e-6  # those that don't occur get a code too, and none gets over 40 bits
    heap = [(share, byte, [byte]) for byte, share in enumerate(shares.tolist())]
    heapq.heapify(heap)
    codes, lengths = np.zeros((2, len(counts)), np.int64)
    node = len(counts)
    while len(heap) > 1:
        merged = [heapq.heappop(heap) for _ in range(1 << digit_bits)]
        for digit, (_, _, members) in enumerate(merged):
            codes[members] |= digit << lengths[members]
        members = sum((members for _, _, members in merged), [])
        lengths[members] += digit_bits
        heapq.heappush(heap, (sum(share for share, _, _ in merged), node, members))
        node += 1
    return codes, lengths


class _Bits:
    """Symbols by their codes and lengths, and the hashes of each one's contexts."""

    slot_bits = SLOT_BITS

    @cached_property
    def order(self) -> np.ndarray:
        """All places by falling length of their code, then by its start.

        Those that have a certain bit then come first, and neighbours mostly share their slots in the first context's table.
        """
        start = self.codes >> np.maximum(self.lengths - 10, 0)
        return np.argsort((63 - self.lengths << 10 | start).astype(np.uint16), kind="stable")

    def bits(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each bit of the code: the places whose bytes have it, the bit there, and its slot in every context's table."""
        codes, lengths, contexts = self.codes[self.order], self.lengths[self.order], np.stack([context[self.order] for context in self.contexts])
        tables = np.arange(len(contexts))[:, None] << self.slot_bits
        having = len(lengths) - np.cumsum(np.bincount(lengths))
        for k in range(len(having) - 1):
            n = having[k]
            rest = lengths[:n] - k
            node = ((1 << k) | (codes[:n] >> rest)).view(np.uint64) * _ODD[0]
            slots = contexts[:, :n] ^ node
            slots *= _ODD[1]
            slots >>= np.uint64(64 - self.slot_bits)
            slots = slots.view(np.int64)
            slots += tables
            yield self.order[:n], codes[:n] >> (rest - 1) & 1, slots


class Coded(_Bits):
    """The bytes of some words, each with an end mark, and their contexts' hashes."""

    def __init__(self, words: list[bytes], code: tuple[np.ndarray, np.ndarray]):
        data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
        lengths = np.array([len(word) + 1 for word in words])
        first = np.append(0, np.cumsum(lengths)[:-1])
        self.word = np.repeat(np.arange(len(words)), lengths)
        self.codes, self.lengths, self.first = code[0][data], code[1][data], first
        place = np.arange(len(data)) - first[self.word]
        sums = np.append(np.uint64(0), np.cumsum(_mixed(data.astype(np.uint64) * np.uint64(65537) + place.astype(np.uint64) + np.uint64(1))))
        before = [np.where(place >= back, np.roll(data, back), 0).astype(np.uint64) for back in range(1, max(SUFFIXES) + 1)]
        self.contexts = []
        for i, length in enumerate((*SUFFIXES, None)):
            if length is None:
                seen = sums[:-1] - sums[first][self.word]
            else:
                seen = np.minimum(place, length).astype(np.uint64)
                for byte in before[:length]:
                    seen = seen * np.uint64(263) + byte
            self.contexts.append(_mixed(seen + _ODD[1] // np.uint64(i + 1)))


def names_of(words: pa.Array) -> np.ndarray:
    """64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)), np.uint64, len(words))


def groups_of(names: np.ndarray) -> np.ndarray:
    return (names >> np.uint64(64 - GROUP_BITS)).astype(np.int64)


#: The end token.
END = np.uint64(xxhash.xxh3_64_intdigest(b""))


class Ordered:
    """All words of some texts in their places, with an end token after each text; contexts don't reach into other texts."""

    def __init__(self, names: np.ndarray, ends: np.ndarray, code: tuple[np.ndarray, np.ndarray]):
        names = np.insert(names, ends, END)
        self.groups = groups_of(names)
        self.codes, self.lengths = code[0][self.groups], code[1][self.groups]
        one = np.append(END, names[:-1])
        two = np.where(one == END, END, np.append(END, one[:-1]))
        self.contexts = [_mixed(seen + _ODD[1] // np.uint64(i + 1)) for i, seen in enumerate((np.zeros_like(one), one, one * np.uint64(263) + two))]

    def digits(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each digit of the code: the places whose groups have it, and its slot in every context's table."""
        order = np.argsort((63 - self.lengths).astype(np.uint8), kind="stable")
        lengths, contexts = self.lengths[order], np.stack([context[order] for context in self.contexts])
        codes = (1 << lengths | self.codes[order]) << 60 - lengths  # all start at the same bit, with a 1 before it
        tables = np.arange(len(contexts))[:, None] << ORDER_SLOT_BITS
        for k in range(0, lengths[0], DIGIT_BITS):
            n = np.searchsorted(-lengths, -k)
            slots = contexts[:, :n] ^ (codes[:n] >> 60 - k).view(np.uint64) * _ODD[0]
            slots *= _ODD[1]
            slots >>= np.uint64(64 - ORDER_SLOT_BITS + DIGIT_BITS)
            slots <<= np.uint64(DIGIT_BITS)
            slots = slots.view(np.int64)
            slots += tables + (codes[:n] >> 60 - DIGIT_BITS - k & (1 << DIGIT_BITS) - 1)
            yield order[:n], slots


def _predictions(zeros: np.ndarray, ones: np.ndarray, contexts: int) -> tuple[np.ndarray, np.ndarray]:
    """For all slots: (predictions in the logistic domain, gates that their counts open).

    A place takes the highest gate that its slots open: that of the longest
    context seen, by the highest of STEPS that its count has reached.
    """
    total = (zeros + ones).reshape(contexts, -1)
    steps = sum((total >= step).astype(np.int8) for step in STEPS)
    gates = np.where(steps > 0, steps + len(STEPS) * np.arange(contexts, dtype=np.int8)[:, None], 0).astype(np.int8)
    return np.log((ones + np.float32(0.3)) / (zeros + np.float32(0.3))), gates.ravel()


def _shared_gate(gates: np.ndarray, contexts: int, slots: int) -> np.int8 | None:
    """The gate that every place takes if all slots of the last context open the same, as they do once they have filled up."""
    last = gates.reshape(-1, contexts, slots)[:, -1]
    return last[0, 0] if 0 < last.min() == last.max() else None


def _highest(gates: np.ndarray, slots: np.ndarray) -> np.ndarray | np.int8:
    """The highest gate that the slots of each place open, or just one if it is the same for all.

    Any gate of a later context is above those of earlier ones.
    """
    found = gates.take(slots[-1])
    for shorter in slots[-2::-1]:
        closed = np.flatnonzero(found == 0)
        if not len(closed):
            break
        found[closed] = gates.take(shorter[closed])
    return found if found.min() < found.max() else found[0]


def _mix(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of predictions and the gate's constant; weights by context, then by place."""
    return np.clip(np.einsum("ij,ij->j", inputs, weights[:-1]) + weights[-1], -30, 30)


def _mix_by_gate(inputs: np.ndarray, weights: np.ndarray, gate: np.ndarray | np.int8) -> np.ndarray:
    """The same, with weights by context, then by gate, and the gate of each place or of all."""
    if np.ndim(gate):
        return _mix(inputs, weights.take(gate, axis=1))
    *factors, constant = weights[:, gate]
    mixed = inputs[0] * factors[0]
    for row, factor in zip(inputs[1:], factors[1:]):
        mixed += row * factor
    mixed += constant
    return np.clip(mixed, -30, 30, out=mixed)


def first_weights(contexts: int) -> np.ndarray:
    """Weights (gates, contexts + 1) before any learning."""
    weights = np.full((1 + contexts * len(STEPS), contexts + 1), 0.25)
    weights[:, -1] = 0
    return weights


def count_slots(blocks: Iterator[tuple[_Bits, np.ndarray | None]], contexts: int, slot_bits: int) -> np.ndarray:
    """How often each slot has had a bit of 0, and of 1, in all blocks of (symbols, how often each occurs or None for once)."""
    tables = np.zeros((contexts, 2 << slot_bits))
    first = np.arange(contexts)[:, None] << slot_bits
    for coded, times in blocks:
        for places, bit, slots in coded.bits():
            slots += (bit << slot_bits) - first
            added = 1.0 if times is None else times[places].astype(float)
            for table, row in zip(tables, slots):
                np.add.at(table, row, added)
    return tables.reshape(contexts, 2, -1).swapaxes(0, 1).reshape(2, -1)


def learn_weights(blocks: Iterator[tuple[_Bits, np.ndarray | None]], tables: np.ndarray, contexts: int) -> np.ndarray:
    """Weights (gates, contexts + 1), refined after each bit of each block of (symbols, how often each occurs or None for once)."""
    weights = first_weights(contexts)
    gates = len(weights)
    seen = np.zeros(gates)
    # what the tables would say had the symbol, whose bit is 0 or 1, not been seen itself
    without = [_predictions(np.maximum(tables[0] - (1 - bit), 0), np.maximum(tables[1] - bit, 0), contexts) for bit in np.float32([0, 1])]
    inputs_without, gates_without = (np.concatenate(found) for found in zip(*without))
    del without
    shared = _shared_gate(gates_without, contexts, tables.shape[1] // contexts)
    for coded, times in blocks:
        shares = None if times is None else np.sqrt(times)[coded.order]
        for places, bit, slots in coded.bits():
            slots += bit * tables.shape[1]
            inputs, gate = inputs_without.take(slots, mode="clip"), _highest(gates_without, slots) if shared is None else shared
            guess = 1 / (1 + np.exp(-_mix_by_gate(inputs, weights.T.astype(np.float32), gate)))
            error, square = bit - guess, np.einsum("ij,ij->j", inputs, inputs) + 1
            if shares is not None:
                error *= shares[: len(places)]
                square *= shares[: len(places)]
            if np.ndim(gate):
                gate = gate.astype(np.intp)
                size = np.bincount(gate, square, gates)
                change = np.stack([*(np.bincount(gate, error * row, gates) for row in inputs), np.bincount(gate, error, gates)], axis=1)
            else:
                size, change = np.zeros(gates), np.zeros(weights.shape)
                size[gate] = square.sum(dtype=float)
                change[gate] = *np.einsum("ij,j->i", inputs, error), error.sum()
            seen += size > 0
            weights += (4 / np.maximum(size, 1e-9) / np.sqrt(np.maximum(seen / 8, 1)))[:, None] * change
    return weights


class Mixer:
    """What symbols cost, by learned tables and weights."""

    def __init__(self, tables: np.ndarray, weights: np.ndarray):
        self.predictions, self.gates = _predictions(*tables.astype(np.float32), weights.shape[1] - 1)
        self.weights = weights.T.astype(np.float32)
        self.shared_gate = _shared_gate(self.gates, weights.shape[1] - 1, len(self.gates) // (weights.shape[1] - 1))

    def logs(self, coded: _Bits) -> np.ndarray:
        """The natural logarithm of each symbol's probability."""
        total, inverse = np.zeros(len(coded.codes)), np.ones(len(coded.codes))
        for k, (places, bit, slots) in enumerate(coded.bits(), 1):
            mixed = _mix_by_gate(self.predictions.take(slots, mode="clip"), self.weights, _highest(self.gates, slots) if self.shared_gate is None else self.shared_gate)
            mixed *= 1 - 2 * bit.astype(np.float32)
            inverse[: len(places)] *= 1 + np.exp(mixed).astype(np.float64)
            if k % 16 == 0:  # before the product can overflow
                total -= np.log(inverse)
                inverse[:] = 1
        logs = np.empty(len(total))
        logs[coded.order] = total - np.log(inverse)
        return logs


class Speller(Mixer):
    """What the spelling of words costs."""

    def __init__(self, tables: np.ndarray, weights: np.ndarray, code: tuple[np.ndarray, np.ndarray]):
        super().__init__(tables, weights)
        self.code = code

    def costs(self, words: list[bytes]) -> np.ndarray:
        """log10 of each word's probability, end mark included."""
        coded = Coded(words, self.code)
        return np.add.reduceat(self.logs(coded), coded.first) / math.log(10)


def with_spelling(known: np.ndarray, spelled: np.ndarray, tokens: int, once: int) -> np.ndarray:
    """log10 probabilities of words, from those among known words in their places and the log10 of those of their spelling.

    The spelling model gets the share of words not seen before, which the
    share of words seen once estimates.
    """
    unseen = min(max(once, 0.5) / tokens, 1) if tokens else 1
    return np.log10((1 - unseen) * known + unseen * 10.0 ** np.maximum(spelled, -250)) + np.minimum(spelled + 250, 0) * (known == 0)


def with_repeats(words: np.ndarray, costs: np.ndarray) -> float:
    """log10 probability of a text from its word numbers and their costs, given what it said before.

    After two words that the text has had before, the word that followed
    them last time is expected again.  How much this is trusted is refined
    after each such word, apart for those after a right and a wrong guess.
    """
    if len(words) < 4:
        return float(costs.sum())
    context = np.append([-1, -2], words[:-2] * (words.max() + 1) + words[1:-1])
    if context.max() < (1 << 62) // len(words):  # sorting numbers that end in the place is faster than a stable sort
        context, order = np.divmod(np.sort(context * len(words) + np.arange(len(words))), len(words))
    else:
        order = np.argsort(context, kind="stable")
        context = context[order]
    again = context[1:] == context[:-1]
    if not again.any():
        return float(costs.sum())
    at, before = order[1:][again], order[:-1][again]
    guessed, right = np.zeros((2, len(words)), bool)
    guessed[at], right[at] = True, words[at] == words[before]
    costs = costs.copy()
    after_right = np.append(False, right[:-1])
    for gate, hits, tries in ((after_right, 9, 10), (~after_right, 1, 4)):
        places = np.flatnonzero(guessed & gate)
        good = right[places]
        trust = (np.cumsum(good) - good + hits) / (np.arange(len(places)) + tries)
        costs[places] = np.log10(trust * good + (1 - trust) * 10.0 ** costs[places] + 1e-300)
    return float(costs.sum())


#: Each digit's bits as 1 and -1, packed like the predictions of DigitTables.
_SIGNS = np.float32([[1 if digit >> bit & 1 else -1 for bit in range(DIGIT_BITS)][::-1] for digit in range(1 << DIGIT_BITS)]).view(np.complex128).ravel()


class DigitTables:
    """What the counts of digits say about each bit of a digit.

    A slot holds a prediction for each of its digit's bits: the logarithm of
    the odds that the bit is as it is, given those before it.  They are packed
    in one value of 16 bytes, so that one look-up reads all.
    """

    def __init__(self, counts: np.ndarray, left_out: int = 0):
        """``left_out`` is 1 if each looked-up digit should not count itself, else 0."""
        self.packed = np.empty(len(counts), np.complex128)
        self.gates = np.empty((len(counts), DIGIT_BITS), np.int8)
        size = 1 << ORDER_SLOT_BITS
        for i in range(ORDER_CONTEXTS):
            own = slice(i * size, (i + 1) * size)
            predictions = self.packed[own].view(np.float32).reshape(size, DIGIT_BITS)
            shared = counts[own]  # of all digits that have the same bits up to this one
            for bit in reversed(range(DIGIT_BITS)):
                pairs = shared.reshape(-1, 2)
                before = pairs[:, 0] + pairs[:, 1]
                odds = np.log((np.maximum(pairs - left_out, 0) + np.float32(0.3)) / (pairs[:, ::-1] + np.float32(0.3)))
                steps = sum((before - left_out >= step).astype(np.int8) for step in STEPS)
                gates = np.where(steps > 0, steps + np.int8(len(STEPS) * i), np.int8(0))
                digits = size // len(shared)
                predictions.reshape(-1, digits, DIGIT_BITS)[:, :, bit] = odds.reshape(-1, 1)
                self.gates[own].reshape(-1, 2 * digits, DIGIT_BITS)[:, :, bit] = gates[:, None]
                shared = before
        last = self.gates[-size:]
        self.shared_gate = last[0, 0] if 0 < last.min() == last.max() else None
        self.gates = self.gates.view(np.int32).ravel()

    def look_up(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray | np.int8]:
        """(predictions by context, with the gate's constant last, for all bits of each place; their gates or the one of all)."""
        found = np.empty((len(slots) + 1, slots.shape[1]), np.complex128)
        self.packed.take(slots, mode="clip", out=found[:-1])
        _SIGNS.take(slots[0] & (1 << DIGIT_BITS) - 1, mode="clip", out=found[-1])
        gate = self.shared_gate
        if gate is None:
            gate = self.gates.take(slots, mode="clip").view(np.int8).max(axis=0)
        return found.view(np.float32), gate


def _mix_bits(inputs: np.ndarray, weights: np.ndarray, gate: np.ndarray | np.int8) -> np.ndarray:
    """The logarithm of the odds that each bit is as it is; weights by context, then by gate."""
    if np.ndim(gate):
        mixed = np.einsum("ij,ij->j", inputs, weights.take(gate, axis=1))
    else:
        mixed = inputs[0] * weights[0, gate]
        for row, factor in zip(inputs[1:], weights[1:, gate]):
            mixed += row * factor
    return np.clip(mixed, -30, 30, out=mixed)


def count_digits(blocks: Iterator[tuple[Ordered, None]]) -> np.ndarray:
    """How often each slot has had its digit, in one row."""
    counts = np.zeros(ORDER_CONTEXTS << ORDER_SLOT_BITS, np.int64)
    for coded, _ in blocks:
        for _, slots in coded.digits():
            np.add.at(counts, slots.ravel(), np.int64(1))
    return counts[None]


def learn_order_weights(blocks: Iterator[tuple[Ordered, None]], counts: np.ndarray) -> np.ndarray:
    """Weights (gates, contexts + 1), refined after each digit of each block."""
    weights = first_weights(ORDER_CONTEXTS)
    gates = len(weights)
    seen = np.zeros(gates)
    tables = DigitTables(counts[0], left_out=1)
    for coded, _ in blocks:
        for _, slots in coded.digits():
            inputs, gate = tables.look_up(slots)
            missed = 1 / (1 + np.exp(_mix_bits(inputs, weights.T.astype(np.float32), gate)))
            if np.ndim(gate):
                gate = gate.astype(np.intp)
                size = np.bincount(gate, np.einsum("ij,ij->j", inputs, inputs), gates)
                change = np.stack([np.bincount(gate, missed * row, gates) for row in inputs], axis=1)
            else:
                size, change = np.zeros(gates), np.zeros(weights.shape)
                size[gate] = np.einsum("ij,ij->", inputs, inputs)
                change[gate] = np.einsum("ij,j->i", inputs, missed)
            seen += size > 0
            weights += (4 / np.maximum(size, 1e-9) / np.sqrt(np.maximum(seen / 8, 1)))[:, None] * change
    return weights


class OrderMixer:
    """What groups of words cost in their places, by learned counts and weights."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray):
        self.tables, self.weights = DigitTables(counts[0]), weights.T.astype(np.float32)

    def logs(self, coded: Ordered) -> np.ndarray:
        """The natural logarithm of the probability of each place's group."""
        logs = np.zeros(len(coded.codes))
        for places, slots in coded.digits():
            inputs, gate = self.tables.look_up(slots)
            inverse = np.exp(-_mix_bits(inputs, self.weights, gate)) + 1
            pairs = inverse[::2] * inverse[1::2]
            logs[places] -= np.log(pairs[::2].astype(np.float64) * pairs[1::2])
        return logs


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            yield part.column("word").to_numpy(zero_copy_only=False).tolist(), part.column("n").to_numpy(zero_copy_only=False)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (byte, n) for one task's distinct words."""
    counts = np.zeros(256, np.int64)
    for words, _ in _blocks(batches):
        counts += np.bincount(np.frombuffer(b" ".join(words) + b" ", np.uint8), minlength=256)
    yield pa.record_batch([pa.array(range(256), pa.int32()), pa.array(counts)], ["byte", "n"])


def _count_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (group, n) for one task's distinct words."""
    counts = np.zeros(1 << GROUP_BITS)
    for batch in batches:
        counts += np.bincount(groups_of(names_of(batch.column("word"))), batch.column("n").to_numpy(zero_copy_only=False), len(counts))
    group = np.flatnonzero(counts)
    yield pa.record_batch([pa.array(group.astype(np.int32)), pa.array(counts[group].astype(np.int64))], ["group", "n"])


def _learn(rows: DataFrame, blocks, contexts: int, slot_bits: int, kinds: tuple[str, ...], count_blocks, learn_blocks) -> tuple[Broadcast, np.ndarray]:
    """(tables, weights) learned from all rows, which ``blocks`` turns into symbols and how often each occurs.

    ``count_blocks`` counts ``kinds`` of events in each slot, and ``learn_blocks`` learns weights from these tables.
    """
    size = contexts << slot_bits

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = count_blocks(blocks(batches))
        for first in range(0, size, SLOTS_SENT):
            slot = first + np.flatnonzero(counts[:, first : first + SLOTS_SENT].any(axis=0))
            yield pa.record_batch([pa.array(slot.astype(np.int32)), *(pa.array(row[slot].astype(np.float32)) for row in counts)], ["slot", *kinds])

    sums = rows.mapInArrow(count, ", ".join(["slot int", *(f"{kind} float" for kind in kinds)])).groupBy("slot").agg(
        *(F.sum(kind).cast("float").alias(kind) for kind in kinds)).toArrow()
    tables = np.zeros((len(kinds), size), np.float32)
    for table, kind in zip(tables, kinds):
        table[sums["slot"].to_numpy()] = sums[kind].to_numpy()
    shared = rows.sparkSession.sparkContext.broadcast(tables)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0

        def counted():
            nonlocal n
            for coded, times in blocks(batches):
                n += len(coded.codes)
                yield coded, times

        weights = learn_blocks(counted(), shared.value)
        if n:
            yield pa.record_batch([pa.array(range(weights.size), pa.int32()), pa.array(weights.ravel()), pa.array(np.full(weights.size, float(n)))], ["i", "weight", "n"])

    learned = rows.mapInArrow(learn, "i int, weight double, n double").groupBy("i").agg(F.sum(F.col("weight") * F.col("n")) / F.sum("n")).collect()
    weights = first_weights(contexts)
    weights.ravel()[[row[0] for row in learned]] = [row[1] for row in learned]
    return shared, weights


def fit_spelling(words: DataFrame) -> tuple[Broadcast, np.ndarray, tuple[np.ndarray, np.ndarray]]:
    """(tables, weights, byte code) learned from all rows (word, n); their size doesn't depend on the number of words."""
    counts = np.zeros(256, np.int64)
    for byte, n in words.mapInArrow(_count_bytes, "byte int, n long").groupBy("byte").agg(F.sum("n")).collect():
        counts[byte] = n
    code = byte_code(counts)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Coded, np.ndarray]]:
        for block, times in _blocks(batches):
            coded = Coded(block, code)
            yield coded, times[coded.word].astype(float)

    return *_learn(words, blocks, CONTEXTS, SLOT_BITS, ("zeros", "ones"), lambda found: count_slots(found, CONTEXTS, SLOT_BITS),
                   lambda found, tables: learn_weights(found, tables, CONTEXTS)), code


def fit_order(texts: DataFrame, words: DataFrame) -> tuple[Broadcast, np.ndarray, tuple[np.ndarray, np.ndarray], np.ndarray]:
    """(tables, weights, code of groups, tokens in each group) learned from all texts, whose words are counted in rows (word, n)."""
    counts = np.zeros(1 << GROUP_BITS, np.int64)
    for group, n in words.mapInArrow(_count_groups, "group int, n long").groupBy("group").agg(F.sum("n")).collect():
        counts[group] = n
    code = byte_code(counts, DIGIT_BITS)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Ordered, None]]:
        for batch in text_slices(batches, release_after=RELEASE_AFTER):
            counted, words = _split(batch.column("text"))
            starts = np.append(0, np.cumsum(counted))
            names = names_of(words.dictionary.cast(pa.binary()))[words.indices.to_numpy()]
            for low, high in _spans(starts):
                yield Ordered(names[starts[low] : starts[high]], starts[low + 1 : high + 1] - starts[low], code), None

    # each task sends tables of its own, so there are no more tasks than cores
    return *_learn(texts.coalesce(texts.sparkSession.sparkContext.defaultParallelism), blocks, ORDER_CONTEXTS, ORDER_SLOT_BITS,
                   ("digits",), count_digits, learn_order_weights), code, counts


def _spans(starts: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ORDER_BLOCK words, or a single text."""
    low = 0
    while low < len(starts) - 1:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + ORDER_BLOCK, "right")) - 1)
        yield low, high
        low = high


def _split(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """(how many words each text has; all words)."""
    found = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words = found.flatten()
    real = pc.greater(pc.binary_length(words), 0)  # white space at either end of a text leaves blanks
    before = np.append(0, np.cumsum(real.to_numpy(zero_copy_only=False)))
    offsets = found.offsets.to_numpy()
    return np.diff(before[offsets - offsets[0]]), words.filter(real).dictionary_encode()


def _tokens(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(where each text's words start, and the last ones' end; each word's number; the distinct words).

    Texts are split a few megabytes at a time, as their separate words take many times the room of their numbers.
    """
    counts, coded = [np.zeros(1, np.int64)], [pa.array([], pa.string()).dictionary_encode()]
    for part in text_slices(pa.table({"text": texts}).to_batches(), release_after=RELEASE_AFTER):
        found, words = _split(part.column("text"))
        counts.append(found)
        coded.append(words)
    coded = pa.chunked_array(coded).unify_dictionaries()
    numbers = np.concatenate([chunk.indices.to_numpy() for chunk in coded.chunks])
    return np.cumsum(np.concatenate(counts)), numbers, coded.chunk(0).dictionary.cast(pa.binary())


def _vocabulary(bucket: pa.Table) -> pa.Table:
    """A bucket's distinct words, with their counts in training texts."""
    starts, numbers, words = _tokens(bucket["text"])
    training = np.repeat(bucket["training"].to_numpy(), np.diff(starts))
    return pa.table({"bucket": pa.array(np.full(len(words), bucket["bucket"][0].as_py(), np.int64)), "word": words,
                     "n": pa.array(np.bincount(numbers[training], minlength=len(words)).astype(np.int64))})


def score_texts(spark: SparkSession, docs: DataFrame, training: str) -> DataFrame:
    """log10 probabilities of all texts under a model of the texts where the SQL condition ``training`` holds.

    Takes (doc_id, text).  Words are runs of anything but ASCII white space,
    with A-Z lower-cased; each text ends in one end token.  A null text is
    empty.  Returns for every row: doc_id, training, n_tokens, n_known
    (tokens that occur in training texts), train_tokens (all tokens there),
    base_score (smoothed word frequencies), score (the mixed model) and
    bits_per_byte of the text (null if it is empty).
    """
    parts = docs.rdd.getNumPartitions()
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"), F.coalesce(F.expr(training), F.lit(False)).alias("training"),
                        F.pmod(F.xxhash64("doc_id", F.length("text")), F.lit(max(1, parts))).alias("bucket")).repartition("bucket")
    with small_batches(spark):
        vocabulary = stage(spark, texts.groupBy("bucket").applyInArrow(_vocabulary, "bucket long, word binary, n long"), "vocabulary")
    counts = stage(spark, vocabulary.groupBy("word").agg(F.sum("n").alias("n")), "words")
    ends = docs.where(training).count()
    known = counts.where("n > 0")
    tokens, distinct, once = known.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    tokens, distinct = tokens + ends, distinct + (ends > 0)
    seen = known.union(spark.createDataFrame([(b"", ends)], "word binary, n long").where("n > 0"))
    tables, weights, code = fit_spelling(seen)
    training_texts = docs.where(training).select(F.col("text").cast("string").alias("text"))
    with small_batches(spark):
        order_tables, order_weights, group_code, group_tokens = fit_order(training_texts, seen)

    def cost(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = Speller(tables.value, weights, code)
        for words, n in _blocks(batches):
            yield pa.record_batch([pa.array(words, pa.binary()), pa.array(n), pa.array(speller.costs(words))], ["word", "n", "cost"])

    end_cost = float(Speller(tables.value, weights, code).costs([b""])[0])
    costs = vocabulary.select("bucket", "word").join(counts.mapInArrow(cost, "word binary, n long, cost double"), "word")
    whole = tokens + 0.5 * (distinct + 1)

    def score(texts: pa.Table, words: pa.Table) -> pa.Table:
        release_memory()  # of the bucket before
        starts, numbers, distinct_words = _tokens(texts["text"])
        order = pc.index_in(distinct_words, value_set=words["word"].combine_chunks()).to_numpy(zero_copy_only=False).astype(np.int64)
        n, cost = words["n"].to_numpy()[order], words["cost"].to_numpy()[order]
        base = np.log10((n + 0.5) / whole) if whole else np.zeros(len(n))
        base_end = math.log10((ends + 0.5) / whole)
        mixer, names = OrderMixer(order_tables.value, order_weights), names_of(distinct_words)
        sizes = pc.fill_null(pc.binary_length(texts["text"]), 0).to_pylist()
        rows = []
        for low, high in _spans(starts):
            block, stops = numbers[starts[low] : starts[high]], starts[low + 1 : high + 1] - starts[low]
            coded = Ordered(names[block], stops, group_code)
            in_group = np.insert(n[block], stops, ends) / np.maximum(group_tokens[coded.groups], 1)
            costs = with_spelling(np.exp(mixer.logs(coded)) * in_group, np.insert(cost[block], stops, end_cost), tokens, once)
            for i in range(low, high):
                at, first = numbers[starts[i] : starts[i + 1]].astype(np.int64), starts[i] - starts[low] + i - low
                mixed = with_repeats(at, costs[first : first + len(at)]) + float(costs[first + len(at)])
                rows.append((len(at) + 1, int((n[at] > 0).sum()) + (ends > 0), tokens, float(base[at].sum()) + base_end, mixed,
                             -mixed * math.log2(10) / sizes[i] if sizes[i] else None))
        columns = ("n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
        kinds = (pa.int64(),) * 3 + (pa.float64(),) * 3
        columns = {name: pa.array([row[i] for row in rows], kind) for i, (name, kind) in enumerate(zip(columns, kinds))}
        return pa.table({"doc_id": texts["doc_id"], "training": texts["training"]} | columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    scores = texts.groupBy("bucket").cogroup(costs.groupBy("bucket")).applyInArrow(
        score, f"doc_id {kind}, training boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double, bits_per_byte double")
    with small_batches(spark):
        scores = stage(spark, scores, "scores")
    unstage(spark, vocabulary)
    unstage(spark, counts)
    return scores


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents, scored by a model of four fifths of them."""
    scores = score_texts(spark, read_table(spark, base_dir, "documents"), "crc32(cast(doc_id as string)) % 5 <> 1")
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
