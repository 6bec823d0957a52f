"""Repair the structure of damaged conversations by the cheapest edits.

A sound conversation is empty, or a system turn if there is one and then
user and assistant turns by pairs.  Each row becomes one symbol for its role
and fault.  Equal symbols in a row are one run, whose effect on the cost of
all that precedes it is a small matrix; its binary powers are kept, so that
long runs cost no more than their length has digits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statline.session import stage

#: White space as it counts here.
BLANKS = " \t\n\v\f\r"
ROLES, FAULTS = "sua", ("", "blank", "duplicate", "truncated")
DELETE, INSERT, REROLE, UNMENDED = 3, 2, 2, 1  # costs; the last is added for a truncated row that stays

# States of a conversation: empty, after its system turn, after a user turn, after an assistant turn.
_NEVER = 1 << 60
_STATES = range(4)
_KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The state after the user or assistant turn that fits next.
_NEXT = (2, 2, 3, 2)
_END = (0, 2 * INSERT, INSERT, 0)
Costs = tuple[int, ...]


def _code(role: int, fault: int) -> str:
    return chr(ord("A") + role * len(FAULTS) + fault)


def _row_edits(code: str, state: int) -> Iterator[tuple[str, int, int]]:
    """Edits of a row as (letter, cost, state after it), in the letters' order."""
    role, fault = divmod(ord(code) - ord("A"), len(FAULTS))
    yield "D", DELETE, state
    if FAULTS[fault] not in ("blank", "duplicate"):
        unmended = UNMENDED if FAULTS[fault] == "truncated" else 0
        if role < len(ROLES) and state in _KEPT[ROLES[role]]:
            yield "K", unmended, _KEPT[ROLES[role]][state]
        yield "R", REROLE + unmended, _NEXT[state]


@lru_cache(maxsize=None)
def _power(code: str, k: int) -> tuple[Costs, ...]:
    """Least costs from state to state over 2 ** k rows of one symbol, with inserts before each of them."""
    if k:
        half = _power(code, k - 1)
        return tuple(tuple(min(half[a][m] + half[m][b] for m in _STATES) for b in _STATES) for a in _STATES)
    costs = [[_NEVER] * 4 for _ in _STATES]
    for first in _STATES:
        state = first
        for inserts in _STATES:
            for _, cost, after in _row_edits(code, state):
                costs[first][after] = min(costs[first][after], INSERT * inserts + cost)
            state = _NEXT[state]
    return tuple(map(tuple, costs))


def _before(code: str, k: int, after: Costs) -> Costs:
    """The least cost from each state on, before 2 ** k rows, if ``after`` holds it behind them."""
    return tuple(min(map(int.__add__, row, after)) for row in _power(code, k))


def _unroll(code: str, k: int, state: int, after: Costs) -> Iterator[tuple[str, int, int]]:
    """The edits chosen for 2 ** k rows from ``state`` on, halving them so that few costs are held at once."""
    if k:
        for edit in _unroll(code, k - 1, state, _before(code, k - 1, after)):
            yield edit
            state = edit[2]
        yield from _unroll(code, k - 1, state, after)
        return
    left = _before(code, 0, after)
    while True:
        edits = [*_row_edits(code, state), ("I", INSERT, _NEXT[state])]
        edit = min(e for e in edits if e[1] + (left if e[0] == "I" else after)[e[2]] == left[state])
        yield edit
        if edit[0] != "I":
            return
        state = edit[2]


def cheapest_edits(codes: str) -> Iterator[tuple[str, int, int]]:
    """Edits (letter, cost, state after) of the least total cost; of several, those whose letters come first in ASCII."""
    parts = [(code, k) for code, run in groupby(codes) for n in [sum(1 for _ in run)] for k in range(n.bit_length()) if n >> k & 1]
    costs = [_END]
    for code, k in reversed(parts):
        costs.append(_before(code, k, costs[-1]))
    state = 0
    for code, k in parts:
        costs.pop()
        for edit in _unroll(code, k, state, costs[-1]):
            yield edit
            state = edit[2]
    while _END[state]:
        state = _NEXT[state]
        yield "I", INSERT, state


_EDITS = "conv_id {}, place long, at long, edit string, cost long, new_role string, fault string, illegal boolean"


def _plan(names: list[str], rows_at_once: int = 1 << 16):
    """(conv_id, parts (at, codes)) -> the edits of each conversation, as rows of _EDITS without conv_id's type."""

    def edits_of(conv_id, parts) -> Iterator[tuple]:
        ats = (part["at"] + i for part in parts for i in range(len(part["codes"])))
        codes = "".join(part["codes"] for part in parts)
        row, at, before = 0, parts[0]["at"], None
        for place, (edit, cost, state) in enumerate(cheapest_edits(codes)):
            fault, illegal = None, False
            if edit != "I":
                role, number = divmod(ord(codes[row]) - ord("A"), len(FAULTS))
                fault, initial = FAULTS[number] or None, ROLES[role : role + 1]
                illegal = before is not None and before + initial not in ("su", "ua", "au")
                row, at, before = row + 1, next(ats), initial
            yield conv_id, place, at, edit, cost, ("assistant" if state == 3 else "user") if edit in "IR" else None, fault, illegal

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, types = [], [batch.schema.field("conv_id").type, pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.bool_()]

            def made() -> pa.RecordBatch:
                return pa.record_batch([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

            for conv_id, parts in zip(batch.column("conv_id").to_pylist(), batch.column("parts")):
                for edit in edits_of(conv_id, parts.as_py()):
                    rows.append(edit)
                    if len(rows) == rows_at_once:
                        yield made()
                        rows = []
            if rows:
                yield made()

    return of


def repair(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """Edit conversations (rows conv_id, turn, role, text) until their roles follow each other soundly.

    Rows are taken by turn, then by role and text.  A row's first fault counts:
    blank (no text but white space), duplicate (its role and text came
    earlier) or truncated (its text doesn't end in ``.``, ``!`` or ``?``).
    Blank and duplicate rows are deleted.

    Returns the edits in order: conv_id, place (from 0), edit (K keep, R
    rerole, D delete, I insert), cost, fault, illegal (the row's role can't
    follow that of the row before it), turn, role and text, as they are after
    the edit.  A null turn comes first, and a null role or text is empty; rows
    with a null conv_id make one conversation.

    Rows are sorted over all tasks, so that a conversation of any length is
    spread among them.  Only its symbols, one character a row, come together.
    """
    texts = conversations.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    order = ["conv_id", "turn", "role", "text"]
    rows = stage(spark, texts.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")

    firsts = rows.groupBy("conv_id", "role", F.md5(F.col("text").cast("binary"))).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    trimmed = F.rtrim("text", F.lit(BLANKS))
    ending = F.when(trimmed == "", "blank").when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "whole").otherwise("cut").alias("ending")
    seen = rows.select("conv_id", "at", F.left("role", F.lit(1)).alias("initial"), ending).join(firsts, "at", "left")
    fault = F.when(F.col("ending") == "blank", 1).when(F.col("first").isNull(), 2).when(F.col("ending") == "cut", 3).otherwise(0)
    role = F.coalesce(*[F.when(F.col("initial") == initial, i) for i, initial in enumerate(ROLES)], F.lit(len(ROLES)))
    seen = seen.select("conv_id", "at", F.char(ord("A") + role * len(FAULTS) + fault).alias("code"))
    # Rows of a conversation have consecutive numbers within each stretch of 65,536.
    parts = seen.groupBy("conv_id", F.shiftright("at", 16).alias("stretch")).agg(
        F.min("at").alias("at"), F.array_join(F.sort_array(F.collect_list(F.struct("at", "code")))["code"], "").alias("codes"))
    whole = parts.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "codes"))).alias("parts"))
    schema = _EDITS.format(rows.schema["conv_id"].dataType.simpleString())
    edits = whole.mapInArrow(_plan([part.split()[0] for part in schema.split(", ")]), schema)

    inserted = F.col("edit") == "I"
    return edits.join(rows.drop("conv_id"), "at").select(
        "conv_id", "place", "edit", "cost", "fault", "illegal", F.when(~inserted, F.col("turn")).alias("turn"),
        F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted edits -> (conv_id, audit, repaired_sha256), holding one text at a time."""
    key, audit, digest = None, None, None

    def made(of: pa.DataType) -> pa.RecordBatch:
        return pa.record_batch([pa.array([key], of), pa.array(["".join(audit)]), pa.array([digest.hexdigest()])], ["conv_id", "audit", "repaired_sha256"])

    kind = pa.null()
    for batch in batches:
        kind = batch.schema.field("conv_id").type
        for conv_id, place, edit, role, text in zip(*(batch.column(c) for c in ("conv_id", "place", "edit", "role", "text"))):
            if place.as_py() == 0:
                if audit:
                    yield made(kind)
                key, audit, digest, joint = conv_id.as_py(), [], hashlib.sha256(), b""
            audit.append(edit.as_py())
            if audit[-1] != "D":
                digest.update(joint + role.as_py().encode() + b":" + text.as_py().encode())
                joint = b"\n"
    if audit:
        yield made(kind)


def summarize(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repair``'s edits: its faults, their cost, and digests of the edits and of what is left.

    ``gaps`` counts the turns missing between the first and the last one.
    The digest reads a conversation's texts in order, so one task does, one
    text after another.
    """
    counts = repaired.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS[1:]], F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    texts = repaired.select("conv_id", "place", "edit", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "place")
    kind = repaired.schema["conv_id"].dataType.simpleString()
    digests = texts.mapInArrow(_digests, f"conv_id {kind}, audit string, repaired_sha256 string").withColumnRenamed("conv_id", "of")
    return counts.join(digests, F.col("conv_id").eqNullSafe(F.col("of"))).drop("of")
