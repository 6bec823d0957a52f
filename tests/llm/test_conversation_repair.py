"""Repairs against a search of all edits; all conversations are made up for the test."""

import hashlib
import heapq
import random
import re

from pyspark.sql import functions as F

from statline.llm.conversation_repair import FAULTS, _code, cheapest_edits, repair, summarize

SOUND = re.compile("(s?(ua)+)?")


def faults_of(rows):
    seen, found = set(), []
    for _, role, text in rows:
        stripped = text.strip(" \t\n\v\f\r")
        found.append("blank" if not stripped else "duplicate" if (role, text) in seen else "truncated" if stripped[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def brute(rows, faults):
    """The cheapest edits by trying all, cheapest and ASCII-least first."""
    queue = [(0, "", 0, "", ())]
    while queue:
        cost, audit, i, roles, kept = heapq.heappop(queue)
        if i == len(rows) and SOUND.fullmatch(roles):
            return cost, audit, "\n".join(kept)
        if not any(SOUND.fullmatch(roles + rest) for rest in ("", "a", "ua")):
            continue
        for role in ("user", "assistant"):
            if len(roles) < 2 * len(rows) + 2:
                heapq.heappush(queue, (cost + 2, audit + "I", i, roles + role[0], (*kept, role + ":")))
        if i < len(rows):
            _, role, text = rows[i]
            heapq.heappush(queue, (cost + 3, audit + "D", i + 1, roles, kept))
            if faults[i] in ("", "truncated"):
                more = faults[i] == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", i + 1, roles + (role[:1] or "-"), (*kept, f"{role}:{text}")))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", i + 1, roles + new[0], (*kept, f"{new}:{text}")))


def test_matches_a_search_of_all_edits(spark):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why", "", " \t\r\n", "Ünd? ", "cut \n", "Eh.\xa0"]
    conversations = {None: [(0, "user", "Hi."), (None, "assistant", "Hello.")], -5: [(None, "user", "One."), (None, "user", "One.")]}
    for conv_id in range(120):
        rows = []
        for turn in range(rng.randrange(1, 7)):
            role = ["system", "user", "assistant", "tool", ""][rng.choice([0, 1, 1, 1, 2, 2, 2, 3, 4])] if rng.random() < 0.4 else ["user", "assistant"][turn % 2]
            rows += [(turn + rng.randrange(2) * 2, role, f"{turn}" * rng.randrange(2) + rng.choice(texts))] * rng.choice([1, 1, 1, 1, 2])
        conversations[conv_id] = rows
    table = spark.createDataFrame([(c, *row) for c, rows in conversations.items() for row in rows], "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in summarize(repair(spark, table.repartition(5).withColumn("at", F.lit("clash")).withColumn("place", F.lit(1)))).collect()}
    assert got.keys() == conversations.keys()
    for conv_id, rows in conversations.items():
        rows = sorted(rows, key=lambda row: (row[0] is not None, row[0], row[1], row[2].encode()) if row[0] is not None else (False, 0, row[1], row[2].encode()))
        faults, r, turns = faults_of(rows), got[conv_id], [t for t, _, _ in rows if t is not None]
        cost, audit, text = brute(rows, faults)
        illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
        assert (r.audit, r.cost, r.repaired_sha256) == (audit, cost, hashlib.sha256(text.encode()).hexdigest()), rows
        assert (r.gaps, r.illegal, r.blank, r.duplicate, r.truncated) == (gaps, illegal, *map(faults.count, FAULTS[1:])), rows


def test_long_runs_cost_what_single_rows_do():
    user, assistant = _code(1, 0), _code(2, 0)
    for n in (1, 2, 3, 64, 1001):
        edits = list(cheapest_edits(user * n))
        assert sum(cost for _, cost, _ in edits) == 2 * (n // 2) + 2 * (n % 2)
    assert "".join(e for e, _, _ in cheapest_edits((user + assistant) * 5000)) == "K" * 10_000


def test_spreads_a_long_conversation_and_takes_empty_tables(spark):
    long = spark.range(150_000).select(F.lit(1).alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
                                       F.concat(F.col("id").cast("string"), F.lit(".")).alias("text"))
    (row,) = summarize(repair(spark, long)).collect()
    assert (row.audit, row.cost, row.gaps, row.illegal) == ("K" * 150_000, 0, 0, 0)
    text = "\n".join(f"{'assistant' if i % 2 else 'user'}:{i}." for i in range(150_000))
    assert row.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert summarize(repair(spark, long.limit(0))).count() == 0
