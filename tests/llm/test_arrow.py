"""Helpers for functions over Arrow batches."""

import re
from pathlib import Path

import pyarrow as pa

from statline.llm.arrow import text_slices


def held_mb():
    return int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024


def test_memory_that_a_slice_took_is_returned():
    texts = pa.record_batch([pa.array(["some words"] * 1000)], ["text"])
    list(text_slices([texts]))  # nothing is left over from before
    before = held_mb()
    for _ in text_slices([texts]):
        made = [pa.array(range(20_000)) for _ in range(500)]  # 80 MB
        del made
    assert held_mb() < before + 25
