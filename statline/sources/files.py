"""Downloaded report files: integrity check and text extraction.

Files are read as rows ``(report_url, content, declared_length)``, e.g. from
Spark's ``binaryFile`` source joined to a download manifest.  A file is
accepted when it starts with the ``%PDF-`` signature and, if the server
declared a length, has exactly that many bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statline.operators.reports import report_text

PDF_SIGNATURE = b"%PDF-"


def check_files(files: DataFrame) -> DataFrame:
    """``(report_url, size, accepted, reason)``; reason is ``not_pdf`` or ``truncated`` for rejects."""
    size = F.length("content").cast("bigint")
    signature_ok = F.coalesce(F.hex(F.substring("content", 1, 5)) == F.lit(PDF_SIGNATURE.hex().upper()), F.lit(False))
    reason = (
        F.when(~signature_ok, F.lit("not_pdf"))
        .when(F.col("declared_length").isNotNull() & (F.col("declared_length") != size), F.lit("truncated"))
    )
    return files.select(
        "report_url", size.alias("size"), reason.alias("reason")
    ).select("report_url", "size", F.col("reason").isNull().alias("accepted"), "reason")


def accepted_text(files: DataFrame, pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Text of accepted files that gave pages, and accepted files that gave none.

    Returns ``(texts, unreadable)``: ``texts`` is ``(report_url, pages, text)``,
    ``unreadable`` is ``(report_url, reason)`` with reason ``no_text``.
    """
    accepted = check_files(files.select("report_url", "content", "declared_length")).where("accepted").select(
        "report_url"
    )
    texts = report_text(pages.join(accepted, "report_url", "left_semi"))
    unreadable = accepted.join(texts, "report_url", "left_anti").select("report_url", F.lit("no_text").alias("reason"))
    return texts, unreadable


PageExtractor = Callable[[bytes], list[str]]


def extract_pages(files: DataFrame, extractor: PageExtractor) -> DataFrame:
    """Run a caller-supplied page extractor over file contents on the executors.

    ``extractor`` turns one file's bytes into its page texts and raises on a
    file it cannot read.  Output rows are ``(report_url, page_no, page_text,
    error)``; a failing file gives one row with ``page_no`` NULL and the
    error text, so one bad file never stops the job.  Arrow batches keep
    the transfer cheap; the per-file decoding itself is the extractor's.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url, content in zip(batch["report_url"], batch["content"]):
                try:
                    for i, text in enumerate(extractor(bytes(content)), start=1):
                        out.append((url, i, text or "", None))
                except Exception as exc:  # a broken file is reported, not fatal
                    out.append((url, None, None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=["report_url", "page_no", "page_text", "error"])

    return files.select("report_url", "content").mapInPandas(
        run, "report_url STRING, page_no BIGINT, page_text STRING, error STRING"
    )
