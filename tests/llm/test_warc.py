"""Derived records link back to their response and can be read again."""

import time

import pytest
from pyspark.sql import functions as F

from statline.llm import warc

#: A made-up page.
PAGE = ('<html><head><title>A &amp; B</title><style>p{}</style><script>var t="</p>";</script></head><body><!-- no --><p>One  <b>two</b></p>'
        "<ul><li>x</li><li>y &lt;z&gt;</li></ul>3 < 4</body></html>")


def response(page=PAGE, charset="utf-8", kind="response", record_id="<urn:uuid:1>"):
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset={charset}\r\nX-Long: a\r\n b\r\n\r\n".encode() + page.encode(charset)
    return warc.build_record([("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Target-URI", "http://a.example/x"), ("WARC-Date", "2026-01-05T00:00:00Z")], block)


def test_records_are_linked_and_keep_headers_and_digests(spark):
    rows = [(response(),), (response("é", "latin-1", record_id="<urn:uuid:2>"),), (response(kind="request"),), (None,), (b"",), (b"WARC/1.0\r\n\r\n",), (response("", record_id="<urn:uuid:3>"),)]
    records = spark.createDataFrame(rows, "record binary").withColumn("content", F.lit(1))
    got = {(r.source_id, r.warc_type): r for r in warc.build_derivatives(records).collect()}
    assert set(got) == {(f"<urn:uuid:{i}>", kind) for i in (1, 2, 3) for kind in ("metadata", "conversion")}
    text, about = got["<urn:uuid:1>", "conversion"], got["<urn:uuid:1>", "metadata"]
    assert text.content == "A & B\nOne two\nx\ny <z>\n3 < 4"
    assert got["<urn:uuid:2>", "conversion"].content == "é" and got["<urn:uuid:3>", "conversion"].content == ""
    described = dict(line.split(": ", 1) for line in about.content.splitlines())
    assert described["http-x-long"] == "a b" and described["title"] == "A & B" and described["http-status"] == "HTTP/1.1 200 OK"
    assert described["source-payload-digest"] == warc.digest(PAGE.encode()) and described["conversion-record"] == text.record_id
    version, fields, rest = warc.parse_headers(bytes(text.record))
    fields = dict(fields)
    assert version == "WARC/1.1" and fields["WARC-Refers-To"] == "<urn:uuid:1>" and fields["WARC-Date"] == "2026-01-05T00:00:00Z"
    content = rest[: int(fields["Content-Length"])]
    assert content.decode() == text.content and fields["WARC-Block-Digest"] == warc.digest(content)


def test_an_empty_table(spark):
    assert warc.build_derivatives(spark.createDataFrame([], "record binary")).count() == 0


@pytest.mark.parametrize("page, text", [
    ("a<!-- b", "a<!-- b"), ("a<!-- <b> -->c", "a c"), ("a<script>b", "a"), ("a<script b", "a<script b"), ("a<svg>b", "ab"),
    ("a<SVG>b</svg >c<svg>d</Svg>e<svg>f", "a c ef"), ("a<style>b</script>c</style>d", "a d"), ("a<svg><!-- </svg> --> b", "a --> b"),
])
def test_parts_that_are_not_shown(page, text):
    assert warc.plain_text(page) == text


@pytest.mark.parametrize("piece", ["<svg>", "<!--", "<title>", "<title", "<a", "<p", "<noscript", "<a <br>", "</svg "])
def test_a_long_page_of_open_tags_takes_little_time(piece):
    page = piece * (1_000_000 // len(piece))
    start = time.process_time()
    warc.plain_text(page)
    warc.page_title(page)
    assert time.process_time() - start < 3
