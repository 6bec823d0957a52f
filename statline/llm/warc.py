"""Derive linked metadata and plain-text records from WARC responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What opens a part of a page that isn't shown, and what closes it.
_OPENING = re.compile(r"<!--|<(script|style|noscript|template|svg)\b", re.I)
_CLOSINGS = {None: re.compile("-->"), **{name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "svg")}}
#: Elements that hide the rest of the page if they are never closed.
_HIDE_THE_REST = ("script", "style", "template")
_BREAKS = re.compile(r"<(?:/?(?:p|div|h[1-6]|li|ul|ol|tr|table|article|section|nav|header|footer|blockquote|pre|title|head|body)|br|hr)\b[^>]*>", re.I)
_TAG = re.compile(r"<[a-zA-Z/!?][^>]*>")
_BLANKS = re.compile(r"[ \t\r\f\v\xa0]+")
_LINES = re.compile(r" ?\n[\s]*")
_TITLE = re.compile(r"<title[^>]*>", re.I)
_TITLE_END = re.compile(r"</title", re.I)
_CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)
SCHEMA = "source_id string, warc_type string, record_id string, refers_to string, target_uri string, content string, block_digest string, record binary"


def shown(page: str) -> str:
    """A page without comments, scripts, styles and the like.

    Each closing tag is looked for once, so the time grows with the length
    of the page, however many parts are left open.
    """
    parts, start, at, last_tag_end = [], 0, 0, page.rfind(">")
    closings = {}
    while opening := _OPENING.search(page, at):
        name, at = opening[1] and opening[1].lower(), opening.end()
        if name not in closings or closings[name] and closings[name].start() < at:
            closings[name] = _CLOSINGS[name].search(page, at)
        if closings[name]:
            end = closings[name].end()
        elif name in _HIDE_THE_REST and at <= last_tag_end:
            end = len(page)
        else:
            continue
        parts.append(page[start : opening.start()])
        start = at = end
    return " ".join([*parts, page[start:]])


def _replace_tags(tags: re.Pattern, by: str, text: str) -> str:
    """Replace tags; what follows the last ``>`` can't hold one and isn't searched."""
    end = text.rfind(">") + 1
    return tags.sub(by, text[:end]) + text[end:]


def plain_text(page: str) -> str:
    """What a page shows, one line for each block; scripts, styles and comments are left out."""
    text = _replace_tags(_TAG, "", _replace_tags(_BREAKS, "\n", shown(page)))
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def page_title(page: str) -> str | None:
    """The text of a page's first title, on one line; None without a closed one."""
    start = _TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and _TITLE_END.search(page, start.end())
    return plain_text(page[start.end() : end.start()]).replace("\n", " ") if end else None


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_headers(block: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """(first line, fields, rest) of a WARC record or an HTTP message; folded lines are joined."""
    head, _, rest = block.partition(b"\r\n\r\n")
    first, *lines = re.sub(rb"\r\n[ \t]+", b" ", head).decode("utf-8", "replace").split("\r\n")
    return first, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], rest


def build_record(fields: list[tuple[str, str]], content: bytes) -> bytes:
    """A WARC/1.1 record."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in [*fields, ("Content-Length", str(len(content)))])
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + content + b"\r\n\r\n"


def derivatives(record: bytes) -> list[tuple]:
    """The metadata and the conversion record of one response record; none for other or unreadable records."""
    version, fields, rest = parse_headers(record)
    named = {name.lower(): value for name, value in fields}
    source, length = named.get("warc-record-id"), named.get("content-length", "")
    if not version.startswith("WARC/") or named.get("warc-type") != "response" or not source or not length.isdecimal():
        return []
    block = rest[: int(length)]
    status, source_headers, payload = parse_headers(block)
    if not status.startswith("HTTP/"):
        return []
    content_type = {name.lower(): value for name, value in source_headers}.get("content-type", "")
    charset = _CHARSET.search(content_type) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        page = payload.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = payload.decode("utf-8", "replace")
    is_html = "html" in content_type.lower() or not content_type
    text = plain_text(page) if is_html else page if content_type.lower().startswith("text/") else ""
    title = page_title(page) if is_html else None
    ids = {kind: f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source + kind)}>" for kind in ("metadata", "conversion")}
    described = [("http-status", status), *((f"http-{name.lower()}", value) for name, value in source_headers),
                 ("source-payload-digest", named.get("warc-payload-digest") or digest(payload)), ("source-block-digest", named.get("warc-block-digest") or digest(block)),
                 ("conversion-record", ids["conversion"]), *([("title", title)] if title is not None else [])]
    contents = {"metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in described)), "conversion": ("text/plain; charset=utf-8", text)}
    rows = []
    for kind, (content_type, content) in contents.items():
        data = content.encode("utf-8", "replace")
        header = [("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", source)]
        header += [(name, named[name.lower()]) for name in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID") if name.lower() in named]
        header += [("WARC-Block-Digest", digest(data)), ("Content-Type", content_type)]
        rows.append((source, kind, ids[kind], source, named.get("warc-target-uri"), data.decode(), digest(data), build_record(header, data)))
    return rows


def build_derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each WARC response record in the column ``record`` (binary, uncompressed).

    A metadata record keeps the response's HTTP status and headers, digests
    and title and names its conversion record; a conversion record has the
    page's plain text.  Both refer to the response's id and keep its URI and
    date.  Their own ids follow from that id, so a repeated run gives equal
    records.  Null, unreadable and other records give none.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for whole in batches:
            for start in range(0, whole.num_rows, 200):
                rows = [row for record in whole.column("record").slice(start, 200).to_pylist() if record for row in derivatives(record)]
                names = [part.split()[0] for part in SCHEMA.split(", ")]
                schema = schema or pa.schema([(name, pa.binary() if name == "record" else pa.string()) for name in names])
                yield pa.RecordBatch.from_arrays([pa.array([row[i] for row in rows], field.type) for i, field in enumerate(schema)], schema=schema)

    return responses.select(F.col("record").cast("binary").alias("record")).mapInArrow(of, SCHEMA)
