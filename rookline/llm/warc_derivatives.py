"""Derive metadata and plain-text records from WARC responses.

Every captured response gives two records that point back to it: a
``metadata`` record with the page's title, language and outgoing links and the
response's own headers and payload digest, and a
``conversion`` record with its plain text. Both keep the source record's id
(``WARC-Refers-To``), target, date and digests, so a text can always be traced
to the capture it comes from.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = ("warc_type string, record_id string, refers_to string, target_uri string, date string, content_type string, "
          "source_headers string, source_payload_digest string, block_digest string, block binary")
FIELDS = [part.split()[0] for part in RECORD.split(", ")]

# Each pattern ends at the text's end if nothing closes it, so no part of a broken page is read again and again.
HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template)\b.*?(?:</\1\s*>|\Z)", re.S | re.I)
TAG = re.compile(r"</?([a-z!][a-z0-9]*)[^>]*>", re.I)
BREAKS = frozenset("address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre "
                   "section table td th title tr ul".split())
TITLE, TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile("</title", re.I)
PAGE_TAG = re.compile(r"<html\b([^>]*)>", re.I)
LANGUAGE = re.compile(r"""\blang\s*=\s*["']?([\w-]+)""", re.I)
LINK_TAG = re.compile(r"<(a|img|link|script|iframe)\b([^>]*)>", re.I)
ADDRESS = re.compile(r"""\b(?:href|src)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.I)
CHARSET = re.compile(rb"charset\s*=\s*[\"']?([\w-]+)", re.I)

CODING = re.compile(rb"^(?:transfer|content)-encoding[ \t]*:([^\r\n]*)", re.M | re.I)
CHUNK = re.compile(rb"[ \t]*([0-9a-f]+)[^\r\n]*\r?\n", re.I)


def _joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; one that isn't chunked (any more) stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length
        at += 2 if body[at:at + 2] == b"\r\n" else 0
    return b"".join(parts) if parts and at >= len(body) else body  # a capture may end early


def _inflated(body: bytes) -> bytes:
    """The content of a gzip or deflate body, as far as it goes; one that isn't compressed stays as it is."""
    parts, left = [], body
    while left:
        unpack = zlib.decompressobj(47)  # either header
        try:
            parts.append(unpack.decompress(left))
        except zlib.error:
            break
        left = unpack.unused_data
    return b"".join(parts) if parts else body


def decoded_body(head: bytes, body: bytes) -> bytes:
    """The page's bytes, without the codings that the HTTP headers name."""
    codings = b",".join(CODING.findall(head)).lower()
    if b"chunked" in codings:
        body = _joined_chunks(body)
    return _inflated(body) if b"gzip" in codings or b"deflate" in codings else body


def block_digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def page_text(page: str) -> str:
    """Visible text, a line for each block element, white space collapsed."""
    tagged, end, rest = HIDDEN.sub(" ", page).rpartition(">")  # no tag ends after the last one
    bare = TAG.sub(lambda tag: "\n" if tag[1].lower() in BREAKS else "", tagged + end)
    lines = (" ".join(line.split()) for line in html.unescape(bare + rest).split("\n"))
    return "\n".join(line for line in lines if line)


def page_metadata(page: str, target: str) -> str:
    """``name: value`` lines: title, language and one ``outlink`` per distinct link."""
    tagged, end, rest = HIDDEN.sub(" ", page).rpartition(">")
    shown = tagged + end
    title = TITLE.search(shown)
    found = [("title", TITLE_END.split(shown[title.end():] + rest, maxsplit=1)[0])] if title else []
    found += [("language", match[1]) for tag in [PAGE_TAG.search(shown)] if tag for match in [LANGUAGE.search(tag[1])] if match]
    for tag, attributes in LINK_TAG.findall(shown):
        address = ADDRESS.search(attributes)
        if not address:
            continue
        link = html.unescape("".join(filter(None, address.groups()))).strip()
        try:
            found.append(("outlink", f"{urljoin(target, link)} {tag.lower()}"))
        except ValueError:  # not an address
            found.append(("outlink", f"{link} {tag.lower()}"))
    lines = (f"{name}: {' '.join(html.unescape(value).split())}" for name, value in dict.fromkeys(found))
    return "".join(f"{line}\r\n" for line in lines)


def derive(record_id: str | None, target: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The two derived records of one response, in the order of ``FIELDS``."""
    head, _, payload = (block or b"").partition(b"\r\n\r\n")
    body = decoded_body(head, payload)
    charset = CHARSET.search(head) or CHARSET.search(body[:1024])
    try:
        page = body.decode(charset[1].decode() if charset else "utf-8", errors="replace")
    except LookupError:  # an unknown character set
        page = body.decode(errors="replace")
    source = [f"source-header: {line}\r\n" for line in head.decode("latin-1").splitlines() if line.strip()]
    source += [f"source-payload-digest: {block_digest(payload)}\r\n"] if block else []
    records = []
    for kind, media, content in (("metadata", "application/warc-fields", page_metadata(page, target or "") + "".join(source)),
                                 ("conversion", "text/plain", page_text(page))):
        made = content.encode(errors="replace")
        # The id follows from the source, so a repeated run names its records alike.
        own = uuid.uuid5(uuid.NAMESPACE_URL, f"{record_id}\n{kind}\n{block_digest(block or b'')}")
        records.append((kind, f"<urn:uuid:{own}>", record_id, target, date, media, head.decode("latin-1"),
                        block_digest(payload), block_digest(made), made))
    return records


def derive_records(responses: DataFrame) -> DataFrame:
    """Metadata and conversion records of every response record.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``block`` (the HTTP
    headers, an empty line and the page); further columns are ignored. Every row,
    repeated ones too, gives exactly two records. A NULL or empty block gives
    records without content, and NULL identifiers stay NULL.
    """
    types = [pa.binary() if name == "block" else pa.string() for name in FIELDS]

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [record for row in zip(*(column.to_pylist() for column in batch.columns)) for record in derive(*row)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), types)], FIELDS)

    return responses.select("record_id", "target_uri", "date", F.col("block").cast("binary")).mapInArrow(derived, RECORD)


def with_serialised(records: DataFrame) -> DataFrame:
    """Add ``record``: the complete WARC/1.1 record, ready to be written one after another."""
    def header(name: str, column: str):
        value = F.regexp_replace(column, r"[\r\n]+", " ")  # a line break would end the header
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(F.lit("WARC/1.1\r\n"), header("WARC-Type", "warc_type"), header("WARC-Record-ID", "record_id"),
                    header("WARC-Refers-To", "refers_to"), header("WARC-Target-URI", "target_uri"),
                    header("WARC-Date", "date"), header("WARC-Block-Digest", "block_digest"),
                    header("Content-Type", "content_type"), F.lit("Content-Length: "),
                    F.octet_length("block").cast("string"), F.lit("\r\n\r\n"))
    return records.withColumn("record", F.concat(F.encode(head, "UTF-8"), "block", F.encode(F.lit("\r\n\r\n"), "UTF-8")))
