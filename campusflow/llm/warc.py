"""Derive metadata and plain-text records from archived web responses.

For each response two WARC records are made. The conversion record holds the page's
text, the metadata record its title, links and source headers. Both refer to the
response by its record id, and carry the digests of their own block and of the page.
Record ids follow from the response's id, so a repeated run makes the same records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusflow.functions.markup import markup

FIELDS = {"page_id": "long", "record_id": "string", "record_type": "string", "refers_to": "string", "target_uri": "string", "warc_date": "string",
          "content_type": "string", "source_headers": "string", "payload_digest": "string", "block_digest": "string", "content_length": "long", "content": "string"}
SCHEMA = ", ".join(f"{k} {v}" for k, v in FIELDS.items())

_HIDDEN = {"noscript", "template"}
_BLOCKS = {"p", "div", "br", "li", "ul", "ol", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "table", "article", "section", "header", "footer", "nav", "title", "blockquote", "pre"}
_HREF = re.compile(r"""(?:^|\s)href\s*+=\s*+["']?([^"'\s>]+)""", re.I)


def page_parts(page: str) -> tuple[str, str | None, list[str]]:
    """Visible text of a page with a line for each block, its title, and the targets of its links."""
    lines, title, links, hidden, titled = [[]], None, [], None, False
    for kind, value, attributes in markup(page):
        if kind in ("start", "closed") and value == "a" and (link := _HREF.search(attributes)):
            links.append(html.unescape(link[1]))
        if hidden:
            hidden = None if kind == "end" and value == hidden else hidden
        elif kind == "start" and value in _HIDDEN:
            hidden = value
        elif kind == "text":
            lines[-1].append(value)
            if titled:
                title.append(value)
        elif value in _BLOCKS:
            lines.append([])
            titled = value == "title" and kind == "start" and title is None
            title = [] if titled else title
    found = (" ".join("".join(line).split()) for line in lines)
    return "\n".join(line for line in found if line), None if title is None else " ".join("".join(title).split()), links


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def derive(row: dict) -> list[dict]:
    """The conversion and the metadata record of one response."""
    page = row["html"] or ""
    headers = row["headers"] or ""
    text, title, links = page_parts(page)
    notes = [] if title is None else [f"title: {title}"]
    notes += [f"outlink: {x}" for x in links] + [f"source-header: {x}" for x in headers.splitlines() if x.strip()]
    records = []
    for kind, content_type, content in (("conversion", "text/plain; charset=utf-8", text), ("metadata", "application/warc-fields", "".join(f"{x}\r\n" for x in notes))):
        block = content.encode("utf-8", "replace")
        records.append({"page_id": row["page_id"], "record_id": uuid.uuid5(uuid.NAMESPACE_URL, f"{row['record_id']}#{kind}").urn, "record_type": kind,
                        "refers_to": row["record_id"], "target_uri": row["url"], "warc_date": row["warc_date"], "content_type": content_type, "source_headers": headers,
                        "payload_digest": row["payload_digest"] or sha1(page.encode("utf-8", "replace")), "block_digest": sha1(block), "content_length": len(block), "content": content})
    return records


def warc_record(record: dict, made_at: str) -> bytes:
    """One record as a gzip member of a WARC file, dated ``made_at`` if it has no date of its own."""
    record = record | {"warc_date": record["warc_date"] or made_at}
    names = {"record_type": "WARC-Type", "record_id": "WARC-Record-ID", "refers_to": "WARC-Refers-To", "target_uri": "WARC-Target-URI", "warc_date": "WARC-Date",
             "payload_digest": "WARC-Source-Payload-Digest", "block_digest": "WARC-Block-Digest", "content_type": "Content-Type", "content_length": "Content-Length"}
    bracketed = {"record_id", "refers_to"}
    head = "".join(f"{label}: {f'<{record[k]}>' if k in bracketed else record[k]}\r\n" for k, label in names.items() if record[k] is not None)
    return gzip.compress(f"WARC/1.1\r\n{head}\r\n".encode() + record["content"].encode("utf-8", "replace") + b"\r\n\r\n", mtime=0)


def derivatives(responses: DataFrame) -> DataFrame:
    """Two records for each response (page_id, url, html).

    ``record_id``, ``warc_date``, ``headers`` and ``payload_digest`` are taken over where the
    responses have them; else the id is made from page_id and url, and the digest from the page.
    A null or empty page gives records with empty text. Repeated rows give repeated records.
    """
    own_id = F.concat(F.lit("urn:response:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")), F.lit(":"), F.coalesce("url", F.lit("")))
    given = lambda name, otherwise: F.coalesce(F.col(name).cast("string"), otherwise) if name in responses.columns else otherwise
    missing = F.lit(None).cast("string")
    rows = responses.select(F.col("page_id").cast("long"), "url", "html", given("record_id", own_id).alias("record_id"),
                            *[given(name, missing).alias(name) for name in ("warc_date", "headers", "payload_digest")])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(k, pa.int64() if v == "long" else pa.string()) for k, v in FIELDS.items()])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                yield pa.RecordBatch.from_pylist([r for row in batch.slice(at, 256).to_pylist() for r in derive(row)], schema)

    return rows.mapInArrow(build, SCHEMA)


def warc_members(records: DataFrame, made_at: str) -> DataFrame:
    """The records with column ``member``, their bytes in a .warc.gz file; members may be joined in any order.

    ``made_at`` is the time of the run, such as 2024-05-06T07:08:09Z. It dates records whose response had no date.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"record_id": batch.column("record_id"), "member": pa.array([warc_record(r, made_at) for r in batch.to_pylist()], pa.binary())})

    return records.mapInArrow(pack, "record_id string, member binary")


def page_derivatives(spark: SparkSession, root: str) -> DataFrame:
    """Conversion and metadata records of all pages."""
    return derivatives(spark.read.parquet(f"{root}/pages.parquet"))
