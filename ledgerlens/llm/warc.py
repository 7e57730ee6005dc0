"""Derived web-archive records: metadata and plain text for archived responses.

Each response record yields a metadata record (fields of the page and its links) and a
conversion record (its visible text). Both refer to the response's record id, keep its
address, date and payload digest, and carry digests and lengths of their own blocks.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.page_text import blocks

_TITLE = re.compile(r"<title\b[^>]*>(.*?)(?:</title|\Z)", re.S | re.I)
_LANG = re.compile(r"<html\b[^>]*?\blang\s*=\s*[\"']?([\w-]+)", re.I)
_LINK = re.compile(r"<a\b[^>]*?\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

SCHEMA = (
    "record_id string, warc_type string, refers_to string, target_uri string, warc_date string, content_type string, "
    "content_length long, block_digest string, refers_to_digest string, source_headers string, block string"
)


def digest(block: bytes) -> str:
    """A labelled SHA-1 digest in base 32, the form archives use."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def split_http(payload: str | None) -> tuple[str, str]:
    """Headers and body of an archived HTTP response."""
    head, gap, body = (payload or "").partition("\r\n\r\n")
    return (head, body) if gap and head.startswith("HTTP/") else ("", payload or "")


def _record(kind: str, source: str, content_type: str, block: str) -> tuple:
    data = block.encode("utf-8", "replace")
    name = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} {source}')}>"
    return name, kind, content_type, len(data), digest(data), block


def derived_records(responses: DataFrame) -> DataFrame:
    """Two records for each response of (record_id, target_uri, warc_date, http).

    ``http`` is the archived HTTP message, headers first. Record ids follow from the
    response's id, so running the job again gives the same records. A null message gives
    empty metadata and text; other columns are ignored; repeated responses repeat.
    """

    def derive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for source, uri, date, http in batch.itertuples(index=False):
                headers, page = split_http(http)
                title, lang = _TITLE.search(page), _LANG.search(page)
                fields = [("title", " ".join(html.unescape(title[1]).split()) if title else ""), ("languages", lang[1] if lang else "")]
                fields += [("outlink", " ".join(html.unescape(a or b or c).split())) for a, b, c in _LINK.findall(page)]
                payload = digest(page.encode("utf-8", "replace"))
                metadata = "".join(f"{k}: {v}\r\n" for k, v in fields if v)
                text = "\n".join(t for _, _, t in blocks(page))
                for made in (_record("metadata", source, "application/warc-fields", metadata), _record("conversion", source, "text/plain; charset=utf-8", text)):
                    name, kind, content_type, length, own, block = made
                    rows.append((name, kind, source, uri, date, content_type, length, own, payload, headers, block))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in SCHEMA.split(", ")])

    return responses.select("record_id", "target_uri", "warc_date", "http").mapInPandas(derive, SCHEMA)


def write_archive(records: DataFrame, path: str) -> None:
    """Write records as compressed archive files, one for each partition."""
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), "warc_type"),
        F.concat(F.lit("WARC-Record-ID: "), "record_id"),
        F.concat(F.lit("WARC-Refers-To: "), "refers_to"),
        F.concat(F.lit("WARC-Target-URI: "), "target_uri"),
        F.concat(F.lit("WARC-Date: "), "warc_date"),
        F.concat(F.lit("WARC-Block-Digest: "), "block_digest"),
        F.concat(F.lit("Content-Type: "), "content_type"),
        F.concat(F.lit("Content-Length: "), F.col("content_length").cast("string")),
    )
    # a record ends with two line breaks, which the text writer adds after each row
    records.select(F.concat(header, F.lit("\r\n\r\n"), "block").alias("value")).write.text(path, compression="gzip", lineSep="\r\n\r\n")
