"""Derive metadata and plain-text records from WARC response records.

Responses are converted within each partition, without a shuffle. Derived record IDs are hashes of
the source record, so the output is deterministic across retries and reruns.
"""

import base64
import hashlib
import json
import sys
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from spinledger.llm import warc
from spinledger.llm.http_messages import (
    Fields,
    decode_payload,
    parse_response,
    decode_text,
)
from spinledger.llm.markup import BLOCK_TAGS, parse_attributes, plain, tokenize_html
from spinledger.llm.workers import prepare_workers

_HTML_TYPES = ("text/html", "application/xhtml+xml")
_LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "link": "href",
    "img": "src",
    "form": "action",
}
_LINE_BREAK_TAGS = frozenset(["br", *BLOCK_TAGS, *(f"/{tag}" for tag in BLOCK_TAGS)])
_DIGEST_ALGORITHMS = frozenset(["md5", "sha1", "sha256", "sha512"])
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"


def derive_records(
    records_df: DataFrame, max_inflated_bytes: int | None = 1 << 28
) -> DataFrame:
    """Return a ``metadata`` record per response, plus a ``conversion`` record if it has text.

    Both reference the response in ``WARC-Refers-To`` and copy its URI, date and digests. The
    metadata record references the conversion in ``WARC-Concurrent-To`` and contains JSON with the
    source's WARC and HTTP headers, digest verification results, and the page's title, meta tags and
    links. The conversion record contains the full text of an HTML or plain-text body in UTF-8, one
    line per block, and may be empty.

    Non-response records and records with a null header are skipped, and a null block is treated as
    empty. Missing IDs and digests are computed. A body that is truncated, cannot be decoded or
    decompresses to more than ``max_inflated_bytes`` produces only a metadata record, with the error
    in ``problem``. The limit guards against decompression bombs; pass None to disable it. Duplicate
    rows produce duplicate records, other columns are ignored, and empty input gives empty output.
    """
    max_bytes = sys.maxsize - 1 if max_inflated_bytes is None else max_inflated_bytes
    prepare_workers(records_df.sparkSession)

    def derive_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = warc.batches_to_records(batches)
        return warc.records_to_batches(
            derived
            for source in sources
            for derived in _derive_from_response(source, max_bytes)
        )

    return records_df.select("header", "block").mapInArrow(
        derive_partition, warc.RECORD_SCHEMA
    )


def compute_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the conventional WARC format, ``sha1:<base32>``."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def _derive_from_response(
    record: warc.Record, max_inflated_bytes: int
) -> Iterator[warc.Record]:
    header, block = record
    fields = Fields.parse(header)
    source_headers = fields.by_name()
    if source_headers.get("warc-type", "").lower() != "response":
        return
    response = parse_response(block)
    block_digest = source_headers.get("warc-block-digest") or compute_digest(block)
    source_id = source_headers.get("warc-record-id") or _make_record_id(
        header + block_digest
    )
    metadata = {
        "warc_headers": fields,
        "block_digest_holds": _holds(source_headers.get("warc-block-digest"), block),
        "payload_digest_holds": _holds(
            source_headers.get("warc-payload-digest"), response.payload
        ),
        "status": response.status,
        "http_headers": response.headers,
        "payload_bytes": len(response.payload),
    }
    text, body_metadata = _parse_body(
        response.payload, response.headers.by_name(), max_inflated_bytes
    )

    uri = source_headers.get("warc-target-uri")
    date = source_headers.get("warc-date")
    inherited_headers = {
        "WARC-Date": date or _UNKNOWN_DATE,
        "WARC-Target-URI": uri,
        "WARC-Refers-To": source_id,
        "WARC-Source-Block-Digest": block_digest,
        "WARC-Source-Payload-Digest": source_headers.get("warc-payload-digest")
        or compute_digest(response.payload),
        "WARC-Truncated": source_headers.get("warc-truncated"),
    }
    record_ids = {"metadata": _make_record_id(f"metadata {source_id} {block_digest}")}
    if text is not None:
        record_ids["conversion"] = _make_record_id(
            f"conversion {source_id} {block_digest}"
        )

    def build_record(record_type: str, content_type: str, content: str) -> warc.Record:
        encoded = content.encode("utf-8", "replace")
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_ids[record_type],
            **inherited_headers,
            "WARC-Concurrent-To": (
                record_ids.get("conversion") if record_type == "metadata" else None
            ),
            "WARC-Block-Digest": compute_digest(encoded),
            "Content-Type": content_type,
            "Content-Length": str(len(encoded)),
        }
        return (
            "".join(
                [f"{name}: {value}\r\n" for name, value in headers.items() if value]
            ),
            encoded,
        )

    yield build_record(
        "metadata", "application/json", json.dumps(metadata | body_metadata)
    )
    if text is not None:
        yield build_record("conversion", "text/plain; charset=utf-8", text)


def _parse_body(
    payload: bytes, headers: dict[str, str], max_bytes: int
) -> tuple[str | None, dict]:
    """Return the body's plain text (None if not text or not decodable) and its metadata."""
    content_type = headers.get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    if media_type not in ("", "text/plain", *_HTML_TYPES):
        return None, {}
    try:
        body = decode_payload(payload, headers, max_bytes)
    except ValueError as error:
        return None, {"problem": str(error)}
    if media_type == "text/plain":
        return decode_text(body, content_type), {}
    if media_type or body.lstrip().startswith(b"<"):
        return _parse_html(decode_text(body, content_type))
    return None, {}


def _parse_html(html: str) -> tuple[str, dict]:
    title, tokens = tokenize_html(html)
    lines = [title]
    line_parts = []
    meta_tags = []
    links = []
    # Link text ends at the closing tag or, if unclosed, at the next anchor or the end of the page.
    link_text = None
    for tag, attributes, text in tokens:
        tag = tag and tag.lower()
        if tag in ("a", "/a"):
            link_text = None
        if tag in _LINE_BREAK_TAGS:
            if link_text:
                link_text.append(" ")
            if line_parts:
                lines.append(plain("".join(line_parts)))
                line_parts = []
        elif tag in _LINK_ATTRIBUTES:
            if url := parse_attributes(attributes).get(_LINK_ATTRIBUTES[tag]):
                links.append({"tag": tag, "url": url, "text": []})
                if tag == "a":
                    link_text = links[-1]["text"]
        elif tag == "meta":
            meta_tags.append(parse_attributes(attributes))
        if text:
            line_parts.append(text)
            if link_text is not None:
                link_text.append(text)
    lines.append(plain("".join(line_parts)))
    for link in links:
        link["text"] = plain("".join(link["text"]))
    return "\n".join(filter(None, lines)), {
        "title": title,
        "metas": meta_tags,
        "links": links,
    }


def _holds(labelled_digest: str | None, content: bytes) -> bool | None:
    """Return whether a hex or base32 digest matches ``content``; None if missing or unsupported."""
    algorithm, _, expected = (labelled_digest or "").lower().partition(":")
    algorithm = algorithm.replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    actual = hashlib.new(algorithm, content).digest()
    if expected == actual.hex():
        return True
    return expected.rstrip("=") == base64.b32encode(actual).decode().lower().rstrip("=")


def _make_record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"
