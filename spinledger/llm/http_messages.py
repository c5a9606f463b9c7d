"""Parse archived HTTP responses into a status, headers and decoded body text."""

import re
import zlib
from contextlib import suppress
from typing import NamedTuple

import pyarrow as pa

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_STATUS_LINE = re.compile(r"HTTP/[\d.]+ +(\d{3})")
_HEADER_FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_LINE_END = re.compile(rb"\r?\n")
_CHUNK_SIZE = re.compile(rb"([0-9a-fA-F]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")
_TRAILER = re.compile(rb"(?:[^\s:]++:[^\n]*+\n)*+\s*")
_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w:.-]+)""", re.IGNORECASE | re.ASCII)
_BYTE_ORDER_MARKS = {
    b"\xef\xbb": "utf-8-sig",
    b"\xff\xfe": "utf-16",
    b"\xfe\xff": "utf-16",
}
# Browsers treat these declared charsets as Windows-1252.
_WESTERN_CHARSETS = frozenset(["ascii", "iso-8859-1", "latin1", "us-ascii"])
_SNIFFED_BYTES = 1024
# zlib wbits values for a stream with a gzip or zlib header, and for raw deflate.
_ZLIB_WBITS = (47, -15)
_PADDING = b"\0\r\n"
_ZLIB_CODINGS = ("gzip", "x-gzip", "deflate")
# The remaining content encodings, mapped to their Arrow codec names.
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_READ_BYTES = 1 << 20


class Fields(list[tuple[str, str]]):
    """Header fields as ``(name, value)`` pairs, preserving order, case and duplicates."""

    @staticmethod
    def parse(header_text: str) -> "Fields":
        """Parse ``Name: value`` lines, unfolding continuation lines."""
        return Fields(
            (
                name,
                (
                    _HEADER_CONTINUATION.sub(" ", value) if "\n" in value else value
                ).strip(),
            )
            for name, value in _HEADER_FIELD.findall(header_text)
        )

    def by_name(self) -> dict[str, str]:
        """Return the first value of each field, keyed by lowercase name."""
        return {name.lower(): value for name, value in reversed(self)}


class Response(NamedTuple):
    """A raw HTTP response; ``payload`` may still be chunked or compressed."""

    status: int | None
    headers: Fields
    payload: bytes


def parse_response(block: bytes) -> Response:
    """Parse a WARC record block. A non-HTTP block is returned whole as the payload."""
    if not block.startswith(b"HTTP/"):
        return Response(None, Fields(), block)
    head, *rest = _BLANK_LINE.split(block, maxsplit=1)
    head = head.decode("latin-1")
    status_match = _STATUS_LINE.match(head)
    return Response(
        status_match and int(status_match[1]), Fields.parse(head), b"".join(rest)
    )


def decode_payload(payload: bytes, headers: dict[str, str], max_bytes: int) -> bytes:
    """Decode the payload's transfer and content encodings, raising ``ValueError`` on failure."""
    if "chunked" in headers.get("transfer-encoding", "").lower():
        payload = _decode_chunked(payload)
    encoding = headers.get("content-encoding", "").lower()
    if encoding in ("", "identity") or not payload:
        return payload
    if encoding in _ZLIB_CODINGS:
        body = _inflate(payload, max_bytes)
    elif encoding in _ARROW_CODECS:
        body = _decompress(payload, _ARROW_CODECS[encoding], max_bytes)
    else:
        raise ValueError(f"unsupported content coding {encoding}")
    if body is None:
        raise ValueError(f"damaged {encoding} content")
    if len(body) > max_bytes:
        raise ValueError(f"content inflates to over {max_bytes} bytes")
    return body


def decode_text(body: bytes, content_type: str) -> str:
    """Decode using the BOM, header charset or in-page charset, in that order, or else UTF-8."""
    charset_match = _CHARSET.search(content_type) or _CHARSET.search(
        body[:_SNIFFED_BYTES].decode("latin-1")
    )
    charset = _BYTE_ORDER_MARKS.get(body[:2]) or (
        charset_match[1].lower() if charset_match else "utf-8"
    )
    try:
        return body.decode(
            "cp1252" if charset in _WESTERN_CHARSETS else charset, "replace"
        )
    except (LookupError, UnicodeError):
        return body.decode("utf-8", "replace")


def _inflate(payload: bytes, max_bytes: int) -> bytes | None:
    """Decompress all gzip or deflate members, stopping once the output exceeds ``max_bytes``.

    Returns None if a member is corrupt or truncated.
    """
    for wbits in _ZLIB_WBITS:
        body, remaining = bytearray(), payload
        with suppress(zlib.error):
            while True:
                decompressor = zlib.decompressobj(wbits)
                body += decompressor.decompress(remaining, max_bytes + 1 - len(body))
                remaining = decompressor.unused_data.lstrip(_PADDING)
                if len(body) > max_bytes or decompressor.eof and not remaining:
                    return bytes(body)
                if not decompressor.eof:
                    break
    return None


def _decompress(payload: bytes, codec: str, max_bytes: int) -> bytes | None:
    """Decompress with an Arrow codec, handling the size limit and errors like ``_inflate``."""
    body = bytearray()
    try:
        with pa.CompressedInputStream(pa.BufferReader(payload), codec) as stream:
            while len(body) <= max_bytes and (chunk := stream.read(_READ_BYTES)):
                body += chunk
    except OSError:
        return None
    return bytes(body)


def _decode_chunked(payload: bytes) -> bytes:
    """Decode chunked transfer encoding.

    Some crawlers de-chunk the body but keep the header; such payloads are returned unchanged. A
    payload that starts with a chunk size must be correctly framed through the final empty chunk.
    """
    chunks, offset = [], 0
    while size_match := _CHUNK_SIZE.match(payload, offset):
        end = size_match.end() + int(size_match[1], 16)
        if end == size_match.end():
            if _TRAILER.fullmatch(payload, end):
                return b"".join(chunks)
            break
        if not (line_end := _LINE_END.match(payload, end)):
            break
        chunks.append(payload[size_match.end() : end])
        offset = line_end.end()
    if _CHUNK_SIZE.match(payload):
        raise ValueError("damaged chunked transfer")
    return payload
