"""Test WARC round trips and the metadata and conversion records derived from responses.

All pages, URLs and corrupt records are synthetic test data.
"""

import gzip
import hashlib
import json
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from spinledger.llm.derivatives import derive_records, compute_digest
from spinledger.llm.http_messages import Fields
from spinledger.llm.warc import (
    RECORD_SCHEMA,
    header_field,
    read_warc,
    serialise_record,
    write_warc,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted

PAGE = (
    "<html><head><title>Tea &amp; cake</title><meta name=author content='Ann'>"
    "<script>var p = '</p>';</script></head><body><h1>Café</h1><!-- note -->"
    '<p>First  line<br>then <a href="/x?a=1&amp;b=2">a link</a>.'
)
TEXT = "Tea & cake\nCafé\nFirst line\nthen a link."


def response(
    name: str, body: bytes, *http_lines: str, warc_lines: str = ""
) -> tuple[str, bytes]:
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_lines, "", ""]).encode() + body
    header = (
        f"WARC-Type: response\r\nWARC-Record-ID: <urn:test:{name}>\r\n"
        f"WARC-Date: 2020-02-03T04:05:06Z\r\nWARC-Target-URI: http://example.org/{name}\r\n"
        f"{warc_lines}Content-Length: {len(block)}\r\n"
    )
    return header, block


def derived(
    spark, records: list[tuple], **limits
) -> dict[tuple[str, str], tuple[dict, str]]:
    results = {}
    for header, block in derive_records(
        make_df(spark, records, RECORD_SCHEMA), **limits
    ).collect():
        fields = Fields.parse(header).by_name()
        assert fields["warc-block-digest"] == compute_digest(block)
        assert fields["content-length"] == str(len(block))
        name = fields["warc-refers-to"].strip("<>").removeprefix("urn:test:")
        results[name, fields["warc-type"]] = fields, block.decode()
    return results


def test_derived_records_reference_source_response_and_preserve_headers(spark):
    payload_digest = f"sha256:{hashlib.sha256(PAGE.encode()).hexdigest()}"
    digest_headers = (
        f"WARC-Payload-Digest: {payload_digest}\r\nWARC-Block-Digest: sha1:WRONG\r\n"
    )
    http_lines = ["Content-Type: text/html", "X-Twice: a", "X-Twice: b\r\n  folded"]
    source = response("page", PAGE.encode(), *http_lines, warc_lines=digest_headers)
    results = derived(spark, [source])
    (metadata_fields, metadata_json), (conversion_fields, text) = (
        results["page", "metadata"],
        results["page", "conversion"],
    )

    assert text == TEXT
    assert metadata_fields["warc-concurrent-to"] == conversion_fields["warc-record-id"]
    for fields in (metadata_fields, conversion_fields):
        assert fields["warc-target-uri"] == "http://example.org/page"
        assert fields["warc-date"] == "2020-02-03T04:05:06Z"
        assert fields["warc-source-payload-digest"] == payload_digest
        assert fields["warc-source-block-digest"] == "sha1:WRONG"
    assert json.loads(metadata_json) == {
        "warc_headers": [line.split(": ") for line in source[0].splitlines()],
        "block_digest_holds": False,
        "payload_digest_holds": True,
        "status": 200,
        "http_headers": [
            ["Content-Type", "text/html"],
            ["X-Twice", "a"],
            ["X-Twice", "b folded"],
        ],
        "payload_bytes": len(PAGE.encode()),
        "title": "Tea & cake",
        "metas": [{"name": "author", "content": "Ann"}],
        "links": [{"tag": "a", "url": "/x?a=1&b=2", "text": "a link"}],
    }


def test_decodes_bodies_or_records_decoding_error(spark):
    compressed = gzip.compress(PAGE.encode())
    gzip_header = "Content-Encoding: gzip"
    chunked_body = b"5\r\n%s\r\n%x;x=y\r\n%s\r\n0\r\n\r\n" % (
        compressed[:5],
        len(compressed) - 5,
        compressed[5:],
    )
    readable = [
        response("chunked", chunked_body, "Transfer-Encoding: chunked", gzip_header),
        response(
            "deflated",
            zlib.compress(PAGE.encode(), wbits=-15),
            "Content-Encoding: deflate",
        ),
        response(
            "latin",
            PAGE.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        response("wide", PAGE.encode("utf-16"), "Content-Type: text/html"),
        response("unknown", PAGE.encode(), "Content-Type: text/html; charset=nonsense"),
        response("plain", TEXT.encode(), "Content-Type: text/plain"),
    ]
    unreadable = [
        response("image", b"\x89PNG", "Content-Type: image/png"),
        response("damaged", b"\xff" * 30, gzip_header),
        response("bomb", gzip.compress(b"<" * 5000), gzip_header),
    ]
    results = derived(spark, readable + unreadable, max_inflated_bytes=1000)
    assert [
        text
        for (_, warc_type), (_, text) in results.items()
        if warc_type == "conversion"
    ] == [TEXT] * 6
    unreadable_metadata = [
        json.loads(results[name, "metadata"][1])
        for name in ("image", "damaged", "bomb")
    ]
    assert [metadata.get("problem") for metadata in unreadable_metadata] == [
        None,
        "damaged gzip content",
        "content inflates to over 1000 bytes",
    ]


@pytest.mark.parametrize("coding, codec", [("br", "brotli"), ("zstd", "zstd")])
def test_handles_brotli_and_zstd_content_encodings(spark, coding, codec):
    def compress(content: bytes) -> bytes:
        return pa.compress(content, codec, asbytes=True)

    bodies = {
        "page": compress(PAGE.encode()),
        "cut": compress(PAGE.encode())[:-20],
        "bomb": compress(b"<" * 5_000_000),
    }
    records = [
        response(*name_and_body, f"Content-Encoding: {coding}")
        for name_and_body in bodies.items()
    ]
    results = derived(spark, records, max_inflated_bytes=1000)
    assert results["page", "conversion"][1] == TEXT
    assert [
        json.loads(results[name, "metadata"][1]).get("problem") for name in bodies
    ] == [
        None,
        f"damaged {coding} content",
        "content inflates to over 1000 bytes",
    ]


def test_handles_null_empty_duplicate_and_non_response_records(spark):
    empty_response = response("empty", b"", "Content-Type: text/html")
    rows = [
        (None, None),
        ("WARC-Type: request\r\n", b"GET /"),
        ("warc-type: Response", None),
    ]
    records_df = with_conflicting_columns(
        make_df(spark, [*rows, empty_response, empty_response], RECORD_SCHEMA), "file"
    )
    fields = header_field("header", "warc-type"), header_field("header", "Absent")
    counts = Counter(
        collect_sorted(derive_records(records_df).select(*fields, "header"))
    )
    assert sorted((*row[:2], n) for row, n in counts.items()) == [
        ("conversion", None, 2),
        ("metadata", None, 1),
        ("metadata", None, 2),
    ]


def test_warc_round_trip_is_lossless_and_output_is_standard_gzip(spark, tmp_path):
    records = [
        response(str(n), b"\r\n\r\nWARC/1.0\r\n" * n + bytes(range(256)))
        for n in range(30)
    ]
    records += [records[0], response("long", b"x" * 6_000_000)]
    records_df = make_df(spark, [*records, (None, None)], RECORD_SCHEMA).repartition(2)
    manifest = write_warc(records_df, str(tmp_path), file_bytes=2000).collect()
    records.append(("Content-Length: 0\r\n", b""))

    assert len(manifest) > 2 and sum(entry.n_records for entry in manifest) == len(
        records
    )
    assert collect_sorted(read_warc(spark, str(tmp_path))) == sorted(records)
    content = b"".join(
        gzip.decompress((tmp_path / entry.file).read_bytes()) for entry in manifest
    )
    assert all(serialise_record(record) in content for record in records)


def test_read_warc_tolerates_garbage_and_truncation_but_rejects_corrupt_gzip(
    spark, tmp_path
):
    first = response("1", b"one")
    second = response("2", b"two")
    (tmp_path / "a.warc").write_bytes(
        serialise_record(first) + b"junk\n" + serialise_record(second)[:-6]
    )
    (tmp_path / "b.warc").write_bytes(b"")
    assert collect_sorted(read_warc(spark, f"{tmp_path}/*.warc")) == [
        first,
        (second[0], second[1][:-2]),
    ]

    (tmp_path / "c.warc.gz").write_bytes(
        gzip.compress(serialise_record(first))[:20] + b"\xff" * 50
    )
    with pytest.raises(Exception, match="cannot read .*c.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_warc_files(spark, tmp_path):
    assert write_warc(
        derive_records(make_df(spark, [], RECORD_SCHEMA)), str(tmp_path)
    ).isEmpty()
    assert read_warc(spark, str(tmp_path)).collect() == []


def test_extracts_link_text_across_nested_tags(spark):
    page = (
        "<a href=1>Read <b>more</b></a> outside <A href=2><span>Home</span></A> outside"
        "<a href=3><img src=4>Tea<p>&amp; ca<!-- note -->ke</p></a>"
        "<a href=5>never <i>closed</i><a name=x>outside</a><a href=6>to <b>the end"
    )
    _, metadata_json = derived(spark, [response("page", page.encode())])[
        "page", "metadata"
    ]
    texts = [link["text"] for link in json.loads(metadata_json)["links"]]
    assert texts == [
        "Read more",
        "Home",
        "Tea & cake",
        "",
        "never closed",
        "to the end",
    ]


def test_body_is_fully_decoded_or_error_is_recorded(spark):
    payload = b"A long story\nabout the sea"
    gzip_header = "Content-Encoding: gzip"
    chunked_header = "Transfer-Encoding: chunked"
    bodies = {
        "members": (
            gzip.compress(payload[:9]) + gzip.compress(payload[9:]) + b"\r\n",
            gzip_header,
        ),
        "joined": (payload, chunked_header),
        "trailer": (
            b"1a\r\n%s\r\n0\r\nExpires: never\r\n\r\n" % payload,
            chunked_header,
        ),
        "cut": (gzip.compress(payload)[:-12], gzip_header),
        "cut member": (
            gzip.compress(payload) + gzip.compress(payload)[:15],
            gzip_header,
        ),
        "cut chunk": (b"2\r\nA \r\n18\r\nlong", chunked_header),
        "early end": (b"2\r\nA \r\n0\r\n\r\nlong story", chunked_header),
    }
    records = [
        response(name, *body, "Content-Type: text/plain")
        for name, body in bodies.items()
    ]
    results = derived(spark, records, max_inflated_bytes=None)
    texts = {
        name: text.encode()
        for (name, warc_type), (_, text) in results.items()
        if warc_type != "metadata"
    }
    assert texts == dict.fromkeys(["members", "joined", "trailer"], payload)
    for name in bodies:
        assert ("problem" in json.loads(results[name, "metadata"][1])) == (
            name not in texts
        )
