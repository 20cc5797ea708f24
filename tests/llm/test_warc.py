"""WARC tests. All pages and archives are synthetic, and some are deliberately corrupted."""

import gzip
from base64 import b32encode
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickledger.llm import queries
from clickledger.llm.warc_reader import read_archives, resolve_revisits
from clickledger.llm.warc_records import (
    WarcFormatError,
    extract_http_payload,
    build_http_response,
)
from clickledger.llm.warc_writer import WarcLayout, write_archives
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, normalize_rows, stored_rows

CHUNKED_HEADERS = b"HTTP/1.1 200 OK\r\nTRANSFER-encoding:  Chunked\r\n\r\n"
RESPONSE = (
    CHUNKED_HEADERS
    + b"6;note=x\r\nhello \r\nA\r\nwide\r\n0\r\n!\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"hello wide\r\n0\r\n!"


def record(block: bytes, *fields: str) -> bytes:
    header = "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"])
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def segments(record_id: str, size: int = 8, total: int = len(RESPONSE)) -> list[bytes]:
    first, *middle, last = [
        RESPONSE[i : i + size] for i in range(0, len(RESPONSE), size)
    ]
    headers = [
        "WARC-Type: response",
        f"WARC-Record-ID: {record_id}",
        "Content-Type:\r\n application/http",
    ]
    headers.append(
        f"WARC-Payload-Digest: sha1:{b32encode(sha1(PAYLOAD).digest()).decode()}"
    )
    continuation_headers = [
        "WARC-Type: continuation",
        f"warc-segment-origin-id: {record_id}",
    ]
    return [
        record(first, *headers, "WARC-Segment-Number: 1"),
        *(
            record(block, *continuation_headers, f"WARC-Segment-Number: {n}")
            for n, block in enumerate(middle, 2)
        ),
        record(
            last,
            *continuation_headers,
            f"WARC-Segment-Number: {len(middle) + 2}",
            f"WARC-Segment-Total-Length: {total}",
        ),
    ]


@settings(max_examples=200)
@given(st.text("0a\r\n;", max_size=60), st.integers(1, 20))
def test_chunked_encoding_round_trips(text, chunk_bytes):
    assert (
        extract_http_payload(build_http_response(text.encode(), chunk_bytes))
        == text.encode()
    )


@pytest.mark.parametrize(
    "body", [b"", b"5\r\nabc\r\n0\r\n\r\n", b"3\r\nabc\r\n", b"x\r\n"]
)
def test_rejects_malformed_chunked_encoding(body):
    with pytest.raises(WarcFormatError):
        extract_http_payload(CHUNKED_HEADERS + body)


def test_pages_round_trip_as_responses_and_revisits(spark, corpus_dir):
    pages = stored_rows(corpus_dir, "pages", "page_id", "html")
    payloads = {page_id: (html or "").encode() for page_id, html in pages}
    expected = []
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        is_revisit = canonical_id != page_id and len(payload) >= 1000
        type_and_reference = (
            ("revisit", canonical_id) if is_revisit else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha1(payload).hexdigest(), *type_and_reference)
        )
    report = queries.web_archives(spark, corpus_dir).collect()
    assert normalize_rows(row[:5] for row in report) == normalize_rows(expected)
    assert max(row.segments for row in report) > 2
    assert {row.problem for row in report} == {None}


def test_reassembles_unordered_segments_across_files_and_reports_corruption(
    spark, tmp_path
):
    complete = segments("<whole>")
    gapped = segments("<gap>")
    conflicting = segments("<clash>")
    assert len(complete) > 10
    records = [
        *reversed(complete),
        complete[3],
        *gapped[:2],
        *gapped[3:],
        *segments("<headless>")[1:],
        *segments("<unfinished>")[:-1],
        *segments("<short>", total=len(RESPONSE) + 1),
        *conflicting,
        segments("<clash>", size=9)[1],
        *(
            segment.replace(b"wide", b"side")
            for segment in segments("<altered>", size=40)
        ),
        record(
            b"",
            "WARC-Type: revisit",
            "WARC-Record-ID: <again>",
            "WARC-Refers-To: <whole>",
        ),
        record(
            b"", "WARC-Type: revisit", "WARC-Record-ID: <lost>", "WARC-Refers-To: <gap>"
        ),
    ]
    (tmp_path / "plain one%20.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, records[1::2]))
    )
    metadata_gzip = gzip.compress(
        record(b"note", "WARC-Type: metadata", "WARC-Record-ID: <note>")
    )
    (tmp_path / "cut.warc.gz").write_bytes(metadata_gzip + metadata_gzip[:40])

    actual = resolve_revisits(read_archives(spark, str(tmp_path))).collect()
    results_by_id = {row.record_id: row.problem or row.payload for row in actual}
    assert len(results_by_id) == len(actual)
    assert "cut.warc.gz" in results_by_id.pop(None)
    assert results_by_id == {
        "<whole>": PAYLOAD,
        "<again>": PAYLOAD,
        "<note>": b"note",
        "<gap>": "a segment is missing",
        "<headless>": "a segment is missing",
        "<unfinished>": "a segment is missing",
        "<short>": "segments do not add up to their total length",
        "<clash>": "different segments share a number",
        "<altered>": "payload differs from its digest",
        "<lost>": "the revisited record is missing",
    }


def test_edge_case_rows_round_trip(spark, tmp_path):
    html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\né"
    rows = [
        (None, None, html),
        (-3, "http://a/\r\nWARC-Type: x", html),
        (2, "http://b/é", html),
    ]
    rows += [rows[2], rows[1], (2, "http://c/", html), (2, "", None)]
    pages_df = spark.createDataFrame(rows, "page_id int, url string, html string")
    pages_df = pages_df.withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )
    path = str(tmp_path / "archives")
    warc_date = datetime(2024, 1, 1, tzinfo=UTC)
    assert write_archives(pages_df, path, WarcLayout(50, 7, 10), warc_date) == len(rows)

    actual = (
        resolve_revisits(read_archives(spark, path))
        .filter("record_type != 'warcinfo'")
        .collect()
    )
    assert normalize_rows(
        (row.page_id, row.payload.decode()) for row in actual
    ) == normalize_rows((page_id, text or "") for page_id, _, text in rows)
    assert {row.refers_to for row in actual if row.page_id != 2} == {2}
    assert {(row.date, row.problem) for row in actual} == {
        ("2024-01-01T00:00:00Z", None)
    }
    expected_urls = {
        "about:blank",
        "http://a/%0D%0AWARC-Type:%20x",
        "http://b/é",
        "http://c/",
    }
    assert {row.url for row in actual} == expected_urls
    with pytest.raises(FileExistsError):
        write_archives(pages_df, path)
