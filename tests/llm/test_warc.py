"""Tests for WARC write/read round trips and corruption reporting."""

import base64
import gzip
import hashlib
import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from careframe.llm import queries
from careframe.llm.warc_format import (
    CorruptRecordError,
    encode_chunked,
    format_record,
    extract_http_payload,
    parse_records,
)
from careframe.llm.warc_reader import read_warc, resolve_revisits
from careframe.llm.warc_writer import write_warc
from tests.llm.support import random_text, read_rows, table
from tests.support import to_multiset

PAGES_SCHEMA = "page_id long, url string, html string"
CHUNKED_HTTP_HEADER = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(record_id, block, segment_number=None, total_length=None, **extra_fields):
    is_first = segment_number in (None, 1)
    fields = {
        "WARC-Type": "response" if is_first else "continuation",
        "WARC-Record-ID": record_id if is_first else f"{record_id}-{segment_number}",
        "WARC-Segment-Origin-ID": None if is_first else record_id,
        "WARC-Segment-Number": segment_number,
        "WARC-Segment-Total-Length": total_length,
        "Content-Type": "application/http;msgtype=response" if is_first else None,
    }
    fields |= {
        f"WARC-{field.replace('_', '-')}": value
        for field, value in extra_fields.items()
    }
    return format_record(fields, block)


@given(st.binary(), st.integers(1, 40))
def test_chunked_encoding_round_trips(payload, chunk_bytes):
    assert (
        extract_http_payload(CHUNKED_HTTP_HEADER + encode_chunked(payload, chunk_bytes))
        == payload
    )


def test_skips_chunk_extensions_and_trailers_and_preserves_unchunked_bodies():
    assert (
        extract_http_payload(
            CHUNKED_HTTP_HEADER + b"A;n=1\r\n0123456789\r\n0\r\nTrailer: 1\r\n\r\n"
        )
        == b"0123456789"
    )
    assert (
        extract_http_payload(b"HTTP/1.0 200 OK\n\n2\r\nab\r\n0\r\n\r\n")
        == b"2\r\nab\r\n0\r\n\r\n"
    )


@pytest.mark.parametrize(
    "body", [b"", b"2\r\nab\r\n", b"3\r\nab", b"1\r\nab\r\n0\r\n", b"zz\r\n"]
)
def test_malformed_chunk_framing_raises(body):
    with pytest.raises(CorruptRecordError, match="bad_framing"):
        extract_http_payload(CHUNKED_HTTP_HEADER + body)


def test_large_page_round_trips(spark, tmp_path):
    html = random_text(0, 1_000_000)
    write_warc(
        table(spark, PAGES_SCHEMA, [(1, "http://a.example/", html)]), f"{tmp_path}/warc"
    )
    result_df = resolve_revisits(read_warc(spark, f"{tmp_path}/warc"))
    assert to_multiset(result_df["payload_bytes", "payload_digest"]) == to_multiset(
        [payload_length_and_digest(html)]
    )


def test_edge_case_pages_round_trip_when_segments_span_files(spark, tmp_path):
    long_html = random_text(0, 2000) + "é"
    warc_like_html = "0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    pages = [
        ((1, "http://a.example/", long_html), 7),
        ((7, "http://b.example/x y\r\nWARC-Type: z", long_html), None),
        ((2, None, None), 3),
        ((3, "http://ü.example/", ""), None),
        ((None, None, warc_like_html), -4),
        ((-4, "u", warc_like_html), None),
        ((-4, "u", warc_like_html), -4),
    ]
    pages_df = table(spark, PAGES_SCHEMA, [page for page, _ in pages]).selectExpr(
        "*", "0 AS payload"
    )
    output_dir = tmp_path / "a b"
    write_warc(
        pages_df,
        str(output_dir),
        segment_bytes=1000,
        chunk_bytes=77,
        archive_bytes=2000,
    )
    result_rows = resolve_revisits(read_warc(spark, str(output_dir))).collect()
    assert to_multiset(row[:5] for row in result_rows) == to_multiset(
        (
            page_id,
            *payload_length_and_digest(html),
            "revisit" if canonical_id else "response",
            canonical_id,
        )
        for (page_id, _, html), canonical_id in pages
    )
    assert {row.status for row in result_rows} == {"ok"} and max(
        row.n_segments for row in result_rows
    ) > 10

    files = list(output_dir.glob("*.warc.gz"))
    record_ids = [
        headers["warc-record-id"]
        for file in files
        for headers, _ in parse_records(gzip.open(file))
    ]
    assert len(files) > 3 and len(record_ids) == len(set(record_ids))


def test_reports_corruption_per_record(spark, tmp_path):
    # These archives are synthetic and intentionally corrupted.
    block = CHUNKED_HTTP_HEADER + encode_chunked(b"payload", 3)
    first = block[:20]
    second = block[20:55]
    third = block[55:]
    size = len(block)
    cases = {
        "ok": [(first, 1), (second, 2), (second, 2), (third, 3, size)],
        "missing_segment middle": [(first, 1), (third, 3, size)],
        "missing_segment first": [(second, 2), (third, 3, size)],
        "missing_segment last": [(first, 1), (second, 2)],
        "conflicting_segment": [
            (first, 1),
            (second, 2),
            (second[::-1], 2),
            (third, 3, size),
        ],
        "length_mismatch": [(first, 1), (second, 2), (third, 3, size + 1)],
        "bad_framing": [(block[:-9],)],
    }
    records = [
        record(name, *segment)
        for name, segments in cases.items()
        for segment in segments
    ]
    records.append(record("digest_mismatch", block, Payload_Digest="sha1:" + "A" * 32))
    records.append(
        record("ok revisit", CHUNKED_HTTP_HEADER, Type="revisit", Refers_To="elsewhere")
    )
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    truncated_gzip = gzip.compress(record("lost", random_text(0, 500).encode()))[:-300]
    (tmp_path / "b.warc.gz").write_bytes(
        gzip.compress(b"".join(records[1::2])) + truncated_gzip
    )

    result_df = read_warc(spark, str(tmp_path))
    names = [*cases, "digest_mismatch", "ok revisit"]
    expected = [
        (name, name.split()[0], b"payload" if name == "ok" else None) for name in names
    ]
    expected.append((None, "unreadable", None))
    assert to_multiset(
        result_df.select("record_id", "status", "payload")
    ) == to_multiset(expected)
    assert resolve_revisits(result_df).where("status = 'missing_response'").count() == 1


def test_empty_input_produces_no_records(spark, tmp_path):
    assert write_warc(table(spark, PAGES_SCHEMA, []), f"{tmp_path}/warc").isEmpty()
    assert resolve_revisits(read_warc(spark, f"{tmp_path}/warc")).isEmpty()


def test_sample_pages_round_trip(spark, sample_source):
    pages = sorted(read_rows(sample_source, "pages", "page_id", "html"))
    canonical_id_by_html = {html: page_id for page_id, html in pages}
    expected = [
        (
            (n, *payload_length_and_digest(html), "response", None)
            if canonical_id_by_html[html] == n
            else (
                n,
                *payload_length_and_digest(html),
                "revisit",
                canonical_id_by_html[html],
            )
        )
        for n, html in pages
    ]
    result_df = queries.warc_round_trip(spark, sample_source)
    assert to_multiset(result_df.drop("n_segments", "status")) == to_multiset(expected)
