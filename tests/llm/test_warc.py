"""Tests for WARC archives. All pages are synthetic, and corrupt records are intentional."""

import gzip
import http.client
import io
import random
from types import SimpleNamespace

import pytest

from cohortmill.llm import queries, warc, warc_format
from cohortmill.sql_definitions import load_sql_definition
from tests.comparing import assert_same_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    run_duckdb_query,
    generate_text,
    read_table_rows,
    table,
)

CHUNKED_RESPONSE_HEADERS = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\n\r\n"


def make_segments(name, block, **overrides):
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "Content-Type": "application/http",
    }
    headers |= {
        "WARC-Date": "2024-01-01T00:00:00Z",
        "WARC-Target-URI": "http://a.test/",
        **overrides,
    }
    return list(warc_format.segment_record(headers, block, 40))


def test_query_matches_sql_definition(spark, medium_tables):
    rows = read_table_rows(medium_tables, "pages")
    expected = run_duckdb_query(load_sql_definition("archived_pages"), "pages", rows)
    assert_same_rows(queries.warc_round_trip(spark, medium_tables), expected)


def test_edge_case_pages_and_many_duplicates_round_trip(spark, tmp_path, as_if_large):
    warc_like_text = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n0\r\n\r\n" * 9
    texts = [*EDGE_CASE_TEXTS, "x" * 99, "é" * 50, warc_like_text] * 2 + [
        "copy " * 90
    ] * 50
    rows = [
        (100 - i, f"http://a.test/{i} é\r\nX: y", html) for i, html in enumerate(texts)
    ]
    rows.append((-1, None, generate_text(random.Random(0), 100_000, "fr")))
    pages_df = table(spark, "pages", rows + rows[-3:-1] + rows[:2])
    warc.write_warc(pages_df, str(tmp_path), segment_bytes=150, chunk_bytes=33)

    expected = run_duckdb_query(load_sql_definition("archived_pages"), "pages", rows)
    assert_same_rows(
        warc.build_page_index(warc.read_warc(spark, str(tmp_path))), expected
    )
    streamed = (
        warc.read_warc(spark, str(tmp_path), buffered_bytes=0)
        .where("page_id = -1")
        .first()
    )
    assert (streamed.url, streamed.payload.decode()) == (
        warc.DEFAULT_TARGET_URI,
        rows[-1][2],
    )
    assert streamed.n_segments > 1000


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    block = warc_format.build_chunked_response(b"0123456789" * 9, 16)
    gapped, unterminated, short = (
        make_segments(name, block) for name in ("gap", "open end", "short")
    )
    records = [
        *make_segments("whole", block) * 2,
        *gapped[:2] + gapped[3:],
        *unterminated[:-1],
        *make_segments("headless", block)[1:],
        *[segment.replace(b"Total-Length: ", b"Total-Length: 9") for segment in short],
        *make_segments("twofold", block)
        + make_segments("twofold", block.replace(b"01", b"ab")),
        *make_segments("chunks", block[:-9]),
        *make_segments(
            "digest", block, **{"WARC-Payload-Digest": "sha256:" + "0" * 64}
        ),
    ]
    random.Random(0).shuffle(records)
    (tmp_path / "a.warc").write_bytes(b"".join(records[::2]))
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1::2])))
    intact_record = make_segments(
        "before cut", b"text", **{"Content-Type": "text/plain"}
    )[0]
    (tmp_path / "c.warc").write_bytes(intact_record + intact_record[:-6])

    assert_same_rows(
        warc.read_warc(spark, str(tmp_path)).select("record_id", "payload", "problem"),
        [
            ("whole", b"0123456789" * 9, None),
            *(
                (name, None, "missing segments")
                for name in ("gap", "open end", "headless")
            ),
            ("short", None, "wrong total length"),
            ("twofold", None, "conflicting segments"),
            ("chunks", None, "broken chunk framing"),
            ("digest", None, "wrong payload digest"),
            ("before cut", b"text", None),
            (None, None, "unreadable rest of file: record cut short"),
        ],
    )


def test_recovers_complete_records_from_truncated_gzip_file(spark, tmp_path):
    members = [
        gzip.compress(make_segments(name, b"HTTP/1.1 200 OK\r\n\r\nbody")[0])
        for name in "abc"
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-60])
    actual_df = warc.read_warc(spark, str(tmp_path)).select("record_id", "payload")
    assert_same_rows(actual_df, [("a", b"body"), ("b", b"body"), (None, None)])


@pytest.mark.parametrize("length", [b"9" * 18, b"-4", b"four", b""])
def test_invalid_content_length_raises_format_error(length):
    stream = io.BufferedReader(
        io.BytesIO(b"WARC/1.1\r\nContent-Length: %b\r\n\r\nbody" % length)
    )
    with pytest.raises(warc_format.WarcFormatError, match="cut short"):
        list(warc_format.parse_records(stream))


@pytest.mark.parametrize("payload", [b"", b"\r\n0\r\n\r\n" * 20])
def test_standard_http_client_decodes_chunked_response(payload):
    stream = io.BytesIO(warc_format.build_chunked_response(payload, 17))
    response = http.client.HTTPResponse(SimpleNamespace(makefile=lambda _: stream))
    response.begin()
    assert response.read() == payload


def test_strips_chunk_extensions_and_trailers_and_rejects_malformed_chunks():
    body = b'A;name="x"\r\n0123456789\r\n02 \r\nab\r\n0\r\nExpires: never\r\n\r\n'
    assert (
        warc_format.extract_response_payload(CHUNKED_RESPONSE_HEADERS + body)
        == b"0123456789ab"
    )
    for malformed_body in (b"", b"5\r\nab\r\n0\r\n\r\n", b"z\r\n", b"2\r\nab\r\n"):
        with pytest.raises(warc_format.WarcFormatError):
            warc_format.extract_response_payload(
                CHUNKED_RESPONSE_HEADERS + malformed_body
            )
