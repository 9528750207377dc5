"""Tests for lossless WARC round trips and for handling of corrupt archives."""

import gzip
import hashlib
import io
from random import Random

import duckdb
import pytest
from pyspark.sql import functions as F

from faultboard.llm import warc, warc_format
from faultboard.llm.queries import ARCHIVED_PAGES_SQL, archived_pages
from faultboard.llm.warc_format import gzip_record, read_records
from tests.comparing import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_corpus_df, table, write_corpus

# Synthetic payloads on both sides of the revisit size threshold, plus one resembling a WARC record.
HTML = [
    *EDGE_CASE_TEXTS,
    *["é" * 500, "x" * 999, "<p>popular</p>" * 100] * 8,
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    Random(1).randbytes(1_500_000).hex(),
]
PAGES = [(n * 7 % 41, f"http://example.org/{n}", html) for n, html in enumerate(HTML)]


def make_warc_record(headers: str, block: bytes = b"hello") -> bytes:
    return gzip.compress(
        f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


@pytest.mark.usefixtures("as_if_large")
def test_pages_round_trip_as_response_and_revisit_records(spark, tmp_path):
    actual_df = archived_pages(spark, write_corpus(tmp_path, pages=PAGES))
    with duckdb.connect() as connection:
        connection.register("pages", table("pages", PAGES))
        expected = connection.sql(ARCHIVED_PAGES_SQL).to_arrow_table()
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected)
    assert expected["record_type"].to_pylist().count("revisit") == 14


@pytest.mark.parametrize(
    "fetch_bytes", [0, warc.FETCH_BYTES], ids=["streamed", "fetched"]
)
def test_payloads_round_trip_with_one_gzip_member_per_record(
    spark, output, fetch_bytes
):
    pages = [*PAGES, (99, "http://example.org/huge", "z" * 2**24)]
    pages_df = create_corpus_df(spark, "pages", pages).coalesce(1)
    warc.write_archives(pages_df, output, min_revisit_bytes=2**30, archive_bytes=1)
    records = warc.read_archives(spark, output, fetch_bytes).toArrow()
    expected = sorted(
        (page_id, url, (html or "").encode(), 200, None) for page_id, url, html in pages
    )
    assert (
        collect_sorted_rows(
            records, "page_id", "url", "payload", "http_status", "error"
        )
        == expected
    )

    archives = {file.name: file.read_bytes() for file in output.glob("*.warc.gz")}
    assert len(archives) == 2
    for path, offset in collect_sorted_rows(records, "file", "offset"):
        assert gzip.decompress(archives[path.rpartition("/")[2]][offset:]).startswith(
            b"WARC/1.1\r\n"
        )


def test_handles_nulls_duplicates_and_line_breaks_in_urls(spark, output):
    html, other_html = "h" * 1000, "k" * 1000
    pages = [
        (None, None, html),
        *[(2, "a\r\nPage-ID: 9", html)] * 2,
        *[(None, "b", other_html)] * 2,
    ]
    conflicting_columns = dict.fromkeys(["payload", "content", "original"], F.lit(1))
    warc.write_archives(
        create_corpus_df(spark, "pages", pages).withColumns(conflicting_columns), output
    )
    records_df = warc.resolve_revisits(warc.read_archives(spark, output))
    assert collect_sorted_rows(
        records_df, "page_id", "url", "record_type", "refers_to", "payload_bytes"
    ) == [
        (None, "about:blank", "revisit", 2, 1000),
        *[(None, "b", "response", None, 1000)] * 2,
        *[(2, "a%0D%0APage-ID: 9", "response", None, 1000)] * 2,
    ]


def test_revisit_with_missing_response_reports_error(spark, tmp_path):
    headers = {"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"}
    (tmp_path / "lone.warc.gz").write_bytes(gzip_record(headers, b""))
    records_df = warc.resolve_revisits(warc.read_archives(spark, tmp_path))
    assert collect_sorted_rows(records_df, "error") == [
        ("the revisited record is missing",)
    ]


def test_parses_header_variants_from_other_writers():
    digest = hashlib.sha256(b"hello").hexdigest()
    headers = (
        f"content-length:5\r\nWARC-Block-Digest: SHA-256:{digest}\r\nNote: one\r\n\ttwo"
    )
    (record,) = read_records(io.BytesIO(make_warc_record(headers)))
    assert (record.payload, record.headers["note"], record.error) == (
        b"hello",
        "one two",
        None,
    )


@pytest.mark.parametrize("read_bytes", [1, 7, 1 << 14])
@pytest.mark.parametrize(
    "damaged, complaint",
    [
        (make_warc_record("Content-Length: 4"), "where Content-Length says"),
        (make_warc_record("Content-Length: 600"), "where Content-Length says"),
        (make_warc_record("Content-Length: five"), "no valid Content-Length"),
        (
            make_warc_record(
                f"Content-Length: 5\r\nWARC-Block-Digest: sha1:{'A' * 32}"
            ),
            "block digest",
        ),
        (
            make_warc_record("Content-Length: 5\r\nWARC-Payload-Digest: nonsense"),
            "payload digest",
        ),
        (make_warc_record("Content-Length: 5")[:-8] + bytes(8), "incorrect data check"),
        (gzip.compress(b"GET / HTTP/1.1\r\n\r\n"), "not a WARC record"),
        (b"stray bytes", "incorrect header check"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_corrupt_record_does_not_affect_other_records(
    monkeypatch, read_bytes, damaged, complaint
):
    monkeypatch.setattr(warc_format, "READ_BYTES", read_bytes)
    valid = gzip_record({"WARC-Type": "resource"}, b"fine" * 50)
    first, corrupt, last, truncated = read_records(
        io.BytesIO(valid + damaged + valid + valid[:-3])
    )
    assert (
        (first.payload, first.error)
        == (last.payload, last.error)
        == (b"fine" * 50, None)
    )
    assert (corrupt.offset, last.offset) == (len(valid), len(valid + damaged))
    assert complaint in corrupt.error and "ends inside a record" in truncated.error
