"""Tests for WARC reading and writing. All pages and archives are synthetic, including the corrupt ones."""

import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from groundtime.llm import queries, warc
from groundtime.llm.warc_files import (
    ArchiveError,
    format_warc_digest,
    read_records,
    write_record,
)
from tests.llm.corpus import make_documents_df, make_text
from tests.support import sort_rows, limits, values

PAGES_SCHEMA = "page_id bigint, url string, html string"
CAPTURED_AT = datetime(2024, 1, 3, tzinfo=UTC)


def sha1(payload):
    return hashlib.sha1(payload).hexdigest()


def uncompressed_record(payload, **header_overrides):
    buffer = io.BytesIO()
    headers = {
        "WARC-Payload-Digest": format_warc_digest(sha1(payload)),
        "Content-Length": len(payload),
    }
    write_record(buffer, headers | header_overrides, [payload])
    return gzip.decompress(buffer.getvalue())


@pytest.mark.parametrize(
    "sizes",
    [{}, {"broadcast_bytes": 0, "crowded_rows": 20}],
    ids=["broadcast", "salted"],
)
def test_large_duplicate_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, sizes
):
    large_html, small_html = "é" * 500, "x" * 999
    rows = [
        (page_id, f"http://example.org/{page_id}", large_html)
        for page_id in [None, *range(60)]
    ]
    rows += [
        (70, None, small_html),
        (71, "", small_html),
        (72, "u", None),
        (73, "u", ""),
        (74, "u", large_html + "!"),
    ]
    make_documents_df(spark, rows + rows[-9:], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 59
        return (
            page_id,
            len(payload),
            sha1(payload),
            *(("revisit", 59) if is_revisit else ("response", None)),
        )

    with limits(spark, **sizes):
        actual = values(queries.archived_pages(spark, str(tmp_path)))
    assert [row[:5] for row in actual] == sort_rows(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )


def test_payloads_round_trip_with_different_chunk_sizes(spark, tmp_path):
    payloads = [
        make_text("long", 100_000, "fr"),
        "",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
        "x" * 8192,
    ]
    rows = [
        (page_id, "http://example.org/a b\r\nWARC-Type: forged", html)
        for page_id, html in enumerate(payloads)
    ]
    archive_dir = tmp_path / "my archives"
    chunks_df = warc.chunk_pages(
        make_documents_df(spark, rows, PAGES_SCHEMA), chunk_bytes=4096
    )
    assert (
        warc.write_archives(
            chunks_df.repartition(5), str(archive_dir), CAPTURED_AT, archive_bytes=1
        )
        == 4
    )

    raw_records = [
        gzip.decompress(path.read_bytes()) for path in archive_dir.glob("*.warc.gz")
    ]
    assert [(record[:10], record[-4:]) for record in raw_records] == [
        (b"WARC/1.1\r\n", b"\r\n\r\n")
    ] * 4
    partial_payloads, complete_payloads = {}, {}
    for record_id, _, data, length, digest, headers in sorted(
        warc.read_chunks(spark, str(archive_dir), 50_001).collect()
    ):
        partial_payloads[record_id] = payload = (
            partial_payloads.get(record_id, b"") + data
        )
        assert len(data) <= 50_001
        assert (length, digest) == (len(payload), sha1(payload))
        if headers:
            assert (headers["warc-type"], headers["warc-date"]) == (
                "response",
                "2024-01-03T00:00:00Z",
            )
            assert (
                headers["warc-target-uri"]
                == "http://example.org/a%20b%0D%0AWARC-Type:%20forged"
            )
            complete_payloads[int(headers["warc-page-id"])] = payload.decode()
    assert complete_payloads == dict(enumerate(payloads))

    with pytest.raises(PythonException, match="do not match its digest"):
        warc.write_archives(
            chunks_df.filter("chunk_no != 3"), str(tmp_path / "gap"), CAPTURED_AT
        )
    assert list((tmp_path / "gap").glob("_*")) == []


def test_streams_large_record_with_bounded_memory(tmp_path):
    chunk, num_chunks = bytes(1 << 16), 1024
    tracemalloc.start()
    with open(tmp_path / "huge.warc.gz", "wb") as file:
        write_record(
            file,
            {"Content-Length": num_chunks * len(chunk)},
            (chunk for _ in range(num_chunks)),
        )
    with gzip.open(tmp_path / "huge.warc.gz") as stream:
        assert sum(
            len(row["data"]) for row in read_records(stream, 1 << 16)
        ) == num_chunks * len(chunk)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < 4 << 20


def test_reads_records_from_third_party_writers():
    third_party_record = b"WARC/1.0\r\nwarc-type: warcinfo\r\nX-Note: two\r\n lines\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    first, second = read_records(
        io.BytesIO(third_party_record + uncompressed_record(b"next")), 100
    )
    assert (first["data"], first["headers"]["x-note"], second["data"]) == (
        b"hi",
        "two lines",
        b"next",
    )


@pytest.mark.parametrize(
    ("damaged", "message"),
    [
        (uncompressed_record(b"payload")[:-6], "cut short"),
        (
            uncompressed_record(b"payload").replace(b"payload", b"PAYLOAD"),
            "does not match its digest",
        ),
        (
            uncompressed_record(b"payload", **{"Content-Length": None}),
            "does not give its length",
        ),
        (b"<html>", "A record starts with"),
    ],
    ids=["cut", "changed", "no length", "no record"],
)
def test_corrupt_record_raises_archive_error(damaged, message):
    with pytest.raises(ArchiveError, match=message):
        list(read_records(io.BytesIO(damaged), 4))


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        warc.write_archives(
            warc.chunk_pages(make_documents_df(spark, [], PAGES_SCHEMA)),
            str(tmp_path),
            CAPTURED_AT,
        )
        == 0
    )
    assert values(warc.build_record_index(warc.read_chunks(spark, str(tmp_path)))) == []
