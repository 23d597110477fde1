import gzip
import hashlib
import io
import tracemalloc
from datetime import UTC, datetime

import pytest

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    LARGE_SCALE_CONF,
    LONG_TEXT,
    generate_text,
    with_conflicting_columns,
)
from wardflow.llm.warc import (
    build_page_chunks,
    read_archives,
    build_record_index,
    write_archives,
)
from wardflow.llm.web.warc_format import Chunk, read_records, write_records
from wardflow.session import settings_applied

CAPTURED_AT = datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)


def write_test_archive(spark, rows, output_dir, chunk_bytes=1000):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )
    assert write_archives(
        build_page_chunks(pages_df, CAPTURED_AT, chunk_bytes), str(output_dir)
    ) == len(rows)
    return str(output_dir)


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def make_chunks(chunk_data, num_chunks):
    headers = {
        "WARC-Record-ID": "<a>",
        "Content-Length": str(num_chunks * len(chunk_data)),
    }
    return [
        Chunk("<a>", n, n == num_chunks - 1, None if n else headers, None, chunk_data)
        for n in range(num_chunks)
    ]


@pytest.mark.parametrize("settings", [{}, LARGE_SCALE_CONF], ids=["small", "huge"])
def test_round_trips_edge_case_pages_and_large_duplicate_group(
    spark, tmp_path, settings
):
    # The payload of page 3 and the URL of page 4 are crafted to look like WARC syntax.
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "\r\n\r\nWARC/1.1\r\n\x00é"),
        (4, "u\r\nWARC-Type: x", LONG_TEXT),
    ]
    rows += [
        (5, "u", "x" * 99),
        (6, "u", "x" * 99),
        (7, "u", "y" * 1000),
        (7, "u", "y" * 1000),
        (8, "u", "y" * 1000),
    ]
    rows += [(page_id, f"u{page_id}", "é" * 50) for page_id in (*range(10, 90), None)]
    original_ids = {8: 7, None: 10} | dict.fromkeys(range(11, 90), 10)

    def build_expected_row(page_id, _, html):
        payload = (html or "").encode()
        record_type = "revisit" if page_id in original_ids else "response"
        return (
            page_id,
            record_type,
            original_ids.get(page_id),
            len(payload),
            sha256(payload),
            True,
        )

    with settings_applied(spark, settings):
        index_df = build_record_index(
            read_archives(
                spark,
                write_test_archive(spark, rows, tmp_path / "a b"),
                chunk_bytes=777,
            )
        )
        header_exprs = [
            "int(headers['Page-ID'])",
            "headers['WARC-Type']",
            "int(original_headers['Page-ID'])",
        ]
        actual_df = index_df.selectExpr(
            *header_exprs, "payload_bytes", "payload_sha256", "intact"
        )
        assert_rows_equal(actual_df, (build_expected_row(*row) for row in rows))


def test_chunks_have_running_digest_and_can_be_rewritten(spark, tmp_path):
    payload = generate_text(1, 60).encode()[:250]
    archive_dir = write_test_archive(
        spark,
        [(1, "http://a.example/", payload.decode())],
        tmp_path / "a",
        chunk_bytes=64,
    )
    chunks_df = read_archives(spark, archive_dir, chunk_bytes=100)
    assert_rows_equal(
        chunks_df.select("chunk_no", "is_last", "data", "payload_sha256"),
        (
            (
                n,
                n == 2,
                payload[100 * n : 100 * n + 100],
                sha256(payload[: 100 * n + 100]),
            )
            for n in range(3)
        ),
    )
    write_archives(chunks_df, str(tmp_path / "b"))
    original, rewritten = (
        gzip.decompress(next((tmp_path / name).glob("*.warc.gz")).read_bytes())
        for name in "ab"
    )
    assert original == rewritten and original.endswith(
        b"\r\n\r\n" + payload + b"\r\n\r\n"
    )
    assert (
        original.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
        and b"WARC-Date: 2025-01-02T03:04:05Z\r\n" in original
    )


def test_reads_uncompressed_third_party_archives(spark, tmp_path):
    # Synthetic test data: a record with an incorrect digest, and a revisit that refers to a missing record.
    (tmp_path / "other.warc").write_bytes(
        b"WARC/1.0\r\nwarc-record-id: <a>\r\nWARC-Payload-Digest:\r\n sha256:%b\r\ncontent-length: 3\r\n\r\nabc\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Record-ID: <b>\r\nWARC-Refers-To: <c>\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n" % (b"0" * 64)
    )
    index_df = build_record_index(read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        index_df.select("record_id", "payload_bytes", "intact"),
        [("<a>", 3, False), ("<b>", None, None)],
    )


def test_empty_input_creates_empty_directory_and_second_write_fails(spark, tmp_path):
    assert (
        build_record_index(
            read_archives(spark, write_test_archive(spark, [], tmp_path / "a"))
        ).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_test_archive(spark, [], tmp_path / "a")


def test_streams_large_record_with_bounded_memory():
    stream = io.BytesIO()
    tracemalloc.start()
    write_records(make_chunks(bytes(50_000), 2000), stream, level=1)
    stream.seek(0)
    payload_bytes = max(
        chunk.payload_bytes for chunk in read_records(gzip.open(stream), 65_536)
    )
    _, peak_memory = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert payload_bytes == 100_000_000 and peak_memory < 3_000_000


def test_raises_on_missing_chunks_and_corrupt_archives():
    chunks = make_chunks(b"abc", 3)
    for incomplete_chunks in (
        chunks[1:],
        chunks[:2],
        chunks[::2],
        [chunks[0]._replace(is_last=True)],
    ):
        with pytest.raises(ValueError):
            write_records(incomplete_chunks, io.BytesIO(), level=1)
    write_records(chunks, valid_archive := io.BytesIO(), level=1)
    for corrupt_data in (gzip.decompress(valid_archive.getvalue())[:-6], b"no archive"):
        with pytest.raises(ValueError):
            list(read_records(io.BytesIO(corrupt_data), 100))
