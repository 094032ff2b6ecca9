import gzip
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, PythonException

from ledgerfold.llm.queries import archived_pages
from ledgerfold.llm.queries_sql import ARCHIVED_PAGES
from ledgerfold.llm.warc import WarcArchive, coalesce_byte_ranges
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, random_prose
from tests.support import assert_matches_sql, assert_same_rows, collect_rows, create_df

PAGE_SCHEMA = "page_id long, url string, html string"


def create_archive(spark, archive_dir, rows, schema=PAGE_SCHEMA, **options):
    archive = WarcArchive(spark, str(archive_dir))
    archive.write(create_df(spark, schema, rows), **options)
    return archive


def test_sample_pages_round_trip(spark, sample_corpus):
    assert_matches_sql(
        archived_pages(spark, sample_corpus), sample_corpus, ARCHIVED_PAGES
    )


def test_edge_case_and_duplicate_payloads_round_trip(spark, tmp_path):
    # The first payload deliberately mimics a WARC record boundary.
    payloads = [
        "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n",
        *EDGE_CASE_TEXTS,
        "é" * 500,
        "y" * 999,
    ] * 3
    urls = [
        [None, "", "http://example.com/ä b\r\nPage-ID: 1"][i % 3]
        for i in range(len(payloads))
    ]
    pages = pa.table(
        {"page_id": range(-5, len(payloads) - 5), "url": urls, "html": payloads}
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    assert_matches_sql(
        archived_pages(spark, str(tmp_path)), str(tmp_path), ARCHIVED_PAGES
    )


def test_writes_valid_warc_files_and_indexes_each_record(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    rows = [
        (i, f"http://example.com/{i}", random_prose(i % 15, 300)) for i in range(20)
    ]
    index = collect_by_id(
        create_archive(spark, archive_dir, rows, max_file_bytes=3000).index()
    )
    record_types = []
    for path in (archive_dir / "records").iterdir():
        remaining = gzip.decompress(path.read_bytes())
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and b"WARC-Record-ID: <urn:uuid:" in header
            )
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            assert remaining[length : length + 4] == b"\r\n\r\n"
            record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1])
            remaining = remaining[length + 4 :]
    assert (record_types.count(b"response"), record_types.count(b"revisit")) == (
        15,
        5,
    ) and record_types.count(b"warcinfo") > 4
    for page_id, url, _ in rows:
        entry = index[page_id]
        gzip_member = (archive_dir / "records" / entry["file"]).read_bytes()[
            entry["offset"] :
        ][: entry["length"]]
        assert entry[
            "url"
        ] == url and f"WARC-Target-URI: {url}\r\n".encode() in gzip.decompress(
            gzip_member
        )


def test_reads_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    rows = [(i, "http://example.com", random_prose(i % 9, 300)) for i in range(10)]
    archive = create_archive(spark, tmp_path, rows)
    entry = collect_by_id(archive.index())[5]
    # Deliberately corrupt the record for page 5.
    with Path(tmp_path, "records", entry["file"]).open("r+b") as file:
        file.seek(entry["offset"] + 100)
        file.write(b"damage")
    selected_df = archive.read(archive.index().filter("page_id IN (0, 4)")).select(
        "page_id", "refers_to", "payload"
    )
    assert_same_rows(
        selected_df, [(0, 9, rows[0][2].encode()), (4, None, rows[4][2].encode())]
    )
    with pytest.raises(PythonException):
        archive.read(archive.index()).collect()


def test_coalesces_nearby_byte_ranges(spark):
    byte_ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 15, 10),
        ("a", 31, 69),
        ("a", 100, 5),
        ("b", 25, 5),
    ]
    coalesced_df = coalesce_byte_ranges(
        create_df(spark, "file string, offset long, length long", byte_ranges),
        max_gap=5,
        max_read=100,
    )
    expected = [
        ("a", 0, 25, 2),
        ("a", 31, 100, 1),
        ("a", 100, 105, 1),
        ("b", 25, 30, 1),
    ]
    assert_same_rows(
        coalesced_df.selectExpr("file", "start", "end", "size(records)"), expected
    )


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark, tmp_path):
    rows = [
        (1, "u", "a", "x", "x"),
        (1, "u", "b", "x", "x"),
        (None, "u", "c", "x", "x"),
    ]
    rows += [(2, None, None, "x", "x")] * 2
    archive = create_archive(
        spark, tmp_path, rows, f"{PAGE_SCHEMA}, payload string, refers_to string"
    )
    expected = [
        (1, "u", "response", None, b"b"),
        (2, "about:blank", "response", None, b""),
    ]
    assert_same_rows(archive.read(archive.index()), expected)


def test_empty_input_creates_empty_archive_that_rejects_overwrite(spark, tmp_path):
    archive = create_archive(spark, tmp_path, [])
    assert collect_rows(archive.read(archive.index())) == []
    with pytest.raises(AnalysisException):
        create_archive(spark, tmp_path, [(1, "u", "a")])
