import gzip
import hashlib
import random
import zlib
from base64 import b32encode
from pathlib import Path

import pytest

from lapsewatch.llm.warc import (
    ArchiveConfig,
    read_archive,
    read_manifest,
    write_archive,
)
from lapsewatch.llm.warc_records import iter_records
from lapsewatch.session import overridden
from tests.llm.corpus import LONG_TEXT, prose, add_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

LAYOUT = ArchiveConfig(date="2024-01-01T09:00:00Z", file_bytes=8000)
# Synthetic pages, including deliberate WARC header and record injection attempts.
PAGES = [
    *(
        (n, f"https://example.org/{n}", prose(random.Random(n % 70), 60))
        for n in range(100)
    ),
    *(
        (n, "https://example.org/same", "<p>a third of all pages</p>")
        for n in range(100, 150)
    ),
    (200, None, None),
    (201, "", ""),
    (
        202,
        "https://example.org/a b\r\nWARC-Type: forged",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0 📡",
    ),
    (-5, "https://example.org/long", LONG_TEXT),
    (None, "https://example.org/nameless", "only here"),
    (None, None, "<p>a third of all pages</p>"),
]


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        make_df(spark, rows, "page_id long, url string, html string")
    )


def read_archive_files(archive):
    return {
        path.name: path.read_bytes() for path in sorted(Path(archive).glob("*.warc.gz"))
    }


def iter_gzip_members(data):
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(data)
        data = decompressor.unused_data


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    return write_archive(
        make_pages_df(spark, PAGES), tmp_path_factory.mktemp("warc") / "a b%20c", LAYOUT
    )


def test_round_trip(spark, archive):
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        duplicate_ids = [
            n
            for n, _, other in PAGES
            if (other or "") == (html or "") and n is not None
        ]
        response_id = max(duplicate_ids, default=None)
        record = (
            ("response", None, payload)
            if page_id == response_id
            else ("revisit", response_id, None)
        )
        digest = b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *record))
    assert_same_rows(read_archive(spark, archive).drop("url", "file"), expected)


def test_files_roll_over_by_compressed_size_and_match_manifest(spark, archive):
    files = read_archive_files(archive)
    expected_manifest = []
    for name, data in files.items():
        warcinfo, *records = iter_gzip_members(data)
        assert b"WARC-Type: warcinfo" in warcinfo
        assert all(record.startswith(b"WARC/1.1\r\n") for record in records)
        assert len(data) <= LAYOUT.file_bytes or len(records) == 1
        expected_manifest.append(
            (name, len(records), len(data), hashlib.sha256(data).hexdigest())
        )
    assert 1 < len({name.split("-")[1] for name in files}) < len(files)
    assert collect_tuples(read_manifest(spark, archive)) == expected_manifest
    assert not list(Path(archive).glob(".*.tmp"))


def test_records_are_sorted_and_revisits_reference_their_response(archive):
    paths = sorted(Path(archive).glob("*.warc.gz"))
    headers = [fields for path in paths for fields, _ in iter_records(gzip.open(path))]
    page_ids = [
        int(header["WARC-Page-ID"]) for header in headers if "WARC-Page-ID" in header
    ]
    headers_by_id = {header["WARC-Record-ID"]: header for header in headers}
    assert page_ids == sorted(page_ids) and len(headers_by_id) == len(headers)
    for revisit in (header for header in headers if header["WARC-Type"] == "revisit"):
        response = headers_by_id[revisit["WARC-Refers-To"]]
        assert response["WARC-Type"] == "response"
        assert response["WARC-Payload-Digest"] == revisit["WARC-Payload-Digest"]


def test_restart_with_different_partitioning_writes_identical_bytes(
    spark, archive, sliced, tmp_path
):
    # Simulate an interrupted run: one complete file, one partial temp file and no manifest.
    name, data = next(iter(read_archive_files(archive).items()))
    (tmp_path / name).write_bytes(data)
    (tmp_path / f".{name}.0.tmp").write_bytes(data[:50])
    with pytest.raises(FileNotFoundError):
        read_archive(spark, tmp_path)
    with overridden(spark, {"spark.sql.shuffle.partitions": "3"}):
        write_archive(make_pages_df(spark, PAGES[::-1]), tmp_path, LAYOUT)
    assert read_archive_files(tmp_path) == read_archive_files(archive)


def test_committed_archive_is_not_overwritten(spark, archive):
    with pytest.raises(FileExistsError):
        write_archive(make_pages_df(spark, []), archive)


def test_handles_duplicate_rows_small_payloads_and_corruption(spark, tmp_path):
    rows = [
        (1, "u", "repeated row"),
        (1, "u", "repeated row"),
        (2, "u", "small"),
        (3, "u", "small"),
    ]
    write_archive(
        make_pages_df(spark, rows), tmp_path, ArchiveConfig(revisit_from_bytes=6)
    )
    records_df = read_archive(spark, tmp_path).select(
        "page_id", "record_type", "refers_to"
    )
    assert_same_rows(
        records_df, [(1, "revisit", 1), *((n, "response", None) for n in (1, 2, 3))]
    )

    ((name, data),) = read_archive_files(tmp_path).items()
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(data).replace(b"small", b"SMALL"))
    )
    with pytest.raises(Exception, match="damaged"):
        read_archive(spark, tmp_path).collect()


def test_empty_input_writes_empty_archive(spark, tmp_path):
    assert read_archive(
        spark, write_archive(make_pages_df(spark, []), tmp_path)
    ).isEmpty()
