"""Tests for reading and writing WARC archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, PythonException

from shelfledger.llm import queries
from shelfledger.llm.warc.reader import read_archive
from shelfledger.llm.warc.writer import ArchiveLayout, write_archive
from shelfledger.sources import files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import rows

PAGE_SCHEMA = "page_id long, url string, html string"
SMALL_FILE_LAYOUT = ArchiveLayout(max_file_bytes=6000, shard_bytes=40_000)
SAMPLE_PAGES = [
    (
        page_id,
        f"https://site{page_id % 7}.example/{page_id}",
        f"<p>{generate_text(page_id % 150, 80)}</p>",
    )
    for page_id in range(200)
]


def sha1_base32(html: str | None) -> str:
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def read_archives(folder: Path) -> dict[str, bytes]:
    return {path.name: path.read_bytes() for path in sorted(folder.glob("*.warc.gz"))}


def test_edge_case_pages_round_trip(large_spark, tmp_path):
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"]
    urls = [None, "", "http://x.example/a b\r\nWARC-Type: evil/é"] + [
        "http://x.example/"
    ] * len(htmls)
    folder = str(tmp_path / "with space")
    write_archive(
        with_conflicting_columns(
            table(large_spark, PAGE_SCHEMA, zip(range(len(htmls)), urls, htmls))
        ),
        folder,
    )
    records = sorted(read_archive(large_spark, folder).collect())
    assert [(record.payload_bytes, record.payload_digest) for record in records] == [
        (len((html or "").encode()), sha1_base32(html)) for html in htmls
    ]
    assert (records[0].record_type, records[0].refers_to, records[0].payload) == (
        "revisit",
        1,
        None,
    )
    assert [record.payload.decode() for record in records[1:]] == htmls[1:]
    assert [record.url for record in records[1:3]] == [
        "about:blank",
        "http://x.example/a%20b%0D%0AWARC-Type:%20evil/%C3%A9",
    ]


def test_deduplicates_payloads_unless_below_min_revisit_bytes(spark, tmp_path):
    pages = [(page_id, f"u:{page_id}", "large") for page_id in (1, 3, 3, None)] + [
        (4, "u:4", "s"),
        (5, "u:5", "s"),
    ]
    write_archive(
        table(spark, PAGE_SCHEMA, pages),
        str(tmp_path),
        ArchiveLayout(min_revisit_bytes=5),
    )
    records_df = read_archive(spark, str(tmp_path))
    assert rows(records_df, "page_id", "record_type", "refers_to") == [
        (None, "revisit", 3),
        (1, "revisit", 3),
        (3, "response", None),
        (3, "revisit", 3),
        (4, "response", None),
        (5, "response", None),
    ]
    content = b"".join(map(gzip.decompress, read_archives(tmp_path).values())).decode()
    [(original_id,)] = rows(
        records_df.filter("page_id = 3 AND record_type = 'response'"), "record_id"
    )
    assert re.findall("WARC-Refers-To: (.*)\r", content) == [original_id] * 3
    assert len(set(rows(records_df, "record_id"))) == len(pages)


def test_files_are_sorted_rolled_by_size_and_deterministic(
    spark, large_spark, tmp_path
):
    manifest = write_archive(
        table(spark, PAGE_SCHEMA, SAMPLE_PAGES, partitions=1),
        str(tmp_path / "one"),
        SMALL_FILE_LAYOUT,
    ).collect()
    write_archive(
        table(large_spark, PAGE_SCHEMA, SAMPLE_PAGES[::-1], partitions=5),
        str(tmp_path / "other"),
        SMALL_FILE_LAYOUT,
    )
    archive_files = read_archives(tmp_path / "one")
    assert archive_files == read_archives(tmp_path / "other")
    assert len(archive_files) > len({entry.shard for entry in manifest}) > 2
    assert {
        entry.file_name: (entry.file_bytes, entry.sha256) for entry in manifest
    } == {
        name: (len(content), hashlib.sha256(content).hexdigest())
        for name, content in archive_files.items()
    }
    assert max(map(len, archive_files.values())) <= SMALL_FILE_LAYOUT.max_file_bytes
    urls = re.findall(
        "\nWARC-Target-URI: (.*)\r",
        b"".join(map(gzip.decompress, archive_files.values())).decode(),
    )
    assert urls == sorted(url for _, url, _ in SAMPLE_PAGES)
    assert not list(tmp_path.rglob("*.open"))


def test_archive_is_visible_only_after_manifest_commit(spark, tmp_path, monkeypatch):
    def failing_rename(*_) -> None:
        raise ConnectionError

    pages_df = table(spark, PAGE_SCHEMA, SAMPLE_PAGES)
    folder = str(tmp_path)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(files, "rename", failing_rename)
        write_archive(pages_df, folder, SMALL_FILE_LAYOUT)
    with pytest.raises(AnalysisException):
        read_archive(spark, folder)
    write_archive(pages_df.filter("page_id < 20"), folder)
    assert read_archive(spark, folder).count() == 20
    with pytest.raises(FileExistsError):
        write_archive(pages_df, folder)


def test_read_fails_on_corrupt_or_truncated_files(spark, tmp_path):
    write_archive(table(spark, PAGE_SCHEMA, SAMPLE_PAGES[:3]), str(tmp_path))
    [(name, content)] = read_archives(tmp_path).items()
    decompressed = gzip.decompress(content)
    for corrupted in (
        decompressed.replace(b"<p>", b"<q>"),
        decompressed[:-10],
        decompressed[: decompressed.rindex(b"WARC/1.1")],
    ):
        (tmp_path / name).write_bytes(gzip.compress(corrupted))
        with pytest.raises(PythonException, match="CorruptArchive"):
            read_archive(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_archive(table(spark, PAGE_SCHEMA, []), str(tmp_path)).count() == 0
    assert read_archive(spark, str(tmp_path)).count() == 0


def test_query_lists_every_page_with_its_digest(spark, sample_dir):
    pages = rows(queries.read_table(spark, sample_dir, "pages"), "page_id", "html")
    actual = rows(
        queries.archived_pages(spark, sample_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    assert actual == [
        (page_id, len(html.encode()), sha1_base32(html)) for page_id, html in pages
    ]
