"""Reader for committed WARC archives. Files are distributed across tasks and streamed, so they can be any size."""

import gzip
from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from shelfledger.llm.warc.records import WARCINFO, CorruptArchive, read_records
from shelfledger.llm.warc.writer import MANIFEST, MANIFEST_SCHEMA
from shelfledger.llm.workers import SLICE_BYTES, Columns, map_batches
from shelfledger.operators.sizes import get_shuffle_partitions
from shelfledger.sources import files

_PAGE_SCHEMA = """page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long,
    url string, record_id string, file_name string, payload binary"""

_ROW_BYTES = 512


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per response or revisit record in the files listed in the archive's manifest.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. A revisit has a null ``payload``, and
    ``refers_to`` identifies the page that stores it. The read fails on a digest, length or record count
    mismatch, or if the manifest is missing. Orphaned files from failed runs are ignored.
    """
    manifest_df = spark.read.schema(MANIFEST_SCHEMA).json(
        files.join(archive_dir, MANIFEST)
    )
    # Each manifest row is tiny but represents a large file, so partition by file count rather than manifest size.
    n_partitions = max(1, min(manifest_df.count(), 4 * get_shuffle_partitions(spark)))
    read_partition = partial(
        _read_files, folder_uri=files.qualified(spark, archive_dir)
    )
    return map_batches(
        manifest_df.repartition(n_partitions), read_partition, _PAGE_SCHEMA
    )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder_uri: str
) -> Iterator[Columns]:
    file_system, archive_dir = FileSystem.from_uri(folder_uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for pages in _batch_pages(
        page
        for entry in entries
        for page in _read_pages(file_system, archive_dir, entry)
    ):
        yield {column: [page[column] for page in pages] for column in pages[0]}


def _read_pages(
    file_system: FileSystem, archive_dir: str, entry: dict
) -> Iterator[dict]:
    file_name, record_count = entry["file_name"], 0
    with file_system.open_input_stream(
        f"{archive_dir}/{file_name}", compression=None
    ) as raw, gzip.open(raw) as stream:
        for record in read_records(stream):
            if record.fields["WARC-Type"] != WARCINFO:
                record_count += 1
                yield record.page() | {"file_name": file_name}
    if record_count != entry["records"]:
        raise CorruptArchive(
            f"{file_name} holds {record_count} records, and its manifest says {entry['records']}"
        )


def _batch_pages(pages: Iterable[dict]) -> Iterator[list[dict]]:
    batch, batch_bytes = [], 0
    for page in pages:
        batch.append(page)
        batch_bytes += _ROW_BYTES + len(page["payload"] or b"")
        if batch_bytes >= SLICE_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch
