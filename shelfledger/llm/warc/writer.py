"""A deterministic sharded WARC writer: the same pages always produce byte-identical files.

Records are range-partitioned and sorted by URL and page id. Shard boundaries come from exact running totals of
record sizes rather than sampling, so they do not depend on the cluster or the input partitioning. Each file is
written to a temporary path and renamed on completion, and task retries are idempotent.
The archive is committed by renaming its manifest into place, and consists only of the files listed there.
"""

import hashlib
import itertools
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    from_json,
    get,
    isnull,
    length,
    lit,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shelfledger.llm.warc.records import Capture, Record, encode_digest
from shelfledger.llm.workers import Columns, map_batches
from shelfledger.operators.joins import Lookup, lookup_join, prepare_lookup
from shelfledger.operators.ranking import with_running_totals
from shelfledger.sources import files
from shelfledger.sources.scratch import materialize, scratch_scope

MANIFEST = "manifest"
MANIFEST_SCHEMA = (
    "file_name string, shard int, records long, file_bytes long, sha256 string"
)

# Estimated header size per record, used to compute shard boundaries.
_HEADER_BYTES = 600

# Length of the URL prefix in the sort key. Truncating bounds the size of the boundary list.
_SORTED_URL_CHARS = 200
_SORT_KEY_TYPE = "struct<url: string, page_id: bigint>"

_PAYLOAD_KEY = ("sha1", "check")

_ROWS_PER_BATCH = 256


@dataclass(frozen=True)
class ArchiveLayout:
    """Sharding, deduplication and compression settings for a WARC archive.

    Attributes:
        date: the ``WARC-Date`` of all records. Configured rather than read from the clock, for reproducibility.
        max_file_bytes: roll to a new file before the compressed size would exceed this. Records are never split.
        shard_bytes: the target uncompressed shard size. By default, shard count and size both scale with the
            square root of the input size: 64 shards of 4 MB for 256 MB, and 40,000 of 2.5 GB for 100 TB.
        min_revisit_bytes: the minimum payload size to deduplicate. Smaller payloads are always response records.
    """

    date: str = "1970-01-01T00:00:00Z"
    max_file_bytes: int = 1_000_000_000
    shard_bytes: int | None = None
    min_revisit_bytes: int = 0
    compression_level: int = 6


def write_archive(
    pages_df: DataFrame, output_dir: str, layout: ArchiveLayout = ArchiveLayout()
) -> DataFrame:
    """Write one WARC record per row, with its UTF-8 encoded ``html`` as the payload, and return the manifest.

    Payloads are deduplicated: the page with the highest id gets the response record, and the others, including
    exact duplicates of that page, get revisit records. A null ``html`` becomes an empty payload, a null ``url``
    becomes ``about:blank``, and a null id is omitted and sorts lowest. Empty input produces an empty manifest.

    ``output_dir`` must be accessible to both Spark and ``pyarrow.fs``. Raises ``FileExistsError`` if it already
    contains an archive; a directory left by a failed run can be reused.
    """
    spark = pages_df.sparkSession
    manifest_path = files.join(output_dir, MANIFEST)
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{output_dir} already holds an archive")
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    payloads_df = pages_df.select(col("page_id").cast("bigint"), "url", payload)
    hashed_df = payloads_df.withColumns(
        {"sha1": unhex(F.sha1("payload")), "payload_bytes": length("payload")}
    )
    # WARC readers expect SHA-1, but collisions can be crafted, so the deduplication key includes a second hash.
    hashed_df = hashed_df.withColumn("check", xxhash64("payload"))

    with scratch_scope(spark):
        meta_df = materialize(hashed_df.drop("payload"))
        originals = prepare_lookup(
            _find_originals(meta_df, layout.min_revisit_bytes)
        ).for_rows_like(meta_df, _PAYLOAD_KEY)
        boundaries = _compute_shard_boundaries(
            _with_originals(meta_df, originals), layout.shard_bytes
        )
        response_payload = when(isnull("original"), col("payload"))
        records_df = _with_originals(hashed_df, originals).withColumn(
            "payload", response_payload
        )
        sharded_df = records_df.withColumn("shard", _shard_id(boundaries)).repartition(
            2 * len(boundaries) + 1, "shard"
        )
        sorted_df = sharded_df.sortWithinPartitions(
            "shard", "sort_key", "url", "sha1", "check"
        ).drop("sort_key", "check")
        write_partition = partial(
            _write_shards, folder_uri=files.qualified(spark, output_dir), layout=layout
        )
        staging_path = files.join(output_dir, f"{MANIFEST}.{uuid.uuid4().hex}.open")
        manifest_df = map_batches(sorted_df, write_partition, MANIFEST_SCHEMA)
        manifest_df.repartition(1).sortWithinPartitions("file_name").write.json(
            staging_path
        )
    files.rename(spark, staging_path, manifest_path)
    return spark.read.schema(MANIFEST_SCHEMA).json(manifest_path)


def _find_originals(meta_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the canonical page for each duplicated payload of at least ``min_bytes``."""
    by_payload = meta_df.filter(col("payload_bytes") >= min_bytes).groupBy(
        *_PAYLOAD_KEY
    )
    counts_df = by_payload.agg(
        F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
    )
    return counts_df.filter("pages > 1").drop("pages")


def _with_originals(pages_df: DataFrame, originals: Lookup) -> DataFrame:
    """Add ``sort_key`` and, for revisit records, the ``original`` page they refer to."""
    url_prefix = substring(coalesce("url", lit("")), 1, _SORTED_URL_CHARS).alias("url")
    revisit_target = when(col("original") != struct("page_id", "url"), col("original"))
    joined_df = lookup_join(pages_df, originals, _PAYLOAD_KEY)
    return joined_df.withColumns(
        {"sort_key": struct(url_prefix, "page_id"), "original": revisit_target}
    )


def _compute_shard_boundaries(
    meta_df: DataFrame, shard_bytes: int | None
) -> list[dict]:
    """Return the lowest sort key of each shard except the first."""
    record_size = _HEADER_BYTES + when(
        isnull("original"), col("payload_bytes")
    ).otherwise(0).cast("bigint")
    sizes_df = meta_df.groupBy("sort_key").agg(F.sum(record_size).alias("size"))
    shard_bytes = shard_bytes or 256 * math.isqrt(
        meta_df.agg(F.sum(record_size)).first()[0] or 1
    )
    cumulative_df = with_running_totals(sizes_df, ["sort_key"], reached=col("size"))
    lower_bounds_df = cumulative_df.groupBy(
        expr(f"(reached - size) DIV {shard_bytes}")
    ).agg(F.min("sort_key"))
    return [key.asDict() for _, key in sorted(lower_bounds_df.collect())[1:]]


def _shard_id(boundaries: list[dict]) -> Column:
    """Compute a row's shard id by binary search: the number of boundaries at or below its ``sort_key``."""
    boundary_keys = from_json(lit(json.dumps(boundaries)), f"array<{_SORT_KEY_TYPE}>")
    steps = lit([1 << bit for bit in reversed(range(len(boundaries).bit_length() + 1))])

    def advance(acc: Column, step: Column) -> Column:
        return when(
            get(boundary_keys, acc + step - 1) <= col("sort_key"), acc + step
        ).otherwise(acc)

    return aggregate(steps, lit(0), advance)


def _write_shards(
    batches: Iterator[pa.RecordBatch], folder_uri: str, layout: ArchiveLayout
) -> Iterator[Columns]:
    file_system, output_dir = FileSystem.from_uri(folder_uri)
    chunks = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    for shard, rows in itertools.groupby(
        (row for chunk in chunks for row in chunk.to_pylist()), itemgetter("shard")
    ):
        file_system.create_dir(output_dir)
        gzip_members = (
            record.compressed(layout.compression_level)
            for record in _build_records(rows, layout)
        )
        for file_name, file_members in itertools.groupby(
            _roll_files(gzip_members, shard, layout), itemgetter(0)
        ):
            file_stats = _write_file(
                file_system, output_dir, file_name, map(itemgetter(1), file_members)
            )
            entry = {"file_name": file_name, "shard": shard, **file_stats}
            yield {column: [value] for column, value in entry.items()}


def _build_records(rows: Iterable[dict], layout: ArchiveLayout) -> Iterator[Record]:
    for (page_id, url, sha1), identical_rows in itertools.groupby(
        rows, itemgetter("page_id", "url", "sha1")
    ):
        payload_digest = encode_digest(sha1)
        for duplicate_index, row in enumerate(identical_rows):
            capture = Capture(page_id, url, payload_digest, duplicate_index)
            original = row["original"]
            if (
                not original
                and duplicate_index
                and row["payload_bytes"] >= layout.min_revisit_bytes
            ):
                original = {"page_id": page_id, "url": url}
            if original:
                original_capture = Capture(**original, payload_digest=payload_digest)
                yield Record.revisit(
                    capture, layout.date, row["payload_bytes"], original_capture
                )
            else:
                yield Record.response(capture, layout.date, row["payload"])


def _roll_files(
    gzip_members: Iterable[bytes], shard: int, layout: ArchiveLayout
) -> Iterator[tuple[str, bytes]]:
    """Yield (file name, compressed record) pairs, rolling files by size. Each file starts with a ``warcinfo``."""
    file_names = (
        f"pages-{shard:06d}-{file_index:06d}.warc.gz"
        for file_index in itertools.count()
    )
    file_name, file_size = None, 0
    for member in gzip_members:
        if file_name is None or file_size + len(member) > layout.max_file_bytes:
            file_name = next(file_names)
            warcinfo = Record.warcinfo(file_name, layout.date).compressed(
                layout.compression_level
            )
            file_size = len(warcinfo)
            yield file_name, warcinfo
        file_size += len(member)
        yield file_name, member


def _write_file(
    file_system: FileSystem,
    output_dir: str,
    file_name: str,
    gzip_members: Iterable[bytes],
) -> dict:
    temp_path = f"{output_dir}/.{file_name}.{uuid.uuid4().hex}.open"
    checksum = hashlib.sha256()
    sizes = []
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for member in gzip_members:
            stream.write(member)
            checksum.update(member)
            sizes.append(len(member))
    file_system.move(temp_path, f"{output_dir}/{file_name}")
    return {
        "records": len(sizes) - 1,
        "file_bytes": sum(sizes),
        "sha256": checksum.hexdigest(),
    }
