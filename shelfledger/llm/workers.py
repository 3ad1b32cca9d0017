"""Helpers for running vectorized code on bounded-size batches in Spark's Python workers."""

import io
import itertools
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import shelfledger
from shelfledger.sources import files
from shelfledger.sources.scratch import get_application_folder

# Maps column names to equal-length NumPy arrays, Arrow arrays or lists.
Columns = Mapping[str, Sequence]

# Target bytes of text per slice. A longer text starts a new slice and is not split.
SLICE_BYTES = 2 * 1024 * 1024

_ROWS_PER_RESULT_BATCH = 8192

_shipped_app_ids: set[str] = set()
_shipped_app_ids_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so it need not be installed on them."""
    sc = spark.sparkContext
    with _shipped_app_ids_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(shelfledger.__file__).parent
        zip_buffer = io.BytesIO()
        # A package imported from an archive was submitted with the job, so the executors already have it.
        if package_dir.is_dir():
            with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
                for source in package_dir.rglob("*.py"):
                    archive.writestr(
                        source.relative_to(package_dir.parent).as_posix(),
                        source.read_bytes(),
                    )
            zip_path = files.join(
                get_application_folder(spark).path, "shelfledger_library.zip"
            )
            files.write_new_file(spark, zip_path, zip_buffer.getvalue())
            sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, converting the column mappings it yields to record batches."""
    ship_library(df.sparkSession)
    schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.record_batch(
                [_as_arrow(columns[field.name], field.type) for field in arrow_schema],
                arrow_schema,
            )

    return df.mapInArrow(process_partition, schema)


def _as_arrow(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``slice_bytes`` of ``text``, which must be non-null."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        boundaries = np.flatnonzero(np.diff(end_offsets // slice_bytes)) + 1
        for start, end in itertools.pairwise([0, *boundaries, batch.num_rows]):
            yield batch.slice(start, end - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    added_schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column with the columns ``func`` computes from it. Null text is treated as empty."""
    passthrough_schema = df.drop("text").schema

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in slice_text_batches(batches, slice_bytes):
            yield {
                **{name: chunk[name] for name in passthrough_schema.names},
                **func(chunk["text"]),
            }

    filled_df = df.withColumn("text", coalesce("text", lit("")))
    return map_batches(
        filled_df,
        process_slices,
        StructType([*passthrough_schema, *StructType.fromDDL(added_schema)]),
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Repartition by non-null integer keys and apply ``func``, which returns NumPy columns, to each group.

    The caller must bound the group size. Unlike ``applyInArrow``, this transfers many small groups
    to and from the Python worker in a single batch.
    """

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return _concat_results(map(func, _iter_groups(batches, keys)))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys), process_groups, schema
    )


def _iter_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def iter_key_runs() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_values = np.column_stack([batch[key].to_numpy() for key in keys])
            boundaries = (
                np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
            )
            for start, end in itertools.pairwise(
                [0, *boundaries.tolist(), batch.num_rows]
            ):
                yield key_values[start].tolist(), batch.slice(start, end - start)

    for _, group in itertools.groupby(iter_key_runs(), key=lambda run: run[0]):
        chunks = [chunk for _, chunk in group]
        yield chunks[0] if len(chunks) == 1 else pa.concat_batches(chunks)


def _concat_results(results: Iterable[Columns]) -> Iterator[Columns]:
    def concat_chunks(chunks: list[Columns]) -> Columns:
        return {
            name: np.concatenate([chunk[name] for chunk in chunks])
            for name in chunks[0]
        }

    buffer, buffered_rows = [], 0
    for result in results:
        if num_rows := len(next(iter(result.values()))):
            buffer.append(result)
            buffered_rows += num_rows
        if buffered_rows >= _ROWS_PER_RESULT_BATCH:
            yield concat_chunks(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield concat_chunks(buffer)
