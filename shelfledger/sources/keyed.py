"""Merge-on-read Parquet tables with one row per key, where each batch writes only the changed rows."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfledger.operators.joins import lookup_join, prepare_lookup
from shelfledger.sources import files
from shelfledger.sources.replacement import ReplaceableFolder
from shelfledger.sources.scratch import MaterializedStep, scratch_scope

# Reduces the union of existing and incoming rows to one row per key.
CombineFunction = Callable[[DataFrame], DataFrame]

COMPACTION_THRESHOLD = 48

_BATCH = "batch"
_COMPACTED_BATCHES_FILE = "_batches.json"


class BatchConflictError(ValueError):
    """Raised when a batch ID is reused with different data."""


@dataclass(frozen=True)
class StagedBatch:
    """Materialized changes that have been checked for conflicts with a table's committed batches."""

    rows: DataFrame
    batch_id: int | None
    checksum: str


class KeyedTable:
    """A single-writer table. Each batch appends a folder of changed rows, and reads return the latest row per key.

    A batch is committed by renaming its fully written folder, so a failed write leaves the table unchanged. The
    folder name includes the batch ID, so replays are detected regardless of arrival order. Once there are more
    than ``compact_after`` batches, the current rows are compacted into one folder.

    Args:
        schema: the table schema as a DDL string.
        keys: the primary key columns, compared with null-safe equality.
        day: a date column determined by the key. Files are sorted by it, so merges can skip files for other dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        day: str | None = None,
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        self.spark = spark
        self.schema = StructType.fromDDL(schema)
        self.keys = list(keys)
        self.day = day
        self.compact_after = compact_after
        self._folder = ReplaceableFolder(spark, path)
        self._stored_schema = f"{schema}, _version bigint, _deleted boolean"

    def read(self) -> DataFrame:
        """Return the current snapshot, which is empty if the table has never been written."""
        return self._latest(self._versions())

    def matching(
        self, keys_df: DataFrame, keys: Sequence[str] | None = None
    ) -> DataFrame:
        """Return the current rows that match ``keys_df`` on ``keys``, which defaults to all key columns."""
        versions_df = self._versions()
        if not self._names():
            return self._latest(versions_df)
        if self.day in keys_df.columns:
            dates = keys_df.agg(collect_set(self.day)).first()[0]
            versions_df = versions_df.filter(
                col(self.day).isin(dates) | col(self.day).isNull()
            )
        join_key = struct(*(keys or self.keys)).alias("_key")
        key_lookup = prepare_lookup(keys_df.select(join_key).distinct())
        return self._latest(
            lookup_join(
                versions_df.select("*", join_key), key_lookup, ["_key"], "inner"
            )
        )

    def applied(self) -> dict[int, str]:
        """Return checksums by batch ID for all batches committed with an ID."""
        checksums = {}
        for batch_name in self._names():
            _, batch_id, checksum = batch_name.split("_")
            if batch_id == "compacted":
                manifest_path = files.join(
                    self._path(batch_name), _COMPACTED_BATCHES_FILE
                )
                checksums.update(
                    json.loads(files.read_small_file(self.spark, manifest_path))
                )
            elif batch_id:
                checksums[batch_id] = checksum
        return {int(batch_id): checksum for batch_id, checksum in checksums.items()}

    def upsert(self, df: DataFrame, deleted: Column | bool = False) -> None:
        """Upsert ``df``, which must have one row per key, and delete the keys for which ``deleted`` is true."""
        self._add_version(df, deleted, batch_id=None)

    def checked(
        self, changes_df: DataFrame, batch_id: int | None = None
    ) -> StagedBatch:
        """Stage changes in scratch space, raising if ``batch_id`` was already committed with different data."""
        conformed_df = changes_df.select(*self.schema.names).to(self.schema)
        # Spark's hash skips nulls, so hash each row as JSON, which includes the names of its non-null columns.
        step = MaterializedStep(
            conformed_df,
            checksum=F.sum(xxhash64(to_json(struct("*"))).cast("decimal(28,0)")),
        )
        checksum = str(step.figures["checksum"] or 0)
        if self.applied().get(batch_id, checksum) != checksum:
            raise BatchConflictError(
                f"{self._folder.path} has a batch {batch_id} with other rows; use a new id or folder"
            )
        return StagedBatch(step.frame, batch_id, checksum)

    def merge_checked(self, batch: StagedBatch, combine: CombineFunction) -> None:
        """Merge a staged batch with the existing rows for its keys, unless it has already been applied."""
        if batch.batch_id not in self.applied():
            merged_df = combine(self.matching(batch.rows).union(batch.rows))
            self._add_version(merged_df, False, batch.batch_id, batch.checksum)

    def merge(
        self,
        changes_df: DataFrame,
        combine: CombineFunction,
        batch_id: int | None = None,
    ) -> None:
        """Merge changes with existing rows by key. If ``combine`` is additive, pass a ``batch_id`` for idempotency."""
        with scratch_scope(self.spark):
            self.merge_checked(self.checked(changes_df, batch_id), combine)

    def compact(self) -> None:
        """Rewrite the table without superseded and deleted rows."""
        version = self._next_version()
        batch_name = f"{version:010d}_compacted_"
        with self._folder.replacement() as staging_path:
            snapshot_df = self._stored(self.read(), False, version).withColumn(
                _BATCH, lit(batch_name)
            )
            snapshot_df.write.option("partitionOverwriteMode", "static").parquet(
                staging_path, "overwrite", _BATCH
            )
            manifest_path = files.join(
                staging_path, f"{_BATCH}={batch_name}", _COMPACTED_BATCHES_FILE
            )
            files.write_new_file(
                self.spark, manifest_path, json.dumps(self.applied()).encode()
            )

    def _names(self) -> list[str]:
        """List batch names, formatted as ``<version>_<batch_id>_<checksum>``. The ID and checksum may be empty."""
        entries = (
            entry.partition("=")
            for entry in files.list_names(self.spark, self._folder.current())
        )
        return [
            batch_name
            for partition_col, _, batch_name in entries
            if partition_col == _BATCH
        ]

    def _path(self, batch_name: str) -> str:
        return files.join(self._folder.current(), f"{_BATCH}={batch_name}")

    def _next_version(self) -> int:
        return 1 + max(
            (int(batch_name.partition("_")[0]) for batch_name in self._names()),
            default=0,
        )

    def _versions(self) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(
            *map(self._path, self._names())
        )

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        if len(self._names()) > 1:
            value_struct = struct(
                *(
                    name
                    for name in versions_df.columns
                    if name not in (*self.keys, "_key")
                )
            )
            latest_df = versions_df.groupBy(*self.keys).agg(
                max_by(value_struct, "_version").alias("_last")
            )
            versions_df = latest_df.select(*self.keys, "_last.*")
        return versions_df.filter("NOT _deleted").select(*self.schema.names)

    def _add_version(
        self,
        df: DataFrame,
        deleted: Column | bool,
        batch_id: int | None,
        checksum: str = "",
    ) -> None:
        version = self._next_version()
        staging_path = files.join(self._folder.current(), "_unfinished")
        self._stored(df, deleted, version).write.parquet(staging_path, "overwrite")
        batch_name = f"{version:010d}_{'' if batch_id is None else batch_id}_{checksum}"
        files.rename(self.spark, staging_path, self._path(batch_name))
        if len(self._names()) > self.compact_after:
            self.compact()

    def _stored(self, df: DataFrame, deleted: Column | bool, version: int) -> DataFrame:
        versioned_df = df.select(
            *self.schema.names,
            lit(version).alias("_version"),
            lit(deleted).alias("_deleted"),
        )
        output_df = versioned_df.to(StructType.fromDDL(self._stored_schema))
        # Rebalancing coalesces a small batch into one file and splits a skewed date across tasks.
        return (
            output_df.hint("rebalance", self.day).sortWithinPartitions(self.day)
            if self.day
            else output_df
        )
