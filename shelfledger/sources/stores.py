"""Table stores with full-overwrite semantics: folder-based, catalog-based, or versioned for concurrent readers."""

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from datetime import UTC, datetime
from typing import Protocol, Self
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from shelfledger.functions.names import quoted
from shelfledger.parallel import parallel_map
from shelfledger.sources import files
from shelfledger.sources.replacement import ReplaceableFolder
from shelfledger.sources.scratch import get_compression_codec, new_scratch_path

# Delta overwrites a table in one atomic commit and keeps its history in the table's folder.
_DELTA = "delta"


class TableSource(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def read(self, name: str) -> DataFrame: ...


class TableStore(TableSource, Protocol):
    """A table source that supports overwriting both data and schema. A failed write leaves the table unchanged."""

    def exists(self, name: str) -> bool: ...

    def write(self, name: str, df: DataFrame) -> None: ...

    def path(self, name: str) -> str: ...


class TableCache:
    """DataFrames keyed by table name, shared across jobs so each table's files are listed and checked only once."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame]):
        self.spark = spark
        self.frames = dict(tables)

    @classmethod
    def of(cls, source: TableSource, names: Iterable[str]) -> Self:
        names = list(names)
        return cls(
            source.spark,
            dict(zip(names, parallel_map(source.spark, source.read, names))),
        )

    def read(self, name: str) -> DataFrame:
        return self.frames[name]


def _build_overwrite_writer(
    df: DataFrame, table_format: str, partition_by: Sequence[str] | None
) -> DataFrameWriter:
    # Without rebalancing, every task would write a small file into every partition.
    writer = (
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        if partition_by
        else df.write
    )
    writer = (
        writer.format(table_format)
        .mode("overwrite")
        .option("partitionOverwriteMode", "static")
    )
    if table_format == "parquet":
        return writer.option("compression", get_compression_codec(df.sparkSession))
    return writer.option("overwriteSchema", True) if table_format == _DELTA else writer


class FolderStore:
    """A store with one folder per table, used for the bronze and silver layers.

    Args:
        table_format: any Spark data source, such as ``parquet``, ``orc`` or, if installed, ``delta``.
        partition_by: partition columns by table name, for partitioned tables only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        table_format: str = "parquet",
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.table_format = table_format
        self.partition_by = dict(partition_by or {})

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None = None) -> Self:
        """Create a Parquet store in ``folder``, defaulting to scratch space."""
        return cls(spark, folder or new_scratch_path(spark, "tables"))

    def path(self, name: str) -> str:
        """Return the table's storage location."""
        return self._place(name).current()

    def exists(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.load(self.path(name), self.table_format)

    def write(self, name: str, df: DataFrame) -> None:
        writer = _build_overwrite_writer(
            df, self.table_format, self.partition_by.get(name)
        )
        table_folder = self._place(name)
        with (
            nullcontext(table_folder.path)
            if self.table_format == _DELTA
            else table_folder.replacement()
        ) as path:
            writer.save(path)

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table as new files, e.g. for a daily load."""
        _build_overwrite_writer(
            df, self.table_format, self.partition_by.get(name)
        ).mode("append").save(self.path(name))

    def _place(self, name: str) -> ReplaceableFolder:
        return ReplaceableFolder(self.spark, files.join(self.folder, name))


class CatalogStore:
    """A store backed by a catalog database, which is created on the first write, at ``location`` if given."""

    def __init__(
        self,
        spark: SparkSession,
        database: str,
        location: str | None = None,
        table_format: str = "parquet",
        partition_by: Mapping[str, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.database = database
        self.location = location
        self.table_format = table_format
        self.partition_by = dict(partition_by or {})

    @classmethod
    def named(cls, spark: SparkSession, database: str | None = None) -> Self:
        """Create a Parquet store in ``database``, defaulting to a new database in scratch space."""
        if database:
            return cls(spark, database)
        location = new_scratch_path(spark, "gold")
        return cls(spark, location.rpartition("/")[2], location)

    def qualified(self, name: str) -> str:
        """Return the database-qualified table name for use in SQL."""
        return f"{self.database}.{quoted(name)}"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.qualified(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def write(self, name: str, df: DataFrame) -> None:
        if self.table_format == _DELTA:
            self._save(name, df, self.partition_by.get(name))
            return
        table_folder = ReplaceableFolder(self.spark, self._path(name))
        with table_folder.replacement() as staging_path:
            _build_overwrite_writer(
                df, self.table_format, self.partition_by.get(name)
            ).save(staging_path)
            if self.exists(name):
                self.spark.sql(
                    f"DROP {'VIEW' if self._is_view(name) else 'TABLE'} {self.qualified(name)}"
                )
        self._register(name, table_folder.path, df.schema)

    def path(self, name: str) -> str:
        """Return the table's storage location."""
        metadata_json = self.spark.sql(
            f"DESCRIBE EXTENDED {self.qualified(name)} AS JSON"
        ).first()[0]
        return json.loads(metadata_json)["location"]

    @contextmanager
    def publication(self) -> Iterator[None]:
        """Group related writes. In this store, each write takes effect immediately."""
        self._create_database()
        yield

    def attach(self, name: str) -> None:
        """Re-register a fully written table, for catalogs that do not persist across sessions."""
        path = ReplaceableFolder(self.spark, self._path(name)).current()
        if not self.exists(name) and files.exists(self.spark, path):
            self._register(name, path)

    def _register(self, name: str, path: str, schema: StructType | None = None) -> None:
        is_partitioned = name in self.partition_by
        explicit_schema = None if is_partitioned else schema
        self.spark.catalog.createTable(
            self.qualified(name), path, self.table_format, explicit_schema
        )
        if is_partitioned and any(
            "=" in entry for entry in files.list_names(self.spark, path)
        ):
            self.spark.catalog.recoverPartitions(self.qualified(name))

    def _is_view(self, name: str) -> bool:
        return self.spark.catalog.getTable(self.qualified(name)).tableType == "VIEW"

    def _save(
        self, table: str, df: DataFrame, partition_by: Sequence[str] | None
    ) -> None:
        # Spark overwrites files left by an incomplete write only when given an explicit path.
        writer = _build_overwrite_writer(df, self.table_format, partition_by)
        writer.saveAsTable(self.qualified(table), path=self._path(table))

    def _path(self, table: str) -> str:
        self._create_database()
        return files.join(
            unquote(self.spark.catalog.getDatabase(self.database).locationUri), table
        )

    def _create_database(self) -> None:
        statement = f"CREATE DATABASE IF NOT EXISTS {self.database}"
        if self.location:
            self.spark.sql(statement + " LOCATION {location}", location=self.location)
        else:
            self.spark.sql(statement)


class VersionedCatalogStore(CatalogStore):
    """A catalog store whose tables can be overwritten while they are being read.

    Each write saves a new release as a separate table, then repoints the public view to it in a single
    catalog operation. Readers always see a complete release, and a failed write leaves the view
    unchanged. Old releases are retained until :meth:`retire` is called, because the store cannot tell
    when the last query against one has finished.
    """

    _held_back: dict[str, str] | None = None

    def write(self, name: str, df: DataFrame) -> None:
        release = f"{name}__{datetime.now(UTC):%Y%m%d%H%M%S%f}_{uuid.uuid4().hex[:8]}"
        self._save(release, df, self.partition_by.get(name))
        if self._held_back is None:
            self.switch(name, release)
        else:
            self._held_back[name] = release

    @contextmanager
    def publication(self) -> Iterator[None]:
        """Defer publishing the block's writes until all of them have succeeded."""
        self._create_database()
        self._held_back = pending_releases = {}
        try:
            yield
        finally:
            self._held_back = None
        for name, release in pending_releases.items():
            self.switch(name, release)

    def switch(self, name: str, release: str) -> None:
        """Point the public view at a release. Pass an earlier release to roll back.

        If ``name`` is an existing regular table, it is renamed to become the oldest release.
        """
        if self.exists(name) and not self._is_view(name):
            oldest_release = self.qualified(f"{name}__0_{uuid.uuid4().hex[:8]}")
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} RENAME TO {oldest_release}"
            )
        ddl_command = "ALTER" if self.exists(name) else "CREATE"
        self.spark.sql(
            f"{ddl_command} VIEW {self.qualified(name)} AS SELECT * FROM {self.qualified(release)}"
        )

    def releases(self, name: str) -> list[str]:
        """List the table names of all complete releases, oldest first."""
        tables = self.spark.sql(f"SHOW TABLES IN {self.database}").collect()
        return sorted(
            table.tableName
            for table in tables
            if table.tableName.startswith(f"{name}__")
        )

    def live_release(self, name: str) -> str:
        """Return the release that the public view currently points to."""
        view_ddl = self.spark.sql(f"SHOW CREATE TABLE {self.qualified(name)}").first()[
            0
        ]
        return next(release for release in self.releases(name) if release in view_ddl)

    def path(self, name: str) -> str:
        """Return the table's storage location, resolving a public view to its live release."""
        return super().path(self.live_release(name) if self._is_view(name) else name)

    def retire(self, name: str, keep: int = 1) -> list[str]:
        """Drop old releases from the catalog, retaining the live release and the ``keep`` most recent others.

        Returns the dropped releases' folders. Deleting them is left to the storage owner or a lifecycle policy.
        """
        live_release = self.live_release(name)
        expired_releases = [
            release
            for release in reversed(self.releases(name))
            if release != live_release
        ][keep:]
        folders = [self.path(release) for release in expired_releases]
        for release in expired_releases:
            self.spark.sql(f"DROP TABLE {self.qualified(release)}")
        return folders


def write_and_reload_table(store: TableStore, name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table and read it back from storage."""
    store.write(name, df)
    return store.read(name)
