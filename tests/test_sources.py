"""Tests for scratch storage, table stores and keyed tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from shelfledger.parallel import parallel_map
from shelfledger.sources import files
from shelfledger.sources.keyed import BatchConflictError, KeyedTable
from shelfledger.sources.scratch import (
    materialize,
    scratch_scope,
    get_checkpoint_folder,
)
from shelfledger.sources.stores import (
    CatalogStore,
    FolderStore,
    VersionedCatalogStore,
    write_and_reload_table,
)
from tests.support import list_parquet_files, frame, rows

SPARK_EXCEPTIONS = (PySparkException, Py4JJavaError)


def get_first_input_file(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_materialized_data_stays_in_checkpoint_dir_until_scope_exits(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [scoped_file] = parallel_map(
            spark,
            lambda count: get_first_input_file(materialize(spark.range(count))),
            [3],
        )
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_without_checkpoint_dir_raises(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(stub_session)


STORE_FACTORIES = {
    "parquet folder": lambda spark, folder: FolderStore(spark, folder),
    "partitioned orc folder": lambda spark, folder: FolderStore(
        spark, folder, "orc", {"stock": ["store"]}
    ),
    "catalog": lambda spark, folder: CatalogStore.named(spark),
    "live catalog": lambda spark, folder: VersionedCatalogStore.named(spark),
}


@pytest.mark.parametrize("kind", STORE_FACTORIES)
def test_overwrite_replaces_data_and_schema(spark, tmp_path, kind):
    store = STORE_FACTORIES[kind](spark, str(tmp_path))
    assert not store.exists("stock")
    write_and_reload_table(
        store,
        "stock",
        frame(spark, "units string, note string, store int", [("5", "old", 1)]),
    ).collect()
    stored_df = write_and_reload_table(
        store, "stock", frame(spark, "units int, store int", [(6, 2)])
    )
    assert stored_df.dtypes == [("units", "int"), ("store", "int")]
    assert rows(stored_df) == [(6, 2)]


@pytest.mark.parametrize("kind", ["parquet folder", "catalog", "live catalog"])
def test_compression_defaults_to_zstd_unless_session_sets_codec(spark, tmp_path, kind):
    session = spark.newSession()
    store = STORE_FACTORIES[kind](session, str(tmp_path))
    assert get_first_input_file(
        write_and_reload_table(store, "stock", session.range(3))
    ).name.endswith(".zstd.parquet")
    session.conf.set("spark.sql.parquet.compression.codec", "snappy")
    assert get_first_input_file(
        write_and_reload_table(store, "stock", session.range(3))
    ).name.endswith(".snappy.parquet")


def make_failing_df(spark):
    return spark.range(8).select(
        when(col("id") < 7, 1).otherwise(raise_error("lost")).alias("store"), "id"
    )


@pytest.mark.parametrize("kind", STORE_FACTORIES)
def test_failed_overwrite_preserves_existing_table(spark, tmp_path, kind):
    store = STORE_FACTORIES[kind](spark, str(tmp_path))
    store.write("stock", frame(spark, "units int, store int", [(5, 1)]))
    with pytest.raises(SPARK_EXCEPTIONS):
        store.write("stock", make_failing_df(spark))
    assert rows(store.read("stock")) == [(5, 1)]
    assert rows(
        write_and_reload_table(
            store, "stock", store.read("stock").withColumn("units", col("units") + 1)
        )
    ) == [(6, 1)]


@pytest.mark.parametrize(("renames", "count"), [(0, 3), (1, 3), (2, 4)])
def test_interrupted_directory_swap_leaves_table_consistent(
    spark, tmp_path, monkeypatch, renames, count
):
    store = FolderStore(spark, str(tmp_path))
    allowed_renames = iter([files.rename] * renames)
    store.write("stock", spark.range(3))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(files, "rename", lambda *args: next(allowed_renames, None)(*args))
        store.write("stock", spark.range(4))
    assert store.read("stock").count() == count
    assert write_and_reload_table(store, "stock", spark.range(5)).count() == 5


def test_unversioned_table_can_be_versioned_and_old_releases_retired(spark):
    unversioned_store = CatalogStore.named(spark)
    versioned_store = VersionedCatalogStore(
        spark, unversioned_store.database, unversioned_store.location
    )
    unversioned_store.write("stock", spark.range(1))
    for count in (2, 3):
        assert (
            write_and_reload_table(versioned_store, "stock", spark.range(count)).count()
            == count
        )
    [retired_path] = versioned_store.retire("stock", keep=1)
    assert spark.read.parquet(retired_path).count() == 1
    assert [
        versioned_store.read(release).count()
        for release in versioned_store.releases("stock")
    ] == [2, 3]
    assert (
        write_and_reload_table(unversioned_store, "stock", spark.range(4)).count() == 4
    )


def test_versioned_table_supports_snapshot_reads_and_rollback(spark):
    store = VersionedCatalogStore.named(spark)
    snapshot_df = write_and_reload_table(store, "stock", spark.range(3))
    with pytest.raises(SPARK_EXCEPTIONS):
        store.write(
            "stock",
            spark.range(8).select(
                when(col("id") < 7, 1).otherwise(raise_error("lost"))
            ),
        )
    assert store.read("stock").count() == 3

    store.write("stock", spark.range(5))
    assert (
        snapshot_df.count(),
        spark.newSession().table(store.qualified("stock")).count(),
    ) == (3, 5)
    first_release, _ = store.releases("stock")
    store.switch("stock", first_release)
    assert store.read("stock").count() == 3


def test_concurrent_reads_of_versioned_table_see_only_complete_releases(spark):
    store = VersionedCatalogStore.named(spark)

    def publish(*releases: int) -> None:
        for release in releases:
            store.write(
                "stock",
                spark.range(1000, numPartitions=4).select(
                    lit(release).alias("release")
                ),
            )

    publish(0)
    reader_session, results = spark.newSession(), []
    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(publish, 1, 2, 3, 4, 5)
        while not write_future.done():
            results.append(
                rows(
                    reader_session.table(store.qualified("stock"))
                    .groupBy("release")
                    .count()
                )
            )
    write_future.result()
    assert results == sorted(results) and all(
        result in [[(release, 1000)] for release in range(6)] for result in results
    )


def test_failed_publication_does_not_publish_staged_tables(spark):
    store = VersionedCatalogStore.named(spark)
    store.write("stock", spark.range(3))
    with pytest.raises(InterruptedError), store.publication():
        store.write("stock", spark.range(5))
        raise InterruptedError
    assert store.read("stock").count() == 3


class TestKeyedTable:
    SCHEMA = "store int, units bigint"

    @pytest.fixture
    def table(self, spark, tmp_path) -> KeyedTable:
        table = KeyedTable(
            spark, str(tmp_path / "stock"), self.SCHEMA, ["store"], compact_after=3
        )
        self.add(table, [(1, 10), (None, 20)], batch_id=0)
        return table

    def add(self, table: KeyedTable, changes: list[tuple], batch_id: int) -> None:
        def sum_units(combined_df):
            return combined_df.groupBy("store").agg(F.sum("units").alias("units"))

        table.merge(frame(table.spark, self.SCHEMA, changes), sum_units, batch_id)

    def test_merge_writes_only_affected_keys(self, spark, table, tmp_path):
        table.upsert(
            spark.range(2, 50_000).selectExpr("int(id) AS store", "id AS units")
        )
        files_before = list_parquet_files(tmp_path)
        self.add(table, [(store, 1) for store in (None, *range(9))], batch_id=1)
        assert files_before < list_parquet_files(tmp_path)
        assert (
            spark.read.parquet(
                *map(str, list_parquet_files(tmp_path) - files_before)
            ).count()
            == 10
        )
        assert rows(table.read().filter("store IS NULL OR store < 3")) == [
            (None, 21),
            (0, 1),
            (1, 11),
            (2, 3),
        ]

    def test_merge_is_idempotent_across_out_of_order_batches_and_compaction(
        self, table, tmp_path
    ):
        for batch_id in (2, 1, 2, 3, 1, 4):
            self.add(table, [(1, 10**batch_id)], batch_id)
        assert rows(table.read()) == [(None, 20), (1, 11_120)]
        assert len(list((tmp_path / "stock").glob("batch=*"))) == 2

    def test_reusing_batch_id_with_different_rows_raises(self, table):
        with pytest.raises(BatchConflictError, match="batch 0"):
            self.add(table, [(1, 10), (None, 21)], batch_id=0)
        assert rows(table.read()) == [(None, 20), (1, 10)]

    def test_deleted_key_stays_deleted_until_reinserted(self, spark, table):
        table.upsert(
            frame(spark, self.SCHEMA, [(1, 0), (3, 30)]), deleted=col("units") == 0
        )
        assert rows(table.read()) == [(None, 20), (3, 30)]
        self.add(table, [(1, 5)], batch_id=1)
        assert rows(table.read()) == [(None, 20), (1, 5), (3, 30)]

    def test_failed_upsert_preserves_existing_rows(self, spark, table):
        with pytest.raises(SPARK_EXCEPTIONS):
            table.upsert(make_failing_df(spark).toDF("store", "units"))
        assert rows(table.read()) == [(None, 20), (1, 10)]
        self.add(table, [(1, 1)], batch_id=1)
        assert rows(table.read()) == [(None, 20), (1, 11)]
