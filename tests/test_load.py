"""Tests for full CSV-to-catalog loads, load restarts and table maintenance."""

from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col
from shelfledger.plans.compaction import compact
from shelfledger.sources.stores import CatalogStore, FolderStore, VersionedCatalogStore
from shelfledger.streaming.sales import SalesIngest
from tests.support import (
    make_raw_df,
    rows,
    settings,
)


@pytest.fixture(scope="module")
def sent_dir(awkward_dir, tmp_path_factory) -> str:
    """Copy the edge-case tables, replacing empty strings with nulls to match a CSV round trip."""
    folder = tmp_path_factory.mktemp("sent")
    for path in Path(awkward_dir).iterdir():
        table = pq.read_table(path)
        normalized_rows = [
            {name: None if value == "" else value for name, value in row.items()}
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(normalized_rows, table.schema), folder / path.name
        )
    return str(folder)


class FailingCatalog(CatalogStore):
    """Catalog store that writes ``sales_enriched`` successfully and simulates interrupted writes for other tables."""

    def write(self, name, df):
        if name == "sales_enriched":
            super().write(name, df)
            return
        if name == "loss_makers":
            super().write(name, df.filter("false"))
        raise InterruptedError(name)


class TestCompaction:
    @pytest.fixture
    def sales(self, spark):
        return spark.range(60_000, numPartitions=30).selectExpr(
            "xxhash64(id DIV 2) AS till", "int(id % 2) AS store"
        )

    def test_compacts_small_files_to_approximate_target_size(self, spark, sales):
        store = VersionedCatalogStore.named(spark)
        store.write("sales", sales)
        pre_compaction_df = store.read("sales")
        assert compact(store, "sales", target_bytes=1000) == (30, 30)
        files_before, files_after = compact(store, "sales", target_bytes=100_000)
        assert files_before == 30 and 3 <= files_after <= 5
        assert rows(store.read("sales")) == rows(pre_compaction_df) == rows(sales)

    def test_preserves_table_partitioning(self, spark, sales, tmp_path):
        store = VersionedCatalogStore(
            spark, tmp_path.name, str(tmp_path), partition_by={"sales": ["store"]}
        )
        with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1000"}):
            store.write("sales", sales)
        assert compact(store, "sales") == (60, 2)
        assert rows(store.read("sales")) == rows(sales)

    def test_preserves_rows_and_schema_of_appended_files(self, spark, sales, tmp_path):
        silver = FolderStore(spark, str(tmp_path))
        for store_id in (0, 1):
            silver.append("sales", sales.filter(col("store") == store_id).coalesce(3))
        assert compact(silver, "sales") == (6, 1)
        assert silver.read("sales").dtypes == sales.dtypes and rows(
            silver.read("sales")
        ) == rows(sales)

    def test_streaming_output_requires_separate_target_store(self, spark, tmp_path):
        make_raw_df(spark, "sales", *[{}] * 4).repartition(4).write.parquet(
            str(tmp_path / "landing" / "sales")
        )
        job = SalesIngest(spark, str(tmp_path / "job"))
        silver = FolderStore(spark, str(tmp_path / "silver"))
        job.catch_up(*job.landed(str(tmp_path / "landing")))
        with pytest.raises(ValueError, match="belongs to a stream"):
            compact(FolderStore(spark, job.folder), "sales")
        assert (
            compact(FolderStore(spark, job.folder), "sales", into=silver).files_after
            == 1
        )
        assert rows(silver.read("sales")) == rows(job.read())
