"""Landing zone ingestion: loads the delivered CSV files of all six feeds together with the raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfledger.deliveries.inspection import OK, with_status
from shelfledger.deliveries.loading import (
    bad_lines,
    filter_files_for_extract,
    parse_raw_rows,
    delivery_version,
)
from shelfledger.parallel import parallel_map
from shelfledger.plans.load import Load
from shelfledger.plans.reports import gold_control_totals, report_frame, table_size
from shelfledger.silver.rules import RULES
from shelfledger.sources.extracts import EXTRACTS
from shelfledger.sources.scratch import materialize, scratch_scope
from shelfledger.sources.stores import TableSource, TableStore


def land_deliveries(
    base: TableSource, files_df: DataFrame, bronze: TableStore, quarantine: TableStore
) -> dict[str, int]:
    """Write the six ``base`` tables to bronze, unioned with the valid lines of the active deliveries.

    The active delivery is the latest valid one per feed and file name. Rejected files are quarantined in
    ``rejected_files``, and malformed lines from valid files in ``bad_lines``. Returns the number of
    active deliveries per feed.
    """
    with scratch_scope(bronze.spark):
        status_df = materialize(
            with_status(files_df).select(
                "file_id", "feed", "file_name", "loaded_at", "status", "missing"
            )
        )
        latest_df = status_df.groupBy("feed", "file_name").agg(
            F.max(delivery_version())["file_id"].alias("file_id")
        )
        active_df = materialize(files_df.join(latest_df, "file_id", "semi"))

        def write_bronze_table(name: str) -> None:
            extract = EXTRACTS[name]
            bronze.write(
                name,
                base.read(name).unionByName(
                    parse_raw_rows(
                        filter_files_for_extract(active_df, extract), extract
                    )
                ),
            )

        quarantine_dfs = {
            "rejected_files": status_df.filter(col("status") != OK),
            "bad_lines": bad_lines(files_df),
        }
        parallel_map(
            bronze.spark,
            lambda name: quarantine.write(name, quarantine_dfs[name]),
            quarantine_dfs,
        )
        parallel_map(bronze.spark, write_bronze_table, EXTRACTS)
        return dict.fromkeys(EXTRACTS, 0) | dict(
            active_df.groupBy("feed").count().collect()
        )


def load_landing_zone(
    base: TableSource, files_df: DataFrame, load: Load, quarantine: TableStore
) -> DataFrame:
    """Run :func:`land_deliveries`, run the load from its bronze tables, and report on all 22 output tables."""
    active_file_counts = land_deliveries(base, files_df, load.bronze, quarantine)
    load.store()

    def get_table_stats(table: tuple[str, str]) -> dict:
        layer, name = table
        file_count = active_file_counts[name] if layer == "bronze" else None
        return table_size(getattr(load, layer), name) | {
            "layer": layer,
            "files_in_force": file_count,
        }

    spark = load.gold.spark
    rows = parallel_map(
        spark,
        get_table_stats,
        [
            *(("bronze", name) for name in EXTRACTS),
            *(("silver", name) for name in RULES),
        ],
    )
    rows += [
        totals.asDict() | {"layer": "gold"}
        for totals in gold_control_totals(load.gold).collect()
    ]
    schema = "layer string, table_name string, row_count bigint, files_in_force bigint, control_total double"
    return report_frame(spark, rows, schema)
