"""Commands to run the full load and to inspect and maintain the published tables."""

import argparse
from collections import defaultdict

from shelfledger.cli.common import assignment, session, show
from shelfledger.dashboard.display import prepare_for_display
from shelfledger.gold.tables import GOLD_TABLES, Gold
from shelfledger.plans.compaction import TARGET_FILE_BYTES, compact
from shelfledger.plans.load import Load
from shelfledger.plans.reports import table_summary
from shelfledger.quality.reconciliation import reconcile_all
from shelfledger.silver.tables import StoredSilver
from shelfledger.sources.csv_extracts import CsvExtracts
from shelfledger.sources.scratch import materialize
from shelfledger.sources.stores import CatalogStore, FolderStore, VersionedCatalogStore


def add_commands(subparsers) -> None:
    gold_parser = argparse.ArgumentParser(add_help=False)
    gold_parser.add_argument(
        "--database", required=True, help="catalog database of the gold tables"
    )
    gold_parser.add_argument(
        "--gold",
        metavar="DIR",
        help="location of that database if it has to be created",
    )
    gold_parser.add_argument(
        "--format", default="parquet", help="table format (default: parquet)"
    )

    load_parser = subparsers.add_parser(
        "load",
        parents=[gold_parser],
        help="load six CSV extracts through to ten gold tables",
    )
    load_parser.add_argument(
        "--raw",
        metavar="DIR",
        help="folder of the extracts; without it, start from bronze as it is",
    )
    load_parser.add_argument("--bronze", metavar="DIR", required=True)
    load_parser.add_argument("--silver", metavar="DIR", required=True)
    load_parser.add_argument(
        "--file", metavar="EXTRACT=FILE", type=assignment, action="append", default=[]
    )
    load_parser.add_argument(
        "--csv", metavar="OPTION=VALUE", type=assignment, action="append", default=[]
    )
    load_parser.add_argument(
        "--infer-schema", action="store_true", help="take bronze types from the data"
    )
    load_parser.add_argument(
        "--single-line",
        action="store_true",
        help="skip the search for line breaks in values",
    )
    load_parser.add_argument(
        "--sales-by-day",
        action="store_true",
        help="partition the silver sales by their date",
    )
    load_parser.add_argument(
        "--progress", metavar="DIR", help="record progress here, and resume from it"
    )
    load_parser.add_argument(
        "--live",
        action="store_true",
        help="replace the gold tables without disturbing readers",
    )
    load_parser.set_defaults(run=_load)

    summary_parser = subparsers.add_parser(
        "summary", parents=[gold_parser], help="show the size of every gold table"
    )
    summary_parser.set_defaults(run=_summary)

    show_parser = subparsers.add_parser(
        "show",
        parents=[gold_parser],
        help="show the top of a gold table as the dashboard does",
    )
    show_parser.add_argument("table", choices=GOLD_TABLES, metavar="TABLE")
    show_parser.add_argument(
        "--slice", metavar="COLUMN=VALUE", type=assignment, action="append", default=[]
    )
    show_parser.set_defaults(run=_show)

    check_parser = subparsers.add_parser(
        "check",
        parents=[gold_parser],
        help="fail unless gold's profit ties back to silver",
    )
    check_parser.add_argument("--silver", metavar="DIR", required=True)
    check_parser.set_defaults(run=_check)

    compact_parser = subparsers.add_parser(
        "compact", help="rewrite a table into few large files"
    )
    compact_parser.add_argument("table", metavar="TABLE")
    location_group = compact_parser.add_mutually_exclusive_group(required=True)
    location_group.add_argument(
        "--folder", metavar="DIR", help="the layer that holds the table, such as silver"
    )
    location_group.add_argument(
        "--database",
        help="the catalog database that holds the table, which is then replaced live",
    )
    compact_parser.add_argument(
        "--format", default="parquet", help="table format (default: parquet)"
    )
    compact_parser.add_argument(
        "--partition-by",
        metavar="COLUMN",
        action="append",
        help="partition the new files",
    )
    compact_parser.add_argument(
        "--into",
        metavar="DIR",
        help="write to this layer, as the output of a stream needs",
    )
    compact_parser.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    compact_parser.set_defaults(run=_compact)

    retire_parser = subparsers.add_parser(
        "retire",
        parents=[gold_parser],
        help="drop old live releases and print their folders",
    )
    retire_parser.add_argument(
        "--keep",
        metavar="N",
        type=int,
        default=1,
        help="old releases to keep (default: 1)",
    )
    retire_parser.set_defaults(run=_retire)


def _load(options: argparse.Namespace) -> None:
    spark = session()
    store_cls = VersionedCatalogStore if options.live else CatalogStore
    extracts = None
    if options.raw:
        extracts = CsvExtracts(
            spark,
            options.raw,
            file_names=dict(options.file),
            infer_schema=options.infer_schema,
            multiline=False if options.single_line else None,
            options=dict(options.csv),
        )
    partition_by = {"sales": ["sales_date"]} if options.sales_by_day else {}
    load = Load(
        bronze=FolderStore(spark, options.bronze, options.format),
        silver=FolderStore(spark, options.silver, options.format, partition_by),
        gold=store_cls(spark, options.database, options.gold, options.format),
        extracts=extracts,
        progress_dir=options.progress,
    )
    show(load.run())


def _open_gold_store(options: argparse.Namespace) -> CatalogStore:
    gold = CatalogStore(session(), options.database, options.gold, options.format)
    if options.gold:
        for name in GOLD_TABLES:
            gold.attach(name)
    return gold


def _summary(options: argparse.Namespace) -> None:
    show(table_summary(_open_gold_store(options)))


def _show(options: argparse.Namespace) -> None:
    slicers = defaultdict(list)
    for column, value in options.slice:
        slicers[column].append(value)
    show(prepare_for_display(_open_gold_store(options), options.table, **slicers))


def _check(options: argparse.Namespace) -> None:
    silver = StoredSilver(FolderStore(session(), options.silver, options.format))
    reconciliation = materialize(
        reconcile_all(_open_gold_store(options), Gold(silver, share_subtotals=True))
    )
    show(reconciliation)
    if unbalanced_tables := sorted(
        row.table_name for row in reconciliation.filter("NOT balanced").collect()
    ):
        raise SystemExit(
            f"Profit does not tie back to the sales in: {', '.join(unbalanced_tables)}"
        )


def _compact(options: argparse.Namespace) -> None:
    spark = session()
    partition_by = {options.table: options.partition_by} if options.partition_by else {}
    if options.folder:
        store = FolderStore(spark, options.folder, options.format, partition_by)
    else:
        store = VersionedCatalogStore(
            spark, options.database, None, options.format, partition_by
        )
    target_store = (
        FolderStore(spark, options.into, options.format, partition_by)
        if options.into
        else None
    )
    result = compact(store, options.table, options.target_bytes, target_store)
    print(
        f"{options.table}: {result.files_before} files before, {result.files_after} after"
    )


def _retire(options: argparse.Namespace) -> None:
    store = VersionedCatalogStore(
        session(), options.database, options.gold, options.format
    )
    for name in filter(store.releases, GOLD_TABLES):
        for folder in store.retire(name, options.keep):
            print(folder)
