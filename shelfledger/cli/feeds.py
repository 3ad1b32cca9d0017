"""Commands for incremental and streaming updates between full loads."""

import argparse

from shelfledger.cli.common import session, show
from shelfledger.gold.costing import with_cost_and_profit, build_cost_lookup
from shelfledger.gold.tables import SALES_TABLES
from shelfledger.incremental.price_list import StoredPriceList
from shelfledger.incremental.purchases import StoredPurchases
from shelfledger.incremental.redelivery import StoredSalesDeliveries
from shelfledger.incremental.sales_subtotals import StoredSalesSubtotals
from shelfledger.operators.joins import Lookup
from shelfledger.plans.reports import gold_control_totals
from shelfledger.silver.rules import SALES
from shelfledger.silver.tables import Silver
from shelfledger.sources.stores import CatalogStore, VersionedCatalogStore
from shelfledger.streaming.invoices import InvoiceMatcher, InvoiceDeduplicator
from shelfledger.streaming.job import StreamJob
from shelfledger.streaming.sales import LossMakerMonitor, SalesIngest, StoreDailyProfit
from shelfledger.streaming.stock import StockPosition

STREAM_JOBS = {
    "sales_ingest": SalesIngest,
    "store_daily_profit": StoreDailyProfit,
    "loss_makers": LossMakerMonitor,
    "invoice_dedup": InvoiceDeduplicator,
    "receipt_invoice_match": InvoiceMatcher,
    "stock_position": StockPosition,
}


def add_commands(subparsers) -> None:
    paths_parser = argparse.ArgumentParser(add_help=False)
    paths_parser.add_argument(
        "--table",
        metavar="DIR",
        required=True,
        help="where the result and its state are kept",
    )
    paths_parser.add_argument(
        "--silver",
        metavar="DIR",
        help="silver tables, for list prices, costs and opening stock",
    )

    merge_parser = subparsers.add_parser(
        "merge",
        parents=[paths_parser],
        help="merge one batch of raw rows into a stored table",
    )
    merge_parser.add_argument(
        "feed", choices=("price_updates", "purchases", "csv_files")
    )
    merge_parser.add_argument("batch", metavar="PATH", help="the batch as Parquet")
    merge_parser.set_defaults(run=_merge)

    refresh_parser = subparsers.add_parser(
        "refresh",
        parents=[paths_parser],
        help="add one batch of raw sales to the gold tables",
    )
    refresh_parser.add_argument("batch", metavar="PATH", help="the batch as Parquet")
    refresh_parser.add_argument(
        "--batch-id",
        metavar="N",
        type=int,
        required=True,
        help="a new one for each batch",
    )
    refresh_parser.add_argument(
        "--database", required=True, help="catalog database of the gold tables"
    )
    refresh_parser.add_argument(
        "--gold",
        metavar="DIR",
        help="location of that database if it has to be created",
    )
    refresh_parser.add_argument(
        "--live",
        action="store_true",
        help="replace the gold tables without disturbing readers",
    )
    refresh_parser.set_defaults(run=_refresh)

    stream_parser = subparsers.add_parser(
        "stream",
        parents=[paths_parser],
        help="keep a table current as raw Parquet files land",
    )
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "landing",
        metavar="DIR",
        help="a folder with a subfolder for each extract, such as sales",
    )
    stream_parser.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; without it, stop when caught up',
    )
    stream_parser.add_argument("--files-per-batch", metavar="N", type=int)
    stream_parser.add_argument(
        "--sales-by-day",
        action="store_true",
        help="partition ingested sales by their date",
    )
    stream_parser.set_defaults(run=_stream)


def _open_silver(options: argparse.Namespace) -> Silver:
    if not options.silver:
        raise SystemExit("This job needs --silver")
    return Silver.over(session(), options.silver)


def _load_costs(options: argparse.Namespace) -> Lookup:
    return build_cost_lookup(_open_silver(options))


def _merge(options: argparse.Namespace) -> None:
    spark = session()
    batch = spark.read.parquet(options.batch)
    if options.feed == "price_updates":
        price_list = StoredPriceList(spark, options.table)
        if options.silver:
            price_list.start_from(_open_silver(options).purchase_prices)
        price_list.merge(batch)
    elif options.feed == "purchases":
        StoredPurchases(spark, options.table).merge(
            batch, _open_silver(options).purchase_prices
        )
    else:
        StoredSalesDeliveries(spark, options.table).load(batch)


def _refresh(options: argparse.Namespace) -> None:
    spark = session()
    subtotals = StoredSalesSubtotals(spark, options.table)
    subtotals.add(
        with_cost_and_profit(
            SALES.clean(spark.read.parquet(options.batch)), _load_costs(options)
        ),
        options.batch_id,
    )
    gold = (VersionedCatalogStore if options.live else CatalogStore)(
        spark, options.database, options.gold
    )
    subtotals.publish(gold)
    show(gold_control_totals(gold, SALES_TABLES))


def _build_stream_job(options: argparse.Namespace) -> StreamJob:
    spark = session()
    job_cls = STREAM_JOBS[options.job]
    if job_cls is SalesIngest:
        return SalesIngest(spark, options.table, options.sales_by_day)
    if job_cls in (StoreDailyProfit, LossMakerMonitor):
        return job_cls(spark, options.table, _load_costs(options))
    if job_cls is StockPosition:
        job = StockPosition(spark, options.table)
        job.open_with(_open_silver(options).beg_inventory)
        return job
    return job_cls(spark, options.table)


def _stream(options: argparse.Namespace) -> None:
    job = _build_stream_job(options)
    job.start(
        *job.landed(options.landing, options.files_per_batch), every=options.every
    ).awaitTermination()
    show(job.read())
