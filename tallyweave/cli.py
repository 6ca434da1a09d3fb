"""The command line: ``python -m tallyweave <job> --input ... --output ...``."""

import logging
import sys
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tallyweave.catalog import QUERIES
from tallyweave.errors import JobError, MissingInput, SettingError, step
from tallyweave.plans.bank import file_order, stored
from tallyweave.plans.bank.lines import to_bank_lines
from tallyweave.plans.deliveries.landing import RawZone
from tallyweave.plans.deliveries.reconcile import reconcile_all
from tallyweave.plans.market.archive import QuoteArchive
from tallyweave.plans.market.assets import COIN, STOCK, AssetClass, MarketCalendar
from tallyweave.plans.market.company_history import CompanyHistory
from tallyweave.plans.market.dashboards import refresh_models
from tallyweave.plans.market.raw import CorrectedQuotes, DailyPrices, RawQuotes
from tallyweave.plans.market.refresh import MarketInputs, publish_prices, refresh_market
from tallyweave.plans.market.scrapes import scraped_quotes
from tallyweave.plans.market.stock_listings import Tiers, load_stock_listing
from tallyweave.plans.survey import consolidate as survey
from tallyweave.plans.survey.records import SurveyFiles
from tallyweave.session import build_session
from tallyweave.sources.csv_files import read_csv_records
from tallyweave.sources.extracts import ExtractFolder
from tallyweave.sources.folders import read_deliveries, read_newest_download
from tallyweave.sources.inputs import load, load_all, load_stream
from tallyweave.sources.tables import Table
from tallyweave.streaming.coin_prices import MonthlyCoinPrices
from tallyweave.streaming.history_requests import HistoryRequests
from tallyweave.streaming.intake import ExtractIntake
from tallyweave.streaming.movements import MovementIngest, StreamingLedger
from tallyweave.streaming.stock_quotes import QuoteAppend, StockChain

log = logging.getLogger("tallyweave")

# Each streaming job with the tables that it reads as streams and those that it reads at rest.
STREAMS = {
    "movements": (MovementIngest, ["movements"], []),
    "ledger": (StreamingLedger, ["movements"], ["opening_balances"]),
    "intake": (ExtractIntake, ["extract_files"], []),
    "quotes": (QuoteAppend, ["stock_scrapes"], ["stock_quotes"]),
    "requests": (
        HistoryRequests,
        ["stock_listings", "coin_listings"],
        ["stock_quotes", "coin_quotes", "market_days"],
    ),
    "stocks": (
        StockChain,
        ["stock_listings"],
        ["stock_scrapes", "stock_quotes", "market_days"],
    ),
    "coins": (MonthlyCoinPrices, ["coin_charts"], ["coin_quotes"]),
}


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the */*.txt extracts of a folder in file order, into a wide table."""
    file_order.reconcile_folder(
        ExtractFolder(spark, args.input), args.output, args.strict_types
    )


def ledger(spark: SparkSession, args: Namespace) -> None:
    """Write the calendar-order ledger: dense, as intervals, or merged into stored cells."""
    if args.from_files:
        scanned = ExtractFolder(spark, args.input).scan(complete=args.form != "cells")
        lines = stored.quarantine_malformed(scanned, f"{args.output}/malformed")
    else:
        lines = to_bank_lines(
            *load_all(spark, args.input, "opening_balances", "movements")
        )
    if args.form == "cells":
        stored.StoredLedger(spark, f"{args.output}/cells").merge(lines)
    elif args.form == "intervals":
        stored.publish_intervals(lines, args.output)
    else:
        stored.publish_ledger(lines, args.output)


def deliveries(spark: SparkSession, args: Namespace) -> None:
    """Land the branches' files in a raw zone and reconcile each delivery."""
    files = _read_input(spark, args, "extract_files", read_deliveries)
    RawZone(spark, f"{args.output}/raw_zone").land(files)
    with step("reconcile deliveries"):
        reconcile_all(files, args.output)


def restore_files(spark: SparkSession, args: Namespace) -> None:
    """Write the objects of the raw zone at --input, or those given by --key, as real files."""
    keys = (
        spark.createDataFrame(pa.table({"object_key": args.key})) if args.key else None
    )
    RawZone(spark, args.input).restore(args.output, keys).groupBy(
        "outcome"
    ).count().show()


def consolidate(spark: SparkSession, args: Namespace) -> None:
    """Replace one table by the CSV files under a prefix; see spark.tallyweave.survey.*."""
    settings = survey.Settings.of(spark)
    args.input = args.input or settings.source
    if not args.input:
        raise SettingError(f"give --input or set {survey.SETTING_PREFIX}source")
    read_files = partial(read_csv_records, prefix=settings.prefix)
    files = SurveyFiles(
        _read_input(spark, args, "survey_records", read_files), settings.prefix
    )
    quarantine = Table(spark, f"{args.output}/quarantine")
    target = settings.target(spark, args.output)
    if args.name and not isinstance(target, Table):
        raise SettingError("a database table has its name already; leave out --name")
    survey.consolidate(files, target, quarantine)
    if args.name:
        target.publish(args.name)


def stock_listing(spark: SparkSession, args: Namespace) -> None:
    """Land the newest screener download and load its mega and large companies."""
    listings = _read_input(spark, args, "stock_listings", read_newest_download)
    raw_zone = args.raw_zone or f"{args.output}/downloads"
    load_stock_listing(
        listings, raw_zone, f"{args.output}/listing", Tiers(args.mega, args.large)
    )


def companies(spark: SparkSession, args: Namespace) -> None:
    """Merge new screener downloads into the history of company names, countries and sectors."""
    listings = _read_input(spark, args, "stock_listings", read_newest_download)
    CompanyHistory(spark, f"{args.output}/companies").merge(listings)


def market(spark: SparkSession, args: Namespace) -> None:
    """Load both listings, fill in missing history and rebuild the GOLD prices."""
    refresh_market(
        MarketInputs.load(spark, args.input), args.output, Tiers(args.mega, args.large)
    )


def dashboards(spark: SparkSession, args: Namespace) -> None:
    """Refresh the dashboards' GOLD models from the RAW quotes below --output."""
    listings = load_all(spark, args.input, "stock_listings", "coin_listings")
    quotes = [_load_raw_quotes(spark, args, kind).read() for kind in (STOCK, COIN)]
    refresh_models(*listings, *quotes, f"{args.output}/dashboards").show(truncate=False)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Write the daily prices of all assets and point the catalog view --name at them."""
    quotes = [_load_raw_quotes(spark, args, kind).read() for kind in (STOCK, COIN)]
    publish_prices(
        *quotes, _load_calendar(spark, args), f"{args.output}/published", args.name
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive all RAW quotes by month, those appended below --output included."""
    quotes = [_load_raw_quotes(spark, args, kind).read() for kind in (STOCK, COIN)]
    QuoteArchive(spark, f"{args.output}/archive").store(*quotes)


def restore(spark: SparkSession, args: Namespace) -> None:
    """Copy one month of stock or coin quotes out of the archive at --input."""
    asset_class = {STOCK.name: STOCK, COIN.name: COIN}[args.asset_class]
    quotes = QuoteArchive(spark, args.input).restore(
        asset_class, args.month.year, args.month.month
    )
    Table(spark, args.output).replace(quotes)


def corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge scraped share history into the table of corrected quotes."""
    raw = _load_raw_quotes(spark, args, STOCK)
    scrapes = load(spark, args.input, "stock_scrapes")
    corrected = CorrectedQuotes(spark, f"{raw.folder}/corrected")
    corrected.load(raw.read()).merge(scraped_quotes(scrapes))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Let a streaming job take in the files that have arrived since its last run."""
    job, streamed, at_rest = STREAMS[args.name]
    if not args.from_files:
        streams = [
            load_stream(spark, args.input, name, args.files_per_batch)
            for name in streamed
        ]
        tables = load_all(spark, args.input, *at_rest)
    elif streamed == ["movements"]:
        folder = ExtractFolder(spark, args.input)
        streams = [folder.arriving_movements(args.files_per_batch)]
        tables = [folder.opening_balances()] if at_rest else []
    else:
        raise SettingError(f"the stream {args.name!r} reads input tables only")
    finished = job(*streams, *tables, args.output).run()
    if isinstance(finished, QuoteAppend | MonthlyCoinPrices):
        DailyPrices(finished.raw, _load_calendar(spark, args)).catch_up()


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a query by name; write its result to --output, or show 20 rows."""
    result = QUERIES[args.name](spark, args.input)
    if args.output:
        Table(spark, args.output).replace(result)
    else:
        result.show(20)


def folders(spark: SparkSession, args: Namespace) -> None:
    """Print the Parquet folders of the written table at --input, or those that it has given up."""
    table = Table(spark, args.input)
    if not table.exists():
        raise MissingInput(f"no table has been written to {args.input}")
    for folder in table.unused_folders() if args.unused else table.folders():
        print(folder)


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status: 0, or 1 after a message on standard error."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.job(build_session(dict(args.conf)), args)
    except JobError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    except Exception:
        log.exception("the job failed")
        return 1
    return 0


def _read_input(
    spark: SparkSession, args: Namespace, table: str, read_files: Callable
) -> DataFrame:
    if not args.from_files:
        return load(spark, args.input, table)
    with step("read files"):
        return read_files(spark, args.input)


def _load_raw_quotes(
    spark: SparkSession, args: Namespace, kind: AssetClass
) -> RawQuotes:
    return RawQuotes(kind, load(spark, args.input, kind.raw_table), args.output)


def _load_calendar(spark: SparkSession, args: Namespace) -> MarketCalendar:
    return MarketCalendar(load(spark, args.input, "market_days"))


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _month(text: str) -> date:
    return date.fromisoformat(f"{text}-01")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tallyweave")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(job: Callable, files: bool = False, optional: str = "") -> ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"),
            help=job.__doc__,
            description=job.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--input", required=optional != "input", help="folder to read"
        )
        command.add_argument(
            "--output", required=optional != "output", help="folder to write"
        )
        command.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
        if files:
            command.add_argument(
                "--from-files",
                action="store_true",
                help="read original files, not input tables",
            )
        return command

    add(reconcile).add_argument(
        "--strict-types",
        action="store_true",
        help="also check each file's inferred types",
    )
    add(ledger, files=True).add_argument(
        "--form", choices=["dense", "intervals", "cells"], default="dense"
    )
    add(deliveries, files=True)
    add(restore_files).add_argument(
        "--key", action="append", help="an object to restore"
    )
    add(consolidate, files=True, optional="input").add_argument(
        "--name", help="a catalog view"
    )
    add(publish).add_argument("--name", required=True, help="a catalog view")
    add(companies, files=True)
    listing = add(stock_listing, files=True)
    listing.add_argument("--raw-zone", help="where to land downloads")
    for command in (listing, add(market)):
        command.add_argument("--mega", type=int, default=Tiers.mega, metavar="DOLLARS")
        command.add_argument(
            "--large", type=int, default=Tiers.large, metavar="DOLLARS"
        )
    for job in (dashboards, archive, corrections):
        add(job)
    restoring = add(restore)
    restoring.add_argument("asset_class", choices=[STOCK.name, COIN.name])
    restoring.add_argument("month", type=_month, metavar="YYYY-MM")
    streams = add(stream, files=True)
    streams.add_argument("name", choices=STREAMS)
    streams.add_argument("--files-per-batch", type=int)
    queries = add(query, optional="output")
    queries.add_argument("name", choices=sorted(QUERIES), metavar="name")
    queries.epilog = "\n".join(
        f"{name:30}{QUERIES[name].__doc__}" for name in sorted(QUERIES)
    )
    add(folders, optional="output").add_argument("--unused", action="store_true")
    return parser
