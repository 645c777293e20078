"""The command line. It exits with 1 when checks fail or a release is refused, and with 2 on misuse."""

import inspect
import logging
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from patronlake import tables as T
from patronlake.explorer import adhoc, catalog, search, views
from patronlake.explorer.overview import overview
from patronlake.feeds import FEEDS
from patronlake.incremental.deliveries import apply_delivery
from patronlake.incremental.merges import LOOKUP_COLUMNS
from patronlake.landing.archiving import add_deliveries
from patronlake.landing.ingest import ingest
from patronlake.landing.lines import read_delivery
from patronlake.plans import consumers, refresh, reports
from patronlake.plans.erasure import erase_customers
from patronlake.profiling import feeds as profiles
from patronlake.profiling.measures import get_table_sizes
from patronlake.quality import gate, suite
from patronlake.quality.quarantine import quarantine_and_release
from patronlake.registry import discover_queries
from patronlake.session import build_session
from patronlake.sources.archive import (
    ERASURE_REQUESTS_SCHEMA,
    SAVED_SEARCHES_SCHEMA,
    Archive,
)
from patronlake.sources.csv_files import CsvFeeds, read_csv
from patronlake.sources.scratch import materialize
from patronlake.sources.warehouse import MissingTableError, Warehouse
from patronlake.streaming import customers, events, orders
from patronlake.streaming.inbox import Inbox
from patronlake.streaming.runner import Sink

Command = Callable[[SparkSession, Namespace], DataFrame | None]

CHECK_SUITES = {
    "bronze": suite.bronze_checks,
    "silver": suite.silver_checks,
    "gold": suite.gold_checks,
    "product": suite.product_checks,
    "quick": suite.quick_checks,
}

SOURCE_PROFILES = {
    "columns": lambda source, as_of: profiles.source_profile(source),
    "duplicates": lambda source, as_of: profiles.duplicate_keys(source),
    "invalid": lambda source, as_of: profiles.count_invalid_values(
        source, as_of or date.today()
    ),
    "relationships": lambda source, as_of: profiles.relationships(source),
    "cardinality": lambda source, as_of: profiles.estimate_feed_cardinality(source),
}

STREAMS = {
    "events": lambda inbox, sink, as_of: events.ingest_events(inbox, sink),
    "engagement": lambda inbox, sink, as_of: events.maintain_engagement(inbox, sink),
    "traffic": lambda inbox, sink, as_of: events.count_daily_traffic(inbox, sink),
    "spend": lambda inbox, sink, as_of: orders.maintain_order_metrics(inbox, sink),
    "alerts": lambda inbox, sink, as_of: customers.alert_on_tickets(
        inbox, sink, sink.warehouse.read(T.PROFILE)
    ),
    "payments": orders.match_payments,
    "profile": customers.maintain_profile,
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, show or write its result, and return the exit code."""
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("patronlake").setLevel(logging.INFO)
    try:
        result = args.command(build_session(), args)
    except (MissingTableError, FileNotFoundError, ValueError) as error:
        print(error, file=sys.stderr)
        return 2
    if result is None:
        return 0
    if args.verdict:
        result = materialize(result)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False, vertical=args.vertical)
    return int(bool(args.verdict) and not result.filter(~col(args.verdict)).isEmpty())


def _bronze(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load the five CSV feeds unchanged into the bronze tables."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.load_bronze(warehouse, _get_csv_source(spark, args))
    return get_table_sizes({name: warehouse.read(name) for name in T.BRONZE_TABLES})


def _silver(spark: SparkSession, args: Namespace) -> DataFrame:
    """Clean and deduplicate the bronze tables into the silver ones."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.build_silver(warehouse)
    return get_table_sizes({name: warehouse.read(name) for name in T.SILVER_TABLES})


def _gold(spark: SparkSession, args: Namespace) -> DataFrame:
    """Sum up the silver tables per customer."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.build_gold(warehouse)
    return reports.gold_report(warehouse.snapshot())


def _product(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build the customer profile from the silver and gold tables."""
    build = refresh.build_strict_product if args.strict else refresh.build_product
    build(Warehouse(spark, args.warehouse), args.as_of)
    return views.segment_distribution(_read_profile(spark, args))


def _refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all sixteen tables, or resume a rebuild that stopped."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.full_refresh(warehouse, _get_csv_source(spark, args), args.as_of)
    consumers.expose_to_consumers(warehouse, args.database)
    return reports.refresh_report(warehouse.snapshot())


def _publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild all tables, and release them only if every check passes."""
    warehouse = Warehouse(spark, args.warehouse)
    release = gate.run_gated_refresh(
        warehouse, _get_csv_source(spark, args), args.as_of
    )
    consumers.expose_to_consumers(warehouse, args.database)
    return gate.summarize_release(warehouse, release)


def _quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Set aside the rows that would fail a check, and publish the rest."""
    warehouse = Warehouse(spark, args.warehouse)
    release = quarantine_and_release(
        warehouse, Archive(spark, args.archive), args.as_of
    )
    consumers.expose_to_consumers(warehouse, args.database)
    return gate.summarize_release(warehouse, release)


def _share(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current tables as views of a database, and the products at fixed paths."""
    database = consumers.expose_to_consumers(
        Warehouse(spark, args.warehouse), args.database
    )
    return spark.sql(
        "SHOW VIEWS IN IDENTIFIER(:database)", {"database": f"`{database}`"}
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Stamp a delivery of CSV feeds with its load date, and add it to an archive and to any stream inbox."""
    archive = Archive(spark, args.archive)
    source = _get_csv_source(spark, args)
    if args.inbox and not args.load_date:
        raise ValueError("An inbox takes one delivery at a time; give --load-date.")
    add_deliveries(archive, source, args.load_date)
    if args.inbox:
        added = archive.after(args.load_date - timedelta(days=1)).until(args.load_date)
        for feed in filter(source.has, FEEDS):
            Inbox(spark, args.inbox).deliver(feed, added.deliveries(feed))


def _erase(spark: SparkSession, args: Namespace) -> DataFrame:
    """Remove the customers who asked for it. It fails while older folders or other tables may still hold them."""
    if args.requests.endswith(".csv"):
        requests = read_csv(
            spark, args.requests, StructType.fromDDL(ERASURE_REQUESTS_SCHEMA)
        )
    else:
        requests = spark.read.schema(ERASURE_REQUESTS_SCHEMA).parquet(args.requests)
    erasure = erase_customers(Warehouse(spark, args.warehouse), requests, args.as_of)
    for folder in erasure.old_folders:
        print(f"Still to delete: {folder}")
    for table in erasure.other_tables:
        print(f"Still to rebuild: {table}")
    nothing_left = not erasure.old_folders and not erasure.other_tables
    return erasure.report.withColumn(
        "erased", (col("leftover_rows") == 0) & lit(nothing_left)
    )


def _check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the quality checks on the stored tables."""
    if not args.source and args.only in (None, "bronze"):
        raise ValueError(
            "The bronze checks count the records of the CSV files; give --source."
        )
    warehouse = Warehouse(spark, args.warehouse)
    source = args.source and _get_csv_source(spark, args)
    if args.only:
        return suite.check_warehouse(warehouse, CHECK_SUITES[args.only](), source)
    return suite.write_quality_report(warehouse, source)


def _inspect(spark: SparkSession, args: Namespace) -> DataFrame:
    """Profile the CSV feeds before loading them."""
    return SOURCE_PROFILES[args.aspect](_get_csv_source(spark, args), args.as_of)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add a delivery's good lines to the bronze tables and quarantine the others."""
    outcomes = ingest(
        Warehouse(spark, args.warehouse), read_delivery(spark, args.delivery)
    )
    return outcomes.groupBy("feed", "outcome").count().orderBy("feed", "outcome")


def _apply(spark: SparkSession, args: Namespace) -> None:
    """Merge a delivery of CSV feeds into every layer, without a rebuild."""
    applied = apply_delivery(
        Warehouse(spark, args.warehouse),
        _get_csv_source(spark, args),
        args.name,
        args.as_of,
    )
    print(
        f"Applied {args.name}."
        if applied
        else f"{args.name} was applied before; nothing changed."
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a table current from an inbox of Parquet deliveries."""
    sink = Sink(Warehouse(spark, args.warehouse), args.every)
    STREAMS[args.job](Inbox(spark, args.inbox), sink, args.as_of).awaitTermination()


def _explore(spark: SparkSession, args: Namespace) -> DataFrame:
    """Search the product by id, name or email, and sort the matches by spend."""
    status_column = "customer_status" if args.strict else search.STATUS_COLUMN
    request = search.Search(
        args.term, args.segment, args.status, args.literal, status_column
    )
    return search.explore(_read_profile(spark, args), request).orderBy("sort_position")


def _overview(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count the customers of every filter option and saved search, and name the top spender of each."""
    saved = (
        spark.read.schema(SAVED_SEARCHES_SCHEMA).parquet(args.searches)
        if args.searches
        else None
    )
    return overview(Warehouse(spark, args.warehouse).snapshot(), saved).orderBy(
        "section", "item"
    )


def _lookup(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show one customer's profile and card."""
    row = views.lookup_customer(_read_profile(spark, args), args.customer_id)
    return row.join(views.profile_cards(row), "customer_id")


def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the warehouse's tables, or describe the columns of some."""
    stored = Warehouse(spark, args.warehouse, args.area).snapshot()
    return (
        catalog.describe_tables(stored, args.table)
        if args.table
        else catalog.list_tables(stored)
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the product as CSV files."""
    print(views.export_profile(_read_profile(spark, args), args.folder))


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer Spark SQL over the warehouse's tables."""
    stored = Warehouse(spark, args.warehouse, args.area).snapshot()
    return adhoc.run_sql(
        spark, args.text, {name: stored.read(name) for name in stored.tables}
    )


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the named tables in one piece, clustered for merges, and list the folders that nothing uses."""
    warehouse = Warehouse(spark, args.warehouse)
    with warehouse.change() as change:
        for name in args.table:
            change.compact(name, LOOKUP_COLUMNS.get(name))
    consumers.refresh_consumer_views(warehouse)
    print(*warehouse.unused_folders(), sep="\n")


def _queries(spark: SparkSession, args: Namespace) -> None:
    """List the ready-made queries and what each returns."""
    for name, query in discover_queries().items():
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query over an archive."""
    query = discover_queries()[args.name]
    given = {"as_of": args.as_of, "warehouse_dir": args.warehouse}
    options = {name: value for name, value in given.items() if value}
    if unknown := options.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unknown))}.")
    return query(spark, args.archive, **options)


def _get_csv_source(spark: SparkSession, args: Namespace) -> CsvFeeds:
    return CsvFeeds(spark, args.source, dict(args.feed_file))


def _read_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    return Warehouse(spark, args.warehouse).read(
        T.STRICT_PROFILE if args.strict else T.PROFILE
    )


def _feed_location(text: str) -> tuple[str, str]:
    feed, _, location = text.partition("=")
    names = [feed.name for feed in FEEDS]
    if feed not in names or not location:
        raise ArgumentTypeError(
            f"expected FEED=NAME with FEED one of {', '.join(names)}"
        )
    return feed, location


_OPTIONS = {
    "--warehouse": {"required": True, "help": "folder of the warehouse"},
    "--source": {"required": True, "help": "folder that holds the five CSV feeds"},
    "--feed-file": {
        "type": _feed_location,
        "action": "append",
        "default": [],
        "metavar": "FEED=NAME",
        "help": "a feed's file or folder within the source, if it is not named after the feed",
    },
    "--archive": {
        "required": True,
        "help": "folder that holds the feeds as Parquet, with load dates",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "help": "the day on which activity is judged",
    },
    "--strict": {
        "action": "store_true",
        "help": "use the 16-column product with the 30/90-day status",
    },
    "--database": {
        "help": "the catalog database for the views; at first patronlake, then the one last used"
    },
    "--area": {"default": "live", "help": "the set of tables to read, such as reports"},
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="patronlake", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command,
        *options: str,
        verdict: str | None = None,
        vertical: bool = False,
    ):
        sub = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        for option in options:
            sub.add_argument(option, **_OPTIONS[option])
        sub.add_argument(
            "--rows", type=int, default=50, help="how many rows of the result to show"
        )
        sub.add_argument(
            "--output", help="write the whole result to this new Parquet folder instead"
        )
        sub.set_defaults(command=command, verdict=verdict, vertical=vertical)
        return sub

    loading = ("--warehouse", "--source", "--feed-file")
    add(_bronze, *loading)
    add(_silver, "--warehouse")
    add(_gold, "--warehouse")
    add(_product, "--warehouse", "--as-of", "--strict")
    add(_refresh, *loading, "--as-of", "--database")
    add(_publish, *loading, "--as-of", "--database", verdict="published")
    add(
        _quarantine,
        "--warehouse",
        "--archive",
        "--as-of",
        "--database",
        verdict="published",
    )
    add(_share, "--warehouse", "--database")

    archive = add(_archive, "--source", "--feed-file", "--archive")
    archive.add_argument(
        "--load-date",
        type=date.fromisoformat,
        help="unless folders load_date=YYYY-MM-DD tell it",
    )
    archive.add_argument(
        "--inbox", help="also drop the rows into this folder, for the streams"
    )

    erase = add(_erase, "--warehouse", "--as-of", verdict="erased")
    erase.add_argument(
        "requests",
        help="a .csv file or Parquet table of request_id, customer_id and request_date",
    )

    check = add(_check, "--warehouse", "--feed-file", verdict="passed")
    check.add_argument("--source", help=_OPTIONS["--source"]["help"])
    check.add_argument(
        "--only", choices=CHECK_SUITES, help="run one list instead of the whole suite"
    )

    inspecting = add(_inspect, "--source", "--feed-file", "--as-of")
    inspecting.add_argument(
        "aspect", choices=SOURCE_PROFILES, nargs="?", default="columns"
    )

    add(_ingest, "--warehouse").add_argument(
        "delivery", help="folder with one subfolder of files per feed"
    )
    add(_apply, *loading, "--as-of").add_argument(
        "name", help="name by which the delivery is remembered"
    )

    stream = add(_stream, "--warehouse", "--as-of")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of Parquet files per feed",
    )
    stream.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    explore = add(_explore, "--warehouse", "--strict")
    explore.add_argument(
        "term", nargs="?", help="a regular expression; case does not matter"
    )
    explore.add_argument(
        "--literal", action="store_true", help="take the term as plain text"
    )
    explore.add_argument(
        "--segment", action="append", help="keep this spend segment; may be repeated"
    )
    explore.add_argument(
        "--status", action="append", help="keep this activity status; may be repeated"
    )

    add(_overview, "--warehouse").add_argument(
        "--searches", help="Parquet table of saved searches"
    )
    add(_lookup, "--warehouse", "--strict", vertical=True).add_argument("customer_id")
    add(_catalog, "--warehouse", "--area").add_argument("table", nargs="*")
    add(_export, "--warehouse", "--strict").add_argument(
        "folder", help="where numbered exports are kept"
    )
    add(_sql, "--warehouse", "--area").add_argument("text")
    add(_compact, "--warehouse").add_argument("table", nargs="*")

    add(_queries)
    query = add(_query, "--archive", "--as-of")
    query.add_argument(
        "name",
        choices=discover_queries(),
        metavar="NAME",
        help="see the queries command",
    )
    query.add_argument(
        "--warehouse",
        help="keep the query's tables here; explorer queries answer from it",
    )
    return parser
