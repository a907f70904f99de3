"""Run the jobs and queries from a shell, or through spark-submit on a cluster."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from jobloom.jobs.board import refresh_board_master
from jobloom.jobs.cycle import run_cycle
from jobloom.jobs.master import MASTER
from jobloom.operators import boards
from jobloom.operators.filters import Filters
from jobloom.operators.taxonomy import Taxonomy
from jobloom.plans.catalog import named_queries
from jobloom.portals import PORTAL_NAMES, select_portals
from jobloom.session import create_session
from jobloom.sources.tables import read_delivered_feed
from jobloom.sources.warehouse import Warehouse
from jobloom.streaming import arrivals, live, pages
from jobloom.streaming.inbox import DEFAULT_INTERVAL, MIN_INTERVAL, read_inbox
from jobloom.streaming.replay import StreamingJob
from jobloom.streaming.watch import watch

# Streaming jobs other than watch mode, each paired with its input table.
STREAMS = {
    "master": (live.maintain_master, "posting_feed"),
    "daily-counts": (live.maintain_daily_counts, "posting_feed"),
    "highlights": (live.maintain_highlights, "posting_feed"),
    "cycle-dedupe": (arrivals.dedupe_cycles, "posting_feed"),
    "ingest-audit": (arrivals.audit_ingest, "posting_feed"),
    "pages": (pages.read_arriving_pages, "detail_pages"),
}


def _output_result(result_df: DataFrame, options: argparse.Namespace) -> int:
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.show, truncate=60)
    return 0


def _run_cycle(spark: SparkSession, options: argparse.Namespace) -> int:
    portals = select_portals(options.portal)
    feed = read_delivered_feed(spark, options.data, portals)
    warehouse = Warehouse(spark, options.warehouse, options.data)
    report = run_cycle(warehouse, feed, Taxonomy.read(spark, options.data), portals)
    report.read().show()
    for table, reason in report.notes["passed_over"].items():
        print(f"Passed over: {table}: {reason}")
    for step, reason in report.notes["failures"].items():
        print(f"Failed: {step}: {reason}")
    return 1 if report.notes["failures"] else 0


def _run_streaming_job(
    spark: SparkSession, options: argparse.Namespace, job: StreamingJob, table: str
) -> int:
    warehouse = Warehouse(spark, options.warehouse, options.data, options.keep)
    stream_df = read_inbox(spark, options.inbox, table, options.max_batch_bytes)
    job(
        warehouse, stream_df, None if options.once else options.interval
    ).awaitTermination()
    return 0


def _run_watch(spark: SparkSession, options: argparse.Namespace) -> int:
    taxonomy = Taxonomy.read(spark, options.data)
    portals = select_portals(options.portal)
    job = partial(
        watch, taxonomy=taxonomy, portals=portals, full_cycle=options.full_cycle
    )
    return _run_streaming_job(spark, options, job, "posting_feed")


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> int:
    return _run_streaming_job(spark, options, *STREAMS[options.job])


def _run_board(spark: SparkSession, options: argparse.Namespace) -> int:
    if not (options.csv or options.warehouse):
        raise SystemExit("A board needs --warehouse, --csv or both")
    warehouse = Warehouse(spark, options.warehouse)
    master = (
        refresh_board_master(warehouse, options.csv).rows
        if options.csv
        else warehouse.table(MASTER).read()
    )
    if options.board == "sources":
        return _output_result(boards.jobs_by_source(master), options)
    if options.board == "highlights":
        range_days = None if options.range == "all" else int(options.range)
        return _output_result(
            boards.highlights(master, range_days, options.counting), options
        )
    filters = Filters(
        {name: values for name, *values in options.where},
        options.keyword,
        options.pattern,
    )
    build_board = (
        boards.timeseries if options.board == "timeseries" else boards.overview
    )
    return _output_result(
        build_board(master, filters, options.compare_by, options.values), options
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> int:
    query = named_queries()[options.name]
    has_out_dir = "out_dir" in inspect.signature(query).parameters
    return _output_result(
        query(
            spark,
            options.data,
            **({"out_dir": options.warehouse} if has_out_dir else {}),
        ),
        options,
    )


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parent_parsers() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the option groups shared by several commands."""
    data, warehouse, portal, inbox, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    data.add_argument("--data", required=True, help="the folder of the input tables")
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder of the published tables"
    )
    portal.add_argument(
        "--portal", default="all", type=str.lower, choices=("all", *PORTAL_NAMES)
    )
    inbox.add_argument(
        "--inbox", required=True, help="the folder in which Parquet files arrive"
    )
    inbox.add_argument(
        "--interval",
        type=int,
        default=DEFAULT_INTERVAL,
        help=f"seconds; at least {MIN_INTERVAL}",
    )
    inbox.add_argument(
        "--once", action="store_true", help="take what has arrived, then stop"
    )
    inbox.add_argument(
        "--max-batch-bytes",
        type=int,
        help="split a backlog into batches of about this size",
    )
    inbox.add_argument(
        "--keep",
        type=int,
        default=10,
        help="how many of its own versions of a table the run keeps",
    )
    output.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    )
    output.add_argument(
        "--show", type=int, default=40, metavar="ROWS", help="how many rows to show"
    )
    return {
        "data": data,
        "warehouse": warehouse,
        "portal": portal,
        "inbox": inbox,
        "output": output,
    }


def _add_board_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "board", choices=("highlights", "timeseries", "overview", "sources")
    )
    parser.add_argument(
        "--warehouse",
        help="where the master is published or, with --csv, the last good file is kept",
    )
    parser.add_argument(
        "--csv",
        metavar="PATH",
        help="read the master from a CSV file or a folder of its parts",
    )
    parser.add_argument(
        "--range",
        default="30",
        choices=("7", "30", "90", "all"),
        help="highlights: days",
    )
    parser.add_argument(
        "--counting",
        default="unique",
        choices=boards.COUNTING_MODES,
        help="highlights: what to count",
    )
    parser.add_argument(
        "--where", nargs="+", action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    parser.add_argument(
        "--keyword", default="", help="text that the title must contain"
    )
    parser.add_argument(
        "--pattern", default="", help="a regular expression that the title must match"
    )
    parser.add_argument(
        "--compare-by",
        metavar="COLUMN",
        help="draw one series per value of this column",
    )
    parser.add_argument("--values", nargs="*", default=[], help="the values to compare")


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(prog="jobloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="NAME=VALUE",
        help="for Spark",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    parent_parsers = _build_parent_parsers()

    def add_command(
        name: str, handler: Callable | None, summary: str, *groups: str
    ) -> argparse.ArgumentParser:
        parents = [parent_parsers[group] for group in groups]
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("list", None, "list the named queries")
    add_command(
        "cycle",
        _run_cycle,
        "upsert the feed, build the master, backfill and audit",
        "data",
        "warehouse",
        "portal",
    )

    watch_parser = add_command(
        "watch",
        _run_watch,
        "keep portal tables and master current",
        "data",
        "warehouse",
        "portal",
        "inbox",
    )
    watch_parser.add_argument(
        "--full-cycle",
        action="store_true",
        help="also backfill and audit after each batch",
    )

    stream_parser = add_command(
        "stream", _run_stream, "keep a live table current", "data", "warehouse", "inbox"
    )
    stream_parser.add_argument("job", choices=STREAMS)

    query_parser = add_command(
        "query", _run_query, "run a named query", "data", "output"
    )
    query_parser.add_argument("name", choices=named_queries(), metavar="name")
    query_parser.add_argument(
        "--warehouse", help="where the query publishes, if it does"
    )

    _add_board_options(
        add_command(
            "board", _run_board, "compute a dashboard from the master", "output"
        )
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("jobloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session(
        settings=dict(options.conf)
    )
    return options.run(spark, options)
