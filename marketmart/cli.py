"""Build and query a marketplace data warehouse."""

import argparse
import inspect
import logging
import re
import sys
from collections.abc import Callable, Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from marketmart.bronze.ingest import ingest_untyped
from marketmart.catalog import all_queries
from marketmart.measures.catalog import MEASURES
from marketmart.measures.evaluation import evaluate
from marketmart.measures.model import Test
from marketmart.plans.dashboards import DASHBOARDS, refresh_dashboards
from marketmart.plans.rebuild import rebuild
from marketmart.plans.releases import compare_releases
from marketmart.plans.warehouse import Warehouse
from marketmart.quality.gate import QualityGateError
from marketmart.rules import Calendar, BusinessRules
from marketmart.session import build_session
from marketmart.sources.csv_files import CsvExports
from marketmart.sources.schemas import FEEDS, SOURCES
from marketmart.sources.tables import TableFolder
from marketmart.streaming.feeds import read_feed
from marketmart.streaming.job import StreamJob
from marketmart.streaming.orders import LateDeliveryMonitor, OrderStatusTracker
from marketmart.streaming.reviews import ReviewFileIngest
from marketmart.streaming.sales import DailyRevenue, PaymentReconciliation

# A distinct exit code lets a scheduler alert the data owners instead of retrying. Runtime errors exit with 1.
EXIT_GATE_FAILED = 3

STREAM_JOBS: dict[str, Callable[[Warehouse, str], StreamJob]] = {
    "review_files": lambda warehouse, job_dir: ReviewFileIngest(
        warehouse.spark, job_dir
    ),
    "order_status": lambda warehouse, job_dir: OrderStatusTracker(
        warehouse.spark, job_dir
    ),
    "late_deliveries": lambda warehouse, job_dir: LateDeliveryMonitor(
        warehouse.spark, job_dir
    ),
    "payment_balances": lambda warehouse, job_dir: PaymentReconciliation(
        warehouse.spark, job_dir
    ),
    "daily_revenue": lambda warehouse, job_dir: DailyRevenue(
        warehouse.spark,
        job_dir,
        warehouse.silver,
        silver_version=warehouse.published_run,
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("marketmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except QualityGateError as error:
        print(error, file=sys.stderr)
        return EXIT_GATE_FAILED
    return 0


def _run_rebuild(options: argparse.Namespace) -> None:
    warehouse = rebuild(
        build_session(),
        options.source,
        options.warehouse,
        source_format=options.format,
        file_names=dict(options.file),
        feeds=dict(options.feed),
        table_format=options.table_format,
        database=options.database,
        quarantine=options.quarantine,
        resume=options.resume,
        rules=BusinessRules(calendar=Calendar(options.first_day, options.last_day)),
    )
    warehouse.load_audit().show(100, truncate=False)


def _run_ingest(options: argparse.Namespace) -> None:
    spark = build_session()
    target = TableFolder(spark, options.target, options.table_format)
    for name, record in ingest_untyped(
        CsvExports(spark, options.source), options.tables, target
    ).items():
        print(f"{target.path(name)}: {record.row_count} rows")


def _run_diff(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    _output_result(
        compare_releases(warehouse.gold(options.old), warehouse.gold(options.new)),
        options,
    )


def _run_dashboards(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    for name, record in refresh_dashboards(warehouse, options.only).items():
        print(f"{warehouse.reports.path(name)}: {record.row_count} rows")


def _run_measure(options: argparse.Namespace) -> None:
    star = Warehouse(build_session(), options.warehouse).star()
    result = evaluate(star, options.measures, options.by, _build_filters(options.where))
    _output_result(result.orderBy(*options.by) if options.by else result, options)


def _run_stream(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    job = STREAM_JOBS[options.job](warehouse, f"{warehouse.root}/streams/{options.job}")
    feeds = [
        read_feed(warehouse.spark, f"{options.feeds}/{export}", export)
        for export in job.exports
    ]
    job.start(*feeds, every=options.every).awaitTermination()
    _output_result(job.result(), options)


def _run_query(options: argparse.Namespace) -> None:
    _output_result(
        all_queries()[options.name](build_session(), options.data_dir), options
    )


def _run_list(_: argparse.Namespace) -> None:
    for name, query in all_queries().items():
        print(f"{name:38}{inspect.getdoc(query)}")


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_filters(conditions: Sequence[tuple[str, str]]) -> dict[str, Test]:
    def build_predicate(column: str) -> Test:
        return lambda _: expr(
            " AND ".join(f"({text})" for name, text in conditions if name == column)
        )

    return {column: build_predicate(column) for column, _ in conditions}


def _parse_condition(text: str) -> tuple[str, str]:
    if not (column_match := re.match(r"[a-z_]+\b", text)):
        raise argparse.ArgumentTypeError(
            "a condition must begin with its column, as in 'review_score <= 2'"
        )
    return column_match.group(), text


def _make_assignment_parser(
    allowed_names: Collection[str],
) -> Callable[[str], tuple[str, str]]:
    def parse(text: str) -> tuple[str, str]:
        name, _, value = text.partition("=")
        if name not in allowed_names or not value:
            raise argparse.ArgumentTypeError(
                f"expected NAME=VALUE with one of the names {', '.join(allowed_names)}"
            )
        return name, value

    return parse


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="marketmart", description=__doc__)
    commands = parser.add_subparsers(required=True)
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing it",
    )
    output.add_argument("--rows", type=int, default=50, help="how many rows to show")
    storage = argparse.ArgumentParser(add_help=False)
    storage.add_argument(
        "--table-format", choices=["parquet", "orc"], default="parquet"
    )

    command = commands.add_parser(
        "rebuild", parents=[storage], help="load the nine exports, check and publish"
    )
    command.set_defaults(run=_run_rebuild)
    command.add_argument("source", help="the folder of exports")
    command.add_argument("warehouse", help="the folder of the warehouse")
    command.add_argument("--format", choices=["csv", "parquet"], default="csv")
    command.add_argument(
        "--file",
        type=_make_assignment_parser(SOURCES),
        action="append",
        default=[],
        metavar="TABLE=FILE",
    )
    command.add_argument(
        "--feed",
        type=_make_assignment_parser(FEEDS),
        action="append",
        default=[],
        metavar="FEED=PATH",
    )
    command.add_argument(
        "--database", help="name the tables for SQL readers in this database"
    )
    command.add_argument(
        "--quarantine",
        action="store_true",
        help="set aside the items that would fail the gate",
    )
    command.add_argument(
        "--resume",
        action="store_true",
        help="keep the tables that the latest run finished",
    )
    command.add_argument(
        "--first-day", type=date.fromisoformat, default=Calendar.first_day
    )
    command.add_argument(
        "--last-day", type=date.fromisoformat, default=Calendar.last_day
    )

    command = commands.add_parser(
        "ingest", parents=[storage], help="load any CSV exports, inferring their types"
    )
    command.set_defaults(run=_run_ingest)
    command.add_argument("source", help="the folder that holds <table>.csv")
    command.add_argument("target", help="the folder in which to store the tables")
    command.add_argument("tables", nargs="+", metavar="TABLE")

    command = commands.add_parser(
        "diff",
        parents=[output],
        help="list the sold items in which two releases differ",
    )
    command.set_defaults(run=_run_diff)
    command.add_argument("warehouse")
    command.add_argument("old", type=int, help="the number of a published run")
    command.add_argument(
        "new", type=int, nargs="?", help="another one; by default the latest"
    )

    command = commands.add_parser(
        "dashboards", help="store the dashboard tables of the published star"
    )
    command.set_defaults(run=_run_dashboards)
    command.add_argument("warehouse")
    command.add_argument("--only", choices=DASHBOARDS, action="append", default=[])

    command = commands.add_parser(
        "measure", parents=[output], help="evaluate measures on the published star"
    )
    command.set_defaults(run=_run_measure)
    command.add_argument("warehouse")
    command.add_argument("measures", nargs="+", choices=MEASURES, metavar="MEASURE")
    command.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    command.add_argument(
        "--where",
        type=_parse_condition,
        action="append",
        default=[],
        help="a SQL test of one column",
    )

    command = commands.add_parser(
        "stream",
        parents=[output],
        help="keep a table current from feeds of Parquet files",
    )
    command.set_defaults(run=_run_stream)
    command.add_argument("job", choices=STREAM_JOBS)
    command.add_argument(
        "feeds", help="the folder in which each export has a subfolder of its name"
    )
    command.add_argument("warehouse")
    command.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute', instead of stopping",
    )

    command = commands.add_parser(
        "query", parents=[output], help="run a ready-made query on raw Parquet tables"
    )
    command.set_defaults(run=_run_query)
    command.add_argument("name", choices=all_queries(), metavar="NAME")
    command.add_argument("data_dir")

    commands.add_parser("list", help="describe the ready-made queries").set_defaults(
        run=_run_list
    )
    return parser
