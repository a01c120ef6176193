"""The command line: one subcommand for each job that stores results, and one for any named query."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from freightpaths.audit.guides import list_routes
from freightpaths.config import RoutingConfig
from freightpaths.functions.routes import MARKET_KEY
from freightpaths.operators.published import load_guide_file
from freightpaths.operators.ranking import GUIDE_COLUMNS
from freightpaths.plans import backfill, reconcile
from freightpaths.plans.history import GuideHistory
from freightpaths.plans.path_updates import PathStore
from freightpaths.plans.publish import GuideOutputs, publish_guide
from freightpaths.plans.quarantine import quarantine_schedule
from freightpaths.plans.run import Run
from freightpaths.queries.catalog import QUERIES
from freightpaths.runtime.session import build_session
from freightpaths.sources.files import create_literal_df
from freightpaths.sources.inputs import Inputs, read_named_columns
from freightpaths.sources.sinks import overwrite_table
from freightpaths.sources.versioned import DEFAULT_NUM_PARTITIONS
from freightpaths.streaming.alerts import WithdrawalAlerts
from freightpaths.streaming.closing import ItineraryClose, PublicationClose
from freightpaths.streaming.itineraries import (
    ItineraryScoring,
    MarketSessions,
    OriginDemand,
)
from freightpaths.streaming.schedule import (
    GuideRefresh,
    LaneStatisticsRefresh,
    PublicationMonitor,
    ScheduleUpsert,
)
from freightpaths.streaming.silence import FeedSilence

STREAM_JOBS = {
    "flights": ScheduleUpsert,
    "lanes": LaneStatisticsRefresh,
    "guide": GuideRefresh,
    "feed-monitor": PublicationMonitor,
    "feed-close": PublicationClose,
    "feed-silence": FeedSilence,
    "itineraries": ItineraryScoring,
    "demand": OriginDemand,
    "demand-close": ItineraryClose,
    "sessions": MarketSessions,
    "withdrawals": WithdrawalAlerts,
}

_ROUTING_PARAMS = sorted(
    {field.name for field in fields(RoutingConfig)} - {"carrier", "as_of"}
)
_MAX_DISPLAY_ROWS = 100

RunHandler = Callable[[Inputs, RoutingConfig, Namespace], None]


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command given by the arguments, or by those of the process."""
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name}: {query.__doc__}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("freightpaths").setLevel(logging.INFO)
    options.handler(build_session(options.master), options)


def _with_run(handler: RunHandler, spark: SparkSession, options: Namespace) -> None:
    config = RoutingConfig(options.carrier, options.as_of, **dict(options.rules))
    in_folder = Inputs.delivered if options.layout == "delivered" else Inputs.parquet
    handler(
        in_folder(spark, options.inputs).with_locations(**dict(options.locations)),
        config,
        options,
    )


def _publish(inputs: Inputs, config: RoutingConfig, options: Namespace) -> None:
    """Build the guide and write it as a table and two CSV files."""
    publication = publish_guide(
        inputs, config, GuideOutputs.in_folder(options.output, options.format)
    )
    if options.history:
        GuideHistory(inputs.spark, options.history).merge(
            publication.guide, config.as_of
        )


def _reconcile(inputs: Inputs, config: RoutingConfig, options: Namespace) -> None:
    """Snapshot this run's export and an earlier one, and store the markets lost and gained."""
    result = reconcile.reconcile(
        Run(inputs, config).export_pool,
        options.earlier_export,
        options.output,
        options.format,
    )
    overwrite_table(result.markets, f"{options.output}/markets", options.format)


def _quarantine(inputs: Inputs, _config: RoutingConfig, options: Namespace) -> None:
    """Store the clean and the faulty schedule rows apart, and count the faults per carrier."""
    counts = quarantine_schedule(
        inputs, f"{options.output}/clean", f"{options.output}/quarantine"
    )
    overwrite_table(counts, f"{options.output}/counts")


def _backfill(inputs: Inputs, config: RoutingConfig, options: Namespace) -> None:
    """Rebuild lane statistics for weekly run dates up to the as-of date."""
    run_dates = backfill.weekly_run_dates(config.as_of, options.weeks)
    backfill.backfill_lanes(inputs, config, run_dates, options.output, options.redo)


def _paths(inputs: Inputs, config: RoutingConfig, options: Namespace) -> None:
    """Update the stored strict paths from the lanes that changed, and log the paths gained and lost."""
    run_dates = backfill.weekly_run_dates(config.as_of, options.weeks)
    PathStore(inputs, config, options.output, options.parts).catch_up(run_dates)


def _stream(inputs: Inputs, config: RoutingConfig, options: Namespace) -> None:
    """Run a streaming job, resuming from the progress saved in the output folder."""
    job = STREAM_JOBS[options.job](inputs, config, options.output, options.parts)
    job.start(options.every, options.files_per_batch).awaitTermination()


def _query(inputs: Inputs, config: RoutingConfig, options: Namespace) -> None:
    """Run a named query, store its result as a table of that name and show the first rows."""
    _report_result(
        QUERIES[options.name](inputs.spark, inputs, config), options.name, options
    )


def _parity(inputs: Inputs, config: RoutingConfig, options: Namespace) -> None:
    """Compare this run with an earlier system's stage tables and guide file, stage by stage."""
    _report_result(
        reconcile.parity_report(Run(inputs, config), dict(options.stages)),
        "stage_parity_report",
        options,
    )


def _ledger(spark: SparkSession, options: Namespace) -> None:
    """Count the rows, markets and routes in an earlier system's stage tables and guide file."""
    inputs = Inputs(spark, {"earlier_guide": options.guide})
    ledger = reconcile.build_legacy_ledger(
        inputs, dict(options.stages), options.approximate
    )
    _report_result(ledger, "earlier_stage_ledger", options)


def _lookup(spark: SparkSession, options: Namespace) -> None:
    """List the routes that an already published guide has for some markets."""
    guide = load_guide_file(
        read_named_columns(spark, options.guide, GUIDE_COLUMNS, options.format)
    )
    if options.markets_from:
        markets = read_named_columns(
            spark, options.markets_from, MARKET_KEY, options.format
        )
    else:
        markets = create_literal_df(
            spark, options.markets, "origin string, dest string"
        )
    _report_result(
        list_routes(guide, markets),
        "guide_lookup",
        options,
        order=[*MARKET_KEY, "position"],
    )


def _report_result(
    result: DataFrame, name: str, options: Namespace, order: Sequence[str] = ()
) -> None:
    """Store a result under its name if there is an output folder, and show its first rows."""
    if options.output:
        result = overwrite_table(result, f"{options.output}/{name}", options.format)
    (result.orderBy(*order) if order else result).show(_MAX_DISPLAY_ROWS, truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="freightpaths", description="Rank air and road freight routes with Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(handler: Callable[..., None], needs_run: bool = True) -> ArgumentParser:
        sub = commands.add_parser(
            handler.__name__.lstrip("_"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        sub.set_defaults(handler=partial(_with_run, handler) if needs_run else handler)
        sub.add_argument(
            "--output",
            required=needs_run,
            metavar="FOLDER",
            help="where the results go",
        )
        sub.add_argument(
            "--master", help="the Spark master, if spark-submit does not give one"
        )
        if needs_run:
            _add_run_options(sub)
        return sub

    publish, compare, query, parity = map(
        command, (_publish, _reconcile, _query, _parity)
    )
    ledger = command(_ledger, needs_run=False)
    lookup = command(_lookup, needs_run=False)
    for sub in (publish, compare, query, parity, ledger, lookup):
        sub.add_argument(
            "--format", default="parquet", help="the format of stored tables"
        )
    for sub in (parity, ledger):
        sub.add_argument(
            "--stage",
            dest="stages",
            action="append",
            default=[],
            type=_assignment,
            metavar="STAGE=TABLE",
            help=f"the catalog table of an earlier stage: {', '.join(reconcile.LEDGER_STAGES)}",
        )
    ledger.add_argument(
        "--guide",
        required=True,
        metavar="LOCATION",
        help="the earlier CSV file, or table:NAME",
    )
    ledger.add_argument(
        "--approximate",
        action="store_true",
        help="estimate markets and routes in fixed memory",
    )
    lookup.add_argument(
        "--guide",
        required=True,
        metavar="LOCATION",
        help="a CSV file, a stored table or table:NAME",
    )
    chosen = lookup.add_mutually_exclusive_group(required=True)
    chosen.add_argument("--markets", nargs="+", type=_market, metavar="ORIGIN-DEST")
    chosen.add_argument(
        "--markets-from",
        metavar="LOCATION",
        help="a CSV file or table with origin and dest",
    )
    publish.add_argument(
        "--history",
        metavar="FOLDER",
        help="also merge the guide into the history stored here",
    )
    compare.add_argument(
        "--earlier-export",
        required=True,
        metavar="TABLE",
        help="a table with origin, dest and route",
    )
    query.add_argument(
        "name",
        choices=QUERIES,
        metavar="NAME",
        help="a name that the list command shows",
    )

    command(_quarantine)
    fill = command(_backfill)
    fill.add_argument(
        "--weeks",
        type=int,
        default=backfill.DEFAULT_WEEKS,
        help="the number of run dates",
    )
    fill.add_argument(
        "--redo", action="store_true", help="also replace dates that are complete"
    )

    stream = command(_stream)
    stream.add_argument("job", choices=STREAM_JOBS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes'; else stop when caught up",
    )
    stream.add_argument(
        "--files-per-batch", type=int, help="the most input files in one batch"
    )
    paths = command(_paths)
    paths.add_argument(
        "--weeks",
        type=int,
        default=1,
        help="the number of weekly runs to apply, up to the as-of date",
    )
    for sub in (stream, paths):
        sub.add_argument(
            "--parts",
            type=int,
            default=DEFAULT_NUM_PARTITIONS,
            help="in how many parts lanes and routes are kept",
        )
    return parser


def _add_run_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--carrier", required=True, help="the airline whose flights make up the network"
    )
    parser.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the first day of the horizon",
    )
    parser.add_argument(
        "--inputs",
        required=True,
        metavar="FOLDER",
        help="the folder that holds the inputs",
    )
    parser.add_argument(
        "--layout",
        choices=("parquet", "delivered"),
        default="parquet",
        help="whether all inputs are Parquet, or text and CSV where they are delivered so",
    )
    parser.add_argument(
        "--input",
        dest="locations",
        action="append",
        default=[],
        type=_assignment,
        metavar="NAME=LOCATION",
        help="take one input from another path or from table:NAME",
    )
    parser.add_argument(
        "--set",
        dest="rules",
        action="append",
        default=[],
        type=_rule,
        metavar="RULE=JSON",
        help=f"change a routing parameter: {', '.join(_ROUTING_PARAMS)}",
    )


def _assignment(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _market(text: str) -> list[str]:
    if text.count("-") != 1:
        raise ArgumentTypeError(f"expected ORIGIN-DEST, not {text}")
    return text.split("-")


def _rule(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    if name not in _ROUTING_PARAMS:
        raise ArgumentTypeError(f"there is no routing parameter {name}")
    return name, json.loads(value)
