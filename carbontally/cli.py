"""Command-line interface with one subcommand per job, plus a subcommand for named queries."""

import argparse
import ast
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import suppress
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carbontally.feeds import TRIPS
from carbontally.jobs import (
    compaction,
    exchange,
    inbox,
    load,
    lookups,
    publish,
    resent,
    restate,
    staff,
    summary,
)
from carbontally.jobs.estimates import estimate_delivery
from carbontally.jobs.load_report import LoadError
from carbontally.plans.listing import discover_queries
from carbontally.session import build_session
from carbontally.sources.inbox import read_inbox
from carbontally.sources.lookups import read_lookup_files
from carbontally.sources.office_files import OfficeTree, read_feed
from carbontally.sources.warehouse import STAR_SCHEMAS, Warehouse
from carbontally.streaming import loads as streams

log = logging.getLogger(__name__)


def _parameter(text: str) -> tuple[str, object]:
    """Parse NAME=VALUE, trying the value as a date, then a Python literal, and falling back to a string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    with suppress(ValueError):
        return name, datetime.strptime(value, "%Y-%m-%d").date()
    with suppress(ValueError, SyntaxError):
        return name, ast.literal_eval(value)
    return name, value


# argparse settings by parameter name. Parameters with a default in the command's signature become options.
_ARGUMENTS = {
    "warehouse": {"help": "folder of the warehouse"},
    "offices": {"help": "folder with one subfolder of files per office"},
    "day": {"type": date.fromisoformat, "help": "file date, as YYYY-MM-DD"},
    "first_day": {"type": date.fromisoformat, "help": "first file date"},
    "last_day": {"type": date.fromisoformat, "help": "last file date, included"},
    "lossless": {
        "action": "store_true",
        "help": "judge single rows instead of whole files",
    },
    "lookup_dir": {
        "help": "folder with equipment_catalogue.csv and the geography files"
    },
    "report_dir": {"help": "folder for the published reports"},
    "export_dir": {"help": "folder for the text files"},
    "progress_dir": {"help": "folder in which the stream saves its progress"},
    "archive": {"help": "folder with the offices' files as they were first loaded"},
    "answer_dir": {"help": "folder for the answers"},
    "scripts": {
        "nargs": "+",
        "type": Path,
        "metavar": "FILE",
        "help": "one SQL statement each, named after its file",
    },
    "megabytes": {"type": int, "default": 128, "help": "file size to aim for"},
    "every": {"help": "keep running and look this often, such as '1 minute'"},
    "paths": {
        "nargs": len(STAR_SCHEMAS),
        "metavar": "FILE",
        "help": f"the tables {', '.join(STAR_SCHEMAS)}",
    },
    "statement": {"help": f"Spark SQL over the views {', '.join(STAR_SCHEMAS)}"},
    "name": {
        "choices": list(discover_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "folder": {"help": "a warehouse, or a folder of raw Parquet tables"},
    "parameters": {
        "nargs": "*",
        "type": _parameter,
        "metavar": "NAME=VALUE",
        "help": "such as months=[5,6]",
    },
}

_COMMANDS: dict[str, Callable[..., DataFrame | None]] = {}


def _command(
    function: Callable[..., DataFrame | None],
) -> Callable[..., DataFrame | None]:
    _COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@_command
def import_lookups(lookup_dir: str, warehouse: Warehouse) -> None:
    """Import the equipment catalogue, gazetteer and two caches used to compute emissions during loads."""
    lookups.import_lookups(read_lookup_files(warehouse.spark, lookup_dir), warehouse)


@_command
def refresh_staff(offices: OfficeTree, warehouse: Warehouse) -> None:
    """Rebuild the staff dimension from the offices' staff registers."""
    staff.refresh_staff(warehouse.spark, offices, warehouse.folder)


@_command
def load_day(
    day: date, offices: OfficeTree, warehouse: Warehouse, lossless: bool = False
) -> None:
    """Load one day's trip and purchase files."""
    load.load_day(
        warehouse.spark, day, offices, warehouse.folder, lossless=lossless
    ).checked()


@_command
def backfill(
    first_day: date,
    last_day: date,
    offices: OfficeTree,
    warehouse: Warehouse,
    lossless: bool = False,
) -> None:
    """Load the files for an inclusive date range."""
    load.backfill(
        warehouse.spark,
        first_day,
        last_day,
        offices,
        warehouse.folder,
        lossless=lossless,
    ).checked()


@_command
def run_everything(
    offices: OfficeTree, warehouse: Warehouse, report_dir: str
) -> DataFrame:
    """Refresh the staff dimension, load all files, restate trip types and publish the reports."""
    return publish.run_pipeline(warehouse.spark, offices, warehouse.folder, report_dir)


@_command
def check_inbox(offices: OfficeTree, warehouse: Warehouse) -> DataFrame:
    """Validate the files in a drop folder and quarantine invalid lines, without loading any records."""
    delivery = read_inbox(warehouse.spark, offices)
    inbox.quarantine_bad_lines(delivery, warehouse)
    return inbox.validate_files(delivery, warehouse)


@_command
def merge_inbox(offices: OfficeTree, warehouse: Warehouse) -> None:
    """Insert new records from the accepted files in a drop folder."""
    inbox.merge_delivery(read_inbox(warehouse.spark, offices), warehouse).checked()


@_command
def apply_corrections(offices: OfficeTree, warehouse: Warehouse) -> DataFrame:
    """Upsert corrected trips from a drop folder into the trip dimension."""
    return (
        inbox.apply_corrections(read_inbox(warehouse.spark, offices), warehouse)
        .groupBy("outcome")
        .count()
    )


@_command
def replace_resent(
    offices: OfficeTree, archive: str, warehouse: Warehouse
) -> DataFrame:
    """Replace loaded files with resent versions from a drop folder, deleting rows found only in the old versions."""
    spark = warehouse.spark
    archive_tree = OfficeTree.existing(spark, OfficeTree(archive, offices.prefix))
    return resent.replace_resent_files(
        read_inbox(spark, offices),
        warehouse,
        lambda feed: read_feed(spark, archive_tree, feed, date.min, date.max),
    )


@_command
def estimate_inbox(offices: OfficeTree, warehouse: Warehouse) -> DataFrame:
    """Use the saved models to estimate missing emissions for the records in a drop folder."""
    return estimate_delivery(read_inbox(warehouse.spark, offices), warehouse)


@_command
def watch_inbox(
    offices: OfficeTree,
    warehouse: Warehouse,
    progress_dir: str,
    every: str | None = None,
) -> None:
    """Stream files from a drop folder into the warehouse, merging each file once."""
    streams.watch_inbox(
        offices, warehouse, progress_dir, every=every
    ).awaitTermination()


@_command
def restate_trip_types(warehouse: Warehouse) -> None:
    """Normalize the stored trip types to their French labels."""
    restate.restate_trip_types(warehouse)


@_command
def reprice_equipment(warehouse: Warehouse) -> DataFrame:
    """Recompute the emissions of stored equipment from the latest catalogue."""
    return restate.reprice_equipment(warehouse)


@_command
def remember_places(warehouse: Warehouse) -> None:
    """Cache the city coordinates and distances of the stored trips."""
    trips_df = warehouse.dimension[TRIPS].read()
    lookups.cache_city_coordinates(trips_df, warehouse)
    lookups.cache_distances(trips_df, warehouse)


@_command
def refresh_summary(warehouse: Warehouse) -> DataFrame:
    """Refresh the monthly summary table."""
    return summary.refresh_summary(warehouse)


@_command
def compact(warehouse: Warehouse, megabytes: int = 128) -> DataFrame:
    """Compact the small files created by incremental loads."""
    return compaction.compact_warehouse(
        warehouse.spark, warehouse.folder, megabytes * 1024 * 1024
    )


@_command
def publish_reports(warehouse: Warehouse, report_dir: str) -> DataFrame:
    """Write each standard report to its own table."""
    return publish.publish_reports(warehouse.spark, warehouse.folder, report_dir)


@_command
def export_text(warehouse: Warehouse, export_dir: str) -> DataFrame:
    """Export the six star schema tables as delimited text."""
    return exchange.compute_control_totals(
        exchange.export_warehouse(warehouse, export_dir)
    )


@_command
def import_text(warehouse: Warehouse, paths: Sequence[str]) -> DataFrame:
    """Overwrite the six star schema tables from delimited text files."""
    imported_tables = exchange.import_text_warehouse(
        dict(zip(STAR_SCHEMAS, paths, strict=True)), warehouse
    )
    return exchange.compute_control_totals(imported_tables)


@_command
def sql(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run a SQL statement against the warehouse."""
    return warehouse.sql(statement)


@_command
def run_scripts(warehouse: Warehouse, answer_dir: str, scripts: Sequence[Path]) -> None:
    """Run SQL files against the warehouse and write each result to its own table."""
    statements = {script.stem: script.read_text("utf-8") for script in scripts}
    publish.publish_query_results(
        warehouse.spark, warehouse.folder, statements, answer_dir
    )


@_command
def query(
    spark: SparkSession,
    name: str,
    folder: str,
    parameters: Sequence[tuple[str, object]],
) -> DataFrame:
    """Run a named report, audit or analysis."""
    return discover_queries()[name](spark, folder, **dict(parameters))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "carbontally", description="Greenhouse-gas accounting on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        signature = inspect.signature(function)
        for parameter in signature.parameters.values():
            if parameter.name != "spark":
                option_prefix = "" if parameter.default is parameter.empty else "--"
                subparser.add_argument(
                    option_prefix + parameter.name, **_ARGUMENTS[parameter.name]
                )
        if "offices" in signature.parameters:
            subparser.add_argument(
                "--prefix",
                default="",
                help="text before the site in the offices' folder names",
            )
        if signature.return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            subparser.add_argument(
                "--rows", type=int, default=50, help="rows to print without --output"
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a feed failed to load or an input is missing."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carbontally").setLevel(logging.INFO)

    args["spark"] = spark = SparkSession.getActiveSession() or build_session()
    if "warehouse" in args:
        args["warehouse"] = Warehouse(spark, args["warehouse"])
    if "offices" in args:
        args["offices"] = OfficeTree(args["offices"], args["prefix"])

    function = _COMMANDS[args["command"]]
    try:
        result_df = function(
            **{name: args[name] for name in inspect.signature(function).parameters}
        )
    except (LoadError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1
    if result_df is not None and args["output"]:
        result_df.write.parquet(args["output"])
    elif result_df is not None:
        result_df.show(args["rows"], truncate=False)
    return 0
