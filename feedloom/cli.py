"""Command-line interface: ``python -m feedloom`` or ``spark-submit feedloom/__main__.py``."""

import argparse
import inspect
import json
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from feedloom.operators.inventory.history import history_as_of
from feedloom.operators.inventory.triage import DEFAULT_RULES, TriageRules
from feedloom.operators.inventory.validation import ValidationError
from feedloom.plans.feedback import (
    CALLS_PER_WAVE,
    FeedbackJob,
    CachedModelReflector,
    make_replay_reflector,
)
from feedloom.plans.file_drop import FileDrop, FileDropJob
from feedloom.plans.product_tables import history_table, reporting_table
from feedloom.plans.refresh import DEFAULT_INTERVAL_SECONDS, RefreshJob
from feedloom.plans.refresh_inputs import FileInputs, TableInputs
from feedloom.plans.refresh_journal import Journal
from feedloom.plans.refresh_rules import FAILED
from feedloom.plans.transcoding import (
    TranscodedFileStore,
    feed_files_in,
    transcode_files,
)
from feedloom.queries import (
    feedback,
    feeds,
    files,
    insights,
    inventory,
    refresh,
    streams,
)
from feedloom.session import build_session
from feedloom.sinks.latest import LatestOutput
from feedloom.sources.catalog_service import ATTEMPTS, TIMEOUT_SECONDS, CatalogService
from feedloom.sources.encodings import WINDOWS_1252
from feedloom.sources.form import FeedbackSettings
from feedloom.sources.tables import read_table

logger = logging.getLogger("feedloom")

TOKEN_ENV_VAR = "FEEDLOOM_CATALOG_TOKEN"


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = discover_queries(
    feeds, files, inventory, refresh, feedback, insights, streams
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. Return exit code 1 on validation failure so schedulers can detect it."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(), options) or 0
    except ValidationError as error:
        logger.error("%s", error)
        return 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> int:
    """Publish the inventory if a source has changed and all three pass validation."""
    if options.files:
        feed_a, feed_b, catalog = options.files
        if catalog.startswith(("http://", "https://")):
            limits = options.timeout, options.attempts, options.max_pages
            catalog = CatalogService(catalog, os.environ.get(TOKEN_ENV_VAR), *limits)
        inputs = FileInputs(spark, feed_a, feed_b, catalog, dict(options.encoding))
    else:
        inputs = TableInputs(spark, options.tables)
    job = RefreshJob(
        spark, options.home, inputs, _build_triage_rules(options), options.latest_only
    )
    if options.loop:
        job.run_forever(options.interval, options.force)
        return 0
    return int(job.run_once(options.force).outcome == FAILED)


def _track_products(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the newly published inventories into the reporting and history tables."""
    journal = Journal(spark, options.home)
    for name, open_table in (("products", reporting_table), ("history", history_table)):
        table = open_table(spark, f"{options.home}/{name}")
        table.apply(journal.rebuilds(table.merged_run_id()))


def _as_of(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read the inventory as it was at an instant from the history that track-products keeps."""
    history_df = history_table(spark, f"{options.home}/history").read()
    as_of = (
        options.instant
        if options.instant.tzinfo
        else options.instant.replace(tzinfo=UTC)
    )
    _write_or_show(history_as_of(history_df, lit(as_of)), options.output)


def _leftovers(spark: SparkSession, options: argparse.Namespace) -> None:
    """List superseded and incomplete refresh output folders that are eligible for cleanup."""
    for folder in LatestOutput(spark, options.home).leftovers():
        print(folder)


def _transcode(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store UTF-8 copies of the files in a folder's source_a and source_b."""
    raw_files = feed_files_in(spark, options.folder)
    transcoded_files = transcode_files(
        raw_files, options.legacy, dict(options.encoding)
    )
    TranscodedFileStore(spark, options.home).store(transcoded_files)


def _reconcile_drop(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reconcile a folder of raw feed files and zipped catalogs into the business export."""
    job = FileDropJob(spark, options.home, _build_triage_rules(options))
    job.run(FileDrop.from_folder(spark, options.folder, dict(options.encoding)))


def _feedback(spark: SparkSession, options: argparse.Namespace) -> None:
    """Queue a feedback email for each submission in the export that does not have one yet."""
    reflector = make_replay_reflector(spark, options.tables)
    if options.model:
        factory = pkgutil.resolve_name(options.model)
        limits = {
            "calls_per_task": options.calls_per_task,
            "calls_per_wave": options.calls_per_wave,
        }
        reflector = CachedModelReflector(
            spark, f"{options.home}/reflections", factory, **limits
        )
    settings = FeedbackSettings.from_tables(spark, options.tables)
    job = FeedbackJob(spark, options.home, settings, reflector)
    if options.csv:
        job.run_csv(
            options.csv,
            options.header_map and json.loads(options.header_map.read_text()),
        )
    else:
        job.run_export(read_table(spark, options.tables, "survey_export"))


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job over new files: once, or continuously if an interval is given."""
    QUERIES[options.name](spark, options.tables, options.home, options.interval)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query, and show its first rows or write the full result as Parquet."""
    _write_or_show(QUERIES[options.name](spark, options.tables), options.output)


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show()


def _build_triage_rules(options: argparse.Namespace) -> TriageRules:
    return TriageRules(
        options.low_stock_max, options.price_tolerance, options.stock_tolerance
    )


def _build_parser() -> argparse.ArgumentParser:
    parent_parsers = (argparse.ArgumentParser(add_help=False) for _ in range(5))
    home, tables, rules, output, encodings = parent_parsers
    output.add_argument("--output", help="a folder that does not exist yet")
    encodings.add_argument(
        "--encoding",
        nargs=2,
        action="append",
        default=[],
        metavar=("SOURCE", "ENCODING"),
    )
    home.add_argument(
        "--home", required=True, help="folder for the job's output and state"
    )
    tables.add_argument("--tables", required=True, help="folder of input tables")
    for name, default in vars(DEFAULT_RULES).items():
        rules.add_argument(
            "--" + name.replace("_", "-"), type=type(default), default=default
        )

    parser = argparse.ArgumentParser(prog="feedloom")
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, run: Callable, *parents) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    refresh_parser = add_command("refresh", _refresh, home, rules, encodings)
    source_group = refresh_parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--tables", help="folder of input tables")
    source_group.add_argument(
        "--files", nargs=3, metavar=("FEED_A", "FEED_B", "CATALOG")
    )
    refresh_parser.add_argument(
        "--timeout", type=float, default=TIMEOUT_SECONDS, help="seconds a call"
    )
    refresh_parser.add_argument(
        "--attempts", type=int, default=ATTEMPTS, help="calls for each page"
    )
    refresh_parser.add_argument(
        "--max-pages", type=int, help="fail if the service has more pages"
    )
    refresh_parser.add_argument(
        "--latest-only", action="store_true", help="expire this run's outputs"
    )
    refresh_parser.add_argument(
        "--force", action="store_true", help="rebuild even without a change"
    )
    refresh_parser.add_argument(
        "--loop", action="store_true", help="keep running cycles"
    )
    refresh_parser.add_argument(
        "--interval", type=int, default=DEFAULT_INTERVAL_SECONDS, help="seconds"
    )

    add_command("track-products", _track_products, home)
    add_command("as-of", _as_of, home, output).add_argument(
        "instant", type=datetime.fromisoformat
    )
    add_command("leftovers", _leftovers, home)
    add_command("reconcile-drop", _reconcile_drop, home, rules, encodings).add_argument(
        "folder"
    )

    transcode_parser = add_command("transcode", _transcode, home, encodings)
    transcode_parser.add_argument("folder")
    transcode_parser.add_argument(
        "--legacy", default=WINDOWS_1252, help="for files that are not UTF"
    )

    feedback_parser = add_command("feedback", _feedback, home, tables)
    feedback_parser.add_argument(
        "--csv", help="the export as CSV, in place of the survey_export table"
    )
    feedback_parser.add_argument(
        "--header-map", type=Path, help="JSON file from headers to column names"
    )
    feedback_parser.add_argument(
        "--model", help="module:factory of a text model, in place of replies"
    )
    feedback_parser.add_argument(
        "--calls-per-task", type=int, default=1, help="model calls in flight"
    )
    feedback_parser.add_argument(
        "--calls-per-wave", type=int, default=CALLS_PER_WAVE, help="per commit"
    )

    stream_parser = add_command("stream", _stream, home, tables)
    stream_parser.add_argument("name", choices=discover_queries(streams))
    stream_parser.add_argument("--interval", type=int, help="seconds")

    query_parser = add_command("query", _query, tables, output)
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
    )
    return parser
