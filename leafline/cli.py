"""Command-line interface. See ``python -m leafline --help``."""

import argparse
import inspect
import logging
import shlex
import subprocess
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leafline.domain import COLLECTIONS, FOREST
from leafline.jobs.refresh import publish_timeline, refresh_mirror, run_refresh
from leafline.jobs.report import run_report
from leafline.jobs.sync import plan_sync
from leafline.operators.catalog import parse_pages
from leafline.operators.tiles import label_tiles, tiles_from_layout
from leafline.plans.registry import get_named_queries
from leafline.session import build_session
from leafline.sources.inputs import read_with_schema
from leafline.sources.layouts import read_layout_files
from leafline.sources.mirror import list_mirror, read_mirror
from leafline.sources.scratch import materialize
from leafline.sources.tables import replace_table
from leafline.streaming.alerts import StressAlerts
from leafline.streaming.files import CurrentFiles, ReadingDeduplicator
from leafline.streaming.monitors import AvailabilityMonitor, MissingCounterpartMonitor
from leafline.streaming.timelines import LiveTimeline

log = logging.getLogger(__name__)

# Streaming jobs whose only input is a landing directory.
STREAM_JOBS = {
    "timeline": LiveTimeline,
    "alerts": StressAlerts,
    "availability": AvailabilityMonitor,
    "counterparts": MissingCounterpartMonitor,
    "current-files": CurrentFiles,
    "distinct-readings": ReadingDeduplicator,
}


def _run_refresh_command(spark: SparkSession, options: argparse.Namespace) -> None:
    run_refresh(spark, options.data, options.output)


def _run_mirror_command(spark: SparkSession, options: argparse.Namespace) -> None:
    def run_downloader(_: DataFrame, mirror_path: str) -> None:
        command = [
            *shlex.split(options.fetch),
            f"{options.output}/sync/downloads",
            mirror_path,
        ]
        if exit_code := subprocess.run(command).returncode:
            log.warning(
                "The downloader ended with status %d; going on with what is there",
                exit_code,
            )

    refresh_mirror(
        spark,
        options.pages,
        options.mirror,
        options.output,
        options.fetch and run_downloader,
    )


def _run_sync_command(spark: SparkSession, options: argparse.Namespace) -> None:
    pages = materialize(
        parse_pages(read_with_schema(spark, options.pages, "catalog_pages"))
    )
    plan_sync(pages, list_mirror(spark, options.mirror), options.output)


def _build(spark: SparkSession, options: argparse.Namespace) -> None:
    publish_timeline(read_mirror(spark, options.mirror), options.output)


def _run_report_command(spark: SparkSession, options: argparse.Namespace) -> None:
    tiles = _load_selected_tiles(spark, options)
    summary = run_report(
        spark, options.timeline, options.output, options.year, tiles, options.collection
    )
    replace_table(summary, f"{options.output}/tile_summary")


def _load_selected_tiles(
    spark: SparkSession, options: argparse.Namespace
) -> DataFrame | None:
    if options.layout:
        return tiles_from_layout(read_layout_files(spark, options.layout))
    if options.tiles:
        return label_tiles(read_with_schema(spark, options.tiles, "region_tiles"))
    return None


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> None:
    query = get_named_queries()[options.name]
    query_params = inspect.signature(query).parameters
    cli_args = {"output": options.output, "year": options.year}
    kwargs = {
        name: value
        for name, value in cli_args.items()
        if value and name in query_params
    }
    replace_table(query(spark, options.data, **kwargs), f"{options.output}/result")


def _run_stream_command(spark: SparkSession, options: argparse.Namespace) -> None:
    job = STREAM_JOBS[options.job](spark, options.output)
    if options.compact:
        job.compact()
    if options.every is None:
        job.catch_up(options.landing, options.max_files)
    else:
        job.start(options.landing, options.max_files, processingTime=options.every)
        spark.streams.awaitAnyTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="leafline", description="Vegetation health on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the named queries")

    def add_command(name: str, handler, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--output", required=True, help="folder for the written tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    refresh = add_command(
        "refresh",
        _run_refresh_command,
        "plan the sync, rebuild the timeline and export it",
    )
    refresh.add_argument("--data", required=True, help="folder of the input tables")

    mirror = add_command(
        "mirror",
        _run_mirror_command,
        "sync a mirror from JSON pages, then build and export",
    )
    mirror.add_argument("--pages", required=True, help="folder of landed JSON pages")
    mirror.add_argument(
        "--mirror", required=True, help="the mirror's root folder; made if absent"
    )
    mirror.add_argument(
        "--fetch", help="downloader; gets the download list's and mirror's paths"
    )

    sync = add_command(
        "sync", _run_sync_command, "write the list of files that a mirror has to fetch"
    )
    sync.add_argument(
        "--pages", required=True, help="Parquet table of landed catalog pages"
    )
    sync.add_argument("--mirror", required=True, help="the mirror's root folder")

    build = add_command(
        "build", _build, "rebuild and export the timeline from a mirror's files"
    )
    build.add_argument(
        "--mirror", required=True, help="folder with one subfolder per collection"
    )

    report = add_command(
        "report", _run_report_command, "write the chart tables from a stored timeline"
    )
    report.add_argument("--timeline", required=True, help="the stored timeline")
    report.add_argument(
        "--year", type=int, help="report year; by default the current one"
    )
    report.add_argument("--collection", choices=COLLECTIONS, default=FOREST)
    tile_map = report.add_mutually_exclusive_group()
    tile_map.add_argument(
        "--tiles", help="Parquet table of tiles; by default the Swiss map"
    )
    tile_map.add_argument("--layout", help="text files of the tile map")

    query = add_command(
        "query",
        _run_query_command,
        "run a named query and write its rows to OUTPUT/result",
    )
    query.add_argument(
        "name", choices=get_named_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the input tables")
    query.add_argument(
        "--year", type=int, help="report year, for the queries that have one"
    )

    follow = add_command(
        "follow", _run_stream_command, "run a streaming job on a landing folder"
    )
    follow.add_argument("job", choices=STREAM_JOBS)
    follow.add_argument(
        "--landing", required=True, help="folder in which Parquet files land"
    )
    follow.add_argument("--max-files", type=int, help="most files per batch")
    follow.add_argument(
        "--every", help="keep running, e.g. '5 minutes'; by default catch up once"
    )
    follow.add_argument(
        "--compact", action="store_true", help="fold earlier batches first"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    options.run(build_session(options.master), options)
