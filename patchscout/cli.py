"""Run a job from the command line: ``python -m patchscout --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from patchscout import settings, streaming
from patchscout.plans import (
    cameras,
    evaluation,
    exports,
    folders,
    images,
    learning,
    pixels,
    reports,
    requests,
    search,
)
from patchscout.plans.resumable import ResumableSearch
from patchscout.sources.storage import read_table, write_table
from patchscout.sources.tables import load_stream

TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        images,
        pixels,
        search,
        evaluation,
        cameras,
        requests,
        reports,
        learning,
        exports,
    )
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

FOLDER_SEARCHES = {
    "scores": "list the first level-1 scores of every picture and template",
    "matches": "search coarse to fine and store the full-size matches",
    "exhaustive": "score every anchor at full size, and list the entries that are no pictures",
    "resume": "search level 1 of the pictures that are not done yet",
}

# Single-input streaming tables, each paired with the name of its input schema.
STREAMS = {
    "hourly": (streaming.HourlyMatches, "match_reports"),
    "current": (streaming.CurrentMatches, "match_reports"),
    "sightings": (streaming.Sightings, "match_reports"),
    "scans": (streaming.AssembledScans, "scan_lines"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands and their options."""
    parser = argparse.ArgumentParser(
        prog="patchscout",
        description="Find small templates in large image collections.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, *positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for positional in positionals:
            subparser.add_argument(positional)
        return subparser

    for name, description in FOLDER_SEARCHES.items():
        search_parser = add_command(name, description, "images", "templates", "output")
        search_parser.add_argument(
            "--levels",
            type=int,
            default=1 if name == "exhaustive" else settings.DEFAULT_LEVELS,
        )
        search_parser.add_argument("--rotations", type=int, nargs="+", default=[0])
        search_parser.add_argument(
            "--scale-min", type=float, default=settings.DEFAULT_SCALE_MIN
        )
        search_parser.add_argument(
            "--scale-max", type=float, default=settings.DEFAULT_SCALE_MAX
        )
        search_parser.add_argument(
            "--scale-step", type=float, default=settings.DEFAULT_SCALE_STEP
        )
        search_parser.add_argument(
            "--success-rate", type=int, default=settings.DEFAULT_SUCCESS_RATE
        )
    gray_parser = add_command(
        "gray", "rewrite a folder as gray PNG files", "images", "output"
    )
    gray_parser.add_argument("--overwrite", action="store_true")
    add_command("ingest", "decode a folder into a table", "images", "output")
    table_parser = add_command("table", "run a job on a folder of tables")
    table_parser.add_argument(
        "job",
        choices=sorted(TABLE_JOBS),
        metavar="job",
        help=", ".join(sorted(TABLE_JOBS)),
    )
    table_parser.add_argument("tables")
    table_parser.add_argument("output")
    table_parser.add_argument(
        "--overwrite",
        action="store_true",
        help="for the jobs that refuse an existing output",
    )
    stream_parser = add_command(
        "stream", "keep a table current from Parquet files that arrive in a folder"
    )
    stream_parser.add_argument("table", choices=STREAMS)
    stream_parser.add_argument("incoming")
    stream_parser.add_argument("output")
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop once all present files are read",
    )
    return parser


def _run_table_job(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = TABLE_JOBS[args.job]
    job_params = inspect.signature(job).parameters
    options = {
        name: getattr(args, name)
        for name in ("output", "overwrite")
        if name in job_params
    }
    result_df = job(spark, args.tables, **options)
    return result_df if "output" in options else write_table(result_df, args.output)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    table_cls, schema_name = STREAMS[args.table]
    table = table_cls(spark, args.output)
    table.start(
        load_stream(spark, args.incoming, schema_name), interval=args.interval
    ).awaitTermination()
    return table.read()


def _run_folder_search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "matches":
        return folders.find_matches_in_folders(
            spark, args.images, args.templates, args.output, args.settings
        )
    if args.command == "exhaustive":
        return folders.find_all_matches_in_folders(
            spark, args.images, args.templates, args.output, args.settings
        )
    if args.command == "resume":
        job = ResumableSearch(
            spark,
            args.images,
            folders.read_bank(spark, args.templates, args.settings),
            args.output,
        )
        job.run()
        return job.entries()
    scores_df = folders.search_folders(
        spark, args.images, args.templates, args.output, args.settings
    )
    read_table(spark, args.output, "index").where("role = 'template'").drop(
        "role", "png_name"
    ).show(truncate=False)
    return write_table(scores_df, f"{args.output}/scores")


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result. Spark configuration comes from ``spark-submit``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command in FOLDER_SEARCHES:
        try:
            scales = settings.scale_range(
                args.scale_min, args.scale_max, args.scale_step
            )
            args.settings = settings.SearchSettings(
                args.levels, args.rotations, scales, args.success_rate
            )
        except ValueError as exc:
            parser.error(str(exc))

    spark = SparkSession.builder.appName("patchscout").getOrCreate()
    if args.command == "table":
        result_df = _run_table_job(spark, args)
    elif args.command == "stream":
        result_df = _run_stream(spark, args)
    elif args.command == "gray":
        result_df = folders.convert_folder_to_gray(
            spark, args.images, args.output, args.overwrite
        )
    elif args.command == "ingest":
        result_df = (
            folders.ingest_folder(spark, args.images, args.output)
            .groupBy("status")
            .count()
        )
    else:
        result_df = _run_folder_search(spark, args)
    result_df.show(truncate=40)
