"""Run one job from the command line. Data quality jobs exit with status 1 if their checks fail."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from flagfall import storage
from flagfall.catalog import Job, discover_jobs
from flagfall.plans.etl.publishing import publish_gated_trips, release_trips
from flagfall.plans.quality.gate import all_passed, validate_processed_trips
from flagfall.plans.quality.raw_files import validate_raw_months
from flagfall.plans.quality.spot_check import spot_check_processed
from flagfall.session import session_builder
from flagfall.settings import DEFAULTS, Settings, add_months
from flagfall.sources.inputs import open_inputs
from flagfall.sources.listing import select_study_files
from flagfall.streaming.runner import Pace


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flagfall").setLevel(logging.INFO)
    spark = session_builder(f"flagfall {args.job.__name__}").getOrCreate()

    job_params = inspect.signature(args.job).parameters
    options = {
        name: value
        for name, value in vars(args).items()
        if name in job_params and value is not None
    }
    if "settings" in job_params:
        options["settings"] = _resolve_settings(spark, args)
    result, passed = _run_job(args.job, spark, options)
    if args.save:
        result.write.parquet(args.save)
        result = storage.read_or_empty(spark, args.save, result.schema.toDDL())
    if args.show:
        result.show(args.show, truncate=False)
    return 0 if passed else 1


def _run_job(job: Job, spark: SparkSession, options: dict) -> tuple[DataFrame, bool]:
    if job is publish_gated_trips:
        release = release_trips(spark, **options)
        return release.months, release.gate_passed and release.spot_check_passed
    result = job(spark, **options)
    if job in (validate_raw_months, validate_processed_trips):
        return result, all_passed(result)
    if job is spot_check_processed:
        return result, result.first().passed
    return result, True


def _resolve_settings(spark: SparkSession, args: argparse.Namespace) -> Settings:
    end = add_months(args.start, 1) if args.to_latest_file else args.end
    table_paths = {
        "trips_path": args.trips,
        "zone_flags_path": args.zone_flags,
        "weather_path": args.weather,
    }
    settings = Settings(
        start=args.start, end=end, toll_start=args.toll_start, **table_paths
    )
    if args.to_latest_file:
        return select_study_files(
            open_inputs(spark, args.data_dir).listing(), settings
        ).settings
    return settings


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="flagfall", description=__doc__)
    commands = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(name, help=summary, description=description)
        command.set_defaults(job=job)
        _add_options(command, job)
    return parser


def _add_options(command: argparse.ArgumentParser, job: Job) -> None:
    job_params = inspect.signature(job).parameters
    command.add_argument(
        "--data",
        dest="data_dir",
        required=True,
        help="folder of input tables or downloaded files",
    )
    command.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="result rows to print (default: 50)",
    )
    command.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result as Parquet to this new path",
    )
    if "out_dir" in job_params:
        command.add_argument(
            "--out",
            dest="out_dir",
            help="folder for the job's tables (default: a scratch folder)",
        )
    if "settings" in job_params:
        date_opts = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
        command.add_argument(
            "--trips",
            metavar="PATH",
            help="the processed table for analyses and checks to read",
        )
        command.add_argument(
            "--zone-flags", metavar="PATH", help="the zone flags that a build has saved"
        )
        command.add_argument("--weather", metavar="PATH", help="a stored weather table")
        command.add_argument(
            "--start",
            default=DEFAULTS.start,
            help="first day of the study window",
            **date_opts,
        )
        end = command.add_mutually_exclusive_group()
        end.add_argument(
            "--end",
            default=DEFAULTS.end,
            help="first day after the study window",
            **date_opts,
        )
        end.add_argument(
            "--to-latest-file",
            action="store_true",
            help="end the window with the latest trip file",
        )
        command.add_argument(
            "--toll-start",
            default=DEFAULTS.toll_start,
            help="first day of the toll",
            **date_opts,
        )
    if "zones_dir" in job_params:
        command.add_argument(
            "--zones",
            dest="zones_dir",
            help="folder of the zone inputs (default: that of --data)",
        )
    if "lineage" in job_params:
        command.add_argument(
            "--lineage",
            action="store_true",
            help="admit the incremental table's further columns",
        )
    if "origins" in job_params:
        command.add_argument(
            "--origins",
            type=date.fromisoformat,
            nargs="+",
            help="first days of the months to score",
        )
    if "file_name" in job_params:
        command.add_argument(
            "--file", dest="file_name", help="check only this monthly file"
        )
    if "sql" in job_params:
        command.add_argument(
            "--sql", help="run this query on the view instead of the preview"
        )
    if "model_dir" in job_params:
        command.add_argument(
            "--models",
            dest="model_dir",
            required=True,
            help="the models folder of earlier training",
        )
        command.add_argument(
            "--hour",
            type=datetime.fromisoformat,
            required=True,
            help="local time to forecast",
        )
    if "pace" in job_params:
        command.add_argument(
            "--every",
            dest="pace",
            type=lambda interval: Pace(interval=interval),
            metavar="INTERVAL",
            help='keep running and look for new files this often, such as "5 minutes"',
        )
