"""Command-line interface: ``python -m wavetally <job> ...``."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from wavetally import queries
from wavetally.errors import WavetallyError
from wavetally.marts import basic, harmonized, new_wave, reports, trends
from wavetally.plans.answers import Segment
from wavetally.plans.cohort import DEFAULT_STYLE
from wavetally.presets import DATA_SCIENCE_RULES, DATA_SCIENCE_STYLE
from wavetally.rules import Rules
from wavetally.session import create_session
from wavetally.settings import DEFAULT_SETTINGS, Settings
from wavetally.sources.blocks import ingest_large_export
from wavetally.sources.tables import load_rules

Job = Callable[[SparkSession, argparse.Namespace], None]


def _settings_from_args(args: argparse.Namespace) -> Settings:
    return Settings(years=tuple(args.years))


def _segment_from_args(args: argparse.Namespace) -> Segment | None:
    return Segment(args.country, basic.COUNTRY_QUESTION_CODES) if args.country else None


def _rules_from_args(spark: SparkSession, args: argparse.Namespace) -> Rules:
    return load_rules(spark, args.rules) if args.rules else DATA_SCIENCE_RULES


def _run_basic_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the basic mart from CSV exports."""
    basic.build_basic_mart(
        spark,
        args.input_dir,
        args.mart_dir,
        _segment_from_args(args),
        _settings_from_args(args),
    )


def _run_load_wave(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert one wave's CSV export into a basic mart."""
    basic.load_export(spark, args.input_dir, args.year, args.mart_dir)


def _run_trends(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the yearly trends of a basic mart."""
    trends.write_trends(basic.open_basic_mart(spark, args.mart_dir), args.output_dir)


def _run_harmonized_mart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the harmonized mart from CSV exports and lookup files."""
    rules = _rules_from_args(spark, args)
    settings = _settings_from_args(args)
    harmonized.build_harmonized_mart(
        spark,
        args.input_dir,
        rules,
        args.mart_dir,
        args.resume,
        settings,
        _segment_from_args(args),
    )


def _run_add_wave(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a new year's CSV export to a harmonized mart."""
    new_wave.add_wave(
        spark, args.input_dir, args.year, _rules_from_args(spark, args), args.mart_dir
    )


def _run_large_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one very large CSV export and print record counts by validation status."""
    ingest_large_export(spark, args.file, args.output_dir).groupBy(
        "verdict"
    ).count().show()


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write all report datasets from a harmonized mart and print control totals."""
    style = DATA_SCIENCE_STYLE if args.preset else DEFAULT_STYLE
    reports.write_reports(spark, args.mart_dir, args.output_dir, style).show(
        truncate=False
    )


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query over a directory of Parquet tables."""
    result_df = getattr(queries, args.name)(spark, args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wavetally")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_command(name: str, job: Job, *path_args: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=job.__doc__, description=job.__doc__)
        command.set_defaults(job=job)
        for path_arg in path_args:
            command.add_argument(path_arg)
        return command

    def add_build_command(name: str, job: Job) -> argparse.ArgumentParser:
        command = add_command(name, job, "input_dir", "mart_dir")
        command.add_argument(
            "--years",
            type=int,
            nargs="+",
            default=DEFAULT_SETTINGS.years,
            help="waves to read",
        )
        command.add_argument(
            "--country", help="keep only the respondents of this country"
        )
        return command

    rules_help = "folder of rule tables to use instead of the preset"
    add_build_command("basic-mart", _run_basic_mart)
    command = add_command("load-wave", _run_load_wave, "input_dir", "mart_dir")
    command.add_argument("year", type=int)
    add_command("trends", _run_trends, "mart_dir", "output_dir")
    command = add_build_command("harmonized-mart", _run_harmonized_mart)
    command.add_argument("--rules", help=rules_help)
    command.add_argument(
        "--resume", action="store_true", help="finish an interrupted build"
    )
    command = add_command("add-wave", _run_add_wave, "input_dir", "mart_dir")
    command.add_argument("year", type=int)
    command.add_argument("--rules", help=rules_help)
    add_command("large-export", _run_large_export, "file", "output_dir")
    command = add_command("reports", _run_reports, "mart_dir", "output_dir")
    command.add_argument(
        "--preset", action="store_true", help="use the preset's report style"
    )
    command = add_command("query", _query)
    command.add_argument(
        "name", choices=queries.__all__, metavar="name", help="%(choices)s"
    )
    command.add_argument("data_dir")
    command.add_argument(
        "--output", help="new folder for the result; else a few rows are printed"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("wavetally").setLevel(logging.INFO)
    try:
        args.job(SparkSession.getActiveSession() or create_session(), args)
    except WavetallyError as error:
        raise SystemExit(f"wavetally: {error}") from error
