"""The command line: run one job and exit.

The exit status is 0 on success, 1 if some files were rejected, and 2 if the job could not start.
"""

import argparse
import logging
import pkgutil
from collections.abc import Sequence
from dataclasses import fields

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from motionmill.analysis.drawing import draw_charts, write_charts
from motionmill.plans.convert import SAME_AS_SOURCE, convert_folder, resume_folder
from motionmill.plans.ingest import ingest_folder
from motionmill.plans.preprocess import DEFAULT_SETTINGS, Settings
from motionmill.plans.regrid import import_epoch_files
from motionmill.session import build_session
from motionmill.sources.archives import COMPRESSION_FORMATS
from motionmill.sources.epoch_csv import read_epoch_csv
from motionmill.sources.raw_csv import MIXED_FLEET, Dialect
from motionmill.sources.sample_table import store_samples
from motionmill.streaming.uploads import start_upload_watch

logger = logging.getLogger("motionmill")


def convert(spark: SparkSession, args: argparse.Namespace) -> int:
    """Turn raw CSV files into one epoch CSV per recording."""
    job = resume_folder if args.resume else convert_folder
    settings = _settings(args)
    dialect = _dialect_from_args(args)
    file_statuses = job(
        spark, args.source, args.output, settings, dialect, packing=args.packing
    )
    counts = dict(file_statuses.groupBy("status").count().take(2))
    logger.info(
        "%d files done, %d rejected", counts.get("done", 0), counts.get("rejected", 0)
    )
    return int("rejected" in counts)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the epochs of newly uploaded raw files to a stored table."""
    settings = _settings(args)
    dialect = _dialect_from_args(args)
    start_upload_watch(
        spark, args.source, args.output, settings, dialect, args.every
    ).awaitTermination()


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load raw CSV files into Parquet, with malformed lines in a quarantine table."""
    ingested = ingest_folder(spark, args.source, args.output, _dialect_from_args(args))
    if args.table:
        store_samples(ingested.samples.drop("load"), args.table)


def gather(spark: SparkSession, args: argparse.Namespace) -> int:
    """Bring epoch CSV files of any bin sizes onto one grid, as a Parquet table."""
    _, rejected = import_epoch_files(spark, args.source, args.output, args.binsize)
    return int(not rejected.isEmpty())


def chart(spark: SparkSession, args: argparse.Namespace) -> None:
    """Draw a line chart for each recording in a folder of epoch CSV files."""
    epochs = read_epoch_csv(spark, args.source)
    write_charts(draw_charts(epochs, args.max_ticks), args.output)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made report on a study folder and write it as a new Parquet table."""
    try:
        report_fn = pkgutil.resolve_name(f"motionmill.{args.name}")
    except (ImportError, AttributeError) as error:
        raise ValueError(f"There is no report {args.name}") from error
    report_fn(spark, args.source).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> int:
    """Run the job specified by ``argv`` and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        return args.job(SparkSession.getActiveSession() or build_session(), args) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as error:
        logger.error("%s", error)
        return 2


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="motionmill", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    commands = {}
    for job in (convert, watch, ingest, gather, chart, report):
        commands[job] = command = subparsers.add_parser(job.__name__, help=job.__doc__)
        command.set_defaults(job=job)
        if job is report:
            command.add_argument(
                "name", help="such as analysis.activity.daily_activity"
            )
        command.add_argument("source", help="the folder to read")
        command.add_argument("output", help="the folder to write")
    for job in (convert, watch, ingest):
        _add_dialect_args(commands[job])
    for job in (convert, watch):
        _add_settings_args(commands[job])
    commands[convert].add_argument(
        "--resume", action="store_true", help="skip finished files"
    )
    commands[convert].add_argument(
        "--packing", choices=[*COMPRESSION_FORMATS, SAME_AS_SOURCE]
    )
    commands[ingest].add_argument(
        "--table", help="also save the samples as this bucketed table"
    )
    commands[gather].add_argument("--binsize", default="1h", help="default %(default)s")
    commands[chart].add_argument(
        "--max-ticks", type=int, help="thin the ticks out to so many"
    )
    commands[watch].add_argument(
        "--every", help="keep watching, with a batch every '1 minute'"
    )
    return parser


def _add_dialect_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--time-format", help="auto, detect, iso, month_first, nanos or a pattern"
    )
    command.add_argument(
        "--quoted", action="store_true", help="fields may be in double quotes"
    )
    command.add_argument(
        "--quoted-commas", action="store_true", help="and hold commas there"
    )
    command.add_argument(
        "--missing", action="append", default=[], help="a further missing token"
    )
    command.add_argument(
        "--mixed-fleet", action="store_true", help="auto, quoted, all tokens"
    )


def _dialect_from_args(args: argparse.Namespace) -> Dialect:
    base = MIXED_FLEET if args.mixed_fleet else Dialect()
    return Dialect(
        args.time_format or base.time_format,
        (*base.missing_tokens, *args.missing),
        quoted=args.quoted or args.quoted_commas or base.quoted,
        quoted_commas=args.quoted_commas,
    )


def _add_settings_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--binsize", default=DEFAULT_SETTINGS.binsize, help="default %(default)s"
    )
    command.add_argument("--no-filter", dest="apply_filter", action="store_false")
    command.add_argument(
        "--zone", help="bin by this zone's clock, such as Europe/Berlin"
    )
    for name in ("sample_rate", "low_cutoff", "high_cutoff"):
        flag = f"--{name.replace('_', '-')}"
        default = getattr(DEFAULT_SETTINGS, name)
        command.add_argument(
            flag, type=float, default=default, help="default %(default)s Hz"
        )


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{field.name: getattr(args, field.name) for field in fields(Settings)}
    )
