"""Load raw device files into a typed table, quarantining malformed lines for inspection."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.refusals import log_refusals
from motionmill.schema import AXES, RECORDING_KEYS
from motionmill.sources import files, raw_csv
from motionmill.sources.listing import iter_file_batches, list_recordings, working_on
from motionmill.sources.raw_csv import DEFAULT_DIALECT, Dialect

_SCHEMAS = {
    "samples": "sample_idx bigint, sample_time timestamp_ntz, ax double, ay double, az double",
    "quarantine": "file_line bigint, reason string, line_text string",
    "accounts": "n_lines bigint, n_blank bigint, n_loaded bigint, n_quarantined bigint",
}


class IngestedTables(NamedTuple):
    """The ingestion output tables. Each row has ``recording_id`` and its ``load`` number.

    ``samples.sample_idx`` and ``quarantine.file_line`` are both 1-based line numbers in the source
    file. ``accounts`` is an audit table that breaks down each file's ``n_lines`` into blank, loaded
    and quarantined counts.
    """

    samples: DataFrame
    quarantine: DataFrame
    accounts: DataFrame


def ingest_folder(
    spark: SparkSession,
    source: str,
    output: str,
    dialect: Dialect = DEFAULT_DIALECT,
    batch_size: int = 2_000,
) -> IngestedTables:
    """Incrementally load new recordings from ``source`` into ``output``, ``batch_size`` per load.

    Each load writes ``accounts`` last. A load interrupted before that is retried under the same
    number and overwrites its own partitions, so no line is duplicated. An archive that cannot be
    extracted is logged and gets no ``accounts`` row, so the next call retries it.
    """
    accounts = _read_table(spark, output, "accounts")
    next_load_id = accounts.selectExpr("coalesce(max(load), 0) + 1").first()[0]
    pending = list_recordings(spark, source).join(accounts, [*RECORDING_KEYS], "anti")
    for load_id, batch in enumerate(
        iter_file_batches(pending, batch_size), start=next_load_id
    ):
        with working_on(batch):
            lines, listing = raw_csv.open_batch(batch)
            log_refusals(
                listing.where("problem IS NOT NULL").select("path", "problem"),
                "archives",
            )
            tables = _split_valid_and_quarantined(
                lines, listing.where("problem IS NULL"), dialect
            )
            for table_name, df in tables._asdict().items():
                files.append_idempotent(df, f"{output}/{table_name}", load=load_id)
    return read_ingested(spark, output)


def read_ingested(spark: SparkSession, output: str) -> IngestedTables:
    """Read the tables that :func:`ingest_folder` writes under ``output``."""
    return IngestedTables(
        *(_read_table(spark, output, name) for name in IngestedTables._fields)
    )


def _split_valid_and_quarantined(
    lines: DataFrame, listing: DataFrame, dialect: Dialect
) -> IngestedTables:
    parsed = raw_csv.parse_lines(lines, dialect).withColumns(
        {
            "is_blank": raw_csv.is_blank(),
            "line_text": F.expr("nvl2(reason, line_text, NULL)"),
        }
    )
    is_valid = F.expr("NOT is_blank AND reason IS NULL")
    count_exprs = {
        "n_blank": F.count_if("is_blank"),
        "n_loaded": F.count_if(is_valid),
        "n_quarantined": F.count("reason"),
    }
    numbered, line_counts = raw_csv.number_parsed_lines(
        parsed.drop("time_text"), count_exprs
    )
    recordings = listing.select(*RECORDING_KEYS).distinct()
    valid = numbered.where(is_valid)
    malformed = numbered.where("reason IS NOT NULL")
    return IngestedTables(
        samples=valid.selectExpr(
            *RECORDING_KEYS, "line_idx + 1 AS sample_idx", "sample_time", *AXES
        ),
        quarantine=malformed.selectExpr(
            *RECORDING_KEYS, "line_idx + 1 AS file_line", "reason", "line_text"
        ),
        accounts=recordings.join(line_counts, "recording_id", "left").fillna(0),
    )


def _read_table(spark: SparkSession, output: str, table_name: str) -> DataFrame:
    schema = f"recording_id string, {_SCHEMAS[table_name]}, load int"
    return files.read_parquet_or_empty(spark, f"{output}/{table_name}", schema)
