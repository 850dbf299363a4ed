"""Shared column names, schemas and schema validation helpers.

A *sample* is one reading from one device: ``recording_id, sample_idx, sample_time, ax, ay, az``.
``sample_idx`` is the order in which the device wrote its readings. It is unique within a recording
but may have gaps, and timestamps need not increase with it. It and the key columns must be non-null.

An *epoch* is one time bin of one recording: ``recording_id, epoch_start`` and its values.
"""

from collections.abc import Callable, Iterable
from functools import wraps

from pyspark.sql import DataFrame

RECORDING_KEYS = ("recording_id",)
AXES = ("ax", "ay", "az")
EPOCH_VALUE_COLUMNS = (*AXES, "svm")
# Identify a sample's block group and block when samples are stored in the filter's block layout.
BLOCK_COLUMNS = ("sample_group", "sample_block")
# Maps sample columns to the names used in files and in DataFrames from other tools.
SAMPLE_HEADERS = {"sample_time": "Time", "ax": "Ax", "ay": "Ay", "az": "Az"}

SAMPLE_SCHEMA = (
    "recording_id bigint, sample_idx bigint, sample_time timestamp_ntz, "
    "ax double, ay double, az double"
)
DELIVERY_SCHEMA = f"{SAMPLE_SCHEMA}, received_at timestamp_ntz"
# Epochs read from files. ``recording_id`` is a string because it comes from the file name.
EPOCH_SCHEMA = "recording_id string, epoch_start timestamp_ntz, ax double, ay double, az double, svm double"


def require_columns(
    df: DataFrame, columns: Iterable[str], label: str = "samples"
) -> None:
    """Raise ``ValueError`` listing any ``columns`` that are missing from ``df``."""
    existing = set(df.columns)
    missing = [name for name in dict.fromkeys(columns) if name not in existing]
    if missing:
        raise ValueError(f"The {label} lack these columns: {', '.join(missing)}")


def require_timestamp_ntz(df: DataFrame, name: str, label: str = "samples") -> None:
    """Raise ``ValueError`` unless the column is ``timestamp_ntz``.

    Time-zone-aware timestamps would be binned in UTC.
    """
    require_columns(df, [name], label)
    data_type = df.schema[name].dataType.simpleString()
    if data_type != "timestamp_ntz":
        raise ValueError(
            f"{name} must be timestamp_ntz, not {data_type}; see with_wall_clock"
        )


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it literally, including any dots."""
    return "`" + name.replace("`", "``") + "`"


def any_channel_names(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Wrap an operator to support columns like ``temp.c``, which Spark parses as nested fields."""

    @wraps(operator)
    def wrapper(samples: DataFrame, *args: object, **kwargs: object) -> DataFrame:
        unsafe_names = (name for name in samples.columns if "." in name or "`" in name)
        aliases = {name: f"_channel_{i}" for i, name in enumerate(unsafe_names)}
        if not aliases:
            return operator(samples, *args, **kwargs)
        result = operator(samples.withColumnsRenamed(aliases), *args, **kwargs)
        return result.withColumnsRenamed(
            {alias: name for name, alias in aliases.items()}
        )

    return wrapper
