"""Convert the time column of raw samples to wall-clock timestamps."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampType

from motionmill.functions.clock import floor_to, from_micros, int_div
from motionmill.functions.magnitude import finite_or_null
from motionmill.functions.timetext import (
    KNOWN_FORMATS,
    TIME_FORMATS,
    parse_any_format,
    time_in_format,
)
from motionmill.functions.zones import to_utc, instant_to_utc, parsed_time_to_utc
from motionmill.operators.lookup import Lookup
from motionmill.operators.time_formats import (
    TimeFormat,
    get_candidate_formats,
    find_matching_formats,
    parse_time_by_format_no,
)
from motionmill.refusals import Screened, screened
from motionmill.schema import RECORDING_KEYS, require_columns
from motionmill.sources.study import read_table
from motionmill.workspace import materialise


def with_wall_clock(
    samples: DataFrame,
    time_format: TimeFormat = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Convert ``sample_time`` to ``timestamp_ntz``, regardless of its input type.

    Numeric values are nanoseconds since the Unix epoch. Zoned timestamps are converted using the
    session time zone. Strings are parsed with ``time_format``, and unparseable values fail the job.

    Without a format, each recording may use any known format, but ``ValueError`` is raised if a
    recording mixes formats. Use :func:`screen_time_formats` to reject such recordings instead.
    With ``detect`` or a tuple of formats, exactly one must match all timestamps of a recording.
    ``keys`` identify a recording and default to ``recording_id`` if that column exists.
    """
    require_columns(samples, ["sample_time"])
    raw_time = F.col("sample_time")
    data_type = samples.schema["sample_time"].dataType
    if isinstance(data_type, StringType):
        keys = (
            [name for name in RECORDING_KEYS if name in samples.columns]
            if keys is None
            else keys
        )
        if candidates := get_candidate_formats(time_format):
            return _parse_in_detected_formats(samples, keys, candidates)
        if time_format:
            parse_attempts = [time_in_format(raw_time, time_format)]
        else:
            _require_one_format(samples, keys)
            parse_attempts = [parser(raw_time) for parser in KNOWN_FORMATS.values()]
        parse_error = F.raise_error(F.concat(F.lit("Cannot read the time "), raw_time))
        timestamp = F.when(
            raw_time.isNotNull(), F.coalesce(*parse_attempts, parse_error)
        )
    elif isinstance(data_type, NumericType):
        timestamp = from_micros(
            int_div(floor_to(finite_or_null(raw_time).cast("bigint"), 1000), 1000)
        )
    else:
        timestamp = raw_time.cast("timestamp_ntz")
    return samples.withColumn("sample_time", timestamp)


def with_utc_clock(
    samples: DataFrame,
    zone: str,
    time_format: TimeFormat = None,
    keys: Sequence[str] | None = None,
) -> DataFrame:
    """Like :func:`with_wall_clock`, but in UTC. Times without an offset are local to ``zone``."""
    require_columns(samples, ["sample_time"])
    data_type = samples.schema["sample_time"].dataType
    if isinstance(data_type, TimestampType):
        return samples.withColumn("sample_time", instant_to_utc("sample_time"))
    parsed = with_wall_clock(
        samples.withColumn("_written", F.col("sample_time")), time_format, keys
    )
    if isinstance(data_type, StringType):
        parsed = parsed.withColumn(
            "sample_time", parsed_time_to_utc("sample_time", "_written", zone)
        )
    elif not isinstance(data_type, NumericType):
        parsed = parsed.withColumn("sample_time", to_utc("sample_time", zone))
    return parsed.drop("_written")


def validate_time_text(
    samples: DataFrame, keys: Sequence[str] = RECORDING_KEYS
) -> DataFrame:
    """Validate ``time_text`` against each recording's first timestamp format, keeping all rows.

    A device never changes format, so a value in another format is corrupt even if it is parseable.
    Adds ``time_format``, ``status`` (ok, missing or bad), ``sample_time``, and ``accepted``, which
    is false for every row of a recording that contains a bad row.
    """
    parsed = _parse_in_any_format(samples, keys)
    is_ok = F.expr("_format = _first_format")
    status = F.when(F.isnull("time_text"), "missing").when(is_ok, "ok").otherwise("bad")
    columns = {
        "time_format": F.get(F.lit(list(TIME_FORMATS)), "_first_format"),
        "status": status,
        "sample_time": F.when(is_ok, F.col("sample_time")),
    }
    validated = Lookup(_summarise_formats_by_recording(parsed, keys), keys).join(parsed)
    return validated.withColumns(columns).drop("_format", "_first_format")


def screen_time_formats(
    samples: DataFrame, keys: Sequence[str] = RECORDING_KEYS
) -> Screened:
    """Replace ``time_text`` with ``sample_time``; reject recordings with bad or mixed formats."""
    parsed = _parse_in_any_format(samples, keys)
    rejected = (
        _summarise_formats_by_recording(parsed, keys)
        .where("NOT accepted")
        .select(*keys)
    )
    accepted = Lookup(rejected, keys).join(parsed.drop("time_text", "_format"), "anti")
    return screened(accepted, rejected, "recordings with unreadable or mixed times")


def _parse_in_detected_formats(
    samples: DataFrame, keys: Sequence[str], candidates: Sequence[str]
) -> DataFrame:
    df = samples.withColumn("_all", F.lit(0))
    keys = [*keys, "_all"]
    formats = materialise(find_matching_formats(df, "sample_time", keys, candidates))
    if (
        unresolved := formats.where("size(time_formats) != 1")
        .drop("_all", "format_no")
        .first()
    ):
        raise ValueError(
            f"Not exactly one format fits a recording's times; name it: {unresolved}"
        )
    joined = Lookup(formats.drop("time_formats"), keys).join(df, "left")
    parsed = joined.withColumn(
        "sample_time", parse_time_by_format_no("sample_time", candidates)
    )
    return parsed.drop("_all", "format_no")


def _require_one_format(samples: DataFrame, keys: Sequence[str]) -> None:
    time_strings = samples.select(*keys, F.col("sample_time").alias("_text"))
    parsed = parse_any_format(time_strings, "_text", KNOWN_FORMATS)
    format_summary = parsed.groupBy(*keys).agg(
        F.expr("min(_format) < max(_format) AS _mixed"),
        F.expr("min_by(_text, _format) AS _one"),
        F.expr("max_by(_text, _format) AS _other"),
        F.expr("bool_and(_text RLIKE '^(19|20)[0-9]{6,12}$') AS _compact"),
    )
    if invalid := format_summary.where("_mixed OR _compact").first():
        if invalid["_mixed"]:
            raise ValueError(
                f"A recording mixes time formats: {invalid['_one']} and {invalid['_other']}"
            )
        raise ValueError(
            f"{invalid['_one']} may be a date or nanoseconds; name the time format"
        )


def _parse_in_any_format(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    require_columns(samples, [*keys, "sample_idx", "time_text"])
    return parse_any_format(samples, "time_text", TIME_FORMATS)


def _summarise_formats_by_recording(
    parsed: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return materialise(
        parsed.groupBy(*keys).agg(
            F.expr(
                "min_by(_format, nvl2(time_text, sample_idx, NULL)) AS _first_format"
            ),
            F.expr(
                "count(time_text) = count(_format) AND min(_format) <=> max(_format) accepted"
            ),
        )
    )


def parse_time(spark: SparkSession, study_dir: str) -> DataFrame:
    """Parse the exported clips' timestamps and flag recordings with bad or mixed formats."""
    return validate_time_text(read_table(spark, study_dir, "export_samples")).select(
        "recording_id", "sample_idx", "time_format", "status", "sample_time", "accepted"
    )
