"""Parsers for timestamp strings written by devices. Unparseable strings yield null."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.functions.clock import from_micros, int_div

TimeParser = Callable[[Column], Column]

_CLOCK = r"\d\d:\d\d:\d\d(?:\.\d+)?"
_ISO = rf"\d{{4}}-\d\d-\d\d[ T]{_CLOCK}"
_ZONE = r"(?:Z|[+-]\d\d:\d\d)"
_OPTIONAL_CLOCK = rf"(?:[ T](?<clock>\d\d?:\d\d(?::\d\d(?:\.\d+)?)?){_ZONE}?)?"


def parse_plain_iso_time(text: Column) -> Column:
    """Parse ``2024-01-05 09:30:00.010``, with a space or ``T`` and any fractional precision."""
    return F.when(text.rlike(rf"\A{_ISO}\z"), text.try_cast("timestamp_ntz"))


def iso_time(text: Column) -> Column:
    """Parse an ISO timestamp as wall-clock time, ignoring any trailing UTC offset."""
    return _try_cast_timestamp(F.regexp_extract(text, rf"\A({_ISO}){_ZONE}?\z", 1))


def month_first_time(text: Column) -> Column:
    """Parse a month-first timestamp such as ``01/05/2024 09:30:00.010`` (January 5)."""
    pattern = rf"\A(\d\d)/(\d\d)/(\d{{4}}) ({_CLOCK})\z"
    return F.when(
        text.rlike(pattern),
        _try_cast_timestamp(F.regexp_replace(text, pattern, "$3-$1-$2 $4")),
    )


def nanos_time(text: Column) -> Column:
    """Parse a string of digits as a 64-bit count of nanoseconds since the Unix epoch."""
    return F.when(
        text.rlike(r"\A\d+\z"), from_micros(int_div(text.try_cast("bigint"), 1000))
    )


def _make_datetime_parser(date_pattern: str) -> TimeParser:
    pattern = rf"\A{date_pattern}{_OPTIONAL_CLOCK}\z"
    iso_template = "${year}-${month}-${day} ${clock}"
    return lambda text: F.when(
        text.rlike(pattern),
        _try_cast_timestamp(F.regexp_replace(text, pattern, iso_template)),
    )


# Formats that can be selected by name. No string matches more than one of them.
TIME_FORMATS = {"iso": iso_time, "month_first": month_first_time, "nanos": nanos_time}

# Auto-detected formats, also mutually exclusive. The time of day is optional, and may omit its
# seconds or leading zero, or end in a UTC offset.
KNOWN_FORMATS = {
    "iso": _make_datetime_parser(r"(?<year>\d{4})-(?<month>\d\d)-(?<day>\d\d)"),
    "year_first": _make_datetime_parser(r"(?<year>\d{4})/(?<month>\d\d)/(?<day>\d\d)"),
    "month_first": _make_datetime_parser(
        r"(?<month>\d\d?)/(?<day>\d\d?)/(?<year>\d{4})"
    ),
    "nanos": nanos_time,
}

MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

_MONTH = "(?:0[1-9]|1[0-2])"
_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_HOUR = r"(?:[01]\d|2[0-3])"
_SECONDS = r"[0-5]\d(?:\.\d{1,9})?"
_SITE_CLOCK = rf"{_HOUR}:[0-5]\d:{_SECONDS}"
_MAX_CLOCK_LENGTH = len("HH:mm:ss.SSSSSSSSS")


def _make_substring_parser(*parts: str | tuple[int, int]) -> TimeParser:
    """Build a function that concatenates literals and ``(position, length)`` substrings."""
    return lambda text: F.concat(
        *(
            F.lit(part) if isinstance(part, str) else text.substr(*part)
            for part in parts
        )
    )


def _month_name_to_iso(text: Column) -> Column:
    month_names = F.lit(",".join(MONTH_NAMES).lower())
    month = F.find_in_set(F.lower(text.substr(1, 3)), month_names).cast("string")
    day = F.substring_index(text.substr(5, 2), ",", 1)
    rest = F.substring_index(text, ", ", -1)
    year = rest.substr(1, 4)
    time_of_day = rest.substr(6, _MAX_CLOCK_LENGTH)
    return F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit(" "), time_of_day)


# Study site formats, keyed by Spark datetime pattern in order of preference. Each value is a
# validation regex and a converter to an ISO string. Offsets are ignored. Seconds may be fractional.
SITE_FORMATS = {
    "MM/dd/yyyy HH:mm:ss": (
        rf"{_MONTH}/{_DAY}/\d{{4}} {_SITE_CLOCK}",
        _make_substring_parser(
            (7, 4), "-", (1, 2), "-", (4, 2), " ", (12, _MAX_CLOCK_LENGTH)
        ),
    ),
    "dd/MM/yyyy HH:mm:ss": (
        rf"{_DAY}/{_MONTH}/\d{{4}} {_SITE_CLOCK}",
        _make_substring_parser(
            (7, 4), "-", (4, 2), "-", (1, 2), " ", (12, _MAX_CLOCK_LENGTH)
        ),
    ),
    "yyyyMMddHHmmss": (
        rf"\d{{4}}{_MONTH}{_DAY}{_HOUR}[0-5]\d{_SECONDS}",
        _make_substring_parser(
            (1, 4), "-", (5, 2), "-", (7, 2), " ", (9, 2), ":", (11, 2), ":", (13, 12)
        ),
    ),
    "yyyy-MM-dd HH:mm:ssXX": (
        rf"\d{{4}}-{_MONTH}-{_DAY} {_SITE_CLOCK}[+-]\d{{4}}",
        lambda text: F.left(text, F.length(text) - len("+0100")),
    ),
    "MMM d, yyyy HH:mm:ss": (
        rf"(?i:{'|'.join(MONTH_NAMES)}) \d\d?, \d{{4}} {_SITE_CLOCK}",
        _month_name_to_iso,
    ),
}


def time_in_format(text: Column, time_format: str) -> Column:
    """Parse ``text`` using a format name from ``TIME_FORMATS`` or a Spark datetime pattern."""
    if time_format in TIME_FORMATS:
        return TIME_FORMATS[time_format](text)
    if time_format in SITE_FORMATS:
        # Casting is much cheaper than parsing with a pattern. A failed cast throws internally,
        # so only cast strings that match the regex.
        regex, to_iso = SITE_FORMATS[time_format]
        return F.when(text.rlike(rf"\A{regex}\z"), _try_cast_timestamp(to_iso(text)))
    return _parse_with_pattern(text, time_format)


def parse_any_format(
    df: DataFrame, text: str, parsers: Mapping[str, TimeParser]
) -> DataFrame:
    """Parse column ``text`` into ``sample_time``; ``_format`` is the matching parser's index."""
    parsed_cols = {f"_as_{name}": parse(F.col(text)) for name, parse in parsers.items()}
    format_indices = (
        F.when(F.isnotnull(name), index) for index, name in enumerate(parsed_cols)
    )
    output_cols = {
        "sample_time": F.coalesce(*parsed_cols),
        "_format": F.coalesce(*format_indices),
    }
    return df.withColumns(parsed_cols).withColumns(output_cols).drop(*parsed_cols)


def _parse_with_pattern(text: Column, pattern: str) -> Column:
    csv_options = {"timestampNTZFormat": pattern, "sep": "\x1f", "quote": ""}
    return F.from_csv(text, "time timestamp_ntz", csv_options)["time"]


def _try_cast_timestamp(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")
