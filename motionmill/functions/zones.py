"""Conversions between instants and local times, independent of the session time zone.

Instants are processed in UTC as ``timestamp_ntz``, the type used for all other times here.
"""

import re
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionmill.functions.clock import (
    HOUR,
    MINUTE,
    as_column,
    from_micros,
    micros_between,
    to_micros,
)

_OFFSET_PATTERN = r":\d\d(?:\.\d+)? ?(Z|[+-]\d\d:?\d\d)\z"


def validate_zone(zone: str) -> None:
    """Raise ``ValueError`` unless ``zone`` is a name like Europe/Berlin or an offset like +05:30."""
    if not re.fullmatch(r"[+-](0\d|1[0-7]):[0-5]\d", zone):
        try:
            ZoneInfo(zone)
        except (ZoneInfoNotFoundError, ValueError, OSError) as error:
            raise ValueError(f"Time zone {zone!r} is unknown") from error


def instant_to_utc(instant: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to a ``timestamp_ntz`` in UTC."""
    return from_micros(F.unix_micros(instant))


def utc_to_instant(utc: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to an instant; inverse of :func:`instant_to_utc`."""
    return F.timestamp_micros(to_micros(utc))


def to_local(utc: Column | str, zone: Column | str) -> Column:
    """Convert a UTC time to local time in ``zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def to_utc(local: Column | str, zone: str) -> Column:
    """Convert a local time in ``zone`` to UTC.

    An ambiguous time resolves to its first occurrence. A time in a daylight-saving gap is shifted
    forward by the length of the gap.
    """
    return F.convert_timezone(F.lit(zone), F.lit("UTC"), local)


def parsed_time_to_utc(
    parsed_time: Column | str, text: Column | str, zone: str
) -> Column:
    """Convert ``parsed_time`` to UTC using the offset in ``text``, the string it was parsed from.

    Strings without an offset are local to ``zone``, except epoch nanoseconds, which are in UTC.
    """
    offset_text = F.regexp_extract(text, _OFFSET_PATTERN, 1)
    offset_hhmm = F.translate(offset_text, "Z:", "0").try_cast("long")
    offset = (offset_hhmm - offset_hhmm % 100) * (
        HOUR // 100
    ) + offset_hhmm % 100 * MINUTE
    is_epoch_nanos = as_column(text).rlike(r"\A\d{15,}\z")
    fallback_utc = F.when(is_epoch_nanos, as_column(parsed_time)).otherwise(
        to_utc(parsed_time, zone)
    )
    return F.coalesce(from_micros(to_micros(parsed_time) - offset), fallback_utc)


def format_local_time(instant: Column | str, zone: str) -> Column:
    """Format as ``2023-11-05 01:00:00-05:00``, adding microseconds and offset seconds if nonzero."""
    utc = instant_to_utc(instant)
    local = to_local(utc, zone)
    text = local.cast("string")
    offset = micros_between(utc, local)
    text = F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)
    offset_length = F.when(offset % MINUTE == 0, 5).otherwise(8)
    offset_text = F.substring(
        from_micros(F.abs(offset)).cast("string"), 12, offset_length
    )
    return F.concat(text, F.when(offset < 0, "-").otherwise("+"), offset_text)
