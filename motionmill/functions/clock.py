"""Wall-clock time arithmetic that is independent of the session time zone.

Device clocks have no time zone, so times are ``timestamp_ntz`` and durations are integer
microseconds. ``timestampdiff``, ``date_trunc``, ``date_format`` and ``unix_micros`` convert through
the session time zone and would shift a reading that falls in a daylight-saving gap; use these
functions instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def int_div(value: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return F.call_function("div", as_column(value), F.lit(divisor))


def floor_to(value: Column | str, step: Column | int) -> Column:
    """Round ``value`` down to a multiple of ``step``."""
    return as_column(value) - F.pmod(value, F.lit(step))


def micros_to_interval(micros: int) -> Column:
    """Return an interval literal of ``micros`` microseconds."""
    return F.expr(f"INTERVAL {micros} MICROSECOND")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return int_div(as_column(end) - as_column(start), micros_to_interval(1))


def to_micros(time: Column | str) -> Column:
    """Convert a wall-clock time to microseconds since the Unix epoch."""
    return micros_between(F.expr(_UNIX_EPOCH), time)


def from_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp; inverse of :func:`to_micros`."""
    return F.timestamp_add("MICROSECOND", micros, F.expr(_UNIX_EPOCH))


def epochs_to_minutes(epoch_count: Column, width: int) -> Column:
    """Convert an epoch count to minutes, as an integer if ``width`` is a whole number of them."""
    return epoch_count * (width / MINUTE if width % MINUTE else width // MINUTE)


def bin_start(time: Column | str, width: int) -> Column:
    """Return the start of the clock-aligned bin of size ``width`` that contains ``time``.

    Uses Spark's tumbling window, which is plain integer arithmetic. It drops rows with a null
    time, and Spark allows only one such window per projection.
    """
    return F.window(time, f"{width} microseconds")["start"]
