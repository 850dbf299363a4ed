"""Bin sizes as pandas frequency strings: ``3T``, ``1h30min``, ``250ms``, ``2W-WED``, ``QE``.

Bins are spaced ``step`` apart on an integer axis: microseconds for fixed-width bins, period numbers
for calendar bins. A timestamp belongs to the last bin at or before its ``index``, and ``label``
converts a bin position back to a timestamp. Bins are ``anchored`` if their ``origin`` depends on
the recording's first timestamp. ``cell`` is the widest clock-aligned interval that never crosses a
bin boundary, so samples can be pre-aggregated per cell before the origin is known.
"""

import math
import warnings
from dataclasses import dataclass

from pandas import offsets
from pandas.tseries.frequencies import to_offset
from pyspark.sql import Column
from pyspark.sql import functions as F

from motionmill.functions import calendars
from motionmill.functions.calendars import Calendar, Monthly
from motionmill.functions.clock import DAY, HOUR, floor_to, from_micros, to_micros

# Maps each frequency code to its boundary day and its period length in months.
_MONTH_BASED = {
    "MS": (calendars.FIRST_DAY, 1),
    "QS": (calendars.FIRST_DAY, 3),
    "YS": (calendars.FIRST_DAY, 12),
    "ME": (calendars.LAST_DAY, 1),
    "QE": (calendars.LAST_DAY, 3),
    "YE": (calendars.LAST_DAY, 12),
    "BMS": (calendars.FIRST_BUSINESS_DAY, 1),
    "BQS": (calendars.FIRST_BUSINESS_DAY, 3),
    "BYS": (calendars.FIRST_BUSINESS_DAY, 12),
    "BME": (calendars.LAST_BUSINESS_DAY, 1),
    "BQE": (calendars.LAST_BUSINESS_DAY, 3),
    "BYE": (calendars.LAST_BUSINESS_DAY, 12),
    "CBMS": (calendars.FIRST_BUSINESS_DAY, 1),
    "CBME": (calendars.LAST_BUSINESS_DAY, 1),
}
# Codes whose bins are labelled by their last day (inclusive). All others use their first day.
_LABELLED_BY_END = {"W", "ME", "QE", "YE", "BME", "BQE", "BYE"}
# Business hours run from 09:00 to 17:00.
_OPENING_HOUR, _WORKING_HOURS = 9, 8


@dataclass(frozen=True)
class FixedBins:
    """Bins of ``step`` microseconds, anchored at midnight on a recording's first day.

    ``in_days`` records whether the size was specified in days. This only matters across daylight
    saving transitions, where ``1D`` differs from ``24h``.
    """

    name: str
    step: int
    in_days: bool = False

    @property
    def cell(self) -> int:
        return math.gcd(self.step, DAY)

    @property
    def anchored(self) -> bool:
        return self.cell != self.step

    def index(self, time_col: str) -> Column:
        return to_micros(time_col)

    def origin(self, first_time_col: str) -> Column:
        return to_micros(F.to_date(first_time_col).cast("timestamp_ntz"))

    def label(self, position_col: str) -> Column:
        return from_micros(position_col)


@dataclass(frozen=True)
class CalendarBins:
    """Bins of ``step`` calendar periods, anchored at a recording's first period."""

    name: str
    step: int
    calendar: Calendar
    labelled_by_end: bool
    cell: int = DAY

    @property
    def anchored(self) -> bool:
        return self.step > 1

    def index(self, time_col: str) -> Column:
        return F.expr(self._period(time_col)) + (
            self.step - 1 if self.labelled_by_end else 0
        )

    def origin(self, first_time_col: str) -> Column:
        return F.expr(self._period(first_time_col))

    def label(self, position_col: str) -> Column:
        return F.expr(self.calendar.day_of(position_col)).cast("timestamp_ntz")

    def _period(self, time_col: str) -> str:
        if self.labelled_by_end:
            day_before = f"date_sub(date({time_col}), 1)"
            return f"({self.calendar.number_of(day_before)} + 1)"
        return self.calendar.number_of(f"date({time_col})")


@dataclass(frozen=True)
class BusinessHourBins:
    """Bins of ``step`` business hours, anchored at the start of a recording's first business day.

    Timestamps at night or on weekends are assigned to the preceding business hour.
    """

    name: str
    step: int
    cell: int = HOUR

    @property
    def anchored(self) -> bool:
        return _WORKING_HOURS % self.step > 0

    def index(self, time_col: str) -> Column:
        day = calendars.BusinessDaily().number_of(f"date({time_col})")
        last_hour = _WORKING_HOURS - 1
        hour = f"if(weekday({time_col}) < 5, hour({time_col}) - {_OPENING_HOUR}, {last_hour})"
        return F.expr(
            f"{_WORKING_HOURS} * {day} + least(greatest({hour}, -1), {last_hour})"
        )

    def origin(self, first_time_col: str) -> Column:
        return floor_to(self.index(first_time_col), _WORKING_HOURS)

    def label(self, position_col: str) -> Column:
        day = F.expr(
            calendars.BusinessDaily().day_of(
                f"floor({position_col} / {_WORKING_HOURS})"
            )
        )
        hours = F.pmod(position_col, F.lit(_WORKING_HOURS)) + _OPENING_HOUR
        return F.timestamp_add("HOUR", hours, day.cast("timestamp_ntz"))


Bins = FixedBins | CalendarBins | BusinessHourBins


def parse_binsize(binsize: str) -> Bins:
    """Parse a bin size, raising ``ValueError`` if it is empty, unknown or not positive."""
    offset = _parse_offset(binsize)
    if isinstance(offset, offsets.Tick):
        if offset.nanos % 1000:
            raise ValueError(
                f"Bin size {binsize!r} is not a whole number of microseconds"
            )
        return FixedBins(binsize, offset.nanos // 1000, isinstance(offset, offsets.Day))
    code = offset.rule_code.partition("-")[0]
    if code in ("bh", "cbh"):
        return BusinessHourBins(binsize, offset.n)
    return CalendarBins(
        binsize, offset.n, _calendar_for_offset(code, offset), code in _LABELLED_BY_END
    )


def clock_width(binsize: str) -> int:
    """Return the bin width in microseconds. It must divide a day so all recordings share a grid."""
    bins = parse_binsize(binsize)
    if not isinstance(bins, FixedBins) or bins.anchored:
        raise ValueError(f"Bin size {binsize!r} does not divide a day")
    return bins.step


def _parse_offset(binsize: str) -> offsets.BaseOffset:
    if not isinstance(binsize, str) or not binsize.strip():
        raise ValueError("Bin size is empty; give one such as '3T' or '30S'")
    try:
        with warnings.catch_warnings(action="ignore", category=FutureWarning):
            offset = to_offset(binsize)
    except ValueError as error:
        raise ValueError(f"Bin size {binsize!r} is unknown") from error
    if offset.n <= 0:
        raise ValueError(f"Bin size {binsize!r} is not positive")
    return offset


def _calendar_for_offset(code: str, offset: offsets.BaseOffset) -> Calendar:
    if code in _MONTH_BASED:
        day_rule, period_months = _MONTH_BASED[code]
        anchor_month = offset.kwds.get("startingMonth") or offset.kwds.get("month", 1)
        return Monthly((day_rule,), period_months, anchor_month)
    match code:
        case "W":
            return calendars.Weekly(offset.weekday)
        case "B" | "C":
            return calendars.BusinessDaily()
        case "SMS":
            return Monthly(
                (calendars.FIRST_DAY, calendars.day_of_month(offset.day_of_month))
            )
        case "SME":
            return Monthly(
                (calendars.day_of_month(offset.day_of_month), calendars.LAST_DAY)
            )
        case "WOM":
            return Monthly((calendars.nth_weekday(offset.week, offset.weekday),))
    raise ValueError(f"Bin size {offset.freqstr!r} is not supported")
