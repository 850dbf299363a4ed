"""Spark SQL expressions for calendars of recurring dates, such as month ends.

A calendar indexes its dates consecutively. ``day_of(index)`` is the date at ``index``, and
``number_of(day)`` is the index of the last such date on or before ``day``. Because both directions
are expressions, calendar bins can be grouped and gap-filled like any other integer sequence.
"""

from dataclasses import dataclass
from typing import Protocol

# SQL templates that select one day of a month; {0} is the month's first day. Monday is weekday 0.
FIRST_DAY = "{0}"
LAST_DAY = "last_day({0})"
FIRST_BUSINESS_DAY = "if(weekday({0}) < 5, {0}, next_day({0}, 'MON'))"
LAST_BUSINESS_DAY = "date_sub(last_day({0}), greatest(weekday(last_day({0})) - 4, 0))"

_REFERENCE_MONDAY = "DATE '1970-01-05'"


def day_of_month(day: int) -> str:
    """Return the SQL template for a fixed day of the month."""
    return f"date_add({{0}}, {day - 1})"


def nth_weekday(week: int, weekday: int) -> str:
    """Return the SQL template for the nth weekday, e.g. the third Friday. ``week`` is 0-based."""
    return f"date_add({{0}}, pmod({weekday} - weekday({{0}}), 7) + {7 * week})"


class Calendar(Protocol):
    """Mapping between dates and indices. Both methods take and return SQL expressions."""

    def day_of(self, index: str) -> str: ...

    def number_of(self, day: str) -> str: ...


@dataclass(frozen=True)
class Weekly:
    """Calendar with one fixed weekday per week."""

    weekday: int

    def day_of(self, index: str) -> str:
        return f"date_add({_REFERENCE_MONDAY}, int(7 * {index} + {self.weekday}))"

    def number_of(self, day: str) -> str:
        return f"floor((datediff({day}, {_REFERENCE_MONDAY}) - {self.weekday}) / 7)"


@dataclass(frozen=True)
class BusinessDaily:
    """Calendar of Monday to Friday. Holidays are not taken into account."""

    def day_of(self, index: str) -> str:
        return f"date_add({_REFERENCE_MONDAY}, int(7 * floor({index} / 5) + pmod({index}, 5)))"

    def number_of(self, day: str) -> str:
        return f"(5 * floor(datediff({day}, {_REFERENCE_MONDAY}) / 7) + least(weekday({day}), 4))"


@dataclass(frozen=True)
class Monthly:
    """Calendar that repeats at intervals of ``every`` months, anchored at ``month``.

    ``picks`` holds the SQL templates that select days of the month, in ascending date order.
    """

    picks: tuple[str, ...]
    every: int = 1
    month: int = 1

    def day_of(self, index: str) -> str:
        count = len(self.picks)
        days = self._days(f"floor({index} / {count})")
        return f"array({', '.join(days)})[int(pmod({index}, {count}))]"

    def number_of(self, day: str) -> str:
        cycle = f"floor((12 * (year({day}) - 1970) + month({day}) - {self.month}) / {self.every})"
        elapsed_count = " + ".join(
            f"int({day} >= {anchor})" for anchor in self._days(cycle)
        )
        return f"({len(self.picks)} * {cycle} + {elapsed_count} - 1)"

    def _days(self, cycle: str) -> list[str]:
        month_start = (
            f"add_months(DATE '1970-{self.month:02}-01', int({self.every} * {cycle}))"
        )
        return [template.format(month_start) for template in self.picks]
