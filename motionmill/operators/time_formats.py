"""Infer each recording's timestamp format from all of its timestamps.

``05/01/2024`` alone could be day-first or month-first, but one ``25/01/2024`` anywhere in the same
file resolves the ambiguity. Each timestamp yields a bitmask of the candidate formats that parse it.
The masks are combined map-side with ``bit_and``, so only one integer per recording and task is
shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from motionmill.functions.timetext import SITE_FORMATS, time_in_format

AUTO_DETECT = "detect"

TimeFormat = str | tuple[str, ...] | None


def get_candidate_formats(time_format: TimeFormat) -> tuple[str, ...]:
    """Return the formats to try: the given tuple, ``SITE_FORMATS`` for ``detect``, otherwise none."""
    if time_format == AUTO_DETECT:
        return tuple(SITE_FORMATS)
    return time_format if isinstance(time_format, tuple) else ()


def find_matching_formats(
    df: DataFrame, text_col: str, keys: Sequence[str], candidates: Sequence[str]
) -> DataFrame:
    """Return the ``time_formats`` that parse all of a key's timestamps, for each key that has any.

    ``format_no`` is the index of the first matching candidate. If none matches, the list is empty
    and ``format_no`` is null.
    """
    if not 0 < len(candidates) < 32:
        raise ValueError("Give 1 to 31 formats to decide between")
    valid_flags = (
        time_in_format(F.col(text_col), fmt).isNotNull().cast("int")
        for fmt in candidates
    )
    mask = sum(flag * (1 << bit) for bit, flag in enumerate(valid_flags))
    # A filter on ``text_col`` would be pushed down, re-evaluating its expression at every reference.
    combined_mask = F.bit_and(F.when(F.isnotnull(text_col), mask)).alias("_mask")
    masks_df = df.groupBy(*keys).agg(combined_mask).where("_mask IS NOT NULL")
    matches = [F.getbit("_mask", F.lit(bit)) == 1 for bit in range(len(candidates))]
    return masks_df.select(
        *keys,
        F.array_compact(F.array(*map(F.when, matches, candidates))).alias(
            "time_formats"
        ),
        F.coalesce(*map(F.when, matches, range(len(matches)))).alias("format_no"),
    )


def parse_time_by_format_no(text_col: str, candidates: Sequence[str]) -> Column:
    """Parse ``text_col`` using the candidate format indexed by the ``format_no`` column."""
    parsed_times = (time_in_format(F.col(text_col), fmt) for fmt in candidates)
    return F.coalesce(
        *(F.when(F.col("format_no") == i, time) for i, time in enumerate(parsed_times))
    )
