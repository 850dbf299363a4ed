"""Partial aggregates (sums and counts) for computing means.

Unlike means, sums and counts can be merged. Coarser bins, late-arriving data and streams are all
aggregated from these partial results without rereading any samples.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionmill.functions.magnitude import finite_or_null


def sum_names(value_cols: Sequence[str]) -> list[str]:
    """Return the names ``<name>_sum`` and ``<name>_count`` for each column."""
    return [f"{name}_{suffix}" for name in value_cols for suffix in ("sum", "count")]


def sums(value_cols: Sequence[str]) -> list[Column]:
    """Return aggregate expressions for the sum and count of each column's finite values."""
    finite_cols = [finite_or_null(F.col(name).cast("double")) for name in value_cols]
    agg_exprs = [
        agg_func(column) for column in finite_cols for agg_func in (F.sum, F.count)
    ]
    return [expr.alias(name) for expr, name in zip(agg_exprs, sum_names(value_cols))]


def merge_sums(value_cols: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that merge partial results from :func:`sums`."""
    return [F.sum(name).alias(name) for name in sum_names(value_cols)]


def means_from_sums(value_cols: Sequence[str]) -> list[Column]:
    """Compute means from the output of :func:`sums`; null where the count is zero."""
    return [
        F.try_divide(f"{name}_sum", f"{name}_count").alias(name) for name in value_cols
    ]
