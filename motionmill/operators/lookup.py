"""Skew-tolerant joins between a large DataFrame and a smaller lookup table."""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, FractionalType

from motionmill.session import get_broadcast_threshold, get_shuffle_partitions
from motionmill.workspace import materialise, stage

_SALTS_PER_TASK = 4


class Lookup:
    """A lookup table of scalar and array columns that is joined to larger DataFrames on ``join_keys``.

    Its size is estimated once. A small table is broadcast, which avoids shuffling the large side.
    Otherwise hot keys are salted in proportion to their row counts. The table is read more than
    once, so it should be materialised or cheap to recompute. The size estimate is skipped if the
    table's rows and columns are a subset of a broadcastable lookup, passed as ``subset_of``.
    """

    def __init__(
        self,
        table: DataFrame,
        join_keys: Sequence[str],
        subset_of: "Lookup | None" = None,
    ):
        self._table = table
        self._on = list(join_keys)
        is_known_small = subset_of is not None and subset_of._is_small
        self._is_small = is_known_small or _size_in_bytes(
            table
        ) <= get_broadcast_threshold(table)

    def join(
        self, df: DataFrame, how: str = "inner", condition: Column | None = None
    ) -> DataFrame:
        """Join ``df`` to the table (inner, left, semi or anti), with an optional extra ``condition``."""
        if self._is_small:
            return _join_lookup(df, F.broadcast(self._table), self._on, how, condition)
        salts_df = F.broadcast(_allocate_hot_key_salts(df, self._on))
        num_salts = F.coalesce("_salts", F.lit(1))
        salt = F.pmod(F.xxhash64(*_get_deterministic_columns(df)), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        df = df.join(salts_df, self._on, "left").select(
            *df.columns, salt.alias("_salt")
        )
        salted_table = self._table.join(salts_df, self._on, "left").withColumn(
            "_salt", all_salts
        )
        joined_df = _join_lookup(
            df, salted_table.hint("merge"), [*self._on, "_salt"], how, condition
        )
        return joined_df.drop("_salt", "_salts")


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregations: Mapping[str, Column],
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Add per-key aggregates to every row, without moving all of a key's rows to one task.

    ``df`` is staged first, unless the aggregates can be computed from a cheaper ``source_df``.
    """
    if source_df is None:
        df = source_df = stage(df, "groups")
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    summary_df = materialise(source_df.groupBy(*keys).agg(*agg_exprs))
    if not keys:
        return df.withColumns(
            {name: summary_df.select(name).scalar() for name in aggregations}
        )
    return Lookup(summary_df, keys).join(df)


def _size_in_bytes(table: DataFrame) -> int:
    size_exprs = [f"{8 * (len(table.columns) + 1)}L"]
    for name, dtype in table.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length(`{name}`), 0)")
        elif re.fullmatch(
            r"array<struct<(\w+:(int|bigint|double|boolean),?)+>>", dtype
        ):
            # Each struct takes one word per field, one for the null bitmap and one for its offset.
            size_exprs.append(
                f"16 + {8 * (dtype.count(':') + 2) + 1}L * nvl(array_size(`{name}`), 0)"
            )
        elif dtype.startswith("array"):
            # An 8-byte element takes at least two characters of JSON.
            size_exprs.append(f"coalesce(4L * octet_length(to_json(`{name}`)), 0)")
    return table.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _allocate_hot_key_salts(df: DataFrame, join_keys: list[str]) -> DataFrame:
    """Allocate a fixed salt budget by share of rows. Fewer hot keys than that budget are returned."""
    counts_df = df.groupBy(*join_keys).count()
    row_fraction = F.col("count") / counts_df.agg(F.sum("count")).scalar()
    num_salts = F.ceil(row_fraction * _SALTS_PER_TASK * get_shuffle_partitions(df))
    return materialise(
        counts_df.select(*join_keys, num_salts.alias("_salts")).where("_salts > 1")
    )


def _get_deterministic_columns(df: DataFrame) -> list[str]:
    """Return the columns that are guaranteed to hash to the same value when a task is retried."""
    atomic_fields = (
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return [
        field.name
        for field in atomic_fields
        if not isinstance(field.dataType, FractionalType)
    ]


def _join_lookup(
    df: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    how: str,
    extra_condition: Column | None,
) -> DataFrame:
    key_aliases = {name: f"_lookup_{name}" for name in join_keys}
    conditions = [F.col(name) == F.col(alias) for name, alias in key_aliases.items()]
    if extra_condition is not None:
        conditions.append(extra_condition)
    condition = reduce(lambda left, right: left & right, conditions)
    return df.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )
