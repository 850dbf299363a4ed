"""Mergeable quantile sketches with a relative error bound (DDSketch; Masson et al., VLDB 2019).

A sketch is a set of ``bucket, count`` rows over logarithmic buckets. Merging sums the counts, which
is lossless and order-independent, so stored sketches of several crawls give the same quantiles as
one pass over all of them. A sketch of values up to a billion has under 2,000 rows.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
# Values below about 1e-6 are treated as zero.
_ZERO_BUCKET = math.floor(math.log(1e-6, _GAMMA))


def build_sketch(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a sketch of the non-negative ``value`` column per ``keys``, skipping nulls."""
    bucket = F.greatest(F.ceil(F.log(_GAMMA, "value")), F.lit(_ZERO_BUCKET))
    return df.where("value IS NOT NULL").groupBy(*keys, bucket.alias("bucket")).count()


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge all sketches with the same ``keys``."""
    return sketches.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Merge per ``keys`` and return ``count`` and a quantile column per ``probabilities`` entry."""
    window = Window.partitionBy(*keys)
    cumulative_fraction = F.sum("count").over(window.orderBy("bucket")) / F.sum(
        "count"
    ).over(window)
    bucket_midpoint = F.pow(F.lit(_GAMMA), "bucket") * (1 - RELATIVE_ERROR)
    value = F.when(F.col("bucket") > _ZERO_BUCKET, bucket_midpoint).otherwise(0.0)
    quantile_columns = [
        F.min(F.when(F.col("reached") >= probability, value)).alias(name)
        for name, probability in probabilities.items()
    ]
    merged = merge(sketches, keys).withColumn("reached", cumulative_fraction)
    return merged.groupBy(*keys).agg(F.sum("count").alias("count"), *quantile_columns)
