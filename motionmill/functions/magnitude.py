"""Column expressions over the three accelerometer axes, which are in g and include gravity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from motionmill.functions.clock import as_column

_NORM = "sqrt(double(ax) * ax + double(ay) * ay + double(az) * az)"


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, as_column(value))


def is_positive(value: Column | str) -> Column:
    """Return whether ``value`` is finite and greater than zero; never null."""
    return F.coalesce(finite_or_null(value) > 0, F.lit(False))


def has_axes() -> Column:
    """Return whether all three axes are finite; never null."""
    return F.expr("coalesce(abs(ax) + abs(ay) + abs(az) < double('inf'), false)")


def norm() -> Column:
    """Return the Euclidean norm of the acceleration vector."""
    return F.expr(_NORM)


def svm() -> Column:
    """Return the signal vector magnitude: the norm minus 1 g of gravity, clamped at zero.

    Also known as ENMO (van Hees et al., PLoS ONE 8(4), 2013). The result is null if an axis is
    missing. ``greatest`` alone would ignore the null and report the wearer as at rest.
    """
    return F.expr(
        f"CASE WHEN {_NORM} < double('inf') THEN greatest({_NORM} - 1, 0d) END"
    )


def tilt_degrees() -> Column:
    """Return the vector's angle above the x-y plane, from -90 to 90; 0 for a zero vector."""
    return F.expr("degrees(atan2(az, sqrt(ax * ax + ay * ay)))")
