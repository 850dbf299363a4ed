"""Estimate each device's gain and offset errors from stationary periods (van Hees et al., 2014).

At rest a sensor measures only gravity, so calibrated readings should lie on the unit sphere. Their
squared norm is linear in seven terms of the raw reading. Spark therefore aggregates each recording
to the 7 x 7 moment matrix of those terms, which is a sufficient statistic for the fit.
"""

from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.analysis.wear import is_still
from motionmill.functions.arrays import to_matrix
from motionmill.functions.magnitude import norm
from motionmill.operators.epochs import group_by_epoch
from motionmill.operators.lookup import Lookup
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.schema import AXES, RECORDING_KEYS
from motionmill.sources.study import read_table
from motionmill.workspace import materialise

IDENTITY_CALIBRATION = {f"gain_{a}": 1.0 for a in "xyz"} | {
    f"offset_{a}": 0.0 for a in "xyz"
}
MAX_CORRECTION = 0.2
MIN_POINTS = 20
# A fit requires stationary points beyond this value, in g, in both directions on every axis.
MIN_AXIS_EXTENT = 0.3

_DESIGN_TERMS = ("ax * ax", "ay * ay", "az * az", "ax", "ay", "az", "1")
_CORRECTED_AXES = {f"a{a}": f"(gain_{a} * a{a} + offset_{a})" for a in "xyz"}
_CORRECTED_NORM = (
    f"sqrt({' + '.join(f'{axis} * {axis}' for axis in _CORRECTED_AXES.values())})"
)
_SOLVER_ITERATIONS = 200


def find_stationary_points(samples: DataFrame) -> DataFrame:
    """Return the mean reading of each stationary 10-minute epoch with a magnitude near 1 g."""
    epochs = group_by_epoch(filter_usable_samples(samples), "10min").agg(
        *(F.avg(axis).alias(axis) for axis in AXES), is_still(3).alias("is_still")
    )
    return epochs.where(F.col("is_still") & norm().between(0.9, 1.1)).drop("is_still")


def fit_calibration(samples: DataFrame) -> DataFrame:
    """Fit gains and offsets per recording, with the RMS error from 1 g before and after.

    A recording with too few stationary points or insufficient axis coverage is not fitted and gets
    the identity calibration.
    """
    points = materialise(find_stationary_points(samples))
    initial_fit = _fit_stationary_points(points.withColumn("weight", F.lit(1.0)))
    # These weights convert residuals in the squared norm into residuals in the norm itself.
    weight = F.expr(f"1 / ({_CORRECTED_NORM} * ({_CORRECTED_NORM} + 1))")
    refined_fit = _fit_stationary_points(
        initial_fit.join(points).withColumn("weight", weight)
    )
    errors = (
        refined_fit.join(points)
        .groupBy(*RECORDING_KEYS, "is_fitted", *IDENTITY_CALIBRATION)
        .agg(
            F.count("*").alias("n_points"),
            F.sqrt(F.avg((norm() - 1) ** 2)).alias("error_before"),
            F.expr(f"sqrt(avg(pow({_CORRECTED_NORM} - 1, 2))) AS error"),
        )
    )
    return errors.selectExpr(
        *RECORDING_KEYS,
        "n_points",
        "is_fitted",
        "error_before",
        "least(error, error_before) AS error_after",
        *(
            f"if(error < error_before, {name}, {default}) AS {name}"
            for name, default in IDENTITY_CALIBRATION.items()
        ),
    )


def apply_calibration(samples: DataFrame, calibration: DataFrame) -> DataFrame:
    """Apply gains and offsets to the axes of the recordings listed in ``calibration``."""
    lookup = Lookup(
        calibration.select(*RECORDING_KEYS, *IDENTITY_CALIBRATION), RECORDING_KEYS
    )
    corrected_axes = {
        axis: F.expr(sql_expr) for axis, sql_expr in _CORRECTED_AXES.items()
    }
    joined = lookup.join(samples, "left").fillna(IDENTITY_CALIBRATION)
    return joined.withColumns(corrected_axes).drop(*IDENTITY_CALIBRATION)


def _fit_stationary_points(points: DataFrame) -> Lookup:
    moment_exprs = (
        f"avg(weight * {a} * {b})"
        for a, b in combinations_with_replacement(_DESIGN_TERMS, 2)
    )
    axis_extents = ", ".join(f"max({axis}), -min({axis})" for axis in AXES)
    moments = points.groupBy(*RECORDING_KEYS).agg(
        F.expr(
            f"count(*) >= {MIN_POINTS} AND least({axis_extents}) > {MIN_AXIS_EXTENT}d AS is_fitted"
        ),
        F.expr(f"array({', '.join(moment_exprs)}) AS moments"),
    )
    solve_udf = F.arrow_udf(
        _solve_calibration, ", ".join(f"{name} double" for name in IDENTITY_CALIBRATION)
    )
    fits = materialise(moments.withColumn("fit", solve_udf("moments", "is_fitted")))
    return Lookup(fits.select(*RECORDING_KEYS, "is_fitted", "fit.*"), RECORDING_KEYS)


def _solve_calibration(moments: pa.Array, is_fitted: pa.Array) -> pa.Array:
    """Solve for a batch of recordings' gains and offsets by box-constrained Levenberg-Marquardt."""
    gram = np.zeros((len(moments), 7, 7))
    rows, columns = np.triu_indices(7)
    gram[:, rows, columns] = gram[:, columns, rows] = to_matrix(moments)
    params = np.tile(list(IDENTITY_CALIBRATION.values()), (len(gram), 1))
    max_correction = MAX_CORRECTION * is_fitted.to_numpy(zero_copy_only=False)[:, None]
    lower_bounds = params - max_correction
    upper_bounds = params + max_correction

    def coefficients(params: np.ndarray) -> np.ndarray:
        gain, offset = params[:, :3], params[:, 3:]
        return np.c_[gain**2, 2 * gain * offset, (offset**2).sum(axis=1) - 1]

    def cost(params: np.ndarray) -> np.ndarray:
        return np.einsum(
            "ni,nij,nj->n", coefficients(params), gram, coefficients(params)
        )

    damping = np.full(len(gram), 1e-4)
    for _ in range(_SOLVER_ITERATIONS):
        # The coefficients are quadratic, so central differences give their exact derivatives.
        jacobian = np.stack(
            [
                coefficients(params + h) - coefficients(params - h)
                for h in np.eye(6) / 2
            ],
            1,
        )
        gradient = np.einsum("npi,nij,nj->np", jacobian, gram, coefficients(params))
        is_free = np.where(gradient > 0, params > lower_bounds, params < upper_bounds)
        jacobian *= is_free[:, :, None]
        hessian = jacobian @ gram @ jacobian.mT + damping[:, None, None] * np.eye(6)
        step = np.linalg.solve(hessian, (gradient * is_free)[:, :, None])[:, :, 0]
        trial_params = np.clip(params - step, lower_bounds, upper_bounds)
        is_better = cost(trial_params) < cost(params)
        params[is_better] = trial_params[is_better]
        damping = np.clip(damping * np.where(is_better, 0.3, 4.0), 1e-12, 1e6)
    return pa.StructArray.from_arrays(list(params.T), names=list(IDENTITY_CALIBRATION))


def auto_calibration(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit each logger's gains and offsets. Subtracting 1 g is only valid after calibration."""
    return fit_calibration(read_table(spark, study_dir, "logger_samples"))
