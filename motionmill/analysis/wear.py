"""Non-wear detection and imputation of missing epochs.

An unworn device shows less variance than one on a sleeping subject. The detection rule follows
van Hees et al. (2013).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from motionmill.functions.bins import clock_width
from motionmill.functions.clock import (
    DAY,
    MINUTE,
    bin_start,
    floor_to,
    from_micros,
    int_div,
    to_micros,
)
from motionmill.functions.magnitude import finite_or_null, svm
from motionmill.functions.sums import means_from_sums, sum_names, sums
from motionmill.operators.epochs import (
    as_epoch_start,
    with_epoch_bounds,
    binsize_of,
    group_by_epoch,
    drop_empty_epochs,
    compute_svm_epochs,
    get_bin_width,
)
from motionmill.operators.gaps import fill_gaps
from motionmill.operators.lookup import Lookup
from motionmill.operators.magnitude import filter_usable_samples
from motionmill.operators.ordering import with_range_window
from motionmill.operators.runs import merge_periods
from motionmill.schema import AXES, RECORDING_KEYS, require_timestamp_ntz
from motionmill.session import get_shuffle_partitions
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, stage

# Standard deviation, in g, of a stationary sensor.
NOISE_FLOOR = 0.013

_BIN_MINUTES = 30
_MIN_STILL_SAMPLES = 5
# Maximum number of epochs packed into one shuffle row, for non-empty and empty epochs respectively.
_EPOCHS_PER_STRIP, _SLOTS_PER_STRETCH = 10, 60


def is_still(min_samples: int) -> Column:
    """Return an aggregate: true if a group has enough samples and all axes are at noise level."""
    max_stddev = F.greatest(*(F.stddev_pop(axis) for axis in AXES))
    return (F.count("*") >= min_samples) & (max_stddev < NOISE_FLOOR)


def classify_wear_bins(samples: DataFrame) -> DataFrame:
    """Return the non-empty 30-minute bins with ``svm`` and ``is_worn``.

    Two or more consecutive still bins are classified as non-wear.
    """
    bins = _aggregate_half_hours(samples, [])
    width = get_bin_width(bins)

    def wear_columns(window: WindowSpec) -> dict:
        still_count = F.count_if("is_still").over(window.rangeBetween(-width, width))
        return {"is_worn": ~F.col("is_still") | (still_count < 2)}

    flagged = with_range_window(bins, "epoch_start", width, width, wear_columns)
    return flagged.select(
        *RECORDING_KEYS, "epoch_start", *means_from_sums(["svm"]), "is_worn"
    )


def worn_epochs(samples: DataFrame, binsize: str = "3min") -> DataFrame:
    """Compute mean ``svm`` per epoch within worn bins (see :func:`classify_wear_bins`) in one scan.

    Adjacent epochs are packed into one row (a ``strip``) for the shuffle. Each row carries per-axis
    sums and sums of squares, which are combined to compute the variance of its 30-minute bin.
    """
    usable = filter_usable_samples(samples)
    bin_width = _BIN_MINUTES * MINUTE
    epoch_width = clock_width(binsize)
    require_timestamp_ntz(usable, "sample_time")
    if bin_width % epoch_width:
        raise ValueError(f"Epochs of {binsize} do not divide {_BIN_MINUTES} minutes")
    n_slots = max(
        n for n in range(1, _EPOCHS_PER_STRIP + 1) if bin_width % (n * epoch_width) == 0
    )
    slot = int_div(
        F.pmod(to_micros("sample_time"), F.lit(n_slots * epoch_width)), epoch_width
    )
    means = (F.avg(F.when(F.col("slot") == n, F.col("svm"))) for n in range(n_slots))
    slotted = usable.withColumns({"slot": slot, "svm": svm()})
    packed = slotted.groupBy(
        *RECORDING_KEYS, bin_start("sample_time", n_slots * epoch_width).alias("strip")
    ).agg(
        F.array(*means).alias("means"),
        F.count("*").alias("n_samples"),
        F.expr("bit_or(shiftleft(1, int(slot))) AS occupied"),
        *(F.sum(axis).alias(f"{axis}_sum") for axis in AXES),
        *(F.sum(F.col(axis) * F.col(axis)).alias(f"{axis}_squares") for axis in AXES),
    )

    def is_bin_still(bin_window: WindowSpec) -> Column:
        count = F.sum("n_samples").over(bin_window)

        def mean(name: str) -> Column:
            return F.sum(name).over(bin_window) / count

        variances = (
            mean(f"{axis}_squares") - mean(f"{axis}_sum") ** 2 for axis in AXES
        )
        is_noise = F.greatest(*variances) < NOISE_FLOOR**2
        return (F.zeroifnull(count) >= _MIN_STILL_SAMPLES) & is_noise

    def wear_columns(window: WindowSpec) -> dict:
        prev_still, curr_still, next_still = (
            is_bin_still(window.rangeBetween(offset, offset))
            for offset in (-bin_width, 0, bin_width)
        )
        return {"is_worn": ~(curr_still & (prev_still | next_still))}

    binned = packed.withColumn("wear_bin", bin_start("strip", bin_width))
    worn = with_range_window(
        binned, "wear_bin", epoch_width, bin_width, wear_columns
    ).where("is_worn")
    epochs = worn.select("*", F.posexplode("means").alias("slot", "svm"))
    start = as_epoch_start(
        from_micros(to_micros("strip") + F.expr(f"slot * {epoch_width}L")), binsize
    )
    return epochs.where("getbit(occupied, slot) = 1").select(
        *RECORDING_KEYS, start, "svm"
    )


def find_nonwear(samples: DataFrame, channels: Sequence[str] = ()) -> DataFrame:
    """Find runs of two or more still 30-minute bins, with their mean ``svm`` and ``channels``."""
    still_bins = (
        _aggregate_half_hours(samples, channels)
        .where("is_still")
        .withColumn("n_bins", F.lit(1))
    )
    value_cols = ["svm", *channels]
    aggregations = dict.fromkeys(["n_bins", "n_samples", *sum_names(value_cols)], F.sum)
    return (
        merge_periods(
            with_epoch_bounds(still_bins), 0, aggregations, get_bin_width(still_bins)
        )
        .where("n_bins >= 2")
        .select(
            *RECORDING_KEYS,
            "start_time",
            "end_time",
            "n_samples",
            *means_from_sums(value_cols),
        )
    )


def summarise_wear(bins: DataFrame) -> DataFrame:
    """Compute each recording's adjusted and unadjusted activity from :func:`classify_wear_bins`.

    ``adjusted_svm`` excludes non-wear time and weights each hour of the day equally, so that
    removing the device at night does not inflate a subject's activity level.
    """
    hourly_stats = bins.groupBy(*RECORDING_KEYS, F.hour("epoch_start")).agg(
        F.expr("count_if(is_worn) AS worn"),
        F.expr("count(*) AS occupied"),
        F.expr("avg(if(is_worn, svm, NULL)) AS worn_svm"),
        F.expr("sum(svm) AS total_svm"),
    )
    return hourly_stats.groupBy(*RECORDING_KEYS).agg(
        F.expr(f"{_BIN_MINUTES} * sum(worn) AS worn_minutes"),
        F.expr(f"{_BIN_MINUTES} * sum(occupied - worn) AS unworn_minutes"),
        F.expr("int(count(worn_svm)) AS hours_covered"),
        F.expr("avg(worn_svm) AS adjusted_svm"),
        F.expr("sum(total_svm) / sum(occupied) AS unadjusted_svm"),
    )


def impute_gaps(epochs: DataFrame, empty_days: bool = True) -> DataFrame:
    """Impute each empty epoch with the mean for that time of day on the recording's other days.

    ``basis`` is ``observed``, ``time_of_day``, or ``recording_mean`` if that time of day was never
    observed. Imputed values are never used to impute others. If ``empty_days`` is false, days with
    no observed epochs are omitted.
    """
    time_of_day = F.pmod("at", F.lit(DAY)).alias("time_of_day")
    start_micros = to_micros("epoch_start").alias("at")
    observed = stage(
        drop_empty_epochs(epochs).select(*RECORDING_KEYS, start_micros, "svm"),
        "observed-epochs",
    )
    recording_means = materialise(
        observed.groupBy(*RECORDING_KEYS).agg(
            F.avg(finite_or_null("svm")).alias("overall_svm")
        )
    )
    if empty_days:
        time_of_day_means = observed.groupBy(*RECORDING_KEYS, time_of_day).agg(
            F.avg(finite_or_null("svm")).alias("usual_svm")
        )
        series = fill_gaps(
            observed, RECORDING_KEYS, "at", get_bin_width(epochs)
        ).select("*", time_of_day)
        series = Lookup(
            materialise(time_of_day_means), [*RECORDING_KEYS, "time_of_day"]
        ).join(series, "left")
    else:
        series = _fill_days(observed, get_bin_width(epochs))
    basis = """
        CASE WHEN svm IS NOT NULL THEN 'observed'
             WHEN usual_svm IS NOT NULL THEN 'time_of_day'
             ELSE 'recording_mean' END
    """
    return (
        Lookup(recording_means, RECORDING_KEYS)
        .join(series)
        .select(
            *RECORDING_KEYS,
            as_epoch_start(from_micros("at"), binsize_of(epochs)),
            F.coalesce("svm", "usual_svm", "overall_svm").alias("svm"),
            F.expr(basis).alias("basis"),
        )
    )


def _fill_days(observed: DataFrame, width: int) -> DataFrame:
    """Add the missing epochs of each day with data, between a recording's first and last epoch.

    Every row gets ``usual_svm``, the mean for its time of day. One shuffle co-locates the same
    time-of-day bucket (``stretch``) across all days, and the buckets are exploded into epochs only
    after that shuffle.
    """
    day = floor_to("at", DAY).alias("day")
    recording_window = Window.partitionBy(*RECORDING_KEYS)
    days = observed.groupBy(*RECORDING_KEYS, day).agg(
        F.min("at").alias("first"), F.max("at").alias("last")
    )
    first_epoch = F.greatest("day", F.min("first").over(recording_window))
    last_epoch = F.least(
        F.col("day") + DAY - width, F.max("last").over(recording_window)
    )
    bucket_width = _SLOTS_PER_STRETCH * width
    time_of_day = F.pmod("at", F.lit(DAY))
    buckets = (
        days.withColumns({"first": first_epoch, "last": last_epoch})
        .withColumn("start", F.explode(F.sequence("day", "last", F.lit(bucket_width))))
        .withColumn("at", F.greatest("start", "first"))
        .withColumn("until", F.least(F.col("start") + bucket_width - width, "last"))
        .where("at <= until")
        .select(*RECORDING_KEYS, "at", "until")
    )
    slots = (
        observed.unionByName(buckets, allowMissingColumns=True)
        .withColumn("stretch", int_div(time_of_day, bucket_width))
        .repartition(get_shuffle_partitions(observed), *RECORDING_KEYS, "stretch")
        .withColumn(
            "at", F.explode(F.sequence("at", F.nvl("until", "at"), F.lit(width)))
        )
        .select(
            *RECORDING_KEYS, "stretch", time_of_day.alias("time_of_day"), "at", "svm"
        )
    )
    time_of_day_window = Window.partitionBy(*RECORDING_KEYS, "stretch", "time_of_day")
    time_of_day_window = time_of_day_window.orderBy("at", F.asc_nulls_last("svm"))
    all_days = time_of_day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_empty = ~F.lag("at").over(time_of_day_window).eqNullSafe(F.col("at"))
    window_cols = {
        "usual_svm": F.avg(finite_or_null("svm")).over(all_days),
        "is_empty": is_empty,
    }
    return slots.withColumns(window_cols).where("svm IS NOT NULL OR is_empty")


def _aggregate_half_hours(samples: DataFrame, channels: Sequence[str]) -> DataFrame:
    rows = filter_usable_samples(samples).withColumn("svm", svm())
    return group_by_epoch(rows, f"{_BIN_MINUTES}min").agg(
        F.count("*").alias("n_samples"),
        is_still(_MIN_STILL_SAMPLES).alias("is_still"),
        *sums(["svm", *channels]),
    )


def nonwear_periods(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report each logger's non-wear periods, with the mean temperature to help confirm them."""
    return find_nonwear(read_table(spark, study_dir, "logger_samples"), ["temperature"])


def wear_adjusted_activity(spark: SparkSession, study_dir: str) -> DataFrame:
    """Report the activity level of each logger recording, adjusted for wear time."""
    return summarise_wear(
        classify_wear_bins(read_table(spark, study_dir, "logger_samples"))
    )


def epoch_gap_imputation(spark: SparkSession, study_dir: str) -> DataFrame:
    """Return a gap-filled series of 30-minute epochs for each logger recording."""
    return impute_gaps(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"), "30min")
    )
