"""Apply revisions (inserts, updates and deletes) to stored samples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.magnitude import svm
from motionmill.operators.lookup import Lookup
from motionmill.schema import AXES, RECORDING_KEYS, require_columns
from motionmill.sources.batches import append_batch, init_table, read_batches
from motionmill.sources.files import exists
from motionmill.sources.skipping import prune_to_ranges, get_recording_ranges
from motionmill.sources.study import read_table
from motionmill.workspace import new_scratch_path

_SAMPLE_KEYS = [*RECORDING_KEYS, "sample_idx"]
_READING_COLUMNS = ["sample_time", *AXES]


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each sample, breaking ties by highest ``revision_id``."""
    sort_columns = ["revised_at", "revision_id", "is_deleted", *_READING_COLUMNS]
    require_columns(revisions, [*_SAMPLE_KEYS, *sort_columns], "revisions")
    latest_revisions = revisions.groupBy(*_SAMPLE_KEYS).agg(
        F.max(F.struct(*sort_columns)).alias("winner")
    )
    return latest_revisions.select(*_SAMPLE_KEYS, "winner.*")


def apply_revisions(samples: DataFrame, revisions: DataFrame) -> DataFrame:
    """Upsert or delete each revised sample according to its latest revision."""
    latest_revisions = get_latest_revisions(revisions)
    unchanged = Lookup(latest_revisions.select(*_SAMPLE_KEYS), _SAMPLE_KEYS).join(
        samples, "anti"
    )
    return unchanged.unionByName(
        _get_upserted_samples(latest_revisions), allowMissingColumns=True
    )


class SampleStore:
    """A merge-on-read sample table that accepts out-of-order revisions.

    Samples and revisions are both append-only, and revisions are applied at read time, so a
    late-arriving older revision cannot overwrite a newer one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._samples = f"{path}/samples"
        self._revisions = f"{path}/revisions"
        self._reports = f"{path}/reports"

    def load(self, samples: DataFrame, batch_id: str) -> None:
        """Append samples, which must not be in the store yet. Idempotent per ``batch_id``."""
        append_batch(samples, self._samples, batch_id)

    def merge(self, revisions: DataFrame, batch_id: str) -> DataFrame:
        """Apply ``revisions`` and return a change log of each revised sample's old and new state.

        The change log is written first, so rerunning a ``batch_id`` returns the same log.
        """
        revised_keys = Lookup(revisions.select(*_SAMPLE_KEYS), _SAMPLE_KEYS)
        stored_revisions = read_batches(
            self._spark, self._revisions, init_table(revisions, self._revisions)
        )
        history = revised_keys.join(stored_revisions, "semi")
        samples = read_batches(self._spark, self._samples)
        ranges = get_recording_ranges(revisions, "sample_idx")
        base_samples = revised_keys.join(
            prune_to_ranges(samples, "sample_idx", ranges), "semi"
        )
        latest_revisions = get_latest_revisions(history.unionByName(revisions))
        change_log = _build_change_log(
            apply_revisions(base_samples, history), latest_revisions
        )
        change_log = append_batch(change_log, self._reports, batch_id)
        append_batch(revisions, self._revisions, batch_id)
        return change_log

    def read(self) -> DataFrame:
        """Return a snapshot of the current samples, unaffected by later writes."""
        samples = read_batches(self._spark, self._samples)
        if not exists(self._spark, self._reports):
            return samples
        return apply_revisions(samples, read_batches(self._spark, self._revisions))


def _get_upserted_samples(latest_revisions: DataFrame) -> DataFrame:
    return latest_revisions.where("NOT is_deleted").select(
        *_SAMPLE_KEYS, *_READING_COLUMNS
    )


def _build_change_log(
    previous_samples: DataFrame, latest_revisions: DataFrame
) -> DataFrame:
    old_values = previous_samples.select(
        *_SAMPLE_KEYS,
        F.lit(True).alias("existed"),
        F.col("sample_time").alias("old_time"),
        svm().alias("old_svm"),
    )
    outcome_expr = """
        CASE WHEN existed THEN if(is_deleted, 'deleted', 'updated')
             ELSE if(is_deleted, 'ignored', 'inserted') END
    """
    is_upsert = ~F.col("is_deleted")
    return latest_revisions.join(old_values, _SAMPLE_KEYS, "left").select(
        *_SAMPLE_KEYS,
        "revision_id",
        F.expr(outcome_expr).alias("outcome"),
        "old_time",
        F.when(is_upsert, F.col("sample_time")).alias("new_time"),
        "old_svm",
        F.when(is_upsert, svm()).alias("new_svm"),
    )


def sample_revision_merge(spark: SparkSession, study_dir: str) -> DataFrame:
    """Load the high-rate samples, merge their revisions and return the change log."""
    store = SampleStore(spark, new_scratch_path(spark, "sample-store"))
    store.load(read_table(spark, study_dir, "accel_samples"), "first-load")
    return store.merge(read_table(spark, study_dir, "sample_revisions"), "revisions")
