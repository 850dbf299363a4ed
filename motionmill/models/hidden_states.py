"""Unsupervised learning of rest and activity states with a hidden Markov model (HMM).

Each epoch's ``svm`` is discretised into one of 16 levels. Baum-Welch training (Rabiner, 1989) runs
one Spark job per iteration: tasks compute expected counts for their days, and Spark sums them.
Empty bins are missing observations, so they neither count as rest nor split the sequence.

Days are processed in parallel, but the result equals a single pass over the whole recording: each
day is reduced to a small transfer matrix, and a scan over those gives its exact boundary vectors.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionmill.functions.arrays import to_list_array, to_matrix
from motionmill.functions.clock import DAY, HOUR, from_micros, int_div, to_micros
from motionmill.operators.epochs import (
    drop_empty_epochs,
    compute_svm_epochs,
    get_bin_width,
)
from motionmill.schema import RECORDING_KEYS
from motionmill.sources.study import read_table
from motionmill.workspace import materialise, new_scratch_path, write_table

logger = logging.getLogger("motionmill")

STATES = ("rest", "light", "active")

# Level 0 covers values that could be noise or calibration error. Other levels span half an octave.
_FIRST_LEVEL_SVM = 0.02
_LEVELS = 16
_BINS_PER_SLICE = 1 << 19


@dataclass(frozen=True)
class StateModel:
    """HMM parameters. Row ``i`` holds the transition and emission probabilities of state ``i``."""

    transitions: np.ndarray
    emissions: np.ndarray

    def long_run_shares(self) -> np.ndarray:
        """Return the stationary distribution, used as the prior before any observation."""
        return _normalise_rows(np.linalg.matrix_power(self.transitions, 1 << 30))[0]

    def table(self, spark: SparkSession, bin_width: int) -> DataFrame:
        """Return the model as one row per state, for epochs of ``bin_width`` microseconds."""
        columns = {
            "state_no": pa.array(range(1, len(STATES) + 1), pa.int32()),
            "state": STATES,
            "exits_per_hour": (1 - self.transitions.diagonal()) * HOUR / bin_width,
            "transitions": self.transitions.tolist(),
            "emissions": self.emissions.tolist(),
        }
        return spark.createDataFrame(pa.table(columns))

    @staticmethod
    def from_table(table: DataFrame) -> "StateModel":
        """Build a model from the output of :meth:`table`."""
        rows = sorted(
            table.select("state_no", "transitions", "emissions").take(len(STATES))
        )
        _, transitions, emissions = zip(*rows)
        return StateModel(np.array(transitions), np.array(emissions))


class PackedEpochSeries:
    """Epoch series packed into one row per recording and day, materialised for repeated passes."""

    def __init__(self, epochs: DataFrame) -> None:
        self._width = get_bin_width(epochs)
        self._bins = bins_per_day = DAY // self._width
        level_expr = f"floor(2 * log2(svm / {_FIRST_LEVEL_SVM})) + 1"
        self._days = materialise(
            drop_empty_epochs(epochs)
            .withColumn("n", int_div(to_micros("epoch_start"), self._width))
            .withColumn("day", F.floor(F.col("n") / bins_per_day))
            .repartition(*RECORDING_KEYS, "day")
            .groupBy(*RECORDING_KEYS, "day")
            .agg(
                F.expr(f"collect_list(int(n - day * {bins_per_day})) AS slots"),
                F.expr(
                    f"collect_list(int(least(greatest({level_expr}, 0), {_LEVELS - 1}))) AS levels"
                ),
                F.expr("collect_list(svm) AS svm"),
            )
        )

    def learn(self, max_steps: int = 50, tolerance: float = 1e-4) -> DataFrame:
        """Fit the model and return it as a table, with states ordered from least to most active.

        Training stops once the log-likelihood improves by less than ``tolerance`` nats per epoch.
        """
        model = _build_initial_model()
        prev_log_likelihood = -np.inf
        for _ in range(max_steps):
            model, log_likelihood = self._improve(model)
            if log_likelihood - prev_log_likelihood < tolerance:
                break
            prev_log_likelihood = log_likelihood
        else:
            logger.warning(
                "The state model was still improving after %d steps", max_steps
            )
        order = np.argsort(model.emissions @ np.arange(_LEVELS))
        sorted_model = StateModel(
            model.transitions[order][:, order], model.emissions[order]
        )
        return sorted_model.table(self._days.sparkSession, self._width)

    def decode(self, model_table: DataFrame) -> DataFrame:
        """Return each observed epoch's most likely ``state``, its ``probability`` and exit rate."""
        chain = _Chain(StateModel.from_table(model_table), self._bins)

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for days, (row, slot), levels in chain.grids(batches):
                posteriors = chain.infer(days, levels)[0][slot, row]
                columns = {
                    "recording_id": days["recording_id"].take(row),
                    "n": days["day"].to_numpy()[row] * chain.bins + slot,
                    "svm": days["svm"].flatten(),
                    "state_no": posteriors.argmax(axis=1).astype(np.int32) + 1,
                    "probability": posteriors.max(axis=1),
                }
                yield pa.record_batch(columns)

        schema_df = self._days.selectExpr(
            *RECORDING_KEYS, "0L n", "0d svm", "0 state_no", "0d probability"
        )
        epoch_start = from_micros(F.col("n") * self._width).alias("epoch_start")
        # The model table has one row per state, so it is safe to broadcast.
        return (
            self._linked(chain)
            .mapInArrow(decode_batches, schema_df.schema.toNullable())
            .join(F.broadcast(model_table), "state_no")
            .select(
                *RECORDING_KEYS,
                epoch_start,
                "svm",
                "state_no",
                "state",
                "probability",
                "exits_per_hour",
            )
        )

    def _linked(self, chain: "_Chain") -> DataFrame:
        """Join each day to its forward (``opening``) and backward (``closing``) boundary vectors."""
        schema_df = self._days.selectExpr(
            *RECORDING_KEYS, "day", "array(0d) opening", "array(0d) closing"
        )
        transfer_schema = schema_df.selectExpr(
            *RECORDING_KEYS, "day", "opening AS transfer"
        ).schema.toNullable()
        transfers = self._days.drop("svm").mapInArrow(chain.reduce, transfer_schema)
        boundaries = transfers.groupBy(*RECORDING_KEYS).applyInArrow(
            lambda days: chain.link(days), schema_df.schema.toNullable()
        )
        return self._days.join(
            boundaries.hint("shuffle_hash"), [*RECORDING_KEYS, "day"]
        )

    def _improve(self, model: StateModel) -> tuple[StateModel, float]:
        """Run one EM step; return the new model and the input model's log-likelihood per epoch."""
        chain = _Chain(model, self._bins)
        num_states = len(STATES)

        def compute_expected_counts(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for days, _, levels in chain.grids(batches):
                posteriors, transition_counts, log_likelihood = chain.infer(
                    days, levels
                )
                emission_counts = [
                    np.bincount(
                        levels.ravel(), posteriors[..., state].ravel(), _LEVELS
                    )[:_LEVELS]
                    for state in range(num_states)
                ]
                counts = np.r_[
                    log_likelihood, transition_counts.ravel(), *emission_counts
                ]
                yield pa.record_batch(
                    {"index": np.arange(len(counts)), "count": counts}
                )

        counts = (
            self._linked(chain)
            .drop("svm")
            .mapInArrow(compute_expected_counts, "index long, count double")
        )
        # The driver collects one row per model parameter, regardless of the number of epochs.
        summed = counts.groupBy("index").agg(F.sum("count").alias("count")).toArrow()
        totals = np.zeros(1 + num_states * (num_states + _LEVELS))
        totals[summed["index"].to_numpy()] = summed["count"].to_numpy()
        log_likelihood, transition_counts, emission_counts = np.split(
            totals, [1, 1 + num_states**2]
        )
        # Additive smoothing keeps the probability of unseen events above zero.
        params = (
            _normalise_rows(part.reshape(num_states, -1) + 0.01)
            for part in (transition_counts, emission_counts)
        )
        return StateModel(*params), log_likelihood[0] / max(emission_counts.sum(), 1.0)


@dataclass(frozen=True)
class _Chain:
    """Executor-side HMM computations for one ``model``, with ``bins`` bins per day."""

    model: StateModel
    bins: int

    def grids(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each slice of days, its epochs' (row, slot) indices and its (bin, day) levels."""
        slice_size = max(_BINS_PER_SLICE // self.bins, 1)
        for batch in batches:
            for days in (
                batch.slice(offset, slice_size)
                for offset in range(0, len(batch), slice_size)
            ):
                row = np.repeat(np.arange(len(days)), days["slots"].value_lengths())
                slot = days["slots"].flatten().to_numpy()
                levels = np.full((self.bins, len(days)), _LEVELS)
                levels[slot, row] = days["levels"].flatten().to_numpy()
                yield days, (row, slot), levels

    def reduce(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each day's ``transfer`` matrix: its scaled likelihood by preceding and end state."""
        step_matrices = self.model.transitions * self._evidence()[:, None, :]
        for days, _, levels in self.grids(batches):
            transfer = np.eye(len(STATES))
            for bin_levels in levels:
                transfer = transfer @ step_matrices[bin_levels]
                transfer /= transfer[:, :1, :1].copy()
            yield days.select([*RECORDING_KEYS, "day"]).append_column(
                "transfer", to_list_array(transfer)
            )

    def link(self, days: pa.Table) -> pa.Table:
        """Scan one recording's daily transfer matrices both ways to get the boundary vectors."""
        days, num_states = days.sort_by("day"), len(STATES)
        transfers = to_matrix(days["transfer"]).reshape(-1, num_states, num_states)
        gap_bins = (np.diff(days["day"].to_numpy()) - 1) * self.bins
        gap_transitions = [
            np.linalg.matrix_power(self.model.transitions, num_bins)
            for num_bins in gap_bins
        ]
        forward = [self.model.long_run_shares()]
        backward = [np.ones(num_states)]
        for transfer, gap_transition in zip(transfers, gap_transitions):
            forward.append(forward[-1] / forward[-1].sum() @ transfer @ gap_transition)
        for transfer, gap_transition in zip(transfers[::-1], gap_transitions[::-1]):
            backward.append(
                gap_transition @ transfer @ backward[-1] / backward[-1].sum()
            )
        boundaries = {"opening": forward, "closing": backward[::-1]}
        keys = {name: days[name] for name in (*RECORDING_KEYS, "day")}
        return pa.table(
            keys
            | {
                name: to_list_array(_normalise_rows(np.array(boundaries[name])))
                for name in boundaries
            }
        )

    def infer(
        self, days: pa.RecordBatch, levels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, float]:
        """Run forward-backward; return posteriors, expected transition counts and log-likelihood."""
        transitions = self.model.transitions
        initial_probs = to_matrix(days["opening"])
        likelihoods = self._evidence()[levels]
        ones = np.ones(len(STATES))
        forward = np.empty_like(likelihoods)
        backward = np.empty_like(likelihoods)
        scale = np.empty((*levels.shape, 1))
        alpha = initial_probs
        for t in range(self.bins):
            joint = alpha @ transitions * likelihoods[t]
            scale[t, :, 0] = joint @ ones
            alpha = forward[t] = joint / scale[t]
        likelihoods /= scale
        beta = to_matrix(days["closing"])
        beta = beta / (beta * alpha).sum(axis=1, keepdims=True)
        for t in reversed(range(self.bins)):
            backward[t] = beta
            likelihoods[t] *= beta
            beta = likelihoods[t] @ transitions.T
        lagged_forward = np.concatenate([initial_probs[None], forward[:-1]])
        transition_counts = (
            np.tensordot(lagged_forward, likelihoods, ((0, 1), (0, 1))) * transitions
        )
        return (
            np.minimum(forward * backward, 1.0),
            transition_counts,
            np.log(scale).sum(),
        )

    def _evidence(self) -> np.ndarray:
        """Return emission probabilities by (level, state), plus a last row of ones for empty bins."""
        return np.vstack([self.model.emissions.T, np.ones(len(STATES))])


def _build_initial_model() -> StateModel:
    """Build persistent states near 0, 0.03 and 0.1 g, with more spread at higher activity."""
    mode_levels = np.array([[0], [2], [5]])
    emission_weights = np.exp(
        -np.abs(np.arange(_LEVELS) - mode_levels) / (0.5 + mode_levels / 2)
    )
    return StateModel(
        _normalise_rows(np.eye(len(STATES)) + 0.05), _normalise_rows(emission_weights)
    )


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)


def hidden_activity_states(spark: SparkSession, study_dir: str) -> DataFrame:
    """Fit and save the HMM on the logger data, then label every 3-minute epoch with its state."""
    series = PackedEpochSeries(
        compute_svm_epochs(read_table(spark, study_dir, "logger_samples"))
    )
    return series.decode(
        write_table(series.learn(), new_scratch_path(spark, "state-model"))
    )
