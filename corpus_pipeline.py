"""Five-stage pipeline that turns raw documents into shuffled training shards.

Each stage consumes the full output of the previous one and is checkpointed to Parquet, so losing
an executor recomputes at most part of one stage. See the operators' docstrings for how null, empty
and duplicate rows are handled. Extra columns pass through all stages.
"""

from pyspark.sql import DataFrame, SparkSession

from motionmill.llm import decontamination, jaccard, mixing, sharding, toxicity
from motionmill.llm.corpus import read_table
from motionmill.workspace import stage

SHARDS = 40


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents and drop documents scoring 0.5 or more."""
    model = toxicity.fit_toxicity_model(
        docs, toxicity.load_training_labels(spark, sf_dir)
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (Jaccard threshold 0.8, five-word shingles)."""
    return jaccard.drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample (at most 3x) each source to match the weights 1, 2, 3, 1, ...

    The mix is measured in words, so documents with no words are dropped.
    """
    return mixing.apply_mix(docs, mixing.plan_mix(docs, mixing.cyclic_weights(docs)))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to every row, including each copy of a repeated document."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the documents in the corpus directory ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs
