"""Mix sources to target weights on a low-discrepancy schedule, using only built-in Spark functions.

Each source's documents are randomly ordered, concatenated for as many epochs as its target needs,
and split into blocks with a fixed word count. Slot ``i`` of the mix maps to the point ``i / phi``
modulo 1, where ``phi`` is the golden ratio, and receives the next block of the source whose
cumulative weight interval contains that point. As a result, both the whole mix and any range of
consecutive slots have the target proportions.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from motionmill.llm.corpus import (
    null_safe_key,
    pack_document,
    read_table,
    text_or_empty,
    unpack_document,
)
from motionmill.llm.numbering import (
    block_id_by_hash,
    block_id_by_number,
    with_prefix_sum,
)
from motionmill.operators.lookup import Lookup
from motionmill.operators.ordering import Ordering, rows_before_current, with_row_number
from motionmill.schema import require_columns
from motionmill.workspace import stage

SOURCE_TARGETS_SQL = r"""
WITH RECURSIVE sized AS (
    SELECT doc_id, source, len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1 AS weight
    FROM sized GROUP BY source
), levels(step, level) AS (
    SELECT 0, sum(source_size) / sum(weight) FROM sources
    UNION ALL
    SELECT step + 1, (
        SELECT sum(source_size - if(weight * level > 3 * source_size, 3 * source_size, 0))
               / sum(if(weight * level > 3 * source_size, 0, weight))
        FROM sources)
    FROM levels WHERE step < (SELECT count(*) FROM sources)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""


class MixPlan(NamedTuple):
    """The slot assignments and per-document usage of a mix.

    ``pieces`` has ``slot, source, doc_id, epoch, first_word, n_words, slot_offset`` and maps each
    document's word ranges to positions in slots. ``usage`` has ``doc_id, size, source_size, target,
    taken, source, first_slot`` for every input row. ``taken`` is the number of words used,
    including repeats, and ``first_slot`` is the first slot that uses the row, if any.
    """

    pieces: DataFrame
    usage: DataFrame


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus's word count, given ``source, weight`` rows.

    No source is used for more than ``max_epochs`` epochs; any shortfall is redistributed among the
    others by weight. Each source contributes its target rounded to a whole word, so only its last
    block can be short. The result depends only on the rows and the seed, and no text is shuffled.
    The only data sorted in a single task is the table with one row per source.

    Null is treated as a regular source. Sources without a positive weight and documents without
    words contribute nothing. Multiple weights for a source are summed. Every input row is a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    require_columns(documents, ["doc_id", "text", "source"], "documents")
    require_columns(weights, ["source", "weight"], "weights")
    if share < 0 or max_epochs < 1 or block_words < 1:
        raise ValueError(
            "share must not be negative; max_epochs and block_words must be positive"
        )
    doc_sizes = documents.select(
        "doc_id",
        null_safe_key("source").alias("key"),
        _word_count().alias("size"),
        F.monotonically_increasing_id().alias("row"),
        "source",
    )
    doc_sizes = stage(doc_sizes, "sizes")
    targets = _allocate_targets(doc_sizes, weights, share, max_epochs)
    sources = stage(_with_block_ranges(targets, block_words), "targets")
    rows = Lookup(sources, ["key"]).join(doc_sizes)

    pieces = _split_into_blocks(rows, block_words, seed).join(
        _schedule_slots(sources), ["key", "block"]
    )
    words_used = pieces.groupBy("row").agg(
        F.expr("sum(n_words) taken"), F.expr("min(slot) first_slot")
    )
    usage = rows.join(words_used, "row", "left").withColumn(
        "taken", F.zeroifnull("taken")
    )
    return MixPlan(
        pieces.select(
            "slot", "source", "doc_id", "epoch", "first_word", "n_words", "slot_offset"
        ),
        usage.select(
            "doc_id", "size", "source_size", "target", "taken", "source", "first_slot"
        ),
    )


def apply_mix(documents: DataFrame, mix: MixPlan) -> DataFrame:
    """Repeat each row of ``documents`` as many times as ``mix`` uses it, which may be zero.

    Texts are never truncated: the count for a source's one partially used document is rounded.
    Rows without words, including null texts, are dropped. Rows with the same id, source and size
    are repeated equally often, and other columns pass through.
    """
    usage = mix.usage.where("size > 0").groupBy(
        null_safe_key("doc_id", "source", "size").alias("key")
    )
    repeat_counts = usage.agg(
        F.round(F.sum("taken") / F.sum("size")).cast("int").alias("times")
    )
    rows = pack_document(
        documents, null_safe_key("doc_id", "source", _word_count()).alias("key")
    )
    joined = Lookup(stage(repeat_counts.where("times > 0"), "times"), ["key"]).join(
        rows, "left"
    )
    return unpack_document(
        joined.select("document", F.explode(F.sequence(F.lit(1), "times")))
    )


def cyclic_weights(documents: DataFrame) -> DataFrame:
    """Assign the weights 1, 2, 3, 1, ... to the sources in code point order, with null last."""
    source_index = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return (
        documents.select("source").distinct().withColumn("weight", source_index % 3 + 1)
    )


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized mix with cyclic weights."""
    documents = read_table(spark, corpus_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents)).usage


def _word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _allocate_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Allocate word targets by water-filling: equal words per unit of weight, up to each cap.

    Sources reach their caps in order of cap per weight. Assuming that any prefix of this order is
    capped gives a lower bound on the fill level, and the largest of these bounds is the true level.
    """
    weight = F.col("weight").cast("double")
    valid_weights = weights.where((weight > 0) & (weight < math.inf))
    valid_weights = valid_weights.groupBy(null_safe_key("source").alias("key")).agg(
        F.sum(weight).alias("weight")
    )
    sources = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(valid_weights, "key", "left")

    cap = F.when(weight.isNotNull(), F.col("source_size") * max_epochs).otherwise(0)
    cap_window = Window.orderBy(cap / weight, "key")
    global_window = Window.partitionBy()
    remaining_words = F.sum("source_size").over(global_window) * share
    remaining_words -= F.zeroifnull(F.sum(cap).over(rows_before_current(cap_window)))
    uncapped_weight = F.sum(weight).over(
        Window.orderBy(F.desc(cap / weight), F.desc("key"))
    )
    levels = sources.withColumn("level", remaining_words / uncapped_weight)
    target = F.least(cap, weight * F.max("level").over(global_window))
    return levels.select("key", "source_size", target.alias("target"))


def _with_block_ranges(sources: DataFrame, block_words: int) -> DataFrame:
    """Add each source's word ``quota`` and its cumulative block range ``[low, high)``."""
    quota = F.round("target").cast("long")
    n_blocks = F.expr(f"(quota + {block_words - 1}) div {block_words}")
    sources = sources.withColumn("quota", quota)
    sources = sources.withColumn("high", F.sum(n_blocks).over(Window.orderBy("key")))
    return sources.withColumn("low", F.col("high") - n_blocks)


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source ``key`` and a ``block``, the slot's rank within that source.

    Points are integer multiples of ``1 / n_slots``. Each occurs once, so every block gets a slot.
    """
    n_slots = sources.agg(F.zeroifnull(F.max("high"))).first()[0]
    scaled_slot = F.col("slot").cast("decimal(19, 0)") * _golden_ratio_step(n_slots)
    point = (scaled_slot % max(n_slots, 1)).cast("long")
    points = sources.sparkSession.range(n_slots).toDF("slot").withColumn("point", point)
    points = points.withColumn("cell", block_id_by_number(sources, "point", n_slots))
    bins = F.sequence(
        *(block_id_by_number(sources, bound, n_slots) for bound in ("low", "high"))
    )
    source_ranges = sources.select("key", "low", "high", F.explode(bins).alias("cell"))
    assigned = points.join(source_ranges, "cell").where("point >= low AND point < high")
    slot_order = Ordering(["key"], "slot", block_id_by_number(sources, "slot", n_slots))
    return with_row_number(assigned.select("key", "slot"), slot_order, "block").drop(
        "_block"
    )


def _golden_ratio_step(n_slots: int) -> int:
    """Return a step near ``n_slots / phi`` that is coprime to ``n_slots``, so it visits all points.

    Discrepancy grows with the continued fraction terms of ``step / n_slots``, so the nearby step
    with the smallest sum of terms is chosen.
    """

    def sum_fraction_terms(numerator: int, denominator: int) -> int:
        return (
            numerator // denominator
            + sum_fraction_terms(denominator, numerator % denominator)
            if denominator
            else 0
        )

    ideal = round(n_slots * (math.sqrt(5) - 1) / 2)
    candidates = (
        step
        for step in range(max(ideal - 64, 1), ideal + 65)
        if math.gcd(step, n_slots) == 1
    )
    return min(
        candidates,
        key=lambda step: (sum_fraction_terms(n_slots, step), abs(step - ideal)),
    )


def _split_into_blocks(rows: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return one row per document, epoch and source ``block`` that the document overlaps."""
    epochs = F.expr("explode(sequence(0, int((quota - 1) div source_size)))")
    rows = rows.where("size > 0 AND quota > 0").withColumn("epoch", epochs)
    sort_hash = F.xxhash64(F.lit(seed), "epoch", "doc_id", "size")
    rows = rows.withColumn(
        "turn", F.struct(sort_hash.alias("draw"), "doc_id", "size", "row")
    )
    random_order = Ordering(
        ["key", "epoch"], "turn", block_id_by_hash(rows, "turn.draw")
    )
    pieces = (
        with_prefix_sum(rows, random_order, "size", "earlier")
        .withColumn("start", F.expr("epoch * source_size + earlier"))
        .withColumn("stop", F.expr("least(start + size, quota)"))
        .where("start < stop")
        .selectExpr(
            "*",
            f"explode(sequence(start div {block_words}, (stop - 1) div {block_words})) AS block",
        )
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest("start", block_start)
    piece_stop = F.least("stop", block_start + block_words)
    return pieces.withColumns(
        {
            "first_word": piece_start - F.col("start"),
            "n_words": piece_stop - piece_start,
            "slot_offset": piece_start - block_start,
        }
    )
