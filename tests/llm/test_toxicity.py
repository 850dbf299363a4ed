"""Test the toxicity model's accuracy on held-out labels and which inputs affect its scores."""

import zlib

import pytest

from motionmill.llm.corpus import read_table
from motionmill.llm.lexicon import learn_lexicon
from motionmill.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity_model,
    toxicity_scores,
    load_training_labels,
    with_toxicity_score,
)
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    random_text,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def test_sample_corpus_accuracy_on_held_out_labels(spark, large_study):
    scores = toxicity_scores(spark, large_study)
    labeled = scores.join(read_table(spark, large_study, "labels"), "doc_id").toPandas()
    assert list(labeled["held_out"]) == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in labeled["doc_id"]
    ]
    held_out = labeled[labeled["held_out"]]
    training_labels = load_training_labels(spark, large_study).toPandas()
    assert set(held_out["doc_id"]).isdisjoint(training_labels["doc_id"])
    positive_rates = held_out.groupby("toxic")["predicted"].mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.01
    assert labeled["score"].between(0, 1).all()
    assert ((held_out["score"] - held_out["toxic"]) ** 2).mean() < 0.015


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on synthetic text where "grobnik" is toxic, and "wumpus" only next to "you"."""
    suffixes = [
        "grobnik",
        "grobniks",
        "you wumpus",
        f"you {random_text(30, 0)} wumpus",
        *[""] * 7,
    ]
    rows = [(n, f"{random_text(40, n)} {suffixes[n % 11]}") for n in range(660)]
    labels = [(n, int(n % 11 < 3)) for n, _ in rows]
    documents = make_corpus(
        spark, [*rows, rows[0], (None, "grobnik"), (900, None), (901, "x")]
    )
    labels = make_corpus(
        spark,
        [*labels, labels[0], (None, 1), (900, 0), (901, None), (902, 1)],
        LABEL_SCHEMA,
    )
    return fit_toxicity_model(
        documents, labels, TrainingConfig(max_examples=600, trees=6)
    )


def test_handles_obfuscation_context_and_end_of_long_text(spark, model):
    toxic = ["gr0bn1k", "G.R.O.B.N.I.K!!", "grobnikest", "You wumpus."]
    clean = ["wumpus", "you", ""]
    texts = [f"{random_text(40, 'new')} {suffix}" for suffix in toxic + clean]
    rows = [
        *enumerate([*texts, *BLANKS]),
        (-1, random_text(200_000, 0) + " grobnik"),
        *[(None, "")] * 2,
    ]
    documents = make_corpus(spark, rows)
    filtered = drop_toxic(documents, model)
    assert bag(filtered, "doc_id") == [
        (None,),
        (None,),
        *((n,) for n in range(len(toxic), 10)),
    ]
    assert filtered.columns == documents.columns
    scored = with_toxicity_score(documents, model)
    assert len(set(bag(scored.where("trim(coalesce(text, '')) = ''"), "score"))) == 1
    assert_extra_columns_preserved(scored)


def test_empty_corpus(spark, model):
    assert bag(with_toxicity_score(make_corpus(spark, []), model), "score") == []


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)])
def test_falls_back_to_base_rate_without_both_classes(spark, labels, score):
    documents = make_corpus(spark, [(1, "one"), (2, None)])
    fitted = fit_toxicity_model(documents, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert bag(with_toxicity_score(documents, fitted), "score") == [(score,), (score,)]


def test_duplicates_with_conflicting_labels_become_one_toxic_example(spark):
    labels = spark.createDataFrame([(1, 0), (2, 1)], LABEL_SCHEMA)
    assert (
        fit_toxicity_model(
            make_corpus(spark, [(1, "same"), (2, "same")]), labels
        ).base_rate
        == 1
    )


def test_oversized_lexicon_raises_instead_of_truncating(spark):
    rows = [
        (n, "grobnik" if n < 20 else "fine", int(n < 20), n % 4) for n in range(200)
    ]
    examples = spark.createDataFrame(
        rows, "doc_id long, text string, toxic long, fold long"
    )
    assert learn_lexicon(examples, 5).terms == [
        "grob-",
        "grobn-",
        "grobni-",
        "grobnik",
        "grobnik-",
    ]
    with pytest.raises(ValueError, match="Over 4 terms"):
        learn_lexicon(examples, 4)
