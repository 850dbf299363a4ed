"""Test text counts against SQL and hand-computed values, sketch error, and per-group fences."""

import numpy as np
import pytest

from motionmill.llm import quantiles
from motionmill.llm.corpus import read_table
from motionmill.llm.quality import (
    COUNT_COLUMNS,
    TEXT_COUNTS_SQL,
    QualityPolicy,
    apply_fences,
    assess_quality,
    compute_fences,
    with_text_counts,
    quality_verdicts,
    sketch_rules,
)
from tests.helpers import assert_same_table
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    sort_rows,
    random_text,
)

SCHEMA = "doc_id long, text string, lang string, source string"


def test_sample_corpus_matches_sql_and_labels(spark, study, corpus_sql):
    verdicts = quality_verdicts(spark, study)
    expected = corpus_sql(TEXT_COUNTS_SQL)
    assert_same_table(verdicts.select(*expected.column_names).toArrow(), expected)
    labeled = verdicts.where("NOT base_failed").join(
        read_table(spark, study, "labels"), "doc_id"
    )
    pass_rates = labeled.toPandas().groupby("quality")["kept"].mean()
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.2


def test_counts_for_edge_case_texts(spark):
    def with_repeat(n_repeated, n_unique):
        return " ".join(
            [
                random_text(n_repeated, "twice"),
                random_text(n_unique, "once"),
                random_text(n_repeated, "twice"),
            ]
        )

    cases = [
        *((blank, 0, 0, 0, 0, True) for blank in BLANKS),
        ("a\u00a0😀 <b>\x0b#\x1c", 3, 3, 0, 0, True),
        ("a\n\n \na\r\na\n\n \na\r", 4, 0, 2, 0, True),
        ("go " * 8, 8, 0, 0, 0, True),
        ("go " * 9, 9, 0, 0, 9, True),
        (random_text(19, 0), 19, 0, 0, 0, True),
        (random_text(20, 0), 20, 0, 0, 0, False),
        (with_repeat(15, 70), 100, 0, 0, 30, False),
        (with_repeat(15, 69), 99, 0, 0, 30, True),
        (with_repeat(8, 300_000), 300_016, 0, 0, 16, False),
    ]
    result = assess_quality(
        make_corpus(spark, [(None, text, None, None) for text, *_ in cases], SCHEMA)
    )
    columns = ["n_words", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert bag(result, *columns) == sort_rows(case[1:] for case in cases)
    assert bag(result.where("n_words = 3"), "word_chars", "kept") == [(8, False)]


def test_fences_are_computed_per_language_and_source(spark, no_broadcasts):
    def make_text(seed, n_symbols):
        return random_text(100, seed) + "#" * n_symbols

    baseline_rows = [(n, make_text(n, n % 2), "en", "news") for n in range(300)]
    baseline_rows += [
        (n, make_text(n, 30 + n % 20), "en", None) for n in range(300, 360)
    ]
    groups = [
        ("en", "news"),
        ("en", None),
        ("en", "rare source"),
        ("rare language", None),
    ]
    outlier_rows = [(-1, make_text("odd", 45), *group) for group in groups]
    result = assess_quality(
        make_corpus(spark, baseline_rows + outlier_rows, SCHEMA)
    ).where("NOT kept")
    assert bag(result, "doc_id", "lang", "source", "failed_rules") == [
        (-1, *group, "symbols") for group in groups if group != ("en", None)
    ]


def test_fences_match_smoothed_exact_quartiles_for_all_group_sizes(spark):
    rng = np.random.default_rng(0)
    sizes = {"one": 1, "small": 49, "next": 50, "large": 400}
    symbol_counts = {
        name: rng.integers(0, 30 if n > 50 else 90, n) for name, n in sizes.items()
    }
    rows = [
        (0, "a " * 99 + "a" + "#" * n, "en", name)
        for name in sizes
        for n in symbol_counts[name]
    ]
    policy = QualityPolicy(max_repeat_percent=100)
    fences = compute_fences(
        sketch_rules(with_text_counts(make_corpus(spark, rows, SCHEMA), policy))
    )
    pooled_quartiles = np.quantile(
        np.concatenate([*symbol_counts.values()]), [0.25, 0.75], method="inverted_cdf"
    )
    expected = {}
    for name, size in sizes.items():
        group_quartiles = np.quantile(
            symbol_counts[name], [0.25, 0.75], method="inverted_cdf"
        )
        q1, q3 = (size * group_quartiles + 10 * pooled_quartiles) / (size + 10) / 100
        expected[name] = q3 + 4 * (q3 - q1)
    actual = dict(bag(fences.where("rule = 'symbols'"), "source", "high"))
    assert actual == pytest.approx(expected, rel=0.03)


def test_value_equal_to_fence_passes(spark):
    rows = [
        (count, random_text(100, 0) + "#" * count, None, None) for count in (25, 26)
    ]
    schema = "lang string, source string, rule string, low double, high double"
    fences = spark.createDataFrame([(None, None, "symbols", None, 0.25)], schema)
    result = apply_fences(with_text_counts(make_corpus(spark, rows, SCHEMA)), fences)
    assert bag(result, "doc_id", "kept") == [(25, True), (26, False)]
    assert_extra_columns_preserved(result)


def test_merged_sketches_match_single_sketch_within_error_bound(spark):
    values = np.r_[np.zeros(200), np.random.default_rng(0).lognormal(0, 3, 1000)]
    df = spark.createDataFrame(enumerate(values.tolist()), "n long, value double")
    probabilities = {f"q{percent}": percent / 100 for percent in (10, 25, 50, 99)}
    estimates = quantiles.estimate_quantiles(
        quantiles.build_sketch(df, []), [], probabilities
    ).first()
    partial_sketches = quantiles.build_sketch(
        df.selectExpr("n % 7 AS part", "value"), ["part"]
    )
    assert (
        quantiles.estimate_quantiles(partial_sketches, [], probabilities).first()
        == estimates
    )
    exact = np.quantile(values, list(probabilities.values()), method="inverted_cdf")
    assert list(estimates[1:]) == pytest.approx(exact, rel=quantiles.RELATIVE_ERROR)


def test_empty_corpus(spark):
    assert (
        bag(assess_quality(make_corpus(spark, [], SCHEMA)), *COUNT_COLUMNS, "kept")
        == []
    )
