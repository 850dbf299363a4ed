"""Test that each pipeline stage removes the expected rows from the previous stage's output."""

from collections import Counter

import corpus_pipeline
from motionmill.llm.corpus import TABLES
from motionmill.workspace import stage
from tests.llm.texts import (
    BLANKS,
    assert_extra_columns_preserved,
    bag,
    make_corpus,
    replace_words,
    random_text,
)


def write_corpus(spark, corpus_dir, **tables):
    for name, schema in TABLES.items():
        df = spark.createDataFrame(tables.get(name, []), schema)
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_produces_expected_rows(spark, tmp_path):
    # "grobnik" is a made-up insult.
    toxic = {n: f"{random_text(100, n)} grobnik" for n in range(100, 140)}
    clean = {n: random_text(100, n) for n in range(90)} | {
        90: random_text(20_000, 90),
        None: "no id",
    }
    duplicates = {200: clean[0], 201: replace_words(clean[1], [50])}
    others = {300: f"{random_text(80, 300)} {random_text(20, 'item')}"} | dict(
        enumerate(BLANKS, start=400)
    )
    texts = toxic | clean | duplicates | others
    rows = [
        (n, text, None, ["a", "b", None][(n or 0) % 3], None)
        for n, text in texts.items()
    ]
    labels = [(n, None, int(n in toxic)) for n in texts]
    corpus_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, random_text(20, "item"))]
    )

    documents = docs = make_corpus(spark, [*rows, rows[50]], TABLES["documents"])
    counts = [Counter(doc_id for (doc_id,) in bag(docs, "doc_id"))]
    for name, transform in corpus_pipeline.STAGES:
        assert docs.columns == documents.columns
        docs = stage(transform(spark, docs, corpus_dir), name)
        counts.append(Counter(doc_id for (doc_id,) in bag(docs, "doc_id")))

    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = counts
    assert set(raw - non_toxic) == set(toxic)
    assert set(non_toxic - deduplicated) == {*duplicates, 401, 402, rows[50][0]}
    assert set(deduplicated - decontaminated) == {300}
    assert {mixed[n] for n in range(90) if n % 3} == {3} and set(mixed) <= set(
        decontaminated
    )
    assert sharded == mixed
    assert bag(docs, "slot", "shard") == [divmod(n, 40) for n in range(mixed.total())]
    assert_extra_columns_preserved(docs)


def test_end_to_end_without_labels(spark, tmp_path):
    texts = [
        random_text(30, 0),
        random_text(30, 0),
        random_text(30, 1),
        f"{random_text(9, 2)} {random_text(20, 'item')}",
        None,
    ]
    rows = [(doc_id, text, "en", "web", None) for doc_id, text in enumerate(texts)]
    corpus_dir = write_corpus(
        spark, tmp_path, documents=rows, benchmark=[(1, random_text(20, "item"))]
    )
    result = corpus_pipeline.run(spark, corpus_dir)
    assert bag(result.drop("shard")) == [(*rows[0], 0), (*rows[2], 0)]
    assert bag(result, "shard") == [(0,), (1,)]


def test_empty_tables(spark, tmp_path):
    assert (
        bag(corpus_pipeline.run(spark, write_corpus(spark, tmp_path)), "shard", "slot")
        == []
    )
