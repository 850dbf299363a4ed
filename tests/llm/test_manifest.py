"""Test manifests and Merkle proofs against reference trees built level by level in memory."""

import hashlib
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from motionmill.llm import postorder
from motionmill.llm.manifest import (
    read_manifest,
    verify_documents,
    with_merkle_proofs,
    write_manifest,
)
from tests.llm.texts import BLANKS, bag, make_corpus, sort_rows, random_text

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_hash(row):
    encoded_fields = (
        "-" if value is None else f"{len(str(value).encode())}:{value}" for value in row
    )
    return digest(*encoded_fields)


def build_merkle_levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*children) for children in batched(levels[-1], 2)])
    return levels


def merkle_path(levels, leaf_index):
    siblings = (
        (level, (leaf_index >> height) ^ 1) for height, level in enumerate(levels[:-1])
    )
    return [("".join(level[i : i + 1]), i % 2 == 0) for level, i in siblings]


def reference_proofs(rows):
    """Return ``(doc_id, leaf, subroot, root, proof)`` for rows whose fields follow ``SCHEMA``."""
    entries = sort_rows((row[2], row[0], leaf_hash(row)) for row in rows)
    groups = [list(members) for _, members in groupby(entries, lambda entry: entry[0])]
    trees = [build_merkle_levels([leaf for *_, leaf in members]) for members in groups]
    top_tree = build_merkle_levels([tree[-1][0] for tree in trees])
    return sort_rows(
        (
            doc_id,
            leaf,
            tree[-1][0],
            top_tree[-1][0],
            merkle_path(tree, leaf_index) + merkle_path(top_tree, tree_index),
        )
        for tree_index, (members, tree) in enumerate(zip(groups, trees, strict=True))
        for leaf_index, (_, doc_id, leaf) in enumerate(members)
    )


@pytest.fixture(scope="module")
def odd_rows():
    lang_counts = {
        None: 3,
        "": 1,
        "en": 300,
        "de": 64,
        "é": 65,
        "\U0001f600": 2,
        "￮": 17,
    }
    langs = [lang for lang, count in lang_counts.items() for _ in range(count)]
    rows = [
        (37 * n % 1009 - 500, "web", lang, n, random_text(3, n))
        for n, lang in enumerate(langs)
    ]
    texts = [*BLANKS, "-", "ß" * 10**6]
    rows += [(1000 + n, None, "en", None, text) for n, text in enumerate(texts)]
    duplicate_row = (2000, "a", "en", 1, "x")
    null_id_row = (None, "a", "de", 1, "x")
    return [*rows, duplicate_row, duplicate_row, (2000, "a", "en", 1, "y"), null_id_row]


@pytest.fixture(scope="module")
def manifest(spark, odd_rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("manifest"))
    write_manifest(make_corpus(spark, odd_rows, SCHEMA), path, builder_levels=3)
    return read_manifest(spark, path)


def test_proofs_match_reference_tree(manifest, odd_rows, no_broadcasts):
    proofs_df = with_merkle_proofs(manifest, manifest.leaves)
    assert bag(
        proofs_df, "doc_id", "leaf", "subroot", "root", "proof"
    ) == reference_proofs(odd_rows)


def test_log_is_a_contiguous_postorder_traversal(manifest):
    def traverse(levels, height, index):
        if height >= 0 and index < len(levels[height]):
            yield from traverse(levels, height - 1, 2 * index)
            yield from traverse(levels, height - 1, 2 * index + 1)
            yield bytes.fromhex(levels[height][index])

    expected = []
    for tree, leaves in groupby(
        bag(manifest.leaves, "tree", "place", "leaf"), lambda row: row[0]
    ):
        levels = build_merkle_levels([leaf for *_, leaf in leaves])
        expected += [
            (tree, *node) for node in enumerate(traverse(levels, len(levels) - 1, 0))
        ]
    assert bag(manifest.log, "tree", "position", "digest") == expected
    assert manifest.log.where(
        F.col("position") != postorder.postorder_position("level", "place")
    ).isEmpty()


def test_tampered_and_unknown_rows_fail_verification(spark, manifest, odd_rows):
    # Rows forged for the test: a changed text, a changed group, and two unknown IDs.
    first_row = odd_rows[0]
    tampered_rows = [(*first_row[:4], "other"), (*first_row[:2], "en", *first_row[3:])]
    unknown_rows = [(5000, *first_row[1:]), (None, *first_row[1:])]
    result_df = verify_documents(
        make_corpus(spark, odd_rows + tampered_rows + unknown_rows, SCHEMA), manifest
    )
    expected = [(row[0], True, True) for row in odd_rows]
    expected += [
        (row[0], row in tampered_rows, False) for row in tampered_rows + unknown_rows
    ]
    status_df = result_df.select("doc_id", F.isnotnull("folded_root"), "verified")
    assert bag(status_df) == sort_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_and_single_row_corpus(spark, tmp_path, rows):
    documents_df = make_corpus(spark, rows, SCHEMA)
    manifest = write_manifest(documents_df, str(tmp_path))
    leaf = leaf_hash(rows[0]) if rows else None
    assert manifest.root == leaf
    assert bag(verify_documents(documents_df, manifest)) == [
        (1, leaf, leaf, leaf, [], leaf, True)
    ] * len(rows)
