"""Prepare text corpora for language-model training: filter, deduplicate, mix, shard and archive.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. See
:mod:`motionmill.llm.corpus` for how they handle invalid rows. Nothing else in the library depends
on this package.
"""
