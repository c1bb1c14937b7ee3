"""Tests for word splitting, chunking, the Bloom filter, connected components and document selection."""

import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthlens.llm.components import connected_components
from hearthlens.llm.corpus import iter_chunks, sample_labelled_texts, select_texts
from hearthlens.llm.selection import filter_documents, repeat_documents
from hearthlens.llm.sieve import BloomFilter
from hearthlens.llm.words import Words, hash_strings
from hearthlens.workspace import create_small_df
from tests.llm.corpora import create_documents_df, find_connected_components


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x0b\x00\x1cabé 😀", max_size=40), min_size=2))
def test_words_are_split_on_ascii_whitespace(texts):
    words = Words.of(pa.array(texts)[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts[1:]]
    flattened = [word for doc_words in expected for word in doc_words]
    indices, vocabulary = words.vocabulary()
    assert words.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert vocabulary.take(indices).to_pylist() == flattened
    assert (
        words.hashes.tolist() == hash_strings(pa.array(flattened, pa.string())).tolist()
    )


def test_long_word_hash_depends_on_every_byte_and_its_position():
    words = [
        "a" * position + "b" + "a" * (299 - position) for position in range(300)
    ] + ["a" * size for size in range(300)]
    assert len(set(hash_strings(pa.array(words)))) == len(words)


def test_chunks_preserve_rows_and_bound_text_size():
    texts = ["x" * size for size in (3, 0, 4, 50, 1, 2, 9, 0)]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in iter_chunks(pa.record_batch({"text": texts}), 10)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(len("".join(chunk[:-1])) < 10 for chunk in chunks)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(spark.range(5000), F.xxhash64("id"))
    matched_ids = (
        spark.range(20_000)
        .where(bloom_filter.condition(F.xxhash64("id")))
        .toArrow()["id"]
        .to_numpy()
    )
    assert np.sum(matched_ids < 5000) == 5000
    assert len(matched_ids) < 5010


@pytest.mark.parametrize(
    ("keys", "most_bits", "false_share"),
    [
        (0, 12, (0, 0)),
        (1000, 12, (0.002, 0.02)),
        (15_000, 12, (0.002, 0.02)),
        (15_000, 6, (0.99, 1)),
    ],
    ids=["empty", "crowded", "full", "at its bound"],
)
def test_bloom_filter_grows_with_distinct_keys_up_to_max_size(
    spark, monkeypatch, keys, most_bits, false_share
):
    monkeypatch.setattr("hearthlens.llm.sieve.LEAST_ADDRESS_BITS", 4)
    monkeypatch.setattr("hearthlens.llm.sieve.MOST_ADDRESS_BITS", most_bits)
    bloom_filter = BloomFilter(spark.range(5 * keys), F.xxhash64(F.expr("id DIV 5")))
    is_match = bloom_filter.passes(
        spark.range(keys + 20_000).select(F.xxhash64("id")).toArrow()[0].to_numpy()
    )
    assert (
        is_match[:keys].all()
        and false_share[0] <= is_match[keys:].mean() <= false_share[1]
    )


def test_connected_components_of_long_path_star_and_isolated_pair(spark):
    nodes = random.Random(1).sample(range(-500, 500), 400)
    edges = [
        *pairwise(nodes[:150]),
        *((nodes[150], node) for node in nodes[150:350]),
        *pairwise(nodes[350:352]),
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    try:
        actual = dict(
            connected_components(
                create_small_df(spark, edges * 2, "a long, b long"), chunk_links=40
            ).collect()
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert actual == {
        node: root
        for node, root in find_connected_components(nodes, edges).items()
        if node != root
    }


def test_labelled_sample_is_bounded_and_skips_invalid_labels(spark):
    texts_df = select_texts(
        create_documents_df(
            spark, [(n, f"text {n}") for n in range(400)] + [(0, "text 0")]
        ),
        "doc_id",
        "text",
    )
    rows = [(n, n % 2) for n in range(300)] + [
        (300, None),
        (301, 2),
        (999, 1),
        (None, 1),
        (0, 1),
    ]
    labels_df = create_small_df(spark, rows, "doc_id long, label double")
    assert sample_labelled_texts(texts_df, labels_df, 25, seed=0).count() == 25
    full_sample = (
        sample_labelled_texts(texts_df, labels_df, 1000, seed=0)
        .select("doc_id", "label")
        .collect()
    )
    assert sorted(full_sample) == [(n, n % 2 if n else 1) for n in range(300)]


def test_filter_documents_applies_keep_flags_and_deduplicates_rows(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (2, "a"), (3, None), (4, "b"), (4, "b"), (None, "c")]
    )
    keep_flags = [(1, True), (2, False), (3, True), (4, True), (4, False)]
    filtered_df = filter_documents(
        docs_df, create_small_df(spark, keep_flags, "doc_id long, kept boolean")
    )
    assert filtered_df.columns == docs_df.columns
    assert sorted(row[:2] for row in filtered_df.collect()) == [
        (1, "a"),
        (3, None),
        (4, "b"),
    ]


def test_repeat_documents_applies_copy_counts(spark):
    docs_df = create_documents_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (3, "c"), (None, "d")]
    )
    repeated_df = repeat_documents(
        docs_df,
        create_small_df(
            spark, [(1, 3), (2, 0), (3, 2), (3, 1)], "doc_id long, copies int"
        ),
    )
    assert repeated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in repeated_df.collect()) == {1: 3, 3: 3}
