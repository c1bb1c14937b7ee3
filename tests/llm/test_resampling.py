"""Test importance resampling against a pure Python reference implementation. All texts are synthetic."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from hearthlens.llm import queries
from hearthlens.llm.checksums import crc32_of_strings
from hearthlens.llm.resampling import (
    HashedFeatures,
    ImportanceModel,
    sample_by_weight,
    select_sampled_documents,
    importance_resample,
)
from hearthlens.operators import ordering
from hearthlens.workspace import create_small_df
from tests.llm.corpora import ascii_lower, create_documents_df, generate_text


def gumbel_noise(doc_id, seed):
    hash_value = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_resampling(docs, targets, percent, features, min_words, seed):
    def tokenise(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text):
        words = tokenise(text)
        lengths = range(features.shortest, features.longest + 1)
        ngrams = (
            " ".join(words[i : i + length])
            for length in lengths
            for i in range(len(words) - length + 1)
        )
        return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    raw_counts = Counter(bucket for _, text in docs for bucket in hash_ngrams(text))
    target_counts = Counter(bucket for text in targets for bucket in hash_ngrams(text))
    raw_total = raw_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * raw_total
                / ((raw_counts[b] + 1) * target_total)
            )
        )
        for b in raw_counts
    }
    rows = []
    for doc_id, text in docs:
        doc_buckets = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in doc_buckets) // max(
            len(doc_buckets), 1
        )
        score = None if doc_id is None else weight + gumbel_noise(doc_id, seed)
        rows.append(
            [doc_id, len(tokenise(text)), len(doc_buckets), weight, score, None]
        )
    eligible = [row for row in rows if row[0] is not None and row[1] >= min_words]
    for rank, row in enumerate(
        sorted(eligible, key=lambda row: (-row[4], row[0]))[
            : percent * len(eligible) // 100
        ]
    ):
        row[5] = rank + 1
    return Counter(map(tuple, rows))


@given(st.lists(st.text(max_size=40), max_size=30))
@settings(deadline=None)
def test_crc32_matches_zlib(strings):
    assert crc32_of_strings(pa.array(strings, pa.string())).tolist() == [
        zlib.crc32(s.encode()) for s in strings
    ]


def test_crc32_matches_zlib_for_long_strings():
    rng = random.Random(0)
    strings = [
        "".join(rng.choices("ab\0", k=length))
        for length in (255, 256, 257, 257, 289, 1000, 1_000_003)
    ]
    assert crc32_of_strings(pa.array(strings)).tolist() == [
        zlib.crc32(s.encode()) for s in strings
    ]


@pytest.mark.parametrize(
    "features",
    [HashedFeatures(1, 1, 10_000), HashedFeatures(1, 3, 97), HashedFeatures(2, 2, 64)],
)
def test_all_columns_match_reference_on_edge_cases(spark, monkeypatch, features):
    monkeypatch.setattr(ordering, "SLICE_ROWS", 8)
    rng = random.Random(1)
    docs = [
        (doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(-5, 120)
    ]
    docs += [
        (200, None),
        (201, ""),
        (202, " ,;\t"),
        (203, "ÉCOLE École_ba TE 4x"),
        (204, "x" * 70_000 + " ba"),
    ]
    docs += [
        (205, generate_text(rng, 60_000)),
        (None, generate_text(rng, 40)),
        docs[30],
        docs[30],
    ]
    targets = [generate_text(rng, 80, vocabulary=200) for _ in range(10)] + [None, ""]
    conflicting_columns_df = create_documents_df(spark, docs).withColumns(
        {name: F.lit(0) for name in ("weight", "rank", "position")}
    )
    result_df = importance_resample(
        conflicting_columns_df,
        create_documents_df(spark, enumerate(targets)),
        40,
        features,
        20,
        seed=7,
    )
    assert Counter(map(tuple, result_df.collect())) == reference_resampling(
        docs, targets, 40, features, 20, 7
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(doc_id, 1, 1, -gumbel_noise(doc_id, 0)) for doc_id in range(20, 0, -1)]
    weighted_df = create_small_df(
        spark, rows, "doc_id long, n_words long, n_features long, weight long"
    )
    sampled_df = sample_by_weight(weighted_df, 29, 0, 0).where("rank IS NOT NULL")
    assert dict(sampled_df.select("doc_id", "rank").collect()) == {
        rank: rank for rank in range(1, 6)
    }


def test_target_like_texts_are_sampled_in_proportion_to_weight(spark):
    rng = random.Random(2)
    vowel_translation = str.maketrans("aeioué", "yyyyyy")
    docs = [
        (
            doc_id,
            generate_text(rng, 30).translate(vowel_translation if doc_id % 5 else {}),
        )
        for doc_id in range(8000)
    ]
    rows = importance_resample(
        create_documents_df(spark, docs),
        create_documents_df(spark, [(0, generate_text(rng, 20_000))]),
        5,
    ).toPandas()
    is_target_like = rows.doc_id % 5 == 0
    odds = math.e ** (rows.weight / 1000)
    expected = odds[is_target_like].sum() / odds.sum()
    assert expected > 0.5 and is_target_like[
        rows["rank"].notna()
    ].mean() == pytest.approx(expected, abs=0.07)


def test_loaded_model_matches_fitted_model_on_new_texts(spark, tmp_path):
    rng = random.Random(3)
    raw_df, target_df, new_df = (
        create_documents_df(spark, [(n, generate_text(rng, 50)) for n in range(20)])
        for _ in range(3)
    )
    model = ImportanceModel.fit(raw_df, target_df, HashedFeatures(1, 2, 997))
    model.save(spark, str(tmp_path))
    weighted_rows = sorted(
        ImportanceModel.load(spark, str(tmp_path)).weigh(new_df).collect()
    )
    assert (
        weighted_rows == sorted(model.weigh(new_df).collect())
        and len({row.weight for row in weighted_rows}) > 1
    )


def test_select_sampled_documents_returns_full_rows_of_ranked_documents(spark):
    rng = random.Random(4)
    texts = {doc_id: generate_text(rng, 20) for doc_id in range(30)} | {
        30: None,
        31: "",
        32: generate_text(rng, 30_000),
        None: "ba",
    }
    docs_df = create_documents_df(spark, [*texts.items()] * 2).withColumn(
        "rank", F.lit(0)
    )
    ranked_df = importance_resample(docs_df, docs_df.limit(5), 80)
    ids = [row.doc_id for row in ranked_df.where("rank IS NOT NULL").collect()]
    sampled_df = select_sampled_documents(docs_df, ranked_df)
    assert sampled_df.dtypes == docs_df.dtypes and len(ids) == 52
    assert Counter(row[:2] for row in sampled_df.collect()) == Counter(
        (doc_id, texts[doc_id]) for doc_id in ids
    )
    assert (
        select_sampled_documents(docs_df.limit(0), ranked_df.limit(0)).collect() == []
    )


def test_empty_tables(spark):
    empty_df = create_documents_df(spark, [])
    docs = [(1, "ba te ba"), (2, None)]
    assert (
        importance_resample(empty_df, create_documents_df(spark, docs), 50).collect()
        == []
    )
    actual = importance_resample(
        create_documents_df(spark, docs), empty_df, 50
    ).collect()
    assert Counter(map(tuple, actual)) == reference_resampling(
        docs, [], 50, HashedFeatures(), 0, 0
    )


def test_query_matches_reference(spark, medium_dir):
    docs, targets = (
        pq.read_table(f"{medium_dir}/{name}.parquet").to_pydict()
        for name in ("documents", "benchmark")
    )
    texts = list(zip(docs["doc_id"], docs["text"]))
    expected = reference_resampling(
        texts, targets["text"], 10, HashedFeatures(1, 1, 10_000), 20, 2024
    )
    result_df = queries.resampled_documents(spark, medium_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert sorted(map(tuple, result_df.collect())) == sorted(
        (row[0], *row[2:]) for row in expected
    )
