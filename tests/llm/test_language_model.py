"""Test the sharded Katz backoff model against a dict-based implementation of the textbook recursion."""

import math
import random
import shutil
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest

from hearthlens.llm.language_model import KatzModel
from hearthlens.llm.ngram_table import spellings
from hearthlens.llm.shards import BlockCodec, Records, concat_records
from tests.llm.corpora import create_documents_df, generate_text, split_words

START, END, UNSEEN = object(), object(), object()


def ngrams(text, order):
    tokens = [START] * (order - 1) + split_words(text) + [END]
    return [tuple(tokens[end - order : end]) for end in range(order, len(tokens) + 1)]


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.following = defaultdict(Counter)
        self.tallies = Counter()
        for size in range(1, order + 1):
            for ngram, count in Counter(
                ngram for text in texts for ngram in ngrams(text, size)
            ).items():
                self.following[ngram[:-1]][ngram[-1]] = count
                self.tallies[size, count] += 1
        self.unseen_words = len(self.following[()]) + 1
        self.seen, self.backoff = cache(self.seen), cache(self.backoff)

    def discount(self, size, count):
        if count > 5:
            return 1
        cutoff_correction = 6 * self.tallies[size, 6] / self.tallies[size, 1]
        good_turing_count = (
            (count + 1) * self.tallies[size, count + 1] / self.tallies[size, count]
        )
        factor = (good_turing_count / count - cutoff_correction) / (
            1 - cutoff_correction
        )
        return factor if 0 < factor < 1 else 1

    def seen(self, context):
        counts = self.following[context]
        discounted = {
            word: count * self.discount(len(context) + 1, count)
            for word, count in counts.items()
        }
        denominator = counts.total() + (discounted == counts)
        return {word: count / denominator for word, count in discounted.items()}

    def backoff(self, context):
        seen_probs = self.seen(context)
        return (1 - sum(seen_probs.values())) / (
            1
            - sum(self.probability(context[1:], word) for word in seen_probs if context)
        )

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.backoff(context) * (
            self.probability(context[1:], word) if context else 1 / self.unseen_words
        )


@pytest.fixture(scope="module")
def training():
    rng = random.Random(5)
    return [
        *(generate_text(rng, rng.randrange(200), 20_000) for _ in range(150)),
        "ba te " * 4000,
        "Solo Pair " * 9,
        None,
        "",
    ]


@pytest.fixture(scope="module")
def stored(spark, training, tmp_path_factory):
    path = tmp_path_factory.mktemp("katz") / "model"
    KatzModel.fit(
        create_documents_df(spark, enumerate(training)), 3, path=str(path), shards=5
    )
    return path


def test_reference_model_probabilities_sum_to_one(training):
    reference = ReferenceKatzModel(training, 3)
    for context in [
        (),
        ("te",),
        ("ba", "te"),
        ("pair", "solo"),
        (START, START),
        ("never", "seen"),
    ]:
        in_vocab_mass = sum(
            reference.probability(context, word) for word in reference.following[()]
        )
        assert in_vocab_mass + reference.unseen_words * reference.probability(
            context, UNSEEN
        ) == pytest.approx(1, abs=1e-12)


@pytest.mark.parametrize("order", [1, 2, 3])
def test_saved_model_scores_match_reference(spark, training, stored, order):
    rng = random.Random(6)
    held_out = [
        *(generate_text(rng, 80, 20_000) for _ in range(30)),
        "solo solo PAIR unheard ba te te",
        generate_text(rng, 50_000),
    ]
    rows = [
        *enumerate(training + held_out),
        (3, training[3]),
        (-(2**62), "ba"),
        (None, "te"),
    ]
    model = KatzModel(spark, str(stored), order)
    reference = ReferenceKatzModel(training, order)
    counts = reference.following[()]
    expected = defaultdict(lambda: np.zeros(4))
    denominator = counts.total() + len(counts) + 1
    for doc_id, text in rows[:-1]:
        for *context, word in ngrams(text, order):
            log_probs = (
                math.log10((counts[word] + 1) / denominator),
                math.log10(reference.probability(tuple(context), word)),
            )
            expected[doc_id] += (1, word in counts, *log_probs)
    actual = model.score(create_documents_df(spark, rows)).collect()
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    for row in actual:
        assert row[1:] == pytest.approx(expected[row.doc_id], abs=1e-6)


def test_writes_one_parquet_file_per_order_and_shard(stored):
    assert len(list(stored.glob("ngrams/order=*/*.parquet"))) == 3 * 5


def test_spark_reads_every_ngram_with_its_count_probability_and_backoff(
    spark, training, stored
):
    reference = ReferenceKatzModel(training, 3)
    words_by_hash = dict(
        spellings(create_documents_df(spark, enumerate(training))).collect()
    )
    expected = {
        (*context, word): n
        for context, counts in reference.following.items()
        for word, n in counts.items()
    }
    for row in (
        spark.read.parquet(str(stored / "ngrams"), mergeSchema=True)
        .toArrow()
        .to_pylist()
    ):
        context = tuple(
            words_by_hash.get(row[f"context_{position}"], START)
            for position in range(1, row["order"])
        )
        word = words_by_hash.get(row["word"], END)
        assert (row["count"], row["word_count"]) == (
            expected.pop((*context, word)),
            reference.following[()][word],
        )
        assert math.isclose(row["probability"], reference.probability(context, word))
        assert math.isclose(row["backoff"], reference.backoff(context))
    assert not expected


def test_scores_are_independent_of_partitioning_and_row_order(
    spark, training, stored, tmp_path
):
    model = KatzModel(spark, str(stored), 2)
    docs_df = create_documents_df(spark, enumerate(["te unheard ba", *training[:20]]))
    shutil.copytree(stored / "summary", tmp_path / "summary")
    for order in (1, 2):
        repartitioned_df = (
            model.ngrams(order)
            .repartition(3, "word")
            .sortWithinPartitions("shard", "word")
        )
        repartitioned_df.write.parquet(str(tmp_path / f"ngrams/order={order}"))
    assert sorted(
        KatzModel(spark, str(tmp_path), 2).score(docs_df).collect()
    ) == sorted(model.score(docs_df).collect())


def test_block_codec_round_trip():
    rng = np.random.default_rng(0)
    hashes = rng.integers(-(2**63), 2**63, 50)
    records = Records(
        rng.choice(hashes, (2, 999)), rng.integers(-(2**63), 2**63, (3, 999))
    )
    codec = BlockCodec(hashes[:30])
    shards = rng.integers(300, size=999)
    encoded = codec.deal(records, shards)
    assert encoded["shard"] == sorted(set(shards))
    for decoded, original in zip(
        concat_records(codec.stream(encoded["block"], 100)), records, strict=True
    ):
        assert np.array_equal(decoded, original[:, np.argsort(shards, kind="stable")])


def test_empty_inputs(spark):
    model = KatzModel.fit(create_documents_df(spark, []), 2)
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert model.score(create_documents_df(spark, [(1, "two words")])).collect() == [
        (1, 3, 0, 0, 0)
    ]
