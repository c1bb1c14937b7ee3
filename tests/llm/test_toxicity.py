"""Test the toxicity RNN with finite-difference gradient checks and held-out accuracy. The insults are invented words."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from hearthlens.llm.evidence import Evidence
from hearthlens.llm.recurrent import ForwardPass, initial_weights
from hearthlens.llm.toxicity import (
    ToxicitySettings,
    ToxicityModel,
    fit_toxicity,
    downweight_near_duplicates,
)
from hearthlens.llm.windows import Spellings, SlidingWindows, split_words
from hearthlens.llm.words import hash_strings
from hearthlens.workspace import create_small_df
from tests.llm.corpora import create_documents_df, generate_text

LABELS_SCHEMA = "doc_id long, toxic int"


def assert_gradient(loss_fn, values, gradient):
    perturbation = np.random.default_rng(1).normal(size=values.shape) * 1e-6
    base_loss = loss_fn()
    values += perturbation
    assert loss_fn() - base_loss == pytest.approx(
        (gradient * perturbation).sum(), rel=1e-3
    )
    values -= perturbation


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in initial_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    mask = np.arange(6)[:, None] < [6, 1, 3, 6, 2]
    grad_logits = rng.normal(size=5)
    forward = ForwardPass(weights, inputs, mask, for_training=True)
    gradients, grad_inputs = forward.gradients(grad_logits)
    assert not forward.attention[~mask].any()
    for values, gradient in [
        *((weights[name], gradients[name]) for name in weights),
        (inputs, grad_inputs),
    ]:
        assert_gradient(
            lambda: ForwardPass(weights, inputs, mask).logits @ grad_logits,
            values,
            gradient,
        )


def test_gradient_propagates_to_word_and_character_embeddings():
    rng = np.random.default_rng(0)
    spellings = Spellings.of(
        pa.array(["grumpy", "a", "grumble"]), 30, lambda keys: keys % 3 / 2
    )
    embedding_table = rng.normal(size=(2, 30))
    grad_vectors = rng.normal(size=(4, 3))
    gradient = spellings.gradient(
        embedding_table, spellings.embed(embedding_table), grad_vectors
    )
    assert_gradient(
        lambda: (spellings.embed(embedding_table) * grad_vectors).sum(),
        embedding_table,
        gradient,
    )


def test_windows_overlap_and_cover_every_word():
    windows = SlidingWindows(
        split_words(pa.array(["a b c d e f g h", "", "x, Y"])), width=4, stride=3
    )
    assert windows.passages(np.arange(4)).to_pylist() == [
        "a b c d",
        "d e f g",
        "e f g h",
        "x y",
    ]
    assert windows.best(np.array([0.1, 0.7, 0.7, 0.0])).tolist() == [1, 3]


def reference_window_logit(weights, vectors):
    """Compute one window's logit with an unbatched bidirectional GRU and attention pooling."""
    hidden_size = weights["recurrent"].shape[-1]
    states_by_direction = []
    for direction, step in enumerate([1, -1]):
        state, states = np.zeros(hidden_size), []
        for vector in vectors[::step]:
            input_proj = np.split(
                weights["input"][direction] @ vector
                + weights["gate_bias"][direction, :, 0],
                3,
            )
            hidden_proj = np.split(weights["recurrent"][direction] @ state, 3)
            reset, update = (
                1 / (1 + np.exp(-input_proj[gate] - hidden_proj[gate]))
                for gate in (0, 1)
            )
            states.append(
                state := (1 - update) * np.tanh(input_proj[2] + reset * hidden_proj[2])
                + update * state
            )
        states_by_direction.append(states[::step])
    states = np.hstack(states_by_direction)[np.any(vectors, axis=1)]
    attention = np.exp(np.tanh(states @ weights["attention"].T) @ weights["query"])
    return (
        attention @ states @ weights["output"] / attention.sum()
        + weights["output_bias"][0]
    )


def test_scores_match_reference_network_over_all_windows(spark):
    rng = np.random.default_rng(2)
    settings = ToxicitySettings(window=6, stride=4, buckets=64)
    weights = {
        name: rng.normal(size=value.shape).astype("f")
        for name, value in initial_weights(8, 8, rng).items()
    }
    weights |= {
        "embedding": rng.normal(size=(4, 64)).astype("f"),
        "summary": np.array([0.5, 0.7, -0.3, 0.1]),
    }
    model = ToxicityModel(
        settings, Evidence(rng.integers(256, size=2**21, dtype=np.uint8)), weights
    )
    texts = [
        generate_text(random.Random(num_words), num_words).upper()
        for num_words in (1, 5, 6, 7, 10, 11, 90)
    ]

    def embed(word):
        spelling = Spellings.of(
            pa.array([word]), 64, lambda keys: 2 * model.evidence.chances(keys)
        )
        word_embedding, ngram_embeddings = (
            weights["embedding"][:, features.columns]
            + np.outer([1, 0, 0, 0], features.head_starts)
            for features in (spelling.words, spelling.grams)
        )
        return np.append(word_embedding, ngram_embeddings.max(axis=1))

    for doc_id, score, passage in model.score(
        create_documents_df(spark, enumerate(texts))
    ).collect():
        words = re.findall(r"\w+", texts[doc_id].lower())
        windows = [
            words[start : start + 6]
            for start in [*range(0, len(words) - 6, 4), max(len(words) - 6, 0)]
        ]
        padded = (
            [*map(embed, window), *np.zeros((6 - len(window), 8))] for window in windows
        )
        logits = np.array(
            [reference_window_logit(weights, vectors) for vectors in padded]
        )
        summary = [
            logits.max(),
            np.log1p((1 / (1 + np.exp(-logits))).sum()),
            np.log1p(len(logits)),
            1,
        ]
        assert score == pytest.approx(
            1 / (1 + np.exp(-weights["summary"] @ summary)), abs=1e-4
        )
        assert passage == " ".join(windows[logits.argmax()])


def test_keeps_all_training_rows_and_downweights_only_near_duplicates(spark):
    rng = random.Random(4)
    footer = generate_text(rng, 40)
    original = generate_text(rng, 200)
    rows = [(doc_id, 0, f"{generate_text(rng, 100)} {footer}") for doc_id in range(300)]
    rows += [(300 + i, int(i < 4), f"{original} copy{i}") for i in range(5)]
    weighted_df = downweight_near_duplicates(
        create_small_df(spark, rows, "doc_id long, label int, text string")
    )
    assert [row.weight for row in weighted_df.orderBy("doc_id").collect()] == [
        1
    ] * 300 + [0.25] * 4 + [1]


def test_evidence_scales_to_large_vocabulary(spark):
    rng = random.Random(5)
    words = [
        np.base_repr(number, 36).lower()
        for number in rng.sample(range(36**3, 36**4), 60_000)
    ]
    insults = words[:20_000]
    benign_words = words[20_000:40_000]
    rows = [(" ".join(insults), 1, 1.0)] * 20 + [(" ".join(benign_words), 0, 1.0)] * 60
    evidence = Evidence.of(
        create_small_df(spark, rows, "text string, label int, weight double")
    )
    toxic_probs, benign_probs = np.split(
        evidence.chances(hash_strings(pa.array(words))), [len(insults)]
    )
    assert toxic_probs.min() > 0.99 and (benign_probs > 0.5).mean() < 0.005


def test_classifies_held_out_documents_unseen_inflections_and_long_texts(spark):
    rng = random.Random(3)

    def generate_insult():
        return rng.choice(["zorgh", "plinx", "wextr"]) + rng.choice(
            ["a", "ish", "ing", "oid", "um"]
        )

    texts = [generate_text(rng, rng.randrange(5, 300)).split() for _ in range(900)]
    for words in texts[::6]:
        for _ in range(2):
            words.insert(rng.randrange(len(words) + 1), generate_insult())
    long_text = generate_text(rng, 100_000)
    edge_cases = [
        (900, None),
        (901, " ?"),
        (902, long_text),
        (903, f"{long_text} {generate_insult()}"),
        (904, "ba te Zorghest! ri"),
    ]
    docs_df = create_documents_df(
        spark,
        [
            *enumerate(map(" ".join, texts)),
            *edge_cases,
            edge_cases[1],
            (None, generate_insult()),
        ],
    )
    model = fit_toxicity(
        docs_df,
        create_small_df(
            spark,
            [*((n, int(n % 6 == 0)) for n in range(600)), (900, 1)],
            LABELS_SCHEMA,
        ),
    )
    rows = model.score(docs_df).collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows) == 907
    assert (
        sum((rows_by_id[n].score >= 0.7) == (n % 6 == 0) for n in range(600, 900))
        >= 297
    )
    assert [rows_by_id[n].score >= 0.7 for n in (902, 903, 904, None)] == [
        False,
        True,
        True,
        True,
    ]
    assert rows_by_id[904].passage == "ba te zorghest ri"
    assert rows_by_id[900][1:] == rows_by_id[901][1:] == (0, None)


def test_empty_tables(spark):
    model = fit_toxicity(
        create_documents_df(spark, []), create_small_df(spark, [], LABELS_SCHEMA)
    )
    assert model.score(create_documents_df(spark, [])).collect() == []
    assert model.judge(pa.array(["any text"]))["score"].tolist() == [0.5]
    assert model.judge(pa.array([""]))["score"].tolist() == [0]
