"""Test text statistics against hand-computed values, and the rule ensemble's held-out accuracy on synthetically corrupted texts."""

import math
import operator
import random

import pyarrow as pa
import pytest

from hearthlens.llm.quality import Condition, fit_quality_rules, extract_tree_rules
from hearthlens.llm.text_statistics import STATISTICS, compute_statistics
from hearthlens.workspace import create_small_df
from tests.llm.corpora import create_documents_df, generate_text

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_of_short_and_empty_texts():
    stats = compute_statistics(pa.array(["", "Go go go.\n\n12 | é\nGo go go.", "a a"]))
    assert list(stats) == list(STATISTICS)
    assert not any(values[0] for values in stats.values())
    assert stats["stutter_share"][2] == 1 / 2
    assert {name: values[1] for name, values in stats.items()} == pytest.approx(
        {
            "words": 9,
            "mean_word_bytes": 19 / 9,
            "mean_line_words": 3,
            "upper_share": 2 / 27,
            "digit_share": 2 / 27,
            "punctuation_share": 2 / 27,
            "symbol_share": 1 / 27,
            "short_word_share": 1,
            "letter_word_share": 7 / 9,
            "sentence_end_share": 2 / 9,
            "top_word_share": 2 / 9,
            "stutter_share": 0,
            "repeated_word_share": 3 / 9,
            "repeated_trigram_share": 1 / 7,
            "repeated_line_share": 1 / 3,
        }
    )


def test_each_tree_node_yields_conjunction_of_path_conditions():
    debug_string = """
  Tree 0 (weight 1.0):
    If (feature 0 <= 5.0)
     If (feature 0 <= 2.5E-4)
      Predict: 1.0
     Else (feature 0 > 2.5E-4)
      Predict: 0.0
    Else (feature 0 > 5.0)
     Predict: 1.0"""
    assert list(extract_tree_rules(debug_string, ["a"])) == [
        (Condition("a", "<=", 5),),
        (Condition("a", "<=", 0.00025),),
        (Condition("a", "<=", 5), Condition("a", ">", 0.00025)),
        (Condition("a", ">", 5),),
    ]


def test_sparse_rule_ensemble_classifies_held_out_texts(spark):
    rng = random.Random(2)
    corruptions = [
        lambda word: f"{word} |",
        lambda word: f"{word} " * 6,
        lambda word: f"{word}###",
    ]
    texts = [generate_text(rng, rng.randrange(20, 300)) for _ in range(600)]
    for doc_id in range(0, 600, 4):
        texts[doc_id] = " ".join(map(corruptions[doc_id % 3], texts[doc_id].split()))
    edge_case_rows = [
        (600, None),
        (601, ""),
        (602, generate_text(rng, 100_000)),
        (1, texts[1]),
        (None, texts[2]),
    ]
    docs_df = create_documents_df(spark, [*enumerate(texts), *edge_case_rows])
    labels_df = create_small_df(
        spark, [*((n, int(n % 4 > 0)) for n in range(400)), (600, None)], LABELS_SCHEMA
    )
    model = fit_quality_rules(docs_df, labels_df)
    scores = model.score(docs_df).collect()
    scores_by_id = dict(scores)
    assert len(scores) == 605 and all(0 < score < 1 for _, score in scores)
    assert 0 < len(model.weights) < 60
    assert sum((scores_by_id[n] >= 0.5) == (n % 4 > 0) for n in range(400, 600)) >= 196
    assert (
        scores_by_id[600] == scores_by_id[601] and scores_by_id[None] == scores_by_id[2]
    )

    stats = compute_statistics(pa.array(texts))
    comparators = {"<=": operator.le, ">": operator.gt}
    for n in range(0, 600, 7):
        active_weights = (
            w
            for rule, w in model.weights.items()
            if all(comparators[c](stats[s][n], t) for s, c, t in rule)
        )
        assert scores_by_id[n] == pytest.approx(
            1 / (1 + math.exp(-model.intercept - sum(active_weights)))
        )


def test_score_falls_back_to_smoothed_prior_without_both_classes(spark):
    docs_df = create_documents_df(spark, [(1, "a"), (2, "b")])
    empty_df = create_documents_df(spark, [])
    labels_df = create_small_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    assert fit_quality_rules(docs_df, labels_df).score(
        docs_df
    ).first().score == pytest.approx(3 / 4)
    assert fit_quality_rules(empty_df, labels_df).score(empty_df).collect() == []
