"""Tests for decision trees against exhaustive search, and for the binning and sampling shared by all tree models."""

from itertools import combinations

import numpy as np
import pytest

from hearthlens.models.dataset import FINAL_FOLD
from hearthlens.models.trees.adaboost import score_by_round, fit_adaboost
from hearthlens.models.trees.bins import bin_rows
from hearthlens.models.trees.cart import grow_classification_trees
from hearthlens.models.trees.draws import bootstrap_counts, sample_predictors, tree_keys
from tests.builders import SyntheticSample


@pytest.fixture(scope="module")
def sample(spark):
    return SyntheticSample(spark, rows=300)


@pytest.fixture(scope="module")
def binned(sample):
    return bin_rows(sample.data)


@pytest.fixture(scope="module")
def grown(binned):
    return grow_classification_trees(binned, [FINAL_FOLD, 1], max_depth=50)


def _enumerate_splits(x):
    for column in (0, 1):
        yield from (x[:, column] <= threshold for threshold in np.unique(x[:, column]))
    yield from (
        np.isin(x[:, 2], levels)
        for size in (1, 2)
        for levels in combinations(range(1, 5), size)
    )


def _exhaustive_leaves(x, labels):
    def gini_impurity(mask):
        return sum(
            child_labels.sum() * (1 - child_labels.mean())
            for child_labels in (labels[mask], labels[~mask])
        )

    valid_splits = (
        [mask for mask in _enumerate_splits(x) if 7 <= mask.sum() <= len(x) - 7]
        if len(x) >= 20
        else []
    )
    best_split = min(valid_splits, key=gini_impurity, default=None)
    if (
        best_split is None
        or gini_impurity(best_split) > labels.sum() * (1 - labels.mean()) - 1e-9
    ):
        return [(len(labels), labels.sum())]
    return _exhaustive_leaves(x[best_split], labels[best_split]) + _exhaustive_leaves(
        x[~best_split], labels[~best_split]
    )


def test_tree_leaves_match_exhaustive_search(sample, grown):
    leaf_sums = grown.trees.sums[grown.final_leaves(grown.trees.is_leaf)]
    expected = _exhaustive_leaves(
        sample.x[sample.fitted(FINAL_FOLD)], sample.label[sample.fitted(FINAL_FOLD)]
    )
    assert sorted(zip(leaf_sums.real, leaf_sums.imag)) == sorted(expected)


@pytest.mark.parametrize("complexity", [0.0, 0.02, 0.05, 1.0])
def test_pruning_selects_smallest_subtree_with_minimal_cost_complexity(
    grown, complexity
):
    trees = grown.trees

    def enumerate_subtrees(node):
        yield trees.errors[node], 1
        if not trees.is_leaf[node]:
            for left_errors, left_leaves in enumerate_subtrees(trees.left[node]):
                yield from (
                    (left_errors + right_errors, left_leaves + right_leaves)
                    for right_errors, right_leaves in enumerate_subtrees(
                        trees.left[node] + 1
                    )
                )

    expected = min(
        enumerate_subtrees(0),
        key=lambda tree: (tree[0] + complexity * trees.errors[0] * tree[1], tree[1]),
    )
    leaf_ids = grown.final_leaves(grown.prune(complexity))
    assert (trees.errors[leaf_ids].sum(), len(leaf_ids)) == expected


def test_segment_rules_reproduce_leaf_counts(sample, grown):
    segments = grown.segments(grown.cut_at_depth(3)).collect()
    count_exprs = [
        f"array(count_if({row.rule}), count_if({row.rule} AND label = 1))"
        for row in segments
    ]
    actual = sample.by_name.where("fold > 0").selectExpr(*count_exprs).first()
    assert list(actual) == [[row.rows, row.positives] for row in segments]
    assert len(segments) <= 8


def test_adaboost_reduces_training_error(binned):
    errors_by_round = (
        score_by_round(binned.labelled, fit_adaboost(binned, rounds=6, max_depth=1))
        .selectExpr("round", "int(int(margin > 0) != label) AS wrong")
        .groupBy("round")
        .sum("wrong")
    )
    errors_by_round = dict(errors_by_round.collect())
    assert errors_by_round[6] < errors_by_round[1]


def test_uses_equal_frequency_bins_when_cardinality_exceeds_max_bins(sample):
    data = bin_rows(sample.data, max_bins=8)
    assert data.bins.widths[:2].tolist() == [8, 7]
    bin_counts = np.bincount([row.codes[0] for row in data.labelled.collect()])
    assert bin_counts == pytest.approx(data.labelled_rows / 8, abs=3)


def test_bootstrap_and_predictor_sampling_have_expected_distributions():
    keys = np.arange(50_000)
    counts = bootstrap_counts(keys, tree_keys(1, 0))
    assert (counts.mean(), (counts == 0).mean()) == pytest.approx(
        (1, np.exp(-1)), abs=0.015
    )
    assert (
        abs(np.corrcoef(counts, bootstrap_counts(keys, tree_keys(1, 1)))[0, 1]) < 0.02
    )
    sampled_predictors = sample_predictors(tree_keys(1, keys), 7, 2)
    assert (sampled_predictors[:, 0] != sampled_predictors[:, 1]).all()
    assert np.bincount(
        sampled_predictors.ravel()
    ) / sampled_predictors.size == pytest.approx([1 / 7] * 7, abs=0.005)
