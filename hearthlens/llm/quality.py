"""An interpretable rule-based quality classifier, based on Friedman and Popescu's rule ensembles (RuleFit, 2008).

Every path from the root of a shallow tree is a conjunction of conditions on text statistics. A lasso logistic
regression selects and weights a few of these rules, and the model compiles to a native column expression.
"""

import math
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthlens.llm.corpus import sample_labelled_texts, select_labels, select_texts
from hearthlens.llm.text_statistics import STATISTICS, text_statistics
from hearthlens.workspace import materialize

_BRANCH_PATTERN = re.compile(
    r"^( +)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A comparison of one statistic with a threshold, using ``<=`` or ``>``."""

    statistic: str
    comparison: str
    threshold: float


Rule = tuple[Condition, ...]


def rule_to_sql(rule: Rule) -> str:
    """Convert a rule to a SQL predicate over its statistic columns."""
    return " AND ".join(
        f"{statistic} {comparison} {threshold!r}D"
        for statistic, comparison, threshold in rule
    )


def _simplify_path(path: Sequence[Condition]) -> Rule:
    """Return a path's conditions in sorted order, keeping only the deepest bound per statistic and operator."""
    return tuple(sorted({condition[:2]: condition for condition in path}.values()))


def extract_tree_rules(
    debug_string: str, feature_cols: Sequence[str]
) -> Iterator[Rule]:
    """Yield the rule for every non-root node, parsed from the ``toDebugString`` of an MLlib tree or forest."""
    path: dict[int, Condition] = {}
    for indent, feature, comparison, threshold in _BRANCH_PATTERN.findall(debug_string):
        path = {
            depth: condition for depth, condition in path.items() if depth < len(indent)
        }
        path[len(indent)] = Condition(
            feature_cols[int(feature)], comparison, float(threshold)
        )
        yield _simplify_path(list(path.values()))


@dataclass(frozen=True)
class RuleEnsemble:
    """A model whose log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self) -> Column:
        """Compile the rules into an expression for the probability of label 1. Requires their statistic columns."""
        terms = [
            f"IF({rule_to_sql(rule)}, {weight!r}D, 0D)"
            for rule, weight in self.weights.items()
        ]
        terms.append(f"{self.intercept!r}D")
        # Sum pairwise to keep the expression tree shallow, regardless of the number of rules.
        while len(terms) > 1:
            terms = [
                f"({' + '.join(terms[start : start + 2])})"
                for start in range(0, len(terms), 2)
            ]
        return F.expr(f"1 / (1 + exp(-({terms[0]})))")

    def score(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for every row, without a shuffle.

        Null text is treated as empty, and empty text is scored with all statistics 0. Long texts are not
        truncated. Duplicate rows and rows with a null id are scored like any other. Empty input gives an
        empty result, and other columns are ignored.
        """
        return text_statistics(select_texts(docs, id_col, text_col)).select(
            "doc_id", self.probability().alias("score")
        )


def _to_training_examples(df: DataFrame, feature_exprs: Sequence[str]) -> DataFrame:
    features = F.expr(
        f"array({', '.join(f'double({expression})' for expression in feature_exprs)})"
    )
    # Declaring both classes in the metadata saves MLlib a pass over the data to infer them.
    label = (
        F.col("label")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}})
    )
    return df.select(array_to_vector(features).alias("features"), label)


def fit_rule_ensemble(
    df: DataFrame,
    feature_cols: Sequence[str],
    trees: int = 32,
    depth: int = 3,
    l1_penalty: float = 1e-3,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit a rule ensemble on the numeric ``feature_cols`` to predict ``label``, which is 0 or 1.

    ``l1_penalty`` applies to unstandardised rule indicators, so a rule needs enough support to get a nonzero weight.
    If a class is missing or no split is found, the model predicts the smoothed positive rate: 0.5 for empty input.
    """
    count, positives = df.selectExpr("count(*)", "count_if(label = 1)").first()
    prior = RuleEnsemble(math.log((positives + 1) / (count - positives + 1)), {})
    if positives in (0, count):
        return prior
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, maxBins=128, seed=seed
    )
    rules = sorted(
        set(
            extract_tree_rules(
                forest.fit(_to_training_examples(df, feature_cols)).toDebugString,
                feature_cols,
            )
        )
    )
    if not rules:
        return prior
    lasso = LogisticRegression(
        regParam=l1_penalty, elasticNetParam=1, standardization=False, tol=1e-4
    )
    model = lasso.fit(_to_training_examples(df, [rule_to_sql(rule) for rule in rules]))
    weights = zip(rules, model.coefficients.toArray().tolist(), strict=True)
    return RuleEnsemble(
        model.intercept, {rule: weight for rule, weight in weights if weight}
    )


def fit_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_training_rows: int = 20_000,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules over text statistics on at most ``max_training_rows`` labelled documents, sampled by id.

    ``labels`` has ``id_col`` and ``label_col``. Labels that are null, are not 0 or 1, or match no document are
    ignored, and duplicate ids count once. The model does not depend on how the inputs are partitioned.
    """
    texts_df = select_texts(docs, id_col, text_col)
    sample_df = sample_labelled_texts(
        texts_df, select_labels(labels, id_col, label_col), max_training_rows, seed
    )
    # The random forest's sampling depends on row order, so sort the bounded sample to make training deterministic.
    training_df = materialize(
        text_statistics(sample_df).orderBy("doc_id").limit(max_training_rows)
    )
    return fit_rule_ensemble(training_df, STATISTICS, seed=seed)
