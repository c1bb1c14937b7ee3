"""Classification metrics as SQL expressions over the confusion matrix counts ``tp``, ``fp``, ``fn`` and ``tn``."""

from hearthlens.functions.expressions import nullable_flag

PRECISION = "try_divide(tp, tp + fp)"
RECALL = "try_divide(tp, tp + fn)"
SPECIFICITY = "try_divide(tn, tn + fp)"
F1 = "IF(tp > 0, 2 * tp / (2 * tp + fp + fn), NULL)"
TOTAL_ROWS = "(tp + fp + fn + tn)"

CLASS_METRICS = {
    "precision": PRECISION,
    "recall": RECALL,
    "specificity": SPECIFICITY,
    "npv": "try_divide(tn, tn + fn)",
    "accuracy": f"try_divide(tp + tn, {TOTAL_ROWS})",
    "detection_rate": f"try_divide(tp, {TOTAL_ROWS})",
    "balanced_accuracy": f"({RECALL} + {SPECIFICITY}) / 2",
    "f1": F1,
    # Cohen's kappa, simplified to a single division. Counts are multiplied as doubles to avoid integer overflow.
    "kappa": (
        "try_divide(2 * (double(tp) * tn - double(fn) * fp),"
        " double(tp + fp) * (fp + tn) + double(tp + fn) * (fn + tn))"
    ),
}

# Clip likelihoods so that an incorrect score of exactly 0 or 1 has a finite loss.
LOG_LOSS_EPSILON = 1e-15
ROW_LOG_LOSS = f"-ln(least(greatest(IF(label = 1, score, 1 - score), {LOG_LOSS_EPSILON}), 1 - {LOG_LOSS_EPSILON}))"


def exact_mean(metric: str) -> str:
    """Average a metric over a group, summing as decimals so that identical sets of folds tie exactly."""
    return (
        f"try_divide(double(sum(CAST({metric} AS decimal(28, 24)))), count({metric}))"
    )


def classify(score: str, threshold: str | float, inclusive: bool = False) -> str:
    """Return 1 if the score exceeds the threshold (or equals it, if ``inclusive``), otherwise 0.

    The result is null if the score is null or outside [0, 1].
    """
    comparison = ">=" if inclusive else ">"
    return f"IF({score} BETWEEN 0 AND 1, {nullable_flag(f'{score} {comparison} {threshold}')}, NULL)"
