"""Leave-one-group-out cross-validation, which evaluates a model on unseen groups such as locations or years."""

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame

from hearthlens.functions.expressions import as_columns
from hearthlens.models.dataset import Dataset
from hearthlens.models.logistic import LogisticSetting, fit_logistic
from hearthlens.operators.columns import with_expressions
from hearthlens.operators.joins import null_safe_join, prepare_lookup_table
from hearthlens.operators.metrics import CLASS_COUNTS
from hearthlens.operators.ordering import with_position
from hearthlens.workspace import materialize, repartition_and_materialize

# Maximum number of groups whose fits share passes over the data. Additional groups are processed in further batches.
GROUPS_PER_BATCH = 64


def score_leave_one_group_out(
    data: Dataset, groups_df: DataFrame, group_col: str, setting: LogisticSetting
) -> DataFrame:
    """Return each labelled row's ``id``, ``label``, group and ``score`` from a logistic fit on all the other groups.

    ``groups_df`` has one row per ``id``, with its group in ``group_col``; null is treated as its own group. Each fit
    scales its terms and drops constant ones using only its training rows. If those rows are missing a class, the
    held-out group's scores are null.
    """
    labelled_df = repartition_and_materialize(data.labelled.join(groups_df, "id"), "id")
    class_counts_df = materialize(
        labelled_df.groupBy(group_col).agg(*as_columns(CLASS_COUNTS))
    )
    class_totals = class_counts_df.selectExpr(
        *(f"nvl(sum({name}), 0)" for name in CLASS_COUNTS)
    ).first()
    scorable_groups_df = class_counts_df.where(
        " AND ".join(
            f"{name} < {total}" for name, total in zip(CLASS_COUNTS, class_totals)
        )
    )
    group_index_df = prepare_lookup_table(
        with_position(scorable_groups_df, [], [group_col]).select(group_col, "position")
    )
    labelled_df = null_safe_join(labelled_df, group_index_df, [group_col], "left")
    num_groups = group_index_df.count()

    scored_dfs = [
        labelled_df.where("position IS NULL").selectExpr(
            "id", "label", group_col, "double(NULL) AS score"
        )
    ]
    for offset in range(0, num_groups, GROUPS_PER_BATCH):
        held_out_folds = range(1, min(GROUPS_PER_BATCH, num_groups - offset) + 1)
        fold_expr = f"int(IF(position - {offset} BETWEEN 1 AND {held_out_folds[-1]}, position - {offset}, {held_out_folds.stop}))"
        batch_data = replace(
            data,
            rows=with_expressions(labelled_df, {"fold": fold_expr}),
            folds=held_out_folds.stop,
        )
        batch_scores_df = fit_logistic(batch_data, [setting], held_out_folds).score(
            batch_data.rows, ["id", "label", group_col]
        )
        scored_dfs.append(
            materialize(
                batch_scores_df.selectExpr(
                    "id", "label", group_col, "scores[0] AS score"
                )
            )
        )
    return reduce(DataFrame.union, scored_dfs)
