"""Compare the scores that different model runs assign to the same rows.

Inputs have the columns ``id``, ``run_id``, ``label`` and ``score``. Duplicate rows are counted once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthlens.functions.expressions import as_columns, to_select_exprs
from hearthlens.operators.columns import with_expressions
from hearthlens.operators.ordering import with_running_totals
from hearthlens.settings import MAX_RUNS
from hearthlens.workspace import collect_bounded, materialize, create_small_df

# Critical value for a two-sided 95% confidence interval.
Z_SCORE_95 = 1.96

# A run may give every row the same score, so the join key is salted into this many buckets to avoid skew.
_SALT_BUCKETS = 1024

_COMPARISON_SCHEMA = (
    "run_a bigint, run_b bigint, positives bigint, negatives bigint, "
    "auc_a double, auc_b double, std_error double, low double, high double"
)


def list_runs(scores_df: DataFrame) -> list[int]:
    """Return the distinct run IDs in ascending order."""
    limit = MAX_RUNS.of(scores_df.sparkSession)
    description = f"runs; see {MAX_RUNS.name}"
    return sorted(
        run_id
        for (run_id,) in collect_bounded(
            scores_df.select("run_id").distinct(), limit, description
        )
    )


def _double_array_expression(expressions: Sequence[str]) -> str:
    return f"CAST(array({', '.join(expressions)}) AS array<double>)"


def scores_by_run(run_ids: Sequence[int]) -> str:
    """Build an aggregate expression that pivots a group's scores into an array, one per run and null if missing."""
    return _double_array_expression(
        [f"max(IF(run_id = {run_id}L, score, NULL))" for run_id in run_ids]
    )


def _delong_placements(scores_df: DataFrame, num_runs: int) -> DataFrame:
    """Compute DeLong ``placements`` per row and ``run``, one for each run, over the rows both runs scored.

    A placement is the fraction of the opposite class that the run ranks correctly against the row. Ties count as half.
    """
    count_exprs = {
        f"{class_name}_{run_index}": f"count_if(label = {label} AND scored[{run_index}])"
        for label, class_name in enumerate(["negatives", "positives"])
        for run_index in range(num_runs)
    }
    score_counts_df = scores_df.groupBy("run", "score").agg(
        *as_columns(count_exprs | {"salts": "collect_set(salt)"})
    )
    cumulative_df = with_running_totals(
        score_counts_df,
        ["run"],
        ["score"],
        {f"upto_{name}": name for name in count_exprs},
    )

    def fraction_below_expr(name: str) -> str:
        return f"try_divide(upto_{name} - {name} / 2, upto_{name}_total)"

    placement_exprs = {
        "if_positive": _double_array_expression(
            [
                fraction_below_expr(f"negatives_{run_index}")
                for run_index in range(num_runs)
            ]
        ),
        "if_negative": _double_array_expression(
            [
                f"1 - {fraction_below_expr(f'positives_{run_index}')}"
                for run_index in range(num_runs)
            ]
        ),
    }
    placements_df = cumulative_df.selectExpr(
        "run", "score", *to_select_exprs(placement_exprs), "explode(salts) AS salt"
    )
    joined_df = scores_df.drop("scored").join(placements_df, ["run", "score", "salt"])
    return joined_df.selectExpr(
        "id", "label", "run", "IF(label = 1, if_positive, if_negative) AS placements"
    )


def compare_aucs(scores_df: DataFrame) -> DataFrame:
    """Compare each pair of runs by AUC on their shared rows, with the difference's standard error and 95% interval.

    Two runs share a row if both scored its ID with the same label. The standard error follows DeLong et al. (1988) and
    is null if either class has fewer than two rows. Each run's scores are sorted once, in slices, for all comparisons.
    Run pairs are partially aggregated in the partition that generates them, so the exploded rows are never shuffled.
    """
    if len(run_ids := list_runs(scores_df)) < 2:
        return create_small_df(scores_df.sparkSession, [], _COMPARISON_SCHEMA)
    wide_df = materialize(
        scores_df.groupBy("id", "label").agg(
            F.expr(f"{scores_by_run(run_ids)} AS scores")
        )
    )
    helper_exprs = {
        "salt": f"int(pmod(xxhash64(id), {_SALT_BUCKETS}))",
        "scored": "transform(scores, own -> own IS NOT NULL)",
    }
    long_df = with_expressions(wide_df, helper_exprs).selectExpr(
        "id", "label", *helper_exprs, "posexplode(scores) AS (run, score)"
    )
    placements_df = _delong_placements(long_df.where("score IS NOT NULL"), len(run_ids))

    grouped_df = placements_df.groupBy("id", "label").agg(
        F.expr("collect_list(struct(run, placements)) AS runs")
    )
    pairs_df = grouped_df.selectExpr("label", "runs", "explode(runs) AS a").selectExpr(
        "label", "a", "explode(runs) AS b"
    )
    run_ids_expr = f"array({', '.join(f'{run_id}L' for run_id in run_ids)})"
    pair_exprs = {
        "run_a": f"{run_ids_expr}[a.run]",
        "run_b": f"{run_ids_expr}[b.run]",
        "in_a": "a.placements[b.run]",
        "in_b": "b.placements[a.run]",
    }
    class_conditions = ("label = 0", "label = 1")
    variance_exprs = (
        f"try_divide(var_samp(IF({condition}, in_a - in_b, NULL)), count_if({condition}))"
        for condition in class_conditions
    )
    agg_exprs = {
        "positives": "count_if(label = 1)",
        "negatives": "count_if(label = 0)",
        "auc_a": "avg(IF(label = 1, in_a, NULL))",
        "auc_b": "avg(IF(label = 1, in_b, NULL))",
        "std_error": f"sqrt({' + '.join(variance_exprs)})",
    }
    comparison_df = (
        with_expressions(pairs_df.where("a.run < b.run"), pair_exprs)
        .groupBy("run_a", "run_b")
        .agg(*as_columns(agg_exprs))
    )
    margin_of_error = f"{Z_SCORE_95}D * std_error"
    return with_expressions(
        comparison_df,
        {
            "low": f"auc_a - auc_b - {margin_of_error}",
            "high": f"auc_a - auc_b + {margin_of_error}",
        },
    )
