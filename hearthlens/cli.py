"""Run any job from the command line: ``python -m hearthlens <job> <data_dir> [options]``."""

import argparse
import inspect
from collections.abc import Sequence

from hearthlens.plans import (
    bayes_models,
    boosted_models,
    boosted_reports,
    deliveries,
    ensemble_reports,
    evaluation,
    exploration,
    findings,
    linear_models,
    matrices,
    model_choice,
    neighbour_models,
    preparation,
    quality,
    reports,
    rollups,
    stored_ensembles,
    stored_model,
    tree_models,
    workflow,
)
from hearthlens.session import build_session
from hearthlens.streaming import household_figures, monitors, scoring

JOBS = (
    workflow.survey_to_predictions,
    deliveries.ingest_household_csv,
    deliveries.ingest_person_csv,
    deliveries.infer_csv_schema,
    deliveries.score_csv_delivery,
    deliveries.merge_person_revisions,
    rollups.joined_members,
    rollups.member_flags,
    rollups.labour_vulnerability,
    rollups.housing_cost_clean,
    rollups.household_dependency,
    rollups.household_education_health,
    rollups.household_member_flags,
    rollups.household_work_shares,
    preparation.prepare_train_features,
    preparation.prepare_test_features,
    preparation.category_levels,
    preparation.unseen_level_audit,
    reports.numeric_profile_report,
    reports.job_type_report,
    reports.missing_job_type_report,
    exploration.first_joined_rows,
    exploration.unpivot_numeric,
    exploration.answer_frequencies,
    exploration.health_cover_by_age,
    exploration.missing_job_type_by_age,
    exploration.education_by_employment,
    exploration.housing_answers_by_tenure,
    exploration.mortgage_vs_imputed_rent,
    exploration.housing_cost_box_stats,
    exploration.low_housing_cost_counts,
    exploration.derived_value_audit,
    exploration.feature_histograms,
    exploration.numeric_feature_summary,
    exploration.category_feature_summary,
    exploration.class_balance,
    exploration.rural_tenure_counts,
    exploration.poverty_crosstabs,
    exploration.poverty_by_head_age,
    exploration.area_poverty_profile,
    exploration.approx_area_quantiles,
    quality.survey_integrity_audit,
    quality.codebook_violations,
    quality.train_test_shift,
    quality.approx_column_cardinality,
    matrices.model_input,
    matrices.complete_cases,
    matrices.design_matrix,
    matrices.ordinal_matrix,
    matrices.standardize_features,
    matrices.stratified_folds,
    matrices.ordered_folds,
    matrices.smote_balance,
    linear_models.logistic_predictions,
    linear_models.elastic_net_predictions,
    linear_models.smote_elastic_net_predictions,
    linear_models.logistic_model_comparison,
    linear_models.elastic_net_grid_search,
    linear_models.logistic_feature_elimination,
    linear_models.linear_discriminant_cv,
    linear_models.quadratic_discriminant_cv,
    bayes_models.naive_bayes_predictions,
    bayes_models.naive_bayes_fold_f1,
    neighbour_models.knn_classify,
    neighbour_models.knn_k_search,
    tree_models.decision_tree_leaves,
    tree_models.tree_depth_search,
    tree_models.tree_pruning_search,
    tree_models.adaboost_rounds,
    tree_models.forest_mtry_sweep,
    tree_models.forest_predictions,
    tree_models.forest_wide_predictions,
    tree_models.forest_importance,
    ensemble_reports.forest_error_curve,
    ensemble_reports.ensemble_permutation_importance,
    boosted_models.boosting_full_predictions,
    boosted_models.boosting_compact_predictions,
    boosted_models.gradient_boosting_grid_search,
    boosted_models.boosting_early_stopping,
    boosted_models.boosting_bayesian_search,
    boosted_reports.boosting_leaf_segments,
    boosted_reports.boosting_importance,
    boosted_reports.explain_boosted_predictions,
    boosted_reports.adapt_boosting_to_area,
    stored_model.store_elastic_net,
    stored_model.score_with_stored_model,
    stored_model.rescore_after_revisions,
    stored_ensembles.store_ensembles,
    stored_ensembles.score_with_stored_ensembles,
    model_choice.select_best_model,
    model_choice.tune_custom_model,
    findings.estimate_area_poverty,
    findings.logistic_coefficients,
    findings.predictor_correlations,
    findings.explain_predictions,
    findings.validate_unseen_provinces,
    evaluation.score_calibration,
    evaluation.class_metrics,
    evaluation.log_loss,
    evaluation.roc_curve,
    evaluation.approx_roc_curve,
    evaluation.roc_auc,
    evaluation.pr_auc,
    evaluation.closest_topleft,
    evaluation.threshold_sweep,
    evaluation.best_f1_threshold,
    evaluation.apply_threshold,
    evaluation.rank_model_runs,
    evaluation.metrics_by_area,
    evaluation.compare_model_runs,
    evaluation.blend_model_runs,
    monitors.stream_numeric_profile,
    monitors.stream_confusion_matrix,
    household_figures.stream_household_rollup,
    household_figures.stream_revised_rollups,
    scoring.stream_score_households,
)


def _build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, exposing the job's optional parameters as options."""
    parser = argparse.ArgumentParser(
        prog="hearthlens", description="Household-survey jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            job.__name__, help=summary, description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="the folder of the survey tables")
        subparser.add_argument(
            "--result",
            help="a new folder to store the result in, instead of printing its start",
        )
        for name, parameter in list(inspect.signature(job).parameters.items())[2:]:
            default = parameter.default
            sample_value, nargs = (
                (default[0], "+") if isinstance(default, tuple) else (default, None)
            )
            arg_type = str if sample_value is None else type(sample_value)
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                type=arg_type,
                nargs=nargs,
                default=default,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    result_path = options.pop("result")
    result_df = job(build_session(), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(truncate=False)
