"""Human-readable CSV reports. Each is written to its own subdirectory of the output directory."""

from pyspark.sql import DataFrame, SparkSession

from hearthlens.operators.columns import with_expressions, numeric_columns
from hearthlens.operators.profiling import (
    fill_missing_variables,
    numeric_profile,
    with_total,
)
from hearthlens.plans.exploration import count_persons, summarise_both_splits
from hearthlens.plans.rollups import joined_members
from hearthlens.sources.sinks import write_report
from hearthlens.workspace import materialize, resolve_output_dir

NUMERIC_PROFILE = "numeric_profile"
JOB_TYPES = "job_types"
MISSING_JOB_TYPES = "missing_job_types"

# Column name -> CSV header in the saved reports.
_PROFILE_HEADERS = {
    "variable": "Variable",
    "min": "Min",
    "mean": "Mean",
    "max": "Max",
    "na_count": "NA_count",
    "na_percent": "NA_percent",
}
_JOB_TYPE_HEADERS = {"p6430": "P6430", "n": "count"}
_JOB_TYPE_GROUP_KEYS = ("age_group", "p6430")


def numeric_profile_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the range, mean and missing rate of every numeric column of the joined data, one report per split."""
    report_dir = resolve_output_dir(spark, data_dir, output_dir, NUMERIC_PROFILE)

    def write_split_report(split: str) -> DataFrame:
        joined = joined_members(spark, data_dir, split)
        columns = numeric_columns(joined)
        profile = fill_missing_variables(
            numeric_profile(joined, columns), columns, ["na_count"]
        ).select(*_PROFILE_HEADERS)
        rounded = with_expressions(
            profile,
            {
                name: f"bround({name}, 2)"
                for name in ("min", "mean", "max", "na_percent")
            },
        )
        rounded = materialize(rounded)
        write_report(rounded, f"{report_dir}/{split}", ["variable"], _PROFILE_HEADERS)
        return rounded

    return summarise_both_splits(spark, write_split_report)


def job_type_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the percentage of the training survey's workers in each age band and job type."""
    worker_counts = count_persons(spark, data_dir, _JOB_TYPE_GROUP_KEYS).where(
        "p6430 IS NOT NULL"
    )
    report = materialize(
        with_expressions(
            with_total(worker_counts, "n", "total"),
            {"porcentaje": "bround(100 * n / total, 2)"},
        )
    )
    write_report(
        report,
        resolve_output_dir(spark, data_dir, output_dir, JOB_TYPES),
        _JOB_TYPE_GROUP_KEYS,
        _JOB_TYPE_HEADERS,
    )
    return report


def missing_job_type_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the fraction of the test survey's missing job types that falls in each (age band, job type) group."""
    null_counts = with_expressions(
        count_persons(spark, data_dir, _JOB_TYPE_GROUP_KEYS, "test"),
        {"n": "IF(p6430 IS NULL, n, 0)"},
    )
    report = materialize(
        with_expressions(
            with_total(null_counts, "n", "total"),
            {"porcentaje": "bround(try_divide(n, total), 2)"},
        )
    )
    report_dir = resolve_output_dir(spark, data_dir, output_dir, MISSING_JOB_TYPES)
    write_report(report, report_dir, _JOB_TYPE_GROUP_KEYS, _JOB_TYPE_HEADERS)
    return report
