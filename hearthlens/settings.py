"""Library-specific Spark configuration settings, which apply to every job in a session."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Setting[Value](NamedTuple):
    """A Spark configuration key and its default value."""

    name: str
    default: Value

    def of(self, spark: SparkSession) -> Value:
        """Return the value configured in the session, or the default if it is unset or empty."""
        return type(self.default)(spark.conf.get(self.name, None) or self.default)


# Default output directory for jobs that are not given one.
OUTPUT_DIR = Setting("spark.hearthlens.outputDir", "")
# Output directory of the preparation jobs. If set, models read its feature tables instead of recomputing them.
FEATURE_DIR = Setting("spark.hearthlens.featureDir", "")
# Maximum number of terms in a model that builds term-by-term matrices. Exceeding it raises an error.
MAX_TERMS = Setting("spark.hearthlens.maxTerms", 1_000)
# Maximum total number of category levels across a model's predictors. Exceeding it raises an error.
MAX_LEVELS = Setting("spark.hearthlens.maxLevels", 10_000)
# Maximum number of model runs that can be compared or blended. Exceeding it raises an error.
MAX_RUNS = Setting("spark.hearthlens.maxRuns", 500)
# Maximum number of Newton passes before a logistic fit stops and is reported as not converged.
MAX_NEWTON_PASSES = Setting("spark.hearthlens.maxNewtonPasses", 60)
