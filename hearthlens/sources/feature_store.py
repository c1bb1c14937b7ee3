"""Feature table persistence. Each ``FeatureTable`` is stored as a directory with one Parquet table per field."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from hearthlens.sources.sinks import write_table
from hearthlens.workspace import run_concurrently

TRAIN_FEATURES = "train_features"
TEST_FEATURES = "test_features"


class FeatureTable(NamedTuple):
    """Household features and the metadata needed for modelling."""

    features: DataFrame
    """One row per household head."""
    levels: DataFrame
    """Ordered levels of the categorical features, learned from the training data."""
    chosen_heads: DataFrame
    """The row that models use for each household with multiple rows in ``features``."""
    statistics: DataFrame
    """A single row with the quantiles used to clean the features."""

    def one_per_household(self) -> DataFrame:
        """Deduplicate the features to one row per household, keeping the first head."""
        single_head_features = self.features.join(
            self.chosen_heads.select("id"), "id", "left_anti"
        )
        return single_head_features.unionByName(self.chosen_heads)


def save_features(table: FeatureTable, path: str) -> FeatureTable:
    """Write the feature table, overwriting any previous version, and return the stored copy."""
    write_tasks = [
        partial(write_table, df, f"{path}/{name}")
        for name, df in table._asdict().items()
    ]
    return FeatureTable(*run_concurrently(table.features.sparkSession, *write_tasks))


def load_features(spark: SparkSession, path: str) -> FeatureTable:
    """Load a stored feature table, preserving its rows, types and levels."""
    return FeatureTable(
        *(spark.read.parquet(f"{path}/{name}") for name in FeatureTable._fields)
    )
