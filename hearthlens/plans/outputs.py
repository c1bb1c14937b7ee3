"""Deferred writes to a job's output directory."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hearthlens.sources.sinks import write_predictions, write_report, write_table
from hearthlens.workspace import run_concurrently, resolve_output_dir


class JobOutputs:
    """Context manager that queues a job's named outputs and writes them concurrently on successful exit."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None, job: str
    ) -> None:
        self._spark = spark
        self._folder = resolve_output_dir(spark, data_dir, output_dir, job)
        self._writes: list[Callable[[], object]] = []

    def __enter__(self) -> "JobOutputs":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        if exc_type is None:
            run_concurrently(self._spark, *self._writes)

    def path(self, name: str) -> str:
        """Return the path of a named output, for jobs that write it directly because they need to read it back."""
        return f"{self._folder}/{name}"

    def report(self, name: str, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Queue a small CSV report."""
        self._writes.append(partial(write_report, df, self.path(name), order_by))

    def table(self, name: str, df: DataFrame) -> None:
        """Queue a Parquet table."""
        self._writes.append(partial(write_table, df, self.path(name)))

    def folder(self, name: str, save_fn: Callable[[str], object]) -> None:
        """Queue a callback that saves an artifact to the named subdirectory."""
        self._writes.append(partial(save_fn, self.path(name)))

    def predictions(
        self, name: str, df: DataFrame, header: str, column: str = "prediction"
    ) -> None:
        """Queue a CSV file of ids and predicted classes."""
        self._writes.append(
            partial(write_predictions, df, self.path(name), header, column)
        )
