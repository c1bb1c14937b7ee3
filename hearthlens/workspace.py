"""Utilities for storing intermediate results and moving small datasets between Spark and the Python driver."""

import hashlib
import re
import tempfile
import threading
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hearthlens.settings import OUTPUT_DIR

_LOCK = threading.Lock()

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of the setting's previous values, one for each active ``short_lived_shuffles`` block.
_PREVIOUS_CLEANUP_VALUES: defaultdict[SparkSession, list[str]] = defaultdict(list)


def _is_local(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    A local session without the setting gets a temporary folder. A cluster must name one.
    """
    sc = spark.sparkContext
    with _LOCK:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not checkpoint_dir and not _is_local(spark):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="hearthlens-")
            )
        return sc.getCheckpointDir()


def resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None, job_name: str
) -> str:
    """Return the job's directory under ``output_dir``, or under a default directory derived from ``data_dir``.

    The default is under ``spark.hearthlens.outputDir``, so a rerun overwrites or resumes the previous run. If that is
    unset, a cluster uses its warehouse directory and a local session uses its own temporary directory.
    """
    if output_dir:
        return f"{output_dir}/{job_name}"
    if _is_local(spark):
        root = f"{tempfile.gettempdir()}/hearthlens-output-{spark.sparkContext.applicationId}"
    else:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/hearthlens"
    return f"{OUTPUT_DIR.of(spark) or root}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}/{job_name}"


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``, which work with any storage Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory, with the same lifetime as the application's checkpoints."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory that all executors can access, and delete it on exit."""
    path = new_scratch_path(spark, "scratch")
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        file_system.delete(hadoop_path, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def has_non_spark_files(
    spark: SparkSession, path: str, partition_by: Sequence[str] = ()
) -> bool:
    """Return whether ``path`` is a file, or a directory containing anything other than Spark output and markers."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return False
    patterns = ",".join(
        ["part-*", "_*", ".*.crc", *(f"{column}=*" for column in partition_by)]
    )
    _, spark_output_glob = _resolve_hadoop_path(spark, f"{path}/{{{patterns}}}")
    return len(file_system.listStatus(hadoop_path)) > len(
        file_system.globStatus(spark_output_glob) or ()
    )


def fingerprint_paths(spark: SparkSession, paths: Sequence[str]) -> str:
    """Return a hash that changes when any file under ``paths`` is added, removed or rewritten. Reads only metadata."""
    files = spark.read.load(list(paths), format="binaryFile", recursiveFileLookup=True)
    return files.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0))"
    ).first()[0]


def is_committed(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` has the ``_SUCCESS`` marker of a completed Spark write."""
    return path_exists(spark, f"{path}/_SUCCESS")


def list_committed_dirs(spark: SparkSession, path: str) -> list[str]:
    """Return the names of the subdirectories of ``path`` that have a ``_SUCCESS`` marker."""
    file_system, pattern = _resolve_hadoop_path(spark, f"{path}/*/_SUCCESS")
    return [
        marker.getPath().getParent().getName()
        for marker in file_system.globStatus(pattern) or ()
    ]


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


class VersionedTable:
    """An iteratively rewritten table in the shared directory that retains only its latest version."""

    def __init__(self) -> None:
        self._latest: str | None = None

    def replace(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as a new version, then delete the previous one. ``df`` may read from the previous version."""
        spark = df.sparkSession
        df.write.parquet(path := new_scratch_path(spark, "version"))
        if self._latest:
            file_system, hadoop_path = _resolve_hadoop_path(spark, self._latest)
            file_system.delete(hadoop_path, True)
        self._latest = path
        return spark.read.schema(df.schema).parquet(path)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action in the block. Use for actions whose plans are not re-executed."""
    with _LOCK:
        _PREVIOUS_CLEANUP_VALUES[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_KEY))
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, _PREVIOUS_CLEANUP_VALUES[spark].pop())


def get_parallelism(df: DataFrame) -> int:
    """Return the cluster's default parallelism."""
    return df.sparkSession.sparkContext.defaultParallelism


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Ensure at least one partition per core. Use before expensive per-row work on a table of few or small files."""
    return (
        df
        if df.rdd.getNumPartitions() >= get_parallelism(df)
        else df.repartition(get_parallelism(df))
    )


def repartition_and_materialize(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` with at least one partition per core, in preparation for compute-heavy passes."""
    materialized_df = materialize(df)
    if materialized_df.rdd.getNumPartitions() >= get_parallelism(df):
        return materialized_df
    return materialize(materialized_df.repartition(get_parallelism(df), key))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` rather than truncating it beyond ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}.")
    return rows


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows. Using Arrow avoids running a Python job each time it is evaluated."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
