"""Tests that jobs return the same result when an executor's shuffle output and cached blocks are lost mid-run."""

import threading
import time
from contextlib import contextmanager

import pytest
from hearthlens.plans import evaluation, matrices, preparation
from tests.compare import assert_same_rows

# One fewer than the number of failed attempts at which Spark aborts a stage.
NUM_FAILURES = 3


@contextmanager
def losing_executors(spark, seconds):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks within `seconds`."""
    spark_env = spark._jsc.sc().env()
    stop_event = threading.Event()

    def inject_failures():
        for _ in range(NUM_FAILURES):
            stop_event.wait(seconds / (NUM_FAILURES + 1))
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in spark._jsc.getPersistentRDDs():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


@pytest.mark.parametrize(
    "job",
    [evaluation.roc_curve, preparation.prepare_train_features, matrices.smote_balance],
)
def test_job_recovers_from_lost_shuffle_output_and_cached_blocks(spark, small_dir, job):
    start = time.monotonic()
    expected = job(spark, small_dir).toArrow()
    with losing_executors(spark, seconds=0.7 * (time.monotonic() - start)):
        assert_same_rows(job(spark, small_dir).toArrow(), expected)
