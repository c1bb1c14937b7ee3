"""Test that corpus jobs return the same result when shuffle output and cached data are lost mid-run."""

import time

import pytest

from hearthlens.llm import queries
from tests.compare import assert_same_rows
from tests.test_recovery import losing_executors

JOBS = [
    queries.exact_duplicate_documents,
    queries.near_duplicate_documents,
    queries.source_mix,
    queries.packed_sequences,
    queries.language_model_scores,
    queries.personal_data_report,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.license_report,
    queries.near_duplicate_embeddings,
    queries.resampled_documents,
    queries.nearest_embeddings,
    queries.whitened_embeddings,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_shuffle_and_cache_loss(spark, small_dir, job):
    start = time.monotonic()
    expected = job(spark, small_dir).toArrow()
    with losing_executors(spark, seconds=0.5 * (time.monotonic() - start)):
        assert_same_rows(job(spark, small_dir).toArrow(), expected)
