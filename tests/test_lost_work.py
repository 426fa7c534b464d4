"""Tests that results are unaffected by task retries and executor loss."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from groveworks.operators.ordered import with_rank
from groveworks.operators.splitting import random_sample
from groveworks.sources.sinks import write_table
from tests.comparing import assert_rows_equal
from tests.crashing import fail_first_task_attempt


@pytest.fixture
def lose_executors(spark):
    """Return a function that clears the cache and deletes shuffle files written during the test."""
    local_dir = Path(spark.conf.get("spark.local.dir"))
    existing_shuffle_files = set(local_dir.rglob("shuffle_*"))

    def simulate_executor_loss():
        spark.catalog.clearCache()
        for path in set(local_dir.rglob("shuffle_*")) - existing_shuffle_files:
            path.unlink(missing_ok=True)

    return simulate_executor_loss


def test_ranks_are_correct_after_shuffle_file_loss(spark, lose_executors):
    ranked_df = with_rank(
        fail_first_task_attempt(spark.range(5000, numPartitions=2)), [], [F.desc("id")]
    )
    lose_executors()
    assert_rows_equal(ranked_df, [(key, 5000 - key) for key in range(5000)])


def test_retried_tasks_write_same_sample_exactly_once(spark, output):
    sample_df = random_sample(spark.range(5000, numPartitions=2), "id")
    assert_rows_equal(
        write_table(fail_first_task_attempt(sample_df), output), sample_df
    )
