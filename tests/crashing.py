"""Fault injection helpers for testing job restarts and task retries."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from groveworks.sources import files

_FAILURE_MESSAGE = "crash staged by the test"


@contextmanager
def crash_before_publishing(pattern: str) -> Iterator[None]:
    """Fail just before publishing a path that matches `pattern` and assert that the block raises."""
    original_move = files.move

    def failing_move(spark, source: str, target: str) -> None:
        if re.search(pattern, target):
            raise OSError(_FAILURE_MESSAGE)
        original_move(spark, source, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_FAILURE_MESSAGE
    ):
        patch.setattr(files, "move", failing_move)
        yield


def fail_first_task_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure staged by the test")

    return df.mapInArrow(yield_then_fail, df.schema)
