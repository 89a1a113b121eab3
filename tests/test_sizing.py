"""Tests that task size limits restore the Spark session configuration on exit."""

import pytest

from cellwake.operators.skew import get_shuffle_partitions
from cellwake.sizing import DEFAULT_ROWS_PER_TASK, limit_task_size
from tests.support import Interrupted


def test_shuffle_partitions_scale_with_row_count_and_are_restored_on_failure(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    with pytest.raises(Interrupted), limit_task_size(
        session, 900 * DEFAULT_ROWS_PER_TASK
    ):
        assert get_shuffle_partitions(session) == 900
        raise Interrupted
    assert session.conf.getAll == original_conf


def test_overlapping_contexts_can_exit_in_any_order(spark):
    session = spark.newSession()
    original_conf = session.conf.getAll
    first_context, second_context = (
        limit_task_size(session, n * DEFAULT_ROWS_PER_TASK) for n in (50, 70)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert get_shuffle_partitions(session) == 70
    assert session.conf.getAll == original_conf
