"""Test that multi-stage operators return identical results when lost output is recomputed."""

import pytest

from plantdesk.llm import queries
from plantdesk.session import settings
from tests.comparing import assert_results_equal
from tests.test_lost_executors import losing_output

__all__ = ["losing_output"]


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.packed_pieces]
)
def test_result_matches_baseline_after_output_loss(spark, sample_dir, request, query):
    baseline = query(spark, sample_dir).toArrow()
    request.getfixturevalue("losing_output")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_results_equal(query(spark, sample_dir), baseline)
