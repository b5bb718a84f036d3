"""Tests that large-input code paths stay exact when shuffle output is lost and recomputed."""

import threading
from collections.abc import Iterator
from contextlib import suppress

import pytest
from py4j.protocol import Py4JError
from pyspark.sql.functions import col, when

from plantdesk.operators.generic import graphs, ranking
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.plans.catalogue import load_expected_sql, discover_queries
from plantdesk.session import settings
from tests.comparing import assert_results_equal, run_sql

pytestmark = pytest.mark.usefixtures("as_if_large", "losing_output")


@pytest.fixture
def losing_output(spark) -> Iterator[None]:
    """Simulate executor loss by unregistering one map output from every shuffle."""
    spark_env = spark._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    block_manager_id = spark_env.blockManager().blockManagerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    existing_ids = get_shuffle_ids()
    invalidated_ids = set()
    stop_event = threading.Event()

    def invalidate_new_shuffles() -> None:
        while not stop_event.wait(0.005):
            for shuffle_id in get_shuffle_ids() - existing_ids - invalidated_ids:
                # Spark may have cleaned the shuffle up in the meantime.
                with suppress(Py4JError):
                    status = tracker.shuffleStatuses().apply(shuffle_id)
                    if status.findMissingPartitions().isEmpty():
                        tracker.unregisterMapOutput(shuffle_id, 0, block_manager_id)
                        invalidated_ids.add(shuffle_id)

    thread = threading.Thread(target=invalidate_new_shuffles)
    thread.start()
    yield
    stop_event.set()
    thread.join()
    assert invalidated_ids


@pytest.mark.parametrize(
    "name",
    [
        "drifting_sensors",
        "sensor_baseline_anomalies",
        "stream_sensor_metrics",
        "ticket_delivery_delay",
        "ticket_threads",
        "urgent_queue_by_team",
    ],
)
def test_query_matches_expected_sql_after_executor_loss(
    spark, odd_dir, monkeypatch, name
):
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 25)
    monkeypatch.setattr(graphs, "LINKS_PER_CHUNK", 8)
    query = discover_queries()[name]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        assert_results_equal(
            query(spark, odd_dir), run_sql(load_expected_sql(query), odd_dir)
        )


def test_salted_join_does_not_drop_or_duplicate_rows(spark):
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = (
        spark.range(6000, numPartitions=4).select("id", join_key).repartition("id")
    )
    joined_df = lookup_join(facts_df, spark.range(6000).toDF("key"), "key", "inner")
    assert sorted(row.id for row in joined_df.collect()) == list(range(6000))
