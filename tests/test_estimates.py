"""Tests that sketch estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from plantdesk.operators.sensors.monitoring import QUANTILES, estimate_daily_percentiles
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.operators.tickets.sketches import find_frequent_requests
from plantdesk.plans.sensors.reports import approx_sensor_percentiles
from plantdesk.plans.tickets.reports import (
    approx_frequent_requests,
    approx_ticket_distincts,
)
from plantdesk.schemas import READING
from plantdesk.sources.tables import read_table
from tests.building import utc_time
from tests.comparing import collect_sorted_rows


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    tickets_df = decode_tickets(read_table(spark, data_dir, "ticket_messages"))
    ids_by_period = defaultdict(list)
    for timestamp, *ids in collect_sorted_rows(
        tickets_df, "msg_timestamp", "client_id", "ticket_id"
    ):
        week_start = timestamp.date() - timedelta(days=timestamp.weekday())
        for period in [("day", timestamp.date()), ("week", week_start), ("all", None)]:
            ids_by_period[period].append(ids)

    estimates = collect_sorted_rows(approx_ticket_distincts(spark, data_dir))
    assert Counter(row[:2] for row in estimates) == Counter(ids_by_period.keys())
    for grain, start, message_count, *approx_counts in estimates:
        assert message_count == len(ids_by_period[grain, start])
        for estimate, values in zip(approx_counts, zip(*ids_by_period[grain, start])):
            exact_count = len(set(values) - {None})
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def assert_close_in_rank(percentiles_df, readings_df) -> None:
    groups = defaultdict(list)
    for value, timestamp, metric in collect_sorted_rows(
        readings_df, "reading_value", "measured_at", "metric"
    ):
        if None not in (value, timestamp, metric):
            groups[timestamp.date(), metric].append(value)

    estimates = collect_sorted_rows(percentiles_df)
    assert [row[:2] for row in estimates] == sorted(groups)
    for day, metric, count, *percentiles in estimates:
        values = groups[day, metric]
        assert count == len(values) and percentiles == sorted(percentiles)
        for estimate, quantile in zip(percentiles, QUANTILES.values()):
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    readings_df = read_table(spark, data_dir, "sensor_readings")
    assert_close_in_rank(approx_sensor_percentiles(spark, data_dir), readings_df)


def test_percentiles_stay_accurate_when_group_exceeds_sketch_capacity(spark):
    readings_df = spark.range(60_000, numPartitions=5).select(
        lit("power").alias("metric"),
        lit(utc_time("10:00")).alias("measured_at"),
        (xxhash64("id") % 10**15).cast(READING).alias("reading_value"),
    )
    assert_close_in_rank(estimate_daily_percentiles(readings_df), readings_df)


def assert_frequent_requests(result_df, tickets_df) -> None:
    counts = Counter(
        text
        for (text,) in collect_sorted_rows(tickets_df, "request")
        if text is not None
    )
    total = counts.total()
    result_rows = collect_sorted_rows(result_df)
    assert {row[0] for row in result_rows} >= {
        text for text in counts if counts[text] >= total / 100
    }
    for text, estimate, total_requests in result_rows:
        assert (
            counts[text] >= total / 200 and abs(estimate - counts[text]) <= total / 400
        )
        assert total_requests == total


def test_all_frequent_requests_are_reported_within_count_tolerance(spark, data_dir):
    tickets_df = read_table(spark, data_dir, "ticket_records")
    assert_frequent_requests(approx_frequent_requests(spark, data_dir), tickets_df)


def test_frequent_requests_stay_accurate_on_high_cardinality_input(spark):
    row_id = col("id")
    request_col = (
        when(row_id % 100 == 0, "exactly one percent, spread thin")
        .when(row_id % 210 == 1, "just under half a percent")
        .when(row_id < 700, "")
        .otherwise(row_id.cast("string"))
    )
    tickets_df = spark.range(60_000, numPartitions=4).select(
        request_col.alias("request")
    )
    assert_frequent_requests(find_frequent_requests(tickets_df), tickets_df)
