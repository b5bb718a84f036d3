"""Tests for report queries on small datasets with hand-calculated expected results."""

from collections.abc import Callable
from decimal import Decimal

import pytest

from plantdesk.plans.catalogue import discover_queries
from plantdesk.sources.tables import TABLE_SCHEMAS, table_path
from tests.building import (
    add_parquet_file,
    utc_time,
    delta,
    make_message,
    november_date,
    order,
    reading,
    ticket,
)
from tests.comparing import collect_sorted_rows

CLIENT_ID = "CLIENT_1000"


@pytest.fixture
def result_of(spark, out) -> Callable[..., list[tuple]]:
    """Return a function that runs a named query on the given tables. All other tables are empty."""

    def run_query(query_name: str, **tables) -> list[tuple]:
        for name, schema in TABLE_SCHEMAS.items():
            add_parquet_file(table_path(out, name), schema, tables.get(name, []))
        return collect_sorted_rows(discover_queries()[query_name](spark, out))

    return run_query


def make_change_record(
    operation: str, order_id: int, version: int, modified_at: str, **fields
) -> dict:
    return delta(operation, order_id, version, **fields) | {
        "modified_at": utc_time(modified_at)
    }


def line(
    line_id: int, order_id: int, price: int, product: int = 1, quantity: int = 1
) -> tuple:
    return line_id, order_id, product, quantity, Decimal(price), None


def test_non_status_update_does_not_reset_time_in_status(result_of):
    deltas = [
        make_change_record("U", 1, 2, "2025-11-13T09:00", day=november_date(4)),
        make_change_record("U", 1, 3, "2025-11-13T10:00", status="shipped"),
        make_change_record("D", 1, 4, "2025-11-13T10:30"),
    ]
    actual = result_of(
        "order_status_transitions", erp_orders=[order(1, 1)], erp_order_deltas=deltas
    )
    assert actual == [("open", "shipped", 1, 240), ("shipped", "(deleted)", 1, 0.5)]


def test_order_context_uses_open_orders_as_of_message_time(result_of):
    timestamps = ["09:59", "10:00", "11:00", "12:30", "2025-11-09T00:00"]
    stale_update = make_change_record("U", 1, 3, "12:00")
    actual = result_of(
        "ticket_order_context",
        ticket_messages=[
            *(
                make_message(offset, ticket(), sent=time)
                for offset, time in enumerate(timestamps)
            ),
            make_message(9, b"junk"),
        ],
        erp_orders=[order(1, 1), order(2, 2), order(3, 2) | {"client_id": None}],
        erp_order_deltas=[
            make_change_record("D", 1, 4, "11:00"),
            stale_update,
            make_change_record("I", 1, 5, "2025-11-05T00:00"),
        ],
        erp_order_lines=[line(1, 1, 30), line(2, 1, 12), line(3, 3, 99)],
    )
    assert [row[-2:] for row in actual] == [
        (0, 0),
        (2, 42),
        (1, 0),
        (1, 0),
        (2, 42),
        (0, 0),
    ]


def test_rewind_is_offset_decrease_between_consecutive_commits(result_of):
    offsets = [
        (5, "10:00"),
        (9, "11:00"),
        (3, "11:00"),
        (4, "2025-11-05T00:00"),
        (7, "12:00"),
    ]
    commits = [("g", 0, offset, utc_time(time)) for offset, time in offsets] + [
        ("h", 0, 1, utc_time("13:00"))
    ]
    assert result_of("consumer_rewinds", offset_commits=commits) == [
        ("g", 0, utc_time("12:00"), 9, 7),
        ("g", 0, utc_time("2025-11-05T00:00"), 7, 4),
    ]


def test_consumer_lag_counts_messages_from_latest_committed_offset(result_of):
    partition_0_messages = [
        make_message(2, {}, sent="08:00"),
        make_message(5, {}, sent="11:00"),
        make_message(9, {}),
    ]
    commits = [
        ("g", 0, 10, utc_time("10:00")),
        ("g", 0, 3, utc_time("11:00")),
        ("h", 0, 10, utc_time("10:00")),
    ]
    ticket_messages = [*partition_0_messages, make_message(1, {}, 1, "07:00")]
    assert result_of(
        "consumer_lag", ticket_messages=ticket_messages, offset_commits=commits
    ) == [
        ("g", 0, 3, 2, utc_time("10:00")),
        ("g", 1, None, 1, utc_time("07:00")),
        ("h", 0, 10, 0, None),
        ("h", 1, None, 1, utc_time("07:00")),
    ]


def test_partition_audit_counts_offset_gaps_and_out_of_order_timestamps(result_of):
    ticket_messages = [
        make_message(3, b"ab"),
        make_message(4, None, sent="09:00"),
        make_message(7, b"c", sent="09:00"),
    ]
    ticket_messages.append(make_message(100_000, b"", sent="08:00"))
    sensor_messages = [make_message(0, b"x", 2)]
    assert result_of(
        "topic_partition_audit",
        ticket_messages=ticket_messages,
        sensor_messages=sensor_messages,
    ) == [
        ("sensor_messages", 2, 1, 1, 0, 0, 0, 0, 0),
        ("ticket_messages", 0, 4, 3, 3, 100_000, 2, 99_994, 2),
    ]


def test_contact_episode_ends_when_gap_exceeds_30_minutes(result_of):
    timestamps = ["10:00:00", "10:30:00", "11:00:00.000001"]
    contacts = [
        ticket(n, created_at=f"2025-11-03T{time}") for n, time in enumerate(timestamps)
    ]
    contacts += [
        contacts[0],
        ticket(7, priority="high"),
        ticket(8, created_at="yesterday"),
    ]
    assert result_of("client_contact_episodes", ticket_records=contacts) == [
        (CLIENT_ID, utc_time("10:00"), utc_time("10:30"), 3, 1),
        (CLIENT_ID, utc_time(timestamps[2]), utc_time(timestamps[2]), 1, 0),
    ]


def test_sensor_is_stuck_when_value_is_constant_on_consecutive_days(result_of):
    def make_constant_readings(sensor_id: int, *days: int) -> list[tuple]:
        return [
            reading(f"2025-11-0{d}T0{h}:00", "7", sensor_id)
            for d in days
            for h in (1, 2, 3)
        ]

    readings = [
        *make_constant_readings(1, 1, 2, 3),
        reading("2025-11-03T09:00", "8"),
        *make_constant_readings(2, 1, 1, 3),
    ]
    actual = result_of("stuck_sensors", sensor_readings=readings)
    assert actual == [(1, "power", 7, november_date(1), november_date(2), 6)]


def test_drift_detection_tolerates_outliers_and_ignores_oscillation(result_of):
    readings = []
    for day in range(1, 15):
        sensor_values = [(1, day / 2), (1, day / 2), (1, 900), (2, day % 2)]
        readings += [
            reading(f"2025-11-{day:02}T0{hour}:00", str(value), sensor_id)
            for hour, (sensor_id, value) in enumerate(sensor_values)
        ]
    actual = result_of("drifting_sensors", sensor_readings=readings)
    assert actual == [(1, "power", 14, pytest.approx(0.5), pytest.approx(1))]


def test_revenue_is_correlated_with_same_day_sensor_level(result_of):
    sensor_values = [(1, "0"), (1, "2"), (2, "3"), (3, "2"), (4, "50")]
    assert result_of(
        "sales_sensor_correlation",
        erp_orders=[order(day, day, november_date(day)) for day in (1, 2, 3)],
        erp_order_lines=[line(day, day, 10 * day) for day in (1, 2, 3)],
        sensor_readings=[
            reading(f"2025-11-0{day}T10:00", value) for day, value in sensor_values
        ],
        sensor_registry=[{"sensor_id": 1, "site": "North"}],
    ) == [("North", "power", 3, pytest.approx(0.5))]


def test_order_is_counted_in_each_category_but_once_per_subtotal(result_of):
    order_lines = [
        line(1, 1, 10, quantity=2),
        line(2, 1, 5, product=2),
        line(3, 2, 7),
        line(4, 3, 9),
    ]
    assert result_of(
        "sales_dashboard_totals",
        erp_orders=[order(1, 1), order(2, 2) | {"client_id": "unlisted"}, order(3, 3)],
        erp_order_deltas=[delta("D", 3, 9)],
        erp_order_lines=order_lines,
        crm_accounts=[{"client_id": CLIENT_ID, "region": "East"}],
        erp_products=[(1, "Pump", "pumps"), (2, "Valve", "valves")],
    ) == [
        ("category", november_date(1), None, "pumps", 1, 1, 7),
        ("category", november_date(1), "East", "pumps", 1, 2, 20),
        ("category", november_date(1), "East", "valves", 1, 1, 5),
        ("month", november_date(1), None, None, 2, 4, 32),
        ("region", november_date(1), None, None, 1, 1, 7),
        ("region", november_date(1), "East", None, 1, 3, 25),
    ]
