"""Edge-case tests for column expressions."""

import re
from datetime import UTC, date, datetime

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plantdesk.functions.columns import floor_div
from plantdesk.functions.tickets import assigned_team, violated_rules, content_digest
from plantdesk.functions.times import (
    MICROS_PER_MINUTE,
    format_time,
    parse_time,
    utc_date,
    window_start,
)
from plantdesk.schemas import LONG, STRING, TICKET, TIMESTAMP, schema
from tests.building import utc_time, make_df, ticket, ticket_id

VALUE = "value"


def evaluate(spark, data_type, values: list, expression: Column) -> list:
    df = make_df(spark, schema(value=data_type), [(value,) for value in values])
    return df.select(expression).toArrow()[0].to_pylist()


def evaluate_on_tickets(spark, tickets: list[dict], expression: Column) -> list:
    return [
        row[0] for row in make_df(spark, TICKET, tickets).select(expression).collect()
    ]


def test_parse_time_reads_valid_timestamps_as_utc(spark):
    texts = [
        "2025-03-09T02:30:00",
        "2024-02-29T23:59:59.5Z",
        "0001-01-01T00:00:00.000001",
    ]
    parsed = evaluate(spark, STRING, texts, parse_time(col(VALUE)))
    assert parsed == [utc_time(text.rstrip("Z")) for text in texts]


def test_parse_time_returns_null_for_invalid_timestamps(spark):
    texts = [
        None,
        "",
        "2025",
        "2025-11-03",
        "2025-11-03 10:00:00",
        "2025-11-03T10:00:00z",
        "2025-11-03T10:00:00.",
        "2025-11-03T10:00:00.1234567",
        "2025-11-03T10:00:00\n",
        "2025-11-03T24:00:00",
        "2025-11-03T23:59:60",
        "2025-02-29T10:00:00",
        "0000-01-01T00:00:00",
        "٢٠٢٥-11-03T10:00:00",
    ]
    assert evaluate(spark, STRING, texts, parse_time(col(VALUE))) == [None] * len(texts)


TIMESTAMP_LIKE_PATTERN = re.compile(
    r"\d{4}-[01]\d-[0-3]\dT[0-2]\d:[0-6]\d:[0-6]\d(\.\d{1,6})?Z?", re.ASCII
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.from_regex(TIMESTAMP_LIKE_PATTERN, fullmatch=True), min_size=30, max_size=40
    )
)
def test_parse_time_matches_standard_library(spark, texts):
    def parse_with_stdlib(text: str) -> datetime | None:
        try:
            return (
                None
                if "T24" in text
                else datetime.fromisoformat(text).replace(tzinfo=UTC)
            )
        except ValueError:
            return None

    assert evaluate(spark, STRING, texts, parse_time(col(VALUE))) == list(
        map(parse_with_stdlib, texts)
    )


def test_format_time_and_parse_time_round_trip(spark):
    timestamps = [
        utc_time("2025-03-09T02:30"),
        utc_time("2025-11-02T04:00:00.000120"),
        utc_time("1969-12-31T23:59:59.5"),
    ]
    assert (
        evaluate(spark, TIMESTAMP, timestamps, parse_time(format_time(col(VALUE))))
        == timestamps
    )


def test_dates_and_windows_round_down_before_and_after_epoch(spark):
    timestamps = [utc_time("2025-11-03T00:00"), utc_time("1969-12-31T23:59:59.999999")]
    dates = evaluate(spark, TIMESTAMP, timestamps, utc_date(VALUE))
    assert dates == [date(2025, 11, 3), date(1969, 12, 31)]
    window_starts = evaluate(
        spark, TIMESTAMP, timestamps, window_start(VALUE, 5 * MICROS_PER_MINUTE)
    )
    assert window_starts == [utc_time("2025-11-03T00:00"), utc_time("1969-12-31T23:55")]


def test_floor_division_is_exact_for_all_64_bit_values(spark):
    values = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    assert evaluate(spark, LONG, values, floor_div(col(VALUE), 7)) == [
        v // 7 for v in values
    ]


def test_routing_to_specialised_team_requires_exact_type_match(spark):
    request_types = [
        "billing",
        "technical",
        "account",
        "general",
        "Billing",
        "billing ",
        "",
        None,
    ]
    teams = evaluate_on_tickets(
        spark,
        [ticket(request_type=request_type) for request_type in request_types],
        assigned_team(),
    )
    specialised_teams = ["Billing Team", "Technical Support", "Account Management"]
    assert teams == specialised_teams + ["General Support"] * 5


def test_routing_accepts_custom_mapping(spark):
    tickets = [ticket(request_type="refund"), ticket(request_type="billing")]
    assert evaluate_on_tickets(
        spark, tickets, assigned_team({"refund": "Till"}, "Desk")
    ) == ["Till", "Desk"]


def test_violated_rules_are_listed_in_order(spark):
    cases = {
        "": ticket(ticket_id=ticket_id(1).upper(), request="🙂" * 500),
        "missing_ticket_id": ticket(ticket_id="", request=None),
        "invalid_ticket_id,request_too_long": ticket(
            ticket_id=ticket_id(1) + "\n", request="x" * 501
        ),
        "invalid_client_id": ticket(client_id="CLIENT_12345"),
        "missing_ticket_id,invalid_client_id,invalid_created_at,"
        "invalid_request_type,invalid_priority": {},
    }
    assert evaluate_on_tickets(spark, list(cases.values()), violated_rules()) == list(
        cases
    )


def test_content_digest_distinguishes_nulls_and_field_boundaries(spark):
    tickets = [
        ticket(request=None),
        ticket(request=""),
        ticket(request="null"),
        ticket(request=None, request_type="x"),
        ticket(request="x", request_type=None),
    ]
    digests = evaluate_on_tickets(
        spark, [*tickets, ticket(2, request=None)], F.hex(content_digest())
    )
    assert len(set(digests)) == len(tickets) and digests[0] == digests[-1]
