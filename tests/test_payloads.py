"""Tests for payload decoding and encoding. Malformed payloads are intentional test data."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from plantdesk.operators.sensors.readings import decode_measurements
from plantdesk.operators.tickets.messages import (
    decode_and_validate,
    decode_tickets,
    encode_tickets,
)
from plantdesk.operators.tickets.quality import summarise_payload_keys
from plantdesk.schemas import MESSAGE, TICKET, TICKET_FIELDS
from tests.building import utc_time, make_df, messages, ticket
from tests.comparing import assert_results_equal, collect_sorted_rows

UNDECODABLE_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"null",
    b"12",
    b'"text"',
    b"[]",
    b'[{"request": "x"}]',
    b'{"request": "x"',
    b'{"request": "x", "priority": "hi',
    b'{"request": "x", "priority": "\\q"}',
    b'{"request": "x", "other": "raw\nnewline"}',
    b'{"request": "x", "other": NaN}',
    b'{"request": "x",}',
    b"\x8f\xfe\xc1",
]


def collect_in_offset_order(decoded_df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted_rows(decoded_df, "msg_offset", *columns)]


def test_undecodable_payloads_are_retained_with_null_fields(spark):
    messages_df = make_df(spark, MESSAGE, messages(*UNDECODABLE_PAYLOADS))
    for fields in (TICKET_FIELDS, ["request"], []):
        decoded_rows = collect_in_offset_order(
            decode_tickets(messages_df, fields), "is_decodable", *fields
        )
        assert decoded_rows == [(False, *[None] * len(fields))] * len(
            UNDECODABLE_PAYLOADS
        )


def test_json_objects_are_decoded_leniently(spark):
    expected_requests = {
        b"{}": None,
        b'{"request": null}': None,
        b'{"Request": "x", "inner": {"request": "x"}}': None,
        b'{"request": 42}': "42",
        b'{"request": true}': "true",
        b'{"request": {"a": [1, "b"]}}': '{"a":[1,"b"]}',
        b'{"request": "first", "request": "last"}': "last",
        b"{'request': 'single'} and then some": "single",
        b' \n{"\\u0072equest": " \\u00e9\\n"}': " é\n",
        b'{"request": "a\xffb"}': "a�b",
        b'{"request": "", "_unparsed": "x"}': "",
    }
    decoded_df = decode_tickets(make_df(spark, MESSAGE, messages(*expected_requests)))
    assert collect_in_offset_order(decoded_df, "is_decodable", "request") == [
        (True, r) for r in expected_requests.values()
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.tuples(*[st.none() | st.text()] * 6), min_size=20, max_size=30))
def test_encode_decode_round_trip(spark, rows):
    tickets_df = make_df(spark, TICKET, rows)
    assert_results_equal(
        decode_tickets(encode_tickets(tickets_df)).select(*TICKET_FIELDS), tickets_df
    )


def test_validation_reports_first_error_and_defaults_created_at_only_for_accepted_tickets(
    spark,
):
    def ticket_without(*keys: str) -> dict:
        return {
            key: value
            for key, value in ticket().items()
            if key not in ("created_at", *keys)
        }

    now = "2025-12-01T02:30:00"
    cases = [
        (ticket_without(), "accepted", now),
        (
            ticket(ticket_id=None, client_id=None, request=None, created_at=None),
            "accepted",
            now,
        ),
        (ticket(created_at=""), "accepted", ""),
        (b"not json", "malformed", None),
        ({}, "missing_ticket_id", None),
        (ticket_without("client_id", "priority"), "missing_client_id", None),
        (ticket_without("request"), "missing_request", None),
        (ticket_without("request_type"), "missing_request_type", None),
        (
            ticket_without("priority") | {"Priority": "low", "request_type": "x"},
            "missing_priority",
            None,
        ),
        (
            ticket_without() | {"request_type": None, "priority": "x"},
            "invalid_request_type",
            None,
        ),
        (ticket_without() | {"priority": "HIGH"}, "invalid_priority", None),
    ]
    validated_df = decode_and_validate(
        make_df(spark, MESSAGE, messages(*(c[0] for c in cases))), utc_time(now)
    )
    assert collect_in_offset_order(validated_df, "outcome", "created_at") == [
        case[1:] for case in cases
    ]


def test_keys_are_counted_once_per_decodable_payload(spark):
    payloads = [
        b'{"priority": null, "priority": 1, "a": {"b": 1}}',
        b"{'\\u0061': 1} tail",
    ]
    payloads += [b"{}", b"{}"]
    summary_df = summarise_payload_keys(
        make_df(spark, MESSAGE, messages(*payloads, *UNDECODABLE_PAYLOADS))
    )
    assert collect_sorted_rows(
        summary_df, "payload_key", "in_schema", "message_count", "message_share"
    ) == [
        ("a", False, 2, 0.5),
        ("priority", True, 1, 0.25),
    ]


def test_sensor_value_must_be_json_number_within_decimal_range(spark):
    expected_values = {
        "7": "7.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.00499999999999999999": "1.00",
        "125e-3": "0.13",
        "9999999999999999.99": "9999999999999999.99",
        "9999999999999999.995": None,
        "1e400": None,
        '"7"': None,
        "true": None,
        "[7]": None,
        "null": None,
    }
    messages_df = make_df(
        spark,
        MESSAGE,
        messages(*(f'{{"value": {text}}}'.encode() for text in expected_values)),
    )
    decoded_rows = collect_in_offset_order(
        decode_measurements(messages_df), "reading_value"
    )
    assert decoded_rows == [
        (value and Decimal(value),) for value in expected_values.values()
    ]


def test_sensor_metric_must_be_json_string(spark):
    metrics = ["7", "", 7, True, None, ["power"]]
    messages_df = make_df(
        spark, MESSAGE, messages(*({"metric": metric} for metric in metrics))
    )
    assert (
        collect_in_offset_order(decode_measurements(messages_df), "metric")
        == [("7",), ("",)] + [(None,)] * 4
    )
