"""Decode, encode, validate and deduplicate ticket messages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    desc,
    lit,
    row_number,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructType

from plantdesk.functions import payloads
from plantdesk.functions.columns import (
    all_not_null,
    first_matching_label,
    evaluate_once,
)
from plantdesk.functions.tickets import enum_violations, has_id
from plantdesk.functions.times import format_run_time
from plantdesk.operators.generic.ranking import first_per_key
from plantdesk.schemas import POSITION_FIELDS, TICKET, TICKET_FIELDS

# Sort columns for send order. Partition and offset break ties between equal timestamps.
SEND_ORDER = ("msg_timestamp", *POSITION_FIELDS)

# Messages are deduplicated by ticket id, or by partition and offset if they have no id.
DEDUP_KEYS = ("ticket_id", "own_partition", "own_offset")

REQUIRED_KEYS = ("ticket_id", "client_id", "request", "request_type", "priority")
ACCEPTED = "accepted"


def decode_tickets(
    messages: DataFrame, fields: Sequence[str] = TICKET_FIELDS
) -> DataFrame:
    """Parse the ticket ``fields`` from each payload and add ``is_decodable``, keeping all rows.

    Missing keys become null and non-string values are returned as JSON text. If the payload is not
    a JSON object, every field is null. The parser skips fields that are not requested.
    """
    payload_schema = StructType([TICKET[name] for name in fields])
    parsed = col("_parsed")
    return messages.withColumn(
        "_parsed",
        evaluate_once(payloads.parse_json_object(col("msg_value"), payload_schema)),
    ).select(
        *messages.columns,
        *(payloads.get_json_field(parsed, name).alias(name) for name in fields),
        payloads.is_json_object(parsed).alias("is_decodable"),
    )


def encode_tickets(tickets: DataFrame) -> DataFrame:
    """Serialise each ticket to a JSON ``msg_value`` that round-trips through ``decode_tickets``."""
    return tickets.select(
        payloads.encode_json_object(*TICKET_FIELDS).alias("msg_value")
    )


def decode_and_validate(messages: DataFrame, run_time: datetime) -> DataFrame:
    """Decode messages and add ``outcome``: ``accepted`` or the first rejection reason.

    Every key except ``created_at`` must be present (a null value counts), and type and priority
    must be valid. For accepted tickets, a null ``created_at`` defaults to ``run_time``.
    """
    # Re-parse a payload only when needed to distinguish a missing key from an explicit null.
    needs_key_check = col("is_decodable") & ~all_not_null(REQUIRED_KEYS)
    payload_keys = when(needs_key_check, payloads.get_json_keys(col("msg_value")))
    rejection_rules = {
        "malformed": ~col("is_decodable"),
        **{f"missing_{key}": ~array_contains("_keys", key) for key in REQUIRED_KEYS},
        **enum_violations(),
    }
    default_created_at = when(col("outcome") == ACCEPTED, format_run_time(run_time))
    return (
        decode_tickets(messages)
        .withColumn("_keys", payload_keys)
        .withColumn(
            "outcome", coalesce(first_matching_label(rejection_rules), lit(ACCEPTED))
        )
        .withColumn("created_at", coalesce("created_at", default_created_at))
        .drop("_keys")
    )


def _with_dedup_keys(tickets: DataFrame) -> DataFrame:
    """Add the remaining ``DEDUP_KEYS`` columns to decoded messages."""
    return tickets.withColumns(
        {
            "own_partition": when(~has_id(), col("msg_partition")),
            "own_offset": when(~has_id(), col("msg_offset")),
        }
    )


def drop_redeliveries(tickets: DataFrame) -> DataFrame:
    """Deduplicate by ticket id, keeping the earliest message and all messages without an id."""
    return first_per_key(_with_dedup_keys(tickets), DEDUP_KEYS, SEND_ORDER).select(
        *tickets.columns
    )


def get_latest_messages(messages: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` messages, ranked newest first in ``recency``.

    A first pass reads only timestamps to find a cutoff second that leaves enough messages. The
    cutoff filter is pushed down to the scan, so older payloads are never read.
    """
    second = unix_seconds("msg_timestamp").alias("second")
    per_second = messages.groupBy(second).count().orderBy(desc("second")).limit(limit)
    newer_count = F.sum("count").over(Window.orderBy(desc("second"))) - col("count")
    in_range = per_second.select("second", newer_count.alias("newer")).where(
        col("newer") < limit
    )
    (cutoff_second,) = in_range.agg(F.min("second")).first()

    newest_first = [desc(name) for name in SEND_ORDER]
    return (
        messages.where(
            col("msg_timestamp") >= timestamp_seconds(lit(cutoff_second or 0))
        )
        .repartition(*POSITION_FIELDS)
        .orderBy(*newest_first)
        .limit(limit)
        .withColumn(
            "recency", row_number().over(Window.orderBy(*newest_first)).cast("long")
        )
    )
