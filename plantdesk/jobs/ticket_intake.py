"""Jobs that validate tickets when publishing to or ingesting from the ticket topic."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from plantdesk.operators.tickets.messages import (
    ACCEPTED,
    decode_and_validate,
    encode_tickets,
)
from plantdesk.operators.tickets.quality import fill_created_at, with_reject_reason
from plantdesk.schemas import POSITION_FIELDS, STRING, TICKET, TICKET_FIELDS, schema
from plantdesk.sinks.tables import write_partitioned_by_status
from plantdesk.sources.topics import Topic

REJECTED_TICKET_SCHEMA = schema(TICKET, reject_reason=STRING)


def prepare_for_publishing(
    tickets: DataFrame, run_time: datetime
) -> tuple[DataFrame, DataFrame]:
    """Fill in ``created_at`` and validate tickets, returning valid payloads and rejected rows."""
    validated = with_reject_reason(fill_created_at(tickets, run_time))
    is_valid = col("reject_reason").isNull()
    return encode_tickets(validated.where(is_valid)), validated.where(~is_valid)


def publish(
    tickets: DataFrame, topic: Topic, rejects_path: str, run_time: datetime
) -> None:
    """Publish valid tickets to ``topic`` and overwrite ``rejects_path`` with the rejected rows.

    Publishing runs last because it is the only step that is not idempotent.
    """
    payloads, rejected = prepare_for_publishing(tickets, run_time)
    rejected.write.mode("overwrite").parquet(rejects_path)
    topic.publish(payloads)


def split_by_validity(tickets: DataFrame, path: str) -> DataFrame:
    """Write the tables ``status=valid`` and ``status=rejected``, and return both as read back."""
    status = when(col("reject_reason").isNull(), "valid").otherwise("rejected")
    return write_partitioned_by_status(with_reject_reason(tickets), status, path)


def ingest_with_quarantine(
    messages: DataFrame, path: str, run_time: datetime
) -> DataFrame:
    """Write the tables ``status=accepted`` and ``status=quarantined``, and return both.

    A quarantined message keeps its raw payload, and its ``outcome`` is the reason.
    """
    is_accepted = col("outcome") == ACCEPTED
    validated = decode_and_validate(messages, run_time).select(
        *POSITION_FIELDS,
        "outcome",
        *TICKET_FIELDS,
        when(~is_accepted, col("msg_value")).alias("msg_value"),
    )
    return write_partitioned_by_status(
        validated, when(is_accepted, ACCEPTED).otherwise("quarantined"), path
    )
