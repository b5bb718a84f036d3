"""Upsert ticket messages into stored records, keeping one record per ticket id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, struct, when

from plantdesk.functions.tickets import has_id
from plantdesk.operators.generic.ranking import first_per_key
from plantdesk.operators.tickets.messages import SEND_ORDER
from plantdesk.operators.tickets.routing import route
from plantdesk.schemas import (
    POSITION,
    ROUTED_TICKET,
    STRING,
    TICKET_FIELDS,
    TIMESTAMP,
    schema,
)

# Each record keeps its source message's metadata, so an older message can never overwrite it.
TICKET_VERSION = schema(
    schema(ROUTED_TICKET, origin=STRING), POSITION, msg_timestamp=TIMESTAMP
)


def get_stored_versions(records: DataFrame) -> DataFrame:
    """Deduplicate stored rows by id, keeping the first when sorted by each field, nulls last."""
    sort_order = [key for name in TICKET_FIELDS[1:] for key in (isnull(name), name)]
    deduplicated = first_per_key(records.where(has_id()), ["ticket_id"], sort_order)
    null_metadata = {
        name: lit(None).cast(TICKET_VERSION[name].dataType) for name in SEND_ORDER
    }
    return route(deduplicated).withColumns({"origin": lit("stored"), **null_metadata})


def get_message_versions(decoded_messages: DataFrame) -> DataFrame:
    """Convert each decoded message that has an id into a ticket version."""
    return route(decoded_messages.where(has_id())).withColumn("origin", lit("inserted"))


def newest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per id, with ``origin`` set to ``replaced`` if origins differ."""
    latest = F.max(struct(*SEND_ORDER, *ROUTED_TICKET.names[1:]))
    origin = when(F.min("origin") == F.max("origin"), F.min("origin")).otherwise(
        "replaced"
    )
    return (
        versions.groupBy("ticket_id")
        .agg(latest.alias("newest"), origin.alias("origin"))
        .select("ticket_id", "newest.*", "origin")
    )
