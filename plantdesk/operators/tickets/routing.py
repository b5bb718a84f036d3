"""Route tickets to teams and order each team's urgent queue."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col

from plantdesk.functions.tickets import assigned_team, created_time, is_urgent
from plantdesk.operators.generic.ranking import with_row_number
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.schemas import POSITION_FIELDS, ROUTED_MESSAGE


def route(tickets: DataFrame) -> DataFrame:
    """Add ``assigned_team``, which is never null."""
    return tickets.withColumn("assigned_team", assigned_team())


def route_messages(messages: DataFrame) -> DataFrame:
    """Decode and route batch or streaming messages, keeping their partition and offset."""
    return route(decode_tickets(messages)).select(*ROUTED_MESSAGE.names)


def filter_urgent(tickets: DataFrame) -> DataFrame:
    """Keep tickets whose priority is exactly ``high`` or ``critical``."""
    return tickets.where(is_urgent())


def build_urgent_queues(messages: DataFrame) -> DataFrame:
    """Rank each team's urgent messages: critical first, then oldest, then partition and offset."""
    tickets = decode_tickets(
        messages, ["ticket_id", "created_at", "request_type", "priority"]
    )
    output_cols = [*POSITION_FIELDS, "ticket_id", "created_at", "priority"]
    created = created_time().alias("created")
    urgent_tickets = route(filter_urgent(tickets)).select(
        "assigned_team", *output_cols, created
    )
    sort_order = [
        col("priority") != "critical",
        asc_nulls_last("created"),
        *POSITION_FIELDS,
    ]
    queues = with_row_number(
        urgent_tickets, ["assigned_team"], sort_order, "queue_position"
    )
    return queues.select("assigned_team", "queue_position", *output_cols)
