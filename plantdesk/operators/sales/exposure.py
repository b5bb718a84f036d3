"""Revenue exposure per ticket: the client's open orders as of the message timestamp.

Joining tickets to orders would be skewed, as the client with the most tickets also has the most
orders. Instead, each order opening or closing becomes a signed change, and each ticket takes its
client's running total.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.generic.neighbours import cumulative_aggregate, with_neighbour
from plantdesk.operators.sales.facts import line_revenue
from plantdesk.operators.sales.orders import union_versions
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.schemas import POSITION_FIELDS, REVENUE
from plantdesk.workspace import materialise

OPEN_STATUS = "open"
# One task sorts a block of 2 ** _TIME_BITS microseconds (about five hours) per order or client.
_TIME_BITS = 34


def with_open_orders(
    messages: DataFrame, orders: DataFrame, deltas: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return each message's ticket, client, ``open_orders`` and ``open_revenue`` (0 if none)."""
    ticket_cols = [*POSITION_FIELDS, "msg_timestamp", "ticket_id", "client_id"]
    tickets = decode_tickets(messages, ticket_cols[-2:]).select(
        *ticket_cols, unix_micros("msg_timestamp").alias("time")
    )
    events = tickets.unionByName(
        _compute_open_order_changes(orders, deltas, lines), allowMissingColumns=True
    )
    events = materialise(events, "client-events")
    aggregates = {"orders": F.sum, "revenue": F.sum}
    return (
        cumulative_aggregate(
            events, ["client_id"], "time", aggregates, block_bits=_TIME_BITS
        )
        .where(col("msg_offset").isNotNull())
        .select(
            *ticket_cols,
            zeroifnull("orders").alias("open_orders"),
            zeroifnull("revenue").cast(REVENUE).alias("open_revenue"),
        )
    )


def _compute_open_order_changes(
    orders: DataFrame, deltas: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return ``(client_id, time, orders, revenue)`` for each change in a client's open orders."""
    versions = union_versions(orders, deltas).where(col("modified_at").isNotNull())
    open_order_client = when(
        col("order_status") == OPEN_STATUS, col("client_id")
    ).alias("holder")
    per_timestamp = versions.groupBy(
        "order_id", unix_micros("modified_at").alias("time")
    ).agg(F.max(struct("row_version", "from_delta", open_order_client)).alias("state"))
    materialised = materialise(per_timestamp, "order-states")
    states = cumulative_aggregate(
        materialised, ["order_id"], "time", {"state": F.max}, block_bits=_TIME_BITS
    )

    current_client = col("state.holder")
    previous_client = col("neighbour.state.holder")
    client_changed = ~current_client.eqNullSafe(previous_client)
    transitions = with_neighbour(
        states,
        ["order_id"],
        "time",
        ["state"],
        block_bits=_TIME_BITS,
        keep=client_changed,
    )
    change_structs = (
        struct(client.alias("client_id"), lit(sign).alias("orders"))
        for client, sign in ((current_client, 1), (previous_client, -1))
    )
    changes = transitions.select(
        "order_id", "time", inline(array(*change_structs))
    ).dropna()
    revenues = lines.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))
    signed_revenue = when(col("orders") > 0, col("revenue")).otherwise(-col("revenue"))
    return lookup_join(changes, revenues, "order_id", keys_from=versions).select(
        "client_id", "time", "orders", signed_revenue.alias("revenue")
    )
