"""Detect surges in each team's urgent ticket volume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, greatest, lit, sequence, when

from plantdesk.functions.columns import total
from plantdesk.functions.times import (
    MICROS_PER_MINUTE,
    add_micros,
    utc_date,
    window_start,
)
from plantdesk.operators.tickets.clients import filter_dated_tickets
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.operators.tickets.routing import route, filter_urgent
from plantdesk.schemas import DATE, LONG, STRING, TIMESTAMP, schema

SLOT_DURATION = 5 * MICROS_PER_MINUTE
SLOTS_PER_WINDOW = 3

SLOT_COUNT = schema(
    slot_date=DATE, slot_start=TIMESTAMP, assigned_team=STRING, urgent_count=LONG
)
ALERT = schema(
    window_start=TIMESTAMP,
    window_end=TIMESTAMP,
    assigned_team=STRING,
    urgent_count=LONG,
    previous_count=LONG,
)


def count_urgent_per_slot(messages: DataFrame) -> DataFrame:
    """Count urgent tickets per team and five-minute creation time slot. Counts are additive."""
    tickets = decode_tickets(messages, ["created_at", "request_type", "priority"])
    return (
        route(filter_dated_tickets(filter_urgent(tickets)))
        .groupBy(
            window_start("created", SLOT_DURATION).alias("slot_start"), "assigned_team"
        )
        .agg(count("*").alias("urgent_count"))
        .withColumn("slot_date", utc_date("slot_start"))
    )


def detect_surges(
    slot_counts: DataFrame, min_count: int = 5, factor: int = 3
) -> DataFrame:
    """Find 15-minute sliding windows in which a team's urgent ticket count surges.

    A surge needs at least ``min_count`` tickets and at least ``factor`` times the count of the
    preceding 15 minutes.
    """
    # Each slot counts towards the windows starting up to two slots earlier (step <= 0), and towards
    # the baseline of the next three windows (step > 0).
    step = col("step")
    steps = sequence(lit(1 - SLOTS_PER_WINDOW), lit(SLOTS_PER_WINDOW))
    start = add_micros("slot_start", step.cast("long") * SLOT_DURATION)
    threshold = greatest(lit(min_count), col("previous_count") * factor)
    return (
        slot_counts.withColumn("step", explode(steps))
        .groupBy(start.alias("window_start"), "assigned_team")
        .agg(
            total(when(step <= 0, col("urgent_count"))).alias("urgent_count"),
            total(when(step > 0, col("urgent_count"))).alias("previous_count"),
        )
        .where(col("urgent_count") >= threshold)
        .withColumn(
            "window_end", add_micros("window_start", SLOTS_PER_WINDOW * SLOT_DURATION)
        )
        .select(*ALERT.names)
    )
