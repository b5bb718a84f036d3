"""The five standard ticket results: two ticket lists and three reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_distinct,
    desc,
    get,
    grouping_id,
    lit,
    when,
)

from plantdesk.functions.columns import total
from plantdesk.operators.generic.ranking import with_row_number
from plantdesk.operators.tickets.routing import route, filter_urgent
from plantdesk.schemas import LONG, ROUTED_TICKET, STRING, schema
from plantdesk.vocabulary import REQUEST_TYPES
from plantdesk.workspace import materialise

ALL_TICKETS = "tickets_with_assignment"
URGENT_TICKETS = "high_priority_tickets"
METRICS = "metrics"
BY_TYPE = "tickets_by_type"
BY_PRIORITY = "tickets_by_priority"

REPORTS = (METRICS, BY_TYPE, BY_PRIORITY)
BREAKDOWN_KEYS = {BY_TYPE: "request_type", BY_PRIORITY: "priority"}

RESULT_SCHEMAS = {
    ALL_TICKETS: ROUTED_TICKET,
    URGENT_TICKETS: ROUTED_TICKET,
    METRICS: schema(
        total_tickets=LONG,
        **{f"{kind}_count": LONG for kind in REQUEST_TYPES},
        critical_priority_count=LONG,
        unique_clients=LONG,
    ),
    BY_TYPE: schema(request_type=STRING, count=LONG),
    BY_PRIORITY: schema(priority=STRING, count=LONG),
}

COUNT_KEYS = ("request_type", "priority", "client_id")
TICKET_COUNTS = schema(
    request_type=STRING, priority=STRING, client_id=STRING, count=LONG
)


def build_ticket_results(tickets: DataFrame) -> dict[str, DataFrame]:
    """Lazily build all five results, keyed by name, from any table with ``COUNT_KEYS``."""
    return build_ticket_lists(route(tickets)) | reports(count_tickets(tickets))


def build_ticket_lists(routed_tickets: DataFrame) -> dict[str, DataFrame]:
    """Build the full and urgent ticket lists, keyed by name, from routed tickets."""
    return {ALL_TICKETS: routed_tickets, URGENT_TICKETS: filter_urgent(routed_tickets)}


def count_tickets(tickets: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Count tickets at the grain the reports need. Unlike the reports, the counts are additive."""
    return tickets.groupBy(*group_by, *COUNT_KEYS).count()


def merge_ticket_counts(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.unionByName(right).groupBy(*COUNT_KEYS).agg(F.sum("count").alias("count"))
    )


def reports(counts: DataFrame) -> dict[str, DataFrame]:
    """Build the three reports, keyed by name, from ``count_tickets`` output."""
    breakdowns = {
        name: compute_breakdown(counts, key) for name, key in BREAKDOWN_KEYS.items()
    }
    return {METRICS: compute_metrics_from_counts(counts), **breakdowns}


def compute_metrics_from_counts(
    counts: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute metrics from ``count_tickets`` output, overall or grouped by ``group_by``.

    Unknown request types are excluded from the per-type counts.
    """

    def count_matching(column: str, value: str) -> Column:
        return total(when(col(column) == value, col("count")))

    return counts.groupBy(*group_by).agg(
        total("count").alias("total_tickets"),
        *(
            count_matching("request_type", kind).alias(f"{kind}_count")
            for kind in REQUEST_TYPES
        ),
        count_matching("priority", "critical").alias("critical_priority_count"),
        count_distinct("client_id").alias("unique_clients"),
    )


def compute_metrics_from_tickets(tickets: DataFrame) -> DataFrame:
    """Compute metrics directly from tickets, avoiding the ``count_tickets`` shuffle."""
    return compute_metrics_from_counts(tickets.withColumn("count", lit(1)))


def compute_breakdown(counts: DataFrame, key: str) -> DataFrame:
    """Sum ``count_tickets`` output by ``key``, including nulls, most frequent first."""
    totals = counts.groupBy(key).agg(F.sum("count").alias("count"))
    return totals.orderBy(*breakdown_sort_order(key))


def breakdown_sort_order(key: str) -> list[Column]:
    """Return a deterministic sort order: descending count, with ``key`` as the tie-breaker."""
    return [desc("count"), asc_nulls_last(key)]


def compute_ranked_breakdown(tickets: DataFrame, key: str) -> DataFrame:
    """Count tickets by ``key``, adding ``sort_position`` to preserve the order after a write."""
    counts = tickets.groupBy(key).count()
    ranked = with_row_number(counts, [], breakdown_sort_order(key), "sort_position")
    return ranked.orderBy("sort_position")


def compare_volume_to_average(tickets: DataFrame) -> DataFrame:
    """Compare each request type's ticket count with the mean across all types present."""
    type_counts = tickets.groupBy("request_type").agg(count("*").alias("ticket_count"))
    average = type_counts.agg(avg("ticket_count")).scalar()
    return type_counts.withColumn("average_per_type", average).withColumn(
        "ratio_to_average", col("ticket_count") / col("average_per_type")
    )


def build_type_priority_cube(tickets: DataFrame) -> DataFrame:
    """Cube ticket and distinct client counts by type and priority. ``grain`` labels each level."""
    grains = lit(["type_priority", "type", "priority", "all"])
    counts = materialise(count_tickets(tickets), "tally")
    cube = counts.cube("request_type", "priority")
    return cube.agg(
        get(grains, grouping_id().cast("int")).alias("grain"),
        F.sum("count").alias("ticket_count"),
        count_distinct("client_id").alias("unique_clients"),
    ).select(
        "grain",
        "request_type",
        "priority",
        "ticket_count",
        "unique_clients",
        (col("ticket_count") / counts.agg(F.sum("count")).scalar()).alias(
            "ticket_share"
        ),
    )
