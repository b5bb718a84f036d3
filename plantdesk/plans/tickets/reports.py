"""Reports and metrics on tickets, teams and clients."""

from pyspark.sql import DataFrame, SparkSession

from plantdesk.operators.tickets import (
    clients,
    messages,
    reports,
    routing,
    sketches,
    threads,
)
from plantdesk.plans.runs import resolve_output_folder
from plantdesk.schemas import POSITION_FIELDS, TICKET_FIELDS
from plantdesk.sources.tables import read_table, read_tables
from plantdesk.workspace import write_and_reload


def decode_ticket_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's partition, offset and six ticket fields (null if undecodable)."""
    decoded = messages.decode_tickets(read_table(spark, data_dir, "ticket_messages"))
    return decoded.select(*POSITION_FIELDS, *TICKET_FIELDS)


def dedup_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic, keeping the first message for each ticket id.

    Orders by producer timestamp, then partition and offset. All messages without an id are kept.
    """
    decoded = messages.decode_tickets(read_table(spark, data_dir, "ticket_messages"))
    return messages.drop_redeliveries(
        decoded.select(*POSITION_FIELDS, "msg_timestamp", *TICKET_FIELDS)
    )


def latest_ticket_messages(
    spark: SparkSession, data_dir: str, *, count: int = 10_000
) -> DataFrame:
    """Return the latest messages in the topic as tickets, ranked newest first.

    Messages are selected across all partitions by producer timestamp, regardless of payload.
    """
    latest = messages.get_latest_messages(
        read_table(spark, data_dir, "ticket_messages"), count
    )
    return messages.decode_tickets(latest).select(
        "recency", *POSITION_FIELDS, "msg_timestamp", *TICKET_FIELDS
    )


def route_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each stored ticket to a team based on its request type."""
    return routing.route(read_table(spark, data_dir, "ticket_records"))


def urgent_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored tickets of high or critical priority with their assigned teams."""
    return routing.filter_urgent(route_tickets(spark, data_dir))


def urgent_queue_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each team's urgent messages into a work queue.

    Orders by priority (critical before high), then oldest first. Tickets with a missing or invalid
    creation time sort last within their priority.
    """
    return routing.build_urgent_queues(read_table(spark, data_dir, "ticket_messages"))


def ticket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with total, per-type and critical ticket counts and distinct clients.

    Duplicate rows are counted. Unknown types count towards the total but none of the four types.
    """
    return reports.compute_metrics_from_tickets(
        read_table(spark, data_dir, "ticket_records")
    )


def tickets_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per request type, most frequent first.

    Null and misspelt values each form their own group, so the counts sum to the table's row count.
    """
    return reports.compute_ranked_breakdown(
        read_table(spark, data_dir, "ticket_records"), "request_type"
    )


def tickets_by_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per priority, most frequent first.

    Null and misspelt values each form their own group, so the counts sum to the table's row count.
    """
    return reports.compute_ranked_breakdown(
        read_table(spark, data_dir, "ticket_records"), "priority"
    )


def average_tickets_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request type's volume with the mean across all types.

    Null and misspelt values count as separate types, which lowers the mean.
    """
    return reports.compare_volume_to_average(
        read_table(spark, data_dir, "ticket_records")
    )


def type_priority_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets and clients by type and priority, with both subtotals and the grand total.

    ``grain`` holds the aggregation level, which distinguishes subtotals from nulls in the data.
    """
    return reports.build_type_priority_cube(
        read_table(spark, data_dir, "ticket_records")
    )


def team_workload_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's daily volume, urgent tickets, clients and rolling seven-day total.

    Tickets are grouped by creation date. Those without a valid creation time are excluded.
    """
    return clients.compute_daily_team_workload(
        read_table(spark, data_dir, "ticket_records")
    )


def client_ticket_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one support profile per client.

    Every non-null client id is included, even if malformed. Only ``distinct_tickets`` ignores
    duplicate rows, and only valid creation times count as contacts.
    """
    return clients.build_client_profiles(read_table(spark, data_dir, "ticket_records"))


def client_contact_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's tickets with a maximum gap of 30 minutes to find repeat contacts.

    Returns one row per session. Exact duplicates count once, and tickets without a client or a
    valid creation time are excluded.
    """
    return clients.sessionize_tickets(read_table(spark, data_dir, "ticket_records"))


def top_clients_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's top ten clients by ticket count, with their account names.

    ``team_share`` is relative to all of the team's tickets, including those without a client.
    """
    tickets, accounts = read_tables(spark, data_dir, "ticket_records", "crm_accounts")
    return clients.rank_top_clients(tickets, accounts)


def account_group_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ticket volume through the account hierarchy to corporate groups.

    Returns one row per account. A group is identified by its topmost ancestor in the accounts
    table, or by the smallest id if ownership forms a cycle.
    """
    tickets, accounts = read_tables(spark, data_dir, "ticket_records", "crm_accounts")
    return clients.compute_group_ticket_volume(tickets, accounts)


def ticket_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickets that reference each other's ids into threads.

    Returns one row per lowercased UUID ticket id. References are undirected edges between existing
    tickets, so a long-running case or an incident forms a single thread.
    """
    return threads.assign_threads(read_table(spark, data_dir, "ticket_records"))


def approx_ticket_distincts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Estimate distinct clients and tickets per day, week and overall from stored daily sketches.

    Estimates are usually within 2%. A client active on several days counts once per week.
    """
    daily_sketches = sketches.build_daily_sketches(
        read_table(spark, data_dir, "ticket_messages")
    )
    return sketches.estimate_distinct_counts(
        write_and_reload(
            daily_sketches, f"{resolve_output_folder(spark, output)}/sketches"
        )
    )


def approx_frequent_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request texts with a frequency of at least 1%, as candidates for canned responses.

    Requests are matched on their full text. The count error is at most 0.25% of all requests, so
    texts just below the threshold may also be returned.
    """
    return sketches.find_frequent_requests(
        read_table(spark, data_dir, "ticket_records")
    )
