"""Support ticket metrics per team, client and corporate group."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    grouping,
    lag,
    lit,
    min_by,
    row_number,
    sha2,
    struct,
    unhex,
    unix_date,
    when,
    zeroifnull,
)

from plantdesk.functions.columns import evaluate_once
from plantdesk.functions.tickets import created_time, has_id, is_urgent
from plantdesk.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    utc_date,
    window_start,
)
from plantdesk.operators.generic.graphs import find_roots
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.tickets.routing import route
from plantdesk.workspace import materialise

EPISODE_GAP = 30 * MICROS_PER_MINUTE


def filter_dated_tickets(tickets: DataFrame) -> DataFrame:
    """Keep tickets with a valid creation time, adding ``created`` and its UTC ``ticket_date``."""
    dated_tickets = tickets.withColumn("created", evaluate_once(created_time())).where(
        col("created").isNotNull()
    )
    return dated_tickets.withColumn("ticket_date", utc_date("created"))


def compute_daily_team_workload(tickets: DataFrame) -> DataFrame:
    """Count tickets, urgent tickets and clients per day and team, with a rolling seven-day total."""
    daily_counts = (
        route(filter_dated_tickets(tickets))
        .groupBy("ticket_date", "assigned_team")
        .agg(
            count("*").alias("ticket_count"),
            count_if(is_urgent()).alias("urgent_count"),
            count_distinct("client_id").alias("unique_clients"),
        )
    )
    team_window = Window.partitionBy("assigned_team").orderBy(unix_date("ticket_date"))
    rolling_total = F.sum("ticket_count").over(team_window.rangeBetween(-6, 0))
    return daily_counts.withColumn("tickets_last_7_days", rolling_total)


def build_client_profiles(tickets: DataFrame) -> DataFrame:
    """Summarise each client's volume, urgency, most common request type, and first and last contact.

    Grouping sets aggregate by request type, ticket and day in a single scan, which also spreads
    high-volume clients across tasks.
    """
    client_tickets = tickets.where(col("client_id").isNotNull()).select(
        "client_id",
        "request_type",
        when(has_id(), col("ticket_id")).alias("ticket"),
        evaluate_once(created_time()).alias("created"),
        is_urgent().alias("is_urgent"),
    )
    dimensions = ["request_type", "ticket", "day"]
    per_dimension = (
        client_tickets.withColumn("day", utc_date("created"))
        .groupingSets(
            [["client_id", dim] for dim in dimensions], "client_id", *dimensions
        )
        .agg(
            (grouping("request_type") == 0).alias("by_type"),
            count("*").alias("tickets"),
            count_if("is_urgent").alias("urgent"),
            F.min("created").alias("first"),
            F.max("created").alias("last"),
        )
    )
    request_type = col("request_type")
    is_grouped_by_type = col("by_type")
    frequency_sort_key = struct(request_type.isNull(), -col("tickets"), request_type)
    return per_dimension.groupBy("client_id").agg(
        F.sum(when(is_grouped_by_type, col("tickets"))).alias("ticket_count"),
        count("ticket").alias("distinct_tickets"),
        F.sum(when(is_grouped_by_type, col("urgent"))).alias("urgent_count"),
        min_by(request_type, frequency_sort_key).alias("usual_request_type"),
        F.min("first").alias("first_created_at"),
        F.max("last").alias("last_created_at"),
        count("day").alias("active_days"),
    )


def rank_top_clients(
    tickets: DataFrame, accounts: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each team's ``top_n`` clients by ticket count, with their share of the team's total."""
    per_client = route(tickets).groupBy("assigned_team", "client_id")
    counts = materialise(
        per_client.agg(count("*").alias("ticket_count")), "client-counts"
    )
    team_totals = counts.groupBy("assigned_team").agg(
        F.sum("ticket_count").alias("team_tickets")
    )
    rank_window = Window.partitionBy("assigned_team").orderBy(
        desc("ticket_count"), "client_id"
    )
    # Spark pushes the row number filter down to each task, before the window's shuffle.
    top_clients = (
        counts.where(col("client_id").isNotNull())
        .withColumn("client_rank", row_number().over(rank_window))
        .where(col("client_rank") <= top_n)
    )
    return (
        top_clients.join(team_totals, "assigned_team")
        .join(accounts, "client_id", "left")
        .select(
            "assigned_team",
            col("client_rank").cast("long"),
            "client_id",
            "account_name",
            "ticket_count",
            (col("ticket_count") / col("team_tickets")).alias("team_share"),
        )
    )


def sessionize_tickets(tickets: DataFrame, max_gap: int = EPISODE_GAP) -> DataFrame:
    """Group each client's distinct tickets into sessions, split at gaps longer than ``max_gap``.

    Tickets in the same ``max_gap``-sized time bucket always share a session, so they are
    pre-aggregated by bucket. With the default gap, at most 48 rows per client and day need sorting.
    """
    distinct_tickets = (
        filter_dated_tickets(tickets.where(col("client_id").isNotNull()))
        .withColumn("request", unhex(sha2("request", 256)))
        .distinct()
    )
    buckets = distinct_tickets.groupBy(
        "client_id", window_start("created", max_gap)
    ).agg(
        F.min("created").alias("started_at"),
        F.max("created").alias("ended_at"),
        count("*").alias("ticket_count"),
        count_if(is_urgent()).alias("urgent_count"),
    )
    client_window = Window.partitionBy("client_id").orderBy("started_at")
    gap = micros_between(lag("ended_at").over(client_window), "started_at")
    return (
        buckets.withColumn("follows_pause", gap > max_gap)
        .withColumn("episode", count_if("follows_pause").over(client_window))
        .groupBy("client_id", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("ticket_count").alias("ticket_count"),
            F.sum("urgent_count").alias("urgent_count"),
        )
        .drop("episode")
    )


def resolve_account_groups(accounts: DataFrame) -> DataFrame:
    """Resolve each account's ``group_id``: its root in ``accounts``, or the lowest ID in a cycle."""
    parent_lookup = accounts.select("client_id", lit(True)).toDF(
        "parent_client_id", "listed"
    )
    parent = when(col("listed"), col("parent_client_id")).otherwise(col("client_id"))
    edges = lookup_join(accounts, parent_lookup, "parent_client_id").select(
        "client_id", parent
    )
    return find_roots(edges.toDF("node", "parent")).toDF("client_id", "group_id")


def compute_group_ticket_volume(tickets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each account's ticket count with the size and ticket count of its corporate group."""
    members = (
        resolve_account_groups(accounts)
        .join(tickets.groupBy("client_id").count(), "client_id", "left")
        .withColumn("ticket_count", zeroifnull("count"))
    )
    members = materialise(members, "group-members")
    group_totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        F.sum("ticket_count").alias("group_ticket_count"),
    )
    return lookup_join(members, group_totals, "group_id", "inner").select(
        "client_id", "group_id", "group_size", "ticket_count", "group_ticket_count"
    )
