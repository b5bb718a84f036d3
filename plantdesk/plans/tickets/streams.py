"""Ticket streaming jobs. Each job processes all available input and returns its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from plantdesk.jobs import ticket_tables
from plantdesk.jobs.ticket_intake import REJECTED_TICKET_SCHEMA
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.operators.tickets.surges import ALERT
from plantdesk.plans.runs import create_drain_runner, resolve_output_folder
from plantdesk.schemas import MESSAGE
from plantdesk.sinks.result_folders import ResultFolders
from plantdesk.sources.tables import read_output, read_table, stream_table
from plantdesk.sources.topics import FolderTopic
from plantdesk.streaming import tickets
from plantdesk.streaming.archive import archive_topic, read_archive
from plantdesk.streaming.publishing import publish_continuously


def stream_ticket_reports(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain all five ticket output folders from a stream and return a summary of each.

    The final output matches the batch full refresh regardless of micro-batch boundaries.
    """
    output = resolve_output_folder(spark, output)
    folders = ResultFolders(spark, output)
    with create_drain_runner(output) as runner:
        messages = stream_table(spark, data_dir, "ticket_messages")
        tickets.maintain_ticket_results(runner, messages, folders)
    return folders.summary()


def stream_publish_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    rate: float | None = None,
) -> DataFrame:
    """Publish stored tickets as they arrive, reporting every row as published or rejected.

    Returns ticket counts per type, priority and outcome. ``rate`` limits the messages sent per
    second.
    """
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/topic")
    rejects_path = f"{output}/rejected"
    with create_drain_runner(output) as runner:
        records = stream_table(spark, data_dir, "ticket_records")
        publish_continuously(runner, records, topic, rejects_path, rate)

    enum_columns = ["request_type", "priority"]
    published = decode_tickets(read_output(spark, topic.path, MESSAGE), enum_columns)
    rejected = read_output(spark, rejects_path, REJECTED_TICKET_SCHEMA)
    return (
        published.select(*enum_columns, lit("published").alias("outcome"))
        .unionByName(
            rejected.select(*enum_columns, col("reject_reason").alias("outcome"))
        )
        .groupBy(*enum_columns, "outcome")
        .agg(count("*").alias("ticket_count"))
    )


def stream_dedup_tickets(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the stream by ticket id across micro-batches and restarts.

    Which duplicate is kept within a micro-batch is arbitrary. All messages without an id are kept.
    """
    output = resolve_output_folder(spark, output)
    path = f"{output}/tickets"
    with create_drain_runner(output) as runner:
        tickets.append_deduplicated(
            runner, stream_table(spark, data_dir, "ticket_messages"), path
        )
    return read_output(spark, path, tickets.TICKET_WITH_POSITION)


def stream_urgent_ticket_feed(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Forward urgent tickets to their teams, enriched with the client's account details.

    The feed is partitioned by team. Tickets with no matching account are forwarded without details.
    """
    output = resolve_output_folder(spark, output)
    messages = stream_table(spark, data_dir, "ticket_messages")
    accounts = read_table(spark, data_dir, "crm_accounts")
    with create_drain_runner(output) as runner:
        tickets.forward_urgent(runner, messages, accounts, f"{output}/feed")
    return read_output(spark, f"{output}/feed", tickets.FEED_ENTRY)


def stream_urgent_surges(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Alert when a team's urgent ticket count at least triples, indicating a likely incident.

    Uses 15-minute windows on creation time, sliding every five minutes. An alert requires five
    tickets, and is retracted if late tickets show that the preceding 15 minutes were also busy.
    """
    output = resolve_output_folder(spark, output)
    alerts = tickets.alert_table(spark, f"{output}/alerts")
    with create_drain_runner(output) as runner:
        tickets.maintain_surge_alerts(
            runner, stream_table(spark, data_dir, "ticket_messages"), alerts
        )
    return alerts.read().select(*ALERT.names)


def ticket_archive_rebuild(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Archive the topic by day, then recompute the daily metrics from the archive alone.

    Broker retention is limited, so the archive is the only source for historical metrics.
    """
    output = resolve_output_folder(spark, output)
    with create_drain_runner(output) as runner:
        archive_topic(
            runner,
            stream_table(spark, data_dir, "ticket_messages"),
            f"{output}/archive",
        )
    metrics = ticket_tables.get_daily_metrics_table(spark, f"{output}/daily_metrics")
    ticket_tables.rebuild_daily_metrics(
        read_archive(spark, f"{output}/archive"), metrics
    )
    return metrics.read()
