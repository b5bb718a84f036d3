"""Ticket batch jobs. Each job reads back and returns the output it wrote."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from plantdesk.functions.columns import total
from plantdesk.jobs import ticket_intake, ticket_tables
from plantdesk.jobs.ticket_catch_up import catch_up
from plantdesk.jobs.ticket_refresh import export_results, refresh, refresh_cleaned
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.operators.tickets.reports import (
    ALL_TICKETS,
    METRICS,
    REPORTS,
    URGENT_TICKETS,
)
from plantdesk.plans.runs import NIGHTLY_RUN_TIME, resolve_output_folder
from plantdesk.schemas import ROUTED_TICKET, TICKET_FIELDS
from plantdesk.sinks.result_folders import ResultFolders
from plantdesk.sources.tables import read_table, table_path
from plantdesk.sources.topics import FolderTopic


def ticket_full_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fully refresh the five Parquet outputs from the topic and return all routed tickets.

    This is the main job. No cleaning is applied, so metrics include undecodable and duplicate
    messages. The three reports are also printed. Nothing is written if the topic is empty.
    """
    folders = ResultFolders(spark, resolve_output_folder(spark, output))
    refresh(read_table(spark, data_dir, "ticket_messages"), folders)
    return folders.read(ALL_TICKETS)


def ticket_full_refresh_json(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the full refresh with JSON Lines output and return a summary of each folder.

    The summary has a row per metric, per type, per priority, and per team in each ticket list.
    """
    folders = ResultFolders(spark, resolve_output_folder(spark, output), "json")
    refresh(read_table(spark, data_dir, "ticket_messages"), folders)
    return folders.summary()


def ticket_refresh_rerun(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    first_run: datetime = datetime(2025, 11, 10, tzinfo=UTC),
) -> DataFrame:
    """Run the full refresh on a partial, complete, then expired topic and return urgent tickets.

    The second run overwrites the first. The third finds no messages and leaves the output as is.
    """
    folders = ResultFolders(spark, resolve_output_folder(spark, output))
    messages = read_table(spark, data_dir, "ticket_messages")
    for is_retained in (col("msg_timestamp") < first_run, lit(True), lit(False)):
        refresh(messages.where(is_retained), folders)
    return folders.read(URGENT_TICKETS)


def clean_ticket_refresh(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Run the full refresh on valid, deduplicated tickets and return metrics and removal counts.

    Messages that fail field validation are written to the ``quarantine`` folder. Deduplication runs
    after validation, so an invalid first message cannot displace a valid later duplicate.
    """
    output = resolve_output_folder(spark, output)
    folders = ResultFolders(spark, output)
    messages = read_table(spark, data_dir, "ticket_messages")
    removed_counts = refresh_cleaned(messages, folders, f"{output}/quarantine")
    metrics = folders.read(METRICS)
    return metrics.agg(
        *(total(name).alias(name) for name in metrics.columns),
        lit(removed_counts.quarantined).cast("long").alias("quarantined_count"),
        lit(removed_counts.duplicates).cast("long").alias("duplicate_count"),
    )


def export_ticket_bundle(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export only the three reports on stored tickets and return a summary with file counts.

    Intended for dashboards that do not need the ticket lists. Those are not computed, and their
    folders are left unchanged.
    """
    folders = ResultFolders(spark, resolve_output_folder(spark, output))
    export_results(read_table(spark, data_dir, "ticket_records"), folders, REPORTS)
    file_counts = (
        when(col("folder") == name, folders.file_count(name)) for name in REPORTS
    )
    return folders.summary(REPORTS).withColumn(
        "file_count", coalesce(*file_counts).cast("long")
    )


def publish_tickets(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: datetime = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Fill defaults, validate and publish stored tickets, then return the decoded messages.

    A missing creation time defaults to ``clock``. Tickets with an invalid type or priority are
    written to the ``rejected`` folder instead. The topic is simulated by a folder.
    """
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(f"{output}/topic")
    tickets = read_table(spark, data_dir, "ticket_records")
    ticket_intake.publish(tickets, topic, f"{output}/rejected", clock)
    payload = col("msg_value").cast("string").alias("payload")
    return decode_tickets(topic.read(spark)).select("topic", payload, *TICKET_FIELDS)


def validate_ticket_enums(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split stored tickets into valid and rejected by type and priority, and return both.

    ``reject_reason`` is null for a valid ticket, and reports the type if both fields are invalid.
    """
    tickets = read_table(spark, data_dir, "ticket_records")
    return ticket_intake.split_by_validity(
        tickets, f"{resolve_output_folder(spark, output)}/tickets"
    )


def strict_ticket_intake(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: datetime = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Accept or quarantine each message using strict validation and return every outcome.

    An accepted message is a JSON object with a valid type and priority. All keys are required
    except ``created_at``, which defaults to ``clock``. Quarantined messages are stored with their
    payload for inspection.
    """
    messages = read_table(spark, data_dir, "ticket_messages")
    path = f"{resolve_output_folder(spark, output)}/intake"
    return ticket_intake.ingest_with_quarantine(messages, path, clock).drop("msg_value")


def resume_from_committed_offsets(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    group: str = "ticket_reports",
    clock: datetime = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Route the messages that a consumer group has not read, then advance its offsets.

    Resumes from the latest commit, even if it is a rewind. A rerun with the same ``output``
    processes only new messages.
    """
    output = resolve_output_folder(spark, output)
    topic = FolderTopic(table_path(data_dir, "ticket_messages"))
    commits = read_table(spark, data_dir, "offset_commits")
    return catch_up(
        topic, commits, group, f"{output}/tickets", f"{output}/positions", clock
    )


def upsert_ticket_table(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert the latest message for each ticket id into the stored tickets, one record per id.

    ``origin`` is ``stored`` for ids not in the topic, otherwise ``inserted`` or ``replaced``.
    Rows without an id cannot be merged and are written to the ``without_id`` folder.
    """
    output = resolve_output_folder(spark, output)
    table = ticket_tables.get_ticket_table(spark, f"{output}/tickets")
    missing_id_path = f"{output}/without_id"
    ticket_tables.load_records(
        read_table(spark, data_dir, "ticket_records"), table, missing_id_path
    )
    ticket_tables.upsert_messages(
        read_table(spark, data_dir, "ticket_messages"), table, missing_id_path
    )
    return table.read().select(*ROUTED_TICKET.names, "origin")
