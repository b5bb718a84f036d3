"""Ticket tables that are updated incrementally rather than fully rebuilt."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct, col, when

from plantdesk.dates import collect_distinct_dates
from plantdesk.functions.tickets import has_id
from plantdesk.operators.tickets import reports, sketches, versions
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.schemas import DATE, MESSAGE, POSITION_FIELDS, schema
from plantdesk.sinks.daily_table import DailyTable
from plantdesk.sinks.keyed_table import KeyedTable
from plantdesk.workspace import cached

DAILY_METRICS_SCHEMA = schema(
    schema(archive_date=DATE), reports.RESULT_SCHEMAS[reports.METRICS]
)


def get_ticket_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest record for each ticket ID."""
    return KeyedTable(spark, path, versions.TICKET_VERSION, versions.newest_versions)


def get_missing_id_table(spark: SparkSession, quarantine_path: str) -> KeyedTable:
    """Return the table of raw messages with no ticket ID, deduplicated by partition and offset."""
    return KeyedTable(
        spark,
        f"{quarantine_path}/messages",
        MESSAGE,
        lambda df: df.dropDuplicates(POSITION_FIELDS),
    )


def load_records(records: DataFrame, table: KeyedTable, quarantine_path: str) -> None:
    """Create the ticket table from stored records if it does not already exist."""
    if not table.exists():
        records.where(~has_id()).write.mode("overwrite").parquet(
            f"{quarantine_path}/records"
        )
        table.merge(versions.get_stored_versions(records))


def upsert_messages(
    messages: DataFrame, table: KeyedTable, quarantine_path: str
) -> None:
    """Upsert topic messages into the ticket table. This operation is idempotent."""
    # Read the source once for both tables. Only quarantined messages need their raw payload.
    payload = when(~has_id(), col("msg_value"))
    with cached(decode_tickets(messages).withColumn("msg_value", payload)) as decoded:
        get_missing_id_table(table.spark, quarantine_path).merge(
            decoded.where(~has_id())
        )
        updates = versions.get_message_versions(decoded)
        (id_count,) = updates.agg(approx_count_distinct("ticket_id")).first()
        table.merge(updates, id_count)


def get_daily_metrics_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of daily ticket metrics, partitioned by archive date."""
    return DailyTable(spark, path, DAILY_METRICS_SCHEMA, "archive_date")


def rebuild_daily_metrics(
    archive: DataFrame,
    table: DailyTable,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Rebuild metrics only for archive dates from ``start_date`` to ``end_date``, inclusive."""
    messages = _filter_by_archive_date(archive, start_date, end_date)
    group_keys = ["archive_date"]
    counts = reports.count_tickets(
        decode_tickets(messages, reports.COUNT_KEYS), group_keys
    )
    table.replace_dates(
        collect_distinct_dates(messages, "archive_date"),
        reports.compute_metrics_from_counts(counts, group_keys),
    )


def get_sketch_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of daily client and ticket sketches, used for multi-day estimates."""
    return DailyTable(spark, path, sketches.DAILY_SKETCH, "message_date")


def rebuild_sketches(
    archive: DataFrame,
    table: DailyTable,
    start_date: date | None = None,
    end_date: date | None = None,
) -> None:
    """Rebuild sketches only for archive dates from ``start_date`` to ``end_date``, inclusive."""
    messages = _filter_by_archive_date(archive, start_date, end_date)
    dates = collect_distinct_dates(messages, "archive_date")
    table.replace_dates(dates, sketches.build_daily_sketches(messages))


def _filter_by_archive_date(
    archive: DataFrame, start_date: date | None, end_date: date | None
) -> DataFrame:
    archive_date = col("archive_date")
    return archive.where(
        archive_date.between(start_date or archive_date, end_date or archive_date)
    )
