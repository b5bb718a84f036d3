"""Streaming jobs for the ticket topic."""

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, greatest

from plantdesk.dates import date_array
from plantdesk.functions.tickets import has_id
from plantdesk.functions.times import utc_date
from plantdesk.operators.generic.copies import deduplicate_within_batches
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.tickets import reports, surges
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.operators.tickets.routing import route_messages, filter_urgent
from plantdesk.schemas import (
    DATE,
    POSITION,
    ROUTED_MESSAGE,
    ROUTED_TICKET,
    STRING,
    TICKET,
    schema,
)
from plantdesk.sinks.batches import append_batch
from plantdesk.sinks.daily_table import DailyTable
from plantdesk.sinks.result_folders import ResultFolders
from plantdesk.sources.tables import read_files
from plantdesk.streaming.runner import StreamRunner
from plantdesk.streaming.totals import RunningTotals
from plantdesk.workspace import cached, write_and_reload

TICKET_WITH_POSITION = schema(POSITION, TICKET)
FEED_ENTRY = schema(ROUTED_MESSAGE, account_name=STRING, segment=STRING)


def maintain_ticket_results(
    runner: StreamRunner, messages: DataFrame, folders: ResultFolders
) -> None:
    """Append each batch to the two ticket lists and refresh the three cumulative reports.

    The reports are built from running counts stored next to the checkpoint, so their cost does not
    grow with the ticket history. The counts alternate between two directories: a batch never
    overwrites its own input, so it is safe to replay.
    """

    def get_counts_path(batch_id: int) -> str:
        return f"{runner.progress_path}/tally/{batch_id % 2}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(route_messages(batch_df).select(*ROUTED_TICKET.names)) as tickets:
            for name, df in reports.build_ticket_lists(tickets).items():
                append_batch(
                    df, folders.folder(name), batch_id, file_format=folders.file_format
                )
            counts = reports.count_tickets(tickets)
            if batch_id > 0:
                previous_counts = read_files(
                    batch_df.sparkSession,
                    get_counts_path(batch_id - 1),
                    reports.TICKET_COUNTS,
                )
                counts = reports.merge_ticket_counts(counts, previous_counts)
            counts = write_and_reload(counts, get_counts_path(batch_id))
        if not counts.isEmpty():
            folders.export(reports.reports(counts))

    ticket_list_paths = [
        folders.folder(reports.ALL_TICKETS),
        folders.folder(reports.URGENT_TICKETS),
    ]
    runner.for_each_batch(messages, "results", process_batch, ticket_list_paths)


def append_routed(runner: StreamRunner, messages: DataFrame, path: str) -> None:
    """Append every message to a table as a routed ticket, exactly once even after a crash."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_batch(batch_df, path, batch_id)

    runner.for_each_batch(route_messages(messages), "routed", process_batch, [path])


def append_deduplicated(
    runner: StreamRunner,
    messages: DataFrame,
    path: str,
    state_ttl: timedelta | None = None,
) -> None:
    """Append tickets deduplicated by id, regardless of lateness, and all messages without an id.

    The state store holds every id but no other ticket fields. ``state_ttl`` bounds its size: an id
    expires that long after it was processed, and a later duplicate is emitted again. Messages
    without an id bypass the state store in a separate branch that reads each batch a second time.
    """
    dedup_keys = ["ticket_id"]
    with_id_df = (
        decode_tickets(messages).where(has_id()).select(*TICKET_WITH_POSITION.names)
    )
    with_id_df = deduplicate_within_batches(with_id_df, dedup_keys)
    if state_ttl is None:
        deduplicated_df = with_id_df.dropDuplicates(dedup_keys)
    else:
        # No message can fall behind a processing-time watermark, so none is dropped as late.
        deduplicated_df = (
            with_id_df.withColumn("seen_at", current_timestamp())
            .withWatermark("seen_at", f"{state_ttl.total_seconds():f} seconds")
            .dropDuplicatesWithinWatermark(dedup_keys)
            .drop("seen_at")
        )
    without_id_df = (
        decode_tickets(messages, dedup_keys).where(~has_id()).select(*messages.columns)
    )
    output_df = deduplicated_df.unionByName(
        decode_tickets(without_id_df).select(*TICKET_WITH_POSITION.names)
    )
    runner.append(output_df, "first-seen", path)


def forward_urgent(
    runner: StreamRunner, messages: DataFrame, accounts: DataFrame, path: str
) -> None:
    """Enrich urgent tickets with account details and append them, partitioned by team."""
    account_details = accounts.select("client_id", "account_name", "segment")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            feed_df = lookup_join(batch_df, account_details, "client_id").select(
                *FEED_ENTRY.names
            )
            append_batch(feed_df, path, batch_id, ["assigned_team"])

    runner.for_each_batch(
        filter_urgent(route_messages(messages)), "feed", process_batch, [path]
    )


def alert_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of currently valid surge alerts, partitioned by start date."""
    return DailyTable(spark, path, schema(surges.ALERT, alert_date=DATE), "alert_date")


def maintain_surge_alerts(
    runner: StreamRunner, messages: DataFrame, alerts: DailyTable
) -> None:
    """Keep ``alerts`` in sync with the surges detected in all messages processed so far.

    A late ticket can raise or invalidate an alert, even across midnight. Alerts are therefore
    recomputed for the dates a batch affects and for the adjacent dates.
    """
    slot_counts = RunningTotals(
        messages.sparkSession,
        f"{runner.progress_path}/slot-counts",
        surges.SLOT_COUNT,
        keys=["slot_date", "slot_start", "assigned_team"],
        merge=[F.sum("urgent_count").alias("urgent_count")],
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        affected_dates = _with_adjacent_dates(
            slot_counts.add(surges.count_urgent_per_slot(batch_df), batch_id)
        )
        if affected_dates:
            current_alerts = surges.detect_surges(
                slot_counts.read(_with_adjacent_dates(affected_dates))
            )
            alert_date = greatest(utc_date("window_start"), date_array([date.min])[0])
            alerts.replace_dates(
                affected_dates, current_alerts.withColumn("alert_date", alert_date)
            )

    runner.for_each_batch(messages, "surges", process_batch, [slot_counts.path])


def _with_adjacent_dates(dates: Collection[date]) -> set[date]:
    ordinals = {day.toordinal() + offset for day in dates for offset in (-1, 0, 1)}
    return {
        date.fromordinal(ordinal)
        for ordinal in ordinals
        if 1 <= ordinal <= date.max.toordinal()
    }
