"""Run a full refresh of the five ticket results from a topic or table."""

import logging
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from plantdesk.functions.columns import evaluate_once
from plantdesk.functions.tickets import violated_rules
from plantdesk.operators.tickets.messages import (
    SEND_ORDER,
    decode_tickets,
    drop_redeliveries,
)
from plantdesk.operators.tickets.reports import (
    ALL_TICKETS,
    METRICS,
    REPORTS,
    RESULT_SCHEMAS,
    URGENT_TICKETS,
    reports,
    count_tickets,
    build_ticket_lists,
)
from plantdesk.operators.tickets.routing import route
from plantdesk.schemas import POSITION_FIELDS, TICKET_FIELDS
from plantdesk.sinks.result_folders import ResultFolders
from plantdesk.workspace import staged

log = logging.getLogger(__name__)


class RemovedMessageCounts(NamedTuple):
    """The number of messages removed by each step of ``refresh_cleaned``."""

    quarantined: int
    duplicates: int


def export_results(
    tickets: DataFrame, sink: ResultFolders, names: Collection[str] = RESULT_SCHEMAS
) -> None:
    """Overwrite the directories of the named results. The three reports share a single scan."""
    unknown = set(names) - set(RESULT_SCHEMAS)
    if unknown:
        raise ValueError(
            f"unknown results {sorted(unknown)}: choose from {list(RESULT_SCHEMAS)}"
        )

    def select_requested(results: dict[str, DataFrame]) -> dict[str, DataFrame]:
        return {name: df for name, df in results.items() if name in names}

    sink.export(select_requested(build_ticket_lists(route(tickets))))
    if set(names) & set(REPORTS):
        with staged(count_tickets(tickets), "tally") as counts:
            sink.export(select_requested(reports(counts)))


def refresh(messages: DataFrame, sink: ResultFolders) -> None:
    """Rebuild all five results from ``messages`` and print the reports.

    Malformed and duplicate messages are included. Empty input leaves existing results unchanged.
    """
    if _warn_if_empty(messages):
        return
    _replace_results(decode_tickets(messages), sink)


def refresh_cleaned(
    messages: DataFrame, sink: ResultFolders, quarantine_path: str
) -> RemovedMessageCounts:
    """Like ``refresh``, but first quarantine invalid tickets and drop redelivered duplicates."""
    if _warn_if_empty(messages):
        return RemovedMessageCounts(0, 0)
    is_valid = col("violations") == ""
    validated = (
        decode_tickets(messages)
        .withColumn("violations", evaluate_once(violated_rules()))
        .withColumn("msg_value", when(~is_valid, col("msg_value")))
        .select(*SEND_ORDER, *TICKET_FIELDS, "msg_value", "violations")
    )
    with staged(validated, "checked-tickets") as validated:
        quarantined = validated.where(~is_valid).select(
            *POSITION_FIELDS, "msg_value", "violations"
        )
        quarantined.write.mode("overwrite").parquet(quarantine_path)
        _replace_results(drop_redeliveries(validated.where(is_valid)), sink)
        valid_count, invalid_count = validated.agg(
            count_if(is_valid), count_if(~is_valid)
        ).first()
    deduplicated_count = sink.read(METRICS).first()["total_tickets"]
    return RemovedMessageCounts(
        quarantined=invalid_count, duplicates=valid_count - deduplicated_count
    )


def _warn_if_empty(messages: DataFrame) -> bool:
    is_empty = messages.isEmpty()
    if is_empty:
        log.warning("The topic holds no messages: nothing is written")
    return is_empty


def _replace_results(decoded: DataFrame, sink: ResultFolders) -> None:
    """Overwrite all results from a single read, so they stay consistent while the topic grows.

    With a lossless sink, the full ticket list is written first as the snapshot for the other four.
    """
    tickets = decoded.select(*TICKET_FIELDS)
    if sink.is_lossless:
        export_results(tickets, sink, [ALL_TICKETS])
        export_results(sink.read(ALL_TICKETS), sink, [URGENT_TICKETS, *REPORTS])
    else:
        with staged(tickets, "tickets") as snapshot:
            export_results(snapshot, sink)
    sink.print_reports()
