"""Publish tickets as they arrive, with rate limiting."""

import math
import time
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame

from plantdesk.jobs.ticket_intake import prepare_for_publishing
from plantdesk.sinks.batches import append_batch
from plantdesk.sources.generator import DEFAULT_RATE
from plantdesk.sources.topics import Topic
from plantdesk.streaming.runner import StreamRunner

# Maximum messages per second for one task. Higher rate limits are split across multiple tasks.
RATE_PER_SENDER = 10_000


def publish_continuously(
    runner: StreamRunner,
    tickets_df: DataFrame,
    topic: Topic,
    rejects_path: str,
    rate: float | None = DEFAULT_RATE,
) -> None:
    """Publish up to ``rate`` valid tickets per second, and append invalid ones to ``rejects_path``.

    A graceful shutdown finishes the current batch. After a crash that batch is replayed, which a
    ``FolderTopic`` deduplicates and a broker delivers twice. No data is lost in either case.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        payloads_df, rejected_df = prepare_for_publishing(batch_df, datetime.now(UTC))
        append_batch(rejected_df, rejects_path, batch_id)
        # The query ID is checkpointed, so the idempotency key is stable across restarts.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        topic.publish(
            payloads_df if rate is None else throttle(payloads_df, rate),
            f"{query_id}-{batch_id}",
        )

    runner.for_each_batch(tickets_df, "publish", process_batch, [rejects_path])


def throttle(df: DataFrame, rate: float) -> DataFrame:
    """Pass rows through to the downstream writer at no more than ``rate`` per second."""
    if rate <= 0:
        raise ValueError(f"the rate must be positive, not {rate}")
    num_tasks = math.ceil(rate / RATE_PER_SENDER)
    rate_per_task = rate / num_tasks
    chunk_size = math.ceil(rate_per_task / 10)

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, batch.num_rows, chunk_size):
                chunk = batch.slice(offset, chunk_size)
                time.sleep(chunk.num_rows / rate_per_task)
                yield chunk

    return df.coalesce(num_tasks).mapInArrow(throttle_batches, df.schema)
