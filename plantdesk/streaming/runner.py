"""Start, await and gracefully stop a job's streaming queries."""

import logging
import threading
from collections.abc import Callable, Sequence
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from plantdesk import files
from plantdesk.session import settings

log = logging.getLogger(__name__)

DEFAULT_INTERVAL_SECONDS = 30

# Store state on disk in RocksDB so that it is not limited by the executor heap size.
_STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 0.2

# A query copies the session config on startup, so queries must be started one at a time.
_STARTING = threading.Lock()


def get_last_committed_batch(
    spark: SparkSession, checkpoint_root: str, name: str
) -> int:
    """Return the last committed batch ID of a stopped query, or -1 if there is none."""
    if not files.exists(spark, f"{checkpoint_root}/{name}"):
        raise FileNotFoundError(
            f"{checkpoint_root} holds no progress of the query {name}"
        )
    return files.get_max_file_number(spark, f"{checkpoint_root}/{name}/commits")


class StreamRunner:
    """Runs a job's streaming queries, checkpointing them under ``checkpoint_root``.

    A micro-batch is triggered every ``interval_seconds``. With ``drain``, the job instead processes
    all available data and exits. ``after_batch`` is called after a handler writes a batch, before
    that batch is committed. As a context manager, the runner awaits termination on exit.
    """

    def __init__(
        self,
        checkpoint_root: str,
        *,
        interval_seconds: float = DEFAULT_INTERVAL_SECONDS,
        drain: bool = False,
        after_batch: Callable[[int], None] | None = None,
    ):
        self.progress_path = checkpoint_root
        self._trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": f"{interval_seconds} seconds"}
        )
        self._after_batch = after_batch
        self._appending: list[StreamingQuery] = []
        self._handling: list[StreamingQuery] = []
        self._stop_requested = threading.Event()
        self._batch_declined = threading.Event()
        self._logged_until: dict[str, str] = {}

    def append(
        self,
        stream_df: DataFrame,
        name: str,
        path: str,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append to a Parquet table using Spark's file sink, which has exactly-once semantics."""
        writer = stream_df.writeStream.format("parquet").option("path", path)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        self._appending.append(self._start(stream_df, writer, name, [path]))

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        handler: Callable[[DataFrame, int], None],
        output_paths: Sequence[str] = (),
    ) -> None:
        """Pass each micro-batch and its ID to ``handler``, which must be safe to replay.

        ``output_paths`` are the directories in which the handler tracks its output by batch ID.
        """

        def handle_unless_stopping(batch_df: DataFrame, batch_id: int) -> None:
            if self._stop_requested.is_set():
                # The only way to stop Spark between batches is to fail the next before it begins.
                self._batch_declined.set()
                raise InterruptedError(
                    f"stopping: batch {batch_id} is left for the next start"
                )
            handler(batch_df, batch_id)
            if self._after_batch:
                self._after_batch(batch_id)

        writer = stream_df.writeStream.foreachBatch(handle_unless_stopping)
        self._handling.append(self._start(stream_df, writer, name, output_paths))

    def request_stop(self) -> None:
        """Request a graceful shutdown: finish the batch being handled, then unblock ``wait``."""
        self._stop_requested.set()

    def wait(self) -> None:
        """Block until all queries have terminated. If one fails, stop the others and raise."""
        active_queries = self._appending + self._handling
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not self._has_ended(query)
                ]
        finally:
            self._stop_all()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type, *details) -> None:
        if exc_type is None:
            self.wait()
        else:
            self._stop_all()

    def _start(
        self,
        stream_df: DataFrame,
        writer: DataStreamWriter,
        name: str,
        output_paths: Sequence[str],
    ) -> StreamingQuery:
        spark = stream_df.sparkSession
        checkpoint = f"{self.progress_path}/{name}"
        # A new checkpoint resets batch IDs, so old output would cause missing or duplicate rows.
        if not files.exists(spark, checkpoint):
            non_empty = [
                path for path in output_paths if files.list_children(spark, path)
            ]
            if non_empty:
                raise FileExistsError(
                    f"{checkpoint} is new, but there is output in {non_empty}"
                )
        with _STARTING, settings(spark, _STATE_STORE):
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**self._trigger)
                .start()
            )

    def _has_ended(self, query: StreamingQuery) -> bool:
        if self._stop_requested.is_set():
            if query in self._appending or not query.status["isTriggerActive"]:
                query.stop()
        try:
            return query.awaitTermination(_POLL_SECONDS)
        except StreamingQueryException:
            if self._batch_declined.is_set():
                return True
            raise
        finally:
            self._log_progress(query)

    def _log_progress(self, query: StreamingQuery) -> None:
        """Log batch progress since the last call. ISO 8601 timestamps are compared as strings."""
        last_logged_at = self._logged_until.get(query.id, "")
        last_progress = query.lastProgress
        if last_progress is None or last_progress.timestamp == last_logged_at:
            return
        for batch in query.recentProgress:
            self._logged_until[query.id] = batch.timestamp
            if batch.timestamp > last_logged_at and batch.numInputRows:
                log.info(
                    "Batch %d is done after %.1f s",
                    batch.batchId,
                    batch.batchDuration / 1000,
                )
                if late_row_count := sum(
                    op.numRowsDroppedByWatermark for op in batch.stateOperators
                ):
                    log.warning(
                        "Batch %d lost %d rows that came out of order",
                        batch.batchId,
                        late_row_count,
                    )

    def _stop_all(self) -> None:
        for query in self._appending + self._handling:
            query.stop()
