"""Message topics backed by a Kafka-compatible broker or a directory of Parquet envelopes.

Both return the columns of ``schemas.MESSAGE``, so jobs can use them interchangeably.
"""

import json
import time
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Protocol

import pyspark
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from plantdesk import files
from plantdesk.schemas import MESSAGE
from plantdesk.sources.tables import FILES_PER_BATCH, read_files, stream_files
from plantdesk.vocabulary import TICKET_TOPIC

KAFKA_CONNECTOR = f"org.apache.spark:spark-sql-kafka-0-10_2.13:{pyspark.__version__}"


class MissingConnectorError(RuntimeError):
    """Raised when Spark was started without the Kafka connector package."""


class Topic(Protocol):
    """A partitioned message log, addressed by offset."""

    def read(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Read each partition from its offset in ``start_offsets``, defaulting to the earliest."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages from the earliest offset, in micro-batches of bounded size."""

    def publish(
        self, payloads_df: DataFrame, idempotency_key: str | None = None
    ) -> None:
        """Publish each ``msg_value`` as a message with no key, and raise if any send fails.

        Topics that support idempotent writes ignore a repeat of the same ``idempotency_key``.
        """


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a broker, with at-least-once delivery. Requires Spark's Kafka connector.

    To seek, the connector needs an offset for every partition. The count is inferred from the
    highest partition with a start offset; if there are more, the read fails unless
    ``partition_count`` is set. ``options`` are passed through to the connector, for TLS or SASL.
    """

    broker: str
    name: str = TICKET_TOPIC
    partition_count: int | None = None
    messages_per_task: int = 1_000_000
    messages_per_batch: int = 100_000_000
    retries: int = 3
    timeout_seconds: int = 30
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        with _require_connector():
            df = (
                spark.read.format("kafka")
                .options(**self.read_options(start_offsets))
                .load()
            )
        return from_kafka_records(df).where(_build_offset_predicate(start_offsets))

    def stream(self, spark: SparkSession) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self.read_options(),
        }
        with _require_connector():
            return from_kafka_records(
                spark.readStream.format("kafka").options(**options).load()
            )

    def publish(
        self, payloads_df: DataFrame, idempotency_key: str | None = None
    ) -> None:
        df = payloads_df.select(col("msg_value").alias("value"))
        with _require_connector():
            df.write.format("kafka").options(**self.write_options()).mode(
                "append"
            ).save()

    def read_options(
        self, start_offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.broker,
            "subscribe": self.name,
            "startingOffsets": self._starting_offsets(start_offsets),
            # Otherwise a single task reads an entire Kafka partition, regardless of its size.
            "maxRecordsPerPartition": str(self.messages_per_task),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.broker,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": str(self.retries),
            "kafka.request.timeout.ms": str(self.timeout_seconds * 1000),
            **self.options,
        }

    def _starting_offsets(self, start_offsets: Mapping[int, int] | None) -> str:
        if not start_offsets:
            return "earliest"
        earliest = -2
        partitions = range(self.partition_count or max(start_offsets) + 1)
        offsets = {
            partition: start_offsets.get(partition, earliest)
            for partition in partitions
        }
        return json.dumps({self.name: offsets})


@dataclass(frozen=True)
class FolderTopic:
    """A file-backed topic, such as a raw archive. Concurrent publishers are not supported."""

    path: str
    name: str = TICKET_TOPIC
    files_per_batch: int = FILES_PER_BATCH

    _SENT = "_SENT"
    # monotonically_increasing_id stores the row index within a partition in this many low bits.
    _ROW_BITS = 33

    def read(
        self, spark: SparkSession, start_offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        return read_files(spark, self.path, MESSAGE).where(
            _build_offset_predicate(start_offsets)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_files(spark, self.path, MESSAGE, self.files_per_batch)

    def publish(
        self, payloads_df: DataFrame, idempotency_key: str | None = None
    ) -> None:
        """Write one topic partition per task, at offsets above all previously published ones.

        Offsets start at the current time in nanoseconds, which grows faster than a task emits rows.
        """
        spark = payloads_df.sparkSession
        output_path = f"{self.path}/send={idempotency_key or uuid.uuid4()}"
        if files.exists(spark, f"{output_path}/{self._SENT}"):
            return
        base_offset = time.time_ns()
        row_index = monotonically_increasing_id() % (1 << self._ROW_BITS)
        messages_df = payloads_df.select(
            (base_offset + row_index).alias("msg_offset"),
            spark_partition_id().cast("long").alias("msg_partition"),
            lit(self.name).alias("topic"),
            lit(None).cast("binary").alias("msg_key"),
            "msg_value",
            current_timestamp().alias("msg_timestamp"),
            lit(0).alias("timestamp_type"),
        )
        messages_df.write.mode("overwrite").parquet(output_path)
        files.mark(spark, output_path, self._SENT)


def from_kafka_records(df: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to those of ``schemas.MESSAGE``."""
    return df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("msg_partition"),
        "topic",
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        col("timestamp").alias("msg_timestamp"),
        col("timestampType").alias("timestamp_type"),
    )


@contextmanager
def _require_connector() -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        if "Failed to find data source: kafka" not in str(error):
            raise
        message = f"to reach a broker, give spark-submit --packages {KAFKA_CONNECTOR}"
        raise MissingConnectorError(message) from error


def _build_offset_predicate(start_offsets: Mapping[int, int] | None) -> Column:
    """Build a start offset filter from simple comparisons that allow Parquet predicate pushdown.

    They form a binary search on the partition ID, so each row needs only O(log n) comparisons.
    """

    def build_sql(partitions: Sequence[int]) -> str:
        if not partitions:
            return "true"
        mid = len(partitions) // 2
        partition = partitions[mid]
        return (
            f"(msg_partition = {partition:d} AND msg_offset >= {start_offsets[partition]:d}"
            f" OR msg_partition < {partition:d} AND {build_sql(partitions[:mid])}"
            f" OR msg_partition > {partition:d} AND {build_sql(partitions[mid + 1 :])})"
        )

    return expr(build_sql(sorted(start_offsets or ())))
