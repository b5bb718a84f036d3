"""The raw archive of a topic: the source of truth for messages past the broker's retention."""

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from plantdesk import files
from plantdesk.functions.times import utc_date
from plantdesk.schemas import DATE, MESSAGE, schema
from plantdesk.sinks.batches import append_batch
from plantdesk.sources.tables import read_partitioned, read_output
from plantdesk.streaming.runner import StreamRunner

ARCHIVE_INTERVAL_SECONDS = 300
ARCHIVED_MESSAGE = schema(MESSAGE, archive_date=DATE)


def with_archive_date(messages_df: DataFrame) -> DataFrame:
    return messages_df.withColumn("archive_date", utc_date("msg_timestamp"))


def archive_topic(runner: StreamRunner, messages_df: DataFrame, path: str) -> None:
    """Append every message unmodified, partitioned by the UTC date of its timestamp."""
    runner.append(
        with_archive_date(messages_df), "archive", path, partition_by=["archive_date"]
    )


def archive_batch(messages_df: DataFrame, path: str, batch_id: int) -> None:
    """Like ``archive_topic``, but for one micro-batch of a stream with multiple sinks."""
    append_batch(with_archive_date(messages_df), path, batch_id, ["archive_date"])
    files.mark(messages_df.sparkSession, f"{path}/_archived", str(batch_id))


def scan_complete_batches(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive in either layout, excluding any in-progress or interrupted batch."""
    archive_df = read_partitioned(spark, path, ARCHIVED_MESSAGE)
    if "batch_id" not in archive_df.columns:
        return archive_df

    def is_incomplete(batch_id: int) -> bool:
        return not files.exists(spark, f"{path}/_archived/{batch_id}")

    # Batches complete in order, so a binary search avoids listing every marker file.
    return archive_df.where(
        col("batch_id") < bisect_left(range(2**32), True, key=is_incomplete)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the archived messages. Filter on ``archive_date`` to prune partitions."""
    return read_output(spark, path, ARCHIVED_MESSAGE)
