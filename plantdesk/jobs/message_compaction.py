"""Maintain a compacted copy of a raw message archive while its stream appends small files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    crc32,
    lit,
    octet_length,
    timestamp_micros,
)

from plantdesk.dates import Day, collect_distinct_dates, is_in_dates
from plantdesk.functions.columns import total
from plantdesk.functions.times import MICROS_PER_HOUR
from plantdesk.schemas import LONG, schema
from plantdesk.sinks.compact_copy import (
    TARGET_FILE_BYTES,
    CompactedCopy,
    measure_date_partitions,
)
from plantdesk.sources.tables import read_partitioned, read_output
from plantdesk.streaming.archive import ARCHIVED_MESSAGE, scan_complete_batches

# Maximum tolerated clock skew between the machines that write archive files.
CLOCK_SKEW = MICROS_PER_HOUR
_CHECKPOINT_SCHEMA = schema(newest_file=LONG)


def compact_messages(
    spark: SparkSession,
    archive_path: str,
    copy_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
) -> set[Day]:
    """Compact partitions with new messages, preserving the raw bytes, and return their dates.

    Only partitions with a file modified since the checkpoint minus ``CLOCK_SKEW`` are scanned and
    counted. The checkpoint is written last, so the next run recovers from an interrupted one.
    """
    compacted = CompactedCopy(
        spark, copy_path, ARCHIVED_MESSAGE, "archive_date", target_bytes
    )
    compacted.refuse_overlap(archive_path)
    archive = scan_complete_batches(spark, archive_path)
    checkpoint_path = f"{copy_path}/_last/run"
    (high_watermark,) = (
        read_output(spark, checkpoint_path, _CHECKPOINT_SCHEMA)
        .agg(F.max("newest_file"))
        .first()
    )

    sizes = measure_date_partitions(
        _filter_modified_dates(archive, high_watermark), "archive_date"
    )
    compacted_counts = {
        day: size.rows for day, size in compacted.sizes(sizes.keys()).items()
    }
    stale_partitions = {
        day: size
        for day, size in sizes.items()
        if size.rows != compacted_counts.get(day)
    }
    compacted.write(archive, stale_partitions)
    max_modified_at = max((size.newest_file for size in sizes.values()), default=None)
    checkpoint = spark.range(1, numPartitions=1).select(
        lit(max_modified_at).cast(LONG).alias("newest_file")
    )
    checkpoint.write.mode("overwrite").parquet(checkpoint_path)
    return set(stale_partitions)


def summarize_compacted_table(spark: SparkSession, copy_path: str) -> DataFrame:
    """Return control totals per date and topic partition, with the file count for each date."""
    compacted = read_partitioned(spark, copy_path, ARCHIVED_MESSAGE).where(
        col("archive_date").isNotNull()
    )
    totals = compacted.groupBy("archive_date", "msg_partition").agg(
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        count("msg_value").alias("payload_count"),
        total(octet_length("msg_value")).alias("payload_bytes"),
        total(crc32("msg_value")).alias("payload_checksum"),
        # Count only first rows, so a file that spans several topic partitions is counted once.
        count_if(col("_metadata.row_index") == 0).alias("file_count"),
    )
    date_window = Window.partitionBy("archive_date")
    return totals.withColumn("file_count", F.sum("file_count").over(date_window))


def _filter_modified_dates(archive: DataFrame, high_watermark: int | None) -> DataFrame:
    """Filter to dates modified since ``high_watermark - CLOCK_SKEW``. The first run keeps all."""
    if high_watermark is None:
        return archive
    modified_at = col("_metadata.file_modification_time")
    recent = archive.where(
        modified_at >= timestamp_micros(lit(high_watermark - CLOCK_SKEW))
    )
    return archive.where(
        is_in_dates("archive_date", collect_distinct_dates(recent, "archive_date"))
    )
