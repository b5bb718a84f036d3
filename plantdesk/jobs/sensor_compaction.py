"""Compact the sensor archive's small files into a copy partitioned by measurement date."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from plantdesk.dates import collect_distinct_dates
from plantdesk.functions.columns import total
from plantdesk.functions.times import utc_date
from plantdesk.jobs.sensor_fact import filter_received_since
from plantdesk.schemas import DATE, SENSOR_READING, schema
from plantdesk.sinks.compact_copy import (
    TARGET_FILE_BYTES,
    CompactedCopy,
    measure_date_partitions,
)
from plantdesk.sources.tables import read_partitioned

COMPACTED_READING_SCHEMA = schema(SENSOR_READING, reading_date=DATE)


def compact(
    spark: SparkSession,
    archive_path: str,
    copy_path: str,
    target_bytes: int = TARGET_FILE_BYTES,
    received_since: datetime | None = None,
) -> None:
    """Overwrite ``copy_path`` with all archived rows, failing on any per-date row count mismatch.

    If ``received_since`` is set, only partitions with readings received since then are rewritten.
    """
    compacted = CompactedCopy(
        spark, copy_path, COMPACTED_READING_SCHEMA, "reading_date", target_bytes
    )
    compacted.refuse_overlap(archive_path)
    archive = read_partitioned(spark, archive_path, SENSOR_READING)
    archive = archive.withColumn("reading_date", utc_date("measured_at"))
    sizes = measure_date_partitions(archive, "reading_date")
    if received_since:
        affected_dates = collect_distinct_dates(
            filter_received_since(archive, received_since), "reading_date"
        )
        sizes = {day: sizes[day] for day in affected_dates}
    compacted.write(archive, sizes, whole=not received_since)


def describe_copy(spark: SparkSession, copy_path: str) -> DataFrame:
    """Return control totals and the file count for each date in the compacted copy."""
    compacted = read_partitioned(spark, copy_path, COMPACTED_READING_SCHEMA)
    return compacted.groupBy("reading_date").agg(
        count("*").alias("row_count"),
        count_distinct("sensor_id").alias("sensor_count"),
        total("reading_value").alias("value_sum"),
        F.max("received_at").alias("last_received_at"),
        count_distinct("_metadata.file_name").alias("file_count"),
    )
