"""Rebuild the sensor fact table from raw readings, in full or by date partition."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    lit,
    timestamp_micros,
    unix_date,
)

from plantdesk.dates import Dates, Day, date_array, collect_distinct_dates, is_in_dates
from plantdesk.functions.times import MICROS_PER_DAY, utc_date
from plantdesk.operators.sensors.readings import (
    METRIC_WINDOW,
    filter_complete_readings,
    aggregate_by_window,
)
from plantdesk.schemas import DATE, schema
from plantdesk.sinks.daily_table import DailyTable

SENSOR_FACT_SCHEMA = schema(schema(reading_date=DATE), METRIC_WINDOW)


def get_fact_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the table of five-minute aggregates per metric, partitioned by measurement date."""
    return DailyTable(spark, path, SENSOR_FACT_SCHEMA, "reading_date")


def rebuild_all(archive: DataFrame, fact_table: DailyTable) -> None:
    """Rebuild the entire fact table from the archived readings."""
    fact_table.overwrite(aggregate_by_window(archive))


def rebuild_dates(archive: DataFrame, fact_table: DailyTable, dates: Dates) -> None:
    """Rebuild only the partitions for the given measurement dates, using all their readings."""
    if dates:
        fact_table.replace_dates(
            dates, aggregate_by_window(filter_by_reading_dates(archive, dates))
        )


def rebuild_affected_dates(
    archive: DataFrame, fact_table: DailyTable, received_since: datetime
) -> set[Day]:
    """Rebuild partitions with new readings since ``received_since`` and return their dates."""
    new_readings = filter_complete_readings(
        filter_received_since(archive, received_since)
    )
    dates = collect_distinct_dates(new_readings, utc_date("measured_at"))
    rebuild_dates(archive, fact_table, dates)
    return dates


def filter_received_since(archive: DataFrame, since: datetime) -> DataFrame:
    """Filter to readings received at or after ``since``, pruning ``arrival_date`` partitions."""
    if "arrival_date" in archive.columns:
        archive = archive.where(col("arrival_date") >= utc_date(lit(since)))
    return archive.where(col("received_at") >= since)


def filter_by_reading_dates(archive: DataFrame, dates: Dates) -> DataFrame:
    """Filter to readings measured on ``dates``, pruning ``reading_date`` partitions.

    Partitions by arrival date cannot be pruned because of late data and clock skew. In that case,
    a range filter on ``measured_at`` still lets Parquet skip row groups.
    """
    if "reading_date" not in archive.columns:
        archive = archive.withColumn("reading_date", utc_date("measured_at"))
    dates_col = date_array(dates)
    measured_at = col("measured_at")
    first_day, last_day = (
        unix_date(bound_fn(dates_col)).cast("long")
        for bound_fn in (array_min, array_max)
    )
    in_range = (measured_at >= _epoch_day_to_timestamp(first_day)) & (
        measured_at < _epoch_day_to_timestamp(last_day + 1)
    )
    return archive.where(in_range & is_in_dates("reading_date", dates))


def _epoch_day_to_timestamp(epoch_day: Column) -> Column:
    return timestamp_micros(epoch_day * MICROS_PER_DAY)
