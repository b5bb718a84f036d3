"""Dashboard queries and data quality checks on landed sensor readings."""

from pyspark.sql import DataFrame, SparkSession

from plantdesk.functions.times import MICROS_PER_MINUTE
from plantdesk.operators.sensors import faults, monitoring, resampling
from plantdesk.operators.sensors.readings import count_daily_message_outcomes
from plantdesk.sources.tables import read_table, read_tables


def factory_kpis_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each metric's daily level, range and limit breaches per site and production line.

    Readings are deduplicated. Spikes and fault values are retained and count as breaches.
    """
    readings, registry = read_tables(
        spark, data_dir, "sensor_readings", "sensor_registry"
    )
    return monitoring.compute_daily_kpis(readings, registry)


def approx_sensor_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median and upper percentiles of each metric.

    Each estimate is an observed value whose rank is very close to the requested percentile.
    """
    return monitoring.estimate_daily_percentiles(
        read_table(spark, data_dir, "sensor_readings")
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages from gaps in each sensor's readings.

    An outage is a gap between consecutive readings of more than three times the sensor's registered
    interval. Late delivery alone does not count as an outage.
    """
    readings, registry = read_tables(
        spark, data_dir, "sensor_readings", "sensor_registry"
    )
    return monitoring.detect_outages(readings, registry)


def sensor_arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count readings that met the 60-second latency target per day, site and protocol.

    The rest are ``late``, ``buffered`` (delayed a day or more) or ``ahead`` (clock skew).
    """
    readings, registry = read_tables(
        spark, data_dir, "sensor_readings", "sensor_registry"
    )
    return monitoring.summarise_arrival_latency(readings, registry)


def sensor_message_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily sensor messages loaded into the fact table, and those excluded by reason."""
    return count_daily_message_outcomes(read_table(spark, data_dir, "sensor_messages"))


def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of days in which a sensor reported a constant value.

    A run requires at least six readings. Stuck values look plausible, so limit checks miss them.
    """
    return faults.detect_stuck_periods(read_table(spark, data_dir, "sensor_readings"))


def drifting_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sensors that drift steadily in one direction and need recalibration.

    Requires 14 days of readings and a linear fit explaining 70% of the variance in daily medians.
    """
    return faults.detect_drift(read_table(spark, data_dir, "sensor_readings"))


def resample_sensor_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    step_minutes: int = 60,
    max_gap_minutes: int = 24 * 60
) -> DataFrame:
    """Resample all sensors to a common time grid (hourly by default) for comparison.

    Each grid point has a forward-filled and a linearly interpolated value. Gaps longer than
    ``max_gap_minutes`` produce no rows. If readings share a timestamp, the highest value is used.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return resampling.resample(
        readings, step_minutes * MICROS_PER_MINUTE, max_gap_minutes * MICROS_PER_MINUTE
    )
