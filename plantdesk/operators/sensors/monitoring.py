"""Factory dashboard metrics, and completeness and latency checks for sensor readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_micros,
    when,
)

from plantdesk.functions.columns import first_matching_label, floor_div, mean, total
from plantdesk.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    MICROS_PER_SECOND,
    micros_between,
    utc_date,
    micros_to_seconds,
)
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.generic.neighbours import with_neighbour
from plantdesk.operators.generic.ranking import last_per_key
from plantdesk.operators.sensors.readings import (
    READING_KEYS,
    SERIES_KEYS,
    filter_identified_readings,
    filter_complete_readings,
    build_value_histogram,
)
from plantdesk.schemas import READING

LATENCY_TARGET = MICROS_PER_MINUTE
BUFFERED_THRESHOLD = MICROS_PER_DAY

# A KLL sketch of this size has a rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096
QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def classify_limit_breach() -> Column:
    """Return ``low`` or ``high`` for a value strictly outside its sensor's limits, else null."""
    value = col("reading_value")
    return first_matching_label(
        {"low": value < col("low_limit"), "high": value > col("high_limit")}
    )


def compute_daily_kpis(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute the mean, range and limit breach count per day, site, production line and metric.

    Duplicate readings are counted once.
    """
    # Pre-aggregate to one row per series, day and distinct value to reduce join skew.
    histogram = build_value_histogram(
        readings, utc_date("measured_at").alias("reading_date")
    )
    per_sensor = (
        histogram.join(registry, "sensor_id", "left")
        .groupBy("reading_date", "site", "production_line", *SERIES_KEYS)
        .agg(
            F.sum("rows").alias("readings"),
            F.min("reading_value").alias("lowest"),
            F.max("reading_value").alias("highest"),
            F.sum(col("reading_value") * col("rows").cast("decimal(19,0)")).alias(
                "value_sum"
            ),
            total(when(classify_limit_breach().isNotNull(), col("rows"))).alias(
                "breaches"
            ),
        )
    )
    return per_sensor.groupBy("reading_date", "site", "production_line", "metric").agg(
        F.count("*").alias("sensor_count"),
        F.sum("readings").alias("reading_count"),
        F.min("lowest").alias("value_min"),
        F.max("highest").alias("value_max"),
        mean(F.sum("value_sum"), F.sum("readings")).alias("value_avg"),
        F.sum("breaches").alias("breach_count"),
    )


def estimate_daily_percentiles(readings: DataFrame) -> DataFrame:
    """Estimate the ``QUANTILES`` per day and metric. Each estimate is an observed value."""
    # Store integer hundredths in the sketch: a double cannot preserve all 18 digits of a value.
    hundredths = (col("reading_value") * 100).cast("long")
    sketches = (
        filter_complete_readings(readings)
        .groupBy(utc_date("measured_at").alias("reading_date"), "metric")
        .agg(
            F.count("*").alias("reading_count"),
            kll_sketch_agg_bigint(hundredths, QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_quantile(rank: float) -> Column:
        scaled_quantile = kll_sketch_get_quantile_bigint("sketch", lit(rank))
        return (scaled_quantile.cast("decimal(19,0)") / 100).cast(READING)

    estimates = {name: estimate_quantile(rank) for name, rank in QUANTILES.items()}
    return sketches.withColumns(estimates).drop("sketch")


def detect_outages(
    readings: DataFrame, registry: DataFrame, missed_intervals: int = 3
) -> DataFrame:
    """Find gaps in a sensor's readings longer than ``missed_intervals`` reporting intervals.

    Readings are bucketed by the maximum allowed gap, so no outage can fall within one bucket. Each
    bucket is reduced to its first and last timestamps, and only consecutive buckets are compared.
    """
    max_gap = col("interval_seconds").cast("long") * (
        missed_intervals * MICROS_PER_SECOND
    )
    monitored_sensors = registry.where(col("interval_seconds") > 0).select(
        "sensor_id", "site", max_gap.alias("allowance")
    )
    bucket = floor_div(unix_micros("measured_at"), col("allowance"))
    reading_times = readings.select("sensor_id", "measured_at").where(
        col("measured_at").isNotNull()
    )
    buckets = (
        lookup_join(reading_times, monitored_sensors, "sensor_id", "inner")
        .groupBy(*monitored_sensors.columns, bucket.alias("slot"))
        .agg(
            F.min("measured_at").alias("first_at"),
            F.max("measured_at").alias("last_at"),
        )
    )
    gap = micros_between("neighbour.last_at", "first_at")
    is_outage = gap > col("allowance")
    return with_neighbour(
        buckets, ["sensor_id"], "slot", ["last_at"], keep=is_outage
    ).select(
        "sensor_id",
        "site",
        col("neighbour.last_at").alias("silent_from"),
        col("first_at").alias("silent_until"),
        micros_to_seconds(gap).alias("silent_seconds"),
    )


def summarise_arrival_latency(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Count readings in each latency category per arrival date, site and protocol."""
    delay = micros_between("measured_at", "received_at")
    counts = {
        "reading_count": F.count("*"),
        "ahead_count": count_if(delay < 0),
        "on_time_count": count_if((delay >= 0) & (delay < LATENCY_TARGET)),
        "late_count": count_if(
            (delay >= LATENCY_TARGET) & (delay < BUFFERED_THRESHOLD)
        ),
        "buffered_count": count_if(delay >= BUFFERED_THRESHOLD),
    }
    # Pre-aggregate to one row per sensor and day to avoid join skew.
    per_sensor = (
        readings.where(col("measured_at").isNotNull())
        .groupBy(utc_date("received_at").alias("arrival_date"), "sensor_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(delay).alias("longest"),
        )
    )
    return (
        per_sensor.join(registry, "sensor_id", "left")
        .groupBy("arrival_date", "site", "protocol")
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            micros_to_seconds(F.max("longest")).alias("max_delay_seconds"),
        )
    )


def get_latest_readings(readings: DataFrame) -> DataFrame:
    """Return the latest reading per sensor and metric, breaking ties by highest value."""
    valid_readings = filter_identified_readings(readings).select(*READING_KEYS)
    return last_per_key(valid_readings, SERIES_KEYS, ["measured_at", "reading_value"])


def with_limit_status(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Add ``limit_status`` (unregistered, low, high or ok) to ``get_latest_readings`` output."""
    limits = registry.select(
        "sensor_id", "low_limit", "high_limit", lit("ok").alias("if_within")
    )
    status = coalesce(classify_limit_breach(), col("if_within"), lit("unregistered"))
    return readings.join(limits, "sensor_id", "left").select(
        *readings.columns, status.alias("limit_status")
    )
