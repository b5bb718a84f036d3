"""Resample irregular readings onto a regular time grid."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    desc,
    explode,
    inline,
    least,
    lit,
    negate,
    sequence,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from plantdesk.functions.columns import floor_div
from plantdesk.operators.generic import ranking
from plantdesk.operators.generic.neighbours import with_neighbour
from plantdesk.operators.sensors.readings import (
    READING_KEYS,
    SERIES_KEYS,
    filter_identified_readings,
    get_series_points,
)

# Caps the broadcast of hot sensor IDs. Any sensor beyond the cap has under 0.001% of the readings,
# and produces the same output without downsampling.
_MOST_BUSY_SENSORS = 100_000


def resample(readings: DataFrame, step: int, max_gap: int) -> DataFrame:
    """Resample each series at multiples of ``step``, using forward fill and linear interpolation.

    ``step`` and ``max_gap`` are in microseconds. A grid time is emitted if it matches a reading, or
    falls between two readings at most ``max_gap`` apart.

    Each reading is exploded into the grid rows up to the next reading, which avoids a join with the
    grid. One task pairs a series' consecutive readings, so hot sensors are first downsampled to at
    most two readings per series and step.
    """
    time = col("time")
    value = col("reading_value")
    next_time = col("neighbour.time")
    next_value = col("neighbour.reading_value")
    fill_until = when(next_time - time <= max_gap, next_time - 1).otherwise(time)
    first_tick = -floor_div(-time, step)
    last_tick = floor_div(fill_until, step)
    points = get_series_points(_downsample_hot_sensors(readings, step), by_series=True)
    intervals = with_neighbour(
        points.withColumn("time", unix_micros("measured_at")),
        SERIES_KEYS,
        "measured_at",
        ["time", "reading_value"],
        following=True,
        keep=first_tick <= last_tick,
        in_blocks=False,
    )
    grid_time = col("tick") * step
    value_offset = (next_value - value).cast("double") * (
        (grid_time - time) / (next_time - time)
    )
    return intervals.withColumn(
        "tick", explode(sequence(first_tick, last_tick))
    ).select(
        *SERIES_KEYS,
        timestamp_micros(grid_time).alias("grid_time"),
        col("measured_at").alias("held_at"),
        value.alias("held_value"),
        (value.cast("double") + zeroifnull(value_offset)).alias("interpolated_value"),
    )


def _downsample_hot_sensors(readings: DataFrame, step: int) -> DataFrame:
    """Keep only step boundary readings for hot sensors, and all valid readings for the rest.

    Downsampling requires an extra shuffle, so the many small series skip it.
    """
    hot_sensors = broadcast(_find_hot_sensors(readings))
    valid_readings = filter_identified_readings(readings).select(*READING_KEYS)
    boundary_readings = _get_step_boundary_readings(
        valid_readings.join(hot_sensors, "sensor_id", "left_semi"), step
    )
    return valid_readings.join(hot_sensors, "sensor_id", "left_anti").unionByName(
        boundary_readings
    )


def _find_hot_sensors(readings: DataFrame) -> DataFrame:
    """Return sensor IDs with more rows than ``SMALL_GROUP_ROWS`` or half an average partition."""
    num_partitions = int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reading_counts = readings.groupBy("sensor_id").count()
    half_partition_rows = reading_counts.agg(
        F.sum("count") / (2 * num_partitions)
    ).scalar()
    hot_sensors = reading_counts.where(
        col("count") > least(half_partition_rows, lit(ranking.SMALL_GROUP_ROWS))
    )
    return (
        hot_sensors.orderBy(desc("count"), "sensor_id")
        .limit(_MOST_BUSY_SENSORS)
        .select("sensor_id")
    )


def _get_step_boundary_readings(readings: DataFrame, step: int) -> DataFrame:
    """Return the first and last reading per series in each grid interval ``(start, end]``.

    The readings in between affect neither forward fill nor interpolation, so they can be dropped.
    """
    tick = -floor_div(-unix_micros("measured_at"), step)
    # Negate the value inside min() so that both boundaries break timestamp ties by highest value.
    boundaries = readings.groupBy(*SERIES_KEYS, tick).agg(
        F.min(struct("measured_at", negate("reading_value").alias("negated"))).alias(
            "first"
        ),
        F.max(struct("measured_at", "reading_value")).alias("last"),
    )
    first_reading = struct(
        "first.measured_at", negate("first.negated").alias("reading_value")
    )
    return boundaries.select(
        *SERIES_KEYS, inline(array_distinct(array(first_reading, "last")))
    )
