"""Detect stuck or drifting sensors that still report plausible values.

Readings are pre-aggregated to one row per series and day, so high-volume sensors do not skew the
time series analysis.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    covar_pop,
    date_sub,
    row_number,
    try_divide,
    unix_date,
    var_pop,
)

from plantdesk.functions.times import utc_date
from plantdesk.operators.generic.ranking import (
    summarise_by_group_size,
    cumulative_histogram,
    exact_percentile,
)
from plantdesk.operators.sensors.readings import (
    SERIES_KEYS,
    filter_identified_readings,
    build_value_histogram,
)

_SERIES_DAY_KEYS = (*SERIES_KEYS, "day")


def detect_stuck_periods(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find runs of consecutive days with a constant value over at least ``min_readings`` readings."""
    constant_days = (
        filter_identified_readings(readings)
        .groupBy(*SERIES_KEYS, utc_date("measured_at").alias("day"))
        .agg(
            F.min("reading_value").alias("stuck_value"),
            F.max("reading_value").alias("highest"),
            count_distinct("measured_at").alias("readings"),
        )
        .where(col("stuck_value") == col("highest"))
    )
    # Gaps and islands: the date minus the row number is constant across consecutive days.
    value_window = Window.partitionBy(*SERIES_KEYS, "stuck_value").orderBy("day")
    return (
        constant_days.withColumn(
            "spell", date_sub("day", row_number().over(value_window))
        )
        .groupBy(*SERIES_KEYS, "stuck_value", "spell")
        .agg(
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.sum("readings").alias("reading_count"),
        )
        .where(col("reading_count") >= min_readings)
        .drop("spell")
    )


def detect_drift(
    readings: DataFrame, min_days: int = 14, min_r_squared: float = 0.7
) -> DataFrame:
    """Find series whose daily medians fit a linear trend with R-squared >= ``min_r_squared``.

    Medians prevent spikes and fault values from masking a trend or creating a spurious one.
    """
    histogram = build_value_histogram(
        readings, unix_date(utc_date("measured_at")).alias("day")
    )
    daily_medians = summarise_by_group_size(
        histogram, _SERIES_DAY_KEYS, _compute_daily_medians
    )
    covariance = covar_pop("level", "day")
    slope = try_divide(covariance, var_pop("day"))
    return (
        daily_medians.groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("day_count"),
            slope.alias("change_per_day"),
            try_divide(slope * covariance, var_pop("level")).alias("fit"),
        )
        .where((col("day_count") >= min_days) & (col("fit") >= min_r_squared))
    )


def _compute_daily_medians(values: DataFrame, is_large: bool) -> DataFrame:
    return (
        cumulative_histogram(
            values, _SERIES_DAY_KEYS, "reading_value", in_slices=is_large
        )
        .groupBy(*_SERIES_DAY_KEYS)
        .agg(exact_percentile("reading_value", 50).cast("double").alias("level"))
    )
