"""Detect alarms: runs of consecutive readings in a series that are all too low or all too high."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lead, lit, max_by, when

from plantdesk.functions.columns import violates_rule
from plantdesk.functions.times import MICROS_PER_HOUR, window_start
from plantdesk.operators.sensors.monitoring import classify_limit_breach
from plantdesk.operators.sensors.readings import SERIES_KEYS
from plantdesk.schemas import LONG, READING, STRING, TIMESTAMP, schema

ALARM = schema(
    sensor_id=LONG,
    metric=STRING,
    site=STRING,
    limit_status=STRING,
    raised_at=TIMESTAMP,
    cleared_at=TIMESTAMP,
    reading_count=LONG,
    worst_value=READING,
)
# Unlike an alarm, a status run records the time of its last reading and may be within limits.
STATUS_RUN = schema(ALARM, last_at=TIMESTAMP)

_WITHIN_LIMITS = "ok"
# Each series is split into time blocks of this duration, and one task sorts each block.
_BLOCK_DURATION = 6 * MICROS_PER_HOUR


def to_status_runs(points: DataFrame) -> DataFrame:
    """Convert each row from ``get_series_points`` to a single-reading run.

    ``points`` must already include each sensor's site and limits.
    """
    run_cols = {
        "limit_status": coalesce(classify_limit_breach(), lit(_WITHIN_LIMITS)),
        "raised_at": col("measured_at"),
        "last_at": col("measured_at"),
        "cleared_at": lit(None).cast(TIMESTAMP),
        "reading_count": lit(1).cast(LONG),
        "worst_value": col("reading_value"),
    }
    return points.withColumns(run_cols).select(*STATUS_RUN.names)


def detect_alarms(runs: DataFrame) -> DataFrame:
    """Merge each series' consecutive uncleared runs of equal status, and keep the limit breaches.

    Runs are first merged within time blocks. Only a block's first and last runs can cross its
    boundaries, so only those are merged across the whole series.
    """
    is_alarm = col("limit_status") != _WITHIN_LIMITS
    is_interior_run = (col("number") > 1) & col("cleared_at").isNotNull()
    block_runs = _merge_consecutive_runs(
        runs, window_start("raised_at", _BLOCK_DURATION)
    ).where(is_alarm | ~is_interior_run)
    merged_runs = _merge_consecutive_runs(
        block_runs, when(is_interior_run, col("block"))
    )
    return merged_runs.where(is_alarm).select(*STATUS_RUN.names)


def _merge_consecutive_runs(runs: DataFrame, block_key: Column) -> DataFrame:
    block_window = Window.partitionBy(*SERIES_KEYS, "block").orderBy("raised_at")
    same_status = lag("limit_status").over(block_window) == col("limit_status")
    boundary_cols = {
        "starts_anew": violates_rule(
            same_status & lag("cleared_at").over(block_window).isNull()
        ),
        "ends_at": coalesce("cleared_at", lead("raised_at").over(block_window)),
    }
    is_low = col("limit_status") == "low"
    worst_value = when(is_low, F.min("worst_value")).otherwise(F.max("worst_value"))
    return (
        runs.withColumn("block", block_key)
        .withColumns(boundary_cols)
        .withColumn("number", count_if("starts_anew").over(block_window))
        .groupBy(*SERIES_KEYS, "block", "number", "site", "limit_status")
        .agg(
            F.min("raised_at").alias("raised_at"),
            F.max("last_at").alias("last_at"),
            max_by("ends_at", "last_at").alias("cleared_at"),
            F.sum("reading_count").alias("reading_count"),
            worst_value.alias("worst_value"),
        )
    )
