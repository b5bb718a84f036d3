"""Per-sensor baselines and anomaly detection using the median and median absolute deviation (MAD).

Both statistics are robust to spikes and fault values in the historical data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DecimalType

from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.generic.ranking import (
    summarise_by_group_size,
    cumulative_histogram,
    exact_percentile,
)
from plantdesk.operators.sensors.readings import (
    READING_KEYS,
    SERIES_KEYS,
    filter_identified_readings,
    build_value_histogram,
)
from plantdesk.schemas import LONG, READING, STRING, schema
from plantdesk.workspace import materialise

BASELINE_SCHEMA = schema(
    sensor_id=LONG, metric=STRING, baseline=READING, spread=DecimalType(19, 2)
)

MIN_BASELINE_READINGS = 20
ANOMALY_MAD_THRESHOLD = 6


def compute_baselines(
    history: DataFrame, min_readings: int = MIN_BASELINE_READINGS
) -> DataFrame:
    """Compute the exact median (``baseline``) and MAD (``spread``) per sensor and metric."""

    def compute_median_and_mad(histogram: DataFrame, is_large: bool) -> DataFrame:
        cumulative = cumulative_histogram(
            histogram, SERIES_KEYS, "reading_value", in_slices=is_large
        )
        cumulative = cumulative.where(col("group_rows") >= min_readings)
        median = exact_percentile("reading_value", 50)
        if is_large:
            baselines = materialise(
                cumulative.groupBy(*SERIES_KEYS).agg(median.alias("baseline")), "levels"
            )
            with_baseline = lookup_join(histogram, baselines, SERIES_KEYS, "inner")
        else:
            with_baseline = cumulative.withColumn(
                "baseline", median.over(Window.partitionBy(*SERIES_KEYS))
            )
        deviations = with_baseline.select(
            *SERIES_KEYS, "baseline", _absolute_deviation().alias("deviation"), "rows"
        )
        return (
            cumulative_histogram(
                deviations, SERIES_KEYS, "deviation", in_slices=is_large
            )
            .groupBy(*SERIES_KEYS, "baseline")
            .agg(exact_percentile("deviation", 50).alias("spread"))
        )

    return summarise_by_group_size(
        build_value_histogram(history), SERIES_KEYS, compute_median_and_mad
    )


def detect_anomalies(
    readings: DataFrame,
    baselines: DataFrame,
    mad_threshold: int = ANOMALY_MAD_THRESHOLD,
) -> DataFrame:
    """Return the distinct readings more than ``mad_threshold`` MADs from their baseline."""
    return (
        lookup_join(
            filter_identified_readings(readings).select(*READING_KEYS),
            baselines,
            SERIES_KEYS,
            "inner",
        )
        .where(_absolute_deviation() > col("spread") * mad_threshold)
        .select(*READING_KEYS, "baseline", "spread")
        .distinct()
    )


def _absolute_deviation() -> Column:
    return F.abs(col("reading_value") - col("baseline"))
