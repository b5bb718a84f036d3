"""Decode and validate sensor readings, and aggregate them by time window."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, struct
from pyspark.sql.types import VariantType

from plantdesk.functions import payloads
from plantdesk.functions.columns import (
    all_not_null,
    first_matching_label,
    mean,
    evaluate_once,
)
from plantdesk.functions.times import (
    MICROS_PER_MINUTE,
    parse_time,
    add_micros,
    utc_date,
    window_start,
)
from plantdesk.operators.generic.ranking import last_per_key
from plantdesk.schemas import (
    DOUBLE,
    LONG,
    READING,
    READING_SUM,
    SENSOR_READING,
    STRING,
    TIMESTAMP,
    schema,
)

FACT_WINDOW = 5 * MICROS_PER_MINUTE

# The required columns of a measurement. Together with sensor_id they form its deduplication key.
MEASUREMENT_FIELDS = ("metric", "measured_at", "reading_value")
READING_KEYS = ("sensor_id", *MEASUREMENT_FIELDS)
SERIES_KEYS = ("sensor_id", "metric")

WINDOW = schema(window_start=TIMESTAMP, window_end=TIMESTAMP)
READING_STATS = schema(reading_count=LONG, value_sum=READING_SUM, value_avg=DOUBLE)
METRIC_WINDOW = schema(WINDOW, schema(metric=STRING), READING_STATS)
IOT_FACT = schema(
    METRIC_WINDOW, data_is_fresh_as_of=TIMESTAMP, data_loaded_at=TIMESTAMP
)

# Variants preserve the JSON type, which distinguishes the number 7 from the string "7".
_PAYLOAD = schema(metric=VariantType(), ts=STRING, value=VariantType())


def decode_measurements(messages: DataFrame, *, with_sensor: bool = False) -> DataFrame:
    """Add the ``MEASUREMENT_FIELDS`` columns and ``is_decodable``. Malformed values become null.

    ``with_sensor`` adds ``sensor_id``, which the parser otherwise skips.
    """
    parsed = col("_parsed")
    payload_schema = _PAYLOAD
    decoded_cols = [
        payloads.string_value(payloads.get_json_field(parsed, "metric")).alias(
            "metric"
        ),
        parse_time(payloads.get_json_field(parsed, "ts")).alias("measured_at"),
        payloads.number_value(payloads.get_json_field(parsed, "value"), READING).alias(
            "reading_value"
        ),
        payloads.is_json_object(parsed).alias("is_decodable"),
    ]
    if with_sensor:
        payload_schema = schema(payload_schema, sensor_id=VariantType())
        sensor_id = payloads.integer_value(payloads.get_json_field(parsed, "sensor_id"))
        decoded_cols.append(sensor_id.alias("sensor_id"))
    return (
        messages.withColumn(
            "_parsed",
            evaluate_once(payloads.parse_json_object(col("msg_value"), payload_schema)),
        )
        .withColumn("_values", evaluate_once(struct(*decoded_cols)))
        .select(*messages.columns, "_values.*")
    )


def decode_readings(messages: DataFrame) -> DataFrame:
    """Return a ``SENSOR_READING`` row per decodable message, including incomplete readings.

    The message timestamp is used as ``received_at``.
    """
    decoded = decode_measurements(messages, with_sensor=True).where("is_decodable")
    return decoded.withColumnRenamed("msg_timestamp", "received_at").select(
        *SENSOR_READING.names
    )


def filter_complete_readings(readings: DataFrame) -> DataFrame:
    """Keep rows with a non-null metric, measurement time and value."""
    return readings.where(all_not_null(MEASUREMENT_FIELDS))


def filter_identified_readings(readings: DataFrame) -> DataFrame:
    """Keep complete readings that also have a non-null ``sensor_id``."""
    return readings.where(all_not_null(READING_KEYS))


def get_series_points(readings: DataFrame, *, by_series: bool = False) -> DataFrame:
    """Return one ``READING_KEYS`` row per sensor, metric and timestamp, keeping the highest value.

    ``by_series`` leaves the result partitioned by series and sorted by time, so a downstream window
    needs no shuffle or sort. Use it only for series known to be small, including duplicates.
    """
    if by_series:
        partitioned = (
            filter_identified_readings(readings)
            .select(*READING_KEYS)
            .repartition(*SERIES_KEYS)
        )
        return last_per_key(
            partitioned, [*SERIES_KEYS, "measured_at"], ["reading_value"]
        )
    per_timestamp = filter_identified_readings(readings).groupBy(
        *SERIES_KEYS, "measured_at"
    )
    return per_timestamp.agg(F.max("reading_value").alias("reading_value"))


def build_value_histogram(readings: DataFrame, *group_cols: Column) -> DataFrame:
    """Count distinct readings as ``rows`` per sensor, metric, ``group_cols`` and value."""
    per_value = filter_identified_readings(readings).groupBy(
        *SERIES_KEYS, *group_cols, "reading_value"
    )
    return per_value.agg(count_distinct("measured_at").alias("rows"))


def stats_aggregates() -> list[Column]:
    """Return the aggregate expressions that compute ``READING_STATS``."""
    count = F.count("*")
    value_sum = F.sum("reading_value")
    return [
        count.alias("reading_count"),
        value_sum.alias("value_sum"),
        mean(value_sum, count).alias("value_avg"),
    ]


def stats_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge partial ``READING_STATS`` rows."""
    count = F.sum("reading_count")
    value_sum = F.sum("value_sum")
    return [
        count.alias("reading_count"),
        value_sum.cast(READING_SUM).alias("value_sum"),
        mean(value_sum, count).alias("value_avg"),
    ]


def aggregate_by_window(
    readings: DataFrame,
    window_micros: int = FACT_WINDOW,
    group_cols: Sequence[str] = ("metric",),
    more: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``READING_STATS`` per tumbling window of measurement time and ``group_cols``.

    ``more`` lists extra aggregates. ``reading_date`` is the UTC date on which the window starts.
    """
    return (
        filter_complete_readings(readings)
        .groupBy(
            window_start("measured_at", window_micros).alias("window_start"),
            *group_cols
        )
        .agg(*stats_aggregates(), *more)
        .withColumn("window_end", add_micros("window_start", window_micros))
        .withColumn("reading_date", utc_date("window_start"))
    )


def build_iot_fact(messages: DataFrame, loaded_at: Column) -> DataFrame:
    """Build ``IOT_FACT`` rows, plus their ``reading_date``, from sensor messages."""
    fresh_as_of = F.max("measured_at").alias("data_is_fresh_as_of")
    window_stats = aggregate_by_window(
        decode_measurements(messages), more=[fresh_as_of]
    )
    return window_stats.withColumn("data_loaded_at", loaded_at).select(
        *IOT_FACT.names, "reading_date"
    )


def count_daily_message_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages per send date and ``outcome``: the first failed check, or ``reading``."""
    outcome_conditions = {
        "undecodable": ~col("is_decodable"),
        "no_metric": col("metric").isNull(),
        "no_time": col("measured_at").isNull(),
        "no_value": col("reading_value").isNull(),
        "reading": lit(True),
    }
    message_date = utc_date("msg_timestamp").alias("message_date")
    return (
        decode_measurements(messages)
        .groupBy(
            message_date, first_matching_label(outcome_conditions).alias("outcome")
        )
        .agg(F.count("*").alias("message_count"))
    )
