"""Sensor jobs. Streams run until all available input is processed. Each job returns its output."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2

from plantdesk.dates import is_in_dates
from plantdesk.jobs import sensor_fact
from plantdesk.learning import baselines
from plantdesk.operators.sensors.alarms import ALARM
from plantdesk.operators.sensors.readings import IOT_FACT
from plantdesk.plans.runs import (
    NIGHTLY_RUN_TIME,
    create_drain_runner,
    resolve_output_folder,
)
from plantdesk.schemas import POSITION_FIELDS, SENSOR_READING
from plantdesk.sources.tables import (
    read_partitioned,
    read_output,
    read_table,
    stream_table,
    table_path,
)
from plantdesk.streaming import alarms, sensors
from plantdesk.streaming.archive import archive_topic, read_archive
from plantdesk.workspace import write_and_reload

HISTORY_CUTOFF = datetime(2025, 11, 10, tzinfo=UTC)


def sensor_stream_fan_out(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Fan out one stream to the raw archive and the near-real-time fact table.

    Returns the fact table, with one row per metric and five-minute event-time window. Late readings
    update their windows, and duplicates are counted. Messages without a reading are only archived.
    """
    output = resolve_output_folder(spark, output)
    fact = sensors.iot_fact_table(spark, f"{output}/fact_iot_metrics")
    with create_drain_runner(output) as runner:
        messages = stream_table(spark, data_dir, "sensor_messages")
        sensors.archive_and_aggregate(runner, messages, f"{output}/archive", fact)
    return fact.read().select(*IOT_FACT.names)


def rebuild_iot_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    clock: datetime = NIGHTLY_RUN_TIME,
) -> DataFrame:
    """Run the sensor stream, then rebuild its fact table from the raw archive in one batch.

    The aggregates match the streaming output, so the stream could resume on the rebuilt table.
    ``clock`` is the load timestamp.
    """
    output = resolve_output_folder(spark, output)
    sensor_stream_fan_out(spark, data_dir, output=output)
    fact = sensors.iot_fact_table(spark, f"{output}/recovered")
    progress_path = create_drain_runner(output).progress_path
    sensors.recover_iot_fact(spark, f"{output}/archive", progress_path, fact, clock)
    return fact.read().select(*IOT_FACT.names)


def sensor_raw_archive(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the sensor topic to an immutable archive and return each payload's size and hash.

    Messages are neither decoded nor filtered, so they can be reprocessed after a downstream error.
    """
    output = resolve_output_folder(spark, output)
    with create_drain_runner(output) as runner:
        archive_topic(
            runner,
            stream_table(spark, data_dir, "sensor_messages"),
            f"{output}/archive",
        )
    return read_archive(spark, f"{output}/archive").select(
        *POSITION_FIELDS,
        "msg_timestamp",
        "archive_date",
        octet_length("msg_value").cast("long").alias("payload_bytes"),
        sha2("msg_value", 256).alias("payload_sha256"),
    )


def land_sensor_readings(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Decode the sensor topic into the typed readings used by the sensor reports.

    Each decodable message produces one row. Missing or malformed values become null.
    """
    output = resolve_output_folder(spark, output)
    path = f"{output}/readings"
    with create_drain_runner(output) as runner:
        sensors.land_readings(
            runner, stream_table(spark, data_dir, "sensor_messages"), path
        )
    return read_output(spark, path, SENSOR_READING)


def stream_sensor_metrics(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain aggregates per minute, site and metric, updating them as late readings arrive.

    Readings are not deduplicated. Readings from unregistered sensors have a null site.
    """
    output = resolve_output_folder(spark, output)
    table = sensors.site_metrics_table(spark, f"{output}/site_metrics")
    registry = read_table(spark, data_dir, "sensor_registry")
    with create_drain_runner(output) as runner:
        readings = stream_table(spark, data_dir, "sensor_readings")
        sensors.maintain_site_metrics(runner, readings, registry, table)
    return table.read().select(*sensors.SITE_WINDOW.names)


def stream_sensor_status(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Track the latest value per sensor and metric, and whether it is within limits.

    Readings are ordered by event time, so a late arrival never overwrites a newer measurement.
    """
    output = resolve_output_folder(spark, output)
    table = sensors.status_table(spark, f"{output}/status")
    registry = read_table(spark, data_dir, "sensor_registry")
    with create_drain_runner(output) as runner:
        readings = stream_table(spark, data_dir, "sensor_readings")
        sensors.maintain_sensor_status(runner, readings, registry, table)
    return table.read()


def stream_sensor_alarms(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain an alarm log with the start, magnitude and end of each sensor limit breach.

    Alarms stay open through gaps in the data. Late readings can split, extend or retract them.
    """
    output = resolve_output_folder(spark, output)
    alarm_log = alarms.alarm_log_table(spark, f"{output}/alarms")
    registry = read_table(spark, data_dir, "sensor_registry")
    with create_drain_runner(output) as runner:
        readings = stream_table(spark, data_dir, "sensor_readings")
        alarms.maintain_alarm_log(runner, readings, registry, alarm_log)
    return alarms.get_valid_alarms(alarm_log).select(*ALARM.names)


def rebuild_sensor_fact(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    built_at: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Build the fact table as of ``built_at``, then rebuild the dates affected by later arrivals.

    Returns the full table, per metric and five-minute window, with ``rebuilt`` marking those dates.
    """
    archive = read_partitioned(
        spark, table_path(data_dir, "sensor_readings"), SENSOR_READING
    )
    fact = sensor_fact.get_fact_table(
        spark, f"{resolve_output_folder(spark, output)}/sensor_fact"
    )
    sensor_fact.rebuild_all(archive.where(col("received_at") < built_at), fact)
    rebuilt_dates = sensor_fact.rebuild_affected_dates(archive, fact, built_at)
    return fact.read().withColumn("rebuilt", is_in_dates("reading_date", rebuilt_dates))


def sensor_baseline_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    cutoff: datetime = HISTORY_CUTOFF,
) -> DataFrame:
    """Compute and save per-sensor baselines, then return the anomalies among later readings.

    A baseline requires 20 readings per sensor and metric before ``cutoff``. Later readings more
    than six median absolute deviations from the median are flagged. Readings are deduplicated.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    is_history = col("measured_at") < cutoff
    sensor_baselines = baselines.compute_baselines(readings.where(is_history))
    saved_baselines = write_and_reload(
        sensor_baselines, f"{resolve_output_folder(spark, output)}/baselines"
    )
    return baselines.detect_anomalies(readings.where(~is_history), saved_baselines)
