"""Commands for the sensor jobs."""

from datetime import date

from pyspark.sql import SparkSession

from plantdesk.cli import shared
from plantdesk.cli.options import Arguments, OneOf, Option, command
from plantdesk.cli.shared import (
    INTERVAL,
    JDBC_CONNECTION_OPTIONS,
    JDBC_URL,
    OUTPUT,
    READINGS,
    STREAMING_OPTIONS,
)
from plantdesk.jobs import message_compaction, sensor_compaction, sensor_fact
from plantdesk.operators.sensors.readings import IOT_FACT
from plantdesk.schemas import SENSOR, SENSOR_READING
from plantdesk.sinks.compact_copy import TARGET_FILE_BYTES
from plantdesk.sinks.warehouse import WarehouseTable
from plantdesk.sources.tables import read_partitioned, read_files, stream_files
from plantdesk.streaming import alarms, sensors
from plantdesk.streaming.totals import RunningTotals
from plantdesk.vocabulary import SENSOR_TOPIC

TOPIC_OPTIONS = shared.topic_options(SENSOR_TOPIC)
ARCHIVE = Option("archive", "the folder of the raw archive", required=True)
REGISTRY = Option("registry", "the Parquet table of installed sensors", required=True)
SINCE = Option(
    "since", "only the dates affected by readings received since then", shared.instant
)
FILE_BYTES = Option("file_bytes", "the target size of a file", int, TARGET_FILE_BYTES)
FACT_TARGET_OPTIONS = (
    OneOf(OUTPUT.with_default(None), JDBC_URL.with_default(None)),
    Option("table", "the fact's table in the database", default="fact_iot_metrics"),
    *JDBC_CONNECTION_OPTIONS,
)


def date_list(text: str) -> list[date]:
    return [date.fromisoformat(part) for part in text.split(",")]


@command(*TOPIC_OPTIONS, ARCHIVE, *FACT_TARGET_OPTIONS, *STREAMING_OPTIONS, INTERVAL)
def stream_sensors(spark: SparkSession, args: Arguments) -> None:
    """Stream the sensor topic to the raw archive and the near-real-time fact table in one pass."""
    fact_table, warehouse = _build_fact_target(spark, args)
    with shared.running(args) as runner:
        messages = shared.topic(args).stream(spark)
        sensors.archive_and_aggregate(
            runner, messages, args.archive, fact_table, warehouse
        )


@command(ARCHIVE, *FACT_TARGET_OPTIONS, shared.PROGRESS, shared.CLOCK)
def recover_iot_fact(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the stream-sensors fact table from its archive. The stream must be stopped."""
    fact_table, warehouse = _build_fact_target(spark, args)
    run_time = shared.clock(args)
    sensors.recover_iot_fact(
        spark, args.archive, args.progress, fact_table, run_time, warehouse
    )


@command(ARCHIVE, OUTPUT, FILE_BYTES)
def compact_messages(spark: SparkSession, args: Arguments) -> None:
    """Maintain a compacted copy of either topic's raw archive. Safe while its stream is running."""
    message_compaction.compact_messages(
        spark, args.archive, args.output, args.file_bytes
    )


@command(*TOPIC_OPTIONS, OUTPUT, *STREAMING_OPTIONS, INTERVAL)
def land_readings(spark: SparkSession, args: Arguments) -> None:
    """Decode the sensor topic into the readings archive used by the other sensor jobs."""
    with shared.running(args) as runner:
        sensors.land_readings(runner, shared.topic(args).stream(spark), args.output)


@command(READINGS, REGISTRY, OUTPUT, *STREAMING_OPTIONS, INTERVAL)
def stream_site_metrics(spark: SparkSession, args: Arguments) -> None:
    """Maintain streaming aggregates per minute, site and metric."""
    readings = stream_files(spark, args.readings, SENSOR_READING)
    registry = read_files(spark, args.registry, SENSOR)
    table = sensors.site_metrics_table(spark, args.output)
    with shared.running(args) as runner:
        sensors.maintain_site_metrics(runner, readings, registry, table)


@command(READINGS, REGISTRY, OUTPUT, *STREAMING_OPTIONS, INTERVAL)
def stream_sensor_status(spark: SparkSession, args: Arguments) -> None:
    """Track each sensor's latest value and whether it is within limits."""
    readings = stream_files(spark, args.readings, SENSOR_READING)
    registry = read_files(spark, args.registry, SENSOR)
    table = sensors.status_table(spark, args.output)
    with shared.running(args) as runner:
        sensors.maintain_sensor_status(runner, readings, registry, table)


@command(READINGS, REGISTRY, OUTPUT, *STREAMING_OPTIONS, INTERVAL)
def stream_alarms(spark: SparkSession, args: Arguments) -> None:
    """Maintain an alarm log with the start, end and magnitude of each sensor limit breach."""
    readings = stream_files(spark, args.readings, SENSOR_READING)
    registry = read_files(spark, args.registry, SENSOR)
    with shared.running(args) as runner:
        alarms.maintain_alarm_log(
            runner, readings, registry, alarms.alarm_log_table(spark, args.output)
        )


@command(
    READINGS,
    OUTPUT,
    Option("side", "the folder for untimely readings", required=True),
    *STREAMING_OPTIONS,
    INTERVAL,
)
def stream_closed_windows(spark: SparkSession, args: Arguments) -> None:
    """Append the final aggregates for each five-minute window once it closes."""
    readings = stream_files(spark, args.readings, SENSOR_READING)
    with shared.running(args) as runner:
        sensors.append_closed_windows(runner, readings, args.output, args.side)


@command(
    READINGS,
    OUTPUT,
    OneOf(
        SINCE,
        Option("dates", "only these dates, separated by commas", date_list),
        required=False,
    ),
)
def rebuild_sensor_fact(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the sensor fact table from readings for affected dates, given dates or all dates."""
    archive = read_partitioned(spark, args.readings, SENSOR_READING)
    fact_table = sensor_fact.get_fact_table(spark, args.output)
    if args.since:
        sensor_fact.rebuild_affected_dates(archive, fact_table, args.since)
    elif args.dates:
        sensor_fact.rebuild_dates(archive, fact_table, args.dates)
    else:
        sensor_fact.rebuild_all(archive, fact_table)


@command(READINGS, OUTPUT, FILE_BYTES, SINCE)
def compact_readings(spark: SparkSession, args: Arguments) -> None:
    """Write a compacted copy of the readings archive, partitioned by measurement date."""
    sensor_compaction.compact(
        spark, args.readings, args.output, args.file_bytes, args.since
    )


def _build_fact_target(
    spark: SparkSession, args: Arguments
) -> tuple[RunningTotals, WarehouseTable | None]:
    """Build the fact sinks. With a warehouse target, totals live in the checkpoint directory."""
    if args.output:
        return sensors.iot_fact_table(spark, args.output), None
    warehouse = WarehouseTable(shared.get_database(spark, args), args.table, IOT_FACT)
    return sensors.iot_fact_table(spark, f"{args.progress}/totals"), warehouse
