"""Streaming jobs for sensor messages and readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_seconds,
    window,
)

from plantdesk.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    add_micros,
    utc_date,
    window_start,
)
from plantdesk.operators.generic.copies import deduplicate_within_batches
from plantdesk.operators.generic.ranking import last_per_key
from plantdesk.operators.sensors.monitoring import (
    get_latest_readings,
    with_limit_status,
)
from plantdesk.operators.sensors.readings import (
    FACT_WINDOW,
    READING_STATS,
    IOT_FACT,
    METRIC_WINDOW,
    READING_KEYS,
    SERIES_KEYS,
    WINDOW,
    decode_readings,
    filter_identified_readings,
    stats_aggregates,
    build_iot_fact,
    stats_merge_aggregates,
    aggregate_by_window,
)
from plantdesk.schemas import DATE, LONG, READING, STRING, TIMESTAMP, schema
from plantdesk.sinks.keyed_table import KeyedTable
from plantdesk.sinks.warehouse import WarehouseTable
from plantdesk.sources.tables import read_files, read_output
from plantdesk.streaming.archive import ARCHIVED_MESSAGE, archive_batch
from plantdesk.streaming.runner import StreamRunner, get_last_committed_batch
from plantdesk.streaming.totals import RunningTotals
from plantdesk.workspace import cached

SITE_WINDOW = schema(WINDOW, schema(site=STRING, metric=STRING), READING_STATS)
SENSOR_STATUS = schema(
    sensor_id=LONG,
    metric=STRING,
    measured_at=TIMESTAMP,
    reading_value=READING,
    limit_status=STRING,
)

ALLOWED_LATENESS = 10 * MICROS_PER_MINUTE
# Checkpoint name of the query that writes to both the archive and the fact table.
FAN_OUT_QUERY_NAME = "fan-out"


def iot_fact_table(spark: SparkSession, path: str) -> RunningTotals:
    """Return the near-real-time fact table of five-minute stats and freshness per metric."""
    freshness_aggs = [
        F.max(name).alias(name) for name in ("data_is_fresh_as_of", "data_loaded_at")
    ]
    return RunningTotals(
        spark,
        path,
        schema(IOT_FACT, reading_date=DATE),
        keys=["reading_date", *WINDOW.names, "metric"],
        merge=[*stats_merge_aggregates(), *freshness_aggs],
    )


def archive_and_aggregate(
    runner: StreamRunner,
    messages: DataFrame,
    archive_path: str,
    fact_table: RunningTotals,
    warehouse: WarehouseTable | None = None,
) -> None:
    """Write to the raw archive and the sensor fact table from a single read of the topic.

    If ``warehouse`` is given, the windows changed by each batch are also upserted into it. All
    metrics of a window are replaced, as a database may treat ``POWER`` and ``power`` as equal.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            archive_batch(batch_df, archive_path, batch_id)
            dates = fact_table.add(
                build_iot_fact(batch_df, current_timestamp()), batch_id
            )
        if warehouse and dates:
            changed_df = fact_table.changed_by(batch_id, dates)
            warehouse.upsert(
                fact_table.read(dates).join(changed_df, "window_start", "semi"),
                WINDOW.names,
            )

    runner.for_each_batch(
        messages, FAN_OUT_QUERY_NAME, process_batch, [archive_path, fact_table.path]
    )


def recover_iot_fact(
    spark: SparkSession,
    archive_path: str,
    checkpoint_path: str,
    fact_table: RunningTotals,
    loaded_at: datetime,
    warehouse: WarehouseTable | None = None,
) -> None:
    """Rebuild the fact table from the archive. ``archive_and_aggregate`` must be stopped.

    Only committed batches are included; the stream replays any uncommitted batch in full when it
    restarts. Neither the topic nor the old fact table is read, so this is safe to rerun.
    """
    last_batch_id = get_last_committed_batch(spark, checkpoint_path, FAN_OUT_QUERY_NAME)
    read = read_files if last_batch_id >= 0 else read_output
    archive_df = read(spark, archive_path, schema(ARCHIVED_MESSAGE, batch_id=LONG))
    fact_table.restore(
        build_iot_fact(
            archive_df.where(col("batch_id") <= last_batch_id), lit(loaded_at)
        ),
        last_batch_id,
    )
    if warehouse:
        warehouse.overwrite(fact_table.read())


def land_readings(runner: StreamRunner, messages: DataFrame, path: str) -> None:
    """Decode sensor messages and append them to a readings table partitioned by arrival date."""
    readings = decode_readings(messages).withColumn(
        "arrival_date", utc_date("received_at")
    )
    runner.append(readings, "readings", path, partition_by=["arrival_date"])


def site_metrics_table(spark: SparkSession, path: str) -> RunningTotals:
    """Return the table of running aggregates per minute, site and metric."""
    return RunningTotals(
        spark,
        path,
        schema(SITE_WINDOW, reading_date=DATE),
        keys=["reading_date", *WINDOW.names, "site", "metric"],
        merge=stats_merge_aggregates(),
    )


def maintain_site_metrics(
    runner: StreamRunner, readings: DataFrame, registry: DataFrame, table: RunningTotals
) -> None:
    """Maintain aggregates per minute, site and metric, updating them as late readings arrive."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by minute so the join size does not depend on how often a sensor reports.
        grouped_by_site = (
            aggregate_by_window(batch_df, MICROS_PER_MINUTE, SERIES_KEYS)
            .join(registry, "sensor_id", "left")
            .groupBy("reading_date", *WINDOW.names, "site", "metric")
        )
        table.add(grouped_by_site.agg(*stats_merge_aggregates()), batch_id)

    runner.for_each_batch(readings, "site-metrics", process_batch, [table.path])


def append_closed_windows(
    runner: StreamRunner,
    readings: DataFrame,
    path: str,
    untimely_path: str,
    allowed_lateness: int = ALLOWED_LATENESS,
) -> None:
    """Append each finalized five-minute window once. ``readings`` must be in arrival order.

    A reading is on time if its delay from measurement to arrival is in ``[0, allowed_lateness)``.
    Early and late readings go to ``untimely_path``. Checking this per row stops fast clocks from
    advancing the watermark and guarantees that no on-time reading falls behind it.
    """
    delay = micros_between("measured_at", "received_at")
    is_on_time = (delay >= 0) & (delay < allowed_lateness)
    identified_df = filter_identified_readings(readings)
    on_time_df = identified_df.where(is_on_time).select(*READING_KEYS)
    # Spark's watermark starts at the Unix epoch and would drop readings from a reset gateway.
    event_time = greatest("measured_at", timestamp_seconds(lit(1)))
    closed_windows = (
        deduplicate_within_batches(on_time_df, READING_KEYS)
        .withColumn("event_time", event_time)
        .withWatermark("event_time", f"{allowed_lateness} microseconds")
        .dropDuplicates()
        .withColumn("window_start", window_start("measured_at", FACT_WINDOW))
        .groupBy(
            window("event_time", f"{FACT_WINDOW} microseconds"),
            "window_start",
            "metric",
        )
        .agg(*stats_aggregates())
        .withColumn("window_end", add_micros("window_start", FACT_WINDOW))
    )
    runner.append(closed_windows.select(*METRIC_WINDOW.names), "closed-windows", path)
    runner.append(identified_df.where(~is_on_time), "untimely", untimely_path)


def status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest reading and limit status per sensor and metric."""

    def get_latest_status(df: DataFrame) -> DataFrame:
        order_by = ["measured_at", "reading_value", "limit_status"]
        return last_per_key(df, ["sensor_id", "metric"], order_by)

    return KeyedTable(spark, path, SENSOR_STATUS, get_latest_status)


def maintain_sensor_status(
    runner: StreamRunner, readings: DataFrame, registry: DataFrame, table: KeyedTable
) -> None:
    """Upsert each batch's latest readings into the status table, ignoring stale readings."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(with_limit_status(get_latest_readings(batch_df), registry))

    runner.for_each_batch(readings, "status", process_batch)
