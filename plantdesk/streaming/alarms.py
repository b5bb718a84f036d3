"""Maintain the streaming alarm log, correcting it for late-arriving readings.

A late reading can split an alarm, and any reading can clear one, so all readings are stored next to
the checkpoint, partitioned by date. Each micro-batch recomputes a series only from its earliest new
reading, or from the start of the alarm that contains that reading.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, timestamp_micros, unix_micros

from plantdesk import files
from plantdesk.functions.columns import violates_rule
from plantdesk.functions.times import utc_date
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.generic.ranking import last_per_key
from plantdesk.operators.sensors.alarms import STATUS_RUN, detect_alarms, to_status_runs
from plantdesk.operators.sensors.readings import (
    READING_KEYS,
    SERIES_KEYS,
    filter_identified_readings,
    get_series_points,
)
from plantdesk.schemas import BOOLEAN, DATE, LONG, SENSOR_READING, schema
from plantdesk.sinks.batches import append_batch
from plantdesk.sinks.keyed_table import KeyedTable
from plantdesk.sources.tables import read_files
from plantdesk.streaming.runner import StreamRunner
from plantdesk.workspace import cached, staged

# A retracted alarm is kept as a tombstone row, which supersedes its earlier versions.
LOGGED_ALARM = schema(STATUS_RUN, batch_id=LONG, stands=BOOLEAN)
_STORED_READING = schema(SENSOR_READING, reading_date=DATE)


def alarm_log_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of every alarm's latest version. Read it with ``get_valid_alarms``."""

    def get_latest_versions(df: DataFrame) -> DataFrame:
        return last_per_key(df, [*SERIES_KEYS, "raised_at"], ["batch_id", "stands"])

    return KeyedTable(spark, path, LOGGED_ALARM, get_latest_versions)


def get_valid_alarms(alarm_log: KeyedTable) -> DataFrame:
    """Return the open and cleared alarms that have not been retracted by a late reading."""
    return alarm_log.read().where("stands").select(*STATUS_RUN.names)


def maintain_alarm_log(
    runner: StreamRunner,
    readings_df: DataFrame,
    registry_df: DataFrame,
    alarm_log: KeyedTable,
) -> None:
    """Update ``alarm_log`` on each micro-batch to reflect all readings received so far."""
    spark = alarm_log.spark
    history_path = f"{runner.progress_path}/alarm-readings"
    limits_df = registry_df.select("sensor_id", "site", "low_limit", "high_limit")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Changes are derived from the log, so persist them before merging for a replay to reuse.
        changes_path = f"{runner.progress_path}/alarm-changes"
        ready_marker = f"_READY_{batch_id}"
        if not files.exists(spark, f"{changes_path}/{ready_marker}"):
            with cached(batch_df):
                dated_df = batch_df.withColumn("reading_date", utc_date("measured_at"))
                append_batch(dated_df, history_path, batch_id, ["reading_date"])
                earliest_df = batch_df.groupBy(*SERIES_KEYS).agg(
                    F.min("measured_at").alias("new_from")
                )
                with (
                    staged(
                        earliest_df.join(limits_df, "sensor_id"), "alarm-series"
                    ) as series_df,
                    cached(get_valid_alarms(alarm_log)) as alarms_df,
                ):
                    _write_alarm_changes(
                        series_df, history_path, alarms_df, changes_path
                    )
            files.mark(spark, changes_path, ready_marker)
        changes_df = read_files(spark, changes_path, LOGGED_ALARM)
        alarm_log.merge(changes_df.withColumn("batch_id", lit(batch_id).cast(LONG)))

    identified_df = filter_identified_readings(readings_df).select(*READING_KEYS)
    runner.for_each_batch(identified_df, "alarms", process_batch, [alarm_log.path])


def _write_alarm_changes(
    series_df: DataFrame, history_path: str, alarms_df: DataFrame, changes_path: str
) -> None:
    """Write tombstones for alarms not cleared before ``new_from``, plus the recomputed alarms."""
    is_affected = violates_rule(col("cleared_at") < col("new_from"))
    affected_df = lookup_join(
        alarms_df, series_df.select(*SERIES_KEYS, "new_from"), SERIES_KEYS, "inner"
    )
    with staged(affected_df.where(is_affected), "affected-alarms") as affected_df:
        # If all of an alarm's readings precede the new ones, reuse it instead of rescanning them.
        is_reusable = col("last_at") < col("new_from")
        reused_df = affected_df.where(is_reusable).drop("cleared_at", "new_from")
        stale_starts_df = (
            affected_df.where(~is_reusable)
            .groupBy(*SERIES_KEYS)
            .agg(F.min("raised_at").alias("start"))
        )
        starts_df = series_df.join(stale_starts_df, list(SERIES_KEYS), "left")
        with staged(
            starts_df.withColumn("start", least("start", "new_from")), "starts"
        ) as starts_df:
            runs_df = to_status_runs(_get_points_since(starts_df, history_path))
            raised_df = detect_alarms(
                runs_df.unionByName(reused_df, allowMissingColumns=True)
            )
            tombstones_df = affected_df.select(
                *STATUS_RUN.names, lit(False).alias("stands")
            )
            changes_df = raised_df.withColumn("stands", lit(True)).unionByName(
                tombstones_df
            )
            changes_df.write.mode("overwrite").parquet(changes_path)


def _get_points_since(starts_df: DataFrame, history_path: str) -> DataFrame:
    """Return the points of each series at or after its ``start``, joined with ``starts_df``."""
    (min_start_micros,) = starts_df.agg(unix_micros(F.min("start"))).first()
    min_start = timestamp_micros(lit(min_start_micros).cast(LONG))
    history_df = read_files(
        starts_df.sparkSession, history_path, _STORED_READING
    ).where(
        (col("reading_date") >= utc_date(min_start)) & (col("measured_at") >= min_start)
    )
    joined_df = lookup_join(
        get_series_points(history_df),
        starts_df,
        SERIES_KEYS,
        "inner",
        keys_from=history_df,
    )
    return joined_df.where(col("measured_at") >= col("start"))
