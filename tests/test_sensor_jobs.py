"""Tests for sensor fact rebuilds, archive compaction, resampling and monitoring."""

import os
import zlib
from datetime import timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, explode, lit, udf

from plantdesk import files
from plantdesk.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE
from plantdesk.jobs import message_compaction, sensor_compaction, sensor_fact
from plantdesk.jobs.message_compaction import compact_messages
from plantdesk.learning.baselines import detect_anomalies, compute_baselines
from plantdesk.operators.generic import ranking
from plantdesk.operators.sensors import resampling
from plantdesk.operators.sensors.monitoring import detect_outages
from plantdesk.operators.sensors.readings import aggregate_by_window
from plantdesk.operators.sensors.resampling import resample
from plantdesk.schemas import MESSAGE, SENSOR, SENSOR_READING
from plantdesk.session import settings
from plantdesk.sinks.batches import append_batch
from plantdesk.sinks.compact_copy import CompactedCopy
from plantdesk.sources.tables import read_partitioned, read_files
from plantdesk.streaming.archive import archive_batch, with_archive_date
from plantdesk.streaming.sensors import site_metrics_table
from plantdesk.workspace import write_and_reload
from tests.building import (
    add_parquet_file,
    make_arrow_table,
    utc_time,
    list_data_files,
    make_df,
    make_message,
    november_date,
    reading,
)
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.failing import crashing


def test_late_reading_rebuilds_only_its_date_partition(spark, out):
    times = ["2025-11-01T00:00", "2025-11-01T23:59:59.999999", "2025-11-02T00:00"]
    initial_readings = [reading(time) for time in times]
    late_readings = [
        reading("2025-11-01T00:04", "3.00", received="2025-11-05T00:00"),
        reading("2025-11-02T00:04", None, received="2025-11-05T00:00"),
    ]
    fact_table = sensor_fact.get_fact_table(spark, out)
    sensor_fact.rebuild_all(
        make_df(spark, SENSOR_READING, initial_readings), fact_table
    )
    files_before = list_data_files(f"{out}/reading_date={november_date(2)}")

    archive_df = make_df(spark, SENSOR_READING, initial_readings + late_readings)
    for _ in range(2):
        assert sensor_fact.rebuild_affected_dates(
            archive_df, fact_table, utc_time("2025-11-05T00:00")
        ) == {november_date(1)}
        assert collect_sorted_rows(
            fact_table.read(), "window_start", "reading_count", "value_avg"
        ) == [
            (utc_time("2025-11-01T00:00"), 2, 2.0),
            (utc_time("2025-11-01T23:55"), 1, 1.0),
            (utc_time("2025-11-02T00:00"), 1, 1.0),
        ]
    assert list_data_files(f"{out}/reading_date={november_date(2)}") == files_before


def test_rebuild_prunes_irrelevant_partitions(spark, out):
    late_reading = reading("2025-11-01T00:04", received="2025-11-05T00:00")
    for column, day in (
        ("arrival_date", november_date(5)),
        ("reading_date", november_date(1)),
    ):
        add_parquet_file(
            f"{out}/{column}/{column}={day}", SENSOR_READING, [late_reading]
        )
        corrupt_partition = Path(
            add_parquet_file(
                f"{out}/{column}/{column}={november_date(4)}", SENSOR_READING, []
            )
        )
        next(corrupt_partition.iterdir()).write_bytes(b"damaged for the test")

    landing_df, compacted_df = (
        read_partitioned(spark, f"{out}/{column}", SENSOR_READING)
        for column in ("arrival_date", "reading_date")
    )
    assert (
        sensor_fact.filter_received_since(
            landing_df, utc_time("2025-11-05T00:00")
        ).count()
        == 1
    )
    fact_table = sensor_fact.get_fact_table(spark, f"{out}/fact")
    sensor_fact.rebuild_dates(compacted_df, fact_table, [november_date(1)])
    assert collect_sorted_rows(fact_table.read(), "reading_count") == [(1,)]


def test_readings_with_extreme_dates_are_preserved(spark, out):
    days = ["-0044-03-15", "0001-01-01", "1582-10-10", "+57810-06-01"]
    measured_at = explode(
        lit([f"{day}T12:00:00Z" for day in days]).cast("array<timestamp>")
    )
    readings_df = make_df(spark, SENSOR_READING, [reading("10:00")])
    archive_df = write_and_reload(
        readings_df.withColumn("measured_at", measured_at), f"{out}/archive"
    )

    fact_table = sensor_fact.get_fact_table(spark, f"{out}/f")
    totals = site_metrics_table(spark, f"{out}/t")
    for batch_id in (0, 1):
        sensor_fact.rebuild_affected_dates(archive_df, fact_table, utc_time("10:00"))
        totals.add(
            aggregate_by_window(archive_df).withColumn("site", lit("North")), batch_id
        )
    sensor_compaction.compact(
        spark, f"{out}/archive", f"{out}/copy", received_since=utc_time("10:00")
    )

    def collect_counts_by_date(df, count_column: str) -> dict[str, int]:
        return dict(
            collect_sorted_rows(
                df.select(col("reading_date").cast("string"), count_column)
            )
        )

    summary_df = sensor_compaction.describe_copy(spark, f"{out}/copy")
    assert collect_counts_by_date(fact_table.read(), "reading_count") == dict.fromkeys(
        days, 1
    )
    assert collect_counts_by_date(totals.read(), "reading_count") == dict.fromkeys(
        days, 2
    )
    assert collect_counts_by_date(summary_df, "row_count") == dict.fromkeys(days, 1)


@pytest.fixture
def small_files(out) -> str:
    """Write an archive of small files, mostly duplicates of one reading, and return its path."""
    other_readings = [
        (None, None, None, None, utc_time("10:00")),
        reading("2025-11-04T00:00"),
    ]
    for _ in range(5):
        add_parquet_file(
            f"{out}/archive", SENSOR_READING, [reading("10:00")] * 98 + other_readings
        )
    return f"{out}/archive"


def test_compaction_splits_only_partitions_above_target_size(spark, out, small_files):
    for sensor_id in range(40):
        distinct_readings = (
            reading(f"10:00:00.{n:06}", str(n * 37 + sensor_id), sensor_id)
            for n in range(100)
        )
        add_parquet_file(small_files, SENSOR_READING, distinct_readings)
    archive_files = list_data_files(small_files)
    compacted_path = f"{out}/copy"

    def compact_and_count_files(target_bytes: float) -> list[int]:
        sensor_compaction.compact(spark, small_files, compacted_path, int(target_bytes))
        assert_results_equal(
            *(
                read_files(spark, path, SENSOR_READING)
                for path in (compacted_path, small_files)
            )
        )
        summary_df = sensor_compaction.describe_copy(spark, compacted_path)
        return [
            count
            for _, count in collect_sorted_rows(
                summary_df, "reading_date", "file_count"
            )
        ]

    assert compact_and_count_files(2**30) == [1, 1, 1]
    max_file_bytes = max(
        Path(compacted_path, name).stat().st_size
        for name in list_data_files(compacted_path)
    )
    assert files.size(spark, small_files).bytes > 3 * max_file_bytes
    assert compact_and_count_files(max_file_bytes * 1.05) == [1, 1, 1]
    null_date_files, large_date_files, small_date_files = compact_and_count_files(
        max_file_bytes / 3.2
    )
    assert (
        (null_date_files, small_date_files) == (1, 1)
        and large_date_files >= 3
        and list_data_files(small_files) == archive_files
    )


def test_incremental_compaction_rewrites_only_partitions_with_new_readings(
    spark, out, small_files
):
    compacted_path = f"{out}/copy"
    sensor_compaction.compact(spark, small_files, compacted_path)
    files_before = list_data_files(f"{compacted_path}/reading_date={november_date(4)}")

    add_parquet_file(
        small_files, SENSOR_READING, [reading("09:00", received="2025-11-05T00:00")]
    )
    for since in ("2025-11-05T00:00", "2025-11-06T00:00"):
        sensor_compaction.compact(
            spark, small_files, compacted_path, received_since=utc_time(since)
        )

    assert_results_equal(
        *(
            read_files(spark, path, SENSOR_READING)
            for path in (compacted_path, small_files)
        )
    )
    assert (
        list_data_files(f"{compacted_path}/reading_date={november_date(4)}")
        == files_before
    )
    assert len(list_data_files(compacted_path)) == 3


def test_compaction_rejects_output_path_overlapping_archive(spark, out, small_files):
    for compacted_path in (f"file:{small_files}/", f"{small_files}/copy", out):
        with pytest.raises(ValueError, match="outside the archive"):
            sensor_compaction.compact(spark, small_files, compacted_path)


def test_compaction_fails_on_row_count_mismatch(spark, out, small_files, monkeypatch):
    monkeypatch.setattr(
        CompactedCopy, "_one_task_per_file", lambda _, df, counts: df.dropna()
    )
    with pytest.raises(RuntimeError, match="row counts"):
        sensor_compaction.compact(spark, small_files, f"{out}/copy")


def test_messages_are_compacted_only_after_batch_completes(spark, out):
    archive_path = f"{out}/archive"
    compacted_path = f"{out}/copy"
    first_batch = [
        make_message(0, None),
        make_message(1, b"\xff"),
        make_message(2, b"", sent="2025-11-04T00:00"),
    ]
    second_batch = [make_message(3, {}), make_message(4, {}, sent="2025-11-05T00:00")]
    archive_batch(make_df(spark, MESSAGE, first_batch), archive_path, 0)
    append_batch(
        with_archive_date(make_df(spark, MESSAGE, second_batch[:1])),
        archive_path,
        1,
        ["archive_date"],
    )

    assert compact_messages(spark, archive_path, compacted_path) == {
        november_date(3),
        november_date(4),
    }
    assert_results_equal(
        read_files(spark, compacted_path, MESSAGE), make_df(spark, MESSAGE, first_batch)
    )
    files_before = list_data_files(f"{compacted_path}/archive_date={november_date(4)}")

    archive_batch(make_df(spark, MESSAGE, second_batch), archive_path, 1)
    with crashing(CompactedCopy, "write"):
        compact_messages(spark, archive_path, compacted_path)
    assert compact_messages(spark, archive_path, compacted_path) == {
        november_date(3),
        november_date(5),
    }
    assert compact_messages(spark, archive_path, compacted_path) == set()
    assert_results_equal(
        read_files(spark, compacted_path, MESSAGE),
        make_df(spark, MESSAGE, first_batch + second_batch),
    )
    assert (
        list_data_files(f"{compacted_path}/archive_date={november_date(4)}")
        == files_before
    )
    assert (
        len(list_data_files(f"{compacted_path}/archive_date={november_date(3)}")) == 1
    )


def test_initial_compaction_scans_archive_once_to_count_and_once_to_copy(
    spark, out, monkeypatch
):
    add_parquet_file(
        f"{out}/archive/archive_date={november_date(3)}", MESSAGE, [make_message(0, {})]
    )
    read_count = spark.sparkContext.accumulator(0)
    original_scan = message_compaction.scan_complete_batches

    @udf("boolean")
    def record_read(_):
        read_count.add(1)
        return True

    def scan_with_counter(*args):
        return original_scan(*args).where(record_read("msg_offset"))

    monkeypatch.setattr(message_compaction, "scan_complete_batches", scan_with_counter)
    assert compact_messages(spark, f"{out}/archive", f"{out}/copy") == {
        november_date(3)
    }
    assert read_count.value == 2


def test_incremental_compaction_reads_only_partitions_with_recent_files(spark, out):
    archive_path = f"{out}/archive"
    compacted_path = f"{out}/copy"

    def add_archive_file(day: int, offset: int, modified_at: str) -> Path:
        partition_dir = add_parquet_file(
            f"{archive_path}/archive_date={november_date(day)}",
            MESSAGE,
            [make_message(offset, {})],
        )
        new_file = max(Path(partition_dir).iterdir())
        os.utime(new_file, (utc_time(modified_at).timestamp(),) * 2)
        return new_file

    old_file = add_archive_file(1, 0, "01:00")
    add_archive_file(2, 1, "02:00")
    add_archive_file(3, 2, "10:00")
    assert compact_messages(spark, archive_path, compacted_path) == {
        november_date(1),
        november_date(2),
        november_date(3),
    }

    old_file.write_bytes(b"damaged for the test")
    os.utime(old_file, (utc_time("01:00").timestamp(),) * 2)
    add_archive_file(2, 3, "09:30")
    assert compact_messages(spark, archive_path, compacted_path) == {november_date(2)}
    assert compact_messages(spark, archive_path, compacted_path) == set()
    assert collect_sorted_rows(
        read_files(spark, compacted_path, MESSAGE), "msg_offset"
    ) == [(0,), (1,), (2,), (3,)]


def test_compacted_table_summary_covers_all_files_per_date(spark, out):
    nov_3_dir, nov_4_dir = (
        f"{out}/archive_date={november_date(day)}" for day in (3, 4)
    )
    add_parquet_file(
        nov_3_dir, MESSAGE, [make_message(0, b"ab"), make_message(7, None, 1)]
    )
    add_parquet_file(nov_3_dir, MESSAGE, [make_message(0, b"ab"), make_message(4, b"")])
    add_parquet_file(nov_3_dir, MESSAGE, [{}])
    add_parquet_file(nov_3_dir, MESSAGE, [])
    add_parquet_file(nov_4_dir, MESSAGE, [make_message(5, None)])
    add_parquet_file(f"{out}/archive_date=__HIVE_DEFAULT_PARTITION__", MESSAGE, [{}])

    assert collect_sorted_rows(
        message_compaction.summarize_compacted_table(spark, out)
    ) == [
        (november_date(3), None, 1, None, None, 0, 0, 0, 3),
        (november_date(3), 0, 3, 0, 4, 3, 4, 2 * zlib.crc32(b"ab"), 3),
        (november_date(3), 1, 1, 7, 7, 0, 0, 0, 3),
        (november_date(4), 0, 1, 5, 5, 0, 0, 0, 1),
    ]


def test_file_split_across_tasks_is_counted_once(spark, out):
    partition_dir = Path(out, f"archive_date={november_date(3)}")
    partition_dir.mkdir()
    arrow_table = make_arrow_table(
        MESSAGE, [make_message(offset, {}, offset % 2) for offset in range(100)]
    )
    pq.write_table(arrow_table, partition_dir / "part-0.parquet", row_group_size=10)

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        summary_df = message_compaction.summarize_compacted_table(spark, out)
        assert collect_sorted_rows(summary_df, "message_count", "file_count") == [
            (50, 1),
            (50, 1),
        ]


def test_resampling_fills_gaps_only_up_to_max_gap(spark):
    values = {"09:30": "0", "11:30": "8", "13:30:00.000001": "5", "16:00": "7"}
    readings = [reading(*sample) for sample in values.items()] + [reading("11:30", "2")]
    resampled_df = resample(
        make_df(spark, SENSOR_READING, readings), MICROS_PER_HOUR, 2 * MICROS_PER_HOUR
    )
    assert collect_sorted_rows(
        resampled_df, "grid_time", "held_at", "held_value", "interpolated_value"
    ) == [
        (utc_time("10:00"), utc_time("09:30"), 0, 2),
        (utc_time("11:00"), utc_time("09:30"), 0, 6),
        (utc_time("16:00"), utc_time("16:00"), 7, 7),
    ]


@pytest.mark.parametrize("unnamed", [1, 1000], ids=["busy sensor", "quiet sensor"])
def test_resampling_drops_incomplete_readings_and_uses_max_value_per_timestamp(
    spark, unnamed
):
    values = [
        ("09:30", "-4"),
        ("09:30", "-2"),
        ("10:30", "6"),
        ("10:30", "1"),
        ("10:45", "99"),
    ]
    values += [
        ("11:00", "3"),
        ("11:00", "5"),
        ("11:00:00.000001", "9"),
        ("10:10", None),
    ]
    readings = [reading(*sample) for sample in values] * 2 + [
        reading("10:00", sensor=None)
    ] * unnamed
    readings += [reading("10:00", metric=None), {"sensor_id": 1}]
    readings += [
        (1, "power", None, Decimal(7), utc_time("10:00")),
        reading("10:00", metric=""),
    ]

    assert collect_sorted_rows(
        resample(
            make_df(spark, SENSOR_READING, readings), MICROS_PER_HOUR, MICROS_PER_DAY
        )
    ) == [
        (1, "", utc_time("10:00"), utc_time("10:00"), 1, 1),
        (1, "power", utc_time("10:00"), utc_time("09:30"), -2, 2),
        (1, "power", utc_time("11:00"), utc_time("11:00"), 5, 5),
    ]
    assert resample(
        make_df(spark, SENSOR_READING, []), MICROS_PER_HOUR, MICROS_PER_DAY
    ).isEmpty()


@pytest.mark.parametrize(
    ("step", "max_gap"),
    [
        (MICROS_PER_HOUR, MICROS_PER_DAY),
        (MICROS_PER_HOUR, 5 * MICROS_PER_MINUTE),
        (7 * MICROS_PER_MINUTE, MICROS_PER_HOUR),
    ],
)
def test_resampling_result_is_independent_of_hot_sensor_selection(
    spark, monkeypatch, step, max_gap
):
    randint = Random(6).randint
    epoch = utc_time("1970-01-01T00:00")
    random_readings = [
        (
            randint(1, 3),
            "power",
            epoch + timedelta(minutes=randint(-400, 400)),
            Decimal(randint(-9, 9)),
        )
        for _ in range(1000)
    ]
    readings_df = make_df(spark, SENSOR_READING, random_readings)
    all_hot_result = collect_sorted_rows(resample(readings_df, step, max_gap))
    assert all_hot_result and resampling._find_hot_sensors(readings_df).count() == 3

    for max_hot_sensors in (0, 1):
        monkeypatch.setattr(resampling, "_MOST_BUSY_SENSORS", max_hot_sensors)
        assert (
            collect_sorted_rows(resample(readings_df, step, max_gap)) == all_hot_result
        )


def test_sensor_above_row_threshold_is_hot_despite_small_share(spark, monkeypatch):
    readings_df = spark.range(1001).select((col("id") % 100).alias("sensor_id"))
    assert resampling._find_hot_sensors(readings_df).isEmpty()
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 10)
    assert collect_sorted_rows(resampling._find_hot_sensors(readings_df)) == [(0,)]


def test_hot_sensor_is_downsampled_to_two_readings_per_step(spark):
    hot_readings = [reading(f"10:{minute:02}") for minute in range(1, 60)] + [
        reading("12:30")
    ] * 50
    regular_readings = [reading(f"10:0{minute}", sensor=2) for minute in (1, 2, 3)]
    downsampled_df = resampling._downsample_hot_sensors(
        make_df(spark, SENSOR_READING, hot_readings + regular_readings), MICROS_PER_HOUR
    )
    assert collect_sorted_rows(downsampled_df, "sensor_id", "measured_at") == [
        *((1, utc_time(time)) for time in ("10:01", "10:59", "12:30")),
        *((2, utc_time(time)) for time in ("10:01", "10:02", "10:03")),
    ]


def test_outage_requires_gap_strictly_longer_than_three_intervals(spark):
    times = [
        "10:00:00",
        "10:00:03",
        "10:00:06.000001",
        "10:00:06.000001",
        "2025-11-05T10:00:07",
    ]
    readings_df = make_df(
        spark, SENSOR_READING, [reading(time, None, metric=None) for time in times]
    )
    sensors_df = make_df(spark, SENSOR, [{"sensor_id": 1, "interval_seconds": 1}])
    assert collect_sorted_rows(
        detect_outages(readings_df, sensors_df), "silent_from", "silent_seconds"
    ) == [
        (utc_time("10:00:03"), 3),
        (utc_time("10:00:06.000001"), timedelta(days=2).total_seconds()),
    ]


def test_baselines_use_lower_median_of_distinct_readings(spark):
    history = [
        reading(f"10:0{n}", value) for n, value in enumerate(["1", "2", "4", "900"])
    ]
    history += [history[-1]] * 5 + [reading("10:00", sensor=2)] * 9
    baselines_df = compute_baselines(
        make_df(spark, SENSOR_READING, history), min_readings=4
    )
    assert collect_sorted_rows(baselines_df) == [(1, "power", 2, 1)]

    new_readings = [
        reading("11:00", value) for value in ("8.00", "8.01", "8.01", "-4.01")
    ]
    anomalies_df = detect_anomalies(
        make_df(spark, SENSOR_READING, new_readings), baselines_df
    )
    assert collect_sorted_rows(anomalies_df, "reading_value") == [
        (Decimal("-4.01"),),
        (Decimal("8.01"),),
    ]
