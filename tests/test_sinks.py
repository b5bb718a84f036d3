"""Tests for in-place table updates, including recovery from partial failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, xxhash64

from plantdesk import files
from plantdesk.schemas import DATE, LONG, REVENUE, STRING, schema
from plantdesk.session import settings
from plantdesk.sinks import keyed_table
from plantdesk.sinks.batches import append_batch
from plantdesk.sinks.daily_table import DailyTable
from plantdesk.sinks.keyed_table import KeyedTable
from plantdesk.streaming import totals as running_totals
from plantdesk.streaming.totals import RunningTotals
from tests.building import list_data_files, make_df, november_date
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.failing import InjectedFailure, crashing

DAILY_SCHEMA = schema(day=DATE, amount=LONG)
VERSIONED_SCHEMA = schema(key=LONG, version=LONG)
FACT_SCHEMA = schema(region=STRING, revenue=REVENUE)

FIRST = november_date(1)
SECOND = november_date(2)
THIRD = november_date(3)


def test_replace_dates_clears_target_partitions_without_rows_and_preserves_others(
    spark, out
):
    table = DailyTable(spark, out, DAILY_SCHEMA, "day")
    table.overwrite(
        make_df(spark, DAILY_SCHEMA, [(FIRST, 1), (SECOND, 2), (THIRD, 3), (None, 4)])
    )
    files_before = list_data_files(f"{out}/day={THIRD}")

    table.replace_dates(
        {FIRST, SECOND, None}, make_df(spark, DAILY_SCHEMA, [(FIRST, 10), (THIRD, 30)])
    )

    assert collect_sorted_rows(table.read()) == [(FIRST, 10), (THIRD, 3)]
    assert list_data_files(f"{out}/day={THIRD}") == files_before


def test_overwrite_splits_only_large_partitions_into_multiple_files(spark, out):
    day_column = when(col("id") < 3, SECOND).otherwise(FIRST).alias("day")
    skewed_df = spark.range(100_000, numPartitions=8).select(
        day_column, xxhash64("id").alias("amount")
    )
    table = DailyTable(spark, out, DAILY_SCHEMA, "day")
    with settings(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}):
        table.overwrite(skewed_df)

    assert (
        len(list_data_files(f"{out}/day={FIRST}"))
        > 1
        == len(list_data_files(f"{out}/day={SECOND}"))
    )
    assert table.read().count() == 100_000


@pytest.fixture
def totals(spark, out, monkeypatch) -> RunningTotals:
    monkeypatch.setattr(running_totals, "JOURNAL_BATCHES", 3)
    return RunningTotals(
        spark, out, DAILY_SCHEMA, ["day"], [F.sum("amount").alias("amount")]
    )


@pytest.mark.parametrize(
    ("crash_in", "part"), [(1, ""), (2, "/_recovery/backup"), (4, "")]
)
def test_totals_recover_from_crash_during_partition_overwrite(
    spark, out, totals, monkeypatch, crash_in, part
):
    original_write = DailyTable._write

    def truncate_partition_and_crash(table, *args):
        if table.path != out + part:
            return original_write(table, *args)
        spark.range(0).toDF("amount").write.mode("overwrite").parquet(
            f"{table.path}/day={SECOND}"
        )
        raise InjectedFailure

    for batch_id in range(5):
        batch_df = make_df(
            spark,
            DAILY_SCHEMA,
            [(SECOND, 10**batch_id), ((FIRST, THIRD)[batch_id % 2], 1)],
        )
        if batch_id == crash_in:
            with monkeypatch.context() as patch, pytest.raises(InjectedFailure):
                patch.setattr(DailyTable, "_write", truncate_partition_and_crash)
                totals.add(batch_df, batch_id)
            totals.add(batch_df, batch_id)
        totals.add(batch_df, batch_id)

    assert collect_sorted_rows(totals.read()) == [
        (FIRST, 3),
        (SECOND, 11111),
        (THIRD, 2),
    ]
    assert collect_sorted_rows(totals.changed_by(4, [FIRST, THIRD])) == [(FIRST, 3)]


def test_batch_writes_affected_partition_once_and_preserves_others(
    spark, out, totals, monkeypatch
):
    totals.restore(make_df(spark, DAILY_SCHEMA, [(FIRST, 1), (SECOND, 2)]), 0)
    files_before = list_data_files(f"{out}/day={SECOND}")
    written_rows = []
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        original_write(writer, path)
        written_rows.extend(
            collect_sorted_rows(
                spark.read.parquet(path).where(col("day") == FIRST), "amount"
            )
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    totals.add(make_df(spark, DAILY_SCHEMA, [(FIRST, 10)]), 1)
    assert (
        written_rows == [(10,), (11,)]
        and list_data_files(f"{out}/day={SECOND}") == files_before
    )


def test_append_batch_writes_one_file_per_small_partition(spark, out):
    batch_df = spark.range(100, numPartitions=8).withColumn("day", col("id") % 2)
    append_batch(batch_df, out, 0, ["day"])
    assert len(list_data_files(out)) == 2


@pytest.fixture
def keyed(spark, out) -> KeyedTable:
    def get_latest_versions(df):
        return df.groupBy("key").agg(F.max("version").alias("version"))

    return KeyedTable(spark, out, VERSIONED_SCHEMA, get_latest_versions)


def test_small_merge_does_not_rewrite_large_snapshot_until_compaction(
    spark, out, keyed
):
    keyed.merge(
        spark.range(20_000).select(col("id").alias("key"), col("id").alias("version"))
    )
    snapshot_files = list_data_files(out)

    keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(-1, 0), (0, 9), (1, 0)]))

    assert (
        snapshot_files.items() < list_data_files(out).items()
        and len(files.list_children(spark, out)) == 1
    )
    assert collect_sorted_rows(keyed.read().where("key < 2")) == [
        (-1, 0),
        (0, 9),
        (1, 1),
    ]

    for _ in range(2):
        keyed.fold()
    _, latest_snapshot = files.list_children(spark, out)
    assert_results_equal(spark.read.parquet(f"{out}/{latest_snapshot}"), keyed.read())
    assert collect_sorted_rows(keyed.read().where("key < 2")) == [
        (-1, 0),
        (0, 9),
        (1, 1),
    ]


def test_separate_runs_retain_two_snapshots_and_preserve_unrelated_files(
    spark, out, keyed
):
    Path(out, "notes.txt").write_text("not the table's")
    for version in range(5):
        table = KeyedTable(spark, out, VERSIONED_SCHEMA, keyed._resolve)
        table.merge(make_df(spark, VERSIONED_SCHEMA, [(1, version)] * 3))

    assert files.list_children(spark, out) == ["notes.txt", "snapshot-0", "snapshot-1"]
    assert collect_sorted_rows(keyed.read()) == [(1, 4)]
    assert (
        sum(pq.read_metadata(f"{out}/{name}").num_rows for name in list_data_files(out))
        == 3
    )


def test_uncommitted_snapshot_is_never_read(spark, out, keyed):
    keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(1, 0), (2, 0)]))
    with crashing(keyed_table.files, "mark"):
        keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(1, 5)]))
    next(Path(out).glob("snapshot-1/part-*")).write_bytes(b"cut off")

    assert collect_sorted_rows(keyed.read()) == [(1, 5), (2, 0)]
    keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(1, 5)]))
    assert collect_sorted_rows(keyed.read()) == [(1, 5), (2, 0)]


def test_large_merge_preserves_pending_changes_and_can_be_retried_after_crash(
    spark, out, keyed
):
    keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(key, 0) for key in range(20_000)]))
    keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(-1, 9), (0, 9)]), key_count=2)
    assert files.list_children(spark, out) == ["snapshot-0"]

    large_batch_df = make_df(
        spark, VERSIONED_SCHEMA, [(key, 1) for key in (None, *range(10_000))]
    )
    with crashing(keyed_table.files, "mark"):
        keyed.merge(large_batch_df, key_count=10_000)
    assert collect_sorted_rows(keyed.read())[:3] == [(-1, 9), (0, 9), (1, 0)]

    keyed.merge(large_batch_df, key_count=10_000)
    assert collect_sorted_rows(keyed.read())[:4] == [(None, 1), (-1, 9), (0, 9), (1, 1)]
    assert spark.read.parquet(f"{out}/snapshot-1").count() == 20_002


def test_merge_supports_snapshot_without_row_count_metadata(spark, out, keyed):
    spark.range(20_000).selectExpr("id AS key", "id AS version").write.parquet(
        f"{out}/snapshot-0"
    )
    files.mark(spark, f"{out}/snapshot-0/_complete", "0")
    keyed.merge(make_df(spark, VERSIONED_SCHEMA, [(0, 9)]), key_count=1)

    assert files.list_children(spark, out) == ["snapshot-0"]
    assert collect_sorted_rows(keyed.read().where("key < 2")) == [(0, 9), (1, 1)]
