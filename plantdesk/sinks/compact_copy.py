"""A compacted copy of an archive, with a few large files per date partition."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    monotonically_increasing_id,
    unix_micros,
)
from pyspark.sql.types import StructType

from plantdesk import files
from plantdesk.dates import Dates, Day, is_in_dates, parse_day
from plantdesk.sources.tables import read_partitioned

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 256 * 1024 * 1024


@dataclass(frozen=True)
class DatePartitionSize:
    rows: int
    bytes: float
    # Latest file modification time in the partition, in microseconds since the epoch.
    newest_file: int


def measure_date_partitions(
    df: DataFrame, date_column: str
) -> dict[Day, DatePartitionSize]:
    """Return each date's size in a file scan, prorating multi-date files by row count."""
    per_file = df.groupBy(
        date_column, "_metadata.file_path", "_metadata.file_size"
    ).agg(
        count("*").alias("count"),
        unix_micros(F.max("_metadata.file_modification_time")).alias("written_at"),
    )
    prorated_bytes = expr(
        "file_size * count / sum(count) OVER (PARTITION BY file_path)"
    )
    per_date = per_file.withColumn("bytes", prorated_bytes).groupBy(
        col(date_column).cast("string")
    )
    totals = per_date.agg(F.sum("count"), F.sum("bytes"), F.max("written_at")).collect()
    return {parse_day(date_str): DatePartitionSize(*size) for date_str, *size in totals}


@dataclass(frozen=True)
class CompactedCopy:
    """An archive copy in files of about ``target_bytes``. Dates under twice that get one file."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str
    target_bytes: int = TARGET_FILE_BYTES

    def refuse_overlap(self, archive_path: str) -> None:
        if files.paths_overlap(self.spark, archive_path, self.path):
            raise ValueError(
                "the compact copy must lie outside the archive, which never changes"
            )

    def scan(self) -> DataFrame:
        return read_partitioned(self.spark, self.path, self.schema)

    def sizes(self, dates: Dates) -> dict[Day, DatePartitionSize]:
        if not files.exists(self.spark, self.path):
            return {}
        return measure_date_partitions(
            self.scan().where(is_in_dates(self.date_column, dates)), self.date_column
        )

    def write(
        self,
        df: DataFrame,
        source_sizes: Mapping[Day, DatePartitionSize],
        *,
        whole: bool = False,
    ) -> None:
        """Overwrite the date partitions in ``source_sizes``, or the entire copy if ``whole``.

        ``source_sizes`` are measured on the archive, where small files can greatly inflate them.
        A partition that ends up with too many files is rewritten based on its compacted size.
        Raises ``RuntimeError`` if the written row counts do not match the archive's.
        """
        file_counts = {day: self._files_for(size) for day, size in source_sizes.items()}
        while True:
            pending = df.where(is_in_dates(self.date_column, file_counts)).select(
                *self.schema.names
            )
            (
                self._one_task_per_file(pending, file_counts)
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static" if whole else "dynamic")
                .partitionBy(self.date_column)
                .parquet(self.path)
            )
            written_sizes, whole = self.sizes(file_counts), False
            written_row_counts = {day: size.rows for day, size in written_sizes.items()}
            if written_row_counts != {
                day: source_sizes[day].rows for day in file_counts
            }:
                raise RuntimeError(
                    f"the row counts of {self.path} differ from the archive's"
                )
            target_file_counts = {
                day: self._files_for(size) for day, size in written_sizes.items()
            }
            file_counts = {
                day: n
                for day, n in target_file_counts.items()
                if n <= 0.8 * file_counts[day]
            }
            if not file_counts:
                log.info("Compacted %d dates into %s", len(source_sizes), self.path)
                return

    def _files_for(self, size: DatePartitionSize) -> int:
        return max(min(int(size.bytes // self.target_bytes), size.rows), 1)

    def _one_task_per_file(
        self, df: DataFrame, file_counts: Mapping[Day, int]
    ) -> DataFrame:
        """Repartition each date's rows round-robin across its own range of tasks, one per file."""
        counts = list(file_counts.values())
        if not counts:
            return df
        task_ranges = {
            "day": pa.array([day and str(day) for day in file_counts], pa.string()),
            "tasks": counts,
            "last_task": [end - 1 for end in accumulate(counts)],
        }
        # The lookup has only one row per date, so it is small enough to broadcast.
        task_lookup = broadcast(self.spark.createDataFrame(pa.table(task_ranges)))
        partition_id = col("last_task") - monotonically_increasing_id() % col("tasks")
        return (
            df.join(
                task_lookup, col(self.date_column).eqNullSafe(col("day").cast("date"))
            )
            .select(*df.columns, partition_id.cast("int").alias("task"))
            .repartitionById(sum(counts), "task")
            .drop("task")
        )
