"""Incremental aggregates that stay correct with arbitrarily late data.

With unbounded lateness, no watermark could evict rows from Spark's state store. The totals are
stored in the result table instead, and a batch writes each affected date partition once.

A crash during a partition overwrite can lose that partition, so each batch's totals are first
written to a small write-ahead journal. When the journal is full, the partitions it covers are
backed up and its slots are reused. An interrupted batch rebuilds its partitions from the backup
and the journal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from plantdesk import files
from plantdesk.dates import Dates, Day, collect_distinct_dates, is_in_dates
from plantdesk.operators.generic.joins import null_safe_join
from plantdesk.schemas import LONG, schema
from plantdesk.sinks.daily_table import DailyTable
from plantdesk.sources.tables import read_files

JOURNAL_BATCHES = 64


class RunningTotals:
    """An aggregate table with one row per ``keys``. The first key is the date partition column.

    ``merge`` holds the aggregate expressions that combine rows with the same key. Each row also
    stores the id of the last batch that updated it. Batch ids must be consecutive, and the latest
    batch may be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        keys: Sequence[str],
        merge: Sequence[Column],
    ):
        self.path = path
        self._spark = spark
        self._columns = columns.names
        self._keys = keys
        self._merge = merge
        self._stored = schema(columns, batch_id=LONG)
        self._table = DailyTable(spark, path, self._stored, keys[0])
        self._backup = DailyTable(
            spark, f"{path}/_recovery/backup", self._stored, keys[0]
        )
        self._journal = f"{path}/_recovery/journal"

    def read(self, dates: Dates | None = None) -> DataFrame:
        return self._table.read(dates).select(*self._columns)

    def changed_by(self, batch_id: int, dates: Dates) -> DataFrame:
        """Return the rows for ``dates`` that were last updated by ``batch_id``."""
        return (
            self._table.read(dates)
            .where(col("batch_id") == batch_id)
            .select(*self._columns)
        )

    def restore(self, totals: DataFrame, batch_id: int) -> None:
        """Reset the table and backup to ``totals``, which cover all batches up to ``batch_id``."""
        self._table.overwrite(self._numbered(totals, batch_id))
        self._backup.overwrite(self._table.read())

    def add(self, batch_totals: DataFrame, batch_id: int) -> set[Day]:
        """Merge one batch's totals into the table and return the affected dates."""
        slot = batch_id % JOURNAL_BATCHES
        entry_path = f"{self._journal}/place={slot}"
        begun_marker = f"_BEGUN_{batch_id}"
        done_marker = "_DONE"
        is_replay = files.exists(self._spark, f"{entry_path}/{begun_marker}")
        if not is_replay:
            self._numbered(batch_totals, batch_id).write.mode("overwrite").parquet(
                entry_path
            )
            files.mark(self._spark, entry_path, begun_marker)
        updates_df = read_files(self._spark, entry_path, self._stored)
        dates = collect_distinct_dates(updates_df, self._keys[0])

        if dates and not files.exists(self._spark, f"{entry_path}/{done_marker}"):
            if is_replay:
                updates_df = self._since_backup(batch_id).where(
                    is_in_dates(self._keys[0], dates)
                )
            existing_df = (self._backup if is_replay else self._table).read(dates)
            self._table.replace_dates(dates, self._added(existing_df, updates_df))
            files.mark(self._spark, entry_path, done_marker)
        if slot == JOURNAL_BATCHES - 1:
            journal_dates = collect_distinct_dates(
                self._since_backup(batch_id), self._keys[0]
            )
            if journal_dates:
                self._backup.replace_dates(
                    journal_dates, self._table.read(journal_dates)
                )
        return dates

    def _added(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Merge ``updates_df`` into ``existing_df``, re-aggregating only the affected keys."""
        matched_df, unmatched_df = (
            null_safe_join(existing_df, updates_df.select(*self._keys), self._keys, how)
            for how in ("left_semi", "left_anti")
        )
        grouped = matched_df.unionByName(updates_df).groupBy(*self._keys)
        return grouped.agg(
            *self._merge, F.max("batch_id").alias("batch_id")
        ).unionByName(unmatched_df)

    def _since_backup(self, batch_id: int) -> DataFrame:
        journal_df = read_files(self._spark, self._journal, self._stored)
        return journal_df.where(
            col("batch_id") >= batch_id - batch_id % JOURNAL_BATCHES
        )

    def _numbered(self, totals: DataFrame, batch_id: int) -> DataFrame:
        return totals.select(*self._columns, lit(batch_id).cast(LONG).alias("batch_id"))
