"""Tables with one row per key, supporting upserts whose cost scales with the change volume."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from plantdesk import files
from plantdesk.sources.tables import create_empty_df, read_files, read_output

log = logging.getLogger(__name__)

# Compact once the change log reaches this fraction of the snapshot size, or this many more files.
COMPACTION_RATIO = 0.25
COMPACTION_EXTRA_FILES = 1000


class KeyedTable:
    """A single-writer, merge-on-read table made of a Parquet snapshot and a change log.

    Updated keys are spread across the table, so rewriting it on every merge would not scale.
    Changes are appended instead, and compacted into a new snapshot once they reach a threshold.
    Snapshots alternate between two directories, so the previous one stays available to readers.

    ``resolve`` deduplicates to one row per key. It must be commutative, associative and
    idempotent, which makes an interrupted merge safe to retry.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        resolve: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self._resolve = resolve

    def exists(self) -> bool:
        return self._current() is not None

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        version = self._current()
        if version is None:
            return create_empty_df(self.spark, self.schema)
        df = self._stored(version)
        return (
            self._resolved(df)
            if files.exists(self.spark, self._changes(version))
            else df
        )

    def merge(self, df: DataFrame, key_count: int | None = None) -> None:
        """Upsert ``df`` into the table, creating the table on the first merge.

        ``key_count`` is the approximate number of keys in ``df``. If it reaches the compaction
        threshold, the rows go directly into a new snapshot, bypassing the change log.
        """
        version = self._current()
        if version is None:
            self._write_snapshot(self._resolved(df), 0)
            return
        if key_count and self._is_worth_a_fold(version, key_count):
            merged_df = self._stored(version).unionByName(df.select(*self.schema.names))
            self._write_snapshot(self._resolved(merged_df), version + 1)
            return
        snapshot_path = self._snapshot(version)
        changes_path = self._changes(version)
        self._resolved(df).write.mode("append").parquet(changes_path)
        snapshot_size = files.size(self.spark, snapshot_path)
        changes_size = files.size(self.spark, changes_path)
        if (
            changes_size.bytes >= snapshot_size.bytes * COMPACTION_RATIO
            or changes_size.files >= snapshot_size.files + COMPACTION_EXTRA_FILES
        ):
            self.fold()

    def fold(self) -> None:
        """Compact any pending changes into a new snapshot, which can be read without a shuffle."""
        version = self._current()
        if version is not None and files.exists(self.spark, self._changes(version)):
            self._write_snapshot(self.read(), version + 1)

    def _resolved(self, df: DataFrame) -> DataFrame:
        return self._resolve(df.select(*self.schema.names)).select(*self.schema.names)

    def _stored(self, version: int) -> DataFrame:
        """Return the union of a snapshot and its change log, before deduplication."""
        df = read_files(self.spark, self._snapshot(version), self.schema)
        return df.unionByName(
            read_output(self.spark, self._changes(version), self.schema)
        )

    def _is_worth_a_fold(self, version: int, key_count: int) -> bool:
        """Return whether ``key_count`` warrants compaction; False if no row count was recorded."""
        row_count = files.get_max_file_number(
            self.spark, f"{self._snapshot(version)}/_row_count"
        )
        return (
            row_count >= 0 and key_count >= (row_count + key_count) * COMPACTION_RATIO
        )

    def _current(self) -> int | None:
        """Return the version of the latest complete snapshot, or None if there is none."""
        marker_dirs = (f"{self._snapshot(slot)}/_complete" for slot in (0, 1))
        version = max(
            files.get_max_file_number(self.spark, path) for path in marker_dirs
        )
        return version if version >= 0 else None

    def _snapshot(self, version: int) -> str:
        return f"{self.path}/snapshot-{version % 2}"

    def _changes(self, version: int) -> str:
        return f"{self._snapshot(version)}/_since/changes"

    def _write_snapshot(self, df: DataFrame, version: int) -> None:
        path = self._snapshot(version)
        observation = Observation()
        df.observe(observation, count("*").alias("rows")).write.mode(
            "overwrite"
        ).parquet(path)
        files.mark(self.spark, f"{path}/_row_count", str(observation.get["rows"]))
        files.mark(self.spark, f"{path}/_complete", str(version))
        log.info("The current snapshot is now %s", path)
