"""Date-partitioned Parquet tables that support overwriting individual partitions."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, collect_set, spark_partition_id
from pyspark.sql.types import StructType

from plantdesk import files
from plantdesk.dates import Dates, Day, is_in_dates, parse_day
from plantdesk.sources.tables import create_empty_df, read_output

log = logging.getLogger(__name__)

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_BUILT_MARKER = "_BUILT"


@dataclass(frozen=True)
class DailyTable:
    """An aggregate table partitioned by date. Concurrent writers are not supported.

    It is plain partitioned Parquet, which any engine can read.
    """

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    def read(self, dates: Dates | None = None) -> DataFrame:
        """Read the whole table, or only the ``dates`` partitions without listing other files."""
        if dates is None:
            return read_output(self.spark, self.path, self.schema)
        partition_paths = self._stored_folders(dates)
        if not partition_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*partition_paths).select(*self.schema.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self._write(df, "static")
        files.mark(self.spark, self.path, _BUILT_MARKER)

    def is_built(self) -> bool:
        """Return whether a full ``overwrite`` has completed, meaning no partition is missing."""
        return files.exists(self.spark, f"{self.path}/{_BUILT_MARKER}")

    def replace_dates(self, dates: Dates, df: DataFrame) -> None:
        """Overwrite the ``dates`` partitions with ``df``. None is replaced until all are written.

        A requested date with no rows in ``df`` is emptied. Other partitions are left unchanged.
        """
        written_dates = self._write(
            df.where(is_in_dates(self.date_column, dates)), "dynamic"
        )
        empty_df = create_empty_df(self.spark, self.schema).drop(self.date_column)
        for partition_path in self._stored_folders(set(dates) - written_dates):
            empty_df.write.mode("overwrite").parquet(partition_path)
        log.info("Replaced %d dates of %s", len(dates), self.path)

    def _stored_folders(self, dates: Dates) -> list[str]:
        requested = {f"{self.date_column}={day or _NULL_PARTITION}" for day in dates}
        existing = files.list_children(self.spark, self.path)
        return [f"{self.path}/{name}" for name in existing if name in requested]

    def _write(self, df: DataFrame, overwrite_mode: str) -> set[Day]:
        """Write one file per date, or several for a large date, and return the dates written.

        The rebalance hint splits large partitions, but also coalesces small ones into one task
        that would spend its time opening files. Repartitioning afterwards restores parallelism.
        """
        observation = Observation()
        # Wrap the date in an array because collect_set drops nulls.
        distinct_dates = collect_set(array(col(self.date_column).cast("string")))
        (
            df.select(*self.schema.names)
            .hint("rebalance", self.date_column)
            .withColumn("_piece", spark_partition_id())
            .repartition(
                self.spark.sparkContext.defaultParallelism, self.date_column, "_piece"
            )
            .drop("_piece")
            .observe(observation, distinct_dates.alias("dates"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(self.date_column)
            .parquet(self.path)
        )
        return {parse_day(date_str) for (date_str,) in observation.get["dates"]}
