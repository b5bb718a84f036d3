"""File sink for the five ticket results, each written to a directory named after it."""

from collections.abc import Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantdesk import files
from plantdesk.operators.tickets.reports import (
    BREAKDOWN_KEYS,
    METRICS,
    REPORTS,
    RESULT_SCHEMAS,
    breakdown_sort_order,
)
from plantdesk.sinks.console import print_table
from plantdesk.sources.tables import read_output


@dataclass(frozen=True)
class ResultFolders:
    """Stores results in any ``file_format`` Spark can write. Parquet and JSON Lines are lossless.

    Reports are always written as one data file. ``single_file`` does the same for the two ticket
    lists, which sends all tickets through one task and so only suits small topics.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    single_file: bool = False

    @property
    def is_lossless(self) -> bool:
        """Whether the format round-trips all values. CSV, for one, reads empty strings as null."""
        return self.file_format in ("parquet", "orc", "json")

    def folder(self, name: str) -> str:
        return f"{self.path}/{name}"

    def export(self, results: Mapping[str, DataFrame]) -> None:
        """Overwrite the directory of each given result, leaving the others unchanged.

        The writes run concurrently because a single report would underutilize the cluster.
        """
        with ThreadPoolExecutor(len(RESULT_SCHEMAS)) as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self.spark)(self._write), name, df
                )
                for name, df in results.items()
            ]
        for future in futures:
            future.result()

    def read(self, name: str) -> DataFrame:
        return read_output(
            self.spark, self.folder(name), RESULT_SCHEMAS[name], self.file_format
        )

    def file_count(self, name: str) -> int:
        return len(files.list_children(self.spark, self.folder(name)))

    def print_reports(self) -> None:
        for name in REPORTS:
            print(name)
            print_table(self.read(name))

    def summary(self, names: Iterable[str] = RESULT_SCHEMAS) -> DataFrame:
        """Summarize results as ``(folder, item, amount)``. Ticket lists are counted by team."""
        dfs = (
            self._amounts(name).select(lit(name).alias("folder"), "*") for name in names
        )
        return reduce(DataFrame.unionByName, dfs)

    def _write(self, name: str, df: DataFrame) -> None:
        if name in BREAKDOWN_KEYS or self.single_file:
            df = df.repartition(1)
        if name in BREAKDOWN_KEYS:
            df = df.sortWithinPartitions(*breakdown_sort_order(BREAKDOWN_KEYS[name]))
        df.write.mode("overwrite").format(self.file_format).save(self.folder(name))

    def _amounts(self, name: str) -> DataFrame:
        df = self.read(name)
        if name == METRICS:
            return df.unpivot([], df.columns, "item", "amount")
        counts_df = (
            df if name in BREAKDOWN_KEYS else df.groupBy("assigned_team").count()
        )
        return counts_df.toDF("item", "amount")
