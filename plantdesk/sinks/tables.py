"""Sinks that overwrite the entire table on each write."""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame

from plantdesk.sources.tables import read_files


class TableSink(Protocol):
    """A directory or database table that a fact table can be loaded into."""

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""


@dataclass(frozen=True)
class ParquetTable:
    path: str

    def overwrite(self, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path)


def write_partitioned_by_status(df: DataFrame, status: Column, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` partitioned by ``status``, and read all rows back.

    Each ``status=<value>`` partition serves as a table. All are written in a single pass, so they
    always add up to the input, even if that is a topic that is still receiving messages.
    """
    writer = df.withColumn("status", status).write.option(
        "partitionOverwriteMode", "static"
    )
    writer.mode("overwrite").partitionBy("status").parquet(path)
    return read_files(df.sparkSession, path, df.schema)
