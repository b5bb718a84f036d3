"""Idempotent batch appends."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def append_batch(
    df: DataFrame,
    path: str,
    batch_id: int,
    partition_by: Sequence[str] = (),
    file_format: str = "parquet",
) -> None:
    """Append a batch partitioned by ``batch_id``, so a replay overwrites only its own partitions.

    Rebalances on ``partition_by``: small partitions get one file, and large ones are split by size.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    (
        df.withColumn("batch_id", lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by, "batch_id")
        .format(file_format)
        .save(path)
    )
