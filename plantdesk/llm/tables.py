"""Read corpus tables and define the held-out document split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from plantdesk.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out(key: str = "doc_id") -> Column:
    """Flag a deterministic 25% of documents as held out for evaluation, never for training."""
    bucket = crc32(col(key).cast("string")) % 4
    return bucket.eqNullSafe(2).alias("held_out")
