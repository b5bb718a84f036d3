"""Batch and streaming readers for file-based tables with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from plantdesk import files, schemas

TABLE_SCHEMAS = {
    "ticket_records": schemas.TICKET,
    "ticket_messages": schemas.MESSAGE,
    "offset_commits": schemas.OFFSET_COMMIT,
    "sensor_readings": schemas.SENSOR_READING,
    "sensor_messages": schemas.MESSAGE,
    "sensor_registry": schemas.SENSOR,
    "erp_orders": schemas.ORDER,
    "erp_order_deltas": schemas.ORDER_DELTA,
    "erp_order_lines": schemas.ORDER_LINE,
    "crm_accounts": schemas.ACCOUNT,
    "erp_products": schemas.PRODUCT,
}

# Maximum files per micro-batch, which keeps batches bounded when processing a backlog.
FILES_PER_BATCH = 1000
# By default, Spark silently skips new files dated more than a week before the newest one.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of ``<name>.parquet`` in ``data_dir``, either a file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in ``TABLE_SCHEMAS`` from ``data_dir``. Raise if it is missing."""
    return read_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_files(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read exactly the columns in ``schema``, in order, regardless of the partition layout."""
    return read_partitioned(spark, path, schema, file_format).select(*schema.names)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read the columns in ``schema`` plus any partition columns, allowing partition pruning."""
    return spark.read.schema(schema).format(file_format).load(path)


def read_output(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Like ``read_files``, but return an empty DataFrame if ``path`` does not exist."""
    if files.exists(spark, path):
        return read_files(spark, path, schema, file_format)
    return create_empty_df(spark, schema)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path`` recursively, oldest first."""
    reader = spark.readStream.options(
        recursiveFileLookup=True,
        maxFilesPerTrigger=files_per_batch,
        maxFileAge=_MAX_FILE_AGE,
    )
    return reader.schema(schema).parquet(path)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)
