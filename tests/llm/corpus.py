"""Helpers for small synthetic corpora and the edge cases that every operator must handle."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plantdesk.llm import queries

DOCUMENT = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "basis bucket component_id count directory fingerprint host id ids key label lang_pred length "
    "lot node outcome queue rank response row rule score shard size slice spans start token vector"
).split()


def table(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = DOCUMENT
) -> DataFrame:
    """Create a DataFrame from tuples, padding short rows with nulls."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in rows.columns}
    )


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def capture_plan(rows: DataFrame, capsys) -> str:
    rows.explain()
    return capsys.readouterr().out


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(queries.read_reference_sql(query_name)).to_arrow_table()
