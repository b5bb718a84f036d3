"""Builders for small test inputs. All tickets, readings and orders are synthetic."""

import json
import os
import time
import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[Mapping | Sequence]


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp as UTC. The date defaults to 2025-11-03."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-11-03T{text}"
    ).replace(tzinfo=UTC)


def november_date(day: int) -> date:
    return date(2025, 11, day)


def ticket_id(number: int) -> str:
    return str(uuid.UUID(int=0xABCDEF << 64 | number))


def ticket(number: int = 1, **changes) -> dict:
    defaults = {
        "ticket_id": ticket_id(number),
        "client_id": "CLIENT_1000",
        "created_at": "2025-11-03T10:00:00",
        "request": "The pump leaks",
        "request_type": "technical",
        "priority": "low",
    }
    return defaults | changes


def make_message(
    offset: int, payload: dict | bytes | None, partition: int = 0, sent="10:00"
) -> dict:
    return {
        "msg_offset": offset,
        "msg_partition": partition,
        "topic": "client_tickets",
        "msg_value": (
            json.dumps(payload).encode() if isinstance(payload, dict) else payload
        ),
        "msg_timestamp": utc_time(sent) if isinstance(sent, str) else sent,
        "timestamp_type": 0,
    }


def messages(*payloads: dict | bytes | None, first_offset: int = 0) -> list[dict]:
    return [
        make_message(offset, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


def reading(
    measured: str, value="1.00", sensor=1, metric="power", received: str = ""
) -> tuple:
    return (
        sensor,
        metric,
        utc_time(measured),
        value and Decimal(value),
        utc_time(received or measured),
    )


def order(
    number: int, version: int, day: date | None = november_date(3), status="open"
) -> dict:
    return {
        "order_id": number,
        "client_id": "CLIENT_1000",
        "order_date": day,
        "order_status": status,
        "modified_at": utc_time("10:00"),
        "row_version": version,
    }


def delta(
    kind: str, number: int, version: int, delivered="2025-11-18T01:00", **state
) -> dict:
    return order(number, version, **state) | {
        "change_type": kind,
        "delivered_at": utc_time(delivered),
    }


def make_arrow_table(schema: StructType, rows: Rows) -> pa.Table:
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows along with an accumulator that counts how many Spark has computed."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def add_parquet_file(directory: str | Path, schema: StructType, rows: Rows) -> str:
    """Add a Parquet file with a later mtime than the existing files and return the directory."""
    Path(directory).mkdir(parents=True, exist_ok=True)
    file_index = len(os.listdir(directory))
    path = Path(directory, f"part-{file_index:05d}.parquet")
    pq.write_table(make_arrow_table(schema, rows), path)
    os.utime(path, (time.time(), time.time() - 1000 + file_index))
    return str(directory)


def list_data_files(directory: str) -> dict[str, int]:
    """Map the relative path of each data file under ``directory`` to its modification time."""
    paths = Path(directory).rglob("part-*")
    return {str(path.relative_to(directory)): path.stat().st_mtime_ns for path in paths}
