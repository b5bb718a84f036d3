"""Generate valid synthetic tickets for demos and load tests.

Random fields are derived by hashing the seed and row ID, so the output is deterministic
regardless of partitioning or task retries.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    get,
    lit,
    md5,
    pmod,
    regexp_replace,
    unix_micros,
    xxhash64,
)

from plantdesk.functions.times import format_time
from plantdesk.vocabulary import PRIORITIES, REQUEST_TYPES

# The subjects and client numbers that generated tickets are sampled from.
SUBJECTS = (
    "Unable to reset password",
    "Invoice discrepancy",
    "Service not working",
    "Update account information",
    "Payment method issue",
    "Feature request",
    "Bug report",
    "Account locked",
)
CLIENT_NUMBERS = range(1000, 10_000)

DEFAULT_RATE = 10


def generate_tickets(
    spark: SparkSession, count: int, seed: int, created_at: datetime
) -> DataFrame:
    """Generate ``count`` tickets, all with the creation time ``created_at``."""
    return _generate_random_tickets(
        spark.range(count), seed, col("id"), lit(created_at)
    )


def generate_ticket_stream(
    spark: SparkSession, seed: int, rate: int = DEFAULT_RATE
) -> DataFrame:
    """Generate an unbounded stream of ``rate`` tickets per second, timestamped when emitted."""
    rate_df = spark.readStream.format("rate").option("rowsPerSecond", rate).load()
    return _generate_random_tickets(rate_df, seed, col("value"), col("timestamp"))


def _generate_random_tickets(
    df: DataFrame, seed: int, row_id: Column, created_at: Column
) -> DataFrame:
    row_key = concat_ws(":", lit(seed), row_id, unix_micros(created_at))

    def random_index(name: str, size: int) -> Column:
        return pmod(xxhash64(lit(name), row_key), lit(size)).cast("int")

    def random_choice(name: str, values: tuple[str, ...]) -> Column:
        return get(lit(list(values)), random_index(name, len(values))).alias(name)

    client_number = CLIENT_NUMBERS.start + random_index(
        "client_id", len(CLIENT_NUMBERS)
    )
    return df.select(
        _format_uuid4(md5(row_key)).alias("ticket_id"),
        format_string("CLIENT_%d", client_number).alias("client_id"),
        format_time(created_at).alias("created_at"),
        random_choice("request", SUBJECTS),
        random_choice("request_type", REQUEST_TYPES),
        random_choice("priority", PRIORITIES),
    )


def _format_uuid4(hex_digits: Column) -> Column:
    """Format 32 hexadecimal digits as a UUID, setting its version and variant digits."""
    return regexp_replace(
        hex_digits, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-a$4-$5"
    )
