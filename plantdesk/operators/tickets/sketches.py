"""Approximate distinct counts and frequent items using bounded-size sketches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_sub,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
    struct,
    weekday,
    when,
    xxhash64,
)

from plantdesk.functions.times import utc_date
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.schemas import BINARY, DATE, LONG, schema
from plantdesk.workspace import materialise

DAILY_SKETCH = schema(
    message_date=DATE, message_count=LONG, clients=BINARY, tickets=BINARY
)

# 2 ** 14 registers give a standard error of 0.8% in at most 16 KB.
HLL_PRECISION = 14

# Top-k sketches are merged across this many shards to avoid a single-task bottleneck.
SKETCH_SHARDS = 256


def build_daily_sketches(messages: DataFrame) -> DataFrame:
    """Count messages and build HyperLogLog sketches of client and ticket ids per send date."""

    def build_sketch(name: str) -> Column:
        # The sketch ignores empty strings, so hash values first to make sure they are counted.
        hashed = when(col(name).isNotNull(), xxhash64(name))
        return hll_sketch_agg(hashed, HLL_PRECISION)

    return (
        decode_tickets(messages, ["ticket_id", "client_id"])
        .groupBy(utc_date("msg_timestamp").alias("message_date"))
        .agg(
            count("*").alias("message_count"),
            build_sketch("client_id").alias("clients"),
            build_sketch("ticket_id").alias("tickets"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge ``build_daily_sketches`` output into daily, weekly and overall distinct estimates.

    Weeks start on Monday.
    """
    day = col("message_date")
    starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("message_count").alias("message_count"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("clients_estimate"),
            hll_sketch_estimate(hll_union_agg("tickets")).alias("tickets_estimate"),
        )
    )


def find_frequent_requests(
    tickets: DataFrame, min_share: float = 0.01, max_error: float = 0.0025
) -> DataFrame:
    """Find all request texts with a share of at least ``min_share``, and possibly some just below.

    Counts are accurate to within ``max_error`` of the total request count. Half of that error
    budget goes to the Misra-Gries sketch, whose error is 3.5 * rows / tracked items. The other half
    covers truncating each shard to its top k, since an item below rank k has under 1/k of the rows.
    """
    top_k = int(2 / max_error) + 1
    max_tracked = int(7 / max_error) + 1
    shards = materialise(
        tickets.where(col("request").isNotNull())
        .groupBy(spark_partition_id() % SKETCH_SHARDS)
        .agg(
            count("*").alias("requests"),
            expr(f"approx_top_k(request, {top_k}, {max_tracked})").alias("top"),
        )
        .select("requests", "top"),
        "request-sketches",
    )
    return (
        shards.select(inline("top"))
        .groupBy(col("item").alias("request"))
        .agg(F.sum("count").alias("count_estimate"))
        .withColumn("total_requests", shards.agg(F.sum("requests")).scalar())
        .where(col("count_estimate") >= col("total_requests") * (min_share - max_error))
    )
