"""Topic health metrics: delivery latency, offset gaps and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    lag,
    lit,
    max_by,
    min_by,
    octet_length,
    shiftleft,
    shiftright,
    struct,
    unix_micros,
    when,
    zeroifnull,
)

from plantdesk.functions.columns import total
from plantdesk.functions.times import MICROS_PER_MINUTE, micros_between, utc_date
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.generic.neighbours import cumulative_aggregate, with_neighbour
from plantdesk.operators.generic.ranking import (
    summarise_by_group_size,
    cumulative_histogram,
    exact_percentile,
)
from plantdesk.operators.tickets.clients import filter_dated_tickets
from plantdesk.operators.tickets.messages import SEND_ORDER, decode_tickets
from plantdesk.workspace import materialise

LATE_THRESHOLD = 10 * MICROS_PER_MINUTE

# Each task sorts at most 2 ** _BLOCK_BITS consecutive offsets of a topic partition.
_BLOCK_BITS = 14
# Commits are sorted in blocks of 2 ** _COMMIT_BITS microseconds (about an hour).
_COMMIT_BITS = 32


def compute_daily_delivery_delay(messages: DataFrame) -> DataFrame:
    """Compute exact percentiles of the delay from ticket creation to send time, per send date."""
    message_date = utc_date("msg_timestamp").alias("message_date")
    delay = micros_between("created", "msg_timestamp").alias("delay")
    dated_tickets = filter_dated_tickets(decode_tickets(messages, ["created_at"]))
    delays = dated_tickets.groupBy(message_date, delay).agg(count("*").alias("rows"))
    return summarise_by_group_size(delays, ["message_date"], _summarise_delays)


def _summarise_delays(delays: DataFrame, is_large: bool) -> DataFrame:
    return (
        cumulative_histogram(delays, ["message_date"], "delay", in_slices=is_large)
        .groupBy("message_date")
        .agg(
            F.sum("rows").alias("message_count"),
            total(when(col("delay") > LATE_THRESHOLD, col("rows"))).alias("late_count"),
            exact_percentile("delay", 50).alias("median_delay_micros"),
            exact_percentile("delay", 99).alias("p99_delay_micros"),
            F.max("delay").alias("max_delay_micros"),
        )
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Report the size, offset gaps and out-of-order timestamps of each topic partition.

    Each message starts as a single-offset run. Runs are merged into offset blocks, then blocks
    into partitions, so no task has to sort all the messages in a partition.
    """
    runs = messages.select(
        "msg_partition",
        shiftright("msg_offset", _BLOCK_BITS).alias("block"),
        lit(1).alias("message_count"),
        octet_length("msg_value").alias("payload_bytes"),
        *(col("msg_offset").alias(name) for name in ("first_offset", "last_offset")),
        *(col("msg_timestamp").alias(name) for name in ("first_sent", "last_sent")),
        *(lit(0).alias(name) for name in ("gap_count", "backward_count")),
    )
    partitions = _merge_runs(
        _merge_runs(runs, ["msg_partition", "block"]), ["msg_partition"]
    )
    missing_offsets = (
        col("last_offset") - col("first_offset") - col("message_count") + 1
    )
    return partitions.select(
        "msg_partition",
        "message_count",
        "payload_bytes",
        "first_offset",
        "last_offset",
        "gap_count",
        missing_offsets.alias("missing_offsets"),
        "backward_count",
    )


def _merge_runs(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge runs by ``keys``, counting offset gaps and out-of-order timestamps between runs."""
    offset_window = Window.partitionBy(*keys).orderBy("first_offset")
    boundary_flags = {
        "follows_gap": col("first_offset") > lag("last_offset").over(offset_window) + 1,
        "steps_back": col("first_sent") < lag("last_sent").over(offset_window),
    }
    return (
        runs.withColumns(boundary_flags)
        .groupBy(*keys)
        .agg(
            F.sum("message_count").alias("message_count"),
            total("payload_bytes").alias("payload_bytes"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
            min_by("first_sent", "first_offset").alias("first_sent"),
            max_by("last_sent", "last_offset").alias("last_sent"),
            (F.sum("gap_count") + count_if("follows_gap")).alias("gap_count"),
            (F.sum("backward_count") + count_if("steps_back")).alias("backward_count"),
        )
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, even if it is a rewind."""
    latest = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("consumer_group", "msg_partition").agg(
        latest["next_offset"].alias("next_offset"),
        latest["committed_at"].alias("committed_at"),
    )


def detect_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that lowered a group's offset in a partition, with the old and new offsets."""
    consumer_keys = ["consumer_group", "msg_partition"]
    offsets = (
        commits.groupBy(*consumer_keys, "committed_at")
        .agg(F.max("next_offset").alias("next_offset"))
        .withColumn("micros", unix_micros("committed_at"))
    )
    before = col("neighbour.next_offset")
    after = col("next_offset")
    rewinds = with_neighbour(
        offsets,
        consumer_keys,
        "micros",
        [after],
        block_bits=_COMMIT_BITS,
        keep=after < before,
    )
    return rewinds.select(
        *consumer_keys,
        col("committed_at").alias("rewound_at"),
        before.alias("from_offset"),
        after.alias("to_offset"),
    )


def compute_consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the unread count and oldest unread timestamp per consumer group and partition.

    Messages are pre-aggregated by offset block, except in blocks that contain a committed offset.
    Each group's lag comes from a running total taken from the end of the partition, which avoids
    processing every message once per group.
    """

    def block_start(offset_col: str) -> Column:
        return shiftleft(shiftright(offset_col, _BLOCK_BITS), _BLOCK_BITS).alias(
            "block"
        )

    offsets = materialise(get_latest_commits(commits), "positions")
    splits = offsets.select(
        "msg_partition", block_start("next_offset"), lit(True).alias("is_cut")
    )
    range_start = when(col("is_cut"), col("msg_offset")).otherwise(col("block"))
    messages_with_block = messages.select(*SEND_ORDER, block_start("msg_offset"))
    offset_ranges = materialise(
        lookup_join(messages_with_block, splits.distinct(), ["msg_partition", "block"])
        .groupBy("msg_partition", range_start.alias("next_offset"))
        .agg(count("*").alias("messages"), F.min("msg_timestamp").alias("oldest")),
        "stretches",
    )
    consumers = (
        offsets.select("consumer_group")
        .distinct()
        .withColumn(
            "partitions", offset_ranges.agg(collect_set("msg_partition")).scalar()
        )
        .select("consumer_group", explode("partitions").alias("msg_partition"))
        .join(offsets, ["consumer_group", "msg_partition"], "left")
    )
    # Sort by descending offset. A group with no commit sorts last, so every range counts as unread.
    sort_key = coalesce(bitwise_not("next_offset"), lit(2**63 - 1))
    rows = materialise(consumers, "readers").unionByName(
        offset_ranges, allowMissingColumns=True
    )
    rows = rows.withColumn("place", sort_key)
    aggs = {"messages": F.sum, "oldest": F.min}
    return (
        cumulative_aggregate(
            rows, ["msg_partition"], "place", aggs, block_bits=_BLOCK_BITS + 4
        )
        .where(col("consumer_group").isNotNull())
        .select(
            "consumer_group",
            "msg_partition",
            "next_offset",
            zeroifnull("messages").alias("unread_count"),
            col("oldest").alias("oldest_unread_at"),
        )
    )
