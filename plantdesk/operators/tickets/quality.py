"""Ticket data quality checks: rule validation, duplicate detection and reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    least,
    lit,
    struct,
    when,
)

from plantdesk.functions import payloads
from plantdesk.functions.tickets import (
    violated_rules,
    content_digest,
    field_rules,
    has_id,
    reject_reason,
)
from plantdesk.functions.times import format_run_time, utc_date
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.tickets.messages import decode_tickets
from plantdesk.schemas import TICKET_FIELDS
from plantdesk.workspace import materialise


def fill_created_at(tickets: DataFrame, run_time: datetime) -> DataFrame:
    """Fill null ``created_at`` values with ``run_time``. Empty strings are left unchanged."""
    return tickets.withColumn(
        "created_at", coalesce("created_at", lit(format_run_time(run_time)))
    )


def with_reject_reason(tickets: DataFrame) -> DataFrame:
    """Add ``reject_reason``, checking type before priority. It is null if both are valid."""
    return tickets.withColumn("reject_reason", reject_reason())


def with_violations(tickets: DataFrame) -> DataFrame:
    """Add ``violations``, listing every rule the row fails, including id uniqueness."""
    ids = (
        tickets.where(has_id())
        .groupBy("ticket_id")
        .agg((count("*") > 1).alias("is_duplicate"))
    )
    # Materialising gives a known size, so a small set is broadcast and ticket text is not shuffled.
    duplicate_ids = materialise(ids.where("is_duplicate"), "repeated-ids")
    return lookup_join(tickets, duplicate_ids, "ticket_id").select(
        *tickets.columns, violated_rules(col("is_duplicate")).alias("violations")
    )


def compute_daily_field_quality(messages: DataFrame) -> DataFrame:
    """Count null and invalid values per day and field, and compute the share that is valid."""
    field_stats = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("message_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_if(col(name).isNotNull() & ~rule).alias("invalid_count"),
        )
        for name, rule in field_rules().items()
    ]
    valid_count = col("message_count") - col("null_count") - col("invalid_count")
    return (
        decode_tickets(messages)
        .groupBy(utc_date("msg_timestamp").alias("message_date"))
        .agg(array(*field_stats).alias("fields"))
        .select("message_date", inline("fields"))
        .withColumn("valid_share", valid_count / col("message_count"))
    )


def find_redeliveries(messages: DataFrame) -> DataFrame:
    """Find ids sent more than once. A ``version_count`` above 1 means their content differs."""
    version = content_digest().alias("version")
    tickets_with_id = decode_tickets(messages).where(has_id())
    deliveries = materialise(
        tickets_with_id.select("ticket_id", version, "msg_partition", "msg_timestamp"),
        "sends",
    )
    # Two distinct counts shuffle each row three times, so compute them only for duplicate ids.
    duplicate_ids = deliveries.groupBy("ticket_id").count().where(col("count") > 1)
    return (
        lookup_join(
            deliveries, materialise(duplicate_ids, "repeated-ids"), "ticket_id", "inner"
        )
        .groupBy("ticket_id")
        .agg(
            count("*").alias("message_count"),
            count_distinct("version").alias("version_count"),
            count_distinct("msg_partition").alias("partition_count"),
            F.min("msg_timestamp").alias("first_sent_at"),
            F.max("msg_timestamp").alias("last_sent_at"),
        )
    )


def reconcile(records: DataFrame, messages: DataFrame) -> DataFrame:
    """Check whether the stored table and the topic hold the same set of versions per ticket id."""

    def select_versions(tickets: DataFrame, is_stored: bool) -> DataFrame:
        return tickets.where(has_id()).select(
            "ticket_id",
            content_digest().alias("version"),
            lit(is_stored).alias("is_stored"),
        )

    version_counts = (
        select_versions(records, True)
        .unionByName(select_versions(decode_tickets(messages), False))
        .groupBy("ticket_id", "version")
        .agg(
            count_if("is_stored").alias("stored"),
            count_if(~col("is_stored")).alias("sent"),
        )
    )
    match_status = (
        when(F.sum("sent") == 0, "only_stored")
        .when(F.sum("stored") == 0, "only_topic")
        .when(F.min(least("stored", "sent")) > 0, "same")
        .otherwise("different")
    )
    return version_counts.groupBy("ticket_id").agg(
        F.sum("stored").alias("record_count"),
        F.sum("sent").alias("message_count"),
        match_status.alias("match_status"),
    )


def summarise_payload_keys(messages: DataFrame) -> DataFrame:
    """Count the decodable payloads containing each top-level key, with first/last seen times."""
    # JSON keys are never null, so a null sentinel key counts all payloads in the same pass.
    keys = array_append(
        payloads.get_json_keys(col("msg_value")), lit(None).cast("string")
    )
    key_stats = materialise(
        decode_tickets(messages, [])
        .where("is_decodable")
        .select(explode(keys).alias("payload_key"), "msg_timestamp")
        .groupBy("payload_key")
        .agg(
            count("*").alias("message_count"),
            F.min("msg_timestamp").alias("first_seen_at"),
            F.max("msg_timestamp").alias("last_seen_at"),
        ),
        "payload-keys",
    )
    key = col("payload_key")
    decodable_count = key_stats.where(key.isNull()).select("message_count").scalar()
    return key_stats.where(key.isNotNull()).select(
        key,
        key.isin(*TICKET_FIELDS).alias("in_schema"),
        "message_count",
        (col("message_count") / decodable_count).alias("message_share"),
        "first_seen_at",
        "last_seen_at",
    )
