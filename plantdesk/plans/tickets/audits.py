"""Audits of ticket data quality and topic health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from plantdesk.operators.tickets import delivery, quality, repairs
from plantdesk.sources.tables import read_table, read_tables


def ticket_field_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every stored ticket with the field validation rules it violates.

    ``violations`` is empty for a valid ticket. Every row with a duplicate id is flagged.
    """
    return quality.with_violations(read_table(spark, data_dir, "ticket_records"))


def mend_ticket_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair stored tickets that fail validation due to case, whitespace or timestamp format.

    Returns only the modified tickets, with their repaired fields and remaining violations.
    """
    return repairs.repair_tickets(read_table(spark, data_dir, "ticket_records"))


def ticket_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages with missing or invalid values per day and ticket field.

    Messages are grouped by send date. An undecodable message counts as missing all six fields.
    """
    return quality.compute_daily_field_quality(
        read_table(spark, data_dir, "ticket_messages")
    )


def ticket_redelivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find redelivered ticket ids, distinguishing identical retries from conflicting duplicates.

    Duplicates are compared on decoded fields, so JSON formatting differences are ignored.
    """
    return quality.find_redeliveries(read_table(spark, data_dir, "ticket_messages"))


def reconcile_tickets_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored tickets against the topic by ticket id.

    ``match_status`` is ``only_stored``, ``only_topic``, ``same`` or ``different``. Exact duplicates
    on either side increase the counts but do not affect the status.
    """
    return quality.reconcile(
        *read_tables(spark, data_dir, "ticket_records", "ticket_messages")
    )


def ticket_payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the JSON keys sent by producers, including keys that are not in the schema.

    Returns one row per top-level key. Shares are relative to the number of decodable messages.
    """
    return quality.summarise_payload_keys(
        read_table(spark, data_dir, "ticket_messages")
    )


def ticket_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily latency of ticket delivery to the topic, to help choose a watermark.

    The percentiles are exact, and a delay of over ten minutes counts as late.
    """
    return delivery.compute_daily_delivery_delay(
        read_table(spark, data_dir, "ticket_messages")
    )


def topic_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew, offset gaps and out-of-order timestamps for each partition of both topics.

    Each message is compared with the previous one in offset order. Payloads are not decoded.
    """
    ticket_health, sensor_health = (
        delivery.compute_partition_health(read_table(spark, data_dir, name)).select(
            lit(name).alias("source_table"), "*"
        )
        for name in ("ticket_messages", "sensor_messages")
    )
    return ticket_health.unionByName(sensor_health)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag per consumer group and partition of the ticket topic.

    Lag is counted in messages because offsets have gaps. If a group has no committed offset for a
    partition, all of that partition's messages count as unread.
    """
    return delivery.compute_consumer_lag(
        *read_tables(spark, data_dir, "ticket_messages", "offset_commits")
    )


def consumer_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect consumer offset rewinds on the ticket topic and the offset ranges they replayed.

    If commits share a timestamp, the highest offset is used.
    """
    return delivery.detect_offset_rewinds(read_table(spark, data_dir, "offset_commits"))
