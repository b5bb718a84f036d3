"""Tests for topic sources, the ticket generator and the shared staging folder."""

import json
import uuid
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from plantdesk.operators.tickets.messages import decode_tickets, encode_tickets
from plantdesk.operators.tickets.quality import with_violations
from plantdesk.schemas import MESSAGE, POSITION_FIELDS, TICKET
from plantdesk.session import settings
from plantdesk.sources import generator
from plantdesk.sources.tables import read_output, read_table
from plantdesk.sources.topics import (
    FolderTopic,
    KafkaTopic,
    MissingConnectorError,
    from_kafka_records,
)
from plantdesk.vocabulary import PRIORITIES, REQUEST_TYPES
from plantdesk.workspace import get_shared_folder, staged
from tests.building import (
    add_parquet_file,
    utc_time,
    make_df,
    make_message,
    ticket,
    ticket_id,
)
from tests.comparing import assert_results_equal, collect_sorted_rows


def test_missing_input_raises_and_missing_output_reads_as_empty(spark, out):
    with pytest.raises(AnalysisException):
        read_table(spark, out, "ticket_records")
    assert_results_equal(
        read_output(spark, f"{out}/none", TICKET), make_df(spark, TICKET, [])
    )


def test_folder_topic_assigns_increasing_offsets_and_ignores_duplicate_send_ids(
    spark, out
):
    topic = FolderTopic(out)
    for ticket_number, send_id in [(1, "b"), (2, "a"), (3, "b"), (4, None)]:
        tickets_df = make_df(spark, TICKET, [ticket(ticket_number)] * 2).coalesce(1)
        topic.publish(encode_tickets(tickets_df), send_id)

    published_rows = collect_sorted_rows(
        decode_tickets(topic.read(spark)), *POSITION_FIELDS, "msg_key", "ticket_id"
    )
    assert [row[2:] for row in published_rows] == [
        (None, ticket_id(n)) for n in (1, 1, 2, 2, 4, 4)
    ]
    assert len({row[:2] for row in published_rows}) == len(published_rows)


def test_read_applies_start_offsets_and_reads_unlisted_partitions_in_full(spark, out):
    add_parquet_file(
        out,
        MESSAGE,
        [
            make_message(offset, {}, partition)
            for partition in (0, 1, 2)
            for offset in (4, 6)
        ],
    )
    unread_df = FolderTopic(out).read(spark, {0: 5, 1: 7})
    assert collect_sorted_rows(unread_df, *POSITION_FIELDS) == [(0, 6), (2, 4), (2, 6)]


def test_missing_connector_error_names_required_package(spark):
    topic = KafkaTopic("broker:9092")
    payloads_df = encode_tickets(make_df(spark, TICKET, []))
    for method, argument in (
        (topic.read, spark),
        (topic.stream, spark),
        (topic.publish, payloads_df),
    ):
        with pytest.raises(
            MissingConnectorError, match="--packages org.apache.spark:spark-sql-kafka"
        ):
            method(argument)


def test_kafka_read_options_always_include_starting_offsets():
    assert KafkaTopic("broker:9092").read_options()["startingOffsets"] == "earliest"
    options = KafkaTopic("broker:9092", "tickets").read_options({1: 5})
    assert json.loads(options["startingOffsets"]) == {"tickets": {"0": -2, "1": 5}}
    options = KafkaTopic("broker:9092", "tickets", partition_count=2).read_options(
        {0: 5}
    )
    assert json.loads(options["startingOffsets"]) == {"tickets": {"0": 5, "1": -2}}
    assert (options["kafka.bootstrap.servers"], options["subscribe"]) == (
        "broker:9092",
        "tickets",
    )


def test_kafka_write_options_set_three_retries_and_thirty_second_timeout():
    options = KafkaTopic(
        "broker:9092", options={"kafka.security.protocol": "SSL"}
    ).write_options()
    assert options == {
        "kafka.bootstrap.servers": "broker:9092",
        "topic": "client_tickets",
        "kafka.acks": "all",
        "kafka.retries": "3",
        "kafka.request.timeout.ms": "30000",
        "kafka.security.protocol": "SSL",
    }


def test_kafka_records_are_converted_to_message_schema(spark):
    records_df = spark.createDataFrame(
        [(None, b"{}", "client_tickets", 2, 2**40, utc_time("10:00"), 0)],
        "key binary, value binary, topic string, partition int, offset bigint, "
        "timestamp timestamp, timestampType int",
    )
    assert_results_equal(
        from_kafka_records(records_df),
        make_df(spark, MESSAGE, [make_message(2**40, {}, 2)]),
    )


def test_kafka_topic_writes_and_reads_through_connector(spark, out, monkeypatch):
    """Fake the Kafka connector and broker with a Parquet folder that has the connector's schema."""
    for io_class in (DataFrameReader, DataFrameWriter, DataStreamReader):

        def redirect_to_parquet(self, name: str, original_format=io_class.format):
            return original_format(self, "parquet" if name == "kafka" else name)

        monkeypatch.setattr(io_class, "format", redirect_to_parquet)

    tickets_df = make_df(spark, TICKET, [ticket(0), ticket(1)]).coalesce(1)
    KafkaTopic("broker:9092", options={"path": f"{out}/sent"}).publish(
        encode_tickets(tickets_df)
    )
    published_df = spark.read.parquet(f"{out}/sent")
    assert published_df.dtypes == [("value", "binary")]

    position_exprs = [
        "'t' topic",
        "0 partition",
        "monotonically_increasing_id() offset",
    ]
    metadata_exprs = ["binary(null) key", "now() timestamp", "0 timestampType"]
    published_df.selectExpr("value", *position_exprs, *metadata_exprs).write.parquet(
        f"{out}/log"
    )
    topic = KafkaTopic("broker:9092", options={"path": f"{out}/log"})
    assert collect_sorted_rows(
        decode_tickets(topic.read(spark, {0: 1})), "ticket_id"
    ) == [(ticket_id(1),)]
    with settings(spark, {"spark.sql.streaming.schemaInference": "true"}):
        assert topic.stream(spark).isStreaming and topic.stream(spark).schema == MESSAGE


def test_generated_tickets_are_valid_unique_and_uniformly_distributed(spark):
    tickets = with_violations(
        generator.generate_tickets(spark, 8000, 1, utc_time("10:00"))
    ).collect()
    assert {row.violations for row in tickets} == {""}
    assert {uuid.UUID(row.ticket_id).version for row in tickets} == {4}
    assert {row.request for row in tickets} == set(generator.SUBJECTS)
    pair_counts = Counter((row.request_type, row.priority) for row in tickets)
    assert all(
        400 < pair_counts[request_type, priority] < 600
        for request_type in REQUEST_TYPES
        for priority in PRIORITIES
    )


def test_generated_tickets_depend_on_seed_not_partitioning(spark):
    def generate_ticket_set(count: int, seed: int) -> set:
        return set(
            generator.generate_tickets(spark, count, seed, utc_time("10:00")).collect()
        )

    assert generate_ticket_set(10, seed=1) < generate_ticket_set(50, seed=1)
    assert generate_ticket_set(10, seed=1).isdisjoint(generate_ticket_set(10, seed=2))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf: dict):
        spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=spark_context)

    assert (
        get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_cluster_session({}))


def test_staged_snapshot_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with staged(spark.range(3), "numbers") as snapshot_df:
        staged_file = Path(snapshot_df.inputFiles()[0].removeprefix("file:"))
        assert (
            staged_file.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
            and staged_file.exists()
        )
    assert not staged_file.parent.exists()
