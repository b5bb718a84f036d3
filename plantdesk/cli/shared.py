"""Options shared across commands, and helpers that build objects from their values."""

import json
import signal
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from plantdesk.cli.options import Arguments, OneOf, Option, switch
from plantdesk.sources.database import Database
from plantdesk.sources.topics import FolderTopic, KafkaTopic, Topic
from plantdesk.streaming.runner import DEFAULT_INTERVAL_SECONDS, StreamRunner
from plantdesk.vocabulary import TICKET_TOPIC

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no time zone."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


TICKETS = Option("tickets", "a Parquet table of stored tickets", required=True)
READINGS = Option("readings", "the Parquet archive of sensor readings", required=True)
OUTPUT = Option("output", "the folder to write", required=True)
CLOCK = Option("clock", "the time that the run takes for now, in ISO 8601", instant)
FOLD = Option(
    "fold", "end with a new snapshot, which makes reading cheap", switch, False
)

PROGRESS = Option(
    "progress", "the folder in which progress is saved for a restart", required=True
)
STREAMING_OPTIONS = (
    PROGRESS,
    Option("drain", "end after processing what has arrived so far", switch, False),
)
INTERVAL = Option(
    "interval", "seconds between batches", float, DEFAULT_INTERVAL_SECONDS
)

JDBC_URL = Option("jdbc_url", "the JDBC URL of the database", required=True)
JDBC_CONNECTION_OPTIONS = (
    Option("jdbc_user", "the database user"),
    Option("jdbc_password", "the user's password, better set in the environment"),
    Option("jdbc_driver", "the JDBC class to use, where it is added with --jars"),
    Option("jdbc_connections", "how many connections to use at most", int, 8),
)


def topic_options(default_topic: str = TICKET_TOPIC) -> tuple[Option | OneOf, ...]:
    """Return the options for selecting a Kafka or file-backed topic."""
    return (
        OneOf(
            Option(
                "broker",
                "the address of a Kafka-compatible broker",
                default="localhost:9092",
            ),
            Option(
                "messages", "a folder of stored messages to use instead of a broker"
            ),
        ),
        Option("topic", "the name of the topic", default=default_topic),
        Option(
            "partitions",
            "the topic's number of partitions, if the last were never read",
            int,
        ),
        Option(
            "send_timeout",
            "seconds to wait for the broker",
            int,
            KafkaTopic.timeout_seconds,
        ),
        Option(
            "kafka_options",
            "more options for the connector, as a JSON object",
            json.loads,
        ),
    )


def topic(args: Arguments) -> Topic:
    if args.messages:
        return FolderTopic(args.messages, args.topic)
    return KafkaTopic(
        args.broker,
        args.topic,
        partition_count=args.partitions,
        timeout_seconds=args.send_timeout,
        options=args.kafka_options or {},
    )


def clock(args: Arguments) -> datetime:
    return args.clock or datetime.now(UTC)


def get_database(spark: SparkSession, args: Arguments) -> Database:
    properties = {
        "user": args.jdbc_user,
        "password": args.jdbc_password,
        "driver": args.jdbc_driver,
    }
    provided_properties = {
        key: value for key, value in properties.items() if value is not None
    }
    return Database(spark, args.jdbc_url, provided_properties, args.jdbc_connections)


@contextmanager
def running(args: Arguments) -> Iterator[StreamRunner]:
    """Yield a runner and await termination of the streaming queries started in the block.

    Ctrl-C or SIGTERM stops them after the current micro-batch. A second signal stops them immediately.
    """
    runner = StreamRunner(
        args.progress, interval_seconds=args.interval, drain=args.drain
    )
    previous_handlers = {signum: signal.getsignal(signum) for signum in _STOP_SIGNALS}

    def restore_handlers() -> None:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

    def stop_gracefully(*_) -> None:
        restore_handlers()
        runner.request_stop()

    for signum in previous_handlers:
        signal.signal(signum, stop_gracefully)
    try:
        with runner:
            yield runner
    finally:
        restore_handlers()
