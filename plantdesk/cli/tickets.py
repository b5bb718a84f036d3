"""Commands for the ticket jobs."""

import secrets
from datetime import date, timedelta

from pyspark.sql import SparkSession

from plantdesk.cli import shared
from plantdesk.cli.options import Arguments, OneOf, Option, UsageError, command, switch
from plantdesk.cli.shared import (
    CLOCK,
    FOLD,
    INTERVAL,
    OUTPUT,
    STREAMING_OPTIONS,
    TICKETS,
)
from plantdesk.jobs import ticket_catch_up, ticket_intake, ticket_refresh, ticket_tables
from plantdesk.operators.tickets.messages import get_latest_messages
from plantdesk.operators.tickets.reports import RESULT_SCHEMAS
from plantdesk.operators.tickets.sketches import estimate_distinct_counts
from plantdesk.schemas import ACCOUNT, OFFSET_COMMIT, TICKET
from plantdesk.sinks.console import print_table
from plantdesk.sinks.result_folders import ResultFolders
from plantdesk.sources import generator
from plantdesk.sources.tables import create_empty_df, read_files, stream_files
from plantdesk.streaming import archive, tickets
from plantdesk.streaming.publishing import publish_continuously

TOPIC_OPTIONS = shared.topic_options()
RESULTS_OUTPUT = OUTPUT.with_default("data/output")
FORMAT = Option(
    "format", "the format of the result folders, such as json", default="parquet"
)
SINGLE_FILE = Option("single_file", "write each ticket list as one file", switch, False)
OPTIONAL_TICKETS = TICKETS.with_default(None)
REJECTS = Option("rejects", "the folder for rejected tickets", default="data/rejected")
ARCHIVE_RANGE_OPTIONS = (
    Option("archive", "the archive of the ticket topic", required=True),
    Option("first_date", "the first date to rebuild", date.fromisoformat),
    Option("last_date", "the last date to rebuild", date.fromisoformat),
)
SEED = Option("seed", "the seed of generated tickets; a random one if not given", int)


@command(
    *TOPIC_OPTIONS,
    RESULTS_OUTPUT,
    FORMAT,
    SINGLE_FILE,
    Option("latest", "use only this many of the most recent messages", int),
    Option(
        "quarantine",
        "enforce the field rules and unique ids, and put bad messages here",
    ),
)
def refresh_tickets(spark: SparkSession, args: Arguments) -> None:
    """Read the ticket topic, route its tickets and overwrite the five result folders."""
    messages = shared.topic(args).read(spark)
    if args.latest is not None:
        messages = get_latest_messages(messages, args.latest)
    folders = ResultFolders(spark, args.output, args.format, args.single_file)
    if args.quarantine:
        print(ticket_refresh.refresh_cleaned(messages, folders, args.quarantine))
    else:
        ticket_refresh.refresh(messages, folders)


@command(
    TICKETS,
    RESULTS_OUTPUT,
    FORMAT,
    SINGLE_FILE,
    Option("only", f"some of {', '.join(RESULT_SCHEMAS)}, separated by commas"),
)
def export_results(spark: SparkSession, args: Arguments) -> None:
    """Overwrite all five result folders, or a subset, from a table of stored tickets."""
    folders = ResultFolders(spark, args.output, args.format, args.single_file)
    names = args.only.split(",") if args.only else RESULT_SCHEMAS
    ticket_refresh.export_results(
        read_files(spark, args.tickets, TICKET), folders, names
    )


@command(TICKETS, OUTPUT)
def validate_tickets(spark: SparkSession, args: Arguments) -> None:
    """Validate the type and priority of stored tickets and split them into valid and rejected sets."""
    ticket_intake.split_by_validity(
        read_files(spark, args.tickets, TICKET), args.output
    )


@command(
    OneOf(
        OPTIONAL_TICKETS,
        Option("generate", "publish this many random tickets instead", int),
    ),
    *TOPIC_OPTIONS,
    REJECTS,
    CLOCK,
    SEED,
)
def publish_tickets(spark: SparkSession, args: Arguments) -> None:
    """Fill in missing fields, validate the tickets and publish them to the topic as JSON."""
    run_time = shared.clock(args)
    if args.tickets:
        tickets_df = read_files(spark, args.tickets, TICKET)
    else:
        tickets_df = generator.generate_tickets(
            spark, args.generate, _resolve_seed(args), run_time
        )
    ticket_intake.publish(tickets_df, shared.topic(args), args.rejects, run_time)


@command(*TOPIC_OPTIONS, OUTPUT, CLOCK)
def take_in_tickets(spark: SparkSession, args: Arguments) -> None:
    """Ingest tickets from the topic with strict validation, quarantining invalid messages."""
    ticket_intake.ingest_with_quarantine(
        shared.topic(args).read(spark), args.output, shared.clock(args)
    )


@command(
    *TOPIC_OPTIONS,
    OUTPUT,
    Option("positions", "the folder for this group's offsets", required=True),
    Option("commits", "a Parquet log of offsets committed elsewhere, to start from"),
    Option("group", "the consumer group", default="ticket_reports"),
    CLOCK,
)
def catch_up_tickets(spark: SparkSession, args: Arguments) -> None:
    """Append a consumer group's unconsumed messages as routed tickets and commit the new offsets."""
    if args.commits:
        commits = read_files(spark, args.commits, OFFSET_COMMIT)
    else:
        commits = create_empty_df(spark, OFFSET_COMMIT)
    ticket_catch_up.catch_up(
        shared.topic(args),
        commits,
        args.group,
        args.output,
        args.positions,
        shared.clock(args),
    )


@command(
    *TOPIC_OPTIONS,
    OPTIONAL_TICKETS,
    OUTPUT,
    Option("side", "the folder for rows without id", required=True),
    FOLD,
)
def upsert_tickets(spark: SparkSession, args: Arguments) -> None:
    """Upsert the topic's messages into a table keyed by ticket id."""
    table = ticket_tables.get_ticket_table(spark, args.output)
    if args.tickets:
        ticket_tables.load_records(
            read_files(spark, args.tickets, TICKET), table, args.side
        )
    ticket_tables.upsert_messages(shared.topic(args).read(spark), table, args.side)
    if args.fold:
        table.fold()


@command(
    *TOPIC_OPTIONS,
    OUTPUT,
    *STREAMING_OPTIONS,
    INTERVAL.with_default(archive.ARCHIVE_INTERVAL_SECONDS),
)
def archive_topic(spark: SparkSession, args: Arguments) -> None:
    """Stream any topic to an immutable Parquet archive, partitioned by date."""
    with shared.running(args) as runner:
        archive.archive_topic(runner, shared.topic(args).stream(spark), args.output)


@command(*ARCHIVE_RANGE_OPTIONS, OUTPUT)
def rebuild_ticket_metrics(spark: SparkSession, args: Arguments) -> None:
    """Recompute the daily ticket metrics from the archive, for a date range or all dates."""
    messages = read_files(spark, args.archive, archive.ARCHIVED_MESSAGE)
    table = ticket_tables.get_daily_metrics_table(spark, args.output)
    ticket_tables.rebuild_daily_metrics(
        messages, table, args.first_date, args.last_date
    )


@command(*ARCHIVE_RANGE_OPTIONS, OUTPUT)
def sketch_tickets(spark: SparkSession, args: Arguments) -> None:
    """Store daily client and ticket sketches and print weekly and overall distinct count estimates."""
    messages = read_files(spark, args.archive, archive.ARCHIVED_MESSAGE)
    table = ticket_tables.get_sketch_table(spark, args.output)
    ticket_tables.rebuild_sketches(messages, table, args.first_date, args.last_date)
    estimates = estimate_distinct_counts(table.read()).where("grain != 'day'")
    print_table(estimates.orderBy("grain", "period_start"))


@command(
    OneOf(
        OPTIONAL_TICKETS,
        Option("generate", "publish random tickets without end instead", switch),
    ),
    *TOPIC_OPTIONS,
    Option(
        "rate",
        "tickets a second at most; 0 lifts the limit",
        int,
        generator.DEFAULT_RATE,
    ),
    REJECTS.with_default("data/live-rejected"),
    SEED,
    *STREAMING_OPTIONS,
    INTERVAL.with_default(1),
)
def stream_publish(spark: SparkSession, args: Arguments) -> None:
    """Publish tickets continuously as they arrive, with rate limiting."""
    rate_limit = None
    if args.tickets and args.rate:
        # Keep batches small: throttled batches are slow, and shutdown waits for the current one.
        tickets_df = stream_files(spark, args.tickets, TICKET, files_per_batch=1)
        rate_limit = args.rate
    elif args.tickets:
        tickets_df = stream_files(spark, args.tickets, TICKET)
    elif args.rate:
        tickets_df = generator.generate_ticket_stream(
            spark, _resolve_seed(args), args.rate
        )
    else:
        raise UsageError("--generate needs a --rate above 0")
    with shared.running(args) as runner:
        publish_continuously(
            runner, tickets_df, shared.topic(args), args.rejects, rate_limit
        )


@command(
    *TOPIC_OPTIONS,
    OUTPUT.with_default("data/live"),
    FORMAT,
    *STREAMING_OPTIONS,
    INTERVAL,
)
def stream_reports(spark: SparkSession, args: Arguments) -> None:
    """Keep the five result folders up to date as messages arrive."""
    folders = ResultFolders(spark, args.output, args.format)
    with shared.running(args) as runner:
        tickets.maintain_ticket_results(
            runner, shared.topic(args).stream(spark), folders
        )


@command(*TOPIC_OPTIONS, OUTPUT, *STREAMING_OPTIONS, INTERVAL)
def stream_routed(spark: SparkSession, args: Arguments) -> None:
    """Append every message to a table as a routed ticket, exactly once."""
    with shared.running(args) as runner:
        tickets.append_routed(runner, shared.topic(args).stream(spark), args.output)


@command(
    *TOPIC_OPTIONS,
    OUTPUT,
    Option(
        "remember_days", "forget an id after this many days, to bound the state", float
    ),
    *STREAMING_OPTIONS,
    INTERVAL,
)
def stream_first_seen(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate the stream by ticket id and append each first occurrence to a table."""
    state_ttl = timedelta(days=args.remember_days) if args.remember_days else None
    with shared.running(args) as runner:
        tickets.append_deduplicated(
            runner, shared.topic(args).stream(spark), args.output, state_ttl
        )


@command(
    *TOPIC_OPTIONS,
    Option("accounts", "the account table", required=True),
    OUTPUT,
    *STREAMING_OPTIONS,
    INTERVAL,
)
def stream_urgent_feed(spark: SparkSession, args: Arguments) -> None:
    """Enrich urgent tickets with account details and forward them to per-team directories."""
    accounts = read_files(spark, args.accounts, ACCOUNT)
    with shared.running(args) as runner:
        tickets.forward_urgent(
            runner, shared.topic(args).stream(spark), accounts, args.output
        )


@command(*TOPIC_OPTIONS, OUTPUT, *STREAMING_OPTIONS, INTERVAL)
def stream_surges(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of 15-minute windows in which a team's urgent ticket count at least triples."""
    alerts = tickets.alert_table(spark, args.output)
    with shared.running(args) as runner:
        tickets.maintain_surge_alerts(runner, shared.topic(args).stream(spark), alerts)


def _resolve_seed(args: Arguments) -> int:
    return secrets.randbits(63) if args.seed is None else args.seed
