"""Commands for the order and sales jobs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from plantdesk.cli import shared
from plantdesk.cli.options import Arguments, OneOf, Option, command
from plantdesk.cli.shared import (
    CLOCK,
    FOLD,
    INTERVAL,
    JDBC_CONNECTION_OPTIONS,
    JDBC_URL,
    OUTPUT,
    STREAMING_OPTIONS,
)
from plantdesk.jobs import fact_audit, order_archive, order_table, sales_fact
from plantdesk.jobs.sales_fact import SalesArchive
from plantdesk.operators.sales.facts import SALES_FACT
from plantdesk.operators.sensors.readings import METRIC_WINDOW
from plantdesk.schemas import ORDER, ORDER_DELTA, SENSOR_READING
from plantdesk.sinks.console import print_table
from plantdesk.sinks.tables import ParquetTable, TableSink
from plantdesk.sinks.warehouse import WarehouseTable
from plantdesk.sources.tables import read_files, stream_files
from plantdesk.streaming.orders import replicate_orders

ARCHIVE = Option(
    "archive", "the raw archive, with a <table>.parquet per table", required=True
)
ORDERS = Option("orders", "the Parquet table of the initial load", required=True)
DELTAS = Option("deltas", "the Parquet table of order changes", required=True)
FACT_TARGET_OPTIONS = (
    OneOf(OUTPUT.with_default(None), JDBC_URL.with_default(None)),
    Option("table", "the fact's table in the database", default="fact_sales"),
    *JDBC_CONNECTION_OPTIONS,
)


def table_list(text: str) -> dict[str, str | None]:
    entries = (entry.partition(":") for entry in text.split(","))
    return {table: column or None for table, _, column in entries}


@command(
    JDBC_URL,
    *JDBC_CONNECTION_OPTIONS,
    ARCHIVE,
    Option(
        "tables",
        "table[:number_column],... to copy instead of the order tables",
        table_list,
    ),
)
def extract_orders(spark: SparkSession, args: Arguments) -> None:
    """Extract the order tables from the source database into the raw archive."""
    tables = args.tables or order_archive.ORDER_TABLES
    order_archive.extract_tables(shared.get_database(spark, args), args.archive, tables)


@command(
    Option("old", "the earlier full extract of the order table", required=True),
    Option("new", "the later full extract", required=True),
    OUTPUT,
    CLOCK,
)
def capture_changes(spark: SparkSession, args: Arguments) -> None:
    """Diff two full extracts to produce a CDC delta, for databases without a change log."""
    order_archive.capture_changes(
        spark, args.old, args.new, args.output, shared.clock(args)
    )


@command(DELTAS, ARCHIVE)
def land_deltas(spark: SparkSession, args: Arguments) -> None:
    """Append batches of order changes to the raw archive, skipping those already ingested."""
    order_archive.land_deltas(read_files(spark, args.deltas, ORDER_DELTA), args.archive)


@command(ORDERS, DELTAS, OUTPUT, FOLD)
def merge_orders(spark: SparkSession, args: Arguments) -> None:
    """Merge order changes into the current order table, creating it from the initial load."""
    table = order_table.get_order_table(spark, args.output)
    order_table.load_initial_orders(read_files(spark, args.orders, ORDER), table)
    order_table.merge_deltas(read_files(spark, args.deltas, ORDER_DELTA), table)
    if args.fold:
        table.fold()


@command(ORDERS, DELTAS, OUTPUT, *STREAMING_OPTIONS, INTERVAL)
def stream_orders(spark: SparkSession, args: Arguments) -> None:
    """Keep the current order table up to date as changes arrive."""
    orders = read_files(spark, args.orders, ORDER)
    replica = order_table.get_order_table(spark, args.output)
    with shared.running(args) as runner:
        replicate_orders(
            runner, orders, stream_files(spark, args.deltas, ORDER_DELTA), replica
        )


@command(ARCHIVE, *FACT_TARGET_OPTIONS, CLOCK)
def load_sales(spark: SparkSession, args: Arguments) -> None:
    """Run the nightly full refresh of the sales fact table, in Parquet or in the warehouse."""
    target = _build_fact_target(spark, args, sales_fact.NIGHTLY_FACT_SCHEMA)
    sales_fact.load_nightly(
        SalesArchive.read(spark, args.archive), target, shared.clock(args)
    )


@command(
    ARCHIVE,
    *FACT_TARGET_OPTIONS,
    Option(
        "as_of",
        "ignore changes delivered after this time",
        shared.instant,
        required=True,
    ),
)
def rebuild_sales(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the sales fact table from the raw archive, using orders as of a given time."""
    target = _build_fact_target(spark, args, SALES_FACT)
    sales_fact.rebuild_as_of(SalesArchive.read(spark, args.archive), target, args.as_of)


@command(
    ARCHIVE,
    OUTPUT,
    Option("changes", "the folder for the report of changed fact rows", required=True),
    Option(
        "since",
        "the time up to which deliveries are in the fact already",
        shared.instant,
    ),
)
def update_sales(spark: SparkSession, args: Arguments) -> None:
    """Overwrite sales fact date partitions affected by order changes. The first run is a full load."""
    archive = SalesArchive.read(spark, args.archive)
    fact_table = sales_fact.get_daily_fact_table(spark, args.output)
    if fact_table.is_built():
        sales_fact.update_affected_dates(archive, fact_table, args.changes, args.since)
    else:
        fact_table.overwrite(archive.current_fact())


@command(
    Option("sales", "the folder of the sales fact", required=True),
    Option("sensors", "the folder of the sensor fact", required=True),
    ARCHIVE,
    shared.READINGS,
    OUTPUT,
)
def audit_facts(spark: SparkSession, args: Arguments) -> None:
    """Reconcile both fact tables with the raw archives and print the dates that need rebuilding."""
    report = fact_audit.audit_facts(
        read_files(spark, args.sales, SALES_FACT),
        read_files(spark, args.sensors, METRIC_WINDOW),
        SalesArchive.read(spark, args.archive),
        read_files(spark, args.readings, SENSOR_READING),
        args.output,
    )
    print_table(
        report.where("audit_status != 'same'").orderBy("fact_name", "fact_date")
    )


def _build_fact_target(
    spark: SparkSession, args: Arguments, schema: StructType
) -> TableSink:
    if args.output:
        return ParquetTable(args.output)
    return WarehouseTable(shared.get_database(spark, args), args.table, schema)
