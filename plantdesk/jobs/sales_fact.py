"""Build, rebuild and incrementally update the sales fact table from the raw archive."""

from dataclasses import dataclass, replace
from datetime import datetime
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from plantdesk.dates import collect_distinct_dates, is_in_dates
from plantdesk.operators.generic.joins import lookup_join
from plantdesk.operators.sales.comparisons import with_freshness
from plantdesk.operators.sales.facts import SALES_FACT, fact_changes, sales_fact
from plantdesk.operators.sales.orders import union_versions, get_current_orders
from plantdesk.schemas import TIMESTAMP, schema
from plantdesk.sinks.daily_table import DailyTable
from plantdesk.sinks.tables import TableSink
from plantdesk.sources.tables import read_tables
from plantdesk.workspace import materialise, staged, write_and_reload

NIGHTLY_FACT_SCHEMA = schema(
    SALES_FACT, data_loaded_at=TIMESTAMP, data_is_fresh_as_of=TIMESTAMP
)


@dataclass(frozen=True)
class SalesArchive:
    """The raw source tables for the sales fact table."""

    orders: DataFrame
    deltas: DataFrame
    lines: DataFrame
    accounts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Self:
        table_names = (
            "erp_orders",
            "erp_order_deltas",
            "erp_order_lines",
            "crm_accounts",
        )
        return cls(*read_tables(spark, path, *table_names))

    def known_at(self, as_of: datetime) -> Self:
        """Return the archive excluding deltas delivered after ``as_of``."""
        return replace(self, deltas=self.deltas.where(col("delivered_at") <= as_of))

    def of_orders(self, ids: DataFrame) -> Self:
        """Filter versions and lines to ``ids``, a materialised table of distinct ``order_id``."""
        # IDs increase over time, so a range filter lets Parquet skip most irrelevant row groups.
        in_range = col("order_id").between(
            *ids.agg(F.min("order_id"), F.max("order_id")).first()
        )
        orders, deltas, lines = (
            lookup_join(df.where(in_range), ids, "order_id", "inner")
            for df in (self.orders, self.deltas, self.lines)
        )
        return replace(self, orders=orders, deltas=deltas, lines=lines)

    def initial_fact(self) -> DataFrame:
        return sales_fact(self.orders, self.lines, self.accounts)

    def current_fact(self) -> DataFrame:
        current_orders = get_current_orders(self.orders, self.deltas)
        return sales_fact(current_orders, self.lines, self.accounts, self.orders)


def load_nightly(archive: SalesArchive, target: TableSink, clock: datetime) -> None:
    """Rebuild the fact table from the current orders, adding both freshness columns."""
    source = union_versions(archive.orders, archive.deltas)
    target.overwrite(
        with_freshness(archive.current_fact(), source, "modified_at", clock)
    )


def rebuild_as_of(archive: SalesArchive, target: TableSink, as_of: datetime) -> None:
    """Rebuild the fact table from the orders as they were known at ``as_of``."""
    target.overwrite(archive.known_at(as_of).current_fact())


def get_daily_fact_table(spark: SparkSession, path: str) -> DailyTable:
    """Return the date-partitioned sales fact table required by ``update_affected_dates``."""
    return DailyTable(spark, path, SALES_FACT, "sale_date")


def update_affected_dates(
    archive: SalesArchive,
    fact_table: DailyTable,
    changes_path: str,
    delivered_after: datetime | None = None,
) -> DataFrame:
    """Update the fact table incrementally from all deltas, or those after ``delivered_after``.

    Every current or previous date of a changed order is recomputed from the archive, so the next
    run recovers from an interrupted one. Only orders with a version on an affected date are merged
    and have their lines aggregated. Only partitions whose contents changed are rewritten. The
    changed rows are written to ``changes_path`` and returned.
    """
    new_deltas = archive.deltas
    if delivered_after is not None:
        new_deltas = new_deltas.where(col("delivered_at") > delivered_after)
    versions = union_versions(archive.orders, archive.deltas).where(~col("is_deleted"))
    versions = versions.select("order_id", "order_date")
    with staged(
        new_deltas.select("order_id").distinct(), "changed-orders"
    ) as changed_ids:
        affected_dates = collect_distinct_dates(
            lookup_join(versions, changed_ids, "order_id", "inner"), "order_date"
        )

    affected_ids = (
        versions.where(is_in_dates("order_date", affected_dates))
        .select("order_id")
        .distinct()
    )
    partial_fact = archive.of_orders(
        materialise(affected_ids, "concerned-orders")
    ).current_fact()
    recomputed = partial_fact.where(is_in_dates("sale_date", affected_dates))
    with staged(recomputed, "sales-fact") as recomputed:
        changes = write_and_reload(
            fact_changes(fact_table.read(affected_dates), recomputed), changes_path
        )
        fact_table.replace_dates(
            collect_distinct_dates(changes, "sale_date"), recomputed
        )
    return changes
