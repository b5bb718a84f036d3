"""Maintain the current order table by merging deltas into the initial load."""

from pyspark.sql import DataFrame, SparkSession

from plantdesk.operators.sales.orders import (
    ORDER_VERSION,
    get_delta_versions,
    get_initial_versions,
    latest_versions,
)
from plantdesk.sinks.keyed_table import KeyedTable


def get_order_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table holding the latest version of each order, including soft-deleted orders."""
    return KeyedTable(spark, path, ORDER_VERSION, latest_versions)


def load_initial_orders(orders: DataFrame, table: KeyedTable) -> None:
    """Create the table from the initial load if it does not already exist."""
    if not table.exists():
        table.merge(get_initial_versions(orders))


def merge_deltas(deltas: DataFrame, table: KeyedTable) -> None:
    """Apply inserts, updates and deletes, tolerating late, duplicate and out-of-order deltas."""
    table.merge(get_delta_versions(deltas))
