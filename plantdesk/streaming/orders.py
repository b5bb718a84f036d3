"""Continuous replication of the order table."""

from pyspark.sql import DataFrame

from plantdesk.jobs.order_table import load_initial_orders, merge_deltas
from plantdesk.sinks.keyed_table import KeyedTable
from plantdesk.streaming.runner import StreamRunner


def replicate_orders(
    runner: StreamRunner,
    orders_df: DataFrame,
    deltas_df: DataFrame,
    replica: KeyedTable,
) -> None:
    """Run the initial load of ``replica`` (see ``get_order_table``) once, then stream in deltas."""
    load_initial_orders(orders_df, replica)
    runner.for_each_batch(
        deltas_df, "replica", lambda batch_df, _: merge_deltas(batch_df, replica)
    )
