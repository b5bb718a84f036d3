"""The sales dashboard and reports comparing sales with factory and help desk metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from plantdesk.operators.sales import comparisons, facts
from plantdesk.operators.sales.exposure import with_open_orders
from plantdesk.operators.sales.orders import (
    get_current_orders,
    summarise_status_transitions,
)
from plantdesk.plans.runs import NIGHTLY_RUN_TIME
from plantdesk.sources.tables import read_tables


def sales_dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly orders, quantity and revenue by region and product category, with subtotals.

    ``grain`` labels each row's aggregation level. An order that spans several categories is counted
    in each of them, but only once in a subtotal.
    """
    names = (
        "erp_orders",
        "erp_order_deltas",
        "erp_order_lines",
        "crm_accounts",
        "erp_products",
    )
    return facts.dashboard_totals(*read_tables(spark, data_dir, *names))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise order status transitions and their durations, including cancellations.

    Duration is measured from the first version with the previous status, ignoring updates to other
    fields. Deletes appear as ``(deleted)``.
    """
    return summarise_status_transitions(
        *read_tables(spark, data_dir, "erp_orders", "erp_order_deltas")
    )


def fact_freshness(
    spark: SparkSession, data_dir: str, *, clock: datetime = NIGHTLY_RUN_TIME
) -> DataFrame:
    """Report source data freshness per fact table, to avoid comparing mismatched periods.

    Sales data is stale after one day and sensor data after one minute, as of ``clock``.
    """
    tables = read_tables(
        spark, data_dir, "erp_orders", "erp_order_deltas", "sensor_readings"
    )
    return comparisons.build_freshness_report(*tables, clock)


def same_date_fact_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join daily sales to daily factory metrics on date.

    Returns one row per metric and date present on both sides. Daily sales are repeated for each
    metric, so do not sum them across metrics.
    """
    orders = get_current_orders(
        *read_tables(spark, data_dir, "erp_orders", "erp_order_deltas")
    )
    order_lines, readings = read_tables(
        spark, data_dir, "erp_order_lines", "sensor_readings"
    )
    return comparisons.join_daily_sales_and_metrics(orders, order_lines, readings)


def sales_sensor_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate daily revenue with each site's daily metrics, matched on date.

    Revenue comes from the initial load. The correlation is null if there are fewer than three
    dates or either series is constant.
    """
    names = ("erp_orders", "erp_order_lines", "sensor_readings", "sensor_registry")
    return comparisons.compute_revenue_correlations(
        *read_tables(spark, data_dir, *names)
    )


def support_load_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare support demand with orders and revenue by customer region and segment.

    Orders come from the initial load. Clients with no CRM account get a null region and segment.
    """
    names = ("ticket_records", "crm_accounts", "erp_orders", "erp_order_lines")
    return comparisons.compute_support_load(*read_tables(spark, data_dir, *names))


def ticket_order_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each ticket message with its client's open orders as of the send time.

    An order's point-in-time state is its highest version modified by that time, regardless of when
    the version arrived.
    """
    names = ("ticket_messages", "erp_orders", "erp_order_deltas", "erp_order_lines")
    return with_open_orders(*read_tables(spark, data_dir, *names))
