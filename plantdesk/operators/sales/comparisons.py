"""Compare sales with sensor and support metrics.

The facts differ in grain and load frequency. Each is aggregated to a common grain before joining
to avoid fan-out, and carries its own freshness timestamp.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    covar_pop,
    lit,
    stddev_pop,
    try_divide,
    when,
)

from plantdesk.functions.columns import violates_rule, mean, total
from plantdesk.functions.tickets import is_urgent
from plantdesk.functions.times import micros_between, utc_date, micros_to_seconds
from plantdesk.operators.sales.facts import with_amounts
from plantdesk.operators.sales.orders import union_versions
from plantdesk.operators.sensors.readings import (
    stats_aggregates,
    filter_complete_readings,
)

# The sales fact is loaded nightly and the sensor fact within a minute.
SALES_MAX_AGE_SECONDS = 86_400
SENSOR_MAX_AGE_SECONDS = 60

MIN_DAYS_TO_CORRELATE = 3


def with_freshness(
    fact: DataFrame, source: DataFrame, time_col: str, loaded_at: datetime
) -> DataFrame:
    """Add the load time and the latest ``time_col`` value in ``source`` to each row."""
    return fact.withColumns(
        {
            "data_loaded_at": lit(loaded_at),
            "data_is_fresh_as_of": source.agg(F.max(time_col)).scalar(),
        }
    )


def build_freshness_report(
    orders: DataFrame, deltas: DataFrame, readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Report the age of each fact table's latest source row at ``as_of``, and flag stale tables."""

    def check_freshness(
        fact_name: str, source: DataFrame, time_col: str, allowed_seconds: int
    ) -> DataFrame:
        age = micros_to_seconds(micros_between(F.max(time_col), lit(as_of)))
        return source.agg(
            lit(fact_name).alias("fact_name"),
            count("*").alias("source_rows"),
            F.max(time_col).alias("data_is_fresh_as_of"),
            lit(as_of).alias("data_loaded_at"),
            age.alias("age_seconds"),
            lit(allowed_seconds).cast("long").alias("allowed_seconds"),
            violates_rule(age <= allowed_seconds).alias("is_stale"),
        )

    sales = check_freshness(
        "fact_sales",
        union_versions(orders, deltas),
        "modified_at",
        SALES_MAX_AGE_SECONDS,
    )
    sensors = check_freshness(
        "fact_iot_metrics",
        filter_complete_readings(readings),
        "measured_at",
        SENSOR_MAX_AGE_SECONDS,
    )
    return sales.unionByName(sensors)


def aggregate_daily_sales(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate orders with lines by order date: count, revenue and latest modification time."""
    return (
        with_amounts(orders, lines)
        .groupBy(col("order_date").alias("fact_date"))
        .agg(
            count("*").alias("order_count"),
            F.sum("revenue").alias("revenue"),
            F.max("modified_at").alias("sales_fresh_as_of"),
        )
    )


def join_daily_sales_and_metrics(
    orders: DataFrame, lines: DataFrame, readings: DataFrame
) -> DataFrame:
    """Join daily sales to daily sensor metrics, returning one row per date and metric."""
    daily_metrics = (
        filter_complete_readings(readings)
        .groupBy(utc_date("measured_at").alias("fact_date"), "metric")
        .agg(*stats_aggregates(), F.max("measured_at").alias("sensors_fresh_as_of"))
    )
    return (
        aggregate_daily_sales(orders, lines)
        .join(daily_metrics, "fact_date")
        .select(
            "fact_date",
            "metric",
            "order_count",
            "revenue",
            "reading_count",
            "value_avg",
            "sales_fresh_as_of",
            "sensors_fresh_as_of",
        )
    )


def compute_revenue_correlations(
    orders: DataFrame, lines: DataFrame, readings: DataFrame, registry: DataFrame
) -> DataFrame:
    """Compute the Pearson correlation of daily mean value and daily revenue per site and metric."""
    per_sensor = (
        filter_complete_readings(readings)
        .groupBy(utc_date("measured_at").alias("fact_date"), "sensor_id", "metric")
        .agg(*stats_aggregates())
    )
    # Scale to integers so the division rounds only once and equal means yield identical doubles.
    daily_mean = mean(F.sum("value_sum") * 100, F.sum("reading_count") * 100)
    daily_means = (
        per_sensor.join(registry, "sensor_id", "left")
        .groupBy("fact_date", "site", "metric")
        .agg(daily_mean.alias("level"))
    )

    def has_variance(col_name: str) -> Column:
        return F.min(col_name) < F.max(col_name)

    is_defined = (
        (count("*") >= MIN_DAYS_TO_CORRELATE)
        & has_variance("level")
        & has_variance("revenue")
    )
    pearson = try_divide(
        covar_pop("level", "revenue"), stddev_pop("level") * stddev_pop("revenue")
    )
    return (
        daily_means.join(aggregate_daily_sales(orders, lines), "fact_date")
        .groupBy("site", "metric")
        .agg(
            count("*").alias("day_count"),
            when(is_defined, pearson).alias("correlation"),
        )
    )


def compute_support_load(
    tickets: DataFrame, accounts: DataFrame, orders: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compare ticket volume with order count and revenue per account region and segment."""
    ticket_totals = tickets.groupBy("client_id").agg(
        count("*").alias("ticket_count"), count_if(is_urgent()).alias("urgent_count")
    )
    sales_totals = (
        with_amounts(orders, lines, "left")
        .groupBy("client_id")
        .agg(count("*").alias("order_count"), F.sum("revenue").alias("revenue"))
    )
    measures = ("ticket_count", "urgent_count", "order_count", "revenue")
    return (
        ticket_totals.unionByName(sales_totals, allowMissingColumns=True)
        .join(accounts, "client_id", "left")
        .groupBy("region", "segment")
        .agg(*(total(name).alias(name) for name in measures))
        .withColumn("tickets_per_order", try_divide("ticket_count", "order_count"))
    )
