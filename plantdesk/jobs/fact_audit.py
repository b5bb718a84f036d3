"""Reconcile the stored fact tables against the raw archive using daily control totals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, lit, when

from plantdesk.functions.columns import first_matching_label, total
from plantdesk.functions.times import utc_date
from plantdesk.jobs.sales_fact import SalesArchive
from plantdesk.operators.sales.facts import with_amounts
from plantdesk.operators.sales.orders import get_current_orders
from plantdesk.operators.sensors.readings import filter_complete_readings
from plantdesk.schemas import LONG, REVENUE
from plantdesk.workspace import write_and_reload


def audit_facts(
    sales_fact: DataFrame,
    sensor_fact: DataFrame,
    archive: SalesArchive,
    readings: DataFrame,
    report_path: str,
) -> DataFrame:
    """Write and return a report comparing stored and recomputed totals per fact table and date.

    ``audit_status`` is ``missing`` or ``surplus`` for a date found on only one side, and otherwise
    ``different`` or ``same``. The archive is aggregated by date without rebuilding either table.
    """
    orders = with_amounts(
        get_current_orders(archive.orders, archive.deltas), archive.lines
    )
    sales_audit = _reconcile_totals(
        "fact_sales",
        _amounts(sales_fact, "sale_date", col("order_count"), "revenue"),
        _amounts(orders, "order_date", lit(1), "revenue"),
    )
    sensor_audit = _reconcile_totals(
        "fact_iot_metrics",
        _amounts(
            sensor_fact, utc_date("window_start"), col("reading_count"), "value_sum"
        ),
        _amounts(
            filter_complete_readings(readings),
            utc_date("measured_at"),
            lit(1),
            "reading_value",
        ),
    )
    return write_and_reload(sales_audit.unionByName(sensor_audit), report_path)


def _amounts(
    df: DataFrame, date_col: Column | str, count_col: Column, amount_col: str
) -> DataFrame:
    projected = df.select(date_col, count_col.cast(LONG), col(amount_col).cast(REVENUE))
    return projected.toDF("fact_date", "count", "sum")


def _reconcile_totals(
    fact_name: str, stored: DataFrame, archived: DataFrame
) -> DataFrame:
    is_stored = col("is_stored")
    totals = {
        f"{source}_{measure}": total(when(source_filter, col(measure)))
        for source, source_filter in (("stored", is_stored), ("archive", ~is_stored))
        for measure in ("count", "sum")
    }
    stored_count, stored_sum, archive_count, archive_sum = totals.values()
    status_conditions = {
        "missing": ~bool_or(is_stored),
        "surplus": bool_and(is_stored),
        "different": (stored_count != archive_count) | (stored_sum != archive_sum),
        "same": lit(True),
    }
    return (
        stored.withColumn("is_stored", lit(True))
        .unionByName(archived.withColumn("is_stored", lit(False)))
        .groupBy(lit(fact_name).alias("fact_name"), "fact_date")
        .agg(
            *(expr.alias(column) for column, expr in totals.items()),
            first_matching_label(status_conditions).alias("audit_status"),
        )
    )
