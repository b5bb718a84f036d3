"""Tests for physical plan properties that affect performance at scale."""

import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrameWriter

from plantdesk.jobs.message_compaction import summarize_compacted_table
from plantdesk.operators.generic import joins, ranking
from plantdesk.plans.catalogue import discover_queries
from plantdesk.schemas import MESSAGE, SENSOR_READING
from plantdesk.sources.tables import table_path
from plantdesk.sources.topics import FolderTopic
from tests.building import add_parquet_file, messages, november_date, reading


def get_formatted_plan(df) -> str:
    return df._jdf.queryExecution().explainString(
        df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString(
            "formatted"
        )
    )


@pytest.fixture
def plan_of(spark, sample_dir, monkeypatch) -> Callable[[str], str]:
    """Return a function that captures the plans of a named query's intermediate writes and result."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_formatted_plan(writer._df))
        original_write(writer, path)

    def explain_query(name: str) -> str:
        result_df = discover_queries()[name](spark, sample_dir)
        return "".join([*plans, get_formatted_plan(result_df)])

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    monkeypatch.setattr(ranking, "SMALL_GROUP_ROWS", 10)
    return explain_query


def count_plan_nodes(plan: str, node_type: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_type}\b", plan, re.MULTILINE))


def test_ticket_metrics_use_single_scan_of_three_columns(plan_of):
    plan = plan_of("ticket_metrics")
    assert [
        count_plan_nodes(plan, node_type)
        for node_type in ("Scan", "Expand", "Exchange")
    ] == [1, 0, 2]
    assert (
        "ReadSchema: struct<client_id:string,request_type:string,priority:string>"
        in plan
    )


@pytest.mark.parametrize(
    "name", ["decode_ticket_messages", "route_tickets", "urgent_tickets"]
)
def test_row_level_queries_do_not_shuffle(plan_of, name):
    assert count_plan_nodes(plan_of(name), "Exchange") == 0


@pytest.mark.parametrize(
    "name",
    [
        "dedup_tickets",
        "ticket_quality_daily",
        "ticket_redelivery_audit",
        "sensor_message_outcomes",
    ],
)
def test_payload_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(") == 1


@pytest.mark.parametrize(
    ("name", "pushed"),
    [
        ("urgent_tickets", "In(priority"),
        ("latest_ticket_messages", "GreaterThanOrEqual(msg_timestamp"),
        ("same_date_fact_join", "IsNotNull(reading_value)"),
    ],
)
def test_filters_are_pushed_down(plan_of, name, pushed):
    assert re.search(f"PushedFilters: .*{re.escape(pushed)}", plan_of(name))


def test_start_offsets_are_pushed_down(spark, sample_dir):
    unread_df = FolderTopic(table_path(sample_dir, "ticket_messages")).read(
        spark, {0: 1500}
    )
    assert "GreaterThanOrEqual(msg_offset,1500)" in get_formatted_plan(unread_df)


def test_client_profiles_use_single_scan_and_no_join(plan_of):
    plan = plan_of("client_ticket_profile")
    assert [
        count_plan_nodes(plan, node_type) for node_type in ("Scan", "Exchange")
    ] == [1, 2] and "Join" not in plan


def test_partition_audit_scans_each_topic_once(plan_of):
    assert count_plan_nodes(plan_of("topic_partition_audit"), "Scan") == 2


def test_compacted_table_summary_uses_single_scan_and_no_join(spark, out):
    add_parquet_file(f"{out}/archive_date={november_date(3)}", MESSAGE, messages({}))
    plan = get_formatted_plan(summarize_compacted_table(spark, out))
    assert count_plan_nodes(plan, "Scan") == 1 and "Join" not in plan


@pytest.mark.usefixtures("as_if_large")
def test_orders_and_lines_are_each_shuffled_once(plan_of):
    assert plan_of("same_date_fact_join").count("hashpartitioning(order_id") == 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("name", "tables"),
    [("factory_kpis_daily", 2), ("sales_dashboard_totals", 5)],
)
def test_hot_keys_are_counted_only_on_materialized_tables(
    plan_of, monkeypatch, name, tables
):
    counted_dfs = []
    compute_salts = joins.salts_per_hot_key
    monkeypatch.setattr(
        joins,
        "salts_per_hot_key",
        lambda *args: counted_dfs.append(args[0]) or compute_salts(*args),
    )
    assert count_plan_nodes(plan_of(name), "Scan parquet") == tables
    assert all(
        count_plan_nodes(get_formatted_plan(df), "Exchange") == 0 for df in counted_dfs
    )


def test_resampling_shuffles_and_sorts_small_series_once(spark, out):
    readings = [
        reading(time, sensor=n) for time in ("09:30", "10:30") for n in range(100)
    ]
    add_parquet_file(table_path(out, "sensor_readings"), SENSOR_READING, readings)
    resampled_df = discover_queries()["resample_sensor_readings"](spark, out)
    resampled_df.toArrow()
    executed_plan = (
        resampled_df._jdf.queryExecution().executedPlan().finalPhysicalPlan().toString()
    )
    assert (
        len(
            re.findall(r"Exchange hashpartitioning\(sensor_id\S+ metric", executed_plan)
        )
        == 1
    )
    assert executed_plan.count("Sort [") == 1


def test_top_clients_limit_is_applied_before_shuffle(plan_of):
    assert count_plan_nodes(plan_of("top_clients_per_team"), "WindowGroupLimit") == 2


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "name",
    [
        "average_tickets_per_type",
        "consumer_lag",
        "factory_kpis_daily",
        "sales_dashboard_totals",
        "sensor_outages",
        "support_load_by_segment",
        "ticket_field_violations",
        "type_priority_totals",
        "urgent_queue_by_team",
    ],
)
def test_large_tables_avoid_broadcasts_cartesian_products_and_python_udfs(
    plan_of, name
):
    assert not re.search("Broadcast|CartesianProduct|Python|Pandas", plan_of(name))
