"""Tests for the order archive, order table and sales fact table, including reruns and failures."""

from dataclasses import replace
from decimal import Decimal

import pytest

from plantdesk import files
from plantdesk.jobs import sales_fact
from plantdesk.jobs.fact_audit import audit_facts
from plantdesk.jobs.order_table import (
    load_initial_orders,
    merge_deltas,
    get_order_table,
)
from plantdesk.operators.sales.orders import drop_deleted_orders
from plantdesk.schemas import (
    ACCOUNT,
    ORDER,
    ORDER_DELTA,
    ORDER_LINE,
    SENSOR_READING,
    schema,
)
from plantdesk.sinks.daily_table import DailyTable
from tests.building import (
    utc_time,
    list_data_files,
    delta,
    make_df,
    november_date,
    order,
    reading,
)
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.failing import crashing


@pytest.mark.parametrize("nights", [(0, 1), (1, 0, 1)])
def test_merge_result_is_independent_of_delta_batch_order(spark, out, nights):
    initial_df = make_df(
        spark, ORDER, [order(1, 10), order(2, 11), order(3, 12), order(4, 13)]
    )
    delta_batches = [
        [
            delta("D", 1, 21),
            delta("D", 2, 22),
            delta("U", 3, 12, status="tie"),
            delta("D", 9, 23),
        ],
        [
            delta("U", 1, 20),
            delta("I", 2, 30, status=None),
            delta("D", 4, 5),
            delta("U", 5, 31),
        ],
    ]
    table = get_order_table(spark, out)
    for batch_index in nights:
        load_initial_orders(initial_df, table)
        merge_deltas(make_df(spark, ORDER_DELTA, delta_batches[batch_index]), table)

    statuses = collect_sorted_rows(
        drop_deleted_orders(table.read()), "order_id", "order_status"
    )
    assert statuses == [(2, None), (3, "tie"), (4, "open"), (5, "open")]


def test_incremental_update_rewrites_only_changed_partitions_and_matches_full_rebuild(
    spark, out
):
    orders = [
        order(1, 1, november_date(1)),
        order(2, 2, None),
        order(3, 3, november_date(3)),
    ]
    deltas = [
        delta("U", 1, 10, day=november_date(5)),
        delta("D", 2, 11),
        delta("U", 3, 12, status="x"),
    ]
    archive = sales_fact.SalesArchive(
        make_df(spark, ORDER, orders),
        make_df(spark, ORDER_DELTA, deltas),
        make_df(
            spark, ORDER_LINE, [(n, n, 1, 2, Decimal("1.50"), None) for n in (1, 2, 3)]
        ),
        make_df(spark, ACCOUNT, []),
    )
    fact_table = sales_fact.get_daily_fact_table(spark, f"{out}/fact")
    fact_table.overwrite(archive.initial_fact())
    files_before = list_data_files(f"{out}/fact/sale_date={november_date(3)}")

    def update_and_verify(archive, since=None) -> list[tuple]:
        changes_df = sales_fact.update_affected_dates(
            archive, fact_table, f"{out}/changes", since
        )
        assert_results_equal(fact_table.read(), archive.current_fact())
        return collect_sorted_rows(changes_df, "sale_date", "revenue", "action")

    with crashing(DailyTable, "replace_dates"):
        update_and_verify(archive)
    changes = update_and_verify(archive)
    assert changes == [
        (None, 0, "delete"),
        (november_date(1), 0, "delete"),
        (november_date(5), 3, "insert"),
    ]
    assert update_and_verify(archive) == []

    later_delta = delta("U", 1, 20, "2025-11-19T01:00", day=november_date(6))
    archive = replace(
        archive, deltas=make_df(spark, ORDER_DELTA, [*deltas, later_delta])
    )
    changes = update_and_verify(archive, since=utc_time("2025-11-19T00:00"))
    assert changes == [(november_date(5), 0, "delete"), (november_date(6), 3, "insert")]
    assert list_data_files(f"{out}/fact/sale_date={november_date(3)}") == files_before


def test_incremental_update_aggregates_only_order_lines_of_affected_dates(
    spark, out, monkeypatch
):
    archive = sales_fact.SalesArchive(
        make_df(
            spark, ORDER, [order(n, n, november_date(1 + n % 10)) for n in range(30)]
        ),
        make_df(spark, ORDER_DELTA, [delta("D", 4, 99)]),
        make_df(spark, ORDER_LINE, [(n, n, 1, 1, Decimal(1), None) for n in range(30)]),
        make_df(spark, ACCOUNT, []),
    )
    fact_table = sales_fact.get_daily_fact_table(spark, f"{out}/fact")
    fact_table.overwrite(archive.initial_fact())
    captured_dfs = []
    build_fact = sales_fact.sales_fact
    monkeypatch.setattr(
        sales_fact,
        "sales_fact",
        lambda *args: captured_dfs.append(args[1]) or build_fact(*args),
    )

    sales_fact.update_affected_dates(archive, fact_table, f"{out}/changes")
    assert [collect_sorted_rows(lines_df, "line_id") for lines_df in captured_dfs] == [
        [(4,), (14,), (24,)]
    ]
    assert_results_equal(fact_table.read(), archive.current_fact())
