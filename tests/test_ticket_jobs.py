"""Tests for ticket batch job outputs on first runs, reruns and failure recovery."""

import pytest

from plantdesk import files
from plantdesk.jobs import ticket_catch_up, ticket_intake, ticket_refresh, ticket_tables
from plantdesk.jobs.ticket_refresh import export_results, refresh, refresh_cleaned
from plantdesk.operators.tickets import reports
from plantdesk.operators.tickets.messages import decode_tickets, get_latest_messages
from plantdesk.operators.tickets.repairs import repair_tickets
from plantdesk.operators.tickets.reports import (
    ALL_TICKETS,
    BY_TYPE,
    METRICS,
    RESULT_SCHEMAS,
)
from plantdesk.operators.tickets.sketches import estimate_distinct_counts
from plantdesk.schemas import (
    MESSAGE,
    OFFSET_COMMIT,
    POSITION_FIELDS,
    TICKET,
    TICKET_FIELDS,
)
from plantdesk.sinks.result_folders import ResultFolders
from plantdesk.sources.topics import FolderTopic
from plantdesk.streaming.archive import with_archive_date
from tests.building import (
    add_parquet_file,
    utc_time,
    with_read_counter,
    list_data_files,
    make_df,
    make_message,
    messages,
    november_date,
    ticket,
    ticket_id,
)
from tests.comparing import assert_results_equal, collect_sorted_rows
from tests.failing import crashing

LONG_REQUEST_TYPE = "a type that is far too long for a narrow console column"
PAYLOADS = [
    ticket(1, request_type="billing", priority="critical"),
    ticket(1, request_type="billing", priority="critical"),
    ticket(
        2, client_id="CLIENT_2000", priority="high", request='Say "oui"\r\n vite 🚨'
    ),
    ticket(
        3, client_id="", request="", request_type=LONG_REQUEST_TYPE, priority="HIGH"
    ),
    b"not json",
]


@pytest.fixture
def topic(spark):
    return make_df(spark, MESSAGE, messages(*PAYLOADS))


def assert_outputs_match_topic(messages_df, folders: ResultFolders) -> None:
    expected = reports.build_ticket_results(
        decode_tickets(messages_df).select(*TICKET_FIELDS)
    )
    assert set(expected) == set(RESULT_SCHEMAS)
    for name, expected_df in expected.items():
        assert_results_equal(folders.read(name), expected_df)


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_refresh_writes_and_prints_all_results(spark, out, topic, file_format, capsys):
    folders = ResultFolders(spark, out, file_format, single_file=True)
    refresh(topic, folders)

    assert_outputs_match_topic(topic, folders)
    assert collect_sorted_rows(folders.read(METRICS)) == [(5, 2, 1, 0, 0, 2, 3)]
    rows_in_file_order = folders.read(BY_TYPE).collect()
    assert rows_in_file_order == [
        ("billing", 2),
        (LONG_REQUEST_TYPE, 1),
        ("technical", 1),
        (None, 1),
    ]
    assert [folders.file_count(name) for name in RESULT_SCHEMAS] == [1] * 5
    assert all(name.endswith(file_format) for name in list_data_files(out))
    stdout = capsys.readouterr().out
    assert (
        LONG_REQUEST_TYPE in stdout and "unique_clients" in stdout and "HIGH" in stdout
    )


def test_print_reports_prints_all_rows(spark, out, capsys):
    folders = ResultFolders(spark, out)
    type_ids_df = spark.range(10_050)
    folders.export(
        {
            BY_TYPE: type_ids_df.selectExpr(
                "'type ' || id AS request_type", "1L AS count"
            )
        }
    )
    folders.print_reports()
    assert capsys.readouterr().out.count("\ntype ") == 10_050


def test_lossy_output_format_does_not_affect_metrics(spark, out, topic):
    folders = ResultFolders(spark, out, "csv")
    refresh(topic, folders)
    assert collect_sorted_rows(folders.read(METRICS)) == [(5, 2, 1, 0, 0, 2, 3)]


def test_refresh_recovers_from_crash_and_skips_empty_input(spark, out, topic, caplog):
    folders = ResultFolders(spark, out)
    refresh(topic.limit(1), folders)
    with crashing(ticket_refresh, "reports"):
        refresh(topic.limit(2), folders)
    refresh(topic, folders)
    assert_outputs_match_topic(topic, folders)

    files_before = list_data_files(out)
    refresh(topic.limit(0), folders)
    assert list_data_files(out) == files_before and "no messages" in caplog.text


def test_refresh_raises_on_write_failure(spark, tmp_path, topic):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises(Exception, match="(?i)mkdirs|not a directory"):
        refresh(topic, ResultFolders(spark, str(tmp_path / "file")))


def test_export_writes_only_selected_results_from_partial_schema(spark, out):
    tickets_df = make_df(spark, TICKET, [ticket(1), ticket(2)]).select(
        *reports.COUNT_KEYS
    )
    folders = ResultFolders(spark, out)
    export_results(tickets_df, folders, [BY_TYPE, METRICS])
    export_results(tickets_df.limit(1), folders, [METRICS])

    assert files.list_children(spark, out) == [METRICS, BY_TYPE]
    assert collect_sorted_rows(folders.read(BY_TYPE)) == [("technical", 2)]
    assert folders.read(METRICS).first().total_tickets == 1
    with pytest.raises(ValueError, match="unknown results"):
        export_results(tickets_df, folders, ["typo"])


def test_refresh_cleaned_validates_before_deduplicating(spark, out):
    payloads = [
        ticket(1, priority="??"),
        ticket(1, priority="high"),
        ticket(1),
        b"not json",
    ]
    folders = ResultFolders(spark, out)
    removed_counts = refresh_cleaned(
        make_df(spark, MESSAGE, messages(*payloads)), folders, f"{out}/bad"
    )

    assert removed_counts == (2, 1)
    assert collect_sorted_rows(folders.read(ALL_TICKETS), "priority") == [("high",)]
    first, second = collect_sorted_rows(spark.read.parquet(f"{out}/bad"))
    assert (first[1], first[3], second[1], second[2]) == (
        0,
        "invalid_priority",
        3,
        b"not json",
    )


def test_get_latest_messages_respects_limit_with_tied_timestamps(spark):
    timestamps = [
        "09:00",
        "10:00:00.5",
        "10:00:00.5",
        "10:00:00.2",
        "11:00",
        "10:00:00.5",
    ]
    messages_df = make_df(
        spark,
        MESSAGE,
        [make_message(n, {}, n % 2, time) for n, time in enumerate(timestamps)],
    )
    assert collect_sorted_rows(
        get_latest_messages(messages_df, 3), "recency", "msg_offset"
    ) == [(1, 4), (2, 5), (3, 1)]


def test_every_row_is_published_or_rejected(spark, out):
    tickets = [
        ticket(1, created_at=None),
        ticket(2, created_at=""),
        ticket(3, priority=None),
        {},
    ]
    topic = FolderTopic(f"{out}/topic")
    ticket_intake.publish(
        make_df(spark, TICKET, tickets), topic, f"{out}/rejects", utc_time("12:00")
    )

    published_df = decode_tickets(topic.read(spark))
    assert collect_sorted_rows(published_df, "created_at") == [
        ("",),
        ("2025-11-03T12:00:00",),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/rejects"), "ticket_id", "reject_reason"
    ) == [
        (None, "invalid_request_type"),
        (ticket_id(3), "invalid_priority"),
    ]


def test_each_status_partition_is_readable_as_a_table(spark, out, topic):
    ticket_intake.ingest_with_quarantine(topic, out, utc_time("12:00"))
    assert spark.read.parquet(f"{out}/status=accepted").count() == 3
    quarantined_df = spark.read.parquet(f"{out}/status=quarantined")
    _, last_row = collect_sorted_rows(
        quarantined_df, "msg_offset", "outcome", "msg_value"
    )
    assert last_row == (4, "malformed", b"not json")

    ticket_intake.split_by_validity(make_df(spark, TICKET, [ticket(), {}]), out)
    assert files.list_children(spark, out) == ["status=rejected", "status=valid"]


def test_catch_up_seeks_to_committed_offsets_across_many_partitions(
    spark, out, monkeypatch
):
    message_rows = [
        make_message(partition + step, {}, partition)
        for partition in range(2000)
        for step in (0, 1)
    ]
    topic = FolderTopic(add_parquet_file(f"{out}/topic", MESSAGE, message_rows))
    start_offsets = []
    original_read = FolderTopic.read
    monkeypatch.setattr(
        FolderTopic,
        "read",
        lambda *args: start_offsets.append(args[2]) or original_read(*args),
    )
    commits_df = make_df(
        spark, OFFSET_COMMIT, [("g", n, n + 1, utc_time("10:00")) for n in range(2000)]
    )

    consumed_df = ticket_catch_up.catch_up(
        topic, commits_df, "g", f"{out}/t", f"{out}/p", utc_time("12:00")
    )
    assert [
        dict(collect_sorted_rows(consumed_df, *POSITION_FIELDS))
    ] == start_offsets and consumed_df.count() == 2000


def test_catch_up_consumes_each_message_exactly_once(spark, out):
    message_rows = [*messages({}, {}, {}), make_message(7, {}, 1)]
    topic = FolderTopic(add_parquet_file(f"{out}/topic", MESSAGE, message_rows))
    # The commit that rewinds to offset 1 is timestamped after the job's run time.
    commit_log = [
        ("g", 0, 3, utc_time("10:00")),
        ("g", 0, 1, utc_time("23:00")),
        ("other", 1, 99, utc_time("10:00")),
    ]

    def run_catch_up() -> list[tuple]:
        commits_df = make_df(spark, OFFSET_COMMIT, commit_log)
        consumed_df = ticket_catch_up.catch_up(
            topic, commits_df, "g", f"{out}/t", f"{out}/p", utc_time("12:00")
        )
        return collect_sorted_rows(consumed_df, *POSITION_FIELDS)

    with crashing(files, "mark"):
        run_catch_up()
    assert run_catch_up() == [(0, 1), (0, 2), (1, 7)]
    assert run_catch_up() == []
    add_parquet_file(topic.path, MESSAGE, [make_message(9, {}, 1)])
    assert run_catch_up() == [(1, 9)]
    assert spark.read.parquet(f"{out}/t").count() == 4


def test_upserts_are_idempotent_and_order_independent(spark, out):
    records = [
        ticket(1),
        ticket(2, client_id=None),
        ticket(2, request="b"),
        ticket(ticket_id=""),
    ]
    older_batch = messages(
        ticket(1, request="old"), ticket(3, request="old"), b"not json"
    )
    newer_batch = messages(
        ticket(1, request=None), ticket(3, request="new"), first_offset=10
    )
    table = ticket_tables.get_ticket_table(spark, f"{out}/tickets")

    for batch in (newer_batch, older_batch, older_batch + newer_batch):
        ticket_tables.load_records(
            make_df(spark, TICKET, records), table, f"{out}/side"
        )
        ticket_tables.upsert_messages(
            make_df(spark, MESSAGE, batch), table, f"{out}/side"
        )
        assert collect_sorted_rows(table.read(), "ticket_id", "request", "origin") == [
            (ticket_id(1), None, "replaced"),
            (ticket_id(2), "b", "stored"),
            (ticket_id(3), "new", "inserted"),
        ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/side/records"), "ticket_id"
    ) == [("",)]
    missing_id_df = ticket_tables.get_missing_id_table(spark, f"{out}/side").read()
    assert collect_sorted_rows(missing_id_df, "msg_value") == [(b"not json",)]


def test_upsert_reads_topic_once(spark, out, topic):
    (tracked_df, read_counter), table = with_read_counter(
        topic
    ), ticket_tables.get_ticket_table(spark, f"{out}/t")
    ticket_tables.upsert_messages(tracked_df, table, f"{out}/side")
    assert read_counter.value == len(PAYLOADS)


def test_large_upsert_writes_only_new_snapshot(spark, out):
    table = ticket_tables.get_ticket_table(spark, f"{out}/tickets")
    ticket_tables.load_records(
        make_df(spark, TICKET, map(ticket, range(40))), table, f"{out}/side"
    )
    messages_df = make_df(spark, MESSAGE, messages(*map(ticket, range(30, 60))))
    ticket_tables.upsert_messages(messages_df, table, f"{out}/side")

    folders = {name.rpartition("/")[0] for name in list_data_files(table.path)}
    assert folders == {"snapshot-0", "snapshot-1"}
    origin_counts_df = table.read().groupBy("origin").count()
    assert collect_sorted_rows(origin_counts_df) == [
        ("inserted", 20),
        ("replaced", 10),
        ("stored", 30),
    ]


def test_many_messages_for_one_key_do_not_rewrite_snapshot(spark, out):
    table = ticket_tables.get_ticket_table(spark, f"{out}/tickets")
    records_df = make_df(spark, TICKET, map(ticket, range(10_000)))
    ticket_tables.load_records(records_df, table, f"{out}/side")
    messages_df = make_df(spark, MESSAGE, messages(*[ticket(1)] * 10_000))
    ticket_tables.upsert_messages(messages_df, table, f"{out}/side")

    assert files.list_children(spark, table.path) == ["snapshot-0"]
    assert collect_sorted_rows(
        table.read().where("origin != 'stored'"), "ticket_id"
    ) == [(ticket_id(1),)]


def test_large_upsert_quarantines_missing_ids_and_deduplicates(spark, out):
    table = ticket_tables.get_ticket_table(spark, f"{out}/tickets")
    ticket_tables.load_records(make_df(spark, TICKET, [{}]), table, f"{out}/side")
    # The malformed payloads are synthetic test data.
    edge_cases = messages(
        None, b"", b"\xff", {}, ticket(ticket_id=""), ticket(1), {"ticket_id": " "}
    )
    for batch in ([], edge_cases * 2, []):
        ticket_tables.upsert_messages(
            make_df(spark, MESSAGE, batch), table, f"{out}/side"
        )

    assert collect_sorted_rows(table.read(), "ticket_id", "priority", "origin") == [
        (" ", None, "inserted"),
        (ticket_id(1), "low", "inserted"),
    ]
    assert ticket_tables.get_missing_id_table(spark, f"{out}/side").read().count() == 5


def test_rebuild_overwrites_only_requested_dates(spark, out):
    def make_archive_df(messages_per_day: int):
        day_starts = {day: f"2025-11-0{day}T00:00" for day in (1, 2, 3)}
        message_rows = [
            make_message(n, {}, day, day_starts[day])
            for day in day_starts
            for n in range(messages_per_day)
        ]
        return with_archive_date(make_df(spark, MESSAGE, message_rows))

    table = ticket_tables.get_daily_metrics_table(spark, out)
    ticket_tables.rebuild_daily_metrics(make_archive_df(1), table)
    ticket_tables.rebuild_daily_metrics(
        make_archive_df(2), table, november_date(2), november_date(2)
    )
    totals = collect_sorted_rows(table.read(), "archive_date", "total_tickets")
    assert totals == [
        (november_date(1), 1),
        (november_date(2), 2),
        (november_date(3), 1),
    ]


def test_incremental_daily_sketches_count_each_client_once(spark, out):
    table = ticket_tables.get_sketch_table(spark, out)
    for day in (3, 4, 4):
        message_rows = [make_message(0, ticket(day), sent=f"2025-11-0{day}T10:00")]
        ticket_tables.rebuild_sketches(
            with_archive_date(make_df(spark, MESSAGE, message_rows)), table
        )
    assert collect_sorted_rows(estimate_distinct_counts(table.read()))[0] == (
        "all",
        None,
        2,
        1,
        2,
    )


def test_repair_tickets_fixes_only_unambiguous_values(spark):
    tickets = [
        ticket(
            1,
            ticket_id=ticket_id(1).replace("-", ""),
            created_at="2025-11-03T12:00:00+02:00",
        ),
        ticket(
            2,
            client_id=" client_1000\n",
            priority="LOW",
            created_at="2025-11-03 10:00:00",
        ),
        ticket(3, request_type="technical ", priority="Blocker"),
        ticket(4, created_at="03/11/2025", client_id="CLIENT_84"),
        ticket(5, ticket_id=ticket_id(5).upper()),
        {},
    ]
    assert [
        row.asDict()
        for row in repair_tickets(make_df(spark, TICKET, tickets)).collect()
    ] == [
        ticket(1, mended_fields="ticket_id,created_at", violations=""),
        ticket(2, mended_fields="client_id,created_at,priority", violations=""),
        ticket(
            3,
            priority="Blocker",
            mended_fields="request_type",
            violations="invalid_priority",
        ),
    ]
