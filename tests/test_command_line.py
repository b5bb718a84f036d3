"""Tests for CLI option parsing and end-to-end command workflows."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

from plantdesk.cli import shared
from plantdesk.cli.main import COMMANDS, execute, parse
from plantdesk.cli.options import UsageError
from plantdesk.jobs.sales_fact import SalesArchive, get_daily_fact_table
from plantdesk.schemas import MESSAGE, ORDER, SENSOR, SENSOR_READING, TICKET
from plantdesk.streaming.sensors import status_table
from tests.building import (
    add_parquet_file,
    utc_time,
    list_data_files,
    messages,
    reading,
    ticket,
)
from tests.comparing import collect_sorted_rows


@pytest.fixture
def run(spark):
    def run_command(line: str) -> None:
        execute(spark, *parse(line.split(), {}))

    return run_command


def options(line: str, **environment: str):
    return parse(line.split(), environment)[1]


def test_option_precedence_is_flag_then_env_then_default():
    environment = {"PLANTDESK_FORMAT": "json", "PLANTDESK_TOPIC": "from-environment"}
    args = options(
        "refresh-tickets --topic from-flag", PLANTDESK_SINGLE_FILE="true", **environment
    )
    assert (args.topic, args.format, args.single_file) == ("from-flag", "json", True)
    assert (args.broker, args.output) == ("localhost:9092", "data/output")


def test_source_flag_overrides_other_source_type():
    args = options("refresh-tickets --broker b:9092", PLANTDESK_MESSAGES="/stored")
    assert (args.broker, args.messages) == ("b:9092", None)
    args = options("refresh-tickets", PLANTDESK_MESSAGES="/stored")
    assert (args.broker, args.messages) == (None, "/stored")


def test_stream_interval_and_rate_defaults_are_per_command():
    assert options("stream-reports --progress p").interval == 30
    assert options("archive-topic --progress p --output o").interval == 300
    assert options("stream-publish --progress p --generate").rate == 10


def test_streaming_and_batch_default_output_paths_differ():
    assert (
        options("stream-reports --progress p").output
        != options("refresh-tickets").output
    )
    stream_args = options("stream-publish --progress p --generate")
    assert stream_args.rejects != options("publish-tickets --generate 1").rejects


def test_broker_options_are_passed_to_kafka_connector():
    args = options(
        "publish-tickets --generate 1 --broker b:9092", PLANTDESK_SEND_TIMEOUT="5"
    )
    assert shared.topic(args).write_options()["kafka.request.timeout.ms"] == "5000"


def test_naive_timestamp_is_parsed_as_utc():
    assert options(
        "take-in-tickets --output o --clock 2025-11-03T10:00"
    ).clock == utc_time("10:00")


@pytest.mark.parametrize(
    ("line", "environment"),
    [
        ("stream-reports", {}),
        ("load-sales --archive a", {}),
        ("refresh-tickets --broker b --messages m", {}),
        ("refresh-tickets", {"PLANTDESK_LATEST": "many"}),
        ("query --name typo --data d", {}),
        ("refresh-tickets --log-level chatty", {}),
    ],
)
def test_invalid_options_exit_with_usage_error(line, environment):
    with pytest.raises(SystemExit, match="2"):
        options(line, **environment)


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        options(f"{name} --help")
    assert COMMANDS[name].action.__doc__.split()[0] in capsys.readouterr().out


def test_cli_prints_reports_and_exits_nonzero_on_failure(out):
    def run_refresh(topic_path: str) -> subprocess.CompletedProcess:
        return subprocess.run(
            [
                sys.executable,
                "-m",
                "plantdesk",
                "refresh-tickets",
                "--output",
                f"{out}/results",
            ],
            env=os.environ | {"PLANTDESK_MESSAGES": topic_path},
            cwd=Path(__file__).resolve().parents[1],
            capture_output=True,
            text=True,
            timeout=300,
        )

    successful_run = run_refresh(
        add_parquet_file(f"{out}/topic", MESSAGE, messages(ticket()))
    )
    assert successful_run.returncode == 0 and "unique_clients" in successful_run.stdout
    failed_run = run_refresh(f"{out}/missing")
    assert failed_run.returncode != 0 and "PATH_NOT_FOUND" in failed_run.stderr


def test_generated_tickets_are_published_and_reported_end_to_end(spark, out, run):
    topic_option = f"--messages {out}/topic"
    run(f"publish-tickets --generate 40 {topic_option} --rejects {out}/rejects")
    run(
        f"refresh-tickets {topic_option} --output {out}/results --format json --latest 25"
    )
    run(
        f"archive-topic {topic_option} --output {out}/archive --progress {out}/progress --drain"
    )
    run(f"rebuild-ticket-metrics --archive {out}/archive --output {out}/daily")
    run(f"sketch-tickets --archive {out}/archive --output {out}/sketches")
    run(
        f"stream-reports --messages {out}/archive --output {out}/live --progress {out}/p2 --drain"
    )

    assert spark.read.json(f"{out}/results/metrics").first().total_tickets == 25
    assert spark.read.parquet(f"{out}/daily").first().total_tickets == 40
    assert spark.read.parquet(f"{out}/sketches").first().message_count == 40
    assert spark.read.parquet(f"{out}/live/metrics").first().total_tickets == 40


@pytest.mark.parametrize(
    "line",
    [
        "load-sales --archive {out}/raw --output {out}",
        "validate-tickets --tickets {out}/raw --output file:{out}/raw/",
        "publish-tickets --tickets {out}/raw --messages {out}-topic --rejects {out}/raw/..",
    ],
)
def test_command_refuses_to_overwrite_source(out, run, line):
    source_files = list_data_files(add_parquet_file(f"{out}/raw", TICKET, [ticket()]))
    with pytest.raises(UsageError, match="must not hold"):
        run(line.format(out=out))
    assert list_data_files(f"{out}/raw") == source_files


def test_named_query_writes_to_output_path(spark, out, odd_dir, run):
    run(f"query --name ticket_metrics --data {odd_dir} --output {out}/metrics")
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/metrics"), "total_tickets"
    ) == [(440,)]


def test_named_query_accepts_only_declared_parameters(spark, out, odd_dir, run):
    line = (
        f"query --name fact_freshness --data {odd_dir} --output {out}/r --parameters "
    )
    run(line + '{"clock":"2030-01-01T01:00+01:00"}')
    loaded_at = collect_sorted_rows(spark.read.parquet(f"{out}/r"), "data_loaded_at")
    assert loaded_at == [(utc_time("2030-01-01T00:00"),)] * 2
    with pytest.raises(UsageError, match="no parameter count"):
        run(line + '{"count":3}')


def test_score_command_loads_model_saved_by_train_command(spark, out, run, capsys):
    examples = [ticket(request="invoice", request_type="billing"), ticket()]
    model_options = f"--predict type --model {out}/model --tickets {add_parquet_file(f'{out}/t', TICKET, examples)}"
    run(f"train-classifier {model_options}")
    run(f"score-tickets {model_options} --output {out}/scored")
    assert "accuracy: 1.0" in capsys.readouterr().out


def test_flags_anomalies_using_saved_baselines(spark, out, run):
    normal_readings = [reading(f"10:{minute:02}") for minute in range(20)]
    add_parquet_file(
        f"{out}/r",
        SENSOR_READING,
        [reading("09:00", "8"), *normal_readings, reading("11:00", "9")],
    )
    run(f"learn-baselines --readings {out}/r --output {out}/b")
    since_option = "--since 2025-11-03T10:00"
    run(
        f"flag-anomalies --readings {out}/r --baselines {out}/b {since_option} --output {out}/flagged"
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/flagged"), "reading_value"
    ) == [(9,)]


@pytest.mark.parametrize(
    "line",
    [
        "refresh-tickets {topic} --quarantine {out}/bad",
        "export-results --tickets {odd}/ticket_records.parquet --only metrics",
        "validate-tickets --tickets {odd}/ticket_records.parquet",
        "take-in-tickets {topic}",
        "catch-up-tickets {topic} --positions {out}/positions",
        "upsert-tickets {topic} --tickets {odd}/ticket_records.parquet --side {out}/side",
        "stream-routed {topic} {drain}",
        "stream-first-seen {topic} {drain}",
        "stream-urgent-feed {topic} --accounts {odd}/crm_accounts.parquet {drain}",
        "stream-surges {topic} {drain}",
        "stream-sensors {topic} --archive {out}/archive {drain}",
        "stream-site-metrics {readings} --registry {odd}/sensor_registry.parquet {drain}",
        "stream-sensor-status {readings} --registry {odd}/sensor_registry.parquet {drain}",
        "stream-alarms {readings} --registry {out}/registry {drain}",
        "stream-closed-windows {readings} --side {out}/side {drain}",
        "rebuild-sensor-fact {readings}",
        "rebuild-sensor-fact {readings} --since 2025-11-03T10:30",
        "rebuild-sensor-fact {readings} --dates 2025-11-03,2025-11-04",
        "compact-readings {readings}",
        "capture-changes --old {out}/no-orders --new {odd}/erp_orders.parquet",
        "merge-orders {orders}",
        "merge-orders {orders} --fold",
        "stream-orders {orders} {drain}",
        "rebuild-sales --archive {odd} --as-of 2025-11-24T02:30",
        "update-sales --archive {odd} --changes {out}/changes",
    ],
)
def test_command_writes_non_empty_output(spark, out, odd_dir, run, line):
    measurement = {"metric": "power", "ts": "2025-11-03T10:00:00", "value": 1}
    add_parquet_file(
        f"{out}/topic", MESSAGE, messages(*[ticket(priority="high")] * 5, measurement)
    )
    add_parquet_file(
        f"{out}/readings", SENSOR_READING, [reading("10:00"), reading("11:00")]
    )
    add_parquet_file(f"{out}/registry", SENSOR, [{"sensor_id": 1, "high_limit": 0}])
    add_parquet_file(f"{out}/no-orders", ORDER, [])
    command = line.format(
        out=out,
        odd=odd_dir,
        topic=f"--messages {out}/topic",
        readings=f"--readings {out}/readings",
        orders=f"--orders {odd_dir}/erp_orders.parquet --deltas {odd_dir}/erp_order_deltas.parquet",
        drain=f"--progress {out}/progress --drain",
    )
    run(f"{command} --output {out}/result")
    assert (
        not spark.read.option("recursiveFileLookup", True)
        .parquet(f"{out}/result")
        .isEmpty()
    )
