"""Tests that the documentation stays in sync with the code."""

from pathlib import Path

from plantdesk.cli.main import COMMANDS
from plantdesk.plans.catalogue import load_expected_sql, discover_queries, summary
from tests.comparing import run_sql

ROOT = Path(__file__).resolve().parents[1]


def test_readme_lists_every_command():
    text = (ROOT / "README.md").read_text(encoding="utf-8")
    assert [name for name in COMMANDS if f"`{name}`" not in text] == []


def test_query_docs_list_summaries_and_columns(empty_dir):
    text = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    for name, query in discover_queries().items():
        entry = f"| `{name}` | {summary(query)} |"
        if expected_sql := load_expected_sql(query):
            entry += f" {', '.join(run_sql(expected_sql, empty_dir).column_names)} |"
        assert entry in text
