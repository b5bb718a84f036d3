"""Discover named queries and load the independent reference SQL for their expected results."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from plantdesk.plans.sales import jobs as sales_jobs
from plantdesk.plans.sales import reports as sales_reports
from plantdesk.plans.sensors import jobs as sensor_jobs
from plantdesk.plans.sensors import reports as sensor_reports
from plantdesk.plans.tickets import audits, models, streams
from plantdesk.plans.tickets import jobs as ticket_jobs
from plantdesk.plans.tickets import reports as ticket_reports

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ticket_jobs,
    ticket_reports,
    audits,
    streams,
    models,
    sensor_jobs,
    sensor_reports,
    sales_jobs,
    sales_reports,
)
_SHARED_SQL = Path(__file__).with_name("shared_definitions.sql")


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def summary(query: Query) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]


def load_expected_sql(query: Query) -> str | None:
    """Load the DuckDB SQL that computes the query's expected result, or ``None`` if it has none.

    The SQL is read from ``<query name>.sql`` next to the query's module. It runs against the input
    tables and may reference the shared CTEs.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    if not path.exists():
        return None
    return with_shared_definitions(path.read_text(encoding="utf-8"))


def with_shared_definitions(statement: str) -> str:
    """Wrap the statement in a subquery and prepend the shared CTEs."""
    return f"{_SHARED_SQL.read_text(encoding='utf-8')}SELECT * FROM (\n{statement}\n)"
