"""Shared helpers for named queries: output folders, the default run time and stream runners."""

from datetime import UTC, datetime

from pyspark.sql import SparkSession

from plantdesk.streaming.runner import StreamRunner
from plantdesk.workspace import create_work_folder

# The default run time is fixed so that query results are reproducible.
NIGHTLY_RUN_TIME = datetime(2025, 12, 1, 2, 30, tzinfo=UTC)


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if set, otherwise a new folder inside the shared folder."""
    return output or create_work_folder(spark, "output").path


def create_drain_runner(output: str) -> StreamRunner:
    """Create a runner that processes all available data, resuming from its last checkpoint."""
    return StreamRunner(f"{output}/progress", drain=True)
