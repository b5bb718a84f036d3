"""Process only the messages that a consumer group has not read yet."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, nvl2

from plantdesk import files
from plantdesk.functions.times import add_micros
from plantdesk.operators.tickets.delivery import get_latest_commits
from plantdesk.operators.tickets.routing import route_messages
from plantdesk.schemas import OFFSET_COMMIT
from plantdesk.sources.topics import Topic
from plantdesk.workspace import staged, write_and_reload

_STORED_MARKER = "_STORED"


def catch_up(
    topic: Topic,
    commits: DataFrame,
    consumer_group: str,
    output_path: str,
    offsets_path: str,
    run_time: datetime,
) -> DataFrame:
    """Append the consumer group's unread messages to the output as routed tickets and return them.

    Reading resumes from the group's latest entries in ``commits`` or the previous run's offsets,
    whichever were committed later. Each run writes to a numbered directory and is complete only
    once its offsets are stored. If it fails earlier, the next run reuses its number and directory.
    """
    spark = commits.sparkSession
    completed_runs = files.list_subdirs_with_marker(spark, offsets_path, _STORED_MARKER)
    run_dir = f"run={len(completed_runs):010d}"
    if completed_runs:
        stored_commits = spark.read.schema(OFFSET_COMMIT).parquet(
            f"{offsets_path}/{completed_runs[-1]}"
        )
        commits = commits.unionByName(stored_commits)

    group_commits = commits.where(col("consumer_group") == consumer_group)
    with staged(get_latest_commits(group_commits), "positions") as offsets:
        # Pass one offset per topic partition to the source so it skips consumed messages.
        start_offsets = dict(offsets.select("msg_partition", "next_offset").collect())
        batch = write_and_reload(
            route_messages(topic.read(spark, start_offsets)), f"{output_path}/{run_dir}"
        )
        write_and_reload(
            _advance_offsets(offsets, batch, consumer_group, run_time),
            f"{offsets_path}/{run_dir}",
        )
    files.mark(spark, f"{offsets_path}/{run_dir}", _STORED_MARKER)
    return batch


def _advance_offsets(
    offsets: DataFrame, batch: DataFrame, consumer_group: str, run_time: datetime
) -> DataFrame:
    """Return all offsets after the batch. A new commit is always timestamped after the last one."""
    end_offsets = batch.groupBy("msg_partition").agg(
        (F.max("msg_offset") + 1).alias("reached")
    )
    commit_time = greatest(lit(run_time), add_micros("committed_at", 1))
    return offsets.join(end_offsets, "msg_partition", "full").select(
        lit(consumer_group).alias("consumer_group"),
        "msg_partition",
        coalesce("reached", "next_offset").alias("next_offset"),
        nvl2("reached", commit_time, "committed_at").alias("committed_at"),
    )
