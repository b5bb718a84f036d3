"""Store intermediate results in the cluster's shared directory so they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from plantdesk.files import ScratchDirectory

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    Falls back to a temporary directory only in local mode, where everything runs on one machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="plantdesk-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, purpose: str) -> ScratchDirectory:
    """Create a scratch directory under the shared directory."""
    return ScratchDirectory(spark, get_shared_folder(spark), purpose)


def write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``rows`` and read it back."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialise(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once, truncating lineage and giving the optimizer accurate size statistics.

    The result reads its files lazily, so they are kept until the application exits. Prefer
    ``staged`` for shorter-lived results.
    """
    scratch_dir = create_work_folder(rows.sparkSession, purpose)
    materialised_df = write_and_reload(rows, scratch_dir.path)
    scratch_dir.remove_on_exit()
    return materialised_df


@contextmanager
def staged(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield a snapshot of ``rows`` that is valid for the duration of the ``with`` block."""
    with create_work_folder(rows.sparkSession, purpose) as scratch_dir:
        yield write_and_reload(rows, scratch_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within the ``with`` block. Lost partitions are recomputed from the source."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
