"""File system utilities built on the Hadoop API, supporting local, HDFS and object-store paths."""

import uuid
from typing import NamedTuple, Self

from pyspark.sql import SparkSession


class FolderSize(NamedTuple):
    bytes: int
    files: int


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def contains(spark: SparkSession, outer: str, inner: str) -> bool:
    """Check whether ``inner`` equals or is under ``outer``, comparing fully qualified paths."""

    def qualify_path(path: str) -> str:
        file_system, hadoop_path = _resolve_hadoop_path(spark, path)
        return file_system.makeQualified(hadoop_path).toString().rstrip("/") + "/"

    return qualify_path(inner).startswith(qualify_path(outer))


def paths_overlap(spark: SparkSession, first: str, second: str) -> bool:
    return contains(spark, first, second) or contains(spark, second, first)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Return sorted child names, excluding those Spark hides, or [] if the directory is missing."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    names = (entry.getPath().getName() for entry in file_system.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def get_max_file_number(spark: SparkSession, path: str) -> int:
    """Return the highest numeric file name in a directory, or -1 if there is none."""
    return max(
        (int(name) for name in list_children(spark, path) if name.isdigit()), default=-1
    )


def size(spark: SparkSession, path: str) -> FolderSize:
    """Return the total size in bytes and file count of ``path``, including subdirectories."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = file_system.getContentSummary(hadoop_path)
    return FolderSize(summary.getLength(), summary.getFileCount())


def mark(spark: SparkSession, folder: str, marker: str) -> None:
    """Create an empty marker file in ``folder``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{marker}")
    file_system.create(hadoop_path).close()


def list_subdirs_with_marker(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Return the sorted names of the subdirectories that contain the ``marker`` file."""
    return [
        name
        for name in list_children(spark, path)
        if exists(spark, f"{path}/{name}/{marker}")
    ]


class ScratchDirectory:
    """A uniquely named temporary directory for this run. The library deletes no other directories.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._spark = spark
        self._file_system, self._location = _resolve_hadoop_path(spark, self.path)

    def publish_as(self, path: str) -> None:
        """Rename the directory to its final path, which must not already exist."""
        _, target = _resolve_hadoop_path(self._spark, path)
        if self._file_system.exists(target):
            raise FileExistsError(path)
        if not self._file_system.rename(self._location, target):
            raise OSError(f"could not rename {self.path} to {path}")

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Schedule the directory for deletion at application exit. It must already exist."""
        self._file_system.deleteOnExit(self._location)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()
