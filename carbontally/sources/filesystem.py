"""Hadoop FileSystem helpers for operations missing from the DataFrame API, on any storage that Spark supports."""

import re

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_file_sizes(spark: SparkSession, folder: str, pattern: str) -> dict[str, int]:
    """Return the size in bytes of each path under ``folder`` matching a Hadoop glob; empty if the folder is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return {
        status.getPath().toString(): status.getLen()
        for status in filesystem.globStatus(hadoop_path) or ()
    }


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matched by :func:`get_file_sizes`."""
    return sorted(get_file_sizes(spark, folder, pattern))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def depth(spark: SparkSession, path: str) -> int:
    """Return the number of components in the fully qualified ``path``, excluding the root."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).depth()


def touch(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    filesystem.createNewFile(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory, failing if the target already exists."""
    (filesystem, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    filesystem.mkdirs(target_path.getParent())
    if filesystem.exists(target_path) or not filesystem.rename(
        source_path, target_path
    ):
        raise OSError(f"Could not move {source} to {target}.")


class ManagedFolder:
    """A directory created by this run. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._filesystem, self._location = _resolve_hadoop_path(spark, path)
        if self._filesystem.exists(self._location):
            raise FileExistsError(path)
        self._filesystem.mkdirs(self._location)

    def remove(self) -> None:
        self._filesystem.cancelDeleteOnExit(self._location)
        self._filesystem.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._filesystem.deleteOnExit(self._location)
