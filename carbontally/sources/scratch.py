"""Scratch storage for intermediate results, in the shared checkpoint directory so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from carbontally.sources.filesystem import ManagedFolder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_current_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carbontally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty directory that is deleted when the enclosing :func:`scratch_scope` or the application exits."""
    folder = ManagedFolder(
        spark, f"{_get_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    )
    folder.remove_at_exit()
    if (scoped_folders := _current_scope.get()) is not None:
        scoped_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so they do not accumulate in long-running jobs."""
    scoped_folders: list[ManagedFolder] = []
    token = _current_scope.set(scoped_folders)
    try:
        yield
    finally:
        _current_scope.reset(token)
        for folder in scoped_folders:
            folder.remove()


def stage(
    rows: DataFrame, partition: str | None = None, compression: str | None = None
) -> DataFrame:
    """Materialize ``rows`` to Parquet and read them back, to truncate lineage and get accurate size statistics."""
    spark = rows.sparkSession
    staging_dir = create_scratch_folder(spark, "stage")
    rows.write.mode("append").parquet(
        staging_dir, partitionBy=partition, compression=compression
    )
    return spark.read.schema(rows.schema).parquet(staging_dir)
