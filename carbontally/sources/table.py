"""File-based tables: plain directories that any tool can read and that contain only the current rows.

Spark's ``overwrite`` mode deletes the target first, so a job cannot read the data it replaces and a failure loses
that data. Here Spark writes to a staging directory next to the table, and the finished files are then renamed into
place. Replaced files are archived in the sibling ``_retired`` directory, to be cleaned up by a retention policy.
Only one application may write at a time.
"""

import heapq
import math
import uuid
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from threading import RLock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.concurrency import map_concurrently
from carbontally.operators.joins import (
    create_empty_df,
    bloom_prefilter,
    unseen,
    anti_join,
)
from carbontally.sources.filesystem import (
    ManagedFolder,
    escape_glob,
    exists,
    glob,
    move,
    get_file_sizes,
    touch,
)

# Empty marker file that identifies a directory as a table managed by this library.
MARKER_FILE = "_TABLE"
RETIRED_DIR = "_retired"


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source format with its options and write-specific overrides."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)
    write_options: Mapping[str, object] = field(default_factory=dict)


PARQUET = FileFormat("parquet", write_options={"compression": "zstd"})


def _generate_version_id() -> str:
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


def _get_partition_dir(relative_path: str) -> str:
    """Return a file's partition directory with a leading slash, or an empty string if it is unpartitioned."""
    return f"/{relative_path}".rpartition("/")[0]


class Table:
    """A directory of data files with a declared schema. A table that has never been written reads as empty.

    With ``further_columns``, columns outside the declared schema are stored as well.

    Writes shuffle the data into a few evenly sized files. Pass ``rebalance=False`` if it is already evenly
    distributed, e.g. after an aggregation or scan; each task then writes one file per partition it has rows for.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str | None = None,
        files: FileFormat = PARQUET,
        further_columns: bool = False,
    ):
        self.spark = spark
        self.path = path
        self._parent, _, self.name = path.rpartition("/")
        self.schema = schema
        self.columns = [
            column_def.split()[0] for column_def in schema.split(",") if column_def
        ]
        self.partition = partition
        self._format = files
        self._further_columns = further_columns
        self._writing = RLock()

    def exists(self) -> bool:
        return exists(self.spark, f"{self.path}/{MARKER_FILE}")

    def files(self) -> dict[str, int]:
        """Return the size in bytes of each data file, keyed by its path relative to the table."""
        return self._files_in(self.path)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows.

        ``around`` holds filter values for low-cardinality columns, such as months and days. Only matching
        rows are read, which prunes the other partitions and skips most other files.
        """
        if not self.exists():
            return create_empty_df(self.spark, self.schema)
        df = self._scan([self.path])
        if around is not None:
            for column, values in zip(
                around.columns, around.agg(*map(F.collect_set, around.columns)).first()
            ):
                df = df.filter(F.col(column).isin(values))
        return df

    def read_files(self, files: Iterable[str]) -> DataFrame:
        """Read the given subset of :meth:`files`."""
        paths = [f"{self.path}/{file}" for file in files]
        return self._scan(paths) if paths else create_empty_df(self.spark, self.schema)

    def stored_columns(self) -> list[str]:
        """Return the columns present in the data files, which may differ from the declared schema."""
        if not self.files():
            return self.columns
        return self.spark.read.load(
            escape_glob(self.path), self._format.name, **self._format.options
        ).columns

    def append(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Append ``rows`` and return them as written. Empty input leaves an existing table unchanged."""
        with self._written_aside(self._laid_out(rows, rebalance)) as staging_dir:
            new_files = self._files_in(staging_dir)
            if not self.exists():
                self._exchange(staging_dir, [""])
            elif self.partition or not self._scan([staging_dir], staging_dir).isEmpty():
                for file in new_files:
                    move(self.spark, f"{staging_dir}/{file}", f"{self.path}/{file}")
            else:
                new_files = {}
            return self.read_files(new_files)

    def append_new(self, rows: DataFrame, around: DataFrame | None = None) -> DataFrame:
        """Append the distinct rows that are not already in the table, and return them as written.

        ``around`` is passed to :meth:`read` to limit the scan for duplicates. The scanned rows are then
        Bloom-filtered on the first column, so only possible matches are shuffled.
        """
        rows = rows.select(*self.columns).to(
            create_empty_df(self.spark, self.schema).schema
        )
        with self._writing:
            existing_df = (
                self.read()
                if around is None
                else bloom_prefilter(self.read(around), rows, self.columns[:1])
            )
            return self.append(unseen(rows, existing_df), rebalance=False)

    def replace(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Overwrite the table with ``rows`` and return them as written."""
        with self._written_aside(self._laid_out(rows, rebalance)) as staging_dir:
            self._exchange(staging_dir, [""])
            return self.read()

    def replace_partitions(
        self, rows: DataFrame, partition_values: Sequence[int]
    ) -> None:
        """Overwrite the given partitions with ``rows``, leaving the files of other partitions untouched."""
        if not self.exists():
            self.replace(rows)
        elif partition_values:
            with self._written_aside(self._laid_out(rows)) as staging_dir:
                self._exchange(
                    staging_dir,
                    [f"/{self.partition}={value}" for value in partition_values],
                )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], withdrawn: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key and delete the ``withdrawn`` rows, rewriting only the affected partitions.

        Both inputs are read several times and should be staged. If a key moves to another partition,
        its old row must also be passed in ``withdrawn``.
        """
        affected_keys_df = rows.select(self.partition, *keys)
        if withdrawn is not None:
            affected_keys_df = affected_keys_df.union(
                withdrawn.select(*affected_keys_df.columns)
            )
        partition_values = affected_keys_df.agg(F.collect_set(self.partition)).first()[
            0
        ]
        with self._writing:
            unchanged_df = anti_join(
                self.read().filter(F.col(self.partition).isin(partition_values)),
                affected_keys_df,
                keys,
            )
            self.replace_partitions(
                unchanged_df.unionByName(rows.select(*self.columns)), partition_values
            )

    def compact(self, target_bytes: int) -> None:
        """Compact each partition whose average file size, not counting one file, is under half of ``target_bytes``.

        Files are coalesced without a shuffle, and each task reads about ``target_bytes``.
        Merging reduces the total size, so compaction repeats until no partition qualifies.
        """
        while file_groups := self._merge_groups(target_bytes):
            with self._workspace() as workspace:
                staging_dir = f"{workspace}/rows"
                map_concurrently(
                    self.spark,
                    partial(self._merge, staging_dir, target_bytes),
                    file_groups,
                )
                touch(self.spark, f"{staging_dir}/{MARKER_FILE}")
                self._exchange(
                    staging_dir,
                    {
                        _get_partition_dir(file)
                        for group in file_groups
                        for file in group
                    },
                )

    def _merge_groups(self, target_bytes: int) -> list[Counter]:
        """Bin-pack each fragmented partition's files into ``{path: size}`` groups of about ``target_bytes``."""
        files_by_partition = defaultdict(Counter)
        file_groups = []
        for file, size in self.files().items():
            files_by_partition[_get_partition_dir(file)][file] = size
        for file_sizes in files_by_partition.values():
            target_file_count = file_sizes.total() / target_bytes
            if len(file_sizes) > 1 + 2 * target_file_count:
                bins = [Counter() for _ in range(max(1, math.ceil(target_file_count)))]
                bin_heap = [(0, index) for index in range(len(bins))]
                for file, size in file_sizes.most_common():
                    bin_size, index = bin_heap[0]
                    bins[index][file] = size
                    heapq.heapreplace(bin_heap, (bin_size + size, index))
                file_groups += filter(None, bins)
        return file_groups

    def _merge(self, staging_dir: str, target_bytes: int, files: Counter) -> None:
        """Merge files from one partition into one file, or several if they total at least twice ``target_bytes``."""
        df = self.read_files(files).coalesce(max(1, files.total() // target_bytes))
        # Concurrent jobs cannot share an output directory, and a partitioned write would sort the rows.
        output_dir = f"{staging_dir}-{uuid.uuid4().hex}"
        partition_dir = _get_partition_dir(next(iter(files)))
        self._write(df.drop(self.partition) if self.partition else df, output_dir)
        for path in glob(self.spark, escape_glob(output_dir), "part-*"):
            move(
                self.spark,
                path,
                f"{staging_dir}{partition_dir}/{path.rpartition('/')[2]}",
            )

    def _files_in(self, folder: str) -> dict[str, int]:
        pattern = f"{self.partition}=*/part-*" if self.partition else "part-*"
        file_sizes = get_file_sizes(self.spark, escape_glob(folder), pattern)
        return {
            "/".join(path.split("/")[-1 - pattern.count("/") :]): size
            for path, size in file_sizes.items()
        }

    def _laid_out(self, rows: DataFrame, rebalance: bool = True) -> DataFrame:
        """Cluster rows by partition for writing. Unlike ``repartition``, rebalancing splits skewed partitions."""
        rows = rows if self._further_columns else rows.select(*self.columns)
        if not rebalance:
            return rows
        return (
            rows.hint("rebalance", self.partition)
            if self.partition
            else rows.hint("rebalance")
        )

    def _scan(self, paths: list[str], base_path: str | None = None) -> DataFrame:
        reader = self.spark.read.format(self._format.name).options(
            basePath=base_path or self.path, **self._format.options
        )
        escaped_paths = [escape_glob(path) for path in paths]
        if self._further_columns:
            return reader.load(escaped_paths)
        return reader.schema(self.schema).load(escaped_paths).select(*self.columns)

    def _write(self, rows: DataFrame, path: str, partition: str | None = None) -> None:
        writer = rows.write.options(
            **{**self._format.options, **self._format.write_options}
        )
        writer.save(path, self._format.name, partitionBy=partition)

    @contextmanager
    def _workspace(self) -> Iterator[str]:
        """Hold the write lock and yield a temporary directory next to the table, deleting it on exit."""
        with self._writing:
            if not self.exists() and glob(self.spark, escape_glob(self.path), "*"):
                raise FileExistsError(
                    f"{self.path} holds files that are not a table of this library."
                )
            workspace = ManagedFolder(
                self.spark, f"{self._parent}/_{self.name}-{_generate_version_id()}"
            )
            try:
                yield workspace.path
            finally:
                workspace.remove()

    @contextmanager
    def _written_aside(self, rows: DataFrame) -> Iterator[str]:
        with self._workspace() as workspace:
            self._write(rows, f"{workspace}/rows", self.partition)
            touch(self.spark, f"{workspace}/rows/{MARKER_FILE}")
            yield f"{workspace}/rows"

    def _exchange(self, staging_dir: str, partition_dirs: Iterable[str]) -> None:
        """Archive the given partition directories and swap in the staged ones. ``""`` means the whole table."""
        archive_dir = (
            f"{self._parent}/{RETIRED_DIR}/{self.name}/{_generate_version_id()}"
        )
        for partition_dir in partition_dirs:
            for source, target in ((self.path, archive_dir), (staging_dir, self.path)):
                if exists(self.spark, source + partition_dir):
                    move(self.spark, source + partition_dir, target + partition_dir)


def save_result(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` of any schema to ``path``, overwriting any previous result, and return them as written."""
    return Table(rows.sparkSession, path, "", further_columns=True).replace(rows)
