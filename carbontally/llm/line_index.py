"""An incremental index of line hashes, stored as levelled sorted runs (O'Neil et al., "The Log-Structured Merge-Tree")."""

import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carbontally.llm.frames import (
    eager_shuffle_cleanup,
    checkpoint_with_cleanup,
    get_shuffle_partitions,
)
from carbontally.operators.joins import create_empty_df
from carbontally.sources.filesystem import ManagedFolder, escape_glob, glob

_ENTRY_SCHEMA = "line_hash binary, owner bigint, n_docs bigint"


@dataclass(frozen=True)
class SortedRun:
    """A bucketed, sorted table of the index entries for batches ``first`` (inclusive) to ``end`` (exclusive)."""

    first: int
    end: int
    level: int
    buckets: int
    token: str

    @property
    def name(self) -> str:
        return f"lines_{self.first}_to_{self.end}_level_{self.level}_buckets_{self.buckets}_{self.token}"


def _list_active_runs(spark: SparkSession, folder: str) -> list[SortedRun]:
    """List the committed runs in a folder, oldest first, excluding those superseded by compaction."""
    pattern = re.compile(
        r"lines_(\d+)_to_(\d+)_level_(\d+)_buckets_(\d+)_(\w+)/_SUCCESS$"
    )
    matches = filter(
        None, map(pattern.search, glob(spark, escape_glob(folder), "lines_*/_SUCCESS"))
    )
    committed_runs = [
        SortedRun(*map(int, match.groups()[:4]), match[5]) for match in matches
    ]
    active_runs: list[SortedRun] = []
    for run in sorted(committed_runs, key=lambda run: (run.first, -run.end)):
        if not active_runs or run.first >= active_runs[-1].end:
            active_runs.append(run)
    return active_runs


def _merge_runs(newer: DataFrame, older: DataFrame) -> DataFrame:
    """Merge two runs into one entry per line. At most one of the runs has a non-null owner for a given line.

    A union followed by a groupBy would give wrong results: Spark 4.1 treats a union of bucketed tables as
    bucketed, but then scans the tables without bucketing.
    """
    joined_df = older.hint("merge").join(
        newer.toDF("line_hash", "new_owner", "new_docs"), "line_hash", "full"
    )
    return joined_df.selectExpr(
        "line_hash",
        "nvl(owner, new_owner) AS owner",
        "nvl(n_docs, 0) + nvl(new_docs, 0) AS n_docs",
    )


class LineIndex:
    """Tracks the owning document and the document count for every line added.

    Each batch is written as a level 0 run, and ``fan_in`` runs at one level are compacted into one run at the
    next, so n batches leave about log n runs. All runs have the same number of ``buckets`` (by default, the
    session's shuffle partition count), so a batch can be merge-joined against them without shuffling them.

    A run becomes visible only once committed, so a failed job leaves the index unchanged and a later application
    can resume from the same folder. Use as a context manager, which keeps the runs registered in the session catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        buckets: int | None = None,
        fan_in: int = 2,
    ):
        if fan_in < 2:
            raise ValueError("A compaction needs at least two runs to merge.")
        self._spark = spark
        self._folder = str(folder)
        self._fan_in = fan_in
        self._made: dict[SortedRun, ManagedFolder] = {}
        self.runs = _list_active_runs(spark, self._folder)
        self._buckets = (
            self.runs[0].buckets
            if self.runs
            else buckets or get_shuffle_partitions(spark)
        )

    def __enter__(self) -> "LineIndex":
        for run in self.runs:
            location = f"{self._folder}/{run.name}".replace("\\", "\\\\").replace(
                "'", "\\'"
            )
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {run.name} ({_ENTRY_SCHEMA}) USING parquet "
                f"CLUSTERED BY (line_hash) SORTED BY (line_hash) INTO {run.buckets} BUCKETS LOCATION '{location}'"
            )
        return self

    def __exit__(self, *exc_info: object) -> None:
        for run in self.runs:
            self._unregister(run)

    def unseen(self, entries_df: DataFrame) -> DataFrame:
        """Return the rows whose ``line_hash`` is not yet indexed, using a sort-merge anti-join against each run."""
        for run in self.runs:
            entries_df = entries_df.join(
                self._spark.table(run.name).hint("merge"), "line_hash", "left_anti"
            )
        return entries_df

    def add(self, lines_df: DataFrame) -> None:
        """Index a batch of ``line_hash`` and ``doc_id`` rows from new documents.

        A previously unseen line is owned by the largest id that contains it in this batch. Owners never change.
        """
        line_docs_df = lines_df.select(
            "line_hash", F.col("doc_id").cast("bigint")
        ).distinct()
        entries_df = line_docs_df.groupBy("line_hash").agg(
            F.max("doc_id").alias("owner"), F.count("*").alias("n_docs")
        )
        new_owners_df = self.unseen(entries_df.drop("n_docs"))
        run_df = new_owners_df.hint("merge").join(
            entries_df.drop("owner"), "line_hash", "right"
        )
        batch_id = self.runs[-1].end if self.runs else 0
        self.runs.append(self._write(run_df, batch_id, batch_id + 1, level=0))
        self._compact()

    def common_lines(self, min_docs: int) -> DataFrame:
        """Checkpoint the ``line_hash``, ``owner`` and ``n_docs`` of each line in at least ``min_docs`` documents."""
        return checkpoint_with_cleanup(
            self._entries(self.runs).filter(F.col("n_docs") >= min_docs)
        )

    def _entries(self, runs: list[SortedRun]) -> DataFrame:
        """Merge the runs, starting with the newest because they are the smallest."""
        run_dfs = [self._spark.table(run.name) for run in reversed(runs)]
        return (
            reduce(_merge_runs, run_dfs)
            if run_dfs
            else create_empty_df(self._spark, _ENTRY_SCHEMA)
        )

    def _compact(self) -> None:
        """Compact each full level into the next, using a single write even if several levels overflow."""
        start, level = len(self.runs) - 1, 0
        while (
            runs_at_level := sum(run.level == level for run in self.runs[:start])
        ) + 1 >= self._fan_in:
            start, level = start - runs_at_level, level + 1
        if level:
            source_runs = self.runs[start:]
            self.runs[start:] = [
                self._write(
                    self._entries(source_runs),
                    source_runs[0].first,
                    source_runs[-1].end,
                    level,
                )
            ]
            for run in source_runs:
                self._unregister(run)
                if run in self._made:
                    self._made.pop(run).remove()

    def _write(
        self, entries_df: DataFrame, first: int, end: int, level: int
    ) -> SortedRun:
        run = SortedRun(first, end, level, self._buckets, uuid.uuid4().hex)
        self._made[run] = folder = ManagedFolder(
            self._spark, f"{self._folder}/{run.name}"
        )
        writer = entries_df.repartition(run.buckets, "line_hash").write.bucketBy(
            run.buckets, "line_hash"
        )
        with eager_shuffle_cleanup(self._spark):
            writer.sortBy("line_hash").saveAsTable(
                run.name, format="parquet", path=folder.path
            )
        return run

    def _unregister(self, run: SortedRun) -> None:
        """Drop a run's table from the catalog. The table is external, so its files are not deleted."""
        self._spark.sql(f"DROP TABLE IF EXISTS {run.name}")
