"""Result and error types for warehouse loads."""

import logging
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.feeds import FEEDS, Feed
from carbontally.operators.facts import join_dimension
from carbontally.operators.joins import semi_join_batch, create_empty_df, union_all
from carbontally.outcomes import REJECTED
from carbontally.sources.table import Table
from carbontally.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadError(RuntimeError):
    """Raised when a feed fails to load."""


class DiscardedFile(NamedTuple):
    feed: str
    site: str
    file_date: date
    reason: str


@dataclass
class LoadReport:
    """The result of a load: rows added to each table, discarded files, and the error for each failed feed."""

    warehouse: Warehouse
    additions: list[tuple[str, DataFrame]] = field(default_factory=list)
    discarded_files: list[DiscardedFile] = field(default_factory=list)
    failures: dict[str, Exception] = field(default_factory=dict)

    def added(self, table: Table) -> DataFrame:
        """Return the rows this load added to a table, read back from storage."""
        added_dfs = [df for name, df in self.additions if name == table.name]
        return (
            union_all(added_dfs)
            if added_dfs
            else create_empty_df(table.spark, table.schema)
        )

    def rows_added(self) -> dict[str, int]:
        """Return the number of new rows in each table this load wrote to."""
        counts = dict.fromkeys(sorted(name for name, _ in self.additions), 0)
        if self.additions:
            table_names_df = union_all(
                df.select(F.lit(name).alias("name")) for name, df in self.additions
            )
            counts.update(table_names_df.groupBy("name").count().collect())
        return counts

    def days_loaded(self) -> int:
        """Return the number of distinct days for which this load added facts."""
        days = union_all(
            self.added(fact_table).select("keydate")
            for fact_table in self.warehouse.facts.values()
        )
        return days.distinct().count()

    def added_facts(self) -> DataFrame:
        """Return the new facts from both feeds, with ``ges`` joined from the stored dimension rows."""

        def get_feed_facts(feed: Feed) -> DataFrame:
            facts = self.added(self.warehouse.facts[feed])
            dimension = semi_join_batch(
                self.warehouse.dimension[feed].read(), facts, [feed.id]
            )
            return join_dimension(facts, dimension, feed).selectExpr(
                f"'{feed.name}' AS feed",
                f"{feed.id} AS record_id",
                "id_personnel",
                "keydate",
                "ges",
            )

        return union_all(map(get_feed_facts, FEEDS))

    def checked(self) -> "LoadReport":
        """Return this report, or raise :class:`LoadError` if any feed failed."""
        if self.failures:
            first_error = next(iter(self.failures.values()))
            raise LoadError(
                f"Failed feeds: {', '.join(sorted(self.failures))}."
            ) from first_error
        return self

    def note_discarded(self, validation_results: DataFrame) -> None:
        """Record each rejected file and log a warning. There is at most one file per feed, office and day."""
        rejected_files = validation_results.filter(F.col("verdict") == REJECTED).select(
            *DiscardedFile._fields
        )
        for file in sorted(DiscardedFile(*row) for row in rejected_files.collect()):
            log.warning("Discarded the %s file of %s for %s: %s", *file)
            self.discarded_files.append(file)

    def log_totals(self) -> None:
        if log.isEnabledFor(logging.INFO):
            log.info(
                "Loaded %d days. Rows added: %s", self.days_loaded(), self.rows_added()
            )
