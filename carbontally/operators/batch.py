"""Batches of validated feed records, ready for loading or reporting."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.feeds import FILE_KEY, Feed
from carbontally.functions.calendar import month_key
from carbontally.operators.extract import (
    filter_accepted_records,
    compute_file_verdicts,
    validate_records,
)
from carbontally.operators.pricing import is_unpriced, compute_emissions
from carbontally.outcomes import ACCEPTED, UNPRICED
from carbontally.sources.lookups import Lookups
from carbontally.sources.scratch import stage


@dataclass(frozen=True)
class Batch:
    """The result of applying a validation policy to the raw ``delivered`` records.

    ``records`` holds the accepted records with their ``date_paris``, and ``priced`` adds their emissions
    (``ges``). ``days`` gives cheap access to their dates. The strict policy sets per-file ``verdicts``,
    while the lossless policy sets ``unusable``, the invalid records with their rejection reasons.

    Records are not materialized, so ``delivered`` should be a table that is cheap to rescan.
    """

    feed: Feed
    delivered: DataFrame
    records: DataFrame
    priced: DataFrame | None
    days: DataFrame
    verdicts: DataFrame | None = None
    unusable: DataFrame | None = None

    def of_files(self, file_date_predicate: Column) -> "Batch":
        """Return a copy of the batch with every DataFrame filtered by a predicate on ``file_date``."""
        dfs_by_field = {
            name: df for name, df in vars(self).items() if isinstance(df, DataFrame)
        }
        return replace(
            self,
            **{
                name: df.filter(file_date_predicate)
                for name, df in dfs_by_field.items()
            }
        )

    def rejects(self) -> DataFrame:
        """Return the distinct unpriced and unusable records, with their ``reason`` and row count (``copies``)."""
        rejected_df = self.priced.filter(is_unpriced(self.feed)).withColumn(
            "reason", F.lit(UNPRICED)
        )
        if self.unusable is not None:
            rejected_df = rejected_df.drop("ges").unionByName(self.unusable)
        counts_df = rejected_df.groupBy(*self.feed.fields, *FILE_KEY, "reason").agg(
            F.count("*").alias("copies")
        )
        return counts_df.withColumn("keymonth", month_key(F.col("file_date")))


def strict_batch(
    delivered: DataFrame, feed: Feed, lookups: Lookups | None = None
) -> Batch:
    """Build a batch under the strict policy, computing emissions if ``lookups`` is given."""
    verdicts = stage(compute_file_verdicts(delivered, feed))
    accepted_df = filter_accepted_records(delivered, feed, verdicts)
    dates_df = verdicts.filter(F.col("verdict") == ACCEPTED).selectExpr(
        "file_date", "file_date AS date_paris"
    )
    return Batch(
        feed,
        delivered,
        accepted_df,
        compute_emissions(accepted_df, feed, lookups) if lookups else None,
        dates_df,
        verdicts=verdicts,
    )


def lossless_batch(
    delivered: DataFrame, feed: Feed, lookups: Lookups | None = None
) -> Batch:
    """Build a batch under the lossless policy, computing emissions if ``lookups`` is given."""
    validated_df = validate_records(delivered, feed)
    usable_df = validated_df.filter("reason IS NULL").drop("reason")
    priced_df = compute_emissions(usable_df, feed, lookups) if lookups else None
    dates_df = usable_df.select("file_date", "date_paris")
    return Batch(
        feed,
        delivered,
        usable_df,
        priced_df,
        dates_df,
        unusable=validated_df.filter("reason IS NOT NULL"),
    )
