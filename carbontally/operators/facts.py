"""Join fact tables to their dimensions."""

from pyspark.sql import DataFrame

from carbontally.feeds import Feed
from carbontally.operators.joins import broadcast_if_small


def join_dimension(facts: DataFrame, dimension: DataFrame, feed: Feed) -> DataFrame:
    """Left join facts to the dimension on id, adding the detail columns and ``ges`` (null if unmatched)."""
    return facts.join(
        broadcast_if_small(dimension.select(feed.id, *feed.details, "ges")),
        feed.id,
        "left",
    )
