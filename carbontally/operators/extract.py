"""Validate raw records and derive their date in the Paris time zone.

There are two validation policies. The *strict* policy rejects a whole file if any line is invalid, and keeps
only the rows whose Paris date matches the file date. The *lossless* policy validates each row independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carbontally.domain import OFFICE_SITES
from carbontally.feeds import FILE_KEY, Feed
from carbontally.functions import clock
from carbontally.operators.joins import broadcast_if_small
from carbontally.outcomes import (
    ACCEPTED,
    LINE_DEFECTS,
    NO_ID,
    OK,
    OTHER_DAY,
    REJECTED,
    UNKNOWN_SITE,
)


def from_office() -> Column:
    return F.col("site").isin(*OFFICE_SITES)


def with_paris_time(df: DataFrame, local_time_text: Column) -> DataFrame:
    """Parse a local time at each row's ``site``, adding its ``status`` and ``paris_time`` (null unless 'ok')."""
    site, local_seconds, utc_seconds, alt_utc_seconds, status = map(
        F.col, ("site", "_reading", "_instant", "_other", "_status")
    )
    result = F.struct(
        status.alias("status"),
        F.when(status == OK, clock.paris_time(utc_seconds)).alias("paris_time"),
    )
    return (
        df.withColumn(
            "_reading", clock.to_local_seconds(clock.parse_local_time(local_time_text))
        )
        .withColumn("_instant", clock.to_utc_seconds(local_seconds, site))
        .withColumn(
            "_other", clock.to_utc_seconds_with_next_offset(local_seconds, site)
        )
        .withColumn(
            "_status",
            clock.classify_local_time(
                local_seconds, utc_seconds, alt_utc_seconds, site
            ),
        )
        # The generator blocks predicate pushdown. Otherwise each pushed-down filter would parse the text again.
        .select(*df.columns, F.inline(F.array(result)))
    )


def _validate_time_slots(slots_df: DataFrame) -> DataFrame:
    """Add ``status`` and ``date_paris`` to rows with ``site``, ``slot`` and ``defect`` columns."""
    return with_paris_time(slots_df, clock.slot_start(F.col("slot"))).selectExpr(
        *slots_df.columns,
        "coalesce(defect, status) AS status",
        "to_date(paris_time) AS date_paris",
    )


def _with_time_slot(records: DataFrame, feed: Feed) -> DataFrame:
    """Add each record's time ``slot``, and a null ``defect`` if absent (only text file sources provide it)."""
    defect = (
        F.col("defect") if "defect" in records.columns else F.lit(None).cast("string")
    )
    return records.withColumns(
        {"slot": clock.time_slot(F.col(feed.time)), "defect": defect}
    )


def with_validation_status(records: DataFrame, feed: Feed) -> DataFrame:
    """Add each record's validation ``status`` ('ok' or a defect code) and its ``date_paris``."""
    return _validate_time_slots(_with_time_slot(records, feed)).select(
        *records.columns, "status", "date_paris"
    )


def compute_file_verdicts(records: DataFrame, feed: Feed) -> DataFrame:
    """Validate each office file under the strict policy and return one row per file.

    ``verdict`` is 'rejected' if any line is invalid (``reason`` is the highest-precedence defect), 'other_day'
    if no line's Paris date matches the file date, and 'accepted' otherwise. ``first_kept`` and ``last_kept``
    are the local time bounds of the lines on that date.

    Lines are pre-aggregated by hour, so time zone conversion runs on only a few rows per file of any size.
    """
    slot_counts = (
        _with_time_slot(records.filter(from_office()), feed)
        .groupBy(*FILE_KEY, "slot", "defect")
        .count()
    )
    defect_codes = F.lit(list(LINE_DEFECTS))
    verdict = (
        F.when(F.expr("bad_lines > 0"), REJECTED)
        .when(F.expr("lines_on_day > 0"), ACCEPTED)
        .otherwise(OTHER_DAY)
    )
    return (
        _validate_time_slots(slot_counts)
        .selectExpr("*", "date_paris = file_date AS on_day")
        .groupBy(*FILE_KEY)
        .agg(
            F.get(
                defect_codes,
                F.min(F.nullifzero(F.array_position(defect_codes, F.col("status"))))
                - 1,
            ).alias("reason"),
            F.expr("sum(count) AS data_lines"),
            F.expr(f"sum(if(status = '{OK}', 0, count)) AS bad_lines"),
            F.expr("sum(if(on_day, count, 0)) AS lines_on_day"),
            clock.slot_start(F.expr("min(slot) FILTER (WHERE on_day)")).alias(
                "first_kept"
            ),
            clock.slot_end(F.expr("max(slot) FILTER (WHERE on_day)")).alias(
                "last_kept"
            ),
        )
        .withColumns(
            {
                "feed": F.lit(feed.name),
                "verdict": verdict,
                "kept_lines": F.expr("if(bad_lines = 0, lines_on_day, 0)"),
            }
        )
        .drop("lines_on_day")
    )


def filter_accepted_records(
    records: DataFrame, feed: Feed, verdicts: DataFrame
) -> DataFrame:
    """Return the records accepted by the strict policy, with their ``date_paris``.

    ``verdicts`` is the staged output of :func:`compute_file_verdicts`. Timestamps in an accepted file are
    well-formed and unambiguous, so they sort chronologically as strings. The lines of one Paris date can
    therefore be selected by string comparison, without a second time zone conversion.
    """
    time_ranges = verdicts.filter(F.col("verdict") == ACCEPTED).select(
        *FILE_KEY, "first_kept", "last_kept"
    )
    return (
        records.join(broadcast_if_small(time_ranges), list(FILE_KEY))
        .filter(f"{feed.time} BETWEEN first_kept AND last_kept")
        .selectExpr(*records.columns, "file_date AS date_paris")
    )


def validate_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Apply the lossless policy, adding each record's ``date_paris`` and rejection ``reason`` (null if usable)."""
    status = F.col("status")
    reason = (
        F.when(~from_office(), UNKNOWN_SITE)
        .when(status != OK, status)
        .when(F.col(feed.id).isNull(), NO_ID)
    )
    return with_validation_status(records, feed).select(
        *records.columns, "date_paris", reason.alias("reason")
    )


def filter_usable_records(records: DataFrame, feed: Feed) -> DataFrame:
    """Return the records accepted by the lossless policy, with their ``date_paris``."""
    return validate_records(records, feed).filter("reason IS NULL").drop("reason")
