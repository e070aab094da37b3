"""Convert office local times to Paris time, independently of the session time zone.

Times are represented as seconds since 1970-01-01 00:00:00, in either local time (``local_seconds``) or
UTC (``utc_seconds``). Each office has its own branch with a literal time zone, which Spark resolves once
per task; ``convert_timezone`` would parse the zone name for every row, at six times the cost.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbontally.domain import OFFICES, REPORTING_ZONE
from carbontally.functions.labels import switch_on_label, recode
from carbontally.outcomes import AMBIGUOUS, MALFORMED, OK, SKIPPED

# From this year on, all office UTC offsets differ by whole hours and DST transitions occur on the hour.
WHOLE_HOUR_OFFSETS_SINCE_YEAR = 1970

_LOCAL_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d\z"
_LOCAL_TIME_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_HOUR_PREFIX_LENGTH = len("yyyy-MM-dd HH")
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# Longer than any DST shift at an office, and shorter than the interval between two transitions.
_DST_LOOKAHEAD_SECONDS = 3 * 3600


def parse_local_time(time_str: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd HH:mm:ss`` string, returning null if the format or value is invalid."""
    return F.when(
        time_str.rlike(_LOCAL_TIME_PATTERN), time_str.try_cast("timestamp_ntz")
    )


def time_slot(time_str: Column) -> Column:
    """Truncate a timestamp string to the prefix that determines its status and Paris date.

    Truncates to the hour, but keeps the full string for times before :data:`WHOLE_HOUR_OFFSETS_SINCE_YEAR`.
    Returns null if the format is invalid.
    """
    length = F.when(
        time_str >= str(WHOLE_HOUR_OFFSETS_SINCE_YEAR), _HOUR_PREFIX_LENGTH
    ).otherwise(_LOCAL_TIME_LENGTH)
    return F.when(time_str.rlike(_LOCAL_TIME_PATTERN), F.left(time_str, length))


def slot_start(slot: Column) -> Column:
    """Return the first timestamp in a :func:`time_slot`, as a string."""
    return F.rpad(slot, _LOCAL_TIME_LENGTH, ":00")


def slot_end(slot: Column) -> Column:
    """Return the last timestamp in a :func:`time_slot`, as a string."""
    return F.rpad(slot, _LOCAL_TIME_LENGTH, ":59")


def to_local_seconds(local_time: Column) -> Column:
    """Convert a local timestamp to seconds since the epoch, without applying a UTC offset."""
    return (local_time - F.expr(_EPOCH)).cast("bigint")


def _utc_to_local_seconds(zone: Column | str, utc_seconds: Column) -> Column:
    return F.unix_seconds(F.from_utc_timestamp(F.timestamp_seconds(utc_seconds), zone))


def to_utc_seconds(local_seconds: Column, site: Column) -> Column:
    """Convert a site's local seconds to UTC seconds. Unknown sites are treated as UTC.

    Local times in a DST gap or overlap use the offset in effect before the transition.
    """
    naive_ts = F.timestamp_seconds(local_seconds)
    utc_ts_by_site = {
        office.site: F.to_utc_timestamp(naive_ts, office.zone) for office in OFFICES
    }
    return F.unix_seconds(switch_on_label(site, utc_ts_by_site).otherwise(naive_ts))


def to_utc_seconds_with_next_offset(local_seconds: Column, site: Column) -> Column:
    """Convert like :func:`to_utc_seconds`, but use the offset in effect after an imminent DST transition."""
    return (
        to_utc_seconds(local_seconds + _DST_LOOKAHEAD_SECONDS, site)
        - _DST_LOOKAHEAD_SECONDS
    )


def classify_local_time(
    local_seconds: Column, utc_seconds: Column, next_offset_utc: Column, site: Column
) -> Column:
    """Classify a site's local time as 'ok', 'skipped' (DST gap), 'ambiguous' (DST overlap) or 'malformed' (null).

    The status is derived from the two candidate UTC times, ``utc_seconds`` and ``next_offset_utc``.
    """
    zone = recode(site, {office.site: office.zone for office in OFFICES})
    return (
        F.when(local_seconds.isNull(), MALFORMED)
        .when(utc_seconds == next_offset_utc, OK)
        .when(_utc_to_local_seconds(zone, utc_seconds) != local_seconds, SKIPPED)
        .when(_utc_to_local_seconds(zone, next_offset_utc) == local_seconds, AMBIGUOUS)
        .otherwise(OK)
    )


def paris_time(utc_seconds: Column) -> Column:
    """Convert UTC seconds to a local timestamp in Paris."""
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 SECOND") * _utc_to_local_seconds(
        REPORTING_ZONE, utc_seconds
    )
