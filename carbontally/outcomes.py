"""Status and reason codes for lines and files, used in logs, quarantine tables and audits."""

OK = "ok"

# Defects that make a line invalid, in order of precedence.
NO_TIME_COLUMN = "no_time_column"
TOO_MANY_FIELDS = "too_many_fields"
MALFORMED = "malformed"
SKIPPED = "skipped"
AMBIGUOUS = "ambiguous"
LINE_DEFECTS = (NO_TIME_COLUMN, TOO_MANY_FIELDS, MALFORMED, SKIPPED, AMBIGUOUS)

# Defect specific to staff register lines, which can also have TOO_MANY_FIELDS.
BAD_DATE = "bad_date"

# Reasons for excluding a well-formed line.
UNKNOWN_SITE = "unknown_site"
NO_ID = "no_id"
UNPRICED = "unpriced"

# File-level validation verdicts.
ACCEPTED = "accepted"
REJECTED = "rejected"
OTHER_DAY = "other_day"
EMPTY = "empty"
