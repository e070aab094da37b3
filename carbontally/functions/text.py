"""Locale-independent string predicates and case conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbontally.domain import DEFAULT_MODEL


def is_blank(text: Column) -> Column:
    """Return true if the string is null, empty or only Unicode whitespace. Never returns null."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def is_named_model(model: Column) -> Column:
    """Return true if the equipment model is neither blank nor the default placeholder."""
    return ~is_blank(model) & (model != DEFAULT_MODEL)


def upper_case(text: Column) -> Column:
    """Convert to upper case using the Unicode root locale; plain ``upper`` uses the JVM's default locale."""
    return F.collate(F.upper(F.collate(text, "UNICODE")), "UTF8_BINARY")


def lower_case(text: Column) -> Column:
    """Convert to lower case using the Unicode root locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


def title_case(text: Column) -> Column:
    """Convert to title case using the Unicode root locale."""
    return F.collate(F.initcap(F.collate(text, "UNICODE")), "UTF8_BINARY")
