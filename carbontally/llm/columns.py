"""Column expressions for text processing. All of them run natively in the JVM."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce(F.col("text"), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into non-empty words on ASCII whitespace, which is all that ``\\s`` matches in Java."""
    return F.array_remove(F.split(text, r"\s+"), "")


def ascii_lower(text: Column) -> Column:
    """Lowercase only A to Z. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row.

    Inside a higher-order function's lambda, Spark would otherwise re-evaluate it for each element.
    """
    return F.transform(F.array(value), lambda bound_value: func(bound_value))[0]


def uniform(*keys: Column | str) -> Column:
    """Return a pseudo-random number in [0, 1) determined only by the keys, so task retries give the same value."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)
