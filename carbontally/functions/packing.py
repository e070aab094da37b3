"""Encode string columns as one order-preserving sort key, avoiding per-column offsets and padding in shuffles."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator sorts before all other characters, and the escape sequences preserve the order of the two they replace.
_SEPARATOR, _ESCAPE = "\x00", "\x01"
_ESCAPES = ((_ESCAPE, f"{_ESCAPE}\x03"), (_SEPARATOR, f"{_ESCAPE}\x02"))
_TEXT, _NULL = "a", "z"


def encode_sort_key(columns: Iterable[Column]) -> Column:
    """Encode string columns as a single key that sorts by each column in turn, with nulls last."""

    def encode_field(column: Column) -> Column:
        escaped = column
        for char, escape_sequence in _ESCAPES:
            escaped = F.replace(escaped, F.lit(char), F.lit(escape_sequence))
        safe_value = F.when(
            column.contains(_ESCAPE) | column.contains(_SEPARATOR), escaped
        ).otherwise(column)
        return F.coalesce(F.concat(F.lit(_TEXT), safe_value), F.lit(_NULL))

    return F.concat_ws(_SEPARATOR, *map(encode_field, columns))


def decode_sort_key(sort_key: Column, num_fields: int) -> Column:
    """Decode a key from :func:`encode_sort_key` into an array of its ``num_fields`` original strings."""

    def decode_field(field: Column) -> Column:
        unescaped = F.substr(field, F.lit(2))
        for char, escape_sequence in reversed(_ESCAPES):
            unescaped = F.replace(unescaped, F.lit(escape_sequence), F.lit(char))
        return F.when(field != _NULL, unescaped)

    prefixes = (
        F.substring_index(sort_key, _SEPARATOR, index + 1)
        for index in range(num_fields)
    )
    fallback = F.transform(
        F.array(*(F.substring_index(prefix, _SEPARATOR, -1) for prefix in prefixes)),
        decode_field,
    )
    # Fast path: a single split is much faster, but cannot handle nulls or escapes and would corrupt invalid UTF-8.
    has_null = sort_key.startswith(_NULL) | sort_key.contains(_SEPARATOR + _NULL)
    can_split = F.is_valid_utf8(sort_key) & ~has_null & ~sort_key.contains(_ESCAPE)
    return F.when(
        can_split, F.split(F.substr(sort_key, F.lit(2)), _SEPARATOR + _TEXT)
    ).otherwise(fallback)
