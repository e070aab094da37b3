"""Fuzzy-match misspelt names to known names by edit distance, without a cross join.

Each known name is split into ``max_edits + 1`` segments. Up to ``max_edits`` edits leave at least one segment
intact and near its original position, so names are joined on segments and only those candidate pairs are
compared (Li et al., "Pass-Join", 2011). No match within ``max_edits`` is missed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carbontally.functions.text import lower_case
from carbontally.operators.joins import broadcast_if_small
from carbontally.operators.ranking import first_per_key


def _build_segment_sql(column: str, max_edits: int, shift: str = "0") -> str:
    """Build SQL that extracts segment ``part`` of a name of length ``size`` from ``column``, offset by ``shift``."""
    start = f"size * part DIV {max_edits + 1}"
    end = f"size * (part + 1) DIV {max_edits + 1}"
    return f"substr({column}, {start} + {shift} + 1, {end} - {start}) AS segment"


def suggest_city_spellings(
    cities: DataFrame, gazetteer: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Add the closest gazetteer spelling (``suggestion``) and its edit distance (``edits``) to each row.

    ``city`` values must be distinct. Matching ignores case and surrounding spaces, and ties are broken by the
    gazetteer's lowest ``row_no``. Both columns are null if there is no match within ``max_edits``.
    """
    normalized_city = lower_case(F.trim("city"))
    explode_parts_expr = f"explode(sequence(0, {max_edits})) AS part"
    spellings = gazetteer.select(
        normalized_city.alias("known"), F.col("city").alias("suggestion"), "row_no"
    )
    segment_index = (
        first_per_key(spellings, ["known"], ["row_no"])
        .selectExpr("*", "length(known) AS size", explode_parts_expr)
        .selectExpr("*", _build_segment_sql("known", max_edits))
    )
    probes = (
        cities.select("city", normalized_city.alias("sought"))
        .selectExpr("*", f"explode(sequence({-max_edits}, {max_edits})) AS growth")
        .selectExpr("*", "length(sought) - growth AS size", explode_parts_expr)
        .selectExpr("*", "explode(sequence(-part, part)) AS shift")
        # Edits before the intact segment account for its shift; edits after it, for the remaining length difference.
        .filter(f"size >= 0 AND abs(growth - shift) <= {max_edits} - part")
        .selectExpr(
            "city",
            "sought",
            "size",
            "part",
            _build_segment_sql("sought", max_edits, "shift"),
        )
    )
    matches = (
        probes.join(broadcast_if_small(segment_index), ["size", "part", "segment"])
        .select(
            "city",
            "suggestion",
            F.levenshtein("sought", "known", max_edits).alias("edits"),
            "row_no",
        )
        .filter("edits >= 0")
    )
    return cities.join(
        first_per_key(matches, ["city"], ["edits", "row_no"]).drop("row_no"),
        "city",
        "left",
    )
