"""Normalize French, English and German labels. All lookups use exact matching."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbontally.domain import JOB_TITLES, MODES, OTHER_TRIP_TYPE, TRIP_TYPES


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. Evaluates to null if none match."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result


def switch_on_label(label: Column, expressions: Mapping[str, Column]) -> Column:
    """Select the expression whose key equals ``label``. Chain ``otherwise`` on the result to set a default."""
    return case_when(
        (label == key, expression) for key, expression in expressions.items()
    )


def recode(label: Column, replacements: Mapping[str, str]) -> Column:
    """Map a label to its replacement, or to null if it has none."""
    return F.try_element_at(
        F.map_from_arrays(
            F.lit(list(replacements)), F.lit(list(replacements.values()))
        ),
        label,
    )


def _translate_to_french(
    label: Column, translations: Mapping[str, tuple[str, ...]]
) -> Column:
    return recode(
        label,
        {
            alias: french
            for french, aliases in translations.items()
            for alias in (french, *aliases)
        },
    )


def job_title(label: Column) -> Column:
    """Normalize a job title to French. Unknown titles become null."""
    return _translate_to_french(label, JOB_TITLES)


def trip_type(label: Column) -> Column:
    """Normalize a trip type to French. Unknown and null types become 'Autre'. Idempotent."""
    return F.coalesce(_translate_to_french(label, TRIP_TYPES), F.lit(OTHER_TRIP_TYPE))


def known_mode(label: Column) -> Column:
    """Return the transport mode if it has an emission model, otherwise null."""
    return F.when(label.isin(*MODES), label)
