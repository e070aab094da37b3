"""Trip emission formulas: the distance rules and emission factors for each transport mode."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from carbontally.domain import (
    AIRPORT_GATEWAYS,
    GROUND_MODES,
    KG_PER_TONNE,
    PLANE,
    ROUND_TRIP,
    EMISSION_MODELS,
    RateBand,
    EmissionModel,
)
from carbontally.functions.labels import switch_on_label, case_when, recode


def is_local_trip(mode: Column, origin: Column, destination: Column) -> Column:
    """Return true for ground trips within one city, which use a fixed distance."""
    return mode.isin(*GROUND_MODES) & (origin == destination)


def measured_destination(mode: Column, origin: Column, destination: Column) -> Column:
    """Return the destination used to compute distance, or null for local trips and unsupported modes."""
    airport_city = F.coalesce(recode(destination, AIRPORT_GATEWAYS), destination)
    return F.when(mode == PLANE, airport_city).when(
        mode.isin(*GROUND_MODES) & (origin != destination), destination
    )


def legs(round_trip: Column) -> Column:
    """Return the number of legs: 2 for a round trip, otherwise 1."""
    return F.when(round_trip == ROUND_TRIP, 2).otherwise(1)


def _get_band_attribute(
    model: EmissionModel, distance_km: Column, getter: Callable[[RateBand], object]
) -> Column:
    *bounded_bands, last_band = model.bands
    if not bounded_bands:
        return F.lit(getter(last_band))
    adjusted_km = distance_km + model.extra_km
    return case_when(
        (adjusted_km < band.below_km, getter(band)) for band in bounded_bands
    ).otherwise(getter(last_band))


def rate_band(mode: Column, distance_km: Column) -> Column:
    """Return the name of a trip's rate band, or 'unknown' if the distance is null."""
    band_by_mode = {
        name: _get_band_attribute(model, distance_km, lambda band: band.name)
        for name, model in EMISSION_MODELS.items()
    }
    return F.when(distance_km.isNull(), "unknown").otherwise(
        switch_on_label(mode, band_by_mode)
    )


def one_way_emissions_tonnes(mode: Column, distance_km: Column) -> Column:
    """Tonnes emitted by one leg. A flight of unknown length counts as 0; other gaps are null."""
    kg_by_mode = {
        name: (distance_km + model.extra_km)
        * model.detour
        * _get_band_attribute(model, distance_km, lambda band: band.kg_per_km)
        for name, model in EMISSION_MODELS.items()
    }
    kg_by_mode[PLANE] = F.coalesce(kg_by_mode[PLANE], F.lit(0.0))
    return switch_on_label(mode, kg_by_mode) / KG_PER_TONNE
