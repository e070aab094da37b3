"""Domain constants: offices, label translations and emission factors."""

from typing import NamedTuple


class Office(NamedTuple):
    site: str
    city: str
    zone: str


# Site code (used in paths and staff registers), city (as spelled in trip records) and time zone.
OFFICES = (
    Office("BERLIN", "Berlin", "Europe/Berlin"),
    Office("LONDON", "London", "Europe/London"),
    Office("LOSANGELES", "Los Angeles", "America/Los_Angeles"),
    Office("NEWYORK", "New-York", "America/New_York"),
    Office("PARIS", "Paris", "Europe/Paris"),
    Office("SHANGHAI", "Shanghai", "Asia/Shanghai"),
)
OFFICE_SITES = tuple(office.site for office in OFFICES)
OFFICE_CITIES = tuple(office.city for office in OFFICES)
EUROPEAN_OFFICE_COUNTRIES = ("Allemagne", "England", "France")

REPORTING_ZONE = "Europe/Paris"
REPORT_YEAR = 2024

# French job titles mapped to their English and German translations.
JOB_TITLES = {
    "Cadre": ("Business Executive", "Führungskraft"),
    "DRH": ("HRD", "Personalleiter"),
    "Economiste": ("Economist", "Ökonom"),
    "Ingénieur Data": ("Data Engineer", "Dateningenieur"),
    "Ingénieur Informaticien": ("Computer Engineer", "Computeringenieur"),
}

# French trip types mapped to their English and German translations.
TRIP_TYPES = {
    "Conférence": ("Conference", "Konferenz"),
    "Développement": ("Development", "Entwicklung"),
    "Formation": ("Vocational Training", "Schulung"),
    "Rencontre entreprises": ("Business Meeting", "Geschäftstreffen"),
    "Réunion": ("Team Meeting", "Meeting"),
}
OTHER_TRIP_TYPE = "Autre"

# Transport modes that have an emission model, as spelled in the feeds.
PLANE = "Avion"
TAXI = "Taxi"
TRAIN = "Train"
TRANSIT = "Transports en commun"
GROUND_MODES = (TAXI, TRAIN, TRANSIT)
MODES = (PLANE, *GROUND_MODES)

ROUND_TRIP = "oui"
DEFAULT_MODEL = "modèle par défaut"

# Destinations without an airport, mapped to the city whose airport serves them.
AIRPORT_GATEWAYS = {"Compiègne": "Paris"}

# Distance assumed for a ground trip that starts and ends in the same city.
SAME_CITY_KM = 5.0
KG_PER_TONNE = 1000.0


class RateBand(NamedTuple):
    """An emission factor applied to the full distance of trips shorter than ``below_km`` (None: no upper bound)."""

    name: str
    below_km: float | None
    kg_per_km: float


class EmissionModel(NamedTuple):
    """Parameters for converting distance to emissions for one transport mode.

    ``extra_km`` is added before the band is selected; ``detour`` multiplies the distance afterwards.
    """

    extra_km: float
    detour: float
    bands: tuple[RateBand, ...]


# Emission factors by mode, in kilograms of CO2 equivalent per kilometre. Taxi trips count twice
# their road distance; the transit detour factor is the mean of suburban rail, metro and bus.
EMISSION_MODELS = {
    PLANE: EmissionModel(
        extra_km=95.0,
        detour=1.0,
        bands=(
            RateBand("short", 1000, 0.2586),
            RateBand("medium", 3500, 0.1875),
            RateBand("long", None, 0.152),
        ),
    ),
    TAXI: EmissionModel(
        extra_km=0.0, detour=1.2 * 2, bands=(RateBand("all", None, 0.2156),)
    ),
    TRAIN: EmissionModel(
        extra_km=0.0,
        detour=1.2,
        bands=(RateBand("short", 200, 0.018), RateBand("long", None, 0.0033)),
    ),
    TRANSIT: EmissionModel(
        extra_km=0.0,
        detour=(1.2 + 1.7 + 1.5) / 3,
        bands=(RateBand("all", None, 0.047),),
    ),
}
