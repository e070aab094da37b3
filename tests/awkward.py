"""Raw tables with a high rate of edge cases. All data is synthetic, and much of it is deliberately corrupted."""

import random
from collections.abc import Sequence
from datetime import date, timedelta
from pathlib import Path

from carbontally.domain import DEFAULT_MODEL, MODES, OFFICE_CITIES, OFFICE_SITES
from tests.builders import Record, write_tables

# Strings that expose bugs in trimming, quoting, null markers, or sorting by anything other than code point.
EDGE_CASE_STRINGS = (
    None,
    "",
    " ",
    "\u00a0",
    "a;b",
    "a,b",
    'say "hi"',
    '"',
    "back\\",
    "two\nlines",
    "null",
    "\uff21",
    "\U0001f600",
)

_PLACES = [
    ("Paris", "France", 48.86, 2.35),
    ("Berlin", "Allemagne", 52.52, 13.40),
    ("London", "England", 51.51, -0.13),
    ("Los Angeles", "USA", 34.05, -118.24),
    ("New-York", "USA", 40.71, -74.01),
    ("Shanghai", "Chine", 31.23, 121.47),
    ("Compiègne", "France", 49.42, 2.83),
    ("Lille", None, 50.63, 3.06),
    ("Paris", "USA", 33.66, -95.56),
    ("Twin", "France", 48.86, 2.35),
    ("Antipode", "Chine", -31.2, -58.6),
    ("East", "USA", 0.0, 179.9),
    ("West", "USA", 0.0, -179.8),
    ("Null Island", "USA", 0.0, 0.0),
    ("Pole", "USA", 90.0, 10.0),
]
_CITIES = (
    *(place[0] for place in _PLACES),
    "paris",
    "Paris ",
    "Pariss",
    "Compie\u0300gne",
    "Cached",
    "Atlantis",
)
_COUNTRIES = ("France", "USA", "Chine", "England")
_TYPES = ("PC portable", "PC portable durci", "PC fixe sans ecran", "Ecran", "Écran")
_MODELS = (
    "Alpha 1",
    "Alpha 1 ",
    "alpha 1",
    "Beta 2",
    "Gamma 3",
    DEFAULT_MODEL,
    "Modèle par défaut",
)

# US and European DST transitions, a leap day, and reporting period boundaries.
_DAYS = tuple(
    map(
        date.fromisoformat,
        """2023-12-31 2024-01-01 2024-02-29 2024-03-10 2024-03-31 2024-04-30 2024-05-01 2024-05-04 2024-05-08
        2024-06-30 2024-07-01 2024-07-02 2024-09-30 2024-10-27 2024-10-31 2024-11-03 2024-12-31 2025-01-31""".split(),
    )
)
_INVALID_TIMESTAMPS = (
    None,
    "",
    "2024-02-30 10:00:00",
    "2024-05-01T10:00:00",
    "2024-05-01 24:00:00",
    " 2024-05-01 10:00:00",
)


class EdgeCaseRecordGenerator:
    """Seeded generator of records with frequent collisions on id, date and employee."""

    def __init__(self, seed: int, edge_cases: Sequence[str | None] = EDGE_CASE_STRINGS):
        self.random = random.Random(seed)
        self._nasty = edge_cases

    def pick(self, typical_values: Sequence) -> object:
        return self.random.choice(
            typical_values if self.random.random() < 0.9 else self._nasty
        )

    def _shared(self, id_column: str, time_column: str) -> Record:
        file_date = self.random.choice(_DAYS)
        event_date = file_date - timedelta(self.random.choice([0] * 12 + [1, 40, -1]))
        timestamp = f"{event_date} {self.random.randrange(24):02d}:{self.random.choice(['00:00', '30:15', '59:59'])}"
        return {
            id_column: self.pick([f"R{self.random.randrange(700)}"] * 9 + ["SHARED"]),
            "id_personnel": self.pick([f"E{self.random.randrange(44)}"] * 2 + ["E0"]),
            "nom_personnel": self.pick(["Doe"]),
            "prenom_personnel": "Sam",
            time_column: (
                timestamp
                if self.random.random() < 0.99
                else self.random.choice(_INVALID_TIMESTAMPS)
            ),
            "site": self.random.choice(
                [*OFFICE_SITES, *OFFICE_SITES, "ANNEXE", "paris"]
            ),
            "file_date": file_date,
        }

    def trip(self) -> Record:
        return {
            **self._shared("id_mission", "date_mission"),
            "type_mission": self.pick(
                [
                    "Konferenz",
                    "Conférence",
                    "Meeting",
                    "Réunion",
                    "Schulung",
                    "conference",
                ]
            ),
            "ville_depart": self.pick([*OFFICE_CITIES * 4, *_CITIES]),
            "pays_depart": self.pick(_COUNTRIES),
            "ville_destination": self.pick(_CITIES),
            "pays_destination": self.pick(_COUNTRIES),
            "transport": self.pick([*MODES, "Avion", "Train", "avion"]),
            "aller_retour": self.pick(["oui", "non", "Oui"]),
        }

    def purchase(self) -> Record:
        details = {"type_materiel": self.pick(_TYPES), "modele": self.pick(_MODELS)}
        return {**self._shared("id_materielinfo", "date_achat"), **details}

    def with_copies(self, records: list[Record]) -> list[Record]:
        """Return the records plus some exact duplicates and some copies redelivered a day later."""
        redelivered = [
            {**row, "file_date": row["file_date"] + timedelta(1)}
            for row in self.random.sample(records, 40)
        ]
        return [*records, *self.random.sample(records, 40), *redelivered]


def _with_row_numbers(rows: list[tuple]) -> list[tuple]:
    """Prepend ``row_no`` to each row and return the rows in reverse priority order."""
    return [(row_no, *row) for row_no, row in enumerate(rows, 1)][::-1]


def write_edge_case_tables(output_dir: Path) -> str:
    generator = EdgeCaseRecordGenerator(seed=7)
    jobs = (
        "Cadre",
        "Führungskraft",
        "Data Engineer",
        "Dateningenieur",
        "Computer Engineer",
        "cadre",
    )
    sites = (*OFFICE_SITES, "PARIS", "NEWYORK", "LOSANGELES", "Annexe n°2 [50%]+")
    birth_dates = (None, date(1901, 1, 1), date(1985, 12, 31), date(2000, 2, 29))
    staff = [
        (
            f"E{n}",
            generator.random.choice(EDGE_CASE_STRINGS),
            "Sam",
            generator.pick(jobs),
            generator.random.choice(birth_dates),
            sites[n % len(sites)],
        )
        for n in range(-5, 40)
    ]
    catalogue = [
        ("PC portable", DEFAULT_MODEL, 100.0),
        ("PC portable", "Alpha 1", 200.5),
        ("Ecran", "Alpha 1", 600.25),
        ("Ecran", "Beta 2", None),
        ("Ecran", "Beta 2", 70.0),
        ("Ecran", DEFAULT_MODEL, None),
        ("PC portable", DEFAULT_MODEL, 110.0),
        (None, DEFAULT_MODEL, 999.0),
        (None, "Alpha 1 ", 0.0),
        (" ", DEFAULT_MODEL, 3.0),
        ("Ecran", "Alpha 1", None),
        *(
            ("PC fixe sans ecran", model, 31.0 + i)
            for i, model in enumerate(EDGE_CASE_STRINGS)
        ),
    ]
    distances = [
        ("Berlin", "Paris", 905.0),
        ("Paris", "Berlin", 1.0),
        ("Paris", "Lille", 200.0),
        ("London", "Atlantis", 3405.0),
        ("London", "London", 12.0),
        ("a,b", "Berlin", 0.0),
        ("Paris", "London", 344.0),
    ]
    return write_tables(
        output_dir,
        trip_feed=generator.with_copies([generator.trip() for _ in range(1500)]),
        purchase_feed=generator.with_copies(
            [generator.purchase() for _ in range(1200)]
        ),
        staff=staff,
        equipment_catalogue=_with_row_numbers(catalogue),
        gazetteer=_with_row_numbers(_PLACES),
        coordinates_cache=_with_row_numbers(
            [("Lille", 50.6, 3.1), ("Lille", 0.0, 0.0), ("Cached", 52.0, 13.0)]
        ),
        distances_cache=_with_row_numbers(distances),
    )
