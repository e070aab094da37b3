"""Definitions of the two daily feeds, so that both can share one implementation."""

from dataclasses import dataclass

# A source file is identified by the sending site and its local date.
FILE_KEY = ("site", "file_date")

PERSON_COLUMNS = ("id_personnel", "nom_personnel", "prenom_personnel")


def header_name(column: str) -> str:
    """Return the header used for a column in the offices' source files."""
    return "TYPE" if column == "type_materiel" else column.upper()


@dataclass(frozen=True)
class Feed:
    """The columns, source file naming and target tables of one record type.

    ``details`` are the attribute columns of the trip or item. They are stored in the dimension
    table and used, in order, as tie-breakers between versions of the same id.
    """

    name: str
    id: str
    time: str
    details: tuple[str, ...]
    folder_suffix: str
    file_prefix: str
    raw_table: str
    dimension_table: str
    fact_table: str

    @property
    def fields(self) -> tuple[str, ...]:
        """The columns of a source record, in their default order."""
        return (self.id, *PERSON_COLUMNS, self.time, *self.details)

    @property
    def fact_key(self) -> tuple[str, ...]:
        return (self.id, "id_personnel", "keydate")

    @property
    def raw_schema(self) -> str:
        return ", ".join(
            [
                *(f"{name} string" for name in self.fields),
                "site string",
                "file_date date",
            ]
        )

    @property
    def dimension_schema(self) -> str:
        return ", ".join(
            [*(f"{name} string" for name in (self.id, *self.details)), "ges double"]
        )

    @property
    def fact_schema(self) -> str:
        return f"{self.id} string, id_personnel string, keydate int"


TRIPS = Feed(
    name="trip",
    id="id_mission",
    time="date_mission",
    details=(
        "type_mission",
        "ville_depart",
        "pays_depart",
        "ville_destination",
        "pays_destination",
        "transport",
        "aller_retour",
    ),
    folder_suffix="MISSION",
    file_prefix="MISSION",
    raw_table="trip_feed",
    dimension_table="mission",
    fact_table="faits_mission",
)

PURCHASES = Feed(
    name="purchase",
    id="id_materielinfo",
    time="date_achat",
    details=("type_materiel", "modele"),
    folder_suffix="INFORMATIQUE",
    file_prefix="MATERIEL_INFORMATIQUE",
    raw_table="purchase_feed",
    dimension_table="materiel",
    fact_table="faits_materiel",
)

FEEDS = (TRIPS, PURCHASES)
