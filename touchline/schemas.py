"""Raw input schemas, and the schemas and constraints of the warehouse tables."""

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class RawLayout:
    """The layout of a raw input: string columns plus ``src_seq``, the row's unique sequence number in the source.

    ``fields`` maps header names to column names. A row is valid if its ``date``, ``numbers`` and
    ``names`` columns are all valid; the other columns are not validated.
    """

    source: str
    fields: Mapping[str, str]
    date: str
    numbers: tuple[str, ...]
    names: tuple[str, ...]

    @property
    def header(self) -> str:
        return ",".join(self.fields)

    @property
    def columns(self) -> list[str]:
        return list(self.fields.values())

    @property
    def checked(self) -> list[str]:
        return [
            column
            for column in self.columns
            if column in (self.date, *self.numbers, *self.names)
        ]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["src_seq bigint", *(f"{column} string" for column in self.columns)]
        )


RAW_RESULTS = RawLayout(
    source="results",
    fields={
        "date": "result_date",
        "home_team": "home_team",
        "away_team": "away_team",
        "home_score": "home_score",
        "away_score": "away_score",
        "tournament": "tournament",
        "city": "city",
        "country": "country",
        "neutral": "neutral",
    },
    date="result_date",
    numbers=("home_score", "away_score"),
    names=("home_team", "away_team", "tournament", "country"),
)

RAW_RATINGS = RawLayout(
    source="ratings",
    fields={
        "date": "rating_date",
        "team": "team",
        "rating": "rating",
        "change": "rating_change",
    },
    date="rating_date",
    numbers=("rating",),
    names=("team",),
)

FILE_LINES_SCHEMA = "file_name string, line_no int, line_text string"
BROKEN_LINES_SCHEMA = (
    "file_name string, record_no bigint, line_text string, reason string"
)


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table definition. The first column is the primary key.

    Constraint validation, the append job and the database DDL all derive their rules from this spec.
    """

    name: str
    types: Mapping[str, str]
    required: tuple[str, ...]
    references: Mapping[str, "TableSpec"] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def label(self) -> str | None:
        """The name column of a dimension, or ``None`` for a fact table."""
        return next(
            (column for column, dtype in self.types.items() if dtype == "string"), None
        )

    @property
    def date(self) -> str | None:
        """The date column used to partition a fact table by year, or ``None`` for a dimension."""
        return next(
            (column for column, dtype in self.types.items() if dtype == "date"), None
        )

    @property
    def schema(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.types.items())


COUNTRIES = TableSpec(
    name="countries",
    types={"country_id": "bigint", "country_name": "string"},
    required=("country_id", "country_name"),
)

TOURNAMENTS = TableSpec(
    name="tournaments",
    types={"tournament_id": "bigint", "tournament_name": "string"},
    required=("tournament_id", "tournament_name"),
)

MATCHES = TableSpec(
    name="matches",
    types={
        "match_id": "bigint",
        "match_date": "date",
        "home_team_id": "bigint",
        "away_team_id": "bigint",
        "home_team_score": "int",
        "away_team_score": "int",
        "tournament_id": "bigint",
        "location_country_id": "bigint",
        "winner_id": "bigint",
        "home_team_rating": "int",
        "away_team_rating": "int",
    },
    required=(
        "match_id",
        "match_date",
        "home_team_id",
        "away_team_id",
        "home_team_score",
        "away_team_score",
    ),
    references={
        "home_team_id": COUNTRIES,
        "away_team_id": COUNTRIES,
        "tournament_id": TOURNAMENTS,
        "location_country_id": COUNTRIES,
        "winner_id": COUNTRIES,
    },
)

RATINGS = TableSpec(
    name="ratings",
    types={
        "rating_id": "bigint",
        "rating": "int",
        "country_id": "bigint",
        "rating_date": "date",
    },
    required=("rating_id", "rating", "rating_date"),
    references={"country_id": COUNTRIES},
)

DIMENSIONS = (COUNTRIES, TOURNAMENTS)
FACTS = (MATCHES, RATINGS)
WAREHOUSE_TABLES = DIMENSIONS + FACTS
FACT_DATES = {spec.name: spec.date for spec in FACTS}
