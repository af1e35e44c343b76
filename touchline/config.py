"""Domain constants and report parameter classes."""

from dataclasses import dataclass
from datetime import date

# Exact names of the tournaments classified as major.
MAJOR_TOURNAMENTS = (
    "FIFA World Cup",
    "UEFA Euro",
    "Copa América",
    "AFC Asian Cup",
    "Gold Cup",
    "African Cup of Nations",
)
WORLD_CUP = "FIFA World Cup"

# Label for rollup rows that aggregate across tournaments or decades.
ALL = "All"

# Default teams for rating time series when the user specifies none.
FEATURED_TEAMS = ("England", "Brazil", "Argentina")

# Maps former or alternative team names to their canonical warehouse names.
TEAM_ALIASES = {
    "West Germany": "Germany",
    "East Germany": "German DR",
    "Ireland": "Republic of Ireland",
    "Czechia": "Czech Republic",
    "Democratic Republic of Congo": "DR Congo",
}

# Maps teams that remain separate after a load to the team each should be merged into.
TEAM_MERGERS = {
    "German DR": "Germany",
    "Czechia Minor": "Czech Republic",
    "Outer Ireland": "Republic of Ireland",
}

# Strings that represent missing values in spreadsheet and dataframe exports.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Default date formats for parsing, in priority order.
DATE_FORMATS = ("Y-M-D", "M/D/Y", "D/M/Y", "Y/M/D")

# Date formats used when reprocessing quarantined rows.
LENIENT_DATE_FORMATS = (*DATE_FORMATS, "Y-M-D HH:MM:SS", "M/D/YY", "D/M/YY")

MAX_NAME_LENGTH = 100

# On the Elo scale an average team has 1500 points, and a lead of 400 means odds of ten to one.
ELO_START = 1500
ELO_SCALE = 400


@dataclass(frozen=True)
class DateWindow:
    """Date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    @property
    def years(self) -> range:
        return range(
            self.start.year, self.end.year + (self.end > date(self.end.year, 1, 1))
        )


@dataclass(frozen=True)
class UpsetRule:
    """Upset eligibility thresholds, and the minimum number of eligible matches to report a team.

    The minimum rating gap is ``loss_gap`` for a match with a winner and ``draw_gap`` for a draw.
    """

    min_matches: int = 6
    loss_gap: int = 150
    draw_gap: int = 250


@dataclass(frozen=True)
class GapBins:
    """``count`` bins of ``width`` rating points each: 1-50, 51-100 and so on."""

    width: int = 50
    count: int = 10


# Published ratings are unreliable before 2000. The last 2025 ratings snapshot remains valid for
# the following two months, so the match window ends later than the rating window.
RATING_WINDOW = DateWindow(date(2000, 1, 1), date(2026, 1, 1))
MATCH_WINDOW = DateWindow(date(2000, 1, 1), date(2026, 3, 1))

UPSET_RULE = UpsetRule()
GAP_BINS = GapBins()
