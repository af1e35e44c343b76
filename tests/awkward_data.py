"""A small dataset covering the edge cases that the table schemas allow.

All data is synthetic, and much of the text is intentionally malformed. It includes names shared by
several ids, unknown and negative ids, 32-bit boundary values, extreme dates, ties and malformed CSV lines.
"""

import random
from datetime import timedelta

from tests.support import parse_iso_date
from touchline.config import MAJOR_TOURNAMENTS, MISSING_MARKERS, TEAM_ALIASES
from touchline.schemas import RAW_RESULTS

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)

TEAM_NAMES = [
    "England",
    "Brazil",
    "Argentina",
    "Germany",
    "draw",
    "Côte \U00020bb7",
    "Côte \uff21",
    'Isle "B", North',
]
EDGE_CASE_NAMES = [
    *TEAM_ALIASES,
    *(
        "West\xa0Germany",
        "Northern Ireland",
        "england",
        "England ",
        "Englnd",
        "O'Brazil\\",
        " ",
        "#N/A\xa0N/A",
    ),
    *("Co\u0302te \U00020bb7", "\U00020bb7" * 100, "x" * 101),
]
TOURNAMENTS = [
    *MAJOR_TOURNAMENTS[:3],
    "Friendly",
    "Friendly ",
    "FRIENDLY",
    "FIFA\xa0World Cup",
    "All",
]
EDGE_CASE_DATES = [
    *(
        "2/3/2001",
        "13/2/2001",
        "02/02/2002",
        "2001/2/3",
        " 2001-2-3 ",
        "2/29/2004",
        "29/02/2004",
        "1678-01-01",
    ),
    *(
        "2261-12-31",
        "1677-12-31",
        "2262-01-01",
        "2003-02-29",
        "2/30/2004",
        "13/13/2001",
        "0/1/2001",
        "7/8/94",
    ),
    *(
        "2001-02-03\n",
        "\t2001-02-03",
        "2001-02-03T10:00",
        "2001-02",
        "2001",
        "٢٠٠١-02-03",
        "2001-002-03",
    ),
]
EDGE_CASE_NUMBERS = [
    *(
        "10",
        "+2",
        "-1",
        "-0.9",
        "2.99",
        " 3 ",
        "007",
        "0",
        str(INT_MAX),
        f"{INT_MIN}.9",
        str(INT_MAX + 1),
    ),
    *(
        "1.",
        ".5",
        "1e3",
        "3 (aet)",
        "1,5",
        "2\n",
        "\t2",
        "٣",
        "-",
        "+",
        ".",
        " ",
        "x",
        "9" * 50,
        "0" * 50 + "4",
    ),
]
BOUNDARY_DATES = [
    *(
        "1999-12-31",
        "2000-01-01",
        "2000-03-31",
        "2019-12-31",
        "2020-01-01",
        "2025-12-31",
        "2026-01-01",
    ),
    *(
        "2026-02-28",
        "2026-03-01",
        "1903-12-31",
        "1904-01-01",
        "1969-12-31",
        "1500-06-01",
        "9999-12-31",
    ),
]
CSV_FIELDS = [
    *(
        "a",
        "",
        " b ",
        "NA",
        '"NA"',
        '""',
        '"x,y"',
        '"say ""hi"""',
        '""""',
        '""""""',
        '"a"",""b"',
        "é\U00020bb7",
    ),
    *(
        "#c",
        "back\\slash",
        '"back\\"',
        '" "',
        "\x00",
        '"\x00"',
        "tab\t",
        "a\rb",
        '"a\rb"',
    ),
]
MALFORMED_CSV_FIELDS = ['"open', 'in"side', '"x"y', ' "x"', '"x" ', '"']


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    countries = list(
        zip(
            [-3, 0, 1, 2, 5, 8, 13, 21, 34, 2**40, 55],
            [*TEAM_NAMES, "England", "Brazil", "Idle"],
        )
    )
    tournaments = list(
        enumerate([*TOURNAMENTS[:5], "All", MAJOR_TOURNAMENTS[0]], start=-1)
    )

    def maybe_replace(value, edge_cases, probability=0.04):
        return rng.choice(edge_cases) if rng.random() < probability else value

    def random_date():
        typical_date = parse_iso_date("2016-01-01") + timedelta(
            rng.randrange(24) * 91 + rng.randrange(2)
        )
        return maybe_replace(
            typical_date, [parse_iso_date(text) for text in BOUNDARY_DATES], 0.2
        )

    def random_team_id():
        return maybe_replace(rng.choice(countries[:-1])[0], [404, 405])

    def random_rating():
        return maybe_replace(
            rng.randrange(1300, 1900, 50) + rng.choice([-1, 0, 0, 1]),
            [0, -20, INT_MAX, INT_MIN],
        )

    def random_stored_match(match_id):
        home, away = random_team_id(), random_team_id()
        scores = [
            maybe_replace(rng.randrange(4), [-1, 12, INT_MAX, INT_MIN], 0.01)
            for _ in range(2)
        ]
        tournament = maybe_replace(rng.choice(tournaments)[0], [None, 404])
        host = rng.choice([home, home, away, random_team_id(), None])
        winner = rng.choice([home, away, None])
        ratings = [maybe_replace(random_rating(), [None]) for _ in range(2)]
        return (
            match_id,
            random_date(),
            home,
            away,
            *scores,
            tournament,
            host,
            winner,
            *ratings,
        )

    def fuzz_field(value, edge_cases):
        return maybe_replace(
            maybe_replace(str(value), edge_cases, 0.1), [None, *MISSING_MARKERS], 0.02
        )

    def random_name():
        return fuzz_field(rng.choice(TEAM_NAMES), EDGE_CASE_NAMES)

    def random_raw_result(seq):
        scores = [fuzz_field(rng.randrange(4), EDGE_CASE_NUMBERS) for _ in range(2)]
        tournament = fuzz_field(
            rng.choice([*TOURNAMENTS, *[MAJOR_TOURNAMENTS[0]] * 4]), EDGE_CASE_NAMES
        )
        return (
            seq,
            fuzz_field(random_date(), EDGE_CASE_DATES),
            random_name(),
            random_name(),
            *scores,
            tournament,
            random_name(),
            random_name(),
            None,
        )

    def random_raw_rating(seq):
        return (
            seq,
            fuzz_field(random_date(), EDGE_CASE_DATES),
            random_name(),
            fuzz_field(random_rating(), EDGE_CASE_NUMBERS),
            fuzz_field(0, EDGE_CASE_NUMBERS),
        )

    def random_csv_line():
        return ",".join(
            maybe_replace(rng.choice(CSV_FIELDS), MALFORMED_CSV_FIELDS)
            for _ in range(rng.randrange(12))
        )

    def sample_ids(count):
        return rng.sample(range(-50, 5 * count), count)

    staged_rows = [
        tuple(
            maybe_replace(value, [None], 0.02)
            for value in random_stored_match(rng.randrange(300))
        )
        for _ in range(300)
    ]
    headers = {
        "good": RAW_RESULTS.header,
        "padded": RAW_RESULTS.header + " ",
        "bare": random_csv_line(),
        "blank": "",
    }
    return {
        "raw_results": [random_raw_result(seq * 2**33) for seq in sample_ids(1500)],
        "raw_ratings": [random_raw_rating(seq) for seq in sample_ids(500)],
        "result_lines": [
            *((file, 1, header) for file, header in headers.items()),
            *((file, 2, RAW_RESULTS.header) for file in [*headers, "headless"]),
            *(
                (file, line_number, random_csv_line())
                for file in [*headers, "headless"]
                for line_number in range(3, 400)
            ),
        ],
        "stored_countries": countries,
        "stored_tournaments": tournaments,
        "stored_matches": [
            random_stored_match(match_id) for match_id in sample_ids(1500)
        ],
        "stored_ratings": [
            (
                rating_id,
                random_rating(),
                maybe_replace(random_team_id(), [None]),
                random_date(),
            )
            for rating_id in sample_ids(500)
        ],
        "staged_matches": staged_rows + staged_rows[:30],
    }
