"""Check jobs against hand-computed results to catch bugs shared by a job and its reference SQL."""

import math

import pytest

from tests.support import (
    assert_same_rows,
    parse_iso_date,
    make_match,
    make_raw_rating,
    make_raw_result,
)
from touchline.catalog import JOBS

GOLD_CUP, FRIENDLY = 1, 2


@pytest.fixture
def check(spark, data):
    def assert_job_output(job_name, expected, tolerance=1e-9, **tables):
        countries = [(1, "Alba"), (2, "Bravia"), (3, "Corva"), (4, "Dunmark")]
        data_dir = data(
            stored_countries=countries,
            stored_tournaments=[(1, "Gold Cup"), (2, "Friendly")],
            **tables,
        )
        assert_same_rows(JOBS[job_name](spark, data_dir).collect(), expected, tolerance)

    return assert_job_output


SEASON_MATCHES = [
    make_match(1, "1999-12-31", (1, 2), (3, 1), (1600, 1400), host=1),
    make_match(3, "2005-05-05", (2, 1), (2, 0), (1500, 0), host=1),
    make_match(2, "2005-05-05", (1, 2), (1, 1), (1700, None), host=3),
    make_match(4, "2009-01-01", (3, 1), (0, 0)),
    make_match(5, "2000-01-01", (3, 3), (5, 0), host=3),
]


def test_head_to_head(check):
    expected = [
        (
            1,
            2,
            3,
            1,
            1,
            1,
            4,
            4,
            parse_iso_date("1999-12-31"),
            parse_iso_date("2005-05-05"),
            2,
        ),
        (
            1,
            3,
            1,
            0,
            1,
            0,
            0,
            0,
            parse_iso_date("2009-01-01"),
            parse_iso_date("2009-01-01"),
            None,
        ),
    ]
    check("head_to_head", expected, stored_matches=SEASON_MATCHES)


def test_team_records(check):
    expected = [
        (1, "Alba", 4, 1, 2, 1, 4, 4, 1450.0),
        (2, "Bravia", 3, 1, 1, 1, 4, 4, 1650.0),
        (3, "Corva", 1, 0, 1, 0, 0, 0, None),
        (4, "Dunmark", 0, 0, 0, 0, 0, 0, None),
    ]
    check("team_records", expected, stored_matches=SEASON_MATCHES)


def test_host_advantage(check):
    expected = [
        (1990, "home", 1, 1, 0, 0, 3.0, 1.0),
        (2000, "home", 2, 1, 0, 1, 2.5, 0.5),
        (2000, "away", 1, 1, 0, 0, 2.0, 0.0),
        (2000, "neutral", 1, 0, 1, 0, 1.0, 1.0),
        (2000, "unknown", 1, 0, 1, 0, 0.0, 0.0),
    ]
    check(
        "host_advantage",
        expected,
        stored_matches=[
            *SEASON_MATCHES,
            make_match(6, "2009-12-31", score=(0, 1), host=1),
        ],
    )


def test_match_anomalies(check):
    match_date = parse_iso_date("2010-06-11")
    wrong_winner = (
        4,
        parse_iso_date("2011-01-01"),
        1,
        2,
        1,
        1,
        GOLD_CUP,
        None,
        2,
        None,
        None,
    )
    matches = [
        make_match(1),
        make_match(2, teams=(3, 1)),
        make_match(3, teams=(4, 4), score=(-1, 0)),
        wrong_winner,
    ]
    expected = [
        (1, match_date, "double_booked", 1),
        (2, match_date, "double_booked", 1),
        (3, match_date, "self_match", 4),
        (3, match_date, "negative_score", None),
        (4, parse_iso_date("2011-01-01"), "wrong_winner", None),
    ]
    check(
        "match_anomalies",
        expected,
        stored_matches=[*matches, make_match(5, "2011-01-01", teams=(2, 1))],
    )


def test_rating_anomalies(check):
    series = zip(
        [2001, 2002, 2002, 2003, 2004, 2004, 2005, 2006],
        [1500, 1400, 1650, 0, 1500, 1500, 1351, 1900],
    )
    ratings = [
        (n, rating, 1, parse_iso_date(f"{year}-01-01"))
        for n, (year, rating) in enumerate(series)
    ]
    expected = [
        (1, parse_iso_date("2002-01-01"), "conflict", 1650),
        (1, parse_iso_date("2002-01-01"), "spike", 1650),
        (1, parse_iso_date("2003-01-01"), "not_positive", 0),
    ]
    check(
        "rating_anomalies",
        expected,
        stored_ratings=[*ratings, (99, 0, None, parse_iso_date("2001-01-01"))],
    )


def test_duplicate_fixtures(check):
    raw_results = [
        make_raw_result(1, score="2-1"),
        make_raw_result(4, "6/11/2010", "Bravia", "Alba", "1-2.0", "Cup"),
        make_raw_result(7, score="1-2"),
        make_raw_result(8, score="NA-NA"),
        make_raw_result(9, "2010-06-12"),
        make_raw_result(10, away="Alba"),
        make_raw_result(11, away="Alba"),
    ]
    check(
        "duplicate_fixtures",
        [(parse_iso_date("2010-06-11"), "Alba", "Bravia", 3, 2, 1, 7)],
        raw_results=raw_results,
    )


def test_reload_impact(check):
    existing = [
        make_match(1, "2001-01-01"),
        make_match(2, score=(5, 5)),
        make_match(3),
        make_match(4, "2010-07-01"),
    ]
    incoming = [
        make_raw_result(1),
        make_raw_result(2, "2010-07-01", score="2-0"),
        make_raw_result(3, home="Bravia", away="Alba"),
    ]
    check(
        "reload_impact",
        [(2001, 0, 1, 0, 0), (2010, 1, 0, 1, 1)],
        stored_matches=existing,
        raw_results=incoming,
    )


def test_upset_threshold_sweep(check):
    cases = [((0, 1), 50), ((1, 0), 100), ((1, 1), 100), ((0, 1), 49)]
    matches = [
        make_match(n, score=score, ratings=(1500 + gap, 1500))
        for n, (score, gap) in enumerate(cases)
    ]
    expected = [("Gold Cup", 50, 50, 3, 2, 2 / 3), ("Gold Cup", 50, 100, 3, 2, 2 / 3)]
    expected += [("Gold Cup", 100, 100, 2, 1, 0.5)]
    for draw_gap in range(150, 501, 50):
        expected += [
            ("Gold Cup", 50, draw_gap, 2, 1, 0.5),
            ("Gold Cup", 100, draw_gap, 1, 0, 0.0),
        ]
    friendly = make_match(9, ratings=(2000, 1000), tournament=FRIENDLY)
    check("upset_threshold_sweep", expected, stored_matches=[*matches, friendly])


def test_proven_underdogs(check):
    results = (
        [(2, n < 4) for n in range(6)]
        + [(3, n < 30) for n in range(50)]
        + [(4, False)] * 6
    )
    matches = [
        make_match(n, teams=(1, team), score=(1, 2 * won), ratings=(1900, 1500))
        for n, (team, won) in enumerate(results)
    ]
    # 95% Wilson score intervals for win rates of 30/50 and 4/6.
    ranking = [
        (1, "Corva", 50, 30, 0.4618, 0.7239),
        (2, "Bravia", 6, 4, 0.3000, 0.9032),
    ]
    expected = [
        (selection, *row) for selection in ("All", "Gold Cup") for row in ranking
    ]
    check("proven_underdogs", expected, tolerance=1e-3, stored_matches=matches)


def test_scoring_trends(check):
    scores = {1990: (0, 0), 2000: (2, 1), 2010: (3, 1)}
    matches = [
        make_match(year, f"{year}-01-01", score=score, tournament=FRIENDLY)
        for year, score in scores.items()
    ]
    # Residuals are -1/3, 2/3, -1/3 for goals (0, 3, 4), half that magnitude for draws (1, 0, 0), and zero for margins.
    expected = [
        ("All", "goals", 3, 2.0, math.sqrt(1 / 3)),
        ("All", "margin", 3, 1.0, 0.0),
        ("All", "draw", 3, -0.5, math.sqrt(1 / 12)),
    ]
    check(
        "fit_scoring_trends",
        expected,
        stored_matches=[*matches, make_match(1, tournament=None)],
    )


def test_scoring_era_break(check):
    scores = {1950: (4, 4), 1960: (4, 3), 1970: (2, 0)}
    # Goals are 8, 7, 2 and draws 1, 0, 0. For margins (0, 1, 2), both candidate change points fit equally well.
    expected = [
        ("goals", 1970, 2, 1, 7.5, 2.0),
        ("margin", 1960, 1, 2, 0.0, 1.5),
        ("draw", 1960, 1, 2, 1.0, 0.0),
    ]
    check(
        "scoring_era_break",
        expected,
        stored_matches=[
            make_match(y, f"{y}-01-01", score=s) for y, s in scores.items()
        ],
    )


def test_previews_count_only_prior_matches_in_same_rating_gap_bin(check):
    ratings = [
        ("1999-01-01", "Alba", 1500),
        ("1999-01-01", "Bravia", 1510),
        ("2010-06-11", "Alba", 2000),
    ]
    raw_results = [
        make_raw_result(1, "1999-12-31"),
        *(
            make_raw_result(seq, "2005-01-01", score=score)
            for seq, score in enumerate(["1-0", "1-0", "2-2", "0-3"], 2)
        ),
        make_raw_result(6, "2005-01-02", "Bravia", "Alba"),
        make_raw_result(7, "2005-01-01", score="NA-NA"),
        make_raw_result(8, score="NA-NA"),
        make_raw_result(9, score="-NA", tournament="Gold Cup"),
        make_raw_result(10, "2011-01-01", score="1-NA"),
        make_raw_result(11, away="Corva", score="NA-NA"),
        make_raw_result(12, "2005-01-01", "Bravia", "Alba", "NA-NA"),
    ]
    expected = [
        (
            parse_iso_date("2010-06-11"),
            "Alba",
            "Bravia",
            "Gold Cup",
            1500,
            1510,
            4,
            0.5,
            0.25,
            0.25,
        ),
        (
            parse_iso_date("2010-06-11"),
            "Alba",
            "Corva",
            "Friendly",
            1500,
            None,
            0,
            None,
            None,
            None,
        ),
        (
            parse_iso_date("2005-01-01"),
            "Bravia",
            "Alba",
            "Friendly",
            1510,
            1500,
            0,
            None,
            None,
            None,
        ),
    ]
    raw_ratings = [make_raw_rating(seq, *rating) for seq, rating in enumerate(ratings)]
    check(
        "preview_fixtures", expected, raw_results=raw_results, raw_ratings=raw_ratings
    )
