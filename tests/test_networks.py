"""Compare the iterative jobs with exact single-machine reference solutions."""

import pytest

from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_match,
    collect_sorted_rows,
    read_table_rows,
)
from touchline.plans.teams import jobs
from touchline.plans.teams.strengths import fit_bradley_terry

CASES = [
    (jobs.recompute_ratings, brute_force.yearly_elo, 1e-12),
    (jobs.team_strengths, brute_force.bradley_terry, 1e-7),
    (jobs.win_network_rank, brute_force.page_rank, 1e-7),
]


@pytest.fixture
def lopsided_dir(data):
    """Build a skewed dataset: a frequent pair, a one-sided pair, a chain of wins, an isolated draw and a self-match."""
    results = (
        [((1, 2), (1, 0))] * 3000
        + [((2, 1), (1, 0))] * 1000
        + [((3, 4), (2, 0))] * 2000
    )
    results += [((team, team + 1), (1, 0)) for team in range(10, 18)] + [
        ((30, 31), (0, 0)),
        ((40, 40), (1, 0)),
    ]
    return data(
        stored_matches=[
            make_match(n, f"{2001 + n % 3 * 5}-01-01", *result)
            for n, result in enumerate(results)
        ]
    )


@pytest.mark.parametrize(("job", "exact", "tolerance"), CASES)
@pytest.mark.parametrize("folder", ["awkward_dir", "lopsided_dir"])
def test_iterative_jobs_match_exact_solution(
    spark, request, folder, job, exact, tolerance
):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        job(spark, data_dir).collect(),
        exact(read_table_rows(data_dir, "stored_matches")),
        tolerance,
    )


def test_strengths_match_exact_solution_with_one_dominant_pairing(spark, data):
    results = [((1, 2), (1, 0))] * 42_000 + [((1, 2), (0, 1))] * 18_000
    results += [
        ((home, away), (home * away % 3, 1))
        for home in range(1, 12)
        for away in range(3, 12)
    ]
    source = data(
        stored_matches=[
            make_match(n, "2010-01-01", *result) for n, result in enumerate(results)
        ]
    )
    expected = brute_force.bradley_terry(read_table_rows(source, "stored_matches"))
    assert_same_rows(
        jobs.team_strengths(spark, source).collect(), expected, tolerance=1e-7
    )


def test_strengths_converge_on_long_chain_of_frequent_pairings(spark):
    # In a chain of 300 teams, each plays the next 1,000 times and wins between 400 and 600 of those matches.
    wins = [400 + team * 37 % 201 for team in range(299)]
    matches = spark.range(299_000, numPartitions=2).selectExpr(
        "id AS match_id",
        "id div 1000 AS home_team_id",
        "id div 1000 + 1 AS away_team_id",
        "IF(id % 1000 < 400 + (id div 1000) * 37 % 201, 2, 0) AS home_team_score",
        "1 AS away_team_score",
        "DATE '2010-01-01' AS match_date",
    )
    strengths = [
        10 ** ((rating - 1500) / 400)
        for _, rating in collect_sorted_rows(
            fit_bradley_terry(matches), "team_id", "strength_rating"
        )
    ]
    residuals = [
        0,
        *(
            win_count - 1000 * home / (home + away)
            for win_count, home, away in zip(wins, strengths, strengths[1:])
        ),
        0,
    ]
    gradient = [
        5
        - 10 * strengths[team] / (strengths[team] + 1)
        + residuals[team + 1]
        - residuals[team]
        for team in range(300)
    ]
    assert gradient == pytest.approx([0] * 300, abs=1e-4)
