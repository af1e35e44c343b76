"""Validate the models against their likelihood equations and measure accuracy on held-out data."""

import math
import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute_force import edit_distance
from tests.support import (
    parse_iso_date,
    make_match,
    make_raw_rating,
    make_raw_result,
    collect_sorted_rows,
    run_sql,
    read_table_rows,
)
from touchline.config import TEAM_ALIASES
from touchline.functions.matches import SIDES, explode_sides
from touchline.operators.fixed_point import NotConverged
from touchline.operators.regression import LOGISTIC, fit_glm
from touchline.plans.load.jobs import clean_ratings, clean_results
from touchline.plans.models import jobs
from touchline.plans.models.identities import find_cooccurring_names
from touchline.plans.models.missing_ratings import estimate_ratings
from touchline.plans.quality.jobs import alias_candidates
from touchline.sources.tables import open_warehouse

# Log loss of a baseline that predicts smoothed historical outcome frequencies per 100-point rating difference band.
BAND_FORECAST_LOSS_SQL = """
WITH daily AS (
    SELECT country_id, rating_date, arg_max(rating, rating_id)::bigint AS rating FROM stored_ratings GROUP BY ALL
), banded AS (
    SELECT match_date < DATE '2020-01-01' AS is_past, floor((h.rating - a.rating) / 100) AS band,
           sign(home_team_score::bigint - away_team_score) AS outcome
    FROM stored_matches
    ASOF LEFT JOIN daily h ON h.country_id = home_team_id AND h.rating_date < match_date
    ASOF LEFT JOIN daily a ON a.country_id = away_team_id AND a.rating_date < match_date
)
SELECT count(*) AS matches, avg(-ln(chance)) AS loss
FROM (
    SELECT (count(*) FILTER (is_past) OVER (PARTITION BY band, outcome) + 1)
           / (count(*) FILTER (is_past) OVER (PARTITION BY band) + 3) AS chance
    FROM banded
    QUALIFY NOT is_past
)
"""


def read_matches_with_real_ratings(data_dir):
    matches = read_table_rows(data_dir, "stored_matches")
    return [
        m
        for m in matches
        if (m["home_team_rating"] or 0) > 0 and (m["away_team_rating"] or 0) > 0
    ]


def test_win_curve_satisfies_likelihood_equations(spark, small_dir):
    decisive_matches = [
        m
        for m in read_matches_with_real_ratings(small_dir)
        if m["home_team_score"] != m["away_team_score"]
    ]
    features, labels = [], []
    for m in (m for m in decisive_matches if 2000 <= m["match_date"].year <= 2025):
        hosting = {m["away_team_id"]: -1, m["home_team_id"]: 1}.get(
            m["location_country_id"], 0
        )
        features.append(
            [(m["home_team_rating"] - m["away_team_rating"]) / 400, hosting]
        )
        labels.append(m["home_team_score"] > m["away_team_score"])

    fit = jobs.fit_win_curve(spark, small_dir).collect()
    assert [(row.term, row.matches) for row in fit] == [
        ("lead", len(labels)),
        ("hosting", len(labels)),
    ]
    probabilities = 1 / (
        1 + np.exp(-np.array(features) @ [row.coefficient for row in fit])
    )
    assert (labels - probabilities) @ features == pytest.approx([0, 0], abs=1e-8)


def test_goal_model_satisfies_likelihood_equations(spark, small_dir):
    features, goals = [], []
    for m in (
        m
        for m in read_matches_with_real_ratings(small_dir)
        if min(m["home_team_score"], m["away_team_score"]) >= 0
    ):
        for side, opponent in (SIDES, SIDES[::-1]):
            rating_diff = (
                m[f"{side}_team_rating"] - m[f"{opponent}_team_rating"]
            ) / 400
            features.append(
                [
                    1,
                    rating_diff,
                    m["location_country_id"] == m[f"{side}_team_id"],
                    (m["match_date"].year - 2000) / 10,
                ]
            )
            goals.append(m[f"{side}_team_score"])

    fit = jobs.fit_goal_model(spark, small_dir).collect()
    assert [row.term for row in fit] == ["base", "lead", "hosting", "decades"]
    assert {row.sides for row in fit} == {len(goals)}
    predicted_goals = np.exp(np.array(features) @ np.log([row.factor for row in fit]))
    assert (goals - predicted_goals) @ features == pytest.approx([0] * 4, abs=1e-7)


@pytest.mark.parametrize(
    "results",
    [
        pytest.param(
            [(100, None, 1), (100, None, 0), (200, None, 1)], id="nobody hosts"
        ),
        pytest.param(
            [(100, 1, 1), (-100, 1, 0), (50, None, 1)], id="the favorite always wins"
        ),
        pytest.param(
            [(100, None, 1), (100, None, 0), (-100, 1, 1)], id="the host always wins"
        ),
        pytest.param(
            [(-100, 1, 1), (-100, 1, 0), (100, None, 1)],
            id="only an even match goes both ways",
        ),
    ],
)
def test_win_curve_coefficients_are_null_without_unique_finite_mle(
    spark, data, results
):
    matches = [
        make_match(
            n,
            score=(home_win, 1 - home_win),
            ratings=(1500 + rating_diff, 1500),
            host=host,
        )
        for n, (rating_diff, host, home_win) in enumerate(results)
    ]
    assert collect_sorted_rows(
        jobs.fit_win_curve(spark, data(stored_matches=matches))
    ) == [("hosting", None, 3), ("lead", None, 3)]


def test_fit_glm_raises_if_not_converged_within_max_steps(spark):
    with pytest.raises(NotConverged):
        fit_glm(
            spark.range(100),
            LOGISTIC,
            F.expr("int(id > 0)"),
            {"base": "1"},
            max_steps=2,
        )


def test_goal_model_factors_are_null_if_hosts_never_score(spark, data):
    matches = [
        make_match(
            n,
            f"{1990 + n}-01-01",
            score=(0 if host else 2, 1),
            ratings=(1500 + n * n, 1500),
            host=host,
        )
        for n, host in enumerate([1, None] * 6)
    ]
    assert {
        row.factor
        for row in jobs.fit_goal_model(spark, data(stored_matches=matches)).collect()
    } == {None}


@pytest.mark.parametrize("job", [jobs.fit_win_curve, jobs.fit_goal_model])
def test_coefficients_are_finite_with_extreme_inputs(spark, awkward_dir, job):
    assert all(
        row[1] is not None and math.isfinite(row[1])
        for row in job(spark, awkward_dir).collect()
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "awkward_dir"])
def test_forecast_log_loss_is_at_most_two_percent_above_baseline(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    forecasts = jobs.predict_outcomes(spark, data_dir).collect()
    [baseline] = run_sql(BAND_FORECAST_LOSS_SQL, data_dir).to_pylist()
    assert (
        len({row.match_id for row in forecasts})
        == len(forecasts)
        == baseline["matches"]
    )
    assert all(
        min(row[2:]) > 0 and sum(row[2:]) == pytest.approx(1, abs=1e-12)
        for row in forecasts
    )
    assert (
        np.mean([-math.log(row[f"p_{row.outcome}"]) for row in forecasts])
        <= 1.02 * baseline["loss"]
    )


def test_forecasts_have_no_leakage_from_held_out_matches(spark, small_dir, data):
    overrides = {
        "home_team_score": 0,
        "away_team_score": 9,
        "winner_id": 0,
        "home_team_rating": 1,
        "away_team_rating": 0,
    }
    matches = [
        m | overrides if m["match_date"].year >= 2020 else m
        for m in read_table_rows(small_dir, "stored_matches")
    ]
    altered_dir = data(
        stored_matches=[tuple(m.values()) for m in reversed(matches)],
        stored_ratings=[
            tuple(r.values()) for r in read_table_rows(small_dir, "stored_ratings")
        ],
    )
    assert collect_sorted_rows(
        jobs.predict_outcomes(spark, altered_dir).drop("outcome")
    ) == collect_sorted_rows(jobs.predict_outcomes(spark, small_dir).drop("outcome"))


def test_forecast_probabilities_are_calibrated(spark, medium_dir):
    bins = jobs.forecast_reliability(spark, medium_dir).collect()
    held_out_count = sum(
        m["match_date"].year >= 2020
        for m in read_table_rows(medium_dir, "stored_matches")
    )
    assert sum(row.forecasts for row in bins) == 3 * held_out_count
    assert sum(row.forecasts * row.observed_share for row in bins) == pytest.approx(
        held_out_count
    )
    assert all(
        abs(row.mean_chance - row.observed_share) < 2 / math.sqrt(row.forecasts)
        for row in bins
    )


def test_estimates_recover_masked_team_ratings(spark, medium_dir):
    warehouse = open_warehouse(spark, medium_dir)
    masked_columns = {
        f"{side}_team_rating": F.expr(
            f"IF({side}_team_id % 5 = 0, NULL, {side}_team_rating)"
        )
        for side in SIDES
    }
    estimates = estimate_ratings(
        warehouse.matches.withColumns(masked_columns),
        warehouse.ratings.filter("country_id % 5 <> 0"),
    )
    ground_truth = warehouse.matches.select(
        "match_id", explode_sides("side", "rating")
    ).filter("rating > 0")
    joined = estimates.join(ground_truth, ["match_id", "side"])
    rmse, rating_stddev = joined.selectExpr(
        "sqrt(avg(pow(estimated_rating - rating, 2)))", "stddev(rating)"
    ).first()
    assert rmse < rating_stddev / 2


def test_high_evidence_estimates_outperform_mean_rating_baseline(spark, medium_dir):
    bands = (
        jobs.missing_rating_accuracy(spark, medium_dir)
        .filter("evidence_from >= 16")
        .collect()
    )
    assert bands and all(band.rmse < 0.6 * band.baseline_rmse for band in bands)


def test_estimates_vary_smoothly_with_rated_match_count(spark, data):
    def estimate_rating(rated_match_count):
        rated = [
            make_match(n, score=(n % 2, 0), ratings=(1900, 1500))
            for n in range(rated_match_count)
        ]
        unrated = [
            make_match(1000 + n, teams=(1, 3), ratings=(1900, None)) for n in range(20)
        ]
        return (
            jobs.estimate_missing_ratings(spark, data(stored_matches=rated + unrated))
            .first()
            .estimated_rating
        )

    assert np.ptp([estimate_rating(count) for count in (99, 100, 101)]) <= 5


def test_estimate_excludes_its_own_match_result(spark, data):
    source = data(
        stored_matches=[
            make_match(1, score=(8, 0), ratings=(1800, None)),
            make_match(2, ratings=(1800, None)),
        ]
    )
    # Leave-one-out: a prior of four matches at 1500, plus the loss in the other match at 250 points per goal.
    expected = [
        (1, (4 * 1500 + 1800 - 250) / 5, 1),
        (2, (4 * 1500 + 1800 - 8 * 250) / 5, 1),
    ]
    assert (
        collect_sorted_rows(
            jobs.estimate_missing_ratings(spark, source),
            "match_id",
            "estimated_rating",
            "evidence",
        )
        == expected
    )


def test_every_unrated_side_gets_exactly_one_estimate(spark, awkward_dir):
    matches = read_table_rows(awkward_dir, "stored_matches")
    unrated = [
        (m["match_id"], side)
        for m in matches
        for side in SIDES
        if (m[f"{side}_team_rating"] or 0) <= 0
    ]
    estimates = jobs.estimate_missing_ratings(spark, awkward_dir).filter(
        "estimated_rating > 0"
    )
    assert collect_sorted_rows(estimates, "match_id", "side") == sorted(unrated)


def test_upset_report_includes_unrated_team_only_if_min_evidence_is_met(spark, data):
    source = data(
        stored_countries=[(1, "Alba"), (2, "Bravia")],
        stored_tournaments=[(1, "Gold Cup")],
        stored_matches=[
            make_match(n, score=(3, 0) if n else (0, 1), ratings=(1800, None))
            for n in range(20)
        ],
    )
    expected = [(selection, "Bravia", 20, 1, 5.0) for selection in ("All", "Gold Cup")]
    assert collect_sorted_rows(jobs.upsets_with_estimates(spark, source)) == expected
    assert (
        collect_sorted_rows(jobs.upsets_with_estimates(spark, source, min_evidence=21))
        == []
    )


def test_entity_resolution_recovers_configured_aliases(spark, medium_dir):
    learned_aliases = dict(
        collect_sorted_rows(
            jobs.learn_team_identities(spark, medium_dir), "alias", "team"
        )
    )
    assert {alias: learned_aliases.get(alias) for alias in TEAM_ALIASES} == TEAM_ALIASES


def test_entity_resolution_prefers_date_cooccurrence_over_name_similarity(spark, data):
    # Synthetic league: the ratings contain one renamed and one misspelled team; two distinct teams have
    # similar names, and one of them is unrated; one team plays daily; one result has a typo.
    rng = random.Random(3)
    teams = [
        "Kestria",
        "Marovia",
        "Zambola",
        "Gambola",
        *("".join(rng.choices("abcdefghij", k=9)) for _ in range(30)),
    ]
    rating_names = {team: team for team in teams} | {
        "Kestria": "Upper Tolland",
        "Marovia": "Marvia",
        "Gambola": None,
    }
    results, ratings = [make_raw_result(-1, home="kestria ", away="Zambola")], []
    for n in range(4000):
        match_date = parse_iso_date("2000-01-01") + timedelta(n)
        home, away, third_team = rng.sample(teams, 3)
        results += [
            make_raw_result(2 * n, str(match_date), home, away),
            make_raw_result(2 * n + 1, str(match_date), "Everyday", third_team),
        ]
        teams_to_rate = (
            teams
            if n % 365 == 0
            else [team for team in (home, away, third_team) if rng.random() < 0.1]
        )
        ratings += [
            (str(match_date), rating_names[team])
            for team in teams_to_rate
            if rating_names[team]
        ]
    source = data(
        raw_results=results,
        raw_ratings=[
            make_raw_rating(n, *rating, 1500) for n, rating in enumerate(ratings)
        ],
    )

    assert collect_sorted_rows(
        jobs.learn_team_identities(spark, source), "alias", "team", "evidence"
    ) == [
        ("Marvia", "Marovia", "calendar"),
        ("Upper Tolland", "Kestria", "calendar"),
        ("kestria ", "Kestria", "spelling"),
    ]


@pytest.mark.parametrize("teams", [100, 200, 400])
def test_date_cooccurrence_finds_sparsely_rated_teams_with_few_candidates(spark, teams):
    # Each team plays on a third of 3,000 shared dates. Every tenth team is renamed and rated on every 40th match day.
    league = spark.range(teams * 3000).selectExpr(
        "id div 3000 AS name", "date_from_unix_date(int(id % 3000)) AS day"
    )
    match_days = league.filter("pmod(xxhash64(name, day), 3) = 0")
    numbered = match_days.selectExpr(
        "*", "row_number() OVER (PARTITION BY name ORDER BY day) AS number"
    )
    unmatched_rating_days = numbered.filter("name % 10 = 0 AND number % 40 = 0").select(
        "name", "day"
    )
    candidates = collect_sorted_rows(
        find_cooccurring_names(unmatched_rating_days, match_days, teams)
    )
    assert {(team, team) for team in range(0, teams, 10)} <= set(candidates)
    assert len(candidates) <= 2 * teams / 10


@pytest.mark.parametrize("folder", ["medium_dir", "awkward_dir"])
def test_alias_candidates_match_brute_force_comparison(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rated = {
        name
        for (name,) in collect_sorted_rows(clean_ratings(spark, data_dir), "country")
    }
    team_pairs = collect_sorted_rows(
        clean_results(spark, data_dir), "home_team", "away_team"
    )
    unrated = {name for pair in team_pairs for name in pair} - rated
    pairs = [
        (name, candidate, edit_distance(name.lower(), candidate.lower()))
        for name in unrated
        for candidate in rated
    ]
    assert collect_sorted_rows(alias_candidates(spark, data_dir)) == sorted(
        pair for pair in pairs if pair[2] <= 2
    )
