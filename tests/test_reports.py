"""Tests for report parameters, boundary conditions and row order, using cases small enough to verify by hand."""

import pytest

from tests.support import parse_iso_date, make_match, collect_sorted_rows
from touchline.config import DateWindow, GapBins, UpsetRule
from touchline.plans.ratings.jobs import quarterly_rating_series, top_rated_spells
from touchline.plans.reports import jobs
from touchline.plans.reports.dashboard import CHART_AXES
from touchline.sources.store import Store

WORLD_CUP, GOLD_CUP, FRIENDLY = 1, 2, 3


@pytest.fixture
def warehouse(data):
    return lambda matches=(), ratings=(): data(
        stored_countries=[(1, "Alba"), (2, "Bravia"), (3, "Corva")],
        stored_tournaments=[
            (WORLD_CUP, "FIFA World Cup"),
            (GOLD_CUP, "Gold Cup"),
            (FRIENDLY, "Friendly"),
        ],
        stored_matches=matches,
        stored_ratings=ratings,
    )


def test_underdog_summary_excludes_draws_below_draw_gap(spark, warehouse):
    cases = [((0, 1), 149), ((0, 1), 150), ((1, 0), 150), ((1, 1), 249), ((1, 1), 250)]
    source = warehouse(
        [
            make_match(n, score=score, ratings=(1500 + gap, 1500))
            for n, (score, gap) in enumerate(cases)
        ]
    )

    def collect_summary(rule):
        return collect_sorted_rows(
            jobs.underdog_summary(spark, source, "FIFA World Cup", rule)
        )

    assert collect_summary(UpsetRule(min_matches=3)) == [
        ("FIFA World Cup", "Bravia", 3, 2, 66.67)
    ]
    assert collect_summary(UpsetRule(min_matches=4)) == []
    assert collect_summary(UpsetRule(min_matches=1, loss_gap=100, draw_gap=100)) == [
        ("FIFA World Cup", "Bravia", 5, 4, 80.0)
    ]


def test_non_major_tournament_falls_back_to_all_majors_for_upsets_but_not_goals(
    spark, warehouse
):
    tournaments = WORLD_CUP, GOLD_CUP, FRIENDLY
    source = warehouse(
        [
            make_match(n, score=(0, n), ratings=(1800, 1500), tournament=n)
            for n in tournaments
        ]
    )
    assert collect_sorted_rows(
        jobs.underdog_summary(spark, source, "Friendly", UpsetRule(1))
    ) == [("All", "Bravia", 2, 2, 100.0)]
    assert (
        collect_sorted_rows(
            jobs.goal_trends(spark, source, "Friendly"), "selection", "value"
        )
        == [("Friendly", 3.0)] * 2
    )
    assert (
        collect_sorted_rows(
            jobs.goal_trends(spark, source, "All"), "selection", "value"
        )
        == [("All", 2.0)] * 2
    )


def test_draw_rates_exclude_early_and_sparse_years_after_tournament_filter(
    spark, warehouse
):
    years = [1903] * 10 + [1904] * 9 + [1905] * 10
    matches = [
        make_match(n, f"{year}-05-01", score=(int(n < 26), 0))
        for n, year in enumerate(years)
    ]
    source = warehouse([*matches, make_match(99, "1904-05-01", tournament=FRIENDLY)])
    assert collect_sorted_rows(
        jobs.draw_rate_by_year(spark, source, "FIFA World Cup")
    ) == [("FIFA World Cup", 1905, 10, 3, 30.0)]


def test_gap_bins_have_inclusive_bounds_and_sort_numerically(spark, warehouse):
    source = warehouse(
        [
            make_match(gap, ratings=(1000 + gap, 1000))
            for gap in (501, 500, 101, 51, 50, 1, 0)
        ]
    )
    bins = [row[:2] for row in jobs.favorite_calibration(spark, source).collect()]
    assert bins == [("1-50", 2), ("51-100", 1), ("101-150", 1), ("451-500", 1)]
    assert collect_sorted_rows(
        jobs.favorite_calibration(spark, source, bins=GapBins(100, 1))
    ) == [("1-100", 3, 3, 100.0)]


def test_top_ratings_use_global_latest_date_even_if_it_has_only_placeholders(
    spark, warehouse
):
    ratings = [
        (1, 2100, 1, parse_iso_date("2020-01-01")),
        (2, 1500, 2, parse_iso_date("2020-01-02")),
        (3, 0, 3, parse_iso_date("2020-01-03")),
    ]
    source = warehouse(ratings=ratings)
    assert collect_sorted_rows(jobs.top_ratings(spark, source)) == []
    earlier_window = DateWindow(
        parse_iso_date("2020-01-01"), parse_iso_date("2020-01-03")
    )
    assert collect_sorted_rows(jobs.top_ratings(spark, source, earlier_window)) == [
        (1, parse_iso_date("2020-01-02"), "Bravia", 1500)
    ]


@pytest.mark.parametrize("teams", [[], None])
def test_empty_team_selection_returns_no_rows_and_preserves_schema(
    spark, small_dir, teams
):
    empty_df = jobs.rating_trends(spark, small_dir, teams)
    assert empty_df.collect() == []
    assert empty_df.dtypes == jobs.rating_trends(spark, small_dir).dtypes


def test_new_edition_starts_only_when_gap_exceeds_90_days(spark, warehouse):
    source = warehouse(
        [
            make_match(n, match_date)
            for n, match_date in enumerate(["2010-11-01", "2011-01-30", "2011-05-01"])
        ]
    )
    editions = collect_sorted_rows(
        jobs.edition_competitiveness(spark, source),
        "first_date",
        "last_date",
        "matches",
    )
    assert editions == [
        (parse_iso_date("2010-11-01"), parse_iso_date("2011-01-30"), 2),
        (parse_iso_date("2011-05-01"), parse_iso_date("2011-05-01"), 1),
    ]


def test_top_rated_team_changes_when_leader_rating_drops(spark, warehouse):
    ratings = [
        (1, 1900, 2, parse_iso_date("2001-01-01")),
        (2, 1800, 1, parse_iso_date("2002-01-01")),
        (3, 1800, 2, parse_iso_date("2003-01-01")),
    ]
    assert collect_sorted_rows(top_rated_spells(spark, warehouse(ratings=ratings))) == [
        (parse_iso_date("2001-01-01"), parse_iso_date("2003-01-01"), 2, 1900),
        (parse_iso_date("2003-01-01"), None, 1, 1800),
    ]


def test_quarterly_series_includes_only_quarter_ends_within_window(spark, warehouse):
    source = warehouse(
        ratings=[
            (1, 1500, 1, parse_iso_date("1990-01-01")),
            (2, 1600, 1, parse_iso_date("2010-06-30")),
        ]
    )
    series = quarterly_rating_series(
        spark,
        source,
        DateWindow(parse_iso_date("2010-02-10"), parse_iso_date("2010-09-30")),
    )
    assert collect_sorted_rows(series, "quarter_end", "rating") == [
        (parse_iso_date("2010-03-31"), 1500),
        (parse_iso_date("2010-06-30"), 1600),
    ]


@pytest.mark.parametrize(
    ("job", "column", "descending"),
    [
        (jobs.rating_history, "rating_date", False),
        (jobs.rating_trends, "rating_date", False),
        (jobs.tournament_competitiveness, "median_elo_gap", False),
        (jobs.goals_by_tournament, "avg_goals", True),
    ],
)
def test_rows_are_sorted_in_chart_order(spark, small_dir, job, column, descending):
    values = [row[column] for row in job(spark, small_dir).collect()]
    assert len(set(values)) > 2
    assert values == sorted(values, reverse=descending)


def test_match_details_registers_warehouse_tables_as_sql_views(spark, warehouse):
    jobs.match_details(
        spark, warehouse([make_match(1)], [(1, 1500, 1, parse_iso_date("2001-01-01"))])
    )
    query = """
        SELECT country_name, tournament_name, rating
        FROM matches JOIN tournaments USING (tournament_id)
        JOIN countries ON country_id = winner_id JOIN ratings USING (country_id)
    """
    assert collect_sorted_rows(spark.sql(query)) == [("Alba", "FIFA World Cup", 1500)]


def test_dashboard_refresh_overwrites_all_chart_tables(
    spark, small_dir, warehouse, target
):
    assert (
        jobs.dashboard_refresh(spark, small_dir, target)
        .select("report")
        .distinct()
        .count()
        == 8
    )
    points = jobs.dashboard_refresh(
        spark, warehouse(ratings=[(1, 1500, 1, parse_iso_date("2001-01-01"))]), target
    )
    assert collect_sorted_rows(points) == [("top_ratings", None, "Alba", 1500.0)]
    assert set(Store(spark, target).tables) == {*CHART_AXES, "rated_countries"}
    assert collect_sorted_rows(Store(spark, target).read("rated_countries")) == [
        ("Alba",)
    ]
