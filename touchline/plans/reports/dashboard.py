"""Precompute the dashboard tables so that serving them never queries the warehouse."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from touchline.config import FEATURED_TEAMS
from touchline.functions.matches import is_major_tournament
from touchline.plans.reports import (
    calibration,
    competitiveness,
    rating_charts,
    scoring,
    upsets,
    views,
)
from touchline.runtime import run_in_parallel, materialize
from touchline.sources.store import Store
from touchline.sources.tables import Warehouse

# SQL expressions for each chart's series, label and value.
CHART_AXES = {
    "top_underdogs": ("tournament_name", "underdog_team", "underdog_upset_pct"),
    "tournament_competitiveness": ("NULL", "tournament_name", "median_elo_gap"),
    "rating_trends": ("country_name", "rating_date", "rating"),
    "top_ratings": ("NULL", "country_name", "rating"),
    "favorite_calibration": ("NULL", "elo_gap_bin", "fav_win_pct"),
    "goal_trends": ("concat(selection, ': ', metric)", "year", "value"),
    "draw_rate_by_year": ("selection", "year", "draw_pct"),
    "goals_by_tournament": ("NULL", "tournament_name", "avg_goals"),
}


def refresh(
    warehouse: Warehouse, store: Store, teams: Sequence[str] = FEATURED_TEAMS
) -> None:
    """Overwrite the eight chart tables, for every tournament selection, and the list of selectable teams.

    All tables are computed from the same warehouse snapshot and published together.
    """
    matches = views.detailed_matches(warehouse)
    rated_matches, totals = run_in_parallel(
        store.spark,
        lambda: materialize(
            views.filter_rated_matches(matches)
            .filter(is_major_tournament())
            .select(*views.DETAIL_COLUMNS),
            "majors",
        ),
        lambda: materialize(
            scoring.scoring_totals(matches, "tournament_name"), "scoring-totals"
        ),
    )
    store.overwrite(
        {
            "top_underdogs": upsets.best_underdogs(rated_matches),
            "tournament_competitiveness": competitiveness.median_gap_by_major(
                rated_matches
            ),
            "rating_trends": rating_charts.team_rating_series(warehouse, teams),
            "top_ratings": rating_charts.latest_top_ratings(warehouse),
            "favorite_calibration": calibration.favorite_win_rates(matches),
            "goal_trends": scoring.goal_series(totals),
            "draw_rate_by_year": scoring.draw_rates(totals),
            "goals_by_tournament": scoring.goals_per_major(totals),
            "rated_countries": rating_charts.selectable_teams(warehouse),
        }
    )


def chart_points(store: Store) -> DataFrame:
    """Union the published chart tables into ``report``, ``series``, ``label`` and ``value`` columns."""
    charts = [
        store.read(report).selectExpr(
            f"'{report}' AS report",
            f"string({series}) AS series",
            f"string({label}) AS label",
            f"double({value}) AS value",
        )
        for report, (series, label, value) in CHART_AXES.items()
    ]
    return reduce(DataFrame.unionByName, charts)
