"""Previews of scheduled matches, based on historical outcomes for similar rating gaps."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import MATCH_WINDOW
from touchline.functions.matches import home_rating_diff
from touchline.plans.load.enrichment import attach_ratings, history_by_name
from touchline.runtime import materialize

_FIXTURE_KEY = ["match_date", "home_team", "away_team"]
_OUTCOMES = {"home_win": ">", "draw": "=", "away_win": "<"}


def find_unplayed_fixtures(scheduled: DataFrame, results: DataFrame) -> DataFrame:
    """Return deduplicated fixtures that have no result yet, keeping the latest tournament by ``src_seq``."""
    latest_fixtures = scheduled.groupBy(*_FIXTURE_KEY).agg(
        F.max_by("tournament", "src_seq").alias("tournament")
    )
    return latest_fixtures.join(
        results.select(*_FIXTURE_KEY).distinct(), _FIXTURE_KEY, "left_anti"
    )


def build_match_previews(
    scheduled: DataFrame,
    results: DataFrame,
    ratings: DataFrame,
    band_width: int = 50,
    start_date: date = MATCH_WINDOW.start,
) -> DataFrame:
    """Enrich unplayed fixtures with both teams' ratings before the match date and historical outcome shares.

    The shares cover results from ``start_date`` through the day before the fixture whose home rating
    difference is in the same band of ``band_width`` points; ``precedents`` is their count. A fixture with
    a missing rating gets a count of 0 and null shares.
    """
    played_matches = materialize(
        results.select(*_FIXTURE_KEY, "home_team_score", "away_team_score"), "played"
    )
    recent_matches = played_matches.filter(F.col("match_date") >= start_date)
    combined_matches = find_unplayed_fixtures(scheduled, played_matches).unionByName(
        recent_matches, allowMissingColumns=True
    )
    enriched_matches = attach_ratings(
        combined_matches, history_by_name(ratings), "team", same_day=False
    )

    # Pre-aggregate results by band and date, so the number of dates bounds a skewed band's window partition.
    fixture_fields = "home_team, away_team, tournament, home_team_rating AS home_rating, away_team_rating AS away_rating"
    fixture_struct = F.expr(
        f"IF(home_team_score IS NULL, struct({fixture_fields}), NULL) AS fixture"
    )
    band = (home_rating_diff() - F.pmod(home_rating_diff(), F.lit(band_width))).alias(
        "band"
    )
    count_exprs = (
        F.expr(f"count_if(home_team_score {op} away_team_score) AS {name}")
        for name, op in _OUTCOMES.items()
    )
    daily_counts = materialize(
        enriched_matches.groupBy(band, "match_date", fixture_struct).agg(*count_exprs),
        "tallies",
    )

    prior_days_window = (
        Window.partitionBy("band")
        .orderBy("match_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cumulative_counts = (
        daily_counts.filter("band IS NOT NULL")
        .groupBy("band", "match_date")
        .agg(*(F.sum(name).alias(name) for name in _OUTCOMES))
        .select(
            "band",
            "match_date",
            *(F.sum(name).over(prior_days_window).alias(name) for name in _OUTCOMES),
        )
    )
    fixtures = daily_counts.filter("fixture IS NOT NULL").drop(*_OUTCOMES)
    total_sql = " + ".join(_OUTCOMES)
    return fixtures.join(cumulative_counts, ["band", "match_date"], "left").selectExpr(
        "match_date",
        "fixture.*",
        f"coalesce({total_sql}, 0) AS precedents",
        *(f"try_divide({name}, {total_sql}) AS {name}_share" for name in _OUTCOMES),
    )
