"""Restate the ratings stored on matches to reflect late-arriving or revised ratings."""

from pyspark.sql import DataFrame

from touchline.functions.matches import SIDES
from touchline.plans.load.enrichment import attach_ratings, history_by_id
from touchline.plans.maintenance.merge import stage_updated
from touchline.schemas import MATCHES, RATINGS
from touchline.sources.store import Store

RESTATEMENTS = "restatements"


def find_outdated_ratings(matches: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return old and new values for matches where a stored rating differs from the rating as of the match date."""
    stored = matches.selectExpr(
        "match_id",
        "match_date",
        "home_team_id",
        "away_team_id",
        "home_team_rating AS old_home_rating",
        "away_team_rating AS old_away_rating",
    )
    return (
        attach_ratings(stored, history_by_id(ratings), "team_id")
        .filter(
            "NOT (old_home_rating <=> home_team_rating AND old_away_rating <=> away_team_rating)"
        )
        .selectExpr(
            "match_id",
            "match_date",
            "old_home_rating",
            "home_team_rating AS new_home_rating",
            "old_away_rating",
            "away_team_rating AS new_away_rating",
        )
    )


def restate(store: Store) -> DataFrame:
    """Update the outdated ratings in ``matches``, log the changes in ``restatements``, and return them."""
    change_log = store.stage(
        RESTATEMENTS,
        find_outdated_ratings(store.read(MATCHES.name), store.read(RATINGS.name)),
    )
    changes = change_log.read(store.spark)
    rating_exprs = (f"new_{side}_rating AS {side}_team_rating" for side in SIDES)
    matches = stage_updated(
        store, MATCHES, changes.selectExpr("match_id", "match_date", *rating_exprs)
    )
    store.publish(
        {MATCHES.name: matches, RESTATEMENTS: store.extended(RESTATEMENTS, change_log)}
    )
    return changes
