"""Streaming reports that update as matches arrive. Each query writes its output to ``target``."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.config import MATCH_WINDOW, UPSET_RULE, DateWindow, UpsetRule
from touchline.functions import matches as match
from touchline.operators.asof import TIMELINE_KEY, build_asof_history
from touchline.plans.load.cleaning import select_team_names, parse_results
from touchline.plans.load.dimensions import with_names
from touchline.plans.load.enrichment import attach_ratings, filter_to_playing_teams
from touchline.plans.reports import scoring, upsets, views
from touchline.runtime import materialize
from touchline.schemas import COUNTRIES, RAW_RESULTS
from touchline.sources.store import Store, Table
from touchline.sources.tables import Warehouse
from touchline.streaming.sink import UpsertTable, append, write_batches

ALERTS = "upset_alerts"
YEARLY_TRENDS = "yearly_trends"

UPSET_COUNTS = UpsertTable(
    name="upset_counts",
    keys=("tournament_name", "underdog_team"),
    merge={
        "underdog_matches": "sum(underdog_matches)",
        "underdog_upsets": "sum(underdog_upsets)",
    },
)


def prepare_rating_history(warehouse: Warehouse) -> DataFrame:
    """Materialize the as-of rating history for ``alert_on_upsets`` to avoid rebuilding it in every batch."""
    named_ratings = with_names(
        warehouse.ratings,
        warehouse.countries,
        COUNTRIES,
        "inner",
        country_name="country_id",
    )
    return materialize(
        build_asof_history(
            named_ratings, "country_name", "rating_date", "rating_id", ["rating"]
        ),
        "history",
    )


def alert_on_upsets(
    raw_results: DataFrame,
    history: DataFrame,
    target: str,
    every: str | None = None,
    rule: UpsetRule = UPSET_RULE,
) -> StreamingQuery:
    """Append each upset to ``upset_alerts``, based on ratings from before the match date."""

    def write_batch(store: Store, batch_df: DataFrame) -> dict[str, Table]:
        team_history = filter_to_playing_teams(
            history, TIMELINE_KEY, select_team_names(batch_df)
        )
        rated_matches = attach_ratings(
            parse_results(batch_df), team_history, "team", same_day=False
        )
        return append(store, ALERTS, _build_alerts(rated_matches, rule))

    return write_batches(
        raw_results.select("src_seq", *RAW_RESULTS.checked), target, write_batch, every
    )


def _build_alerts(rated_matches: DataFrame, rule: UpsetRule) -> DataFrame:
    return rated_matches.filter(
        match.has_real_ratings() & match.is_upset_eligible(rule) & ~match.favorite_won()
    ).select(
        "src_seq",
        "match_date",
        match.underdog_value("home_team", "away_team").alias("underdog_team"),
        match.favorite_value("home_team", "away_team").alias("favorite_team"),
        match.rating_gap().cast("int").alias("rating_gap"),
        F.when(match.is_draw(), "draw").otherwise("win").alias("outcome"),
    )


def track_yearly_trends(
    matches: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``yearly_trends``. The state is one row per year, so each batch overwrites the table."""
    yearly_metrics = scoring.scoring_totals(matches).selectExpr(
        "year",
        "matches",
        "draws",
        "goals / matches AS avg_goals",
        "margin / matches AS avg_goal_diff",
        "draws / matches AS draw_share",
    )

    def write_batch(store: Store, batch_df: DataFrame) -> dict[str, Table]:
        return {YEARLY_TRENDS: store.stage(YEARLY_TRENDS, batch_df)}

    return write_batches(
        yearly_metrics, target, write_batch, every, "complete", state_partitions=1
    )


def track_underdogs(
    matches: DataFrame,
    warehouse: Warehouse,
    target: str,
    every: str | None = None,
    rule: UpsetRule = UPSET_RULE,
    window: DateWindow = MATCH_WINDOW,
) -> StreamingQuery:
    """Upsert counts from each batch of matches into ``UPSET_COUNTS``; ``warehouse`` supplies both dimension tables."""

    def write_batch(store: Store, batch_df: DataFrame) -> dict[str, Table]:
        rated_matches = views.filter_rated_matches(
            views.detailed_matches(replace(warehouse, matches=batch_df)), window
        )
        return UPSET_COUNTS.upsert(
            store,
            upsets.count_upsets(
                upsets.find_potential_upsets(rated_matches, rule), "tournament_name"
            ),
        )

    return write_batches(matches, target, write_batch, every)


def current_underdogs(store: Store, rule: UpsetRule = UPSET_RULE) -> DataFrame:
    """Return the ``track_underdogs`` counts that meet ``rule.min_matches``, with their upset share."""
    counts = UPSET_COUNTS.read(store).filter(
        F.col("underdog_matches") >= rule.min_matches
    )
    return counts.withColumn(
        "upset_share", F.expr("underdog_upsets / underdog_matches")
    )
