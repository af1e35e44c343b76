"""Streaming ingestion of raw results and ratings. Each function starts a query that maintains tables in ``target``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.plans.load.cleaning import (
    parse_ratings,
    parse_results,
    find_invalid_rows,
)
from touchline.runtime import run_in_parallel
from touchline.schemas import RAW_RESULTS
from touchline.sources.store import Store, Table
from touchline.streaming.sink import UpsertTable, append, write_batches

RESULTS = "results"
QUARANTINE = "rejected_results"

LATEST_SCORES = UpsertTable(
    name="latest_scores",
    keys=("match_date", "home_team", "away_team"),
    merge={
        "home_team_score": "max_by(home_team_score, last_seq)",
        "away_team_score": "max_by(away_team_score, last_seq)",
        "tournament": "max_by(tournament, last_seq)",
        "last_seq": "max(last_seq)",
        "deliveries": "sum(deliveries)",
    },
)

# A team's observation count increases monotonically, so the row with the highest count is its latest version.
LATEST_RATINGS = UpsertTable(
    name="latest_ratings",
    keys=("country",),
    merge={
        "rating_date": "max_by(rating_date, observations)",
        "rating": "max_by(rating, observations)",
        "observations": "max(observations)",
    },
)


def load_results(
    raw_results: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append valid results to ``results`` and invalid rows to ``rejected_results``, exactly once."""

    def write_batch(store: Store, batch_df: DataFrame) -> dict[str, Table]:
        staged_results, staged_rejects = run_in_parallel(
            store.spark,
            lambda: append(store, RESULTS, parse_results(batch_df)),
            lambda: append(store, QUARANTINE, find_invalid_rows(batch_df, RAW_RESULTS)),
        )
        return staged_results | staged_rejects

    return write_batches(raw_results, target, write_batch, every)


def track_scores(
    raw_results: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert each match's most recently delivered score and its delivery count into ``LATEST_SCORES``.

    The table is the only state. A streaming aggregation would duplicate every match in the state store.
    """

    def write_batch(store: Store, batch_df: DataFrame) -> dict[str, Table]:
        return LATEST_SCORES.upsert(store, LATEST_SCORES.fold(batch_df))

    deliveries = parse_results(raw_results).withColumns(
        {"last_seq": F.col("src_seq"), "deliveries": F.lit(1)}
    )
    return write_batches(deliveries, target, write_batch, every)


def track_ratings(
    raw_ratings: DataFrame,
    target: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Upsert each team's latest rating into ``LATEST_RATINGS``; a late-arriving older rating never replaces it.

    The state holds one row per team and defaults to one partition per core.
    """
    latest_ratings = (
        parse_ratings(raw_ratings)
        .groupBy("country")
        .agg(
            F.max(F.struct("rating_date", "src_seq", "rating")).alias("newest"),
            F.count("*").alias("observations"),
        )
        .select("country", "newest.rating_date", "newest.rating", "observations")
    )
    default_parallelism = latest_ratings.sparkSession.sparkContext.defaultParallelism
    return write_batches(
        latest_ratings,
        target,
        LATEST_RATINGS.upsert,
        every,
        "update",
        state_partitions or default_parallelism,
    )
