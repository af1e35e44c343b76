"""Incrementally enrich matches from streams of results and ratings.

Matches and ratings are partitioned by year, and each micro-batch reads only the years it can affect.
Other years are covered by a summary of each team's last rating per year, which provides the rating
carried forward into a year and a date by which a late-arriving rating has been superseded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchline.operators.sieve import split_by_bloom_filter
from touchline.operators.sweep import Sweep, observations
from touchline.plans.load.cleaning import parse_ratings, parse_results
from touchline.plans.load.enrichment import (
    filter_to_playing_teams,
    attach_ratings_by_sweep,
)
from touchline.runtime import run_in_parallel, materialize
from touchline.schemas import RAW_RATINGS, RAW_RESULTS
from touchline.sources.store import (
    Store,
    Table,
    collect_distinct_years,
    get_folder_years,
)
from touchline.streaming.sink import UpsertTable, append, write_batches

RATINGS_SEEN = "ratings_seen"

_FIXTURE_KEY = ("src_seq", "match_date", "home_team", "away_team")
_BOTH_RATINGS = "struct(home_team_rating, away_team_rating)"
_BOTH_RATINGS_TYPE = "struct<home_team_rating: int, away_team_rating: int>"

ENRICHED_MATCHES = UpsertTable(
    name="enriched_matches",
    keys=_FIXTURE_KEY,
    merge={
        "home_team_rating": "max_by(home_team_rating, revision)",
        "away_team_rating": "max_by(away_team_rating, revision)",
        "revision": "max(revision)",
    },
    date="match_date",
    seldom_repeated="src_seq",
)

YEAR_END_RATINGS = UpsertTable(
    name="year_end_ratings", keys=("country", "year"), merge={"last": "max(last)"}
)


def enrich_matches(
    raw_results: DataFrame,
    raw_ratings: DataFrame,
    target: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain ``ENRICHED_MATCHES``, inserting new matches and updating those changed by late-arriving ratings.

    A stream-stream join cannot retract emitted rows, so both streams are unioned into a single query
    that uses its output tables as state.
    """
    events = raw_results.selectExpr(
        "src_seq", *RAW_RESULTS.checked, "false AS is_rating"
    ).unionByName(
        raw_ratings.selectExpr("src_seq", *RAW_RATINGS.checked, "true AS is_rating"),
        allowMissingColumns=True,
    )
    return write_batches(events, target, _process_batch, every)


def _process_batch(store: Store, batch: DataFrame) -> dict[str, Table]:
    spark = store.spark
    new_ratings, new_results = run_in_parallel(
        spark,
        lambda: materialize(
            parse_ratings(batch.filter("is_rating")), "new-ratings", compact=True
        ),
        lambda: materialize(
            parse_results(batch.filter("NOT is_rating")).select(*_FIXTURE_KEY),
            "new-results",
            compact=True,
        ),
    )
    with_year = new_ratings.selectExpr(
        "*", "year(rating_date) AS year", "struct(rating_date, src_seq, rating) AS last"
    )
    staged_ratings, staged_year_ends = run_in_parallel(
        spark,
        lambda: append(store, RATINGS_SEEN, new_ratings, "rating_date"),
        lambda: YEAR_END_RATINGS.upsert(store, YEAR_END_RATINGS.fold(with_year)),
    )
    year_end_ratings = (
        staged_year_ends[YEAR_END_RATINGS.name]
        .read_unfolded(spark)
        .select("country", "last.*")
    )

    pending = new_results.selectExpr(
        "*", "0 AS revision", f"CAST(NULL AS {_BOTH_RATINGS_TYPE}) AS written"
    )
    if ENRICHED_MATCHES.name in store.tables:
        revisions = _find_affected_revisions(store, with_year, year_end_ratings)
        affected = materialize(
            ENRICHED_MATCHES.fold(revisions), "exposed", compact=True
        )
        pending = pending.unionByName(
            affected.selectExpr(
                *_FIXTURE_KEY, "revision", f"{_BOTH_RATINGS} AS written"
            )
        )

    years = sorted(collect_distinct_years(pending, "match_date"))
    other_year_ratings = year_end_ratings.filter(~F.year("rating_date").isin(years))
    history = (
        staged_ratings[RATINGS_SEEN]
        .of_years(years)
        .read(spark)
        .unionByName(other_year_ratings)
    )
    ratings = observations(
        filter_to_playing_teams(history, "country", pending),
        "country",
        "rating_date",
        "src_seq",
        "rating",
    )
    changes = (
        attach_ratings_by_sweep(
            pending, Sweep(pending, "match_date", "src_seq", ratings), "team"
        )
        .filter(f"written IS DISTINCT FROM {_BOTH_RATINGS}")
        .withColumn("revision", F.col("revision") + 1)
    )
    return (
        staged_ratings
        | staged_year_ends
        | ENRICHED_MATCHES.upsert(store, changes, in_date_order=True)
    )


def _find_affected_revisions(
    store: Store, new_ratings: DataFrame, year_end_ratings: DataFrame
) -> DataFrame:
    """Find the stored rows that a new rating could affect: its team's matches until the rating is superseded.

    The result covers whole years per team and includes Bloom filter false positives; re-enriching those is a no-op.
    """
    matches = store.tables[ENRICHED_MATCHES.name]
    last_year = max(
        (get_folder_years(folder)[-1] for folder in matches.folders), default=1
    )
    team_years = (
        new_ratings.groupBy(F.col("country").alias("team"), "year")
        .agg(F.min("rating_date").alias("since"), F.max("rating_date").alias("latest"))
        .join(
            year_end_ratings, F.expr("country = team AND rating_date > latest"), "left"
        )
        .groupBy("team", "year", "since")
        .agg(
            F.expr(
                f"least(min(rating_date) - 1, make_date({last_year}, 12, 31)) AS until"
            )
        )
        .filter("since <= until")
        .selectExpr("team", "explode(sequence(year, year(until))) AS span_year")
        .selectExpr("team", "make_date(span_year, 1, 1) AS new_year")
        .transform(materialize, "spans")
    )
    revisions = matches.of_years(
        collect_distinct_years(team_years, "new_year")
    ).read_unfolded(store.spark)
    home_candidates, remaining = split_by_bloom_filter(
        revisions, team_years, "home_team", "trunc(match_date, 'year')"
    )
    away_candidates, _ = split_by_bloom_filter(
        remaining, team_years, "away_team", "trunc(match_date, 'year')"
    )
    return home_candidates.unionByName(away_candidates)
