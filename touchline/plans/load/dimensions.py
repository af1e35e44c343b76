"""Build and extend the country and tournament dimensions, and resolve names to surrogate keys."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import winner_value
from touchline.operators.joins import lookup
from touchline.operators.numbering import number_rows
from touchline.runtime import materialize
from touchline.schemas import COUNTRIES, TOURNAMENTS, TableSpec


def extract_dimension_names(
    results: DataFrame | None = None, ratings: DataFrame | None = None
) -> DataFrame:
    """Return the distinct ``(dimension, name)`` pairs in the cleaned results and ratings.

    Both dimensions are extracted in one pass over the input and materialized for downstream steps.
    """
    name_dfs = []
    if results is not None:
        country_args = ", ".join(
            f"'{COUNTRIES.name}', {column}"
            for column in ("home_team", "away_team", "match_location")
        )
        name_dfs.append(
            results.selectExpr(
                f"stack(4, {country_args}, '{TOURNAMENTS.name}', tournament) AS (dimension, name)"
            )
        )
    if ratings is not None:
        name_dfs.append(
            ratings.selectExpr(f"'{COUNTRIES.name}' AS dimension", "country AS name")
        )
    return materialize(reduce(DataFrame.unionByName, name_dfs).distinct(), "names")


def find_new_names(
    names: DataFrame, spec: TableSpec, existing: DataFrame | None = None
) -> DataFrame:
    """Return the incoming names for one dimension that are not already in ``existing``."""
    incoming = names.filter(F.col("dimension") == spec.name).select(
        F.col("name").alias(spec.label)
    )
    return (
        incoming
        if existing is None
        else incoming.join(existing, spec.label, "left_anti")
    )


def build_new_dimension_rows(
    names: DataFrame, spec: TableSpec, existing: DataFrame | None = None, after: int = 0
) -> DataFrame:
    """Build dimension rows for the incoming names, excluding any already in ``existing``.

    Ids are assigned in name order starting at ``after + 1``, so they don't depend on how the input
    is partitioned or ordered.
    """
    return number_rows(
        find_new_names(names, spec, existing), [spec.label], spec.key, after
    ).select(*spec.columns)


def lowest_ids(dimension: DataFrame, spec: TableSpec) -> DataFrame:
    """Deduplicate by name, keeping the lowest id. Stored dimensions, unlike new ones, may contain duplicates."""
    return materialize(
        dimension.groupBy(spec.label).agg(F.min(spec.key).alias(spec.key)), "lowest-ids"
    )


def with_ids(
    df: DataFrame, dimension: DataFrame, spec: TableSpec, **key_columns: str
) -> DataFrame:
    """Look up the id for each ``id_column="name_column"``, or null; names in ``dimension`` must be unique."""
    return lookup(df, dimension, spec.label, spec.key, **key_columns)


def with_names(
    df: DataFrame,
    dimension: DataFrame,
    spec: TableSpec,
    how: str = "left",
    **key_columns: str,
) -> DataFrame:
    """Look up the name for each ``name_column="id_column"``; ``how="inner"`` drops rows with unknown ids."""
    return lookup(df, dimension, spec.key, spec.label, how, **key_columns)


def with_team_names(
    matches: DataFrame, countries: DataFrame, how: str = "left"
) -> DataFrame:
    return with_names(
        matches,
        countries,
        COUNTRIES,
        how,
        home_team="home_team_id",
        away_team="away_team_id",
    )


def resolve_result_keys(
    results: DataFrame, countries: DataFrame, tournaments: DataFrame
) -> DataFrame:
    """Replace the five name columns of cleaned results with surrogate keys. Draws and unknown names give null.

    Once ``countries`` is too large to broadcast, every lookup shuffles its input. The host country is
    therefore looked up only for neutral venues; other matches reuse the home or away team's id.
    """
    home_hosts_expr = (
        "CASE match_location WHEN home_team THEN true WHEN away_team THEN false END"
    )
    flagged = results.withColumn("home_hosts", F.expr(home_hosts_expr))
    flagged = with_ids(flagged, tournaments, TOURNAMENTS, tournament_id="tournament")
    neutral_matches = with_ids(
        flagged.filter("home_hosts IS NULL"),
        countries,
        COUNTRIES,
        host_id="match_location",
    )
    all_matches = neutral_matches.unionByName(
        flagged.filter("home_hosts IS NOT NULL"), allowMissingColumns=True
    )
    host_id_expr = "CASE home_hosts WHEN true THEN home_team_id WHEN false THEN away_team_id ELSE host_id END"
    return with_ids(
        all_matches,
        countries,
        COUNTRIES,
        home_team_id="home_team",
        away_team_id="away_team",
    ).select(
        "src_seq",
        "match_date",
        "home_team_id",
        "away_team_id",
        "home_team_score",
        "away_team_score",
        "tournament_id",
        F.expr(host_id_expr).alias("location_country_id"),
        winner_value("home_team_id", "away_team_id").alias("winner_id"),
    )


def resolve_rating_keys(ratings: DataFrame, countries: DataFrame) -> DataFrame:
    """Replace the team name of each cleaned rating with its ``country_id``."""
    return with_ids(ratings, countries, COUNTRIES, country_id="country").drop("country")
