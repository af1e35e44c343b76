"""Entry points for the load jobs. ``data_dir`` contains ``raw_results`` and ``raw_ratings``.

Jobs that write output take a ``target`` directory, which defaults to scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.load.cleaning import parse_ratings, parse_results
from touchline.plans.load.dimensions import (
    extract_dimension_names,
    resolve_rating_keys,
    resolve_result_keys,
    build_new_dimension_rows,
    with_names,
)
from touchline.plans.load.enrichment import enrich_results, attach_pre_match_ratings
from touchline.plans.load.facts import (
    delivered_history,
    match_facts,
    named_matches,
    rating_facts,
)
from touchline.plans.load.totals import control_totals, tournament_totals
from touchline.plans.load.warehouse import (
    FullLoad,
    load,
    publish_rebuilt,
    stage_dimensions,
)
from touchline.runtime import materialize
from touchline.schemas import (
    COUNTRIES,
    DIMENSIONS,
    FILE_LINES_SCHEMA,
    MATCHES,
    RATINGS,
    RAW_RATINGS,
    RAW_RESULTS,
    TOURNAMENTS,
)
from touchline.sources.csv import parse_lines
from touchline.sources.deliveries import open_delivery
from touchline.sources.jdbc import Database, default_database, write_warehouse
from touchline.sources.store import Store
from touchline.sources.tables import raw_path, read_raw, read_table, open_working_copy


def _input_paths(data_dir: str) -> tuple[str, str]:
    return raw_path(data_dir, RAW_RESULTS), raw_path(data_dir, RAW_RATINGS)


def read_result_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Parse the CSV lines in ``result_lines`` and return the records with string fields.

    Invalid headers and malformed lines are reported in ``target`` with file name and line number.
    """
    parsed = parse_lines(
        read_table(spark, data_dir, "result_lines", FILE_LINES_SCHEMA), RAW_RESULTS
    )
    Store(spark, target).overwrite(
        {"refused_files": parsed.refused_files, "broken_lines": parsed.broken_lines}
    )
    return parsed.records


def clean_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw results into typed matches with normalized team names and a winner."""
    return parse_results(read_raw(spark, data_dir, RAW_RESULTS))


def clean_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw ratings into typed records with normalized team names."""
    return parse_ratings(read_raw(spark, data_dir, RAW_RATINGS))


def clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean both inputs and enrich each match with both teams' ratings as of the match date."""
    return enrich_results(
        clean_results(spark, data_dir), clean_ratings(spark, data_dir)
    )


def pre_match_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with the latest ratings from before its date, so they cannot leak its result."""
    return attach_pre_match_ratings(
        clean_results(spark, data_dir), clean_ratings(spark, data_dir)
    )


def build_countries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the country dimension from all teams, hosts and rated countries, with ids in name order."""
    names = extract_dimension_names(
        clean_results(spark, data_dir), clean_ratings(spark, data_dir)
    )
    store = Store(spark, target)
    publish_rebuilt(
        store,
        {
            COUNTRIES.name: store.stage(
                COUNTRIES.name, build_new_dimension_rows(names, COUNTRIES)
            )
        },
    )
    return store.read(COUNTRIES.name)


def build_tournaments(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the tournament dimension from all valid results, with ids in name order."""
    names = extract_dimension_names(clean_results(spark, data_dir))
    store = Store(spark, target)
    publish_rebuilt(
        store,
        {
            TOURNAMENTS.name: store.stage(
                TOURNAMENTS.name, build_new_dimension_rows(names, TOURNAMENTS)
            )
        },
    )
    return store.read(TOURNAMENTS.name)


def build_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the country dimension and the rating fact table; return the stored ratings with country names."""
    ratings = clean_ratings(spark, data_dir)
    names = extract_dimension_names(clean_results(spark, data_dir), ratings)
    store = Store(spark, target)
    countries = store.stage(COUNTRIES.name, build_new_dimension_rows(names, COUNTRIES))
    facts = store.stage(
        RATINGS.name,
        rating_facts(resolve_rating_keys(ratings, countries.read(spark))),
        RATINGS.date,
    )
    publish_rebuilt(store, {COUNTRIES.name: countries, RATINGS.name: facts})
    named_ratings = with_names(
        store.read(RATINGS.name),
        store.read(COUNTRIES.name),
        COUNTRIES,
        country_name="country_id",
    )
    return named_ratings.select("rating_id", "country_name", "rating_date", "rating")


def build_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write both dimensions and the match fact table; return the stored matches."""
    results = materialize(clean_results(spark, data_dir), "clean-results")
    ratings = materialize(clean_ratings(spark, data_dir), "clean-ratings")
    store = Store(spark, target)
    dimensions = stage_dimensions(store, results, ratings)
    countries, tournaments = (dimensions[spec.name].read(spark) for spec in DIMENSIONS)
    history = delivered_history(
        materialize(resolve_rating_keys(ratings, countries), "keyed-ratings")
    )
    facts = match_facts(
        resolve_result_keys(results, countries, tournaments), history, unkeyed=results
    )
    matches = store.stage(MATCHES.name, facts, MATCHES.date, in_date_order=True)
    publish_rebuilt(store, {**dimensions, MATCHES.name: matches})
    return store.read(MATCHES.name)


def load_warehouse(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Overwrite the warehouse in ``target`` with a full load and return its matches with dimension names.

    To load CSV files or inputs from other locations, call ``warehouse.load`` with the two paths.
    """
    return named_matches(load(spark, *_input_paths(data_dir), target))


def refresh_after_stop(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Simulate recovery from a failed reload and return the resulting control totals.

    ``target`` starts as a copy of the warehouse in ``data_dir``. The first reload stops after
    writing the dimensions; a second one then runs to completion with no cleanup in between.
    """
    store = open_working_copy(spark, data_dir, target)
    FullLoad(open_delivery(spark, *_input_paths(data_dir)), store).write_dimensions()
    return control_totals(load(spark, *_input_paths(data_dir), store.root.uri))


def publish_to_database(
    spark: SparkSession, data_dir: str, database: Database | str | None = None
) -> DataFrame:
    """Load the warehouse into a database that enforces key constraints; return its totals per tournament.

    ``database`` may be a JDBC URL. The tables are built and validated in Spark first, so invalid input
    leaves the published tables intact.
    """
    database = (
        Database(database)
        if isinstance(database, str)
        else database or default_database(spark)
    )
    write_warehouse(load(spark, *_input_paths(data_dir)), database)
    return tournament_totals(spark, database)
