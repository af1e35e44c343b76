"""Entry points for the data quality checks."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from touchline.plans.load.cleaning import find_invalid_rows
from touchline.plans.load.jobs import clean_ratings, clean_results
from touchline.plans.quality import constraints, matches, names, profiles, ratings
from touchline.schemas import MATCHES, RATINGS, RAW_RATINGS, RAW_RESULTS
from touchline.sources.store import Store
from touchline.sources.tables import open_warehouse, read_raw, read_stored, read_table

_LAYOUTS = (RAW_RESULTS, RAW_RATINGS)


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each warehouse constraint as if ``staged_matches`` had been appended."""
    warehouse = open_warehouse(spark, data_dir)
    staged = read_table(spark, data_dir, "staged_matches", MATCHES.schema)
    return constraints.count_violations(
        replace(warehouse, matches=warehouse.matches.unionByName(staged))
    )


def rejected_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine invalid raw rows in ``target`` and return the rejection reason for each."""
    store = Store(spark, target)
    store.overwrite(
        {
            f"rejected_{layout.source}": find_invalid_rows(
                read_raw(spark, data_dir, layout), layout
            )
            for layout in _LAYOUTS
        }
    )
    rejected_results, rejected_ratings = (
        store.read(f"rejected_{layout.source}").selectExpr(
            f"'{layout.source}' AS source",
            "src_seq",
            "reason",
            "column_name",
            "raw_value",
        )
        for layout in _LAYOUTS
    )
    return rejected_results.unionByName(rejected_ratings)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every text column of both raw inputs to detect drift or corruption before loading."""
    results_profile, ratings_profile = (
        profiles.profile_columns(read_raw(spark, data_dir, layout), layout)
        for layout in _LAYOUTS
    )
    return results_profile.unionByName(ratings_profile)


def date_form_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date formats in each raw input and the number of ambiguous dates parsed month-first."""
    results_profile, ratings_profile = (
        profiles.profile_date_formats(read_raw(spark, data_dir, layout), layout)
        for layout in _LAYOUTS
    )
    return results_profile.unionByName(ratings_profile)


def duplicate_fixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate matches in the input, since the load does not deduplicate them."""
    return profiles.find_duplicate_fixtures(clean_results(spark, data_dir))


def unmatched_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find team names that appear in only one of the two inputs."""
    return names.find_unmatched_names(
        clean_results(spark, data_dir), clean_ratings(spark, data_dir)
    )


def alias_candidates(
    spark: SparkSession, data_dir: str, max_distance: int = 2
) -> DataFrame:
    """Suggest aliases by fuzzy matching unrated team names against rated ones."""
    return names.find_similar_rated_names(
        clean_results(spark, data_dir), clean_ratings(spark, data_dir), max_distance
    )


def reload_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per year what a full load of ``raw_results`` would change, to detect truncated input."""
    return matches.count_fixture_changes(
        open_warehouse(spark, data_dir), clean_results(spark, data_dir)
    )


def match_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stored matches with logical inconsistencies that key constraints do not catch."""
    return matches.find_implausible_matches(read_stored(spark, data_dir, MATCHES))


def rating_anomalies(
    spark: SparkSession, data_dir: str, spike_points: int = 150
) -> DataFrame:
    """Flag same-day conflicts, placeholder values and spikes in the stored ratings."""
    return ratings.find_rating_anomalies(
        read_stored(spark, data_dir, RATINGS), spike_points
    )


def rating_coverage_by_year(
    spark: SparkSession, data_dir: str, stale_days: int = 365
) -> DataFrame:
    """Report yearly rating coverage and staleness for match sides, to show which years are reliable."""
    warehouse = open_warehouse(spark, data_dir)
    return ratings.coverage_by_year(warehouse.matches, warehouse.ratings, stale_days)
