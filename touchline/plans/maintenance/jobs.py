"""Entry points for warehouse maintenance jobs.

``data_dir`` holds the incoming rows, which are applied to the warehouse in ``target``. A new or omitted
target is initialized as a copy of the warehouse in ``data_dir``, which is never modified.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.config import LENIENT_DATE_FORMATS, TEAM_MERGERS
from touchline.plans.load.dimensions import (
    resolve_result_keys,
    lowest_ids,
    with_names,
    with_team_names,
)
from touchline.plans.load.jobs import clean_ratings, clean_results
from touchline.plans.maintenance.append import append_staged
from touchline.plans.maintenance.fold_teams import fold_teams
from touchline.plans.maintenance.merge import merge_names, merge_ratings, merge_results
from touchline.plans.maintenance.replay import (
    has_quarantine_tables,
    replay,
    write_clean_and_quarantined,
)
from touchline.plans.maintenance.restate import restate
from touchline.runtime import run_in_parallel
from touchline.schemas import COUNTRIES, DIMENSIONS, MATCHES, RAW_RATINGS, RAW_RESULTS
from touchline.sources.store import Store
from touchline.sources.tables import (
    open_warehouse,
    read_raw,
    read_table,
    open_working_copy,
)


def resolve_match_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the names in new results to existing dimension keys; unknown names get null ids."""
    warehouse = open_warehouse(spark, data_dir)
    dimensions = run_in_parallel(
        spark,
        *(partial(lowest_ids, warehouse.table(spec), spec) for spec in DIMENSIONS)
    )
    resolved = resolve_result_keys(clean_results(spark, data_dir), *dimensions)
    return resolved.drop("home_team_score", "away_team_score")


def append_matches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the ``staged_matches`` rows that satisfy the table constraints, and return each row's status."""
    staged = read_table(spark, data_dir, "staged_matches", MATCHES.schema)
    return append_staged(open_working_copy(spark, data_dir, target), staged)


def extend_dimensions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Add the batch's new team and tournament names without changing existing ids."""
    store = open_working_copy(spark, data_dir, target)
    return merge_names(
        store, clean_results(spark, data_dir), clean_ratings(spark, data_dir)
    )


def merge_new_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update existing scores and insert new matches; return all matches as ``kept``, ``updated`` or ``inserted``."""
    store = open_working_copy(spark, data_dir, target)
    merged = merge_results(store, clean_results(spark, data_dir))
    return with_team_names(merged, store.read(COUNTRIES.name)).select(
        "match_id",
        "match_date",
        "home_team",
        "away_team",
        "home_team_score",
        "away_team_score",
        "action",
    )


def merge_new_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert ratings by team and date; return all ratings as ``kept``, ``updated`` or ``inserted``."""
    store = open_working_copy(spark, data_dir, target)
    merged = merge_ratings(store, clean_ratings(spark, data_dir))
    named = with_names(
        merged, store.read(COUNTRIES.name), COUNTRIES, country_name="country_id"
    )
    return named.select("rating_id", "country_name", "rating_date", "rating", "action")


def restate_match_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Reconcile the ratings stored on matches with the ratings table, and return the changes."""
    return restate(open_working_copy(spark, data_dir, target))


def merge_teams(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    fixes: Mapping[str, str] = TEAM_MERGERS,
) -> DataFrame:
    """Merge teams by name, update the keys and ratings on their facts, and flag the changed matches."""
    return fold_teams(open_working_copy(spark, data_dir, target), fixes)


def replay_rejected_rows(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    date_forms: Sequence[str] = LENIENT_DATE_FORMATS,
) -> DataFrame:
    """Reprocess quarantined rows with more date formats; return each as ``recovered`` or still ``rejected``.

    Here ``target`` holds clean and quarantined rows rather than a warehouse. A new target is initialized
    from the raw tables in ``data_dir``; later runs reprocess only its quarantine tables.
    """
    store = Store(spark, target)
    if not has_quarantine_tables(store):
        write_clean_and_quarantined(
            store,
            read_raw(spark, data_dir, RAW_RESULTS),
            read_raw(spark, data_dir, RAW_RATINGS),
        )
    return replay(store, date_forms)
