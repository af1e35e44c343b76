"""Upsert an incoming batch into the dimension and fact tables.

A merge first computes and materializes the change set by comparing the batch with the stored facts for
the same years. It then appends new rows, rewrites only the year partitions with updated rows, and publishes
everything atomically. Other partitions are scanned only for their ids, and only if new ids are needed.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import winner_value
from touchline.operators.joins import apply_updates, lookup
from touchline.operators.numbering import highest_number
from touchline.operators.ranking import top_n
from touchline.operators.sieve import split_by_bloom_filter
from touchline.plans.load.dimensions import (
    extract_dimension_names,
    resolve_rating_keys,
    resolve_result_keys,
    lowest_ids,
    build_new_dimension_rows,
    find_new_names,
    with_ids,
)
from touchline.plans.load.enrichment import filter_to_playing_teams
from touchline.plans.load.facts import loaded_history, match_facts, rating_facts
from touchline.runtime import run_in_parallel, materialize
from touchline.schemas import (
    COUNTRIES,
    DIMENSIONS,
    FACTS,
    MATCHES,
    RATINGS,
    TOURNAMENTS,
    TableSpec,
)
from touchline.sources.store import Store, Table, collect_distinct_years


def stage_extended_dimension(
    store: Store, names: DataFrame, spec: TableSpec, max_id: int
) -> Table:
    """Stage a dimension with its new names appended, assigning ids after ``max_id``."""
    new_rows = build_new_dimension_rows(
        names, spec, store.read(spec.name), after=max_id
    )
    return store.extended(spec.name, store.stage(spec.name, new_rows))


def stage_updated(store: Store, spec: TableSpec, updates: DataFrame) -> Table:
    """Stage a fact table with ``updates`` applied by primary key. Each update must include the row's existing date."""
    table = store.tables[spec.name]
    years = collect_distinct_years(updates, spec.date)
    if not years:
        return table
    affected_partitions = table.of_years(years)
    # Most rows in an affected partition are unchanged, so copy them to the new directory without a shuffle.
    affected, unaffected = split_by_bloom_filter(
        affected_partitions.read(store.spark), updates.select(spec.key)
    )
    updated = apply_updates(affected, updates.drop(spec.date), spec.key)
    rebalanced = (
        updated.withColumn("_year", F.year(spec.date))
        .hint("rebalance", "_year")
        .drop("_year")
    )
    return (
        table
        - affected_partitions
        + store.stage(
            spec.name, unaffected.unionByName(rebalanced), spec.date, in_date_order=True
        )
    )


def merge_names(store: Store, results: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add a batch's new names to both dimensions; return ``dimension``, ``id``, ``name`` and ``is_new``."""
    max_ids = {
        spec.name: highest_number(store.read(spec.name), spec.key)
        for spec in DIMENSIONS
    }
    names = extract_dimension_names(results, ratings)
    store.publish(
        _stage_tables(
            store,
            DIMENSIONS,
            lambda spec: stage_extended_dimension(
                store, names, spec, max_ids[spec.name]
            ),
        )
    )

    def read_dimension(spec: TableSpec) -> DataFrame:
        return store.read(spec.name).selectExpr(
            f"'{spec.name}' AS dimension",
            f"{spec.key} AS id",
            f"{spec.label} AS name",
            f"{spec.key} > {max_ids[spec.name]} AS is_new",
        )

    return read_dimension(COUNTRIES).unionByName(read_dimension(TOURNAMENTS))


def merge_results(store: Store, results: DataFrame) -> DataFrame:
    """Upsert clean results by date, home name and away name; return all matches with their ``action``.

    The batch is deduplicated to the last record per match. Existing matches get its scores and winner.
    New matches are inserted with the stored ratings as of the match date.
    """
    dimensions = _stage_dimensions(store, extract_dimension_names(results), DIMENSIONS)
    countries, tournaments = (
        lowest_ids(dimensions[spec.name].read(store.spark), spec) for spec in DIMENSIONS
    )
    team_columns = ["home_team_id", "away_team_id"]
    batch = resolve_result_keys(results, countries, tournaments)
    existing_rows, new_rows = _split_existing_and_new(
        store,
        MATCHES,
        batch,
        collect_distinct_years(results, "match_date"),
        team_columns,
    )

    updates = existing_rows.filter(
        "home_team_score <> old.home_team_score OR away_team_score <> old.away_team_score"
    ).select(
        "old.match_id",
        "match_date",
        "home_team_score",
        "away_team_score",
        winner_value("old.home_team_id", "old.away_team_id").alias("winner_id"),
    )

    def build_facts(df: DataFrame, max_id: int) -> DataFrame:
        ratings = filter_to_playing_teams(
            store.read(RATINGS.name), "country_id", df, "team_id"
        )
        return match_facts(df, loaded_history(ratings), max_id)

    return _publish_merge(
        store, MATCHES, dimensions, updates, new_rows, build_facts, in_date_order=True
    )


def merge_ratings(store: Store, ratings: DataFrame) -> DataFrame:
    """Upsert clean ratings by team name and date; return all ratings with their ``action``.

    The batch is deduplicated to the last rating per team and date, which updates all matching stored rows.
    """
    dimensions = _stage_dimensions(
        store, extract_dimension_names(ratings=ratings), [COUNTRIES]
    )
    countries = lowest_ids(dimensions[COUNTRIES.name].read(store.spark), COUNTRIES)
    batch = resolve_rating_keys(ratings, countries)
    existing_rows, new_rows = _split_existing_and_new(
        store,
        RATINGS,
        batch,
        collect_distinct_years(ratings, "rating_date"),
        ["country_id"],
    )
    updates = existing_rows.filter("rating <> old.rating").select(
        "old.rating_id", "rating_date", "rating"
    )
    return _publish_merge(store, RATINGS, dimensions, updates, new_rows, rating_facts)


def _split_existing_and_new(
    store: Store,
    spec: TableSpec,
    batch: DataFrame,
    years: set[int],
    team_columns: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Keep the batch's last row per merge key (date and teams), and split the result into existing and new rows.

    An existing row appears once per matching stored row, with that row's required columns in the ``old`` struct.
    """
    date_column = spec.date
    merge_keys = [spec.date, *team_columns]
    duplicate_ids = materialize(
        _find_duplicate_name_ids(store.read(COUNTRIES.name)), "twin-ids"
    )
    partition_rows = store.tables[spec.name].of_years(years).read(store.spark)
    # Teams are matched by name, so normalize stored ids to the lowest id per name, as used in the batch.
    stored = partition_rows.select(*merge_keys, F.struct(*spec.required).alias("old"))
    stored = lookup(
        stored,
        duplicate_ids,
        "country_id",
        "lowest_id",
        **{f"lowest_{column}": column for column in team_columns},
    )
    stored = stored.select(
        date_column,
        *(
            F.coalesce(f"lowest_{column}", column).alias(column)
            for column in team_columns
        ),
        "old",
    )

    # Both sides have one row per merge key, so the join reuses the deduplication shuffle.
    latest = top_n(batch, merge_keys, [F.desc("src_seq")], 1).drop("position")
    stored_keys = (
        stored.select(*merge_keys).distinct().withColumn("is_known", F.lit(True))
    )
    flagged = materialize(latest.join(stored_keys, merge_keys, "left"), "delivered")
    existing_rows, new_rows = (
        flagged.filter(condition).drop("is_known")
        for condition in ("is_known", "is_known IS NULL")
    )
    candidates, _ = split_by_bloom_filter(stored, existing_rows.select(*merge_keys))
    return materialize(candidates.join(existing_rows, merge_keys), "known"), new_rows


def _find_duplicate_name_ids(countries: DataFrame) -> DataFrame:
    """Return the ids whose name also has a lower id, along with that ``lowest_id``. Usually empty."""
    with_lowest_id = with_ids(
        countries, lowest_ids(countries, COUNTRIES), COUNTRIES, lowest_id="country_name"
    )
    return with_lowest_id.filter("lowest_id < country_id").select(
        "country_id", "lowest_id"
    )


def _stage_dimensions(
    store: Store, names: DataFrame, specs: Sequence[TableSpec]
) -> dict[str, Table]:
    def extend_dimension(spec: TableSpec) -> Table:
        if find_new_names(names, spec, store.read(spec.name)).isEmpty():
            return store.tables[spec.name]
        return stage_extended_dimension(store, names, spec, _max_used_id(store, spec))

    return _stage_tables(store, specs, extend_dimension)


def _stage_tables(
    store: Store, specs: Sequence[TableSpec], stage_table: Callable[[TableSpec], Table]
) -> dict[str, Table]:
    staged = run_in_parallel(
        store.spark, *(partial(stage_table, spec) for spec in specs)
    )
    return {spec.name: table for spec, table in zip(specs, staged)}


def _max_used_id(store: Store, dimension: TableSpec) -> int:
    """Return the maximum id across the dimension and its facts, so new ids never match orphaned foreign keys."""
    id_dfs = [store.read(dimension.name).select(dimension.key)]
    for fact_spec in FACTS:
        if foreign_keys := [
            column
            for column, parent in fact_spec.references.items()
            if parent == dimension
        ]:
            id_dfs.append(
                store.read(fact_spec.name).select(F.greatest(F.lit(0), *foreign_keys))
            )
    return highest_number(reduce(DataFrame.union, id_dfs), dimension.key)


def _publish_merge(
    store: Store,
    spec: TableSpec,
    dimensions: dict[str, Table],
    updates: DataFrame,
    new_rows: DataFrame,
    build_facts: Callable[[DataFrame, int], DataFrame],
    in_date_order: bool = False,
) -> DataFrame:
    """Stage updates and inserts in parallel, publish them, and return all rows with their ``action``."""

    def stage_inserts() -> Table:
        if new_rows.isEmpty():
            return Table(spec.schema, [])
        facts = build_facts(new_rows, highest_number(store.read(spec.name), spec.key))
        return store.stage(spec.name, facts, spec.date, in_date_order)

    updated, inserted = run_in_parallel(
        store.spark, partial(stage_updated, store, spec, updates), stage_inserts
    )
    store.publish({**dimensions, spec.name: updated + inserted})
    affected, unaffected = split_by_bloom_filter(
        updated.read(store.spark), updates.select(spec.key)
    )
    return (
        affected.join(
            updates.selectExpr(spec.key, "'updated' AS action"), spec.key, "left"
        )
        .unionByName(unaffected, allowMissingColumns=True)
        .fillna({"action": "kept"})
        .unionByName(inserted.read(store.spark).withColumn("action", F.lit("inserted")))
    )
