"""Apply team name fixes to an existing warehouse by merging teams, without a full reload."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.matches import SIDES
from touchline.operators.joins import lookup
from touchline.plans.load.enrichment import attach_ratings, history_by_id
from touchline.plans.maintenance.merge import stage_updated
from touchline.runtime import run_in_parallel, materialize
from touchline.schemas import COUNTRIES, MATCHES, RATINGS
from touchline.sources.store import Store

_TEAM_COLUMNS = [
    column for column, parent in MATCHES.references.items() if parent is COUNTRIES
]


def fold_teams(store: Store, fixes: Mapping[str, str]) -> DataFrame:
    """Merge each old team name in ``fixes`` into its new name; return all matches with a ``changed`` flag.

    All ids of the old name are remapped to the lowest id of the new name, whose match ratings are then
    recomputed from the combined rating history. A fix applies only if both names exist, so the operation is
    idempotent. Only year partitions with changed rows are rewritten, and the three tables are published together.
    """
    countries, matches, ratings = (
        store.read(spec.name) for spec in (COUNTRIES, MATCHES, RATINGS)
    )
    target_ids = resolve_target_ids(countries, fixes)
    if not target_ids:
        return matches.withColumn("changed", F.lit(False))

    is_old_name = F.col("country_name").isin(*target_ids)
    target_id_by_name = F.create_map(
        *(F.lit(value) for pair in target_ids.items() for value in pair)
    )
    new_id = target_id_by_name[F.col("country_name")].cast("bigint").alias("new_id")
    id_mapping = materialize(
        countries.filter(is_old_name).select("country_id", new_id), "moved-ids"
    )

    remapped_ratings = ratings.join(id_mapping, "country_id").selectExpr(
        "rating_id", "rating_date", "new_id AS country_id"
    )
    match_updates, new_ratings, new_countries = run_in_parallel(
        store.spark,
        lambda: materialize(
            _corrected_matches(matches, ratings, id_mapping, set(target_ids.values())),
            "corrected",
        ),
        lambda: stage_updated(
            store, RATINGS, materialize(remapped_ratings, "moved-ratings")
        ),
        lambda: store.stage(COUNTRIES.name, countries.filter(~is_old_name)),
    )
    new_matches = stage_updated(store, MATCHES, match_updates)
    store.publish(
        {
            COUNTRIES.name: new_countries,
            MATCHES.name: new_matches,
            RATINGS.name: new_ratings,
        }
    )
    change_flags = match_updates.selectExpr("match_id", "true AS changed")
    return (
        store.read(MATCHES.name)
        .join(change_flags, "match_id", "left")
        .fillna({"changed": False})
    )


def resolve_target_ids(
    countries: DataFrame, fixes: Mapping[str, str]
) -> dict[str, int]:
    """Map the old name of each applicable fix to its target id.

    Chained fixes are resolved transitively. A cycle raises ``ValueError``.
    """
    # Collects at most two rows per fix to the driver.
    referenced = countries.filter(F.col("country_name").isin(*fixes, *fixes.values()))
    min_id_by_name = dict(
        referenced.groupBy("country_name").agg(F.min("country_id")).collect()
    )
    applicable_fixes = {
        old: new
        for old, new in fixes.items()
        if old in min_id_by_name and new in min_id_by_name
    }

    def resolve_name(name: str) -> str:
        for _ in applicable_fixes:
            name = applicable_fixes.get(name, name)
        if name in applicable_fixes:
            raise ValueError(f"The name fixes lead in a circle through {name!r}")
        return name

    return {old: min_id_by_name[resolve_name(old)] for old in applicable_fixes}


def _remap_ids(df: DataFrame, id_mapping: DataFrame, *columns: str) -> DataFrame:
    joined = lookup(
        df,
        id_mapping,
        "country_id",
        "new_id",
        **{f"new_{column}": column for column in columns},
    )
    return joined.withColumns(
        {column: F.coalesce(f"new_{column}", column) for column in columns}
    ).select(*df.columns)


def _corrected_matches(
    matches: DataFrame,
    ratings: DataFrame,
    id_mapping: DataFrame,
    target_ids: Collection[int],
) -> DataFrame:
    """Return the new team ids and ratings of the matches changed by merging teams into ``target_ids``."""
    update_columns = [*_TEAM_COLUMNS, *(f"{side}_team_rating" for side in SIDES)]
    stored = matches.select(
        "match_id",
        "match_date",
        *update_columns,
        F.struct(*update_columns).alias("old"),
    )
    involves_target = F.greatest(
        *(F.col(column).isin(*target_ids) for column in _TEAM_COLUMNS)
    )
    affected = _remap_ids(stored, id_mapping, *_TEAM_COLUMNS).filter(involves_target)
    combined_ratings = _remap_ids(ratings, id_mapping, "country_id").filter(
        F.col("country_id").isin(*target_ids)
    )

    rated = attach_ratings(
        affected, history_by_id(combined_ratings), "team_id", fetch={"pooled": "rating"}
    )
    for side in SIDES:
        is_target = F.col(f"{side}_team_id").isin(*target_ids)
        rating_column = f"{side}_team_rating"
        rated = rated.withColumn(
            rating_column,
            F.when(is_target, F.col(f"{side}_pooled")).otherwise(F.col(rating_column)),
        )
    return rated.filter(F.struct(*update_columns) != F.col("old")).select(
        "match_id", "match_date", *update_columns
    )
