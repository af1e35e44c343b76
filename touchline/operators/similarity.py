"""An exact edit-distance join that uses symmetric deletion to avoid a cross join."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _deletion_variants(names: DataFrame, column: str, max_deletions: int) -> DataFrame:
    """Pair each distinct name with the hash of every variant with up to ``max_deletions`` characters removed."""
    # Names are small but expensive to process, so AQE would coalesce them into too few partitions.
    num_partitions = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct_names = names.select(column).repartition(num_partitions, column).distinct()
    variants = distinct_names.selectExpr(
        column, f"lower({column}) AS _rest", f"length(lower({column})) + 1 AS _cut"
    )
    for _ in range(max_deletions):
        # Deleting from right to left generates each set of positions once; position 0 deletes nothing.
        variants = variants.selectExpr(
            column, "_rest", "explode(sequence(0, greatest(_cut - 1, 0))) AS _cut"
        )
        variants = variants.withColumn(
            "_rest", F.expr("concat(left(_rest, _cut - 1), substr(_rest, _cut + 1))")
        )
    return variants.select(column, F.xxhash64("_rest").alias("_variant")).distinct()


def edit_distance_join(
    left: DataFrame,
    right: DataFrame,
    left_column: str,
    right_column: str,
    max_distance: int,
) -> DataFrame:
    """Return all name pairs whose case-insensitive Levenshtein ``distance`` is at most ``max_distance``.

    Matching names become equal after at most ``max_distance`` deletions from each, so an equi-join on
    deletion variants finds every pair. Names that share a variant are at most ``2 * max_distance`` apart,
    so unlike prefix or n-gram blocking, this cannot produce large groups of dissimilar candidates.
    """
    candidates = _deletion_variants(left, left_column, max_distance).join(
        _deletion_variants(right, right_column, max_distance).hint("merge"), "_variant"
    )
    distance = F.levenshtein(F.lower(left_column), F.lower(right_column))
    pairs = candidates.select(left_column, right_column).distinct()
    return pairs.withColumn("distance", distance).filter(
        F.col("distance") <= max_distance
    )
