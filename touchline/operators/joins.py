"""Many-to-one joins against tables that grow with the data.

None of these joins forces a broadcast. Spark broadcasts the smaller table while its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise. The "many" side is kept on the left
of the join, where adaptive query execution (AQE) can split skewed partitions.

AQE skew handling requires both sides to come directly from a shuffle. A table just grouped by the
join key does not, so such tables are materialized before they are joined to skewed data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup(
    rows: DataFrame,
    lookup_table: DataFrame,
    key: str,
    value: str,
    how: str = "left",
    **key_columns: str,
) -> DataFrame:
    """Look up ``value`` by the unique ``key`` of ``lookup_table`` for each ``output_column="join_column"`` pair.

    Unmatched rows get null, or are dropped if ``how`` is ``"inner"``.
    """
    for output_column, join_column in key_columns.items():
        entries = lookup_table.selectExpr(
            f"{key} AS _lookup_key", f"{value} AS {output_column}"
        )
        rows = rows.join(entries, F.expr(f"{join_column} = _lookup_key"), how).drop(
            "_lookup_key"
        )
    return rows


def apply_updates(target: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Update ``target`` rows with the values in ``updates``, including nulls, matching on the unique ``key``."""
    update_columns = [column for column in updates.columns if column != key]
    joined = target.join(
        updates.select(key, F.struct(*update_columns).alias("_new")), key, "left"
    )
    replacements = {
        column: F.expr(f"IF(_new IS NULL, {column}, _new.{column})")
        for column in update_columns
    }
    return joined.withColumns(replacements).select(*target.columns)
