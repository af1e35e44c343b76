"""Data profiling for inspecting raw inputs before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import (
    NO_BREAK_SPACE,
    date_form,
    is_missing,
    null_if_missing,
    read_date,
)
from touchline.schemas import RawLayout


def profile_columns(raw_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Profile each text column: missing values, cardinality, no-break spaces, maximum length and mode.

    Rows are pre-aggregated by value, so even a heavily skewed value is evaluated only once.
    """
    stack_args = ", ".join(f"'{column}', {column}" for column in layout.columns)
    values = raw_df.selectExpr(
        f"stack({len(layout.columns)}, {stack_args}) AS (column_name, value)"
    )
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts = raw_df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(layout.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    return (
        values.groupBy("column_name", "value")
        .count()
        .unionByName(zero_counts, allowMissingColumns=True)
        .withColumn("value", null_if_missing("value"))
        .groupBy(F.lit(layout.source).alias("source"), "column_name")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS missing"),
            F.expr("count(value) AS distinct_values"),
            F.expr(
                f"sum(IF(contains(value, '{NO_BREAK_SPACE}'), count, 0)) AS nbsp_rows"
            ),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, struct(-count, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(IF(value IS NULL, 0, count)) AS top_rows"),
        )
    )


def profile_date_formats(raw_df: DataFrame, layout: RawLayout) -> DataFrame:
    """Count rows per date format, and the ambiguous rows whose date would differ if parsed day-first."""
    date_format = (
        F.when(is_missing("text"), "missing")
        .when(F.col("day").isNull(), "unreadable")
        .otherwise(date_form("text"))
    )
    is_ambiguous = "date_form = 'M/D/Y' AND dayofmonth(day) <= 12 AND dayofmonth(day) <> month(day)"
    return (
        raw_df.groupBy(F.col(layout.date).alias("text"))
        .count()
        .withColumn("day", read_date("text"))
        .withColumn("date_form", date_format)
        .groupBy(F.lit(layout.source).alias("source"), "date_form")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(IF({is_ambiguous}, count, 0)) AS ambiguous_rows"),
            F.expr("min(day) AS first_date"),
            F.expr("max(day) AS last_date"),
        )
    )


def find_duplicate_fixtures(results: DataFrame) -> DataFrame:
    """Find cleaned results with the same date and teams, regardless of home/away order.

    ``scorelines`` greater than 1 means the duplicates have conflicting scores.
    """
    normalized = results.filter("home_team <> away_team").selectExpr(
        "src_seq",
        "match_date",
        "least(home_team, away_team) AS team_a",
        "greatest(home_team, away_team) AS team_b",
        "IF(home_team < away_team, home_team_score, away_team_score) AS a_goals",
        "IF(home_team < away_team, away_team_score, home_team_score) AS b_goals",
    )
    fixtures = normalized.groupBy("match_date", "team_a", "team_b").agg(
        F.count("*").alias("copies"),
        F.count_distinct("a_goals", "b_goals").alias("scorelines"),
        F.min("src_seq").alias("first_seq"),
        F.max("src_seq").alias("last_seq"),
    )
    return fixtures.filter("copies > 1")
