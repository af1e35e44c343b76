"""Convert irregular rating observations into validity intervals and regular time series.

Observations are first deduplicated to one per team and day or quarter, so window partition sizes are
bounded by the date range, regardless of how many rows a team has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import RATING_WINDOW, DateWindow
from touchline.operators.asof import latest_per_day


def latest_rating_struct() -> Column:
    """Aggregate to a struct of the latest rating by date, breaking ties by highest id."""
    return F.max(F.struct("rating_date", "rating_id", "rating"))


def build_rating_periods(ratings: DataFrame) -> DataFrame:
    """Return one row per interval in which a team's rating was unchanged; ``valid_to`` is exclusive."""
    team_window = Window.partitionBy("country_id").orderBy("rating_date")
    return (
        latest_per_day(ratings, "country_id", "rating_date", "rating_id", ["rating"])
        .withColumn(
            "rating_change",
            F.col("rating").cast("bigint") - F.lag("rating").over(team_window),
        )
        .filter("rating_change IS DISTINCT FROM 0")
        .select(
            "country_id",
            F.col("rating_date").alias("valid_from"),
            F.lead("rating_date").over(team_window).alias("valid_to"),
            "rating",
            "rating_change",
        )
    )


def _quarter_index(date_expr: str) -> Column:
    return F.expr(f"year({date_expr}) * 4 + quarter({date_expr}) - 1")


def quarter_end_ratings(
    ratings: DataFrame, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """Return each team's rating as of every quarter end in ``window``, starting from its first rating.

    Each quarter's last rating is forward-filled until the team's next one, avoiding a date spine join.
    """
    start_quarter = _quarter_index(f"DATE '{window.start}'")
    end_quarter = _quarter_index(f"DATE '{window.end}'")
    quarterly_ratings = (
        ratings.filter(
            F.col("country_id").isNotNull()
            & (_quarter_index("rating_date") < end_quarter)
            & (start_quarter < end_quarter)
        )
        .groupBy(
            "country_id",
            F.greatest(_quarter_index("rating_date"), start_quarter).alias("rated_in"),
        )
        .agg(latest_rating_struct().alias("held"))
    )
    valid_to_quarter = F.coalesce(
        F.lead("rated_in").over(Window.partitionBy("country_id").orderBy("rated_in")),
        end_quarter,
    )
    return (
        quarterly_ratings.withColumn("replaced_in", valid_to_quarter)
        .selectExpr(
            "country_id",
            "held",
            "explode(sequence(rated_in, replaced_in - 1)) AS quarter",
        )
        .selectExpr(
            "country_id",
            "last_day(make_date(int(quarter DIV 4), quarter % 4 * 3 + 3, 1)) AS quarter_end",
            "held.rating",
            "held.rating_date",
        )
    )
