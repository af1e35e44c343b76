"""Long-term trends in goals, margins and draws.

Matches are aggregated by year in a single pass, and the models are fitted on those aggregates.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions import matches as match
from touchline.operators.ranking import top_n
from touchline.plans.reports.scoring import scoring_totals, with_selection

_EPSILON = 1e-9


def fit_linear_trends(matches: DataFrame, tournament: str | None = None) -> DataFrame:
    """Fit each metric's least-squares slope per decade, with its standard error, for every selection."""
    metrics = {
        "goals": match.total_goals(),
        "margin": match.goal_margin(),
        "draw": match.is_draw().cast("int"),
    }
    moments = [
        F.struct(F.avg(value).alias("mean"), F.var_pop(value).alias("variance")).alias(
            metric
        )
        for metric, value in metrics.items()
    ]
    yearly_stats = (
        with_selection(matches, tournament)
        .groupBy("selection", F.year("match_date").alias("year"))
        .agg(F.count("*").alias("n"), *moments)
        .unpivot(["selection", "year", "n"], list(metrics), "metric", "moments")
        .select("selection", "metric", "year", "n", "moments.*")
    )

    def window_sum(expr: str) -> Column:
        return F.sum(F.expr(expr)).over(Window.partitionBy("selection", "metric"))

    # Center first and sum squared residuals directly, so a perfect fit has a standard error of 0.
    x = (F.col("year") - window_sum("n * year") / window_sum("n")) / 10
    y = F.col("mean") - window_sum("n * mean") / window_sum("n")
    slope = F.try_divide(window_sum("n * x * y"), window_sum("n * x * x"))
    fitted = yearly_stats.withColumns({"x": x, "y": y}).withColumn("slope", slope)
    fit_stats = fitted.groupBy("selection", "metric").agg(
        F.expr("sum(n) AS matches"),
        F.expr("count(*) AS years"),
        F.expr("max(slope) AS slope"),
        F.expr("sum(n * (variance + pow(y - slope * x, 2))) AS unexplained"),
        F.expr("sum(n * x * x) AS spread"),
    )
    return fit_stats.filter("matches >= 3 AND years >= 2").select(
        "selection",
        "metric",
        "matches",
        _zero_if_negligible(F.col("slope")).alias("slope_per_decade"),
        _zero_if_negligible(F.expr("sqrt(unexplained / (matches - 2) / spread)")).alias(
            "standard_error"
        ),
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)


def find_change_points(matches: DataFrame) -> DataFrame:
    """Find each metric's change point: the year that best splits it into two constant-mean segments."""
    yearly_totals = (
        scoring_totals(matches)
        .withColumnRenamed("draws", "draw")
        .unpivot(["year", "matches"], ["goals", "margin", "draw"], "metric", "total")
    )
    year_window = Window.partitionBy("metric").orderBy("year")
    frames = {
        "before": year_window.rowsBetween(Window.unboundedPreceding, -1),
        "after": year_window.rowsBetween(0, Window.unboundedFollowing),
    }
    splits = yearly_totals.withColumns(
        {
            f"{column}_{segment}": F.sum(column).over(frame)
            for segment, frame in frames.items()
            for column in ("matches", "total")
        }
    )
    # Maximizing between-segment variance minimizes within-segment variance. The contrast is an
    # exact integer, so rounding error doesn't break ties between equally good splits.
    contrast = "CAST(total_before AS decimal(20)) * matches_after - CAST(total_after AS decimal(20)) * matches_before"
    split_score = F.expr(
        f"pow(double({contrast}), 2) / (double(matches_before) * matches_after)"
    )
    best_splits = top_n(
        splits.filter("matches_before > 0"), ["metric"], [split_score.desc(), "year"], 1
    )
    return best_splits.selectExpr(
        "metric",
        "year AS break_year",
        "matches_before",
        "matches_after",
        "total_before / matches_before AS mean_before",
        "total_after / matches_after AS mean_after",
    )
