"""Goal, margin and draw statistics over time and across tournaments."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.config import ALL
from touchline.functions import matches as match
from touchline.functions.numeric import decade, decade_label, percentage, rounded_mean

_TOTAL_COLUMNS = ("matches", "draws", "goals", "margin")


def scoring_totals(matches: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate ``matches``, ``draws``, ``goals`` and ``margin`` totals by ``group_cols`` and ``year``.

    Unlike averages, these measures are additive, so coarser reports can roll them up without another scan.
    """
    return matches.groupBy(*group_cols, F.year("match_date").alias("year")).agg(
        F.count("*").alias("matches"),
        F.count_if(match.is_draw()).alias("draws"),
        F.sum(match.total_goals()).alias("goals"),
        F.sum(match.goal_margin()).alias("margin"),
    )


def with_selection(df: DataFrame, tournament: str | None = None) -> DataFrame:
    """Filter to one tournament (``All`` keeps every row) and add a ``selection`` label column.

    If ``tournament`` is ``None``, every row appears under ``All``, and major tournament rows also appear
    under their tournament name.
    """
    if tournament is None:
        selections = F.when(
            match.is_major_tournament(), F.array(F.lit(ALL), "tournament_name")
        ).otherwise(F.array(F.lit(ALL)))
        return df.withColumn("selection", F.explode(selections))
    filtered = (
        df if tournament == ALL else df.filter(F.col("tournament_name") == tournament)
    )
    return filtered.withColumn("selection", F.lit(tournament))


def _sum_by_selection(totals: DataFrame, tournament: str | None) -> DataFrame:
    sum_exprs = [F.sum(column).alias(column) for column in _TOTAL_COLUMNS]
    return (
        with_selection(totals, tournament).groupBy("selection", "year").agg(*sum_exprs)
    )


def yearly_averages(totals: DataFrame, tournament: str | None = None) -> DataFrame:
    """Compute rounded ``avg_goals`` and ``avg_goal_diff`` per selection and year from yearly tournament totals."""
    return _sum_by_selection(totals, tournament).select(
        "selection",
        "year",
        rounded_mean("goals", "matches").alias("avg_goals"),
        rounded_mean("margin", "matches").alias("avg_goal_diff"),
    )


def goal_series(totals: DataFrame, tournament: str | None = None) -> DataFrame:
    """Unpivot the yearly averages to long format for line charts, with one labelled ``metric`` per row."""
    labels = {
        "avg_goals": "Average Goals",
        "avg_goal_diff": "Average Goal Differential",
    }
    averages = yearly_averages(totals, tournament).withColumnsRenamed(labels)
    return averages.unpivot(
        ["selection", "year"], list(labels.values()), "metric", "value"
    )


def draw_rates(
    totals: DataFrame,
    tournament: str | None = None,
    first_year: int = 1904,
    min_matches: int = 10,
) -> DataFrame:
    """Compute the draw percentage for each year since ``first_year`` with at least ``min_matches`` matches."""
    return (
        _sum_by_selection(totals, tournament)
        .filter((F.col("year") >= first_year) & (F.col("matches") >= min_matches))
        .select(
            "selection",
            "year",
            "matches",
            "draws",
            percentage("draws", "matches").alias("draw_pct"),
        )
    )


def goals_per_major(totals: DataFrame) -> DataFrame:
    """Compute each major tournament's rounded all-time average goals per match, highest first."""
    return (
        totals.filter(match.is_major_tournament())
        .groupBy("tournament_name")
        .agg(rounded_mean("sum(goals)", "sum(matches)").alias("avg_goals"))
        .orderBy(F.desc("avg_goals"), "tournament_name")
    )


def decade_cube(totals: DataFrame) -> DataFrame:
    """Cube scoring statistics by tournament and decade. ``grain`` identifies each row's aggregation level."""
    cube = (
        totals.withColumn("decade", decade("year"))
        .cube("tournament_name", "decade")
        .agg(
            F.grouping_id().alias("level"),
            *(F.sum(column).alias(column) for column in _TOTAL_COLUMNS)
        )
    )
    return cube.select(
        F.expr(
            "array('tournament_decade', 'tournament', 'decade', 'total')[level] AS grain"
        ),
        F.coalesce("tournament_name", F.lit(ALL)).alias("tournament_name"),
        F.coalesce(decade_label("decade"), F.lit(ALL)).alias("decade"),
        "matches",
        "draws",
        F.expr("goals / matches AS avg_goals"),
        F.expr("margin / matches AS avg_goal_diff"),
    )


def count_scorelines(matches: DataFrame) -> DataFrame:
    """Compute each final score's count and share of matches per decade, regardless of which side won."""
    counts = matches.groupBy(
        decade("year(match_date)").alias("decade"),
        F.greatest("home_team_score", "away_team_score").alias("high_score"),
        F.least("home_team_score", "away_team_score").alias("low_score"),
    ).agg(F.count("*").alias("matches"))
    return counts.withColumn(
        "share", F.col("matches") / F.sum("matches").over(Window.partitionBy("decade"))
    )


def results_by_venue(matches: DataFrame) -> DataFrame:
    """Aggregate results by decade and hosting side: ``home``, ``away``, ``neutral`` or ``unknown``."""
    host_id = F.col("location_country_id")
    venue = (
        F.when(host_id.isNull(), "unknown")
        .when(host_id == F.col("home_team_id"), "home")
        .when(host_id == F.col("away_team_id"), "away")
        .otherwise("neutral")
    )
    return matches.groupBy(
        decade("year(match_date)").alias("decade"), venue.alias("venue")
    ).agg(
        F.expr("count(*) AS matches"),
        F.expr("count_if(home_team_score > away_team_score) AS home_wins"),
        F.expr("count_if(home_team_score = away_team_score) AS draws"),
        F.expr("count_if(home_team_score < away_team_score) AS away_wins"),
        F.expr("avg(home_team_score) AS avg_home_goals"),
        F.expr("avg(away_team_score) AS avg_away_goals"),
    )
