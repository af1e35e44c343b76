"""Report job entry points. Unless noted otherwise, ``data_dir`` is the warehouse directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from touchline.config import (
    ALL,
    FEATURED_TEAMS,
    GAP_BINS,
    MATCH_WINDOW,
    RATING_WINDOW,
    UPSET_RULE,
    WORLD_CUP,
    DateWindow,
    GapBins,
    UpsetRule,
)
from touchline.plans.load.cleaning import parse_scheduled_matches
from touchline.plans.load.jobs import clean_and_enrich, clean_ratings, clean_results
from touchline.plans.reports import (
    calibration,
    competitiveness,
    dashboard,
    rating_charts,
    scoring,
    upsets,
    views,
)
from touchline.plans.reports.previews import build_match_previews
from touchline.schemas import MATCHES, RAW_RESULTS
from touchline.sources.store import Store
from touchline.sources.tables import open_warehouse, read_raw, read_stored


def _read_detailed_matches(
    spark: SparkSession, data_dir: str, needed: DateWindow | None = None
) -> DataFrame:
    return views.detailed_matches(open_warehouse(spark, data_dir, needed))


def _read_rated_matches(
    spark: SparkSession, data_dir: str, window: DateWindow
) -> DataFrame:
    return views.filter_rated_matches(
        _read_detailed_matches(spark, data_dir, window), window
    )


def _read_scoring_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.scoring_totals(
        _read_detailed_matches(spark, data_dir), "tournament_name"
    )


def match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse temp views and return all matches with team and tournament names."""
    views.register_views(open_warehouse(spark, data_dir))
    return spark.table("match_details")


def rated_matches(
    spark: SparkSession, data_dir: str, window: DateWindow = MATCH_WINDOW
) -> DataFrame:
    """Return matches in the date window where both teams are rated (the input to the upset reports)."""
    return _read_rated_matches(spark, data_dir, window).select(*views.DETAIL_COLUMNS)


def underdog_summary(
    spark: SparkSession,
    data_dir: str,
    tournament: str | None = None,
    rule: UpsetRule = UPSET_RULE,
    window: DateWindow = MATCH_WINDOW,
) -> DataFrame:
    """Count each team's upsets (wins or draws as the underdog) per major tournament and across all six.

    If ``tournament`` names a major, only that one is reported. Any other name selects all six combined.
    """
    return upsets.underdog_records(
        _read_rated_matches(spark, data_dir, window), tournament, rule
    )


def top_underdogs(
    spark: SparkSession,
    data_dir: str,
    tournament: str | None = None,
    rule: UpsetRule = UPSET_RULE,
    window: DateWindow = MATCH_WINDOW,
    top: int = 5,
) -> DataFrame:
    """Return the top teams by upset percentage for each major tournament, or for the selected one."""
    return upsets.best_underdogs(
        _read_rated_matches(spark, data_dir, window), tournament, rule, top
    )


def proven_underdogs(
    spark: SparkSession,
    data_dir: str,
    tournament: str | None = None,
    rule: UpsetRule = UPSET_RULE,
    window: DateWindow = MATCH_WINDOW,
    top: int = 5,
) -> DataFrame:
    """Rank underdogs by the Wilson lower bound of their upset rate, so small samples don't dominate."""
    return upsets.rank_underdogs_by_wilson_bound(
        underdog_summary(spark, data_dir, tournament, rule, window), top
    )


def upsets_from_raw(
    spark: SparkSession,
    data_dir: str,
    tournament: str = WORLD_CUP,
    rule: UpsetRule = UPSET_RULE,
    window: DateWindow = MATCH_WINDOW,
    top: int = 5,
) -> DataFrame:
    """Compute a tournament's top underdogs from the two raw inputs in ``data_dir`` in a single query plan."""
    matches = clean_and_enrich(spark, data_dir).withColumnRenamed(
        "tournament", "tournament_name"
    )
    return upsets.best_underdogs(
        views.filter_rated_matches(matches, window), tournament, rule, top
    ).drop("tournament_name")


def upset_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    gaps: Sequence[int] = upsets.SWEEP_GAPS,
    window: DateWindow = MATCH_WINDOW,
) -> DataFrame:
    """Measure the sensitivity of each major tournament's upset rate to the two rating gap thresholds."""
    matches = views.tournament_matches(open_warehouse(spark, data_dir))
    return upsets.threshold_sweep(views.filter_rated_matches(matches, window), gaps)


def biggest_upsets(
    spark: SparkSession,
    data_dir: str,
    rule: UpsetRule = UPSET_RULE,
    window: DateWindow = MATCH_WINDOW,
    top: int = 10,
) -> DataFrame:
    """Return each tournament's top underdog wins, ranked by rating gap."""
    return upsets.most_surprising_wins(
        _read_rated_matches(spark, data_dir, window), rule, top
    )


def tournament_overperformance(
    spark: SparkSession,
    data_dir: str,
    min_matches: int = 6,
    window: DateWindow = MATCH_WINDOW,
) -> DataFrame:
    """Compare each team's actual points in each major tournament with those predicted by the ratings."""
    return upsets.overperformance(
        _read_rated_matches(spark, data_dir, window), min_matches
    )


def tournament_competitiveness(
    spark: SparkSession, data_dir: str, window: DateWindow = MATCH_WINDOW
) -> DataFrame:
    """Rank major tournaments by median rating gap, most evenly matched first."""
    return competitiveness.median_gap_by_major(
        _read_rated_matches(spark, data_dir, window)
    )


def edition_competitiveness(
    spark: SparkSession, data_dir: str, pause_days: int = 90
) -> DataFrame:
    """Sessionize tournaments into editions by inactivity, and summarize their size, scoring and rating gaps."""
    return competitiveness.edition_summary(
        views.tournament_matches(open_warehouse(spark, data_dir)), pause_days
    )


def favorite_calibration(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = RATING_WINDOW,
    bins: GapBins = GAP_BINS,
) -> DataFrame:
    """Compute the higher-rated team's win rate per rating gap bin, excluding draws."""
    return calibration.favorite_win_rates(
        _read_detailed_matches(spark, data_dir, window), window, bins
    )


def pre_match_calibration(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = RATING_WINDOW,
    bins: GapBins = GAP_BINS,
) -> DataFrame:
    """Summarize the favorite's wins, draws and losses per rating gap bin, using only pre-match ratings."""
    warehouse = open_warehouse(spark, data_dir)
    return calibration.favorite_outcomes_before_kickoff(
        warehouse.matches, warehouse.ratings, window, bins
    )


def rating_forecast_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate how well the ratings stored on matches predict their results, per year."""
    return calibration.forecast_scores(read_stored(spark, data_dir, MATCHES))


def goals_by_year(
    spark: SparkSession, data_dir: str, tournament: str = ALL
) -> DataFrame:
    """Return average goals per match by year, for one tournament or all."""
    return (
        scoring.yearly_averages(_read_scoring_totals(spark, data_dir), tournament)
        .select("year", "avg_goals")
        .orderBy("year")
    )


def goal_diff_by_year(
    spark: SparkSession, data_dir: str, tournament: str = ALL
) -> DataFrame:
    """Return the average goal margin by year, for one tournament or all. Draws count as 0."""
    return (
        scoring.yearly_averages(_read_scoring_totals(spark, data_dir), tournament)
        .select("year", "avg_goal_diff")
        .orderBy("year")
    )


def goal_trends(
    spark: SparkSession, data_dir: str, tournament: str | None = None
) -> DataFrame:
    """Return yearly average goals and margin for ``All`` and each major, or for the selected tournament."""
    return scoring.goal_series(_read_scoring_totals(spark, data_dir), tournament)


def draw_rate_by_year(
    spark: SparkSession, data_dir: str, tournament: str | None = None
) -> DataFrame:
    """Return the yearly draw rate for ``All`` and each major, or for the selected tournament."""
    return scoring.draw_rates(_read_scoring_totals(spark, data_dir), tournament)


def goals_by_tournament(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank major tournaments by average goals per match, highest first."""
    return scoring.goals_per_major(_read_scoring_totals(spark, data_dir))


def scoring_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate goals and draws by tournament and decade, with subtotals and a grand total."""
    matches = views.tournament_matches(open_warehouse(spark, data_dir))
    return scoring.decade_cube(scoring.scoring_totals(matches, "tournament_name"))


def scoreline_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of final scores per decade."""
    return scoring.count_scorelines(read_stored(spark, data_dir, MATCHES))


def host_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure host-country advantage per decade."""
    return scoring.results_by_venue(read_stored(spark, data_dir, MATCHES))


def rating_history(
    spark: SparkSession, data_dir: str, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """Return all ratings in the date window with team names, ordered by date."""
    return rating_charts.ratings_by_date(
        open_warehouse(spark, data_dir, window), window
    )


def rating_trends(
    spark: SparkSession,
    data_dir: str,
    teams: Sequence[str] | None = FEATURED_TEAMS,
    window: DateWindow = RATING_WINDOW,
) -> DataFrame:
    """Return the rating time series for the selected teams."""
    return rating_charts.team_rating_series(
        open_warehouse(spark, data_dir, window), teams, window
    )


def top_ratings(
    spark: SparkSession,
    data_dir: str,
    window: DateWindow = RATING_WINDOW,
    top: int = 10,
) -> DataFrame:
    """Return the highest ratings on the latest rating date in the window."""
    return rating_charts.latest_top_ratings(
        open_warehouse(spark, data_dir, window), window, top
    )


def rated_countries(
    spark: SparkSession, data_dir: str, window: DateWindow = RATING_WINDOW
) -> DataFrame:
    """List the teams that can be selected for a rating chart."""
    return rating_charts.selectable_teams(
        open_warehouse(spark, data_dir, window), window
    )


def preview_fixtures(
    spark: SparkSession, data_dir: str, band_width: int = 50
) -> DataFrame:
    """Return unplayed fixtures with both teams' ratings and historical outcomes for similar rating gaps.

    ``data_dir`` must contain the raw tables, because the warehouse load drops matches without a score.
    """
    scheduled = parse_scheduled_matches(read_raw(spark, data_dir, RAW_RESULTS))
    return build_match_previews(
        scheduled,
        clean_results(spark, data_dir),
        clean_ratings(spark, data_dir),
        band_width,
    )


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    teams: Sequence[str] = FEATURED_TEAMS,
) -> DataFrame:
    """Write all eight dashboard chart datasets to ``target`` and return the union of their data points."""
    store = Store(spark, target)
    dashboard.refresh(open_warehouse(spark, data_dir), store, teams)
    return dashboard.chart_points(store)
