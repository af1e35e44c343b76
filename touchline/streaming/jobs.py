"""Entry points that backfill each streaming job from the tables in ``data_dir`` and return its output table.

To process live data, pass streams from ``inbox.read_parquet_stream`` to the same functions that start the queries.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from touchline.schemas import MATCHES, RAW_RATINGS, RAW_RESULTS
from touchline.sources.tables import open_warehouse, read_raw, read_stored
from touchline.streaming import enrichment, reports, results
from touchline.streaming.inbox import backfill


def stream_load_results(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Clean incoming results and append each exactly once, quarantining invalid rows."""
    store = backfill(
        results.load_results, read_raw(spark, data_dir, RAW_RESULTS), target=target
    )
    return store.read(results.RESULTS)


def stream_latest_scores(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest score for each match, handling redelivered and corrected results."""
    store = backfill(
        results.track_scores, read_raw(spark, data_dir, RAW_RESULTS), target=target
    )
    return results.LATEST_SCORES.read(store)


def stream_latest_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain the latest rating for each team, handling late-arriving ratings."""
    store = backfill(
        results.track_ratings, read_raw(spark, data_dir, RAW_RATINGS), target=target
    )
    return results.LATEST_RATINGS.read(store)


def stream_attach_ratings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Enrich matches from the results and ratings streams, updating a match when its rating arrives late."""
    inputs = read_raw(spark, data_dir, RAW_RESULTS), read_raw(
        spark, data_dir, RAW_RATINGS
    )
    store = backfill(enrichment.enrich_matches, *inputs, target=target)
    return enrichment.ENRICHED_MATCHES.read(store).drop("revision")


def stream_upset_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Emit an alert for each incoming result that is an upset, based on stored pre-match ratings."""
    start_query = partial(
        reports.alert_on_upsets,
        history=reports.prepare_rating_history(open_warehouse(spark, data_dir)),
    )
    return backfill(
        start_query, read_raw(spark, data_dir, RAW_RESULTS), target=target
    ).read(reports.ALERTS)


def stream_yearly_trends(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update yearly goal and draw metrics as matches are loaded, however late they arrive."""
    store = backfill(
        reports.track_yearly_trends,
        read_stored(spark, data_dir, MATCHES),
        target=target,
    )
    return store.read(reports.YEARLY_TRENDS)


def stream_underdog_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each team's upset statistics in major tournaments as matches are loaded."""
    warehouse = open_warehouse(spark, data_dir)
    store = backfill(
        partial(reports.track_underdogs, warehouse=warehouse),
        warehouse.matches,
        target=target,
    )
    return reports.current_underdogs(store)
