"""Reprocess quarantined rows with additional date formats.

The store holds a batch's valid rows in ``clean_results`` and ``clean_ratings``. Invalid rows are kept as raw
text, with their rejection reasons, in ``quarantined_results`` and ``quarantined_ratings``. Rows move from
quarantined to clean atomically, so each row is always in exactly one of the two.
"""

from collections.abc import Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.config import DATE_FORMATS, TEAM_ALIASES
from touchline.functions.text import read_date
from touchline.plans.load.cleaning import parse_and_split, with_winner
from touchline.runtime import ScratchScope, run_in_parallel
from touchline.schemas import RAW_RATINGS, RAW_RESULTS, RawLayout
from touchline.sources.store import Store, Table

_LAYOUTS = (RAW_RESULTS, RAW_RATINGS)
_CLEAN_DATES = {RAW_RESULTS.source: "match_date", RAW_RATINGS.source: "rating_date"}


def has_quarantine_tables(store: Store) -> bool:
    return all(f"quarantined_{layout.source}" in store.tables for layout in _LAYOUTS)


def write_clean_and_quarantined(
    store: Store, raw_results: DataFrame, raw_ratings: DataFrame
) -> None:
    """Parse a batch with the default date formats, and write its clean and quarantined rows."""
    inputs = zip((raw_results, raw_ratings), _LAYOUTS)
    tasks = (
        partial(_stage_clean_and_quarantined, store, raw, layout, DATE_FORMATS)
        for raw, layout in inputs
    )
    store.publish(reduce(or_, run_in_parallel(store.spark, *tasks)))


def replay(store: Store, date_forms: Sequence[str]) -> DataFrame:
    """Append the quarantined rows that parse with ``date_forms`` to the clean tables, without reading those tables.

    Returns ``source``, ``src_seq``, ``row_date`` and ``status`` for every row that was ever quarantined.
    The appended files are also registered in ``recovered_results`` and ``recovered_ratings``, ready
    to be merged into a warehouse.
    """

    def reprocess(layout: RawLayout) -> dict[str, Table]:
        raw = store.read(f"quarantined_{layout.source}").select(
            "src_seq", *layout.columns
        )
        staged = _stage_clean_and_quarantined(store, raw, layout, date_forms)
        clean_name = f"clean_{layout.source}"
        recovered_name = f"recovered_{layout.source}"
        return staged | {
            name: store.extended(name, staged[clean_name])
            for name in (clean_name, recovered_name)
        }

    store.publish(
        reduce(
            or_,
            run_in_parallel(
                store.spark, *(partial(reprocess, layout) for layout in _LAYOUTS)
            ),
        )
    )
    status_dfs = [
        store.read(f"{prefix}_{layout.source}").select(
            F.lit(layout.source).alias("source"),
            "src_seq",
            date.alias("row_date"),
            F.lit(status).alias("status"),
        )
        for layout in _LAYOUTS
        for prefix, date, status in (
            ("recovered", F.col(_CLEAN_DATES[layout.source]), "recovered"),
            ("quarantined", read_date(layout.date, date_forms), "rejected"),
        )
    ]
    return reduce(DataFrame.unionByName, status_dfs)


def _stage_clean_and_quarantined(
    store: Store, raw: DataFrame, layout: RawLayout, date_forms: Sequence[str]
) -> dict[str, Table]:
    with ScratchScope() as scratch:
        clean, rejected = parse_and_split(raw, layout, TEAM_ALIASES, date_forms)
    clean = with_winner(clean) if layout is RAW_RESULTS else clean
    staged = store.stage_all(
        {f"clean_{layout.source}": clean, f"quarantined_{layout.source}": rejected}
    )
    scratch.clear()
    return staged
