"""Tests for shuffle volume and intermediate writes during a warehouse load."""

from tests.support import make_raw_rating, make_raw_result, collect_sorted_rows
from tests.traffic import record_plans, count_shuffled_rows
from touchline.plans.load.dimensions import resolve_result_keys
from touchline.plans.load.jobs import clean_results, refresh_after_stop
from touchline.sources.tables import open_warehouse


def count_duplicate_match_ids(violations_df):
    [count] = [
        row.violations
        for row in violations_df.collect()
        if row[:2] == ("matches", "unique")
    ]
    return count


def test_host_lookup_shuffles_only_neutral_venue_matches(spark, data):
    country_ids = {"Alba": 1, "Bravia": 2, "Corvia": 3}
    matches = [("Alba", "Bravia", "Alba")] * 50 + [
        ("Alba", "Bravia", "Bravia"),
        ("Alba", "Alba", "Alba"),
        ("Unknown", "Alba", "Unknown"),
        ("Alba", "Unknown", "Unknown"),
        ("Alba", "Bravia", "Corvia"),
        ("Alba", "Bravia", "Unknown"),
    ]
    source_dir = data(
        stored_countries=[
            (country_id, name) for name, country_id in country_ids.items()
        ],
        raw_results=[
            make_raw_result(seq, home=home, away=away, host=host)
            for seq, (home, away, host) in enumerate(matches)
        ],
    )
    warehouse = open_warehouse(spark, source_dir)
    keyed_df = resolve_result_keys(
        clean_results(spark, source_dir), warehouse.countries, warehouse.tournaments
    )
    expected = [
        (seq, *map(country_ids.get, names)) for seq, names in enumerate(matches)
    ]
    assert (
        collect_sorted_rows(
            keyed_df, "src_seq", "home_team_id", "away_team_id", "location_country_id"
        )
        == expected
    )
    assert count_shuffled_rows(keyed_df, "match_location") == 2


def test_reload_materializes_keyed_ratings_once_and_does_not_shuffle_winner_id(
    spark, data, monkeypatch
):
    source_dir = data(
        raw_results=[make_raw_result(1)],
        raw_ratings=[make_raw_rating(1, "2009-01-01", "Alba", 1500)],
    )
    plans = record_plans(monkeypatch)
    assert {("matches", 1, 1501), ("ratings", 1, 1500)} <= set(
        collect_sorted_rows(refresh_after_stop(spark, source_dir))
    )
    intermediate_plans = [
        plan for path, plan in plans if "touchline-target" not in path
    ]
    assert (
        sum(
            "country_id" in plan and "rating_date" in plan
            for plan in intermediate_plans
        )
        == 1
    )
    _, matches_write_plan = [plan for path, plan in plans if "/matches/" in path]
    assert "winner_id" not in matches_write_plan.split(" Exchange ")[1]
