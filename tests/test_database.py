"""Tests for publishing over JDBC, using the embedded Derby database that ships with Spark."""

from dataclasses import replace
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError

from tests.support import make_match, collect_sorted_rows
from touchline.plans.load.jobs import publish_to_database
from touchline.schemas import MATCHES, WAREHOUSE_TABLES
from touchline.sources.jdbc import (
    URL_SETTING,
    append_rows,
    default_database,
    read_query,
    read_warehouse,
    write_warehouse,
)
from touchline.sources.tables import open_warehouse


@pytest.mark.parametrize(
    ("row", "complaint"),
    [
        (make_match(1), "duplicate key"),
        (make_match(2, teams=(1, 99)), "foreign key"),
        (make_match(2, teams=(1, None)), "NULL value"),
    ],
)
def test_database_enforces_constraints(spark, data, row, complaint):
    countries = [(1, "Alba"), (2, "Bravia")]
    source_dir = data(
        stored_countries=countries,
        stored_tournaments=[(1, "Cup")],
        stored_matches=[make_match(1)],
    )
    database = default_database(spark)
    write_warehouse(open_warehouse(spark, source_dir), database)
    with pytest.raises(Py4JJavaError, match=complaint):
        append_rows(
            spark.createDataFrame([row], MATCHES.schema), database, MATCHES.name
        )


@pytest.mark.parametrize(
    "bad_row",
    [make_match(2), make_match(3, teams=(1, 99))],
    ids=["in the insert", "in the swap"],
)
def test_failed_publish_preserves_existing_tables_and_other_schemas(
    spark, data, bad_row
):
    def create_warehouse(*matches):
        dimensions = {
            "stored_countries": [(1, "Alba"), (2, "Bravia")],
            "stored_tournaments": [(1, "Cup")],
        }
        return open_warehouse(spark, data(**dimensions, stored_matches=matches))

    default_db = default_database(spark)
    target_db = replace(default_db, schema="football")
    write_warehouse(create_warehouse(make_match(7)), default_db)
    write_warehouse(create_warehouse(make_match(1)), target_db)
    with pytest.raises(Py4JJavaError):
        write_warehouse(create_warehouse(make_match(2), bad_row), target_db)

    assert [
        collect_sorted_rows(read_warehouse(spark, database).matches)
        for database in (target_db, default_db)
    ] == [[make_match(1)], [make_match(7)]]
    tables_query = "SELECT tablename FROM sys.systables NATURAL JOIN sys.sysschemas WHERE schemaname = 'FOOTBALL'"
    assert read_query(spark, target_db, tables_query).count() == len(WAREHOUSE_TABLES)


def test_cluster_does_not_fall_back_to_embedded_database():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="local-cluster[2,1,1024]"), conf={}
    )
    with pytest.raises(RuntimeError, match=URL_SETTING):
        default_database(cluster_session)
    # Placeholder URL; no connection is opened.
    cluster_session.conf[URL_SETTING] = "jdbc:postgresql://db.example/football"
    assert (
        default_database(cluster_session).url == "jdbc:postgresql://db.example/football"
    )
