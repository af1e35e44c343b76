"""Validate staged matches and append them, rejecting rows that violate table constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators.joins import lookup
from touchline.runtime import materialize
from touchline.schemas import FACT_DATES, MATCHES
from touchline.sources.store import Store
from touchline.sources.tables import Warehouse

APPENDED = "appended"
REJECTED_MATCHES = "refused_matches"


def validate_staged_matches(staged: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Deduplicate staged rows and set ``status`` to the first failed check, or ``appended`` if all pass.

    Rejection reasons are ``missing_value``, ``unknown_reference``, ``id_taken`` and ``id_conflict``. The
    last applies to all otherwise valid rows that share an id, since there is no way to pick the correct one.
    """
    incoming = staged.select(*MATCHES.columns).distinct()
    for column, parent in MATCHES.references.items():
        incoming = lookup(
            incoming,
            warehouse.table(parent),
            parent.key,
            "true",
            **{f"has_{column}": column},
        )
    # Semi-join first so that a small batch doesn't shuffle every id in the table.
    existing = warehouse.matches.join(
        staged.select("match_id").distinct(), "match_id", "left_semi"
    )
    incoming = lookup(
        incoming,
        materialize(existing.select("match_id"), "taken"),
        "match_id",
        "true",
        is_taken="match_id",
    )

    missing_required = " OR ".join(f"{column} IS NULL" for column in MATCHES.required)
    invalid_reference = " OR ".join(
        f"({column} IS NOT NULL AND has_{column} IS NULL)"
        for column in MATCHES.references
    )
    rejection_reason = (
        F.when(F.expr(missing_required), "missing_value")
        .when(F.expr(invalid_reference), "unknown_reference")
        .when(F.col("is_taken"), "id_taken")
    )
    checked = materialize(
        incoming.select(*MATCHES.columns, rejection_reason.alias("fault")), "screened"
    )

    duplicate_ids = materialize(
        checked.filter("fault IS NULL").groupBy("match_id").count().filter("count > 1"),
        "contested",
    )
    status = F.expr(f"coalesce(fault, IF(count > 1, 'id_conflict', '{APPENDED}'))")
    return checked.join(duplicate_ids, "match_id", "left").select(
        *MATCHES.columns, status.alias("status")
    )


def append_staged(store: Store, staged: DataFrame) -> DataFrame:
    """Append valid rows to ``matches`` without rewriting it, and return every row with its status.

    This run's rejected rows overwrite ``refused_matches``. Both sets of rows are read back from the store.
    """
    validated = validate_staged_matches(
        staged, Warehouse.assemble(lambda spec: store.read(spec.name))
    )
    is_valid = F.col("status") == APPENDED
    written = store.stage_all(
        {
            MATCHES.name: validated.filter(is_valid).select(*MATCHES.columns),
            REJECTED_MATCHES: validated.filter(~is_valid),
        },
        FACT_DATES,
    )
    appended = written[MATCHES.name]
    rejected = written[REJECTED_MATCHES]
    store.publish(
        {
            MATCHES.name: store.extended(MATCHES.name, appended),
            REJECTED_MATCHES: rejected,
        }
    )
    return (
        appended.read(store.spark)
        .withColumn("status", F.lit(APPENDED))
        .unionByName(rejected.read(store.spark))
    )
