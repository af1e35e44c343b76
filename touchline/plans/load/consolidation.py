"""Consolidate CSV files from multiple sources into one raw table."""

from pyspark.sql import DataFrame, SparkSession

from touchline.functions.text import null_if_missing
from touchline.runtime import ScratchScope
from touchline.schemas import RAW_RESULTS, RawLayout
from touchline.sources.csv import read_records
from touchline.sources.files import Location
from touchline.sources.store import Store
from touchline.sources.tables import raw_path, read_raw


def consolidate(
    spark: SparkSession, source_dir: str, target: str, layout: RawLayout = RAW_RESULTS
) -> DataFrame:
    """Combine all files in ``source_dir`` into a raw table in the data directory ``target`` and return it.

    Each file is parsed using its own header; a missing column raises ``WrongHeader``. Missing values
    become null, while other text, duplicates and invalid rows are preserved. Malformed records are
    written to ``broken_results`` or ``broken_ratings`` in ``target``. An existing raw table is never overwritten.
    """
    table = Location(spark, raw_path(target, layout))
    scratch = ScratchScope()
    if table.exists():
        raise FileExistsError(table.uri)
    try:
        with scratch:
            records, malformed = read_records(spark, source_dir, layout)
        Store(spark, target).overwrite({f"broken_{layout.source}": malformed})
        records.withColumns(
            {column: null_if_missing(column) for column in layout.columns}
        ).write.parquet(table.uri)
    finally:
        scratch.clear()
    return read_raw(spark, target, layout)
