"""Bloom filter that separates rows that cannot match a set of keys, without shuffling the rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fixed at 4 MB regardless of key count. More keys only increase the false positive rate.
_FILTER_BITS = 1 << 25


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, *columns: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``columns`` may match a row of ``keys`` and rows that definitely do not.

    ``columns`` are SQL expressions and default to the column names of ``keys``. Each row appears in exactly
    one output. The first can contain false positives, so it must be followed by an exact match.
    """
    word, bit = _bit_position([F.col(name) for name in keys.columns])
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bloom_filter = F.broadcast(
        keys.groupBy(word.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )

    column_fields = zip(columns or keys.columns, keys.schema, strict=True)
    word, bit = _bit_position(
        [F.expr(column).try_cast(field.dataType) for column, field in column_fields]
    )
    is_bit_set = (F.col("_word") == word) & (F.bit_get("_bits", bit) == 1)
    return df.join(bloom_filter, is_bit_set, "left_semi"), df.join(
        bloom_filter, is_bit_set, "left_anti"
    )


def _bit_position(key_columns: list[Column]) -> tuple[Column, Column]:
    bit_index = F.pmod(F.xxhash64(*key_columns), F.lit(_FILTER_BITS)).cast("int")
    return F.shiftright(bit_index, 6), bit_index % 64
