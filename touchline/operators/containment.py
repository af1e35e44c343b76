"""Exact set containment join between small sets and the large sets that contain them.

Joining on elements would shuffle a row for every pair of overlapping sets. Instead, both sides are hash
partitioned into groups, and each task processes one pair of groups. It builds a bitmap index from elements
to large sets and intersects the bitmaps of each small set's elements. Only full matches are emitted.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_HOLDER_BATCH_SIZE = 2048
_SUBSET_BATCH_SIZE = 2048


def containment_join(
    subsets: DataFrame,
    members: DataFrame,
    subsets_per_task: int = 2_000_000,
    members_per_task: int = 16_000_000,
) -> DataFrame:
    """Return distinct (``owner``, ``holder``) pairs where the holder fully contains one of the owner's subsets.

    ``subsets`` has an ``owner`` and a non-empty array of integer ``elements``. ``members`` has one row per
    ``holder`` and ``element``. Elements must not be null. Both inputs are scanned twice.
    """
    parallelism = subsets.sparkSession.sparkContext.defaultParallelism
    n_subset_groups = max(math.ceil(subsets.count() / subsets_per_task), 1)
    n_holder_groups = max(
        math.ceil(members.count() / members_per_task),
        math.ceil(parallelism / n_subset_groups),
    )
    replicated_subsets = subsets.select(
        "owner",
        "elements",
        F.pmod(F.hash("owner", "elements"), F.lit(n_subset_groups)).alias(
            "subset_group"
        ),
        _explode_group_ids(n_holder_groups).alias("holder_group"),
    )
    replicated_holders = (
        members.groupBy("holder")
        .agg(F.collect_list("element").alias("held"))
        .withColumn("subset_group", _explode_group_ids(n_subset_groups))
        .withColumn("holder_group", F.pmod(F.hash("holder"), F.lit(n_holder_groups)))
    )

    # Nested so that it is pickled by value and executors do not need the package installed.
    def join_tile(subset_table: pa.Table, holder_table: pa.Table) -> pa.Table:
        element_lists = subset_table["elements"].combine_chunks()
        distinct_elements, codes = np.unique(
            element_lists.flatten().to_numpy(), return_inverse=True
        )
        sizes = element_lists.value_lengths().to_numpy()
        starts = np.cumsum(sizes) - sizes
        matches = [np.empty((2, 0), np.int64)]
        for holder_offset in range(0, len(holder_table), _HOLDER_BATCH_SIZE):
            holder_batch = (
                holder_table["held"]
                .slice(holder_offset, _HOLDER_BATCH_SIZE)
                .combine_chunks()
            )
            elements = holder_batch.flatten().to_numpy()
            in_subsets = np.isin(elements, distinct_elements)
            holder_indices = np.repeat(
                np.arange(len(holder_batch)), holder_batch.value_lengths().to_numpy()
            )[in_subsets]
            bitmaps = np.zeros(
                (len(distinct_elements), math.ceil(len(holder_batch) / 64)), "<u8"
            )
            masks = np.uint64(1) << (holder_indices % 64).astype(np.uint64)
            np.bitwise_or.at(
                bitmaps,
                (
                    np.searchsorted(distinct_elements, elements[in_subsets]),
                    holder_indices // 64,
                ),
                masks,
            )
            for subset_offset in range(0, len(sizes), _SUBSET_BATCH_SIZE):
                batch_starts = starts[
                    subset_offset : subset_offset + _SUBSET_BATCH_SIZE
                ]
                batch_sizes = sizes[subset_offset : subset_offset + _SUBSET_BATCH_SIZE]
                # Few holders contain both of the first two elements, so keep only the nonzero bitmap words.
                intersection = (
                    bitmaps.take(codes[batch_starts], 0)
                    & bitmaps.take(codes[batch_starts + (batch_sizes > 1)], 0)
                ).ravel()
                candidates = np.flatnonzero(intersection != 0)
                (rows, words), intersection = (
                    np.divmod(candidates, bitmaps.shape[1]),
                    intersection[candidates],
                )
                for position in range(2, batch_sizes.max()):
                    intersection &= bitmaps[
                        codes[
                            batch_starts[rows]
                            + np.minimum(position, batch_sizes[rows] - 1)
                        ],
                        words,
                    ]
                    rows = rows[intersection != 0]
                    words = words[intersection != 0]
                    intersection = intersection[intersection != 0]
                hits, bit_indices = np.divmod(
                    np.flatnonzero(
                        np.unpackbits(intersection.view(np.uint8), bitorder="little")
                    ),
                    64,
                )
                matches.append(
                    np.stack(
                        [
                            subset_offset + rows[hits],
                            holder_offset + 64 * words[hits] + bit_indices,
                        ]
                    )
                )
        subset_rows, holder_rows = np.concatenate(matches, axis=1)
        return pa.table(
            {
                "owner": subset_table["owner"].take(subset_rows),
                "holder": holder_table["holder"].take(holder_rows),
            }
        )

    tile_id = F.col("subset_group") * n_holder_groups + F.col("holder_group")
    n_tiles = n_subset_groups * n_holder_groups
    left, right = (
        df.withColumn("tile", tile_id)
        .drop("subset_group", "holder_group")
        .repartitionById(n_tiles, "tile")
        for df in (replicated_subsets, replicated_holders)
    )
    schema = StructType(
        [subsets.schema["owner"], members.schema["holder"]]
    ).toNullable()
    return (
        left.groupBy("tile")
        .cogroup(right.groupBy("tile"))
        .applyInArrow(join_tile, schema)
        .distinct()
    )


def _explode_group_ids(n_groups: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1)))
