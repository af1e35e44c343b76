"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with the same shingle set are exact duplicates. The one with the smallest id is their *representative*.
2. Signatures that match on a band share an LSH bucket. Each pair is assigned to its first matching band.
3. A large bucket is split into blocks, and each pair of blocks forms a *tile* of bounded size for one task.
4. Bayesian pruning runs on the signatures alone. Text is joined in only for documents still in a candidate pair.
5. The remaining pairs of a tile are verified exactly, by a product of incidence matrices.

Pairs are never shuffled. A tile emits each member's link count, and just enough edges to preserve
connectivity. A group of n near duplicates therefore shuffles far fewer than n^2 rows, although counting
its links exactly takes n^2 comparisons, spread over the tiles. Deduplication needs only the classes,
and skips the tiles whose members are already connected.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import minhash
from touchline.llm.documents import select_id_and_text, materialize_and_free_shuffle
from touchline.llm.minhash import SIGNATURE_DTYPE, SimilarityRule
from touchline.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    slice_by_weight,
    map_partitions,
    map_text_chunks,
    iter_text_chunks,
    rebatch_by_group,
)
from touchline.llm.words import combine_hashes, positions_within_runs
from touchline.operators.components import connected_components
from touchline.operators.joins import lookup

# Target documents per block of a bucket. Blocks hold fewer if documents exceed _TYPICAL_SHINGLE_COUNT shingles.
DOCS_PER_BLOCK = 768
_TYPICAL_SHINGLE_COUNT = 1024

_PAIR_BATCH_SIZE = 1 << 18
_MAX_MATRIX_CELLS = 1 << 22
_SKETCH_SCHEMA = (
    "doc_id long, text_hash long, digest binary, size long, signature binary"
)
_LINK_SCHEMA = "doc_id long, links long, anchor long"
_TILE_MEMBER_SCHEMA = "tile long, side int, band int, doc_id long, signature binary, text_hash long, copies long"

# A member's side in a tile: the left or right block, or both when a block is compared with itself.
_LEFT, _RIGHT, _BOTH = 0, 1, 2


def compute_similarity_classes(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    part_docs: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``class_id`` and ``n_links``.

    ``n_links`` counts the other documents that meet the similarity threshold, including exact duplicates. ``class_id``
    is the smallest id in the connected component. ``part_docs`` sets the block size and does not affect the result.

    A text that is null or has no words has no links. Rows with a null id are excluded. Rows that
    share an id are treated as one document, with one of their texts selected by hash.
    """
    index = _LshIndex(docs, rule, part_docs)
    links = index.compare(
        index.members.selectExpr("*", "sequence(0, parts - 1) AS others")
    )
    classes_and_links = _assign_class_ids(_find_components(links)).unionByName(
        links, allowMissingColumns=True
    )
    totals = classes_and_links.groupBy("doc_id").agg(
        F.min("class_id").alias("class_id"), F.sum("links").alias("links")
    )
    n_links_expr = "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links"
    return index.classes(totals).selectExpr("doc_id", "class_id", n_links_expr)


def drop_near_duplicates(
    docs: DataFrame,
    rule: SimilarityRule = SimilarityRule(),
    part_docs: int = DOCS_PER_BLOCK,
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each class of ``compute_similarity_classes``.

    All rows with a null id are kept. If a retained id has several rows, one with its selected text is kept.
    Links are not counted, so the cost of a large group of near duplicates is linear in its size.
    """
    index = _LshIndex(docs, rule, part_docs)
    classes = index.classes(_assign_class_ids(index.connect()))
    duplicates = classes.where("doc_id <> class_id OR rows > 1").select(
        "doc_id", "class_id", "text_hash"
    )
    duplicates = materialize_and_free_shuffle(duplicates, "near-duplicates")
    hashed_docs = select_id_and_text(docs, F.struct("*").alias("row")).withColumn(
        "text_hash", F.xxhash64("text")
    )
    deduplicated = hashed_docs.select("doc_id", "row").join(
        duplicates.select("doc_id"), "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicates.where("doc_id = class_id")).isEmpty():
        canonical_rows = hashed_docs.join(
            repeated_ids, ["doc_id", "text_hash"], "left_semi"
        ).dropDuplicates(["doc_id"])
        deduplicated = deduplicated.union(canonical_rows.select("doc_id", "row"))
    return deduplicated.select("row.*")


class _LshIndex:
    """Materialized MinHash signatures of all documents and the ``members`` of their LSH buckets."""

    def __init__(self, docs: DataFrame, rule: SimilarityRule, part_docs: int):
        self._rule, self._part_docs = rule, part_docs
        self._texts = (
            select_id_and_text(docs)
            .where("doc_id IS NOT NULL")
            .withColumn("text_hash", F.xxhash64("text"))
        )
        row_sketches = map_text_chunks(
            self._texts, partial(_sketch_batch, rule), _SKETCH_SCHEMA
        )
        sketch = F.min(F.struct("text_hash", "digest", "size", "signature")).alias(
            "sketch"
        )
        by_id = row_sketches.groupBy("doc_id").agg(sketch, F.count("*").alias("rows"))
        self._sketches = materialize_and_free_shuffle(
            by_id.select("doc_id", "rows", "sketch.*"), "signatures"
        )

        representative = F.min(
            F.struct("doc_id", "text_hash", "size", "signature")
        ).alias("first")
        by_digest = (
            self._sketches.where("size > 0")
            .groupBy("digest")
            .agg(representative, F.count("*").alias("copies"))
        )
        self._originals = materialize_and_free_shuffle(
            by_digest.select("digest", "copies", "first.*"), "originals"
        )
        self.members = self._deal()

    def compare(self, members: DataFrame) -> DataFrame:
        """Compare each member's ``part`` with the blocks in ``others``; return ``doc_id``, ``links`` and ``anchor`` per tile."""
        with_signatures = members.join(self._originals, "doc_id").withColumn(
            "other", F.explode("others")
        )
        tile_members = with_signatures.selectExpr(
            "xxhash64(bucket, least(part, other), greatest(part, other)) AS tile",
            f"CASE WHEN part < other THEN {_LEFT} WHEN part > other THEN {_RIGHT} ELSE {_BOTH} END AS side",
            *("band", "doc_id", "signature", "text_hash", "copies"),
        )
        candidates = map_partitions(
            _in_tiles(tile_members),
            partial(_filter_candidate_members, self._rule),
            _TILE_MEMBER_SCHEMA,
        )
        with_texts = _in_tiles(
            materialize_and_free_shuffle(candidates, "partnered").join(
                self._texts, ["doc_id", "text_hash"]
            )
        )
        return materialize_and_free_shuffle(
            map_partitions(
                with_texts, partial(_verify_candidates, self._rule), _LINK_SCHEMA
            ),
            "links",
        )

    def connect(self) -> DataFrame:
        """Return the connected components of the similarity graph, skipping pairs known to be connected.

        The first pass compares each block with itself and its adjacent blocks. The second compares
        members still outside their bucket's main component with the entire bucket.
        """
        adjacent_blocks = (
            "sequence(greatest(part - 1, 0), least(part + 1, parts - 1)) AS others"
        )
        components = _find_components(
            self.compare(self.members.selectExpr("*", adjacent_blocks))
        )
        pending_members = self.members.where("parts > 2")
        if (
            pending_members.isEmpty()
            or (
                extra_links := self.compare(
                    self._around_outsiders(pending_members, components)
                )
            ).isEmpty()
        ):
            return components
        return _find_components(
            extra_links.select("doc_id", "anchor").union(
                components.select("node", "component")
            )
        )

    def classes(self, results: DataFrame) -> DataFrame:
        """Propagate each representative's ``class_id`` and other ``results`` to all documents with its digest."""
        class_id = F.coalesce("class_id", "doc_id")
        by_digest = self._originals.select("doc_id", "digest", "copies").join(
            results, "doc_id", "left"
        )
        by_digest = materialize_and_free_shuffle(
            by_digest.withColumn("class_id", class_id).drop("doc_id"), "classes"
        )
        return self._sketches.join(by_digest, "digest", "left").withColumn(
            "class_id", class_id
        )

    def _deal(self) -> DataFrame:
        """Assign each representative to a block (``part`` out of ``parts``) in each of its non-singleton buckets."""
        band_bytes = self._rule.band_values * SIGNATURE_DTYPE.itemsize
        bands = range(self._rule.bands)
        band_keys = [
            F.xxhash64(
                F.lit(band), F.substring("signature", band * band_bytes + 1, band_bytes)
            )
            for band in bands
        ]
        weight = F.greatest(F.col("size"), F.lit(_TYPICAL_SHINGLE_COUNT)).alias(
            "weight"
        )
        members = self._originals.select(
            "doc_id", weight, F.posexplode(F.array(*band_keys)).alias("band", "bucket")
        )
        totals = members.groupBy("bucket").agg(
            F.count("*").alias("members"), F.sum("weight").alias("weight")
        )
        shared_buckets = totals.where("members > 1").select(
            "bucket", self._parts("members", "weight").alias("parts")
        )
        bucket_members = members.join(
            materialize_and_free_shuffle(shared_buckets, "buckets"), "bucket"
        )
        return materialize_and_free_shuffle(
            bucket_members.selectExpr("*", "pmod(xxhash64(doc_id), parts) AS part"),
            "members",
        )

    def _around_outsiders(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Move members outside a bucket's main component to separate blocks, and form only tiles involving those."""
        labelled = lookup(members, components, "node", "component", component="doc_id")
        labelled = materialize_and_free_shuffle(
            labelled.withColumn("component", F.coalesce("component", "doc_id")),
            "labelled",
        )
        sizes = labelled.groupBy("bucket", "component").agg(
            F.count("*").alias("n"), F.sum("weight").alias("weight")
        )
        main_component = F.max(F.struct("weight", "n", "component")).alias("main")
        totals = sizes.groupBy("bucket").agg(
            main_component, F.sum("n").alias("n"), F.sum("weight").alias("weight")
        )
        n_outer_blocks = self._parts("n - main.n", "weight - main.weight").alias(
            "outer_parts"
        )
        mixed_buckets = materialize_and_free_shuffle(
            totals.where("n > main.n").select("bucket", "main", n_outer_blocks),
            "mixed-buckets",
        )
        in_main_component = "component = main.component"
        return labelled.join(mixed_buckets, "bucket").selectExpr(
            *("bucket", "band", "doc_id"),
            f"IF({in_main_component}, outer_parts + part, pmod(xxhash64(doc_id), outer_parts)) AS part",
            f"sequence(0, outer_parts + IF({in_main_component}, 0, parts) - 1) AS others",
        )

    def _parts(self, member_count: str, weight: str) -> Column:
        return F.least(
            F.ceil(F.expr(weight) / (self._part_docs * _TYPICAL_SHINGLE_COUNT)),
            F.expr(member_count),
        )


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(links.where("doc_id <> anchor"), "doc_id", "anchor")


def _assign_class_ids(components: DataFrame) -> DataFrame:
    class_ids = materialize_and_free_shuffle(
        components.groupBy("component").agg(F.min("node").alias("class_id")),
        "class-ids",
    )
    return components.join(class_ids, "component").select(
        F.col("node").alias("doc_id"), "class_id"
    )


def _sketch_batch(rule: SimilarityRule, piece: pa.RecordBatch) -> pa.RecordBatch:
    shingle_sets = minhash.build_shingle_sets(piece["text"], rule.shingle_words)
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    signatures = np.zeros((len(shingle_sets), rule.n_values), SIGNATURE_DTYPE)
    signatures[sizes > 0] = minhash.compute_signatures(
        [shingles for shingles in shingle_sets if len(shingles)], rule.n_values
    )
    return pa.record_batch(
        {
            "doc_id": piece["doc_id"],
            "text_hash": piece["text_hash"],
            "digest": [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets],
            "size": sizes,
            "signature": [signature.tobytes() for signature in signatures],
        }
    )


def _in_tiles(seats: DataFrame) -> DataFrame:
    """Repartition and sort by tile. Tiles are CPU-bound, so fix the partition count to prevent AQE coalescing."""
    n_partitions = int(seats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return seats.repartition(n_partitions, "tile").sortWithinPartitions(
        "tile", "side", "doc_id"
    )


def _iter_candidate_pairs(
    seats: pa.RecordBatch, rule: SimilarityRule
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Given complete tiles, yield the row index pairs that first match on their tile's band and pass pruning."""
    tiles, sides, bands = (seats[name].to_numpy() for name in ("tile", "side", "band"))
    signatures = np.frombuffer(
        b"".join(seats["signature"].to_pylist()), SIGNATURE_DTYPE
    ).reshape(len(seats), -1)
    band_keys = np.zeros((rule.bands, len(seats)), np.uint64)
    for offset in range(rule.band_values):
        band_keys = combine_hashes(
            band_keys, signatures[:, offset :: rule.band_values].T
        )

    # Each row is paired with a suffix of its tile: either the right side or all subsequent rows.
    tile_ends = np.searchsorted(tiles, tiles, "right")
    right_cumsum = np.cumsum(sides == _RIGHT)
    pair_counts = np.choose(
        sides,
        [
            right_cumsum[tile_ends - 1] - right_cumsum,
            0,
            tile_ends - 1 - np.arange(len(seats)),
        ],
    )
    for row_slice in slice_by_weight(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(
            np.arange(row_slice.start, row_slice.stop), pair_counts[row_slice]
        )
        right = tile_ends[left] - 1 - positions_within_runs(pair_counts[row_slice])
        for band, keys in enumerate(band_keys[: bands[row_slice].max()]):
            no_earlier_match = np.flatnonzero(
                (keys[left] != keys[right]) | (bands[left] <= band)
            )
            left = left[no_earlier_match]
            right = right[no_earlier_match]
        candidates = minhash.prune_candidate_pairs(signatures, left, right, rule)
        yield left[candidates], right[candidates]


def _filter_candidate_members(rule: SimilarityRule, batches: Batches) -> Batches:
    for tile_members in rebatch_by_group(batches, "tile"):
        is_candidate = np.zeros(len(tile_members), bool)
        for left, right in _iter_candidate_pairs(tile_members, rule):
            is_candidate[left] = is_candidate[right] = True
        yield tile_members.filter(is_candidate)


def _verify_candidates(rule: SimilarityRule, batches: Batches) -> Batches:
    for batch in rebatch_by_group(_deduplicate_tile_members(batches), "tile"):
        tile_bounds = np.append(
            np.unique(batch["tile"].to_numpy(), return_index=True)[1], len(batch)
        )
        text_bytes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(), tile_bounds[:-1], dtype=np.int64
        )
        for tile_slice in slice_by_weight(
            text_bytes + np.diff(tile_bounds) ** 2, CHUNK_BYTES
        ):
            yield _compute_links(
                batch[tile_bounds[tile_slice.start] : tile_bounds[tile_slice.stop]],
                rule,
            )


def _deduplicate_tile_members(batches: Batches) -> Batches:
    """Drop consecutive rows with the same ``tile`` and ``doc_id``, which come from duplicate input rows."""
    last_key = None
    for batch in batches:
        keys = np.stack([batch["tile"].to_numpy(), batch["doc_id"].to_numpy()], axis=1)
        is_new = np.append(
            keys[0].tolist() != last_key, (keys[1:] != keys[:-1]).any(axis=1)
        )
        last_key = keys[-1].tolist()
        if is_new.any():
            yield batch if is_new.all() else batch.filter(is_new)


def _compute_links(seats: pa.RecordBatch, rule: SimilarityRule) -> pa.RecordBatch:
    """Given complete tiles, return each linked row's link count and anchor (its component's first id) in its tile."""
    left, right = map(np.concatenate, zip(*_iter_candidate_pairs(seats, rule)))
    shingle_sets = [
        shingles
        for chunk in iter_text_chunks([seats])
        for shingles in minhash.build_shingle_sets(chunk["text"], rule.shingle_words)
    ]
    sizes = np.fromiter(map(len, shingle_sets), np.int64)
    overlaps = np.zeros(len(left), np.int64)
    tile_bounds = np.append(
        np.unique(seats["tile"].to_numpy(), return_index=True)[1], len(seats)
    )
    for (start, end), pair_bounds in zip(
        pairwise(tile_bounds), pairwise(np.searchsorted(left, tile_bounds))
    ):
        pair_slice = slice(*pair_bounds)
        overlaps[pair_slice] = _count_shared_shingles(shingle_sets[start:end])[
            left[pair_slice] - start, right[pair_slice] - start
        ]

    is_similar = overlaps / (sizes[left] + sizes[right] - overlaps) >= rule.threshold
    src = np.append(left[is_similar], right[is_similar])
    dst = np.append(right[is_similar], left[is_similar])
    link_counts = np.bincount(src, seats["copies"].to_numpy()[dst], len(seats)).astype(
        np.int64
    )
    anchors = seats["doc_id"].take(_label_components(len(seats), src, dst))
    return pa.record_batch(
        {"doc_id": seats["doc_id"], "links": link_counts, "anchor": anchors}
    ).filter(link_counts > 0)


def _count_shared_shingles(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the intersection size of each pair of different sets. Shingles unique to one set are dropped first."""
    shingle_ids, _ = pd.factorize(np.concatenate(shingle_sets))
    is_shared = np.bincount(shingle_ids) > 1
    entries = np.flatnonzero(is_shared[shingle_ids])
    rows = np.repeat(np.arange(len(shingle_sets)), list(map(len, shingle_sets)))[
        entries
    ]
    columns = (np.cumsum(is_shared) - 1)[shingle_ids[entries]]
    n_columns = np.count_nonzero(is_shared)

    overlaps = np.zeros((len(shingle_sets), len(shingle_sets)), np.int32)
    chunk_width = max(_MAX_MATRIX_CELLS // len(shingle_sets), 1)
    for start in range(0, n_columns, chunk_width):
        in_chunk = np.flatnonzero((columns >= start) & (columns < start + chunk_width))
        incidence = np.zeros(
            (len(shingle_sets), min(chunk_width, n_columns - start)), np.float32
        )
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``count`` nodes with the smallest node in its component, given edges in both directions."""
    labels = np.arange(count)
    while np.any(labels[src] != labels[dst]):
        np.minimum.at(labels, labels[src], labels[dst])
        while np.any(labels != labels[labels]):
            labels = labels[labels]
    return labels
