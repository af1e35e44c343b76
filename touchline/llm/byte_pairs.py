"""Byte-level BPE implemented as SQL queries on an embedded DuckDB inside each Spark task.

Encoding starts with one row per byte of a word. A recursive query joins the rows to the merge table
and merges each word's leftmost lowest-rank pair until no mergeable pair remains. Decoding joins token
IDs to their bytes and concatenates them in order. No shuffle is required.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.documents import select_id_and_text
from touchline.llm.files import get_tokenizer_path
from touchline.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    slice_by_weight,
    map_partitions,
    release_memory,
    iter_text_chunks,
)
from touchline.llm.word_cache import WordCache, concat_lists
from touchline.llm.words import lengths_to_offsets, positions_within_runs

# Pre-tokenization pattern for byte-level rank files. A token never spans two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each row holds the token on bytes [start, stop) of a word, the next token, and the rank of the pair,
# which is also the merged token's ID. Merging a pair drops its left row, extends its right row over
# both spans, and updates next_token on the preceding row. A word with no mergeable pair is emitted
# once more, marked as finished.
MERGE_PAIRS_SQL = """
WITH RECURSIVE state AS (
    SELECT word, start, start + 1 AS stop, token, next_token, rank, false AS finished
    FROM word_bytes LEFT JOIN merges USING (token, next_token)
    UNION ALL (
        WITH best AS (
            SELECT word, min((rank::BIGINT << 32) | (start << 16) | stop) AS pair
            FROM state WHERE rank IS NOT NULL GROUP BY word
        ), chosen AS (
            SELECT word, (pair >> 32)::INT AS merged, (pair >> 16 & 65535)::INT AS head, (pair & 65535)::INT AS seam
            FROM best
        ), contracted AS (
            SELECT word, if(start = seam, head, start) AS start, stop, if(start = seam, merged, token) AS token,
                if(stop = head, merged, next_token) AS next_token, merged IS NULL AS finished
            FROM state LEFT JOIN chosen USING (word)
            WHERE NOT state.finished AND state.start IS DISTINCT FROM head
        )
        SELECT word, start, stop, token, next_token, rank, finished
        FROM contracted LEFT JOIN merges USING (token, next_token)
    )
)
SELECT word, token FROM state WHERE finished ORDER BY word, start
"""

JOIN_TOKENS_SQL = """
SELECT document, unhex(string_agg(hex, '' ORDER BY position)) AS decoded, count(*) AS n_known
FROM token_ids JOIN tokens USING (token)
GROUP BY document
"""

# The query scans a word once per merge, which takes quadratic time. Words longer than this many bytes,
# such as runs of one character, use a heap-based fallback that applies the same merges in the same order.
MAX_SQL_WORD_LENGTH = 256

_ROWS_PER_QUERY = 200_000
_WORD_CACHE_BYTES = 32 << 20


@dataclass(frozen=True)
class Vocabulary:
    """A mapping from byte strings to ranks, which are also their token IDs. Must include all 256 single bytes."""

    ranks: Mapping[bytes, int]

    def __post_init__(self) -> None:
        if any(bytes([value]) not in self.ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes"
            )

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @cached_property
    def tokens(self) -> pa.Table:
        return pa.table(
            {
                "token": pa.array(self.ranks.values(), pa.int32()),
                "hex": [t.hex() for t in self.ranks],
            }
        )

    @cached_property
    def merges(self) -> pa.Table:
        """The merge table: every pair of tokens whose concatenation is also a token."""
        ranks = self.ranks
        rows = [
            (ranks[token[:split]], ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        ]
        return pa.table(
            list(np.array(rows, np.int32).reshape(-1, 3).T),
            ["token", "next_token", "rank"],
        )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary used by the jobs and the pipeline."""
    return Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir))


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for every row, matching tiktoken's output without special tokens.

    With ``decode_again``, the same task also decodes the IDs into a binary ``decoded`` column. A null
    or empty text produces no tokens. Null and duplicate document IDs pass through unchanged.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_partition(batches: Batches) -> Batches:
        with open_coder(broadcast_vocab.value) as codec:
            for chunk in iter_text_chunks(batches, 2 * CHUNK_BYTES):
                encoded = pa.record_batch(
                    {"doc_id": chunk["doc_id"], "ids": codec.encode(chunk["text"])}
                )
                yield (
                    encoded.append_column("decoded", codec.decode(encoded["ids"]))
                    if decode_again
                    else encoded
                )
                release_memory()

    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if decode_again else ""
    )
    return map_partitions(select_id_and_text(docs), encode_partition, schema)


def decode_ids(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode the ``ids`` of every row, returning ``doc_id`` and a binary ``decoded`` column.

    A null list decodes to empty bytes. A null or unknown token ID in a list fails the job.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_partition(batches: Batches) -> Batches:
        with open_coder(broadcast_vocab.value) as codec:
            for batch in batches:
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"], "decoded": codec.decode(batch["ids"])}
                )

    ids = F.coalesce("ids", F.array()).cast("array<int>").alias("ids")
    return map_partitions(
        encoded.select(F.col("doc_id").cast("long"), ids),
        decode_partition,
        "doc_id long, decoded binary",
    )


class BytePairCodec:
    """A BPE codec backed by vocabulary tables in DuckDB and a cache of encoded words, both scoped to one task."""

    def __init__(self, connection: duckdb.DuckDBPyConnection, vocabulary: Vocabulary):
        self._connection = connection
        self._vocabulary = vocabulary
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._words = WordCache(_WORD_CACHE_BYTES)
        self._byte_tokens = np.array(
            [vocabulary.ranks[bytes([value])] for value in range(256)], np.int32
        )
        connection.from_arrow(vocabulary.tokens).create("tokens")
        connection.from_arrow(vocabulary.merges).create("merges")

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._words.encode(texts, self._encode_strings).cast(
            pa.list_(pa.int32())
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().to_numpy()
        decoded = [b""] * len(ids)
        for rows in slice_by_weight(lengths, _ROWS_PER_QUERY):
            tokens = ids[rows].flatten()
            doc_indices = np.repeat(
                np.arange(rows.start, rows.stop, dtype=np.int32), lengths[rows]
            )
            positions = np.arange(len(tokens), dtype=np.int32)
            joined = self._query(
                JOIN_TOKENS_SQL,
                "token_ids",
                document=doc_indices,
                position=positions,
                token=tokens,
            )
            if joined["n_known"].to_numpy().sum() != len(tokens):
                raise ValueError("Some ids are not in the vocabulary")
            for doc_index, content in zip(
                joined["document"].to_pylist(), joined["decoded"].to_pylist()
            ):
                decoded[doc_index] = content
        return pa.array(decoded, pa.binary())

    def _encode_strings(self, strings: list[str]) -> pa.LargeListArray:
        matches, offsets = [], [0]
        for string in strings:
            matches += self._pattern.findall(string, concurrent=False)
            offsets.append(len(matches))
        words = pa.array(matches, pa.string()).cast(pa.binary()).dictionary_encode()
        tokens_by_word = self._encode_words(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        return concat_lists(tokens_by_word.take(words.indices), np.array(offsets))

    def _encode_words(self, words: list[bytes]) -> pa.LargeListArray:
        """Encode pre-tokenized words. A word that is already in the vocabulary maps directly to its token."""
        ranks = self._vocabulary.ranks
        word_ranks = np.array([ranks.get(word, -1) for word in words], np.int32)
        lengths = np.fromiter(map(len, words), np.int64)
        results = [(np.flatnonzero(word_ranks >= 0), word_ranks[word_ranks >= 0])]

        sql_word_indices = np.flatnonzero(
            (word_ranks < 0) & (lengths <= MAX_SQL_WORD_LENGTH)
        )
        for rows in slice_by_weight(lengths[sql_word_indices], _ROWS_PER_QUERY):
            indices = sql_word_indices[rows]
            results.append(
                self._merge(
                    indices,
                    lengths[indices],
                    b"".join([words[i] for i in indices.tolist()]),
                )
            )
        for index in np.flatnonzero((word_ranks < 0) & (lengths > MAX_SQL_WORD_LENGTH)):
            tokens = _merge_with_heap(words[index], ranks)
            results.append((np.full(len(tokens), index), tokens))

        word_indices, tokens = map(np.concatenate, zip(*results))
        offsets = lengths_to_offsets(np.bincount(word_indices, minlength=len(words)))
        return pa.LargeListArray.from_arrays(
            offsets, tokens[np.argsort(word_indices, kind="stable")]
        )

    def _merge(
        self, indices: np.ndarray, lengths: np.ndarray, content: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        ids = self._byte_tokens[np.frombuffer(content, np.uint8)]
        next_ids = np.roll(ids, -1)
        next_ids[np.cumsum(lengths) - 1] = -1
        words = np.repeat(indices, lengths).astype(np.int32)
        starts = positions_within_runs(lengths).astype(np.int32)
        merged = self._query(
            MERGE_PAIRS_SQL,
            "word_bytes",
            word=words,
            start=starts,
            token=ids,
            next_token=next_ids,
        )
        return merged["word"].to_numpy(), merged["token"].to_numpy()

    def _query(
        self, sql: str, table_name: str, **columns: np.ndarray | pa.Array
    ) -> pa.Table:
        return (
            self._connection.register(table_name, pa.table(columns))
            .sql(sql)
            .to_arrow_table()
        )


@contextmanager
def open_coder(vocabulary: Vocabulary) -> Iterator[BytePairCodec]:
    """Yield a codec on a single-threaded, in-memory DuckDB connection with spilling and join reordering disabled."""
    settings = {
        "threads": 1,
        "temp_directory": "",
        "disabled_optimizers": "join_order,build_side_probe_side",
    }
    with duckdb.connect(config=settings) as connection:
        yield BytePairCodec(connection, vocabulary)
    release_memory()


def _merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> np.ndarray:
    stops = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int]] = []

    def push_pair(start: int) -> None:
        if start >= 0 and stops[start] < len(word):
            stop = stops[stops[start]]
            if (rank := ranks.get(word[start:stop])) is not None:
                heapq.heappush(heap, (rank, start, stop))

    for start in range(len(word)):
        push_pair(start)
    while heap:
        _, start, stop = heapq.heappop(heap)
        right_start = stops[start]
        # A stop of 0 marks a token that was merged into the one before it.
        if 0 < right_start < len(word) and stops[right_start] == stop:
            stops[start], stops[right_start], prev_starts[stop] = stop, 0, start
            push_pair(prev_starts[start])
            push_pair(start)
    return np.array(
        [ranks[word[start:stop]] for start, stop in enumerate(stops) if stop], np.int32
    )
