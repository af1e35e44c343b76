"""Write a corpus as binary files of token ids and read it back.

Token ids are remapped to their frequency rank in the corpus, so the most frequent take one byte, and
are encoded with Stream VByte. The output folder contains ``.tokens`` files, whose names sort in document
order, and the Parquet table ``index``, which is written last and lists each file with its starting
token offset. Each file can be decoded independently. All integers are little-endian::

    file   magic (8 bytes), vocabulary size (u32), token id of each rank (u32 each), blocks
    block  document count, null doc_id count, data size in bytes (u64 each),
           doc_id of each document (i64), token count of each document (u32), control bytes, data bytes
"""

import hashlib
import json
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from touchline.llm import files, stream_vbyte
from touchline.llm.documents import (
    select_id_and_text,
    materialize_and_free_shuffle,
    require_empty_output_dir,
)
from touchline.llm.tasks import (
    CHUNK_BYTES,
    Batches,
    slice_by_weight,
    map_partitions,
    map_text_chunks,
)
from touchline.llm.word_cache import ID_DTYPE, serialize_id_lists, worker_cache
from touchline.llm.words import lengths_to_offsets
from touchline.runtime import ScratchScope
from touchline.sources.files import Location

_MAGIC = b"TLTOKEN1"
_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<QQQ")


def write_token_files(
    docs: DataFrame, tokenizer_file: str, output_dir: str, end_id: int
) -> None:
    """Tokenize each text with a ``tokenizers`` file, append ``end_id``, and write in ascending ``doc_id`` order.

    No special tokens are added, and special token strings in the input are encoded as plain text. A null
    or empty text yields only ``end_id``. Every row is written: null ids sort first, and duplicate ids are
    ordered by text. A long text is never split across blocks. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    folder = require_empty_output_dir(spark, output_dir)
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    vocabulary_size = (
        max(end_id, *Tokenizer.from_str(definition).get_vocab().values()) + 1
    )

    # Range partition boundaries are sampled, so materialize the token ids once before anything depends on them.
    sorted_docs = (
        select_id_and_text(docs)
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    numbered_docs = sorted_docs.withColumn("place", F.monotonically_increasing_id())
    tokenize = partial(_tokenize, spark.sparkContext.broadcast(definition), end_id)
    with ScratchScope() as scratch:
        encoded = materialize_and_free_shuffle(
            map_text_chunks(
                numbered_docs, tokenize, "doc_id long, place long, ids binary"
            ),
            "token-ids",
        )

    write_partition = partial(
        _write_files, folder, _rank_ids_by_frequency(encoded, vocabulary_size)
    )
    written_files = map_partitions(
        encoded, write_partition, "file string, n_tokens long"
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    written_files.withColumn("start", start_offset).write.parquet(f"{folder}/index")
    scratch.clear()


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start`` (token offset in the corpus), ``n_tokens`` and ``ids`` (32-bit little-endian)."""
    index = spark.read.parquet(f"{folder}/index")
    partitioned_index = index.repartition(max(index.count(), 1))
    read_partition = partial(_read_files, Location(spark, folder).uri)
    return map_partitions(
        partitioned_index,
        read_partition,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_token_file(uri: str, start: int = 0) -> Batches:
    """Decode one file block by block, with or without Spark. Raise ``ValueError`` if it is corrupt."""
    with files.open_input_file(uri) as stream:

        def read_array(count: int, dtype: str = "u1") -> np.ndarray:
            return np.frombuffer(
                stream.read_buffer(count * np.dtype(dtype).itemsize), dtype, count
            )

        magic, vocabulary_size = _FILE_HEADER.unpack(read_array(_FILE_HEADER.size))
        if magic != _MAGIC:
            raise ValueError(f"{uri} is not a token file")
        id_of_rank = read_array(vocabulary_size, "<u4")
        while stream.tell() < stream.size():
            n_docs, n_null_ids, data_size = _BLOCK_HEADER.unpack(
                read_array(_BLOCK_HEADER.size)
            )
            doc_ids, offsets = read_array(n_docs, "<i8").copy(), lengths_to_offsets(
                read_array(n_docs, "<u4")
            )
            count = int(offsets[-1])
            ids = id_of_rank.take(
                stream_vbyte.decode(
                    read_array(stream_vbyte.count_control_bytes(count)),
                    read_array(data_size),
                    count,
                )
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids),
                    "start": start + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": [
                        ids[begin:end].tobytes()
                        for begin, end in pairwise(offsets.tolist())
                    ],
                }
            )
            start += count


class _TextEncoder:
    """Tokenizer wrapper that uses the word cache when per-word encoding is known to give the same ids."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._digest = hashlib.sha256(definition.encode()).hexdigest()
        self._by_word = _is_plain_byte_level(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode(self, texts: pa.Array) -> list[bytes]:
        if self._by_word:
            return serialize_id_lists(
                worker_cache(self._digest).encode(texts, self._encode_words)
            )
        return [self._ids(text).tobytes() for text in texts.to_pylist()]

    def _encode_words(self, words: list[str]) -> pa.LargeListArray:
        """Encode words in batches, then split the token ids by word using byte offsets."""
        batch_starts = [
            i
            for i, word in enumerate(words)
            if i % 256 == 0 or word[:1] != " " or not word[1:2].strip()
        ]
        ids = np.concatenate(
            [
                self._ids("".join(words[start:end]))
                for start, end in pairwise([*batch_starts, len(words)])
            ]
        )
        word_offsets = lengths_to_offsets(pc.binary_length(pa.array(words)).to_numpy())
        return pa.LargeListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_DTYPE,
        )


_get_text_encoder = lru_cache(maxsize=1)(_TextEncoder)


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether the tokenizer splits only on the byte-level regex and its tokens use one character per byte."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and pre_tokenizer.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in ByteLevel.alphabet())
        and all(token["special"] for token in definition["added_tokens"])
    )


def _tokenize(
    definition: Broadcast, end_id: int, piece: pa.RecordBatch
) -> pa.RecordBatch:
    end_bytes = np.array(end_id, ID_DTYPE).tobytes()
    encoded = _get_text_encoder(definition.value).encode(piece["text"])
    return piece.drop_columns("text").append_column(
        "ids", pa.array([ids + end_bytes for ids in encoded])
    )


def _rank_ids_by_frequency(encoded: DataFrame, vocabulary_size: int) -> np.ndarray:
    """Sort all token ids by descending frequency, then by id. Collects at most one count per id to the driver."""

    def count_tokens(batches: Batches) -> Batches:
        counts = np.zeros(vocabulary_size, np.int64)
        for block in _iter_blocks(batches):
            counts += np.bincount(_flatten_ids(block), minlength=vocabulary_size)
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        map_partitions(encoded.select("ids"), count_tokens, "id long, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    ids, counts = (column.to_numpy() for column in totals.toArrow().columns)
    frequency = np.zeros(vocabulary_size, np.int64)
    frequency[ids] = counts
    return np.argsort(-frequency, kind="stable").astype(ID_DTYPE)


def _write_files(folder: str, id_of_rank: np.ndarray, batches: Batches) -> Batches:
    """Write one file per contiguous run of documents. A retried task rewrites the same files."""
    rank_of_id = np.argsort(id_of_rank).astype(ID_DTYPE)
    for run_start, run in groupby(_split_contiguous_runs(batches), itemgetter(0)):
        file_name = f"{run_start:019d}.tokens"
        n_tokens = 0
        with files.creating(f"{folder}/{file_name}") as stream:
            stream.writelines([_FILE_HEADER.pack(_MAGIC, len(id_of_rank)), id_of_rank])
            for block in _iter_blocks(map(itemgetter(1), run)):
                control, data = stream_vbyte.encode(
                    rank_of_id.take(_flatten_ids(block))
                )
                doc_ids = block["doc_id"].fill_null(0).to_numpy().astype("<i8")
                lengths = (
                    pc.binary_length(block["ids"]).to_numpy() // ID_DTYPE.itemsize
                ).astype("<u4")
                header = _BLOCK_HEADER.pack(
                    len(block), block["doc_id"].null_count, len(data)
                )
                stream.writelines([header, doc_ids, lengths, control, data])
                n_tokens += int(lengths.sum())
        yield pa.record_batch({"file": [file_name], "n_tokens": [n_tokens]})


def _split_contiguous_runs(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches where ``place`` is not consecutive, and yield each slice with its run's first ``place``."""
    run_start = next_position = -1
    for batch in batches:
        positions = batch["place"].to_numpy()
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(positions) != 1) + 1, len(positions)]
        ):
            if positions[start] != next_position:
                run_start = int(positions[start])
            next_position = positions[end - 1] + 1
            yield run_start, batch[start:end]


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Batches:
    for batch in batches:
        for row_slice in slice_by_weight(
            pc.binary_length(batch["ids"]).to_numpy(), CHUNK_BYTES
        ):
            yield batch[row_slice]


def _flatten_ids(block: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(block["ids"].to_pylist()), ID_DTYPE)


def _read_files(folder: str, index: Batches) -> Batches:
    for entry in (entry for batch in index for entry in batch.to_pylist()):
        uri, n_tokens = f"{folder}/{entry['file']}", 0
        for block in read_token_file(uri, entry["start"]):
            n_tokens += pc.sum(block["n_tokens"]).as_py()
            yield block
        if n_tokens != entry["n_tokens"]:
            raise ValueError(
                f"{uri} holds {n_tokens} ids, but the index says {entry['n_tokens']}"
            )
