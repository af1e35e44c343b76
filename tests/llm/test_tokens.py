"""Tests for byte-pair encoding and token files, compared with tiktoken and tokenizers output on full texts."""

import gc
import random
import weakref
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    create_df,
    generate_text,
)
from tests.support import collect_sorted_rows
from touchline.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    open_coder,
)
from touchline.llm.files import get_tokenizer_path
from touchline.llm.token_files import (
    read_token_file,
    read_token_files,
    write_token_files,
)
from touchline.llm.word_cache import WordCache
from touchline.runtime import session_settings

RNG = random.Random(1)
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(
        "".join(RNG.choices("ab  e's1.\n\t  \x1cé日", k=length))
        for length in range(150)
    ),
    *("".join(RNG.choices("the", k=length)) for length in (255, 256, 257, 3000)),
    generate_text(1, 200_000),
    " " * 5000 + "=" * 5000,
]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_token_ids_match_tiktoken_and_round_trip(spark, name):
    vocabulary = Vocabulary.read(get_tokenizer_path(name))
    reference_tokenizer = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    expected = [
        (doc_id, reference_tokenizer.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in enumerate(TEXTS)
    ]
    assert (
        collect_sorted_rows(
            encode_texts(
                create_documents_df(spark, TEXTS).coalesce(2),
                vocabulary,
                decode_again=True,
            )
        )
        == expected
    )


def test_merges_leftmost_lowest_rank_pair_first(spark):
    tokens = [
        *(bytes([value]) for value in range(256)),
        b"bc",
        b"aa",
        b"ab",
        b"abc",
        b"xyz",
    ]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    with open_coder(vocabulary) as coder:
        encoded = coder.encode(
            pa.array(["aaa", "abcd", "aabc", "xyz", "xyzz"])
        ).to_pylist()
        assert [
            b"|".join(tokens[token_id] for token_id in token_ids)
            for token_ids in encoded
        ] == b"aa|a abc|d aa|bc xyz x|y|z|z".split()
        with pytest.raises(ValueError, match="not in the vocabulary"):
            coder.decode(pa.array([[97, 999]]))
    token_ids_df = create_df(
        spark, [(1, [259, 200]), (1, []), (None, None)], "doc_id long, ids array<long>"
    ).coalesce(1)
    assert collect_sorted_rows(decode_ids(token_ids_df, vocabulary)) == [
        (None, b""),
        (1, b""),
        (1, b"abc\xc8"),
    ]


def test_closed_coder_does_not_leak_word_cache(monkeypatch):
    cache_refs, original_encode = [], WordCache.encode
    monkeypatch.setattr(
        WordCache,
        "encode",
        lambda self, *args: cache_refs.append(weakref.ref(self))
        or original_encode(self, *args),
    )
    with open_coder(
        Vocabulary({bytes([value]): value for value in range(256)})
    ) as coder:
        assert coder.encode(pa.array(["two words"])).to_pylist() == [list(b"two words")]
    del coder
    gc.collect()
    assert [cache_ref() for cache_ref in cache_refs] == [None]


def test_cache_eviction_does_not_change_token_ids():
    def encode_code_points(words):
        return pa.array(
            [list(map(ord, word)) for word in words], pa.large_list(pa.uint32())
        )

    cache = WordCache(capacity=2000)
    for text in (generate_text(seed % 3, 50) for seed in range(9)):
        assert cache.encode(pa.array([text]), encode_code_points) == encode_code_points(
            [text]
        )


@pytest.mark.parametrize(
    "name, end_id", [("byte_bpe_50k.json", 2), ("word_bpe_49k.json", 70_000)]
)
def test_token_files_match_reference_ids_in_document_order(spark, target, name, end_id):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    reference_tokenizer.encode_special_tokens = True
    doc_ids = [None, -5, -5, -5, *range(len(TEXTS))]
    texts = ["no id", "a", "a", "b", *TEXTS]
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            create_documents_df(spark, texts[::-1], doc_ids[::-1]),
            get_tokenizer_path(name),
            target,
            end_id,
        )
    assert len(list(Path(target).glob("*.tokens"))) > 1

    encoded = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]
    start_offsets = accumulate(map(len, encoded), initial=0)
    stored_rows = collect_sorted_rows(
        read_token_files(spark, target), "start", "doc_id", "ids"
    )
    decoded_rows = [
        (start, doc_id, np.frombuffer(token_bytes, "<u4").tolist())
        for start, doc_id, token_bytes in stored_rows
    ]
    assert decoded_rows == list(zip(start_offsets, doc_ids, encoded))


def test_frequent_ids_use_one_byte_and_truncation_is_detected(spark, target):
    write_token_files(
        create_documents_df(spark, [" zebra xylophone" * 5000]),
        get_tokenizer_path("byte_bpe_50k.json"),
        target,
        2,
    )
    (file,) = Path(target).glob("*.tokens")
    (block,) = read_token_file(file.as_uri())
    token_counts = Counter(np.frombuffer(block["ids"][0].as_py(), "<u4").tolist())
    assert max(token_counts) > 255
    assert file.stat().st_size - 4 * 50_257 < 1.26 * token_counts.total()

    # Truncate the file to simulate corruption.
    file.write_bytes(file.read_bytes()[:-10])
    with pytest.raises(ValueError):
        list(read_token_file(file.as_uri()))
