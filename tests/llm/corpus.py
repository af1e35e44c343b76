"""Helpers for building small test corpora. All text is synthetic and has no meaning."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two WORDS",
    "tab\tand\x0bvertical\x0cfeed\r\nend ",
    "no break  em 　wide \x1c\x85 next",
    "Ünïcödé ÄÖÜ İstanbul ß 日本語のテキスト 🙂🙂 é é",
    "nul\x00inside \x00",
    "it's they're I'LL we'd 's  double  spaces \n \n trailing  ",
    "<|endoftext|> #*$%&|<> 12345 3.14",
    "same line\nsame line\n \n \nsame line ",
    "a b c a b c a b c",
    "x" * 700,
]


def generate_text(seed: int, n_words: int, line_words: int = 25) -> str:
    """Generate lines of random words with a skewed distribution: a few are common and most are rare."""
    rng = random.Random(seed)
    word_ids = [int(20_000 ** rng.random()) for _ in range(n_words)]
    words = [
        "".join("ba ke di mo lu ra se ti no vu".split()[int(digit)] for digit in str(n))
        for n in word_ids
    ]
    return "\n".join(
        " ".join(words[start : start + line_words]) + "."
        for start in range(0, n_words, line_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    struct_type, rows = spark.createDataFrame([], schema).schema, list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_df(
        spark,
        [
            (doc_id, text, "en", "site", len(text or ""))
            for doc_id, text in id_text_pairs
        ],
        DOCUMENTS_SCHEMA,
    )


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}
