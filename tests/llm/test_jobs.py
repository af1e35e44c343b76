"""End-to-end tests for all jobs and the pipeline on empty input, edge cases and injected known cases."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    generate_text,
)
from tests.support import assert_matches_sql, collect_sorted_rows, write_table
from touchline.catalog import get_sql_definition
from touchline.llm import jobs
from touchline.runtime import materialize

PER_ROW_JOBS = [
    jobs.adaptive_quality,
    jobs.shuffled_shards,
    jobs.site_boilerplate,
    jobs.sentence_toxicity,
    jobs.byte_pair_round_trip,
    jobs.token_id_files,
]
PER_ID_JOBS = [jobs.benchmark_leaks, jobs.license_scan]
PER_NON_NULL_ID_JOBS = [jobs.language_model_scores, jobs.near_duplicate_classes]

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMNS = "score toxic shard slot bucket record host page row rest size text_hash class_id n_lines_removed".split()

FOOTER = "Read our newsletter"
QUESTION = generate_text(900, 30)


def write_corpus(data_dir, docs=(), labels=(), items=()):
    write_table(data_dir / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    write_table(
        data_dir / "labels.parquet", "doc_id bigint, quality int, toxic int", labels
    )
    write_table(data_dir / "benchmark.parquet", "item_id bigint, text string", items)
    return str(data_dir)


def generate_test_texts():
    """Return texts by id: clean below 100, then one id range per type of case. The toxic phrase is synthetic."""
    texts = {n: generate_text(n, 120) + f"\n{FOOTER}" * (n % 2) for n in range(40)}
    texts |= {50 + n: text for n, text in enumerate(EDGE_CASE_TEXTS)} | {
        99: generate_text(99, 50_000)
    }
    texts |= {
        n: f"{generate_text(n, 60)}\nYou grumplish thing.\n{generate_text(-n, 60)}"
        for n in range(100, 110)
    }
    texts |= {
        200: FOOTER,
        300: generate_text(1, 120),
        301: generate_text(2, 120) + " more",
        400: f"{generate_text(400, 90)} {QUESTION}",
    }
    return texts


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    rows = [
        (doc_id, text, "en", "site", len(text or ""))
        for doc_id, text in generate_test_texts().items()
    ]
    rows += [rows[4], (None, "no id at all", None, None, None)]
    labels = [
        (doc_id, None, int(100 <= doc_id < 200))
        for doc_id in generate_test_texts()
        if doc_id < 108
    ] + [(None, None, None)]
    data_dir = tmp_path_factory.mktemp("planted")
    write_corpus(data_dir, labels=labels, items=[(1, QUESTION), (None, None)])
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    write_table(
        data_dir / "documents.parquet",
        schema,
        [(*row, *CONFLICTING_COLUMNS) for row in rows],
    )
    return str(data_dir)


@pytest.mark.parametrize(
    "job", [*PER_ROW_JOBS, *PER_ID_JOBS, *PER_NON_NULL_ID_JOBS, corpus_pipeline.run]
)
def test_empty_input_returns_empty_output(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("job", [*PER_ROW_JOBS, *PER_ID_JOBS, *PER_NON_NULL_ID_JOBS])
def test_preserves_documents_with_nulls_duplicates_and_conflicting_columns(
    spark, planted_dir, job
):
    expected_ids = [None] * (job not in PER_NON_NULL_ID_JOBS) + sorted(
        [*generate_test_texts(), *[4] * (job in PER_ROW_JOBS)]
    )
    result_df = materialize(job(spark, planted_dir), "result")
    assert [
        doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")
    ] == expected_ids

    empty_sha256 = hashlib.sha256().hexdigest()
    expected_for_null_text = {
        jobs.language_model_scores: {
            "n_tokens": 1,
            "n_known": 1,
            "held_out": zlib.crc32(b"50") % 7 == 2,
        },
        jobs.benchmark_leaks: {"contaminated": False},
        jobs.adaptive_quality: {"n_words": 0, "base_failed": True, "kept": False},
        jobs.shuffled_shards: {"size": 1, "text_crc32": 0},
        jobs.license_scan: {"licenses": []},
        jobs.site_boilerplate: {"text": None, "n_lines_removed": 0, "host": "host"},
        jobs.sentence_toxicity: {
            "score": 0,
            "predicted": 0,
            "held_out": zlib.crc32(b"50") % 4 == 2,
        },
        jobs.byte_pair_round_trip: {
            "n_tokens": 0,
            "ids_sha256": empty_sha256,
            "decoded_sha256": empty_sha256,
        },
        jobs.token_id_files: {"n_tokens": 1, "ids_crc32": zlib.crc32(b"\2\0\0\0")},
        jobs.near_duplicate_classes: {"class_id": 50, "n_links": 0},
    }[job]
    row = result_df.filter("doc_id = 50").first()
    assert {
        column: row[column] for column in expected_for_null_text
    } == expected_for_null_text


@pytest.mark.parametrize("job", [jobs.site_boilerplate, jobs.near_duplicate_classes])
def test_job_matches_sql_definition(spark, medium_dir, job):
    assert_matches_sql(
        job(spark, medium_dir), get_sql_definition(job.__name__), medium_dir
    )


def test_each_stage_removes_only_expected_documents(spark, planted_dir):
    docs = spark.read.parquet(f"{planted_dir}/documents.parquet")
    input_dtypes, removed_ids = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, planted_dir), name)
        assert filtered_df.dtypes == input_dtypes
        removed_ids[name] = [
            doc_id
            for (doc_id,) in collect_sorted_rows(
                docs.select("doc_id").exceptAll(filtered_df.select("doc_id"))
            )
        ]
        docs = filtered_df
    assert removed_ids == {
        "toxicity": list(range(100, 110)),
        "line_dedup": [200],
        "near_duplicates": [4, 300, 301],
        "decontamination": [400],
    }
    assert docs.filter(
        F.col("text").contains(FOOTER) | (F.length("text") != F.col("n_chars"))
    ).isEmpty()
    assert collect_sorted_rows(docs.select(*CONFLICTING_COLUMNS).distinct()) == [
        tuple(CONFLICTING_COLUMNS)
    ]

    digests = {
        doc_id: hashlib.sha256((row.text or "").encode()).hexdigest()
        for doc_id, row in collect_by_doc_id(docs).items()
    }
    assert {
        doc_id: row.decoded_sha256
        for doc_id, row in collect_by_doc_id(
            corpus_pipeline.run(spark, planted_dir)
        ).items()
    } == digests
