"""Tests that every stage of the corpus pipeline is applied, using a synthetic corpus."""

from collections import Counter

import corpus_pipeline
from fieldops.llm.tables import DOCUMENTS_SCHEMA, LABELS_SCHEMA
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    random_prose,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

CLEAN_DOCS = [
    (
        doc_id,
        random_prose(doc_id, 300),
        "en",
        "big" if doc_id < 90 else f"small{doc_id % 3}",
    )
    for doc_id in range(120)
]
LOW_QUALITY_DOCS = [
    (doc_id, random_prose(doc_id, 300).upper().replace(" ", "!! "), "en", "small0")
    for doc_id in range(200, 230)
]
# A duplicate of document 100 with extra whitespace, and a near-duplicate of document 101 with one extra word.
DUPLICATE_DOCS = [
    (300, CLEAN_DOCS[100][1].replace(" ", "  "), "en", "small1"),
    (301, f"{CLEAN_DOCS[101][1]} More.", "en", "small2"),
]


def write_corpus(spark, input_dir):
    table(
        spark, CLEAN_DOCS + LOW_QUALITY_DOCS + DUPLICATE_DOCS, DOCUMENTS_SCHEMA
    ).write.parquet(str(input_dir / "documents.parquet"))
    labels = [
        (doc_id, int(doc_id < 200), 0) for doc_id, *_ in CLEAN_DOCS + LOW_QUALITY_DOCS
    ]
    table(spark, labels, LABELS_SCHEMA).write.parquet(str(input_dir / "labels.parquet"))
    return str(input_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    packed = corpus_pipeline.run(spark, write_corpus(spark, tmp_path))
    retained_ids = {row.doc_id for row in packed.collect()}
    assert {doc_id for doc_id in retained_ids if doc_id >= 90} == {
        *range(90, 120),
        300,
    } - {100}
    assert 45 < sum(doc_id < 90 for doc_id in retained_ids) < 65
    rows = [
        (doc_id, text)
        for doc_id, text, *_ in CLEAN_DOCS + DUPLICATE_DOCS
        if doc_id in retained_ids
    ]
    assert collect_sorted_rows(
        packed.drop("sequence_id", "offset")
    ) == brute_force.chunk_documents(rows, 2048)


def test_sequences_preserve_mixture_order(spark, tmp_path):
    input_dir = str(tmp_path)
    docs = table(
        spark,
        [
            (doc_id, random_prose(doc_id, 40 + 9 * doc_id), *rest)
            for doc_id, _, *rest in CLEAN_DOCS
        ],
        DOCUMENTS_SCHEMA,
    )
    mixed = corpus_pipeline.mix(spark, docs, input_dir)
    mixed.write.option("maxRecordsPerFile", 10).parquet(f"{input_dir}/mixed")
    packed = corpus_pipeline.pack(
        spark, spark.read.parquet(f"{input_dir}/mixed"), input_dir
    )
    mixed_ids = [row.doc_id for row in mixed.collect()]
    first_pieces = packed.where("offset = 0").sort("sequence_id").collect()
    sort_keys = [(mixed_ids.index(row.doc_id), row.piece) for row in first_pieces]
    assert len(sort_keys) > 20 and sort_keys == sorted(sort_keys)


def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path):
    input_dir = write_corpus(spark, tmp_path)
    rows = [
        *enumerate(EDGE_CASE_TEXTS, start=500),
        (None, random_prose(400, 300)),
        CLEAN_DOCS[0],
        CLEAN_DOCS[0],
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))
    for name, stage in corpus_pipeline.PIPELINE_STAGES:
        result = stage(spark, docs, input_dir)
        assert name == "best_fit_packing" or result.columns == docs.columns
        id_counts = Counter(row.doc_id for row in result.collect())
        assert id_counts[0] == (
            1 if name in ("exact_dedup", "ngram_jaccard_join") else 2
        )
        assert stage(spark, docs.limit(0), input_dir).isEmpty()
