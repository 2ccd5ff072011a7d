"""Tests for exact deduplication against the reference SQL and hand-computed results."""

import duckdb
import pyarrow as pa

from fieldops.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    find_duplicate_groups,
    exact_dedup,
)
from fieldops.llm.tables import DOCUMENTS_SCHEMA
from tests.llm.samples import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows, load_table, collect_sorted_rows


def test_dedup_compares_full_text_byte_for_byte(spark, small_dir, tmp_path):
    # These texts end or differ just before, at and just after radix digit boundaries, including mid-character.
    lengths = (126, 127, 128, 1151, 1152, 9344)
    boundary_texts = [
        "x" * length + suffix
        for length in lengths
        for suffix in ("", "é", "è", " \n", "\x00")
    ]
    texts = load_table(small_dir, "documents")["text"].to_pylist()
    texts += [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-2] + "!",
    ]
    table(spark, enumerate(texts), DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with duckdb.connect() as connection:
        connection.register("documents", load_table(tmp_path, "documents"))
        assert_same_rows(
            exact_dedup(spark, str(tmp_path)),
            pa.table(connection.sql(DUPLICATE_GROUPS_SQL)),
        )


ROWS = [
    *[(5, "a b"), (2, "ab"), (7, "a\tb"), (None, "a b")],
    *[(9, "c"), (9, "c"), (9, "d"), (None, "e"), (3, None), (4, "")],
]


def test_duplicate_groups_handle_ties_null_ids_and_identical_rows(spark):
    assert collect_sorted_rows(
        find_duplicate_groups(with_conflicting_columns(table(spark, ROWS)))
    ) == [
        (None, None, 1, True),
        (None, 5, 4, False),
        (2, 5, 4, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 4, True),
        (7, 5, 4, False),
        (9, 9, 1, True),
        (9, 9, 2, False),
        (9, 9, 2, True),
    ]


def test_dedup_keeps_one_row_per_group_with_all_columns(spark):
    docs = with_conflicting_columns(table(spark, ROWS))
    expected = table(spark, [(None, "e"), (3, None), (5, "a b"), (9, "c"), (9, "d")])
    assert_same_rows(drop_exact_duplicates(docs), with_conflicting_columns(expected))
    assert drop_exact_duplicates(docs.limit(0)).isEmpty()
