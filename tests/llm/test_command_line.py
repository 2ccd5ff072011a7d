"""Tests for the command-line interface of the corpus jobs."""

import pyarrow.parquet as pq

from fieldops.llm.__main__ import main
from tests.support import load_table


def test_cli_writes_job_output(spark, small_dir, tmp_path):
    main(
        [
            "packed_sequences",
            "--input",
            small_dir,
            "--output",
            str(tmp_path / "sequences"),
        ]
    )
    sequences = pq.read_table(tmp_path / "sequences").to_pylist()
    assert all(len(row["ids"]) == 4 * row["length"] <= 4 * 2048 for row in sequences)
    expected_ids = load_table(small_dir, "documents")["doc_id"].to_pylist()
    assert {doc_id for row in sequences for doc_id in row["doc_ids"]} == set(
        expected_ids
    )
