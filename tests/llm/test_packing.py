"""Tests that packing assigns each token exactly once, respects capacity and uses a near-optimal number of sequences."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldops.errors import SetupError
from fieldops.llm.packing import (
    assemble_sequences,
    best_fit_packing,
    build_packing_manifest,
    place_pieces,
    tokenize_into_pieces,
)
from fieldops.llm.packing_plan import plan_packing
from fieldops.llm.rows import stored_order
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tests.support import assert_same_rows, load_table, collect_sorted_rows


def count_sequences(placements, capacity):
    """Count sequences, asserting that (sequence_id, offset, length) placements fit without gaps or overlaps."""
    sequence_lengths = Counter()
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def count_planned_sequences(lengths, capacity, large_share=0.25, n_groups=200):
    placements_by_rank = {
        entry.first_rank
        + i: (
            entry.first_sequence + i // entry.per_sequence,
            entry.offset + i % entry.per_sequence * entry.length,
            entry.length,
        )
        for entry in plan_packing(Counter(lengths), capacity, large_share, n_groups)
        for i in range(entry.count)
    }
    assert [
        placements_by_rank[rank][2] for rank in range(len(placements_by_rank))
    ] == sorted(lengths)
    return count_sequences(placements_by_rank.values(), capacity)


def test_configuration_packing_finds_optimum_missed_by_best_fit():
    # Best-fit decreasing needs 1,100 sequences for these lengths.
    lengths = [51] * 600 + [27] * 600 + [26] * 600 + [23] * 1200
    assert count_planned_sequences(lengths, 100, large_share=0.2) == 900


@pytest.mark.parametrize("seed", range(20))
def test_plan_is_valid_for_random_histograms(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 2, 7, 64, 500])
    lengths = [
        rng.randint(rng.choice([1, capacity // 3 + 1]), capacity)
        for _ in range(rng.choice([1, 30, 2000]))
    ]
    count_planned_sequences(
        lengths, capacity, rng.choice([0.05, 0.25, 0.6]), rng.choice([1, 5, 50])
    )


def test_padding_overhead_is_within_half_a_percent_for_lognormal_lengths():
    lengths = (
        np.random.default_rng(1).lognormal(6.5, 1, 100_000).astype(int) % 2048 + 1
    ).tolist()
    assert count_planned_sequences(lengths, 2048) <= 1.005 * sum(lengths) / 2048


def test_plan_size_is_bounded_for_large_corpus():
    assert (
        len(plan_packing(dict.fromkeys(range(1, 2049), 10**9), 2048, 0.25, 200))
        < 20_000
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (3, "One"),
        (9, "a " * 63),
        (10, "a " * 64),
    ]
    placed = place_pieces(
        tokenize_into_pieces(with_conflicting_columns(table(spark, rows)), capacity=64),
        capacity=64,
    )
    count_sequences(
        collect_sorted_rows(placed.select("sequence_id", "offset", "length")), 64
    )
    actual = Counter(
        (doc_id, tuple(ids))
        for sequence in assemble_sequences(placed).collect()
        for doc_id, ids in zip(
            sequence.doc_ids,
            np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:]),
        )
    )
    tokenized_docs = zip(rows, brute_force.token_ids([text for _, text in rows]))
    assert actual == Counter(
        (doc_id, piece)
        for (doc_id, _), ids in tokenized_docs
        for piece in itertools.batched([*ids, 0], 64)
    )


def test_placement_is_independent_of_partitioning_and_extra_columns(spark):
    rows = [
        *((doc_id, 0, doc_id % 4 + 1) for doc_id in range(40)),
        (40, 0, None),
        (41, 0, 9),
    ]
    pieces = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, piece int, length bigint")
    )
    placed = place_pieces(pieces, capacity=8)
    assert_same_rows(place_pieces(placed.repartition(3), capacity=8), placed)
    assert collect_sorted_rows(
        placed.where("sequence_id IS NULL").select("doc_id", "rank")
    ) == [(40, "extra"), (41, "extra")]
    assert place_pieces(tokenize_into_pieces(table(spark, []))).isEmpty()


def test_sort_order_renumbers_sequences_without_changing_contents(spark):
    rows = [
        (doc_id, "a " * (doc_id * 7 % 90), None if doc_id % 9 == 0 else -(doc_id // 2))
        for doc_id in range(60)
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, position bigint")
    )
    unordered, ordered = (
        build_packing_manifest(docs, capacity=32, order=sort_col).toPandas()
        for sort_col in (None, F.col("position"))
    )

    def get_sequence_contents(manifest):
        sequences = (
            manifest.sort_values("offset").set_index("sequence_id").groupby(level=0)
        )
        return sorted(pieces.to_numpy().tolist() for _, pieces in sequences)

    assert get_sequence_contents(ordered) == get_sequence_contents(unordered)
    count_sequences(
        ordered[["sequence_id", "offset", "length"]].to_numpy().tolist(), 32
    )
    first_pieces = ordered[ordered.offset == 0].sort_values("sequence_id")
    sort_keys = [
        (doc_id % 9 > 0, rows[doc_id][2], doc_id, piece)
        for doc_id, piece in zip(first_pieces.doc_id, first_pieces.piece)
    ]
    assert sort_keys == sorted(sort_keys)


def test_stored_order_recovers_write_order_with_uneven_file_sizes(
    spark, configure, tmp_path
):
    # Later files are larger and are read in multiple splits.
    source_df = (
        spark.range(8000, numPartitions=4)
        .where("id % 2000 < 500 * (1 + id div 2000)")
        .select(F.xxhash64("id"))
    )
    source_df.toDF("value").write.option("parquet.block.size", 2048).parquet(
        str(tmp_path / "table")
    )
    configure({"spark.sql.files.maxPartitionBytes": "6000"})
    rows = (
        spark.read.parquet(str(tmp_path / "table"))
        .select(stored_order(), "value")
        .collect()
    )
    assert [value for _, value in sorted(rows)] == [
        value for (value,) in source_df.collect()
    ]
    assert rows != sorted(rows)


def test_capacity_must_be_positive(spark):
    with pytest.raises(SetupError):
        tokenize_into_pieces(table(spark, []), capacity=0)


def test_job_packs_every_document(spark, small_dir):
    packed = best_fit_packing(spark, small_dir)
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in load_table(small_dir, "documents").to_pylist()
    ]
    assert collect_sorted_rows(packed.drop("sequence_id", "offset")) == sorted(
        brute_force.chunk_documents(rows, 2048)
    )
    placements = collect_sorted_rows(packed.select("sequence_id", "offset", "length"))
    assert (
        count_sequences(placements, 2048)
        <= 1.03 * sum(length for _, _, length in placements) / 2048 + 1
    )
