"""Tests that Pfair mixing keeps each source within one block of its target at every slot."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from fieldops.errors import SetupError
from fieldops.llm import mixing
from fieldops.llm.mixing import (
    BLOCK_CHARS,
    mix_documents,
    build_period_schedule,
    schedule_blocks,
    source_mixing,
)
from tests.llm.samples import table, with_conflicting_columns
from tests.support import assert_same_rows, collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def make_corpus(spark, **source_sizes):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(
        spark,
        [(doc_id, "x" * 10, source) for doc_id, source in enumerate(sources)],
        SCHEMA,
    )


def earliest_deadline_first(shares, n_slots):
    weights = {
        source: Fraction(share, sum(shares.values()))
        for source, share in shares.items()
    }
    allocated, schedule = Counter(), []
    for slot in range(n_slots):
        released = [
            source
            for source, weight in weights.items()
            if math.floor(allocated[source] / weight) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: (
                    math.ceil((allocated[source] + 1) / weights[source]),
                    source,
                ),
            )
        )
        allocated[schedule[-1]] += 1
        assert all(
            abs(allocated[source] - weight * (slot + 1)) < 1
            for source, weight in weights.items()
        )
    return schedule


@pytest.mark.parametrize("seed", range(3))
def test_period_schedule_matches_earliest_deadline_first(spark, seed):
    rng = random.Random(seed)
    shares = {f"s'{i}": rng.choice([1, 1, 2, 7, 60]) for i in range(12)}
    source_by_slot = {
        slot: row.source
        for row in build_period_schedule(spark, shares).collect()
        for slot in row.slots
    }
    assert [
        source_by_slot[slot] for slot in sorted(source_by_slot)
    ] == earliest_deadline_first(shares, sum(shares.values()))


@pytest.mark.parametrize("stretch", [1, 7, 50])
def test_segmented_schedule_matches_sequential_schedule(spark, monkeypatch, stretch):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", stretch)
    rng = random.Random(stretch)
    shares = {f"s{i}": rng.choice([1, 1, 2, 3, 7, 19, 60, 211]) for i in range(25)}
    schedule = sorted(
        (slot, row.source)
        for row in build_period_schedule(spark, shares).collect()
        for slot in row.slots
    )
    assert schedule == list(
        enumerate(earliest_deadline_first(shares, sum(shares.values())))
    )


def test_mixing_stops_when_a_source_is_exhausted(spark):
    docs = make_corpus(spark, a=100, b=30, c=9, unlisted=5)
    weights = {"a": 0.7, "b": 0.2, "c": 0.1, "absent": 3}
    mixed = schedule_blocks(docs, weights, block_chars=10)
    rows = sorted(mixed.collect(), key=lambda row: row.slot)
    assert [row.source for row in rows] == earliest_deadline_first(
        {"a": 7, "b": 2, "c": 1}, 90
    )
    assert all(
        row.release <= row.slot == slot < row.deadline for slot, row in enumerate(rows)
    )
    assert len({row.doc_id for row in rows}) == 90
    assert_same_rows(
        schedule_blocks(docs.repartition(3), weights, block_chars=10), mixed
    )


def test_small_source_is_upsampled_over_multiple_epochs(spark):
    mixed = schedule_blocks(
        make_corpus(spark, a=40, b=4), {"a": 1, "b": 1}, block_chars=20, epochs=3
    )
    assert collect_sorted_rows(mixed.groupBy("source", "epoch").count()) == [
        ("a", 0, 12),
        ("b", 0, 4),
        ("b", 1, 4),
        ("b", 2, 4),
    ]


def test_default_weights_downsample_only_oversized_sources(spark):
    docs = with_conflicting_columns(make_corpus(spark, big=81, b=10, c=8, tiny=1))
    mixed = mix_documents(docs, block_chars=10)
    assert mixed.columns == docs.columns
    # The mean size is 25, and the geometric mean of 81 and 25 is 45.
    expected = earliest_deadline_first({"big": 45, "b": 10, "c": 8, "tiny": 1}, 64)
    assert [row.source for row in mixed.collect()] == expected


def test_small_sources_are_fully_retained_in_large_mixture(spark):
    small_sources = {"a": 7001, "b": 2983, "c": 9, "d": 4, "e": 2, "f": 1}
    rows = (
        schedule_blocks(make_corpus(spark, big=60_000, **small_sources), block_chars=10)
        .orderBy("slot")
        .collect()
    )
    # The mean size is 10,000, and the geometric mean of 60,000 and 10,000 is 24,495 when rounded up.
    expected_counts = {"big": 24_495, **small_sources}
    assert Counter(row.source for row in rows) == expected_counts
    assert len({row.doc_id for row in rows}) == len(rows)
    assert all(
        row.release <= row.slot == slot < row.deadline for slot, row in enumerate(rows)
    )
    assert [row.source for row in rows] == earliest_deadline_first(
        expected_counts, len(rows)
    )


def test_scheduling_handles_edge_case_rows(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        (1, "", None),
        (2, "x" * 100_000, "long"),
    ]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA))
    weights = {None: 1, "long": 1}
    spans = schedule_blocks(docs, weights, 60_000, slots=9).select(
        "doc_id", "source", "slot", "start", "length"
    )
    long_doc_spans = [(2, "long", 0, 0, 60_000), (2, "long", 2, 60_000, 40_000)]
    assert collect_sorted_rows(spans) == [
        (None, None, 1, 0, 1),
        (1, None, 1, 0, 2),
        *long_doc_spans,
    ]
    assert_same_rows(mix_documents(docs, weights, slots=9), docs)
    assert schedule_blocks(docs.limit(0)).isEmpty()
    with pytest.raises(SetupError):
        schedule_blocks(docs, {"long": -1})


def test_job_keeps_sources_within_one_block_of_target_without_python_workers(
    spark, medium_dir, capsys
):
    mixed = source_mixing(spark, medium_dir)
    spans = mixed.toPandas()
    slot_chars = spans.groupby(["slot", "source"]).length.sum().unstack(fill_value=0)
    assert (
        list(slot_chars.index) == list(range(len(slot_chars)))
        and ((slot_chars > 0).sum(axis=1) == 1).all()
    )
    assert (
        slot_chars.max(axis=None) == BLOCK_CHARS
        and ((slot_chars % BLOCK_CHARS > 0).sum() <= 1).all()
    )
    targets = np.outer(
        slot_chars.index + 1, spans.groupby("source").target_weight.first()
    )
    assert abs((slot_chars > 0).cumsum() - targets).max(axis=None) < 1
    mixed.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Arrow", "ExistingRDD"))
