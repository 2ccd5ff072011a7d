"""Tests that the Jaccard similarity join on shingles has no false negatives or false positives."""

import random

import numpy as np
import pytest

from fieldops.llm.arrays import lengths_to_offsets
from fieldops.llm.divide_skip import InvertedIndex
from fieldops.llm.jaccard import (
    drop_near_duplicates,
    ngram_jaccard_join,
    find_similar_groups,
    find_similar_pairs,
)
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import load_table, collect_sorted_rows


@pytest.mark.parametrize("least", [1, 5, 14, 25])
def test_divide_skip_returns_exactly_the_sets_meeting_min_overlap(least):
    rng = np.random.default_rng(least)
    matrix = rng.random((150, 60)) < np.linspace(0.01, 0.99, 60)
    index = InvertedIndex(np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
    for query, overlaps in enumerate(matrix.astype(int) @ matrix.T):
        candidates = np.flatnonzero((rng.random(150) < 0.7) & (np.arange(150) != query))
        min_overlaps = least + rng.integers(0, 3, 150)
        expected = [
            (set_id, overlaps[set_id])
            for set_id in candidates
            if overlaps[set_id] >= min_overlaps[set_id]
        ]
        assert list(index.search(query, candidates, min_overlaps)) == expected


def make_near_duplicates():
    """Generate near-duplicate documents by repeatedly replacing and removing words.

    Similarities fall on both sides of the threshold, and some clusters share a boilerplate passage.
    """
    rng = random.Random(5)
    boilerplate = random_words(99, 60)
    texts = []
    for cluster_id in range(6):
        variants = [
            random_words(cluster_id, rng.choice([12, 60, 150]))
            + boilerplate * (cluster_id % 2)
        ]
        for edit in range(30):
            words = list(rng.choice(variants))
            words[rng.randrange(len(words))] = f"edit{edit}"
            variants.append(words[rng.choice([0, 0, 1, 2]) :] or words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return list(enumerate(texts))


def expected_groups(rows, threshold_percent=80):
    components = brute_force.connected_components(
        dict(rows), brute_force.similar_pairs(rows, threshold_percent)
    )
    return sorted(
        (doc_id, len(brute_force.shingles(text)), components[doc_id])
        for doc_id, text in rows
    )


def test_groups_span_chunks_of_large_blocks(spark):
    groups = find_similar_groups(table(spark, make_near_duplicates()), chunk_sets=4)
    assert collect_sorted_rows(
        groups.select("doc_id", "n_shingles", "component_id")
    ) == expected_groups(make_near_duplicates())


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark):
    membership, pairs = find_similar_pairs(
        table(spark, make_near_duplicates()), width=3, percent=60, chunk_sets=8
    )
    set_ids = dict(membership.collect())
    similarities = brute_force.similar_pairs(
        make_near_duplicates(), percent=60, width=3
    )
    assert all(
        (set_ids[a] == set_ids[b]) == (jaccard == 1)
        for (a, b), jaccard in similarities.items()
    )
    expected = [
        (a, b, jaccard)
        for (a, b), jaccard in similarities.items()
        if (set_ids[a], set_ids[b]) == (a, b)
    ]
    assert len(expected) > 500 and collect_sorted_rows(pairs) == sorted(expected)


def test_grouping_handles_edge_case_rows_and_inclusive_threshold(spark):
    long_text = EDGE_CASE_TEXTS[-2]
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, "Two words"),
            (5, " two\tWORDS "),
            (6, "É"),
            (7, "é"),
        ],
        *[(8, "a b c d e f g h"), (9, "a b c d e f g h i"), (10, "b c d e f g h z")],
        *[
            (11, long_text),
            (12, f"{long_text} more"),
            (None, "two words"),
            (13, "twice"),
            (13, "twice"),
        ],
    ]
    n_shingles = len(brute_force.shingles(long_text))
    assert collect_sorted_rows(
        find_similar_groups(with_conflicting_columns(table(spark, rows)))
    ) == [
        *[
            (None, 1, 4, 3, False),
            (1, 0, 1, 1, True),
            (2, 0, 2, 1, True),
            (3, 0, 3, 1, True),
        ],
        *[
            (4, 1, 4, 3, True),
            (5, 1, 4, 3, False),
            (6, 1, 6, 1, True),
            (7, 1, 7, 1, True),
        ],
        *[(8, 4, 8, 2, True), (9, 5, 8, 2, False), (10, 4, 10, 1, True)],
        *[
            (11, n_shingles, 11, 2, True),
            (12, n_shingles + 1, 11, 2, False),
            (13, 1, 13, 2, False),
            (13, 1, 13, 2, True),
        ],
    ]


def test_empty_input_returns_empty_result_with_same_columns(spark):
    docs = with_conflicting_columns(table(spark, []))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.isEmpty() and deduplicated.columns == docs.columns


def test_job_groups_every_document(spark, medium_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in load_table(medium_dir, "documents").to_pylist()
    ]
    groups = ngram_jaccard_join(spark, medium_dir)
    assert collect_sorted_rows(
        groups.select("doc_id", "n_shingles", "component_id")
    ) == expected_groups(rows)
