"""Tests for Hilbert curve nearest-neighbour search against a brute-force reference."""

import itertools
import logging
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from fieldops.llm.hilbert import hilbert_keys
from fieldops.llm.neighbours import SearchSettings, find_neighbours, nearest_neighbours
from tests.llm.brute_force import nearest
from tests.llm.samples import table, with_conflicting_columns
from tests.support import load_table, collect_sorted_rows

SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize(("axes", "bits"), [(1, 4), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(axes, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=axes)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def recall(result, ids, vectors, k):
    """Validate the ranking and scores of the search results, and return recall@k."""
    hits_by_query = defaultdict(list)
    for query, rank, vec_id, score in collect_sorted_rows(result):
        assert rank == len(hits_by_query[query]) + 1 and vec_id != query
        assert score == pytest.approx(
            (vectors[ids == query] * vectors[ids == vec_id]).sum(), rel=1e-12
        )
        hits_by_query[query].append((-score, vec_id))
    assert set(hits_by_query) == set(ids[ids % 20 == 0])
    assert all(
        len(set(hits)) == k and hits == sorted(hits) for hits in hits_by_query.values()
    )
    return np.mean(
        [
            vec_id in dict(nearest(ids, vectors, query, k))
            for query in hits_by_query
            for _, vec_id in hits_by_query[query]
        ]
    )


def test_job_recall_is_at_least_90_percent(spark, medium_dir):
    embeddings = load_table(medium_dir, "embeddings")
    ids = np.asarray(embeddings["vec_id"])
    vectors = np.array(embeddings["embedding"].to_pylist())
    assert recall(nearest_neighbours(spark, medium_dir), ids, vectors, 20) >= 0.9


def test_search_windows_stay_narrow_for_clustered_vectors_with_duplicates(
    spark, caplog
):
    rng = np.random.default_rng(0)
    ids = np.arange(6000)
    vectors = rng.normal(size=(200, 24))[ids % 199] + 0.1 * rng.normal(size=(6000, 24))
    vectors[ids % 3 == 0] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    embeddings = table(spark, zip(ids, vectors), SCHEMA)
    with caplog.at_level(logging.INFO, "fieldops"):
        result = find_neighbours(
            embeddings,
            embeddings.where("vec_id % 20 = 0"),
            5,
            SearchSettings(cell_rows=32, probes=60),
        )
    assert recall(result, ids, vectors, 5) >= 0.9
    assert int(re.search(r"windows of (\d+) cells", caplog.text)[1]) <= 3


def test_search_handles_edge_case_vectors(spark):
    invalid_rows = [
        *enumerate(
            [None, [0.0, 0.0], [1.0, None], [math.nan], [-math.inf], []], start=10
        ),
        (None, [1.0]),
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3.0, 4.0]),
        (3, [3.0]),
        (4, [-1.0, 2.0]),
    ]
    embeddings = with_conflicting_columns(
        table(spark, invalid_rows + valid_rows, SCHEMA)
    )
    assert collect_sorted_rows(
        find_neighbours(embeddings, embeddings.where("vec_id NOT IN (2, 3)"))
    ) == [
        *[(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, -1.0)],
        *[(4, 1, 2, 5.0), (4, 2, 1, -1.0), (4, 3, 3, -3.0)],
    ]
    single_embedding = embeddings.where("vec_id = 2")
    assert find_neighbours(single_embedding, single_embedding).isEmpty()
    assert (
        find_neighbours(embeddings.limit(0), embeddings).isEmpty()
        and find_neighbours(embeddings, embeddings.limit(0)).isEmpty()
    )
