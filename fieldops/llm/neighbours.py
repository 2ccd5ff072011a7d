"""Approximate nearest neighbour search by inner product, using shifted space-filling curves.

Every vector gets a key on each of several Hilbert curves. Spark range-partitions the keys, and each
curve is split into cells with equal vector counts. A query is compared with the cells in a window around
its position on each curve; the top hits from all windows are merged and ranked by exact score.

The required window size depends on the data, so it is calibrated: a sample of queries is first answered
by brute force, and the smallest window that reaches the target recall on that sample is used.
"""

import itertools
import logging
from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    to_list_array,
)
from fieldops.llm.hilbert import HilbertCurves
from fieldops.llm.tables import read_embeddings
from fieldops.llm.tasks import Batches, map_batches, map_column
from fieldops.operators.ordering import add_running_total
from fieldops.operators.sampling import SEED
from fieldops.scratch import materialize, materialize_result

log = logging.getLogger(__name__)

DEFAULT_NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20

_HITS_SCHEMA = "query bigint, vec_ids array<bigint>, scores array<double>"
_QUERY_BATCH_SIZE = 256
_MIN_CELLS = 32


class SearchSettings(NamedTuple):
    """Search parameters. ``sample_rows`` caps the curve-fitting sample; ``probes`` caps the brute-force query count."""

    curves: int = 8
    recall: float = 0.96
    cell_rows: int = 2048
    sample_rows: int = 10_000
    probes: int = 256
    seed: int = SEED


class _Hits(NamedTuple):
    queries: np.ndarray
    vec_ids: np.ndarray
    scores: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> Self:
        vec_ids, offsets = from_list_array(batch["vec_ids"])
        return cls(
            np.asarray(batch["query"])[offsets_to_row_indices(offsets)],
            vec_ids,
            from_list_array(batch["scores"])[0],
        )

    def best(self, k: int) -> pa.RecordBatch:
        """Return one row per query with its top ``k`` distinct hits, breaking ties by smallest id."""
        order = np.lexsort((self.vec_ids, -self.scores, self.queries))
        order = order[run_offsets(self.queries[order], self.vec_ids[order])[:-1]]
        offsets = run_offsets(self.queries[order])
        top_indices = order[
            np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)] < k
        ]
        list_arrays = (
            to_list_array(
                values[top_indices], lengths_to_offsets(np.minimum(np.diff(offsets), k))
            )
            for values in self[1:]
        )
        return pa.record_batch(
            [self.queries[order[offsets[:-1]]], *list_arrays],
            ["query", "vec_ids", "scores"],
        )


def _to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, zero-padding each row to ``width``."""
    values, offsets = from_list_array(vectors)
    matrix = np.zeros((len(vectors), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


class _VectorBlock:
    """A block of indexed vectors that supports exact top-``k`` search."""

    def __init__(self, rows: pa.RecordBatch, width: int, k: int):
        ids = np.asarray(rows["id"])
        vectors = _to_padded_matrix(rows["vector"], width)
        # Among duplicate vectors, only the k with the smallest ids can appear in the top k.
        _, group_ids = np.unique(
            vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
        )
        order = np.lexsort((ids, group_ids))
        offsets = run_offsets(group_ids[order])
        candidate_indices = order[
            np.arange(len(order)) - offsets[offsets_to_row_indices(offsets)] < k
        ]
        self._ids = ids[candidate_indices]
        self._vectors = vectors[candidate_indices]
        self._k = min(k, len(candidate_indices))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> Batches:
        """Yield the top hits per query. Candidates are rescored because matrix product rounding depends on position."""
        for start in range(0, len(query_ids), _QUERY_BATCH_SIZE):
            query_batch = queries[start : start + _QUERY_BATCH_SIZE]
            approx_scores = query_batch @ self._vectors.T
            margin = (
                1e-12 * np.abs(query_batch).sum(axis=1) * np.abs(self._vectors).max()
            )
            cutoffs = (
                np.partition(approx_scores, -self._k, axis=1)[:, -self._k] - margin
            )
            rows, columns = np.nonzero(approx_scores >= cutoffs[:, None])
            chunks = np.array_split(np.arange(len(rows)), 1 + len(rows) // 4096)
            scores = np.concatenate(
                [
                    (query_batch[rows[chunk]] * self._vectors[columns[chunk]]).sum(
                        axis=1
                    )
                    for chunk in chunks
                ]
            )
            yield _Hits(query_ids[start + rows], self._ids[columns], scores).best(
                self._k
            )


def _merge_top_k(hits: DataFrame, k: int) -> DataFrame:
    """Merge hits into one row per query. Input is streamed, so a task holds only one batch plus ``k`` hits at a time."""

    def merge_batches(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            top_hits = _Hits.of(pa.concat_batches([*pending, batch])).best(k)
            pending = [top_hits[-1:].cast(batch.schema)]
            yield top_hits[:-1]
        yield from pending

    return map_batches(
        hits.repartition("query").sortWithinPartitions("query"),
        merge_batches,
        _HITS_SCHEMA,
    )


def _get_valid_vectors(vectors: DataFrame) -> DataFrame:
    renamed = vectors.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    is_finite_sql = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('infinity'))"
    valid_vectors = renamed.where(
        f"id IS NOT NULL AND {is_finite_sql} AND exists(vector, x -> x <> 0)"
    )
    return materialize(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def _assign_cells(
    points: DataFrame, curves: HilbertCurves, width: int, cell_rows: int
) -> DataFrame:
    """Return ``is_query``, ``id`` and ``cells`` (the point's cell on each curve). Queries do not count toward cell size."""

    def compute_keys(point: pa.StructArray) -> pa.Array:
        matrix = curves.keys(
            _to_padded_matrix(point.field("vector"), width),
            np.asarray(point.field("is_query")),
        )
        return to_list_array(
            matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
        )

    keyed_points = points.withColumn("point", F.struct("vector", "is_query")).select(
        "is_query",
        "id",
        (~F.col("is_query")).cast("int").alias("room"),
        F.hash("vector").alias("twins"),
        F.posexplode(
            map_column(points.sparkSession, compute_keys, "point", "array<bigint>")
        ).alias("curve", "key"),
    )
    # Sort queries first among identical vectors so they are adjacent to the smallest ids, which win ties.
    ranked_points = add_running_total(
        materialize(keyed_points),
        ["curve"],
        ["key", "twins", "room", "id"],
        "room",
        "rank",
    )
    curve_cells = F.sort_array(
        F.collect_list(F.struct("curve", F.expr(f"rank div {cell_rows} AS cell")))
    )
    return materialize(
        ranked_points.groupBy("is_query", "id").agg(curve_cells["cell"].alias("cells"))
    )


def _estimate_window_size(
    points: DataFrame, cells: DataFrame, width: int, k: int, settings: SearchSettings
) -> int:
    """Return the number of cells to search on each side to reach the target recall on the probe queries."""
    probes = (
        points.where("is_query")
        .orderBy(F.xxhash64(F.lit(settings.seed), "id"))
        .limit(settings.probes)
        .toArrow()
    )
    probe_ids = np.asarray(probes["id"])
    probe_vectors = _to_padded_matrix(probes["vector"], width)

    def search_brute_force(batches: Batches) -> Batches:
        for batch in batches:
            yield from _VectorBlock(batch, width, k).search(probe_ids, probe_vectors)

    ground_truth = _merge_top_k(
        map_batches(points.where("NOT is_query"), search_brute_force, _HITS_SCHEMA), k
    )
    # At most probes * k rows are broadcast.
    pairs = F.broadcast(
        ground_truth.select("query", F.explode("vec_ids").alias("id")).where(
            "id <> query"
        )
    )
    neighbour_cells = F.broadcast(
        cells.where("NOT is_query")
        .join(pairs, "id")
        .selectExpr("query AS id", "cells AS others")
    )
    distance_sql = "array_min(zip_with(cells, others, (a, b) -> abs(a - b)))"
    distances = np.asarray(
        cells.where("is_query")
        .join(neighbour_cells, "id")
        .selectExpr(distance_sql)
        .toArrow()[0]
    )
    if len(distances) == 0:
        return 0
    window = int(np.quantile(distances, settings.recall, method="higher"))
    log.info(
        "windows of %d cells give a recall of %.3f on the probes",
        2 * window + 1,
        np.mean(distances <= window),
    )
    return window


def _iter_cell_batches(
    batches: Batches,
) -> Iterator[tuple[tuple[int, int, bool], pa.RecordBatch]]:
    for batch in batches:
        keys = [np.asarray(batch[name]) for name in ("curve", "cell", "is_query")]
        for start, end in itertools.pairwise(run_offsets(*keys)):
            yield tuple(key[start] for key in keys), batch[start:end]


def _search_windows(
    points_with_cells: DataFrame, window: int, last_cell: int, width: int, k: int
) -> DataFrame:
    """Return each query's top hits per cell in its windows. Loads a cell's vectors first, then streams its queries."""

    def search_cells(batches: Batches) -> Batches:
        for (_, _, is_query), cell_batches in itertools.groupby(
            _iter_cell_batches(batches), key=lambda item: item[0]
        ):
            if not is_query:
                block = _VectorBlock(
                    pa.concat_batches([rows for _, rows in cell_batches]), width, k
                )
            else:
                for _, rows in cell_batches:
                    yield from block.search(
                        np.asarray(rows["id"]), _to_padded_matrix(rows["vector"], width)
                    )

    radius_sql = f"if(is_query, {window}, 0)"
    cell_range_sql = f"sequence(greatest(least(own, {last_cell}) - {radius_sql}, 0), least(own + {radius_sql}, {last_cell}))"
    curve_points = points_with_cells.selectExpr(
        "is_query", "id", "vector", "posexplode(cells) AS (curve, own)"
    )
    cell_points = curve_points.selectExpr(
        "curve", f"explode({cell_range_sql}) AS cell", "is_query", "id", "vector"
    )
    sorted_points = cell_points.repartitionByRange(
        "curve", "cell"
    ).sortWithinPartitions("curve", "cell", "is_query")
    return map_batches(sorted_points, search_cells, _HITS_SCHEMA)


def _search(
    index_vectors: DataFrame,
    distinct_queries: DataFrame,
    k: int,
    settings: SearchSettings,
) -> DataFrame:
    norm = F.aggregate("vector", F.lit(0.0), F.hypot)
    num_rows, width, radius = index_vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    query_width = distinct_queries.agg(F.max(F.size("vector"))).first()[0]
    if num_rows == 0 or query_width is None:
        return index_vectors.sparkSession.createDataFrame([], _HITS_SCHEMA)
    width = max(width, query_width)
    cell_rows = max(k, min(settings.cell_rows, -(-num_rows // _MIN_CELLS)))

    sample = (
        index_vectors.orderBy(F.xxhash64(F.lit(settings.seed), "id"))
        .limit(settings.sample_rows)
        .toArrow()
    )
    curves = HilbertCurves.fit(
        _to_padded_matrix(sample["vector"], width),
        radius,
        settings.curves,
        settings.seed,
    )
    points = index_vectors.withColumn("is_query", F.lit(False)).unionByName(
        distinct_queries.withColumn("is_query", F.lit(True))
    )
    cells = _assign_cells(points, curves, width, cell_rows)
    # Search at least one cell on each side so every window includes a full cell and every query gets enough neighbours.
    window = max(1, _estimate_window_size(points, cells, width, k, settings))
    return _merge_top_k(
        _search_windows(
            points.join(cells, ["is_query", "id"]),
            window,
            (num_rows - 1) // cell_rows,
            width,
            k,
        ),
        k,
    )


def find_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = DEFAULT_NUM_NEIGHBOURS,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's ``k`` approximate nearest neighbours.

    Both inputs need ``vec_id`` and ``embedding``. The score is the exact inner product in double precision.
    Ties are broken by smallest id, and the vector with the query's own id is excluded. If there are fewer than
    ``k`` other vectors, all are returned. Duplicate query vectors are searched only once.

    Rows are dropped if their id is null, or their vector is null, zero, or has a null or non-finite
    component. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the smallest vector.
    If either input is empty, the result is empty. Other columns are ignored regardless of name.
    """

    def run_search() -> DataFrame:
        valid_queries = _get_valid_vectors(queries)
        distinct_queries = materialize(
            valid_queries.groupBy("vector").agg(F.min("id").alias("id"))
        )
        hits = _search(_get_valid_vectors(vectors), distinct_queries, k + 1, settings)
        query_hits = valid_queries.join(
            distinct_queries.withColumnRenamed("id", "query"), "vector"
        ).join(hits, "query")
        neighbours = F.slice(
            F.filter(
                F.arrays_zip("vec_ids", "scores"),
                lambda hit: hit["vec_ids"] != F.col("id"),
            ),
            1,
            k,
        )
        ranked_hits = query_hits.select("id", F.posexplode(neighbours))
        return ranked_hits.selectExpr(
            "id AS query_id",
            "pos + 1 AS rank",
            "col.vec_ids AS vec_id",
            "col.scores AS score",
        )

    return materialize_result(vectors.sparkSession, run_search)


def nearest_neighbours(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose ``vec_id`` is a multiple of 20."""
    vectors = read_embeddings(spark, input_dir)
    return find_neighbours(
        vectors, vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    )
