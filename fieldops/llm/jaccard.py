"""An exact self-join on the Jaccard similarity of word shingles, using T-occurrence search.

Documents are assigned to candidate blocks (see :mod:`fieldops.llm.shingle_index`), and large blocks are split
into chunks. Each task indexes one chunk, and each document probes that index with DivideSkip for documents
that meet the minimum overlap for their set sizes. Shingles are compared by their 64-bit hashes.

When grouping, a search skips documents already connected to the query, and only documents outside a
block's largest group probe its other chunks. A cluster of a million near-duplicates therefore costs a
million searches, not a million squared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.errors import SetupError
from fieldops.llm.arrays import from_list_array
from fieldops.llm.divide_skip import InvertedIndex
from fieldops.llm.rows import filter_kept_rows
from fieldops.llm.shingle_index import (
    SHINGLES_PER_GROUP,
    Similarity,
    build_candidate_blocks,
    compute_set_signatures,
    build_set_nodes,
)
from fieldops.llm.tables import read_documents
from fieldops.llm.words import SHINGLE_WORDS
from fieldops.operators.components import connected_components
from fieldops.scratch import materialize, materialize_result, materialize_for_join

THRESHOLD_PERCENT = 80
SETS_PER_CHUNK = 64

_TILE_KEY = ("block", "chunk", "guests")
_EDGE_COLUMNS = ("node", "other", "shared")


def _find_tile_edges(tile: pa.Table, percent: int, spanning: bool) -> pa.Table:
    """Find similar pairs within a chunk or, if the tile has probe rows (``is_guest``), between those and the chunk.

    With ``spanning``, return only a spanning forest: just enough edges to connect the similar sets.
    """
    tile = tile.sort_by([("is_guest", "ascending"), ("node", "ascending")])
    shingles, offsets = from_list_array(tile["shingles"])
    index = InvertedIndex(shingles, offsets)
    sizes = np.diff(offsets)
    nodes, groups, is_probe = (
        np.asarray(tile[name]).copy() for name in ("node", "group", "is_guest")
    )
    edges = []
    for query in np.flatnonzero(is_probe) if is_probe.any() else range(1, len(tile)):
        min_overlaps = -(-percent * (sizes + sizes[query]) // (100 + percent))
        eligible_ids = np.flatnonzero(
            (~is_probe & (min_overlaps <= np.minimum(sizes, sizes[query])))[:query]
        )
        if not spanning:
            edges += [
                (nodes[query], nodes[other], overlap)
                for other, overlap in index.search(query, eligible_ids, min_overlaps)
            ]
            continue
        while match := next(
            index.search(
                query, eligible_ids[groups[eligible_ids] != groups[query]], min_overlaps
            ),
            None,
        ):
            other, overlap = match
            edges.append((groups[query], groups[other], overlap))
            groups[groups == max(groups[query], groups[other])] = min(
                groups[query], groups[other]
            )
            eligible_ids = eligible_ids[eligible_ids > other]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 3).T), _EDGE_COLUMNS)


class _SimilarityJoin:
    """Materialized intermediate results shared by the grouping and pairwise joins.

    ``seats`` holds the chunk assignment of each node in each block.
    """

    def __init__(self, docs: DataFrame, width: int, percent: int, chunk_sets: int):
        if width < 1 or chunk_sets < 1 or not 0 < percent <= 100:
            raise SetupError(
                "width and chunk_sets must be positive, and percent must be from 1 to 100"
            )
        similarity = Similarity(width, percent)
        self._percent = percent
        self.members = compute_set_signatures(docs, similarity)
        self.nodes = build_set_nodes(self.members)
        self._sets, blocks = build_candidate_blocks(docs, self.nodes, similarity)

        num_chunks = F.ceil(
            F.greatest(F.count("*") / chunk_sets, F.sum("size") / SHINGLES_PER_GROUP)
        ).alias("chunks")
        has_candidates = ((F.count("*") > 1) & (F.max("anchors") > 0)).alias("useful")
        block_stats = (
            blocks.groupBy("block")
            .agg(num_chunks, F.min("node").alias("first"), has_candidates)
            .where("useful")
            .drop("useful")
        )
        chunk_id = F.pmod(F.xxhash64("node"), "chunks").alias("chunk")
        assignments = blocks.join(materialize_for_join(block_stats), "block")
        self.seats = materialize(
            assignments.select("block", "node", "first", "chunks", chunk_id)
        )

    def links(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        """Group the assignments by tile and return the similarity edges found in each tile."""
        tiles = (
            assignments.select(*_TILE_KEY, "is_guest", "node", "group")
            .join(self._sets.drop("size"), "node")
            .groupBy(*_TILE_KEY)
        )
        percent = self._percent
        schema = "node bigint, other bigint, shared bigint"
        return materialize(
            tiles.applyInArrow(
                lambda tile: _find_tile_edges(tile, percent, spanning), schema
            )
        )


def _assign_diagonal_tiles(assignments: DataFrame) -> DataFrame:
    return assignments.withColumns(
        {"guests": F.col("chunk"), "is_guest": F.lit(False), "group": F.col("node")}
    )


def _visits(assignments: DataFrame) -> DataFrame:
    """Build the cross-chunk tiles that compare each chunk's ``unsettled`` nodes with every other chunk in the block.

    A pair of ``unsettled`` nodes is compared only once, in the lower-numbered of their two chunks.
    """
    unresolved_nodes = assignments.where("unsettled").withColumnRenamed(
        "chunk", "guests"
    )
    probe_side = unresolved_nodes.withColumns(
        {"chunk": F.explode(F.expr("sequence(0, chunks - 1)")), "is_guest": F.lit(True)}
    )
    probe_chunks = materialize_for_join(
        unresolved_nodes.select("block", "guests").distinct()
    )
    build_side = assignments.join(probe_chunks, "block").withColumn(
        "is_guest", F.lit(False)
    )
    return (
        build_side.where("NOT unsettled OR chunk < guests")
        .unionByName(probe_side)
        .where("chunk <> guests")
    )


def _find_connected_components(join: _SimilarityJoin) -> DataFrame:
    """Return ``node`` and ``component`` for each node connected to a node with a smaller id."""
    # Replicate each block's first node to all its chunks, which is usually enough to connect a cluster across them.
    target_chunks = F.expr("if(node = first, sequence(0, chunks - 1), array(chunk))")
    edges = join.links(
        _assign_diagonal_tiles(
            join.seats.withColumn("chunk", F.explode(target_chunks))
        ),
        spanning=True,
    )
    components = connected_components(edges, "node", "other")

    split_blocks = join.seats.where("chunks > 1").join(components, "node", "left")
    split_blocks = materialize(
        split_blocks.withColumn("group", F.coalesce("component", "node")).drop(
            "component"
        )
    )
    group_sizes = split_blocks.groupBy("block", "group").count()
    multi_group_blocks = group_sizes.groupBy("block").agg(
        F.max_by("group", "count").alias("main"), F.count("*").alias("groups")
    )
    multi_group_blocks = materialize_for_join(multi_group_blocks.where("groups > 1"))
    if multi_group_blocks.isEmpty():
        return components
    assignments = split_blocks.join(multi_group_blocks, "block").withColumn(
        "unsettled", F.col("group") != F.col("main")
    )
    cross_chunk_edges = join.links(_visits(assignments), spanning=True).drop("shared")
    return (
        components
        if cross_chunk_edges.isEmpty()
        else connected_components(cross_chunk_edges.union(components), "node", "other")
    )


def _compute_similarity_groups(
    docs: DataFrame, width: int, percent: int, chunk_sets: int
) -> DataFrame:
    def compute_groups() -> DataFrame:
        join = _SimilarityJoin(docs, width, percent, chunk_sets)
        nodes = join.nodes.join(_find_connected_components(join), "node", "left")
        digest_groups = nodes.select(
            "digest", F.coalesce("component", "node").alias("group")
        )
        members = join.members.join(digest_groups, "digest", "left").select(
            "key", "size", "group"
        )
        members = materialize(
            members.withColumn("row", F.monotonically_increasing_id())
        )
        representative = F.min(F.struct(F.isnull("key.doc_id"), "key", "row")).alias(
            "first"
        )
        groups = (
            members.where("size > 0")
            .groupBy("group")
            .agg(representative, F.count("*").alias("rows"))
            .where("rows > 1")
        )
        return members.join(materialize_for_join(groups), "group", "left").selectExpr(
            "key",
            "key.doc_id",
            "size AS n_shingles",
            "if(rows IS NULL, key.doc_id, first.key.doc_id) AS component_id",
            "coalesce(rows, 1) AS component_size",
            "rows IS NULL OR row = first.row AS kept",
        )

    return materialize_result(docs.sparkSession, compute_groups)


def find_similar_groups(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    chunk_sets: int = SETS_PER_CHUNK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``component_size`` and ``kept`` for each input row.

    Texts are split into words on ASCII whitespace, with A to Z lowercased. Two documents share an edge if their
    sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``. Each connected component is
    identified by its smallest ``doc_id``, and that row is kept. ``chunk_sets`` only affects task size.

    A text shorter than ``width`` words is one shingle, and long texts are shingled in full. Null, empty and blank
    texts have no shingles and match nothing. A component's id is null only if all its ids are null. Repeated
    rows are counted separately, and one row per component is kept. Empty input returns an empty result. Other
    columns are ignored, regardless of name.
    """
    return _compute_similarity_groups(docs, width, percent, chunk_sets).drop("key")


def drop_near_duplicates(
    docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Return the rows kept by :func:`find_similar_groups`, with all columns. Rows with the same id and text are kept once."""
    return filter_kept_rows(
        docs, _compute_similarity_groups(docs, width, percent, SETS_PER_CHUNK)
    )


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    chunk_sets: int = SETS_PER_CHUNK,
) -> tuple[DataFrame, DataFrame]:
    """Find all similarity edges, as defined in :func:`find_similar_groups`, without expanding duplicates into pairs.

    Documents with identical shingle sets form an equivalence class, identified by its smallest id. Returns the
    ``class_id`` of each ``doc_id`` that has shingles, and the edges between classes: ``class_id``, ``other_id``
    and ``jaccard``.
    """
    join = _SimilarityJoin(docs, width, percent, chunk_sets)
    split_blocks = join.seats.where("chunks > 1").withColumns(
        {"group": F.col("node"), "unsettled": F.lit(True)}
    )
    cross_chunk_tiles = _visits(split_blocks).where("chunk < guests").drop("unsettled")
    edges = join.links(
        _assign_diagonal_tiles(join.seats).unionByName(cross_chunk_tiles),
        spanning=False,
    )
    classes = join.nodes.select("node", "doc_id", "size")
    distinct_edges = edges.selectExpr(
        "least(node, other) AS node", "greatest(node, other) AS other", "shared"
    ).distinct()
    class_edges = distinct_edges.join(classes, "node").join(
        classes.toDF("other", "other_id", "other_size"), "other"
    )
    pairs = class_edges.selectExpr(
        "if(other_id < doc_id, other_id, doc_id) AS class_id",
        "if(other_id < doc_id, doc_id, other_id) AS other_id",
        "shared / (size + other_size - shared) AS jaccard",
    )
    membership = join.members.join(
        join.nodes.selectExpr("digest", "doc_id AS class_id"), "digest"
    )
    return membership.select("key.doc_id", "class_id"), pairs


def ngram_jaccard_join(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of at least 0.8."""
    return find_similar_groups(read_documents(spark, input_dir))
