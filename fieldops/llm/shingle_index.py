"""Group a corpus's shingle sets into candidate blocks, such that every similar pair shares a block.

1. Deduplicate: documents with identical sets become one node.
2. Prefilter: a set with too many exclusive shingles (found in no other set) cannot be similar to any other.
   This applies to most documents, and a third of the hash space is enough to rule out nearly all of those;
   the rest continue to the next step.
3. Prefix filter: count shingle frequencies across the remaining sets. Two similar sets must share one of
   their rarest shingles, so each set joins one block per shingle in that prefix. The block id is the minimum
   node id containing the shingle, so the many shingles of a near-duplicate cluster map to the same block.

Shingles are deduplicated and then shuffled as one array per hash range. This limits skew: a passage shared
by a third of all documents adds only one entry per batch to each range.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    run_offsets,
    to_list_array,
)
from fieldops.llm.rows import ROW_KEY_TYPE, row_key
from fieldops.llm.tasks import Batches, map_batches, map_column
from fieldops.llm.words import (
    rebatch_by_bytes,
    slice_by_bytes,
    compute_shingle_sets,
    split_words,
)
from fieldops.scratch import materialize, materialize_for_join

# Approximate number of shingles a task holds in memory at once.
SHINGLES_PER_GROUP = 1_000_000

_HASH_SPACE = 1 << 64
_SHARED_FINGERPRINT = 0


class Similarity(NamedTuple):
    """Jaccard threshold: sets of ``width``-word shingles are similar if 100 * intersection >= ``percent`` * union."""

    width: int
    percent: int

    @property
    def sieve_limit(self) -> int:
        """Upper hash bound for the prefilter. It covers a larger fraction of shingles than a similar set may lack."""
        return min(_HASH_SPACE * (112 - self.percent) // 100, _HASH_SPACE - 1)

    def sets(self, texts: pa.Array) -> list[np.ndarray]:
        return compute_shingle_sets(split_words(pc.ascii_lower(texts)), self.width)


def _choose_group_count(spark: SparkSession, shingles: int) -> int:
    """Choose enough groups to bound group size and balance the shuffle partitions, while avoiding tiny groups."""
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        -(-shingles // SHINGLES_PER_GROUP),
        min(4 * num_partitions, shingles // 10_000),
        2,
    )


def _split_hash_ranges(
    shingles: np.ndarray, max_hash: int, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split sorted hashes up to ``max_hash`` into equal ranges; return the non-empty buckets and their offsets."""
    buckets = (shingles // np.uint64(max_hash // num_buckets + 1)).astype(np.int64)
    offsets = run_offsets(buckets)
    return buckets[offsets[:-1]], offsets


def _compute_fingerprint(shingles: np.ndarray) -> int:
    """Hash a shingle set to a fingerprint. It is always positive, so it never equals ``_SHARED_FINGERPRINT``."""
    return xxhash.xxh3_64_intdigest(shingles) >> 1 | 1


def _find_shingle_owners(
    shingles: np.ndarray, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and each one's fingerprint, or ``_SHARED_FINGERPRINT`` if it has several."""
    order = np.argsort(shingles)
    shingles = shingles[order]
    fingerprints = fingerprints[order]
    starts = run_offsets(shingles)[:-1]
    mins = np.minimum.reduceat(fingerprints, starts)
    maxes = np.maximum.reduceat(fingerprints, starts)
    return shingles[starts], np.where(mins == maxes, mins, _SHARED_FINGERPRINT)


def compute_set_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each row's ``key`` with the ``size``, 128-bit ``digest`` and fingerprint (``mark``) of its shingle set."""

    def compute_signatures(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            sets = similarity.sets(batch["text"])
            columns = [
                list(map(func, sets))
                for func in (len, xxhash.xxh3_128_digest, _compute_fingerprint)
            ]
            yield pa.record_batch(
                [batch["key"], *columns], ["key", "size", "digest", "mark"]
            )

    schema = f"key {ROW_KEY_TYPE}, size bigint, digest binary, mark bigint"
    return materialize(
        map_batches(docs.select(row_key(), "text"), compute_signatures, schema)
    )


def build_set_nodes(signatures: DataFrame) -> DataFrame:
    """Assign a ``node`` id to each distinct non-empty shingle set, with the ``key`` of a representative row."""
    by_signature = signatures.where("size > 0").groupBy("digest", "size", "mark")
    distinct_sets_df = by_signature.agg(
        F.min("key").alias("key"), F.min("key.doc_id").alias("doc_id")
    )
    return materialize(
        distinct_sets_df.withColumn("node", F.monotonically_increasing_id())
    )


def _filter_candidate_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop nodes known to have too many exclusive shingles to reach the similarity threshold."""
    hash_limit = similarity.sieve_limit
    num_buckets = _choose_group_count(
        docs.sparkSession,
        (nodes.agg(F.sum("size")).first()[0] or 0) * hash_limit // _HASH_SPACE,
    )

    def emit_postings(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            sets = similarity.sets(batch["text"])
            sampled_sets = [
                shingles[: shingles.searchsorted(np.uint64(hash_limit))]
                for shingles in sets
            ]
            fingerprints = np.repeat(
                list(map(_compute_fingerprint, sets)), list(map(len, sampled_sets))
            )
            shingles, fingerprints = _find_shingle_owners(
                np.concatenate(sampled_sets), fingerprints
            )
            buckets, offsets = _split_hash_ranges(shingles, hash_limit, num_buckets)
            # Sort by fingerprint within each bucket to improve shuffle compression.
            order = np.lexsort((fingerprints, offsets_to_row_indices(offsets)))
            arrays = (
                to_list_array(values[order].view(np.int64), offsets)
                for values in (shingles, fingerprints)
            )
            yield pa.record_batch([buckets, *arrays], ["bucket", "shingles", "marks"])

    def count_exclusive_shingles(postings: pa.Table) -> pa.Table:
        _, owners = _find_shingle_owners(
            from_list_array(postings["shingles"])[0],
            from_list_array(postings["marks"])[0],
        )
        return pa.table(
            list(np.unique(owners[owners != _SHARED_FINGERPRINT], return_counts=True)),
            ["mark", "own"],
        )

    postings_df = map_batches(
        docs.select("text"),
        emit_postings,
        "bucket bigint, shingles array<bigint>, marks array<bigint>",
    )
    counts_df = postings_df.groupBy("bucket").applyInArrow(
        count_exclusive_shingles, "mark bigint, own bigint"
    )
    node_counts_df = nodes.join(
        counts_df.groupBy("mark").agg(F.sum("own").alias("own")), "mark", "left"
    )
    # A fingerprint collision makes the count unreliable, so keep those nodes as candidates.
    has_collision = F.count("*").over(Window.partitionBy("mark")) > 1
    is_candidate = (
        F.expr(f"100 * (size - coalesce(own, 0)) >= {similarity.percent} * size")
        | has_collision
    )
    return (
        node_counts_df.withColumn("possible", is_candidate)
        .where("possible")
        .select("key", "node", "size")
    )


def _compute_node_shingles(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node``, ``size`` and ``shingles``. Recomputing these few sets is cheaper than storing every set."""

    def shingle_texts(texts: pa.Array) -> Iterator[pa.Array]:
        for chunk in slice_by_bytes(texts):
            sets = similarity.sets(texts[chunk])
            yield to_list_array(
                np.concatenate(sets).view(np.int64),
                lengths_to_offsets(list(map(len, sets))),
            )

    shingles = map_column(
        docs.sparkSession,
        lambda texts: pa.concat_arrays(shingle_texts(texts)),
        "text",
        "array<bigint>",
    )
    texts_df = (
        docs.select(row_key(), "text")
        .join(materialize_for_join(nodes), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    return materialize(texts_df.select("node", "size", shingles.alias("shingles")))


def _build_prefix_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Return ``block``, ``node``, ``size`` and an ``anchors`` flag. A pair's smaller set must anchor their block."""
    num_groups = _choose_group_count(
        sets.sparkSession, sets.agg(F.sum("size")).first()[0] or 0
    )

    def aggregate_shingles(
        shingles: np.ndarray, counts: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        distinct, inverse = np.unique(shingles.view(np.uint64), return_inverse=True)
        min_nodes = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(min_nodes, inverse, nodes)
        return (
            distinct,
            np.bincount(inverse, counts).astype(np.int64),
            min_nodes,
            inverse,
        )

    def compute_partial_counts(group: pa.Table) -> pa.Table:
        shingles, offsets = from_list_array(group["shingles"])
        *columns, _ = aggregate_shingles(
            shingles,
            np.ones(len(shingles)),
            np.asarray(group["node"])[offsets_to_row_indices(offsets)],
        )
        buckets, offsets = _split_hash_ranges(columns[0], _HASH_SPACE - 1, num_groups)
        arrays = (to_list_array(values.view(np.int64), offsets) for values in columns)
        names = ["pack", "bucket", "shingles", "counts", "lowest"]
        return pa.table(
            [pa.repeat(group["pack"][0], len(buckets)), buckets, *arrays], names
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        """Return global totals in each group's input order, so the shingles need not be shuffled back."""
        shingles, offsets = from_list_array(partials["shingles"])
        _, *columns, inverse = aggregate_shingles(
            shingles,
            from_list_array(partials["counts"])[0],
            from_list_array(partials["lowest"])[0],
        )
        arrays = (to_list_array(values[inverse], offsets) for values in columns)
        return pa.table(
            [partials["pack"], partials["bucket"], *arrays],
            ["asker", "bucket", "counts", "lowest"],
        )

    def assign_blocks(group: pa.Table, totals: pa.Table) -> pa.Table:
        shingles, offsets = from_list_array(group["shingles"])
        inverse = np.unique(shingles.view(np.uint64), return_inverse=True)[1]
        counts, min_nodes = (
            from_list_array(totals.sort_by("bucket")[name])[0][inverse]
            for name in ("counts", "lowest")
        )
        rows = []
        for node, (start, end) in zip(
            group["node"].to_pylist(), itertools.pairwise(offsets.tolist()), strict=True
        ):
            size, rarest_first = end - start, start + np.argsort(
                counts[start:end], kind="stable"
            )
            probe_prefix = rarest_first[: size * (100 - percent) // 100 + 1]
            index_prefix = rarest_first[: size * (100 - percent) // (100 + percent) + 1]
            blocks, anchor_blocks = (
                set(min_nodes[prefix[counts[prefix] > 1]].tolist())
                for prefix in (probe_prefix, index_prefix)
            )
            rows += [(block, node, size, block in anchor_blocks) for block in blocks]
        return pa.table(
            list(np.array(rows, np.int64).reshape(-1, 4).T),
            ["block", "node", "size", "anchors"],
        )

    stats_schema = "counts array<bigint>, lowest array<bigint>"
    grouped_sets = sets.withColumn(
        "pack", F.pmod(F.xxhash64("node"), F.lit(num_groups))
    ).groupBy("pack")
    partials_df = grouped_sets.applyInArrow(
        compute_partial_counts,
        f"pack bigint, bucket bigint, shingles array<bigint>, {stats_schema}",
    )
    grouped_totals = (
        partials_df.groupBy("bucket")
        .applyInArrow(merge_counts, f"asker bigint, bucket bigint, {stats_schema}")
        .groupBy("asker")
    )
    return materialize(
        grouped_sets.cogroup(grouped_totals).applyInArrow(
            assign_blocks, "block long, node long, size long, anchors long"
        )
    )


def build_candidate_blocks(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return the shingle sets and block assignments of the near-duplicate candidate nodes."""
    sets_df = _compute_node_shingles(
        docs, _filter_candidate_nodes(docs, nodes, similarity), similarity
    )
    return sets_df, _build_prefix_blocks(sets_df, similarity.percent)
