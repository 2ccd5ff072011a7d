"""Pack tokenized documents into fixed-capacity sequences, splitting only documents that exceed the capacity.

The plan is built from the histogram of piece lengths, which has at most ``capacity`` rows regardless of
corpus size. Each piece's placement is then derived from its rank by length, so packing is global and
no space is wasted at partition boundaries.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.errors import SetupError
from fieldops.llm.arrays import lengths_to_offsets, offsets_to_row_indices
from fieldops.llm.packing_plan import Placement, plan_packing
from fieldops.llm.rows import row_struct
from fieldops.llm.tables import read_documents
from fieldops.llm.tasks import Batches, map_batches
from fieldops.llm.tokenizing import (
    CONTEXT_TOKENS,
    WORD_TOKENIZER,
    TokenizerFile,
    worker_encoder,
)
from fieldops.llm.words import rebatch_by_bytes
from fieldops.operators.ordering import add_row_index
from fieldops.scratch import collect_bounded, materialize, materialize_for_join

ID_TYPE = np.dtype("<u4")
END_ID = 0
LARGE_SHARE = 0.25
SIZE_GROUPS = 200


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str = WORD_TOKENIZER,
    capacity: int = CONTEXT_TOKENS,
    end_id: int = END_ID,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split into pieces of ``capacity`` tokens; the last may be shorter.

    Each row has ``doc_id``, the ``carried`` pass-through columns, ``piece`` (0-based), ``start``, ``length``, and
    ``ids`` as little-endian uint32 values. Null or empty text produces only ``end_id``. Rows with a null or
    duplicate id are processed normally, empty input produces no pieces, and other columns are ignored.
    """
    if capacity < 1:
        raise SetupError("capacity must be positive")
    tokenizer_file = TokenizerFile.read(tokenizer)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches):
            ids, offsets = worker_encoder(tokenizer_file).ids(batch["text"])
            ids = np.insert(ids, offsets[1:], end_id).astype(ID_TYPE)
            offsets = offsets + np.arange(len(offsets))
            piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_indices = offsets_to_row_indices(piece_offsets)
            piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            buffers = [None, pa.py_buffer(bounds * ID_TYPE.itemsize), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(doc_indices)
                        for name in batch.drop_columns("text").schema.names
                    },
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": pa.Array.from_buffers(
                        pa.large_binary(), len(doc_indices), buffers
                    ).cast(pa.binary()),
                }
            )

    texts = docs.select(F.col("doc_id").cast("bigint"), *carried, "text")
    passthrough_schema = texts.drop("text").schema.toNullable().toDDL()
    return map_batches(
        texts,
        tokenize_and_split,
        f"{passthrough_schema}, piece int, start bigint, length bigint, ids binary",
    )


def place_pieces(
    pieces: DataFrame,
    capacity: int = CONTEXT_TOKENS,
    large_share: float = LARGE_SHARE,
    num_groups: int = SIZE_GROUPS,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Pieces longer than ``large_share`` of the capacity are rounded to ``num_groups`` sizes and packed optimally;
    the rest are packed best-fit decreasing. Sequences are numbered from 0 and filled contiguously from offset 0.

    Ties in length are broken by a hash of id and piece, so the result does not depend on partitioning.
    Duplicate rows are placed separately, and empty input produces empty output. Other columns pass through,
    including nulls, but existing ``sequence_id`` and ``offset`` columns are replaced. Both are null for rows
    whose length is null or outside the range 1 to ``capacity``.
    """
    spark = pieces.sparkSession
    if capacity < 1 or num_groups < 1 or not 0 < large_share < 1:
        raise SetupError(
            "capacity and groups must be positive, and large_share must lie between 0 and 1"
        )
    valid_length = F.when(
        F.col("length").between(1, capacity), F.col("length").cast("bigint")
    ).alias("length")
    row_id = F.monotonically_increasing_id().alias("serial")
    staged_pieces = materialize(
        pieces.drop("sequence_id", "offset").select(valid_length, row_id, row_struct())
    )
    histogram = dict(
        collect_bounded(
            staged_pieces.groupBy("length").count().dropna(), capacity, "piece lengths"
        )
    )

    placements = np.array(
        plan_packing(histogram, capacity, large_share, num_groups), np.int64
    )
    columns = list(placements.reshape(-1, len(Placement._fields)).T)
    plan = materialize_for_join(
        spark.createDataFrame(pa.table(columns, Placement._fields))
    ).withColumnRenamed("length", "size")
    sort_keys = [
        F.asc_nulls_last("length"),
        F.xxhash64("row.doc_id", "row.piece"),
        "row.doc_id",
        "row.piece",
        "serial",
    ]
    join_condition = F.expr(
        "length = size AND rank >= first_rank AND rank < first_rank + count"
    )
    return (
        add_row_index(staged_pieces, sort_keys, "rank")
        .join(plan, join_condition, "left")
        .selectExpr(
            "row.*",
            "first_sequence + (rank - first_rank) div per_sequence AS sequence_id",
            "offset + (rank - first_rank) % per_sequence * size AS offset",
        )
    )


def _renumber_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Renumber sequences by the ``position`` of their first piece."""
    placed_pieces = materialize(placed_pieces)
    first_pieces = placed_pieces.where("offset = 0").select(
        "position", "doc_id", "piece", "sequence_id"
    )
    id_mapping = materialize_for_join(
        add_row_index(first_pieces, first_pieces.columns, "number").select(
            "sequence_id", "number"
        )
    )
    renumbered = placed_pieces.join(id_mapping, "sequence_id").withColumn(
        "sequence_id", F.col("number")
    )
    return renumbered.select(placed_pieces.drop("position").columns)


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Aggregate placed pieces into one row per sequence, with ``length``, ``ids``, and per-piece ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    sequences = placed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces
    )
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    ).alias("ids")
    return sequences.select(
        "sequence_id",
        "length",
        ids,
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def build_packing_manifest(
    docs: DataFrame,
    tokenizer: str = WORD_TOKENIZER,
    capacity: int = CONTEXT_TOKENS,
    order: Column | None = None,
) -> DataFrame:
    """Return the placement of each piece from :func:`tokenize_into_pieces`.

    Token ids are replaced with a checksum to avoid shuffling them.

    Sequences with similar piece lengths get adjacent ids, so a source of long documents ends up in one contiguous
    range. If a document ``order`` is given, the same sequences are instead numbered in the order of their first
    pieces, with nulls first and ties broken by id and piece. Their remaining pieces can come from any document.
    """
    pieces = tokenize_into_pieces(
        docs,
        tokenizer,
        capacity,
        carried=[] if order is None else [order.alias("position")],
    )
    placed_pieces = place_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
    return placed_pieces if order is None else _renumber_sequences(placed_pieces)


def best_fit_packing(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all documents into as few context-length sequences as possible and return each piece's placement."""
    return build_packing_manifest(read_documents(spark, input_dir))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the same packing as :func:`best_fit_packing` as training-ready token ids, one row per sequence."""
    return assemble_sequences(
        place_pieces(tokenize_into_pieces(read_documents(spark, input_dir)))
    )
