"""Sampling of labelled documents for classifier training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.llm.arrays import to_list_array
from fieldops.llm.tasks import map_column
from fieldops.llm.words import (
    odd_multipliers,
    slice_by_bytes,
    compute_shingle_sets,
    split_words,
)
from fieldops.operators.sampling import SEED
from fieldops.scratch import materialize

MAX_EXAMPLES = 30_000
NUM_FOLDS = 5
_NUM_LSH_BANDS = 4


def held_out() -> Column:
    """Flag the holdout set: the third of the documents excluded from training and used for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")


def _compute_lsh_bands(texts: pa.Array) -> pa.Array:
    """Compute each text's LSH band hashes, with two MinHash values per band. Near-duplicates very likely share a band."""
    multipliers = odd_multipliers(2 * _NUM_LSH_BANDS)[:, None]
    minhashes = [
        (multipliers * shingles).min(axis=1, initial=np.iinfo(np.uint64).max)
        for batch_slice in slice_by_bytes(texts)
        for shingles in compute_shingle_sets(split_words(texts[batch_slice]))
    ]
    return to_list_array(
        np.reshape(minhashes, (-1, 2)).sum(axis=1).view(np.int64),
        np.arange(len(texts) + 1) * _NUM_LSH_BANDS,
    )


def sample_labelled_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Return ``doc_id``, ``text``, ``label`` and ``draw`` (a hash of the text) for up to ``max_examples`` documents.

    Takes a seeded sample of the documents labelled 0 or 1, ignoring null ids and other labels. Duplicate ids
    are reduced to their maximum label and minimum text. Exact and near-duplicates are removed within each
    label, so that a heavily duplicated page cannot dominate its class.
    """
    valid_labels = labels.where(
        F.col(label_col).isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(label_col).cast("int").alias("label")
    )
    sample = F.broadcast(
        doc_labels.orderBy(F.xxhash64(F.lit(SEED), "doc_id")).limit(max_examples)
    )
    texts = (
        docs.select("doc_id", "text")
        .join(sample, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text"))
    )
    signature_cols = {
        "bands": map_column(
            docs.sparkSession, _compute_lsh_bands, "text", "array<bigint>"
        ),
        "draw": F.xxhash64("text"),
    }
    examples = materialize(
        texts.toDF("doc_id", "label", "text").withColumns(signature_cols)
    )

    exploded_bands = examples.select(
        "label", F.struct("draw", "doc_id").alias("example"), F.posexplode("bands")
    )
    bucket_representatives = exploded_bands.groupBy("label", "pos", "col").agg(
        F.min("example")["doc_id"].alias("doc_id")
    )
    deduplicated_ids = (
        bucket_representatives.groupBy("doc_id")
        .count()
        .where(F.col("count") == _NUM_LSH_BANDS)
    )
    return examples.join(F.broadcast(deduplicated_ids), "doc_id", "left_semi").drop(
        "bands"
    )


def collect_examples(features: DataFrame) -> pa.Table:
    """Collect the bounded sample's features to the driver, sorted by text hash and label for a deterministic order."""
    return features.toArrow().sort_by([("draw", "ascending"), ("label", "ascending")])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
