"""Build packed training sequences from raw documents: filter, deduplicate, mix and pack.

Each stage consumes the full output of the previous stage. Results are materialized to Parquet and read back,
so losing an executor recomputes at most part of one stage.
"""

import functools

from pyspark.sql import DataFrame, SparkSession

from fieldops.llm.exact_dedup import drop_exact_duplicates
from fieldops.llm.examples import held_out
from fieldops.llm.jaccard import drop_near_duplicates
from fieldops.llm.mixing import mix_documents
from fieldops.llm.packing import build_packing_manifest
from fieldops.llm.quality import drop_low_quality, fit_quality
from fieldops.llm.rows import stored_order
from fieldops.llm.tables import read_documents, read_labels
from fieldops.scratch import materialize_result


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the input folder's labelled documents and drop the documents it rejects."""
    model = fit_quality(
        read_documents(spark, sf_dir), read_labels(spark, sf_dir).where(~held_out())
    )
    return drop_low_quality(docs, model)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (shingle Jaccard similarity >= 0.8), keeping the lowest id per connected component."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample overrepresented sources to their target weights and interleave all sources evenly."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into context-length sequences, numbered in mixture order."""
    return build_packing_manifest(docs, order=stored_order())


PIPELINE_STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_copies),
    ("ngram_jaccard_join", remove_near_copies),
    ("source_mixing", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in an input folder and return the packing manifest."""
    docs = read_documents(spark, sf_dir)
    for _, stage in PIPELINE_STAGES:
        docs = materialize_result(spark, functools.partial(stage, spark, docs, sf_dir))
    return docs
