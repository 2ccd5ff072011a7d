"""Schemas and readers for the corpus jobs' input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldops.sources.tables import input_path, read_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def _read_input_table(
    spark: SparkSession, input_dir: str, table_name: str, schema: str
) -> DataFrame:
    return read_table(
        spark, input_path(input_dir, table_name), StructType.fromDDL(schema)
    )


def read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return _read_input_table(spark, input_dir, "documents", DOCUMENTS_SCHEMA)


def read_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    return _read_input_table(spark, input_dir, "labels", LABELS_SCHEMA)


def read_conversations(spark: SparkSession, input_dir: str) -> DataFrame:
    return _read_input_table(spark, input_dir, "conversations", CONVERSATIONS_SCHEMA)


def read_embeddings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read ``vec_id`` and ``embedding``, preserving the stored precision of the vector components."""
    return spark.read.parquet(input_path(input_dir, "embeddings")).select(
        "vec_id", "embedding"
    )
