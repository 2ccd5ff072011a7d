"""Count tokens per document, without truncation."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.tables import read_documents
from fieldops.llm.tasks import map_column
from fieldops.llm.tokenizing import (
    CONTEXT_TOKENS,
    WORD_TOKENIZER,
    TokenizerFile,
    worker_encoder,
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str = WORD_TOKENIZER, limit: int = CONTEXT_TOKENS
) -> DataFrame:
    """Add ``n_bytes``, ``n_tokens`` and ``over_limit`` for each row's ``text``. Requires no shuffle.

    Texts are encoded in batches of similar byte size, and only the token counts are returned to the JVM. Long
    texts are split at word boundaries, which does not change the count; a text with no boundary is encoded whole.

    Null and empty texts count as 0. Duplicate rows are each counted, and empty input gives empty output.
    Other columns pass through unchanged, including nulls; existing columns with the output names are overwritten.
    """
    file = TokenizerFile.read(tokenizer_path)
    n_tokens = map_column(
        docs.sparkSession,
        lambda texts: pa.array(worker_encoder(file).lengths(texts)),
        "text",
        "long",
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens}).withColumn(
        "over_limit", F.col("n_tokens") > limit
    )


def token_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count every document's bytes and tokens, and flag those that exceed the context length."""
    return count_tokens(read_documents(spark, input_dir)).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit"
    )
