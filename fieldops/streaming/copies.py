"""Skew-resistant streaming deduplication.

Streaming ``dropDuplicates`` shuffles every row by key, so a heavily duplicated key would bottleneck
a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

IS_FIRST_COLUMN = "_is_first"
SALT_BUCKETS = 1024


def aggregate_with_first_seen(
    df: DataFrame, key_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` per key, with ``_is_first`` true in the batch where the key first appears.

    Partial aggregation collapses duplicates in each task before the shuffle. In a stream, ``current_timestamp``
    is the micro-batch timestamp, which is stable across retries; it is used only to identify the batch.
    """
    is_first_batch = F.min("_batch_time") == F.max("_batch_time")
    timestamped_df = df.withColumn("_batch_time", F.current_timestamp())
    return timestamped_df.groupBy(*key_cols).agg(
        is_first_batch.alias(IS_FIRST_COLUMN), *aggregates
    )


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update output mode."""
    return (
        aggregate_with_first_seen(df, df.columns)
        .where(IS_FIRST_COLUMN)
        .drop(IS_FIRST_COLUMN)
    )


def deduplicate_stream_by_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, for rows too large to keep in the state store.

    Rows are salted by file path and row index, deduplicated within each salt bucket, then across buckets.
    ``df`` must be read directly from Parquet so that ``_metadata`` is available.
    """
    salt = F.pmod(
        F.xxhash64("_metadata.file_path", "_metadata.row_index"), F.lit(SALT_BUCKETS)
    )
    return (
        df.withColumn("_lane", salt)
        .dropDuplicates([*key_cols, "_lane"])
        .drop("_lane")
        .dropDuplicates(list(key_cols))
    )
