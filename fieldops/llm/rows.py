"""Helpers for applying keep/drop decisions, computed on narrow tables, to the full document rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.scratch import materialize_for_join

ROW_KEY_TYPE = "struct<doc_id: bigint, variant: bigint>"


def row_key() -> Column:
    """Build a document's join key: its nullable id, plus a hash to distinguish different texts with the same id."""
    return F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        F.xxhash64("text").alias("variant"),
    ).alias("key")


def row_struct() -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return F.struct("*").alias("row")


def stored_order() -> Column:
    """Return a sort key for a single table's write order. Scan order differs because large files are read first."""
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    # Part numbers can exceed their zero-padded width, so sort by name length first.
    return F.struct(
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )


def filter_kept_rows(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Filter documents using each row's ``key`` and ``kept`` flag, deduplicating to at most one row per key.

    Only keys with rows to drop are joined, which avoids shuffling the texts when there are few such keys.
    """
    key_stats_df = decisions.groupBy("key").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_keys_df = materialize_for_join(
        key_stats_df.where("NOT kept OR rows > 1").select("key", "kept")
    )
    keyed_df = docs.select(row_key(), row_struct())
    result_df = keyed_df.join(affected_keys_df, "key", "left_anti").select("row")
    if not affected_keys_df.where("kept").isEmpty():
        duplicates_df = keyed_df.join(
            affected_keys_df.where("kept"), "key", "left_semi"
        )
        deduplicated_df = duplicates_df.groupBy("key").agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
        result_df = result_df.union(deduplicated_df.select("row"))
    return result_df.select("row.*")
