"""Exact deduplication by most-significant-digit radix partitioning. Compares raw bytes, never hashes.

All documents start in one group. Each pass splits the groups by the next digit, a contiguous byte range.
Singleton groups are pruned, and a group is finalized once its texts are fully consumed. Digit width grows
eightfold per pass, so the longest text needs nine passes and most documents are resolved in the first.
Each digit is stored in a separate column, so a pass reads only the one it needs.
"""

import functools
import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.llm.rows import filter_kept_rows, row_key
from fieldops.llm.tables import read_documents
from fieldops.scratch import materialize, materialize_result, materialize_for_join

WHITE_SPACE = "\t\x0b\x0c\r\n "
# Together these widths cover 2 GiB, Spark's maximum string size.
RADIX_DIGIT_BYTES = (*(128 * 8**level for level in range(8)), 2**31 - 1)

DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW preferred AS (PARTITION BY content ORDER BY code_points DESC, doc_id)
"""


def _split_radix_digits(docs: DataFrame, extra_cols: Sequence[Column]) -> DataFrame:
    """Materialize the documents with a unique ``row`` id and their content split into radix digit columns."""
    text = F.coalesce("text", F.lit(""))
    content = functools.reduce(
        lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text
    )
    starts = itertools.accumulate(RADIX_DIGIT_BYTES[:-1], initial=1)
    digit_cols = [
        F.substring("content", start, min(width, RADIX_DIGIT_BYTES[-1] - start)).alias(
            f"digit_{level}"
        )
        for level, (start, width) in enumerate(
            zip(starts, RADIX_DIGIT_BYTES, strict=True)
        )
    ]
    normalized_docs = docs.select(
        "doc_id", "text", content.cast("binary").alias("content")
    )
    row_id = F.monotonically_increasing_id().alias("row")
    return materialize(
        normalized_docs.select(
            row_id,
            "doc_id",
            F.length(text).alias("code_points"),
            *extra_cols,
            *digit_cols,
        )
    )


def _group_identical_rows(digits: DataFrame) -> DataFrame:
    """Return ``row`` and ``group`` (the group's minimum row id) for each row that has a duplicate."""
    candidates = digits.withColumn("group", F.lit(0).cast("bigint"))
    resolved_dfs = []
    for level, width in enumerate(RADIX_DIGIT_BYTES):
        keyed_rows = candidates.select(
            "row", "group", F.col(f"digit_{level}").alias("digit")
        )
        buckets = keyed_rows.groupBy("group", "digit").agg(
            F.min("row").alias("branch"), F.count("*").alias("rows")
        )
        # Avoid a broadcast join: digits can be far larger in memory than on disk. Spark splits skewed partitions.
        dup_buckets = materialize(buckets.where("rows > 1")).hint("merge")
        at_end = (F.length("digit") < width).alias("ended")
        regrouped = materialize_for_join(
            keyed_rows.join(dup_buckets, ["group", "digit"]).select(
                "row", F.col("branch").alias("group"), at_end
            )
        )
        resolved_dfs.append(regrouped.where("ended").drop("ended"))
        unresolved_rows = regrouped.where("NOT ended").drop("ended")
        if unresolved_rows.isEmpty():
            break
        candidates = digits.join(unresolved_rows, "row")
    return functools.reduce(DataFrame.union, resolved_dfs)


def find_duplicate_groups(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``extra_cols`` for each input row.

    Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps the text with
    the most code points, breaking ties by smallest id. ``extra_cols`` are named expressions over ``doc_id``,
    ``text`` and ``content`` (the bytes being compared).

    Null, empty and blank texts are duplicates of each other, and texts of any length are compared in full.
    Null ids sort last in ties. Repeated rows are counted separately, and exactly one row per group is kept.
    Empty input returns an empty result. Other columns are ignored, regardless of name.
    """

    def compute_groups() -> DataFrame:
        digits = _split_radix_digits(docs, extra_cols)
        rows = digits.drop(
            *(f"digit_{level}" for level in range(len(RADIX_DIGIT_BYTES)))
        )
        members = materialize(
            rows.join(_group_identical_rows(digits), "row", "left").withColumn(
                "group", F.coalesce("group", "row")
            )
        )
        sort_key = F.struct(-F.col("code_points"), F.isnull("doc_id"), "doc_id", "row")
        groups = members.groupBy("group").agg(
            F.min(sort_key).alias("best"), F.count("*").alias("size")
        )
        is_singleton = F.isnull("size")
        return members.join(
            materialize_for_join(groups.where("size > 1")), "group", "left"
        ).select(
            "doc_id",
            F.when(is_singleton, F.col("doc_id"))
            .otherwise(F.col("best.doc_id"))
            .alias("keep_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            (is_singleton | (F.col("row") == F.col("best.row"))).alias("kept"),
            *rows.drop("row", "doc_id", "code_points").columns,
        )

    return materialize_result(docs.sparkSession, compute_groups)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`find_duplicate_groups`, with all their original columns."""
    return filter_kept_rows(docs, find_duplicate_groups(docs, row_key()))


def exact_dedup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace, and identify the one to keep from each group."""
    return find_duplicate_groups(
        read_documents(spark, input_dir), F.sha2("content", 256).alias("text_sha256")
    )
