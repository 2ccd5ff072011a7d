"""Interval overlap detection within groups, without a pairwise self-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldops.operators.joins import null_safe_join
from fieldops.scratch import materialize, materialize_for_join


def max_preceding_end(
    df: DataFrame, keys: Sequence[str], start_col: str, end_col: str, output: str
) -> DataFrame:
    """Return each distinct interval with the maximum end of the preceding intervals in its group.

    Intervals are ordered by start, then end. They are range-partitioned into equal-sized blocks, so
    a skewed group spans many blocks. Each block is scanned independently and combined with the
    maximum end of the preceding blocks. Block ids are materialized before use because range
    boundaries are sampled and can change between evaluations.
    """
    sort_cols = [*keys, start_col, end_col]
    intervals = df.select(*sort_cols).distinct()
    partitioned_df = materialize(
        intervals.repartitionByRange(*sort_cols).withColumn(
            "block", F.spark_partition_id()
        )
    )

    preceding_frame = (Window.unboundedPreceding, -1)
    cross_block_window = (
        Window.partitionBy(*keys).orderBy("block").rowsBetween(*preceding_frame)
    )
    in_block_window = (
        Window.partitionBy(*keys, "block")
        .orderBy(start_col, end_col)
        .rowsBetween(*preceding_frame)
    )
    preceding_block_ends = materialize_for_join(
        partitioned_df.groupBy(*keys, "block")
        .agg(F.max(end_col).alias("block_end"))
        .select(
            *keys,
            "block",
            F.max("block_end").over(cross_block_window).alias("carried_end")
        )
        .where(F.col("carried_end").isNotNull())
    )
    return null_safe_join(
        partitioned_df, preceding_block_ends, [*keys, "block"]
    ).select(
        *sort_cols,
        F.greatest("carried_end", F.max(end_col).over(in_block_window)).alias(output)
    )
