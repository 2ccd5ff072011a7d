"""Scalable row numbers and running totals, without collecting a whole group in one task.

Rows are range-partitioned and materialized to fix the partition boundaries. Each partition then needs only
the total of the preceding partitions. The input is scanned twice, so it should be cheap to read.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fieldops.operators.joins import null_safe_join
from fieldops.scratch import materialize, materialize_for_join

# Number of low bits in which monotonically_increasing_id() stores the row number within a partition.
_ROW_BITS = 33


def _exclusive_running_sum(value_col: str, window: WindowSpec) -> Column:
    return F.sum(value_col).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col(value_col)


def add_row_index(
    df: DataFrame, sort_cols: Sequence[str | Column], output: str
) -> DataFrame:
    """Add a zero-based row index ordered by ``sort_cols``."""
    sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    local_index = F.monotonically_increasing_id() % (1 << _ROW_BITS)
    partitioned_df = materialize(
        sorted_df.withColumns({"_range": F.spark_partition_id(), output: local_index})
    )
    partition_sizes = partitioned_df.groupBy("_range").count()
    offsets = partition_sizes.select(
        "_range",
        _exclusive_running_sum("count", Window.orderBy("_range")).alias("_before"),
    )
    # Safe to broadcast: there is only one row per shuffle partition.
    joined_df = partitioned_df.join(F.broadcast(offsets), "_range")
    return joined_df.withColumn(output, F.col(output) + F.col("_before")).drop(
        "_range", "_before"
    )


def add_running_total(
    df: DataFrame,
    keys: Sequence[str],
    sort_cols: Sequence[str],
    value_col: str,
    output: str,
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group. Null keys form their own group."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *sort_cols).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    totals = partitioned_df.groupBy(*partition_keys).agg(
        F.sum(value_col).alias(value_col)
    )
    offsets = totals.select(
        *partition_keys,
        _exclusive_running_sum(
            value_col, Window.partitionBy(*keys).orderBy("_range")
        ).alias("_before")
    )
    local_sums = partitioned_df.withColumn(
        output,
        _exclusive_running_sum(
            value_col, Window.partitionBy(*partition_keys).orderBy(*sort_cols)
        ),
    )
    joined_df = null_safe_join(
        local_sums, materialize_for_join(offsets), partition_keys, "inner"
    )
    return joined_df.withColumn(output, F.col(output) + F.col("_before")).drop(
        "_range", "_before"
    )
