"""Exact medians and quantiles without collecting a whole group in one task.

Spark's exact ``percentile`` buffers all of a group's values in one task. This module buckets the value
range into ordered blocks instead. Row counts per block identify the block containing a target rank,
and only that block's distinct values are shuffled and sorted.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldops.concurrency import map_concurrently
from fieldops.operators.joins import null_safe_join
from fieldops.scratch import materialize_for_join

# Values within a block differ by at most about 0.1% of their magnitude.
BLOCK_WIDTH = 0.001


def values_at_ranks(
    df: DataFrame, keys: Sequence[str], ranks: Sequence[Column]
) -> DataFrame:
    """Return each group's ``group_rows`` and a ``values`` array with the value at each zero-based rank.

    ``df`` must contain the keys, a non-null ``value`` and a ``block`` that is non-decreasing in the
    value. Ranks are expressions over the keys and ``group_rows``; out-of-range ranks are omitted.
    """
    group_window = Window.partitionBy(*keys)
    offset = F.col("rank") - F.col("rows_before")
    target_blocks = materialize_for_join(
        df.groupBy(*keys, "block")
        .agg(F.count("*").alias("block_rows"))
        .withColumns(
            {
                "rows_before": F.sum("block_rows").over(group_window.orderBy("block"))
                - F.col("block_rows"),
                "group_rows": F.sum("block_rows").over(group_window),
            }
        )
        .select("*", F.posexplode(F.array(*ranks)).alias("slot", "rank"))
        .where((offset >= 0) & (offset < F.col("block_rows")))
        .select(*keys, "block", "group_rows", "slot", offset.alias("offset"))
    )
    cumulative_count = F.sum("copies").over(
        Window.partitionBy(*keys, "slot").orderBy("value")
    )
    return (
        null_safe_join(df, target_blocks, [*keys, "block"], "inner")
        .groupBy(*keys, "group_rows", "slot", "offset", "value")
        .agg(F.count("*").alias("copies"))
        .withColumn("rows_past", cumulative_count - F.col("offset"))
        .where(F.col("rows_past").between(1, F.col("copies")))
        .groupBy(*keys, "group_rows")
        .agg(
            F.sort_array(F.collect_list(F.struct("slot", "value")))["value"].alias(
                "values"
            )
        )
    )


def _logarithmic_block(value: Column) -> Column:
    """Return a log-scale block id, which needs no data scan. Near 60 minutes, a block spans under four seconds."""
    return F.floor(F.signum(value) * F.log1p(F.abs(value)) / BLOCK_WIDTH)


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``group_rows`` and one column per named quantile, ignoring null values.

    Quantile p is the value at position p * (n - 1), linearly interpolated between adjacent values.
    ``df`` is scanned twice, so it should be materialized.
    """
    values = df.select(*keys, F.col(value_col).cast("double").alias("value")).dropna(
        subset=["value"]
    )
    positions = [(F.col("group_rows") - 1) * p for p in quantiles.values()]
    ranks = [
        round_fn(position) for position in positions for round_fn in (F.floor, F.ceil)
    ]
    rank_values = values_at_ranks(
        values.withColumn("block", _logarithmic_block(F.col("value"))), keys, ranks
    )

    quantile_exprs = []
    for index, (name, position) in enumerate(zip(quantiles, positions, strict=True)):
        low = F.col("values")[2 * index]
        high = F.col("values")[2 * index + 1]
        weight = position - F.floor(position)
        quantile_exprs.append(
            F.when(low == high, low)
            .otherwise(low * (1 - weight) + high * weight)
            .alias(name)
        )
    return rank_values.select(*keys, "group_rows", *quantile_exprs)


def add_group_medians(
    df: DataFrame, value_col: str, groupings: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Add exact group medians to every row. ``groupings`` maps each output column to its grouping keys."""

    def compute_medians(output: str) -> DataFrame:
        return materialize_for_join(
            exact_quantiles(df, groupings[output], value_col, {output: 0.5}).drop(
                "group_rows"
            )
        )

    result = df
    for keys, medians in zip(
        groupings.values(),
        map_concurrently(df.sparkSession, compute_medians, groupings),
        strict=True,
    ):
        result = null_safe_join(result, medians, keys)
    return result
