"""Iterative sigma clipping: remove each group's high outliers until convergence.

An iteration needs only the group's sums and largest values. Each pass over the data therefore gives a
task the sums and a bounded upper tail of the group's histogram, on which it runs as many iterations
as possible. A group whose threshold falls below that tail needs another pass.
"""

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.operators.columns import union_sources
from fieldops.operators.joins import null_safe_join
from fieldops.operators.ranking import rank_groups
from fieldops.scratch import materialize, materialize_for_join

TAIL_VALUES = 100_000
_NUM_SLICES = 16

_RESULT_SCHEMA = "group_rows bigint, kept bigint, rounds int, mean double, limit double, settled boolean"


def _run_clipping_pass(
    histogram: DataFrame, keys: Sequence[str], sigmas: float, tail_size: int
) -> DataFrame:
    def clip_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        count, total, sum_squares = (
            int(pdf[name].iloc[0]) for name in ("kept", "total", "squares")
        )
        group_rows = int(pdf["group_rows"].iloc[0])
        iterations = int(pdf["rounds"].iloc[0])
        tail = sorted(zip(pdf["value"].tolist(), pdf["copies"].tolist(), strict=True))
        while tail:
            mean = total / count
            variance_numerator = count * sum_squares - total * total
            threshold = (
                mean + sigmas * math.sqrt(variance_numerator / (count * (count - 1)))
                if variance_numerator
                else None
            )
            if threshold is None or tail[-1][0] < threshold:
                break
            iterations += 1
            while tail and tail[-1][0] >= threshold:
                value, freq = tail.pop()
                count = count - freq
                total = total - freq * value
                sum_squares = sum_squares - freq * value * value
        return pd.DataFrame(
            [(*key, group_rows, count, iterations, mean, threshold, bool(tail))]
        )

    weighted_value = F.col("value").cast("decimal(38, 0)") * F.col("copies")
    group_stats = histogram.groupBy(*keys).agg(
        F.coalesce(F.max("group_rows"), F.sum("copies")).alias("group_rows"),
        F.max("rounds").alias("rounds"),
        F.sum("copies").alias("kept"),
        F.sum(weighted_value).alias("total"),
        F.sum(weighted_value * F.col("value")).alias("squares"),
    )
    # Spark only pushes small rank limits below the shuffle, so take the top values per slice of the group first.
    tails = histogram.select(
        *keys, "value", "copies", F.pmod("value", F.lit(_NUM_SLICES)).alias("slice")
    )
    for partition_keys in ([*keys, "slice"], keys):
        tails = rank_groups(tails, partition_keys, [F.desc("value")], tail_size, "rank")
    schema = f"{histogram.select(*keys).schema.toDDL()}, {_RESULT_SCHEMA}"
    return (
        null_safe_join(tails, group_stats, keys, "inner")
        .groupBy(*keys)
        .applyInPandas(clip_group, schema)
    )


def iterative_sigma_clip(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    sigmas: float,
    tail_size: int = TAIL_VALUES,
) -> DataFrame:
    """Per group, drop integer values at or above mean + ``sigmas`` sample standard deviations until convergence.

    Returns ``group_rows``, the retained row count (``kept``), the number of iterations that removed rows
    (``rounds``), and the ``mean`` and ``limit`` of the retained values. The limit is null if they are all equal.
    """
    values = df.select(*keys, F.col(value_col).alias("value")).dropna(subset=["value"])
    histogram = materialize(
        values.groupBy(*keys, "value").agg(F.count("*").alias("copies"))
    )
    remaining_df = histogram.withColumns(
        {"group_rows": F.lit(None).cast("bigint"), "rounds": F.lit(0)}
    )
    pass_results = []
    while True:
        pass_results.append(
            materialize(_run_clipping_pass(remaining_df, keys, sigmas, tail_size))
        )
        unconverged_df = (
            pass_results[-1]
            .where(~F.col("settled"))
            .select(*keys, "group_rows", "rounds", "limit")
        )
        if unconverged_df.isEmpty():
            return union_sources(pass_results).where("settled").drop("settled")
        joined_df = null_safe_join(
            histogram, materialize_for_join(unconverged_df), keys, "inner"
        )
        remaining_df = joined_df.where(F.col("value") < F.col("limit"))
