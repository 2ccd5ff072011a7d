"""Impute missing timestamps and correct reversed intervals."""

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.functions.numbers import int_div
from fieldops.functions.text import recode
from fieldops.functions.times import add_duration, micros_between


class FillRule(NamedTuple):
    """A rule that fills a null ``target`` timestamp with ``source`` plus ``gap``."""

    target: str
    source: str
    gap: timedelta = timedelta(0)


def lag_totals(df: DataFrame, start_col: str, end_col: str, by: str) -> DataFrame:
    """Compute ``lag_pairs`` (rows with both timestamps) and ``lag_sum`` (a decimal, to stay exact) per group."""
    lags = df.select(
        by,
        micros_between(F.col(start_col), F.col(end_col))
        .cast("decimal(38, 0)")
        .alias("lag"),
    )
    return lags.groupBy(by).agg(
        F.sum("lag").alias("lag_sum"), F.count("lag").alias("lag_pairs")
    )


def mean_lag_from_totals() -> Column:
    """Compute ``mean_lag_us`` from :func:`lag_totals`, truncated toward zero, or null if there are no pairs."""
    return int_div(F.col("lag_sum"), F.nullifzero("lag_pairs")).alias("mean_lag_us")


def mean_lag(df: DataFrame, start_col: str, end_col: str, by: str) -> DataFrame:
    """Compute ``mean_lag_us`` per group over the rows where both timestamps are non-null."""
    return lag_totals(df, start_col, end_col, by).select(by, mean_lag_from_totals())


def impute_by_mean_lag(
    target_col: str, source_col: str, by: str, lags: Mapping[str, int | None]
) -> Column:
    """Fill nulls in ``target_col`` with ``source_col`` plus the group's lag in microseconds."""
    return F.coalesce(
        target_col,
        add_duration(F.col(source_col), recode(F.col(by), lags).cast("bigint")),
    )


def impute_timeline(df: DataFrame, rules: Sequence[FillRule]) -> DataFrame:
    """Apply the fill rules in order, so later rules can use values imputed by earlier ones."""
    for target, source, gap in rules:
        df = df.withColumn(target, F.coalesce(target, F.col(source) + F.lit(gap)))
    return df


def clamp_intervals(df: DataFrame, intervals: Sequence[tuple[str, str]]) -> DataFrame:
    """Clamp each interval's end to be no earlier than its start. A null start leaves the end unchanged."""
    return df.withColumns({end: F.greatest(start, end) for start, end in intervals})
