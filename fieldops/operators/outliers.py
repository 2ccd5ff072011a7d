"""Outlier thresholds: fixed caps per group, and limits based on the mean and standard deviation."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.functions.text import recode


class Moments(NamedTuple):
    """Summary statistics of a column's ``count`` non-null values. ``rows`` is the total row count."""

    rows: int
    count: int
    mean: float | None
    squared_deviations: float

    @property
    def sample_deviation(self) -> float | None:
        return (
            (self.squared_deviations / (self.count - 1)) ** 0.5
            if self.count > 1
            else None
        )


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the moments of several columns in one pass. A constant column has exactly zero variance."""
    agg_exprs = [
        F.expr(
            f"struct(count({c}), avg({c}), var_pop({c}), double(min({c})), double(max({c})))"
        )
        for c in columns
    ]
    num_rows, *stats = df.agg(F.count("*"), *agg_exprs).first()
    return {
        column: (
            Moments(num_rows, count, low, 0.0)
            if low == high
            else Moments(num_rows, count, mean, variance * count)
        )
        for column, (count, mean, variance, low, high) in zip(
            columns, stats, strict=True
        )
    }


def below_sigma_limit(column: str, moments: Moments, sigmas: float) -> Column:
    """Return whether a value is strictly below the mean plus ``sigmas`` sample standard deviations.

    No value passes if there are fewer than two values, or if all are equal.
    """
    if moments.sample_deviation is None:
        return F.lit(False)
    return F.col(column) < moments.mean + sigmas * moments.sample_deviation


def filter_sigma(df: DataFrame, column: str, sigmas: float) -> DataFrame:
    """Drop high outliers in a single iteration; there is no lower limit."""
    return df.where(
        below_sigma_limit(column, column_moments(df, [column])[column], sigmas)
    )


def within_group_cap(group_col: str, value_col: str, caps: Mapping[str, int]) -> Column:
    """Return whether a value is at most its group's cap, or null if the group has no cap."""
    return F.col(value_col) <= recode(F.col(group_col), caps)
