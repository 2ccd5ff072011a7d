"""Exact distinct counts per calendar month and day, with a single shuffle of the input rows."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.functions.times import period_key

_DAYS_IN_MONTH = 31


def day_bit(timestamp: Column) -> Column:
    """Return a bitmask with one bit set for the day of the month. Combine with bitwise OR for a set of days."""
    return F.call_function("shiftleft", F.lit(1), F.dayofmonth(timestamp) - 1)


def distinct_counts_by_period(
    df: DataFrame, keys: Sequence[str], item_col: str, time_col: str
) -> DataFrame:
    """Count distinct items per ``keys`` and ``month_start``, as ``month_count`` and 31 ``day_counts``.

    Rows are shuffled by key *and* item, so a hot key is spread across all tasks while a hot item is
    partially aggregated before the shuffle. Both granularities are derived from a bitmask of the days
    on which each item occurs. Rows with a null key, item or time are not counted.
    """
    days_per_item = (
        df.where(" AND ".join(f"{column} IS NOT NULL" for column in (*keys, time_col)))
        .groupBy(
            *keys, period_key(F.col(time_col), "month").alias("month_start"), item_col
        )
        .agg(F.bit_or(day_bit(F.col(time_col))).alias("days"))
        .where(F.col(item_col).isNotNull())
    )
    day_counts_sql = ", ".join(
        f"sum(getbit(days, {day}))" for day in range(_DAYS_IN_MONTH)
    )
    return days_per_item.groupBy(*keys, "month_start").agg(
        F.count("*").alias("month_count"),
        F.expr(f"array({day_counts_sql})").alias("day_counts"),
    )


def daily_counts(
    df: DataFrame, keys: Sequence[str], item_col: str, time_col: str
) -> DataFrame:
    """Return the row count (``rows``), ``day_count`` and ``month_count`` per ``keys`` and non-empty ``day``.

    Distinct items are counted as in :func:`distinct_counts_by_period`, and rows are counted in the same scan.
    A row with a null item contributes only to the row count.
    """
    month_keys = [*keys, "month_start"]
    period_exprs = {
        "month_start": period_key(F.col(time_col), "month"),
        "offset": F.dayofmonth(time_col) - 1,
    }
    grouped_df = (
        df.dropna(subset=[*keys, time_col])
        .withColumns(period_exprs)
        .groupingSets(
            [[*month_keys, item_col], [*month_keys, "offset"]],
            *month_keys,
            item_col,
            "offset",
        )
        .agg(
            F.bit_or(day_bit(F.col(time_col))).alias("days"), F.count("*").alias("rows")
        )
        .withColumn(
            "days", F.when(F.col(item_col).isNotNull(), F.col("days")).otherwise(0)
        )
    )
    day_structs_sql = ", ".join(
        f"struct(date_add(month_start, {day}) AS day, sum(if(offset = {day}, rows, 0)) AS rows,"
        f" sum(getbit(days, {day})) AS day_count)"
        for day in range(_DAYS_IN_MONTH)
    )
    monthly_counts = grouped_df.groupBy(*month_keys).agg(
        F.count(item_col).alias("month_count"),
        F.expr(f"array({day_structs_sql})").alias("days"),
    )
    return monthly_counts.select(*keys, F.inline("days"), "month_count").where(
        "rows > 0"
    )


def add_counts(
    counts: DataFrame, other: DataFrame, keys: Sequence[str], sign: Literal[1, -1] = 1
) -> DataFrame:
    """Add or subtract two count tables, dropping rows whose counts are all zero.

    Distinct counts are additive over disjoint sets of items, so subtracting the counts of some items' old
    rows and adding those of their new rows is equivalent to a full recount.
    """
    signed_counts = counts.withColumn("sign", F.lit(1)).unionByName(
        other.withColumn("sign", F.lit(sign))
    )
    day_counts_sql = ", ".join(
        f"sum(sign * day_counts[{day}])" for day in range(_DAYS_IN_MONTH)
    )
    totals = signed_counts.groupBy(*keys, "month_start").agg(
        F.expr("sum(sign * month_count)").alias("month_count"),
        F.expr(f"array({day_counts_sql})").alias("day_counts"),
    )
    return totals.where("month_count <> 0 OR exists(day_counts, n -> n <> 0)")


def attach_period_counts(
    df: DataFrame, counts: DataFrame, keys: Sequence[str], time_col: str, prefix: str
) -> DataFrame:
    """Add ``<prefix>_month`` and ``<prefix>_day`` counts to every row, defaulting to 0 for unmatched rows."""
    lookup_df = counts.select(
        *keys, F.col("month_start").alias("_month"), "month_count", "day_counts"
    )
    joined_df = df.withColumn("_month", period_key(F.col(time_col), "month")).join(
        lookup_df, [*keys, "_month"], "left"
    )
    return joined_df.withColumns(
        {
            f"{prefix}_month": F.coalesce("month_count", F.lit(0)),
            f"{prefix}_day": F.coalesce(
                F.element_at("day_counts", F.dayofmonth(time_col)), F.lit(0)
            ),
        }
    ).drop("_month", "month_count", "day_counts")
