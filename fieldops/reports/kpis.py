"""Dashboard KPIs: order counts, failures and mean durations for any grouping.

An order is a distinct pair of channel and non-null order_id. It counts as failed within a group if any
of its visits in that group failed, even if another succeeded.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.times import (
    MICROS_PER_MINUTE,
    micros_between,
    period_key,
    period_label,
)
from fieldops.operators.ranking import rank_groups
from fieldops.plans.cleaning import is_effective, is_failed
from fieldops.plans.etl import resolved_visits
from fieldops.plans.features import DURATIONS, read_filtered_visits
from fieldops.schemas import ORDER_KEY
from fieldops.scratch import materialize, materialize_for_join
from fieldops.sources.outputs import OutputFolder

RANKING_SIZE = 10
MIN_ORDERS_TO_RANK = 5
PROFILE_MEASURES = (
    "order_count",
    "failure_rate",
    "mean_response_min",
    "mean_travel_min",
    "mean_service_min",
)

_VISIT_SUMS = ("visits", "response_min", "travel_us", "service_us")
_ORDER_SUMS = ("order_count", "failed_orders")
_CUBE_DIMENSIONS = ("city", "crew", "month", "day")
_CUBE_LEVELS = [
    [*by_city, *by_crew, *by_period]
    for by_city, by_crew, by_period in itertools.product(
        (["city"], []), (["crew"], []), (["day"], ["month"], [])
    )
]


def _sums(columns: Sequence[str]) -> list[Column]:
    return [F.zeroifnull(F.sum(name)).alias(name) for name in columns]


def _aggregate_per_order(visits: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Aggregate additive measures per group and order. Microseconds are summed as doubles to avoid overflow."""

    def sum_micros(duration: str) -> Column:
        return F.sum(micros_between(*map(F.col, DURATIONS[duration])).cast("double"))

    has_order_id = F.col("order_id").isNotNull()
    return visits.groupBy(*dict.fromkeys([*group_keys, *ORDER_KEY])).agg(
        F.count("*").alias("visits"),
        F.sum("response_min").alias("response_min"),
        sum_micros("travel_min").alias("travel_us"),
        sum_micros("service_min").alias("service_us"),
        has_order_id.cast("bigint").alias("order_count"),
        (has_order_id & F.bool_or(is_failed())).cast("bigint").alias("failed_orders"),
    )


def _measures() -> list[Column | str]:
    return [
        "visits",
        *_ORDER_SUMS,
        F.try_divide("failed_orders", "order_count").alias("failure_rate"),
        F.expr("response_min / visits AS mean_response_min"),
        F.expr(f"travel_us / visits / {MICROS_PER_MINUTE} AS mean_travel_min"),
        F.expr(f"service_us / visits / {MICROS_PER_MINUTE} AS mean_service_min"),
    ]


def order_kpis(
    visits: DataFrame,
    group_keys: Sequence[str],
    filters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Compute KPIs per group from repaired, dated visits that match all equality ``filters``."""
    for column, value in (filters or {}).items():
        visits = visits.where(F.col(column) == value)
    totals = (
        _aggregate_per_order(visits, group_keys)
        .groupBy(*group_keys)
        .agg(*_sums(_VISIT_SUMS + _ORDER_SUMS))
    )
    return totals.select(*group_keys, *_measures())


def _read_dated_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    visits = resolved_visits(spark, input_dir).where(F.col("travel_start").isNotNull())
    return visits.withColumn("month_start", period_key(F.col("travel_start"), "month"))


def city_month_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the main dashboard table: orders, failures and mean durations per channel, city and month."""
    return order_kpis(
        _read_dated_visits(spark, input_dir), ["channel", "city", "month_start"]
    )


def city_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile each city by volume, failure rate and mean durations across both channels, excluding outliers."""
    kpis = order_kpis(read_filtered_visits(spark, input_dir), ["city"])
    return kpis.fillna({"failure_rate": 0.0}).select("city", *PROFILE_MEASURES)


def kpi_cube(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Precompute KPIs for every filter combination of city, crew, and day or month.

    A distinct order count over twelve grouping sets would shuffle every visit twelve times. Most orders
    fall in a single (city, crew, day) cell, so their counts are additive. Only orders that span multiple
    cells are deduplicated per grouping set.
    """
    periods = {
        "month": F.col("month_start"),
        "day": period_key(F.col("travel_start"), "day"),
    }
    orders = materialize(
        _aggregate_per_order(
            _read_dated_visits(spark, input_dir).withColumns(periods), _CUBE_DIMENSIONS
        )
    )
    cell_counts = orders.groupBy(*ORDER_KEY).agg(F.count("order_id").alias("cells"))
    orders = orders.join(
        materialize_for_join(cell_counts.where("cells > 1")), list(ORDER_KEY), "left"
    )
    is_multi_cell = F.col("cells").isNotNull()

    sums = _sums(_VISIT_SUMS + _ORDER_SUMS)
    additive_totals = (
        orders.withColumns(
            {name: F.when(~is_multi_cell, F.col(name)) for name in _ORDER_SUMS}
        )
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(*sums)
        .groupingSets(_CUBE_LEVELS, *_CUBE_DIMENSIONS)
        .agg(*sums)
    )
    multi_cell_orders = (
        orders.where(is_multi_cell)
        .groupingSets(
            [[*level, *ORDER_KEY] for level in _CUBE_LEVELS],
            *_CUBE_DIMENSIONS,
            *ORDER_KEY,
        )
        .agg(*(F.max(name).alias(name) for name in _ORDER_SUMS))
    )
    totals = (
        additive_totals.unionByName(multi_cell_orders, allowMissingColumns=True)
        .groupBy(*_CUBE_DIMENSIONS)
        .agg(*sums)
    )
    label = F.coalesce(
        period_label(F.col("day"), "day"),
        period_label(F.col("month"), "month"),
        F.lit("ALL"),
    )
    cube = totals.select("city", "crew", label.alias("period_label"), *_measures())
    return OutputFolder(spark, output_dir).write_table("kpi_cube", cube)


def top_crews_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the top ten crews by completed orders in each channel and month, including ties."""
    group_keys = ["channel", "month_start"]
    completed = _read_dated_visits(spark, input_dir).where(
        is_effective() & F.col("order_id").isNotNull()
    )
    totals = completed.groupBy(*group_keys, "crew").agg(
        F.count_distinct("order_id").alias("effective_orders")
    )
    return rank_groups(
        totals, group_keys, [F.desc("effective_orders")], RANKING_SIZE, "crew_rank"
    )


def worst_cities_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank the ten cities with the highest failure rate in each channel and month, including ties.

    A city needs at least five orders and one failure to be ranked.
    """
    group_keys = ["channel", "month_start"]
    candidates = (
        city_month_kpis(spark, input_dir)
        .where(
            (F.col("order_count") >= MIN_ORDERS_TO_RANK) & (F.col("failed_orders") > 0)
        )
        .select(*group_keys, "city", *_ORDER_SUMS, "failure_rate")
    )
    # 25 decimal places distinguish any two different ratios of counts up to 10^12; a double lacks the precision.
    exact_rate = F.col("failed_orders").cast("decimal(13, 0)") / F.col(
        "order_count"
    ).cast("decimal(24, 0)")
    return rank_groups(
        candidates, group_keys, [exact_rate.desc()], RANKING_SIZE, "city_rank"
    )
