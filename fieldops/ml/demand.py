"""Daily order demand forecasts per city.

A forecast is the city's base level times three channel-level factors: year-on-year growth, a weekday index and
a month index. Most cities have too few orders to estimate their own seasonality.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.plans.cleaning import has_order_number
from fieldops.plans.etl import resolved_visits
from fieldops.plans.features import DEFAULT_AS_OF, FORECAST_MONTHS
from fieldops.scratch import materialize, materialize_for_join
from fieldops.sources.outputs import OutputFolder

FORECAST_TABLE = "order_demand_forecast"
BASELINE_DAYS = 365
# Pseudo-count added to both observed and expected orders to shrink each index toward 1.
PRIOR_ORDERS = 50
# The history starts with a few orders requested long before data collection began. Those days do not reflect demand.
LEAD_IN_SHARE = 0.005

_LOCATION_KEY = ["channel", "city"]
_DAYS_IN_52_WEEKS = 364


def _count_daily_orders(visits: DataFrame) -> DataFrame:
    """Count orders per channel, city and ``day``, dating each order by its earliest request."""
    valid_visits = visits.where(has_order_number() & F.col("requested_at").isNotNull())
    orders = valid_visits.groupBy(*_LOCATION_KEY, "order_id").agg(
        F.min("requested_at").cast("date").alias("day")
    )
    return orders.groupBy(*_LOCATION_KEY, "day").agg(F.count("*").alias("orders"))


def _observed_to_expected_ratio(
    expected: Column, *partition_cols: Column, prior: int = PRIOR_ORDERS
) -> Column:
    """Return the ratio of observed to expected orders per channel and ``partition_cols``, smoothed by ``prior``."""
    is_valid = F.col("seen").isNotNull() & expected.isNotNull()
    window = Window.partitionBy("channel", *partition_cols)
    observed_sum, expected_sum = (
        F.sum(F.when(is_valid, value).otherwise(0)).over(window)
        for value in (F.col("seen"), expected)
    )
    return (observed_sum + prior) / (expected_sum + prior)


def _forecast_channel_orders(history: DataFrame, as_of: date) -> DataFrame:
    """Return each channel's ``expected`` orders for every day in the forecast horizon."""
    daily_totals = history.groupBy("channel", "day").agg(
        F.sum("orders").alias("orders")
    )
    date_spine = F.sequence(
        F.min("day"), F.date_sub(F.add_months(F.lit(as_of), FORECAST_MONTHS), 1)
    ).alias("days")
    channel_window = Window.partitionBy("channel").orderBy("day")
    is_observed = (
        F.sum("orders").over(channel_window) > LEAD_IN_SHARE * F.col("total")
    ) & (F.col("day") < as_of)
    years = F.datediff("day", F.lit(as_of)) / _DAYS_IN_52_WEEKS
    expected = F.col("expected")
    return (
        daily_totals.groupBy("channel")
        .agg(date_spine, F.sum("orders").alias("total"))
        .select("channel", "total", F.explode("days").alias("day"))
        .join(daily_totals, ["channel", "day"], "left")
        .withColumn("seen", F.when(is_observed, F.coalesce("orders", F.lit(0))))
        .withColumn(
            "year_before", F.lag("seen", _DAYS_IN_52_WEEKS).over(channel_window)
        )
        .withColumn(
            "expected", F.pow(_observed_to_expected_ratio(F.col("year_before")), years)
        )
        .withColumn(
            "expected", expected * _observed_to_expected_ratio(expected, prior=0)
        )
        .withColumn(
            "expected",
            expected * _observed_to_expected_ratio(expected, F.weekday("day")),
        )
        .withColumn(
            "expected", expected * _observed_to_expected_ratio(expected, F.month("day"))
        )
        .where(F.col("day") >= as_of)
        # Round to remove floating-point noise that depends on summation order.
        .select("channel", "total", "day", F.round("expected", 6).alias("expected"))
    )


def forecast_demand(visits: DataFrame, as_of: date) -> DataFrame:
    """Forecast daily demand from orders before ``as_of``, for every channel and city with order history."""
    daily_orders = materialize(_count_daily_orders(visits))
    history = daily_orders.where(F.col("day") < as_of)
    recent_orders = F.when(
        F.datediff(F.lit(as_of), "day") <= BASELINE_DAYS, F.col("orders")
    ).otherwise(0)
    city_totals = history.groupBy(*_LOCATION_KEY).agg(
        F.sum("orders").alias("past"), F.sum(recent_orders).alias("recent")
    )
    city_days = city_totals.join(
        materialize_for_join(_forecast_channel_orders(history, as_of)), "channel"
    )
    return city_days.join(daily_orders, [*_LOCATION_KEY, "day"], "left").selectExpr(
        *_LOCATION_KEY,
        "day AS forecast_date",
        "coalesce(orders, 0) AS actual_orders",
        f"recent / {BASELINE_DAYS} AS baseline_orders",
        "past / total * expected AS forecast_orders",
    )


def order_demand_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each city's daily orders per channel for the three months from ``as_of``, for crew planning.

    The output also includes the past year's daily mean as a baseline, and the actual orders received for each day.
    """
    forecast = forecast_demand(resolved_visits(spark, input_dir), as_of)
    return OutputFolder(spark, output_dir).write_table(FORECAST_TABLE, forecast)
