"""Order-level reports: demand, backlog, repeat visits and failure trends."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.functions.times import (
    HOUR,
    MICROSECOND,
    micros_between,
    period_key,
    period_label,
)
from fieldops.plans.cleaning import (
    conform_orders,
    compute_dispatch_lags,
    has_order_number,
    is_effective,
    is_failed,
    repair_times,
)
from fieldops.plans.etl import resolved_visits
from fieldops.schemas import ORDER_KEY
from fieldops.scratch import materialize, materialize_for_join
from fieldops.sources.outputs import OutputFolder

WINDOW_DAYS = 7
# Minimum support: a pattern must account for at least one in this many failed visits.
NOTABLE_ONE_IN = 500
# 2^14 registers: a sketch of at most 16 KB, with a standard error of 0.8%.
SKETCH_BITS = 14
SKETCH_TABLE = "order_sketches"


def demand_by_weekday_hour(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders by channel, city, weekday and hour of their earliest request, for shift planning."""
    requests = (
        conform_orders(spark, input_dir)
        .where(has_order_number())
        .dropna(subset=["city", "requested_at"])
    )
    first_request = F.min(F.struct("requested_at", "row_id", "city")).alias("first")
    time_bucket = [
        F.weekday("requested_at").alias("request_weekday"),
        F.hour("requested_at").alias("request_hour"),
    ]
    city_total = F.sum("order_count").over(Window.partitionBy("channel", "city"))
    return (
        requests.groupBy(*ORDER_KEY)
        .agg(first_request)
        .select("channel", "first.*")
        .groupBy("channel", "city", *time_bucket)
        .agg(F.count("*").alias("order_count"))
        .withColumn("city_share", F.col("order_count") / city_total)
    )


def daily_backlog(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count orders awaiting their first dispatch, per channel, city and day."""
    city_key = ["channel", "city"]
    visits = conform_orders(spark, input_dir)
    requests = visits.where(has_order_number()).dropna(subset=["city", "requested_at"])
    opened_date, start_date = (
        period_key(F.min(time_col), "day")
        for time_col in ("requested_at", "travel_start")
    )
    dispatch_date = F.when(start_date.isNotNull(), F.greatest(opened_date, start_date))
    cumulative_window = Window.partitionBy(*city_key).orderBy("backlog_date")
    return (
        repair_times(requests, compute_dispatch_lags(visits))
        .groupBy(*city_key, "order_id")
        .agg(opened_date.alias("opened"), dispatch_date.alias("dispatched"))
        .unpivot(city_key, ["opened", "dispatched"], "event", "backlog_date")
        .where(F.col("backlog_date").isNotNull())
        .groupBy(*city_key, "backlog_date")
        .agg(
            *(
                F.count_if(F.col("event") == event).alias(event)
                for event in ("opened", "dispatched")
            )
        )
        .withColumn(
            "waiting",
            F.sum(F.col("opened") - F.col("dispatched")).over(cumulative_window),
        )
    )


def repeat_visit_rates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize revisits, first-visit failures and mean recovery time per channel and order type.

    A single aggregation handles almost every order. A second pass is needed only when a failed first
    visit ties with an effective visit on start time, to find a strictly later effective visit.
    """
    order_key = list(ORDER_KEY)
    visits = conform_orders(spark, input_dir).where(has_order_number())
    visits = visits.dropna(subset=["travel_start", "order_type"])
    visit = F.struct(
        F.col("travel_start").alias("first_start"),
        "row_id",
        "order_type",
        is_failed().alias("failed"),
    )
    orders = materialize(
        visits.groupBy(order_key)
        .agg(
            F.min(visit).alias("first"),
            F.max("travel_start").alias("last_start"),
            F.min(F.when(is_effective(), F.col("travel_start"))).alias("recovered_at"),
        )
        .select(*order_key, "first.*", "last_start", "recovered_at")
    )
    tied_orders = materialize_for_join(
        orders.where("failed AND recovered_at = first_start").select(
            *order_key, "first_start"
        )
    )
    recoveries_after_tie = materialize_for_join(
        visits.join(tied_orders, order_key)
        .where(is_effective() & (F.col("travel_start") > F.col("first_start")))
        .groupBy(order_key)
        .agg(F.min("travel_start").alias("recovered_after_tie"))
    )
    recovered_at = F.coalesce(
        F.nullif("recovered_at", "first_start"), "recovered_after_tie"
    )
    recovery_micros = F.when(
        F.col("failed"), micros_between(F.col("first_start"), recovered_at)
    )
    return (
        orders.join(recoveries_after_tie, order_key, "left")
        .groupBy("channel", "order_type")
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(F.col("last_start") > F.col("first_start")).alias("revisited"),
            F.count_if("failed").alias("first_failed"),
            F.count(recovery_micros).alias("recovered"),
            (F.avg(recovery_micros) / (HOUR // MICROSECOND)).alias(
                "mean_recovery_hours"
            ),
        )
    )


def _windows_as_latest_day(condition: Column) -> Column:
    """Count the rolling windows in which this row is the order's latest day matching ``condition``."""
    descending_window = Window.partitionBy("city", *ORDER_KEY).orderBy(F.desc("day"))
    later_days_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    next_day = F.min(F.when(condition, F.col("day"))).over(later_days_window)
    return F.when(
        condition, F.least(next_day - F.col("day"), F.lit(WINDOW_DAYS))
    ).otherwise(0)


def rolling_failure_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each city's rolling seven-day failure rate alongside the previous week's rate.

    An order contributes +1 on a visit day and -1 a week later or on its next visit day, whichever is
    earlier. Cumulative sums of these deltas give exact distinct counts without exploding each visit
    into every window that contains it. Every window partition has at most one row per calendar day.
    """
    has_order_id = F.col("order_id").isNotNull()
    spans = (
        resolved_visits(spark, input_dir)
        .where(F.col("travel_start").isNotNull())
        .groupBy(
            "city",
            *ORDER_KEY,
            F.unix_date(period_key(F.col("travel_start"), "day")).alias("day")
        )
        .agg(F.bool_or(is_failed()).alias("failed"))
        .withColumns(
            {
                "span": _windows_as_latest_day(has_order_id),
                "failed_span": _windows_as_latest_day(has_order_id & F.col("failed")),
            }
        )
        .groupBy("city", "day", "span", "failed_span")
        .agg(F.count("*").alias("n"))
    )
    deltas = spans.selectExpr(
        "city",
        """stack(3, day,               true,  n,  n,
                    day + span,        false, -n, 0L,
                    day + failed_span, false, 0L, -n) AS (day, visited, orders, failed)""",
    )
    daily_deltas = deltas.groupBy("city", "day").agg(
        F.bool_or("visited").alias("visited"),
        F.sum("orders").alias("orders"),
        F.sum("failed").alias("failed"),
    )

    def running_sum(col_name: str, days_ago: int) -> Column:
        window = (
            Window.partitionBy("city")
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, -days_ago)
        )
        return F.sum(col_name).over(window)

    rates = daily_deltas.select(
        "city",
        F.date_from_unix_date("day").alias("visit_date"),
        running_sum("orders", 0).alias("orders_7d"),
        running_sum("failed", 0).alias("failed_7d"),
        F.try_divide(running_sum("failed", 0), running_sum("orders", 0)).alias(
            "failure_rate_7d"
        ),
        F.try_divide(
            running_sum("failed", WINDOW_DAYS), running_sum("orders", WINDOW_DAYS)
        ).alias("previous_rate_7d"),
        "visited",
    )
    return rates.where("visited").drop("visited")


def frequent_failure_patterns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the channel, city and order type combinations that account for at least 0.2% of failed visits.

    Partial aggregation runs before the shuffle, so exact counts cost no more than estimates.
    """
    pattern_cols = ["channel", "city", "order_type"]
    failures = (
        conform_orders(spark, input_dir).where(is_failed()).dropna(subset=pattern_cols)
    )
    pattern_counts = materialize(
        failures.groupBy(pattern_cols).agg(F.count("*").alias("approx_failed"))
    )
    total_failed = pattern_counts.agg(F.sum("approx_failed")).scalar()
    counts_with_total = pattern_counts.select(
        *pattern_cols, total_failed.alias("total_failed"), "approx_failed"
    )
    return counts_with_total.where(
        F.col("approx_failed") * NOTABLE_ONE_IN >= F.col("total_failed")
    )


def approx_distinct_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct orders per channel, city and month, with subtotals, from stored HyperLogLog sketches.

    Sketches are mergeable, so other rollups can be computed later without rescanning the visits.
    """
    group_cols = ["channel", "city", "month_start"]
    sketches = (
        conform_orders(spark, input_dir)
        .dropna(subset=["city", "order_id", "travel_start"])
        .withColumn("month_start", period_key(F.col("travel_start"), "month"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("visits"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("sketch"),
        )
    )
    stored_sketches = OutputFolder(spark, output_dir).write_table(
        SKETCH_TABLE, sketches
    )
    grouping_sets = [
        group_cols,
        ["channel", "city"],
        ["channel", "month_start"],
        ["channel"],
    ]
    totals = stored_sketches.groupingSets(grouping_sets, *group_cols).agg(
        F.sum("visits").alias("visits"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_orders"),
    )
    month_label = F.coalesce(period_label(F.col("month_start"), "month"), F.lit("ALL"))
    return totals.select(
        "channel", "city", month_label.alias("period_label"), "visits", "approx_orders"
    )
