"""Streaming aggregations that maintain running totals per city, crew, order or time window.

Visits are cleaned, but not repaired or enriched from lookup tables. State rows are bounded in size: distinct
orders are counted with a separate state key per order, rather than a growing set per city or crew.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import CHANNELS
from fieldops.functions.times import period_key, whole_minutes
from fieldops.operators.period_counts import day_bit
from fieldops.plans.cleaning import has_order_number, is_failed
from fieldops.plans.features import within_response_cap
from fieldops.schemas import ORDER_KEY
from fieldops.sources.batch_tables import KeyedTable
from fieldops.sources.outputs import OutputFolder
from fieldops.streaming.copies import IS_FIRST_COLUMN, aggregate_with_first_seen
from fieldops.streaming.running import conformed_stream, process_batches, upsert_stream

ALERT_WINDOW = "24 hours"
ALERT_EVERY = "6 hours"


def _upsert_order_counts(
    output: OutputFolder,
    table_name: str,
    visits: DataFrame,
    key_cols: list[str],
    count_conditions: Mapping[str, Column],
    aggregates: Mapping[str, Column],
) -> DataFrame:
    """Maintain a table of per-key ``aggregates`` and a distinct order count for each of ``count_conditions``.

    Structured Streaming does not support distinct counts, so each key gets an extra state row per order and
    matched condition. The input rows for that state are null outside the grouping columns, and ``aggregates``
    must ignore them. Each micro-batch increments the stored counts by the orders first seen in that batch.
    """
    matched_conditions = F.array(
        *(F.when(condition, name) for name, condition in count_conditions.items())
    )
    order_matches = visits.select(
        *key_cols, "order_id", F.explode(matched_conditions).alias("counted")
    ).dropna()
    combined_df = visits.drop("order_id").unionByName(
        order_matches, allowMissingColumns=True
    )
    state_df = aggregate_with_first_seen(
        combined_df,
        [*key_cols, "counted", "order_id"],
        *(expr.alias(name) for name, expr in aggregates.items()),
    )

    def aggregate_by_key(df: DataFrame) -> DataFrame:
        new_order_counts = [
            F.count_if(F.col(IS_FIRST_COLUMN) & (F.col("counted") == name)).alias(name)
            for name in count_conditions
        ]
        return df.groupBy(key_cols).agg(
            *(F.max(column).alias(column) for column in aggregates), *new_order_counts
        )

    table = KeyedTable(
        output.spark,
        output.table_path(table_name),
        aggregate_by_key(state_df).schema,
        key_cols,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_counts = table.read(before=batch_id).select(
            *key_cols, F.struct(*count_conditions).alias("before")
        )
        totals = {
            name: F.col(name) + F.zeroifnull(f"before.{name}")
            for name in count_conditions
        }
        table.upsert(
            aggregate_by_key(batch_df)
            .join(previous_counts, key_cols, "left")
            .withColumns(totals),
            batch_id,
        )

    process_batches(output, table_name, state_df, write_batch)
    return table.read()


def stream_city_failures(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of visits, orders and failed orders per city."""
    key_cols = ["channel", "city", "visit_date"]
    visits = (
        conformed_stream(spark, input_dir)
        .dropna(subset=["city", "travel_start"])
        .withColumn("visit_date", period_key(F.col("travel_start"), "day"))
    )
    count_conditions = {"order_count": F.lit(True), "failed_orders": is_failed()}
    output = OutputFolder(spark, output_dir)
    return _upsert_order_counts(
        output,
        "live_city_days",
        visits,
        key_cols,
        count_conditions,
        {"visits": F.count("travel_start")},
    )


def stream_crew_workload(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each crew's monthly workload and last known city for dispatchers."""
    key_cols = ["crew", "month_start"]
    visits = (
        conformed_stream(spark, input_dir)
        .dropna(subset=["crew", "travel_start"])
        .withColumn("month_start", period_key(F.col("travel_start"), "month"))
    )
    count_conditions = {
        f"{channel.slug}_count": F.col("channel") == channel.name
        for channel in CHANNELS
    }
    latest_visit = F.max(F.struct("travel_start", "city"))
    aggregates = {
        "active_days": F.bit_count(F.bit_or(day_bit(F.col("travel_start")))),
        "last_start": latest_visit["travel_start"],
        "last_city": latest_visit["city"],
    }
    monthly_workload = _upsert_order_counts(
        OutputFolder(spark, output_dir),
        "live_crew_months",
        visits,
        key_cols,
        count_conditions,
        aggregates,
    )
    return monthly_workload.select(*key_cols, *count_conditions, *aggregates)


def stream_order_status(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the current state of every order from visits that arrive out of order.

    The latest visit is chosen by ``travel_start``, with ties broken by highest ``row_id``, regardless of arrival time.
    """
    latest_visit = F.max(F.struct("travel_start", "row_id", "crew", "city", "outcome"))
    orders = (
        conformed_stream(spark, input_dir)
        .where(has_order_number())
        .groupBy(*ORDER_KEY)
        .agg(
            F.count("*").alias("visits"),
            F.min("requested_at").alias("first_requested_at"),
            *(
                latest_visit[name].alias(f"last_{name}")
                for name in ("row_id", "crew", "city", "outcome", "travel_start")
            ),
        )
    )
    return upsert_stream(
        OutputFolder(spark, output_dir), "live_order_status", orders, ORDER_KEY
    )


def stream_response_breaches(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert on response times above the channel's cap, per city, in sliding 24-hour windows."""
    window_stats = (
        conformed_stream(spark, input_dir)
        .dropna(subset=["city", "requested_at", "travel_start"])
        .withColumn(
            "response_min", whole_minutes(F.col("requested_at"), F.col("travel_start"))
        )
        .groupBy(
            "channel",
            "city",
            F.window("travel_start", ALERT_WINDOW, ALERT_EVERY)["start"].alias(
                "window_start"
            ),
        )
        .agg(
            F.count("*").alias("visits"),
            F.count_if(~within_response_cap()).alias("breaches"),
            F.max("response_min").alias("max_response_min"),
        )
    )
    alerts = window_stats.where(F.col("breaches") > 0)
    output = OutputFolder(spark, output_dir)
    return upsert_stream(
        output, "live_response_alerts", alerts, ["channel", "city", "window_start"]
    )
