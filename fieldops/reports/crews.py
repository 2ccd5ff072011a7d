"""Reports on crew utilization, service times and territories."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.times import (
    MICROS_PER_MINUTE,
    fractional_minutes,
    micros_between,
    period_key,
)
from fieldops.operators.components import connected_components
from fieldops.operators.intervals import max_preceding_end
from fieldops.operators.order_statistics import exact_quantiles, add_group_medians
from fieldops.operators.ranking import rank_groups
from fieldops.plans.cleaning import conform_orders, is_effective
from fieldops.plans.features import read_filtered_visits
from fieldops.plans.labels import resolve_labels
from fieldops.plans.staging import read_label_entries
from fieldops.scratch import materialize

PLANNING_QUANTILES = {"p25_min": 0.25, "p50_min": 0.5, "p90_min": 0.9}
HOME_CITIES_PER_CREW = 2


def _read_busy_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read visits that have a crew and a recorded travel start earlier than their recorded work end."""
    return conform_orders(spark, input_dir).where(
        "crew IS NOT NULL AND travel_start < work_end"
    )


def crew_busy_time(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each crew's busy and idle time per day, without double-counting overlapping visits.

    Each visit is attributed entirely to its start date.
    """
    group_keys = ["crew", "visit_date"]
    intervals = _read_busy_intervals(spark, input_dir).withColumn(
        "visit_date", period_key(F.col("travel_start"), "day")
    )
    gap_us = F.greatest(
        micros_between(F.col("busy_until"), F.col("travel_start")), F.lit(0)
    )
    span_us = micros_between(F.min("travel_start"), F.max("work_end"))
    return (
        max_preceding_end(
            intervals, group_keys, "travel_start", "work_end", "busy_until"
        )
        .groupBy(group_keys)
        .agg(
            F.min("travel_start").alias("first_start"),
            F.max("work_end").alias("last_end"),
            ((span_us - F.sum(gap_us)) / MICROS_PER_MINUTE).alias("busy_min"),
            (F.sum(gap_us) / MICROS_PER_MINUTE).alias("idle_min"),
        )
    )


def crew_double_bookings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find visits that overlap an earlier visit by the same crew, across both channels."""
    intervals = max_preceding_end(
        _read_busy_intervals(spark, input_dir),
        ["crew"],
        "travel_start",
        "work_end",
        "busy_until",
    )
    overlap_min = fractional_minutes(
        F.col("travel_start"), F.least("work_end", "busy_until")
    )
    return intervals.where("travel_start < busy_until").withColumn(
        "overlap_min", overlap_min
    )


def service_time_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact service time percentiles of effective visits, for use as planning standards."""
    group_keys = ["channel", "order_type", "order_subtype"]
    visits = read_filtered_visits(spark, input_dir).where(
        is_effective() & F.col("order_type").isNotNull()
    )
    service_times = materialize(visits.select(*group_keys, "service_min"))
    return exact_quantiles(
        service_times, group_keys, "service_min", PLANNING_QUANTILES
    ).withColumnRenamed("group_rows", "visits")


def crew_time_against_typical(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each crew's service times with the median for the same channel, city and order type."""
    group_keys = ["channel", "city", "order_type"]
    visits = read_filtered_visits(spark, input_dir).where(
        is_effective() & (F.col("service_min") > 0)
    )
    service_times = materialize(visits.select("crew", *group_keys, "service_min"))
    return (
        add_group_medians(service_times, "service_min", {"typical": group_keys})
        .groupBy("crew")
        .agg(
            F.count("*").alias("visits"),
            F.sum("service_min").alias("actual_min"),
            F.sum("typical").alias("typical_min"),
            (F.sum("service_min") / F.sum("typical")).alias("time_ratio"),
            F.count_if(F.col("service_min") > F.col("typical")).alias("slower_visits"),
        )
    )


def _node(node_type: str) -> Column:
    """Build a graph node struct. Cities sort before crews, so a territory's minimum node is its first city."""
    return F.struct(F.lit(node_type).alias("kind"), F.col(node_type).alias("name"))


def crew_territories(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group cities into service territories using the connected components of the crew-city graph.

    Edges link each crew to its top two cities and each city to its top crew, by visit count.
    """
    visits = resolve_labels(
        conform_orders(spark, input_dir), read_label_entries(spark, input_dir)
    )
    pair_counts = materialize(
        visits.groupBy("crew", "city").agg(F.count("*").alias("visits"))
    )
    top_cities = rank_groups(
        pair_counts,
        ["crew"],
        [F.desc("visits"), F.asc("city")],
        HOME_CITIES_PER_CREW,
        "rank",
    )
    top_crews = rank_groups(
        pair_counts, ["city"], [F.desc("visits"), F.asc("crew")], 1, "rank"
    )
    edges = top_cities.unionByName(top_crews).select(
        _node("crew").alias("crew"), _node("city").alias("city")
    )

    nodes = (
        pair_counts.select(
            F.explode(F.array(_node("crew"), _node("city"))).alias("node"), "visits"
        )
        .groupBy("node")
        .agg(F.sum("visits").alias("visits"))
        .join(connected_components(edges, "crew", "city"), "node", "left")
        .select(
            "node.*",
            "visits",
            F.coalesce("component", "node")["name"].alias("territory"),
        )
    )
    is_city = F.col("kind") == "city"
    totals = nodes.groupBy("territory").agg(
        F.count_if(is_city).alias("territory_cities"),
        F.count_if(~is_city).alias("territory_crews"),
        F.sum(F.when(is_city, F.col("visits"))).alias("territory_visits"),
    )
    return (
        nodes.where(is_city)
        .join(totals, "territory")
        .select(F.col("name").alias("city"), *totals.columns)
    )
