"""Workload and failures: distinct orders per crew, and distinct failed orders per city, by month and day.

Counts are grouped by channel and dated by the repaired travel start. They are computed before the lookups,
so they include visits that are later dropped for a misspelt label.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.times import period_key
from fieldops.operators.period_counts import (
    attach_period_counts,
    daily_counts,
    distinct_counts_by_period,
)
from fieldops.plans.cleaning import conform_orders, is_failed, repair_times

# Maps each grouping column to the prefix of its monthly and daily count columns.
SUBJECTS = {"crew": "crew_orders", "city": "city_failed"}
COUNT_KEY = ("channel", "subject", "name")
# All input columns needed to compute the counts.
COUNTED_COLUMNS = ("channel", "order_id", "travel_start", "outcome", *SUBJECTS)


def order_counts(visits: DataFrame, subjects: Iterable[str] = SUBJECTS) -> DataFrame:
    """Count distinct orders in one scan of repaired visits, with one row per channel, subject, name and month."""
    masked = visits.withColumn("city", F.when(is_failed(), F.col("city")))
    unpivoted = masked.unpivot(
        ["channel", "order_id", "travel_start"], list(subjects), "subject", "name"
    )
    return distinct_counts_by_period(unpivoted, COUNT_KEY, "order_id", "travel_start")


def attach_subject_counts(
    df: DataFrame, counts: DataFrame, subject: str, time_column: str
) -> DataFrame:
    subject_counts = counts.where(F.col("subject") == subject).withColumnRenamed(
        "name", subject
    )
    return attach_period_counts(
        df, subject_counts, ["channel", subject], time_column, SUBJECTS[subject]
    )


def attach_order_counts(visits: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the four count columns to repaired visits.

    Crew counts are null when the crew or travel start is null. City failure counts are never null.
    """
    for subject in SUBJECTS:
        visits = attach_subject_counts(visits, counts, subject, "travel_start")
    has_crew_and_date = F.expr("crew IS NOT NULL AND travel_start IS NOT NULL")
    return visits.withColumns(
        {
            name: F.when(has_crew_and_date, F.col(name))
            for name in ("crew_orders_month", "crew_orders_day")
        }
    )


def _compute_daily_counts(
    spark: SparkSession, input_dir: str, subject: str, condition: Column
) -> DataFrame:
    visits = repair_times(conform_orders(spark, input_dir)).withColumn(
        "order_id", F.when(condition, F.col("order_id"))
    )
    column_mapping = {
        "day_count": f"{SUBJECTS[subject]}_day",
        "month_count": f"{SUBJECTS[subject]}_month",
    }
    counts = daily_counts(visits, ["channel", subject], "order_id", "travel_start")
    return counts.withColumnsRenamed(
        {"day": "visit_date", "rows": "visits", **column_mapping}
    )


def crew_workload(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each crew's visits and distinct orders per day, along with its distinct orders for that month."""
    return _compute_daily_counts(spark, input_dir, "crew", F.lit(True))


def city_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each city's distinct failed orders per day and month, for every day with a visit."""
    return _compute_daily_counts(spark, input_dir, "city", is_failed()).drop("visits")
