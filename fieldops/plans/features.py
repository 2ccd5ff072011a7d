"""Feature engineering: remove response and travel outliers, then add duration and calendar features."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import RESPONSE_CAPS
from fieldops.functions.numbers import round_to_int
from fieldops.functions.times import (
    calendar_parts,
    fractional_minutes,
    timestamp_ntz_literal,
    quarter_ordinal,
    shift_months,
)
from fieldops.operators.categories import category_codes
from fieldops.operators.columns import select_required
from fieldops.operators.order_statistics import add_group_medians
from fieldops.operators.outliers import (
    below_sigma_limit,
    column_moments,
    within_group_cap,
)
from fieldops.plans.etl import resolved_visits, unified_visits
from fieldops.schemas import COUNTS, UNIFIED_ORDERS, VISIT_KEY
from fieldops.scratch import materialize

# Default reporting date. It is never read from the system clock, so reruns are reproducible.
DEFAULT_AS_OF = date(2025, 3, 15)
FORECAST_MONTHS = 3
TRAVEL_CAP_MIN = 120
TRAVEL_SIGMAS = 2

# Start and end columns for each duration. Service time includes travel.
DURATIONS = {
    "service_min": ("travel_start", "work_end"),
    "work_min": ("work_start", "work_end"),
    "travel_min": ("travel_start", "travel_end"),
}


def add_durations(visits: DataFrame) -> DataFrame:
    return visits.withColumns(
        {
            name: fractional_minutes(F.col(start), F.col(end))
            for name, (start, end) in DURATIONS.items()
        }
    )


def within_response_cap() -> Column:
    return within_group_cap("channel", "response_min", RESPONSE_CAPS)


def within_travel_cap() -> Column:
    return F.col("travel_min") <= TRAVEL_CAP_MIN


def drop_outliers(visits: DataFrame) -> DataFrame:
    """Add durations and keep visits within both caps. Negative values are kept; null travel times are dropped."""
    return add_durations(visits).where(within_response_cap() & within_travel_cap())


def in_horizon(as_of: date) -> Column:
    """Check whether a visit was requested in or before the calendar quarter of ``as_of``."""
    request_quarter = quarter_ordinal(F.col("requested_at"))
    return F.coalesce(
        request_quarter <= quarter_ordinal(timestamp_ntz_literal(as_of)), F.lit(False)
    )


def add_calendar(visits: DataFrame) -> DataFrame:
    forecast_at = shift_months(F.col("requested_at"), FORECAST_MONTHS)
    return visits.withColumns(
        {
            **calendar_parts(F.col("requested_at"), "request"),
            **calendar_parts(F.col("travel_start"), "travel_start"),
            **calendar_parts(F.col("travel_end"), "travel_end"),
            "forecast_at": forecast_at,
            "forecast_quarter": quarter_ordinal(forecast_at),
        }
    )


def derive_features(visits: DataFrame, as_of: date) -> DataFrame:
    return add_calendar(drop_outliers(visits)).withColumn(
        "in_horizon", in_horizon(as_of)
    )


def build_feature_table(unified: DataFrame, as_of: date) -> DataFrame:
    """Derive all features from a unified table and materialize them, since every model scans them repeatedly."""
    visits = select_required(unified, UNIFIED_ORDERS.names, "the unified table").to(
        UNIFIED_ORDERS
    )
    return materialize(derive_features(visits, as_of))


def read_features(
    spark: SparkSession,
    input_dir: str,
    columns: Sequence[str],
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Return the visit key and the requested feature ``columns``, materialized for repeated scans.

    The four count columns need an extra pass, so they are computed only if one of them is requested.
    """
    read_visits = resolved_visits if set(COUNTS).isdisjoint(columns) else unified_visits
    features = derive_features(read_visits(spark, input_dir), as_of)
    return materialize(features.select(*dict.fromkeys((*VISIT_KEY, *columns))))


def read_filtered_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return non-outlier visits with their durations, for jobs that need no count or calendar features."""
    return drop_outliers(resolved_visits(spark, input_dir))


def build_features(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Prepare the model input: drop outliers, then derive durations, calendar features and city codes."""
    return category_codes(
        derive_features(unified_visits(spark, input_dir), as_of), "city", "city_code"
    )


def travel_sigma_filter(spark: SparkSession, input_dir: str) -> DataFrame:
    """Drop visits whose travel time is two or more standard deviations above the mean."""
    visits = read_features(spark, input_dir, ["travel_min"])
    moments = column_moments(visits, ["travel_min"])["travel_min"]
    statistics = {"mean_min": moments.mean, "stddev_min": moments.sample_deviation}
    inliers = visits.where(below_sigma_limit("travel_min", moments, TRAVEL_SIGMAS))
    return inliers.withColumns(
        {name: F.lit(value).cast("double") for name, value in statistics.items()}
    )


def group_median_durations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each visit with the exact median service time for its crew and for its city."""
    visits = read_features(spark, input_dir, ["crew", "city", "service_min"])
    medians = {"crew_median_min": ["crew"], "city_median_min": ["city"]}
    rounded = round_to_int(F.col("service_min")).alias("service_min_rounded")
    return add_group_medians(visits, "service_min", medians).select(
        *VISIT_KEY, "crew", "city", rounded, *medians
    )
