"""Feature and target drift relative to the training period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.times import period_key
from fieldops.ml.datasets import DEFAULT_TRAINING_END, requested_before
from fieldops.operators.ordering import add_running_total
from fieldops.plans.etl import unified_visits
from fieldops.plans.features import drop_outliers
from fieldops.schemas import COUNTS, LABEL_IDS
from fieldops.scratch import materialize, materialize_for_join

NUMERIC_FEATURES = (*COUNTS, "response_min", "service_min", "travel_min")
CATEGORICAL_FEATURES = tuple(LABEL_IDS.values())

_COMPARISON_KEY = ["channel", "month_start", "feature", "train_rows", "month_rows"]


def _build_histograms(features: DataFrame, training_end: date) -> DataFrame:
    """Count rows per channel, feature, value and ``month_start``, which is null for the training period."""
    month = F.when(
        ~requested_before(training_end), period_key(F.col("requested_at"), "month")
    ).alias("month_start")
    # Keep categorical IDs in a separate column, since large IDs would collide if cast to double.
    stack_args = [f"'{name}', double({name}), NULL" for name in NUMERIC_FEATURES] + [
        f"'{name}', NULL, {name}" for name in CATEGORICAL_FEATURES
    ]
    unpivot_expr = F.expr(
        f"stack({len(stack_args)}, {', '.join(stack_args)}) AS (feature, number, category)"
    )
    long_form = features.where("requested_at IS NOT NULL").select(
        "channel", month, unpivot_expr
    )
    return materialize(
        long_form.groupBy(*long_form.columns).agg(F.count("*").alias("rows"))
    )


def compute_feature_drift(features: DataFrame, training_end: date) -> DataFrame:
    """Compare each channel's monthly feature distributions from ``training_end`` onward with its training period.

    Proportions are compared by cross-multiplying integer counts, so identical distributions give exactly 0.
    """
    histograms = _build_histograms(features, training_end)
    period_sizes = (
        histograms.where(F.col("feature") == CATEGORICAL_FEATURES[0])
        .groupBy("channel", "month_start")
        .agg(F.sum("rows"))
    )
    train_sizes = (
        period_sizes.where("month_start IS NULL")
        .drop("month_start")
        .toDF("channel", "train_rows")
    )
    sample_sizes = materialize_for_join(
        period_sizes.dropna()
        .toDF("channel", "month_start", "month_rows")
        .join(train_sizes, "channel")
    )

    row_count = F.col("rows").cast("decimal(19, 0)")
    train_histograms = (
        histograms.where("month_start IS NULL")
        .drop("month_start")
        .join(sample_sizes, "channel")
    )
    monthly_histograms = histograms.join(
        sample_sizes, ["channel", "month_start"]
    ).withColumn("gap", row_count * F.col("train_rows"))
    signed_counts = monthly_histograms.unionByName(
        train_histograms.withColumn("gap", -row_count * F.col("month_rows"))
    )
    diffs = materialize(
        signed_counts.groupBy(*_COMPARISON_KEY, "number", "category").agg(
            F.sum("gap").alias("gap")
        )
    )

    is_numeric = F.col("feature").isin(*NUMERIC_FEATURES)
    cumulative_diffs = add_running_total(
        diffs.where(is_numeric), _COMPARISON_KEY, ["number"], "gap", "lead"
    )
    ks_stats = cumulative_diffs.groupBy(*_COMPARISON_KEY).agg(
        F.lit("ks").alias("measure"), F.expr("double(max(abs(lead))) AS gap")
    )
    total_variation = (
        diffs.where(~is_numeric)
        .groupBy(*_COMPARISON_KEY)
        .agg(F.lit("total_variation"), F.expr("sum(abs(gap)) / 2D"))
    )
    drift_expr = "least(gap / (double(train_rows) * month_rows), 1D) AS drift"
    return ks_stats.union(total_variation).selectExpr(
        *_COMPARISON_KEY[:3], "measure", *_COMPARISON_KEY[3:], drift_expr
    )


def feature_drift_report(
    spark: SparkSession, input_dir: str, training_end: date = DEFAULT_TRAINING_END
) -> DataFrame:
    """Report monthly feature and target drift, to help decide when to retrain.

    ``drift`` ranges from 0 to 1. It is the exact Kolmogorov-Smirnov distance for counts and durations, and the
    total variation distance for categorical IDs, with null treated as its own category.
    """
    return compute_feature_drift(
        drop_outliers(unified_visits(spark, input_dir)), training_end
    )
