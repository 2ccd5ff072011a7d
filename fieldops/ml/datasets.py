"""Training data preparation steps, each exposed as a DataFrame for inspection."""

import math
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.times import timestamp_ntz_literal
from fieldops.ml.models import DURATION_FEATURES, IDEAL_CATEGORIES
from fieldops.ml.preparation import OneHotEncoding, standardize
from fieldops.operators import sampling
from fieldops.plans.features import (
    DEFAULT_AS_OF,
    in_horizon,
    read_filtered_visits,
    read_features,
)
from fieldops.schemas import VISIT_KEY
from fieldops.scratch import materialize

# Cutoff for time-based splits: visits requested before this date form the training set.
DEFAULT_TRAINING_END = date(2025, 1, 1)


def requested_before(cutoff: date) -> Column:
    """Return whether the visit was requested before ``cutoff``; false, not null, if ``requested_at`` is null."""
    return F.coalesce(
        F.col("requested_at") < timestamp_ntz_literal(cutoff), F.lit(False)
    )


def _outcomes_in_horizon(spark: SparkSession, input_dir: str, as_of: date) -> DataFrame:
    return (
        read_filtered_visits(spark, input_dir)
        .where(in_horizon(as_of))
        .select(*VISIT_KEY, "outcome_id")
    )


def class_distribution(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Count visits per outcome class and channel, before and after balancing."""
    return sampling.class_distribution(
        _outcomes_in_horizon(spark, input_dir, as_of), "outcome_id", ["channel"]
    )


def balance_classes(
    spark: SparkSession, input_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Deterministically sample equal numbers of effective and failed visits within each channel."""
    outcomes = materialize(_outcomes_in_horizon(spark, input_dir, as_of))
    return sampling.balance_classes(outcomes, "outcome_id", ["channel"], VISIT_KEY)


def holdout_split(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deterministically assign visits to an exact 80/20 train/test split and three cross-validation folds."""
    visits = read_features(spark, input_dir, VISIT_KEY)
    fold = sampling.holdout_fold(visits, VISIT_KEY)
    num_test_rows = F.lit(math.ceil(visits.count() * sampling.TEST_SHARE)).cast(
        "bigint"
    )
    return visits.withColumns(
        {"test_rows": num_test_rows, "is_test": fold.isNull(), "fold": fold}
    )


def impute_and_standardize(
    spark: SparkSession, input_dir: str, training_end: date = DEFAULT_TRAINING_END
) -> DataFrame:
    """Impute and standardise the duration model's features using statistics from training rows only."""
    features = read_features(spark, input_dir, ["requested_at", *DURATION_FEATURES])
    df = features.select(
        *VISIT_KEY, requested_before(training_end).alias("is_train"), *DURATION_FEATURES
    )
    return standardize(df, df.where("is_train"), DURATION_FEATURES).drop(
        *DURATION_FEATURES
    )


def one_hot_encode(
    spark: SparkSession, input_dir: str, training_end: date = DEFAULT_TRAINING_END
) -> DataFrame:
    """One-hot encode order type, city and crew, applying the training set's vector layout to later visits.

    Returns each row's active indices; models receive the same encoding as a sparse vector.
    """
    df = read_features(spark, input_dir, ["requested_at", *IDEAL_CATEGORIES])
    encoding = OneHotEncoding.fit(
        df.where(requested_before(training_end)), IDEAL_CATEGORIES
    )
    return (
        PipelineModel(encoding.stages)
        .transform(df)
        .select(
            *VISIT_KEY,
            F.lit(len(encoding.slots)).alias("vector_size"),
            encoding.position("order_type").alias("type_position"),
            encoding.position("city").alias("city_position"),
            encoding.position("crew").alias("crew_position"),
        )
    )
