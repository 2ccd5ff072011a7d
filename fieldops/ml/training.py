"""Model training, scoring and persistence.

Training scans its input hundreds of times. Most models use ids, counts and date parts as features, and
their distinct combinations grow more slowly than the number of visits. Rows with identical features are
therefore aggregated into one weighted point first, so only that aggregation reads every row. The travel
and ideal-time models have few duplicate feature rows, so they take longest to train.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml import Model, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.errors import MissingInputError, NoTrainingRowsError
from fieldops.files import Location
from fieldops.ml.preparation import FEATURES_COL, Preparation, get_feature_slots
from fieldops.ml.settings import Boosting
from fieldops.scratch import checkpoint, materialize

LABEL, WEIGHT = "label", "weight"

# Training makes thousands of short passes over (points x features) values. Below the minimum, task startup
# costs more than the work itself; the maximum limits a cached partition to a few hundred megabytes.
MIN_VALUES_PER_TASK = 500_000
MAX_VALUES_PER_TASK = 30_000_000
# Approximate per-point boosting overhead (node lookup and residual caching), in equivalent feature values.
BOOSTING_VALUES_PER_POINT = 128
MIN_BOOSTING_VALUES_PER_TASK = 1_000_000
# These task counts, and multiples of the last one, divide evenly across many common core counts.
EVEN_TASK_COUNTS = (1, 2, 4, 8, 12, 24)

# Maps (point count, feature count) to a partition count. Spark seeds its sampling per partition, so the
# result must depend only on the data, never on the cluster.
type Layout = Callable[[int, int], int]


@dataclass(frozen=True)
class TrainedModel:
    """A fitted model and the rows it applies to. Each row's ``split`` is 'train', 'test' or 'unused'."""

    name: str
    label: str
    model: PipelineModel
    rows: DataFrame


class TrainingSet(NamedTuple):
    """Weighted ``points``, their count (``size``), and the row count before aggregation (``rows``)."""

    points: DataFrame
    size: int
    rows: int


def few_tasks(points: int, width: int) -> int:
    """Return the task count for lightweight or concurrent fits. Count and size grow together, up to a size cap."""
    num_values = points * width
    return max(
        math.ceil(math.sqrt(num_values / MIN_VALUES_PER_TASK)),
        math.ceil(num_values / MAX_VALUES_PER_TASK),
    )


def full_waves(points: int, width: int) -> int:
    """Return the task count for a boosting fit that runs alone, rounded up to fill whole task waves.

    Each pass waits for its last task: 13 tasks on 12 cores would take two waves, with 11 cores idle in the second.
    """
    cost = points * (width + BOOSTING_VALUES_PER_POINT)
    min_tasks = max(
        math.isqrt(cost // MIN_BOOSTING_VALUES_PER_TASK),
        math.ceil(points * width / MAX_VALUES_PER_TASK),
    )
    step = next(
        (count for count in EVEN_TASK_COUNTS if count >= min_tasks),
        EVEN_TASK_COUNTS[-1],
    )
    return math.ceil(min_tasks / step) * step


def _partition_for_training(
    df: DataFrame,
    num_points: int,
    preparation: Preparation,
    layout: Layout,
    keys: Sequence[str],
    *extra_cols: str,
) -> DataFrame:
    """Repartition materialized points for iterative training and return their features and ``extra_cols``.

    Points are partitioned and sorted by ``keys`` so that a seeded fit is reproducible. Checkpointing
    keeps the query plan out of each pass's tasks and avoids recomputing points after an executor
    is lost.
    """
    if num_points == 0 or not preparation.slots:
        raise NoTrainingRowsError("there is nothing to learn from")
    num_partitions = layout(num_points, len(preparation.slots))
    points = preparation.transform(
        df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    )
    # Clear the metadata so indicators are treated as continuous, not categorical. The same trees train faster.
    return checkpoint(
        points.select(FEATURES_COL, *extra_cols).withMetadata(FEATURES_COL, {})
    )


def _aggregate_weighted_points(
    df: DataFrame,
    preparation: Preparation,
    layout: Layout,
    keys: Sequence[str],
    *agg_exprs: Column,
) -> TrainingSet:
    """Group rows by ``keys`` into one point per group, weighted by its row count."""
    points = materialize(df.groupBy(*keys).agg(F.count("*").alias(WEIGHT), *agg_exprs))
    num_points, num_rows = points.agg(F.count("*"), F.sum(WEIGHT)).first()
    return TrainingSet(
        _partition_for_training(
            points, num_points, preparation, layout, keys, WEIGHT, LABEL
        ),
        num_points,
        num_rows,
    )


def build_regression_set(
    df: DataFrame, preparation: Preparation, label: str, layout: Layout = few_tasks
) -> TrainingSet:
    """Aggregate rows with identical features into a weighted mean label, which is equivalent under squared loss.

    Labels are summed as decimals, so the mean does not depend on row order.
    """
    mean = F.sum(F.col(label).cast("decimal(28, 10)")).cast("double") / F.count("*")
    return _aggregate_weighted_points(
        df, preparation, layout, preparation.inputs, mean.alias(LABEL)
    )


def build_classification_set(
    df: DataFrame, preparation: Preparation, label: str, layout: Layout = few_tasks
) -> TrainingSet:
    labelled_df = df.withColumn(LABEL, F.col(label).cast("double"))
    return _aggregate_weighted_points(
        labelled_df, preparation, layout, [*preparation.inputs, LABEL]
    )


def build_clustering_points(
    materialized_df: DataFrame, preparation: Preparation, keys: Sequence[str]
) -> DataFrame:
    """Build one point per row, since measurements rarely repeat. ``keys`` spread any duplicates across partitions."""
    return _partition_for_training(
        materialized_df,
        materialized_df.count(),
        preparation,
        few_tasks,
        [*keys, *preparation.inputs],
    )


def fit_boosted_trees(
    estimator_cls: type[GBTRegressor | GBTClassifier],
    training_set: TrainingSet,
    boosting: Boosting,
) -> Model:
    return estimator_cls(
        weightCol=WEIGHT, **boosting.spark_params(training_set.rows)
    ).fit(training_set.points)


def fit_regressor(
    train_df: DataFrame, preparation: Preparation, label: str, boosting: Boosting
) -> PipelineModel:
    """Fit a GBT regressor and return it in a pipeline with its preprocessing stages."""
    return preparation.followed_by(
        fit_boosted_trees(
            GBTRegressor,
            build_regression_set(train_df, preparation, label, full_waves),
            boosting,
        )
    )


def fit_classifier(
    train_df: DataFrame, preparation: Preparation, label: str, boosting: Boosting
) -> PipelineModel:
    """Fit a GBT classifier on a 0/1 label and return it in a pipeline with its preprocessing stages."""
    training_set = build_classification_set(train_df, preparation, label, full_waves)
    return preparation.followed_by(
        fit_boosted_trees(GBTClassifier, training_set, boosting)
    )


def score(df: DataFrame, model: PipelineModel, output: str) -> DataFrame:
    """Append a regressor's prediction, or a classifier's probability of class 1, to every row."""
    scored_df = model.transform(df)
    result = (
        vector_to_array(F.col("probability"))[1]
        if "probability" in scored_df.columns
        else F.col("prediction")
    )
    return scored_df.select(*df.columns, result.alias(output, metadata={}))


def score_scenario(
    df: DataFrame, model: PipelineModel, overrides: Mapping[str, Column], output: str
) -> DataFrame:
    """Append the prediction with ``overrides`` applied, preserving the original column values in the result."""
    scenario_df = df.withColumns(
        {**{f"{name}_actual": F.col(name) for name in overrides}, **overrides}
    )
    restored_df = score(scenario_df, model, output).withColumns(
        {name: F.col(f"{name}_actual") for name in overrides}
    )
    return restored_df.select(*df.columns, output)


def get_feature_importances(model: PipelineModel) -> dict[str, float]:
    """Return gain-based importance per input column, descending. A categorical column's indicators are summed."""
    importances = Counter()
    for feature, importance in zip(
        get_feature_slots(model.stages),
        model.stages[-1].featureImportances.toArray(),
        strict=True,
    ):
        importances[feature] += float(importance)
    return dict(importances.most_common())


def save_model(model: PipelineModel, path: str) -> None:
    """Save a model with its preprocessing stages, overwriting any existing model."""
    model.write().overwrite().save(path)


def load_model(spark: SparkSession, path: str) -> PipelineModel:
    if not Location(spark, path).exists():
        raise MissingInputError(f"no model at {path}")
    return PipelineModel.read().session(spark).load(path)
