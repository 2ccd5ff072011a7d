"""Heuristic baselines for the models, fitted on earlier requests and evaluated on later ones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import OUTCOME_EFFECTIVE_ID, OUTCOME_FAILED_ID
from fieldops.ml.datasets import DEFAULT_TRAINING_END, requested_before
from fieldops.ml.metrics import classification_scores, regression_errors
from fieldops.operators.joins import null_safe_join
from fieldops.plans.features import read_filtered_visits
from fieldops.scratch import materialize_for_join

TARGETS = ("service_min", "response_min", "travel_min")

_GROUP_COLUMNS = ["channel", "order_type"]


def _split_by_time(
    spark: SparkSession, input_dir: str, training_end: date
) -> tuple[DataFrame, DataFrame]:
    visits = read_filtered_visits(spark, input_dir).where(
        F.col("requested_at").isNotNull()
    )
    return visits.where(requested_before(training_end)), visits.where(
        ~requested_before(training_end)
    )


def regression_metrics(
    spark: SparkSession, input_dir: str, training_end: date = DEFAULT_TRAINING_END
) -> DataFrame:
    """Compute held-out errors for a baseline that predicts each target's mean per channel and order type.

    Groups unseen in training fall back to the global mean.
    """
    train, test = _split_by_time(spark, input_dir, training_end)
    sum_exprs = [
        F.sum(target).cast("double").alias(f"total_{target}") for target in TARGETS
    ]
    group_stats = materialize_for_join(
        train.groupBy(_GROUP_COLUMNS).agg(F.count("*").alias("visits"), *sum_exprs)
    )
    global_means = group_stats.selectExpr(
        *(f"sum(total_{target}) / sum(visits) AS {target}" for target in TARGETS)
    ).first()

    prediction_structs = [
        F.struct(
            F.lit(target).alias("target"),
            F.col(target).cast("double").alias("actual"),
            F.coalesce(
                F.col(f"total_{target}") / F.col("visits"), F.lit(global_means[target])
            ).alias("predicted"),
        )
        for target in TARGETS
    ]
    predictions = null_safe_join(test, group_stats, _GROUP_COLUMNS).select(
        F.inline(F.array(*prediction_structs))
    )
    return regression_errors(
        predictions.where("predicted IS NOT NULL"), "actual", "predicted", by=["target"]
    )


def classification_report(
    spark: SparkSession, input_dir: str, training_end: date = DEFAULT_TRAINING_END
) -> DataFrame:
    """Report held-out precision, recall and F1 for a failure-rate baseline.

    It predicts failure for each channel and order type whose training failure rate exceeds the global rate.
    """
    train, test = _split_by_time(spark, input_dir, training_end)
    count_exprs = {
        "visits": F.count("*"),
        "failed": F.count_if(F.col("outcome_id") == OUTCOME_FAILED_ID),
    }
    group_stats = materialize_for_join(
        train.groupBy(_GROUP_COLUMNS).agg(
            *(
                expr.cast("decimal(19, 0)").alias(name)
                for name, expr in count_exprs.items()
            )
        )
    )
    total_visits, total_failed = group_stats.agg(
        F.sum("visits"), F.sum("failed")
    ).first()

    has_high_failure_rate = F.col("failed") * F.lit(total_visits) > F.col(
        "visits"
    ) * F.lit(total_failed)
    predicted = F.when(has_high_failure_rate, OUTCOME_FAILED_ID).otherwise(
        OUTCOME_EFFECTIVE_ID
    )
    predictions = null_safe_join(test, group_stats, _GROUP_COLUMNS).where(
        F.lit(total_visits is not None)
    )
    return classification_scores(
        predictions.withColumn("predicted", predicted), "outcome_id", "predicted"
    )
