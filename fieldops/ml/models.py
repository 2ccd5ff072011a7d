"""Training data, features and evaluation for the five visit models.

The features leak the targets: the four counts include a visit's own outcome, and the travel model uses the
travel end date. Held-out scores therefore measure descriptive fit rather than forecast accuracy; for that, see
:func:`fieldops.ml.forecasts.duration_model_backtest`.
"""

import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.channels import OUTCOME_EFFECTIVE_ID, OUTCOME_FAILED_ID
from fieldops.functions.times import offset_month_number
from fieldops.ml.metrics import classification_scores, regression_errors
from fieldops.ml.preparation import (
    OneHotEncoding,
    Preparation,
    build_fill_missing_exprs,
    build_preparation,
    fit_standardization,
)
from fieldops.ml.settings import Boosting
from fieldops.ml.training import (
    TrainedModel,
    fit_classifier,
    fit_regressor,
    save_model,
    score,
    score_scenario,
)
from fieldops.operators.categories import sorted_levels
from fieldops.operators.outliers import filter_sigma
from fieldops.operators.sampling import (
    balance_classes,
    class_distribution,
    holdout_fold,
)
from fieldops.plans.features import FORECAST_MONTHS, TRAVEL_SIGMAS
from fieldops.schemas import COUNTS, VISIT_KEY
from fieldops.sources.outputs import OutputFolder

log = logging.getLogger(__name__)

SERVICE_DURATION = "service_duration"
EFFECTIVENESS = "effectiveness"
RESPONSE_TIME = "response_time"
IDEAL_TIME = "ideal_time"
TRAVEL_TIME = "travel_time"
UNTUNED_TRAVEL_TIME = "travel_time_untuned"
# Models that are saved and used for the published predictions.
MODEL_NAMES = (SERVICE_DURATION, EFFECTIVENESS, RESPONSE_TIME, IDEAL_TIME, TRAVEL_TIME)

ORDER_FEATURES = ("city_id", "channel_id", "type_id", "subtype_id")
BASE_FEATURES = (*ORDER_FEATURES, *COUNTS)
DURATION_FEATURES = ("forecast_quarter", *BASE_FEATURES)
REQUEST_CALENDAR = ("request_weekday", "request_month")
TRAVEL_CALENDAR = (
    "travel_start_weekday",
    "travel_start_month",
    "travel_end_weekday",
    "travel_end_month",
)
IDEAL_CATEGORIES = ("order_type", "city", "crew")
TRAVEL_FEATURES = (
    *REQUEST_CALENDAR,
    *TRAVEL_CALENDAR,
    "crew_id",
    "response_min",
    *BASE_FEATURES,
)

# Feature table columns required by each model.
INPUTS = {
    SERVICE_DURATION: (*DURATION_FEATURES, "service_min"),
    EFFECTIVENESS: (*BASE_FEATURES, "in_horizon", "outcome_id"),
    RESPONSE_TIME: (*BASE_FEATURES, "in_horizon", "response_min"),
    IDEAL_TIME: (*IDEAL_CATEGORIES, *REQUEST_CALENDAR, "service_min"),
    TRAVEL_TIME: (*TRAVEL_FEATURES, "travel_min"),
}

TRAIN, TEST, UNUSED = "train", "test", "unused"


def in_split(name: str) -> Column:
    return F.col("split") == name


def split_rows(df: DataFrame, is_eligible: Column | bool = True) -> DataFrame:
    """Add ``split`` and ``fold``, assigning eligible rows to train or test and marking the rest unused."""
    is_eligible = F.lit(is_eligible)
    fold = holdout_fold(df.where(is_eligible), VISIT_KEY)
    split = (
        F.when(~is_eligible, UNUSED).when(F.col("fold").isNull(), TEST).otherwise(TRAIN)
    )
    return df.withColumn("fold", F.when(is_eligible, fold)).withColumn("split", split)


def fit_scaling(
    train: DataFrame, feature_cols: Sequence[str], fill: float | None = None
) -> Preparation:
    return build_preparation(fit_standardization(train, feature_cols, fill))


def _fit_regressor(
    name: str,
    label_col: str,
    df: DataFrame,
    preparation: Preparation,
    boosting: Boosting,
) -> TrainedModel:
    model = fit_regressor(df.where(in_split(TRAIN)), preparation, label_col, boosting)
    return TrainedModel(name, label_col, model, df)


def fit_duration_pipeline(
    train: DataFrame,
    boosting: Boosting,
    feature_cols: Sequence[str] = DURATION_FEATURES,
) -> PipelineModel:
    """Fit a service-duration model on all given rows, for callers that choose their own training period."""
    return fit_regressor(
        train, fit_scaling(train, feature_cols), "service_min", boosting
    )


def fit_service_duration(features: DataFrame, boosting: Boosting) -> TrainedModel:
    df = split_rows(features)
    preparation = fit_scaling(df.where(in_split(TRAIN)), DURATION_FEATURES)
    return _fit_regressor(SERVICE_DURATION, "service_min", df, preparation, boosting)


def fit_effectiveness(features: DataFrame, boosting: Boosting) -> TrainedModel:
    """Fit the outcome classifier on visits within the horizon, balancing effective and failed visits per channel."""
    balanced = balance_classes(
        features.where("in_horizon"), "outcome_id", ["channel"], VISIT_KEY
    )
    df = split_rows(
        balanced,
        F.col("selected")
        & F.col("outcome_id").isin(OUTCOME_FAILED_ID, OUTCOME_EFFECTIVE_ID),
    )
    preparation = build_preparation(build_fill_missing_exprs(BASE_FEATURES))
    model = fit_classifier(
        df.where(in_split(TRAIN)), preparation, "outcome_id", boosting
    )
    return TrainedModel(EFFECTIVENESS, "outcome_id", model, df)


def fit_response_time(features: DataFrame, boosting: Boosting) -> TrainedModel:
    """Fit on rows within the horizon that have no null features. Missing features are imputed as 0 when scoring."""
    has_all_features = F.expr(
        " AND ".join(f"{name} IS NOT NULL" for name in BASE_FEATURES)
    )
    df = split_rows(features, F.col("in_horizon") & has_all_features)
    preparation = fit_scaling(df.where(in_split(TRAIN)), BASE_FEATURES, fill=0.0)
    return _fit_regressor(RESPONSE_TIME, "response_min", df, preparation, boosting)


def fit_ideal_time(features: DataFrame, boosting: Boosting) -> TrainedModel:
    """Fit the ideal-time model, which stores category levels and city codes derived from all rows.

    Emergency causes are free text, so misspellings raise order type cardinality as data grows. Trees cannot split
    on a level with fewer training rows than the minimum leaf size, so a pair of such levels takes up no feature
    slot during training.
    """
    df = split_rows(features)
    train = df.where(in_split(TRAIN))
    num_train_rows = train.count()
    splittable_levels = sorted_levels(
        train,
        IDEAL_CATEGORIES,
        min_rows=boosting.min_leaf_share(num_train_rows) * num_train_rows,
    )
    encoding = OneHotEncoding.fit_pairs(features, splittable_levels)
    preparation = build_preparation(
        build_fill_missing_exprs(REQUEST_CALENDAR), encoding, ["city"]
    )
    return _fit_regressor(IDEAL_TIME, "service_min", df, preparation, boosting)


def split_travel_rows(features: DataFrame) -> DataFrame:
    """Drop travel-time outliers and assign the remaining rows to train or test."""
    return split_rows(filter_sigma(features, "travel_min", TRAVEL_SIGMAS))


def fit_travel_preparation(train: DataFrame) -> Preparation:
    return fit_scaling(train, TRAVEL_FEATURES)


def fit_untuned_travel_time(features: DataFrame, boosting: Boosting) -> TrainedModel:
    df = split_travel_rows(features)
    preparation = fit_travel_preparation(df.where(in_split(TRAIN)))
    return _fit_regressor(UNTUNED_TRAVEL_TIME, "travel_min", df, preparation, boosting)


def forecast_ideal_time(
    df: DataFrame, model: PipelineModel, wrap: bool = False
) -> DataFrame:
    """Add ``future_month`` (the request month plus three) and ``ideal_min_pred`` for that month.

    Unless ``wrap`` is set, month numbers go up to 15; the trees treat values above 12 as December.
    """
    future_df = df.withColumn(
        "future_month",
        offset_month_number(F.col("request_month"), FORECAST_MONTHS, wrap),
    )
    return score_scenario(
        future_df, model, {"request_month": F.col("future_month")}, "ideal_min_pred"
    )


def classify_outcome(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the probability ``p_effective`` and ``outcome_pred``, which is 1 if it exceeds 0.5 and 0 otherwise."""
    scored = score(df, model, "p_effective")
    return scored.withColumn(
        "outcome_pred", (F.col("p_effective") > 0.5).cast("bigint")
    )


def compute_held_out_metrics(trained: TrainedModel) -> DataFrame:
    test = trained.rows.where(in_split(TEST))
    if trained.name == EFFECTIVENESS:
        return classification_scores(
            classify_outcome(test, trained.model), trained.label, "outcome_pred"
        )
    return regression_errors(
        score(test, trained.model, "predicted"), trained.label, "predicted"
    )


def write_report(output: OutputFolder, name: str, report: DataFrame) -> DataFrame:
    """Write and log a small summary table."""
    saved_report = output.write_table(name, report)
    if log.isEnabledFor(logging.INFO):
        log.info("%s:\n%s", name, saved_report.toPandas().to_string(index=False))
    return saved_report


def publish_model(output: OutputFolder, trained: TrainedModel) -> DataFrame:
    """Save a model, overwriting any previous version, then report and return its held-out metrics."""
    save_model(trained.model, output.model_path(trained.name))
    if trained.name == EFFECTIVENESS:
        write_report(
            output,
            f"{trained.name}_classes",
            class_distribution(trained.rows, trained.label, ["channel"]),
        )
    return write_report(
        output, f"{trained.name}_metrics", compute_held_out_metrics(trained)
    )
