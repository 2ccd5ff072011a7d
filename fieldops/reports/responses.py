"""Reports on response time, measured from request to dispatch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import RESPONSE_CAPS
from fieldops.functions.text import recode
from fieldops.operators.clipping import iterative_sigma_clip
from fieldops.operators.ranking import rank_groups
from fieldops.plans.etl import read_recorded_responses, resolved_visits
from fieldops.plans.features import within_response_cap

SLOWEST_PER_CITY = 5
CONVERGED_SIGMAS = 3
RESPONSE_QUANTILES = {"p50_min": 0.5, "p90_min": 0.9, "p99_min": 0.99}
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def response_outlier_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the visits whose response time exceeds their channel's cap, before any filtering."""
    return (
        resolved_visits(spark, input_dir)
        .groupBy("channel")
        .agg(
            recode(F.col("channel"), RESPONSE_CAPS).cast("bigint").alias("cap_min"),
            F.count("*").alias("visits"),
            F.count_if(within_response_cap()).alias("kept"),
            F.count_if(~within_response_cap()).alias("over_cap"),
            F.count_if(F.col("response_min") < 0).alias("negative_response"),
            F.max("response_min").alias("max_response_min"),
        )
    )


def slowest_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the five longest recorded response times per channel and city, for follow-up."""
    group_cols = ["channel", "city"]
    order_by = [F.desc("response_min"), F.asc("row_id")]
    ranked = rank_groups(
        read_recorded_responses(spark, input_dir),
        group_cols,
        order_by,
        SLOWEST_PER_CITY,
        "wait_rank",
    )
    return ranked.select(
        *group_cols,
        "wait_rank",
        "row_id",
        "order_id",
        "crew",
        "requested_at",
        "response_min"
    )


def approx_response_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate median and tail response times per channel and city, in bounded memory."""
    estimates = F.percentile_approx(
        "response_min", list(RESPONSE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantiles = [
        estimates[index].alias(name) for index, name in enumerate(RESPONSE_QUANTILES)
    ]
    visits = resolved_visits(spark, input_dir)
    return visits.groupBy("channel", "city").agg(
        F.count("*").alias("visits"), *quantiles
    )


def converged_response_caps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Derive a response-time cap per channel and known order type by 3-sigma clipping until convergence."""
    visits = resolved_visits(spark, input_dir).where(F.col("type_id").isNotNull())
    caps = iterative_sigma_clip(
        visits, ["channel", "order_type"], "response_min", CONVERGED_SIGMAS
    )
    return caps.withColumnsRenamed(
        {"group_rows": "visits", "mean": "mean_min", "limit": "limit_min"}
    )
