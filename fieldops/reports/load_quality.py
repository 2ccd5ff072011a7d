"""Data-quality reports on daily loads, timestamp repairs and dropped rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import CHANNELS
from fieldops.functions.text import recode
from fieldops.functions.times import HOUR, period_key
from fieldops.operators.outliers import below_sigma_limit, column_moments
from fieldops.plans.cleaning import (
    INTERVALS,
    conform_orders,
    compute_dispatch_lags,
    impute_times,
    repair_times,
)
from fieldops.plans.features import (
    TRAVEL_SIGMAS,
    add_durations,
    within_response_cap,
    within_travel_cap,
)
from fieldops.plans.labels import add_label_ids, passes_lookups
from fieldops.plans.staging import read_label_entries, union_sheets, staged_orders
from fieldops.schemas import SHEET_COLUMNS, TIMES
from fieldops.scratch import materialize
from fieldops.sources.tables import read_order_sheets

LATE_AFTER = 24 * HOUR
FUNNEL_STAGES = ("raw", "lookups", "response_cap", "travel_cap", "travel_sigma")


def timeline_repair_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each channel's mean dispatch lag and how many timestamps the repair imputed or moved forward."""
    visits = staged_orders(spark, input_dir)
    lags = compute_dispatch_lags(visits)
    imputed = impute_times(visits.withColumn("recorded", F.struct(*TIMES)), lags)

    def count_where(condition: str, name: str) -> Column:
        return F.count_if(F.expr(condition)).alias(name)

    return imputed.groupBy("channel").agg(
        F.count("*").alias("visits"),
        count_where(
            "recorded.requested_at IS NOT NULL AND recorded.travel_start IS NOT NULL",
            "lag_pairs",
        ),
        recode(F.col("channel"), lags).cast("bigint").alias("mean_lag_us"),
        *(
            count_where(
                f"recorded.{time} IS NULL AND {time} IS NOT NULL", f"filled_{time}"
            )
            for time in TIMES[1:]
        ),
        *(count_where(f"{end} < {start}", f"raised_{end}") for start, end in INTERVALS),
        count_where("travel_start IS NULL", "still_undated"),
    )


def row_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the visits retained and dropped per channel at each stage from the raw sheets to the scored table."""
    labelled = add_label_ids(
        repair_times(conform_orders(spark, input_dir)),
        read_label_entries(spark, input_dir),
    )
    stage_reached = F.lit(1)
    passes_filters = F.lit(True)
    for stage_no, condition in enumerate(
        (passes_lookups(), within_response_cap(), within_travel_cap()), start=2
    ):
        passes_filters &= condition
        stage_reached = F.when(passes_filters, stage_no).otherwise(stage_reached)
    visits = materialize(
        add_durations(labelled).select(
            "channel", "travel_min", stage_reached.alias("reached")
        )
    )

    passes_caps = F.col("reached") == len(FUNNEL_STAGES) - 1
    moments = column_moments(visits.where(passes_caps), ["travel_min"])["travel_min"]
    passes_all_stages = passes_caps & below_sigma_limit(
        "travel_min", moments, TRAVEL_SIGMAS
    )
    visits = visits.withColumn(
        "reached",
        F.when(passes_all_stages, len(FUNNEL_STAGES)).otherwise(F.col("reached")),
    )

    stage_counts = [
        F.struct(
            F.lit(channel.name).alias("channel"),
            F.lit(stage_no).alias("stage_no"),
            F.lit(stage).alias("stage"),
            F.expr(
                f"count_if(channel = '{channel.name}' AND reached >= {stage_no}) AS rows_left"
            ),
            F.expr(
                f"count_if(channel = '{channel.name}' AND reached = {stage_no - 1}) AS rows_lost"
            ),
        )
        for channel in CHANNELS
        for stage_no, stage in enumerate(FUNNEL_STAGES, start=1)
    ]
    return visits.agg(F.array(*stage_counts).alias("rows")).select(F.inline("rows"))


def daily_load_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count incomplete, late-arriving and resent (duplicate) visits in each daily load, using raw values.

    Resent rows are computed as the day's row count minus its first occurrences, which avoids self-joining duplicates.
    """
    group_keys = ["channel", "load_date"]
    raw = union_sheets(
        read_order_sheets(spark, input_dir), keep=["row_id", "loaded_at"]
    )
    visits = raw.withColumn("load_date", period_key(F.col("loaded_at"), "day"))
    load_counts = visits.groupBy(group_keys).agg(
        F.count("*").alias("loaded_rows"),
        F.count_if(F.expr(" OR ".join(f"{time} IS NULL" for time in TIMES))).alias(
            "incomplete_rows"
        ),
        F.count_if(F.col("loaded_at") - F.greatest(*TIMES) > F.lit(LATE_AFTER)).alias(
            "late_rows"
        ),
    )
    first_seen_counts = (
        visits.groupBy("channel", *SHEET_COLUMNS)
        .agg(F.min_by("load_date", "row_id").alias("load_date"))
        .groupBy(group_keys)
        .agg(F.count("*").alias("first_copies"))
    )
    duplicate_count = F.col("loaded_rows") - F.zeroifnull("first_copies")
    return (
        load_counts.join(first_seen_counts, group_keys, "left")
        .withColumn("resent_rows", duplicate_count)
        .drop("first_copies")
    )
