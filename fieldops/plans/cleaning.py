"""Clean visits: correct labels, parse order numbers, and repair missing or reversed timestamps."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import (
    CHANNELS,
    CORRECT_DEPOT,
    OUTCOME_EFFECTIVE,
    OUTCOME_FAILED,
    MISTYPED_DEPOT,
    Channel,
)
from fieldops.functions.numbers import leading_number, to_int_or
from fieldops.functions.text import recode, replace_prefix
from fieldops.functions.times import HOUR, whole_minutes
from fieldops.operators.columns import union_sources
from fieldops.operators.timeline import (
    FillRule,
    clamp_intervals,
    impute_by_mean_lag,
    impute_timeline,
    mean_lag,
)
from fieldops.plans.staging import (
    add_state_suffix,
    staged_orders,
    standardize_column_names,
)
from fieldops.schemas import LONG, ROW_KEY, TIMES, VISIT_KEY, schema_of
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import read_order_sheets

# Mean lag from request to dispatch per channel, in microseconds.
type DispatchLags = Mapping[str, int | None]

# Travel and work are each assumed to take an hour when their end time is missing.
DEFAULT_FILLS = (
    FillRule("travel_end", "travel_start", HOUR),
    FillRule("work_start", "travel_end"),
    FillRule("work_end", "work_start", HOUR),
)
INTERVALS = (("travel_start", "travel_end"), ("work_start", "work_end"))


def is_failed() -> Column:
    return F.col("outcome") == OUTCOME_FAILED


def is_effective() -> Column:
    return F.col("outcome") == OUTCOME_EFFECTIVE


def has_order_number() -> Column:
    """Check whether a visit maps to a specific order; 0 is the sentinel for unparseable references."""
    return F.col("order_id") != 0


def _parse_order_number(channel: Channel) -> Column:
    reference = F.col("order_ref")
    return (
        leading_number(reference)
        if channel.compound_reference
        else to_int_or(reference, None)
    )


def parse_order_numbers(
    staged: DataFrame, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Replace ``order_ref`` with ``order_id``. Unparseable references become 0 if compound, otherwise null."""
    if staged.schema["order_ref"].dataType != LONG:
        order_id_by_channel = {
            channel.name: _parse_order_number(channel) for channel in channels
        }
        staged = staged.withColumn(
            "order_ref", recode(F.col("channel"), order_id_by_channel)
        )
    return staged.withColumnRenamed("order_ref", "order_id")


def conform_visits(
    staged: DataFrame, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Parse order numbers, correct the mistyped depot, and default null outcomes to effective."""
    crew = replace_prefix(F.col("crew"), MISTYPED_DEPOT, CORRECT_DEPOT)
    return (
        parse_order_numbers(staged, channels)
        .withColumn("crew", crew)
        .fillna({"outcome": OUTCOME_EFFECTIVE})
    )


def conform_sheets(
    sheets: Mapping[Channel, DataFrame], keep: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Convert raw sheets to conformed visits, cleaning each before the union to avoid casting numbers to strings."""
    return add_state_suffix(
        union_sources(
            conform_visits(standardize_column_names(sheet, channel, keep), [channel])
            for channel, sheet in sheets.items()
        )
    )


def _lag_table(visits: DataFrame) -> DataFrame:
    return mean_lag(visits, "requested_at", "travel_start", by="channel")


def compute_dispatch_lags(visits: DataFrame) -> DispatchLags:
    """Collect the mean dispatch lag per channel. Using the lags as literals avoids a join during imputation."""
    return dict(_lag_table(visits).collect())


def store_dispatch_lags(
    output: OutputFolder, table: str, visits: DataFrame
) -> DispatchLags:
    """Compute and persist the dispatch lags so that later runs can impute timestamps consistently."""
    return dict(output.write_table(table, _lag_table(visits)).collect())


def read_dispatch_lags(output: OutputFolder, table: str) -> DispatchLags:
    return dict(
        output.read_table(
            table, schema_of(("channel", "mean_lag_us"), mean_lag_us=LONG)
        ).collect()
    )


def repaired_travel_start(lags: DispatchLags) -> Column:
    return impute_by_mean_lag("travel_start", "requested_at", "channel", lags)


def impute_times(visits: DataFrame, lags: DispatchLags) -> DataFrame:
    return impute_timeline(
        visits.withColumn("travel_start", repaired_travel_start(lags)), DEFAULT_FILLS
    )


def repair_times(visits: DataFrame, lags: DispatchLags | None = None) -> DataFrame:
    """Impute missing timestamps, then clamp reversed intervals and add ``response_min``.

    Travel and work are clamped independently, so work may still precede travel. If ``lags`` is
    omitted, it is computed from ``visits``.
    """
    imputed = impute_times(
        visits, compute_dispatch_lags(visits) if lags is None else lags
    )
    response_min = whole_minutes(F.col("requested_at"), F.col("travel_start"))
    return clamp_intervals(imputed, INTERVALS).withColumn("response_min", response_min)


def conform_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Conform both channels to one schema, with corrected cities, crews, order numbers and outcomes.

    No rows are dropped and no timestamps are changed.
    """
    return conform_sheets(read_order_sheets(spark, input_dir))


def repair_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each visit's repaired timestamps and flag whether any were imputed or clamped."""
    visits = staged_orders(spark, input_dir).withColumn("recorded", F.array(*TIMES))
    is_repaired = F.array(*TIMES) != F.col("recorded")
    return repair_times(visits).select(
        *VISIT_KEY, *TIMES, "response_min", is_repaired.alias("repaired")
    )
