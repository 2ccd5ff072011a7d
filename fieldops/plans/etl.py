"""Per-channel ETL jobs and the unified order table used by the models and the dashboard."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import CHANNEL_IDS, CHANNELS, COMMERCIAL, EMERGENCY, Channel
from fieldops.concurrency import map_concurrently, run_concurrently
from fieldops.files import Location
from fieldops.functions.text import recode
from fieldops.headers import UNIFIED_HEADERS, channel_headers
from fieldops.operators.columns import union_sources
from fieldops.plans import staging
from fieldops.plans.cleaning import (
    conform_visits,
    conform_orders,
    conform_sheets,
    repair_times,
)
from fieldops.plans.labels import resolve_labels
from fieldops.plans.workload import attach_order_counts, order_counts
from fieldops.schemas import (
    CHANNEL_COLUMNS,
    COUNTS,
    ROW_KEY,
    STAGED_LOOKUP,
    STAGED_ORDERS,
    UNIFIED_ORDERS,
    schema_of,
)
from fieldops.scratch import materialize_for_join
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import (
    input_path,
    read_lookup_sheet,
    read_optional,
    read_order_sheets,
)

log = logging.getLogger(__name__)

UNIFIED_TABLE = "unified"


def add_channel_id(visits: DataFrame) -> DataFrame:
    return visits.withColumn(
        "channel_id", recode(F.col("channel"), CHANNEL_IDS).cast("bigint")
    )


def resolve_ids(repaired: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add label and channel ids, dropping visits that fail a required lookup."""
    return add_channel_id(resolve_labels(repaired, lookup))


def enrich_visits(repaired: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add order counts and resolved ids to repaired visits from any channel.

    The counts are computed first, from a narrow projection. As long as the counts and the lookup
    table are small enough to broadcast, the visits themselves are never shuffled.
    """
    counts = materialize_for_join(order_counts(repaired))
    return attach_order_counts(resolve_ids(repaired, lookup), counts)


def _repaired_visits_and_entries(
    spark: SparkSession, input_dir: str
) -> list[DataFrame]:
    return run_concurrently(
        spark,
        lambda: repair_times(conform_orders(spark, input_dir)),
        lambda: staging.read_label_entries(spark, input_dir),
    )


def _read_stored_unified(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read an earlier job's unified table. Return None if it is missing or ``folder`` also contains raw sheets."""
    output = OutputFolder(spark, folder)
    if (
        not output.has_table(UNIFIED_TABLE)
        or Location(spark, input_path(folder, COMMERCIAL.table)).exists()
    ):
        return None
    return output.read_table(UNIFIED_TABLE, UNIFIED_ORDERS)


def unified_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the unified table if ``input_dir`` is the output of a refresh, otherwise build it from the raw sheets."""
    if (stored := _read_stored_unified(spark, input_dir)) is not None:
        return stored
    return enrich_visits(*_repaired_visits_and_entries(spark, input_dir)).select(
        *UNIFIED_ORDERS.names
    )


def resolved_visits(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return :func:`unified_visits` without the four count columns, the only expensive part to compute."""
    if (stored := _read_stored_unified(spark, input_dir)) is not None:
        return stored.drop(*COUNTS)
    return resolve_ids(*_repaired_visits_and_entries(spark, input_dir))


def read_recorded_responses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return resolved visits with recorded request and dispatch times, which need no lag imputation."""
    recorded = conform_orders(spark, input_dir).where(
        "requested_at IS NOT NULL AND travel_start IS NOT NULL"
    )
    return resolve_ids(
        repair_times(recorded, {}), staging.read_label_entries(spark, input_dir)
    )


def _report_repeated_labels(
    output: OutputFolder, lookup: DataFrame, channel: Channel
) -> None:
    table_name = f"repeated_labels_{channel.slug}"
    used_by_channel = F.col("dimension").isin(*channel.lists.values())
    if not output.write_table(
        table_name, lookup.where(used_by_channel & (F.col("listings") > 1))
    ).isEmpty():
        log.warning(
            "some labels are listed twice and take their topmost id; see %s",
            output.table_path(table_name),
        )


def run_channel_etl(output: OutputFolder, channel: Channel) -> DataFrame:
    """Build and publish a channel's table and export from its staged table in ``output``."""
    staged = output.read_table(staging.staged_table_name(channel), STAGED_ORDERS)
    lookup = staging.label_entries(
        output.read_table(staging.STAGED_LOOKUP_TABLE, STAGED_LOOKUP)
    )
    _report_repeated_labels(output, lookup, channel)
    visits = enrich_visits(
        repair_times(conform_visits(staged, [channel])), lookup
    ).select(*ROW_KEY, *CHANNEL_COLUMNS)
    return output.publish(channel.slug, visits, channel_headers(channel))


def run_union(output: OutputFolder, key: Sequence[str] = ROW_KEY) -> DataFrame:
    """Union the channel tables in ``output`` into the unified table and export, treating missing tables as empty."""
    schema = schema_of((*key, *CHANNEL_COLUMNS))
    channel_tables = [
        read_optional(output.spark, output.table_path(c.slug), schema).withColumn(
            "channel", F.lit(c.name)
        )
        for c in CHANNELS
    ]
    return output.publish(
        UNIFIED_TABLE, add_channel_id(union_sources(channel_tables)), UNIFIED_HEADERS
    )


def write_channel_and_unified_tables(
    output: OutputFolder,
    visits: DataFrame,
    lookup: DataFrame,
    channels: Sequence[Channel] = CHANNELS,
    key: Sequence[str] = ROW_KEY,
) -> DataFrame:
    """Write a table for each of ``channels``, then the unified table."""

    def write_channel(channel: Channel) -> None:
        enriched = enrich_visits(
            repair_times(visits.where(F.col("channel") == channel.name)), lookup
        )
        output.write_table(channel.slug, enriched.select(*key, *CHANNEL_COLUMNS))

    map_concurrently(output.spark, write_channel, channels)
    return run_union(output, key)


def _channel_job(
    spark: SparkSession, input_dir: str, output_dir: str | None, channel: Channel
) -> DataFrame:
    output = OutputFolder(spark, output_dir)
    staged_tables = {
        staging.staged_table_name(channel): staging.staged_orders(
            spark, input_dir, [channel]
        ),
        staging.STAGED_LOOKUP_TABLE: staging.stage_lookup(
            read_lookup_sheet(spark, input_dir)
        ),
    }
    output.write_tables(staged_tables)
    return run_channel_etl(output, channel)


def commercial_etl(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the commercial channel end to end: repair timestamps, count orders and resolve labels.

    Visits with any null or unmatched label are dropped.
    """
    return _channel_job(spark, input_dir, output_dir, COMMERCIAL)


def emergency_etl(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the emergency channel end to end, keeping visits whose cause is unknown.

    Unparseable occurrence numbers all map to order 0 and count as a single order.
    """
    return _channel_job(spark, input_dir, output_dir, EMERGENCY)


def unify_orders(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    channels: Sequence[Channel] = CHANNELS,
) -> DataFrame:
    """Build the unified order table from both channels. Rows are not deduplicated."""
    visits = conform_sheets(read_order_sheets(spark, input_dir, channels))
    lookup = staging.read_label_entries(spark, input_dir)
    return write_channel_and_unified_tables(
        OutputFolder(spark, output_dir), visits, lookup, channels
    )


def unify_missing_channel(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the unified table when only the commercial sheet has been delivered.

    If an earlier run left an emergency table in ``output_dir``, it is included, but it is not required.
    """
    return unify_orders(spark, input_dir, output_dir, [COMMERCIAL])
