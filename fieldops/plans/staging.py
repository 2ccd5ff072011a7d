"""Staging: select the required columns of the raw sheets and standardize their names across both channels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.channels import CHANNELS, STATE_SUFFIX, SUFFIXED_CITIES, Channel
from fieldops.concurrency import map_concurrently
from fieldops.functions.numbers import to_int_or
from fieldops.functions.text import append_suffix_if_in
from fieldops.headers import LOOKUP_HEADERS
from fieldops.operators.columns import (
    conform_columns,
    map_columns,
    require_columns,
    union_sources,
)
from fieldops.operators.lookups import deduplicate_entries, unpivot_lists
from fieldops.schemas import LOOKUP_IDS, ROW_KEY, STAGED_LOOKUP
from fieldops.scratch import materialize_for_join
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import LOOKUP_TABLE, read_lookup_sheet, read_order_sheets

STAGED_LOOKUP_TABLE = "staged_lookup"


def staged_table_name(channel: Channel) -> str:
    return f"staged_{channel.slug}"


def add_state_suffix(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "city", append_suffix_if_in(F.col("city"), SUFFIXED_CITIES, STATE_SUFFIX)
    )


def standardize_column_names(
    sheet: DataFrame, channel: Channel, keep: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Select ``channel``, the ``keep`` columns and the eleven renamed sheet columns, without cleaning values."""
    column_mapping = {name: name for name in keep} | {
        header: name for name, header in channel.sheet_headers.items()
    }
    return conform_columns(sheet, column_mapping, channel.table).select(
        F.lit(channel.name).alias("channel"), "*"
    )


def union_sheets(
    sheets: Mapping[Channel, DataFrame], keep: Sequence[str] = ROW_KEY
) -> DataFrame:
    """Union raw sheets under the standard column names, casting ``order_ref`` to string."""
    return union_sources(
        standardize_column_names(sheet, channel, keep).withColumn(
            "order_ref", F.col("order_ref").cast("string")
        )
        for channel, sheet in sheets.items()
    )


def staged_orders(
    spark: SparkSession, input_dir: str, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    """Return the staged rows of the given channels without writing any output."""
    return add_state_suffix(union_sheets(read_order_sheets(spark, input_dir, channels)))


def stage_lookup(sheet: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse the lookup sheet's manually entered ids as integers; invalid or blank ids default to 0."""
    require_columns(sheet, STAGED_LOOKUP.names, LOOKUP_TABLE)
    return map_columns(sheet, list(LOOKUP_IDS.values()), to_int_or).select(
        *keep, *STAGED_LOOKUP.names
    )


def lookup_cells(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the staged lookup sheet to long format, including blank padding rows."""
    return unpivot_lists(stage_lookup(read_lookup_sheet(spark, input_dir)), LOOKUP_IDS)


def label_entries(staged_lookup: DataFrame) -> DataFrame:
    """Return deduplicated lookup entries, materialized once for reuse by the five label joins."""
    return materialize_for_join(
        deduplicate_entries(unpivot_lists(staged_lookup, LOOKUP_IDS))
    )


def read_label_entries(spark: SparkSession, input_dir: str) -> DataFrame:
    return label_entries(stage_lookup(read_lookup_sheet(spark, input_dir)))


def stage_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage both order sheets, adding the state suffix to the six cities whose lookup labels include it.

    Each channel is written and exported with its original sheet headers. No other cleaning is applied.
    """
    output = OutputFolder(spark, output_dir)

    def publish_channel(channel: Channel) -> DataFrame:
        staged = staged_orders(spark, input_dir, [channel])
        return output.publish(staged_table_name(channel), staged, channel.sheet_headers)

    return union_sources(map_concurrently(spark, publish_channel, CHANNELS))


def stage_lookup_sheet(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage the manually maintained lookup sheet, parsing its eleven id columns as integers."""
    staged = stage_lookup(read_lookup_sheet(spark, input_dir))
    return OutputFolder(spark, output_dir).publish(
        STAGED_LOOKUP_TABLE, staged, LOOKUP_HEADERS
    )


def split_lookup_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    """Unpivot the lookup lists into a single long-format dimension table.

    Duplicate labels are retained; ``is_first`` flags the entry that lookups use.
    """
    first_sheet_row = F.min("sheet_row").over(Window.partitionBy("dimension", "label"))
    entries = lookup_cells(spark, input_dir).where(F.col("label").isNotNull())
    return entries.withColumn("is_first", F.col("sheet_row") == first_sheet_row)
