"""Ingestion of delivered order files. Invalid files are reported and skipped without failing the job.

``input_dir`` contains either a deliveries table or the raw files, whose channel is identified by the
file name or folder name.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import CHANNEL_HEADERS, CHANNELS, Channel
from fieldops.concurrency import map_concurrently
from fieldops.errors import MissingInputError
from fieldops.functions.times import ISO_SECONDS, from_day_serial, to_timestamp_or_null
from fieldops.operators.columns import map_columns, union_sources
from fieldops.plans.cleaning import conform_visits, parse_order_numbers
from fieldops.plans.etl import write_channel_and_unified_tables
from fieldops.plans.staging import (
    add_state_suffix,
    read_label_entries,
    staged_table_name,
)
from fieldops.schemas import SHEET_COLUMNS, TIMES
from fieldops.scratch import materialize
from fieldops.sources.csv_files import decode_csv_files
from fieldops.sources.deliveries import (
    STATUS_OK,
    mark_single_delivery,
    deduplicate_deliveries,
    has_deliveries,
    read_deliveries,
)
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.workbooks import decode_workbooks

WORKBOOK_KEY = ("file_id", "sheet_row")
CSV_KEY = ("file_id", "record_no")
SKIPPED_WORKBOOKS_TABLE = "skipped_workbooks"
SKIPPED_CSV_TABLE = "skipped_csv_files"
OVERLONG_TABLE = "overlong_records"
CSV_ORDERS_TABLE = "csv_orders"
STAGED_CSV_TABLE = "staged_csv_orders"


def _load_workbooks(spark: SparkSession, input_dir: str) -> DataFrame:
    deliveries = read_deliveries(spark, input_dir, "xlsx", CHANNEL_HEADERS)
    return decode_workbooks(mark_single_delivery(deliveries), CHANNEL_HEADERS)


def _load_csv_files(spark: SparkSession, input_dir: str) -> DataFrame:
    deliveries = read_deliveries(spark, input_dir, "csv", CHANNEL_HEADERS)
    return decode_csv_files(deduplicate_deliveries(deliveries), CHANNEL_HEADERS)


def _extract_records(
    decoded: DataFrame,
    position_column: str,
    read_field: Callable[[int, str], Column],
    keep: Sequence[str] = (),
) -> DataFrame:
    columns = [
        read_field(index, name).alias(name) for index, name in enumerate(SHEET_COLUMNS)
    ]
    records = decoded.where(F.col("fields").isNotNull())
    return records.select(
        "file_id", F.col("position").alias(position_column), "channel", *columns, *keep
    )


def workbook_rows(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract order rows from decoded workbooks, parsing Excel serial dates and ``yyyy-MM-dd HH:mm:ss`` strings."""

    def read_cell(index: int, name: str) -> Column:
        text = F.col("fields")[index]
        if name not in TIMES:
            return text
        serial_timestamp = from_day_serial(text.try_cast("double"))
        text_timestamp = F.when(
            text >= "1900", to_timestamp_or_null(text, [ISO_SECONDS])
        )
        return F.when(F.col("numeric")[index], serial_timestamp).otherwise(
            text_timestamp
        )

    return _extract_records(decoded, "sheet_row", read_cell, keep)


def csv_records(decoded: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract order records from decoded CSV files as strings, retaining the file-level columns in ``keep``."""
    return _extract_records(
        decoded, "record_no", lambda index, _: F.col("fields")[index], keep
    )


def parse_times(records: DataFrame) -> DataFrame:
    """Parse the five timestamp columns; ``bad_times`` counts the non-null values that failed to parse."""
    non_null_count = F.size(F.array_compact(F.array(*TIMES)))
    parsed = map_columns(
        records.withColumn("given_times", non_null_count), TIMES, to_timestamp_or_null
    )
    return parsed.withColumn("bad_times", F.col("given_times") - non_null_count).drop(
        "given_times"
    )


def parse_csv_records(records: DataFrame) -> DataFrame:
    return parse_order_numbers(parse_times(records))


def skipped_files(decoded: DataFrame) -> DataFrame:
    """Return the invalid files in a decoded table, with the reason each was skipped."""
    return decoded.where(F.col("status") != STATUS_OK).drop(
        "position", "fields", "numeric", "overlong"
    )


def overlong_records(decoded: DataFrame) -> DataFrame:
    """Return CSV records that have more fields than their header and so cannot be mapped to columns."""
    overlong = decoded.where(F.col("overlong").isNotNull())
    return overlong.selectExpr(
        "file_id", "file_name", "position AS record_no", "overlong AS record_text"
    )


def ingest_workbooks(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest delivered workbooks as staged visit rows, writing and exporting one table per channel."""
    output = OutputFolder(spark, output_dir)
    decoded = materialize(_load_workbooks(spark, input_dir))
    output.write_table(SKIPPED_WORKBOOKS_TABLE, skipped_files(decoded))
    staged = add_state_suffix(workbook_rows(decoded))

    def publish_channel(channel: Channel) -> DataFrame:
        channel_rows = staged.where(F.col("channel") == channel.name)
        return output.publish(
            staged_table_name(channel), channel_rows, channel.sheet_headers
        )

    return union_sources(map_concurrently(spark, publish_channel, CHANNELS))


def unify_from_workbooks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Build the unified order table from delivered workbooks, end to end.

    Lags and counts are computed across all valid files of a channel. The lookup sheet is read from
    ``lookup_dir``, which defaults to ``input_dir``.
    """
    output = OutputFolder(spark, output_dir)
    lookup_entries = read_label_entries(spark, lookup_dir or input_dir)
    staged = ingest_workbooks(spark, input_dir, output.root)
    return write_channel_and_unified_tables(
        output, conform_visits(staged), lookup_entries, key=WORKBOOK_KEY
    )


def read_order_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read delivered CSV files as strings by header name, handling invalid bytes and missing-value tokens.

    Redelivered files are deduplicated. Skipped files and overlong records are written out for review.
    """
    output = OutputFolder(spark, output_dir)
    decoded = materialize(_load_csv_files(spark, input_dir))
    output.write_tables(
        {
            SKIPPED_CSV_TABLE: skipped_files(decoded),
            OVERLONG_TABLE: overlong_records(decoded),
        }
    )
    return csv_records(decoded)


def parse_csv_orders(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write delivered CSV orders as a typed table, using defaults for invalid timestamps and order numbers."""
    output = OutputFolder(spark, output_dir)
    return output.write_table(
        CSV_ORDERS_TABLE,
        parse_csv_records(read_order_csv(spark, input_dir, output.root)),
    )


def unify_from_csv_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    lookup_dir: str | None = None,
) -> DataFrame:
    """Build the unified order table from delivered CSV files, end to end. See :func:`unify_from_workbooks`."""
    output = OutputFolder(spark, output_dir)
    lookup_entries = read_label_entries(spark, lookup_dir or input_dir)
    records = read_order_csv(spark, input_dir, output.root)
    staged = output.write_table(
        STAGED_CSV_TABLE, add_state_suffix(parse_times(records))
    )
    return write_channel_and_unified_tables(
        output, conform_visits(staged), lookup_entries, key=CSV_KEY
    )


def file_intake_report(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each delivered file's ingestion status, row count and rejection reason, if any."""
    decoders = {"xlsx": _load_workbooks, "csv": _load_csv_files}
    decoded = {
        fmt: decoders[fmt](spark, input_dir)
        for fmt in decoders
        if has_deliveries(spark, input_dir, fmt)
    }
    if not decoded:
        raise MissingInputError(f"no deliveries of either format in {input_dir}")
    report = union_sources(
        df.groupBy(
            F.lit(fmt).alias("file_format"),
            "file_id",
            "deliveries",
            "status",
            "missing_names",
        ).agg(F.count("fields").alias("data_rows"))
        for fmt, df in decoded.items()
    )
    return OutputFolder(spark, output_dir).write_table("file_intake_report", report)
