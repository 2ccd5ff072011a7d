"""Import data from Excel workbooks or CSV files: the three source sheets, or a prebuilt unified table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import COMMERCIAL, EMERGENCY, Channel
from fieldops.errors import MissingColumnsError, MissingInputError, SetupError
from fieldops.files import Location, literally
from fieldops.functions.numbers import to_int_or
from fieldops.headers import LOOKUP_HEADERS, UNIFIED_HEADERS
from fieldops.operators.columns import conform_columns, map_columns, union_sources
from fieldops.plans.intake import WORKBOOK_KEY, parse_times, workbook_rows
from fieldops.schemas import LONG, LOOKUP_SHEET, SHEET_COLUMNS, UNIFIED_ORDERS
from fieldops.scratch import materialize
from fieldops.sources.csv_files import decode_csv_files
from fieldops.sources.delimited import read_delimited
from fieldops.sources.deliveries import (
    STATUS_OK,
    mark_single_delivery,
    list_file_paths,
    read_file_folder,
)
from fieldops.sources.tables import LOOKUP_TABLE, input_path, order_sheet_schema
from fieldops.sources.workbooks import decode_workbooks

_DECODERS = {"xlsx": decode_workbooks, "csv": decode_csv_files}
_SHEET = "sheet"
_COPIES_PER_SHARE = 100_000


def _detect_file_format(spark: SparkSession, path: str) -> str:
    for extension in _DECODERS:
        if list_file_paths(spark, path, extension):
            return extension
    raise MissingInputError(f"no .xlsx or .csv file at {path}")


def _decode_strictly(
    spark: SparkSession, path: str, extension: str, headers: Sequence[str]
) -> DataFrame:
    """Decode the files at ``path``. Unlike delivery ingestion, raise if any is unreadable or missing columns."""
    files_df = mark_single_delivery(
        read_file_folder(spark, path, extension, F.lit(_SHEET))
    )
    decoded_df = materialize(_DECODERS[extension](files_df, {_SHEET: headers}))
    failed_row = decoded_df.where(F.col("status") != STATUS_OK).first()
    if failed_row and failed_row.missing_names:
        raise MissingColumnsError(
            failed_row.file_name, failed_row.missing_names.split(",")
        )
    if failed_row:
        raise MissingInputError(f"{failed_row.file_name} cannot be read")
    return decoded_df


def _add_row_id(rows: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Add ``row_id``, a hash of ``key_columns`` and the row's ordinal among rows with the same key.

    IDs do not depend on read order or partitioning, and different rows get different IDs across imports.
    To avoid skew, duplicates are counted and then expanded in batches instead of being sorted in one task.
    """
    non_key_aggs = [
        F.min(name).alias(name) for name in rows.columns if name not in key_columns
    ]
    counts_df = rows.groupBy(*key_columns).agg(
        F.count("*").alias("copies"), *non_key_aggs
    )
    batches_df = counts_df.withColumn(
        "first", F.explode(F.expr(f"sequence(0, copies - 1, {_COPIES_PER_SHARE})"))
    )
    ordinal = F.explode(
        F.expr(f"sequence(first, least(first + {_COPIES_PER_SHARE}, copies) - 1)")
    )
    # xxhash64 skips nulls, so also hash a null indicator for each key column.
    row_id = F.xxhash64(*key_columns, *map(F.isnull, key_columns), "ordinal")
    return (
        batches_df.hint("rebalance")
        .withColumn("ordinal", ordinal)
        .select(row_id.alias("row_id"), *rows.columns)
    )


def read_order_files(spark: SparkSession, path: str, channel: Channel) -> DataFrame:
    """Read a channel's raw order table from a file or directory, using file modification time as the load time.

    Row IDs are derived from the row content and file name, so re-importing a file produces the same IDs.
    """
    source_dfs = []
    if _detect_file_format(spark, path) == "xlsx":
        decoded_df = _decode_strictly(spark, path, "xlsx", channel.headers)
        source_dfs.append(
            workbook_rows(decoded_df, keep=["file_name", "loaded_at"]).drop(
                *WORKBOOK_KEY, "channel"
            )
        )
    if csv_paths := list_file_paths(spark, path, "csv"):
        metadata_columns = ["file_name", "file_modification_time"]
        raw_df = read_delimited(
            spark, list(map(literally, csv_paths)), channel.headers, metadata_columns
        )
        typed_df = parse_times(
            raw_df.toDF(*SHEET_COLUMNS, "file_name", "loaded_at")
        ).drop("bad_times")
        source_dfs.append(
            typed_df.withColumn("loaded_at", F.col("loaded_at").cast("timestamp_ntz"))
        )
    orders_df = union_sources(source_dfs)
    if not channel.compound_reference:
        orders_df = orders_df.withColumn(
            "order_ref", to_int_or(F.col("order_ref"), None)
        )
    rename_pairs = zip(
        ("row_id", *SHEET_COLUMNS, "loaded_at"),
        order_sheet_schema(channel).names,
        strict=True,
    )
    return conform_columns(
        _add_row_id(orders_df, [*SHEET_COLUMNS, "file_name"]), dict(rename_pairs)
    )


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the raw lookup table from one file, keeping row position as the tiebreaker for duplicate labels."""
    decoded_df = _decode_strictly(
        spark, path, _detect_file_format(spark, path), list(LOOKUP_HEADERS.values())
    )
    field_columns = [F.col("fields")[index] for index in range(len(LOOKUP_HEADERS))]
    return (
        decoded_df.where(F.col("fields").isNotNull())
        .select("position", *field_columns)
        .toDF(*LOOKUP_SHEET.names)
    )


def import_sheets(
    spark: SparkSession, commercial: str, emergency: str, lookup: str, input_dir: str
) -> None:
    """Write the three input tables for a refresh to ``input_dir`` as Parquet. Raise if any already exists."""
    tables = {
        COMMERCIAL.table: read_order_files(spark, commercial, COMMERCIAL),
        EMERGENCY.table: read_order_files(spark, emergency, EMERGENCY),
        LOOKUP_TABLE: read_lookup_file(spark, lookup),
    }
    if existing := [
        name for name in tables if Location(spark, input_path(input_dir, name)).exists()
    ]:
        raise SetupError(f"{input_dir} already holds {', '.join(existing)}")
    for name, df in tables.items():
        df.write.parquet(input_path(input_dir, name))


def read_unified_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a unified table from a CSV with export headers, so models can be trained without the source sheets.

    Also accepts integers formatted as ``12.0``, which other tools write when a column contains nulls.
    """
    if not Location(spark, path).exists():
        raise MissingInputError(f"no unified table at {path}")
    raw_df = read_delimited(spark, path, list(UNIFIED_HEADERS.values())).toDF(
        *UNIFIED_HEADERS
    )
    integer_columns = [
        name for name in UNIFIED_HEADERS if UNIFIED_ORDERS[name].dataType == LONG
    ]
    typed_df = map_columns(
        parse_times(raw_df), integer_columns, lambda column: to_int_or(column, None)
    )
    return _add_row_id(typed_df, list(UNIFIED_HEADERS)).select(*UNIFIED_ORDERS.names)
