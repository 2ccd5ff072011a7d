"""Readers for delivered files (one row per delivery) and the common schema that all formats decode to.

A *decoded* table has the columns in :data:`FILE_COLUMNS`, the file's ``status`` and ``missing_names``,
and a ``position``. Position 0 is a file-level row, present even if the file is rejected. Every other
row is a data record, with its required columns stored as strings in ``fields``.
"""

import re
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops import schemas
from fieldops.errors import MissingInputError
from fieldops.files import Location, path_of
from fieldops.functions.text import recode
from fieldops.sources.tables import input_path, read_table

# Maps each channel to the headers required in its files.
type Layouts = Mapping[str, Sequence[str]]

FILE_COLUMNS = ("file_id", "channel", "file_name", "loaded_at", "deliveries")
DELIVERY_TABLES = {"xlsx": "order_workbooks", "csv": "order_csv_files"}
LOOKUP_DELIVERIES = "lookup_workbooks"
LOOKUP_CHANNEL = "LOOKUP"
STATUS_OK = "ok"


def _read_binary_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    ext_glob = "".join(f"[{letter.lower()}{letter.upper()}]" for letter in extension)
    return (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=f"*.{ext_glob}", recursiveFileLookup=True)
        .load(path)
    )


def list_file_paths(spark: SparkSession, path: str, extension: str) -> list[str]:
    """Recursively list the files Spark finds at ``path`` with the given extension (case-insensitive)."""
    return (
        list(map(path_of, _read_binary_files(spark, path, extension).inputFiles()))
        if Location(spark, path).exists()
        else []
    )


def read_file_folder(
    spark: SparkSession, path: str, extension: str, channel: Column
) -> DataFrame:
    """Recursively read the files at ``path`` as deliveries. ``channel`` may reference the ``path`` column.

    ``file_id`` is a hash of the file path. Spark lists zero-byte files but does not read them, so they are
    added from the listing with null content and timestamp.
    """
    if not (paths := list_file_paths(spark, path, extension)):
        raise MissingInputError(
            f"neither a table of deliveries nor any .{extension} file at {path}"
        )
    files = _read_binary_files(spark, path, extension)
    empty_files = spark.createDataFrame(pa.table({"path": paths})).join(
        files.select("path"), "path", "left_anti"
    )
    return files.unionByName(empty_files, allowMissingColumns=True).select(
        F.xxhash64("path").alias("file_id"),
        channel.alias("channel"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("loaded_at"),
    )


def _channel_from_path(layouts: Layouts) -> Column:
    """Infer the channel by case-insensitive prefix match on the file name, then on its parent folder name."""
    matches = [
        F.when(
            F.col("path").rlike(f"(?i)/{re.escape(channel)}[^/]*{suffix_pattern}$"),
            channel,
        )
        for suffix_pattern in ("", "/[^/]*")
        for channel in layouts
    ]
    return F.coalesce(*matches, F.lit("UNKNOWN"))


def read_deliveries(
    spark: SparkSession, input_dir: str, extension: str, layouts: Layouts
) -> DataFrame:
    """Read the deliveries table in ``input_dir``, falling back to the raw files if it does not exist."""
    table_path = input_path(input_dir, DELIVERY_TABLES[extension])
    if Location(spark, table_path).exists():
        return read_table(spark, table_path, schemas.DELIVERIES)
    return read_file_folder(spark, input_dir, extension, _channel_from_path(layouts))


def has_deliveries(spark: SparkSession, input_dir: str, extension: str) -> bool:
    table_location = Location(spark, input_path(input_dir, DELIVERY_TABLES[extension]))
    return table_location.exists() or bool(list_file_paths(spark, input_dir, extension))


def read_lookup_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read lookup workbook deliveries, with the same fallback as :func:`read_deliveries`."""
    table_path = input_path(input_dir, LOOKUP_DELIVERIES)
    channel = F.lit(LOOKUP_CHANNEL)
    if Location(spark, table_path).exists():
        return read_table(spark, table_path, schemas.LOOKUP_DELIVERIES).withColumn(
            "channel", channel
        )
    return read_file_folder(spark, input_dir, "xlsx", channel)


def deduplicate_deliveries(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``file_id`` and add a ``deliveries`` count. Rows sharing an ID are assumed identical."""
    first_values = [
        F.first(name).alias(name)
        for name in schemas.DELIVERIES.names
        if name != "file_id"
    ]
    return deliveries.groupBy("file_id").agg(
        *first_values, F.count("*").alias("deliveries")
    )


def mark_single_delivery(files: DataFrame) -> DataFrame:
    """Set ``deliveries`` to 1 for files known to be unique, avoiding the shuffle in :func:`deduplicate_deliveries`."""
    return files.withColumn("deliveries", F.lit(1).cast("bigint"))


def required_headers(layouts: Layouts) -> Column:
    """Return the required headers for the row's channel, or null for an unknown channel."""
    return recode(
        F.col("channel"),
        {channel: list(headers) for channel, headers in layouts.items()},
    )


def intake_status(layouts: Layouts, missing_headers: Column) -> dict[str, Column]:
    """Build the ``status`` and ``missing_names`` columns. Null ``missing_headers`` means the file is unreadable."""
    status = (
        F.when(~F.col("channel").isin(*layouts), "unknown_channel")
        .when(missing_headers.isNull(), "unreadable")
        .when(F.size(missing_headers) > 0, "missing_columns")
        .otherwise(STATUS_OK)
    )
    return {
        "status": status,
        "missing_names": F.when(
            status == "missing_columns", F.array_join(missing_headers, ",")
        ),
    }
