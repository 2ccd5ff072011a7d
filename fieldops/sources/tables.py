"""Read Parquet tables with explicit schemas. Each table is stored in the input directory as ``<name>.parquet``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldops import schemas
from fieldops.channels import CHANNELS, Channel
from fieldops.errors import MissingInputError
from fieldops.files import Location
from fieldops.operators.columns import require_columns

LOOKUP_TABLE = "lookup_sheet"
BOUNDARIES_TABLE = "city_boundaries"


def input_path(input_dir: str, table_name: str) -> str:
    return f"{input_dir}/{table_name}.parquet"


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return (
        spark.range(0)
        .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
        .limit(0)
    )


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table and conform it to ``schema``. Raise on a missing table, missing columns or incompatible types."""
    if not Location(spark, path).exists():
        raise MissingInputError(f"no table at {path}")
    df = spark.read.parquet(path)
    require_columns(df, schema.names, path)
    return df.to(schema)


def read_optional(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Like :func:`read_table`, but return an empty DataFrame for a missing table. Unreadable tables still raise."""
    return (
        read_table(spark, path, schema)
        if Location(spark, path).exists()
        else empty_table(spark, schema)
    )


def order_sheet_schema(channel: Channel) -> StructType:
    """Return the raw order sheet schema: row_id, the channel's lowercased headers, then loaded_at."""
    base_schema = schemas.schema_of(
        schemas.SHEET_COLUMNS,
        order_ref=schemas.TEXT if channel.compound_reference else schemas.LONG,
    )
    types = {
        header.lower(): field.dataType
        for header, field in zip(channel.headers, base_schema, strict=True)
    }
    return schemas.schema_of(("row_id", *types, "loaded_at"), **types)


def read_order_sheets(
    spark: SparkSession, input_dir: str, channels: Sequence[Channel] = CHANNELS
) -> dict[Channel, DataFrame]:
    return {
        channel: read_table(
            spark, input_path(input_dir, channel.table), order_sheet_schema(channel)
        )
        for channel in channels
    }


def read_lookup_sheet(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_path(input_dir, LOOKUP_TABLE), schemas.LOOKUP_SHEET)


def read_city_boundaries(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(
        spark, input_path(input_dir, BOUNDARIES_TABLE), schemas.CITY_BOUNDARIES
    )
