"""Output directory layout: Parquet tables in ``tables/``, delimited text in ``exports/``, models in ``models/``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fieldops.concurrency import map_concurrently
from fieldops.files import Location
from fieldops.operators.columns import conform_columns
from fieldops.scratch import scratch_path
from fieldops.sources.delimited import read_export, write_fixed_decimals
from fieldops.sources.tables import read_table

CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Used unless the session sets a codec. Visit data is over 25% smaller than with Spark's default codec.
DEFAULT_CODEC = "zstd"


class OutputFolder:
    """A job's output directory. ``root`` defaults to a scratch directory that lasts until the application exits."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or scratch_path(spark)

    def table_path(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def export_path(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def model_path(self, name: str) -> str:
        return f"{self.root}/models/{name}"

    def progress_path(self, name: str) -> str:
        """Return the checkpoint path for a stream or refresh job."""
        return f"{self.root}/progress/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and return a DataFrame that reads the written files."""
        codec = self.spark.conf.get(CODEC_SETTING, DEFAULT_CODEC)
        df.write.mode("overwrite").parquet(self.table_path(name), compression=codec)
        return self.spark.read.schema(df.schema).parquet(self.table_path(name))

    def write_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        map_concurrently(
            self.spark, lambda name: self.write_table(name, tables[name]), tables
        )

    def has_table(self, name: str) -> bool:
        return Location(self.spark, self.table_path(name)).exists()

    def has_model(self, name: str) -> bool:
        return Location(self.spark, self.model_path(name)).exists()

    def read_table(self, name: str, schema: StructType) -> DataFrame:
        return read_table(self.spark, self.table_path(name), schema)

    def export(self, name: str, df: DataFrame, headers: Mapping[str, str]) -> None:
        """Overwrite a text export with the columns in ``headers``, formatting fractional values to two decimals."""
        write_fixed_decimals(conform_columns(df, headers, name), self.export_path(name))

    def read_export(self, name: str, headers: Mapping[str, str]) -> DataFrame:
        """Read an export as string columns, mapping its headers back to column names."""
        return read_export(self.spark, self.export_path(name), headers.values()).toDF(
            *headers
        )

    def publish(
        self, name: str, df: DataFrame, headers: Mapping[str, str]
    ) -> DataFrame:
        """Write a table for downstream jobs and export it for spreadsheet users, computing ``df`` only once."""
        stored_df = self.write_table(name, df)
        self.export(name, stored_df, headers)
        return stored_df
