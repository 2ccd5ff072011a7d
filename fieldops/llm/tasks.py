"""Helpers for running this package's functions on Arrow batches inside Spark tasks."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.shipping import ship_package

type Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_column(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    column: str,
    return_type: str,
) -> Column:
    """Apply ``func`` to a column as a scalar Arrow UDF. Only that column is sent from the JVM to Python."""
    ship_package(spark)
    return F.arrow_udf(lambda values: func(values), return_type)(column)
