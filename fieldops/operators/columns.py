"""Schema checks, renaming, conversion and unions."""

import functools
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.errors import MissingColumnsError


def require_columns(
    df: DataFrame, columns: Iterable[str], source: str = "the input"
) -> None:
    """Check that ``columns`` exist, raising a single error that lists all missing ones."""
    existing_cols = {name.lower() for name in df.columns}
    missing_cols = [name for name in columns if name.lower() not in existing_cols]
    if missing_cols:
        raise MissingColumnsError(source, missing_cols)


def select_required(
    df: DataFrame, columns: Iterable[str], source: str = "the input"
) -> DataFrame:
    """Select exactly ``columns``, in that order."""
    columns = list(columns)
    require_columns(df, columns, source)
    return df.selectExpr(*(f"`{name}`" for name in columns))


def conform_columns(
    df: DataFrame, column_mapping: Mapping[str, str], source: str = "the input"
) -> DataFrame:
    """Select and rename the columns in ``column_mapping``, in mapping order."""
    return select_required(df, column_mapping, source).toDF(*column_mapping.values())


def map_columns(
    df: DataFrame, columns: Sequence[str], convert: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``convert`` to columns of the same type, so that a large expression appears only once in the plan."""
    converted_df = df.withColumn(
        "_converted", F.transform(F.array(*columns), lambda value: convert(value))
    )
    return converted_df.withColumns(
        {name: F.col("_converted")[i] for i, name in enumerate(columns)}
    ).drop("_converted")


def union_sources(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return functools.reduce(DataFrame.unionByName, dfs)
