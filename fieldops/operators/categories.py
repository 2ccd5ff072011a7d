"""Level extraction and ordinal encoding for categorical columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldops.operators.ordering import add_row_index
from fieldops.scratch import collect_bounded, materialize_for_join

MAX_LEVELS_SETTING = "spark.fieldops.maxModelLevels"
DEFAULT_MAX_LEVELS = 100_000


def sorted_levels(
    df: DataFrame, columns: Sequence[str], limit: int | None = None, min_rows: float = 1
) -> dict[str, list[str]]:
    """Return each string column's non-null values that occur at least ``min_rows`` times, in code-point order.

    Levels are collected in one pass. They are stored in the model, so exceeding ``limit`` raises an
    error. The limit defaults to the session's ``spark.fieldops.maxModelLevels``.
    """
    limit = limit or int(
        df.sparkSession.conf.get(MAX_LEVELS_SETTING, str(DEFAULT_MAX_LEVELS))
    )
    counts = (
        df.unpivot([], list(columns), "column", "level")
        .dropna()
        .groupBy("column", "level")
        .count()
    )
    frequent_levels = counts.where(F.col("count") >= min_rows).drop("count")
    levels: dict[str, list[str]] = {column: [] for column in columns}
    description = f"levels of {', '.join(columns)}; see {MAX_LEVELS_SETTING}"
    for column, level in sorted(collect_bounded(frequent_levels, limit, description)):
        levels[column].append(level)
    return levels


def category_codes(df: DataFrame, column: str, output: str) -> DataFrame:
    """Add each value's zero-based index in the column's sorted levels, or -1 for null."""
    # Selecting distinct values first lets Spark eliminate outer joins that do not affect them.
    codes = add_row_index(df.select(column).distinct().dropna(), [column], output)
    encoded_df = df.join(materialize_for_join(codes), column, "left")
    return encoded_df.select(
        *df.columns, F.coalesce(F.col(output).cast("int"), F.lit(-1)).alias(output)
    )
