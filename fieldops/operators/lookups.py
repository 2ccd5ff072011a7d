"""Label-to-id lookups from a wide sheet with one list per dimension."""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_lists(
    sheet: DataFrame, id_columns: Mapping[str, str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the sheet into (dimension, sheet_row, label, label_id) rows, including padding cells.

    ``id_columns`` maps each dimension's label column to its id column.
    """
    entry_structs = [
        F.struct(
            F.lit(label_col).alias("dimension"),
            F.col(label_col).alias("label"),
            F.col(id_col).alias("label_id"),
        )
        for label_col, id_col in id_columns.items()
    ]
    unpivoted_df = sheet.select(*keep, "sheet_row", F.inline(F.array(*entry_structs)))
    return unpivoted_df.select(*keep, "dimension", "sheet_row", "label", "label_id")


def deduplicate_entries(entries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by dimension and label, keeping the first sheet row's id and counting entries in ``listings``."""
    return (
        entries.where(F.col("label").isNotNull())
        .groupBy(*within, "dimension", "label")
        .agg(
            F.min_by("label_id", "sheet_row").alias("label_id"),
            F.min("sheet_row").alias("sheet_row"),
            F.count("*").alias("listings"),
        )
    )


def lookup(
    df: DataFrame,
    entries: DataFrame,
    dimension: Column,
    label_col: str,
    output: str,
    how: Literal["inner", "left"] = "left",
    null_safe: bool = False,
    value: str = "label_id",
) -> DataFrame:
    """Join ``entries`` on ``dimension`` and ``label_col``, adding their ``value`` column as ``output``.

    Unmatched rows are dropped by an inner join and get null from a left join. Multiple matches
    duplicate the row, so apply :func:`deduplicate_entries` first to keep one. With ``null_safe``, a
    null label matches entries whose label is null.
    """
    lookup_df = entries.select("dimension", "label", value).toDF(
        "_dimension", "_label", output
    )
    label_matches = (
        F.col(label_col).eqNullSafe(F.col("_label"))
        if null_safe
        else F.col(label_col) == F.col("_label")
    )
    return df.join(
        lookup_df, label_matches & (dimension == F.col("_dimension")), how
    ).drop("_dimension", "_label")
