"""Column expressions for cleaning and normalizing labels."""

import re
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def append_suffix_if_in(text: Column, values: Sequence[str], suffix: str) -> Column:
    """Append ``suffix`` when ``text`` exactly matches one of ``values``."""
    return F.when(text.isin(*values), F.concat(text, F.lit(suffix))).otherwise(text)


def replace_prefix(text: Column, old: str, new: str) -> Column:
    """Replace the prefix ``old`` with ``new``, if present."""
    return F.when(
        text.startswith(old), F.overlay(text, F.lit(new), 1, len(old))
    ).otherwise(text)


def recode(value: Column, mapping: Mapping) -> Column:
    """Recode values using a small mapping. Unmapped values become null."""
    recoded = F.lit(None)
    for source, target in mapping.items():
        recoded = F.when(value == source, F.lit(target)).otherwise(recoded)
    return recoded


def normalize_place_name(name: Column, suffix: str) -> Column:
    """Uppercase a place name and strip accents and one trailing ``suffix``, for matching across sources."""

    # Spark has no built-in Unicode normalization.
    @F.pandas_udf("string")
    def decompose(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFD")

    unaccented = F.regexp_replace(decompose(name), r"\p{M}", "")
    return F.regexp_replace(F.upper(unaccented), re.escape(suffix) + r"\z", "")
