"""Resolution of a visit's five labels to lookup sheet ids.

Matching is exact: it is sensitive to case, whitespace and Unicode normalization, and nulls never match.
"""

import functools
import operator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldops.channels import CHANNELS
from fieldops.functions.text import recode
from fieldops.operators.lookups import lookup
from fieldops.schemas import LABEL_IDS


def lookup_list_for(label: str) -> Column:
    """Return the name of the lookup list that resolves ``label`` for the row's channel."""
    list_by_channel = {channel.name: channel.lists[label] for channel in CHANNELS}
    list_name, *other_names = set(list_by_channel.values())
    return (
        recode(F.col("channel"), list_by_channel) if other_names else F.lit(list_name)
    )


def add_label_ids(visits: DataFrame, lookup_entries: DataFrame) -> DataFrame:
    """Add the five label id columns, with null for unmatched labels."""
    for label, id_column in LABEL_IDS.items():
        visits = lookup(
            visits, lookup_entries, lookup_list_for(label), label, id_column
        )
    return visits


def is_optional(label: str) -> Column:
    """Return whether the row's channel allows ``label`` to be unmatched."""
    optional_channels = [
        channel.name for channel in CHANNELS if label in channel.optional_labels
    ]
    return (
        F.col("channel").isin(optional_channels) if optional_channels else F.lit(False)
    )


def _passes_lookup(label: str) -> Column:
    return F.col(LABEL_IDS[label]).isNotNull() | is_optional(label)


def passes_lookups() -> Column:
    """Return whether a row from :func:`add_label_ids` has every id that its channel requires."""
    return functools.reduce(operator.and_, map(_passes_lookup, LABEL_IDS))


def resolve_labels(visits: DataFrame, lookup_entries: DataFrame) -> DataFrame:
    """Add label ids and keep only the visits that pass all required lookups."""
    return add_label_ids(visits, lookup_entries).where(passes_lookups())


def rejected_visits(visits: DataFrame, lookup_entries: DataFrame) -> DataFrame:
    """Return visits that fail a required lookup, with a comma-separated list of their ``failed_fields``."""
    failed_fields = F.concat_ws(
        ",", *(F.when(~_passes_lookup(label), label) for label in LABEL_IDS)
    )
    rejected = add_label_ids(visits, lookup_entries).where(~passes_lookups())
    return rejected.select(*visits.columns, failed_fields.alias("failed_fields"))
