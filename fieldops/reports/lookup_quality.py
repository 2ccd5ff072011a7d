"""Data-quality reports on the lookup sheet and on visits with unmatched labels."""

import functools
import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.functions.numbers import to_int_or
from fieldops.operators.lookups import lookup, unpivot_lists
from fieldops.operators.similarity import edit_distance_join
from fieldops.plans.cleaning import conform_orders, repair_times
from fieldops.plans.etl import add_channel_id
from fieldops.plans.labels import (
    is_optional,
    lookup_list_for,
    passes_lookups,
    rejected_visits,
)
from fieldops.plans.staging import lookup_cells, read_label_entries
from fieldops.plans.workload import attach_order_counts, order_counts
from fieldops.schemas import (
    LABEL_IDS,
    LOOKUP_IDS,
    LOOKUP_LISTS,
    TIMES,
    UNIFIED_ORDERS,
    VISIT_KEY,
)
from fieldops.scratch import materialize, materialize_for_join
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import read_lookup_sheet

QUARANTINE_TABLE = "quarantined_visits"
MAX_EDIT_DISTANCE = 2

_MATCH_COLUMNS = {
    label: id_column.replace("_id", "_matches")
    for label, id_column in LABEL_IDS.items()
}


def lookup_sheet_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit the lookup lists before a run for duplicate labels, conflicting or invalid ids, and blank rows."""
    parsed_id = to_int_or(F.col("label_id"), None)
    cells = unpivot_lists(read_lookup_sheet(spark, input_dir), LOOKUP_IDS).withColumn(
        "label_id", parsed_id
    )
    entries = cells.where(F.col("label").isNotNull()).fillna({"label_id": 0})

    cell_checks = cells.selectExpr(
        "dimension",
        "label IS NOT NULL AS entries",
        "label IS NULL AS blank_rows",
        "label IS NOT NULL AND label_id IS NULL AS bad_ids",
    )
    label_checks = entries.groupBy("dimension", "label").agg(
        (F.count("*") > 1).alias("repeated_labels"),
        (F.min("label_id") != F.max("label_id")).alias("conflicting_labels"),
    )
    id_checks = entries.groupBy("dimension", "label_id").agg(
        (F.min("label") != F.max("label")).alias("shared_ids")
    )
    findings = spark.range(1).select(
        F.explode(F.lit(list(LOOKUP_LISTS))).alias("dimension")
    )
    for checks in (cell_checks, label_checks, id_checks):
        findings = findings.unionByName(checks, allowMissingColumns=True)
    metrics = (
        "entries",
        "blank_rows",
        "repeated_labels",
        "conflicting_labels",
        "shared_ids",
        "bad_ids",
    )
    return findings.groupBy("dimension").agg(
        *(F.count_if(name).alias(name) for name in metrics)
    )


def null_safe_lookup_fanout(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each visit's join fan-out under spreadsheet-style lookups, for reconciliation.

    In these lookups nulls match nulls and duplicate labels multiply rows. ``copies`` is the resulting row
    count per visit. It is the product of the match counts, so the duplicate rows are never materialized.
    """
    match_counts = materialize_for_join(
        lookup_cells(spark, input_dir).groupBy("dimension", "label").count()
    )
    visits = conform_orders(spark, input_dir)
    for label, column in _MATCH_COLUMNS.items():
        visits = lookup(
            visits,
            match_counts,
            lookup_list_for(label),
            label,
            column,
            null_safe=True,
            value="count",
        )
    factors = [
        F.coalesce(column, is_optional(label).cast("bigint"))
        for label, column in _MATCH_COLUMNS.items()
    ]
    fanout = functools.reduce(operator.mul, factors).alias("copies")
    return visits.select(
        *VISIT_KEY,
        *(F.zeroifnull(name).alias(name) for name in _MATCH_COLUMNS.values()),
        fanout
    )


def unify_with_legacy_lookups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rebuild the unified table using spreadsheet-style lookups, to reconcile with legacy results.

    A null label matches the id of every blank row in its lookup list, and a duplicate label matches all of
    its ids. The result has one row per visit and combination of ids; ``copies`` holds the join fan-out of
    that row, so the duplicate rows are never materialized.
    """
    entry_counts = (
        lookup_cells(spark, input_dir).groupBy("dimension", "label", "label_id").count()
    )
    lookup_entries = materialize_for_join(
        entry_counts.withColumn("match", F.struct("label_id", "count"))
    )
    repaired = repair_times(conform_orders(spark, input_dir))
    visits = attach_order_counts(
        repaired, materialize_for_join(order_counts(repaired))
    ).withColumn("copies", F.lit(1))
    for label, id_column in LABEL_IDS.items():
        matched = lookup(
            visits,
            lookup_entries,
            lookup_list_for(label),
            label,
            "match",
            null_safe=True,
            value="match",
        )
        fanout = F.col("copies") * F.coalesce("match.count", F.lit(1))
        visits = matched.withColumns(
            {id_column: F.col("match.label_id"), "copies": fanout}
        ).drop("match")
    return add_channel_id(visits.where(passes_lookups())).select(
        *UNIFIED_ORDERS.names, "copies"
    )


def quarantine_unknown_labels(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the visits rejected by the lookups, listing every failed field so they can be corrected."""
    rejected = rejected_visits(
        conform_orders(spark, input_dir), read_label_entries(spark, input_dir)
    )
    return (
        OutputFolder(spark, output_dir)
        .write_table(QUARANTINE_TABLE, rejected)
        .drop(*TIMES)
    )


def suggest_label_fixes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the labels missing from the lookup sheet, with their visit counts and suggested corrections.

    The suggestion is the closest lookup label within a case-insensitive edit distance of two.
    Ties are broken by the lowest ``sheet_row``.
    """
    join_keys = ["dimension", "label"]
    lookup_entries = read_label_entries(spark, input_dir)
    labels = [
        F.struct(lookup_list_for(name).alias("dimension"), F.col(name).alias("label"))
        for name in LABEL_IDS
    ]
    visit_labels = (
        conform_orders(spark, input_dir).select(F.inline(F.array(*labels))).dropna()
    )
    unmatched = materialize(
        visit_labels.groupBy(join_keys)
        .agg(F.count("*").alias("visits"))
        .join(lookup_entries, join_keys, "left_anti")
    )

    normalized = unmatched.select(*join_keys, F.upper("label").alias("typed"))
    candidates = lookup_entries.selectExpr(
        "dimension", "sheet_row", "label AS suggestion", "upper(label) AS listed"
    )
    best_matches = (
        edit_distance_join(
            normalized, candidates, "dimension", "typed", "listed", MAX_EDIT_DISTANCE
        )
        .groupBy(join_keys)
        .agg(F.min(F.struct("distance", "sheet_row", "suggestion")).alias("best"))
    )
    return unmatched.join(best_matches, join_keys, "left").select(
        *join_keys, "visits", "best.suggestion", "best.distance"
    )
