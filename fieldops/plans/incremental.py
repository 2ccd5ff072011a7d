"""Incrementally update the unified table, writing only the rows that change.

A new batch affects existing rows in two ways. It shifts the channel's mean lag, which changes the imputed
timestamps of the few visits with no recorded travel start. It also adds to the crew and city order counts.

Visits are therefore partitioned by channel and month, with undated visits in their own partition, and the lag
is stored as a sum and a count. A merge reprocesses the *dirty* visits: new, updated or undated ones. For the
remaining *stable* visits, it reads only the months in which a dirty visit was added, removed or moved to
another day, and recounts only the affected orders.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fieldops.concurrency import map_concurrently
from fieldops.errors import MissingInputError
from fieldops.functions.times import timestamp_ntz_literal, period_key
from fieldops.operators.period_counts import add_counts
from fieldops.operators.timeline import lag_totals, mean_lag_from_totals
from fieldops.plans.cleaning import DispatchLags, conform_sheets, repair_times
from fieldops.plans.etl import resolve_ids
from fieldops.plans.staging import label_entries, stage_lookup
from fieldops.plans.workload import (
    COUNT_KEY,
    COUNTED_COLUMNS,
    attach_order_counts,
    order_counts,
)
from fieldops.schemas import (
    CONFORMED_ORDERS,
    COUNTS,
    LONG,
    ORDER_KEY,
    STAGED_LOOKUP,
    TEXT,
    UNIFIED_ORDERS,
    VISIT_KEY,
    schema_of,
)
from fieldops.scratch import (
    broadcast_if_small,
    materialize,
    scratch_scope,
    materialize_for_join,
)
from fieldops.sources.batch_tables import DELETED_COLUMN, KeyedTable
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import read_lookup_sheet, read_order_sheets

DEFAULT_LOAD_START = date(2025, 6, 1)

_KEY = list(VISIT_KEY)
_UNIFIED_VALUES = [name for name in UNIFIED_ORDERS.names if name not in VISIT_KEY]
_PARTITION_COLUMNS = ("channel", "month")
_VISITS_SCHEMA = schema_of((*CONFORMED_ORDERS.names, "month"), month=DateType())
_STORED_SCHEMA = schema_of(
    (*UNIFIED_ORDERS.names, "merge_action", "version", "month"),
    merge_action=TEXT,
    version=LONG,
    month=DateType(),
)


def _with_month(visits: DataFrame) -> DataFrame:
    return visits.withColumn("month", period_key(F.col("travel_start"), "month"))


def _partition_filter(visits: DataFrame) -> Column:
    """Build a partition filter for ``visits``. Only one value per channel and month is collected to the driver."""
    partition = F.concat_ws(" ", *_PARTITION_COLUMNS)
    return partition.isin(
        [name for (name,) in visits.select(partition).distinct().collect()]
    )


def _find_existing_visits(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Return stored visits whose key is in ``batch``. Updates can affect any month, so keys are looked up first."""
    keys = materialize_for_join(batch.select(*_KEY))
    min_row_id, max_row_id = keys.agg(F.min("row_id"), F.max("row_id")).first()
    existing = stored.where(F.col("row_id").between(min_row_id, max_row_id)).join(
        keys, _KEY, "left_semi"
    )
    return existing.where(_partition_filter(existing))


def _lag_totals(visits: DataFrame) -> DataFrame:
    return lag_totals(visits, "requested_at", "travel_start", by="channel")


def _build_unified_rows(
    repaired: DataFrame, lookup: DataFrame, counts: DataFrame
) -> DataFrame:
    return attach_order_counts(resolve_ids(repaired, lookup), counts).select(
        *UNIFIED_ORDERS.names
    )


def _changed_order_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the (order, month) pairs whose dirty visits changed in any value that the counts depend on."""
    day = period_key(F.col("travel_start"), "day")
    signed = before.withColumn("sign", F.lit(-1)).unionByName(
        after.withColumn("sign", F.lit(1))
    )
    deltas = (
        signed.withColumn("travel_start", day)
        .groupBy(*COUNTED_COLUMNS)
        .agg(F.sum("sign").alias("balance"))
    )
    return (
        _with_month(deltas.where("balance <> 0"))
        .select(*ORDER_KEY, "month")
        .dropna()
        .distinct()
    )


def _compute_count_deltas(
    stable: DataFrame, before: DataFrame, after: DataFrame, changed_keys: DataFrame
) -> DataFrame:
    """Compute the order count deltas when the dirty visits change from ``before`` to ``after``."""

    def filter_changed_orders(visits: DataFrame) -> DataFrame:
        return (
            _with_month(visits)
            .join(changed_keys, changed_keys.columns, "left_semi")
            .select(*COUNTED_COLUMNS)
        )

    related_visits = materialize(filter_changed_orders(stable))
    old, new = (
        order_counts(filter_changed_orders(visits).union(related_visits))
        for visits in (before, after)
    )
    return materialize_for_join(add_counts(new, old, COUNT_KEY, sign=-1))


def _filter_affected_visits(stable: DataFrame, count_deltas: DataFrame) -> DataFrame:
    has_count_delta = " OR ".join(f"{count} <> 0" for count in COUNTS)
    return (
        attach_order_counts(stable, count_deltas).where(has_count_delta).drop(*COUNTS)
    )


def _diff_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the unified rows that were inserted, updated or deleted between two versions."""
    old, new = (df.select(*_KEY, F.struct(*_UNIFIED_VALUES)) for df in (old, new))
    joined = old.toDF(*_KEY, "old").join(new.toDF(*_KEY, "new"), _KEY, "full")
    return joined.where("NOT old <=> new").select(
        *_KEY,
        "new.*",
        F.when(F.col("old").isNull(), "inserted")
        .otherwise("updated")
        .alias("merge_action"),
        F.col("new").isNull().alias(DELETED_COLUMN),
    )


class UnifiedStore:
    """Versioned storage for the unified table and its source rows, lags and counts in an output folder.

    Each merge creates a numbered version, committed by writing the unified rows last. The version
    is not visible until that write completes, and retrying the merge rebuilds it from scratch.
    """

    def __init__(self, output: OutputFolder):
        self._output = output
        self._visits, self._unified = (
            KeyedTable(
                output.spark,
                output.table_path(f"merged/{name}"),
                schema,
                _KEY,
                partition_by=_PARTITION_COLUMNS,
            )
            for name, schema in (
                ("visits", _VISITS_SCHEMA),
                ("unified", _STORED_SCHEMA),
            )
        )

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before :meth:`start`."""
        return self._unified.last_batch()

    def read(self) -> DataFrame:
        """Read the table with each row's ``merge_action`` from the latest merge that had new or changed visits."""
        action = F.when(
            F.col("version") == self.version, F.col("merge_action")
        ).otherwise("unchanged")
        return (
            self._unified.read()
            .withColumn("merge_action", action)
            .drop("version", "month")
        )

    def start(self, visits: DataFrame, staged_lookup: DataFrame) -> None:
        """Build version 0 from conformed visits. All later merges use the same lookup sheet."""
        lookup = label_entries(self._output.write_table("merged/lookup", staged_lookup))
        self._visits.upsert(_with_month(visits), 0)
        stored = self._visits.read(before=1)
        repaired = repair_times(stored, self._store_lags(0, _lag_totals(stored)))
        unified = _build_unified_rows(
            repaired, lookup, self._store_counts(0, order_counts(repaired))
        )
        self._commit(0, unified.withColumn("merge_action", F.lit("unchanged")))

    def merge(self, batch: DataFrame) -> None:
        """Upsert conformed visits by channel and row_id, skipping rows identical to those already stored."""
        base_version = self.version
        if base_version is None:
            raise MissingInputError(
                f"no unified table to merge into in {self._output.root}"
            )
        with scratch_scope(self._output.spark):
            stored = self._visits.read(before=base_version + 1)
            existing = materialize(_find_existing_visits(stored, batch))
            upserts = materialize(
                _with_month(batch).select(*existing.columns).subtract(existing)
            )
            if not upserts.isEmpty():
                replaced = materialize_for_join(
                    existing.join(upserts, _KEY, "left_semi")
                )
                self._write_version(
                    base_version + 1,
                    stored.join(replaced, _KEY, "left_anti"),
                    replaced,
                    upserts,
                )

    def _write_version(
        self,
        version: int,
        unchanged: DataFrame,
        replaced: DataFrame,
        upserts: DataFrame,
    ) -> None:
        old_lags = self._read_lags(version - 1)
        negated_totals = _lag_totals(replaced).selectExpr(
            "channel", "-lag_sum", "-lag_pairs"
        )
        totals = (
            self._read_lag_totals(version - 1)
            .union(negated_totals)
            .union(_lag_totals(upserts))
        )
        lags = self._store_lags(version, totals)
        undated = materialize(unchanged.where("month IS NULL"))
        dirty = [
            repair_times(undated.unionByName(replaced), old_lags),
            repair_times(undated.unionByName(upserts), lags),
        ]
        before, after = map_concurrently(self._output.spark, materialize, dirty)

        changed_keys = materialize_for_join(_changed_order_months(before, after))
        stable = unchanged.where(_partition_filter(changed_keys))
        old_counts = self._read_counts(version - 1)
        count_deltas = _compute_count_deltas(stable, before, after, changed_keys)
        counts = self._store_counts(
            version, add_counts(old_counts, count_deltas, COUNT_KEY)
        )

        lookup = label_entries(self._output.read_table("merged/lookup", STAGED_LOOKUP))
        recounted = _build_unified_rows(
            repair_times(_filter_affected_visits(stable, count_deltas), lags),
            lookup,
            counts,
        )
        count_updates = recounted.withColumns(
            {"merge_action": F.lit("updated"), DELETED_COLUMN: F.lit(False)}
        )
        dirty_diff = _diff_versions(
            _build_unified_rows(before, lookup, old_counts),
            _build_unified_rows(after, lookup, counts),
        )
        self._visits.upsert(upserts, version)
        self._commit(version, count_updates.unionByName(dirty_diff))

    def _commit(self, version: int, changes: DataFrame) -> None:
        self._unified.upsert(
            _with_month(changes).withColumn("version", F.lit(version).cast("bigint")),
            version,
        )

    def _store_lags(self, version: int, totals: DataFrame) -> DispatchLags:
        channel_totals = totals.groupBy("channel").agg(
            *(F.sum(name).alias(name) for name in ("lag_sum", "lag_pairs"))
        )
        self._output.write_table(f"merged/lags/{version}", channel_totals)
        return self._read_lags(version)

    def _read_lag_totals(self, version: int) -> DataFrame:
        return self._output.spark.read.parquet(
            self._output.table_path(f"merged/lags/{version}")
        )

    def _read_lags(self, version: int) -> DispatchLags:
        return dict(
            self._read_lag_totals(version)
            .select("channel", mean_lag_from_totals())
            .collect()
        )

    def _store_counts(self, version: int, counts: DataFrame) -> DataFrame:
        self._output.write_table(f"merged/counts/{version}", counts)
        return self._read_counts(version)

    def _read_counts(self, version: int) -> DataFrame:
        path = self._output.table_path(f"merged/counts/{version}")
        return broadcast_if_small(self._output.spark.read.parquet(path), path)


def incremental_refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    loaded_from: date = DEFAULT_LOAD_START,
) -> DataFrame:
    """Merge visits loaded on or after ``loaded_from`` into the stored unified table and return it.

    If the table does not exist yet, it is first built from the visits loaded before that date.
    """
    store = UnifiedStore(OutputFolder(spark, output_dir))
    visits = conform_sheets(
        read_order_sheets(spark, input_dir), keep=["row_id", "loaded_at"]
    )
    is_new = F.col("loaded_at") >= timestamp_ntz_literal(loaded_from)
    if store.version is None:
        store.start(
            visits.where(~is_new), stage_lookup(read_lookup_sheet(spark, input_dir))
        )
    store.merge(visits.where(is_new))
    return store.read()
