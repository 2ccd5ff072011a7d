"""Detect bursts of emergency requests per city (e.g. during storms): sessions with gaps of at most one hour.

Spark's session windows would shuffle all of a city's requests to one task, and cannot emit updates without
dropping late data. Since requests in the same clock hour always belong to the same burst, they are instead
pre-aggregated into hourly slots per city (at most 8,784 per city per year), which are then sessionized.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldops.channels import EMERGENCY
from fieldops.functions.times import HOUR, period_key
from fieldops.plans.cleaning import has_order_number
from fieldops.schemas import LONG, TIME, schema_of
from fieldops.scratch import materialize_for_join
from fieldops.sources.batch_tables import DELETED_COLUMN, AppendTable, KeyedTable
from fieldops.sources.outputs import OutputFolder
from fieldops.streaming.running import conformed_stream, process_batches

BURSTS_TABLE = "emergency_bursts"
MIN_BURST_ORDERS = 3

_SLOT_KEY = ["city", "hour"]
_BURST_KEY = ["city", "burst_start"]
_COLUMN_TYPES = dict.fromkeys(("hour", "visits", "order_count"), LONG) | dict.fromkeys(
    ("first_at", "last_at", "burst_start", "burst_end"), TIME
)
_REQUESTS_SCHEMA = schema_of(
    (*_SLOT_KEY, "order_id", "first_at", "last_at", "visits"), **_COLUMN_TYPES
)
_SLOTS_SCHEMA = schema_of(
    (*_SLOT_KEY, "first_at", "last_at", "visits"), **_COLUMN_TYPES
)
_BURSTS_SCHEMA = schema_of(
    (*_BURST_KEY, "burst_end", "order_count", "visits"), **_COLUMN_TYPES
)


def _with_hour(df: DataFrame, timestamp_col: str) -> DataFrame:
    epoch_days = F.unix_date(period_key(F.col(timestamp_col), "day")).cast("bigint")
    return df.withColumn("hour", epoch_days * 24 + F.hour(timestamp_col))


def _aggregate_requests(df: DataFrame, key_cols: list[str]) -> DataFrame:
    return df.groupBy(key_cols).agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("visits").alias("visits"),
        F.bool_or("is_new").alias("is_new"),
    )


def _slots_of_changed_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize hourly slots into bursts and return the slots of every burst that contains a new request."""
    city_window = Window.partitionBy("city").orderBy("hour")
    continues_burst = F.col("first_at") <= F.lag("last_at").over(city_window) + F.lit(
        HOUR
    )
    burst_window = Window.partitionBy(_BURST_KEY)
    return (
        slots.withColumn(
            "opens_at", F.when(continues_burst, None).otherwise(F.col("first_at"))
        )
        .withColumn("burst_start", F.max("opens_at").over(city_window))
        .withColumns(
            {
                "burst_end": F.max("last_at").over(burst_window),
                "burst_visits": F.sum("visits").over(burst_window),
                "changed": F.bool_or("is_new").over(burst_window),
            }
        )
        .where("changed")
    )


class BurstTables:
    """The bursts table in an output directory, plus the hourly slot and request tables used to recompute it."""

    def __init__(self, output: OutputFolder):
        spark = output.spark
        self._requests = AppendTable(
            spark, output.table_path("emergency_requests"), _REQUESTS_SCHEMA
        )
        self._slots = KeyedTable(
            spark, output.table_path("emergency_slots"), _SLOTS_SCHEMA, _SLOT_KEY
        )
        self.bursts = KeyedTable(
            spark, output.table_path(BURSTS_TABLE), _BURSTS_SCHEMA, _BURST_KEY
        )

    def add(self, visits: DataFrame, batch_id: int) -> None:
        """Recompute the bursts affected by a micro-batch. Idempotent, as it starts from pre-batch table snapshots."""
        requested_at = F.col("requested_at")
        requests = _with_hour(visits, "requested_at").withColumns(
            {
                "first_at": requested_at,
                "last_at": requested_at,
                "visits": F.lit(1),
                "is_new": F.lit(True),
            }
        )
        new_requests = self._requests.append(
            _aggregate_requests(
                requests, [*_SLOT_KEY, "order_id"]
            ).sortWithinPartitions("hour"),
            batch_id,
        )

        existing_slots = self._slots.read(before=batch_id).withColumn(
            "is_new", F.lit(False)
        )
        slots = _aggregate_requests(
            existing_slots.unionByName(
                new_requests.drop("order_id").withColumn("is_new", F.lit(True))
            ),
            _SLOT_KEY,
        )
        affected_slots = materialize_for_join(_slots_of_changed_bursts(slots))
        self._slots.upsert(affected_slots.where("is_new"), batch_id)

        # Filter on a literal minimum hour so that predicate pushdown can skip files with only older requests.
        (min_hour,) = affected_slots.agg(F.min("hour")).first()
        updated_bursts = (
            self._requests.read(before=batch_id + 1)
            .where(F.col("hour") >= F.lit(min_hour))
            .join(affected_slots, _SLOT_KEY)
            .groupBy(*_BURST_KEY, "burst_end", F.col("burst_visits").alias("visits"))
            .agg(
                F.count_distinct("order_id").alias("order_count"),
                F.lit(False).alias(DELETED_COLUMN),
            )
            .where(F.col("order_count") >= MIN_BURST_ORDERS)
        )
        superseded_bursts = (
            _with_hour(self.bursts.read(before=batch_id), "burst_start")
            .join(
                affected_slots.select(
                    *_SLOT_KEY, F.col("burst_start").alias("new_start")
                ),
                _SLOT_KEY,
            )
            .where(F.col("new_start") < F.col("burst_start"))
            .select(*_BURST_KEY, F.lit(True).alias(DELETED_COLUMN))
        )
        self.bursts.upsert(
            updated_bursts.unionByName(superseded_bursts, allowMissingColumns=True),
            batch_id,
        )


def stream_emergency_bursts(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of at least three emergency orders in a city. A late-arriving request may merge two bursts."""
    output = OutputFolder(spark, output_dir)
    tables = BurstTables(output)
    visits = conformed_stream(spark, input_dir, [EMERGENCY]).where(has_order_number())
    requests = visits.select("city", "order_id", "requested_at").dropna()
    process_batches(output, BURSTS_TABLE, requests, tables.add)
    return tables.bursts.read()
