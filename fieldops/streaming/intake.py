"""Streaming ingestion of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.channels import CHANNEL_HEADERS
from fieldops.concurrency import map_concurrently
from fieldops.functions.times import period_key
from fieldops.plans import intake
from fieldops.schemas import DELIVERIES
from fieldops.scratch import materialize
from fieldops.sources.batch_tables import AppendTable
from fieldops.sources.csv_files import decode_csv_files
from fieldops.sources.deliveries import DELIVERY_TABLES, STATUS_OK, mark_single_delivery
from fieldops.sources.outputs import OutputFolder
from fieldops.streaming.copies import deduplicate_stream_by_key
from fieldops.streaming.running import process_batches, read_table_stream

LIVE_CSV_ORDERS_TABLE = "live_csv_orders"
LIVE_REJECTED_TABLE = "live_rejected_files"
LIVE_OVERLONG_TABLE = "live_overlong_records"
LIVE_TOTALS_TABLE = "live_intake_totals"

_DAY_KEY = ["channel", "load_date"]
_TOTAL_COLUMNS = ("file_count", "rejected_files", "record_count", "bad_times")


def _aggregate_daily_totals(df: DataFrame) -> DataFrame:
    return df.groupBy(_DAY_KEY).agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_COLUMNS)
    )


def _build_outputs(decoded_df: DataFrame) -> dict[str, DataFrame]:
    """Build the rows to append to each output table from decoded files, keyed by table name."""
    records = intake.parse_csv_records(
        intake.csv_records(decoded_df, keep=["loaded_at"])
    )
    file_counts = decoded_df.where("position = 0").selectExpr(
        "channel",
        "loaded_at",
        "1 AS file_count",
        f"int(status <> '{STATUS_OK}') AS rejected_files",
    )
    counts = file_counts.unionByName(
        records.selectExpr("channel", "loaded_at", "1 AS record_count", "bad_times"),
        allowMissingColumns=True,
    )
    return {
        LIVE_CSV_ORDERS_TABLE: records,
        LIVE_REJECTED_TABLE: intake.skipped_files(decoded_df),
        LIVE_OVERLONG_TABLE: intake.overlong_records(decoded_df),
        LIVE_TOTALS_TABLE: _aggregate_daily_totals(
            counts.withColumn("load_date", period_key(F.col("loaded_at"), "day"))
        ),
    }


def stream_csv_intake(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest CSV order files exactly once as they arrive, and maintain daily intake totals.

    Parsed records, rejected files and overlong records are appended to separate tables. The state store
    holds only the IDs of the files seen so far.
    """
    output = OutputFolder(spark, output_dir)
    deliveries = read_table_stream(spark, input_dir, DELIVERY_TABLES["csv"], DELIVERIES)
    decoded_df = decode_csv_files(
        mark_single_delivery(deduplicate_stream_by_key(deliveries, ["file_id"])),
        CHANNEL_HEADERS,
    )
    tables = {
        name: AppendTable(spark, output.table_path(name), df.schema)
        for name, df in _build_outputs(decoded_df).items()
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_outputs = _build_outputs(materialize(batch_df))
        map_concurrently(
            spark,
            lambda name: tables[name].append(batch_outputs[name], batch_id),
            tables,
        )

    process_batches(output, LIVE_CSV_ORDERS_TABLE, decoded_df, write_batch)
    return _aggregate_daily_totals(tables[LIVE_TOTALS_TABLE].read())
