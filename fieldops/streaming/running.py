"""Read input tables as streams and run streaming queries with the ``availableNow`` trigger.

An input table is a Parquet file, or a directory that new files are moved into. Each job processes all data
that has arrived since its last run with the same output directory, and returns its table. Jobs can be stopped
and restarted at any point: progress is checkpointed in that directory, and all writes are idempotent.

No job sets a watermark, because visits arrive weeks late and must still be counted. State is therefore
retained indefinitely, in RocksDB on disk rather than on the heap.
"""

import contextlib
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fieldops.channels import CHANNELS, Channel
from fieldops.files import Location
from fieldops.plans.cleaning import conform_sheets
from fieldops.scratch import scratch_scope
from fieldops.sources.batch_tables import KeyedTable
from fieldops.sources.outputs import OutputFolder
from fieldops.sources.tables import input_path, order_sheet_schema, read_table

FILES_PER_BATCH_SETTING = "spark.fieldops.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost an extra lookup on every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_table_stream(
    spark: SparkSession, input_dir: str, table_name: str, schema: StructType
) -> DataFrame:
    """Read a table as a stream. Validate the schema first, since a stream would read missing columns as null."""
    read_table(spark, input_path(input_dir, table_name), schema)
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    # The braces turn the path into a glob, which is the only way a file stream source accepts a single file.
    glob_path = input_path(input_dir, f"{{{table_name}}}")
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(glob_path)
    )


def order_sheet_streams(
    spark: SparkSession, input_dir: str, channels: Sequence[Channel] = CHANNELS
) -> dict[Channel, DataFrame]:
    return {
        channel: read_table_stream(
            spark, input_dir, channel.table, order_sheet_schema(channel)
        )
        for channel in channels
    }


def conformed_stream(
    spark: SparkSession, input_dir: str, channels: Sequence[Channel] = CHANNELS
) -> DataFrame:
    return conform_sheets(order_sheet_streams(spark, input_dir, channels))


@contextlib.contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A streaming query copies them when it starts."""
    defaults = {
        name: value
        for name, value in _STATE_DEFAULTS.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in defaults.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in defaults:
            spark.conf.unset(name)


def has_started(output: OutputFolder, name: str) -> bool:
    """Return whether the stream has a checkpoint in this output directory, which implies its setup is complete."""
    return Location(output.spark, output.progress_path(name)).exists()


def run_available_now(
    output: OutputFolder, name: str, writer: DataStreamWriter
) -> None:
    """Run a streaming query from its checkpoint until all available data is processed."""
    with _state_store_defaults(output.spark):
        query = (
            writer.option("checkpointLocation", output.progress_path(name))
            .trigger(availableNow=True)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_batches(
    output: OutputFolder,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent per batch ID."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(output.spark):
            write_batch(batch_df, batch_id)

    run_available_now(
        output, name, df.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def append_stream(output: OutputFolder, name: str, df: DataFrame) -> DataFrame:
    """Append a stream's rows to a table exactly once, and return the table."""
    path = output.table_path(name)
    run_available_now(
        output, name, df.writeStream.format("parquet").option("path", path)
    )
    return output.spark.read.schema(df.schema).parquet(path)


def upsert_stream(
    output: OutputFolder, name: str, aggregated_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into a table, and return the table."""
    table = KeyedTable(
        output.spark, output.table_path(name), aggregated_df.schema, key_cols
    )
    process_batches(output, name, aggregated_df, table.upsert)
    return table.read()
