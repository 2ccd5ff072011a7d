"""Materialize intermediate results to shared storage so that they survive executor loss."""

import contextlib
import threading
import uuid
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from fieldops.errors import SetupError, TooManyValuesError
from fieldops.files import Location, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
BROADCAST_LIMIT_SETTING = "spark.fieldops.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 16 * 1024 * 1024
# Minimum row size assumed for the broadcast limit, since repetitive rows compress to almost nothing.
MIN_BYTES_PER_ROW = 16
# Enables skew join optimization even when it introduces an extra shuffle.
SKEW_JOIN_SETTING = "spark.sql.adaptive.forceOptimizeSkewedJoin"

_setup_lock = threading.Lock()
_application_folders: dict[str, TemporaryFolder] = {}
_scope_folder: ContextVar[TemporaryFolder | None] = ContextVar(
    "scope_folder", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and use it as the checkpoint directory if none is set.

    On a cluster it must be configured through ``spark.checkpoint.dir``. Only local mode, where executors
    share one machine, falls back to a folder under the warehouse directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise SetupError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = f"{spark.conf.get('spark.sql.warehouse.dir')}/_scratch"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    with _setup_lock:
        parent = shared_folder(spark)
        if parent not in _application_folders:
            _application_folders[parent] = TemporaryFolder(spark, parent)
        return _application_folders[parent]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, cleaned up when the current scope or application ends."""
    folder = _scope_folder.get() or _application_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextlib.contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized in this context on exit. Final results must be stored elsewhere."""
    folder = TemporaryFolder(spark, _application_folder(spark).path)
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, truncating its lineage.

    Parquet is used instead of caching because later scans benefit from column pruning and the
    data survives executor loss.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession))


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        return _write_and_reload(compute(), path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Use instead of :func:`materialize` to preserve partitioning and row order."""
    with _setup_lock:
        shared_folder(df.sparkSession)
    return df.checkpoint()


def broadcast_if_small(df: DataFrame, path: str) -> DataFrame:
    """Add a broadcast hint if the table at ``path`` fits the limit by both file size and row-based estimate.

    Broadcasting avoids shuffling the other side of the join. Larger tables use a shuffle join, where
    adaptive query execution can split skewed partitions because this side is a plain scan. In that case,
    skew join optimization is forced on for the session unless it is already configured.
    """
    spark = df.sparkSession
    limit_bytes = int(
        spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT))
    )
    if (
        Location(spark, path).size() <= limit_bytes
        and df.count() * MIN_BYTES_PER_ROW <= limit_bytes
    ):
        return F.broadcast(df)
    if spark.conf.get(SKEW_JOIN_SETTING, None) is None:
        spark.conf.set(SKEW_JOIN_SETTING, "true")
    return df


def materialize_for_join(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, adding a broadcast hint if its measured size fits the limit."""
    path = scratch_path(df.sparkSession)
    return broadcast_if_small(_write_and_reload(df, path), path)


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect model parameters to the driver, raising rather than truncating if they exceed ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooManyValuesError(f"more than {max_rows} {description}")
    return rows
