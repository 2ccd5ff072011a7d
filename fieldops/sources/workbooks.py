"""Decode delivered XLSX workbooks on the executors, parallelized by file."""

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, StructType

from fieldops.schemas import LONG, TEXT
from fieldops.sources import xlsx
from fieldops.sources.deliveries import FILE_COLUMNS, Layouts, intake_status

# Pickle the XLSX parser by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_ROWS_PER_BATCH = 10_000


def _repartition_for_decoding(files: DataFrame) -> DataFrame:
    """Ensure at least one partition per core, since compressed files are small to scan but slow to decode."""
    num_cores = files.sparkSession.sparkContext.defaultParallelism
    return (
        files
        if files.rdd.getNumPartitions() >= num_cores
        else files.repartition(num_cores, "file_id")
    )


def decode_workbooks(files: DataFrame, layouts: Layouts) -> DataFrame:
    """Decode the first sheet of each workbook (see :mod:`fieldops.sources.deliveries` for the output format).

    ``files`` must already be deduplicated. ``position`` is the sheet row number and ``numeric`` flags the
    fields that are numbers. Missing, empty and error cells become null. An unreadable file produces no
    records and has ``error`` set.
    """
    layouts = dict(layouts)
    schema = (
        StructType(list(files.select(*FILE_COLUMNS).schema))
        .add("missing", ArrayType(TEXT))
        .add("error", TEXT)
        .add("position", LONG)
        .add("fields", ArrayType(TEXT))
        .add("numeric", ArrayType(BooleanType()))
    )
    arrow_schema = to_arrow_schema(schema)

    def decode_file(file: dict) -> Iterator[dict]:
        try:
            missing, rows = xlsx.read_columns(
                file["file_bytes"] or b"", layouts.get(file["channel"], ())
            )
        except MemoryError:
            raise
        except Exception as error:
            # Catch broadly: a corrupt archive can raise many exception types from zip, zlib, XML or number parsing.
            yield file | {"position": 0, "error": f"{type(error).__name__}: {error}"}
            return
        yield file | {"position": 0, "missing": missing}
        for position, cells in rows:
            fields, numeric = zip(*cells)
            yield file | {
                "position": position,
                "missing": missing,
                "fields": fields,
                "numeric": numeric,
            }

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in decode_file(file)
        )
        for chunk in itertools.batched(rows, _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    decoded_df = _repartition_for_decoding(
        files.select(*FILE_COLUMNS, "file_bytes")
    ).mapInArrow(decode_batches, schema)
    return decoded_df.withColumns(intake_status(layouts, F.col("missing"))).drop(
        "missing"
    )
