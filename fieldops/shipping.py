"""Distribute this package to the executors for jobs whose tasks import it."""

import functools
import io
import uuid
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from fieldops.files import Location, TemporaryFolder
from fieldops.scratch import shared_folder


def _iter_source_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


@functools.cache
def ship_package(spark: SparkSession) -> None:
    """Zip the package to the shared folder and register it, so executors can import it without installing it."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in _iter_source_files(
            resources.files(__package__), __package__
        ):
            archive.writestr(name, content)
    folder = TemporaryFolder(spark, shared_folder(spark))
    target = Location(spark, f"{folder.path}/{__package__}-{uuid.uuid4().hex}.zip")
    target.write(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)
