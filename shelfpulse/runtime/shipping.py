"""Distribute the library to executors that have only its dependencies installed."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from shelfpulse.runtime import filesystem
from shelfpulse.runtime.scratch import new_scratch_path

PACKAGE = "shelfpulse"

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Ship the zipped package to current and future executors via the shared folder, once per application."""
    with _lock:
        app_id = spark.sparkContext.applicationId
        if app_id in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_module_files(resources.files(PACKAGE), PACKAGE):
                archive.writestr(name, source)
        [folder] = filesystem.qualify_paths(spark, [new_scratch_path(spark, "library")])
        path = f"{folder}/{PACKAGE}-modules.zip"
        filesystem.write_new_file(spark, path, zip_buffer.getvalue())
        filesystem.delete_on_exit(spark, folder)
        spark.sparkContext.addPyFile(path)
        _shipped_app_ids.add(app_id)
