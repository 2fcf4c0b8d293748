"""File system helpers that use Spark's Hadoop client, so they support any URI Spark can read."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, closing
from typing import TypeVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from shelfpulse.runtime.session import session_defaults

Answer = TypeVar("Answer")

MAX_CONCURRENT_REQUESTS = 32
PATHS_PER_THREAD = 250

# Names that Spark and MLlib create in an output folder during or after a write.
_SPARK_OUTPUT_NAME = re.compile(
    r"part-.*|_.*|\..*\.crc|\.spark-staging-.*|metadata|stages"
)


def _make_path_resolver(
    spark: SparkSession,
) -> Callable[[str], tuple[JavaObject, JavaObject]]:
    path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    hadoop_conf = spark._jsc.hadoopConfiguration()

    def resolve(path: str) -> tuple[JavaObject, JavaObject]:
        hadoop_path = path_class(path)
        return hadoop_path.getFileSystem(hadoop_conf), hadoop_path

    return resolve


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    return _make_path_resolver(spark)(path)


def _map_paths_concurrently(
    spark: SparkSession,
    paths: Collection[str],
    question: Callable[[JavaObject, JavaObject], Answer],
) -> dict[str, Answer]:
    """Call ``question`` for each path in a thread pool, since object store requests have high latency."""
    resolve = _make_path_resolver(spark)
    with ThreadPoolExecutor(
        min(MAX_CONCURRENT_REQUESTS, 1 + len(paths) // PATHS_PER_THREAD)
    ) as pool:
        return dict(zip(paths, pool.map(lambda path: question(*resolve(path)), paths)))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_paths(spark: SparkSession, paths: Collection[str]) -> None:
    """Raise a single ``FileNotFoundError`` listing any missing paths."""
    exists_by_path = _map_paths_concurrently(
        spark, paths, lambda fs, hadoop_path: fs.exists(hadoop_path)
    )
    missing_paths = [path for path in exists_by_path if not exists_by_path[path]]
    if missing_paths:
        raise FileNotFoundError(
            f"Inputs are absent: {', '.join(missing_paths)}"
        ) from None


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps file listing at the default parallelism instead of one task per path."""
    cores = spark.sparkContext.defaultParallelism
    return session_defaults(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": str(cores)}
    )


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or the recursive size of a folder."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Return the names of a folder's direct children, or an empty iterator if the folder does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, folder)
    statuses = (
        filesystem.listStatus(hadoop_path) if filesystem.exists(hadoop_path) else []
    )
    return (status.getPath().getName() for status in statuses)


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` contains anything other than a previously written table or model.

    Spark's overwrite mode deletes everything at the target, so this guards against a mistyped output path.
    """
    unexpected_name = next(
        (
            name
            for name in child_names(spark, path)
            if not _SPARK_OUTPUT_NAME.fullmatch(name)
        ),
        None,
    )
    if unexpected_name is not None:
        raise FileExistsError(
            f"Will not replace {path}: '{unexpected_name}' there is not part of an earlier output"
        )


def write_new_file(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(content)


def qualify_paths(spark: SparkSession, paths: Collection[str]) -> list[str]:
    """Return the fully qualified paths, including the URI scheme."""
    return [
        filesystem.makeQualified(hadoop_path).toString()
        for filesystem, hadoop_path in map(_make_path_resolver(spark), paths)
    ]


def delete_folder(spark: SparkSession, own_folder: str) -> None:
    """Recursively delete a working folder created by this application."""
    filesystem, hadoop_path = _resolve_path(spark, own_folder)
    filesystem.cancelDeleteOnExit(hadoop_path)
    filesystem.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, own_folder: str) -> None:
    """Register a scratch folder that this application has just created for deletion on exit."""
    filesystem, hadoop_path = _resolve_path(spark, own_folder)
    filesystem.deleteOnExit(hadoop_path)
