"""Materialize intermediate tables in the cluster's shared checkpoint folder.

Unlike a cached DataFrame, a written table survives executor loss, truncates the lineage, allows
column pruning in later scans and gives the planner accurate size statistics.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.runtime import filesystem
from shelfpulse.runtime.session import session_defaults

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "folders_in_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which also receives MLlib's checkpoints.

    Only a session that runs on one machine may leave the setting out; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="shelfpulse-")
        filesystem.delete_on_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/shelfpulse/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables written in the block. Write or collect results before leaving it."""
    folders: list[str] = []
    token = _folders_in_scope.set(folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in folders:
            filesystem.delete_folder(spark, folder)


def _reserve_folder(spark: SparkSession) -> str:
    folder = new_scratch_path(spark, "scratch")
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is not None:
        scoped_folders.append(folder)
    return folder


def _write_scratch(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: int
) -> DataFrame:
    spark = df.sparkSession
    df.write.mode("errorifexists").options(**options).parquet(
        folder, partitionBy=list(partition_by) or None
    )
    filesystem.delete_on_exit(spark, folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so that a reused result is computed only once.

    The table is deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.
    """
    return _write_scratch(df, _reserve_folder(df.sparkSession), partition_by)


def materialize_and_measure(df: DataFrame) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, but also return the stored size in bytes."""
    folder = _reserve_folder(df.sparkSession)
    return _write_scratch(df, folder), filesystem.get_size_bytes(
        df.sparkSession, folder
    )


def materialize_in_chunks(df: DataFrame, max_rows: int) -> DataFrame:
    """Like :func:`materialize`, but limit later scans to ``max_rows`` rows per task, without a shuffle.

    Spark packs files into partitions by compressed size, which is only configurable per session. The table is
    therefore read through a separate session, to avoid changing the settings of concurrent jobs.
    """
    spark = df.sparkSession
    folder = _reserve_folder(df.sparkSession)
    _write_scratch(df, folder, maxRecordsPerFile=max_rows)
    read_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    read_session.conf.set(
        "spark.sql.files.openCostInBytes",
        spark.conf.get("spark.sql.files.maxPartitionBytes"),
    )
    return read_session.read.schema(df.schema).parquet(folder)


def materialize_and_clean_up(
    spark: SparkSession, job: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``job``, then delete its intermediate scratch tables and shuffle files."""
    folder = _reserve_folder(spark)
    with scratch_scope(spark), session_defaults(
        spark, {SHUFFLE_CLEANUP_SETTING: "true"}
    ):
        return _write_scratch(job(), folder)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Truncate the lineage like :func:`materialize`, but preserve the partitions and their row order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()
