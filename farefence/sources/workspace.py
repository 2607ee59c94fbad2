"""Shared storage for intermediate results and outputs that have no dedicated directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from farefence.sources.filesystem import FileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scratch_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="farefence-"))
    return sc.getCheckpointDir()


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder for results that outlive the application."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared folder, deleted when its scope or the application ends."""
    return f"{_scope_folder.get() or get_application_folder(spark)}/{uuid.uuid4().hex}"


def get_application_folder(spark: SparkSession) -> str:
    """Return this application's scratch subfolder of the shared folder, deleted on exit."""
    app_id = spark.sparkContext.applicationId
    parent = get_shared_folder(spark)
    if (app_id, parent) not in _scratch_folders:
        folder = FileSystem(spark, parent).new_temporary_folder(parent, "scratch")
        _scratch_folders[app_id, parent] = folder
    return _scratch_folders[app_id, parent]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block on exit, e.g. after a micro-batch."""
    parent = get_application_folder(spark)
    with FileSystem(spark, parent).temporary_folder(parent) as folder:
        token = _scope_folder.set(folder)
        try:
            yield
        finally:
            _scope_folder.reset(token)


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    This truncates the lineage, survives executor loss, and enables column pruning in downstream
    reads.
    """
    return _write_table(df, new_scratch_path(df.sparkSession), partition_by)


def materialize_result(
    spark: SparkSession, compute_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute_fn`` and delete its intermediate scratch tables."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _write_table(compute_fn(), path)


def _write_table(
    df: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write a table and read it back, enabling shuffle file cleanup unless already configured."""
    spark = df.sparkSession
    if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        df.write.parquet(path, partitionBy=partition_by)
    else:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        try:
            df.write.parquet(path, partitionBy=partition_by)
        finally:
            spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
    return spark.read.schema(df.schema).parquet(path)
