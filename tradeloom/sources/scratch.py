"""Scratch space on shared storage, where intermediate tables survive executor loss."""

import tempfile
import threading
import weakref
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.folders import TemporaryFolder

# Dictionary encoding doubles the write cost, which is not worth it for tables that are read only a few times.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_application_folders: dict[str, TemporaryFolder] = {}
_table_folders: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()
_lock = threading.Lock()
_scope: ContextVar[list[DataFrame]] = ContextVar("scratch tables")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def _application_folder(spark: SparkSession) -> TemporaryFolder:
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_folders:
            _application_folders[app_id] = TemporaryFolder(
                spark, get_checkpoint_dir(spark), "tradeloom"
            )
        return _application_folders[app_id]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the application's scratch directory, which is deleted on exit."""
    return _application_folder(spark).new_path(prefix)


def materialize(
    df: DataFrame,
    prefix: str,
    options: Mapping[str, object] | None = None,
    partition_by: str | None = None,
) -> DataFrame:
    """Write `df` to scratch storage as Parquet, with any extra writer `options`, and read it back.

    This truncates lineage like a checkpoint. It also enables column pruning and partition pruning on
    `partition_by` downstream, and lets Spark use the table's actual size to decide whether to broadcast it.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.options(**{**_WRITE_OPTIONS, **(options or {})}).parquet(
        path, partitionBy=partition_by
    )
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _table_folders[materialized_df] = path
    _scope.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `materialize`. They must not be read afterwards."""
    for df in dfs:
        _application_folder(df.sparkSession).take_back(_table_folders.pop(df))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, release all DataFrames materialized within this context. They must not be read afterwards."""
    materialized_dfs: list[DataFrame] = []
    token = _scope.set(materialized_dfs)
    try:
        yield
    finally:
        _scope.reset(token)
        release(*(df for df in materialized_dfs if df in _table_folders))
