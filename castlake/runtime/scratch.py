"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a result there truncates its lineage, survives executor loss, and gives the
optimizer accurate size statistics.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from castlake.runtime.folders import Folder, OwnedFolder
from castlake.runtime.session import default_settings
from castlake.runtime.sizing import task_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Without this, shuffle files stay on executor disks until garbage collection triggers cleanup.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

_scope_path: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_paths: dict[str, str] = {}
_lock = threading.Lock()


def shared_root(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def scratch_folder(spark: SparkSession, prefix: str) -> OwnedFolder:
    """Return a new shared directory, deleted when the enclosing scope or application exits."""
    scope = _scope_path.get()
    return (Folder(spark, scope) if scope else application_folder(spark)).new_child(
        prefix
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit. Streaming jobs use one scope per micro-batch."""
    folder = scratch_folder(spark, "scope")
    token = _scope_path.set(folder.path)
    try:
        yield
    finally:
        _scope_path.reset(token)
        folder.remove()


@dataclass(frozen=True)
class MaterializedTable:
    """A scratch table and the metrics observed while writing it."""

    rows: DataFrame
    count: int
    metrics: dict[str, Any]
    folder: OwnedFolder

    def discard(self) -> None:
        """Delete the table's files early. ``rows`` must not be read afterwards."""
        self.folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    return _write(df, scratch_folder(df.sparkSession, "table"))


def save(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize an iteration step, collecting its row count and ``metrics`` during the write."""
    observation = Observation()
    metric_exprs = {"_count": F.count(F.lit(1)), **metrics}
    observed_df = df.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )
    folder = scratch_folder(df.sparkSession, "step")
    materialized_df = _write(observed_df, folder)
    metric_values = observation.get
    return MaterializedTable(
        materialized_df, metric_values.pop("_count"), metric_values, folder
    )


def keeps_only_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up intermediate tables and shuffle files.

    The job's first argument must be a DataFrame.
    """

    @wraps(job)
    def wrapper(df: DataFrame, *args, **kwargs) -> DataFrame:
        spark = df.sparkSession
        folder = scratch_folder(spark, "table")
        with scratch_scope(spark), default_settings(spark, _SHUFFLE_CLEANUP_SETTINGS):
            return _write(job(df, *args, **kwargs), folder)

    return wrapper


@contextmanager
def bounded_tasks(*tables: DataFrame) -> Iterator[None]:
    """Limit task sizes for ``tables`` within the block and clean up each step's shuffle files."""
    settings = (
        task_settings(*tables) | _SHUFFLE_CLEANUP_SETTINGS | _COMPRESSION_SETTINGS
    )
    with default_settings(tables[0].sparkSession, settings):
        yield


def bounded_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Run a job eagerly under :func:`bounded_tasks` for its inputs, keeping only its result."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        tables = [
            value for value in (*args, *kwargs.values()) if isinstance(value, DataFrame)
        ]
        spark = tables[0].sparkSession
        folder = scratch_folder(spark, "table")
        with scratch_scope(spark), bounded_tasks(*tables):
            return _write(job(*args, **kwargs), folder)

    return wrapper


def application_folder(spark: SparkSession) -> Folder:
    """Return this application's directory under the shared root. It is deleted on exit."""
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id not in _application_paths:
            folder = Folder(spark, shared_root(spark)).new_child("castlake")
            folder.remove_at_exit()
            _application_paths[app_id] = folder.path
        return Folder(spark, _application_paths[app_id])


def _write(df: DataFrame, folder: OwnedFolder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
