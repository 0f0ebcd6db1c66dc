"""Helpers for running this package's Python code on Spark executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from castlake.runtime.scratch import application_folder

_PACKAGE = __name__.partition(".")[0]
_ARCHIVE = f"{_PACKAGE}-workers.zip"

# Maximum number of rows of an Arrow batch converted to Python objects at a time.
_ROWS_PER_BATCH = 128

_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors so Python workers can import it without installing it."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path, source in _iter_source_files(resources.files(_PACKAGE), _PACKAGE):
                archive.writestr(path, source)
        folder = application_folder(spark)
        folder.create_file(_ARCHIVE, buffer.getvalue())
        sc.addPyFile(folder.child(_ARCHIVE).uri)
        _shipped_app_ids.add(sc.applicationId)


def make_row_udf(
    spark: SparkSession, row_func: Callable, return_type: str
) -> Callable[..., Column]:
    """Wrap a row-wise Python function as an Arrow UDF with the given DDL return type."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], arrow_type)]
        for start in range(0, len(columns[0]), _ROWS_PER_BATCH):
            values = (
                column.slice(start, _ROWS_PER_BATCH).to_pylist() for column in columns
            )
            results.append(pa.array(list(map(row_func, *values)), arrow_type))
        return pa.concat_arrays(results)

    return F.arrow_udf(apply, spark_type)


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()
