"""Source and destination protocols for named tables, and read-only source implementations."""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from castlake.runtime.folders import Folder
from castlake.schema import TableSpec

_SUFFIX = ".parquet"


class MissingTableError(LookupError):
    """Raised when a requested table doesn't exist in the source."""


class Source(Protocol):
    """A readable collection of named tables."""

    spark: SparkSession

    def tables(self) -> list[str]: ...

    def read(self, name: str) -> DataFrame: ...


class Destination(Source, Protocol):
    """A source whose tables can be overwritten. A failed overwrite preserves the existing data."""

    def replace(self, name: str, df: DataFrame, *, description: str = "") -> None: ...

    def layer(self, name: str) -> "Destination": ...


class ParquetFolder:
    """A read-only directory where each table is a file or subdirectory named ``NAME.parquet``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folder = Folder(spark, path)

    def tables(self) -> list[str]:
        names = self._folder.names()
        return [name.removesuffix(_SUFFIX) for name in names if name.endswith(_SUFFIX)]

    def read(self, name: str) -> DataFrame:
        """Read a table, inferring its schema."""
        return self.spark.read.parquet(self._path(name))

    def read_declared(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        return self.spark.read.schema(spec.schema).parquet(self._path(spec.name))

    def _path(self, name: str) -> str:
        return self._folder.child(name + _SUFFIX).path


class CatalogSchema:
    """The tables and views of one schema in the Spark catalog, in any storage format."""

    def __init__(self, spark: SparkSession, schema: str):
        self.spark = spark
        self._schema = schema

    def tables(self) -> list[str]:
        catalog_tables = self.spark.catalog.listTables(self._schema)
        return sorted(table.name for table in catalog_tables if not table.isTemporary)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"{self._schema}.`{name}`")


def scan_source(source: Source, table: str) -> DataFrame:
    """Read a full table by name, raising ``MissingTableError`` if it doesn't exist."""
    available_tables = source.tables()
    if table not in available_tables:
        raise MissingTableError(
            f"the source has no table {table!r}; it has {available_tables}"
        )
    return source.read(table)


def materialize_table(df: DataFrame, destination: Destination, name: str) -> DataFrame:
    """Overwrite a table with ``df`` and return the stored table."""
    destination.replace(name, df)
    return destination.read(name)
