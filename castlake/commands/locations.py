"""Resolve location strings to sources and destinations."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from castlake.plans.upkeep import MergeOnReadSource
from castlake.sources.dumps import DumpFolder
from castlake.sources.jdbc import JdbcDatabase
from castlake.sources.tables import CatalogSchema, Destination, ParquetFolder, Source
from castlake.sources.warehouse import Warehouse

_JDBC = "jdbc:"
_DUMP = "dump:"
_CATALOG = "catalog:"


def open_source(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> Source:
    """Open a JDBC URL, ``dump:PATH``, ``catalog:SCHEMA``, a Parquet folder or a warehouse."""
    if location.startswith(_JDBC):
        return JdbcDatabase(spark, location, jdbc_options)
    if location.startswith(_DUMP):
        return DumpFolder(spark, location.removeprefix(_DUMP))
    if location.startswith(_CATALOG):
        return CatalogSchema(spark, location.removeprefix(_CATALOG))
    parquet_folder = ParquetFolder(spark, location)
    return (
        parquet_folder
        if parquet_folder.tables()
        else MergeOnReadSource(Warehouse(spark, location))
    )


def open_destination(
    spark: SparkSession, location: str, jdbc_options: Mapping[str, str] | None = None
) -> Destination:
    """Open a JDBC URL or a warehouse."""
    if location.startswith(_JDBC):
        return JdbcDatabase(spark, location, jdbc_options)
    return Warehouse(spark, location)
