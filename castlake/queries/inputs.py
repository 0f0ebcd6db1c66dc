"""Input readers and scratch warehouses for the predefined queries."""

from pyspark.sql import DataFrame, SparkSession

from castlake.catalog import SOURCE_TABLES
from castlake.runtime.scratch import scratch_folder
from castlake.schema import TableSpec
from castlake.sources.replication import write_tables
from castlake.sources.tables import ParquetFolder
from castlake.sources.warehouse import Warehouse

FEATURED_TITLE = "Velmodra's Lantern"


def read(spark: SparkSession, data_dir: str, *specs: TableSpec) -> list[DataFrame]:
    source = ParquetFolder(spark, data_dir)
    return [source.read_declared(spec) for spec in specs]


def read_tables_by_name(
    spark: SparkSession, data_dir: str, specs: tuple[TableSpec, ...] = SOURCE_TABLES
) -> dict[str, DataFrame]:
    return {spec.name: df for spec, df in zip(specs, read(spark, data_dir, *specs))}


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, scratch_folder(spark, "warehouse").path)


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the given tables."""
    warehouse = create_scratch_warehouse(spark)
    write_tables(read_tables_by_name(spark, data_dir, specs), warehouse)
    return warehouse
