"""Data quality checks and profiling for source tables, incoming rows and loaded data."""

from pyspark.sql import DataFrame, SparkSession

from castlake.catalog import (
    CAST_INSERTS,
    FILM_ACTORS,
    FILM_INSERTS,
    FILMS,
    LOADED_FILMS,
)
from castlake.operators import constraints, profiling
from castlake.operators.comparison import compare_rows
from castlake.operators.data_tests import run_data_tests
from castlake.operators.relational import count_rows, prepend_literal_columns, union_all
from castlake.plans import audits, repairs
from castlake.queries.inputs import (
    create_scratch_warehouse,
    read,
    read_tables_by_name,
    create_seeded_warehouse,
)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count of each source table."""
    tables = read_tables_by_name(spark, data_dir)
    return union_all(
        prepend_literal_columns(count_rows(df), table_name=name)
        for name, df in tables.items()
    )


def verify_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the loaded films against the source, counting missing and extra rows."""
    return compare_rows(*read(spark, data_dir, FILMS, LOADED_FILMS))


def audit_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each nightly load: new films, previously loaded films, duplicates and null ids."""
    return audits.audit_loads(*read(spark, data_dir, LOADED_FILMS))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded rows that fail each not-null test."""
    return constraints.check_not_null(*read(spark, data_dir, LOADED_FILMS), FILMS.names)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film ids duplicated by repeated loads."""
    return constraints.check_unique(*read(spark, data_dir, LOADED_FILMS), "film_id")


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming credits whose primary key is duplicated or contains a null."""
    [incoming_df] = read(spark, data_dir, CAST_INSERTS)
    return constraints.check_primary_key(incoming_df.distinct(), FILM_ACTORS.key)


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows that reference a missing film or actor."""
    return audits.find_foreign_key_violations(read_tables_by_name(spark, data_dir))


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loaded rows whose user rating is outside its declared range."""
    [loaded_films] = read(spark, data_dir, LOADED_FILMS)
    return constraints.check_range(
        loaded_films, "user_rating", *FILMS["user_rating"].between
    )


def check_type_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find manually entered values that exceed their column's length or numeric bounds."""
    [incoming_df] = read(spark, data_dir, FILM_INSERTS)
    return constraints.check_type_bounds(incoming_df, FILMS, ["row_id"]).distinct()


def check_declared_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report on all length, range, certificate and foreign key tests for the source tables."""
    return run_data_tests(read_tables_by_name(spark, data_dir), audits.CONSTRAINT_TESTS)


def constraint_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count loaded films that would violate the source table's constraints, by column and rule."""
    loaded_films, films = read(spark, data_dir, LOADED_FILMS, FILMS)
    return constraints.count_violations(loaded_films, FILMS, existing=films)


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column: nulls, distinct values, min/max values and lengths."""
    return union_all(
        prepend_literal_columns(profiling.profile_columns(df), table_name=name)
        for name, df in read_tables_by_name(spark, data_dir).items()
    )


def sync_loaded_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the loaded films with the source and return the action taken for each film."""
    warehouse = create_seeded_warehouse(spark, data_dir, LOADED_FILMS)
    return repairs.sync_loaded_films(warehouse, *read(spark, data_dir, FILMS))


def dedupe_loaded_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the loaded films, keeping the most recently loaded row per film."""
    return repairs.dedupe_loaded_films(
        *read(spark, data_dir, LOADED_FILMS), create_scratch_warehouse(spark)
    )
