"""Test helpers for building small tables and comparing results."""

import datetime
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from castlake.schema import TableSpec
from castlake.sources.warehouse import Warehouse

BASE_TIMESTAMP = datetime.datetime(2026, 3, 1, tzinfo=datetime.timezone.utc)
INJECTED_FAILURE_MESSAGE = "fault made up for the test"


def make_timestamp(**offset) -> datetime.datetime:
    return BASE_TIMESTAMP + datetime.timedelta(**offset)


def film(
    film_id: int | None, score: str | None = None, title: str | None = "Film"
) -> tuple:
    """Build a ``films`` row with the given ID, score and title; other columns are fixed."""
    rating = None if score is None else Decimal(score)
    return (film_id, title, datetime.date(2001, 2, 3), Decimal("9.99"), "ALL", rating)


def create_arrow_table(schema: StructType, data: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def table(
    spark: SparkSession, spec_or_ddl: TableSpec | str, data: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame using the schema from a ``TableSpec`` or a DDL string."""
    schema = (
        StructType.fromDDL(spec_or_ddl)
        if isinstance(spec_or_ddl, str)
        else spec_or_ddl.schema
    )
    return spark.createDataFrame(create_arrow_table(schema, data), schema)


def write_tables(output_dir: Path, tables: Mapping[TableSpec, Iterable[tuple]]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for spec, data in tables.items():
        pq.write_table(
            create_arrow_table(spec.schema, data), output_dir / f"{spec.name}.parquet"
        )
    return str(output_dir)


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return ``df`` with an extra final partition whose task fails."""
    failing_predicate = F.assert_true(
        F.col("id") < 0, INJECTED_FAILURE_MESSAGE
    ).isNull()
    failing_df = (
        df.sparkSession.range(1, numPartitions=1).where(failing_predicate).drop("id")
    )
    return df.unionByName(failing_df, allowMissingColumns=True)


@contextmanager
def stop_at_commit(table_name: str) -> Iterator[None]:
    """Inject a failure just before ``table_name`` is committed and assert the block raises it."""
    original_commit = Warehouse._commit

    def commit_or_raise(warehouse, name, version):
        if name == table_name:
            raise RuntimeError(INJECTED_FAILURE_MESSAGE)
        original_commit(warehouse, name, version)

    with mock.patch.object(Warehouse, "_commit", commit_or_raise):
        with pytest.raises(Exception, match=INJECTED_FAILURE_MESSAGE):
            yield


@contextmanager
def rows_written(warehouse: Warehouse) -> Iterator[Counter]:
    """Yield a counter of rows written per table, populated on exit and omitting zero counts."""
    root = Path(warehouse.folder.path)
    counts = Counter()
    existing_files = set(root.rglob("*.parquet"))
    yield counts
    for path in set(root.rglob("*.parquet")) - existing_files:
        counts += {path.relative_to(root).parts[0]: pq.read_metadata(path).num_rows}


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Collect the rows as tuples, sorted by value (nulls first) for a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=lambda row: [(v is not None, v) for v in row])


def assert_same_rows(actual, expected) -> None:
    """Assert the rows are equal as multisets, with a 1e-9 relative tolerance for floats only."""
    expected_approx = [
        tuple(pytest.approx(v, rel=1e-9) if isinstance(v, float) else v for v in row)
        for row in rows(expected)
    ]
    assert rows(actual) == expected_approx


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
