"""Bucketed tables, which let a join on the bucket key shuffle only the other side."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from castlake.operators.relational import union_all
from castlake.operators.skew import HotIds, HotKeys
from castlake.runtime.folders import Folder


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on ``column``. Any ``hot_keys`` are excluded from the buckets."""

    column: str
    count: int
    hot_keys: HotKeys | None = None

    def sparing_hot_keys(self, df: DataFrame) -> BucketSpec:
        """Return a copy of this spec that excludes the hot keys in ``df`` to avoid bucket skew."""
        return BucketSpec(self.column, self.count, HotIds(df, self.column))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Split ``df`` into regular rows and hot-key rows (None if there are no hot keys)."""
        if self.hot_keys is None or not self.hot_keys.row_estimates:
            return df, None
        return df.where(~self.hot_keys.is_hot), df.where(self.hot_keys.is_hot)

    def colocated(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket. Spark skips the shuffle if already bucketed."""
        return df.repartition(self.count, self.column)

    def join(self, df: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to a ``lookup`` with few rows per key. Supports inner and all left joins.

        Hot-key rows are not shuffled; their few matching lookup rows are broadcast instead.
        """
        regular_df, hot_df = self.split(df)
        # Spark would push a semi or anti join below the repartition and shuffle its result again.
        if how in ("inner", "left"):
            regular_df = self.colocated(regular_df)
        parts = [regular_df.join(self.colocated(lookup), self.column, how)]
        if hot_df is not None:
            hot_lookup = F.broadcast(lookup.where(self.hot_keys.is_hot))
            parts.append(hot_df.join(hot_lookup, self.column, how))
        return union_all(parts)

    def write(self, df: DataFrame, folder: Folder) -> None:
        writer = (
            self.colocated(df)
            .write.bucketBy(self.count, self.column)
            .sortBy(self.column)
        )
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, format="parquet", path=folder.uri)

    def read(self, folder: Folder, schema: StructType) -> DataFrame:
        location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(folder.spark) as name:
            folder.spark.sql(
                f"CREATE TABLE {name} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY (`{self.column}`) INTO {self.count} BUCKETS LOCATION '{location}'"
            )
            return folder.spark.table(name)


@dataclass(frozen=True)
class KeyedTable:
    """A stored table whose bucketed and unbucketed ``parts`` are joined separately.

    Unioning the parts before the join would shuffle all of them.
    """

    buckets: BucketSpec
    parts: Sequence[tuple[DataFrame, BucketSpec]]

    def rows(self) -> DataFrame:
        return union_all(df for df, _ in self.parts)

    def where(self, condition: Column) -> KeyedTable:
        return KeyedTable(
            self.buckets, [(df.where(condition), spec) for df, spec in self.parts]
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        return union_all(spec.join(df, lookup, how) for df, spec in self.parts)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark supports bucketing only through its catalog. Dropping an external table keeps its files.
    """
    name = f"castlake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
